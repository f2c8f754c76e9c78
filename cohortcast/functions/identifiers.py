"""Validation, normalization and formatting of marketplace and ad platform IDs."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID_PATTERN = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_IDENTIFIER_PATTERNS = {"email": r"\A\p{XDigit}{64}\z", "maid": _UUID_PATTERN}
# Placeholders that sellers send for missing values: the hash of an empty string and the all-zero device ID.
_PLACEHOLDER_VALUES = {
    "email": hashlib.sha256(b"").hexdigest(),
    "maid": "00000000-0000-0000-0000-000000000000",
}

AD_ACCOUNT_PREFIX = "act_"


def lower_hex(col: Column) -> Column:
    # Avoid lower(): its first call in a JVM takes seconds to load Unicode tables.
    return F.translate(col, "ABCDEF", "abcdef")


def normalize_uuid(col: Column) -> Column:
    """Return the lowercase UUID, or null if the value is not a valid UUID."""
    return lower_hex(F.get(F.regexp_extract_all(col, F.lit(_UUID_PATTERN), 0), 0))


def deterministic_uuid(seed: Column) -> Column:
    """Derive a version 8 UUID from ``seed`` alone, so task retries assign the same ID."""
    return F.regexp_replace(
        F.sha2(seed, 256), r"\A(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )


def is_placeholder(field: str) -> Column:
    """Check whether the ``email`` or ``maid`` column holds a placeholder for a missing value."""
    return F.lower(field).isin("", _PLACEHOLDER_VALUES[field])


def normalize_identifier(field: str) -> Column:
    """Lowercase the ``email`` or ``maid`` column, returning null for malformed or placeholder values."""
    return F.when(
        F.col(field).rlike(_IDENTIFIER_PATTERNS[field]) & ~is_placeholder(field),
        F.lower(field),
    )


def ad_account_id(account_number: Column) -> Column:
    return F.concat(F.lit(AD_ACCOUNT_PREFIX), account_number)


def strip_ad_account_prefix(account_id: Column) -> Column:
    """Remove one leading ``act_`` prefix, if present."""
    return F.regexp_replace(account_id, rf"\A{AD_ACCOUNT_PREFIX}", "")
