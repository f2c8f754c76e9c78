"""Canonical JSON: keys sorted by code point, null fields dropped, no whitespace.

Equal values serialize identically, so stored payloads can be compared and replayed byte for byte.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(**members: Column) -> Column:
    """Build a struct with its fields sorted by name."""
    return F.struct(*(members[key].alias(key) for key in sorted(members)))


def canonical_json(**members: Column) -> Column:
    """Serialize to canonical JSON. Nested objects must come from ``json_object`` or maps with sorted keys."""
    return F.to_json(json_object(**members), {"ignoreNullFields": "true"})
