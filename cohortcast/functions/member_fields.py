"""The ten fields the ad platform uses to match a person.

A member has two representations with the same column names. The *plaintext* form holds normalized values
and is used for shuffles because it is much smaller. The *hashed* form is used for writes and uploads.
Two members are equal in one form if and only if they are equal in the other.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Member fields and their header codes, in the order that the platform expects.
FIELD_CODES = {
    "birth_day": "DOBD",
    "birth_month": "DOBM",
    "birth_year": "DOBY",
    "country": "COUNTRY",
    "email": "EMAIL",
    "first_name": "FN",
    "first_name_initial": "FI",
    "gender": "GEN",
    "last_name": "LN",
    "maid": "MADID",
}
FIELDS = list(FIELD_CODES)
# Sent as is: emails are already hashed, and the platform accepts device IDs unhashed.
IDENTIFIER_FIELDS = ["email", "maid"]

# SQL that extracts the hashed email or mobile advertising ID from each source field, in priority order.
_IDENTIFIER_SOURCES = {
    "email": {
        "unique_id": "if(unique_id.type = 'sha256_email', unique_id.value, null)",
        "hashed_email": "if(hashed_email.type = 'sha256_email', hashed_email.value, null)",
        "sha256_hashed_email": "sha256_hashed_email.value",
    },
    "maid": {
        "unique_id": "if(unique_id.type is null or unique_id.type in ('adid', 'idfa'), unique_id.value, null)",
        "mobile_id_unique_identifier": "mobile_id_unique_identifier.value",
        "android_advertising_id": "android_advertising_id.value",
        "apple_idfa": "apple_idfa.value",
    },
}


def plaintext_fields(birth_date_col: str, birth_year_col: str) -> list[Column]:
    """Derive the plaintext member columns from the record columns.

    The arguments name a date column and an integer column. The year is a fallback for null dates.
    """
    given_name = _unicode_lower_sql("person_name.given_name")
    # The initial is one UTF-16 code unit, and a lone surrogate is encoded as a question mark.
    first_char_bytes = "octet_length(left(person_name.given_name, 1))"
    initial = f"case {first_char_bytes} when 0 then null when 4 then '?' else left({given_name}, 1) end"
    field_exprs = {
        "birth_day": f"lpad(string(day({birth_date_col})), 2, '0')",
        "birth_month": f"lpad(string(month({birth_date_col})), 2, '0')",
        "birth_year": f"string(coalesce(year({birth_date_col}), {birth_year_col}))",
        "country": _unicode_lower_sql("iso_3166_1_country"),
        "first_name": given_name,
        "first_name_initial": initial,
        "gender": "case hl7_gender.gender when 'male' then 'm' when 'female' then 'f' end",
        "last_name": _unicode_lower_sql("person_name.family_name"),
        **{
            field: f"coalesce({', '.join(sources.values())})"
            for field, sources in _IDENTIFIER_SOURCES.items()
        },
    }
    return [F.expr(f"{field_exprs[name]} as {name}") for name in FIELDS]


def _unicode_lower_sql(expr: str) -> str:
    # Use the root collation to stay locale-independent: a Turkish locale lowercases I differently.
    return f"string(binary(lower(collate({expr}, 'UNICODE'))))"


def resolve_identifier_source(field: str) -> Column:
    """Return the name of the record field that supplies the member's ``email`` or ``maid``."""
    cases = " ".join(
        f"when {expr} is not null then '{source}'"
        for source, expr in _IDENTIFIER_SOURCES[field].items()
    )
    return F.expr(f"case {cases} end as {field}_source")


def _hash_field_sql(name: str, expr: str) -> str:
    return expr if name in IDENTIFIER_FIELDS else f"sha2({expr}, 256)"


def hashed_fields(*names: str) -> list[Column]:
    """Return the hashed form of the named plaintext columns, defaulting to all ten."""
    return [
        F.expr(f"{_hash_field_sql(name, name)} as {name}") for name in names or FIELDS
    ]


def field_mask() -> Column:
    """Return a bitmask of the non-null member fields, or 0 if all are null. Combine masks with ``bit_or``."""
    return F.expr(
        " + ".join(
            f"if({name} is null, 0, {1 << bit})" for bit, name in enumerate(FIELDS)
        )
    )


def _apply_field_mask_sql(mask_col: str, exprs: list[str]) -> str:
    """Build SQL for the ten field values, each null unless its bit is set in ``mask_col``."""
    return ", ".join(
        f"if(({mask_col} & {1 << bit}) != 0, {expr}, null)"
        for bit, expr in enumerate(exprs)
    )


def header_codes(mask_col: str) -> Column:
    """Return an array of header codes for the fields set in ``mask_col``."""
    return F.expr(
        f"array_compact(array({_apply_field_mask_sql(mask_col, [repr(code) for code in FIELD_CODES.values()])}))"
    )


def schema_codes(mask_col: str) -> Column:
    """Return comma-separated header codes for the fields set in ``mask_col``."""
    return F.expr(
        f"concat_ws(',', {_apply_field_mask_sql(mask_col, [repr(code) for code in FIELD_CODES.values()])}) as schema_codes"
    )


def _upload_values_sql(member_col: str, mask_col: str) -> str:
    return _apply_field_mask_sql(
        mask_col,
        [
            f"coalesce({_hash_field_sql(name, f'{member_col}.{name}')}, '')"
            for name in FIELDS
        ],
    )


def upload_rows(members_col: str, mask_col: str) -> Column:
    """Map an array of plaintext members to their hashed fields in ``mask_col``, with empty strings for nulls."""
    return F.expr(
        f"transform({members_col}, member -> array_compact(array({_upload_values_sql('member', mask_col)})))"
    )


def format_upload_row(member_col: str, mask_col: str) -> Column:
    """Format one plaintext member as a hashed, comma-separated upload row."""
    return F.expr(f"concat_ws(',', {_upload_values_sql(member_col, mask_col)})")
