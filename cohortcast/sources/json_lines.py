"""Serialize typed dataset records as flat JSON lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.sources.schemas import RECORD_FIELDS, RECORD_ORIGIN

_ORIGIN_PREFIX_PATTERN = r'(?s)\A\{.*?,"row_no":-?\d+'
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def export_line() -> Column:
    """Serialize a dataset row as a flat JSON object that starts with its source file and row number.

    Record readers ignore these four origin fields. They preserve row identity and order when multiple
    source files share an output file, or when one source file spans several.
    """
    return F.to_json(F.struct(*RECORD_ORIGIN, *RECORD_FIELDS), _JSON_OPTIONS)


def split_export_lines(exported_df: DataFrame) -> DataFrame:
    """Split each exported ``line`` into its origin columns and a ``line`` containing only the record fields."""
    origin_json = F.concat(
        F.regexp_extract("line", _ORIGIN_PREFIX_PATTERN, 0), F.lit("}")
    )
    origin_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RECORD_ORIGIN.items()
    )
    record_json = F.regexp_replace("line", f"{_ORIGIN_PREFIX_PATTERN},?", "{").alias(
        "line"
    )
    return exported_df.select(
        F.inline(F.array(F.from_json(origin_json, origin_schema))), record_json
    )
