"""Helpers for row-level column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it once. Columns with the same names are replaced."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, F.explode(F.array(struct)))
    field_names = struct_df.schema[temp_col].dataType.fieldNames()
    return struct_df.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
