"""Column helpers for rule evaluation and count aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: dict[str, Column], otherwise: str | None = None) -> Column:
    """Return the name of the first rule whose condition is true."""
    (name, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, name)
    for name, condition in remaining_rules:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def is_true(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def fill_null_counts(*names: str) -> list[Column]:
    """Replace nulls with 0 in the named count columns, typically after a left join."""
    return [F.coalesce(name, F.lit(0)).alias(name) for name in names]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name and returning 0 for empty or all-null input."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]
