"""Optimizer barriers that prevent Catalyst from re-evaluating expensive expressions.

Catalyst inlines a projected expression into every predicate it pushes down, and infers filters from
one side of a join to the other. Neither optimization crosses a generator, so exploding a single-element
array acts as a barrier without changing any rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that downstream filters and joins reuse instead of recomputing."""
    return df.withColumn(name, F.explode(F.array(expr)))


def with_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, blocking predicate pushdown into ``df`` and filter inference from it."""
    return df.selectExpr("inline(array(struct(*)))")
