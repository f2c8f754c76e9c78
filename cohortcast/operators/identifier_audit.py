"""Data quality audits of e-mail hashes and device ids, which are sent to the platform without validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.identifiers import is_placeholder, normalize_identifier
from cohortcast.functions.member_fields import IDENTIFIER_FIELDS
from cohortcast.functions.outcomes import sum_columns

# The count error of a frequent-items sketch is at most 3.5 N / slots. This many slots per unit of rarity
# keep the error below half of the frequency threshold.
_SLOTS_PER_RARITY = 10


def identifier_quality(members: DataFrame) -> DataFrame:
    """Count missing, placeholder, usable and malformed values per source (delivery or dataset) and field."""
    field_checks = (
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).isNull().alias("missing"),
            is_placeholder(field).alias("placeholder"),
            normalize_identifier(field).alias("value"),
        )
        for field in IDENTIFIER_FIELDS
    )
    count_conditions = {
        "missing_count": "missing",
        "placeholder_count": "placeholder",
        "usable_count": "value is not null",
        "malformed_count": "not placeholder and value is null",
    }
    return (
        members.select("source", "source_id", F.inline(F.array(*field_checks)))
        .groupBy("source", "source_id", "field")
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.count_distinct("value").alias("distinct_usable"),
        )
    )


def find_frequent_identifiers(members: DataFrame, rarity: int = 1000) -> DataFrame:
    """Find, in a single pass, the values that make up more than 1 / ``rarity`` of their field.

    Only fixed-size sketches are shuffled, and they are merged in two stages so that no task has to read a
    sketch from every other task. There are no false negatives; counts may be too high by half the threshold.
    """
    slots = _SLOTS_PER_RARITY * rarity
    sketches = (
        members.selectExpr(
            "stack(2, 'email', email, 'maid', maid) as (field, identifier)"
        )
        .filter("identifier is not null")
        .withColumn("merger", F.spark_partition_id() % 512)
        .groupBy("field", "merger")
        .agg(
            F.count("*").alias("value_total"),
            F.expr(f"approx_top_k_accumulate(identifier, {slots})").alias("sketch"),
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {slots}), {2 * rarity})"
    )
    return (
        sketches.groupBy("field")
        .agg(*sum_columns("value_total"), top_k.alias("heaviest"))
        .selectExpr(
            "field", "inline(heaviest) as (identifier, approx_count)", "value_total"
        )
        .filter(F.col("approx_count") * rarity > F.col("value_total"))
    )
