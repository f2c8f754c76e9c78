"""Look up a micro-batch's small set of keys in tables that hold a deployment's full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cohortcast.operators.delivery import build_key_range_filter
from cohortcast.sources.scratch import materialize_with_metrics
from cohortcast.sources.state import TableFilter

# Maximum number of keys to inline in an IN predicate.
MAX_IN_LIST_KEYS = 256


def build_key_filter(keys: DataFrame) -> TableFilter:
    """Return a function that filters a table by ``keys``, a single-column DataFrame that is evaluated eagerly.

    A small key set becomes an IN predicate, which prunes buckets and row groups without a shuffle. A larger set is
    materialized and semi-joined, and integer keys also limit the scan to their ranges. Both return the same rows.
    """
    (field,), distinct_keys = keys.schema.fields, keys.dropna().distinct()
    key_values = [
        key
        for (key,) in distinct_keys.orderBy(field.name)
        .limit(MAX_IN_LIST_KEYS + 1)
        .collect()
    ]
    if len(key_values) <= MAX_IN_LIST_KEYS:
        in_filter = F.col(field.name).isin(key_values)
        return lambda table: table.filter(in_filter)
    materialized_keys, bounds = materialize_with_metrics(
        distinct_keys, low=F.min(field.name), high=F.max(field.name)
    )
    range_filter = (
        build_key_range_filter(materialized_keys, field.name, **bounds)
        if field.dataType == LongType()
        else F.lit(True)
    )
    return (
        lambda table: table.filter(range_filter)
        .join(materialized_keys, field.name, "left_semi")
        .select(*table.columns)
    )
