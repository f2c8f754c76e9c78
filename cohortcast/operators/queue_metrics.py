"""Job queue size metrics: in total, per subscription and per connection."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.barriers import evaluate_once
from cohortcast.functions.strict_json import Json, parse_json
from cohortcast.operators.events import SNAPSHOT_APPENDED, SUBSCRIPTION_DELIVERY
from cohortcast.operators.skew import with_global_row_number

TOTAL_METRIC = "QueueSize"
SUBSCRIPTION_METRIC = "LegacyDeliveryQueueSize"
CONNECTION_METRIC = "DeliveryQueueSize"
# Payload type -> metric name, dimension name, and the payload field that holds the dimension's value.
_BREAKDOWNS = {
    SUBSCRIPTION_DELIVERY: (SUBSCRIPTION_METRIC, "SubscriptionId", "subscriptionId"),
    SNAPSHOT_APPENDED: (CONNECTION_METRIC, "ConnectionId", "connection_id"),
}
# Maximum number of metric rows that the monitoring service accepts per call.
EXPORT_GROUP_SIZE = 1000


def _breakdown(event: Json) -> Column:
    """Return the metric and the subscription or connection under which a command's jobs are counted, if any."""
    branches = []
    for payload_type, (name, _, field) in _BREAKDOWNS.items():
        metric = F.struct(
            F.lit(name).alias("metric_name"),
            event["payload"][field].string().alias("target"),
        )
        branches.append(F.when(event["payload_type"].string() == payload_type, metric))
    return F.coalesce(*branches)


def with_revision(queue: DataFrame) -> DataFrame:
    """Extract each job's ``event_revision``. No other field is validated, so that metrics still work on bad data."""
    jobs, job = parse_json(queue, "payload")
    return evaluate_once(
        jobs, "event_revision", job["event_revision"].integer()
    ).select("job_id", "event_revision")


def resolve_revision_metrics(revisions: DataFrame, commands: DataFrame) -> DataFrame:
    """Add ``metric_name`` and ``target`` to distinct ``revisions``, dropping those without a breakdown metric."""
    matched_commands = commands.select("event_revision", "payload").join(
        revisions, "event_revision"
    )
    parsed, event = parse_json(matched_commands, "payload")
    resolved = evaluate_once(parsed, "metric", _breakdown(event)).select(
        *revisions.columns, "metric.*"
    )
    return resolved.filter("target is not null")


def aggregate_queue_sizes(
    queue: DataFrame, counted: DataFrame, stage: str
) -> DataFrame:
    """Return the job count and latest job per metric and dimensions. The total is emitted even for an empty queue.

    In both inputs, ``jobs`` is the number of jobs a row represents and ``job_id`` is the latest of them. Rows of
    ``counted`` also have a metric name and target.
    """
    dimension_name = F.coalesce(
        *(
            F.when(F.col("metric_name") == name, label)
            for name, label, _ in _BREAKDOWNS.values()
        )
    )
    dimensions = F.concat_ws(
        ",", F.concat(dimension_name, F.lit(":"), "target"), F.lit(f"Stage:{stage}")
    ).alias("dimensions")
    breakdowns = counted.groupBy("metric_name", "target").agg(
        F.sum("jobs").cast("double").alias("metric_value"),
        F.max("job_id").alias("newest_job_id"),
    )
    total = queue.select(
        F.lit(TOTAL_METRIC),
        F.lit(None),
        F.zeroifnull(F.sum("jobs")).cast("double"),
        F.max("job_id"),
    )
    return breakdowns.union(total).select(
        "metric_name", dimensions, "metric_value", "newest_job_id", "target"
    )


def queue_sizes(queue: DataFrame, commands: DataFrame, stage: str) -> DataFrame:
    """Run ``aggregate_queue_sizes`` on a full queue. Jobs are pre-aggregated by revision, so each command is parsed once."""
    aggregations = [F.count("*").alias("jobs"), F.max("job_id").alias("job_id")]
    per_revision = with_revision(queue).groupBy("event_revision").agg(*aggregations)
    return aggregate_queue_sizes(
        queue.withColumn("jobs", F.lit(1)),
        resolve_revision_metrics(per_revision, commands),
        stage,
    )


def signed_moves(queued: DataFrame, counted: DataFrame | None) -> DataFrame:
    """Return job deltas: ``sign`` is 1 for jobs that are ``queued`` but not ``counted``, and -1 for dequeued jobs.

    Both inputs must be filtered to the same job ids. A job yields no delta if it is reported a second time, or if
    it was enqueued and dequeued before being counted.
    """
    deltas = with_revision(queued).withColumn("sign", F.lit(1))
    if counted is not None:
        deltas = deltas.unionByName(
            counted.filter("sign > 0").withColumn("sign", F.lit(-1))
        )
    return (
        deltas.groupBy("job_id", "event_revision")
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def apply_revision_deltas(revisions: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Apply signed deltas to the ``jobs`` count of each revision, including null, and drop revisions with no jobs left.

    Each row has its ``metric``, if known, and bounds on its job ids: ``oldest`` and ``job_id``. A maximum cannot be
    updated incrementally on deletes, so a row is flagged ``loose`` if its latest job was dequeued before an older one.
    """
    rows = deltas.selectExpr(
        *(
            "event_revision",
            "sign as jobs",
            "job_id as oldest",
            "job_id",
            "if(sign < 0, job_id, null) as gone",
        ),
        "cast(null as struct<metric_name: string, target: string>) as metric",
    )
    rows = (
        rows
        if revisions is None
        else rows.unionByName(revisions, allowMissingColumns=True)
    )
    aggregations = [
        "sum(jobs) as jobs",
        "min(oldest) as oldest",
        "max(job_id) as job_id",
        "max(metric) as metric",
    ]
    is_max_stale = "max(gone) <=> max(job_id) as loose"
    return (
        rows.groupBy("event_revision")
        .agg(*map(F.expr, [*aggregations, is_max_stale]))
        .filter("jobs > 0")
    )


def with_latest_jobs(revisions: DataFrame, counted: DataFrame) -> DataFrame:
    """Recompute the latest job of each ``loose`` row of ``apply_revision_deltas`` from the jobs still ``counted``."""
    latest_jobs = (
        counted.filter("sign > 0")
        .groupBy("event_revision")
        .agg(F.max("job_id"))
        .toDF("revision", "newest")
    )
    joined = revisions.join(
        latest_jobs,
        F.col("loose") & F.col("revision").eqNullSafe(F.col("event_revision")),
        "left",
    )
    return joined.withColumn("job_id", F.coalesce("newest", "job_id")).select(
        *revisions.columns
    )


def with_metrics(revisions: DataFrame, commands: DataFrame) -> DataFrame:
    """Fill in the ``metric`` of the revisions that lack one, from their ``commands``."""
    resolved = resolve_revision_metrics(
        revisions.filter("metric is null").select("event_revision"), commands
    )
    resolved = resolved.select(
        "event_revision", F.struct("metric_name", "target").alias("found")
    )
    return (
        revisions.join(resolved, "event_revision", "left")
        .withColumn("metric", F.nvl("metric", "found"))
        .drop("found")
    )


def aggregate_revision_sizes(revisions: DataFrame, stage: str) -> DataFrame:
    """Run ``aggregate_queue_sizes`` on the output of ``with_metrics``."""
    return aggregate_queue_sizes(
        revisions, revisions.filter("metric is not null").select("*", "metric.*"), stage
    )


def build_export_rows(sizes: DataFrame, stage: str, now: datetime) -> DataFrame:
    """Convert queue sizes to metric points with a common timestamp and assign them to export groups."""
    return with_global_row_number(
        sizes, "number", ["metric_name", "dimensions"]
    ).select(
        "metric_name",
        "dimensions",
        "metric_value",
        F.lit("Count").alias("unit"),
        F.lit(now).alias("ts"),
        F.expr(f"(number - 1) div {EXPORT_GROUP_SIZE}").alias("export_group"),
        F.lit(stage).alias("stage"),
        F.when(F.col("metric_name") == SUBSCRIPTION_METRIC, F.col("target")).alias(
            "subscription_id"
        ),
        F.when(F.col("metric_name") == CONNECTION_METRIC, F.col("target")).alias(
            "connection_id"
        ),
        F.lit(now).alias("ingested_at"),
    )
