"""Scan and shuffle behavior of small incremental lookups against large tables."""

import pytest

from cohortcast.operators.delivery import build_job_payloads
from cohortcast.operators.lookups import build_key_filter
from cohortcast.operators.members import SUBSCRIPTION
from cohortcast.plans.delivery import load_delivery_inputs
from cohortcast.plans.queue import validate_queue
from tests.support import (
    make_command,
    delivery_event,
    device_line,
    job,
    plan_nodes,
    rows,
    sum_scan_metric,
)


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_partition_pruning_scans_only_requested_revisions(spark, deployment, tmp_path):
    # The last revision is an outlier, so a range filter cannot prune the partitions between the others.
    revisions = [*range(0, 45, 5), 10**9]
    deployment.add_customer()
    deployment.add(
        "delivery_commands",
        *(make_command(delivery_event(revision), {}) for revision in revisions),
    )
    deployment.add(
        "job_queue",
        *(job(job_id, revision, "a") for job_id, revision in enumerate(revisions)),
    )
    workspace = deployment.open(layout_dir=tmp_path / "layout")
    lines_df = spark.range(150).selectExpr(
        "if(id < 147, id div 3, 1000000000) as event_revision",
        "'a' as file_name",
        "id as line_no",
    )
    workspace.layout.append(
        "delivery_lines", lines_df.selectExpr("*", f"'{device_line('x')}' as line")
    )
    payloads = build_job_payloads(
        *load_delivery_inputs(workspace, validate_queue(workspace), [SUBSCRIPTION])
    )
    assert sorted(
        (row.event_revision, row.member_count) for row in payloads.collect()
    ) == [(n, 3) for n in revisions]
    assert sum_scan_metric(payloads, "delivery_lines", "numPartitions") == 10


@pytest.mark.parametrize("wanted", [2, 1000])
def test_lookup_prunes_buckets_without_shuffling_stored_rows(
    spark, deployment, tmp_path, no_broadcasts, wanted
):
    workspace = deployment.open(layout_dir=tmp_path / "it's laid out")
    history = spark.range(5000).selectExpr(
        *(
            "id as event_revision",
            "'p' as payload",
            "string(id) as settings_id",
            "'s' as status",
        ),
        *(
            "'old' as audience_id",
            "timestamp_seconds(0) as created_at",
            "timestamp_seconds(0) as updated_at",
        ),
    )
    for table, key in (
        ("delivery_commands", "event_revision"),
        ("delivery_settings", "settings_id"),
    ):
        workspace.layout.append(table, history, buckets=16)
        keys = history.filter(f"event_revision % {5000 // wanted} = 1").select(key)
        result_df = workspace.store.table(table, only=build_key_filter(keys))
        assert sorted(row[key] for row in result_df.collect()) == [
            value for (value,) in rows(keys)
        ]
        shuffle_schemas = [
            node.schema().toString()
            for node in plan_nodes(result_df)
            if node.nodeName() == "Exchange"
        ]
        assert not any("created_at" in schema for schema in shuffle_schemas)
        if wanted == 2:
            (scan,) = (
                node
                for node in plan_nodes(result_df)
                if node.nodeName().startswith("Scan")
            )
            assert scan.optionalBucketSet().get().cardinality() <= 2
            assert sum_scan_metric(result_df, table, "numOutputRows") < 1000

    updates_df = (
        history.filter("event_revision = 1")
        .replace("old", "new")
        .select(*result_df.columns)
    )
    workspace.store.commit(upsert={table: updates_df})
    current_rows = rows(
        workspace.store.table(table, only=build_key_filter(keys)), "audience_id"
    )
    assert current_rows == [("new",), *[("old",)] * (wanted - 1)]


def test_long_history_has_bounded_file_count_and_complete_lookups(
    spark, deployment, tmp_path, no_broadcasts
):
    workspace = deployment.open(layout_dir=tmp_path / "layout")
    history = spark.range(600).selectExpr(
        "id * 256 as event_revision", "'a' as file_name", "0L as line_no", "'1' line"
    )
    workspace.layout.append("delivery_lines", history)
    assert len(list((tmp_path / "layout").rglob("*.parquet"))) <= 256
    for count in (0, 2, 300):
        requested_df = history.filter(f"event_revision < {count * 256}")
        result_df = workspace.subscription_files(requested_df).rows
        assert set(result_df.collect()) >= set(requested_df.collect())
        assert sum_scan_metric(result_df, "delivery_lines", "numFiles") <= min(
            count, 200
        )
