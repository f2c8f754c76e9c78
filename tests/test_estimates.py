"""Validate sketch estimates and the failure model against exact results."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from cohortcast import Workspace
from cohortcast.operators import overlap
from cohortcast.plans import audiences
from cohortcast.plans.reports import delivery_failure_model, delivery_latency_quantiles
from tests.support import (
    make_command,
    delivery_event,
    device_line,
    lines,
    rows,
    settings,
    sha,
    sql_result,
    uid,
)


def add_audiences(deployment, members_by_audience: dict[str, list]) -> None:
    """Add one delivery per audience, with a synthetic email hash for each member."""
    deployment.add(
        "delivery_settings", *(settings(name, name) for name in members_by_audience)
    )
    deployment.add(
        "delivery_commands",
        *(
            make_command(delivery_event(n), {"f": "pending"}) | {"settings_id": name}
            for n, name in enumerate(members_by_audience)
        ),
    )
    records = []
    for revision, members in enumerate(members_by_audience.values()):
        json_lines = (
            json.dumps({"data": {"sha256_hashed_email": {"value": sha(str(member))}}})
            for member in members
        )
        records += lines(revision, "f", *json_lines)
    deployment.add("delivery_lines", *records)


def test_reach_estimates_are_within_tolerance_for_small_audiences(spark, sample_dir):
    estimates_df = (
        audiences.audience_reach_approx(spark, str(sample_dir))
        .filter("level = 'audience'")
        .drop("level")
    )
    exact = sql_result(sample_dir, "audience_reach").sort_by("audience_id").to_pylist()
    assert rows(estimates_df) == [
        (
            row["audience_id"],
            row["member_count"],
            *(
                pytest.approx(row[f"distinct_{field}s"], 0.05, 3)
                for field in ("email", "maid")
            ),
        )
        for row in exact
    ]


def test_reach_estimates_ignore_duplicates_and_order_and_reuse_stored_sketches(
    deployment,
):
    members = list(range(20_000))
    add_audiences(
        deployment,
        {"once": members, "twice": members[::-1] * 2, "other": range(15_000, 30_000)},
    )
    once, other, twice, total = estimates = rows(
        deployment.run(audiences.audience_reach_approx)
    )
    assert once[2:] == (20_000, pytest.approx(20_000, rel=0.05), 0)
    assert twice[2:] == (40_000, *once[3:])
    assert other[3] == pytest.approx(15_000, rel=0.05)
    assert total == ("total", "", 75_000, pytest.approx(30_000, rel=0.05), 0)

    for file in (deployment.data_dir / "delivery_lines.parquet").iterdir():
        file.unlink()
    assert (
        rows(deployment.run(audiences.audience_reach_approx, refresh=False))
        == estimates
    )

    deployment.add(
        "delivery_commands",
        make_command(delivery_event(9), {"f": "pending"}) | {"settings_id": "once"},
    )
    deployment.add("delivery_lines", *lines(9, "f", device_line(uid(5))))
    merged = rows(deployment.run(audiences.audience_reach_approx, since_revision=9))
    assert merged == [
        ("audience", "once", 20_001, once[3], 1),
        other,
        twice,
        ("total", "", 75_001, total[3], 1),
    ]


def test_overlap_and_similarity_when_one_member_is_in_every_audience(
    deployment, monkeypatch
):
    monkeypatch.setattr(overlap, "_BLOCK", 16)
    members_by_audience = {
        f"a{n:02}": ["everywhere", *range(5 * n, 5 * n + 100)] for n in range(70)
    }
    add_audiences(
        deployment,
        members_by_audience
        | {
            "copy": members_by_audience["a00"] * 2,
            "loner": ["everywhere", "nowhere else"],
        },
    )
    exact = {
        (row["audience_a"], row["audience_b"]): row["jaccard"]
        for row in deployment.check(audiences.audience_overlap).to_pylist()
    }
    assert len(exact) == 72 * 71 // 2

    estimates = {
        (a, b): estimate
        for a, b, estimate in rows(deployment.run(audiences.similar_audiences_approx))
    }
    similar_pairs = [pair for pair, jaccard in exact.items() if jaccard >= 0.7]
    assert estimates["a00", "copy"] == 1
    assert (
        sum(pair in estimates for pair in similar_pairs)
        >= 0.95 * len(similar_pairs)
        > 100
    )
    assert all(
        exact[pair] >= 0.25 and abs(estimate - exact[pair]) <= 0.2
        for pair, estimate in estimates.items()
    )


def assert_frequency_estimates(estimates: dict, values: list) -> None:
    counts, total = Counter(values), len(values)
    assert (
        estimates.keys()
        >= {value for value, count in counts.items() if count > total / 1000}
        != set()
    )
    for value, (estimate, reported_total) in estimates.items():
        assert reported_total == total and counts[value] >= total / 2000 >= abs(
            estimate - counts[value]
        )


def test_finds_frequent_emails_and_maids(spark, sample_dir):
    estimates = rows(audiences.frequent_identifiers_approx(spark, str(sample_dir)))
    exact = sql_result(sample_dir, "record_identifiers")
    for field in ("email", "maid"):
        assert_frequency_estimates(
            {row[1]: row[2:] for row in estimates if row[0] == field},
            exact[field].drop_null().to_pylist(),
        )


def test_finds_frequent_identifiers_when_cardinality_exceeds_sketch_capacity(
    deployment,
):
    members = [*["just above"] * 62, *["rare"] * 20, *range(60_000), *["common"] * 900]
    add_audiences(deployment, {"a": members})
    estimates = rows(deployment.run(audiences.frequent_identifiers_approx))
    assert_frequency_estimates(
        {row[1]: row[2:] for row in estimates}, [sha(str(member)) for member in members]
    )


def test_latency_quantiles_are_observed_values_within_rank_error(spark, sample_dir):
    groups = defaultdict(list)
    for row in (
        sql_result(sample_dir, "delivery_latency")
        .sort_by("latency_seconds")
        .to_pylist()
    ):
        groups[row["payload_type"], row["delivered_at"].date()].append(
            row["latency_seconds"]
        )
    quantile_rows = rows(delivery_latency_quantiles(spark, str(sample_dir)))
    assert [row[:2] for row in quantile_rows] == sorted(groups)
    for payload_type, day, count, *estimates, max_latency in quantile_rows:
        latencies = groups[payload_type, day]
        assert (count, max_latency, estimates) == (
            len(latencies),
            latencies[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(latencies, estimate) + 1,
                bisect_right(latencies, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= count / 100 + 1 for rank in ranks
            )


def test_failure_model_outperforms_token_baseline_on_test_split(
    spark, sample_dir, tmp_path
):
    data_dir = sample_dir.parent / "sf0.1"
    predictions = rows(
        delivery_failure_model(spark, Workspace(spark, data_dir, state_dir=tmp_path))
    )
    tokens = sql_result(
        data_dir, "profile_tokens", "SELECT profile_id FROM result WHERE token_valid"
    )
    valid_profile_ids = set(tokens["profile_id"].to_pylist())
    has_valid_token = {
        row["event_revision"]: row["profile_id"] in valid_profile_ids
        for row in sql_result(data_dir, "sound_commands").to_pylist()
    }
    train_counts = Counter(
        (has_valid_token[revision], label)
        for revision, _, split, label, _ in predictions
        if split == "train"
    )
    baseline = {
        key: (train_counts[key, 1] + 1)
        / (train_counts[key, 0] + train_counts[key, 1] + 2)
        for key in (True, False)
    }
    held_out = [
        (label, p, baseline[has_valid_token[revision]])
        for revision, _, split, label, p in predictions
        if split == "test"
    ]

    def log_loss(column_index: int) -> float:
        return -sum(
            math.log(row[column_index] if row[0] else 1 - row[column_index])
            for row in held_out
        )

    assert len(predictions) == sql_result(data_dir, "command_file_status").num_rows
    assert all(0 < row[-1] < 1 for row in predictions)
    assert len(held_out) >= 200 and log_loss(1) < log_loss(2)


def test_saved_model_scores_new_files_and_training_excludes_test_labels(deployment):
    deployment.add_customer()
    deployment.add(
        "delivery_commands",
        make_command(delivery_event(5), {"a": "failed", "b": "pending"}),
    )
    assert rows(deployment.run(delivery_failure_model)) == [
        (5, "a", "test", 1, 0.5),
        (5, "b", "score", None, 0.5),
    ]
    deployment.add(
        "delivery_commands", make_command(delivery_event(6), {"a": "failed"})
    )
    assert (
        rows(
            deployment.run(delivery_failure_model, retrain=False), "failure_probability"
        )
        == [(0.5,)] * 3
    )
    assert all(
        p > 0.5
        for (p,) in rows(deployment.run(delivery_failure_model), "failure_probability")
    )
