"""Test that log streams deduplicate records with bounded state."""

from cohortcast.streaming import first_copies
from cohortcast.streaming.monitors import error_log_alerts
from tests.support import at, log, rows, count_scanned_rows

HOURS = 6


def errors(hour: int) -> list[dict]:
    return [
        log(minute, at(minutes=minute), level="ERROR")
        for minute in range(60 * hour, 60 * hour + 60)
    ]


def test_state_is_bounded_and_late_duplicate_lookup_scans_only_its_event_hour(
    spark, deployment, monkeypatch
):
    for hour in range(HOURS):
        deployment.add(
            "service_logs",
            *errors(hour),
            *errors(hour),
            *errors(max(hour - 1, 0))[-10:]
        )
    assert deployment.run(error_log_alerts, files_per_increment=1).count() == 60 * HOURS
    checkpoint = str(deployment.folder / "state" / "checkpoints" / "error_alerts")
    state_row_counts = [
        spark.read.load(checkpoint, "statestore", batchId=batch_id).count()
        for batch_id in (2, HOURS, HOURS + 1)
    ]
    assert state_row_counts == [75, 75, 15]

    scanned_row_counts = []
    original_lookup = first_copies._unseen
    monkeypatch.setattr(
        first_copies,
        "_unseen",
        lambda *args: scanned_row_counts.append(
            count_lookup_rows(original_lookup(*args))
        )
        or original_lookup(*args),
    )

    def count_lookup_rows(lookup_df) -> int:
        return count_scanned_rows(lookup_df, first_copies.DEDUPLICATED_LINES)

    new_late_record = log(-1, at(minutes=61), level="ERROR")
    deployment.add(
        "service_logs",
        errors(1)[0],
        new_late_record,
        new_late_record,
        errors(HOURS - 1)[-1],
    )
    deployment.run(error_log_alerts)
    deployment.add("service_logs", new_late_record)
    assert rows(deployment.run(error_log_alerts), "log_id") == [
        (log_id,) for log_id in range(-1, 60 * HOURS)
    ]
    assert scanned_row_counts == [60, 61]
