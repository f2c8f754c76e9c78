"""Commit worker log entries atomically with the state changes they describe."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.telemetry import build_log_rows
from cohortcast.sources.scratch import observed
from cohortcast.sources.state import RowsByTable
from cohortcast.workspace import TELEMETRY_TABLES, Workspace

WORKER_LOGS = TELEMETRY_TABLES["service_logs"]

_NEXT_LOG_ID = "next_log_id"
# Start well above the log shipper's id range to avoid collisions, since the monitors read the union of both logs.
_FIRST_LOG_ID = 2**62


def next_log_id(workspace: Workspace) -> int:
    return workspace.store.cursor(_NEXT_LOG_ID) or _FIRST_LOG_ID


def commit_with_logs(
    workspace: Workspace,
    entries: DataFrame,
    *,
    upsert: RowsByTable | None = None,
    append: RowsByTable | None = None,
    cursors: Mapping[str, int] | None = None,
) -> dict[str, DataFrame]:
    """Commit the given changes together with ``entries``, which are appended to ``worker_logs`` with unique ids."""
    with workspace.store.lock:
        first_id = next_log_id(workspace)
        log_rows, observation = observed(
            build_log_rows(entries, workspace.stage, workspace.now(), first_id),
            last=F.max("log_id"),
        )
        return workspace.store.commit(
            upsert=upsert,
            append={**(append or {}), WORKER_LOGS: log_rows},
            cursors={
                **(cursors or {}),
                _NEXT_LOG_ID: lambda: (observation.get["last"] or first_id) + 1,
            },
        )
