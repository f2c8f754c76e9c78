"""Jobs are idempotent: rerunning on unchanged input writes no duplicate rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from cohortcast import Workspace
from cohortcast.cli import jobs
from cohortcast.workspace import TELEMETRY_TABLES, TRIAL_RUN_TIME

# Excludes streaming jobs, which are tested separately, and retry jobs, which repeat work by design.
WRITERS = """
    worker_end_to_end historical_backfill event_decode audience_creation_plan command_decode line_validation
    subscription_members dataset_members dataset_json_export audience_members audience_new_members
    audience_regrouped_batches log_records access_requests heartbeat_alarm api_error_alarm
    queue_monitor_notifications profile_create company_disconnect profile_lifecycle
""".split()


@pytest.fixture(scope="module")
def sizes(request, spark, sample_dir, tmp_path_factory):
    def run_twice(name: str, state_dir: Path) -> list[dict[str, int]]:
        row_counts = []
        for day in range(2):
            workspace = Workspace(
                spark,
                sample_dir,
                state_dir=state_dir,
                run_time=TRIAL_RUN_TIME + timedelta(day),
            )
            jobs()[name](spark, workspace)
            outputs = {path.name for path in (state_dir / "output").iterdir()} - set(
                TELEMETRY_TABLES.values()
            )
            row_counts.append(
                {output: workspace.store.output(output).count() for output in outputs}
            )
        return row_counts

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_twice, name, tmp_path_factory.mktemp(name))
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WRITERS)
def test_rerun_adds_no_rows(sizes, name):
    first_counts, second_counts = sizes[name].result()
    assert any(first_counts.values()) and second_counts == first_counts
