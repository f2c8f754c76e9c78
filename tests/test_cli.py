import inspect

import pyarrow.parquet as pq

from cohortcast.cli import build_parser, jobs, main
from tests.support import START, job


def test_every_job_has_a_docstring():
    assert len(jobs()) > 90
    assert all(inspect.getdoc(job_fn) for job_fn in jobs().values())


def test_keyword_arguments_become_typed_options():
    args = build_parser().parse_args(
        ["retry_whole_deliveries", "data", "--revisions", "1", "2", "--file-name", "a"]
    )
    assert (args.job, args.revisions, args.file_name) == (
        jobs()["retry_whole_deliveries"],
        [1, 2],
        "a",
    )


def test_main_runs_job_with_directories_and_options(deployment, tmp_path):
    deployment.add("job_queue", job(1, 1, "a"))
    dir_args = [
        f"--{name}-dir={tmp_path / name}" for name in ("state", "output", "result")
    ]
    main(
        [
            "queue_metrics_export",
            str(deployment.data_dir),
            *dir_args,
            "--stage=dev",
            "--timestamp=2025-03-03T00:00",
        ]
    )
    for output_path in (tmp_path / "result", tmp_path / "output" / "queue_metrics"):
        (row,) = pq.read_table(output_path).to_pylist()
        assert (row["dimensions"], row["metric_value"], row["ts"]) == (
            "Stage:dev",
            1,
            START,
        )
