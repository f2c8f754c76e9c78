"""Run any job from the command line. A job's keyword arguments are its options."""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import UnionType

from cohortcast import plans, streaming
from cohortcast.operators.platform import Transport
from cohortcast.session import build_session
from cohortcast.sources.database import StateDatabase
from cohortcast.sources.scratch import scratch_scope
from cohortcast.workspace import Workspace


def _instant(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=UTC)


_OPTION_TYPES = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": _instant, "metavar": "ISO_TIME"},
    Sequence[int]: {"type": int, "nargs": "*"},
    Sequence[str]: {"nargs": "*"},
    Transport: {"type": pkgutil.resolve_name, "metavar": "MODULE:OBJECT"},
    StateDatabase: {"metavar": "JDBC_URL"},
}

_DIRECTORY_OPTIONS = {
    "state_dir": "state of the deployment; without it the job is a trial run on fresh state",
    "output_dir": "where outputs are written; by default inside the state folder",
    "subscription_dir": "JSON-lines files to read instead of the table delivery_lines",
    "dataset_dir": "Parquet files to read instead of the table dataset_rows",
    "layout_dir": "partitioned and bucketed tables to read instead of those of the same names",
}


def jobs() -> dict[str, Callable]:
    """Discover the public functions in ``plans`` and ``streaming`` that take ``spark`` and ``source`` first."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(info.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "source"]:
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        param_type = parameter.annotation
        param_type = (
            typing.get_args(param_type)[0]
            if isinstance(param_type, UnionType)
            else param_type
        )
        if param_type in _OPTION_TYPES:
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
                **_OPTION_TYPES[param_type],
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortcast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", help="folder with one <table>.parquet per input table"
        )
        for option, help_text in _DIRECTORY_OPTIONS.items():
            command.add_argument(f"--{option.replace('_', '-')}", help=help_text)
        command.add_argument(
            "--result-dir",
            help="new folder for the result as Parquet; by default its head is shown",
        )
        _add_job_options(command, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    spark = build_session()
    workspace = Workspace(
        spark,
        options.pop("data_dir"),
        **{name: options.pop(name) for name in _DIRECTORY_OPTIONS},
    )
    if "database" in options:
        options["database"] = StateDatabase(spark, options["database"])
    with scratch_scope(spark):
        result_df = job(spark, workspace, **options)
        if result_dir:
            result_df.write.parquet(result_dir)
        else:
            result_df.show(truncate=60)
