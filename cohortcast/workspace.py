"""Input, state and output locations for a job."""

from copy import copy
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cohortcast.operators.commands import CommandTable
from cohortcast.operators.logs import MAIN_STAGE
from cohortcast.operators.profiles import marketplace_profiles
from cohortcast.session import configure_session
from cohortcast.sources.delivery_files import (
    read_dataset_files,
    read_subscription_files,
)
from cohortcast.sources.filesystem import FileSystem
from cohortcast.sources.inbox import Inbox
from cohortcast.sources.layouts import TableLayout
from cohortcast.sources.raw_files import FileRows
from cohortcast.sources.schemas import SCHEMAS, STATE_KEYS
from cohortcast.sources.state import TableFilter, StateStore

# Trial runs use a fixed clock so that their results are reproducible.
TRIAL_RUN_TIME = datetime(2025, 4, 1, tzinfo=UTC)

# Maps each input table to the worker telemetry output that is unioned with it.
TELEMETRY_TABLES = {"service_logs": "worker_logs", "metric_points": "queue_metrics"}


class Workspace:
    """The input, state and output directories of one deployment.

    ``data_dir`` is read-only and holds one ``<table>.parquet`` file or directory per input table.
    Changes to commands, queue, settings and profiles are stored in ``state_dir`` and overlaid on the
    input. Payloads, alerts and rejects go to ``output_dir``. ``state_dir`` defaults to a new directory on
    shared scratch storage, and ``output_dir`` to one inside the state directory. ``stage``
    identifies the deployment in logs and metrics, and ``run_time`` overrides the wall clock.

    ``subscription_dir`` and ``dataset_dir`` point to the sellers' raw files (see
    ``sources.delivery_files``), which are read instead of the ``delivery_lines`` and ``dataset_rows`` tables.
    Tables in ``layout_dir`` (see ``sources.layouts``) take precedence over those in ``data_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *,
        state_dir: str | None = None,
        output_dir: str | None = None,
        subscription_dir: str | None = None,
        dataset_dir: str | None = None,
        layout_dir: str | None = None,
        stage: str = MAIN_STAGE,
        run_time: datetime | None = None,
    ):
        self.spark = configure_session(spark)
        self.data_dir = str(data_dir).rstrip("/")
        self.stage = stage
        self.subscription_dir = subscription_dir
        self.dataset_dir = dataset_dir
        self.layout = layout_dir and TableLayout(spark, str(layout_dir))
        self._run_time = run_time
        self._files = FileSystem(spark)
        if not self._files.exists(self.data_dir):
            raise FileNotFoundError(self.data_dir)
        self.store = StateStore(
            spark,
            state_dir and str(state_dir),
            output_dir and str(output_dir),
            self._seed,
        )

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source: "Source",
        stage: str | None = None,
        run_time: datetime | None = None,
    ) -> "Workspace":
        """Copy a workspace, or create a trial one with fresh state from a data directory, and apply any overrides."""
        workspace = (
            copy(source)
            if isinstance(source, Workspace)
            else cls(spark, source, run_time=TRIAL_RUN_TIME)
        )
        workspace.stage, workspace._run_time = (
            stage or workspace.stage,
            run_time or workspace._run_time,
        )
        return workspace

    def now(self) -> datetime:
        return self._run_time or datetime.now(UTC)

    @property
    def inbox(self) -> Inbox:
        return Inbox(self.spark, self.store.state_dir)

    def input(self, name: str) -> DataFrame:
        """Read an input table without applying state changes. A missing state table is read as empty."""
        if self.layout and self.layout.has(name):
            return self.layout.read(name)
        if name in STATE_KEYS and not self._files.exists(self._path(name)):
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def table(self, name: str) -> DataFrame | None:
        """Return a table's current contents, or None for a state table that no job has created yet.

        The queue holds every job from the input or from this deployment that has no result. Logs and metric
        points include the worker's own telemetry. Command statuses are serialized as JSON; use
        ``commands`` to avoid that.
        """
        if name == "delivery_commands":
            return self.commands().rendered()
        if name == "job_queue":
            return self.queue()
        if name in STATE_KEYS:
            return self.store.table(name)
        input_df = self.input(name)
        if name in TELEMETRY_TABLES and self.store.has(TELEMETRY_TABLES[name]):
            return input_df.unionByName(
                self.store.output(TELEMETRY_TABLES[name]).select(*input_df.columns)
            )
        return input_df

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def queue(self, job_filter: TableFilter | None = None) -> DataFrame:
        """Return the jobs that have no result, optionally filtered by id with ``job_filter``."""
        with self.store.lock:
            jobs, results = (
                self.store.table(name, only=job_filter)
                for name in ("job_queue", "job_results")
            )
        return (
            jobs if results is None else jobs.join(results, "job_id", "left_anti")
        ).drop("input_id")

    def commands(self) -> CommandTable:
        with self.store.lock:
            table_names = ("delivery_commands", "command_files", "job_results")
            return CommandTable(
                *(self.store.table(name, versioned=True) for name in table_names)
            )

    def subscription_files(self, requested_files: DataFrame | None = None) -> FileRows:
        """Read subscription file lines. When reading a directory, only ``requested_files`` are opened."""
        if self.subscription_dir:
            return read_subscription_files(
                self.spark, str(self.subscription_dir), requested_files
            )
        return self._content("delivery_lines", requested_files)

    def dataset_files(self, requested_files: DataFrame | None = None) -> FileRows:
        """Read dataset file records. When reading a directory, only ``requested_files`` are opened."""
        if self.dataset_dir:
            return read_dataset_files(
                self.spark, str(self.dataset_dir), requested_files
            )
        return self._content("dataset_rows", requested_files)

    def _content(self, name: str, requested_files: DataFrame | None) -> FileRows:
        has_layout = self.layout and self.layout.has(name)
        return FileRows(
            self.layout.read(name, requested_files) if has_layout else self.table(name),
            None,
        )

    def all_lines(self) -> DataFrame:
        """Read the lines of all subscription files, appending read failures to ``unreadable_files``."""
        return self._reported(self.subscription_files())

    def all_records(self) -> DataFrame:
        """Read the records of all dataset files, appending read failures to ``unreadable_files``."""
        return self._reported(self.dataset_files())

    def _reported(self, files: FileRows) -> DataFrame:
        if files.failures is not None and not files.failures.isEmpty():
            self.store.append(
                "unreadable_files", files.failures.select("file", "failure")
            )
        return files.rows

    def stream(self, name: str, files_per_increment: int | None = None) -> DataFrame:
        """Stream a table's existing and new files. Logs and metric points include the worker's own telemetry."""
        # The streaming file source rejects a plain path to a single file, but accepts a glob that matches it.
        input_stream = self._stream(
            f"{self.data_dir}/{{{name}}}.parquet", SCHEMAS[name], files_per_increment
        )
        if name in TELEMETRY_TABLES:
            return input_stream.union(
                self.written(TELEMETRY_TABLES[name], SCHEMAS[name], files_per_increment)
            )
        return input_stream

    def written(
        self, name: str, schema: str, files_per_increment: int | None = None
    ) -> DataFrame:
        """Stream the rows written to a state table or output. Rows may appear before they are committed."""
        return self._stream(
            f"{self.store.home(name)}/*/part-*", schema, files_per_increment
        )

    def _stream(
        self, pattern: str, schema: str, files_per_increment: int | None
    ) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if files_per_increment:
            reader = reader.option("maxFilesPerTrigger", files_per_increment)
        return reader.parquet(pattern)

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _seed(self, name: str) -> DataFrame | None:
        if name == "job_queue":
            return self.input(name).selectExpr("*", "job_id as input_id")
        if name == "marketplace_profiles":
            return marketplace_profiles(self.input("api_objects"))
        return self.input(name) if name in SCHEMAS else None


Source = str | Workspace
