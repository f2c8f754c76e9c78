"""Atomic writes of state tables, outputs and cursors on plain Parquet.

A commit writes its rows to new directories and then publishes a small manifest that references them. If a job
fails before publishing, none of its writes are visible to readers or restarts. Data is never moved or overwritten::

    state_dir/manifests/<version>.json
    state_dir/tables/<table>/<id>/*.parquet
    output_dir/<output>/<id>/*.parquet
"""

import json
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.sources.filesystem import FileSystem
from cohortcast.sources.schemas import OUTPUT_KEYS, STATE_KEYS
from cohortcast.sources.scratch import shared_root

# Version of the commit that wrote a state table row; 0 for seed rows from the input.
VERSION_COLUMN = "_version"
# Each upsert writes only its own rows as a new part. A level is compacted once it has this many parts.
PARTS_PER_MERGE = 8
# Maximum directories a manifest lists per output. Older ones are reached through a link to an earlier manifest.
FOLDERS_PER_MANIFEST = 100


class ConcurrentCommitError(RuntimeError):
    """Another process has committed to the same state directory since this process read it."""


@dataclass(frozen=True)
class Staged:
    """Rows that are written and readable through ``frame``, but not visible in the store until committed."""

    folder: str
    frame: DataFrame
    file_format: str


RowsByTable = Mapping[str, DataFrame | Staged]
# Filters a table to a subset of its keys.
TableFilter = Callable[[DataFrame], DataFrame]


def upsert_rows(target_df: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Return ``target_df`` with ``rows`` upserted on ``key``."""
    return (
        target_df.join(rows, key, "left_anti")
        .select(*target_df.columns)
        .unionByName(rows)
    )


def _get_latest_rows(part_dfs: list[DataFrame], key: list[str]) -> DataFrame:
    """Union the parts and keep the latest version of each key."""
    union_df = reduce(DataFrame.unionByName, part_dfs)
    if len(part_dfs) == 1 or not key:
        return union_df
    latest_values = F.max_by(
        F.struct(*(name for name in union_df.columns if name not in key)),
        VERSION_COLUMN,
    )
    return (
        union_df.groupBy(*key)
        .agg(latest_values.alias("row"))
        .select(*key, "row.*")
        .select(*union_df.columns)
    )


class StateStore:
    """Manages the state and output directories of a deployment. Supports a single writer process at a time.

    Names in ``STATE_KEYS`` are state tables; all other names are outputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str | None,
        output_dir: str | None,
        seed: Callable[[str], DataFrame | None],
    ):
        """``seed`` returns the input rows a table's upserts apply to, or None. Directories default to new ones."""
        self.spark = spark
        # Threads doing a read-modify-write must hold this lock from the read through the commit.
        self.lock = threading.RLock()
        self._state_dir = state_dir
        self._output_dir = output_dir
        self._trial = uuid.uuid4().hex
        self._seed = seed
        self._files = FileSystem(spark)
        self._manifest = self._read_manifest(self._latest_version() if state_dir else 0)

    @property
    def state_dir(self) -> str:
        self._state_dir = (
            self._state_dir or f"{shared_root(self.spark)}/state-{self._trial}"
        )
        return self._state_dir

    @property
    def has_folder(self) -> bool:
        """Whether a state directory is assigned. Trial runs get one lazily, on first access."""
        return self._state_dir is not None

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        return self._manifest["version"]

    @property
    def output_dir(self) -> str:
        return self._output_dir or f"{self.state_dir}/output"

    @property
    def manifest_dir(self) -> str:
        """The directory with one manifest per commit, written at the moment the commit takes effect."""
        return f"{self.state_dir}/manifests"

    def home(self, name: str) -> str:
        """Return the base directory of a table or output, which holds both committed and uncommitted data."""
        return (
            f"{self.state_dir}/tables/{name}"
            if name in STATE_KEYS
            else f"{self.output_dir}/{name}"
        )

    def has(self, name: str) -> bool:
        """Return whether any commit has written to a table or output."""
        return name in self._manifest["entries"]

    def table(
        self, name: str, *, versioned: bool = False, only: TableFilter | None = None
    ) -> DataFrame | None:
        """Return a table snapshot that later commits do not affect, including ``VERSION_COLUMN`` if ``versioned``.

        The ``only`` filter is applied before deduplication, so excluded rows are never shuffled.
        """
        seed_df, part_dfs = self._layers(name, only)
        snapshot_df = (
            _get_latest_rows(part_dfs, STATE_KEYS[name]) if part_dfs else seed_df
        )
        if part_dfs and seed_df is not None:
            snapshot_df = upsert_rows(seed_df, snapshot_df, STATE_KEYS[name])
        return (
            snapshot_df
            if snapshot_df is None or versioned
            else snapshot_df.drop(VERSION_COLUMN)
        )

    def history(self, name: str) -> DataFrame:
        """Read a table without deduplicating it, which is cheaper but may include superseded rows."""
        seed_df, part_dfs = self._layers(name)
        return reduce(
            DataFrame.unionByName, part_dfs if seed_df is None else [seed_df, *part_dfs]
        )

    def changes(self, name: str, after_version: int) -> DataFrame | None:
        """Return the rows committed to a table after ``after_version``, or None if there is no such commit."""
        entry = self._manifest["entries"].get(name, {"parts": []})
        part_dfs = [
            self._part(name, entry, part)
            for part in entry["parts"]
            if part.get("version", self.version) > after_version
        ]
        return (
            reduce(DataFrame.unionByName, part_dfs)
            .filter(F.col(VERSION_COLUMN) > after_version)
            .drop(VERSION_COLUMN)
            if part_dfs
            else None
        )

    def output(self, name: str) -> DataFrame:
        """Return the committed rows of an output."""
        if not self.has(name):
            raise LookupError(
                f"no job has written the output {name} in {self.output_dir} yet"
            )
        entry = self._manifest["entries"][name]
        return self._read(
            name,
            self._folders(name),
            StructType.fromJson(entry["schema"]),
            entry["file_format"],
        )

    def cursor(self, name: str) -> int | None:
        return self._manifest["cursors"].get(name)

    def stage(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        **options: str | int,
    ) -> Staged:
        """Write rows without committing them, so other changes in the same commit can be derived from them."""
        folder = uuid.uuid4().hex
        df.write.save(f"{self.home(name)}/{folder}", file_format, **options)
        return Staged(
            folder, self._read(name, [folder], df.schema, file_format), file_format
        )

    def append(self, name: str, rows: DataFrame | Staged) -> DataFrame:
        """Append rows to an output in one commit and return the rows written."""
        return self.commit(append={name: rows})[name]

    def replace(self, name: str, rows: DataFrame | Staged) -> DataFrame:
        """Replace the contents of a table or output in one commit and return the rows written."""
        return self.commit(replace={name: rows})[name]

    def commit(
        self,
        *,
        replace: RowsByTable | None = None,
        upsert: RowsByTable | None = None,
        append: RowsByTable | None = None,
        cursors: Mapping[str, int | Callable[[], int]] | None = None,
    ) -> dict[str, DataFrame]:
        """Atomically replace tables or outputs, upsert into tables, append to outputs and update cursors.

        Appends to an output in ``OUTPUT_KEYS`` skip rows whose key already exists. A cursor value may be a
        callable, which is evaluated after all rows are written. Returns the written rows by table or output name.
        """
        replace = replace or {}
        with self.lock:
            entries = {
                name: entry
                for name, entry in self._manifest["entries"].items()
                if name not in replace
            }
            writes = {**replace, **(upsert or {}), **(append or {})}
            for name in writes.keys() & entries.keys() & OUTPUT_KEYS.keys():
                writes[name] = self._unseen(name, writes[name])
            staged = self._side_by_side(writes)
            version = self._manifest["version"] + 1
            for name, rows in staged.items():
                metadata = {
                    "schema": rows.frame.schema.jsonValue(),
                    "file_format": rows.file_format,
                }
                if name in STATE_KEYS:
                    entry = entries.get(
                        name, metadata | {"seeded": name not in replace, "parts": []}
                    )
                    entries[name] = self._with_part(name, entry, rows.folder, version)
                else:
                    entry = entries.get(
                        name, metadata | {"folders": [], "earlier": None}
                    )
                    if len(entry["folders"]) >= FOLDERS_PER_MANIFEST:
                        entry = entry | {"folders": [], "earlier": version - 1}
                    entries[name] = entry | {
                        "folders": [*entry["folders"], rows.folder]
                    }
            new_cursors = {
                name: value() if callable(value) else value
                for name, value in (cursors or {}).items()
            }
            self._publish(
                {
                    "version": version,
                    "entries": entries,
                    "cursors": self._manifest["cursors"] | new_cursors,
                }
            )
            return {name: rows.frame for name, rows in staged.items()}

    def superseded_folders(self) -> list[str]:
        """List the directories the current version does not reference, for a retention policy to expire."""
        names = [
            *self._files.names(f"{self.state_dir}/tables"),
            *self._files.names(self.output_dir),
        ]
        unreferenced = {
            name: set(self._files.names(self.home(name))) - set(self._folders(name))
            for name in names
        }
        return [
            f"{self.home(name)}/{folder}"
            for name in names
            for folder in sorted(unreferenced[name])
        ]

    def _read(
        self,
        name: str,
        folders: list[str],
        schema: StructType,
        file_format: str = "parquet",
    ) -> DataFrame:
        base_dir = self.home(name)
        return self.spark.read.load(
            [f"{base_dir}/{folder}" for folder in folders], file_format, schema
        )

    def _folders(self, name: str) -> list[str]:
        entry = self._manifest["entries"].get(name, {})
        folders = [
            *entry.get("folders", ()),
            *(part["folder"] for part in entry.get("parts", ())),
        ]
        while entry.get("earlier"):
            entry = self._read_manifest(entry["earlier"])["entries"][name]
            folders += entry["folders"]
        return folders

    def _layers(
        self, name: str, only: TableFilter | None = None
    ) -> tuple[DataFrame | None, list[DataFrame]]:
        entry, only = self._manifest["entries"].get(
            name, {"seeded": True, "parts": []}
        ), only or (lambda df: df)
        seed_df = self._seed(name) if entry["seeded"] else None
        part_dfs = [only(self._part(name, entry, part)) for part in entry["parts"]]
        return (
            None
            if seed_df is None
            else only(seed_df).selectExpr("*", f"0L as {VERSION_COLUMN}")
        ), part_dfs

    def _part(self, name: str, entry: dict, part: dict) -> DataFrame:
        """Read a part with its version column. Only compacted parts store a version per row."""
        schema = StructType.fromJson(entry["schema"])
        if part["level"]:
            return self._read(
                name, [part["folder"]], schema.add(VERSION_COLUMN, "long")
            )
        return self._read(name, [part["folder"]], schema).selectExpr(
            "*", f"{part['version']}L as {VERSION_COLUMN}"
        )

    def _with_part(self, name: str, entry: dict, folder: str, version: int) -> dict:
        """Add a part and compact any full levels. Write amplification is logarithmic in the number of commits."""
        parts = [*entry["parts"], {"folder": folder, "version": version, "level": 0}]
        while (
            len(
                level_parts := [
                    part for part in parts if part["level"] == parts[-1]["level"]
                ]
            )
            >= PARTS_PER_MERGE
        ):
            latest_df = _get_latest_rows(
                [self._part(name, entry, part) for part in level_parts],
                key := STATE_KEYS[name],
            )
            merged_folder = self.stage(
                name, latest_df.sortWithinPartitions(*key) if key else latest_df
            ).folder
            parts = [
                *parts[: -len(level_parts)],
                {
                    "folder": merged_folder,
                    "version": version,
                    "level": parts[-1]["level"] + 1,
                },
            ]
        return entry | {"parts": parts}

    def _unseen(self, name: str, rows: DataFrame) -> DataFrame:
        # Wrap the key columns in a struct to make the join null-safe.
        join_key = F.struct(*OUTPUT_KEYS[name]).alias("_key")
        return (
            rows.select("*", join_key)
            .join(self.output(name).select(join_key), "_key", "left_anti")
            .drop("_key")
        )

    def _side_by_side(self, writes: RowsByTable) -> dict[str, Staged]:
        with ThreadPoolExecutor(max(len(writes), 1)) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(
                        partial(self.stage, name, rows)
                    )
                )
                for name, rows in writes.items()
                if not isinstance(rows, Staged)
            }
        return {**writes, **{name: future.result() for name, future in futures.items()}}

    def _manifest_path(self, version: int) -> str:
        return f"{self.manifest_dir}/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _read_manifest(self, version: int) -> dict:
        if not version:
            return {"version": 0, "entries": {}, "cursors": {}}
        return json.loads(self._files.read_text(self._manifest_path(version)))

    def _publish(self, manifest: dict) -> None:
        path = self._manifest_path(manifest["version"])
        try:
            self._files.publish_text(path, json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{path} was written by another process"
            ) from error
        self._manifest = manifest
