"""A streaming source that uses revisions as offsets and emits one micro-batch per poll of the event feed.

A file stream cannot limit the micro-batch size, because one file may hold the entire feed. Here a micro-batch is
a revision range and contains no events. The consumer pushes the range down into Spark's native scan of the feed, so
a page of any size can be read in parallel from any file system.
"""

import json
import sys
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.types import StructType

# Ship this source with the query so that Spark's Python workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FeedPollStreamReader(SimpleDataSourceStreamReader):
    """Advances through the ascending ``cursors``, one per micro-batch."""

    cursors: list[int]

    def initialOffset(self) -> dict:
        return {"revision": self.cursors[0]}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        next_index = bisect_right(self.cursors, start["revision"])
        end = (
            {"revision": self.cursors[next_index]}
            if next_index < len(self.cursors)
            else start
        )
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(start["revision"], end["revision"])] if start != end else [])


class FeedPollDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "cohortcast_feed_polls"

    def schema(self) -> str:
        return "from_revision bigint, next_revision bigint"

    def simpleStreamReader(self, schema: StructType) -> FeedPollStreamReader:
        return FeedPollStreamReader(json.loads(self.options["cursors"]))


def feed_polls(spark: SparkSession, cursors: Sequence[int]) -> DataFrame:
    """Return a stream with one (``from_revision``, ``next_revision``) micro-batch per pair of adjacent ``cursors``."""
    spark.dataSource.register(FeedPollDataSource)
    return spark.readStream.load(
        format=FeedPollDataSource.name(), cursors=json.dumps(list(cursors))
    )
