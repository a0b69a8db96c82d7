"""A Python streaming data source, and a template for feeds that have no Spark connector.

A feed is a directory to which a receiver adds completed segments (Parquet files, or directories of
them) with names that sort in arrival order. An offset holds only the last segment name read and the
segment count up to it, so the checkpoint stays small, whereas Spark's file source tracks every file
it has seen. The count detects segments that arrive behind the offset, which fail the query.
"""

from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.sources.datasets import SCHEMAS


def read_feed_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream lines from the feed at `location`, an absolute path or a URI that Arrow can open."""
    spark.dataSource.register(LineFeed)
    return spark.readStream.format(LineFeed.name()).option("location", location).load()


class LineFeed(DataSource):
    """The `line_feed` data source. Its only option is the feed's `location`."""

    @classmethod
    def name(cls) -> str:
        return "line_feed"

    def schema(self) -> str:
        return SCHEMAS["socket_lines"]

    def streamReader(self, schema: StructType) -> "FeedReader":
        return FeedReader(self.options["location"], to_arrow_schema(schema))


class FeedReader(DataSourceStreamReader):
    """A stream reader that creates one input partition per file in the new segments."""

    def __init__(self, location: str, schema: pa.Schema):
        self._files, self._folder = FileSystem.from_uri(location)
        self._schema = schema

    def initialOffset(self) -> dict:
        return {"segment": "", "count": 0}

    def latestOffset(self) -> dict:
        names = [segment.base_name for segment in self._entries(self._folder)]
        return {"segment": max(names, default=""), "count": len(names)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        segments = self._entries(self._folder)
        count_up_to_start = sum(
            segment.base_name <= start["segment"] for segment in segments
        )
        if count_up_to_start > start.get("count", count_up_to_start):
            raise ValueError(
                f"a segment of {self._folder} arrived out of order, behind {start['segment']}; "
                "give it a name that sorts last and start again"
            )
        return [
            InputPartition(file.path)
            for segment in segments
            if start["segment"] < segment.base_name <= end["segment"]
            for file in ([segment] if segment.is_file else self._entries(segment.path))
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        with closing(self._files.open_input_file(partition.value)) as file:
            parquet_file = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
            for batch in parquet_file.iter_batches(columns=self._schema.names):
                yield batch.cast(self._schema)

    def stop(self) -> None:
        """Release the filesystem client. Tasks have already closed the files they read."""
        self._files = None

    def _entries(self, path: str) -> list[FileInfo]:
        entries = self._files.get_file_info(FileSelector(path))
        return [
            entry for entry in entries if not entry.base_name.startswith(("_", "."))
        ]
