"""Key-sorted Parquet tables for point lookups when no key-value store is available."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.sources.folders import Folder

ROW_GROUP_BYTES = 1 << 20


class SortedTable:
    """A lookup connection that prunes files and row groups using min/max key statistics."""

    def __init__(self, uri: str):
        self._files, self._folder = FileSystem.from_uri(uri)
        self._ranges = pq.read_table(
            f"{self._folder}/ranges", filesystem=self._files
        ).to_pylist()

    def look_up(self, keys: list) -> Iterator[tuple]:
        """Yield the stored row for each key, skipping keys that are not found."""
        keys = sorted(keys)
        for entry in self._ranges:
            if file_keys := _between(keys, entry["lowest"], entry["highest"]):
                yield from self._look_up_in(
                    f"{self._folder}/rows/{entry['file']}", file_keys
                )

    def close(self) -> None:
        """Release the filesystem client. No files stay open between lookups."""
        self._files = None

    def _look_up_in(self, path: str, keys: list) -> Iterator[tuple]:
        with pq.ParquetFile(path, filesystem=self._files) as file:
            for index in range(file.num_row_groups):
                stats = file.metadata.row_group(index).column(0).statistics
                if (
                    stats
                    and stats.has_min_max
                    and not _between(keys, stats.min, stats.max)
                ):
                    continue
                row_group = file.read_row_group(index, use_threads=False)
                matches = row_group.filter(
                    pc.is_in(row_group[0], pa.array(keys, row_group[0].type))
                )
                yield from zip(*(column.to_pylist() for column in matches.columns))


def write_sorted_table(
    df: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES
) -> Callable[[], SortedTable]:
    """Write `df` sorted by its first column, a unique key, and return a connection factory.

    `path` must be a new directory that all executors can access through `pyarrow.fs`.
    """
    spark, key = df.sparkSession, df.columns[0]
    df.orderBy(key).write.option("parquet.block.size", row_group_bytes).parquet(
        f"{path}/rows"
    )
    stored_df = spark.read.schema(df.schema).parquet(f"{path}/rows").dropna(subset=key)
    by_file = stored_df.groupBy(F.col("_metadata.file_name").alias("file"))
    key_ranges_df = by_file.agg(F.min(key).alias("lowest"), F.max(key).alias("highest"))
    key_ranges_df.write.parquet(f"{path}/ranges")
    return partial(SortedTable, Folder(spark, path).escaped_uri)


def _between(sorted_keys: list, min_key, max_key) -> list:
    return sorted_keys[
        bisect_left(sorted_keys, min_key) : bisect_right(sorted_keys, max_key)
    ]
