"""Parquet tables with atomic, exactly-once commits keyed by batch ID.

Each batch writes only its delta to a new directory, then creates a single commit marker. Readers
discover data through the markers, so a batch is visible in all tables or in none, and they combine
the deltas with each table's merge function (merge-on-read). No batch rewrites the table. Periodic
compaction keeps the number of directories to read logarithmic in the number of batches.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.operators.joins import join
from tallymill.sources.datasets import from_rows
from tallymill.sources.folders import Folder

MergeFunction = Callable[[DataFrame], DataFrame]
WriteFunction = Callable[[str, DataFrame], DataFrame]

DEFAULT_MERGE_EVERY = 8

_PERIOD = "_period"
_SPAN = "span"
_MAX_LISTED_PERIODS = 2000


@dataclass(frozen=True)
class TableSpec:
    """Schema, merge strategy and partitioning of a stored table.

    `merge` must be associative, and each batch's delta must be pre-merged. Without `merge`, the
    table is append-only. In a `snapshot` table, each batch replaces the previous one. `keys` are
    the merge key columns.

    `period` is a non-null integer SQL expression, such as a row's day. Rows are sorted by it, and
    compacted data is partitioned into ranges of `periods_per_folder` periods, so a batch can prune
    the periods it does not affect.
    """

    schema: str
    merge: MergeFunction | None = None
    snapshot: bool = False
    period: str | None = None
    periods_per_folder: int = 1
    keys: Sequence[str] = ()


def merge_by_sum(*measures: str) -> MergeFunction:
    """Return a merge function that sums `measures`, grouping by all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        keys = (name for name in df.columns if name not in measures)
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))

    return merge


def merge_by_max(keys: Sequence[str], order: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the row with the greatest `order` values per key."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = (name for name in df.columns if name not in (*keys, *order))
        max_df = df.groupBy(*keys).agg(
            F.max(F.struct(*order, *value_cols)).alias("_greatest")
        )
        return max_df.select(*keys, "_greatest.*")

    return merge


class _Commit(NamedTuple):
    """A commit of batches `first` through `last`, identified by its write `attempt`."""

    first: int
    last: int
    attempt: str

    @classmethod
    def from_name(cls, name: str) -> "_Commit":
        first, last, attempt = name.split("-")
        return cls(int(first), int(last), attempt)

    @property
    def name(self) -> str:
        return f"{self.first:012d}-{self.last:012d}-{self.attempt}"

    @property
    def batches(self) -> int:
        return self.last - self.first + 1

    def supersedes(self, other: "_Commit") -> bool:
        return self != other and self.first <= other.first and other.last <= self.last


class BatchStore:
    """Named tables in one directory, committed atomically. Supports one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Mapping[str, TableSpec],
        merge_every: int = DEFAULT_MERGE_EVERY,
    ):
        if merge_every < 2:
            raise ValueError("merge_every must be at least 2")
        self.path = path
        self._spark = spark
        self._tables = tables
        self._merge_every = merge_every
        self._markers = Folder(spark, f"{path}/commits")
        self._live: list[_Commit] = []
        self.refresh()

    @property
    def last_batch(self) -> int:
        """The ID of the last committed batch, or -1 if there is none."""
        return self._live[-1].last if self._live else -1

    def refresh(self) -> None:
        """Reload the commit markers to pick up commits from another process."""
        commits = map(_Commit.from_name, self._markers.names())
        active = []
        for commit in sorted(commits, key=lambda commit: (commit.first, -commit.last)):
            if not active or commit.first > active[-1].last:
                active.append(commit)
        self._live = active

    def reopened(self) -> "BatchStore":
        """Return a new instance at the latest commit, for reading outside the writer's thread."""
        return BatchStore(self._spark, self.path, self._tables, self._merge_every)

    def commit(self, batch_id: int, **deltas: DataFrame) -> None:
        """Atomically commit a batch's deltas to all tables. No-op if it is already committed."""
        if batch_id > self.last_batch:
            with self.committing(batch_id) as write:
                for name, delta_df in deltas.items():
                    write(name, delta_df)

    @contextmanager
    def committing(self, batch_id: int) -> Iterator[WriteFunction]:
        """Open a transaction for a new batch and commit it if the block exits without error.

        The block must write to every table. `write(name, delta_df)` returns the stored delta, so
        other tables' deltas can be derived from it.
        """
        if batch_id <= self.last_batch:
            raise ValueError(f"batch {batch_id} is already committed")
        commit = _Commit(batch_id, batch_id, uuid.uuid4().hex)
        pending_tables = set(self._tables)

        def write(name: str, delta_df: DataFrame) -> DataFrame:
            self._write(commit, name, delta_df)
            pending_tables.remove(name)
            return self._read(name, [commit])

        yield write
        if pending_tables:
            raise ValueError(
                f"batch {batch_id} has no changes for {', '.join(sorted(pending_tables))}"
            )
        self._publish(commit)
        self._merge_newest()

    def read(
        self,
        name: str,
        touched_by: DataFrame | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, merging its deltas.

        `touched_by` enables pruning: the result covers at least the periods present in it.
        `matching` holds some of the table's key columns; only its keys are merged and returned.
        """
        df = self.read_unmerged(name, touched_by)
        if matching is not None and self._live:
            matched_df = join(df, matching, matching.columns, "semi", null_safe=True)
            df = matched_df.select(*df.columns)
        return self._merged(name, df, self._live)

    def read_unmerged(
        self, name: str, touched_by: DataFrame | None = None
    ) -> DataFrame:
        """Read a table's deltas without merging: at most one row per key from each commit."""
        periods = None
        period_expr = self._tables[name].period
        if touched_by is not None and period_expr and self._live:
            periods = _collect_periods(touched_by, period_expr)
        return self._read(name, self._live, periods)

    def last_changes(self, name: str) -> DataFrame:
        """Return the delta that the last committed batch wrote to a table."""
        batch_commits = self._live[-1:]
        if batch_commits and batch_commits[0].batches > 1:
            commits = map(_Commit.from_name, self._markers.names())
            batch_commits = [
                commit for commit in commits if commit.first == self.last_batch
            ]
        return self._read(name, batch_commits)

    def last_updated(self, name: str) -> DataFrame:
        """Return the current values of rows inserted or updated by the last committed batch."""
        delta_df = self.last_changes(name)
        spec = self._tables[name]
        if not spec.merge:
            return delta_df
        return self.read(
            name, delta_df, delta_df.select(*spec.keys) if spec.keys else None
        )

    def obsolete_paths(self) -> list[str]:
        """List paths superseded by compaction or orphaned by failed writes.

        They are safe to delete once in-flight reads finish and the last batch has been forwarded.
        """
        return [
            f"{folder.path}/{name}"
            for folder in (self._markers, Folder(self._spark, f"{self.path}/changes"))
            for name in folder.names()
            if any(active.supersedes(_Commit.from_name(name)) for active in self._live)
        ]

    def _merge_newest(self) -> None:
        """Compact the latest `merge_every` commits while they cover equal numbers of batches."""
        while len(latest := self._live[-self._merge_every :]) == self._merge_every:
            if len({commit.batches for commit in latest}) > 1:
                return
            compacted = _Commit(latest[0].first, latest[-1].last, uuid.uuid4().hex)
            for name in self._tables:
                self._write(
                    compacted,
                    name,
                    self._merged(name, self._read(name, latest), latest),
                )
            self._publish(compacted)

    def _publish(self, commit: _Commit) -> None:
        self._markers.add_marker(commit.name)
        self._live = [
            *(earlier for earlier in self._live if earlier.last < commit.first),
            commit,
        ]

    def _write(self, commit: _Commit, name: str, df: DataFrame) -> None:
        spec, partition_cols = self._tables[name], []
        df = df.to(StructType.fromDDL(spec.schema))
        if spec.period:
            df = df.withColumn(_PERIOD, F.expr(spec.period).cast("bigint"))
            if commit.batches > 1:
                span = F.floor(F.col(_PERIOD) / spec.periods_per_folder)
                partition_cols = [_SPAN]
                df = df.withColumn(_SPAN, span).hint("rebalance", _SPAN)
            df = df.sortWithinPartitions(*partition_cols, _PERIOD)
        df.write.parquet(self._folder(commit, name), partitionBy=partition_cols)

    def _read(
        self,
        name: str,
        commits: Sequence[_Commit],
        periods: Sequence[int] | None = None,
    ) -> DataFrame:
        spec = self._tables[name]
        if spec.snapshot:
            commits = commits[-1:]
        paths = [
            path for commit in commits for path in self._paths(commit, name, periods)
        ]
        if not paths or periods == []:
            return from_rows(self._spark, [], spec.schema)
        reader = self._spark.read.schema(f"{spec.schema}, {_PERIOD} bigint")
        df = reader.parquet(*paths, recursiveFileLookup=True)
        if periods is not None:
            df = df.filter(f"{_PERIOD} IN ({', '.join(map(str, periods))})")
        return df.drop(_PERIOD)

    def _merged(
        self, name: str, df: DataFrame, commits: Sequence[_Commit]
    ) -> DataFrame:
        merge = self._tables[name].merge
        return merge(df).select(*df.columns) if merge and commits[1:] else df

    def _paths(
        self, commit: _Commit, name: str, periods: Sequence[int] | None
    ) -> list[str]:
        """List a commit's directories, pruning partitions that cannot contain `periods`."""
        folder = self._folder(commit, name)
        if periods is None or commit.batches == 1:
            return [folder]
        periods_per_folder = self._tables[name].periods_per_folder
        requested = {f"{_SPAN}={period // periods_per_folder}" for period in periods}
        existing = Folder(self._spark, folder).names()
        return [
            f"{folder}/{partition}" for partition in existing if partition in requested
        ]

    def _folder(self, commit: _Commit, name: str) -> str:
        return f"{self.path}/changes/{commit.name}/{name}"


def _collect_periods(df: DataFrame, period_expr: str) -> list[int] | None:
    """Collect the distinct periods in `df`, or return None (no pruning) if there are too many."""
    periods_df = df.select(F.expr(period_expr).cast("bigint").alias(_PERIOD)).distinct()
    rows = periods_df.orderBy(_PERIOD).limit(_MAX_LISTED_PERIODS + 1).collect()
    return [row[0] for row in rows] if len(rows) <= _MAX_LISTED_PERIODS else None
