"""Parallel reads and writes of SQL database tables over JDBC."""

import json
import math
import threading
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tallymill.plans.reuse import cached, is_local_mode, shared_folder
from tallymill.sources.folders import to_local_path

SETTINGS_PREFIX = "spark.tallymill.database."

_WRITE_ATTEMPTS = 3
_MAX_REFINEMENTS = 6
_RANGES_PER_SPLIT = 16
_EMBEDDED_STARTUP_LOCK = threading.Lock()


class _Slice(NamedTuple):
    """The row count and per-column min/max bounds of the table rows matching `condition`."""

    condition: str
    rows: int
    bounds: dict[str, tuple[int | None, int | None]]


@dataclass(frozen=True)
class Database:
    """A database's JDBC URL, connection properties and parallelism limits."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    min_rows_per_read: int = 250_000

    def read(
        self, spark: SparkSession, table: str, split_on: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table with its schema, in balanced partitions over the numeric `split_on` columns.

        Equal-width ID ranges would put most of a sparse or skewed table in one task, so the database
        counts each range and oversized ones are split again. Partitions are read at different times,
        so the table must not change during the read.
        """
        predicates = (
            self._balanced_conditions(spark, table, split_on) if split_on else []
        )
        return self.read_slices(
            spark, table, predicates if len(predicates) > 1 else ["1 = 1"]
        )

    def read_slices(
        self, spark: SparkSession, table: str, predicates: Sequence[str]
    ) -> DataFrame:
        """Read the rows matching the SQL `predicates`, with one partition per predicate."""
        properties = {"fetchsize": "10000", **self.properties}
        return spark.read.jdbc(
            self.url, table, predicates=list(predicates), properties=properties
        )

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists."""
        options = self._options(spark, table)
        with closing(self._connect(spark, options)) as connection:
            return _jdbc_package(spark).JdbcUtils.tableExists(connection, options)

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements on the database in a single transaction."""
        with closing(
            self._connect(spark, self._options(spark, "unused"))
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    for statement in statements:
                        cursor.execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def quoted(self, spark: SparkSession, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self._dialect(spark).quoteIdentifier(column)

    def create_table(self, df: DataFrame, table: str) -> None:
        """Write `df` to a new table, failing if the table exists.

        A task commits before it reports success, so losing an executor in between makes Spark insert
        duplicates. A row count check detects this, and the new table is then overwritten.
        """
        properties = {"batchsize": "10000", "numPartitions": str(self.connections)}
        with cached(df):
            expected_count = df.count()
            for attempt in range(_WRITE_ATTEMPTS):
                mode = "overwrite" if attempt else "errorifexists"
                df.write.jdbc(self.url, table, mode, {**properties, **self.properties})
                if self.row_count(df.sparkSession, table) == expected_count:
                    return
        raise RuntimeError(
            f"table {table} does not hold the {expected_count} rows written to it"
        )

    def row_count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, computed by the database."""
        return int(self._summary(spark, f"SELECT COUNT(*) AS n FROM {table}")[0][0])

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _options(self, spark: SparkSession, table: str):
        properties = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        return _jdbc_package(spark).JdbcOptionsInWrite(self.url, table, properties)

    def _connect(self, spark: SparkSession, options):
        """Open a connection through Spark's connection factory, so the same settings apply."""
        return self._dialect(spark).createConnectionFactory(options).apply(-1)

    def _summary(self, spark: SparkSession, query: str) -> list[Row]:
        reader = spark.read.format("jdbc").options(
            url=self.url, query=query, **self.properties
        )
        return reader.load().collect()

    def _balanced_conditions(
        self, spark: SparkSession, table: str, split_on: Sequence[str]
    ) -> list[str]:
        columns = [self.quoted(spark, column) for column in split_on]
        pending = self._measure(spark, table, columns, ["1 = 1"])
        total_rows = sum(table_slice.rows for table_slice in pending)
        target_rows = max(
            self.min_rows_per_read, math.ceil(total_rows / self.connections)
        )
        finalized = []
        for depth in range(_MAX_REFINEMENTS):
            predicates = []
            for table_slice in pending:
                splits = (
                    _split_slice(table_slice, depth)
                    if table_slice.rows > target_rows
                    else []
                )
                predicates += splits
                if not splits:
                    finalized.append(table_slice)
            pending = (
                self._measure(spark, table, columns, predicates) if predicates else []
            )
        return _bin_pack_slices(
            [*finalized, *pending], math.ceil(total_rows / target_rows)
        )

    def _measure(
        self,
        spark: SparkSession,
        table: str,
        columns: Sequence[str],
        predicates: Sequence[str],
    ) -> list[_Slice]:
        """Query the row count and column bounds of each slice, omitting empty slices."""
        cases = " ".join(
            f"WHEN {predicate} THEN {i}" for i, predicate in enumerate(predicates)
        )
        bounds_sql = ", ".join(
            f"MIN({c}) AS lo{i}, MAX({c}) AS hi{i}" for i, c in enumerate(columns)
        )
        query = (
            f"SELECT slice_no, COUNT(*) AS n, {bounds_sql} "
            f"FROM (SELECT CASE {cases} ELSE -1 END AS slice_no, {', '.join(columns)} "
            f"FROM {table}) sliced WHERE slice_no >= 0 GROUP BY slice_no"
        )
        return [
            _Slice(
                predicates[int(slice_no)],
                int(row_count),
                dict(zip(columns, batched(bounds, 2))),
            )
            for slice_no, row_count, *bounds in self._summary(spark, query)
        ]


def database_from_url(url: str, properties_file: str | None = None) -> Database:
    """Create a `Database` from a JDBC URL and an optional JSON file of connection properties."""
    return Database(
        url, json.loads(Path(properties_file).read_text()) if properties_file else {}
    )


def database_from_config(
    spark: SparkSession, embedded_name: str = "database"
) -> Database:
    """Return the database configured in the session, falling back to an embedded one in local mode.

    `spark.tallymill.database.url` is the JDBC URL. Other settings with that prefix, such as
    `user` and `password`, become connection properties.

    An embedded database uses table-level locks on its catalog, so jobs that create indexes or drop
    tables concurrently can deadlock. Give each such job its own `embedded_name`.
    """
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if "url" in settings:
        return Database(settings.pop("url"), settings)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url: executors cannot share an embedded database"
        )
    return _embedded_database(spark, embedded_name)


def _embedded_database(spark: SparkSession, db_name: str) -> Database:
    """Return an application-scoped Derby database in the shared folder, starting it on first use."""
    folder = f"{to_local_path(shared_folder(spark))}/{db_name}-{spark.sparkContext.applicationId}"
    url = f"jdbc:derby:{folder};create=true"
    derby_conf = {
        "derby.stream.error.file": f"{folder}.log",
        # Bulk writes are faster when serialized by a table lock than with row-level locking.
        "derby.storage.rowLocking": "false",
        "derby.locks.waitTimeout": "-1",
    }
    # Derby reads these from JVM-wide system properties; they must not leak to an embedded metastore.
    properties = spark._jvm.System.getProperties()
    with _EMBEDDED_STARTUP_LOCK:
        added = [
            name
            for name in derby_conf
            if properties.putIfAbsent(name, derby_conf[name]) is None
        ]
        try:
            spark._jvm.java.sql.DriverManager.getConnection(url).close()
        finally:
            for name in added:
                properties.remove(name)
    return Database(url, connections=4)


def _jdbc_package(spark: SparkSession):
    return spark._jvm.org.apache.spark.sql.execution.datasources.jdbc


def _split_slice(table_slice: _Slice, depth: int) -> list[str]:
    """Return predicates that split a slice on a non-constant column, chosen round-robin by `depth`."""
    splittable_columns = [
        column for column, (low, high) in table_slice.bounds.items() if low != high
    ]
    if not splittable_columns:
        return []
    column = splittable_columns[depth % len(splittable_columns)]
    low, high = map(math.floor, table_slice.bounds[column])
    stride = (high - low) // _RANGES_PER_SPLIT + 1
    boundaries = range(low + stride, high + stride + 1, stride)
    # The ranges are contiguous and unbounded at both ends, so they cover even fractional values.
    inner_ranges = (
        f">= {start} AND {column} < {end}" for start, end in pairwise(boundaries)
    )
    comparisons = [
        f"< {boundaries[0]}",
        *inner_ranges,
        f">= {boundaries[-1]}",
        "IS NULL",
    ]
    return [
        f"{table_slice.condition} AND {column} {comparison}"
        for comparison in comparisons
    ]


def _bin_pack_slices(slices: Sequence[_Slice], num_partitions: int) -> list[str]:
    """Return one predicate per partition, assigning slices largest first to the smallest partition."""
    partitions = [[] for _ in range(min(num_partitions, len(slices)))]
    for table_slice in sorted(slices, key=lambda s: (-s.rows, s.condition)):
        min(partitions, key=lambda partition: sum(s.rows for s in partition)).append(
            table_slice
        )
    return [
        " OR ".join(f"({s.condition})" for s in partition) for partition in partitions
    ]
