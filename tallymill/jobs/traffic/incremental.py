"""Tables of exact page view and visitor counts, updated incrementally from log batches."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.traffic.log import dated, hourly, parse_page_views
from tallymill.jobs.traffic.reports import visits
from tallymill.plans.reuse import cached
from tallymill.sources.datasets import from_rows
from tallymill.streaming.live import LiveTable
from tallymill.streaming.store import TableSpec, WriteFunction, merge_by_sum


class _Period(NamedTuple):
    """A period column's name, type, SQL index expression, and the transform that derives it."""

    column: str
    type_name: str
    number: str
    add_to: Callable[[DataFrame], DataFrame]


_DAY = _Period("day", "date", "unix_date(day)", dated)
_HOUR = _Period("hour_start", "timestamp", "unix_seconds(hour_start) div 3600", hourly)


class _SiteTraffic(LiveTable):
    """`views` and `visitors` per period and site, merged from batches of log lines.

    Distinct counts are not additive across batches, so a side table tracks the visitors already
    counted. Each batch reads only the periods it touches from that table and adds new visitors.
    """

    def __init__(
        self, spark: SparkSession, path: str, period: _Period, **side_tables: TableSpec
    ):
        self._keys = [period.column, "site"]
        key_ddl = f"{period.column} {period.type_name}, site string"
        super().__init__(
            spark,
            path,
            TableSpec(
                f"{key_ddl}, views bigint, visitors bigint",
                merge_by_sum("views", "visitors"),
            ),
            lambda lines: visits(period.add_to(parse_page_views(lines)), *self._keys),
            counted=TableSpec(f"{key_ddl}, ip string", period=period.number),
            **side_tables,
        )

    def write_changes(
        self, batch: DataFrame, batch_id: int, write: WriteFunction
    ) -> None:
        with cached(self.summarize(batch)) as batch_visitors:
            seen_visitors = self.store.read("counted", touched_by=batch_visitors)
            new_visitors = write(
                "counted",
                batch_visitors.join(seen_visitors, seen_visitors.columns, "anti"),
            )
            view_deltas = batch_visitors.select(
                *self._keys, "views", F.lit(0).alias("visitors")
            )
            visitor_deltas = new_visitors.select(*self._keys, F.lit(0), F.lit(1))
            write(
                "result",
                view_deltas.union(visitor_deltas).transform(
                    merge_by_sum("views", "visitors")
                ),
            )


class HourlyTraffic(_SiteTraffic):
    """Traffic per `hour_start` and site, updated from a stream of log lines."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _HOUR)


class DailyTraffic:
    """Traffic per `day` and site, updated from named log deliveries arriving in any order."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = _SiteTraffic(
            spark, path, _DAY, deliveries=TableSpec("name string")
        )

    def load_delivery(self, name: str, lines: DataFrame) -> bool:
        """Merge a delivery's lines into the table, or return False if it was already loaded."""
        store = self._table.store
        store.refresh()
        if not store.read("deliveries").filter(F.col("name") == name).isEmpty():
            return False
        batch_id = store.last_batch + 1
        with store.committing(batch_id) as write:
            self._table.write_changes(lines, batch_id, write)
            write("deliveries", from_rows(lines.sparkSession, [(name,)], "name string"))
        return True

    def read(self) -> DataFrame:
        """Read the table as of the last loaded delivery."""
        return self._table.read()
