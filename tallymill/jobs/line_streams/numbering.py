"""Assign sequential IDs to lines from socket and text file sources, which do not provide them."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import row_index_in_partition
from tallymill.plans.reuse import checkpointed
from tallymill.sources.datasets import from_rows
from tallymill.streaming.live import LiveTable
from tallymill.streaming.store import BatchStore, TableSpec

_ID_RANGE_TABLE = TableSpec("first_id bigint, next_id bigint", snapshot=True)


class NumberedLines(LiveTable):
    """A live table that ensures every batch has a `line_id` column.

    If it is missing, IDs are assigned sequentially from 0 in read order, continuing across batches.
    """

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if "line_id" not in batch.columns and batch_id > self.store.last_batch:
            batch = self._numbered(batch, batch_id)
        super().apply(batch, batch_id)

    def _numbered(self, batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        index_columns = {
            "_part": F.spark_partition_id(),
            "_row": row_index_in_partition(),
        }
        indexed_df = checkpointed(batch.withColumns(index_columns))
        row_counts = dict(indexed_df.groupBy("_part").count().collect())

        id_store = BatchStore(
            spark, f"{self.store.path}/line-ids", {"ids": _ID_RANGE_TABLE}
        )
        stored_first_id, stored_next_id = id_store.read("ids").first() or (0, 0)
        first_id = (
            stored_first_id if id_store.last_batch == batch_id else stored_next_id
        )
        offsets = np.cumsum(
            [
                first_id,
                *(row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)),
            ]
        )
        id_store.commit(
            batch_id,
            ids=from_rows(
                spark, [(first_id, int(offsets[-1]))], _ID_RANGE_TABLE.schema
            ),
        )
        line_id = F.lit(offsets)[F.col("_part")] + F.col("_row")
        return indexed_df.select(line_id.alias("line_id"), *batch.columns)
