"""Enrich rows through point lookups in a key-value store that Spark cannot scan.

If the lookup data is available as a table, use a join instead.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from itertools import chain
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructField, StructType


class Connection(Protocol):
    """An open connection to a key-value store."""

    def look_up(self, keys: list) -> Iterable[Sequence]:
        """Return one `(key, *fields)` row for each of `keys` found in the store."""

    def close(self) -> None:
        """Release the connection."""


def enrich(
    df: DataFrame, key_col: str, connect: Callable[[], Connection], fields_schema: str
) -> DataFrame:
    """Add `found` and the store's fields (null if the key is null or not found) to every row.

    Each non-empty partition opens one connection and closes it on completion or failure. Rows are
    streamed in batches, and lookup keys are deduplicated within each batch.
    """
    lookup_schema = StructType.fromDDL(fields_schema)
    field_types = to_arrow_schema(lookup_schema).types
    schema = StructType(
        [*df.schema, StructField("found", BooleanType(), False), *lookup_schema]
    )

    def enrich_batch(batch: pa.RecordBatch, connection: Connection) -> pa.RecordBatch:
        keys = batch[key_col]
        records = list(connection.look_up(keys.drop_null().unique().to_pylist()))
        found_keys, *fields = (
            pa.array([record[index] for record in records], column_type)
            for index, column_type in enumerate([keys.type, *field_types])
        )
        matches = pc.index_in(keys, value_set=found_keys)
        columns = [
            *batch.columns,
            matches.is_valid(),
            *(field.take(matches) for field in fields),
        ]
        return pa.record_batch(columns, names=schema.names)

    def enrich_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            with closing(connect()) as connection:
                for batch in chain([first_batch], batches):
                    yield enrich_batch(batch, connection)

    return df.mapInArrow(enrich_partition, schema)
