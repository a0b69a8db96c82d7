"""Numeric column expressions for labelling, integer means and row indexes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# `monotonically_increasing_id` stores the row index within a partition in the lower 33 bits.
MAX_PARTITION_ROWS = 1 << 33


class Band(NamedTuple):
    """A labelled range from `lowest` to `highest`, inclusive."""

    label: str
    lowest: float
    highest: float


def band_label(value: Column, bands: Sequence[Band], default: str) -> Column:
    """Return the label of the first band containing `value`, or `default` if null or unmatched."""
    labels = (
        F.when(value.between(band.lowest, band.highest), band.label) for band in bands
    )
    return F.coalesce(*labels, F.lit(default))


def choose_by_parity(value: Column, even: str | int, odd: str | int) -> Column:
    """Return `even` or `odd` based on the parity of `value`, preserving nulls."""
    return F.when(value % 2 == 0, even).when(value.isNotNull(), odd)


def integer_mean(total: Column, count: Column) -> Column:
    """Return the exact integer quotient `total / count`, truncated toward zero; null if count is 0."""
    return F.call_function("div", total, F.nullif(count, F.lit(0)))


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return F.monotonically_increasing_id() % MAX_PARTITION_ROWS
