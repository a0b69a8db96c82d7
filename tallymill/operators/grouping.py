"""Per-key statistics and list aggregations. Null keys are grouped like any other key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import integer_mean
from tallymill.operators.ranking import ascending, running_total, top_per_group

DEFAULT_PAGE_SIZE = 100_000


def statistics_by_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute row count, non-null count, sum, min, max and integer mean per key in one pass."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count(value_col).alias(f"{value_col}_count"),
        F.sum(value_col).alias("total"),
        F.min(value_col).alias("smallest"),
        F.max(value_col).alias("largest"),
        integer_mean(F.sum(value_col), F.count(value_col)).alias("mean"),
    )


def collect_list_by_key(
    df: DataFrame, keys: Sequence[str], value_col: str, list_col: str
) -> DataFrame:
    """Collect each key's values into a list in ascending order, keeping duplicates and nulls.

    Duplicates are counted before the shuffle and expanded after it. The final list must still fit
    in one row; use `collect_pages_by_key` if a group may be too large.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").cast("int").alias("_times"))
    runs = F.sort_array(F.collect_list(F.struct(value_col, "_times")))
    values = F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run[value_col], run["_times"]))
    )
    return counts.groupBy(*keys).agg(values.alias(list_col))


def collect_pages_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    list_col: str,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Collect lists like `collect_list_by_key`, paginated into rows of at most `page_size` values.

    `first_element_no` is the offset of a page's first value in the key's full list.
    """
    numbered = running_total(
        df.select(*keys, value_col), keys, [ascending(value_col)], F.lit(1)
    )
    position = F.col("running_total") - 1
    page_offset = (position - position % page_size).alias("first_element_no")
    # `collect_list` skips nulls unless they are wrapped in a struct.
    values = F.sort_array(F.collect_list(F.struct(value_col))[value_col])
    return numbered.groupBy(*keys, page_offset).agg(values.alias(list_col))


def explode_lists(
    df: DataFrame,
    keys: Sequence[str],
    list_col: str,
    value_col: str,
    offset: Column | int = 0,
) -> DataFrame:
    """Explode `list_col` into one row per element, with the keys, `element_no` and `value_col`."""
    offset_expr = F.lit(offset).alias("_first")
    exploded = df.select(
        *keys, offset_expr, F.posexplode(list_col).alias("_index", value_col)
    )
    return exploded.select(
        *keys, (F.col("_first") + F.col("_index")).alias("element_no"), value_col
    )


def smallest_rows(
    df: DataFrame, keys: Sequence[str], value_col: str, count: int
) -> DataFrame:
    """Return each key's `count` smallest non-null values, one per row, ranked in `place`."""
    non_null = df.filter(F.col(value_col).isNotNull())
    return top_per_group(non_null, keys, [ascending(value_col)], count).select(
        *keys, "place", value_col
    )


def smallest_list(
    df: DataFrame, keys: Sequence[str], value_col: str, count: int
) -> DataFrame:
    """Collect each key's `count` smallest non-null values into `smallest`, which may be empty."""
    flagged = df.select(*keys, value_col, F.col(value_col).isNull().alias("_missing"))
    smallest = top_per_group(
        flagged, keys, [ascending("_missing"), ascending(value_col)], count
    )
    return smallest.groupBy(*keys).agg(
        F.sort_array(F.collect_list(value_col)).alias("smallest")
    )
