"""Set operations on whole rows. Columns are matched by name, and comparisons are null-safe."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import join


def stack(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def intersect(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in both DataFrames.

    A single aggregation deduplicates before the shuffle, whereas `DataFrame.intersect` may send all
    duplicates of a row to one join task.
    """
    tagged_df = stack(
        left.withColumn("_left", F.lit(True)), right.withColumn("_left", F.lit(False))
    )
    in_both = (F.max("_left") != F.min("_left")).alias("_on_both")
    return (
        tagged_df.groupBy(*left.columns)
        .agg(in_both)
        .filter("_on_both")
        .drop("_on_both")
    )


def subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of `left` that have no match in `right`, keeping duplicates.

    [1, 1, 3, 3] minus [3] gives [1, 1]; `DataFrame.subtract` gives [1] and `exceptAll` [1, 1, 3].
    """
    return join(left, right, left.columns, "anti", null_safe=True)
