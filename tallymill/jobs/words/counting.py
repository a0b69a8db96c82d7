"""Word counts over a `line` column. Words are compared exactly, without normalization."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import words
from tallymill.operators.joins import join
from tallymill.sources.files import read_files, write_files
from tallymill.sources.warehouse import run_sql

COUNT_WORDS_STATEMENT = """
    SELECT word, count(*) AS occurrences
    FROM (SELECT explode(split(line, ' ')) AS word FROM lines) AS pieces
    GROUP BY word
"""


def explode_words(lines: DataFrame, keep_trailing: bool = False) -> DataFrame:
    """Explode `line` into one row per `word`, preserving the other columns."""
    return lines.withColumn(
        "word", F.explode(words(F.col("line"), keep_trailing))
    ).drop("line")


def count_words(lines: DataFrame, keep_trailing: bool = False) -> DataFrame:
    """Count the `occurrences` of each `word`.

    Map-side partial aggregation means that even a frequent word shuffles only one row per task.
    """
    return (
        explode_words(lines, keep_trailing)
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )


def histogram(counts_df: DataFrame) -> DataFrame:
    """Return the number of distinct `words` for each value of `occurrences`."""
    return counts_df.groupBy("occurrences").agg(F.count("*").alias("words"))


def save_counts_and_histogram(lines: DataFrame, counts_path: str) -> DataFrame:
    """Write word counts to a new directory and return their histogram without recomputing them."""
    counts_df = count_words(lines)
    write_files(counts_df, counts_path)
    return histogram(
        read_files(lines.sparkSession, counts_path, schema=counts_df.schema)
    )


def append_counts(lines: DataFrame, path: str) -> DataFrame:
    """Count words in SQL over the `lines` view, append to `path` and return all rows stored there.

    SQL's `split` keeps trailing empty strings, so they count as words here.
    """
    counts_df = run_sql(lines.sparkSession, {"lines": lines}, [COUNT_WORDS_STATEMENT])
    write_files(counts_df, path, append=True)
    return read_files(lines.sparkSession, path, schema=counts_df.schema)


def scale_and_regroup(df: DataFrame, factor: int) -> DataFrame:
    """Multiply counts by `factor` and collect them per word, reusing the input partitioning."""
    return df.groupBy("word").agg(
        F.collect_list(F.col("occurrences") * factor).alias("scaled")
    )


def keep_most_frequent(lines: DataFrame, count: int) -> DataFrame:
    """Return all occurrences of the top `count` words, breaking ties lexicographically."""
    top_words_df = (
        count_words(lines).orderBy(F.desc("occurrences"), "word").limit(count)
    )
    words_df = explode_words(lines)
    return join(words_df, top_words_df, ["word"], "semi").select(*words_df.columns)


def format_count_lines(counts_df: DataFrame) -> DataFrame:
    """Format each word and its count as a space-separated `line`."""
    return counts_df.select(F.concat_ws(" ", "word", "occurrences").alias("line"))


def split_words(lines: pa.Array) -> pa.Array:
    """Tokenize each line the same way as `count_words`, for use with `flat_map`."""
    trimmed = pc.utf8_rtrim(lines, " ")
    is_all_spaces = pc.and_(pc.equal(trimmed, ""), pc.not_equal(lines, ""))
    return pc.split_pattern(pc.if_else(is_all_spaces, None, trimmed), " ")
