"""CLI commands that count words in the text files at `source`."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.words import counting
from tallymill.operators.sampling import frequent_values
from tallymill.sources.text import read_lines, write_lines


def count_words(
    spark: SparkSession, source: str, keep_trailing: bool = False
) -> DataFrame:
    """Count how often each word occurs in text files."""
    return counting.count_words(read_lines(spark, source), keep_trailing)


def word_histogram(spark: SparkSession, source: str, counts_folder: str) -> DataFrame:
    """Save the word counts of text files and report how many words have each count."""
    return counting.save_counts_and_histogram(read_lines(spark, source), counts_folder)


def append_word_counts(
    spark: SparkSession, source: str, counts_folder: str
) -> DataFrame:
    """Append the word counts of text files to a Parquet directory and return all of its rows."""
    return counting.append_counts(read_lines(spark, source), counts_folder)


def export_word_counts(spark: SparkSession, source: str, folder: str) -> None:
    """Write the word counts of text files as plain text, one word and its count per line."""
    counts_df = counting.count_words(read_lines(spark, source), keep_trailing=True)
    write_lines(counting.format_count_lines(counts_df), folder)


def frequent_words(spark: SparkSession, source: str, share: float = 0.001) -> DataFrame:
    """Estimate counts for words whose relative frequency in text files is at least --share."""
    return frequent_values(
        counting.explode_words(read_lines(spark, source)), "word", share
    )
