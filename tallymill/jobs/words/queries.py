"""Word frequency queries over the `text_lines` dataset."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.words import counting
from tallymill.operators.sampling import frequent_values
from tallymill.operators.user_functions import flat_map
from tallymill.plans.reuse import scratch_path
from tallymill.sources.datasets import load, load_text_files
from tallymill.sources.text import read_lines, write_lines


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each word occurs in the text files."""
    lines = load_text_files(spark, data_dir, "text_lines")
    return counting.count_words(lines)


def word_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the word counts and return the number of distinct words with each count."""
    lines = load_text_files(spark, data_dir, "text_lines")
    return counting.save_counts_and_histogram(lines, scratch_path(spark, "word-counts"))


def word_count_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the word counts to a new directory twice and return its contents."""
    lines = load(spark, data_dir, "text_lines")
    output_dir = scratch_path(spark, "word-counts")
    counting.append_counts(lines, output_dir)
    return counting.append_counts(lines, output_dir)


def word_count_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export word counts, including trailing empty strings, as plain text and read them back."""
    counts_df = counting.count_words(
        load(spark, data_dir, "text_lines"), keep_trailing=True
    )
    output_dir = scratch_path(spark, "word-count-text")
    write_lines(counting.format_count_lines(counts_df), output_dir)
    return read_lines(spark, output_dir)


def scaled_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word with a single-element array holding its count multiplied by 10."""
    counts_df = counting.count_words(load(spark, data_dir, "text_lines"))
    return counting.scale_and_regroup(counts_df, factor=10)


def keep_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of the two most frequent words, with its line ID."""
    return counting.keep_most_frequent(load(spark, data_dir, "text_lines"), count=2)


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words have a frequency of at least 0.1% without counting every word."""
    words_df = counting.explode_words(load(spark, data_dir, "text_lines"))
    return frequent_values(words_df, "word", share=0.001)


def split_words_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into words and their positions using a Python `flat_map` function."""
    lines = load(spark, data_dir, "text_lines")
    return flat_map(lines, "line", counting.split_words, "word", "string")
