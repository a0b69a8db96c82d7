"""Commands for a Parquet table at `source` with `name`, `class_id` and `score` columns."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.scores import grading
from tallymill.sources.files import read_files


def grade_scores(spark: SparkSession, source: str) -> DataFrame:
    """Assign each score a grade band and a rank within its class."""
    return grading.with_grades(grading.rank_in_class(read_files(spark, source)))


def total_scores(spark: SparkSession, source: str) -> DataFrame:
    """List all students with their total score, in descending order of name."""
    return grading.rank_totals_by_name(read_files(spark, source))
