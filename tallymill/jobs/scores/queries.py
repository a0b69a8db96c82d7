"""Ranking, grading and UDF queries over the `class_scores` dataset."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.scores import grading
from tallymill.operators.mergeable import (
    SUM_AND_COUNT,
    aggregate_partials,
    register_aggregate,
)
from tallymill.operators.user_functions import register_scalar
from tallymill.plans.sizing import shuffle_partitions
from tallymill.sources.datasets import load


def class_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each score's rank and row number within its class."""
    return grading.rank_in_class(load(spark, data_dir, "class_scores"))


def class_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the per-class count of non-null scores to each row."""
    return grading.with_class_counts(load(spark, data_dir, "class_scores"))


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the grade band for each row's score."""
    return grading.with_grades(load(spark, data_dir, "class_scores"))


def score_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each grade band."""
    return grading.count_grades(load(spark, data_dir, "class_scores"))


def score_columns_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each non-null score and its class label into two rows of strings."""
    return grading.unpivot_scores(load(spark, data_dir, "class_scores"))


def score_totals_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each student's scores and assign row numbers by name descending."""
    return grading.rank_totals_by_name(load(spark, data_dir, "class_scores"))


def scores_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and number all rows by name descending, then by score and class ascending."""
    return grading.sort_scores(load(spark, data_dir, "class_scores"))


def score_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each student's class rows with the same student's scores above 60."""
    return grading.join_scores_above(
        load(spark, data_dir, "class_scores"), threshold=60
    )


def score_scalar_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `scaled`, the score multiplied by 10, using a Python scalar UDF called from SQL."""
    register_scalar(spark, "times_ten", grading.times_ten, "bigint")
    scores_df = load(spark, data_dir, "class_scores")
    return spark.sql(
        "SELECT *, times_ten(score) AS scaled FROM {scores}", scores=scores_df
    )


def score_mean_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's mean score using a Python UDAF called from SQL.

    Scores are pre-aggregated map-side, so each student's group holds one partial state per task.
    """
    register_aggregate(spark, "mean_of", SUM_AND_COUNT, grading.mean, "double")
    partials_df = aggregate_partials(
        load(spark, data_dir, "class_scores"), ["name"], "score", SUM_AND_COUNT
    )
    # Cost scales with group count, not data size, so prevent AQE from coalescing small partitions.
    partials_df = partials_df.repartition(shuffle_partitions(spark), "name")
    query = "SELECT name, mean_of(score) AS mean_score FROM {scores} GROUP BY name"
    return spark.sql(query, scores=partials_df)
