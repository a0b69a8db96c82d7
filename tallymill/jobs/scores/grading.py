"""Transformations for student score DataFrames with `name`, `class_id` and `score` columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import Band, band_label
from tallymill.operators.joins import join, with_group_aggregates
from tallymill.operators.mergeable import State
from tallymill.operators.ranking import (
    ascending,
    descending,
    rank_in_groups,
    sort_and_number,
)

# Grade bands, highest first. Any other score, including null or over 100, gets DEFAULT_GRADE.
GRADE_BANDS = (Band("good", 90, 100), Band("you", 80, 89))
DEFAULT_GRADE = "cha"
# Labels for class 1 and for all other classes.
FIRST_CLASS_LABEL = "AA"
OTHER_CLASS_LABEL = "BB"


def rank_in_class(scores: DataFrame) -> DataFrame:
    """Add `score_rank` per class, highest score first, and a `row_no` that breaks ties by name."""
    ranked_df = rank_in_groups(
        scores, ["class_id"], [descending("score")], [ascending("name")]
    )
    return ranked_df.withColumnRenamed("rank", "score_rank")


def with_class_counts(scores: DataFrame) -> DataFrame:
    """Add `class_score_count`, the number of non-null scores in the row's class."""
    return with_group_aggregates(
        scores, ["class_id"], F.count("score").alias("class_score_count")
    )


def with_grades(scores: DataFrame) -> DataFrame:
    """Add the grade `band` of each score."""
    return scores.withColumn(
        "band", band_label(F.col("score"), GRADE_BANDS, DEFAULT_GRADE)
    )


def count_grades(scores: DataFrame) -> DataFrame:
    """Return the `row_count` for each grade band."""
    return with_grades(scores).groupBy("band").agg(F.count("*").alias("row_count"))


def unpivot_scores(scores: DataFrame) -> DataFrame:
    """Unpivot the class label and score into `cell`, producing two rows per non-null score."""
    label = F.when(F.col("class_id") == 1, FIRST_CLASS_LABEL).otherwise(
        OTHER_CLASS_LABEL
    )
    cells = F.array(label, F.col("score").cast("string"))
    return scores.filter(F.col("score").isNotNull()).select(
        "name", F.explode(cells).alias("cell")
    )


def rank_totals_by_name(scores: DataFrame) -> DataFrame:
    """Sum each student's scores into `total` and assign row numbers by name descending."""
    totals_df = scores.groupBy("name").agg(F.sum("score").alias("total"))
    return sort_and_number(totals_df, [descending("name")])


def sort_scores(scores: DataFrame) -> DataFrame:
    """Sort and number rows by name descending, then by score and class ascending."""
    return sort_and_number(
        scores, [descending("name"), ascending("score"), ascending("class_id")]
    )


def join_scores_above(scores: DataFrame, threshold: int) -> DataFrame:
    """Self-join on `name`, pairing each class row with that student's scores above `threshold`."""
    passing_df = scores.filter(F.col("score") > threshold).select("name", "score")
    return join(scores.select("name", "class_id"), passing_df, ["name"])


def times_ten(scores: pa.Array) -> pa.Array:
    """Cast scores to int64 and multiply by 10; for use with `register_scalar`."""
    return pc.multiply(scores.cast(pa.int64()), 10)


def mean(state: State) -> np.ndarray:
    """Compute the mean from each (sum, count) state; for use with `register_aggregate`."""
    total, count = state
    return total / count
