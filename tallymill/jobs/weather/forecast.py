"""Daily temperature forecasting from seasonality and a long-term trend.

Readings on the same date have identical features, so they are first aggregated to one row per date.
Daily means are clipped to limit the effect of faulty readings. Spark then aggregates the
least-squares normal equations, and only that small matrix is collected to the driver.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.plans.reuse import checkpointed

_DAYS_PER_YEAR = 365.2425
# Annual and semiannual harmonics, so the model can capture spring/autumn asymmetry.
_HARMONICS = 2
# Shrinks the seasonal and trend coefficients toward zero when there is little training data.
_RIDGE_PENALTY = 0.5
# Daily means are clipped to this many interquartile ranges below Q1 or above Q3.
_OUTLIER_FENCE_FACTOR = 3


class SeasonalForecast:
    """A seasonal model trained on readings before `cutoff` and evaluated on the rest."""

    def __init__(self, readings: DataFrame, cutoff: date):
        daily_df = checkpointed(
            readings.groupBy("reading_date").agg(
                F.count("*").alias("readings"),
                F.avg("temperature").alias("mean"),
                F.var_pop("temperature").alias("variance"),
            )
        )
        self._training = daily_df.filter(F.col("reading_date") < cutoff)
        features = _build_features(cutoff)
        weights = _fit_ridge_regression(_clip_outliers(self._training), features)
        prediction = sum(feature * weight for feature, weight in zip(features, weights))
        held_out_df = daily_df.filter(F.col("reading_date") >= cutoff)
        self._held_out = held_out_df.withColumn("predicted", prediction)

    def predictions(self) -> DataFrame:
        """Return each held-out `reading_date` with its `readings` count and `predicted` value."""
        return self._held_out.select("reading_date", "readings", "predicted")

    def errors(self) -> DataFrame:
        """Return one row with the root mean squared error (RMSE) over all held-out readings.

        `monthly_mean_rmse` is a baseline that predicts each calendar month's training mean.
        """
        month = F.month("reading_date")
        weighted_mean = F.try_divide(
            F.sum(F.col("mean") * F.col("readings")), F.sum("readings")
        )
        means = dict(self._training.rollup(month).agg(weighted_mean).collect())
        monthly_means = F.lit(
            np.array([means.get(n, means.get(None, 0.0)) for n in range(1, 13)])
        )
        return self._held_out.agg(
            F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
            _rmse(F.col("predicted")).alias("model_rmse"),
            _rmse(F.element_at(monthly_means, month)).alias("monthly_mean_rmse"),
        )


def _build_features(cutoff: date) -> list[Column]:
    """Return the intercept, linear trend (centuries since `cutoff`) and seasonal Fourier terms."""
    years = F.datediff("reading_date", F.lit(cutoff)) / _DAYS_PER_YEAR
    angles = (years * (2 * math.pi * harmonic) for harmonic in range(1, _HARMONICS + 1))
    return [
        F.lit(1.0),
        years / 100,
        *(fn(angle) for angle in angles for fn in (F.sin, F.cos)),
    ]


def _clip_outliers(daily_df: DataFrame) -> DataFrame:
    q1, q3 = daily_df.agg(F.percentile_approx("mean", [0.25, 0.75])).first()[0] or (
        0.0,
        0.0,
    )
    margin = _OUTLIER_FENCE_FACTOR * (q3 - q1)
    lower_clipped = F.greatest("mean", F.lit(q1 - margin))
    return daily_df.withColumn("mean", F.least(lower_clipped, F.lit(q3 + margin)))


def _fit_ridge_regression(daily_df: DataFrame, features: list[Column]) -> list[float]:
    names = [f"x{i}" for i in range(len(features))]
    # Weight each day by sqrt(count), since its readings are correlated and may be duplicates.
    sum_exprs = (
        f"sum(sqrt(readings) * {a} * {b})" for a in names for b in [*names, "mean"]
    )
    sums = (
        daily_df.withColumns(dict(zip(names, features))).selectExpr(*sum_exprs).first()
    )
    equations = np.array([value or 0.0 for value in sums]).reshape(len(names), -1)
    penalty = np.diag([0.0] + [_RIDGE_PENALTY] * (len(names) - 1))
    return np.linalg.lstsq(equations[:, :-1] + penalty, equations[:, -1])[0].tolist()


def _rmse(prediction: Column) -> Column:
    daily_mse = F.col("variance") + (F.col("mean") - prediction) ** 2
    return F.sqrt(F.try_divide(F.sum(daily_mse * F.col("readings")), F.sum("readings")))
