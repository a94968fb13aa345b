"""Forecast the number of attendees at a gathering.

The baseline is a village's recent mean. A ridge regression corrects it for the overall trend, the
village's long-term mean and the day of the week. It is trained on the last weeks of history, using
features computed from earlier data. With less training data, the correction shrinks towards zero.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    weekday,
)

MIN_HISTORY = 4
FEATURES = ["recent_mean", "overall_excess", "weekday_excess"]

# Exponential decay factor per gathering for the recent and weekday means.
DECAY = 0.75

TRAINING_PERIOD = timedelta(weeks=4)

# L2 regularization strength, roughly equivalent to one gathering that needed no correction.
RIDGE_PENALTY = 1.0


def forecast_village_turnout(gatherings: DataFrame, cutoff: date) -> DataFrame:
    """Add `predicted_attendees` to gatherings from `cutoff` on, for villages with enough history.

    Only the village and date of those gatherings are used, so planned ones can have a null count.
    """
    history = gatherings.filter(col("gathering_date") < cutoff)
    weights = _fit_weights(_with_features(history, cutoff - TRAINING_PERIOD))
    correction = sum(
        col(name) * weight for name, weight in zip(FEATURES, weights, strict=True)
    )
    return _with_features(gatherings, cutoff).select(
        "village_id",
        "gathering_date",
        "history_gatherings",
        "attendee_count",
        greatest(col("recent_mean") + correction, lit(0.0)).alias(
            "predicted_attendees"
        ),
    )


def _with_features(gatherings: DataFrame, cutoff: date) -> DataFrame:
    """Return gatherings on or after `cutoff`, with `FEATURES` computed from earlier data."""
    gatherings = gatherings.withColumn("weekday", weekday("gathering_date"))
    is_history = col("gathering_date") < cutoff
    attendee_count = col("attendee_count")
    weight = col("weight")
    decayed_mean = F.sum(attendee_count * weight) / F.sum(weight)

    def get_weighted_history(*keys: str) -> DataFrame:
        age = row_number().over(
            Window.partitionBy(*keys).orderBy(desc("gathering_date"))
        )
        return gatherings.filter(is_history).withColumn("weight", F.pow(DECAY, age))

    village_stats = (
        get_weighted_history("village_id")
        .groupBy("village_id")
        .agg(
            count("*").alias("history_gatherings"),
            decayed_mean.alias("recent_mean"),
            avg(attendee_count).alias("overall_mean"),
        )
        .filter(col("history_gatherings") >= MIN_HISTORY)
    )
    weekday_keys = ["village_id", "weekday"]
    weekday_stats = (
        get_weighted_history(*weekday_keys)
        .groupBy(weekday_keys)
        .agg(decayed_mean.alias("weekday_mean"))
    )
    return (
        gatherings.filter(~is_history)
        .join(village_stats, "village_id")
        .join(weekday_stats, weekday_keys, "left")
        .withColumn("overall_excess", expr("overall_mean - recent_mean"))
        .withColumn("weekday_excess", expr("coalesce(weekday_mean - recent_mean, 0)"))
    )


def _fit_weights(examples: DataFrame) -> list[float]:
    """Fit the ridge regression weights by solving the normal equations."""
    variables = [*FEATURES, "(attendee_count - recent_mean)"]
    # Scale errors by village size so that one large village does not dominate the fit.
    products = [
        f"sum({x} * {y} / pow(overall_mean + 1, 2))"
        for x in FEATURES
        for y in variables
    ]
    sums = examples.dropna(subset="attendee_count").selectExpr(*products).collect()[0]
    sums = np.array([total or 0.0 for total in sums]).reshape(len(FEATURES), -1)
    return np.linalg.solve(
        sums[:, :-1] + RIDGE_PENALTY * np.eye(len(FEATURES)), sums[:, -1]
    ).tolist()
