"""Approximate metrics from bounded-size sketches, where exact values would need a full rescan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    unix_seconds,
)

from belfry.functions.cells import WORKBOOK_ZONE
from belfry.functions.dates import local_timestamp, midnight_seconds
from belfry.operators.joins import union_all

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error below 1%.
SKETCH_PRECISION = 14

SKETCH_LEVELS = {
    "church_month": ["church_code", "month_start"],
    "church": ["church_code"],
    "month": ["month_start"],
    "network": [],
}

LAG_PERCENTILES = {"p50_lag": 0.5, "p90_lag": 0.9, "p99_lag": 0.99}

# A percentile's rank error is at most the row count divided by this value.
PERCENTILE_ACCURACY = 2_000


def build_attendee_sketches(attendance: DataFrame) -> DataFrame:
    """Return the `attendances` count and an HLL sketch of attendees (`people`) per church and month."""
    month = trunc("gathering_date", "month").alias("month_start")
    return attendance.groupBy("church_code", month).agg(
        count("*").alias("attendances"),
        hll_sketch_agg("person_local_id", SKETCH_PRECISION).alias("people"),
    )


def estimate_unique_attendees(
    sketches: DataFrame, levels: dict[str, list[str]] = SKETCH_LEVELS
) -> DataFrame:
    """Estimate distinct attendees per level from any subset of `build_attendee_sketches` rows."""
    return union_all(
        sketches.groupBy(lit(level).alias("level"), *keys).agg(
            F.sum("attendances").alias("attendances"),
            hll_sketch_estimate(hll_union_agg("people")).alias("unique_people"),
        )
        for level, keys in levels.items()
    )


def estimate_submission_lag(forms: DataFrame) -> DataFrame:
    """Estimate submission lag percentiles per church, in seconds from the gathering day's start."""
    day_start = local_timestamp(midnight_seconds("gathering_date"), WORKBOOK_ZONE)
    lag_seconds = unix_seconds("submitted_at") - unix_seconds(day_start)
    percentiles = percentile_approx(
        "lag", list(LAG_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        forms.withColumn("lag", lag_seconds)
        .groupBy("church_code")
        .agg(
            count("lag").alias("forms"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(LAG_PERCENTILES)
            ),
            F.max("lag").alias("max_lag"),
        )
        .filter("forms > 0")
    )
