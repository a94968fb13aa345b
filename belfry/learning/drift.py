"""Predict which members are about to miss several consecutive gatherings.

Labels come from attendance history: for each past gathering, the features cover attendance up to
that point, and the label is whether the next few gatherings were all missed. A logistic regression
is trained on all such examples and then scores each member's current features.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    when,
)

from belfry.operators.sequences import with_row_numbers
from belfry.scratch import materialize_with_metrics

# Lookback window sizes, in gatherings, for the absence rate features.
LOOKBACKS = (1, 2, 3, 6, 12)
FEATURES = [f"missed_of_last_{count}" for count in LOOKBACKS]

# Long histories are processed in overlapping chunks of this many gatherings.
HISTORY_CHUNK_SIZE = 10_000


def predict_member_drift(attendance: DataFrame, cutoff: date, misses: int) -> DataFrame:
    """Predict each member's `risk` of missing their first `misses` gatherings from `cutoff` on.

    Training uses only attendance before `cutoff`. If enough later gatherings exist, `drifted`
    holds the actual outcome; otherwise it is null.
    """
    attendance = attendance.select(
        "person_local_id",
        "village_id",
        (col("gathering_date") < cutoff).alias("is_history"),
        F.abs(datediff("gathering_date", lit(cutoff))).alias("distance"),
        (~col("attended_flag")).cast("int").alias("missed"),
    )
    ranked = with_row_numbers(
        attendance, ["person_local_id", "is_history"], ["distance", "village_id"]
    )
    examples = build_training_examples(ranked.filter("is_history"), misses)
    examples, metrics = materialize_with_metrics(
        examples,
        "examples",
        total=F.sum("weight"),
        drifted=F.sum(expr("weight * label")),
    )

    total_count = metrics["total"] or 0
    drifted_count = metrics["drifted"] or 0
    members = _build_member_features(ranked, misses)
    if 0 < drifted_count < total_count:
        assemble = VectorAssembler(inputCols=FEATURES, outputCol="features").transform
        regression = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4)
        scored = regression.fit(assemble(examples)).transform(assemble(members))
        members = scored.withColumn("risk", vector_to_array("probability")[1])
    else:
        members = members.withColumn(
            "risk", lit((drifted_count + 1) / (total_count + 2))
        )
    return members.select("person_local_id", "history_gatherings", "drifted", "risk")


def build_training_examples(
    history: DataFrame, misses: int, chunk_size: int = HISTORY_CHUNK_SIZE
) -> DataFrame:
    """Return each combination of `FEATURES` and `label` in `history`, with its count as `weight`.

    `history` has a `missed` flag per member and gathering, with the latest at `position` 1.
    """
    row_chunk = floor(col("position") / chunk_size)
    first_chunk = floor((col("position") - misses - max(LOOKBACKS)) / chunk_size)
    chunk_ids = sequence(greatest(first_chunk, lit(0)), row_chunk)
    latest_first = Window.partitionBy("person_local_id", "stretch").orderBy("position")
    features = {
        name: avg("missed").over(latest_first.rowsBetween(misses, misses + count - 1))
        for name, count in zip(FEATURES, LOOKBACKS, strict=True)
    }
    label = F.min("missed").over(latest_first.rowsBetween(0, misses - 1))
    return (
        history.withColumn("stretch", explode(chunk_ids))
        .withColumns({**features, "label": label})
        .filter(col("stretch") == row_chunk)
        .dropna(subset=FEATURES)
        .groupBy(*FEATURES, "label")
        .agg(F.count("*").alias("weight"))
    )


def _build_member_features(attendance: DataFrame, misses: int) -> DataFrame:
    """Compute `FEATURES` as of the cutoff and the actual outcome for each member with history."""
    is_history, position, missed = map(col, ("is_history", "position", "missed"))
    features = (
        avg(when(is_history & (position <= count), missed)).alias(name)
        for name, count in zip(FEATURES, LOOKBACKS, strict=True)
    )
    outcome = when(~is_history & (position <= misses), missed)
    drifted = when(F.count(outcome) == misses, F.min(outcome) == 1).alias("drifted")
    return (
        attendance.groupBy("person_local_id")
        .agg(count_if(is_history).alias("history_gatherings"), drifted, *features)
        .filter("history_gatherings > 0")
    )
