"""K-means engagement segments, for comparison with the rule-based engagement statuses."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, count, least, lit

from belfry.scratch import materialize, materialize_with_metrics
from belfry.session import run_concurrently

NUM_SEGMENTS = 4
FEATURES = ["attendance_rate", "recent_rate", "miss_score"]

# The number of consecutive misses at which `miss_score` reaches 1.
FULL_MISS_SCORE = 10

# K-means can converge to a poor local optimum, so keep the best of several initializations.
SEEDS = (1, 2, 3, 4)


def segment_members(
    engagement: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign each active member a `segment`, numbered by descending mean attendance rate."""
    active = engagement.filter(
        col("engagement_status").isin("engaged", "watch", "drifting")
    )
    member_features = active.select(
        "person_local_id",
        "engagement_status",
        "attendance_rate",
        coalesce("attendance_rate_last_28_days", lit(0.0)).alias("recent_rate"),
        least(col("consecutive_misses") / FULL_MISS_SCORE, lit(1.0)).alias(
            "miss_score"
        ),
    )
    members = materialize(member_features, "member-features")

    # The features are ratios of small counts, so there are far fewer distinct points than members.
    points, metrics = materialize_with_metrics(
        members.groupBy(FEATURES).count(), "feature-points", points=count("*")
    )
    if metrics["points"] < 2:
        return members.withColumn("segment", lit(1).cast("long"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features").transform
    points, num_clusters = assemble(points), min(num_segments, metrics["points"])

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=num_clusters, weightCol="count", initMode="random", seed=seed, tol=1e-3
        )
        return k_means.fit(points)

    models = run_concurrently(members.sparkSession, fit, SEEDS)
    model = min(models, key=lambda candidate: candidate.summary.trainingCost)

    mean_rate = F.sum(col("attendance_rate") * col("count")) / F.sum("count")
    rates = dict(model.transform(points).groupBy("prediction").agg(mean_rate).collect())
    ranked_clusters = lit(sorted(rates, key=rates.get, reverse=True))
    segment = array_position(ranked_clusters, col("prediction"))
    return model.transform(assemble(members)).select(
        *members.columns, segment.alias("segment")
    )
