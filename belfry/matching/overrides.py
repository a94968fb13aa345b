"""Manual overrides that confirm or reject a pair regardless of the matching rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, isnotnull, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from belfry.functions.text import cleaned, normalize_text
from belfry.models.identity import match_priority_order
from belfry.operators.joins import union_all
from belfry.operators.latest import greatest_per_key
from belfry.scratch import materialize
from belfry.sources.files import read_csv

PAIR_KEYS = ["pco_person_id", "es_user_id"]

# A decision is `confirm` or `reject`.
DECISIONS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (*PAIR_KEYS, "decision")]
)


def read_decisions(spark: SparkSession, path: str) -> DataFrame:
    """Read match decisions from manually maintained CSVs. An invalid decision fails the job."""
    decision = normalize_text("decision")
    error = raise_error(format_string("unknown match decision '%s'", "decision"))
    validated_decision = when(decision.isin("confirm", "reject"), decision).otherwise(
        error
    )
    return read_csv(spark, path, DECISIONS_SCHEMA).withColumns(
        {"decision": validated_decision, **{name: cleaned(name) for name in PAIR_KEYS}}
    )


def apply_match_overrides(bridge: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply staff decisions to the bridge table and recompute each person's best match.

    Rejected pairs are removed. Confirmed pairs become `manual`, `exact` matches, even if they were
    not in the bridge. Confirmation takes precedence if a pair is both confirmed and rejected.
    """
    confirmed_pairs = (
        decisions.filter(col("decision") == "confirm")
        .selectExpr(
            *PAIR_KEYS, "'manual' as match_method", "'exact' as match_confidence"
        )
        .dropna()
        .distinct()
    )
    unreviewed_pairs = bridge.select(*confirmed_pairs.columns, "campus_match").join(
        decisions, PAIR_KEYS, "left_anti"
    )
    pairs = materialize(
        union_all([unreviewed_pairs, confirmed_pairs]), "overridden-pairs"
    )
    best_matches = greatest_per_key(pairs, ["pco_person_id"], match_priority_order())
    return (
        pairs.join(
            best_matches.select(*PAIR_KEYS, lit(True).alias("is_best")),
            PAIR_KEYS,
            "left",
        )
        .withColumn("is_best", isnotnull("is_best"))
        .drop("campus_match")
    )
