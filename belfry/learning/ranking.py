"""Link users to people with the same surname, using a model trained on email matches.

The model follows Fellegi and Sunter, "A Theory for Record Linkage" (1969): each feature on which a
pair agrees adds a match weight, based on how much more often matches agree on it than non-matches.

A common surname yields a quadratic number of candidate pairs, so pairs are never generated.
Instead, each record is exploded into every subset of its features, and people are counted by
surname, subset and values. These counts are sufficient for training. Since agreement never lowers
a score, a user's best candidate is any person in their highest-scoring matched subset.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    struct,
)

from belfry.functions.text import cleaned, cleaned_lower, split_comma_list, phone_key
from belfry.operators.joins import skew_safe_lookup, union_all
from belfry.scratch import materialize

# The last feature is an array. Two records agree on it if their arrays overlap.
MATCH_FEATURES = ("first_name", "nickname", "phone", "postal_code", "campuses")

# Feature subsets are bitmasks. All records with the same surname match on the empty subset.
_EMPTY_SUBSET = 0
_SINGLE_FEATURE_SUBSETS = [1 << index for index in range(len(MATCH_FEATURES))]
_ALL_SUBSETS = list(range(1 << len(MATCH_FEATURES)))


@dataclass(frozen=True)
class MatchModel:
    """The log odds of a match when no features agree, and the match weight each feature adds."""

    base: float
    evidence: tuple[float, ...]

    def probability(self, subset: int) -> float:
        """Return the match probability for a pair agreeing on exactly the features in `subset`."""
        bit_weights = zip(_SINGLE_FEATURE_SUBSETS, self.evidence, strict=True)
        log_odds = self.base + sum(
            weight for bit, weight in bit_weights if subset & bit
        )
        return 1 / (1 + math.exp(-log_odds))


def build_person_features(people: DataFrame, contacts: DataFrame) -> DataFrame:
    """Build each person's `surname` and `MATCH_FEATURES` from match keys and primary contacts."""
    return people.join(contacts.hint("merge"), "pco_person_id", "left").select(
        "pco_person_id",
        cleaned("last_key").alias("surname"),
        cleaned("first_key").alias("first_name"),
        cleaned("nickname_key").alias("nickname"),
        phone_key("pco_phone").alias("phone"),
        cleaned("pco_zip").alias("postal_code"),
        array("pco_campus_id").alias("campuses"),
    )


def build_user_features(users: DataFrame, campuses: DataFrame) -> DataFrame:
    """Build each user's `surname` and `MATCH_FEATURES`. A first name may also match a nickname."""
    sites = users.select(
        "es_user_id", explode(split_comma_list("site")).alias("es_location_id")
    )
    user_campuses = (
        skew_safe_lookup(sites, campuses.hint("merge"), ["es_location_id"], "inner")
        .groupBy("es_user_id")
        .agg(collect_set("pco_campus_id").alias("campuses"))
    )
    first_name = cleaned_lower("first_name")
    return users.join(user_campuses.hint("merge"), "es_user_id", "left").select(
        "es_user_id",
        cleaned_lower("username").alias("email"),
        cleaned_lower("last_name").alias("surname"),
        first_name.alias("first_name"),
        first_name.alias("nickname"),
        phone_key("phone").alias("phone"),
        cleaned("zip_postal_code").alias("postal_code"),
        "campuses",
    )


def learn_match_ranking(
    people: DataFrame, users: DataFrame, emails: DataFrame, held_out: Column
) -> DataFrame:
    """Return each user's best-matching person with the same surname, and the match `score`.

    `people` and `users` hold match features. The shared `emails` are used only to label training
    pairs, and `held_out` users are excluded from training.
    """
    people = materialize(people.dropna(subset="surname"), "person-traits")
    users = materialize(users.withColumn("held_out", held_out), "user-traits")
    model = fit_match_model(people, users.filter("not held_out"), emails)

    scores = lit([model.probability(subset) for subset in _ALL_SUBSETS])
    best_match = F.max(
        struct(scores[col("subset")].alias("score"), "subset", "pco_person_id")
    )
    return (
        _find_subset_matches(people, users, ["surname"], _ALL_SUBSETS)
        .groupBy("es_user_id", "held_out")
        .agg(F.max("people").alias("candidate_count"), best_match.alias("best"))
        .select(
            "es_user_id",
            "candidate_count",
            "held_out",
            "best.pco_person_id",
            "best.score",
        )
    )


def fit_match_model(
    people: DataFrame, users: DataFrame, emails: DataFrame
) -> MatchModel:
    """Fit the model on users who share both an email and a surname with a person.

    That person is labelled a match for the user, and all others with the surname are non-matches.
    """
    people_with_email = people.join(emails.hint("merge"), "pco_person_id")
    email_keys = ["surname", "email"]
    labels = people_with_email.select(email_keys).distinct()
    labelled = skew_safe_lookup(users, labels.hint("merge"), email_keys, "left_semi")
    subsets = [_EMPTY_SUBSET, *_SINGLE_FEATURE_SUBSETS]
    totals = (
        union_all(
            [
                _find_subset_matches(people, labelled, ["surname"], subsets).selectExpr(
                    "subset", "people"
                ),
                _find_subset_matches(
                    people_with_email, labelled, email_keys, subsets
                ).selectExpr("subset", "people as partners"),
            ]
        )
        .fillna(0)
        .groupBy("subset")
        .agg(F.sum("partners"), F.sum("people") - F.sum("partners"))
    )
    pair_counts = dict.fromkeys(subsets, (0, 0)) | {
        row[0]: row[1:] for row in totals.collect()
    }

    def smoothed_log_odds(positives: int, negatives: int) -> float:
        return math.log((positives + 1) / (negatives + 1))

    match_count, non_match_count = pair_counts[_EMPTY_SUBSET]
    base_log_odds = smoothed_log_odds(match_count, non_match_count)
    weights = []
    for subset in _SINGLE_FEATURE_SUBSETS:
        m_probability = (pair_counts[subset][0] + 1) / (match_count + 2)
        u_probability = min(
            (pair_counts[subset][1] + 1) / (non_match_count + 2), m_probability
        )
        disagreement_weight = math.log((1 - m_probability) / (1 - u_probability))
        base_log_odds += disagreement_weight
        weights.append(math.log(m_probability / u_probability) - disagreement_weight)
    return MatchModel(base_log_odds, tuple(weights))


def _find_subset_matches(
    people: DataFrame, users: DataFrame, blocking_keys: list[str], subsets: list[int]
) -> DataFrame:
    """Return the count and lowest ID of matching people in the block, per user and `subset`."""
    join_keys = [*blocking_keys, "subset", "values"]
    candidates = (
        _explode_feature_subsets(people, subsets)
        .groupBy(join_keys)
        .agg(count("*").alias("people"), F.min("pco_person_id").alias("pco_person_id"))
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it would broadcast.
    return skew_safe_lookup(
        _explode_feature_subsets(users, subsets),
        candidates.hint("merge"),
        join_keys,
        "inner",
    )


def _explode_feature_subsets(records: DataFrame, subsets: list[int]) -> DataFrame:
    """Explode records into each `subset` whose features are all non-null, with their `values`."""
    bits = dict(zip(MATCH_FEATURES, _SINGLE_FEATURE_SUBSETS, strict=True))
    null_mask = " + ".join(
        f"if({feature} is null, {bit}, 0)" for feature, bit in bits.items()
    )
    values = ", ".join(
        f"if(subset & {bit} > 0, {feature}, '')" for feature, bit in bits.items()
    )
    campus_expr = f"explode(if(subset & {bits['campuses']} > 0, campuses, array(null)))"
    return (
        records.withColumn("subset", explode(lit(subsets)))
        .withColumn("campuses", expr(campus_expr))
        .filter(f"subset & ({null_mask}) = 0")
        .withColumn("values", expr(f"array({values})"))
    )
