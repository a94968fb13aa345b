"""Tests for the ML models: held-out accuracy, data leakage, and cold-start behavior."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import array, col, expr, when

from belfry import Warehouse
from belfry.learning import queries, ranking
from belfry.learning.drift import (
    LOOKBACKS,
    predict_member_drift,
    build_training_examples,
)
from belfry.learning.segments import FEATURES, segment_members
from belfry.learning.turnout import forecast_village_turnout
from belfry.scratch import materialize
from tests import examples
from tests.support import (
    collect_by_key,
    make_df,
    make_loaded_row,
    make_resource_row,
    collect_rows,
    write_tables,
)

CUTOFF = date(2026, 3, 1)


@pytest.fixture(scope="module")
def warehouse(spark, sample_data) -> Warehouse:
    return Warehouse(spark, str(sample_data / "sf0.01"))


def replace_from_cutoff(column: str, replacement):
    return when(col("gathering_date") >= CUTOFF, replacement).otherwise(col(column))


def test_drift_model_is_accurate_without_future_leakage(warehouse):
    attendance_df = materialize(warehouse.roll_call, "roll")
    predictions_df = predict_member_drift(attendance_df, CUTOFF, misses=3)
    labeled_pdf = predictions_df.dropna().toPandas()
    drifted = labeled_pdf["drifted"].astype(bool)
    ranks = labeled_pdf["risk"].rank()
    auc = (ranks[drifted].mean() - (drifted.sum() + 1) / 2) / (~drifted).sum()
    assert auc >= 0.85
    assert ((labeled_pdf["risk"] - drifted) ** 2).mean() < drifted.var(ddof=0)

    flipped_flag = replace_from_cutoff("attended_flag", ~col("attended_flag"))
    flipped_df = attendance_df.withColumn("attended_flag", flipped_flag)
    risks_after_flip = collect_by_key(
        predict_member_drift(flipped_df, CUTOFF, misses=3), "person_local_id", "risk"
    )
    assert risks_after_flip == pytest.approx(
        collect_by_key(predictions_df, "person_local_id", "risk"), abs=1e-6
    )


def test_drift_labels_on_messy_data(spark, messy_dir):
    attendance = collect_rows(
        Warehouse(spark, messy_dir).fact_village_attendance.orderBy(
            "gathering_date", "village_id"
        ),
        *("person_local_id", "gathering_date", "attended_flag"),
    )
    expected = {}
    for member_id in {row[0] for row in attendance}:
        before_cutoff = [
            attended
            for person_id, day, attended in attendance
            if person_id == member_id and day < CUTOFF
        ]
        from_cutoff = [
            attended
            for person_id, day, attended in attendance
            if person_id == member_id and day >= CUTOFF
        ]
        if before_cutoff and len(from_cutoff) >= 3:
            expected[member_id] = (len(before_cutoff), not any(from_cutoff[:3]))
    risks_df = queries.predict_member_drift(spark, messy_dir).where(
        "risk between 0 and 1"
    )
    assert expected
    assert (
        collect_by_key(risks_df, "person_local_id", "history_gatherings", "drifted")
        == expected
    )


def test_drift_risk_defaults_to_half_without_training_data(spark):
    schema = "village_id string, gathering_date date, person_local_id string, attended_flag boolean"
    attendance_df = make_df(spark, schema, [("V1", date(2026, 2, 1), "a", True)])
    assert collect_rows(predict_member_drift(attendance_df, CUTOFF, misses=3)) == [
        ("a", 1, None, 0.5)
    ]


@pytest.mark.parametrize("stretch", [4, 1000])
def test_drift_training_examples_cover_full_history(spark, stretch):
    missed_flags = random.Random(1).choices([0, 1, 1], k=60)
    rows = [("a", position, missed) for position, missed in enumerate(missed_flags, 1)]
    history_df = make_df(
        spark, "person_local_id string, position long, missed int", rows
    )
    expected = Counter()
    for offset in range(3, 60):
        windows = [missed_flags[offset : offset + lookback] for lookback in LOOKBACKS]
        expected[
            *(sum(window) / len(window) for window in windows),
            min(missed_flags[offset - 3 : offset]),
        ] += 1
    actual = collect_rows(build_training_examples(history_df, 3, stretch))
    assert {row[:-1]: row[-1] for row in actual} == expected


def test_turnout_forecast_is_stable_when_one_training_village_is_added(spark):
    def forecast(village_count: int) -> float:
        rows = [
            (f"V{i}", CUTOFF + timedelta(weeks=week), 100 if week >= -4 else 50)
            for i in range(village_count)
            for week in range(-8, 1)
        ]
        gatherings_df = make_df(
            spark, "village_id string, gathering_date date, attendee_count long", rows
        )
        return forecast_village_turnout(gatherings_df, CUTOFF).first()[
            "predicted_attendees"
        ]

    # Each village contributes four training examples.
    assert forecast(1) < forecast(7) == pytest.approx(forecast(8), rel=0.005)


def test_turnout_forecast_is_accurate_without_future_leakage(warehouse):
    gatherings_df = materialize(warehouse.turnout, "turnout")

    def forecast(df):
        predictions_df = forecast_village_turnout(df, CUTOFF)
        return predictions_df.orderBy("village_id", "gathering_date").toPandas()

    labeled_pdf = forecast(gatherings_df)
    absolute_errors = (
        labeled_pdf["predicted_attendees"] - labeled_pdf["attendee_count"]
    ).abs()
    assert len(labeled_pdf) >= 200
    assert absolute_errors.sum() <= 0.2 * labeled_pdf["attendee_count"].sum()
    unlabeled_pdf = forecast(
        gatherings_df.withColumn(
            "attendee_count", replace_from_cutoff("attendee_count", None)
        )
    )
    assert list(unlabeled_pdf["predicted_attendees"]) == pytest.approx(
        list(labeled_pdf["predicted_attendees"])
    )


@pytest.mark.parametrize(("villages", "attendees"), [(1, 7), (40, 7), (40, 0)])
def test_constant_turnout_is_forecast_unchanged(spark, villages, attendees):
    days = [date(2026, 1, day) for day in (1, 8, 15, 22)] + [
        date(2026, 2, 5),
        date(2026, 3, 5),
    ]
    rows = [(f"V{i}", day, attendees) for i in range(villages) for day in days]
    rows += [("too new", day, 1) for day in days[2:]]
    gatherings_df = make_df(
        spark, "village_id string, gathering_date date, attendee_count long", rows
    )
    predictions_df = forecast_village_turnout(gatherings_df, CUTOFF)
    forecast = collect_by_key(predictions_df, "village_id", "predicted_attendees")
    assert forecast == pytest.approx(
        {f"V{i}": attendees for i in range(villages)}, abs=0.1
    )


def test_ranking_recovers_held_out_email_matches(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    bridge_df = Warehouse(spark, data_dir).bridge_person_identity.where(
        "match_method = 'email' and lower(trim(pco_last_name)) = lower(trim(es_last_name))"
    )
    true_matches = set(collect_rows(bridge_df, "es_user_id", "pco_person_id"))
    ranked_df = queries.learn_match_ranking(spark, data_dir).where(
        "held_out and candidate_count > 1"
    )
    top_matches = collect_by_key(ranked_df, "es_user_id", "pco_person_id")
    hits = [
        (user_id, top_matches[user_id]) in true_matches
        for user_id in top_matches.keys() & dict(true_matches)
    ]
    assert len(hits) >= 50
    assert sum(hits) >= 0.7 * len(hits)


def test_ranking_selects_top_scoring_candidate_without_held_out_labels(spark):
    rng = random.Random(1)
    feature_schema = ", ".join(
        f"{name} string" for name in ("surname", *ranking.MATCH_FEATURES)
    )

    def add_noise(values: list) -> list:
        return [
            value if rng.random() < 0.7 else rng.choice([*"abc", None])
            for value in values
        ]

    people = {str(i): add_noise(rng.choices("abc", k=6)) for i in range(60)}
    users = {person_id: add_noise(values) for person_id, values in people.items()}
    people_df, users_df = (
        make_df(
            spark,
            f"{key} string, {feature_schema}",
            [(n, *values) for n, values in records.items()],
        ).withColumn("campuses", array("campuses"))
        for key, records in (("pco_person_id", people), ("es_user_id", users))
    )
    users_df = users_df.withColumn("email", col("es_user_id"))
    emails_df = people_df.selectExpr("pco_person_id", "pco_person_id as email")
    model = ranking.fit_match_model(
        people_df, users_df, emails_df.where("int(email) % 2 = 0")
    )
    assert all(weight > 0 for weight in model.evidence)

    def score_pair(user_id: str, person_id: str) -> float:
        feature_pairs = enumerate(
            zip(users[user_id][1:], people[person_id][1:], strict=True)
        )
        return model.probability(
            sum(1 << bit for bit, (a, b) in feature_pairs if a and a == b)
        )

    is_held_out = expr("int(es_user_id) % 2 = 1")
    ranked_df = ranking.learn_match_ranking(people_df, users_df, emails_df, is_held_out)
    top_matches = collect_by_key(
        ranked_df, "es_user_id", "candidate_count", "pco_person_id", "score"
    )
    assert top_matches.keys() == {
        user_id for user_id, values in users.items() if values[0]
    }
    for user_id, (candidate_count, matched_id, match_score) in top_matches.items():
        scores = {
            n: score_pair(user_id, n)
            for n, values in people.items()
            if values[0] == users[user_id][0]
        }
        assert (candidate_count, match_score, scores[matched_id]) == (
            len(scores),
            *[max(scores.values())] * 2,
        )


def test_campus_feature_matches_any_user_site(spark, tmp_path):
    people, users = [], []
    for record_id in range(0, 12, 2):
        name = f"Al Name{record_id}"
        address = f"{record_id}@example.org"
        people += [
            examples.make_person(record_id, name, "7"),
            examples.email(record_id, address),
        ]
        people.append(examples.make_person(record_id + 1, name, "8"))
        users.append(examples.make_user(record_id, name, username=address, site="7"))
    data_dir = write_tables(
        tmp_path,
        pco_people=people,
        es_users=[*users, examples.make_user(99, "Al Name0", site="3, 7,7")],
        pco_lookups=[make_resource_row("Campus", site, name=site) for site in "378"],
        es_locations=[make_loaded_row(id=site, name=site) for site in "378"],
    )
    ranked_df = queries.learn_match_ranking(spark, data_dir)
    top_matches = collect_by_key(
        ranked_df, "es_user_id", "pco_person_id", "candidate_count", "score"
    )
    assert top_matches["99"] == top_matches["0"] == ("0", 2, pytest.approx(7 / 8))


def test_segments_have_low_variance_and_are_ordered_by_attendance(warehouse):
    members_pdf = segment_members(warehouse.member_engagement).toPandas()
    features = members_pdf[FEATURES]
    segments = members_pdf.groupby("segment")
    within_cluster_sse = (
        ((features - segments[FEATURES].transform("mean")) ** 2).to_numpy().sum()
    )
    assert (
        within_cluster_sse <= 0.2 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    rates = segments["attendance_rate"].mean()
    assert list(rates.index) == [1, 2, 3, 4]
    assert rates.is_monotonic_decreasing
    assert members_pdf.groupby(FEATURES)["segment"].nunique().max() == 1


@pytest.mark.parametrize(
    ("rates", "expected"), [([], []), ([0.2, 0.9, 0.2], [2, 1, 2])]
)
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, rates, expected):
    schema = (
        "person_local_id int, engagement_status string, attendance_rate double,"
        " attendance_rate_last_28_days double, consecutive_misses long"
    )
    rows = [
        (person_id, "engaged", rate, None, 25) for person_id, rate in enumerate(rates)
    ]
    segmented_df = segment_members(
        make_df(spark, schema, [*rows, (9, "retired", 0.5, 0.5, 0)])
    )
    actual = collect_rows(
        segmented_df.orderBy("person_local_id"), "recent_rate", "miss_score", "segment"
    )
    assert actual == [(0.0, 1.0, segment) for segment in expected]
