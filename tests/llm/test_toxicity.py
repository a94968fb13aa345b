"""The CRF tagger computes exact marginals and learns toxic spans from span or document labels."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from belfry.llm import toxicity
from belfry.llm.crf import fit_crf, forward_backward
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    make_text,
    words,
)
from tests.support import collect_multiset, collect_by_key, make_df, collect_rows

# Insults made up for the tests.
INSULTS = ["grubnik", "snarfwit", "plonkard"]
TEXT_SPANS_SCHEMA = "text string, spans array<struct<start: int, end: int>>"


def make_toxic_text(seed: int) -> str:
    rng, tokens = random.Random(seed), words(seed, 80)
    for _ in range(2):
        tokens.insert(rng.randrange(80), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (n, make_toxic_text(n) if n % 6 == 0 else make_text(n, 80)) for n in range(240)
    ]
    # A harmless rare word in a heavily duplicated toxic text must not be learned as toxic.
    rows += [
        (n, f"{make_toxic_text(0)} a rarity of ours {n}") for n in range(300, 600, 6)
    ]
    labels = [(n, int(n % 6 == 0)) for n, _ in rows] + [
        (None, 1),
        (1, None),
        (0, 0),
        (-3, 0),
    ]
    labels = make_df(spark, "doc_id long, toxic int", labels)
    return toxicity.train_from_labels(
        make_documents_df(spark, rows + make_edge_case_rows()), labels
    )


@pytest.mark.parametrize("length", [1, 2, 5, 8])
def test_forward_backward_matches_brute_force(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(0, 3, length)
    transitions = rng.normal(0, 2, length)
    transitions[::4] = 0
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=length)))
    pair_indicators = tag_sequences * np.roll(tag_sequences, 1, axis=1)
    weights = np.exp(tag_sequences @ emissions + pair_indicators @ transitions)
    unary_marginals, pairwise_marginals, log_partition = forward_backward(
        emissions, transitions
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals[1:] == pytest.approx(
        (weights @ pair_indicators / weights.sum())[1:]
    )


def test_learns_transition_weight_from_consecutive_tags():
    tags = np.tile([False] * 6 + [True] * 6, 50)
    features = np.zeros((1, len(tags)), np.uint64)
    assert fit_crf(features, tags, np.array([0, len(tags)]), np.array([0.1])).bond > 2


def test_drop_toxic_generalizes_to_unseen_documents(spark, tagger):
    rows = [
        (n, make_toxic_text(n) if n % 2 else make_text(n, 400) + " rarity")
        for n in range(1000, 1100)
    ]
    non_toxic_df = toxicity.drop_toxic(
        make_documents_df(spark, rows + make_edge_case_rows()), tagger
    )
    assert collect_multiset(non_toxic_df, "doc_id", "text") == Counter(
        rows[::2] + make_edge_case_rows()
    )
    assert_colliding_columns_preserved(non_toxic_df)


def test_offsets_are_code_points_and_long_text_does_not_dilute_score(spark, tagger):
    long_text = make_text(5, 50_000) + " snarfwit"
    rows = [
        (1, "🙂 hé “GRUBNIK” ba ce plonkard, snarfwit."),
        (2, long_text),
        (3, None),
        (4, "!"),
    ]
    scored_df = toxicity.score_toxicity(make_documents_df(spark, rows), tagger)
    actual = collect_by_key(scored_df, "doc_id", "toxicity.score", "toxicity.spans")
    assert actual[1][1] == [{"start": 6, "end": 13}, {"start": 21, "end": 39}]
    assert actual[2][1] == [{"start": len(long_text) - 8, "end": len(long_text)}]
    assert 0.5 < actual[2][0] <= 1
    assert get_physical_plan(scored_df).count("in_slices(") == 1
    assert actual[3] == actual[4] == (0, [])


@pytest.mark.parametrize("per_class", [50, 300, 1000])
def test_calibrated_score_is_independent_of_class_sample_size(spark, tagger, per_class):
    # Copies of one borderline text, 20% of which are labelled toxic.
    docs_df = make_documents_df(spark, [(n, "ba grubnik ko") for n in range(1000)])
    labels_df = make_df(
        spark, "doc_id long, toxic int", [(n, int(n % 5 == 0)) for n in range(1000)]
    )
    calibrated_tagger = toxicity.calibrate(
        tagger, toxicity.sample_labelled(docs_df, labels_df, per_class)
    )
    ((score,),) = collect_rows(
        toxicity.score_toxicity(docs_df.limit(1), calibrated_tagger), "toxicity.score"
    )
    assert score == pytest.approx(0.2, abs=0.02)


def test_detects_phrases_learned_from_annotated_spans(spark):
    rows = [
        (f"utter grubnik {make_text(n, 20)}", [{"start": 0, "end": 13}])
        for n in range(30)
    ]
    rows += [(make_text(n, 40), None) for n in range(30)] + [
        (None, [{"start": 5, "end": None}, None])
    ]
    tagger = toxicity.fit_tagger(make_df(spark, TEXT_SPANS_SCHEMA, rows).coalesce(2))
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, [(1, "ba utter grubnik ko")]), tagger
    )
    assert collect_rows(scored_df, "toxicity.spans") == [([{"start": 3, "end": 16}],)]


def test_tagger_trained_without_labels_keeps_all_documents(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    labels_df = make_df(spark, "doc_id long, toxic int", [])
    tagger = toxicity.train_from_labels(docs_df, labels_df)
    assert collect_multiset(
        toxicity.drop_toxic(docs_df, tagger), "doc_id", "text"
    ) == Counter(make_edge_case_rows())
    assert (
        collect_rows(toxicity.score_toxicity(make_documents_df(spark, []), tagger))
        == []
    )


def test_mark_cue_words_handles_large_vocabulary(spark):
    # Each synthetic insult occurs eight times, each time in a different context.
    rng, letters = random.Random(2), "klmnopqrstu"
    insults = ["".join(chars) for chars in itertools.product(letters, repeat=4)][
        :10_500
    ]
    rows = [(" ".join(rng.sample(insults, len(insults))), True) for _ in range(8)]
    rows += [
        (" ".join(map(str, rng.sample(range(9000), 9000))), False) for _ in range(50)
    ]
    annotated_df = toxicity.mark_cue_words(
        make_df(spark, "text string, toxic boolean", rows)
    )
    full_text_spans = [{"start": 0, "end": len(rows[0][0])}]
    assert (
        collect_rows(annotated_df.filter("size(spans) > 0"), "spans")
        == [(full_text_spans,)] * 8
    )
