"""Tests for empty input and output column name collisions in operators that add columns."""

import pytest
from pyspark.sql.functions import col, lit

from belfry.llm import bpe, curriculum, toxicity
from belfry.llm.fingerprints import add_fingerprints
from belfry.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from belfry.llm.queries import RANKS_FILE, SCHEDULES, URL_RULES
from belfry.llm.repeats import remove_repeats
from belfry.llm.secret_scan import find_secrets
from belfry.llm.segments import vocabulary_path
from belfry.llm.url_rules import classify_urls
from tests.llm.corpus import make_documents_df
from tests.llm.test_toxicity import TEXT_SPANS_SCHEMA
from tests.support import make_df, collect_rows


def score(docs):
    return toxicity.score_toxicity(
        docs, toxicity.fit_tagger(make_df(docs.sparkSession, TEXT_SPANS_SCHEMA, []))
    )


def round_trip(docs):
    return bpe.encode_and_decode(docs, bpe.read_ranks(vocabulary_path(RANKS_FILE)))


def plan(docs):
    return curriculum.plan_mix(
        docs, curriculum.assign_schedules_round_robin(docs, SCHEDULES)
    )


def judge(pages):
    return classify_urls(pages, URL_RULES)


@pytest.mark.parametrize(
    "operator",
    [score, add_fingerprints, judge, round_trip, remove_repeats, plan, find_secrets],
)
def test_handles_empty_input_and_overwrites_existing_output_columns(spark, operator):
    docs = make_documents_df(spark, [(1, "http://a.org/ b")]).withColumn(
        "url", col("text")
    )
    empty_result_df = operator(docs.limit(0))
    assert collect_rows(empty_result_df) == []
    output_columns = set(empty_result_df.columns) - set(docs.columns)
    overwritten_df = operator(
        docs.withColumns(dict.fromkeys(output_columns, lit("mine")))
    )
    assert sorted(overwritten_df.dtypes) == sorted(empty_result_df.dtypes)
    (values,) = collect_rows(overwritten_df, *output_columns)
    assert output_columns and "mine" not in values


def test_near_deduplication_handles_empty_input_and_column_collisions(spark):
    assert collect_rows(find_duplicate_clusters(make_documents_df(spark, []))) == []
    docs = make_documents_df(spark, [(1, "a"), (2, "a")]).withColumn(
        "class_id", lit("mine")
    )
    assert collect_rows(drop_near_duplicates(docs), "doc_id", "class_id") == [
        (1, "mine")
    ]
