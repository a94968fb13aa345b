"""Tests for each corpus pipeline stage with injected test cases, edge cases and empty input."""

from collections import Counter

from pyspark.sql.functions import col, length

import corpus_pipeline
from belfry.llm import curriculum
from belfry.llm.queries import SCHEDULES
from belfry.scratch import materialize
from tests.llm.corpus import make_documents_df, make_edge_case_rows, make_text
from tests.llm.test_tokens import TIKTOKEN
from tests.llm.test_toxicity import make_toxic_text
from tests.support import make_df, collect_rows

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {
        n: make_toxic_text(n) if n % 6 == 0 else make_text(n, 200) for n in range(240)
    }
    labels = [(n, None, int(n % 6 == 0)) for n in range(200)]
    make_df(spark, LABEL_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")
    # The password is a dummy value for this test.
    injected = {
        301: texts[1],
        302: f"{texts[2]} more",
        303: "my password: tr0ub4dor ok",
    }
    rows = [(n, text, "abcd"[n % 4]) for n, text in (texts | injected).items()]
    docs, outputs = make_documents_df(spark, rows + make_edge_case_rows()), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        assert docs.filter(length("text") != col("n_chars")).isEmpty()
        outputs[name] = Counter(collect_rows(docs, "doc_id", "text"))

    non_toxic_rows = Counter((n, text) for n, text in texts.items() if n % 6)
    assert outputs["toxicity"] == non_toxic_rows + Counter(
        [*injected.items(), *make_edge_case_rows()]
    )
    dropped_rows = outputs["toxicity"] - outputs["near_dedup"]
    assert {row[0] for row in dropped_rows} == {301, 302, None, 9000, 9001, 9002}
    assert outputs["near_dedup"] - outputs["secret_scan"] == {(303, injected[303]): 1}
    assert outputs["secret_scan"] - outputs["near_dedup"] == {
        (303, "my password: [REDACTED] ok"): 1
    }
    assert outputs["mix_sources"].keys() <= outputs["secret_scan"].keys()
    assert max(outputs["mix_sources"].values()) == 2

    sorted_df = corpus_pipeline.tokenize(spark, docs, "").orderBy("training_order")
    token_rows = collect_rows(sorted_df, "doc_id", "ids", "is_lossless")
    file_dfs = (spark.read.parquet(file) for file in sorted(docs.inputFiles()))
    mixed_rows = [
        row for file_df in file_dfs for row in collect_rows(file_df, "doc_id", "text")
    ]
    assert [(row[0], TIKTOKEN.decode(row[1])) for row in token_rows] == mixed_rows
    assert all(row[2] for row in token_rows)


def test_preserves_training_order_with_multiple_files_per_task(spark, tmp_path):
    docs = make_documents_df(
        spark, [(n, make_text(n, 5 + n % 7), "abc"[n % 3]) for n in range(300)]
    )
    mixed_df = corpus_pipeline.mix_sources(spark, docs, "")
    mixed_df.write.option("maxRecordsPerFile", 20).parquet(f"{tmp_path}/mixed")
    tokens_df = corpus_pipeline.tokenize(
        spark, spark.read.parquet(f"{tmp_path}/mixed"), ""
    )
    expected_df = curriculum.build_mix(
        docs, curriculum.assign_schedules_round_robin(docs, SCHEDULES)
    )
    assert collect_rows(tokens_df.orderBy("training_order"), "doc_id") == collect_rows(
        expected_df, "doc_id"
    )


def test_empty_input_produces_no_tokens(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, LABEL_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert (
        collect_rows(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/tokens"))
        == []
    )
    assert "ids" in spark.read.parquet(f"{tmp_path}/tokens").columns
