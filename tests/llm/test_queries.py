"""Tests for corpus queries on the sample tables against reference implementations."""

import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from belfry.llm import queries
from tests.llm.corpus import make_documents_df, sha256
from tests.llm.test_near_duplicates import (
    make_edge_case_texts,
    reference_duplicate_classes,
)
from tests.llm.test_tokens import TIKTOKEN
from tests.support import collect_multiset, collect_by_key, collect_rows

SECRET_ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


def column(data_dir: str, table_name: str, key_col: str, value_col: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(key_col)
    return dict(
        zip(table[key_col].to_pylist(), table[value_col].to_pylist(), strict=True)
    )


def test_token_digests(spark, data_dir):
    expected_stored = Counter()
    expected_round_trips = Counter()
    offset = 0
    for doc_id, text in column(data_dir, "documents", "doc_id", "text").items():
        ids = TIKTOKEN.encode_ordinary(text)
        expected_round_trips[
            doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text)
        ] += 1
        expected_stored[
            doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4"))
        ] += 1
        offset += len(ids) + 1
    assert (
        collect_multiset(queries.stored_token_ids(spark, data_dir)) == expected_stored
    )
    assert (
        collect_multiset(queries.bpe_round_trip(spark, data_dir))
        == expected_round_trips
    )


def test_toxicity_of_held_out_documents(spark, data_dir):
    predictions = collect_by_key(
        queries.toxicity_scores(spark, data_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        predictions[n][0] == (zlib.crc32(str(n).encode()) % 5 == 0) for n in predictions
    )
    labels = column(data_dir, "labels", "doc_id", "toxic")
    confusion_matrix = Counter(
        (labels[n], predictions[n][1]) for n in labels if predictions[n][0]
    )
    assert confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 20 * confusion_matrix[0, 1]


def test_repeated_passages_match_reference_sql(spark, data_dir):
    sql = (Path(queries.__file__).parent / "sql/repeated_passages.sql").read_text()
    with duckdb.connect() as connection:
        connection.execute(
            f"create view documents as from '{data_dir}/documents.parquet'"
        )
        expected = Counter(connection.execute(sql).fetchall())
    assert collect_multiset(queries.repeated_passages(spark, data_dir)) == expected


def test_neighbour_recall(spark, data_dir):
    unit_vectors = np.array(
        list(column(data_dir, "embeddings", "vec_id", "embedding").values())
    )
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    ground_truth = {
        (q, n)
        for q in range(0, len(unit_vectors), 50)
        for n in np.argsort(-similarities[q])[:5]
    }
    neighbours = set(
        collect_rows(queries.nearest_neighbours(spark, data_dir), "query_id", "vec_id")
    )
    assert len(neighbours) == len(ground_truth)
    assert len(neighbours & ground_truth) >= 0.9 * len(ground_truth)


def test_secret_digests(spark, data_dir):
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    rules.append(("hex", "[0-9a-f]+", 0, 24))
    findings = {
        row[0]: row[1:]
        for row in collect_rows(queries.secret_findings(spark, data_dir))
    }
    for doc_id, text in column(data_dir, "documents", "doc_id", "text").items():
        expected = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        *counts, digest, spans = findings[doc_id]
        assert counts == [
            sum(finding[1] == rule_index for finding in expected)
            for rule_index in range(3)
        ]
        assert digest == sha256(",".join(finding[2] for finding in expected))
        assert {finding[2] for finding in expected} <= set(spans.split(","))


def test_url_verdicts_use_longest_matching_rule(spark, data_dir):
    verdicts = collect_by_key(
        queries.url_verdicts(spark, data_dir), "page_id", "host", "rule", "verdict"
    )
    urls = column(data_dir, "pages", "page_id", "url")
    assert verdicts.keys() == urls.keys()
    for page_id, url in urls.items():
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matches = [
            (host.lower(), rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        fallback = (host.lower(), None, verdicts[page_id][2])
        assert verdicts[page_id] == max(
            matches, key=lambda match: len(match[1]), default=fallback
        )


def test_near_duplicate_clusters(spark, tmp_path):
    rows = list(enumerate(make_edge_case_texts()[::3]))
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    clusters_df = queries.near_duplicate_classes(spark, str(tmp_path))
    assert collect_multiset(
        clusters_df, "doc_id", "class_id", "class_size"
    ) == reference_duplicate_classes(rows)


def test_mix_meets_source_targets_and_samples_documents_at_most_twice(spark, data_dir):
    mix_pdf = queries.curriculum_mix(spark, data_dir).toPandas()
    texts = column(data_dir, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode().split()) for doc_id, text in texts.items()}
    assert dict(zip(mix_pdf["doc_id"], mix_pdf["size"], strict=True)) == sizes
    assert mix_pdf["taken"].between(0, 2 * mix_pdf["size"]).all()
    source_stats = mix_pdf.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert source_stats["target"].sum() == pytest.approx(1.5 * sum(sizes.values()))
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()
