"""Tests for homomorphic hashing of paragraph multisets and the resulting similarity estimates."""

import hashlib
import re

import pytest
import xxhash
from pyspark.sql.functions import Column, lit

from belfry.llm.fingerprints import MultisetHash, add_fingerprints
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
)
from tests.support import collect_rows


def make_paragraphs_column(numbers: range) -> Column:
    return lit("\n".join(f"paragraph {number}" for number in numbers))


def test_fingerprint_depends_on_paragraph_content_and_counts_but_not_order(spark):
    texts = ["a b\nc", "c\r\n\n\na b\n", "a b\nc\nc", "a b c", "a b\nC", "\n\n"]
    result_df = add_fingerprints(
        make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()])
    )
    rows = collect_rows(result_df, "text", "fingerprint")
    fingerprints = {text: tuple(fingerprint) for text, fingerprint in rows}
    assert len(rows) == len(texts) + len(make_edge_case_rows())
    assert fingerprints[texts[0]] == fingerprints[texts[1]]
    assert fingerprints[None] == fingerprints[""] == fingerprints["\n\n"] == (0,) * 128
    assert len(set(fingerprints.values())) == len(fingerprints) - 3
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    assert_colliding_columns_preserved(result_df)
    assert collect_rows(add_fingerprints(make_documents_df(spark, []))) == []


@pytest.mark.parametrize("scheme", [MultisetHash(), MultisetHash(lanes=16, bits=8)])
def test_incremental_updates_match_recomputation_despite_lane_overflow(spark, scheme):
    original = scheme.of_text(make_paragraphs_column(range(900)))
    updated = scheme.insert(
        scheme.delete(original, make_paragraphs_column(range(300))),
        make_paragraphs_column(range(900, 1000)),
    )
    merged = scheme.merge(
        *(scheme.of_text(make_paragraphs_column(range(n, n + 350))) for n in (300, 650))
    )
    recomputed = scheme.of_text(make_paragraphs_column(range(300, 1000)))
    *fingerprints, hex_digest = (
        spark.range(1)
        .select(updated, merged, recomputed, scheme.to_hex(recomputed))
        .first()
    )
    assert fingerprints == [fingerprints[0]] * 3
    digits = scheme.bits // 4
    assert hex_digest == "".join(
        f"{lane % 2**scheme.bits:0{digits}x}" for lane in fingerprints[0]
    )


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    scheme = MultisetHash(lanes=1024)
    baseline = scheme.of_text(make_paragraphs_column(range(100)))
    empty = scheme.of_text(lit(None))
    variants = [
        scheme.of_text(make_paragraphs_column(range(shift, shift + 100)))
        for shift in (0, 10, 50, 100)
    ]
    pairs = [
        *((baseline, variant) for variant in variants),
        (baseline, empty),
        (empty, empty),
    ]
    similarities = (
        spark.range(1).select(*(scheme.likeness(*pair) for pair in pairs)).first()
    )
    assert similarities == pytest.approx((1, 0.9, 0.5, 0, 0, 1), abs=0.08)
    assert (similarities[0], similarities[4], similarities[5]) == (1, 0, 1)


def reference_fingerprint(text: str | None, scheme: MultisetHash) -> list[int]:
    """Sum an odd hash value in [-15, 15] per line into each lane, using Spark's hash seed of 42."""
    sums = [0] * scheme.lanes
    half_range = 1 << scheme.bits - 1
    for line in re.findall(r"[^\r\n]+", text or ""):
        for lane in range(scheme.lanes):
            seed = xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42)
            digest = xxhash.xxh64_digest(hashlib.sha256(line.encode()).digest(), seed)
            sums[lane] += int.from_bytes(digest, signed=True) >> 59 | 1
    return [(total + half_range) % (2 * half_range) - half_range for total in sums]


@pytest.mark.parametrize("scheme", [MultisetHash(), MultisetHash(lanes=5, bits=8)])
def test_fingerprints_and_similarity_match_reference(spark, scheme):
    rows = [
        *make_edge_case_rows(),
        (1, "a\nb\r\n\nc"),
        (2, "a\n" * 300 + "b"),
        (3, "b\nd\na"),
    ]
    baseline_col = scheme.of_text(lit("a\nb\nd"))
    baseline = reference_fingerprint("a\nb\nd", scheme)
    result_df = add_fingerprints(make_documents_df(spark, rows), scheme)
    result_df = result_df.withColumn(
        "near", scheme.likeness(result_df.fingerprint, baseline_col)
    )
    for text, fingerprint, similarity in collect_rows(
        result_df, "text", "fingerprint", "near"
    ):
        assert fingerprint == reference_fingerprint(text, scheme)
        dot_product = sum(
            left * right for left, right in zip(fingerprint, baseline, strict=True)
        )
        assert similarity == pytest.approx(
            max(0, 2 * dot_product / sum(n * n for n in fingerprint + baseline))
        )
