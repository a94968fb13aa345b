"""Tests that manifests match a reference Merkle tree and that their proofs detect tampering."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, struct, when

from belfry.llm import merkle
from belfry.llm.merkle import ManifestLayout, build_manifest, verify_rows
from belfry.llm.queries import copy_audit
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    get_physical_plan,
    sha256,
)
from tests.support import collect_multiset, collect_by_key, make_df, collect_rows


def leaf_of(row: dict) -> str:
    values = (row.get(name) for name in ManifestLayout.fields)
    return sha256(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each node's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for proof, pos in zip(proofs, positions, strict=True):
            group, offset = groups[pos // arity], pos % arity
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [sha256("".join(group)) for group in groups], [
            n // arity for n in positions
        ]
    return nodes[0], proofs


def reference_copy_audit(rows: list[dict], tamper, arity: int = 8) -> Counter:
    """Return the expected `copy_audit` output when each row's copy is `tamper(row)`."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf_of(r))
    ):
        rows_by_lang[row["lang"]].append(row)
    languages = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subtrees = [
        reference_merkle_tree(list(map(leaf_of, rows_by_lang[lang])), arity)
        for lang in languages
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    report = Counter()
    for lang, (subroot, leaf_proofs), subroot_proof in zip(
        languages, subtrees, subroot_proofs, strict=True
    ):
        for row, leaf_proof in zip(rows_by_lang[lang], leaf_proofs, strict=True):
            node_hash = leaf_of(tamper(row))
            for left, right in leaf_proof + subroot_proof:
                node_hash = sha256(left + node_hash + right)
            digest = sha256(
                "".join(left + right for left, right in leaf_proof + subroot_proof)
            )
            report[
                row["doc_id"],
                leaf_of(row),
                subroot,
                root,
                digest,
                node_hash,
                node_hash == root,
            ] += 1
    return report


def make_corpus(**sizes: int) -> list[dict]:
    """Generate the given number of rows per language, with IDs out of row order."""
    languages = [lang for lang, size in sizes.items() for _ in range(size)]
    return [
        {
            "doc_id": n * 7919 % 10_007 - 50,
            "text": f"Text {n}",
            "lang": lang,
            "source": "é",
        }
        for n, lang in enumerate(languages)
    ]


def audit_uppercased_copy(spark, rows: list[dict]) -> Counter:
    tampered_text = expr("if(doc_id % 2 = 0, replace(text, 'x', 'X'), text)")
    copy_col = struct(*ManifestLayout.fields).withField("text", tampered_text)
    return collect_multiset(
        copy_audit(
            make_df(spark, DOCUMENT_SCHEMA, rows).withColumn("copy", copy_col), "copy"
        )
    )


def upper_case(row: dict) -> dict:
    should_tamper = row["text"] and row["doc_id"] is not None and row["doc_id"] % 2 == 0
    return row | {"text": row["text"].replace("x", "X")} if should_tamper else row


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 1},
        {"a": 9},
        {"a": 1, "b": 1},
        dict(a=1, b=2, c=7, d=8, e=9, f=64, g=65, h=513, é=3),
    ],
)
def test_audit_matches_reference_across_tree_shapes(spark, monkeypatch, sizes):
    monkeypatch.setattr(merkle, "_RUNS_PER_WINDOW", 3)
    rows = make_corpus(**sizes)
    assert audit_uppercased_copy(spark, rows) == reference_copy_audit(rows, upper_case)


def test_audit_handles_nulls_duplicates_and_long_texts(spark):
    languages = [None, "", "\uffff", "🙂"]
    rows = [
        dict(doc_id=n, text=text, lang=lang)
        for n, text in make_edge_case_rows()
        for lang in languages
    ]
    rows += [{"doc_id": 4, "text": "-", "lang": None, "n_chars": -1}] * 30
    assert audit_uppercased_copy(spark, rows) == reference_copy_audit(rows, upper_case)


def test_stored_proofs_verify_original_rows_and_detect_tampering(spark, tmp_path):
    rows = make_corpus(a=11, b=2)
    docs = make_df(spark, DOCUMENT_SCHEMA, rows)
    layout = ManifestLayout(arity=2)
    build_manifest(docs, layout).write.parquet(f"{tmp_path}/manifest")
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")
    assert set(collect_multiset(manifest_df, "root")) == {
        (record[3],) for record in reference_copy_audit(rows, dict, 2)
    }
    sorted_df = manifest_df.filter("lang = 'a'").orderBy("doc_id")
    assert collect_rows(sorted_df, "leaf_index") == list(zip(range(11)))

    docs_with_proofs = docs.join(
        manifest_df.select("doc_id", "proof", "root"), "doc_id"
    )
    changes = {
        "none": {},
        "text": {"text": concat("text", lit(" "))},
        "null to empty": {"n_chars": lit("")},
        "moved border": {"source": concat("source", "lang"), "lang": lit("")},
        "short proof": {"proof": F.slice("proof", 2, 99)},
        "no proof": {"proof": when(lit(False), col("proof"))},
    }
    for name, change in changes.items():
        verified_by_id = collect_by_key(
            verify_rows(docs_with_proofs.withColumns(change)), "doc_id", "verified"
        )
        assert set(verified_by_id.values()) == {name == "none"}


def test_preserves_other_columns_and_overwrites_existing_output_columns(spark):
    existing_columns = dict.fromkeys(
        [*COLLIDING_COLUMNS, "tree", "position", "path", "_piece", "root"], lit("mine")
    )
    manifest_df = build_manifest(
        make_df(spark, DOCUMENT_SCHEMA, make_corpus(a=10)).withColumns(existing_columns)
    )
    preserved_columns = {
        name for name, value in manifest_df.first().asDict().items() if value == "mine"
    }
    assert preserved_columns == existing_columns.keys() - {"leaf", "root"}
    assert manifest_df.columns[-5:] == [
        "leaf",
        "leaf_index",
        "subroot",
        "root",
        "proof",
    ]
    assert manifest_df.columns.count("root") == 1
    plan = get_physical_plan(manifest_df)
    assert "lag(" in plan and "lead(" in plan
    assert not any(
        fragment in plan for fragment in ("text#", "SinglePartition", "Python")
    )
    # The only join assigns leaf indices, so proofs never pass through a join.
    assert ["_piece" in line for line in plan.splitlines() if "Join" in line] == [True]


def test_empty_input_produces_empty_manifest(spark):
    assert audit_uppercased_copy(spark, []) == {}
