"""Tests for lineage, schema discovery, and membership changes derived from record history."""

import json
import random
from datetime import date

from pyspark.sql.functions import col, lit

from belfry import Table
from belfry.models.queries import membership_movements
from belfry.operators.json_shapes import json_shape, shape_paths
from belfry.quality.queries import discover_resource_schemas
from belfry.staging.queries import trace_staged_records
from tests.support import (
    collect_multiset,
    collect_by_key,
    make_df,
    make_loaded_row,
    make_resource_row,
    collect_rows,
    utc,
    write_tables,
)

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def reference_json_paths(text: str) -> set[tuple[str, str]]:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def walk(path: str, value) -> set[tuple[str, str]]:
        if isinstance(value, tuple):
            return {(path, "object")}.union(
                *(walk(f"{path}.{key}", item) for key, item in value)
            )
        if isinstance(value, list):
            return {(path, "array")}.union(*(walk(f"{path}[]", item) for item in value))
        return {(path, JSON_TYPES[type(value)])}

    try:
        return walk(
            "$",
            json.loads(text, object_pairs_hook=tuple, parse_constant=reject_constant),
        )
    except ValueError:
        return {("$", "malformed")}


def random_json_value(rng: random.Random, depth: int):
    strings = ["", "a", "a.b", "1", '":"', "\\", "{[", "end", "é\n", "true"]
    children = [
        random_json_value(rng, depth - 1)
        for _ in range(rng.randint(0, 3) if depth else 0)
    ]
    members = {rng.choice(strings): item for item in children}
    scalar = rng.choice([*strings, 0, -7, 1.5e30, 2**70, True, False, None])
    return rng.choice([scalar, children, members, members])


def test_shape_paths_match_strict_parser_for_valid_and_malformed_json(spark):
    rng = random.Random(1)
    valid_docs = [
        json.dumps(random_json_value(rng, 3), indent=rng.choice([None, 1]))
        for _ in range(500)
    ]
    # These documents are deliberately corrupted, though some are still valid JSON.
    corrupted_docs = [
        text[:pos] + rng.choice([*",]}0-.e\\'\"", ""]) + text[pos + 1 :]
        for text in valid_docs * 4
        for pos in [rng.randrange(len(text) + 1)]
    ]
    edge_cases = [
        '{"a":1,"a":[]}',
        '{"a":' * 15 + "[1]" + "}" * 15,
        json.dumps(['x"'] * 50_000),
    ]
    edge_cases += [
        "1e999",
        "",
        " ",
        "NaN",
        '1,"end"]',
        '{}],"end"',
        "{'a':1}",
        "01",
        '"\t"',
        "[1,]",
    ]
    documents = [*valid_docs, *corrupted_docs, *edge_cases, "{} {}"]
    shapes_df = make_df(
        spark, "shape_id long, text string", list(enumerate(documents))
    ).select("shape_id", lit("$").alias("root"), json_shape(col("text")).alias("shape"))
    expected = {
        (n, *typed_path): 1
        for n, text in enumerate(documents)
        for typed_path in reference_json_paths(text)
    }
    assert collect_multiset(shape_paths(shapes_df)) == expected


def test_schema_discovery_detects_new_field_and_type_change(spark, tmp_path):
    headcounts = [
        make_resource_row("Headcount", 1, total=4),
        make_resource_row("Headcount", 1, total=5, extracted_at="2026-01-02"),
        make_resource_row("Headcount", 2, total=6),
        make_resource_row(
            "Headcount", 2, total=7, rooms=[1, 2], extracted_at="2026-01-03"
        ),
        make_resource_row("Headcount", 3, total="8", extracted_at="2026-01-04"),
        make_resource_row("Headcount", 4) | {"attributes": None},
    ]
    schemas_df = discover_resource_schemas(
        spark, write_tables(tmp_path, pco_activity=headcounts)
    )
    jan_1, _, jan_3, jan_4 = (utc(f"2026-01-0{day}") for day in range(1, 5))
    assert sorted(collect_rows(schemas_df.drop("source_table", "type"))) == [
        ("attributes", "object", 5, 3, jan_1, jan_4, False),
        ("attributes.rooms", "array", 1, 1, jan_3, jan_3, False),
        ("attributes.rooms[]", "number", 1, 1, jan_3, jan_3, False),
        ("attributes.total", "number", 4, 2, jan_1, jan_3, True),
        ("attributes.total", "string", 1, 1, jan_4, jan_4, True),
        ("relationships", "object", 6, 4, jan_1, jan_4, False),
    ]


def version(
    person_id: int, updated_on: str | None, loaded_on: str, campus=None, status=None
) -> dict:
    relationships = {"primary_campus": campus}
    updated_at = updated_on and f"2026-{updated_on}T00:00:00Z"
    return make_resource_row(
        "Person",
        person_id,
        relationships,
        f"2026-{loaded_on}",
        updated_at=updated_at,
        membership=status,
    )


def test_lineage_points_to_latest_version_not_last_delivery(spark, tmp_path):
    latest_version = version(1, "01-09", "01-10")
    people = [
        version(1, "01-01", "01-02"),
        latest_version,
        version(1, "01-05", "01-20"),
    ]
    people += [
        version(1, None, "01-21"),
        make_resource_row("Email", 1),
        make_resource_row("CheckIn", 1),
    ]
    data_dir = write_tables(
        tmp_path, pco_people=people, es_users=[make_loaded_row(id=1)]
    )
    lineage_df = trace_staged_records(spark, data_dir)
    counts = collect_by_key(lineage_df, "stream_name", "deliveries", "later_deliveries")
    assert counts == {"Person": (4, 2), "Email": (1, 0), "users": (1, 0)}
    expected = [(latest_version["raw_id"], latest_version["extracted_at"])]
    for df in (
        lineage_df.filter("stream_name = 'Person'"),
        spark.table("stage_people"),
    ):
        assert collect_rows(df, "raw_id", "extracted_at") == expected


def test_movements_separate_transfers_from_status_changes_with_running_totals(
    spark, tmp_path
):
    people = [
        version(1, "01-05", "01-06", "N", "Guest"),
        version(1, "01-20", "01-21", "N", "Guest"),
        version(1, "02-10", "02-11", "N", "Typo"),
        version(1, "02-10", "02-12", "N", "Member"),
        version(1, "04-01", "04-01", "S", None),
        version(2, "01-07", "03-30", "N", "Guest"),
        version(2, None, "03-31", "S", "Member"),
    ]
    data_dir = write_tables(tmp_path / "raw", pco_people=people)
    for _ in range(2):
        movements_df = membership_movements(spark, data_dir, str(tmp_path))
    assert collect_rows(movements_df.orderBy(movements_df.columns)) == [
        (date(2026, 1, 1), "N", "Guest", 2, 0, 0, 0, 0, 2),
        (date(2026, 2, 1), "N", "Guest", 0, 0, 1, 0, 0, 1),
        (date(2026, 2, 1), "N", "Member", 0, 1, 0, 0, 0, 1),
        (date(2026, 4, 1), "N", "Member", 0, 0, 0, 0, 1, 0),
        (date(2026, 4, 1), "S", None, 0, 0, 0, 1, 0, 1),
    ]
    events_df = Table(spark, f"{tmp_path}/snapshots/fact_membership_events").read()
    assert collect_by_key(events_df, "raw_id", "previous_membership", "membership") == {
        people[0]["raw_id"]: (None, "Guest"),
        people[3]["raw_id"]: ("Guest", "Member"),
        people[4]["raw_id"]: ("Member", None),
        people[5]["raw_id"]: (None, "Guest"),
    }
