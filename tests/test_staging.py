"""Tests for staging views, invalid value reports and scan efficiency."""

import re

from belfry import Table, Warehouse
from belfry.plans.warehouse import ValidatedWarehouse
from belfry.quality.queries import check_resource_types
from belfry.session import run_concurrently
from belfry.staging.queries import publish_staging_views, stage_people
from belfry.staging.type_problems import quarantine_invalid_rows
from belfry.staging.views import VIEWS, publish_views, stage_source
from tests.examples import make_person
from tests.support import (
    collect_multiset,
    make_loaded_row,
    make_resource_row,
    collect_rows,
    make_sheet_rows,
    write_tables,
)


def test_every_source_has_a_view_that_reads_the_raw_table(spark, messy_dir):
    result = publish_staging_views(
        spark, messy_dir, "select count(*) > 0 from stage_emails"
    )
    assert result.first()[0]
    assert len(VIEWS) == 25

    def check_view(name: str) -> None:
        view = spark.table(name)
        assert (
            collect_multiset(view)
            == collect_multiset(stage_source(spark, messy_dir, VIEWS[name]))
            != {}
        )
        assert all(messy_dir in file for file in view.inputFiles())

    run_concurrently(spark, check_view, VIEWS)


def test_published_views_reflect_added_and_replaced_files(spark, tmp_path):
    def make_tables(*ids: str) -> dict:
        return {
            "sheet_submissions": make_sheet_rows("submission_id", *zip(ids)),
            "pco_people": [make_person(int(record_id), "Bo Reed") for record_id in ids],
            "es_users": [make_loaded_row(id=int(record_id)) for record_id in ids],
        }

    def run_query(query: str) -> list:
        return sorted(row[0] for row in collect_rows(spark.sql(query)))

    publish_views(
        spark, write_tables(tmp_path / "raw", **make_tables("1")), lineage=True
    )
    assert run_query("select submission_id from stage_submissions") == ["1"]
    assert run_query("select person_local_id from stage_roster") == []

    new_batch = make_tables("2", "3")
    write_tables(tmp_path / "raw", **new_batch)
    write_tables(
        tmp_path / "edited",
        sheet_roster=make_sheet_rows("person_local_id", ("a",), ("b",)),
    )
    roster_file = "sheet_roster.parquet/part-0.parquet"
    (tmp_path / "raw" / roster_file).write_bytes(
        (tmp_path / "edited" / roster_file).read_bytes()
    )
    assert run_query("select submission_id from stage_submissions") == ["1", "2", "3"]
    assert run_query("select person_local_id from stage_roster") == ["a", "b"]
    person_raw_id, user_raw_id = (
        new_batch[table][0]["raw_id"] for table in ("pco_people", "es_users")
    )
    assert run_query("select raw_id from stage_people where pco_person_id = 2") == [
        person_raw_id
    ]
    assert run_query("select raw_id from stage_es_users where es_user_id = 2") == [
        user_raw_id
    ]


def test_type_errors_are_stored_and_logged(spark, tmp_path, caplog):
    people = [make_person(1, "Bo Reed", child="yes", grade=3)]
    data_dir = write_tables(tmp_path / "raw", pco_people=people)
    staged = stage_people(spark, data_dir, str(tmp_path))
    assert collect_rows(staged, "is_child", "grade") == [(None, 3)]
    report = Table(spark, f"{tmp_path}/quality/type_problems/Person")
    assert collect_rows(report.read(), "id", "attribute", "bad_value") == [
        ("1", "child", "yes")
    ]
    assert report.path in caplog.text


def test_invalid_rows_are_quarantined_once_with_all_columns(spark, tmp_path):
    invalid_row = make_person(1, "Bo Reed", child="yes", grade=1.5)
    data_dir = write_tables(
        tmp_path / "raw", pco_people=[invalid_row, make_person(2, "Cy Moss")]
    )
    assert check_resource_types(spark, data_dir, str(tmp_path)).count() == 2
    quarantined = Table(spark, f"{tmp_path}/quality/quarantine").read()
    assert collect_rows(quarantined, *invalid_row) == [tuple(invalid_row.values())]
    report = Table(spark, f"{tmp_path}/quality/type_tests").read()
    assert collect_rows(report, "run_status") == [("error",)]


def test_warehouse_build_quarantines_same_rows_as_standalone_check(spark, tmp_path):
    superseded = make_person(1, "Bo Reed", child="yes")
    current = make_person(1, "Bo Reed", grade="x", updated_at="2026-01-02T00:00:00Z")
    # The attributes JSON is deliberately truncated.
    truncated = make_resource_row("FieldDatum", 1) | {"attributes": '{"value":"a'}
    data_dir = write_tables(
        tmp_path / "raw",
        pco_people=[superseded, current, truncated, make_person(2, "Cy Moss")],
        pco_activity=[make_resource_row("Headcount", 1, total=1.5)],
    )
    warehouse = ValidatedWarehouse(spark, data_dir)
    quarantined = collect_rows(warehouse.offenders().orderBy("raw_id"))
    assert quarantined == collect_rows(
        quarantine_invalid_rows(spark, data_dir, str(tmp_path)).orderBy("raw_id")
    )
    assert len(quarantined) == 4
    assert collect_multiset(warehouse.stage_people) == collect_multiset(
        Warehouse(spark, data_dir).stage_people
    )


def test_json_with_trailing_text_is_malformed_and_invalid_numbers_are_reported_verbatim(
    spark, tmp_path
):
    # The first document is deliberately corrupted.
    documents = ['{"first_name":"A"},"x":1', '{"grade":1e3}']
    people = [
        make_person(n, "Bo Reed") | {"attributes": text}
        for n, text in enumerate(documents)
    ]
    data_dir = write_tables(tmp_path / "raw", pco_people=people)
    problems = collect_multiset(
        check_resource_types(spark, data_dir, str(tmp_path)), "problem", "bad_value"
    )
    assert problems == {("malformed", None): 1, ("ill_typed", "1e3"): 1}
    assert Table(spark, f"{tmp_path}/quality/quarantine").read().count() == 2


def test_narrow_projection_parses_one_json_column_once_and_shuffles_once(
    spark, messy_dir, capsys
):
    Warehouse(spark, messy_dir).stage_people.select("first_name", "birthdate").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(type,Person)" in plan
    assert "relationships" not in plan
    assert plan.count("from_json(") - plan.count("THEN from_json(") == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
