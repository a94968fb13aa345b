"""Tests for per-church row-level access, PII isolation, and live views of post-build changes."""

from datetime import date

import pytest

from belfry import Warehouse
from belfry.cli import main
from belfry.publishing import churches
from belfry.publishing.live_forms import (
    get_forms_since_last_build,
    register_live_form_views,
)
from belfry.publishing.queries import publish_church_reporting
from tests.examples import (
    SEPTEMBER_SETTINGS,
    email,
    make_attendance_rows,
    make_single_village_tables,
    make_user,
)
from tests.support import collect_multiset, collect_rows, make_sheet_rows, write_tables

PII_COLUMNS = {"pco_email", "es_email", "pco_phone", "last_submitted_by"}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Publish reports where `N` and `../n` share a campus, `S` has none, and V3's church is unknown."""
    tables = make_single_village_tables()
    base_dir = tmp_path_factory.mktemp("churches")
    tables["sheet_churches"] += make_sheet_rows(
        "church_code church_name", ("../n", "NORTH"), ("S", "South")
    )
    village_churches = [("V1", "N"), ("V2", "S"), ("V3", "s")]
    tables["sheet_villages"] = make_sheet_rows(
        "village_id church_code", *village_churches
    )
    tables["sheet_roster"] += make_sheet_rows(
        "person_local_id village_id", ("y", "V2"), ("z", "V3")
    )
    # The email addresses are synthetic. The form's church code differs from its village's.
    tables["sheet_submissions"] += make_sheet_rows(
        "submission_id village_id church_code gathering_date status submitted_by",
        ("s7", "V2", "N", "2026-09-02", "processed", "leader@example.org"),
    )
    tables["pco_people"].append(email(1, "cy@example.org"))
    data_dir = write_tables(
        base_dir / "raw", **tables, es_users=[make_user(1, "Flo Elm")]
    )
    return str(base_dir), publish_church_reporting(
        spark, data_dir, str(base_dir), SEPTEMBER_SETTINGS
    )


def get_visible_villages(session, prefix: str) -> list[list[str]]:
    """Return the sorted village, member and person IDs visible in the three reporting views."""
    id_expr_by_mart = {
        "mart_village_attendance": "village_id",
        "mart_member_engagement": "person_local_id",
        "mart_person_engagement": "primary_source || person_id",
    }
    return [
        sorted(
            value
            for (value,) in collect_rows(
                session.sql(f"select {id_expr} from {prefix}_{mart}")
            )
        )
        for mart, id_expr in id_expr_by_mart.items()
    ]


@pytest.mark.parametrize(
    ("church_code", "expected"),
    [
        ("N", [["V1"] * 4, list("cdefg"), ["pco1"]]),
        ("../n", [[], [], ["pco1"]]),
        ("S", [["V2"], ["y"], []]),
        ("s", [[], [], []]),
        (churches.NETWORK_AUDIENCE, [[], [], []]),
    ],
)
def test_church_views_expose_only_own_rows(spark, published, church_code, expected):
    session = spark.newSession()
    views = churches.publish_church_views(session, published[0], church_code)
    assert get_visible_villages(session, "church") == expected
    for view_df in map(session.table, views):
        assert (
            "PartitionFilters: [isnotnull(audience"
            in view_df._jdf.queryExecution().toString()
        )


def test_network_views_expose_every_row_once(spark, published, capsys):
    session = spark.newSession()
    churches.publish_network_views(session, published[0])
    people = ["es_only1", "pco1", "pco2", "pco3"]
    assert get_visible_villages(session, "network") == [
        ["V1"] * 4 + ["V2"],
        list("cdefgyz"),
        people,
    ]
    assert collect_multiset(
        published[1].filter("church_code is null"), "record_id"
    ) == dict.fromkeys(zip(["z", "es_only:1", "pco:2", "pco:3"]), 1)
    query = "select 'rows: ' || count(*) from church_mart_member_engagement"
    assert main(["report", query, "--warehouse", published[0], "--church", "N"]) == 0
    assert "rows: 5" in capsys.readouterr().out


def test_pii_is_written_only_to_restricted_tables(spark, published):
    output_dir = published[0]
    for mart in churches.REPORTS:
        assert not PII_COLUMNS & set(
            spark.read.parquet(f"{output_dir}/reporting/{mart}").columns
        )
    contacts_df = churches.get_restricted_table(
        spark, output_dir, "mart_person_engagement"
    ).read()
    assert collect_rows(contacts_df.dropna(thresh=3)) == [
        ("pco", "1", "cy@example.org", None, None)
    ]
    submitters_df = churches.get_restricted_table(
        spark, output_dir, "mart_village_attendance"
    ).read()
    assert collect_multiset(submitters_df, "last_submitted_by") == {
        ("leader@example.org",): 1,
        (None,): 4,
    }


def test_published_tables_preserve_all_mart_rows_and_columns(
    spark, messy_dir, tmp_path
):
    session = spark.newSession()
    publish_church_reporting(session, messy_dir, str(tmp_path))
    mart_dfs = Warehouse(session, messy_dir).together(*churches.REPORTS)
    for mart_df, (name, report) in zip(mart_dfs, churches.REPORTS.items(), strict=True):
        published_df = session.table(f"network_{name}")
        assert published_df.dtypes == mart_df.drop(*report.restricted).dtypes
        if report.restricted:
            restricted_df = churches.get_restricted_table(
                session, str(tmp_path), name
            ).read()
            published_df = published_df.join(restricted_df, list(report.key), "full")
        assert collect_multiset(
            published_df.select(mart_df.columns)
        ) == collect_multiset(mart_df)


def test_republishing_revokes_previous_church_access_to_reassigned_village(
    spark, tmp_path
):
    for church_code in "AB":
        for name, report in churches.REPORTS.items():
            columns = [
                *report.key,
                report.scope,
                *report.restricted,
                report.attendances,
            ]
            mart_df = spark.range(1).selectExpr(
                *(f"string(id) as {column}" for column in columns)
            )
            viewers_df = mart_df.selectExpr(
                report.scope, f"'{church_code}' seen_by", "true is_network_copy"
            )
            churches.write_report(name, mart_df, viewers_df, str(tmp_path))
        assert collect_multiset(
            churches.build_access_list(spark, str(tmp_path)), "church_code"
        ) == {(church_code,): 3}


def test_live_views_show_new_forms_and_added_attendance_without_republishing(
    spark, tmp_path, capsys
):
    data_dir = write_tables(tmp_path / "raw", **make_single_village_tables())
    output_dir = str(tmp_path / "warehouse")
    Warehouse(spark, data_dir, output_dir=output_dir).build("fact_village_submission")
    session = spark.newSession()
    register_live_form_views(session, data_dir, output_dir)
    assert collect_rows(get_forms_since_last_build(session)) == []

    forms = make_sheet_rows(
        "submission_id village_id gathering_date",
        ("s7", "V1", "10/6/26"),
        ("s7", "V2"),
        ("s1",),
    )
    attendance_rows = make_attendance_rows({"s5": "cd"})
    write_tables(
        tmp_path / "raw", sheet_submissions=forms, sheet_attendance_log=attendance_rows
    )
    assert sorted(
        collect_rows(get_forms_since_last_build(session).drop("submitted_at"))
    ) == [
        ("s5", "grown", "V1", date(2026, 9, 22), 1, 3),
        ("s7", "new", "V2", date(2026, 10, 6), None, 0),
    ]
    assert main(["new-forms", "--data", data_dir, "--warehouse", output_dir]) == 0
    assert "grown" in capsys.readouterr().out
