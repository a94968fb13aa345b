"""Query plan tests: skewed joins are split, and tables are scanned and parsed only once."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from belfry import Warehouse
from belfry.jobs import JOBS
from belfry.learning import ranking
from belfry.operators.chains import find_cycles
from belfry.operators.spelling import find_similar_words
from belfry.operators.substrings import count_substring_matches
from belfry.plans.warehouse import ValidatedWarehouse, WideWarehouse
from belfry.quality import suites
from belfry.quality.assertions import find_duplicate_attendance
from belfry.quality.rules import ColumnRule
from tests.examples import make_single_village_tables
from tests.support import collect_multiset, make_df, collect_rows, write_tables


@pytest.fixture(scope="module")
def small_cluster(spark):
    """A session with AQE thresholds low enough for a few kilobytes to trigger skew handling."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.coalescePartitions.minPartitionSize": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "adaptive.forceOptimizeSkewedJoin": "false",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture(scope="module")
def village_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("village"), **make_single_village_tables()
    )


@pytest.fixture(scope="module")
def faulty_roll(spark) -> DataFrame:
    """Attendance rows with two duplicated keys and two distinct keys whose hashes collide."""
    keys = [("V", str(number)) for number in range(50)]
    keys += [
        ("V", "0"),
        ("V", "0"),
        (None, None),
        (None, None),
        ("x", None),
        (None, "x"),
    ]
    return make_df(spark, "village_id string, person_local_id string", keys).selectExpr(
        "*",
        "date(null) as gathering_date",
        "village_id as village_gathering_sk",
        "md5(village_id || person_local_id) as village_attendance_sk",
    )


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture the intermediate DataFrames materialized during a test, keyed by label."""
    captured_dfs = {}
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, path: str) -> None:
        captured_dfs[Path(path).name.rpartition("-")[0]] = writer._df
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured_dfs


@pytest.fixture
def stored(monkeypatch) -> dict[str, DataFrame]:
    """Capture the DataFrames written to tables, in their final layout, keyed by table name."""
    captured_dfs = {}
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, path: str) -> None:
        captured_dfs[Path(path).parent.name] = writer._df
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured_dfs


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_skew_join(rows: DataFrame, join_key: str) -> None:
    rows.collect()
    assert re.search(rf"Join\(skew=true\) \[[^]]*\b{join_key}#", plan_of(rows))


def get_broadcast_keys(*dfs: DataFrame) -> set[str]:
    """Return the join keys of all broadcast hash joins in the plans of `dfs`."""
    joins = re.findall(r"BroadcastHashJoin \[([^]]*)", "".join(map(plan_of, dfs)))
    return set(re.findall(r"(\w+)#", " ".join(joins)))


def get_shuffle_keys(rows: DataFrame) -> list[set[str]]:
    """Return the partitioning columns of each hash or range shuffle in the plan of `rows`."""
    exchanges = re.findall(r"Exchange (?:hash|range)partitioning(.*)", plan_of(rows))
    return [set(re.findall(r"(\w+)#", keys)) for keys in exchanges]


def make_skewed_df(
    session, hot_key_expr: str, other_key_expr: str, key_col: str
) -> DataFrame:
    return session.range(0, 6000, numPartitions=4).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key_expr}, {other_key_expr}) as {key_col}"
    )


def test_substring_matching_uses_skew_join_for_hot_substring(small_cluster, written):
    texts = make_skewed_df(
        small_cluster, "id || repeat('v', 40)", "string(id)", "text"
    ).drop("id")
    counts = count_substring_matches(
        make_df(small_cluster, "pattern string", [("vvvv",)]), texts
    )
    assert collect_rows(counts) == [("vvvv", 2000)]
    assert_skew_join(written["anchor-holders"], "piece")


def test_similar_word_search_uses_skew_join_for_hot_blocking_key(
    small_cluster, written
):
    words = make_skewed_df(small_cluster, "-1", "id", "block").selectExpr(
        "block", "md5(string(id)) word"
    )
    find_similar_words(words, words)
    assert_skew_join(written["words"], "block")


def test_ranking_uses_skew_join_for_hot_surname(small_cluster):
    features = [f"string(null) as {feature}" for feature in ranking.MATCH_FEATURES[:-1]]
    people = make_skewed_df(small_cluster, "'lee'", "string(id)", "surname").selectExpr(
        "md5(string(id)) as pco_person_id",
        "surname",
        *features,
        "array('1') as campuses",
    )
    users = people.withColumnRenamed("pco_person_id", "es_user_id").selectExpr(
        "*", "'' as email"
    )
    emails = make_df(small_cluster, "pco_person_id string, email string", [])
    assert_skew_join(
        ranking.learn_match_ranking(people, users, emails, users.email == ""), "surname"
    )


def test_ranking_broadcasts_neither_people_nor_users(spark, messy_dir, written):
    ranked = JOBS["learn_match_ranking"](spark, messy_dir)
    assert not get_broadcast_keys(ranked, Warehouse(spark, messy_dir).shared_emails)
    assert not get_broadcast_keys(*written.values()) & {
        "pco_person_id",
        "es_user_id",
        "es_location_id",
    }


def test_fuzzy_matching_broadcasts_neither_names_nor_signatures(
    spark, messy_dir, written
):
    JOBS["match_fuzzy_names"](spark, messy_dir)
    assert not get_broadcast_keys(
        written["lone-people"], written["lone-users"], written["aliases"]
    )


def test_cycle_detection_uses_skew_join_for_hot_end_node(small_cluster):
    edges = make_skewed_df(small_cluster, "0", "id", "successor").selectExpr(
        "md5(string(id)) as node", "md5(string(successor % 500)) as successor"
    )
    assert_skew_join(find_cycles(edges), "end")


def test_quality_suite_scans_each_table_once(spark, messy_dir, monkeypatch):
    df_class, plans = type(spark.range(0)), []
    monkeypatch.setattr(
        df_class, "collect", lambda rows: plans.append(plan_of(rows)) or []
    )
    assert (
        len(suites.run_tests(suites.build_staging_tests(Warehouse(spark, messy_dir))))
        == 26
    )
    assert [plan.count("FileScan") for plan in plans] == [5]


@pytest.mark.parametrize("job", ["stage_people", "stage_contacts", "fact_check_ins"])
def test_single_parse_produces_typed_rows_and_type_errors(
    spark, messy_dir, written, job
):
    plans = [plan_of(df) for df in (JOBS[job](spark, messy_dir), *written.values())]
    (parse_plan,) = [plan for plan in plans if "from_json(" in plan]
    assert (
        parse_plan.count("FileScan") == parse_plan.count(" AS quick_attributes#") == 1
    )
    # Each of the two JSON columns has a fast-path parse and a fallback that few rows reach.
    assert (parse_plan.count("from_json("), parse_plan.count("THEN from_json(")) == (
        4,
        2,
    )


def test_attendance_is_resolved_in_one_shuffle_and_written_without_repartitioning(
    spark, village_dir, tmp_path, stored
):
    attendance = Warehouse(
        spark, village_dir, output_dir=str(tmp_path)
    ).fact_village_attendance
    assert attendance.count() == 12
    assert (
        sum(
            "gathering_date" in keys
            for keys in get_shuffle_keys(stored["resolve_attendance"])
        )
        == 1
    )
    assert {"month"} not in get_shuffle_keys(stored["fact_village_attendance"])


def test_only_attendance_keys_with_duplicate_hashes_are_compared(faulty_roll):
    warehouse_stub = SimpleNamespace(named=lambda _: faulty_roll)
    tests = [
        *suites.build_table_tests(
            warehouse_stub, ["resolve_attendance", "fact_village_attendance"]
        ),
        *suites.build_assertion_tests(warehouse_stub, ["check_attendance_grain"]),
    ]
    assert [test.rows.count() for test in tests] == [7, 7, 7]
    assert [outcome.failures for outcome in suites.run_tests(tests)] == [2, 2, 2]


def test_only_surrogate_keys_with_duplicate_hashes_are_compared(faulty_roll):
    rule = ColumnRule(
        "fact_village_attendance.village_attendance_sk", unique=True, required=True
    )
    unique_test, not_null_test = suites.build_rule_tests([rule], lambda _: faulty_roll)
    assert unique_test.rows.count() == 7
    assert [
        outcome.failures for outcome in suites.run_tests([unique_test, not_null_test])
    ] == [1, 4]


@pytest.mark.parametrize("kind", [WideWarehouse, ValidatedWarehouse])
def test_warehouse_build_reads_submissions_once(spark, village_dir, written, kind):
    kind(spark, village_dir).together("form_keys", "gathering_details")
    assert (
        sum("sheet_submissions" in str(df.inputFiles()) for df in written.values()) == 1
    )


def test_duplicate_attendance_check_shuffles_by_key_hash(faulty_roll, written):
    assert collect_multiset(find_duplicate_attendance(faulty_roll)) == {
        ("V", "0", 3): 1,
        (None, None, 2): 1,
    }
    assert get_shuffle_keys(written["repeated-hashes"]) == [{"_hash"}]


def test_attendance_joins_gatherings_without_shuffling_individual_rows(
    small_cluster, village_dir
):
    attendance = JOBS["fact_village_attendance"](small_cluster, village_dir)
    assert not any("gathering_date" in keys for keys in get_shuffle_keys(attendance))
    assert collect_multiset(attendance, "attended_flag") == {(True,): 6, (False,): 6}


@pytest.fixture(scope="module")
def reporting_writes(spark, village_dir) -> dict[str, DataFrame]:
    """Capture every DataFrame written while publishing the reporting layer, keyed by path."""
    captured_dfs = {}
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, path: str) -> None:
        captured_dfs[path] = writer._df
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_write)
        JOBS["publish_church_reporting"](spark.newSession(), village_dir)
    return captured_dfs


def test_reporting_reads_submissions_once(reporting_writes):
    inputs = [str(df.inputFiles()) for df in reporting_writes.values()]
    assert sum("sheet_submissions" in files for files in inputs) == 1


def test_reporting_does_not_parse_unused_attributes(reporting_writes):
    plans = "".join(map(plan_of, reporting_writes.values()))
    parsed_fields = set(re.findall(r"StructField\((\w+),", plans))
    assert {"membership", "address", "kind"} <= parsed_fields
    assert not {"birthdate", "street_line_1", "security_code"} & parsed_fields


def test_reporting_joins_viewers_by_church_and_campus(reporting_writes):
    tables = [df for path, df in reporting_writes.items() if "/reporting/" in path]
    assert len(tables) == 3
    for df in tables:
        last_join = re.search(r"Join \[([^]]*)", plan_of(df))[1]
        assert not {"village_id", "pco_person_id"} & set(
            re.findall(r"(\w+)#", last_join)
        )


def test_valid_forms_codegen_stays_within_jit_method_size_limit(
    spark, village_dir, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", 65535)
    session.conf.set("spark.sql.adaptive.enabled", False)
    Warehouse(session, village_dir).valid_forms.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000
