"""Tests for table storage, file formats and the shared scratch folder."""

from datetime import date
from itertools import permutations, product
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from belfry.cli import main
from belfry.plans.warehouse import TABLES
from belfry.scratch import materialize, get_shared_folder
from belfry.sources import skipping
from belfry.sources.files import read_csv, read_json_lines, write_csv, write_json_lines
from belfry.sources.ledgers import Ledger, append_missing
from belfry.sources.tables import Table
from tests.support import collect_multiset, collect_by_key, make_df, collect_rows, utc

SCHEMA = "key string, version int, part int"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    partitioned_table = Table(spark, str(tmp_path / "table"), partition_by="part")
    return partitioned_table.replace(
        make_df(spark, SCHEMA, [("a", 1, 1), ("b", 5, 1), ("c", 1, 2)])
    )


def test_reading_missing_table_raises(spark, tmp_path):
    assert not Table(spark, str(tmp_path)).exists()
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_table_can_be_overwritten_from_its_own_data(table):
    previous_version = table.read()
    table.replace(previous_version.filter("key = 'a'"))
    assert collect_rows(table.read()) == [("a", 1, 1)]
    assert previous_version.count() == 3
    assert len(table.unused_folders()) == 1


def test_failed_write_preserves_previous_version(table):
    before = collect_multiset(table.read())
    failing_expr = when(col("key") == "c", raise_error("stopped")).otherwise(0)
    with pytest.raises(Exception, match="stopped"):
        table.replace(table.read().withColumn("version", failing_expr))
    assert collect_multiset(table.read()) == before


def test_empty_overwrite_preserves_schema(table):
    expected_dtypes = table.read().dtypes
    empty_df = table.replace(table.read().limit(0)).read()
    assert (empty_df.dtypes, empty_df.count()) == (expected_dtypes, 0)


def test_ledger_returns_highest_version_per_key_regardless_of_batch_order(
    spark, tmp_path
):
    batches = [
        [("a", 1, 1), ("b", 5, 1), ("b", 3, 1), ("c", 1, 2), (None, 1, 1)],
        [("a", 2, 1), ("b", 4, 1), ("d", None, 3), (None, 2, 1)],
    ]
    for index, (first, second) in enumerate(permutations(batches)):
        ledger = Ledger(spark, f"{tmp_path}/{index}", ["key"], ["version"])
        initial_files = set(
            ledger.add(make_df(spark, SCHEMA, first)).read().inputFiles()
        )
        for batch in (second, first, second):
            current = ledger.add(make_df(spark, SCHEMA, batch)).read()
            assert collect_by_key(current, "key", "version") == {
                "a": 2,
                "b": 5,
                "c": 1,
                "d": None,
                None: 2,
            }
        assert initial_files < set(current.inputFiles())
        assert current.columns == ["key", "version", "part"]


def test_unordered_ledger_is_last_write_wins_before_and_after_compaction(
    spark, tmp_path
):
    ledger = Ledger(spark, str(tmp_path), ["key"])
    ledger.add(make_df(spark, SCHEMA, [("a", 9, 1), ("b", 9, 1)]), cursor=5)
    ledger.add(make_df(spark, SCHEMA, [("a", 8, 1), (None, 8, 1)]))
    lookup_keys = make_df(spark, "key string", [("a",), (None,), ("z",)])
    assert collect_by_key(ledger.find(lookup_keys), "key", "version") == {
        "a": 8,
        None: 8,
    }

    assert main(["compact", str(tmp_path)]) == 0
    assert (ledger.table.read().count(), ledger.table.notes()["cursor"]) == (3, 5)
    ledger.add(make_df(spark, SCHEMA, [("b", 7, 1)]))
    reopened = Ledger.open(spark, str(tmp_path))
    assert collect_by_key(reopened.read(), "key", "version") == {
        "a": 8,
        "b": 7,
        None: 8,
    }


def test_ledger_rejects_mismatched_keys_and_plain_tables(spark, tmp_path, table):
    Ledger(spark, f"{tmp_path}/ledger", ["key"]).add(table.read())
    with pytest.raises(ValueError, match="other keys"):
        Ledger(spark, f"{tmp_path}/ledger", ["part"]).add(table.read())
    with pytest.raises(FileNotFoundError):
        Ledger.open(spark, table.path)


@pytest.mark.parametrize("listed_keys", [1, 10])
def test_append_missing_is_idempotent_with_null_keys(
    spark, table, monkeypatch, listed_keys
):
    monkeypatch.setattr(skipping, "MAX_LISTED_KEYS", listed_keys)
    for _ in range(2):
        append_missing(
            table, make_df(spark, SCHEMA, [("a", 9, 1), (None, 9, 1)]), ["key"]
        )
    assert collect_by_key(table.read(), "key", "version") == {
        "a": 1,
        "b": 5,
        "c": 1,
        None: 9,
    }


def test_surrogate_keys_compress_to_near_their_16_byte_digest_size(spark, tmp_path):
    keys = spark.range(0, 10_000, numPartitions=1).selectExpr(
        "md5(string(id)) as village_attendance_sk",
        "date '2026-01-04' as gathering_date",
    )
    TABLES["fact_village_attendance"].table(spark, str(tmp_path)).replace(keys)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 20 * 10_000
    )


def test_table_can_be_partitioned_by_date(spark, tmp_path):
    df = make_df(spark, "day date, n int", [(date(2026, 1, 31), 1), (date.max, 2)])
    partitioned_table = (
        Table(spark, str(tmp_path), partition_by="day").replace(df).append(df.limit(0))
    )
    assert collect_rows(partitioned_table.read().filter(col("day") == date.max)) == [
        (date.max, 2)
    ]


@pytest.mark.parametrize(
    ("write", "read"), [(write_csv, read_csv), (write_json_lines, read_json_lines)]
)
def test_file_round_trip_preserves_all_values(spark, tmp_path, write, read):
    texts = [None, "", " ", " a\t", ",", "#", "é😀", "\n", "a\r\nb", "\r"]
    texts += ['"', '""', 'a"b', "\\", '\\"']
    ts = utc("2026-01-02T03:04:05.678901")
    values = [(first, 2**62, ts, last) for first, last in product(texts, repeat=2)]
    edge_case_rows = [(None, None, None, None), ("null", 0, None, "x" * 100_000)]
    df = make_df(
        spark,
        "first string, n long, at timestamp, last string",
        values + edge_case_rows,
    )
    write(df, str(tmp_path / "files"))
    assert collect_multiset(
        read(spark, str(tmp_path / "files"), df.schema)
    ) == collect_multiset(df)


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    (file,) = materialize(spark.range(0, 3, numPartitions=1), "test").inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
