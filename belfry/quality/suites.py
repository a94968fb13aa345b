"""Run data tests as a suite and record the results.

A suite is a single query that scans each table once. Each row emits one marker per applicable test,
keyed by the values that the test compares, and failure counts are aggregated from those markers.
The largest tables are prefiltered by key hash so that few of their rows emit markers.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count_if, expr, lit

from belfry.operators.joins import union_all
from belfry.plans.warehouse import TABLES, Warehouse
from belfry.quality.assertions import ASSERTIONS, GRAINS
from belfry.quality.checks import find_duplicate_candidates
from belfry.quality.rules import BUILD_RULES, COLUMN_RULES, STAGING_RULES, ColumnRule
from belfry.sources.tables import Table

logger = logging.getLogger(__name__)

# These tables have one row per person and gathering; duplicate keys only arise from a faulty build.
PREFILTERED_TABLES = ("resolve_attendance", "fact_village_attendance")


class DataTestResult(NamedTuple):
    """The failure count for one type of `test` on a `subject`."""

    test: str
    subject: str
    failures: int


@dataclass(frozen=True)
class DataTest:
    """A test of type `kind` on `subject`, applied to the `rows` matching the SQL predicate `given`.

    Without a `key`, every matching row is a failure. With a `key`, each duplicate key is a failure,
    unless `parents` (a DataFrame and its key column) is set, in which case each orphan row is.
    """

    kind: str
    subject: str
    rows: DataFrame
    given: str = "true"
    key: Sequence[str] = ()
    parents: tuple[DataFrame, str] | None = None


def build_rule_tests(
    rules: Iterable[ColumnRule], get_table: Callable[[str], DataFrame]
) -> Iterator[DataTest]:
    """Yield the tests for `rules`, using `get_table` to look up DataFrames by name."""
    for rule in rules:
        df = get_table(rule.table)
        column = rule.column
        is_not_null = f"{rule.column} is not null"
        if rule.unique:
            candidates = _prefilter_duplicate_candidates(rule.table, df, [column])
            yield DataTest("unique", rule.subject, candidates, is_not_null, [column])
        if rule.required:
            yield DataTest("not_null", rule.subject, df, f"{column} is null")
        if rule.allowed:
            is_disallowed = f"{column} not in ({', '.join(map(repr, rule.allowed))})"
            yield DataTest("accepted_values", rule.subject, df, is_disallowed)
        if rule.references:
            parent_table, parent_key = rule.references.split(".")
            parent_ref = get_table(parent_table), parent_key
            yield DataTest(
                "relationships", rule.subject, df, is_not_null, [column], parent_ref
            )


def build_staging_tests(warehouse: Warehouse) -> Iterator[DataTest]:
    """Yield the tests for the staged workbook tabs."""
    return build_rule_tests(
        STAGING_RULES, lambda name: warehouse.named(f"stage_{name}")
    )


def build_warehouse_tests(warehouse: Warehouse) -> Iterator[DataTest]:
    """Yield the tests for a build: attendance assertions, build rules and each table's unique key."""
    yield from build_assertion_tests(warehouse, ASSERTIONS)
    yield from build_table_tests(warehouse, TABLES)


def build_assertion_tests(
    warehouse: Warehouse, names: Iterable[str]
) -> Iterator[DataTest]:
    """Yield a test for each named attendance assertion."""
    for name in names:
        if name in GRAINS:
            table, key = GRAINS[name]
            candidates = _prefilter_duplicate_candidates(
                table, warehouse.named(table), key
            )
            yield DataTest("assertion", name, candidates, key=key)
        else:
            yield DataTest("assertion", name, ASSERTIONS[name](warehouse))


def build_table_tests(warehouse: Warehouse, names: Iterable[str]) -> Iterator[DataTest]:
    """Yield tests for the named tables' unique keys and the build rules that use only those tables."""
    names = list(names)
    rules = (rule for rule in BUILD_RULES if rule.tables <= set(names))
    yield from build_rule_tests(rules, warehouse.named)
    for name in names:
        key = TABLES[name].key
        yield DataTest(
            "unique_key",
            name,
            _prefilter_duplicate_candidates(name, warehouse.named(name), key),
            key=key,
        )


def build_column_tests(warehouse: Warehouse) -> Iterator[DataTest]:
    """Yield the tests for every column rule on the core tables and marts."""
    return build_rule_tests(COLUMN_RULES, warehouse.named)


def run_tests(tests: Iterable[DataTest]) -> list[DataTestResult]:
    """Run all tests without stopping on failures. Tests on the same DataFrame share one scan."""
    tests = list(tests)
    marker_exprs: dict[DataFrame, list[str]] = defaultdict(list)
    for test_id, test in enumerate(tests):
        marker_exprs[test.rows].append(
            f"if({test.given}, {_test_marker_sql(test_id, test.key, True)}, null)"
        )
        if test.parents:
            marker_exprs[test.parents[0]].append(
                _test_marker_sql(test_id, [test.parents[1]], False)
            )
    marker_dfs = (
        df.selectExpr(f"inline(array({', '.join(exprs)}))")
        for df, exprs in marker_exprs.items()
    )
    counts = (
        union_all(marker_dfs)
        .dropna(subset="test")
        .groupBy("test", "key")
        .agg(count_if("is_own").alias("own"), bool_and("is_own").alias("lacks_parent"))
        .groupBy("test")
        .agg(expr("count_if(own > 1)"), expr("sum(if(lacks_parent, own, 0))"))
    )
    failures = dict.fromkeys(range(len(tests)), 0)
    for test_id, duplicate_key_count, failed_row_count in counts.collect():
        is_uniqueness_test = tests[test_id].key and not tests[test_id].parents
        failures[test_id] = (
            duplicate_key_count if is_uniqueness_test else failed_row_count
        )
    return [
        DataTestResult(test.kind, test.subject, failures[test_id])
        for test_id, test in enumerate(tests)
    ]


def write_test_results(
    results: list[DataTestResult], table: Table, **run_metadata: object
) -> DataFrame:
    """Write and return one row per result, with a `passed` flag and the `run_metadata` columns.

    A failing test does not raise. It sets `run_status` to `error` on every row, leaving the caller
    to handle the failure.
    """
    failed = [result for result in results if result.failures]
    arrow_table = pa.Table.from_pylist([result._asdict() for result in results])
    run_metadata["run_status"] = "error" if failed else "success"
    results_df = (
        table.spark.createDataFrame(arrow_table)
        .withColumn("passed", col("failures") == 0)
        .withColumns({name: lit(value) for name, value in run_metadata.items()})
    )
    table.replace(results_df)
    if failed:
        logger.error(
            "%d of %d data tests failed; see %s", len(failed), len(results), table.path
        )
    return table.read()


def _prefilter_duplicate_candidates(
    table: str, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Reduce `df` to candidate duplicates of `key` if `table` is in `PREFILTERED_TABLES`."""
    return find_duplicate_candidates(df, key) if table in PREFILTERED_TABLES else df


def _test_marker_sql(test_id: int, key: Sequence[str], is_tested_row: bool) -> str:
    key_exprs = ", ".join(f"string({column})" for column in key or ["null"])
    return f"struct({test_id} as test, array({key_exprs}) as key, {is_tested_row} as is_own)"
