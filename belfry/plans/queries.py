"""Entry points that build the warehouse from `data_dir` into `output_dir`.

If `output_dir` is omitted, they write to a new directory under the shared scratch directory.
"""

import operator
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from belfry.functions.ratios import zero_if_null
from belfry.models.attendance import ATTENDANCE_KEYS
from belfry.operators.joins import union_all
from belfry.plans.warehouse import TABLES, ValidatedWarehouse, Warehouse, WideWarehouse
from belfry.quality import suites
from belfry.quality.assertions import ASSERTIONS
from belfry.quality.checks import find_duplicate_keys
from belfry.scratch import resolve_output_folder
from belfry.session import run_concurrently
from belfry.settings import DEFAULT_SETTINGS, Settings
from belfry.sources.raw import RawTables
from belfry.sources.tables import Table
from belfry.staging.type_problems import write_quarantine
from belfry.staging.views import publish_views

# Maps each attendance mart to the person-level detail table behind its metrics.
ATTENDANCE_MARTS = {
    "mart_village_attendance": "resolve_attendance",
    "mart_member_engagement": "fact_village_attendance",
}


def run_report(spark: SparkSession, output_dir: str) -> Table:
    """Return the table that holds a daily build's test results, `run_status` and `as_of` date."""
    return Table(spark, f"{output_dir}/quality/run_report")


def daily_warehouse_build(
    spark: SparkSession,
    data_dir: RawTables,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild, write and test every table as of `settings.as_of`; return row counts per table.

    Test failures do not block publishing; they mark the stored `run_report` as an error.
    Raw records with invalid values that were parsed as null are written to `quality/quarantine`.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    warehouse = ValidatedWarehouse(spark, data_dir, settings, output_dir)
    # This assertion reads a staged workbook tab, so it shares a scan with the staging tests.
    log_assertion = "check_log_grain"

    def run_staging_tests() -> list[suites.DataTestResult]:
        grain_tests = suites.build_assertion_tests(warehouse, [log_assertion])
        return suites.run_tests([*suites.build_staging_tests(warehouse), *grain_tests])

    def run_table_tests() -> list[suites.DataTestResult]:
        assertion_tests = suites.build_assertion_tests(
            warehouse.build(), sorted(ASSERTIONS.keys() - {log_assertion})
        )
        return suites.run_tests(
            [*assertion_tests, *suites.build_table_tests(warehouse, TABLES)]
        )

    def write_row_counts() -> DataFrame:
        warehouse.build()
        counts_df = union_all(
            warehouse.named(name).selectExpr(
                f"'{name}' as table_name",
                f"'{table.layer}' as layer",
                "count(*) as row_count",
            )
            for name, table in TABLES.items()
        )
        return (
            Table(spark, f"{output_dir}/quality/table_sizes")
            .replace(counts_df.coalesce(1))
            .read()
        )

    def write_invalid_rows() -> None:
        write_quarantine(warehouse.offenders(), output_dir)

    publish = partial(publish_views, spark, data_dir)
    tasks = [
        run_table_tests,
        run_staging_tests,
        write_row_counts,
        publish,
        write_invalid_rows,
    ]
    table_results, staging_results, row_counts_df, *_ = run_concurrently(
        spark, operator.call, tasks
    )
    suites.write_test_results(
        staging_results + table_results,
        run_report(spark, output_dir),
        as_of=settings.as_of,
    )
    return row_counts_df


def build_and_test(warehouse: Warehouse, names: Collection[str]) -> DataFrame:
    """Build and test only the named tables and their dependencies; return the stored results."""
    warehouse.build(*names)
    built_tables = list(filter(warehouse.is_started, TABLES))
    report_table = Table(
        warehouse.spark, f"{warehouse.output_dir}/quality/selective_build_tests"
    )
    return suites.write_test_results(
        suites.run_tests(suites.build_table_tests(warehouse, built_tables)),
        report_table,
    )


def village_attendance_build(
    spark: SparkSession,
    data_dir: RawTables,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    marts: Collection[str] = tuple(ATTENDANCE_MARTS),
) -> DataFrame:
    """Build only the selected attendance marts and their dependencies; return totals by church.

    Also runs the attendance assertions on the result and writes each assertion's failing rows.
    """
    if not marts or not set(marts) <= set(ATTENDANCE_MARTS):
        raise ValueError(f"choose among the marts {', '.join(ATTENDANCE_MARTS)}")
    output_dir = resolve_output_folder(spark, output_dir)
    warehouse = WideWarehouse(spark, data_dir, settings, output_dir)
    table_names = [*marts, *(ATTENDANCE_MARTS[mart] for mart in marts)]
    warehouse.build(*table_names)
    assertions = dict(ASSERTIONS)
    if "fact_village_attendance" not in table_names:
        assertions["check_attendance_grain"] = lambda _: find_duplicate_keys(
            warehouse.roll_call, ATTENDANCE_KEYS
        )

    def run_assertion(name: str) -> suites.DataTestResult:
        failures_table = Table(spark, f"{output_dir}/quality/{name}").replace(
            assertions[name](warehouse)
        )
        return suites.DataTestResult("assertion", name, failures_table.read().count())

    results = run_concurrently(spark, run_assertion, assertions)
    suites.write_test_results(
        results, Table(spark, f"{output_dir}/quality/attendance_assertions")
    )
    return _aggregate_church_totals({name: warehouse.named(name) for name in marts})


def _aggregate_church_totals(marts: dict[str, DataFrame]) -> DataFrame:
    """Aggregate key metrics from each attendance mart by church, as a build summary."""
    measures = {
        "mart_village_attendance": {
            "gatherings": count("*"),
            "villages_meeting": count_distinct("village_id"),
            "attendees": F.sum("attendee_count"),
            "eligible": F.sum("eligible_member_count"),
        },
        "mart_member_engagement": {
            "members": count("*"),
            "drifting_members": count_if(col("engagement_status") == "drifting"),
        },
    }
    mart_totals_df = union_all(
        df.groupBy("church_code").agg(
            *(expr.alias(name) for name, expr in measures[mart].items())
        )
        for mart, df in marts.items()
    )
    measure_cols = mart_totals_df.columns[1:]
    totals_df = mart_totals_df.groupBy("church_code").agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
    return totals_df.withColumns(zero_if_null(*measure_cols))
