"""Entry points for the data tests and load monitors. Each reads the raw tables in `data_dir`.

Suites write results to `<output_dir>/quality`. `output_dir` defaults to a new shared folder.
"""

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline, lit, substring_index

from belfry.functions.dates import utc_timestamp
from belfry.models import roster
from belfry.operators.joins import union_all
from belfry.plans.warehouse import Warehouse, WideWarehouse
from belfry.quality import assertions, audits, discovery, monitoring, suites
from belfry.scratch import resolve_output_folder
from belfry.settings import DEFAULT_SETTINGS, Settings
from belfry.sources.raw import read_raw
from belfry.sources.schemas import RESOURCE_TABLES
from belfry.sources.tables import Table
from belfry.staging import workbook
from belfry.staging.type_problems import INCREMENTAL_TABLES, quarantine_invalid_rows
from belfry.staging.views import stage_source

# Start time of the daily build in UTC, used as the reference time for freshness checks.
BUILD_TIME = time(13)

# Maps each loaded table to the SQL expression that identifies a row's stream.
STREAM_NAMES = {
    "pco_people": "type",
    "pco_activity": "type",
    "pco_lookups": "type",
    "es_users": "'users'",
    "es_catalog": "feed",
    "es_locations": "'locations'",
}


def staging_test_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the tests declared on the staged workbook tabs, then write and return the results."""
    results_table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/quality/staging_tests"
    )
    results = suites.run_tests(suites.build_staging_tests(Warehouse(spark, data_dir)))
    return _format_column_results(suites.write_test_results(results, results_table))


def warehouse_test_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the unique key, not-null, foreign key and attendance tests on the warehouse tables."""
    warehouse = _load_or_build_warehouse(spark, data_dir, output_dir, settings)
    results_table = Table(spark, f"{warehouse.output_dir}/quality/warehouse_tests")
    results = suites.run_tests(suites.build_warehouse_tests(warehouse))
    return suites.write_test_results(results, results_table).drop("run_status")


def column_test_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Test every column rule declared on the core tables and marts."""
    warehouse = _load_or_build_warehouse(spark, data_dir, output_dir, settings)
    results_table = Table(spark, f"{warehouse.output_dir}/quality/column_tests")
    results = suites.run_tests(suites.build_column_tests(warehouse))
    return _format_column_results(suites.write_test_results(results, results_table))


def check_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate workbook IDs, showing whether their rows conflict."""
    return audits.find_duplicate_ids(Warehouse(spark, data_dir))


def check_required_and_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workbook rows with a missing required value or a disallowed value."""
    return audits.find_invalid_cells(Warehouse(spark, data_dir))


def check_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in facts, contacts and logs that have no parent record."""
    return audits.find_orphan_references(Warehouse(spark, data_dir))


def check_resource_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return ingested JSON values that fail to cast, and quarantine their raw rows."""
    folder = resolve_output_folder(spark, output_dir)
    quarantined_df = quarantine_invalid_rows(spark, data_dir, folder)
    result = suites.DataTestResult("strict_types", "resources", quarantined_df.count())
    suites.write_test_results([result], Table(spark, f"{folder}/quality/type_tests"))
    return quarantined_df.select("*", inline("problems")).select(
        "source_table", "raw_id", "attribute", "type", "id", "problem", "bad_value"
    )


def discover_resource_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every path and type in each JSON stream to reveal undeclared keys and mixed types."""
    return discovery.discover_schemas(
        union_all(
            read_raw(spark, data_dir, table).withColumn("source_table", lit(table))
            for table in RESOURCE_TABLES
        )
    )


def check_campus_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return villages of active or planned churches that have no matching campus."""
    return assertions.find_villages_without_campus(
        Warehouse(spark, data_dir).dim_village
    )


def check_attendance_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance outside any membership window, e.g. for IDs missing from the roster."""
    warehouse = Warehouse(spark, data_dir)
    return assertions.find_attendance_outside_window(
        warehouse.presence, warehouse.membership_windows
    )


def check_log_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people logged more than once on the same form."""
    return assertions.find_duplicate_log_entries(
        stage_source(spark, data_dir, workbook.ATTENDANCE_LOG)
    )


def check_rate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gatherings with more attendees than eligible members."""
    return assertions.find_overcounted_gatherings(Warehouse(spark, data_dir).turnout)


def broken_correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster entries with dangling or cyclic name corrections, and the ID to fix."""
    return roster.find_broken_correction_chains(Warehouse(spark, data_dir).kept_roster)


def source_counts_and_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each loaded stream's counts and whether it was stale at the daily build time."""
    tables = {
        table: read_raw(spark, data_dir, table).withColumn(
            "stream_name", expr(stream_expr)
        )
        for table, stream_expr in STREAM_NAMES.items()
    }
    return monitoring.compute_counts_and_freshness(
        tables, utc_timestamp(settings.as_of, BUILD_TIME)
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily load volume per record type, flagging spikes and drops against the prior week."""
    raw_df = union_all(read_raw(spark, data_dir, table) for table in INCREMENTAL_TABLES)
    return monitoring.detect_load_volume_anomalies(raw_df)


def error_log_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings and errors from the workbook's operational log for the weekly review."""
    return monitoring.filter_warnings_and_errors(
        stage_source(spark, data_dir, workbook.ERRORS)
    )


def _load_or_build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> Warehouse:
    """Load the warehouse stored in `output_dir`, building any missing tables."""
    folder = resolve_output_folder(spark, output_dir)
    return WideWarehouse(spark, data_dir, settings, folder).reuse_stored().build()


def _format_column_results(results_df: DataFrame) -> DataFrame:
    return results_df.select(
        substring_index("subject", ".", 1).alias("model"),
        substring_index("subject", ".", -1).alias("column_name"),
        "test",
        "failures",
        "passed",
    )
