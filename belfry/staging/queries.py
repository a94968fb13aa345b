"""Entry points of the staging layer. Each reads the raw tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode

from belfry.functions.cells import detect_date_format, sheet_date, sheet_time
from belfry.operators.joins import union_all
from belfry.sources.raw import read_raw
from belfry.sources.schemas import EXPORT_TABLES, RESOURCE_TABLES
from belfry.staging import engagement_system, lineage, people_system, workbook
from belfry.staging.type_problems import stage_and_report
from belfry.staging.views import LOADED_VIEWS, publish_views, stage_source

# Manually entered columns that attendance metrics depend on, keyed by workbook tab.
SHEET_DATE_COLUMNS = {
    "sheet_submissions": ["gathering_date"],
    "sheet_roster": ["first_seen_at", "retired_at"],
}
SHEET_TIMESTAMP_COLUMNS = {
    "sheet_submissions": ["submitted_at", "processed_at"],
    "sheet_attendance_log": ["loaded_at"],
    "sheet_errors": ["logged_at"],
}

SUBMISSIONS_BY_CHURCH_AND_STATUS_SQL = """
    select
        forms.church_code,
        forms.status,
        count(*) as forms,
        count(distinct forms.village_id) as villages,
        coalesce(sum(logged.people), 0) as logged_rows,
        max(forms.submitted_at) as last_submitted_at
    from stage_submissions as forms
    left join (
        select submission_id, count(*) as people
        from stage_attendance_log
        where attended_flag
        group by submission_id
    ) as logged using (submission_id)
    group by forms.church_code, forms.status
"""


def stage_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage one typed row per person in the people system. Type errors are stored and logged."""
    return stage_and_report(spark, data_dir, people_system.PEOPLE, output_dir)


def stage_contacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage one typed row per email, phone and address. Type errors are stored and logged."""
    return stage_and_report(spark, data_dir, people_system.CONTACTS, output_dir)


def stage_es_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each engagement system user."""
    return stage_source(spark, data_dir, engagement_system.USERS)


def stage_churches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workbook's church registry, cleaned and typed."""
    return stage_source(spark, data_dir, workbook.CHURCHES)


def stage_villages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workbook's village registry, cleaned and typed."""
    return stage_source(spark, data_dir, workbook.VILLAGES)


def stage_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned and typed village rosters, including entries superseded by corrections."""
    return stage_source(spark, data_dir, workbook.ROSTER)


def stage_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned and typed attendance form submissions, regardless of status."""
    return stage_source(spark, data_dir, workbook.SUBMISSIONS)


def stage_attendance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people listed on submissions, cleaned and typed. Absences are not recorded."""
    return stage_source(spark, data_dir, workbook.ATTENDANCE_LOG)


def parse_sheet_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date cell and detect its format, to identify unparseable values."""
    cell = col("cell")
    return _count_cell_values(spark, data_dir, SHEET_DATE_COLUMNS).select(
        "cell",
        detect_date_format(cell).alias("shape"),
        sheet_date(cell).alias("parsed_date"),
        "cell_count",
    )


def parse_sheet_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct timestamp cell to identify unparseable values."""
    return _count_cell_values(spark, data_dir, SHEET_TIMESTAMP_COLUMNS).select(
        "cell", sheet_time(col("cell")).alias("parsed_at"), "cell_count"
    )


def publish_staging_views(
    spark: SparkSession, data_dir: str, sql: str = SUBMISSIONS_BY_CHURCH_AND_STATUS_SQL
) -> DataFrame:
    """Register the staging views and run `sql`, which defaults to a summary of submissions."""
    publish_views(spark, data_dir)
    return spark.sql(sql)


def trace_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register views of the loaded streams with lineage, and trace each record to its delivery."""
    publish_views(spark, data_dir, lineage=True, names=LOADED_VIEWS)
    raw_tables = {
        table: read_raw(spark, data_dir, table)
        for table in RESOURCE_TABLES | EXPORT_TABLES
    }
    return lineage.summarize_record_lineage(lineage.union_deliveries(raw_tables))


def _count_cell_values(
    spark: SparkSession, data_dir: str, cells: dict[str, list[str]]
) -> DataFrame:
    """Return each distinct non-null `cell` with its `cell_count`, so it is parsed only once."""
    cells_df = union_all(
        read_raw(spark, data_dir, table).select(explode(array(*columns)).alias("cell"))
        for table, columns in cells.items()
    )
    return cells_df.dropna().groupBy("cell").agg(count("*").alias("cell_count"))
