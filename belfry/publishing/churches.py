"""The reporting layer: three marts filtered per church, with emails and phone numbers removed.

A church can access the gatherings and members of its own villages, and the people of its campus.
Each table is partitioned by church, so file system permissions can enforce the same row-level
access as the views, and a church's queries scan only its own partition:

    <output_dir>/reporting/<mart>/write=<id>/audience=<audience>/
    <output_dir>/restricted/<mart>/

The views are a convenience, not a security boundary: anyone who can read the files can bypass them.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    md5,
    row_number,
)

from belfry.operators.joins import skew_safe_lookup, union_all
from belfry.scratch import materialize
from belfry.sources.tables import Table

# Audience partition for rows that are not visible to any church.
NETWORK_AUDIENCE = "network"

# Columns that determine row-level access: the village's church or the person's campus.
VILLAGE_SCOPE = "village_church_code"
PERSON_SCOPE = "pco_campus_id"

_ADDED_COLUMNS = ("audience", "seen_by", "is_network_copy")


@dataclass(frozen=True)
class ReportSpec:
    """Publishing configuration for a mart.

    Attributes:
        key: The columns that identify a row in both the reporting and restricted tables.
        scope: An extra column on the mart that determines row-level access and is not stored.
        restricted: The columns excluded from the reporting table.
        attendances: The column that holds a row's attendance count.
    """

    key: tuple[str, ...]
    scope: str
    restricted: tuple[str, ...]
    attendances: str


REPORTS = {
    "mart_village_attendance": ReportSpec(
        ("village_gathering_sk",),
        VILLAGE_SCOPE,
        ("last_submitted_by",),
        "attendee_count",
    ),
    "mart_member_engagement": ReportSpec(
        ("person_local_id",), VILLAGE_SCOPE, (), "gatherings_attended"
    ),
    "mart_person_engagement": ReportSpec(
        ("primary_source", "person_id"),
        PERSON_SCOPE,
        ("pco_email", "es_email", "pco_phone"),
        "total_check_ins",
    ),
}


def village_viewers(churches: DataFrame) -> DataFrame:
    """Grant each registered church access to its villages, regardless of what their forms say."""
    return churches.selectExpr(
        f"church_code as {VILLAGE_SCOPE}",
        "church_code as seen_by",
        "true as is_network_copy",
    )


def person_viewers(churches: DataFrame) -> DataFrame:
    """Grant each church access to its campus's people; the network uses the first church's copy."""
    is_first = (
        row_number().over(Window.partitionBy(PERSON_SCOPE).orderBy("church_code")) == 1
    )
    return churches.filter(isnotnull(PERSON_SCOPE)).select(
        PERSON_SCOPE,
        col("church_code").alias("seen_by"),
        is_first.alias("is_network_copy"),
    )


def write_report(
    name: str,
    mart_df: DataFrame,
    viewers_df: DataFrame,
    output_dir: str,
    restricted_df: DataFrame | None = None,
) -> None:
    """Overwrite the reporting table for a mart in `REPORTS`, and its restricted table if any.

    Access is stored with each row, and all churches' partitions are replaced atomically. A village
    or person that has moved is therefore never visible to the former church alongside newer rows.

    A mart that feeds both tables is materialized first, unless `restricted_df` supplies its keys
    and restricted columns.
    """
    spark, spec = mart_df.sparkSession, REPORTS[name]
    if spec.restricted:
        if restricted_df is None:
            restricted_df = mart_df = materialize(mart_df, name)
        get_restricted_table(spark, output_dir, name).replace(
            restricted_df.select(*spec.key, *spec.restricted)
        )
    redacted_df = mart_df.drop(*spec.restricted)
    viewers_df = viewers_df.withColumn("audience", md5("seen_by"))
    report_df = skew_safe_lookup(
        redacted_df, viewers_df, [spec.scope], row_id=spec.key[-1]
    ).withColumns(
        {
            "audience": coalesce("audience", lit(NETWORK_AUDIENCE)),
            "is_network_copy": coalesce("is_network_copy", lit(True)),
        }
    )
    output_cols = [*redacted_df.drop(spec.scope).columns, *_ADDED_COLUMNS]
    _get_reporting_table(spark, output_dir, name).replace(report_df.select(output_cols))


def get_restricted_table(spark: SparkSession, output_dir: str, name: str) -> Table:
    """Return the table that holds a mart's emails and phone numbers, along with its row keys."""
    return Table(spark, f"{output_dir}/restricted/{name}")


def get_audience_partition(church_code: str) -> str:
    """Return a church's partition value, hashing the manually entered code to make it path-safe."""
    return hashlib.md5(church_code.encode(), usedforsecurity=False).hexdigest()


def publish_church_views(
    spark: SparkSession, output_dir: str, church_code: str
) -> list[str]:
    """Register `church_<mart>` views filtered to one church's rows, and return their names.

    The views are empty for an unknown church. Call again to pick up a newer run.
    """
    church_filter = (col("audience") == get_audience_partition(church_code)) & (
        col("seen_by") == church_code
    )
    return _publish(spark, output_dir, "church", church_filter)


def publish_network_views(spark: SparkSession, output_dir: str) -> list[str]:
    """Register `network_<mart>` views that show every row once, and return their names."""
    return _publish(spark, output_dir, "network", col("is_network_copy"))


def build_access_list(spark: SparkSession, output_dir: str) -> DataFrame:
    """List each published record once per church with access, or with a null code if none has."""
    return union_all(
        _get_reporting_table(spark, output_dir, name)
        .read()
        .select(
            col("seen_by").alias("church_code"),
            lit(name).alias("table_name"),
            concat_ws(":", *spec.key).alias("record_id"),
            col(spec.attendances).alias("attendances"),
        )
        for name, spec in REPORTS.items()
    )


def _get_reporting_table(spark: SparkSession, output_dir: str, name: str) -> Table:
    return Table(spark, f"{output_dir}/reporting/{name}", partition_by="audience")


def _publish(
    spark: SparkSession, output_dir: str, prefix: str, row_filter: Column
) -> list[str]:
    views = {
        f"{prefix}_{name}": _get_reporting_table(spark, output_dir, name)
        for name in REPORTS
    }
    for view_name, table in views.items():
        table.read().filter(row_filter).drop(*_ADDED_COLUMNS).createOrReplaceTempView(
            view_name
        )
    return list(views)
