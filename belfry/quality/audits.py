"""Audits that list the records to fix at the source. The test suites only report counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from belfry.operators.joins import union_all
from belfry.plans.warehouse import Warehouse
from belfry.quality import checks
from belfry.quality.rules import STAGING_RULES
from belfry.staging.views import VIEWS
from belfry.staging.workbook import TABS

# Maps each table's foreign key columns to the staged sources they reference.
FOREIGN_KEYS = {
    "fact_check_ins": {
        "pco_person_id": "stage_people",
        "pco_event_id": "stage_check_in_events",
    },
    "stage_contacts": {"pco_person_id": "stage_people"},
    "dim_household": {"primary_contact_id": "stage_people"},
    "stage_people": {"pco_campus_id": "stage_campuses"},
    "dim_plan": {"pco_service_type_id": "stage_service_types"},
    "stage_roster": {"village_id": "stage_villages", "superseded_by": "stage_roster"},
    "stage_submissions": {"village_id": "stage_villages"},
    "stage_attendance_log": {
        "person_local_id": "stage_roster",
        "submission_id": "stage_submissions",
    },
}


def find_duplicate_ids(warehouse: Warehouse) -> DataFrame:
    """Return duplicate values in workbook columns that are declared unique."""
    violations = []
    for rule in STAGING_RULES:
        if rule.unique:
            staged_df = warehouse.named(f"stage_{rule.table}")
            duplicates_df = checks.count_duplicate_variants(staged_df, rule.column)
            violations.append(
                duplicates_df.select(lit(f"stage_{rule.subject}").alias("subject"), "*")
            )
    return union_all(violations)


def find_invalid_cells(warehouse: Warehouse) -> DataFrame:
    """Return workbook cells that are required but `missing`, or whose value is `not_allowed`."""
    violations = []
    for rule in STAGING_RULES:
        id_columns = TABS[rule.table].ids
        table_name = f"stage_{rule.table}"
        if rule.allowed:
            problem = "not_allowed"
            invalid_df = checks.find_disallowed_values(
                warehouse.named(table_name), rule.column, rule.allowed
            )
        elif rule.required and rule.column not in id_columns:
            problem = "missing"
            invalid_df = checks.find_missing_values(
                warehouse.named(table_name), rule.column
            )
        else:
            continue
        violations.append(
            invalid_df.select(
                lit(f"stage_{rule.subject}").alias("subject"),
                lit(problem).alias("problem"),
                col(id_columns[0]).alias("record_id"),
                col(rule.column).cast("string").alias("bad_value"),
            )
        )
    return union_all(violations)


def find_orphan_references(warehouse: Warehouse) -> DataFrame:
    """Return each `missing_key` across `FOREIGN_KEYS`, using one scan per table and a single join."""

    def get_foreign_keys(table: str) -> DataFrame:
        references = [
            struct(
                lit(f"{table}.{column}").alias("subject"),
                lit(parent).alias("parent"),
                col(column).alias("id"),
            )
            for column, parent in FOREIGN_KEYS[table].items()
        ]
        return warehouse.named(table).select(inline(array(references)))

    def get_parent_ids(parent: str) -> DataFrame:
        source = VIEWS[parent]
        return source.known_ids(warehouse.raw(source.table)).withColumn(
            "parent", lit(parent)
        )

    parents = sorted(
        {parent for columns in FOREIGN_KEYS.values() for parent in columns.values()}
    )
    return (
        union_all(map(get_foreign_keys, FOREIGN_KEYS))
        .dropna()
        .groupBy("subject", "parent", "id")
        .agg(count("*").alias("row_count"))
        .join(
            union_all(map(get_parent_ids, parents)).distinct(),
            ["id", "parent"],
            "left_anti",
        )
        .selectExpr("subject", "id as missing_key", "row_count")
    )
