"""Data quality assertions that attendance metrics depend on."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from belfry.models.attendance import (
    ATTENDANCE_KEYS,
    GATHERING_KEYS,
    MEMBERSHIP_WINDOW_COLUMNS,
)
from belfry.plans.warehouse import Warehouse
from belfry.quality.checks import find_duplicate_candidates, find_duplicate_keys

# A paused or closed church may no longer have a campus.
STATUSES_REQUIRING_CAMPUS = ("active", "not_built")

LOG_KEYS = ["submission_id", "person_local_id"]
ATTENDANCE_FACT_KEYS = ["village_gathering_sk", "person_local_id"]

# Assertions that only check key uniqueness on a single table.
GRAINS = {
    "check_log_grain": ("stage_attendance_log", LOG_KEYS),
    "check_attendance_grain": ("fact_village_attendance", ATTENDANCE_FACT_KEYS),
}


def find_villages_without_campus(villages: DataFrame) -> DataFrame:
    """Return villages that campus reports would omit, usually due to a misspelled church name."""
    return villages.filter(
        isnull("pco_campus_id") & col("church_status").isin(*STATUSES_REQUIRING_CAMPUS)
    ).select("village_id", "church_code", "church_name", "church_status")


def find_attendance_outside_window(
    attendance: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return attendance records that have no membership window or fall outside it."""
    windows = windows.select(
        "person_local_id", *MEMBERSHIP_WINDOW_COLUMNS, lit(True).alias("has_window")
    )
    return (
        attendance.join(windows, "person_local_id", "left")
        .filter(
            "has_window is null"
            " or gathering_date < membership_start_date"
            " or gathering_date > membership_end_date"
        )
        .select(*ATTENDANCE_KEYS, *MEMBERSHIP_WINDOW_COLUMNS)
    )


def find_duplicate_log_entries(attendance_log: DataFrame) -> DataFrame:
    """Return people logged more than once on a form, which suggests it was processed twice."""
    return find_duplicate_keys(attendance_log, LOG_KEYS)


def find_duplicate_attendance(attendance: DataFrame) -> DataFrame:
    """Return people counted more than once at a gathering."""
    return find_duplicate_keys(
        find_duplicate_candidates(attendance, ATTENDANCE_FACT_KEYS),
        ATTENDANCE_FACT_KEYS,
    )


def find_overcounted_gatherings(gatherings: DataFrame) -> DataFrame:
    """Return gatherings with more attendees than eligible members."""
    return gatherings.filter("attendee_count > eligible_member_count").select(
        *GATHERING_KEYS, "attendee_count", "eligible_member_count", "attendance_rate"
    )


ASSERTIONS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "check_campus_resolved": lambda warehouse: find_villages_without_campus(
        warehouse.dim_village
    ),
    "check_attendance_in_window": lambda warehouse: find_attendance_outside_window(
        warehouse.resolve_attendance, warehouse.membership_windows
    ),
    "check_log_grain": lambda warehouse: find_duplicate_log_entries(
        warehouse.stage_attendance_log
    ),
    "check_attendance_grain": lambda warehouse: find_duplicate_attendance(
        warehouse.fact_village_attendance
    ),
    "check_rate_bounds": lambda warehouse: find_overcounted_gatherings(
        warehouse.fact_village_gathering
    ),
}
