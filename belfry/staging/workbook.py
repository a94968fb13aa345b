"""Clean and type the tabs of the manually edited attendance workbook."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, transform

from belfry.functions.cells import sheet_count, sheet_date, sheet_flag, sheet_time
from belfry.functions.columns import as_sql, expression_property
from belfry.functions.text import cleaned, cleaned_lower, trimmed
from belfry.operators.latest import greatest_per_key
from belfry.sources.schemas import SHEET_TABLES


@dataclass(frozen=True)
class SheetColumn:
    """A staged column, parsed by `read` from the raw column `source` (defaults to `column`)."""

    column: str
    read: Callable[[Column], Column] = cleaned
    source: str | None = None


@dataclass(frozen=True)
class Tab:
    """Staging spec for a raw `table` of strings. Rows with a blank in any of `ids` are padding."""

    table: str
    ids: tuple[str, ...]
    cells: tuple[SheetColumn, ...]

    def stage(self, raw_df: DataFrame) -> DataFrame:
        """Drop padding rows and parse cells (null if blank or unparseable). Supports streaming."""
        return self._without_padding(raw_df).select(self._columns)

    def stage_sql(self, raw_view: str, lineage: bool = False) -> str:
        """Build the SQL equivalent of `stage` over `raw_view`. Tabs have no `lineage` to add."""
        has_ids = " and ".join(as_sql(trimmed(name) != "") for name in self.ids)
        return f"select {', '.join(map(as_sql, self._columns))} from {raw_view} where {has_ids}"

    def kept(self, raw_df: DataFrame) -> DataFrame:
        """Stage and deduplicate by id, keeping the greatest row by raw cells from left to right."""
        keys = [trimmed(name) for name in self.ids]
        order_columns = SHEET_TABLES[self.table].names
        return greatest_per_key(
            self._without_padding(raw_df), keys, order_columns
        ).select(self._kept_columns)

    def known_ids(self, raw_df: DataFrame) -> DataFrame:
        """Return the `id` of every row. The tab must have exactly one id column."""
        (id_column,) = self.ids
        return raw_df.select(cleaned(id_column).alias("id"))

    def _without_padding(self, df: DataFrame) -> DataFrame:
        for name in self.ids:
            df = df.filter(trimmed(name) != "")
        return df

    @expression_property
    def _columns(self) -> list[Column]:
        return [
            cell.read(col(cell.source or cell.column)).alias(cell.column)
            for cell in self.cells
        ]

    @expression_property
    def _kept_columns(self) -> list[Column]:
        """Same as `_columns`, but with dates and times parsed inside a lambda.

        Otherwise Spark generates one method for the whole row, too large for the JVM to compile.
        """

        def parse_cell(cell: SheetColumn) -> Column:
            raw_column = col(cell.source or cell.column)
            if cell.read in (sheet_date, sheet_time):
                return transform(array(raw_column), lambda text: cell.read(text))[0]
            return cell.read(raw_column)

        return [parse_cell(cell).alias(cell.column) for cell in self.cells]


CHURCHES = Tab(
    "sheet_churches",
    ("church_code",),
    (
        SheetColumn("church_code"),
        SheetColumn("church_name"),
        SheetColumn("church_sk", sheet_count),
        SheetColumn("workbook_id"),
        SheetColumn("form_id"),
        SheetColumn("form_url"),
        SheetColumn("church_email"),
        SheetColumn("church_pastor_email"),
        SheetColumn("church_manager_email"),
        SheetColumn("school_year_start_date", sheet_date),
        SheetColumn("template_version"),
        SheetColumn("last_response_at", sheet_time),
        SheetColumn("status", cleaned_lower),
        SheetColumn("created_at", sheet_time),
    ),
)

VILLAGES = Tab(
    "sheet_villages",
    ("village_id",),
    (
        SheetColumn("village_id"),
        SheetColumn("church_code"),
        SheetColumn("village_name"),
        SheetColumn("tab_name"),
        SheetColumn("leader_names"),
        SheetColumn("page_item_id"),
        SheetColumn("checkbox_item_id"),
        SheetColumn("correction_item_id"),
        SheetColumn("newnames_item_id"),
        SheetColumn("status", cleaned_lower),
        SheetColumn("created_date", sheet_date, source="created_at"),
        SheetColumn("academic_year"),
    ),
)

ROSTER = Tab(
    "sheet_roster",
    ("person_local_id",),
    (
        SheetColumn("person_local_id"),
        SheetColumn("village_id"),
        SheetColumn("display_name"),
        SheetColumn("choice_label"),
        SheetColumn("name_completeness", cleaned_lower, source="completeness"),
        SheetColumn("first_seen_date", sheet_date, source="first_seen_at"),
        SheetColumn("retired_date", sheet_date, source="retired_at"),
        SheetColumn("superseded_by"),
    ),
)

SUBMISSIONS = Tab(
    "sheet_submissions",
    ("submission_id",),
    (
        SheetColumn("submission_id"),
        SheetColumn("village_id"),
        SheetColumn("church_code"),
        SheetColumn("gathering_date", sheet_date),
        SheetColumn("gathering_type"),
        SheetColumn("activity_label"),
        SheetColumn("guest_count", sheet_count),
        SheetColumn("reported_attendee_count", sheet_count, source="attendee_count"),
        SheetColumn("submitted_by", cleaned_lower),
        SheetColumn("submitted_at", sheet_time),
        SheetColumn("processed_at", sheet_time),
        SheetColumn("status", cleaned_lower),
    ),
)

ATTENDANCE_LOG = Tab(
    "sheet_attendance_log",
    ("submission_id", "person_local_id"),
    (
        SheetColumn("submission_id"),
        SheetColumn("village_id"),
        SheetColumn("person_local_id"),
        SheetColumn("person_name_at_submission", source="person_name"),
        SheetColumn("attended_flag", sheet_flag),
        SheetColumn("loaded_at", sheet_time),
    ),
)

# The workbook's operational log. It has no id and feeds monitoring, not the warehouse.
ERRORS = Tab(
    "sheet_errors",
    (),
    (
        SheetColumn("logged_at", sheet_time),
        SheetColumn("severity", cleaned_lower),
        SheetColumn("context"),
        SheetColumn("church_code"),
        SheetColumn("village_id"),
        SheetColumn("message"),
        SheetColumn("payload"),
    ),
)

TABS = {
    "churches": CHURCHES,
    "villages": VILLAGES,
    "roster": ROSTER,
    "submissions": SUBMISSIONS,
    "attendance_log": ATTENDANCE_LOG,
}
