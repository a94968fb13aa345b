"""Stage the engagement system's flat exports by deduplicating records and renaming columns."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from belfry.operators.latest import greatest_per_key, greatest_per_key_sql
from belfry.sources.raw import LINEAGE_COLUMNS
from belfry.sources.schemas import EXPORT_TABLES

# Deduplication order: a record's current delivery is the greatest by these columns.
EXPORT_ORDER = ("lastupdated", "extracted_at", "raw_id")


@dataclass(frozen=True)
class ExportSpec:
    """Staging specification for one `feed` in a raw `table`.

    The record ID is cast to a string and aliased as `key`. Most source columns match the staged
    name, with or without underscores; `renamed` maps the other staged names to their source names.
    """

    table: str
    feed: str
    key: str
    columns: tuple[str, ...]
    renamed: dict[str, str] = field(default_factory=dict, hash=False)

    @property
    def schema(self) -> StructType:
        """The declared schema of the feed's raw table."""
        return EXPORT_TABLES[self.table]

    def deliveries(self, raw_df: DataFrame) -> DataFrame:
        """Filter the raw rows to this feed, since several feeds may share a table."""
        return raw_df.filter(self._is_own_row())

    def stage(self, raw_df: DataFrame, lineage: bool = False) -> DataFrame:
        """Return the latest version of each record, with lineage columns if `lineage` is set."""
        latest_df = greatest_per_key(self.deliveries(raw_df), ["id"], EXPORT_ORDER)
        return latest_df.selectExpr(self._selected(lineage))

    def stage_sql(self, raw_view: str, lineage: bool = False) -> str:
        """Build the SQL equivalent of `stage` over a view of the raw table."""
        deliveries_sql = f"select * from {raw_view} where {self._is_own_row()}"
        latest_sql = greatest_per_key_sql(deliveries_sql, ["id"], EXPORT_ORDER)
        return f"select {', '.join(self._selected(lineage))} from ({latest_sql})"

    def _is_own_row(self) -> str:
        return f"feed = '{self.feed}'" if "feed" in self.schema.names else "true"

    def _selected(self, lineage: bool) -> list[str]:
        alias_exprs = (
            f"{self._source_of(column)} as {column}" for column in self.columns
        )
        return [
            f"cast(id as string) as {self.key}",
            *alias_exprs,
            *LINEAGE_COLUMNS * lineage,
        ]

    def _source_of(self, column: str) -> str:
        if column in self.renamed:
            return self.renamed[column]
        return column if column in self.schema.names else column.replace("_", "")


USERS = ExportSpec(
    "es_users",
    "users",
    "es_user_id",
    (
        "first_name",
        "last_name",
        "username",
        "user_type",
        "phone",
        "city",
        "state_province",
        "country",
        "address_line_1",
        "address_line_2",
        "zip_postal_code",
        "site",
        "tags",
        "demographic",
        "belief_status",
        "relational_status",
        "marital_status",
        "discipleship_context",
        "discipleship_generation",
        "current_groups",
        "current_teams",
        "group_id",
        "group_leader",
        "last_village_activity",
        "last_discipleship_activity",
        "last_updated",
    ),
)

GROUPS = ExportSpec(
    "es_catalog",
    "groups",
    "es_group_id",
    (
        "group_name",
        "group_type",
        "group_tags",
        "description",
        "leader",
        "leader_in_training",
        "weekday",
        "meeting_time",
        "sites",
        "parent_group",
        "leadership_groups",
        "visibility",
        "disable_registrations",
        "created",
        "last_updated",
    ),
    renamed={"group_name": "name"},
)

TEAMS = ExportSpec(
    "es_catalog",
    "teams",
    "es_team_id",
    (
        "team_name",
        "team_type_name",
        "team_type",
        "team_tags",
        "description",
        "leader",
        "weekday",
        "sites",
        "parent_team",
        "visibility",
        "disabled",
        "created",
        "last_updated",
    ),
    renamed={"team_name": "name", "team_type_name": "typename"},
)

COURSES = ExportSpec(
    "es_catalog",
    "courses",
    "es_course_id",
    (
        "course_name",
        "body",
        "course_type",
        "tags",
        "sites",
        "moderators",
        "number_of_modules",
        "number_of_total_modules",
        "number_of_optional_modules",
        "number_of_enrollments",
        "course_visibility",
        "disabled",
        "start_date",
        "last_updated",
    ),
    renamed={"course_name": "name"},
)

EVENTS = ExportSpec(
    "es_catalog",
    "events",
    "es_event_id",
    (
        "event_name",
        "event_date",
        "start_time",
        "tags",
        "sites",
        "address",
        "event_leaders",
        "attendance",
        "attendance_counts",
        "roster_size",
        "roster_percent",
        "visibility",
        "created",
        "last_updated",
    ),
    renamed={"event_name": "name", "attendance_counts": "attendencecounts"},
)

LOCATIONS = ExportSpec(
    "es_locations",
    "locations",
    "es_location_id",
    (
        "location_name",
        "full_name",
        "address",
        "color",
        "hidden",
        "disabled",
        "restricted",
        "parent_locations",
        "last_updated",
    ),
    renamed={"location_name": "name"},
)

EXPORTS = {
    export.feed: export for export in (USERS, GROUPS, TEAMS, COURSES, EVENTS, LOCATIONS)
}
