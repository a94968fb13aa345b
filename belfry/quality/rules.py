"""Column-level data quality rules for staged workbook tabs and warehouse tables."""

from dataclasses import dataclass

from belfry.models.identity import CONFIDENCE_LEVELS


@dataclass(frozen=True)
class ColumnRule:
    """Constraints on a column. `subject` and `references` use the format `table.column`."""

    subject: str
    unique: bool = False
    required: bool = False
    allowed: tuple[str, ...] = ()
    references: str | None = None

    @property
    def table(self) -> str:
        return self.subject.partition(".")[0]

    @property
    def column(self) -> str:
        return self.subject.partition(".")[2]

    @property
    def tables(self) -> set[str]:
        return {self.table, (self.references or self.subject).partition(".")[0]}


def _primary_key_rule(subject: str) -> ColumnRule:
    return ColumnRule(subject, unique=True, required=True)


def _not_null_rule(subject: str, references: str | None = None) -> ColumnRule:
    return ColumnRule(subject, required=True, references=references)


STAGING_RULES = (
    _primary_key_rule("churches.church_code"),
    _primary_key_rule("churches.church_sk"),
    ColumnRule("churches.status", allowed=("not_built", "active", "paused", "closed")),
    _primary_key_rule("villages.village_id"),
    _not_null_rule("villages.church_code", "churches.church_code"),
    _primary_key_rule("roster.person_local_id"),
    _not_null_rule("roster.village_id", "villages.village_id"),
    _not_null_rule("roster.choice_label"),
    ColumnRule("roster.name_completeness", allowed=("full", "partial")),
    ColumnRule("roster.superseded_by", references="roster.person_local_id"),
    _primary_key_rule("submissions.submission_id"),
    _not_null_rule("submissions.village_id", "villages.village_id"),
    _not_null_rule("submissions.gathering_date"),
    ColumnRule("submissions.status", allowed=("processed", "pending", "error")),
    _not_null_rule("attendance_log.submission_id", "submissions.submission_id"),
    _not_null_rule("attendance_log.person_local_id", "roster.person_local_id"),
)

# Rules that bad source data can violate. Checked on every build, along with each table's key.
BUILD_RULES = (
    _not_null_rule("membership_windows.membership_start_date"),
    _not_null_rule("dim_village.church_code"),
    _not_null_rule("dim_village_member.village_id", "dim_village.village_id"),
    _not_null_rule("mart_member_engagement.village_id"),
    ColumnRule(
        "fact_village_gathering.village_id", references="dim_village.village_id"
    ),
    ColumnRule(
        "fact_village_attendance.person_local_id",
        references="dim_village_member.person_local_id",
    ),
)

# The full data contract for consumers of the warehouse tables, used to validate model changes.
COLUMN_RULES = (
    *BUILD_RULES,
    _not_null_rule("bridge_person_identity.pco_person_id"),
    _not_null_rule("bridge_person_identity.es_user_id"),
    _primary_key_rule("dim_campus.pco_campus_id"),
    _primary_key_rule("dim_household.pco_household_id"),
    _primary_key_rule("dim_plan.pco_plan_id"),
    _primary_key_rule("dim_check_in_event.pco_check_in_event_id"),
    _primary_key_rule("dim_service_type.pco_service_type_id"),
    _primary_key_rule("dim_service_team.pco_service_team_id"),
    _primary_key_rule("dim_group.es_group_id"),
    _primary_key_rule("dim_team.es_team_id"),
    _primary_key_rule("dim_course.es_course_id"),
    _primary_key_rule("fact_check_ins.pco_check_in_id"),
    _primary_key_rule("fact_headcounts.pco_headcount_id"),
    _primary_key_rule("fact_es_events.es_event_id"),
    _primary_key_rule("resolve_roster_chains.person_local_id"),
    _not_null_rule("resolve_roster_chains.current_person_local_id"),
    _not_null_rule("resolve_attendance.person_local_id"),
    _not_null_rule("resolve_attendance.gathering_date"),
    _primary_key_rule("membership_windows.person_local_id"),
    _primary_key_rule("dim_village.village_id"),
    _primary_key_rule("dim_village_member.person_local_id"),
    ColumnRule(
        "dim_village_member.pco_match_confidence",
        required=True,
        allowed=("unmatched", *CONFIDENCE_LEVELS),
    ),
    _primary_key_rule("fact_village_submission.submission_id"),
    _primary_key_rule("fact_village_gathering.village_gathering_sk"),
    _not_null_rule("fact_village_gathering.village_id"),
    _not_null_rule("fact_village_gathering.gathering_date"),
    _primary_key_rule("fact_village_attendance.village_attendance_sk"),
    _not_null_rule("fact_village_attendance.person_local_id"),
    _not_null_rule("fact_village_attendance.attended_flag"),
    _primary_key_rule("mart_attendance_trends.week_start"),
    _primary_key_rule("mart_campus_summary.pco_campus_id"),
    _primary_key_rule("mart_group_summary.es_group_id"),
    _not_null_rule("mart_person_engagement.person_id"),
    _primary_key_rule("mart_village_attendance.village_gathering_sk"),
    _not_null_rule("mart_village_attendance.village_id"),
    _not_null_rule("mart_village_attendance.gathering_date"),
    _primary_key_rule("mart_member_engagement.person_local_id"),
    ColumnRule(
        "mart_member_engagement.engagement_status",
        required=True,
        allowed=("engaged", "watch", "drifting", "retired", "no_data"),
    ),
)
