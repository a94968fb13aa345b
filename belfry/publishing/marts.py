"""The three church-facing marts, built without the rest of the warehouse."""

from functools import partial
from operator import methodcaller

from pyspark.sql import DataFrame

from belfry.models import (
    activity,
    attendance,
    engagement,
    gatherings,
    layouts,
    people,
    roster,
)
from belfry.models.villages import with_campus
from belfry.plans.steps import Step
from belfry.plans.warehouse import Warehouse
from belfry.publishing import churches
from belfry.publishing.churches import PERSON_SCOPE, VILLAGE_SCOPE
from belfry.staging import engagement_system, people_system

# The person dimension columns that the person mart needs, and the subset sourced from contacts.
_PERSON_COLUMNS = [
    name
    for name in layouts.DIM_PERSON
    if name in (*layouts.MART_PERSON_ENGAGEMENT, "created_at", PERSON_SCOPE)
]
_CONTACT_COLUMNS = {
    kind: {name: source for name, source in columns.items() if name in _PERSON_COLUMNS}
    for kind, columns in people.PRIMARY_CONTACT_COLUMNS.items()
}
_USER_COLUMNS = [
    *("es_user_id", "first_name", "last_name", "username", "phone", "site"),
    *(name.removeprefix("es_") for name in layouts.USER_PROFILE if name != "es_email"),
]

_PEOPLE = people_system.PEOPLE.only(*_PERSON_COLUMNS, "nickname")
_CONTACTS = people_system.CONTACTS.only(
    *("pco_person_id", "is_primary", "is_blocked", "updated_at"),
    *(source for columns in _CONTACT_COLUMNS.values() for source in columns.values()),
)
_CHECK_INS = people_system.CHECK_INS.only("pco_person_id", "kind", "created_at")


def _get_valid_forms(forms: DataFrame) -> DataFrame:
    return attendance.valid_forms(forms).drop("processed_at", "status")


def _with_gathering_key(reported: DataFrame) -> DataFrame:
    return reported.withColumn("village_gathering_sk", gatherings.gathering_key())


def _with_scope(df: DataFrame) -> DataFrame:
    """Add the village scope column. `church_code` must be that of each row's village."""
    return df.withColumn(VILLAGE_SCOPE, df["church_code"])


def _scoped_gatherings(turnout: DataFrame, villages: DataFrame) -> DataFrame:
    return gatherings.with_details(
        turnout, _with_scope(villages), carry=[VILLAGE_SCOPE]
    )


def _scoped_members(figures: DataFrame, profiles: DataFrame) -> DataFrame:
    return _with_scope(engagement.mart_member_engagement(figures, profiles))


class ReportingMarts(Warehouse):
    """The `churches.REPORTS` marts, each with a trailing scope column, and each scope's viewers.

    No dimensions or facts are published here, so a step is materialized only if it has multiple
    consumers, and only with the columns they read. Descriptive columns are joined as late as possible.
    """

    registered = Step(with_campus, Warehouse.kept_churches, Warehouse.stage_campuses)
    village_viewers = Step(
        churches.village_viewers, Warehouse.kept_churches, shared=True
    )
    person_viewers = Step(churches.person_viewers, registered, shared=True)

    stage_people = Step(_PEOPLE.stage, methodcaller("raw", _PEOPLE.table), shared=True)
    users = Step(
        engagement_system.USERS.stage,
        methodcaller("raw", engagement_system.USERS.table),
    )
    stage_es_users = Step(methodcaller("select", _USER_COLUMNS), users, shared=True)
    stage_contacts = Step(
        people.usable_contacts, methodcaller("stage", _CONTACTS), shared=True
    )
    fact_check_ins = Step(_CHECK_INS.stage, methodcaller("raw", _CHECK_INS.table))
    primary_contacts = Step(
        partial(people.primary_contacts, wanted=_CONTACT_COLUMNS), stage_contacts
    )
    dim_person = Step(
        partial(people.dim_person, columns=_PERSON_COLUMNS),
        *Warehouse.dim_person.inputs,
    )
    mart_person_engagement = Step(
        partial(activity.mart_person_engagement, carry=[PERSON_SCOPE]),
        *Warehouse.mart_person_engagement.inputs,
    )

    valid_forms = Step(_get_valid_forms, Warehouse.kept_forms, shared=True)
    form_keys = Step(attendance.form_keys, valid_forms)
    held_gatherings = Step(gatherings.reported_gatherings, valid_forms, shared=True)
    submitters = Step(_with_gathering_key, held_gatherings)
    fact_village_gathering = Step(
        _scoped_gatherings, Warehouse.turnout, Warehouse.dim_village
    )
    mart_village_attendance = Step(
        partial(gatherings.mart_village_attendance, carry=[VILLAGE_SCOPE]),
        *Warehouse.mart_village_attendance.inputs,
    )

    member_profiles = Step(
        roster.member_profiles,
        Warehouse.kept_roster,
        Warehouse.dim_village,
        Warehouse.person_keys,
    )
    mart_member_engagement = Step(
        _scoped_members, Warehouse.member_engagement, member_profiles
    )

    def store(self, mart_name: str, output_dir: str) -> None:
        """Overwrite one mart's reporting and restricted tables in `output_dir`."""
        is_village_scoped = churches.REPORTS[mart_name].scope == VILLAGE_SCOPE
        mart, viewers = self.together(
            mart_name, "village_viewers" if is_village_scoped else "person_viewers"
        )
        restricted_df = (
            self.submitters if mart_name == "mart_village_attendance" else None
        )
        churches.write_report(mart_name, mart, viewers, output_dir, restricted_df)
