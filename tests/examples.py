"""Two synthetic church network datasets, small enough to verify by hand."""

from datetime import date

from belfry import Settings
from tests.support import Record, make_loaded_row, make_resource_row, make_sheet_rows

SEPTEMBER_SETTINGS = Settings(as_of=date(2026, 9, 30))


def make_single_village_tables() -> dict[str, list[Record]]:
    """Build tables where village V1 meets four times and id `a` is superseded by `b`, then `c`."""
    people_by_form = {"s1": "ad", "s2": "df", "s3": "bf", "s5": "c", "s6": "d"}
    return {
        "pco_lookups": [make_resource_row("Campus", 1, name=" north")],
        "pco_people": [
            make_resource_row(
                "Person", 1, {"primary_campus": "1"}, first_name="Cy", last_name="Moss"
            ),
            make_resource_row("Person", 2, first_name="Cy", last_name="Moss"),
            make_resource_row("Person", 3, first_name="Di", last_name="de la Oak"),
        ],
        "sheet_churches": make_sheet_rows(
            "church_code church_name church_sk status", ("N", "North", "1", "active")
        ),
        "sheet_villages": make_sheet_rows(
            "village_id church_code", ("V1", "N"), ("V2", "N")
        ),
        "sheet_roster": [
            {"village_id": "V1", "choice_label": "x", "completeness": "full", **entry}
            for entry in make_sheet_rows(
                "person_local_id display_name first_seen_at retired_at superseded_by",
                ("a", "Sy", "2026-09-01", "2026-09-05", "b"),
                ("b", "Cy", "2026-09-05", "2026-09-10", "c"),
                ("c", "Cy Moss", "2026-09-10"),
                ("d", "DI de la Oak", "2026-09-03"),
                ("e", "Ed Pine", "2026-09-10"),
                ("f", "Flo", "2026-09-01", "2026-09-05"),
                ("g", "Gus", "2026-09-25"),
            )
        ],
        "sheet_submissions": [
            {"village_id": "V1", "church_code": "N", **form}
            for form in make_sheet_rows(
                "submission_id gathering_date status",
                ("s1", "2026-09-01", "processed"),
                ("s2", "9/1/26", "processed"),
                ("s3", "2026-09-08", "processed"),
                ("s4", "2026-09-15", "processed"),
                ("s5", "2026-09-22", "processed"),
                ("s6", "2026-09-22", "pending"),
            )
        ],
        "sheet_attendance_log": make_attendance_rows(people_by_form),
    }


def make_attendance_rows(people_by_form: dict[str, str]) -> list[Record]:
    """Build attendance log rows from a mapping of form id to a string of one-letter person ids."""
    rows = [
        (form, person, "1")
        for form, people in people_by_form.items()
        for person in people
    ]
    return make_sheet_rows("submission_id person_local_id attended_flag", *rows)


def make_person(
    person_id: int, name: str, campus: str | None = None, **attributes
) -> Record:
    first, last = name.split()
    relationships = {"primary_campus": campus}
    return make_resource_row(
        "Person",
        person_id,
        relationships,
        first_name=first,
        last_name=last,
        **attributes
    )


def make_user(user_id: int, name: str, **columns) -> Record:
    first, last = name.split()
    return make_loaded_row(id=user_id, firstname=first, lastname=last, **columns)


def email(person_id: int, address: str) -> Record:
    relationships = {"person": str(person_id)}
    return make_resource_row(
        "Email", person_id, relationships, address=address, primary=True, blocked=False
    )


def make_identity_match_tables() -> dict[str, list[Record]]:
    """Build tables with seven people and six users that cover every identity match type."""
    return {
        "pco_lookups": [make_resource_row("Campus", 1, name="north")],
        "es_locations": [make_loaded_row(id="12", name="North")],
        "pco_people": [
            make_person(1, "Ada Fern"),
            email(1, "Ada@Example.org"),
            make_person(2, "Bo Reed"),
            make_person(3, "Cy Moss", campus="1"),
            make_person(4, "Cy Moss"),
            make_person(5, "Di Oak"),
            make_person(6, "Di Oak"),
            make_person(7, "Ed Pine"),
        ],
        "es_users": [
            make_user(21, "Addy Fern", username="ada@example.org"),
            make_user(22, "BO REED"),
            make_user(23, "Cy Moss", site="112"),
            make_user(9, "Di Oak", currentgroups="A"),
            make_user(10, "Di Oak", currentgroups="A2"),
            make_user(7, "Flo Elm"),
        ],
        "es_catalog": [
            make_loaded_row(feed="groups", id=1, name="A"),
            make_loaded_row(feed="groups", id=2, name="A2"),
        ],
        "pco_activity": [
            make_resource_row(
                "CheckIn", 1, {"person": "7"}, created_at="2026-03-29T18:00:00Z"
            ),
        ],
    }
