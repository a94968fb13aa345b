"""Generate synthetic raw tables full of edge cases, including deliberately corrupt text.

Values are sampled from very small pools so that name collisions, ties, duplicates, cycles and
dangling foreign keys are common.
"""

import random
from typing import Any

from belfry.sources.schemas import RAW_TABLES
from belfry.staging.people_system import RESOURCES
from belfry.staging.resources import Field
from tests.support import Record, make_loaded_row, make_resource_row, utc

FIRST_NAMES = ["Ada", "ADA", "Adda", "Bo", "Cy", "Zoë", "Zoe", "Di", "Émile", "Flo", ""]
LAST_NAMES = [
    "Fern",
    "fern",
    "Bern",
    "Moss",
    "Oak",
    "de la Pine",
    "Elm",
    "Reed",
    "Ash",
    "Yew",
    "",
]
PLACES = ["North", "north", "Salt Lake", "Salt Lake City", "East", ""]
SITES = ["1", "12", "112", "1,12", "99, 12", "2,2", ",1", ""]
GROUP_NAMES = [
    "Village A",
    "Village A2",
    "V_llage",
    "100% B",
    "A\\B",
    "B, C",
    "",
    "%",
    "___",
    "a",
]
GROUP_LISTS = [
    "Village A",
    "Village A2, a",
    "100 x B",
    "A\\B,,a, a",
    "B, C",
    "",
    "x\ny",
    "ab",
]
EMAILS = [f"{name}@example.org" for name in "abcdefghijklmnopqrsABC"] + [""] * 3
PHONES = [
    f"{prefix}555-010-00{suffix:02d}" for prefix in ("", "+1 ") for suffix in range(30)
] + ["0100"]
LOAD_TIMES = [
    "2026-01-01",
    "2026-01-20T11:00",
    "2026-02-01",
    "2026-03-01",
    "2026-04-01T13:30",
]
UPDATE_TIMES = [
    "2025-12-31T23:59",
    "2026-01-05T08:00",
    "2026-01-05T09:00",
    "2026-02-20",
]
CHURCH_CODES = ["AAA", "BBB", "aaa", "CCC", "DDD"]
VILLAGE_IDS = [f"V{i}" for i in range(7)]
MEMBER_IDS = [f"P{i}" for i in range(70)]
FORM_IDS = [f"s{i}" for i in range(110)]

DATE_CELLS = [
    *(
        "2025-08-17",
        "9/2/2025",
        "09/02/25",
        "45931",
        "45931.9",
        "12/31/2025 9:00",
        "1/1/26",
    ),
    *(
        "2026-02-03",
        "3/3/2026",
        "2026-03-04",
        "3/11/26",
        "2026-04-05",
        "2/30/2026",
        "TBD",
    ),
]
TIME_CELLS = [
    *("11/2/2025 1:30:00", "2025-11-02 01:45:00", "2025-11-02T02:00:01", "45963.0625"),
    *(
        "3/8/2026 2:30:00",
        "3/8/2026 3:45:01",
        "2/28/2026 16:00:00",
        "2/28/26",
        "1/5/2026 9:00",
    ),
]
COUNT_CELLS = ["0", "2", "3.9", "-1.5", "1e1", "12d", "1,200", "NaN", "1e30"]

JSON_VALUES = {
    "string": ["x", " y ", "", "[draft]", '{"a":1}', "é\n", 7, True],
    "boolean": [True, False, "true", "FALSE", "yes", 1],
    "bigint": [0, 3, -2, "15", "+4", 12.5, 12.0, "", 2**63],
    "double": [1.5, "-2.25", 3, "north"],
    "date": ["2001-02-03", "2025-02-30", "2026", "2001-02-03T00:00:00Z"],
    "timestamp": [
        *(
            "2025-09-30T23:59:59Z",
            "2025-10-01T00:00:00.5Z",
            "2026-01-04T20:00:00-08:00",
        ),
        *(
            "2026-01-05T04:00:00Z",
            "2026-03-02T00:00:00Z",
            "2026-03-31T12:00:00Z",
            "2026-01-05",
        ),
    ],
}

# Values for attributes, export columns and sheet columns used in business rules, by source name.
VALUE_POOLS: dict[str, list] = {
    **dict.fromkeys(["first_name", "firstname", "nickname"], FIRST_NAMES),
    **dict.fromkeys(["last_name", "lastname"], LAST_NAMES),
    **dict.fromkeys(["name", "church_name"], PLACES),
    **dict.fromkeys(["site", "sites"], SITES),
    **dict.fromkeys(["address", "username", "submitted_by"], EMAILS),
    **dict.fromkeys(["number", "phone"], PHONES),
    **dict.fromkeys(["group_id", "parentgroup"], list(range(22))),
    **dict.fromkeys(
        ["lastupdated", "created"], [utc(timestamp) for timestamp in UPDATE_TIMES]
    ),
    **dict.fromkeys(
        ["gathering_date", "first_seen_at", "school_year_start_date"], DATE_CELLS
    ),
    **dict.fromkeys(
        ["submitted_at", "processed_at", "loaded_at", "logged_at"], TIME_CELLS
    ),
    **dict.fromkeys(["created_at", "last_response_at"], TIME_CELLS),
    **dict.fromkeys(["guest_count", "attendee_count", "church_sk"], COUNT_CELLS),
    "kind": ["Regular", "Volunteer", "Guest", "volunteer"],
    "slug": [
        "baptized",
        "baptism_date",
        "baptism_date",
        "major",
        "1_apest_result",
        "other",
    ],
    "value": ["true", "TRUE", "false", "", *DATE_CELLS],
    "currentgroups": GROUP_LISTS,
    "belief_status": ["Curious", "Leading"],
    "church_code": CHURCH_CODES,
    "village_id": VILLAGE_IDS,
    "person_local_id": MEMBER_IDS,
    "submission_id": FORM_IDS,
    "display_name": [f"{first} {last}" for first in FIRST_NAMES for last in LAST_NAMES],
    "person_name": FIRST_NAMES,
    "completeness": ["full", "full", "Full", "partial", "half"],
    "retired_at": DATE_CELLS + [None] * 30,
    "superseded_by": MEMBER_IDS + [None] * 90,
    "attended_flag": ["1"] * 12 + ["1.0", "1.5", "0", "2", "TRUE"],
    "severity": ["info", "warn", "ERROR"],
    "context": ["sweep", "refresh"],
}

RECORD_COUNTS = {
    "Person": 90,
    "Campus": 6,
    "FieldDefinition": 8,
    "Event": 3,
    "ServiceType": 3,
}
RELATIONSHIP_TARGET_COUNTS = {
    "person": 95,
    "customizable": 95,
    "field_definition": 9,
    "primary_campus": 7,
}


def generate_messy_tables(seed: int) -> dict[str, list[Record]]:
    """Generate rows for every raw table, deterministically for a given seed."""
    generator = _RandomDataGenerator(seed)
    tables: dict[str, list[Record]] = {name: [] for name in RAW_TABLES}
    for resource in RESOURCES.values():
        (record_type,) = resource.types
        record_count = RECORD_COUNTS.get(record_type, 120)
        tables[resource.table] += [
            generator.delivery(
                record_type, generator.randrange(record_count), resource.fields
            )
            for _ in range(2 * record_count)
        ]
    feeds = ["groups", "groups", "teams", "courses", "events", "other"]
    tables["es_users"] = generator.rows("es_users", 200, id=list(range(80)))
    tables["es_catalog"] = generator.rows(
        "es_catalog", 150, id=range(20), feed=feeds, name=GROUP_NAMES
    )
    tables["es_locations"] = generator.rows(
        "es_locations", 16, id=["1", "2", "12", "112", "7", "8"]
    )
    tables["sheet_churches"] = generator.rows(
        "sheet_churches", 9, status=["Active", "paused", "odd"]
    )
    tables["sheet_villages"] = generator.rows("sheet_villages", 12)
    tables["sheet_roster"] = generator.rows("sheet_roster", 140) + [
        {"person_local_id": person_id, "superseded_by": successor_id}
        for person_id, successor_id in [
            ("L1", "L2"),
            ("L2", "L3"),
            ("L3", "L2"),
            ("L4", "L4"),
        ]
    ]
    statuses = ["processed"] * 5 + ["Processed", "pending", "lost"]
    tables["sheet_submissions"] = generator.rows(
        "sheet_submissions", 200, status=statuses
    )
    tables["sheet_attendance_log"] = generator.rows("sheet_attendance_log", 400)
    tables["sheet_errors"] = generator.rows("sheet_errors", 200)
    return tables


class _RandomDataGenerator(random.Random):
    def smudged(self, pool: list) -> Any:
        """Sample a value from `pool`, occasionally returning null or padding it with whitespace."""
        value = self.choice(pool)
        random_draw = self.random()
        if random_draw < 0.05:
            return None
        if random_draw < 0.12 and isinstance(value, str):
            return (
                self.choice(["", " ", "\u3000"])
                + value
                + self.choice(["\t", "\xa0", "\n"])
            )
        return value

    def delivery(
        self, record_type: str, record_id: int, fields: tuple[Field, ...]
    ) -> Record:
        attributes, links = {}, {}
        for field in fields:
            name = field.path[0]
            if field.document == "relationships":
                target_id = self.randrange(RELATIONSHIP_TARGET_COUNTS.get(name, 4))
                links[name] = self.choice(
                    [str(target_id)] * 12 + [target_id, None, [target_id]]
                )
            elif self.random() < 0.97:
                attributes[name] = self._attribute(name, field.data_type)
        load_index = self.randrange(len(LOAD_TIMES))
        row = make_resource_row(
            record_type,
            record_id,
            links,
            LOAD_TIMES[load_index],
            load_index,
            **attributes,
        )
        for json_column in ("attributes", "relationships"):
            if self.random() < 0.04:
                payload = row[json_column]
                row[json_column] = self.choice(
                    [None, "", "[]", "null", payload[:-3], payload + "}"]
                )
        return row

    def rows(
        self, table_name: str, num_rows: int, **pool_overrides: Any
    ) -> list[Record]:
        is_sheet = table_name.startswith("sheet_")
        rows = []
        for _ in range(num_rows):
            row = {} if is_sheet else make_loaded_row(self.choice(LOAD_TIMES))
            for column in RAW_TABLES[table_name]:
                default_pool = (
                    ["x", "", 'a,"b"\n']
                    if column.dataType.typeName() == "string"
                    else [0, 1]
                )
                pool = pool_overrides.get(column.name) or VALUE_POOLS.get(
                    column.name, default_pool
                )
                sample_value = (
                    self.choice if column.name in ("id", "feed") else self.smudged
                )
                row.setdefault(column.name, sample_value(pool))
            rows.append(row)
        return [*rows, *self.sample(rows, num_rows // 8), {}] if is_sheet else rows

    def _attribute(self, name: str, data_type: str) -> Any:
        pool = JSON_VALUES[data_type]
        if data_type == "string":
            pool = VALUE_POOLS.get(name, pool)
        elif name in ("primary", "blocked"):
            pool = pool + [name == "primary"] * 3
        value = self.smudged(pool)
        return self.choice([[value], {name: value}]) if self.random() < 0.03 else value
