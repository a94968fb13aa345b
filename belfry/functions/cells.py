"""Parsers for manually entered counts, dates and times in spreadsheet cells.

Each parser ignores surrounding whitespace and returns null for a cell it cannot parse.

The patterns match that whitespace directly. A separate trim would be inlined into every branch
during predicate pushdown, making the generated method too large to compile.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from belfry.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    local_timestamp,
    midnight_seconds,
)
from belfry.functions.text import SPACE

# The workbook's time zone and the epoch of its serial dates.
WORKBOOK_ZONE = "America/Los_Angeles"
SERIAL_EPOCH = date(1899, 12, 30)

# Two-digit years 69-99 map to 19xx, and 00-68 to 20xx.
_SHORT_YEAR_OF_1900S = r"(?:69|[7-9]\d)"

DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
EXPONENT = r"[eE][+-]?\d+"

_START, _END = rf"^{SPACE}*", rf"{SPACE}*\z"
_ISO_DATE = r"\d{4}-\d\d-\d\d"
_MONTH_DAY = r"(\d\d?)/(\d\d?)/"
_CLOCK = r"(?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d"

# Supported date formats. Text after a calendar date, such as a time, is ignored.
DATE_PATTERNS = {
    "iso": rf"{_START}({_ISO_DATE})",
    "us": rf"{_START}{_MONTH_DAY}(\d{{4}})",
    "us_short": rf"{_START}{_MONTH_DAY}(\d\d)(?:{SPACE}|\z)",
    "serial": rf"{_START}((\d+)(?:\.\d+)?){_END}",
}

# Supported timestamp formats other than serial numbers. They must match the entire cell.
TIMESTAMP_PATTERNS = (
    rf"{_ISO_DATE}(?:[T ]{_CLOCK})?",
    rf"{_MONTH_DAY}\d{{4}}(?:{SPACE}+{_CLOCK})?",
    rf"{_MONTH_DAY}\d\d",
)

_SERIAL_OF_1970 = (date(1970, 1, 1) - SERIAL_EPOCH).days
_SERIAL_OF_YEAR_10000 = (date.max - SERIAL_EPOCH).days + 1


def sheet_count(cell: Column) -> Column:
    """Parse a decimal and floor it to a bigint: `35.9` is 35, while `12d` and `1,200` are null."""
    number = regexp_extract(cell, rf"[^{SPACE}]+", 0)
    exact = floor(number.try_cast("decimal(38, 19)")).try_cast("long")
    # Scientific notation can expand to arbitrarily many digits, so parse it as a double.
    approximate = number.cast("double")
    return when(cell.rlike(f"{_START}{DECIMAL}{_END}"), exact).when(
        cell.rlike(f"{_START}{DECIMAL}{EXPONENT}{_END}"),
        when(F.abs(approximate) < 2.0**63, floor(approximate)),
    )


def sheet_flag(cell: Column) -> Column:
    """Return true if the cell is a number that floors to 1, otherwise false."""
    return when(cell == "1", True).otherwise(sheet_count(cell).eqNullSafe(1))


def detect_date_format(cell: Column) -> Column:
    """Return the name of the first format in `DATE_PATTERNS` that matches the cell, or `other`."""
    matches = [
        when(cell.rlike(pattern), name) for name, pattern in DATE_PATTERNS.items()
    ]
    return coalesce(*matches, lit("other"))


def sheet_date(cell: Column) -> Column:
    """Parse a date cell: `2026-08-25`, `8/25/2026`, `08/25/26` and `46259.9` are the same day."""
    serial = regexp_extract(cell, DATE_PATTERNS["serial"], 2).try_cast("int")
    from_serial = when(
        serial < _SERIAL_OF_YEAR_10000, date_add(lit(SERIAL_EPOCH), serial)
    )
    return when(cell.rlike(DATE_PATTERNS["serial"]), from_serial).otherwise(
        _parse_calendar_date(cell)
    )


def sheet_time(cell: Column, zone: str = WORKBOOK_ZONE) -> Column:
    """Parse a cell as a timestamp in `zone`. A date without a time defaults to midnight."""
    days = regexp_extract(cell, DATE_PATTERNS["serial"], 1).try_cast("decimal(27, 20)")
    seconds = F.round(days * SECONDS_PER_DAY).cast("long")
    from_serial = when(
        seconds < _SERIAL_OF_YEAR_10000 * SECONDS_PER_DAY,
        seconds - _SERIAL_OF_1970 * SECONDS_PER_DAY,
    )
    from_calendar = midnight_seconds(
        _parse_calendar_date(cell)
    ) + _seconds_since_midnight(cell)
    is_calendar_time = cell.rlike(f"{_START}(?:{'|'.join(TIMESTAMP_PATTERNS)}){_END}")
    is_serial = cell.rlike(DATE_PATTERNS["serial"])
    return local_timestamp(
        when(is_calendar_time, from_calendar).when(is_serial, from_serial), zone
    )


def _parse_calendar_date(cell: Column) -> Column:
    """Parse a valid calendar date (years 1 to 9999) from the start of the cell."""

    def to_year_first(format_name: str) -> Column:
        return regexp_replace(cell, f"(?s){DATE_PATTERNS[format_name]}.*", "$3-$1-$2")

    in_1900s = cell.rlike(f"{_START}{_MONTH_DAY}{_SHORT_YEAR_OF_1900S}")
    century = when(in_1900s, "19").otherwise("20")
    return (
        when(cell.rlike(f"{_START}(?:{_MONTH_DAY})?0000"), None)
        .when(
            cell.rlike(DATE_PATTERNS["iso"]),
            regexp_extract(cell, DATE_PATTERNS["iso"], 1),
        )
        .when(cell.rlike(DATE_PATTERNS["us"]), to_year_first("us"))
        .when(
            cell.rlike(DATE_PATTERNS["us_short"]),
            concat(century, to_year_first("us_short")),
        )
        .try_cast("date")
    )


def _seconds_since_midnight(cell: Column) -> Column:
    """Return the time of day in seconds for a cell in a supported format, or 0 if it has none."""
    hours = regexp_extract(cell, r"(\d\d?):", 1).cast("int")
    minutes = substring(substring_index(cell, ":", -2), 1, 2).cast("int")
    seconds = substring(substring_index(cell, ":", -1), 1, 2).cast("int")
    total_seconds = hours * SECONDS_PER_HOUR + minutes * 60 + seconds
    return when(cell.contains(":"), total_seconds).otherwise(0)
