"""Column expressions shared by all reports for parsing milestones from free-text person fields."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from belfry.functions.cells import sheet_date
from belfry.functions.text import normalize_text

# Free-text placeholder values that are treated as unanswered.
NON_ANSWERS = ("", "none", "not sure")


def is_answered(column: str) -> Column:
    """Check whether a free-text field has a non-placeholder value. Null input yields null."""
    return ~normalize_text(column).isin(*NON_ANSWERS)


def baptized_on() -> Column:
    """Return the baptism date, or null if it cannot be parsed."""
    return sheet_date(col("baptism_date"))


def is_baptized() -> Column:
    """Check whether the custom fields have a true baptism flag or a valid baptism date."""
    return normalize_text("is_baptized").eqNullSafe("true") | baptized_on().isNotNull()


def owner_since() -> Column:
    """Return the date a person became an owner (a committed member), or null if unparseable."""
    return sheet_date(col("ownership_start_date"))


def is_owner() -> Column:
    """Check whether a person has `Owner` membership or a valid ownership start date."""
    return col("membership").eqNullSafe("Owner") | owner_since().isNotNull()
