"""Normalization and key generation for manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    md5,
    regexp_replace,
    regexp_substr,
    split,
    substring,
    transform,
    when,
)

from belfry.functions.columns import as_column

# Characters with the Unicode White_Space property, and a regex that matches any one of them.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

NATIONAL_NUMBER_DIGITS = 10


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace from `text`."""
    text = as_column(text)
    return when(_has_visible_ascii_ends(text), text).otherwise(
        btrim(text, lit(WHITE_SPACE))
    )


def cleaned(text: Column | str) -> Column:
    """Trim `text`, returning null if the result is empty."""
    text = as_column(text)
    trimmed_text = btrim(text, lit(WHITE_SPACE))
    return when(_has_visible_ascii_ends(text), text).when(
        trimmed_text != "", trimmed_text
    )


def cleaned_lower(text: Column | str) -> Column:
    """Trim and lowercase `text`, returning null if the result is empty."""
    return lower(cleaned(text))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase `text` for use as a match key. Empty strings are preserved."""
    return lower(trimmed(text))


def split_comma_list(text: Column | str) -> Column:
    """Split a comma-separated string into an array of trimmed items."""
    return transform(split(text, ","), trimmed)


def phone_key(number: Column | str) -> Column:
    """Normalize a phone number to its last ten digits, or null if it has fewer."""
    digits = regexp_replace(number, r"\D+", "")
    return regexp_substr(digits, lit(rf"\d{{{NATIONAL_NUMBER_DIGITS}}}\z"))


def hash_key(first: Column | str, *others: Column | str) -> Column:
    """Build a surrogate key: the hex MD5 of the parts joined by `|`, or null if any is null."""
    rest = [expr for part in others for expr in (lit("|"), part)]
    return md5(concat(first, *rest))


def _has_visible_ascii_ends(text: Column) -> Column:
    """Check whether `text` starts and ends with visible ASCII, as nearly every value does.

    Comparing those two bytes is several times cheaper than trimming by a set of characters.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    return text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
