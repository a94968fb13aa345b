"""Strict extraction of scalar values from JSON strings.

Spark's casts are permissive: `yes` casts to a boolean and `2026` to a date. Here a value must
match its type's pattern exactly, and every field of a malformed JSON document is null.

Spark's parser also ignores text after the closing brace and normalizes some numbers. Checking for
these cases up front costs more than parsing. Instead, every document goes through `fast_parse`,
and only the few that fail `is_lossless_parse` fall back to `parse_object`.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    concat_ws,
    format_string,
    from_json,
    get,
    get_json_object,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    octet_length,
    regexp_replace,
    rlike,
    startswith,
    substring,
    translate,
    try_parse_json,
    when,
    xxhash64,
)

from belfry.functions.cells import DECIMAL, EXPONENT

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"

# The pattern that a scalar of each type must fully match, whether or not it was quoted.
TYPE_PATTERNS = {
    "boolean": r"(?i)^(?:true|false)\z",
    "bigint": r"^[+-]?\d+\z",
    "double": rf"^{DECIMAL}(?:{EXPONENT})?\z",
    "date": rf"^{_DATE}\z",
    "timestamp": rf"^{_DATE}T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z",
}

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_complaint",
}

# The parser normalizes numbers such as 12.50, 1e3 and -0. The first pattern is a cheap check for
# them. The second skips strings and plain integers, and captures the next remaining number.
_MAY_CONTAIN_FRACTION = r":\s*+(?:-0|-?\d++[.eE])"
_UP_TO_FRACTION = (
    r'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)
# Matches the normalized form of such numbers in a newline-delimited list of values.
_REWRITTEN_NUMBER = r'\n(?:0|-?\d++\.[\dE-]++|"-?Infinity")(?:\n|\z)'

# An arbitrary number that is unlikely to appear in real documents.
_SENTINEL = 7_391_004_418_265_093_417


def fast_parse(text: Column, fields_ddl: str) -> Column:
    """Parse JSON text in a single pass, extracting the fields in `fields_ddl`.

    A sentinel field is inserted before the last brace. The parser reads it only if that brace
    closes the top-level object.
    """
    unclosed = substring(text.cast("binary"), 1, octet_length(text) - 1).cast("string")
    with_sentinel = when(
        text.endswith("}"), concat(unclosed, lit(f',"_seal":{_SENTINEL}}}'))
    )
    return from_json(
        with_sentinel, _with_validation_fields(fields_ddl), STRICT_JSON_OPTIONS
    )


def is_lossless_parse(parsed: Column, text: Column, values: Sequence[Column]) -> Column:
    """Return true only if `text` is a single object and `fast_parse` kept `values` verbatim."""
    is_single_object = parsed["_seal"].eqNullSafe(_SENTINEL) & ~text.contains(
        str(_SENTINEL)
    )
    joined_values = concat_ws("\n", lit(""), *values)
    may_be_rewritten = joined_values.rlike(_REWRITTEN_NUMBER) & text.rlike(
        _MAY_CONTAIN_FRACTION
    )
    return is_single_object & isnull(parsed["_complaint"]) & ~may_be_rewritten


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse any text, keeping numbers verbatim. Unpack the result with `extract_valid_object`.

    The parser stops at the end of the first object and ignores trailing text. To detect this, the
    text is wrapped in an array between two sentinels derived from its own hash, which it cannot
    forge. It is a single JSON value only if the array parses as sentinel, value, sentinel.
    """
    quoted = regexp_replace(text, _UP_TO_FRACTION, '$1"$2"')
    verbatim = when(text.rlike(_MAY_CONTAIN_FRACTION), quoted).otherwise(text)
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        *(lit('{"body":[{"_seal":'), sentinel, lit("},")),
        verbatim,
        *(lit(',{"_seal":'), sentinel, lit("}]}")),
    )
    schema = (
        f"body array<struct<{_with_validation_fields(fields_ddl)}>>, _complaint string"
    )
    return from_json(wrapped, schema, STRICT_JSON_OPTIONS)


def extract_valid_object(parsed: Column, text: Column) -> Column:
    """Return the struct parsed by `parse_object`, or null if `text` is not a JSON object.

    The parser flags both syntax errors and schema mismatches as corrupt records. Only those rare
    documents are reparsed to tell the two apart: by a lenient parser to check their structure,
    and by a strict one, with objects converted to arrays because they may have duplicate keys.
    """
    items = parsed["body"]
    has_sentinels = array_size(items) == 3
    for index in (0, 2):
        has_sentinels &= get(items, index)["_seal"] == xxhash64(text)
    as_arrays = try_parse_json(translate(text, "{}:", "[],"))
    value_count = json_array_length(concat(lit("["), text, lit("]")))
    is_valid_json = isnull(parsed["_complaint"]) | (
        isnotnull(as_arrays) & (value_count == 1)
    )
    return when(has_sentinels & is_valid_json, get(items, 1))


def scalar_or_null(value: Column, text: Column, path: Sequence[str]) -> Column:
    """Return `value`, read as a string from `path` in `text`, or null for an object or array.

    A nested value and the string `"[draft]"` both start with a bracket once parsed. Such values are
    re-extracted from two copies of the document, as strings stay quoted only in a list of matches.
    """
    looks_nested = startswith(value, lit("{")) | startswith(value, lit("["))
    duplicated = format_string("[%1$s,%1$s]", text)
    is_string = get_json_object(duplicated, ".".join(("$[*]", *path))).startswith('["')
    return when(looks_nested, when(is_string, value)).otherwise(value)


def cast_or_null(value: Column, data_type: str) -> Column:
    """Cast `value` to a type in `TYPE_PATTERNS`, or return null if it is invalid for that type."""
    return when(rlike(value, lit(TYPE_PATTERNS[data_type])), value.try_cast(data_type))


def _with_validation_fields(fields_ddl: str) -> str:
    return f"{fields_ddl}, _seal long, _complaint string"
