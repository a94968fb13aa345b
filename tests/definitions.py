"""Reference SQL for validating job outputs against a second engine.

Each package keeps `sql/<name>.sql` in DuckDB's dialect next to its code. The SQL is written for
clarity, not speed: it compares all pairs and traverses chains one hop at a time. A file may select
from any other by name, and may call the `SQL_MACROS` as `@name(arguments)`.
"""

import re
from pathlib import Path

import belfry

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_TRIM_SQL = (
    f"regexp_replace($1, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\\z', '', 'g')"
)
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
)


def _build_json_scalar_sql(document: str, pointer: str) -> str:
    is_nested = f"json_type({document}, '{pointer}') in ('OBJECT', 'ARRAY')"
    return f"if({is_nested}, null, json_extract_string({document}, '{pointer}'))"


def _build_cast_sql(pattern: str, data_type: str) -> str:
    return f"if(regexp_full_match(@attr($1), '{pattern}'), try_cast(@attr($1) as {data_type}), null)"


def _build_single_byte_encoding_sql(word: str) -> str:
    """Build SQL encoding `word` as one byte per character, since DuckDB counts edits in bytes."""
    encoded_chars = (
        f"[chr(instr($1 || $2, letter)::int) for letter in string_split({word}, '')]"
    )
    return f"array_to_string({encoded_chars}, '')"


# `$1` and `$2` are placeholders for the macro arguments.
SQL_MACROS = {
    "trim": _TRIM_SQL,
    "text": "nullif(@trim($1), '')",
    "norm": "lower(@trim($1))",
    "count": (
        f"if(regexp_full_match(@trim($1), '{_DECIMAL_PATTERN}'),"
        " try_cast(floor(try_cast(@trim($1) as decimal(38, 18))) as bigint), null)"
    ),
    "sheet_date": "(select parsed_date from date_cells where cell = $1)",
    "sheet_time": "(select parsed_at from time_cells where cell = $1)",
    "utc_date": "timezone('UTC', $1)::date",
    "edits": f"levenshtein({_build_single_byte_encoding_sql('$1')}, {_build_single_byte_encoding_sql('$2')})",
    "attr": _build_json_scalar_sql("attributes", "/$1"),
    "link": _build_json_scalar_sql("relationships", "/$1/data/id"),
    "boolean": _build_cast_sql("(?i)true|false", "boolean"),
    "bigint": _build_cast_sql(r"[+-]?\d+", "bigint"),
    "double": _build_cast_sql(_DECIMAL_PATTERN, "double"),
    "date": _build_cast_sql(r"\d{4}-\d\d-\d\d", "date"),
    "timestamp": _build_cast_sql(_TIMESTAMP_PATTERN, "timestamptz"),
}

_MACRO_PATTERN = re.compile(r"@(\w+)\(([\w., ]+)\)")
_RELATION_PATTERN = re.compile(r"\b(?:from|join)\s+(\w+)")


def find_sql_files(*extra_roots: Path) -> dict[str, Path]:
    """Return reference SQL files by name, from the library and packages with the same layout."""
    roots = (Path(belfry.__file__).parent, *extra_roots)
    return {
        path.stem: path for root in roots for path in sorted(root.glob("*/sql/*.sql"))
    }


def build_reference_sql(name: str, *extra_roots: Path) -> str:
    """Build one query that computes `name` from raw tables registered under their own names."""
    files = find_sql_files(*extra_roots)
    sql_by_cte: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        while _MACRO_PATTERN.search(sql):
            sql = _MACRO_PATTERN.sub(_expand_macro, sql)
        for dependency in _RELATION_PATTERN.findall(sql):
            if dependency in files and dependency not in sql_by_cte:
                add_cte(dependency)
        sql_by_cte[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} as materialized (\n{sql})" for cte_name, sql in sql_by_cte.items()
    )
    return f"with {ctes}\nselect * from {name}"


def _expand_macro(use: re.Match[str]) -> str:
    arguments = use[2].split(", ")
    return re.sub(
        r"\$(\d)",
        lambda placeholder: arguments[int(placeholder[1]) - 1],
        SQL_MACROS[use[1]],
    )
