"""Extract paths and types from JSON documents of unknown schema, using only built-in functions.

A document's *shape* is its text with every string value emptied and every number set to zero.
Even billions of records share only a few shapes, so only the distinct shapes need to be parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat,
    count,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    regexp_replace,
    struct,
    transform,
    when,
)

from belfry.functions.attributes import STRICT_JSON_OPTIONS
from belfry.operators.joins import union_all
from belfry.scratch import materialize_with_metrics

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+(?![\d.eE+-])"

# \G anchors to the previous match, so both patterns stop at an invalid token and leave it intact.
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}(?=\s*+:))*+){_STRING}'
_UP_TO_NUMBER = rf'\G(?<before>(?:[^"\d-]++|{_STRING})*+){_NUMBER}'

_LEVELS_PER_PASS = 6


def json_shape(text: Column) -> Column:
    """Return the shape of a document. The shape is valid JSON if and only if the document is."""
    strings_masked = regexp_replace(text, _UP_TO_STRING_VALUE, '$1""')
    return regexp_replace(strings_masked, _UP_TO_NUMBER, "${before}0")


def shape_paths(shapes: DataFrame) -> DataFrame:
    """Flatten rows of `shape_id`, `root` and `shape` to one row per shape, `path` and `json_type`.

    A path is `root`, followed by `.key` for each object member and `[]` for each array that leads
    to the value. A shape that is invalid JSON, or exceeds Spark's nesting limit of about 1,000
    levels, yields only its root path, with type `malformed`.
    """
    # "end" is a safe sentinel: all string values in a shape are empty, so none can collide with it.
    parsed = _parse(concat(lit("["), "shape", lit(',"end"]')), "array<string>")
    is_valid = (array_size("parsed") == 2) & (get("parsed", 1) == "end")
    root = when(is_valid, _parse_node(col("root"), get("parsed", 0))).otherwise(
        _expanded_node(col("root"), lit("malformed"))
    )
    nodes = shapes.withColumn("parsed", parsed).select("shape_id", inline(array(root)))
    expand_expr = inline(_expand_node())
    path_dfs = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = nodes.select("shape_id", expand_expr)
        nodes, metrics = materialize_with_metrics(
            nodes.distinct(), "paths", unopened=count("content")
        )
        path_dfs.append(nodes.drop("content"))
        if not metrics["unopened"]:
            return union_all(path_dfs).distinct()
        nodes = nodes.dropna(subset="content")


def _expand_node() -> Column:
    """Return an array of the current node, with its `content` cleared, and its direct children."""
    path = col("path")
    json_type = col("json_type")
    content = col("content")
    members = transform(
        map_entries(_parse(content, "map<string, string>")),
        lambda member: _parse_node(
            concat(path, lit("."), member["key"]), member["value"]
        ),
    )
    items = transform(
        array_distinct(_parse(content, "array<string>")),
        lambda item: _parse_node(concat(path, lit("[]")), item),
    )
    children = when(content.isNull(), array()).when(json_type == "object", members)
    return concat(array(_expanded_node(path, json_type)), children.otherwise(items))


def _parse_node(path: Column, value: Column) -> Column:
    """Build a node from a shape value read as a string. Objects and arrays keep their `content`."""
    json_type = (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("number")
    )
    content = when(value.startswith("{") | value.startswith("["), value)
    return _expanded_node(path, json_type).withField("content", content)


def _expanded_node(path: Column, json_type: Column) -> Column:
    null_string = lit(None).cast("string")
    return struct(
        path.alias("path"), json_type.alias("json_type"), null_string.alias("content")
    )


def _parse(text: Column, schema: str) -> Column:
    return from_json(text, schema, STRICT_JSON_OPTIONS)
