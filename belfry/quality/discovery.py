"""Schema discovery: compare the fields in the JSON streams with those that staging declares.

Staging reads only declared fields, so keys added or renamed at the source otherwise go undetected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, md5, unhex

from belfry.operators.joins import skew_safe_lookup, union_all
from belfry.operators.json_shapes import json_shape, shape_paths
from belfry.scratch import materialize
from belfry.staging.people_system import RESOURCES

STREAM_KEYS = ["source_table", "type"]
FIELD_KEYS = [*STREAM_KEYS, "path", "json_type"]
JSON_COLUMNS = ("attributes", "relationships")


def discover_schemas(raw_df: DataFrame) -> DataFrame:
    """Return each stream's paths and JSON types, with row and record counts and extraction times.

    `raw_df` holds the resource table rows, tagged with `source_table`. Rows are counted by shape, as
    are records whose shape never changed. Only records with multiple shapes are expanded per path.
    """
    documents = raw_df.unpivot(
        [*STREAM_KEYS, "id", "extracted_at"], JSON_COLUMNS, "root", "text"
    )
    shapes = documents.dropna(subset="text").withColumn(
        "shape", json_shape(col("text"))
    )
    shape_id = unhex(md5(concat("root", "shape")))
    shapes = materialize(shapes.drop("text").withColumn("shape_id", shape_id), "shapes")
    paths = shape_paths(shapes.select("shape_id", "root", "shape").distinct())

    record_keys = [*STREAM_KEYS, "root", "id"]
    records = materialize(
        shapes.groupBy(record_keys).agg(
            F.min("shape_id").alias("shape_id"),
            (F.min("shape_id") != F.max("shape_id")).alias("has_varied"),
        ),
        "record-shapes",
    )
    row_counts = shapes.groupBy(*STREAM_KEYS, "shape_id").agg(
        count("*").alias("row_count"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    stable_counts = (
        records.filter("not has_varied").groupBy(*STREAM_KEYS, "shape_id").count()
    )
    drifted_df = skew_safe_lookup(
        shapes,
        records.filter("has_varied").select(record_keys),
        record_keys,
        "left_semi",
    )
    drifted_df = skew_safe_lookup(
        drifted_df.select(*record_keys, "shape_id").distinct(),
        paths,
        ["shape_id"],
        "inner",
    )
    partial_counts = [
        skew_safe_lookup(
            union_all([row_counts, stable_counts]), paths, ["shape_id"], "inner"
        ),
        drifted_df.select(*FIELD_KEYS, "id").distinct().withColumn("count", lit(1)),
    ]
    return (
        union_all(partial_counts)
        .groupBy(FIELD_KEYS)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("count").alias("record_count"),
            F.min("first_extracted_at").alias("first_extracted_at"),
            F.max("last_extracted_at").alias("last_extracted_at"),
        )
        .withColumn("is_declared", _is_declared())
    )


def _is_declared() -> Column:
    is_declared = lit(False)
    for resource in RESOURCES.values():
        matches_resource = (col("source_table") == resource.table) & col("type").isin(
            *resource.types
        )
        paths = [".".join((field.document, *field.path)) for field in resource.fields]
        is_declared |= matches_resource & col("path").isin(paths)
    return is_declared
