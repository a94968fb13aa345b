"""Detect JSON values that staging reads as null because they do not match their declared type."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    explode,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from belfry.operators.joins import union_all
from belfry.operators.latest import greatest_per_key
from belfry.scratch import materialize, resolve_output_folder
from belfry.sources.raw import RawTables, read_raw
from belfry.sources.tables import Table
from belfry.staging.people_system import RESOURCES
from belfry.staging.resources import (
    DEDUP_ORDER_COLUMNS,
    UPDATED_AT,
    Field,
    Resource,
    with_parsed_json,
)

logger = logging.getLogger(__name__)

# Resource tables that grow with every sync. Lookup tables are loaded as full snapshots.
INCREMENTAL_TABLES = ("pco_people", "pco_activity")


def with_type_problems(raw_df: DataFrame, resources: Iterable[Resource]) -> DataFrame:
    """Return invalid raw rows with a `problems` array of (`attribute`, `problem`, `bad_value`).

    A scalar that would fail its cast is reported as `ill_typed`. If `attributes` is not a JSON
    object, the whole document is reported as `malformed` under the attribute `*`.
    """
    types_by_field: dict[Field, list[str]] = {}
    for resource in resources:
        for field in resource.fields:
            if field.data_type != "string":
                types_by_field.setdefault(field, []).extend(resource.types)

    cast_failures = {
        field: col("type").isin(types) & isnull(field.value)
        for field, types in types_by_field.items()
    }
    validated_df = with_parsed_json(raw_df, types_by_field).withColumn(
        "findings", _build_validation_results(cast_failures)
    )
    # Use a generator: a filter would be pushed down below the parsing and repeat it per attribute.
    problems_or_null = when(_has_problems(), array(array_compact("findings")))
    return validated_df.select(
        *raw_df.columns, explode(problems_or_null).alias("problems")
    )


def materialize_parsed_records(raw_df: DataFrame, resource: Resource) -> DataFrame:
    """Parse raw rows once and materialize them for `get_staged_records` and `get_invalid_rows`.

    Each invalid row produces a second row with `offender` populated. That row has its own
    deduplication key, so it is retained even if it is not the latest version of its record.
    """
    fields = dict.fromkeys([*resource.fields, UPDATED_AT])
    cast_failures = {
        field: isnull(field.column)
        for field in resource.fields
        if field.data_type != "string"
    }
    invalid_record = struct(*raw_df.columns, "findings")
    # The array is null for valid rows, so `explode_outer` emits one row with a null `offender`.
    invalid_record_or_null = explode_outer(
        when(_has_problems(), array(lit(None), invalid_record))
    )
    parsed_df = (
        with_parsed_json(resource.own_rows(raw_df), fields)
        .withColumns({field.column: field.value for field in fields})
        .withColumn("findings", _build_validation_results(cast_failures))
        .withColumn("offender", invalid_record_or_null)
        .withColumnRenamed("id", resource.key)
        .select(*dict.fromkeys([*resource.columns, *DEDUP_ORDER_COLUMNS]), "offender")
        .withColumn("offender_id", col("offender.raw_id"))
    )
    deduplicated_df = greatest_per_key(
        parsed_df, [*resource.keys, "offender_id"], DEDUP_ORDER_COLUMNS
    )
    return materialize(
        deduplicated_df.select(*resource.columns, "offender_id", "offender"), "parsed"
    )


def get_staged_records(parsed_df: DataFrame) -> DataFrame:
    """Extract the `Resource.stage` result from the output of `materialize_parsed_records`."""
    return parsed_df.filter(isnull("offender_id")).drop("offender_id", "offender")


def get_invalid_rows(parsed_df: DataFrame) -> DataFrame:
    """Extract the `with_type_problems` result from the output of `materialize_parsed_records`."""
    invalid_df = parsed_df.filter(isnotnull("offender_id")).select("offender.*")
    return invalid_df.withColumn("problems", array_compact("findings")).drop("findings")


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: RawTables, output_dir: str
) -> DataFrame:
    """Validate every row of the incremental tables and pass invalid rows to `write_quarantine`."""
    invalid_df = union_all(
        with_type_problems(
            read_raw(spark, data_dir, table),
            [resource for resource in RESOURCES.values() if resource.table == table],
        ).withColumn("source_table", lit(table))
        for table in INCREMENTAL_TABLES
    )
    return write_quarantine(invalid_df, output_dir)


def write_quarantine(invalid_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return invalid rows with their `problems`, logging a warning if there are any."""
    quarantine_table = Table(
        invalid_df.sparkSession, f"{output_dir}/quality/quarantine"
    ).replace(invalid_df)
    if count := quarantine_table.read().count():
        logger.warning(
            "%d deliveries are ill-typed or malformed; see %s",
            count,
            quarantine_table.path,
        )
    return quarantine_table.read()


def stage_and_report(
    spark: SparkSession, data_dir: RawTables, resource: Resource, output_dir: str | None
) -> DataFrame:
    """Stage `resource`, first writing any problems to `quality/type_problems` with a warning."""
    parsed_df = materialize_parsed_records(
        read_raw(spark, data_dir, resource.table), resource
    )
    name = "_".join(resource.types)
    report_table = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/quality/type_problems/{name}",
    )
    problems_df = get_invalid_rows(parsed_df).select(
        "raw_id", "type", "id", inline("problems")
    )
    if count := report_table.replace(problems_df).read().count():
        logger.warning(
            "%d ill-typed or malformed values read as null; see %s",
            count,
            report_table.path,
        )
    return get_staged_records(parsed_df)


def _build_validation_results(cast_failures: dict[Field, Column]) -> Column:
    """Build an array with a problem struct, or null if valid, for the document and each field."""
    is_malformed = isnotnull("attributes") & isnull("parsed_attributes")
    results = [
        when(
            is_malformed,
            _build_problem_struct("*", "malformed", lit(None).cast("string")),
        )
    ]
    for field, has_failed in cast_failures.items():
        problem = _build_problem_struct(
            field.path[0], "ill_typed", field.within("parsed")
        )
        results.append(when(has_failed & isnotnull(field.text), problem))
    return array(results)


def _has_problems() -> Column:
    return isnotnull(array_max("findings"))


def _build_problem_struct(attribute: str, problem: str, bad_value: Column) -> Column:
    return struct(
        lit(attribute).alias("attribute"),
        lit(problem).alias("problem"),
        bad_value.alias("bad_value"),
    )
