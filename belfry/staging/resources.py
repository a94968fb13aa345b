"""Flatten the people system's JSON records into typed rows."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from belfry.functions import attributes as strict
from belfry.functions.columns import as_sql, expression_property, build_select_list
from belfry.operators.latest import greatest_per_key, greatest_per_key_sql
from belfry.sources.raw import LINEAGE_COLUMNS

# Deduplication keeps the version of each record that sorts highest by these columns.
DEDUP_ORDER_COLUMNS = ("updated_at", "extracted_at", "raw_id")


@dataclass(frozen=True)
class Field:
    """A column extracted from `path` in one of a raw row's two JSON documents."""

    column: str
    document: str
    path: tuple[str, ...]
    data_type: str = "string"

    @property
    def ddl(self) -> str:
        """The field's DDL for `from_json`. The leaf is always a string, so we control casting."""
        *parents, leaf = self.path
        field_ddl = f"`{leaf}` string"
        for name in reversed(parents):
            field_ddl = f"`{name}` struct<{field_ddl}>"
        return field_ddl

    @expression_property
    def text(self) -> Column:
        """The scalar as a string. Requires the columns added by `with_parsed_json`."""
        return strict.scalar_or_null(
            self.within("parsed"), col(self.document), self.path
        )

    @expression_property
    def value(self) -> Column:
        """The scalar as its declared type. Requires the columns added by `with_parsed_json`."""
        if self.data_type == "string":
            return self.text
        return strict.cast_or_null(self.within("parsed"), self.data_type)

    def within(self, prefix: str) -> Column:
        """Return the value at the field's path in the struct `<prefix>_<document>`."""
        return col(".".join((f"{prefix}_{self.document}", *self.path)))


def attribute(
    column: str, data_type: str = "string", source: str | None = None
) -> Field:
    """Define a field for the attribute `source`, which defaults to the column name."""
    return Field(column, "attributes", (source or column,), data_type)


def relationship(column: str, source: str) -> Field:
    """Define a field for the id of the record referenced by the relationship `source`."""
    return Field(column, "relationships", (source, "data", "id"))


CREATED_AT = attribute("created_at", "timestamp")
UPDATED_AT = attribute("updated_at", "timestamp")


def with_parsed_json(raw_df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Parse each document used by `fields` once into `parsed_<document>` (null if malformed)."""
    return reduce(
        lambda df, step: df.withColumns(step), _JsonParser(tuple(fields)).steps, raw_df
    )


@dataclass(frozen=True)
class _JsonParser:
    fields: tuple[Field, ...]

    @expression_property
    def steps(self) -> list[dict[str, Column]]:
        """The columns to add, in order: fast parse, fallback parse if needed, and final result."""
        steps: list[dict[str, Column]] = [{}, {}, {}]
        for document in dict.fromkeys(field.document for field in self.fields):
            fields_by_ddl = {
                field.ddl: field for field in self.fields if field.document == document
            }
            text = col(document)
            ddl = ", ".join(fields_by_ddl)
            fast = col(f"quick_{document}")
            fallback = col(f"careful_{document}")
            values = [field.within("quick") for field in fields_by_ddl.values()]
            needs_fallback = ~strict.is_lossless_parse(fast, text, values)
            steps[0][f"quick_{document}"] = strict.fast_parse(text, ddl)
            steps[1][f"careful_{document}"] = when(
                needs_fallback, strict.parse_object(text, ddl)
            )
            steps[2][f"parsed_{document}"] = when(fallback.isNull(), fast).otherwise(
                strict.extract_valid_object(fallback, text)
            )
        return steps


def with_fields(raw_df: DataFrame, *fields: Field) -> DataFrame:
    """Add one typed column per field to the raw rows."""
    values = {field.column: field.value for field in dict.fromkeys(fields)}
    return (
        with_parsed_json(raw_df, fields)
        .withColumns(values)
        .select(*raw_df.columns, *values)
    )


@dataclass(frozen=True)
class Resource:
    """Staging spec for records of the given `types` in a raw `table`.

    The record id is stored in the `key` column. Ids are only unique within a type, so a resource
    with multiple types also keeps the `type` column.
    """

    table: str
    types: tuple[str, ...]
    key: str
    fields: tuple[Field, ...]

    @property
    def keys(self) -> list[str]:
        """The primary key columns."""
        return ["type", self.key] if len(self.types) > 1 else [self.key]

    @property
    def columns(self) -> list[str]:
        """The columns of a staged row."""
        return [*self.keys, *(field.column for field in self.fields)]

    def only(self, *columns: str) -> "Resource":
        """Return a copy limited to the fields in `columns`, so that parsing skips the rest."""
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.column in columns),
        )

    def own_rows(self, raw_df: DataFrame) -> DataFrame:
        """Filter the shared raw table to this resource's types."""
        return raw_df.filter(col("type").isin(*self.types))

    def known_ids(self, raw_df: DataFrame) -> DataFrame:
        """Return the `id` of each of this resource's raw rows, without parsing JSON."""
        return self.own_rows(raw_df).select("id")

    def deliveries(self, raw_df: DataFrame) -> DataFrame:
        """Return every ingested version as a typed row with load metadata. Supports streaming."""
        typed_df = with_fields(self.own_rows(raw_df), *self.fields, UPDATED_AT)
        columns = dict.fromkeys([*self.columns, *DEDUP_ORDER_COLUMNS])
        return typed_df.withColumnRenamed("id", self.key).select(*columns)

    def stage(self, raw_df: DataFrame, lineage: bool = False) -> DataFrame:
        """Return each record's latest version as a typed row, optionally with lineage columns."""
        latest_df = greatest_per_key(
            self.deliveries(raw_df), self.keys, DEDUP_ORDER_COLUMNS
        )
        return latest_df.select(*self.columns, *LINEAGE_COLUMNS * lineage)

    def stage_sql(self, raw_view: str, lineage: bool = False) -> str:
        """Build the SQL equivalent of `stage` over a view of the raw table."""
        fields = dict.fromkeys([*self.fields, UPDATED_AT])
        query = (
            f"select * from {raw_view} where {as_sql(col('type').isin(*self.types))}"
        )
        for step in _JsonParser(tuple(fields)).steps:
            query = f"select *, {build_select_list(step.items())} from ({query})"
        select_list = build_select_list((field.column, field.value) for field in fields)
        query = f"select id as {self.key}, type, {', '.join(LINEAGE_COLUMNS)}, {select_list} from ({query})"
        latest_query = greatest_per_key_sql(query, self.keys, DEDUP_ORDER_COLUMNS)
        return f"select {', '.join([*self.columns, *LINEAGE_COLUMNS * lineage])} from ({latest_query})"
