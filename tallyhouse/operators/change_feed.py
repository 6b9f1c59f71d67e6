"""Apply a change feed of row-level writes with JSON payloads.

Omitting a column differs from setting it to null. To distinguish the two, each column of a decoded
change is wrapped in a *cell*: null if the write omits it, otherwise a struct holding ``value``.
Changes are applied in ``change_id`` order, regardless of arrival order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from tallyhouse.functions import documents
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.mutations import Mutation, update_from

MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"
OUT_OF_RANGE = "out_of_range"


def make_cell(value: Column) -> Column:
    return struct(value.alias("value"))


def cell_value_or(name: str, fallback: object) -> Column:
    """Return the cell's value, or ``fallback`` if the write omitted the column."""
    return when(col(name).isNull(), lit(fallback)).otherwise(col(name)["value"])


def decode(changes: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``new_values`` into one cell per schema field, ignoring other keys.

    Adds ``flaw``: 'malformed' if the payload is not a JSON object, 'wrong_type' or 'out_of_range'
    if a value cannot be cast to its column type, otherwise null. Deletes have no payload, so their
    ``flaw`` is always null.
    """
    parsed = documents.with_json_object(changes, "new_values", "_document").withColumns(
        {f"_{name}": documents.member("_document", name) for name in schema.names}
    )
    cells = {}
    type_mismatches = [lit(False)]
    cast_failures = [lit(False)]
    for field in schema:
        raw_value = col(f"_{field.name}")
        cells[field.name] = when(
            raw_value.isNotNull(),
            make_cell(documents.try_cast_variant(raw_value, field.dataType)),
        )
        if not isinstance(field.dataType, StringType):
            cast_failed = (
                documents.is_present(raw_value) & col(f"{field.name}.value").isNull()
            )
            cast_failures.append(cast_failed)
            type_mismatches.append(
                cast_failed & ~documents.matches_type(raw_value, field.dataType)
            )
    decode_error = (
        when(col("action") == "DELETE", None)
        .when(col("_document").isNull(), MALFORMED)
        .when(reduce(or_, type_mismatches), WRONG_TYPE)
        .when(reduce(or_, cast_failures), OUT_OF_RANGE)
    )
    return parsed.withColumns(cells).select(
        *changes.columns, *cells, decode_error.alias("flaw")
    )


def resolve_insert_values(
    schema: StructType, defaults: Mapping[str, object]
) -> dict[str, Column]:
    """Return the value to insert for each column: its cell's value, or the default if omitted."""
    return {
        field.name: cell_value_or(field.name, defaults.get(field.name)).cast(
            field.dataType
        )
        for field in schema
    }


def join_target_records(changes: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Left join each update to the record whose key, cast to string, equals its ``record_id``."""
    target_id = when(col("action") == "UPDATE", col("record_id"))
    return changes.join(records, target_id == col(key).cast("string"), "left")


def merge_accepted_updates(
    validated_updates: DataFrame,
    previous_updates: DataFrame | None,
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Merge accepted updates (null ``reason``) into the latest cell per record and column.

    Accepted ``previous_updates`` to the same records are included and counted in ``updates``.
    A column last set by one of those gets a null cell, so a late-arriving update cannot overwrite
    a newer one.
    """
    accepted = validated_updates.filter("reason IS NULL").withColumn(
        "_is_new", lit(True)
    )
    if previous_updates is not None:
        matching_history = lookup_join(
            previous_updates, accepted.select(key).distinct(), key, "left_semi"
        )
        accepted = union_all([accepted, matching_history.filter("reason IS NULL")])

    def latest_cell_if_new(name: str) -> Column:
        sort_key = when(isnotnull(name), col("change_id"))
        return max_by(when(col("_is_new"), col(name)), sort_key).alias(name)

    return accepted.groupBy(key).agg(
        *map(latest_cell_if_new, columns), count("*").alias("updates")
    )


def build_partial_update(
    table: DataFrame, cells: DataFrame, key: str, columns: Sequence[str]
) -> Mutation:
    """Build a table update from one row of cells per record. Omitted columns keep their value."""
    source = cells.select(key, *[col(name).alias(f"_{name}") for name in columns])
    assignments = {name: cell_value_or(f"_{name}", col(name)) for name in columns}
    return update_from(table, source, key, assignments)


@dataclass(frozen=True)
class View:
    """An updatable view: a projection of a table, filtered on the projected columns."""

    table: DataFrame
    key: str
    columns: Sequence[str]
    condition: Column

    def judge(self, writes: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
        """Validate each decoded insert or update independently as a write through the view.

        Adds ``outcome`` ('unreadable', 'not_visible', 'check_failed' or 'written'), the target key
        for updates, and a ``result`` struct of the view's columns for written rows.
        """
        visible_rows = self.table.filter(self.condition).select(
            self.key, struct(*self.columns).alias("_old")
        )
        is_update = col("action") == "UPDATE"
        values = {
            name: cell_value_or(
                name, when(is_update, col("_old")[name]).otherwise(defaults.get(name))
            ).cast(self.table.schema[name].dataType)
            for name in self.columns
        }
        outcome = (
            when(isnotnull("flaw"), "unreadable")
            .when(is_update & isnull(self.key), "not_visible")
            .when(self.condition, "written")
            .otherwise("check_failed")
        )
        return (
            join_target_records(writes, visible_rows, self.key)
            .withColumns({"_write": struct(*writes.columns), **values})
            .select(
                "_write.*",
                self.key,
                outcome.alias("outcome"),
                when(outcome == "written", struct(*self.columns)).alias("result"),
            )
        )
