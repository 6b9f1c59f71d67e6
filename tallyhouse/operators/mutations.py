"""Inserts, updates and deletes as transformations that return the new table and change records.

As in SQL, a row is left unchanged when its condition evaluates to null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    first,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from tallyhouse.operators.joins import flag_matches, lookup_join


@dataclass(frozen=True)
class Mutation:
    """The resulting table and its change records, with ``action``, ``old`` and ``new`` columns."""

    table: DataFrame
    changes: DataFrame

    def returning(self, *columns: Column | str) -> DataFrame:
        """Select from the affected rows, for example ``"old.salary"`` or ``"new.*"``."""
        return self.changes.select(*columns)


def cast_for_assignment(value: Column, data_type: DataType) -> Column:
    """Cast a value to a column's type, rounding rather than truncating for integer types."""
    if isinstance(data_type, IntegralType):
        value = value.cast("decimal(38,0)")
    return value.cast(data_type)


def complete(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Conform rows to ``schema``, using defaults for missing columns and keeping explicit nulls."""
    input_columns, defaults = set(df.columns), defaults or {}
    return df.select(
        *[
            cast_for_assignment(
                (
                    col(field.name)
                    if field.name in input_columns
                    else lit(defaults.get(field.name))
                ),
                field.dataType,
            ).alias(field.name)
            for field in schema
        ]
    )


def insert(
    target_df: DataFrame,
    source_df: DataFrame,
    defaults: Mapping[str, object] | None = None,
) -> Mutation:
    """Append the source rows, ignoring any columns that are not in the target."""
    inserted_df = complete(source_df, target_df.schema, defaults)
    return Mutation(
        target_df.unionByName(inserted_df),
        _build_change_records(inserted_df, "INSERT", target_df.schema),
    )


def presence(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Classify source rows for an insert-if-absent by adding an ``outcome`` column.

    The outcome is 'exists' if the target has the key, 'repeat' if an earlier source row has it, and
    otherwise 'inserted'. A key that contains a null never matches another.
    """
    first_seen_df = source_df.groupBy(*keys).agg(F.min(order).alias("_first"))
    outcome = (
        when(col("_exists"), "exists")
        .when(col("_first") < col(order), "repeat")
        .otherwise("inserted")
    )
    joined_df = lookup_join(
        flag_matches(source_df, target_df, keys, "_exists"), first_seen_df, keys
    )
    return joined_df.select(*source_df.columns, outcome.alias("outcome"))


def update(
    target_df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None
) -> Mutation:
    """Update the matching rows. Every assignment is evaluated against the original row."""
    return _apply_update(
        target_df, target_df.schema, assignments, lit(True) if where is None else where
    )


def update_from(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    assignments: Mapping[str, Column],
    unmatched_too: bool = False,
) -> Mutation:
    """Update the target from a source joined on ``key``. A duplicate source key is an error.

    Assignments may reference the source's non-key columns. Unmatched target rows are unchanged
    unless ``unmatched_too`` is set, in which case they are updated with the source columns
    evaluating to null, as in a correlated subquery.
    """
    duplicate_key_error = raise_error(
        concat(lit(f"The source has several rows for {key} "), key)
    )
    values = [first(name).alias(name) for name in source_df.columns if name != key]
    unique_source_df = (
        source_df.filter(isnotnull(key))
        .groupBy(key)
        .agg(count("*").alias("_matches"), *values)
        .filter(when(col("_matches") == 1, True).otherwise(duplicate_key_error))
    )
    where = lit(True) if unmatched_too else isnotnull("_matches")
    return _apply_update(
        lookup_join(target_df, unique_source_df, key),
        target_df.schema,
        assignments,
        where,
    )


def delete(target_df: DataFrame, where: Column) -> Mutation:
    remaining_df = target_df.filter(~where.eqNullSafe(True))
    return Mutation(
        remaining_df,
        _build_change_records(target_df.filter(where), "DELETE", target_df.schema),
    )


def delete_flagged(flagged_df: DataFrame, flag_column: str) -> Mutation:
    """Delete the rows where ``flag_column`` is true, then drop that column."""
    deletion = delete(flagged_df, col(flag_column))
    deleted_df = deletion.returning("old.*").drop(flag_column)
    return Mutation(
        deletion.table.drop(flag_column),
        _build_change_records(deleted_df, "DELETE", deleted_df.schema),
    )


def delete_matching(
    target_df: DataFrame, source_df: DataFrame, keys: str | Sequence[str]
) -> Mutation:
    """Delete the rows whose keys occur in ``source_df``."""
    return delete_flagged(
        flag_matches(target_df, source_df, keys, "_doomed"), "_doomed"
    )


def add_column(
    df: DataFrame, name: str, data_type: str, default: object = None
) -> DataFrame:
    """Add a column filled with a constant default value."""
    if name in df.columns:
        raise ValueError(f"Column {name!r} already exists")
    return df.withColumn(name, lit(default).cast(data_type))


def inserted(df: DataFrame) -> DataFrame:
    """Convert complete rows to INSERT change records."""
    return _build_change_records(df, "INSERT", df.schema)


def to_change_records(images_df: DataFrame) -> DataFrame:
    """Derive ``action`` from each pair of ``old`` and ``new`` images, one of which may be null."""
    action = (
        when(isnull("new"), "DELETE").when(isnull("old"), "INSERT").otherwise("UPDATE")
    )
    return images_df.select(action.alias("action"), "old", "new").dropna(
        "all", subset=["old", "new"]
    )


def _apply_update(
    df: DataFrame, schema: StructType, assignments: Mapping[str, Column], where: Column
) -> Mutation:
    values = {
        name: cast_for_assignment(value, schema[name].dataType)
        for name, value in assignments.items()
    }
    updated_df = df.withColumns(
        {
            name: when(where, value).otherwise(col(name))
            for name, value in values.items()
        }
    )
    new_columns = [
        values[name].alias(name) if name in values else name for name in schema.names
    ]
    changes_df = df.filter(where).select(
        lit("UPDATE").alias("action"),
        struct(*schema.names).alias("old"),
        struct(*new_columns).alias("new"),
    )
    return Mutation(updated_df.select(*schema.names), changes_df)


def _build_change_records(df: DataFrame, action: str, schema: StructType) -> DataFrame:
    image = struct(*schema.names)
    null_image = lit(None).cast(schema)
    old, new = (null_image, image) if action == "INSERT" else (image, null_image)
    return df.select(lit(action).alias("action"), old.alias("old"), new.alias("new"))
