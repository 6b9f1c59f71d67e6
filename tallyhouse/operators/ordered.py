"""Row numbers, ranks and running aggregates over groups too large for a single task.

A window processes each partition in a single task, which fails for a global ordering or a hot key.
This module samples the input to find large groups and splits them into evenly sized ranges. Windows
run within each range, and a small table carries totals across ranges. The rows are shuffled once.

Ordering is ascending with nulls first. Negate a number to sort descending, and sort by ``isNull()``
first to put nulls last. The input is read more than once, so materialize it if it is expensive.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions.documents import to_json_text
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize_and_count

SLICE_ROWS = 100_000
MIN_SLICES, MAX_SLICES = 16, 2**16
SAMPLES_PER_SLICE = 10


@dataclass(frozen=True)
class RunningAggregates:
    """Columns to add, each aggregated over the strictly preceding rows with the same key.

    ``sums`` produces running totals, with 0 for the first row. ``latest`` produces the last
    non-null value, and ``highest`` the running maximum.
    """

    sums: Mapping[str, Column] = field(default_factory=dict)
    latest: Mapping[str, Column] = field(default_factory=dict)
    highest: Mapping[str, Column] = field(default_factory=dict)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *steps: RunningAggregates,
    size: int | None = None,
    may_follow: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates. Each step may reference columns added by earlier steps.

    The ordering must have no ties within a key. Null keys form their own group, and with no keys
    all rows form one group. Passing the row count as ``size``, even an estimate, avoids a count.

    Each condition in ``may_follow`` may reference the aggregates and produces a flag that is false
    if no later row with the same key matches. For a group split into ranges, it is always true.
    """
    order_exprs = [col(expr) if isinstance(expr, str) else expr for expr in order]
    order_cols = {f"_turn_{i}": expr for i, expr in enumerate(order_exprs)}
    size = df.count() if size is None else size
    df, is_split = _slice(df.withColumns(order_cols), keys, list(order_cols), size)
    for step in steps:
        input_df = df.withColumns({**step.sums, **step.latest, **step.highest})
        df = _aggregate_within_groups(
            input_df, [*keys, "_slice"], list(order_cols), step
        )
        if is_split is not None:
            df = _carry_across_ranges(
                df, input_df.filter(is_split), keys, list(order_cols), step
            )
    for name, condition in (may_follow or {}).items():
        has_match = _has_later_match(condition, [*keys, "_slice"], list(order_cols))
        df = df.withColumn(
            name, has_match if is_split is None else has_match | is_split
        )
    return df.drop("_slice", *order_cols)


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str, first: int = 1
) -> DataFrame:
    """Assign consecutive row numbers across all rows. The ordering must have no ties."""
    numbered_df = with_running_aggregates(
        df, [], order, RunningAggregates(sums={name: lit(1)})
    )
    return numbered_df.withColumn(name, col(name) + first)


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    weight: Column | int = 1,
) -> DataFrame:
    """Rank rows within each key as 1 plus the count, or total weight, of lower-valued rows."""
    values_df = df.withColumn("_value", value)
    weights_df = values_df.groupBy(*keys, "_value").agg(
        F.sum(lit(weight)).alias("_weight")
    )
    materialized_df, size = materialize_and_count(weights_df)
    cumulative_df = with_running_aggregates(
        materialized_df,
        keys,
        ["_value"],
        RunningAggregates(sums={name: col("_weight")}),
        size=size,
    )
    ranks_df = cumulative_df.select(*keys, "_value", (col(name) + 1).alias(name))
    return lookup_join(values_df, ranks_df, [*keys, "_value"], match_nulls=True).drop(
        "_value"
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int, name: str
) -> DataFrame:
    """Keep and number the top ``count`` rows per key, ordered by standard Spark sort expressions.

    For a ``count`` below 1,000, Spark applies the per-key limit in each task before the shuffle,
    so hot keys are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= count)


def last_non_null(name: str, order: Column) -> Column:
    """Aggregate a column to its last non-null value."""
    return max_by(name, when(isnotnull(name), order)).alias(name)


def with_range_index(
    df: DataFrame, sort_key: Column, boundaries: Column, size: int, name: str
) -> DataFrame:
    """Add the number of boundaries less than or equal to each row's sort key.

    ``boundaries`` is a sorted array of length ``size``. The binary search is unrolled so that
    Spark can compile it. A null sort key gets index 0.
    """
    df = df.withColumn(name, lit(0))
    range_index = col(name)
    for power in reversed(range(size.bit_length())):
        boundary_reached = get(boundaries, range_index + (2**power - 1)) <= sort_key
        df = df.withColumn(
            name, range_index + when(boundary_reached, 2**power).otherwise(0)
        )
    return df


def _aggregate_within_groups(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: list[str],
    step: RunningAggregates,
) -> DataFrame:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: coalesce(F.sum(name).over(window), lit(0)) for name in step.sums}
        | {name: last(name, ignorenulls=True).over(window) for name in step.latest}
        | {name: F.max(name).over(window) for name in step.highest}
    )


def _has_later_match(
    condition: Column, partition_cols: Sequence[str], order: list[str]
) -> Column:
    last_match = F.max(when(condition, struct(order))).over(
        Window.partitionBy(*partition_cols)
    )
    return coalesce(struct(order) < last_match, lit(False))


def _carry_across_ranges(
    df: DataFrame,
    split_df: DataFrame,
    keys: Sequence[str],
    order_cols: list[str],
    step: RunningAggregates,
) -> DataFrame:
    range_totals_df = split_df.groupBy(*keys, "_slice").agg(
        *[F.sum(name).alias(name) for name in step.sums],
        *[last_non_null(name, struct(order_cols)) for name in step.latest],
        *[F.max(name).alias(name) for name in step.highest],
    )
    join_key = struct(*keys, "_slice")
    # With one row per range of a split key, MAX_SLICES bounds this window and its broadcast.
    carry_df = _aggregate_within_groups(range_totals_df, keys, ["_slice"], step).select(
        join_key.alias("_part"),
        struct(*step.sums, *step.latest, *step.highest).alias("_carried"),
    )
    prior_aggs = col("_carried")
    return (
        df.join(broadcast(carry_df), join_key == col("_part"), "left")
        .withColumns(
            {name: col(name) + coalesce(prior_aggs[name], lit(0)) for name in step.sums}
            | {name: coalesce(name, prior_aggs[name]) for name in step.latest}
            | {name: greatest(name, prior_aggs[name]) for name in step.highest}
        )
        .drop("_part", "_carried")
    )


def _slice(
    df: DataFrame, keys: Sequence[str], order_cols: list[str], size: int
) -> tuple[DataFrame, Column | None]:
    """Add the range index ``_slice`` and return a predicate for split keys, or None if unsplit."""
    unsplit_df = df.withColumn("_slice", lit(0))
    if keys and size <= SLICE_ROWS:
        return unsplit_df, None
    sort_key = struct(*keys, *order_cols)
    num_ranges = min(max(size // SLICE_ROWS, MIN_SLICES), MAX_SLICES)
    fraction = min(1.0, num_ranges * SAMPLES_PER_SLICE / (size + 1))
    boundaries, key_hashes = _range_boundaries(
        df.select(sort_key.alias("place")).sample(fraction, seed=0), keys
    )
    if not key_hashes:
        return unsplit_df, None
    split_df = with_range_index(df, sort_key, boundaries, len(key_hashes), "_slice")
    return split_df, _hash_key([col(key) for key in keys]).isin(set(key_hashes))


def _range_boundaries(
    sample_df: DataFrame, keys: Sequence[str]
) -> tuple[Column, list[int]]:
    """Return a sorted constant array of evenly spaced boundaries in large groups, plus key hashes.

    Any choice of boundaries gives the same result. Unlike the bounds of a range shuffle, constant
    boundaries are also stable across stages and retries.
    """
    boundaries_type = ArrayType(sample_df.schema["place"].dataType)

    def is_range_boundary(sort_key: Column, index: Column) -> Column:
        start = get("places", index - SAMPLES_PER_SLICE)
        same_key = [start[key].eqNullSafe(sort_key[key]) for key in keys]
        return reduce(
            and_, same_key, start.isNotNull() & (index % SAMPLES_PER_SLICE == 0)
        )

    def hash_boundary_key(boundary: Column) -> Column:
        return _hash_key([boundary[key] for key in keys])

    boundaries = F.slice(F.filter("places", is_range_boundary), 1, MAX_SLICES)
    boundaries_json, key_hashes = (
        sample_df.agg(sort_array(collect_list("place")).alias("places"))
        .select(to_json_text(boundaries).alias("text"))
        .select(
            "text", transform(from_json("text", boundaries_type), hash_boundary_key)
        )
        .first()
    )
    return from_json(lit(boundaries_json), boundaries_type), key_hashes


def _hash_key(key: list[Column]) -> Column:
    return xxhash64(lit(0), *key)
