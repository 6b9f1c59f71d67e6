"""Skew-tolerant joins for data where one key holds a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallyhouse.scratch import materialize

# Rows per side in one tile of a many-to-many join, giving about a million pairs per tile.
TILE_ROWS = 1_000
MAX_TILE_TASKS = 100_000
# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
FILTER_WORDS = 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that has one row per key.

    Adaptive query execution (AQE) splits a hot key only if both sides come directly from a shuffle,
    and a table just grouped by the join key does not. Joining on a struct of the keys forces one.
    """
    keys = _listed(keys)
    if not match_nulls:
        table = table.dropna(subset=keys)
    lookup_df = table.withColumn("_lookup_key", struct(*keys)).drop(*keys)
    return df.join(lookup_df, struct(*keys) == col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def bucketed_lookup_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Like ``lookup_join``, but preserves the bucketing of a table read directly from files."""
    joined_df = df.join(table, key, how)
    return joined_df.select(*df.columns, *joined_df.columns[len(df.columns) :])


def split_by_bloom_filter(
    df: DataFrame,
    other_df: DataFrame,
    keys: str | Sequence[str],
    also: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into candidate matches for ``other_df`` and the rest.

    Only the candidates then need an exact join. They come from a Bloom filter, so they include
    every match plus false positives, whose rate stays low up to about ten million keys.
    If broadcast joins are disabled in the session, all rows are candidates.

    Rows that satisfy ``also`` are candidates regardless of their keys. Each output is a separate
    scan, so this saves one when no other rows are needed from the second output.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return df, df.limit(0)
    keys = _listed(keys)
    other_df = other_df.select(
        [col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    key_hash = xxhash64(*keys)
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    word_index = pmod(shiftright(key_hash, 18), lit(FILTER_WORDS))
    bloom_df = broadcast(
        other_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    if also is None:
        return df.join(bloom_df, might_match, "left_semi"), df.join(
            bloom_df, might_match, "left_anti"
        )
    probed_df = df.join(bloom_df, might_match, "left")
    is_candidate = isnotnull("_word") | also.eqNullSafe(True)
    return probed_df.filter(is_candidate).select(df.columns), probed_df.filter(
        ~is_candidate
    ).select(df.columns)


def bloom_anti_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Anti join, shuffling only Bloom filter candidates. Best when most rows have no match."""
    candidates_df, unmatched_df = split_by_bloom_filter(df, other_df, key)
    return candidates_df.join(other_df, key, "left_anti").unionByName(unmatched_df)


def natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on all common column names. At least one is required."""
    common_columns = [name for name in left.columns if name in right.columns]
    if not common_columns:
        raise ValueError("The tables share no column name")
    return left.join(right, common_columns)


def find_childless_parents(
    parents: DataFrame, children: DataFrame, key: str
) -> DataFrame:
    return parents.join(children.select(key).distinct(), key, "left_anti")


def outer_join_children(
    parents: DataFrame, children: DataFrame, key: str, keep_orphans: bool = False
) -> DataFrame:
    """Left join parents to their children, or full join them if ``keep_orphans`` is set.

    Spark cannot split a hot key on the nullable side of an outer join, so this joins the children
    to their parents and then unions in the childless parents.
    """
    joined_df = bucketed_lookup_join(
        children, parents, key, "left" if keep_orphans else "inner"
    )
    return union_all([find_childless_parents(parents, children, key), joined_df])


def flag_matches(
    df: DataFrame, other_df: DataFrame, keys: str | Sequence[str], name: str
) -> DataFrame:
    """Add a flag for whether ``other_df`` has a row with the same keys. Null keys never match."""
    keys_df = other_df.select(_listed(keys)).distinct().withColumn(name, lit(True))
    return lookup_join(df, keys_df, keys).withColumn(name, col(name).isNotNull())


def flag_not_in(df: DataFrame, column: str, values: DataFrame, name: str) -> DataFrame:
    """Add a flag for SQL's three-valued ``column NOT IN values``, for any size of one-column table.

    The flag is true for every row if ``values`` is empty, false for a match, and otherwise null if
    either side contains a null. Spark's built-in ``NOT IN`` would broadcast all the values.
    """
    values = values.toDF(column)
    counts = values.agg(
        struct(F.count("*").alias("size"), F.count(column).alias("known"))
    ).scalar()
    not_in = (
        when(counts["size"] == 0, True)
        .when(col(name), False)
        .when(col(column).isNotNull() & (counts["size"] == counts["known"]), True)
    )
    return flag_matches(df, values, column, name).withColumn(name, not_in)


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys on both sides.

    A hot key's row pairs are split into a grid of tiles, sized from that key's row counts, and
    each tile is joined independently. A small key fits in one tile, so its rows are not replicated.
    """
    axes = ["_row", "_column"]
    left_counts_df, right_counts_df = (df.groupBy(key).count() for df in (left, right))
    counts_df = materialize(
        left_counts_df.toDF(key, "_row").join(right_counts_df.toDF(key, "_column"), key)
    )
    num_pairs = (
        counts_df.agg(F.sum(col("_row").cast("double") * col("_column"))).first()[0]
        or 0
    )
    hot_keys_df = counts_df.filter(greatest(*axes) > TILE_ROWS)

    def salt_and_repartition(
        df: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        num_buckets = {
            axis: coalesce(ceil(col(axis) / TILE_ROWS), lit(1)) for axis in axes
        }
        salted_df = bucketed_lookup_join(df, hot_keys_df, key).select(
            *df.columns,
            pmod(xxhash64(*df.columns), num_buckets[salt_axis]).alias(salt_axis),
            _explode_range(num_buckets[replica_axis]).alias(replica_axis),
        )
        # Size partitions by the join's output; AQE would size them by its input.
        return salted_df.repartition(
            min(int(num_pairs / TILE_ROWS**2) + 2, MAX_TILE_TASKS), key, *axes
        )

    joined_df = salt_and_repartition(left, *axes).join(
        salt_and_repartition(right, *reversed(axes)), [key, *axes]
    )
    return joined_df.drop(*axes)


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Repeat each row by the count in its ``times`` column.

    Copies are generated in batches across all cores, since a few rows may dominate the output.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    count = col(times)
    batch_size = least(count - col("_lot") * TILE_ROWS, lit(TILE_ROWS))
    return (
        df.filter(count > 0)
        .withColumn("_lot", _explode_range(ceil(count / TILE_ROWS)))
        .repartition(parallelism, "_lot", *df.columns)
        .withColumn("_copy", _explode_range(batch_size))
        .drop("_lot", "_copy", times)
    )


def _listed(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _explode_range(stop: Column) -> Column:
    return explode(sequence(lit(0), stop - 1))
