"""Data layouts that enable data skipping: clustering by key and partitioning by day."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    format_string,
    isnotnull,
    spark_partition_id,
    struct,
    to_date,
)

from tallyhouse.operators.joins import split_by_bloom_filter
from tallyhouse.sources.schemas import DAY_PARTITION_COLUMNS, primary_key_of
from tallyhouse.sources.warehouse import Warehouse, day_name
from tallyhouse.sources.writes import Append, Replace, Write

# Rebalance by day if output files would otherwise average fewer rows than this.
MIN_FILE_ROWS = 2_000


def cluster_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Range-partition and sort rows so that each output file covers a narrow key range.

    Scans can then skip files and row groups using Parquet min/max statistics. Make the last key
    a unique column so that a skewed value is spread over several files.
    """
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def distinct_days(df: DataFrame, *time_cols: Column | str) -> set[str]:
    """Collect the distinct days in the given columns. The date range bounds the result size."""
    days_df = df.select(explode(array(*map(day_name, time_cols))).alias("day"))
    return {row.day for row in days_df.distinct().collect()}


def read_overlapping_ranges(
    house: Warehouse,
    name: str,
    new_df: DataFrame,
    time_col: str,
    margin: timedelta = timedelta(),
) -> DataFrame:
    """Read a day-partitioned table between each day's min and max times in ``new_df``.

    Only the matching partitions are read, and the range predicates let the scan skip files within
    them. ``margin`` extends each range at both ends and must be less than a day.
    """
    if not house.stores(name):
        return new_df.limit(0)
    bounds = [F.min(time_col) - margin, F.max(time_col) + margin]
    ranges_df = new_df.groupBy(day_name(time_col)).agg(
        format_string(
            f"{time_col} BETWEEN '%s' AND '%s'",
            *[bound.cast("string") for bound in bounds],
        ),
        array(*map(day_name, bounds), day_name(F.min(time_col))),
    )
    predicates, days = ["false"], set()
    for _, predicate, range_days in ranges_df.collect():
        predicates.append(predicate)
        days.update(range_days)
    return house.read(name, days).filter(" OR ".join(predicates))


def merge_by_day(
    house: Warehouse,
    name: str,
    updates_df: DataFrame,
    keys: Sequence[str],
    day_of: str,
    keep: Column | None = None,
) -> Append:
    """Build an upsert into a day-partitioned table that overwrites only the affected partitions.

    An update for which ``keep`` is false deletes its row. Rows must not move between partitions.
    """
    upserts_df = updates_df if keep is None else updates_df.filter(keep)
    if not house.stores(name):
        return Append(upserts_df, day_of)
    days = distinct_days(updates_df, day_of)
    updated_keys_df = updates_df.select(struct(*keys).alias("_key"))
    unchanged_df = house.read(name, days).join(
        updated_keys_df, struct(*keys) == col("_key"), "left_anti"
    )
    return Append(unchanged_df.unionByName(upserts_df), replaced_days=days)


def rewrite(
    house: Warehouse, name: str, changes: DataFrame, nearby: DataFrame | None = None
) -> Write:
    """Build a copy-on-write update from the ``old`` and ``new`` row images in ``changes``.

    ``changes`` is evaluated several times. For a day-partitioned table, only the affected
    partitions are rewritten. Any other table is rewritten in full, and becomes day-partitioned if
    it is listed in ``DAY_PARTITION_COLUMNS``.

    Pass ``nearby`` to avoid searching the table again. It must contain every candidate row that
    ``split_by_bloom_filter`` returned from the table for a superset of the changed keys.
    """
    old_df, new_df = _change_images(changes)
    partition_col = house.day_column(name)
    days = distinct_days(old_df.union(new_df), partition_col) if partition_col else None
    current_df = house.read(name, days)
    day_of = partition_col or DAY_PARTITION_COLUMNS.get(name)
    if nearby is None:
        candidates_df, unchanged_df = split_by_bloom_filter(
            current_df, old_df, primary_key_of(name)
        )
    else:
        candidates_df = (
            nearby.filter(day_name(partition_col).isin(days))
            if partition_col
            else nearby
        )
        # Keys that passed a Bloom filter set no new bits, so a rebuilt filter matches the same rows.
        _, unchanged_df = split_by_bloom_filter(
            current_df, nearby, primary_key_of(name)
        )
    merged_df = candidates_df.join(
        old_df, primary_key_of(name), "left_anti"
    ).unionByName(new_df)
    if skip_full_rebalance := bool(day_of) and _has_enough_rows_per_file(
        current_df, day_of
    ):
        merged_df = (
            merged_df.withColumn("_day", day_name(day_of))
            .hint("rebalance", "_day")
            .drop("_day")
        )
    output_df = merged_df.unionByName(unchanged_df)
    if partition_col:
        return Append(output_df, replaced_days=days, arranged=skip_full_rebalance)
    return Replace(output_df, day_of, skip_full_rebalance)


def amend(house: Warehouse, name: str, changes: DataFrame) -> Write:
    """Build a merge-on-read update, suited to a small set of changes to a large table."""
    old_df, new_df = _change_images(changes)
    return Append(new_df, withdrawn=old_df.select(primary_key_of(name)))


def compact(house: Warehouse, name: str, day_of: str | None = None) -> None:
    """Compact a table fragmented by appends and tombstones into well-sized files.

    If ``day_of`` is given, the table becomes partitioned by the day of that column.
    """
    df = house.read(name)
    day_of = day_of or house.day_column(name)
    house.publish({name: Replace(df if day_of else df.hint("rebalance"), day_of)})


def _has_enough_rows_per_file(df: DataFrame, day_of: str) -> bool:
    """Return whether one file per task and day would average at least ``MIN_FILE_ROWS`` rows."""
    task_days_df = df.select(
        spark_partition_id().alias("task"), to_date(day_of).alias("day")
    )
    [avg_rows] = task_days_df.groupBy("task", "day").count().agg(avg("count")).first()
    return (avg_rows or 0) >= MIN_FILE_ROWS


def _change_images(changes: DataFrame) -> list[DataFrame]:
    return [
        changes.filter(isnotnull(image)).select(f"{image}.*")
        for image in ("old", "new")
    ]
