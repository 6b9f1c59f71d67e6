"""Temporal joins implemented as equi-joins on time buckets."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import to_microseconds
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

HISTORY_BUCKETS = 512
# Bucket width for counting, in gaps. About a tenth of the timestamps are copied to the next bucket.
GAPS_PER_BUCKET = 10

_EARLIEST, _LATEST = -(2**63), 2**63 - 1


def join_as_of(
    facts: DataFrame, versions: DataFrame, key: str, at: str, value: str, tie_break: str
) -> DataFrame:
    """Add the ``value`` of the version valid at each fact's timestamp, or null if there is none.

    A version is valid from ``valid_from`` to ``valid_to`` inclusive; a null ``valid_to`` is
    open-ended. Overlaps are resolved by latest start, then lowest ``tie_break``. Versions are first
    flattened into non-overlapping periods, so each fact matches at most one and the facts are
    never grouped or sorted.
    """
    intervals = versions.select(
        key,
        value,
        tie_break,
        unix_micros("valid_from").alias("start"),
        coalesce(unix_micros("valid_to") + 1, lit(_LATEST)).alias("stop"),
    ).filter("start < stop")
    min_ts, max_ts = intervals.agg(F.min("start"), F.max("start")).fillna(0).first()
    width = (max_ts - min_ts) // HISTORY_BUCKETS + 1

    def to_bucket(ts: Column) -> Column:
        return floor((least(greatest(ts, lit(min_ts)), lit(max_ts)) - min_ts) / width)

    start, stop = col("start"), col("stop")
    first_bucket = to_bucket(start)
    last_bucket = to_bucket(stop - 1)
    segments = intervals.withColumn(
        "bucket", explode(sequence(first_bucket, last_bucket))
    ).select(
        key,
        "bucket",
        value,
        struct(-start, tie_break).alias("precedence"),
        when(col("bucket") == first_bucket, start).otherwise(_EARLIEST).alias("start"),
        when(col("bucket") == last_bucket, stop).otherwise(_LATEST).alias("stop"),
    )
    # Materialize so Spark knows the size and can broadcast a small table without shuffling facts.
    periods = materialize(_resolve_overlaps(segments, [key, "bucket"], value))
    periods = periods.toDF("_key", "_bucket", "_since", "_until", value)
    fact_ts = unix_micros(at)
    join_condition = (
        (col(key) == col("_key"))
        & (to_bucket(fact_ts) == col("_bucket"))
        & (fact_ts >= col("_since"))
        & (fact_ts < col("_until"))
    )
    return facts.join(periods, join_condition, "left").select(*facts.columns, value)


def _resolve_overlaps(
    segments: DataFrame, group_cols: list[str], value: str
) -> DataFrame:
    """Split overlapping segments at every boundary and pick each period's value by precedence."""
    next_boundary = lead("since").over(Window.partitionBy(group_cols).orderBy("since"))
    return (
        segments.select(*group_cols, explode(array("start", "stop")).alias("since"))
        .distinct()
        .withColumn("until", next_boundary)
        .join(segments, group_cols)
        .filter("start <= since AND since < stop")
        .groupBy(*group_cols, "since", "until")
        .agg(min_by(value, "precedence"))
    )


def count_preceding_within_gap(
    df: DataFrame, key: str, at: str, gap: timedelta
) -> DataFrame:
    """For each key and timestamp, count the rows more than 0 and less than ``gap`` earlier.

    Returns the key, the timestamp, ``row_count`` at that timestamp and ``earlier_count``, omitting
    zero counts. Rows with a null key or timestamp are ignored. Pairs are counted without a
    self-join, and hot keys are split into time buckets that each include the previous one's tail.
    """
    gap_micros = to_microseconds(gap)
    ts_micros = unix_micros(at)
    own_bucket = time_bucket(ts_micros, gap_micros * GAPS_PER_BUCKET)
    gap_end_bucket = time_bucket(ts_micros + gap_micros, gap_micros * GAPS_PER_BUCKET)
    bucket_window = Window.partitionBy(key, "_bucket").orderBy(ts_micros)

    def count_up_to(offset: int) -> Column:
        # Spark recomputes a sliding frame for every row but updates a growing frame incrementally.
        frame = bucket_window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum("row_count").over(frame), lit(0))

    return (
        df.filter(col(key).isNotNull() & col(at).isNotNull())
        .groupBy(key, at)
        .agg(count("*").alias("row_count"))
        .withColumn("_bucket", explode(sequence(own_bucket, gap_end_bucket)))
        .withColumn("earlier_count", count_up_to(-1) - count_up_to(-gap_micros))
        .filter((col("_bucket") == own_bucket) & (col("earlier_count") > 0))
        .drop("_bucket")
    )


def find_pairs_within_gap(
    df: DataFrame, keys: Sequence[str], at: str, id_col: str, gap: timedelta
) -> DataFrame:
    """Find row pairs with equal keys (null-safe) that are more than 0 and less than ``gap`` apart.

    Returns the keys, ``earlier_id``, ``later_id`` and ``gap_micros``. The self-join runs on the
    distinct timestamps of each key hash, and only rows at matched timestamps are joined back. Rows
    sharing a timestamp never pair with each other, so they do not inflate the self-join.
    """
    gap_micros = to_microseconds(gap)
    events = (
        df.filter(col(at).isNotNull())
        .select(xxhash64(*keys), unix_micros(at), struct(*keys), id_col)
        .toDF("hash", "tick", "key", "id")
    )
    timestamps = events.select("hash", "tick").distinct()
    bucket = time_bucket(col("tick"), gap_micros)
    earlier = timestamps.select("*", explode(array(bucket, bucket + 1)))
    later = timestamps.select("*", bucket)
    pairs = materialize(
        earlier.toDF("hash", "since", "bucket")
        .join(later.toDF("hash", "until", "bucket"), ["hash", "bucket"])
        .withColumn("gap_micros", col("until") - col("since"))
        .filter(col("gap_micros").between(1, gap_micros - 1))
    )
    endpoints = pairs.select(
        "hash", explode(array("since", "until")).alias("tick")
    ).distinct()
    matched_events = materialize(
        lookup_join(events, endpoints, ["hash", "tick"], "left_semi")
    )
    return (
        pairs.join(
            matched_events.toDF("hash", "since", "key", "earlier_id"), ["hash", "since"]
        )
        .join(matched_events.toDF("hash", "until", "key", "later_id"), ["key", "until"])
        .select("key.*", "earlier_id", "later_id", "gap_micros")
    )


def with_earlier_count(df: DataFrame, key: str, at: str, gap: timedelta) -> DataFrame:
    """Return rows preceded within ``gap`` by rows with the same key, adding ``earlier_count``."""
    earlier_counts = count_preceding_within_gap(df, key, at, gap).drop("row_count")
    return lookup_join(df, earlier_counts, [key, at], "inner")


def time_bucket(ts_micros: Column, width: int) -> Column:
    """Bucket a timestamp by integer floor division, as doubles lose precision for distant dates."""
    return call_function("div", ts_micros - pmod(ts_micros, lit(width)), lit(width))
