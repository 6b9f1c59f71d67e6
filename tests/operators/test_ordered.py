import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_first,
    expr,
    last,
    lit,
    rank,
    spark_partition_id,
)

from tallyhouse.operators.ordered import (
    RunningAggregates,
    with_running_aggregates,
    number_rows,
    rank_rows,
)
from tests.support.plans import settings
from tests.support.world import bag, by_key


@pytest.fixture(scope="module")
def rows(spark):
    choice = random.Random(0).choice
    hot_keys = ["hot"] * 4 + [None] * 3
    values = [None, 1, 1, 2, 3]
    data = [
        (
            n,
            choice([*hot_keys, f"k{n % 20}"]),
            choice(values),
            choice([None] * 30 + [n]),
        )
        for n in range(400)
    ]
    return spark.createDataFrame(data, "id int, key string, value int, rare int")


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_partitioned_running_aggregates_match_native_window(
    rows, keys, tiny_partitions
):
    first_pass = RunningAggregates(
        sums={"sum": col("value")}, latest={"last": col("rare")}
    )
    second_pass = RunningAggregates(
        sums={"sum_of_sums": col("sum")}, highest={"most": col("rare")}
    )

    window = Window.partitionBy(*keys).orderBy("value", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = (
        rows.withColumn("sum", coalesce(F.sum("value").over(preceding_window), lit(0)))
        .withColumn("last", last("rare", ignorenulls=True).over(preceding_window))
        .withColumn("most", F.max("rare").over(preceding_window))
        .withColumn(
            "sum_of_sums", coalesce(F.sum("sum").over(preceding_window), lit(0))
        )
    )
    assert bag(
        with_running_aggregates(rows, keys, ["value", "id"], first_pass, second_pass)
    ) == bag(expected_df)


def test_may_follow_detects_later_matches_across_partitions(spark, tiny_partitions):
    df = spark.range(400).withColumn("key", expr("IF(id < 396, 'long', 'short')"))
    flagged_df = with_running_aggregates(
        df, ["key"], ["id"], may_follow={"more": col("id").isin(395, 398)}
    )
    flags = by_key(flagged_df.filter("id != 395"), "id", "more")
    assert flags == {n: n < 398 for n in range(400) if n != 395}


def test_row_numbers_are_consecutive(rows):
    row_numbers = by_key(
        number_rows(rows, [-col("id")], "number", first=10), "id", "number"
    )
    assert row_numbers == {n: 409 - n for n in range(400)}


def test_rank_rows_matches_native_rank_with_ties(rows, tiny_partitions):
    native_rank = rank().over(
        Window.partitionBy("key").orderBy(desc_nulls_first("value"))
    )
    ranked_df = rank_rows(rows, ["key"], -col("value"), "rank")
    assert bag(ranked_df) == bag(rows.withColumn("rank", native_rank))


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(120_000).withColumn("key", expr("IF(id % 2 = 0, -1, id)"))
    with settings(
        spark, {"shuffle.partitions": 16, "adaptive.coalescePartitions.enabled": False}
    ):
        counts_df = with_running_aggregates(
            df, ["key"], ["id"], RunningAggregates(sums={"before": lit(1)})
        )
        partition_stats = (
            counts_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("before"))
            .collect()
        )
    assert max(running_count for _, _, running_count in partition_stats) == 59_999
    assert max(row_count for _, row_count, _ in partition_stats) < 30_000
