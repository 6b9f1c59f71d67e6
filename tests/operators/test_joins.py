import pytest
from pyspark.sql.functions import col, expr, lit

from tallyhouse.operators import joins
from tallyhouse.operators.joins import flag_not_in, lookup_join, repeat_rows, tiled_join
from tests.support.plans import explain_plan, settings
from tests.support.world import bag, by_key


def column(spark, name, values):
    return spark.createDataFrame([(value,) for value in values], f"{name} int")


@pytest.mark.parametrize(("match_nulls", "for_null"), [(False, None), (True, "found")])
def test_null_keys_match_only_when_match_nulls_is_set(spark, match_nulls, for_null):
    lookup_df = column(spark, "key", [1, None]).withColumn("label", lit("found"))
    joined_df = lookup_join(
        column(spark, "key", [1, 2, None]), lookup_df, "key", match_nulls=match_nulls
    )
    assert by_key(joined_df, "key", "label") == {1: "found", 2: None, None: for_null}


def test_lookup_join_to_own_aggregate_splits_skewed_partition(spark):
    df = spark.range(100_000, numPartitions=8).withColumn(
        "key", expr("IF(id % 9 = 0, id, 0)")
    )
    skew_join_conf = {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(df, df.groupBy("key").count(), "key")
        assert joined_df.toArrow().num_rows == 100_000
        assert "skew=true" in explain_plan(joined_df)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], {1: True, 2: True, None: True}),
        ([1, 1], {1: False, 2: True, None: None}),
        ([1, None], {1: False, 2: None, None: None}),
    ],
)
def test_not_in_uses_three_valued_logic(spark, values, expected):
    flagged_df = flag_not_in(
        column(spark, "key", [1, 2, None]), "key", column(spark, "v", values), "out"
    )
    assert by_key(flagged_df, "key", "out") == expected


def test_tiled_join_matches_inner_join(spark, tiny_partitions):
    keys = [1] * 20 + [2, 3, None]
    left_df = spark.createDataFrame(
        [(key, n % 5) for n, key in enumerate(keys)], "key int, a int"
    )
    right_df = spark.range(12).selectExpr("int(IF(id < 10, 1, 2)) AS key", "id AS b")
    assert bag(tiled_join(left_df, right_df, "key")) == bag(
        left_df.join(right_df, "key")
    )


def test_repeat_rows_produces_exact_counts(spark, tiny_partitions):
    df = column(spark, "key", [0, 1, 3, 7]).withColumn("times", col("key"))
    counts_df = repeat_rows(df, "times").groupBy("key").count()
    assert by_key(counts_df, "key", "count") == {1: 1, 3: 3, 7: 7}


@pytest.mark.parametrize(
    ("words", "most_candidates"), [(1, 1_001), (joins.FILTER_WORDS, 110)]
)
def test_bloom_filter_loses_no_rows_even_when_saturated(
    spark, monkeypatch, words, most_candidates
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = column(spark, "k", [None, *range(1_000)])
    keys_df = spark.range(100).toDF("k")
    candidates, unmatched = map(bag, joins.split_by_bloom_filter(df, keys_df, "k"))
    assert candidates + unmatched == bag(df)
    assert bag(df.filter("k < 100")) <= candidates
    assert candidates.total() <= most_candidates
    assert bag(joins.bloom_anti_join(df, keys_df, "k")) == bag(
        df.join(keys_df, "k", "left_anti")
    )


def test_bloom_split_includes_rows_matching_extra_condition_exactly_once(spark):
    df = column(spark, "k", [None, 1, 1, 2, 3, 4, 4, 5])
    keys_df = column(spark, "k", [1, 2, 2])
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        df, keys_df, "k", also=col("k") % 2 == 0
    )
    assert bag(candidates_df) == bag(column(spark, "k", [1, 1, 2, 4, 4]))
    assert bag(unmatched_df) == bag(column(spark, "k", [None, 3, 5]))
