import random
from datetime import datetime, timedelta, timezone

import pytest

from tallyhouse.operators.temporal import (
    find_pairs_within_gap,
    join_as_of,
    with_earlier_count,
)
from tests.support.rows import at
from tests.support.world import by_key

MINUTE = timedelta(minutes=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("seed", [0, 1])
def test_as_of_join_matches_brute_force_search(spark, seed):
    rng = random.Random(seed)
    times = [
        at(hours=n, microseconds=offset)
        for n in range(0, 900, 60)
        for offset in (-1, 0, 1)
    ]
    end_times = [*times, None, None, datetime(9999, 12, 1, tzinfo=timezone.utc)]
    versions = [
        (rng.choice("ab"), n, rng.choice(times[3:]), rng.choice(end_times))
        for n in range(30)
    ]
    facts = list(
        enumerate((key, time) for key in ["a", "b", "c", None] for time in end_times)
    )

    def find_effective_version(key, time):
        valid_versions = [
            (valid_from, -version_number)
            for version_key, version_number, valid_from, valid_to in versions
            if version_key == key and time and valid_from <= time <= (valid_to or time)
        ]
        return -max(valid_versions)[1] if valid_versions else None

    joined_df = join_as_of(
        spark.createDataFrame(
            [(n, *fact) for n, fact in facts], "id int, key string, at timestamp"
        ),
        spark.createDataFrame(
            [(*version, version[1]) for version in versions],
            "key string, number int, valid_from timestamp, valid_to timestamp, value int",
        ),
        key="key",
        at="at",
        value="value",
        tie_break="number",
    )
    assert by_key(joined_df, "id", "value") == {
        n: find_effective_version(*fact) for n, fact in facts
    }


def test_finds_pairs_within_gap_across_buckets_and_before_epoch(spark):
    rng = random.Random(0)
    events = [
        (
            n,
            rng.choice("ab"),
            EPOCH + rng.randrange(-35, 35) * MINUTE / 3 + timedelta(microseconds=n % 2),
        )
        for n in range(200)
    ]
    expected_pairs = [
        (earlier_id, later_id)
        for earlier_id, key, earlier_time in events
        for later_id, other_key, later_time in events
        if key == other_key and timedelta() < later_time - earlier_time < MINUTE
    ]
    df = spark.createDataFrame(
        [*events, (-1, "a", None)], "id int, key string, at timestamp"
    )

    pairs_df = find_pairs_within_gap(df, ["key"], "at", "id", MINUTE).select(
        "earlier_id", "later_id"
    )
    assert sorted(map(tuple, pairs_df.collect())) == expected_pairs
    later_ids = [later_id for _, later_id in expected_pairs]
    counts = by_key(with_earlier_count(df, "key", "at", MINUTE), "id", "earlier_count")
    assert counts == {later_id: later_ids.count(later_id) for later_id in later_ids}
