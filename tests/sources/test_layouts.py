import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.operators import mutations
from tallyhouse.scratch import materialize
from tallyhouse.sources import layouts
from tallyhouse.sources.writes import Append
from tests.support.plans import settings
from tests.support.rows import NOON, at, transaction
from tests.support.world import bag, by_key

LEDGER = "bank_transactions"


@pytest.fixture
def house(world):
    """Return a warehouse with a date-partitioned ledger: one row each for 28, 29 and 30 June."""
    rows = [
        transaction(f"t{30 - n}", "a", "b", created_at=at(days=-n)) for n in range(3)
    ]
    house = world.add(bank_transactions=rows).open()
    layouts.compact(house, LEDGER, day_of="created_at")
    return house


def test_update_can_move_row_to_another_partition(house):
    unaffected_files = house.read(LEDGER, {"2024-06-29"}).inputFiles()
    is_target = col("transaction_id") == "t28"
    update = mutations.update(house.read(LEDGER), {"created_at": lit(NOON)}, is_target)
    house.publish({LEDGER: layouts.rewrite(house, LEDGER, update.changes)})

    assert house.read(LEDGER, {"2024-06-28"}).isEmpty()
    assert house.read(LEDGER, {"2024-06-29"}).inputFiles() == unaffected_files
    assert by_key(house.read(LEDGER, {"2024-06-30"}), "transaction_id").keys() == {
        "t28",
        "t30",
    }


def test_compaction_reduces_file_count_and_preserves_rows_and_partitions(house):
    house.publish({LEDGER: Append(house.read(LEDGER))})
    uncompacted_df = house.read(LEDGER)
    layouts.compact(house, LEDGER)

    assert bag(house.read(LEDGER)) == bag(uncompacted_df)
    assert (len(uncompacted_df.inputFiles()), len(house.read(LEDGER).inputFiles())) == (
        6,
        3,
    )
    assert house.read(LEDGER, {"2024-06-30"}).count() == 2


def test_late_arriving_files_are_read_once_before_and_after_partition_rewrite(
    world, house
):
    late_rows = [
        transaction(f"late{n}", "a", "b", created_at=at(days=-n)) for n in range(2)
    ]
    house = world.add(bank_transactions=late_rows).open()
    assert by_key(house.read(LEDGER, {"2024-06-30"}), "transaction_id").keys() == {
        "t30",
        "late0",
    }

    deletion = mutations.delete(house.read(LEDGER), col("transaction_id") == "late0")
    house.publish({LEDGER: layouts.rewrite(house, LEDGER, deletion.changes)})
    assert by_key(world.read(LEDGER), "transaction_id").keys() == {
        "t28",
        "t29",
        "t30",
        "late1",
    }


def test_amend_writes_only_changed_rows_until_compaction(world):
    house = world.add(
        bank_transactions=[transaction(txn_id, "a", "b") for txn_id in "xyz"]
    ).open()
    for amount in (2, 3):
        is_target = col("transaction_id") == "x"
        update = mutations.update(
            house.read(LEDGER), {"amount": lit(amount)}, is_target
        )
        house.publish({LEDGER: layouts.amend(house, LEDGER, update.changes)})
    assert world.spark.read.parquet(f"{world.store}/{LEDGER}/*-rows-*").count() == 2
    assert by_key(world.read(LEDGER), "transaction_id", "amount") == {
        "x": 3,
        "y": 1,
        "z": 1,
    }

    layouts.compact(house, LEDGER)
    assert not house.has_withdrawals(LEDGER)
    assert by_key(world.read(LEDGER), "transaction_id", "amount") == {
        "x": 3,
        "y": 1,
        "z": 1,
    }


def count_shuffled_rows(spark, job_group: str) -> int:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )


def test_single_row_update_does_not_shuffle_ledger(world, spark):
    rows = [
        transaction(f"t{n}", "a", "b", created_at=at(days=n % 2)) for n in range(6_000)
    ]
    house = world.add(bank_transactions=rows).open()
    ledger_df = house.read(LEDGER)
    is_target = col("transaction_id") == "t0"
    changes_df = materialize(
        mutations.update(ledger_df, {"status": lit("failed")}, is_target).changes
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "rewrite")
    try:
        with settings(spark, {"autoBroadcastJoinThreshold": 1}):
            house.publish({LEDGER: layouts.rewrite(house, LEDGER, changes_df)})
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert 0 < count_shuffled_rows(spark, "rewrite") < 100
    expected_df = ledger_df.withColumn(
        "status", when(is_target, "failed").otherwise("completed")
    )
    assert bag(house.read(LEDGER)) == bag(expected_df)
    assert house.read(LEDGER, {"2024-06-30"}).count() == 3_000
