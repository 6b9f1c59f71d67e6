from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, input_file_name, lit

from tallyhouse import Warehouse
from tallyhouse.plans.bank import storage
from tests.support.plans import explain_plan, settings
from tests.support.rows import account, at, transaction
from tests.support.world import bag, by_key


def test_ledger_is_range_partitioned_for_data_skipping(spark, awkward_source, tmp_path):
    with settings(spark, {"adaptive.coalescePartitions.enabled": False}):
        for _ in range(2):
            storage.store_ledger_by_account(spark, awkward_source, str(tmp_path))
    warehouse = Warehouse(spark, awkward_source, str(tmp_path))
    ledger = warehouse.read("ledger_by_account")
    assert bag(ledger) == bag(warehouse.read("bank_transactions"))

    sender = coalesce("from_account_id", lit(""))
    file_stats = (
        ledger.groupBy(input_file_name()).agg(F.min(sender), F.max(sender)).collect()
    )
    ranges = sorted((min_key, max_key) for _, min_key, max_key in file_stats)
    assert len(ranges) > 1
    assert all(end <= start for (_, end), (start, _) in pairwise(ranges))

    result = storage.sent_between(warehouse, "a0", at(), at(minutes=1))
    assert "EqualTo(from_account_id,a0), GreaterThanOrEqual(created_at" in explain_plan(
        result, "formatted"
    )
    assert not result.isEmpty()


def test_email_and_balance_lookups_use_predicate_pushdown(
    spark, awkward_source, tmp_path
):
    storage.store_customers_by_email(spark, awkward_source, str(tmp_path))
    storage.store_active_accounts(spark, awkward_source, str(tmp_path))
    warehouse = Warehouse(spark, awkward_source, str(tmp_path))

    result = storage.customers_with_email(warehouse, "A@EXAMPLE.TEST")
    assert {row.email for row in result.collect()} == {
        "a@example.test",
        "A@Example.TEST",
    }
    assert "EqualTo(email_key,a@example.test)" in explain_plan(result, "formatted")
    assert "EqualTo(customer_id,c0)" in explain_plan(
        storage.active_balances(warehouse, "c0"), "formatted"
    )


def test_bucketed_tables_distribute_skewed_account_and_join_without_shuffle(
    spark, world
):
    payers = ["hot"] * 2_000 + [None] * 1_000 + [f"a{n % 500}" for n in range(3_000)]
    world.add(
        bank_accounts=[account(name, "ann") for name in set(payers) - {None}],
        bank_transactions=[
            transaction(f"t{n}", payer, None) for n, payer in enumerate(payers)
        ],
    )
    totals = by_key(
        world.run(storage.store_for_account_joins, buckets=16), "account_id", "sent_kzt"
    )
    assert totals == {"hot": 2_000} | {f"a{n}": 6 for n in range(500)}

    # Simulate a new Spark application, which starts with an empty catalog.
    for view in world.open().views.values():
        spark.sql(f"DROP TABLE {view.options['table']}")
    warehouse = world.open()
    ledger = warehouse.read(storage.BUCKETED_LEDGER)
    rows_per_file = [
        count for _, count in ledger.groupBy(input_file_name()).count().collect()
    ]
    assert (
        sum(rows_per_file) == len(payers) and max(rows_per_file) < 2 * len(payers) / 16
    )
    with settings(spark, {"autoBroadcastJoinThreshold": -1}):
        joined = ledger.join(warehouse.read(storage.BUCKETED_ACCOUNTS), "share")
        assert "Exchange" not in explain_plan(joined) and joined.count() == 5_000

    assert storage.sent_from(warehouse, "hot").count() == 2_000
    counts = storage.sent_from(warehouse, "a1").groupBy("share").count()
    assert "SelectedBucketsCount: 1 out of 16" in explain_plan(counts, "formatted")
