"""Fraud rules for large amounts, hourly velocity, rapid sequences and duplicate payments.

All transaction types and statuses are included, since failed attempts are also fraud signals.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    date_trunc,
    explode,
    isnotnull,
    lit,
    stack,
    xxhash64,
)

from tallyhouse.functions.money import total
from tallyhouse.operators.joins import (
    lookup_join,
    repeat_rows,
    split_by_bloom_filter,
    union_all,
)
from tallyhouse.operators.temporal import (
    count_preceding_within_gap,
    find_pairs_within_gap,
    with_earlier_count,
)
from tallyhouse.plans.bank.ledger import join_account_owner
from tallyhouse.scratch import materialize
from tallyhouse.sources.views import publish_view
from tallyhouse.sources.warehouse import Warehouse

LARGE_AMOUNT_KZT = 5_000_000
MAX_PER_HOUR = 10
RAPID_GAP = timedelta(minutes=1)

_EVIDENCE_COLUMNS = (
    "transaction_id",
    "from_account_id",
    "to_account_id",
    "amount",
    "currency",
    "amount_kzt",
    "created_at",
)


def is_large(above: int = LARGE_AMOUNT_KZT) -> Column:
    return col("amount_kzt") > above


def hourly_counts(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``tx_count`` per source account and clock hour. Null keys form their own groups."""
    hour = date_trunc("hour", "created_at").alias("hour_start")
    return ledger.groupBy("from_account_id", hour).agg(
        count("*").alias("tx_count"), *extra_aggs
    )


def busy_hours(ledger: DataFrame, above: int = MAX_PER_HOUR) -> DataFrame:
    return hourly_counts(ledger).filter(col("tx_count") > above)


def find_rapid_transactions(ledger: DataFrame, gap: timedelta = RAPID_GAP) -> DataFrame:
    """Return transactions sent within ``gap`` after others from the same account, with ``earlier_count``."""
    return with_earlier_count(ledger, "from_account_id", "created_at", gap)


def suspicious_activity(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Publish a view of all large-amount, hourly-velocity and rapid-sequence flags for review."""
    return publish_view(
        Warehouse(spark, source, store), "suspicious_activity", fraud_flags
    )


def fraud_flags(house: Warehouse) -> DataFrame:
    """Return the rows flagged by the three rules, each with its ``reason``.

    Hourly-velocity flags identify only the account and the hour. A rapid transaction appears once
    per preceding transaction within ``RAPID_GAP``.
    """
    return repeat_rows(fraud_flag_counts(house), "times")


def fraud_flag_counts(house: Warehouse) -> DataFrame:
    """Return each row of ``fraud_flags`` once, with its occurrence count in ``times``."""
    ledger = house.read("bank_transactions").select(*_EVIDENCE_COLUMNS)
    event_keys = ["from_account_id", "created_at"]
    events = materialize(_prefilter_isolated_events(ledger.select(*event_keys)))
    rapid_events = materialize(
        count_preceding_within_gap(events, *event_keys, RAPID_GAP).drop("row_count")
    )
    candidates, _ = split_by_bloom_filter(
        ledger, rapid_events, event_keys, also=is_large()
    )
    flags = stack(
        lit(2),
        *(lit("big_amount"), is_large().cast("bigint")),
        *(lit("rapid_seq"), col("earlier_count")),
    )
    transaction_flags = (
        lookup_join(candidates, rapid_events, event_keys)
        .filter(is_large() | isnotnull("earlier_count"))
        .select(flags.alias("reason", "times"), *_EVIDENCE_COLUMNS)
        .filter("times > 0")
    )
    hourly_flags = busy_hours(events).select(
        lit("many_in_hour"), "from_account_id", "hour_start"
    )
    return union_all(
        [
            transaction_flags,
            hourly_flags.toDF("reason", *event_keys).withColumn("times", lit(1)),
        ]
    )


def _prefilter_isolated_events(events: DataFrame) -> DataFrame:
    """Drop most rows that cannot be in a busy hour or rapid sequence, shuffling only hashes.

    A row within ``RAPID_GAP`` of the next hour also counts toward that hour, and is always kept.
    """
    hour_hash, shifted_hour_hash = (
        xxhash64("from_account_id", date_trunc("hour", timestamp))
        for timestamp in (col("created_at"), col("created_at") + RAPID_GAP)
    )
    buckets = events.select(
        explode(array_distinct(array(hour_hash, shifted_hour_hash))).alias("hour")
    )
    shared_buckets = materialize(
        buckets.groupBy("hour").count().filter("count > 1").select("hour")
    )
    candidates, _ = split_by_bloom_filter(
        events.withColumn("hour", hour_hash),
        shared_buckets,
        "hour",
        also=hour_hash != shifted_hour_hash,
    )
    return candidates.drop("hour")


def flag_large_amount(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    above: int = LARGE_AMOUNT_KZT,
) -> DataFrame:
    """Return transactions above a KZT amount, for tuning the large-amount threshold."""
    ledger = Warehouse(spark, source, store).read("bank_transactions")
    return ledger.filter(is_large(above)).select(*_EVIDENCE_COLUMNS, "type", "status")


def flag_hourly_velocity(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    above: int = MAX_PER_HOUR,
) -> DataFrame:
    """Return the hourly transaction counts per source account that exceed ``above``."""
    return busy_hours(Warehouse(spark, source, store).read("bank_transactions"), above)


def flag_rapid_sequence(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    seconds: float = RAPID_GAP.total_seconds(),
) -> DataFrame:
    """Return each rapid transaction once, with the count of preceding ones within ``seconds``."""
    ledger = (
        Warehouse(spark, source, store)
        .read("bank_transactions")
        .select(*_EVIDENCE_COLUMNS)
    )
    return find_rapid_transactions(ledger, timedelta(seconds=seconds))


def customer_risk_profile(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Aggregate fraud flags to one row per customer, so that cases can be prioritised.

    Busy hours and rapid sequences are evaluated per account and then summed. ``tx_count`` gives
    the total volume for comparison. Customers without flags are excluded.
    """
    warehouse = Warehouse(spark, source, store)
    outgoing = warehouse.read("bank_transactions").filter("from_account_id IS NOT NULL")
    is_busy = isnotnull("hour_start") & (col("tx_count") > MAX_PER_HOUR)
    hourly_stats = hourly_counts(outgoing, count_if(is_large()).alias("big_count"))
    hourly_stats = hourly_stats.withColumn("busy_hours", is_busy.cast("int"))
    rapid_events = count_preceding_within_gap(
        outgoing, "from_account_id", "created_at", RAPID_GAP
    )
    sum_exprs = [
        total(name, "bigint").alias(name)
        for name in ("tx_count", "big_count", "busy_hours", "rapid_count")
    ]
    by_account = (
        union_all(
            [hourly_stats, rapid_events.withColumnRenamed("row_count", "rapid_count")]
        )
        .groupBy("from_account_id")
        .agg(*sum_exprs)
    )
    return (
        join_account_owner(by_account, warehouse)
        .groupBy("customer_id")
        .agg(*sum_exprs)
        .filter("big_count + busy_hours + rapid_count > 0")
        .join(warehouse.read("bank_customers"), "customer_id", "left")
        .select(
            "customer_id",
            "status",
            "tx_count",
            "big_count",
            "busy_hours",
            "rapid_count",
        )
    )


def repeated_payment_pairs(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Find likely duplicate payments, so that they can be refunded.

    Two transactions form a pair if they match on both accounts, amount and currency, and are within
    a minute of each other. Pairs with identical timestamps, as in a payroll batch, are excluded.
    """
    ledger = Warehouse(spark, source, store).read("bank_transactions")
    match_keys = ["from_account_id", "to_account_id", "amount", "currency"]
    outgoing = ledger.filter("from_account_id IS NOT NULL")
    return find_pairs_within_gap(
        outgoing, match_keys, "created_at", "transaction_id", RAPID_GAP
    ).select("earlier_id", "later_id", "from_account_id", "amount", "gap_micros")
