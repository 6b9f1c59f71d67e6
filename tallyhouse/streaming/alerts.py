"""Streaming fraud and daily limit alerts on ledger transactions.

These streams do not use Spark's state store. Each micro-batch persists state in day-partitioned
tables, reads back only the affected time ranges, and writes only the changed alerts or partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, to_date, unix_micros

from tallyhouse.functions.dates import to_microseconds
from tallyhouse.functions.money import TOTAL, total
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.temporal import time_bucket
from tallyhouse.plans.bank.fraud import (
    MAX_PER_HOUR,
    RAPID_GAP,
    hourly_counts,
    find_rapid_transactions,
)
from tallyhouse.plans.bank.ledger import join_account_owner
from tallyhouse.scratch import materialize
from tallyhouse.sources.layouts import merge_by_day, read_overlapping_ranges
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Append, Write
from tallyhouse.streaming.runner import (
    FILES_PER_BATCH,
    read_source_stream,
    run_micro_batches,
)


def stream_hourly_velocity(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Apply the hourly velocity fraud rule to the stream, keeping each alert's count up to date.

    Each micro-batch appends its partial counts and re-aggregates the affected account-hours.
    """
    warehouse = Warehouse(spark, source, store)
    keys = ["from_account_id", "hour_start"]

    def build_writes(batch_df: DataFrame) -> dict[str, Write]:
        counts_df = materialize(hourly_counts(batch_df))
        stored_df = read_overlapping_ranges(
            warehouse, "hourly_subtotals", counts_df, "hour_start"
        )
        alerts_df = materialize(
            lookup_join(
                stored_df, counts_df.select(keys), keys, "left_semi", match_nulls=True
            )
            .unionByName(counts_df)
            .groupBy(keys)
            .agg(F.sum("tx_count").alias("tx_count"))
            .filter(col("tx_count") > MAX_PER_HOUR)
        )
        return {
            "hourly_subtotals": Append(counts_df, day_of="hour_start"),
            "velocity_alerts": merge_by_day(
                warehouse, "velocity_alerts", alerts_df, keys, "hour_start"
            ),
        }

    ledger_df = read_source_stream(warehouse, "bank_transactions", files_per_batch)
    outgoing_df = ledger_df.select("from_account_id", "created_at").filter(
        "created_at IS NOT NULL"
    )
    run_micro_batches(
        warehouse, "hourly_velocity", outgoing_df, build_writes, trigger_interval
    )
    return warehouse.read("velocity_alerts")


def stream_rapid_sequence(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Apply the rapid-sequence fraud rule to the stream, handling out-of-order transactions."""
    warehouse = Warehouse(spark, source, store)

    def build_writes(batch_df: DataFrame) -> dict[str, Write]:
        alerts_df = materialize(_recompute_affected_alerts(warehouse, batch_df))
        superseded_keys_df = alerts_df.select("transaction_id").join(
            batch_df, "transaction_id", "left_anti"
        )
        return {
            "send_times": Append(batch_df, day_of="created_at"),
            "rapid_alerts": Append(alerts_df, withdrawn=superseded_keys_df),
        }

    ledger_df = read_source_stream(warehouse, "bank_transactions", files_per_batch)
    outgoing_df = ledger_df.select(
        "transaction_id", "from_account_id", "created_at"
    ).dropna()
    run_micro_batches(
        warehouse, "rapid_sequence", outgoing_df, build_writes, trigger_interval
    )
    return warehouse.read("rapid_alerts")


def _recompute_affected_alerts(warehouse: Warehouse, batch_df: DataFrame) -> DataFrame:
    """Recompute alerts for each new transaction's minute bucket and the following bucket.

    Counts are rebuilt from the stored transaction times, using the previous bucket as lookback.
    """
    created_at = col("created_at")
    join_keys = ["from_account_id", "minute"]
    minute = time_bucket(unix_micros(created_at), to_microseconds(RAPID_GAP))
    buckets_df = (
        batch_df.withColumn("offset", explode(lit([-1, 0, 1])))
        .groupBy("from_account_id", (minute + col("offset")).alias("minute"))
        .agg(bool_or(col("offset") >= 0).alias("recount"))
    )
    stored_df = read_overlapping_ranges(
        warehouse, "send_times", batch_df, "created_at", margin=2 * RAPID_GAP
    )
    history_df = lookup_join(
        stored_df.withColumn("minute", minute), buckets_df, join_keys, "inner"
    ).drop("minute")
    combined_df = batch_df.withColumn("recount", lit(True)).unionByName(history_df)
    return (
        find_rapid_transactions(combined_df)
        .filter("recount")
        .select(*batch_df.columns, "earlier_count")
    )


def stream_daily_limit_watch(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain one alert per customer and day where completed outflow exceeds the daily limit.

    Each micro-batch appends its subtotals and re-aggregates the affected customer-days.
    An alert is deleted if a correction brings the daily total back within the limit.
    """
    warehouse = Warehouse(spark, source, store)
    keys = ["customer_id", "tx_date"]
    total_outflow = total("outflow_kzt").alias("outflow_kzt")

    def build_writes(batch_df: DataFrame) -> dict[str, Write]:
        account_totals_df = batch_df.groupBy("from_account_id", "tx_date").agg(
            total_outflow
        )
        subtotals_df = materialize(
            join_account_owner(account_totals_df, warehouse)
            .groupBy(keys)
            .agg(total_outflow)
        )
        excess = (col("outflow_kzt") - col("daily_limit_kzt")).cast(TOTAL)
        daily_totals_df = materialize(
            read_overlapping_ranges(
                warehouse, "outflow_subtotals", subtotals_df, "tx_date"
            )
            .join(subtotals_df.select(keys), keys, "left_semi")
            .unionByName(subtotals_df)
            .groupBy(keys)
            .agg(total_outflow)
            .join(warehouse.read("bank_customers"), "customer_id")
            .select(*keys, "outflow_kzt", excess.alias("excess_kzt"))
        )
        is_over_limit = col("excess_kzt") > 0
        return {
            "outflow_subtotals": Append(subtotals_df, day_of="tx_date"),
            "limit_alerts": merge_by_day(
                warehouse,
                "limit_alerts",
                daily_totals_df,
                keys,
                "tx_date",
                keep=is_over_limit,
            ),
        }

    outgoing_df = (
        read_source_stream(warehouse, "bank_transactions", files_per_batch)
        .filter(
            "status = 'completed' AND created_at IS NOT NULL AND from_account_id IS NOT NULL"
        )
        .select("from_account_id", to_date("created_at"), "amount_kzt")
        .toDF("from_account_id", "tx_date", "outflow_kzt")
    )
    run_micro_batches(
        warehouse, "daily_limit_watch", outgoing_df, build_writes, trigger_interval
    )
    return warehouse.read("limit_alerts")
