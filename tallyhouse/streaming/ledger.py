"""Streaming ingestion of ledger transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, to_date

from tallyhouse.functions.money import total
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.bank.fraud import is_large
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Append, Write
from tallyhouse.streaming.runner import (
    FILES_PER_BATCH,
    read_source_stream,
    run_micro_batches,
)


def stream_ledger_ingest(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Ingest transactions into day partitions, alert on large amounts, and return daily totals."""
    warehouse = Warehouse(spark, source, store)

    def build_writes(batch_df: DataFrame) -> dict[str, Write]:
        return {
            "landed_ledger": Append(batch_df, day_of="created_at"),
            "large_amount_alerts": Append(batch_df.filter(is_large())),
        }

    ledger_df = read_source_stream(warehouse, "bank_transactions", files_per_batch)
    run_micro_batches(
        warehouse, "ledger_ingest", ledger_df, build_writes, trigger_interval
    )

    tx_date = to_date("created_at").alias("tx_date")
    daily_totals_df = (
        warehouse.read("landed_ledger")
        .groupBy(tx_date)
        .agg(count("*").alias("row_count"), total("amount_kzt").alias("total_kzt"))
    )
    alert_counts_df = (
        warehouse.read("large_amount_alerts")
        .groupBy(tx_date)
        .agg(count("*").alias("alert_count"))
    )
    return lookup_join(
        daily_totals_df, alert_counts_df, "tx_date", match_nulls=True
    ).fillna(0, ["alert_count"])
