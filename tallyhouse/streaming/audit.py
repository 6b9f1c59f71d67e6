"""An append-only audit log of writes submitted to the bank tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tallyhouse.functions.documents import with_json_object
from tallyhouse.functions.ids import name_based_uuid
from tallyhouse.plans.bank.tables import BANK_TABLES
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Append, Write
from tallyhouse.streaming.runner import (
    FILES_PER_BATCH,
    read_source_stream,
    run_micro_batches,
)


def stream_audit(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Log each write to a bank table exactly once, as an ERROR if its values cannot be parsed.

    Changes are deduplicated against the audit log itself, which avoids unbounded streaming state
    and catches duplicates however late they arrive.
    """
    warehouse = Warehouse(spark, source, store)

    def build_writes(batch_df: DataFrame) -> dict[str, Write]:
        unprocessed_df = warehouse.unseen(
            batch_df.distinct(), "change_id", "write_trail"
        )
        return (
            {}
            if unprocessed_df is None
            else {"write_trail": Append(_entries(unprocessed_df))}
        )

    changes_df = read_source_stream(warehouse, "row_changes", files_per_batch)
    run_micro_batches(
        warehouse,
        "audit",
        changes_df.filter(col("table_name").isin(*BANK_TABLES)),
        build_writes,
        trigger_interval,
    )
    return warehouse.read("write_trail")


def _entries(changes_df: DataFrame) -> DataFrame:
    action = col("action")
    has_values = action != "DELETE"
    return with_json_object(changes_df, "new_values", "document").select(
        "change_id",
        name_based_uuid("write trail", "change_id").alias("log_id"),
        "table_name",
        "record_id",
        when(has_values & isnull("document"), "ERROR")
        .otherwise(action)
        .alias("action"),
        when(has_values, col("new_values")).alias("new_values"),
        "changed_by",
        "changed_at",
        "ip_address",
    )
