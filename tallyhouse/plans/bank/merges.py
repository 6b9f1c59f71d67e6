"""Merge out-of-order updates into the customer table and the ledger."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from tallyhouse.functions.dates import DEFAULT_AS_OF
from tallyhouse.operators import change_feed
from tallyhouse.operators.joins import split_by_bloom_filter
from tallyhouse.operators.replay import replay
from tallyhouse.plans.bank.audit import AuditedWrites
from tallyhouse.plans.bank.loads import CUSTOMER_FIELDS
from tallyhouse.plans.bank.row_writes import decode_writes
from tallyhouse.plans.bank.tables import TRANSACTION_STATUSES
from tallyhouse.plans.feeds import read_requested_changes, select_skipped_changes
from tallyhouse.scratch import materialize
from tallyhouse.sources.layouts import rewrite
from tallyhouse.sources.schemas import columns_of
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Append, Replace, Write

_STATUS_FIELDS = ("status", "completed_at")


def merge_customer_changes(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    updates_only: bool = False,
) -> DataFrame:
    """Merge the change feed into the customer table, regardless of arrival order.

    Data types are validated, but no other constraints are enforced. Returns every remaining
    customer with the number of changes applied to that id.
    """
    warehouse = Warehouse(spark, source, store)
    log_table = "customer_merge_outcomes"
    history_table = "customer_merge_history"

    def merge_batch(changes: DataFrame) -> dict[str, Write]:
        customers = warehouse.read("bank_customers")
        decoded = decode_writes(changes, "bank_customers", CUSTOMER_FIELDS)
        merged = replay(
            customers, decoded, "customer_id", warehouse.read_if_stored(history_table)
        )
        outcomes = merged.verdicts.select("change_id", "record_id", "reason")
        skipped = select_skipped_changes(merged.verdicts)
        audited = AuditedWrites(warehouse, "merge_customer_changes", as_of)
        audited.change(
            "bank_customers", merged.changes, partial(rewrite, nearby=merged.nearby)
        )
        return audited.writes() | {
            "skipped_customer_changes": Append(skipped, withdrawn=merged.revised),
            log_table: Append(outcomes, withdrawn=merged.revised),
            history_table: Append(merged.history),
        }

    actions = ["UPDATE"] if updates_only else []
    warehouse.consume(
        read_requested_changes(warehouse, "bank_customers", *actions),
        "change_id",
        log_table,
        merge_batch,
    )
    applied = warehouse.read(log_table).filter("reason IS NULL")
    counts = applied.groupBy("record_id").count().toDF("customer_id", "applied_changes")
    return (
        warehouse.read("bank_customers")
        .join(counts, "customer_id", "left")
        .select("customer_id", *CUSTOMER_FIELDS, "applied_changes")
        .fillna(0, ["applied_changes"])
    )


def merge_transaction_status(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge status updates that arrive after a transaction was posted.

    The ledger is partitioned by day on its first change, and merges rewrite only affected partitions.
    Returns the transactions updated by the most recent merge.
    """
    warehouse = Warehouse(spark, source, store)
    log_table = "status_update_outcomes"

    def merge_batch(updates: DataFrame) -> dict[str, Write]:
        ledger = warehouse.read("bank_transactions")
        updates = materialize(updates)
        target_ids = updates.select(col("record_id").alias("transaction_id"))
        bloom_matches, _ = split_by_bloom_filter(ledger, target_ids, "transaction_id")
        candidates = materialize(bloom_matches)
        validated = materialize(_validate_status_updates(updates, candidates))
        outcomes = validated.select(
            "change_id", "transaction_id", *_STATUS_FIELDS, "reason"
        )
        prior_outcomes = warehouse.read_if_stored(log_table)
        latest = materialize(
            change_feed.merge_accepted_updates(
                outcomes, prior_outcomes, "transaction_id", _STATUS_FIELDS
            )
        )
        changes = materialize(
            change_feed.build_partial_update(
                candidates, latest, "transaction_id", _STATUS_FIELDS
            ).changes
        )
        merged = changes.select(
            "new.transaction_id",
            col("old.status").alias("old_status"),
            "new.status",
            "new.completed_at",
        ).join(latest.select("transaction_id", "updates"), "transaction_id")
        audited = AuditedWrites(warehouse, "merge_transaction_status", as_of)
        audited.change(
            "bank_transactions", changes, partial(rewrite, nearby=candidates)
        )
        return audited.writes() | {
            "merged_statuses": Replace(merged),
            "skipped_status_updates": Append(select_skipped_changes(validated)),
            log_table: Append(outcomes),
        }

    warehouse.consume(
        read_requested_changes(warehouse, "bank_transactions", "UPDATE"),
        "change_id",
        log_table,
        merge_batch,
    )
    return warehouse.read("merged_statuses")


def _validate_status_updates(updates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Decode updates and add a rejection ``reason``, which is null for valid updates."""
    decoded = change_feed.decode(
        updates, columns_of("bank_transactions", *_STATUS_FIELDS)
    )
    is_valid_status = col("status.value").isin(*TRANSACTION_STATUSES).eqNullSafe(True)
    rejection_reason = (
        when(isnull("status") & isnull("completed_at"), "nothing_to_merge")
        .when(isnotnull("status") & ~is_valid_status, "unknown_status")
        .when(isnull("transaction_id"), "record_not_found")
    )
    target_ids = updates.select(col("record_id").alias("transaction_id")).distinct()
    existing_ids = ledger.select("transaction_id").join(
        target_ids, "transaction_id", "left_semi"
    )
    return decoded.join(
        existing_ids, col("record_id") == col("transaction_id"), "left"
    ).withColumn("reason", coalesce("flaw", rejection_reason))
