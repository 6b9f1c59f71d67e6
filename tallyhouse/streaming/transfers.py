"""Streaming jobs that validate and settle transfer requests."""

import time
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions.dates import DEFAULT_AS_OF, to_business_date, timestamp_lit
from tallyhouse.functions.money import total
from tallyhouse.operators.ordered import top_per_key
from tallyhouse.plans.bank.audit import build_audit_log_write
from tallyhouse.plans.bank.integrity import require_unique_party_keys
from tallyhouse.plans.bank.ledger import spent_today
from tallyhouse.plans.bank.transfers import (
    audit_rejections,
    validate_parties,
    build_settlement_writes,
)
from tallyhouse.scratch import materialize, workspace
from tallyhouse.sources.layouts import amend, compact
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Append, Replace, Write
from tallyhouse.streaming.runner import (
    FILES_PER_BATCH,
    read_source_stream,
    run_micro_batches,
)

_OUTFLOW_TABLE = "todays_outflow"


def stream_transfer_intake(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Reject invalid requests immediately and append valid ones to ``transfer_queue``.

    Only the amount and parties are validated; rates, limits and funds are checked at settlement.
    Redelivered requests are ignored.
    """
    warehouse = Warehouse(spark, source, store)
    require_unique_party_keys(warehouse)

    def validate_batch(requests: DataFrame) -> dict[str, Write]:
        new_requests = warehouse.unseen(
            requests.distinct(), "request_id", "intake_outcomes"
        )
        if new_requests is None:
            return {}
        code = coalesce("refusal", lit("QUEUED"))
        validated = materialize(
            validate_parties(warehouse, new_requests).withColumn("code", code)
        )
        queued = validated.filter("refusal IS NULL")
        rejected = validated.filter("refusal IS NOT NULL")
        audit_entries = audit_rejections(rejected, "transfer intake", as_of)
        return build_audit_log_write(
            warehouse, "stream_transfer_intake", audit_entries
        ) | {
            "transfer_queue": Append(queued.select(*requests.columns, "customer_id")),
            "intake_outcomes": Append(
                validated.select("request_id", "code", "customer_id")
            ),
        }

    requests = read_source_stream(warehouse, "transfer_requests", files_per_batch)
    run_micro_batches(warehouse, "transfer_intake", requests, validate_batch, every)
    return warehouse.read("intake_outcomes")


def stream_settle_transfers(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    clock: Callable[[], float] = time.monotonic,
) -> DataFrame:
    """Settle transfer requests as they arrive, without waiting for the end-of-day close.

    Each micro-batch is settled in request order, using the rules of ``settle_transfers``. Postings
    are final, so a late request is settled in the micro-batch it arrives in. When the stream runs
    continuously, business time is ``as_of`` plus the seconds elapsed on ``clock``, so daily limits
    reset at midnight. Requests rejected at intake are skipped.
    """
    warehouse = Warehouse(spark, source, store)
    start_time = clock()
    writer = _SettlementWriter(warehouse)

    def settle_batch(requests: DataFrame) -> dict[str, Write]:
        return writer.serve(
            requests, as_of + timedelta(seconds=clock() - start_time if every else 0)
        )

    requests = read_source_stream(warehouse, "transfer_requests", files_per_batch)
    run_micro_batches(warehouse, "settle_transfers", requests, settle_batch, every)
    return warehouse.read("transfer_outcomes")


def stream_settle_deliveries(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Settle deliveries of requests sequentially, each as of its ``received_at`` timestamp.

    The timestamp determines which exchange rates and daily limits apply. Requests are deduplicated
    by ``request_id``, keeping the first arrival even if a retry has a different amount. A delivery
    should arrive in a single micro-batch; any late rows are settled when they arrive.
    """
    warehouse = Warehouse(spark, source, store)
    writer = _SettlementWriter(warehouse)

    def settle_batch(batch_df: DataFrame) -> dict[str, Write]:
        timestamps = (
            batch_df.select("received_at")
            .distinct()
            .toArrow()["received_at"]
            .to_pylist()
        )
        for received_at in sorted(timestamps) or [DEFAULT_AS_OF]:
            delivery = batch_df.filter(col("received_at") == timestamp_lit(received_at))
            deduplicated = top_per_key(
                delivery, ["request_id"], [col("arrival_id")], 1, "copy"
            )
            # Settled requests are never reprocessed, so each delivery can be committed separately.
            with workspace(spark):
                warehouse.publish(writer.serve(deduplicated, received_at))
        return {}

    requests = read_source_stream(warehouse, "transfer_arrivals", files_per_batch)
    run_micro_batches(warehouse, "settle_deliveries", requests, settle_batch, every)
    return warehouse.read("transfer_outcomes")


class _SettlementWriter:
    """Settles batches incrementally, writing only changed rows. Must be the store's only writer.

    Full table scans run only when a business day is initialized: validating keys, aggregating the
    day's ledger into an outflow table that batches append to, and compacting the amended accounts.
    """

    def __init__(self, warehouse: Warehouse):
        self._house = warehouse
        self._day: date | None = None

    def serve(self, requests: DataFrame, as_of: datetime) -> dict[str, Write]:
        if to_business_date(as_of) != self._day:
            self._open(as_of)
        outflow = self._house.read(_OUTFLOW_TABLE)
        daily_spend = outflow.groupBy("customer_id").agg(
            total("spent_kzt").alias("spent_kzt")
        )
        writes = build_settlement_writes(
            self._house, requests, daily_spend, as_of, amend
        )
        if writes:
            by_customer = writes["transfer_receipts"].rows.groupBy("customer_id")
            writes[_OUTFLOW_TABLE] = Append(
                by_customer.agg(total("amount_kzt").alias("spent_kzt"))
            )
        return writes

    def _open(self, as_of: datetime) -> None:
        require_unique_party_keys(self._house)
        if self._day and self._house.has_withdrawals("bank_accounts"):
            compact(self._house, "bank_accounts")
        self._house.publish({_OUTFLOW_TABLE: Replace(spent_today(self._house, as_of))})
        self._day = to_business_date(as_of)
