"""Update account balances and write the corresponding ledger entries."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, stack

from tallyhouse.functions.dates import DEFAULT_AS_OF, timestamp_lit
from tallyhouse.functions.money import MONEY, TOTAL, coalesce_zero, round_posting_amount
from tallyhouse.operators.joins import split_by_bloom_filter
from tallyhouse.operators.mutations import update_from
from tallyhouse.plans.bank.audit import AuditedWrites
from tallyhouse.plans.bank.rates import rate_to, with_quotes
from tallyhouse.scratch import materialize, workspace
from tallyhouse.sources.layouts import rewrite
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Write


def post_transactions(
    audited: AuditedWrites,
    movements: DataFrame,
    transactions: DataFrame,
    balance_writer: Callable[..., Write] = rewrite,
) -> AuditedWrites:
    """Update balances and insert the corresponding transactions as completed.

    ``movements`` has one row per leg, with an ``account_id`` and a ``delta`` rounded to cents.
    Each account gets a single audit entry for its net change.
    """
    now = timestamp_lit(audited.as_of)
    audited.change(
        "bank_accounts",
        _account_balance_changes(audited.house, movements),
        balance_writer,
    )
    return audited.insert(
        "bank_transactions",
        transactions,
        status="completed",
        created_at=now,
        completed_at=now,
    )


def post_pending_transfers(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Post pending transfers and return the old and new balance of every account.

    Transfers were approved on entry, so funds and limits are not checked again. A transfer with a
    missing account or exchange rate stays pending.
    """
    house = Warehouse(spark, source, store)
    accounts = house.read("bank_accounts")
    ledger = house.read("bank_transactions")
    transfers = materialize(_priced_pending_transfers(house, as_of))
    legs = stack(lit(2), "from_account_id", "debit", "to_account_id", "credit")
    movements = transfers.select(legs.alias("account_id", "delta"))
    assignments = {"status": lit("completed"), "completed_at": timestamp_lit(as_of)}
    posted_ids = transfers.select("transaction_id")
    with workspace(spark):
        bloom_matches, _ = split_by_bloom_filter(ledger, posted_ids, "transaction_id")
        candidates = materialize(bloom_matches)
        status_update = update_from(
            candidates, posted_ids, "transaction_id", assignments
        )
        audited = AuditedWrites(house, "post_pending_transfers", as_of)
        audited.change("bank_accounts", _account_balance_changes(house, movements))
        audited.change(
            "bank_transactions",
            status_update.changes,
            partial(rewrite, nearby=candidates),
        )
        house.publish(audited.writes())
    return accounts.join(_net_movements(movements), "account_id", "left").select(
        "account_id",
        coalesce_zero("legs", "bigint").alias("legs"),
        col("balance").cast(MONEY).alias("old_balance"),
        (col("balance") + coalesce_zero("delta")).cast(TOTAL).alias("new_balance"),
    )


def _net_movements(movements: DataFrame) -> DataFrame:
    aggregations = count("*").alias("legs"), F.sum("delta").alias("delta")
    return movements.groupBy("account_id").agg(*aggregations)


def _account_balance_changes(house: Warehouse, movements: DataFrame) -> DataFrame:
    assignments = {"balance": expr("balance + delta")}
    accounts, _ = split_by_bloom_filter(
        house.read("bank_accounts"), movements, "account_id"
    )
    return update_from(
        accounts, _net_movements(movements), "account_id", assignments
    ).changes


def _priced_pending_transfers(house: Warehouse, as_of: datetime) -> DataFrame:
    account_currencies = house.read("bank_accounts").select("account_id", "currency")
    pending_transfers = (
        house.read("bank_transactions")
        .filter("type = 'transfer' AND status = 'pending'")
        .join(
            account_currencies.toDF("from_account_id", "from_currency"),
            "from_account_id",
        )
        .join(account_currencies.toDF("to_account_id", "to_currency"), "to_account_id")
    )
    amount = col("amount")
    return (
        with_quotes(pending_transfers, house, as_of)
        .select(
            "transaction_id",
            "from_account_id",
            "to_account_id",
            round_posting_amount(-amount * rate_to(col("from_currency"))).alias(
                "debit"
            ),
            round_posting_amount(amount * rate_to(col("to_currency"))).alias("credit"),
        )
        .dropna(subset=["debit", "credit"])
    )
