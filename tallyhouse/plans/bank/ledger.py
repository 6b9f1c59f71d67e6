"""Ledger queries for account turnover, customer outflow and account statements."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    desc_nulls_first,
    explode,
    isnull,
    lit,
    stack,
    to_date,
)

from tallyhouse.functions.dates import DEFAULT_AS_OF, to_business_date, is_on_day
from tallyhouse.functions.money import MONEY, TOTAL, coalesce_zero, total
from tallyhouse.operators.ordered import (
    RunningAggregates,
    with_running_aggregates,
    top_per_key,
)
from tallyhouse.sources.warehouse import Warehouse


def completed(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("bank_transactions").filter("status = 'completed'")


def completed_today(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return today's completed transactions, pruning partitions if the ledger is partitioned by day."""
    today = to_business_date(as_of)
    is_partitioned = warehouse.day_column("bank_transactions") == "created_at"
    ledger = warehouse.read(
        "bank_transactions", {str(today)} if is_partitioned else None
    )
    return ledger.filter("status = 'completed'").filter(is_on_day("created_at", today))


def join_account_owner(
    df: DataFrame, warehouse: Warehouse, account_column: str = "from_account_id"
) -> DataFrame:
    """Join on ``account_column`` to add the owner's ``customer_id``, dropping unmatched rows."""
    owners = warehouse.read("bank_accounts").select(
        col("account_id").alias(account_column), "customer_id"
    )
    return df.join(owners, account_column)


def spent_today(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return ``spent_kzt``, each customer's daily limit usage across all their accounts."""
    by_account = (
        completed_today(warehouse, as_of)
        .groupBy("from_account_id")
        .agg(F.sum("amount_kzt").alias("spent_kzt"))
    )
    return (
        join_account_owner(by_account, warehouse)
        .groupBy("customer_id")
        .agg(total("spent_kzt").alias("spent_kzt"))
    )


def turnover_today(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return ``tx_count`` and ``turnover_kzt`` for each account that sent or received money today."""
    account_ids = array_distinct(array("from_account_id", "to_account_id"))
    return (
        completed_today(warehouse, as_of)
        .select(explode(account_ids).alias("account_id"), "amount_kzt")
        .groupBy("account_id")
        .agg(F.count("*").alias("tx_count"), F.sum("amount_kzt").alias("turnover_kzt"))
    )


def account_turnover(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute today's combined incoming and outgoing turnover for every account.

    Only completed transactions are included, and a transfer to the same account is counted once.
    """
    warehouse = Warehouse(spark, source, store)
    return (
        warehouse.read("bank_accounts")
        .join(turnover_today(warehouse, as_of), "account_id", "left")
        .select(
            "account_id",
            coalesce_zero("tx_count", "bigint").alias("tx_count"),
            coalesce_zero("turnover_kzt").alias("turnover_kzt"),
        )
    )


def customer_daily_outflow(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compute each customer's daily outflow and flag the days that exceed their limit.

    The limit is per customer, so it covers all their accounts, including transfers between them.
    """
    warehouse = Warehouse(spark, source, store)
    by_account = (
        completed(warehouse)
        .filter("created_at IS NOT NULL")
        .groupBy("from_account_id", to_date("created_at").alias("tx_date"))
        .agg(F.count("*").alias("tx_count"), F.sum("amount_kzt").alias("outflow_kzt"))
    )
    over_limit = (col("outflow_kzt") > col("daily_limit_kzt")).eqNullSafe(True)
    return (
        join_account_owner(by_account, warehouse)
        .groupBy("customer_id", "tx_date")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            total("outflow_kzt").alias("outflow_kzt"),
        )
        .join(warehouse.read("bank_customers"), "customer_id", "left")
        .select(
            "customer_id",
            "tx_date",
            "tx_count",
            "outflow_kzt",
            over_limit.alias("over_limit"),
        )
    )


def latest_transactions(
    spark: SparkSession, source: str, store: str | None = None, count: int = 5
) -> DataFrame:
    """Return the latest ``count`` outgoing transactions for each account in one pass.

    All statuses are included. Rows with a null timestamp are treated as the newest.
    """
    ledger = Warehouse(spark, source, store).read("bank_transactions")
    newest_first = [desc_nulls_first("created_at"), asc("transaction_id")]
    outgoing = ledger.filter("from_account_id IS NOT NULL")
    return top_per_key(
        outgoing, ["from_account_id"], newest_first, count, "recency"
    ).select(
        "from_account_id",
        "recency",
        "transaction_id",
        "created_at",
        "amount_kzt",
        "status",
    )


def account_statements(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Build numbered statement lines from the ledger, with a running total per account.

    A completed transaction yields a debit line for its source and a credit line for its destination.
    The total is the net flow in KZT since the start of the ledger, not a balance.
    """
    amount = coalesce_zero("amount_kzt", MONEY)
    entries = stack(
        lit(2),
        *(col("from_account_id"), lit("debit"), -amount),
        *(col("to_account_id"), lit("credit"), amount),
    )
    warehouse = Warehouse(spark, source, store)
    # This upper bound comes from Parquet footers; an exact line count would require a scan.
    max_lines = 2 * warehouse.read("bank_transactions").count()
    lines = (
        completed(warehouse)
        .select(
            "transaction_id",
            "created_at",
            entries.alias("account_id", "side", "signed_kzt"),
        )
        .filter("account_id IS NOT NULL")
    )
    order_by = [
        isnull("created_at"),
        "created_at",
        "transaction_id",
        col("side") == "credit",
    ]
    sums = {"lines_before": lit(1), "flow_before": col("signed_kzt")}
    return with_running_aggregates(
        lines, ["account_id"], order_by, RunningAggregates(sums), size=max_lines
    ).select(
        "account_id",
        (col("lines_before") + 1).alias("line_no"),
        "transaction_id",
        "side",
        "signed_kzt",
        (col("flow_before") + col("signed_kzt")).cast(TOTAL).alias("running_kzt"),
    )
