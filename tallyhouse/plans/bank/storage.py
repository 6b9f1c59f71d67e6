"""Write and query copies of the bank tables, each optimised for one access pattern."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower

from tallyhouse.functions.dates import DEFAULT_AS_OF, timestamp_lit, start_of_month
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import workspace
from tallyhouse.sources.buckets import with_salted_keys, save_bucketed, salted_key
from tallyhouse.sources.layouts import cluster_by_keys
from tallyhouse.sources.views import refresh_report
from tallyhouse.sources.warehouse import Warehouse

BUCKETED_LEDGER = "bucketed_transactions"
BUCKETED_ACCOUNTS = "bucketed_accounts"


def store_ledger_by_account(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Store the ledger clustered by source account and time, and return per-account statistics.

    The last column counts transactions in the ``as_of`` month and is named after that month.
    """
    house = Warehouse(spark, source, store)
    ledger = house.read("bank_transactions")
    clustered = cluster_by_keys(
        ledger, "from_account_id", "created_at", "transaction_id"
    )
    is_current_month = start_of_month("created_at") == start_of_month(
        timestamp_lit(as_of)
    )
    return (
        refresh_report(house, "ledger_by_account", clustered)
        .groupBy("from_account_id")
        .agg(
            count("*").alias("tx_count"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count_if(is_current_month).alias(f"{as_of:%B}_count".lower()),
        )
    )


def sent_between(
    house: Warehouse, account_id: str, start: datetime, end: datetime
) -> DataFrame:
    """Return an account's outgoing transactions in the half-open interval ``[start, end)``."""
    outgoing = house.read("ledger_by_account").filter(
        col("from_account_id") == account_id
    )
    created_at = col("created_at")
    return outgoing.filter(
        (created_at >= timestamp_lit(start)) & (created_at < timestamp_lit(end))
    )


def store_for_account_joins(
    spark: SparkSession, source: str, store: str | None = None, buckets: int = 0
) -> DataFrame:
    """Store the ledger and accounts co-bucketed by account, and return outgoing totals per account.

    Join ``bucketed_transactions`` and ``bucketed_accounts`` on the salted key ``share``. A skewed
    account has one row per salt; filter on ``part = 0`` to deduplicate. If ``buckets`` is not set,
    the bucket count is derived from the ledger size.
    """
    house = Warehouse(spark, source, store)
    with workspace(spark):
        accounts = house.read("bank_accounts")
        ledger = house.read("bank_transactions")
        *salted_tables, buckets = with_salted_keys(
            accounts, ledger, "from_account_id", "transaction_id", buckets
        )
        named_tables = zip((BUCKETED_ACCOUNTS, BUCKETED_LEDGER), salted_tables)
        house.publish(
            {name: save_bucketed(house, name, df, buckets) for name, df in named_tables}
        )
    sent_totals = (
        house.read(BUCKETED_LEDGER)
        .filter("status = 'completed'")
        .groupBy("share")
        .agg(count("*").alias("sent_count"), total("amount_kzt").alias("sent_kzt"))
    )
    return (
        house.read(BUCKETED_ACCOUNTS)
        .join(sent_totals, "share")
        .groupBy("account_id", "account_number", "currency")
        .agg(
            F.sum("sent_count").alias("sent_count"), total("sent_kzt").alias("sent_kzt")
        )
    )


def sent_from(house: Warehouse, account_id: str) -> DataFrame:
    """Return an account's outgoing transactions, using bucket pruning to limit the scan."""
    account = house.read(BUCKETED_ACCOUNTS).filter(
        col("share") == salted_key(account_id, 0)
    )
    [num_salts] = account.select("parts").first() or [1]
    salted_keys = [salted_key(account_id, salt) for salt in range(num_salts)]
    return house.read(BUCKETED_LEDGER).filter(col("share").isin(salted_keys))


def store_customers_by_email(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Store customers clustered by lowercase email, and return each with its email match count."""
    house = Warehouse(spark, source, store)
    customers = house.read("bank_customers").withColumn("email_key", lower("email"))
    clustered = cluster_by_keys(customers, "email_key", "customer_id")
    stored = refresh_report(house, "customers_by_email", clustered)
    return lookup_join(stored, stored.groupBy("email_key").count(), "email_key").select(
        "customer_id",
        "email",
        "email_key",
        coalesce_zero("count", "bigint").alias("matches"),
    )


def customers_with_email(house: Warehouse, email: str) -> DataFrame:
    """Look up customers by email address (case-insensitive)."""
    return house.read("customers_by_email").filter(
        col("email_key") == lower(lit(email))
    )


def store_active_accounts(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Store a narrow projection of active accounts for balance lookups by customer."""
    house = Warehouse(spark, source, store)
    accounts = (
        house.read_declared("bank_accounts")
        .filter("is_active")
        .select("customer_id", "account_id", "account_number", "balance")
    )
    return refresh_report(
        house, "active_accounts", cluster_by_keys(accounts, "customer_id", "account_id")
    )


def active_balances(house: Warehouse, customer_id: str) -> DataFrame:
    return house.read("active_accounts").filter(col("customer_id") == customer_id)
