"""Currency conversion for explicitly quoted pairs. Inverse and cross rates are not derived."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    map_from_entries,
    min_by,
    raise_error,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from tallyhouse.functions.dates import DEFAULT_AS_OF, timestamp_lit
from tallyhouse.functions.money import RATE, TOTAL, round_to_cents
from tallyhouse.operators.joins import lookup_join, tiled_join
from tallyhouse.operators.temporal import join_as_of
from tallyhouse.plans.bank.tables import HOME_CURRENCY
from tallyhouse.sources.warehouse import Warehouse


def current_rates(house: Warehouse, as_of: datetime) -> DataFrame:
    """Return one exchange rate per currency pair for pricing transactions at ``as_of``.

    Among quotes that are open-ended or valid at that time, select the latest ``valid_from``,
    breaking ties by lowest ID. An open-ended quote applies on entry, even before ``valid_from``.
    """
    is_applicable = col("valid_to").isNull() | timestamp_lit(as_of).between(
        col("valid_from"), col("valid_to")
    )
    precedence = struct(-unix_micros("valid_from"), "rate_id")
    return (
        house.read("exchange_rates")
        .filter(is_applicable)
        .groupBy("from_currency", "to_currency")
        .agg(min_by("rate", precedence).alias("rate"))
    )


def with_quotes(df: DataFrame, house: Warehouse, as_of: datetime) -> DataFrame:
    """Add a ``quotes`` map of current rates from each row's ``currency``, used by ``rate_to``."""
    quotes = (
        current_rates(house, as_of)
        .groupBy(col("from_currency").alias("currency"))
        .agg(
            map_from_entries(collect_list(struct("to_currency", "rate"))).alias(
                "quotes"
            )
        )
    )
    return lookup_join(df, quotes, "currency")


def rate_to(target: Column | str) -> Column:
    """Look up the rate to ``target`` in ``quotes``: 1 for the same currency, null if missing."""
    target = lit(target)
    quoted_rate = try_element_at("quotes", target)
    return when(col("currency") == target, 1).otherwise(quoted_rate).cast(RATE)


def required_rate_to(target: str) -> Column:
    """Like ``rate_to``, but raise an error if the quote is missing."""
    error_message = concat(
        lit("No exchange rate from "), "currency", lit(f" to {target}")
    )
    return coalesce(rate_to(target), raise_error(error_message))


def revalue_transactions(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Reconcile posted KZT amounts against the rate at transaction time to detect mispricing.

    Unlike ``current_rates``, this never uses a quote before its ``valid_from``. Transactions
    without a valid quote get nulls.
    """
    house = Warehouse(spark, source, store)
    rate_history = (
        house.read("exchange_rates")
        .filter(col("to_currency") == HOME_CURRENCY)
        .withColumnRenamed("from_currency", "currency")
    )
    transactions_with_rate = join_as_of(
        house.read("bank_transactions"),
        rate_history,
        "currency",
        "created_at",
        "rate",
        "rate_id",
    )
    rate = when(col("currency") == HOME_CURRENCY, 1).otherwise(col("rate")).cast(RATE)
    revalued_kzt = round_to_cents(col("amount") * rate)
    return transactions_with_rate.select(
        "transaction_id",
        rate.alias("rate"),
        revalued_kzt.alias("revalued_kzt"),
        (revalued_kzt - col("amount_kzt")).cast(TOTAL).alias("difference_kzt"),
    )


def own_account_routes(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the exchange rate for each transfer route between a customer's active accounts.

    Routes without a quote are kept with a null rate, indicating that the transfer would fail.
    """
    house = Warehouse(spark, source, store)
    active_accounts = house.read("bank_accounts").filter("is_active")
    account_currencies = active_accounts.select("customer_id", "account_id", "currency")
    routes = tiled_join(
        account_currencies.toDF("customer_id", "from_account_id", "currency"),
        account_currencies.toDF("customer_id", "to_account_id", "to_currency"),
        "customer_id",
    ).filter("from_account_id != to_account_id")
    return with_quotes(routes, house, as_of).select(
        "customer_id",
        "from_account_id",
        "to_account_id",
        rate_to(col("to_currency")).alias("rate"),
    )
