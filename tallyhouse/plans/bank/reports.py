"""Recurring bank reports on balances, daily transaction volume and salaries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_first,
    explode,
    lag,
    lit,
    sequence,
    to_date,
    when,
)

from tallyhouse.functions.dates import DEFAULT_AS_OF, start_of_month
from tallyhouse.functions.money import (
    TOTAL,
    safe_divide,
    mean,
    coalesce_zero,
    percent_change,
    round_to_cents,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import rank_rows
from tallyhouse.plans.bank.ledger import completed, spent_today
from tallyhouse.plans.bank.rates import rate_to, required_rate_to, with_quotes
from tallyhouse.plans.bank.tables import HOME_CURRENCY, TRANSACTION_TYPES
from tallyhouse.scratch import materialize
from tallyhouse.sources.views import publish_view, refresh_report
from tallyhouse.sources.warehouse import Warehouse


def customer_balance_summary(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish a view of active account balances in KZT, with customer details.

    Each row includes the customer's total balance, overall rank and daily limit utilisation.
    """
    house = Warehouse(spark, source, store)
    return publish_view(house, "customer_balance_summary", ranked_balances, as_of=as_of)


def ranked_balances(
    house: Warehouse, as_of: datetime, require_rates: bool = True
) -> DataFrame:
    """Return active account balances in KZT, ranked by the customer's total balance.

    Totals are rounded once, after summing. The rank counts account rows, so if the top customer
    has three accounts, the next rank is 4. A missing rate to KZT fails the job, or yields a null
    KZT balance if ``require_rates`` is false.
    """
    active_accounts = house.read_declared("bank_accounts").filter("is_active")
    rate = required_rate_to(HOME_CURRENCY) if require_rates else rate_to(HOME_CURRENCY)
    balances = with_quotes(active_accounts, house, as_of).withColumn(
        "exact_kzt", col("balance") * rate
    )
    totals = materialize(
        balances.groupBy("customer_id").agg(
            F.sum("exact_kzt").alias("exact_total"), count("*").alias("accounts")
        )
    )
    ranked_customers = (
        rank_rows(
            totals, [], -col("exact_total"), "balance_rank", weight=col("accounts")
        )
        .join(house.read("bank_customers"), "customer_id")
        .join(spent_today(house, as_of), "customer_id", "left")
    )
    limit_used_pct = safe_divide(
        coalesce_zero("spent_kzt") * 100, col("daily_limit_kzt"), places=2
    )
    return lookup_join(balances, ranked_customers, "customer_id", "inner").select(
        "customer_id",
        "iin",
        "full_name",
        "email",
        "account_id",
        "account_number",
        "currency",
        "balance",
        round_to_cents(col("exact_kzt")).alias("balance_kzt"),
        round_to_cents(col("exact_total")).alias("total_balance_kzt"),
        "daily_limit_kzt",
        limit_used_pct.alias("daily_limit_util_pct"),
        "balance_rank",
    )


def daily_transaction_report(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Publish the daily count, volume and average amount of completed transactions."""
    return publish_view(
        Warehouse(spark, source, store), "daily_transaction_report", daily_volumes
    )


def daily_volumes(house: Warehouse) -> DataFrame:
    """Aggregate completed transactions by day and type, newest first.

    The window is not partitioned by type, so the lagged value comes from the preceding row
    regardless of its day or type. See ``daily_trend_by_type`` for true day-over-day changes.
    """
    volume = col("total_volume_kzt")
    # An unpartitioned window is safe here: it has one row per day and type at any ledger size.
    window = Window.orderBy(asc_nulls_last("tx_date"), "type")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        completed(house)
        .groupBy(to_date("created_at").alias("tx_date"), "type")
        .agg(
            count("*").alias("tx_count"),
            F.sum("amount_kzt").cast(TOTAL).alias("total_volume_kzt"),
            mean("amount_kzt").alias("avg_amount_kzt"),
        )
        .withColumns(
            {
                "running_total_kzt": F.sum(volume).over(cumulative_window),
                "prev_day_total_kzt": lag(volume).over(window),
            }
        )
        .withColumn(
            "day_over_day_pct", percent_change(volume, col("prev_day_total_kzt"))
        )
        .orderBy(desc_nulls_first("tx_date"), "type")
    )


def daily_trend_by_type(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return a gap-filled daily time series for each transaction type.

    Days without transactions are zero-filled, so changes are relative to the previous calendar day.
    """
    daily_totals = materialize(
        completed(Warehouse(spark, source, store))
        .filter("created_at IS NOT NULL")
        .groupBy(to_date("created_at").alias("tx_date"), "type")
        .agg(count("*").alias("tx_count"), F.sum("amount_kzt").alias("total_kzt"))
    )
    date_spine = (
        daily_totals.agg(sequence(F.min("tx_date"), F.max("tx_date")).alias("days"))
        .select(explode("days").alias("tx_date"))
        .withColumn("type", explode(lit(list(TRANSACTION_TYPES))))
    )
    volume = coalesce_zero("total_kzt")
    type_window = Window.partitionBy("type").orderBy("tx_date")
    return date_spine.join(daily_totals, ["tx_date", "type"], "left").select(
        "tx_date",
        "type",
        coalesce_zero("tx_count", "bigint").alias("tx_count"),
        volume.alias("total_kzt"),
        F.sum(volume).over(type_window).alias("running_total_kzt"),
        percent_change(volume, lag(volume).over(type_window)).alias("day_over_day_pct"),
    )


def refresh_salary_summary(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Refresh the stored monthly salary summary so payroll reports can avoid a ledger scan."""
    house = Warehouse(spark, source, store)
    return refresh_report(house, "salary_summary", monthly_salaries(house))


def monthly_salaries(house: Warehouse) -> DataFrame:
    """Aggregate salaries by completion month, keeping the null month and months with no salary."""
    is_salary = col("type") == "salary"
    return (
        house.read("bank_transactions")
        .groupBy(start_of_month("completed_at").alias("month"))
        .agg(
            count_if(is_salary).alias("salary_count"),
            F.sum(when(is_salary, col("amount_kzt")))
            .cast(TOTAL)
            .alias("total_salary_kzt"),
        )
    )
