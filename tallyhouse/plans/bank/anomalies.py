"""Anomaly scoring of transactions against the sending account's history.

Each feature gets a *surprise* score: a negative log-likelihood, near 0 for typical values. Account
statistics are leave-one-out, so an outlier cannot skew its own baseline, and are smoothed towards
a bank-wide prior for accounts with little history.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    count,
    count_if,
    get,
    greatest,
    hour,
    lit,
    log,
    log1p,
    struct,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.bank.ledger import join_account_owner
from tallyhouse.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

# Weight of the bank-wide prior, as an equivalent number of the account's own transactions.
PRIOR_WEIGHT = 3.0
# Variance floor for log amounts, so small changes to fixed payments are not flagged.
MIN_VARIANCE = 0.05
HOURS_PER_SHIFT = 4

_SHIFTS = range(24 // HOURS_PER_SHIFT)
_STAT_COLUMNS = (
    "sent",
    "sized",
    "size_sum",
    "size_squares",
    *[f"in_shift_{n}" for n in _SHIFTS],
)


def score_unusual_transactions(
    spark: SparkSession, source: str, store: str | None = None, threshold: float = 8.0
) -> DataFrame:
    """Score how far each transaction deviates from its account's usual amount, hour and payee."""
    warehouse = Warehouse(spark, source, store)
    outgoing = (
        warehouse.read("bank_transactions")
        .filter("from_account_id IS NOT NULL")
        .select(
            "transaction_id",
            "from_account_id",
            "to_account_id",
            log1p(F.abs("amount_kzt")).alias("size"),
            (hour("created_at") / HOURS_PER_SHIFT).cast("int").alias("shift"),
        )
    )
    payee_stats = materialize(_aggregate_by_payee(outgoing))
    sums = [F.sum(name).alias(name) for name in _STAT_COLUMNS]
    account_stats = payee_stats.groupBy("from_account_id").agg(
        count("*").alias("payees"), *sums
    )
    global_stats = payee_stats.agg(*sums).fillna(0).first().asDict()

    join_keys = ["from_account_id", "to_account_id"]
    payee_counts = payee_stats.select(*join_keys, F.col("sent").alias("sent_to_payee"))
    enriched = lookup_join(outgoing, payee_counts, join_keys, match_nulls=True)
    enriched = lookup_join(
        enriched,
        join_account_owner(account_stats, warehouse),
        "from_account_id",
        "inner",
    )
    score_exprs = {
        "amount": _amount_anomaly_score(global_stats),
        "hour": _hour_anomaly_score(global_stats),
        "counterparty": _counterparty_anomaly_score(),
    }
    score_cols = {name: F.col(f"{name}_surprise") for name in score_exprs}
    score = sum(score_cols.values())
    reasons = [
        struct(col.alias("by"), lit(name).alias("habit"))
        for name, col in score_cols.items()
    ]
    return enriched.withColumns(
        {
            f"{name}_surprise": coalesce(expr, lit(0.0))
            for name, expr in score_exprs.items()
        }
    ).select(
        "transaction_id",
        "from_account_id",
        "customer_id",
        *score_cols.values(),
        score.alias("score"),
        greatest(*reasons)["habit"].alias("main_reason"),
        (score >= threshold).alias("is_unusual"),
    )


def _aggregate_by_payee(outgoing: DataFrame) -> DataFrame:
    log_amount = coalesce("size", lit(0.0))
    return outgoing.groupBy("from_account_id", "to_account_id").agg(
        count("*").alias("sent"),
        count("size").alias("sized"),
        F.sum(log_amount).alias("size_sum"),
        F.sum(log_amount * log_amount).alias("size_squares"),
        *[count_if(F.col("shift") == n).alias(f"in_shift_{n}") for n in _SHIFTS],
    )


def _amount_anomaly_score(global_stats: dict) -> Column:
    """Return half the squared z-score of the log amount relative to the account's history."""
    log_amount = F.col("size")
    weight = F.col("sized") - 1 + PRIOR_WEIGHT

    def smoothed_mean(sum_col: str, current_value: Column) -> Column:
        prior = PRIOR_WEIGHT * global_stats[sum_col] / max(global_stats["sized"], 1)
        return (F.col(sum_col) - current_value + prior) / weight

    mean = smoothed_mean("size_sum", log_amount)
    variance = greatest(
        smoothed_mean("size_squares", log_amount * log_amount) - mean**2,
        lit(MIN_VARIANCE),
    )
    return (log_amount - mean) ** 2 / (2 * variance)


def _hour_anomaly_score(global_stats: dict) -> Column:
    """Return the log frequency ratio of the account's busiest time-of-day bucket to this one."""
    smoothed_total = sum(global_stats[f"in_shift_{n}"] + 1 for n in _SHIFTS)
    weights = array(
        *[
            F.col(f"in_shift_{n}")
            - (F.col("shift") == n).cast("int")
            + PRIOR_WEIGHT * (global_stats[f"in_shift_{n}"] + 1) / smoothed_total
            for n in _SHIFTS
        ]
    )
    return log(array_max(weights) / get(weights, "shift"))


def _counterparty_anomaly_score() -> Column:
    """Score a one-time payee by how rarely the account pays someone new.

    Returns null for repeat payees, which the caller treats as zero.
    """
    new_payee_rate = (F.col("payees") - 1 + PRIOR_WEIGHT) / (
        F.col("sent") - 1 + PRIOR_WEIGHT
    )
    return when(F.col("sent_to_payee") == 1, -log(new_payee_rate))
