"""Approximate ledger statistics from mergeable sketches, scanning once and shuffling only those."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from tallyhouse.functions.dates import start_of_month
from tallyhouse.functions.money import MONEY
from tallyhouse.plans.bank.ledger import completed
from tallyhouse.sources.warehouse import Warehouse

# 2**15 HyperLogLog registers give a standard error below 0.6 percent.
DISTINCT_SKETCH_BITS = 15
# Items per KLL sketch level; bounds the quantile rank error at about 0.02 percent.
QUANTILE_SKETCH_SIZE = 16_384
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def approx_active_accounts(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Estimate distinct sending and receiving accounts per month and transaction type.

    The counts are almost always within two percent, which is enough for trend analysis and avoids
    shuffling every account id.
    """
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(account_col, DISTINCT_SKETCH_BITS)).alias(
            name
        )
        for name, account_col in (
            ("senders", "from_account_id"),
            ("receivers", "to_account_id"),
        )
    ]
    return (
        completed(Warehouse(spark, source, store))
        .filter("created_at IS NOT NULL")
        .groupBy(start_of_month("created_at").alias("month"), "type")
        .agg(count("*").alias("tx_count"), *estimates)
    )


def approx_amount_quantiles(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Estimate transaction amount quantiles to help calibrate thresholds.

    Amounts are in KZT, grouped by type and currency. The sketch stores integer cents, so every
    estimate is an amount that occurs in the data.
    """
    cents = (col("amount_kzt") * 100).cast("bigint")
    quantiles = [
        (kll_sketch_get_quantile_bigint("sketch", lit(rank)) * lit(Decimal("0.01")))
        .cast(MONEY)
        .alias(name)
        for name, rank in QUANTILES.items()
    ]
    return (
        completed(Warehouse(spark, source, store))
        .filter("amount_kzt IS NOT NULL")
        .groupBy("type", "currency")
        .agg(
            count("*").alias("tx_count"),
            kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("type", "currency", "tx_count", *quantiles)
    )
