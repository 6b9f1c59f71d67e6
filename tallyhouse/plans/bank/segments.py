"""Customer segmentation based on transaction activity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    greatest,
    lit,
    log1p,
    stack,
    stddev_pop,
    when,
)

from tallyhouse.functions.money import TOTAL, coalesce_zero
from tallyhouse.plans.bank.ledger import completed, join_account_owner
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse

_METRIC_TYPES = {
    "sent_count": "bigint",
    "sent_kzt": TOTAL,
    "received_count": "bigint",
    "received_kzt": TOTAL,
}


def segment_customers(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    segments: int = 5,
    starts: int = 3,
) -> DataFrame:
    """Cluster customers by the count and volume of transactions sent and received.

    The metrics span orders of magnitude, so they are log-transformed and standardised. K-means can
    converge to a local optimum, so it runs with ``starts`` seeds and the lowest-cost model is used.
    """
    activity = materialize(_customer_activity(Warehouse(spark, source, store)))
    features = _standardised_features(activity)
    if not features:
        return activity.withColumn("segment", lit(0))
    training_data = activity.withColumn("features", array_to_vector(array(*features)))

    def fit_model(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
        )
        return kmeans.fit(training_data)

    models = run_concurrently(spark, fit_model, range(starts)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_data).drop("features")


def _customer_activity(house: Warehouse) -> DataFrame:
    legs = stack(lit(2), "from_account_id", lit(True), "to_account_id", lit(False))
    is_sent = col("sent")
    amount = col("amount_kzt")
    account_metrics = (
        completed(house)
        .select(amount, legs.alias("account_id", "sent"))
        .groupBy("account_id")
        .agg(
            count_if(is_sent).alias("sent_count"),
            F.sum(when(is_sent, amount)).alias("sent_kzt"),
            count_if(~is_sent).alias("received_count"),
            F.sum(when(~is_sent, amount)).alias("received_kzt"),
        )
    )
    customer_metrics = (
        join_account_owner(account_metrics, house, "account_id")
        .groupBy("customer_id")
        .agg(*[F.sum(name).alias(name) for name in _METRIC_TYPES])
    )
    metric_columns = [
        coalesce_zero(name, data_type).alias(name)
        for name, data_type in _METRIC_TYPES.items()
    ]
    all_customers = house.read("bank_customers").join(
        customer_metrics, "customer_id", "left"
    )
    return all_customers.select("customer_id", *metric_columns)


def _standardised_features(activity: DataFrame) -> list[Column]:
    """Return z-scores of the log-transformed metrics, dropping any with zero variance."""
    log_metrics = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _METRIC_TYPES
    ]
    stats = activity.agg(
        *[array(avg(metric), stddev_pop(metric)) for metric in log_metrics]
    ).first()
    return [
        (metric - mean) / stddev
        for metric, (mean, stddev) in zip(log_metrics, stats)
        if stddev
    ]
