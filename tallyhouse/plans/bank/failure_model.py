"""Transaction failure prediction from features available at creation time.

The model is a logistic regression over categorical features such as ``hour=3``. It is stored in
the ``failure_model`` table with one weight per feature value (``trait``), so it is human-readable
and can be applied in plain SQL.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exp,
    explode,
    floor,
    hour,
    isnull,
    lit,
    log10,
    map_from_arrays,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from tallyhouse.functions.dates import DEFAULT_AS_OF, to_business_date, start_of_day
from tallyhouse.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Replace

AMOUNT_BANDS_PER_DECADE = 3

_FEATURES = ("type", "currency", "amount_band", "hour", "source", "destination")
_INTERCEPT = "any"


def predict_failed_transactions(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Train on earlier months and predict failure probabilities for this month's transactions.

    The model is persisted, so ``score`` can be applied to later transactions without retraining.
    """
    warehouse = Warehouse(spark, source, store)
    ledger = warehouse.read("bank_transactions")
    month_start = start_of_day(to_business_date(as_of).replace(day=1))
    model = train(warehouse, ledger.filter(col("created_at") < month_start))
    warehouse.publish({"failure_model": Replace(model)})
    return score(warehouse, ledger.filter(col("created_at") >= month_start))


def train(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Fit the model on failed and completed transactions and return a ``weight`` per ``trait``.

    A single scan aggregates the ledger into counts per feature combination, so the solver iterates
    over those counts rather than the full ledger.
    """
    training_df = (
        _with_features(
            warehouse, transactions.filter("status IN ('failed', 'completed')")
        )
        .groupBy(*_FEATURES, (col("status") == "failed").cast("double").alias("label"))
        .count()
        .select(array(*_FEATURES).alias("traits"), "label", "count")
    )
    # Add one pseudo-observation per class so the fit is defined even if a class is missing.
    prior = warehouse.spark.range(2, numPartitions=1).select(
        lit(["notional"]), "id", lit(1)
    )
    training_df = materialize(training_df.union(prior))
    vocab_size = training_df.select(explode("traits")).distinct().count()
    encoder = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=vocab_size
    )
    encoder = encoder.fit(training_df)
    estimator = LogisticRegression(
        weightCol="count", regParam=0.005, maxIter=30, tol=1e-4
    )
    model = estimator.fit(encoder.transform(training_df))
    feature_names = lit([_INTERCEPT, *encoder.vocabulary])
    weights = lit([model.intercept, *map(float, model.coefficients)])
    entries = explode(map_from_arrays(feature_names, weights)).alias("trait", "weight")
    return warehouse.spark.range(1, numPartitions=1).select(entries)


def score(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Compute each transaction's ``failure_probability`` using the stored model."""
    entries = collect_list(struct("trait", "weight"))
    weights = warehouse.read("failure_model").agg(map_from_entries(entries)).scalar()
    log_odds = sum(
        coalesce(try_element_at("weights", feature), lit(0.0))
        for feature in (lit(_INTERCEPT), *_FEATURES)
    )
    return (
        _with_features(warehouse, transactions)
        .withColumn("weights", weights)
        .select(
            "transaction_id", (1 / (1 + exp(-log_odds))).alias("failure_probability")
        )
    )


def _with_features(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    accounts = warehouse.read("bank_accounts").select("account_id", "currency")
    features = {
        "type": col("type"),
        "currency": col("currency"),
        "amount_band": floor(log10(F.abs("amount_kzt") + 1) * AMOUNT_BANDS_PER_DECADE),
        "hour": hour("created_at"),
    }
    for side, account_col in (
        ("source", "from_account_id"),
        ("destination", "to_account_id"),
    ):
        transactions = transactions.join(
            accounts.toDF(account_col, side), account_col, "left"
        )
        features[side] = (
            when(isnull(side), "none")
            .when(col(side) == col("currency"), "same currency")
            .otherwise("converted")
        )
    return transactions.withColumns(
        {name: concat_ws("=", lit(name), value) for name, value in features.items()}
    )
