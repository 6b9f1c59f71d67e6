"""Salary regression model that provides a baseline for checking outliers and missing values."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    exp,
    lit,
    log,
    when,
)

from tallyhouse.functions.dates import DEFAULT_AS_OF, to_business_date
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.warehouse import Warehouse

HOLD_OUT_EVERY = 5
PLAUSIBLE_AGES = (16, 80)
PLAUSIBLE_SERVICE_YEARS = (-1, 65)
# Shrink each department's premium toward zero, as if it had this many extra zero-residual rows.
PRIOR_SAMPLE_SIZE = 3


def predict_salaries(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict each employee's salary from age, tenure and department.

    Regresses log salary on age and tenure, then adds each department's smoothed mean residual as a
    premium. Every fifth id is held out of both steps for evaluation.
    """
    is_holdout = col("emp_id") % HOLD_OUT_EVERY == 0
    log_salary = when(~is_holdout & (col("salary") > 0), log("salary"))
    warehouse = Warehouse(spark, source, store)
    employees = warehouse.read_declared("employees").withColumn("label", log_salary)
    train_df = employees.filter("label IS NOT NULL")

    tenure = datediff(lit(to_business_date(as_of)), "hire_date") / 365.25
    features = [
        *_polynomial_features(col("age"), *PLAUSIBLE_AGES),
        *_polynomial_features(tenure, *PLAUSIBLE_SERVICE_YEARS),
    ]
    log_prediction = _fit(train_df, features)
    premiums = train_df.groupBy("department").agg(
        (F.sum(col("label") - log_prediction) / (count("*") + PRIOR_SAMPLE_SIZE)).alias(
            "premium"
        )
    )
    return lookup_join(employees, premiums, "department").select(
        "emp_id",
        is_holdout.alias("held_out"),
        "salary",
        exp(log_prediction + coalesce("premium", lit(0.0))).alias("predicted_salary"),
    )


def _polynomial_features(value: Column, min_value: int, max_value: int) -> list[Column]:
    """Return the min-max scaled value, its square, and a null or out-of-range indicator."""
    is_valid = value.between(min_value, max_value).eqNullSafe(True)
    scaled = when(is_valid, (value - min_value) / (max_value - min_value)).otherwise(
        0.0
    )
    return [scaled, scaled * scaled, (~is_valid).cast("double")]


def _fit(train_df: DataFrame, features: list[Column]) -> Column:
    """Fit the model in one pass (normal equations) and return predicted log salary as a Column."""
    if train_df.isEmpty():
        return lit(0.0)
    assembled_df = train_df.select(
        "label", array_to_vector(array(*features)).alias("features")
    )
    model = LinearRegression(solver="normal", regParam=1e-4).fit(assembled_df)
    weighted = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(weighted, lit(model.intercept))
