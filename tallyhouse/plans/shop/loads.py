"""Validate the four shop tables against their constraints and load them together."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from tallyhouse.operators.constraints import (
    ForeignKey,
    Rule,
    with_first_violation,
    allowed_values_check,
    positive_check,
    primary_key,
    required,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.scratch import materialize
from tallyhouse.sources.schemas import primary_key_of
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Replace

# Open, partly shipped and fulfilled.
ORDER_STATUSES = ("O", "P", "F")


def load_shop_orders(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Load customers, products, orders and line items, and count each table's rows by outcome.

    Parent tables are validated first, so rejections cascade to child rows.
    Valid rows are written to ``shop_<table>`` and rejected rows to ``shop_<table>_quarantine``.
    """
    warehouse = Warehouse(spark, source, store)
    validated: dict[str, DataFrame] = {}

    def validate_table(table: str, rules: Sequence[Rule]) -> DataFrame:
        return with_first_violation(warehouse.read(table), rules)

    def build_foreign_key(parent_table: str, column: str) -> ForeignKey:
        valid_keys = (
            validated[parent_table]
            .filter("sqlstate IS NULL")
            .select(primary_key_of(parent_table))
        )
        return ForeignKey(f"{parent_table}_accepted", column, valid_keys)

    validated["customer"] = validate_table("customer", required("c_name"))
    product_rules = [
        *required("p_name", "p_retailprice"),
        positive_check("p_retailprice"),
    ]
    validated["part"] = validate_table("part", product_rules)
    order_rules = [
        *required("o_custkey", "o_totalprice"),
        allowed_values_check("o_orderstatus", ORDER_STATUSES),
        build_foreign_key("customer", "o_custkey"),
    ]
    validated["orders"] = materialize(validate_table("orders", order_rules))
    # Line items have no ordering to break ties, so all rows with a duplicate key are rejected.
    line_rules = [
        *primary_key("l_orderkey", "l_linenumber"),
        *required("l_quantity", "l_extendedprice"),
        positive_check("l_quantity"),
        build_foreign_key("orders", "l_orderkey"),
        build_foreign_key("part", "l_partkey"),
    ]
    validated["lineitem"] = materialize(validate_table("lineitem", line_rules))

    writes = {}
    for table, df in validated.items():
        writes[f"shop_{table}"] = Replace(
            df.filter("sqlstate IS NULL").drop("rule", "sqlstate")
        )
        writes[f"shop_{table}_quarantine"] = Replace(df.filter("sqlstate IS NOT NULL"))
    warehouse.publish(writes)

    outcome = coalesce("sqlstate", lit("accepted")).alias("outcome")
    outcomes = union_all(
        df.select(lit(table).alias("table_name"), outcome)
        for table, df in validated.items()
    )
    return outcomes.groupBy("table_name", "outcome").agg(count("*").alias("row_count"))
