"""Graph analysis of money flows through completed transfers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    row_number,
    unix_micros,
)

from tallyhouse.functions.dates import to_microseconds
from tallyhouse.functions.money import total
from tallyhouse.operators.graphs import connected_components, breadth_first_search
from tallyhouse.operators.joins import lookup_join, natural_join
from tallyhouse.operators.temporal import time_bucket
from tallyhouse.plans.bank.fraud import LARGE_AMOUNT_KZT, is_large
from tallyhouse.plans.bank.ledger import completed
from tallyhouse.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

# Funds count as forwarded if at least 1 / FORWARDING_PARTS of them is sent on within this window.
FORWARDING_WINDOW = timedelta(hours=24)
FORWARDING_PARTS = 10


def transfer_networks(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Group accounts into connected components of the transfer graph.

    Most accounts belong to one giant component. A small component with few owners only moves money
    internally, which warrants review.
    """
    warehouse = Warehouse(spark, source, store)
    edges = _transfers_between_accounts(warehouse).select(
        "from_account_id", "to_account_id"
    )
    components = connected_components(edges).withColumnRenamed("node", "account_id")
    members = materialize(
        warehouse.read("bank_accounts")
        .join(components, "account_id", "left")
        .select(
            "account_id",
            "customer_id",
            coalesce("component", "account_id").alias("network"),
        )
    )
    networks = members.groupBy("network").agg(
        F.min("account_id").alias("network_id"),
        F.count("*").alias("network_size"),
        count_distinct("customer_id").alias("customer_count"),
    )
    return lookup_join(members, networks, "network").select(
        "account_id", "network_id", "network_size", "customer_count"
    )


def top_transfer_corridors(
    spark: SparkSession, source: str, store: str | None = None, count: int = 20
) -> DataFrame:
    """Return the top ``count`` sender-recipient customer pairs by total amount transferred.

    Each direction is a separate corridor; transfers between a customer's own accounts are excluded.
    Each task keeps only its local top N corridors, which avoids a global sort.
    """
    warehouse = Warehouse(spark, source, store)
    owners = natural_join(
        warehouse.read("bank_accounts"), warehouse.read("bank_customers")
    )
    transfers = _transfers_between_accounts(warehouse)
    group_columns = []
    for side in ("from", "to"):
        party_columns = [f"{side}_customer_id", f"{side}_name"]
        owner_lookup = owners.select("account_id", "customer_id", "full_name")
        transfers = transfers.join(
            owner_lookup.toDF(f"{side}_account_id", *party_columns),
            f"{side}_account_id",
        )
        group_columns += party_columns
    order_by = [desc("total_kzt"), "from_customer_id", "to_customer_id"]
    return (
        transfers.filter("from_customer_id != to_customer_id")
        .groupBy(group_columns)
        .agg(F.count("*").alias("tx_count"), total("amount_kzt").alias("total_kzt"))
        .orderBy(order_by)
        .limit(count)
        .select(row_number().over(Window.orderBy(order_by)).alias("position"), "*")
    )


def trace_large_transfers(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Trace large transfers downstream to find the destination of layered funds.

    A transfer extends a path if it leaves the receiving account within a day and carries at least
    a tenth of the original amount. ``hops`` is the shortest path length from the origin.
    """
    window_micros = to_microseconds(FORWARDING_WINDOW)
    created_micros = unix_micros("created_at")
    candidates = materialize(
        _transfers_between_accounts(Warehouse(spark, source, store))
        .filter(col("created_at").isNotNull())
        .filter(col("amount_kzt") > LARGE_AMOUNT_KZT // FORWARDING_PARTS)
        .select(
            "transaction_id",
            "from_account_id",
            "to_account_id",
            "amount_kzt",
            created_micros.alias("tick"),
            time_bucket(created_micros, window_micros).alias("period"),
        )
    )
    path_columns = [
        "origin_id",
        "origin_kzt",
        "transaction_id",
        "to_account_id",
        "tick",
        "period",
    ]

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        # Incoming transfers in the same time bucket have overlapping windows, so merge them.
        windows = (
            frontier.groupBy("origin_id", "origin_kzt", "to_account_id", "period")
            .agg(
                F.min("tick").alias("opens"),
                (F.max("tick") + window_micros).alias("closes"),
            )
            .withColumnRenamed("to_account_id", "from_account_id")
            .withColumn("period", explode(array("period", col("period") + 1)))
        )
        return (
            windows.join(candidates, ["from_account_id", "period"])
            .filter("tick > opens AND tick <= closes")
            .filter(col("amount_kzt") * FORWARDING_PARTS >= col("origin_kzt"))
            .select(path_columns)
        )

    origins = candidates.filter(is_large()).withColumns(
        {"origin_id": col("transaction_id"), "origin_kzt": col("amount_kzt")}
    )
    return breadth_first_search(
        origins.select(path_columns), expand_frontier, ["origin_id", "transaction_id"]
    ).select("origin_id", "transaction_id", "hops", "to_account_id")


def _transfers_between_accounts(warehouse: Warehouse) -> DataFrame:
    return completed(warehouse).filter(
        "type = 'transfer' AND from_account_id != to_account_id"
    )
