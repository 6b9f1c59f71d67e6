"""Slowly changing dimension (SCD Type 2) history of customer status and daily limit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered import RunningAggregates, with_running_aggregates
from tallyhouse.operators.replay import replay
from tallyhouse.plans.bank.loads import CUSTOMER_FIELDS
from tallyhouse.plans.bank.row_writes import decode_writes
from tallyhouse.plans.feeds import read_requested_changes
from tallyhouse.scratch import materialize_and_count, workspace
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Append, Write

TRACKED_COLUMNS = ("status", "daily_limit_kzt")

_VERSIONS = "customer_history"
_CHANGES = "customer_history_changes"


def customer_history(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of customer status and limit for point-in-time queries.

    The history starts from the source snapshot and does not modify the customer table. A version
    closes when either value changes or the customer is deleted. A change's effective time is the
    running maximum of the customer's change timestamps, so periods never overlap despite clock skew.
    Incremental runs write only customers with unprocessed changes, however late those arrive.
    """
    warehouse = Warehouse(spark, source, store)
    with workspace(spark):
        warehouse.publish(_extension(warehouse))
    return warehouse.read(_VERSIONS)


def _extension(warehouse: Warehouse) -> dict[str, Write]:
    snapshot = warehouse.read_source("bank_customers")
    feed = read_requested_changes(warehouse, "bank_customers")
    if not warehouse.stores(_VERSIONS):
        changes = decode_writes(feed, "bank_customers", CUSTOMER_FIELDS)
        return {
            _VERSIONS: Append(_versions(snapshot, changes)),
            _CHANGES: Append(changes),
        }

    processed = warehouse.read(_CHANGES)
    unprocessed = feed.join(processed, "change_id", "left_anti")
    new_changes = decode_writes(unprocessed, "bank_customers", CUSTOMER_FIELDS)
    initial_versions = warehouse.read(_VERSIONS).filter("from_change_id IS NULL")
    new_customer_ids = snapshot.join(
        initial_versions, "customer_id", "left_anti"
    ).select("customer_id")
    affected_ids, count = materialize_and_count(
        new_customer_ids.union(new_changes.select("record_id")).distinct()
    )
    if not count:
        return {}
    changes = processed.join(
        affected_ids.toDF("record_id"), "record_id", "left_semi"
    ).unionByName(new_changes)
    versions = _versions(
        snapshot.join(affected_ids, "customer_id", "left_semi"), changes
    )
    return {
        _VERSIONS: Append(versions, withdrawn=affected_ids),
        _CHANGES: Append(new_changes),
    }


def _versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    old, new = (
        struct(*[f"{side}.{name}" for name in TRACKED_COLUMNS])
        for side in ("old", "new")
    )
    action = col("action")
    version = col("version")
    has_changed = (action != "UPDATE") | (old != new)
    applied = replay(snapshot, changes, "customer_id").verdicts.filter("reason IS NULL")
    events = applied.select(
        col("record_id").alias("customer_id"),
        "change_id",
        "changed_at",
        new.alias("values"),
        (has_changed & (action != "DELETE")).alias("opens"),
        (has_changed & (action != "INSERT")).alias("closes"),
    )
    values = struct(*TRACKED_COLUMNS).alias("values")
    initial_events = snapshot.select("customer_id", values, lit(True).alias("opens"))
    running_aggs = RunningAggregates(
        {"version": col("opens").cast("int")}, highest={"time": col("changed_at")}
    )
    events = with_running_aggregates(
        union_all([events, initial_events]),
        ["customer_id"],
        ["change_id"],
        running_aggs,
    )

    def aggregate_boundary(condition: Column) -> Column:
        effective_time = greatest("time", "changed_at").alias("time")
        return F.max(when(condition, struct("change_id", effective_time)))

    # An event can close the previous version, open the next, or both.
    boundary_flags = array(when(col("closes"), False), when(col("opens"), True))
    is_start = col("begins")
    return (
        events.withColumn("begins", explode(array_compact(boundary_flags)))
        .groupBy("customer_id", (version + is_start.cast("int")).alias("version"))
        .agg(
            F.max(when(is_start, col("values"))).alias("values"),
            aggregate_boundary(is_start).alias("start"),
            aggregate_boundary(~is_start).alias("end"),
        )
        .select(
            "customer_id",
            version,
            "values.*",
            col("start.change_id").alias("from_change_id"),
            col("end.change_id").alias("to_change_id"),
            col("start.time").alias("valid_from"),
            col("end.time").alias("valid_to"),
            isnull("end").alias("is_current"),
        )
    )
