"""Bank audit log: audited table writes, log replay and search over changed values.

Every entry records its ``job``. Entries are ordered by ``publication``, then by ``change_id``
with nulls last.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_user,
    from_json,
    isnull,
    lit,
    max_by,
    struct,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import timestamp_lit
from tallyhouse.functions.documents import json_contains, to_json_text, with_json_object
from tallyhouse.functions.ids import name_based_uuid
from tallyhouse.functions.text import explode_condition_labels
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.mutations import complete, inserted
from tallyhouse.scratch import materialize_and_count
from tallyhouse.sources.layouts import rewrite
from tallyhouse.sources.schemas import primary_key_of, stored_schema_of
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Append, Write

AUDIT_LOG = "audit_log"
AUDIT_COLUMNS = """
    log_id string, change_id bigint, table_name string, record_id string, action string,
    old_values string, new_values string, changed_columns string, changed_by string,
    changed_at timestamp, ip_address string"""

STANDARD_SEARCHES = {
    "blocked": {"status": "blocked"},
    "active_usd": {"currency": "USD", "is_active": True},
    "email_cleared": {"email": None},
}


def to_audit_rows(entries: DataFrame, event_type: str, key: Column | str) -> DataFrame:
    """Conform entries to the audit log schema, deriving ``log_id`` from the event type and key."""
    with_ids = entries.withColumn("log_id", name_based_uuid(f"audit {event_type}", key))
    return complete(with_ids, StructType.fromDDL(AUDIT_COLUMNS))


def stamped(entries: DataFrame, as_of: datetime) -> DataFrame:
    """Set ``changed_by`` to the current user and ``changed_at`` to the job's business time."""
    return entries.withColumns(
        {"changed_by": current_user(), "changed_at": timestamp_lit(as_of)}
    )


def build_change_audit_rows(
    warehouse: Warehouse, job: str, table: str, changes: DataFrame
) -> DataFrame:
    """Build audit rows with full before and after images. Expects at most one change per record."""
    key = primary_key_of(table)
    entries = changes.select(
        lit(table).alias("table_name"),
        coalesce(f"new.{key}", f"old.{key}").alias("record_id"),
        "action",
        to_json_text("old").alias("old_values"),
        to_json_text("new").alias("new_values"),
    )
    return to_audit_rows(entries, f"{job} {warehouse.position} {table}", "record_id")


def build_audit_log_write(
    warehouse: Warehouse,
    job: str,
    *entries: DataFrame,
    withdrawn: DataFrame | None = None,
) -> dict[str, Write]:
    """Build the write that appends a job's audit rows to the log."""
    publication = lit(warehouse.write_count(AUDIT_LOG) + 1).cast("bigint")
    rows = union_all(entries).withColumns({"job": lit(job), "publication": publication})
    return {AUDIT_LOG: Append(rows, withdrawn=withdrawn)}


class AuditedWrites:
    """Collects a job's bank table writes so that each is published with its audit entries."""

    def __init__(self, warehouse: Warehouse, job: str, as_of: datetime):
        self.house = warehouse
        self.job = job
        self.as_of = as_of
        self._tables: dict[str, Write] = {}
        self._entries: list[DataFrame] = []

    def insert(self, table: str, df: DataFrame, **defaults: object) -> "AuditedWrites":
        """Append rows, ignoring columns that are not in the table schema."""
        records = complete(df, stored_schema_of(table), defaults)
        self._tables[table] = Append(records)
        return self._log_changes(table, inserted(records))

    def change(
        self,
        table: str,
        changes: DataFrame,
        build_write: Callable[..., Write] = rewrite,
    ) -> "AuditedWrites":
        """Apply one ``old``/``new`` image pair per record. Skips the table write if empty."""
        changes, count = materialize_and_count(changes)
        if count:
            self._tables[table] = build_write(self.house, table, changes)
        return self._log_changes(table, changes)

    def note(self, entries: DataFrame) -> "AuditedWrites":
        """Log additional audit rows, such as rejections."""
        self._entries.append(entries)
        return self

    def writes(self) -> dict[str, Write]:
        return self._tables | build_audit_log_write(
            self.house, self.job, *self._entries
        )

    def _log_changes(self, table: str, changes: DataFrame) -> "AuditedWrites":
        entries = build_change_audit_rows(self.house, self.job, table, changes)
        return self.note(stamped(entries, self.as_of))


def rebuild_from_log(warehouse: Warehouse, table: str) -> DataFrame:
    """Rebuild a bank table from only its source data and the audit log, for reconciliation."""
    key = primary_key_of(table)
    schema = stored_schema_of(table)
    log_order = struct("publication", isnull("change_id"), "change_id")
    latest_images = (
        warehouse.read(AUDIT_LOG)
        .filter((col("table_name") == table) & (col("action") != "ERROR"))
        .groupBy(col("record_id").alias(key))
        .agg(max_by("new_values", log_order).alias("image"))
    )
    upserted = latest_images.dropna().select(from_json("image", schema).alias("record"))
    unchanged = warehouse.read_source(table).join(latest_images, key, "left_anti")
    return unchanged.union(upserted.select("record.*"))


def search_change_values(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    searches: Mapping[str, Mapping[str, object]] = STANDARD_SEARCHES,
) -> DataFrame:
    """Find changes that set specific values, such as a customer status of ``blocked``.

    Each search maps top-level keys to the exact JSON values they must have. All searches share
    one scan, and a change is returned once for each search it matches.
    """
    changes = with_json_object(
        Warehouse(spark, source, store).read("row_changes"), "new_values", "doc"
    )
    matches = explode_condition_labels(
        {name: json_contains("doc", **criteria) for name, criteria in searches.items()}
    )
    return (
        changes.select(
            matches.alias("search"), "change_id", "table_name", "action", "record_id"
        )
        .filter("search IS NOT NULL")
        .distinct()
    )
