"""Helpers for reading the row change feed, which may deliver a change more than once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.sources.warehouse import Warehouse

# Columns retained for skipped changes so that they can be fixed and resubmitted.
RAW_CHANGE_COLUMNS = (
    "change_id",
    "statement_id",
    "table_name",
    "action",
    "record_id",
    "new_values",
)


def read_requested_changes(
    warehouse: Warehouse, table: str, *actions: str
) -> DataFrame:
    """Return the deduplicated changes for a table, optionally filtered by action."""
    changes = warehouse.read("row_changes").filter(col("table_name") == table)
    if actions:
        changes = changes.filter(col("action").isin(*actions))
    return changes.distinct()


def select_skipped_changes(validated: DataFrame) -> DataFrame:
    """Return the raw columns and ``reason`` for each rejected change."""
    return validated.filter("reason IS NOT NULL").select(*RAW_CHANGE_COLUMNS, "reason")
