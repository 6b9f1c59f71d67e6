"""Load new customers, accounts and transactions from the change feed, enforcing constraints."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.dates import DEFAULT_AS_OF
from tallyhouse.operators.change_feed import OUT_OF_RANGE, WRONG_TYPE
from tallyhouse.operators.constraints import FOREIGN_KEY_VIOLATION, UNIQUE_VIOLATION
from tallyhouse.operators.joins import flag_matches, lookup_join, union_all
from tallyhouse.operators.mutations import to_change_records
from tallyhouse.plans.bank.audit import AuditedWrites
from tallyhouse.plans.bank.row_writes import check_inserts, decode_writes
from tallyhouse.plans.feeds import RAW_CHANGE_COLUMNS, read_requested_changes
from tallyhouse.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Append, Write

CUSTOMER_FIELDS = ("iin", "full_name", "phone", "email", "status", "daily_limit_kzt")
ACCOUNT_FIELDS = ("customer_id", "account_number", "currency", "balance", "is_active")

_LEDGER = "bank_transactions"
_LEDGER_LOADS = "bank_transactions_loads"
_RESULT_COLUMNS = (*RAW_CHANGE_COLUMNS, "sqlstate", "rule")


def load_customers(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load new customers from the feed, quarantining rows that violate table constraints.

    Returns one result per insert: the SQLSTATE of its first violation, or its stored values if it
    was accepted.
    """
    audited = AuditedWrites(Warehouse(spark, source, store), "load_customers", as_of)
    return _load_rows(
        audited, "bank_customers", CUSTOMER_FIELDS, ("status", "daily_limit_kzt")
    )


def load_accounts(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load new accounts from the feed, quarantining rows that violate table constraints.

    An account needs an existing owner, a unique number and a supported currency. Returns one result
    per insert: the SQLSTATE of its first violation, or its stored values if it was accepted.
    """
    audited = AuditedWrites(Warehouse(spark, source, store), "load_accounts", as_of)
    return _load_rows(
        audited, "bank_accounts", ACCOUNT_FIELDS, ("balance", "is_active")
    )


def load_transactions_atomic(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the feed's ledger rows atomically per statement, so no entry is partially posted.

    One invalid row quarantines its whole statement and rolls back any of its rows posted by earlier
    runs. Returns one result per statement.
    """
    warehouse = Warehouse(spark, source, store)

    def load_batch(inserts: DataFrame) -> dict[str, Write]:
        ledger = warehouse.read(_LEDGER)
        prior_results = _related_load_results(warehouse, inserts)
        posted_ids = (
            None
            if prior_results is None
            else _ledger_keys(prior_results.filter("booked"))
        )
        # Ledger loads report numeric overflow as a type error, like any other unparseable value.
        decoded = decode_writes(inserts, _LEDGER).replace(
            OUT_OF_RANGE, WRONG_TYPE, "flaw"
        )
        base_ledger = (
            ledger
            if posted_ids is None
            else ledger.join(posted_ids, "transaction_id", "left_anti")
        )
        validated = materialize(
            check_inserts(
                warehouse, decoded, _LEDGER, base_ledger, refused_rows_claim=True
            )
        )
        results = (
            validated
            if prior_results is None
            else materialize(
                _reject_duplicate_ids(union_all([validated, prior_results]))
            )
        )
        failed = results.filter("sqlstate IS NOT NULL")
        results = materialize(flag_matches(results, failed, "statement_id", "refused"))

        audited = AuditedWrites(warehouse, "load_transactions_atomic", as_of)
        added = results.filter("NOT refused AND transaction_id IS NOT NULL").select(
            ledger.columns
        )
        if (
            prior_results is None
            or (rollbacks := results.filter("refused AND booked")).isEmpty()
        ):
            audited.insert(_LEDGER, added)
        else:
            removed = ledger.join(
                _ledger_keys(rollbacks), "transaction_id", "left_semi"
            )
            audited.change(_LEDGER, _build_replacement_changes(removed, added))
        revised_ids = (
            None if prior_results is None else prior_results.select("change_id")
        )
        quarantined = results.filter("refused").select(*_RESULT_COLUMNS)
        log_entries = results.select(
            *_RESULT_COLUMNS, (~col("refused")).alias("booked")
        )
        return audited.writes() | {
            f"{_LEDGER}_quarantine": Append(quarantined, withdrawn=revised_ids),
            _LEDGER_LOADS: Append(log_entries, withdrawn=revised_ids),
        }

    warehouse.consume(
        read_requested_changes(warehouse, _LEDGER, "INSERT"),
        "change_id",
        _LEDGER_LOADS,
        load_batch,
    )
    failed_change_id = when(isnotnull("sqlstate"), col("change_id"))
    return (
        warehouse.read(_LEDGER_LOADS)
        .groupBy("statement_id")
        .agg(
            count("*").alias("row_count"),
            count("sqlstate").alias("bad_rows"),
            (count("sqlstate") == 0).alias("accepted"),
            min_by("sqlstate", failed_change_id).alias("sqlstate"),
        )
    )


def _load_rows(
    audited: AuditedWrites,
    table: str,
    fields: Sequence[str],
    report_columns: Sequence[str],
) -> DataFrame:
    """Accept or reject each insert individually; return its result, with ``report_columns`` if stored."""
    warehouse = audited.house
    log_table = f"{table}_loads"

    def load_batch(inserts: DataFrame) -> dict[str, Write]:
        decoded = decode_writes(inserts, table, fields)
        validated = materialize(
            check_inserts(warehouse, decoded, table, warehouse.read(table))
        )
        is_valid = isnull("sqlstate")
        stored_values = [
            when(is_valid, col(name)).alias(name) for name in report_columns
        ]
        return audited.insert(table, validated.filter(is_valid)).writes() | {
            f"{table}_quarantine": Append(
                validated.filter(~is_valid).select(*_RESULT_COLUMNS)
            ),
            log_table: Append(
                validated.select("change_id", "sqlstate", *stored_values)
            ),
        }

    warehouse.consume(
        read_requested_changes(warehouse, table, "INSERT"),
        "change_id",
        log_table,
        load_batch,
    )
    return warehouse.read(log_table)


def _related_load_results(warehouse: Warehouse, inserts: DataFrame) -> DataFrame | None:
    """Return prior results for statements that share a statement id or record id with ``inserts``."""
    if not warehouse.stores(_LEDGER_LOADS):
        return None
    prior_results = warehouse.read(_LEDGER_LOADS)
    conflicts = lookup_join(
        prior_results, inserts.select("record_id").distinct(), "record_id", "left_semi"
    )
    statement_ids = union_all(
        df.select("statement_id") for df in (inserts, conflicts)
    ).distinct()
    return materialize(
        lookup_join(prior_results, statement_ids, "statement_id", "left_semi")
    )


def _reject_duplicate_ids(results: DataFrame) -> DataFrame:
    """Reject all but the first insert of each record id, by ``change_id`` across all runs."""
    first_inserts = results.groupBy("record_id").agg(
        F.min("change_id").alias("first_claim")
    )
    is_overridable = (
        coalesce("sqlstate", lit(FOREIGN_KEY_VIOLATION)) == FOREIGN_KEY_VIOLATION
    )
    should_reject = (col("change_id") > col("first_claim")) & is_overridable
    violation = {"sqlstate": UNIQUE_VIOLATION, "rule": "primary_key"}
    return lookup_join(results, first_inserts, "record_id").withColumns(
        {
            name: when(should_reject, value).otherwise(col(name))
            for name, value in violation.items()
        }
    )


def _ledger_keys(results: DataFrame) -> DataFrame:
    return results.select(col("record_id").alias("transaction_id"))


def _build_replacement_changes(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Build change records that replace ``removed`` ledger rows with ``added``; ids may overlap."""
    old = removed.select("transaction_id", struct("*").alias("old"))
    new = added.select("transaction_id", struct("*").alias("new"))
    return to_change_records(old.join(new, "transaction_id", "full"))
