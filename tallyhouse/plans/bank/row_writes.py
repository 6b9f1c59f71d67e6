"""Decode, validate and apply change feed records to the bank tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.documents import to_json_text
from tallyhouse.operators import change_feed, constraints
from tallyhouse.operators.constraints import Check, ForeignKey, Unique
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.replay import ReplayResult, replay
from tallyhouse.plans.bank.audit import (
    AUDIT_LOG,
    to_audit_rows,
    build_change_audit_rows,
    build_audit_log_write,
)
from tallyhouse.plans.bank.tables import BANK_TABLES
from tallyhouse.plans.feeds import RAW_CHANGE_COLUMNS, select_skipped_changes
from tallyhouse.scratch import materialize, materialize_and_count, workspace
from tallyhouse.session import run_concurrently
from tallyhouse.sources.layouts import rewrite
from tallyhouse.sources.schemas import columns_of, primary_key_of
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Append, Write


def audit_row_changes(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Apply the change feed to the bank tables and log each change's before and after images.

    Only column types are enforced, since this replicates writes that were validated upstream.
    ``close_banking_day`` applies them with table constraints enforced. A late-arriving change is
    replayed at its position in the change order, and the audit entries for that record's
    subsequent changes are regenerated and replaced.
    """
    house = Warehouse(spark, source, store)
    changes = unapplied_changes(house)
    if changes is not None:
        with workspace(spark):
            decode_changes = partial(decode_writes, changes)
            house.publish(
                apply_writes(house, "audit_row_changes", decode_changes, revising=True)
            )
    audit_entries = house.read(AUDIT_LOG).filter("change_id IS NOT NULL")
    return audit_entries.drop("log_id", "ip_address", "job", "publication")


def unapplied_changes(house: Warehouse) -> DataFrame | None:
    """Return deduplicated bank changes not yet processed by ``apply_writes``, or ``None``."""
    changes = (
        house.read("row_changes")
        .filter(col("table_name").isin(*BANK_TABLES))
        .distinct()
    )
    return house.unseen(changes, "change_id", "row_change_outcomes")


def decode_writes(
    changes: DataFrame, table: str, readable: Sequence[str] = ()
) -> DataFrame:
    """Decode a table's changes into one cell struct per column, applying defaults to inserts.

    Only ``readable`` columns (all by default) are parsed from the JSON. Errors go in ``flaw``.
    """
    rules = BANK_TABLES[table]
    read_schema = columns_of(table, *readable)
    defaults = {**rules.defaults, **dict.fromkeys(rules.stamped, col("changed_at"))}
    is_insert = col("action") == "INSERT"
    cells = {}
    for field in columns_of(table):
        default = lit(defaults.get(field.name)).cast(field.dataType)
        fallback = when(is_insert, change_feed.make_cell(default))
        cells[field.name] = (
            coalesce(field.name, fallback)
            if field.name in read_schema.names
            else fallback
        )
    decoded = change_feed.decode(
        changes.filter(col("table_name") == table), read_schema
    )
    return materialize(decoded.withColumns(cells))


def check_inserts(
    house: Warehouse,
    decoded: DataFrame,
    table: str,
    existing: DataFrame,
    refused_rows_claim: bool = False,
) -> DataFrame:
    """Validate decoded inserts against all table constraints, adding ``rule`` and ``sqlstate``.

    Cells are unwrapped to plain values. On a unique key conflict, the earlier insert has priority.
    """
    rules = BANK_TABLES[table]
    key_constraints = [
        Unique(
            "primary_key",
            [primary_key_of(table)],
            "change_id",
            existing,
            refused_rows_claim,
        ),
        *[
            Unique(f"{name}_unique", [name], "change_id", existing)
            for name in rules.unique
        ],
        *[
            ForeignKey(
                f"{name}_exists",
                name,
                house.read(parent).select(primary_key_of(parent)),
            )
            for name, parent in rules.parents.items()
        ],
    ]
    return constraints.with_first_violation(
        _unwrap_cells(decoded, table), [*_row_checks(table), *key_constraints]
    )


def with_check_violations(decoded: DataFrame, table: str) -> DataFrame:
    """Fill a null ``flaw`` with the first row-level constraint the change violates, if any."""
    unwrapped = _unwrap_cells(decoded.withColumn("write", struct("*")), table)
    validated = constraints.with_first_violation(unwrapped, _row_checks(table))
    write_with_error = col("write").withField("flaw", coalesce("flaw", "rule"))
    return validated.withColumn("write", write_with_error).select("write.*")


def apply_writes(
    house: Warehouse,
    job: str,
    decode_changes: Callable[[str], DataFrame],
    revising: bool,
) -> dict[str, Write]:
    """Replay decoded changes and return writes for the bank tables, audit log and skipped changes.

    Unless ``revising`` is set, late-arriving changes are applied after those from earlier runs.
    """
    writes, audit_entries = {}, []

    def replay_table(table: str) -> ReplayResult:
        history = house.read_if_stored(f"{table}_history") if revising else None
        table_changes = decode_changes(table).withColumn("table_name", lit(table))
        result = replay(
            house.read(table), table_changes, primary_key_of(table), history
        )
        audit_entries.append(_audit_entries(result.verdicts, table))
        if result.restored is not None:
            audit_entries.append(
                build_change_audit_rows(house, job, table, result.restored)
            )
        changes, change_count = materialize_and_count(result.changes)
        if change_count:
            writes[table] = rewrite(house, table, changes, result.nearby)
        if revising:
            writes[f"{table}_history"] = Append(result.history)
        return result

    results = run_concurrently(house.spark, replay_table, BANK_TABLES)
    revisions = [
        result.revised for result in results.values() if result.revised is not None
    ]
    revised_changes = union_all(revisions) if revisions else None
    replayed = union_all(
        result.verdicts.select(*RAW_CHANGE_COLUMNS, "reason")
        for result in results.values()
    )
    outcomes = replayed.select("change_id", "table_name", "reason")
    return {
        **writes,
        **build_audit_log_write(house, job, *audit_entries, withdrawn=revised_changes),
        "skipped_row_changes": Append(
            select_skipped_changes(replayed), withdrawn=revised_changes
        ),
        "row_change_outcomes": Append(outcomes, withdrawn=revised_changes),
    }


def _unwrap_cells(decoded: DataFrame, table: str) -> DataFrame:
    """Unwrap cell structs to plain values and flag omitted required columns in ``omits``."""
    omitted_flags = struct(
        *[isnull(name).alias(name) for name in BANK_TABLES[table].required]
    )
    values = {name: col(f"{name}.value") for name in columns_of(table).names}
    return decoded.withColumns(
        {primary_key_of(table): col("record_id"), "omits": omitted_flags, **values}
    )


def _row_checks(table: str) -> list[Check]:
    rules = BANK_TABLES[table]
    decode_error = col("flaw")
    is_unparseable = decode_error.isin(change_feed.MALFORMED, change_feed.WRONG_TYPE)
    return [
        Check("readable", ~is_unparseable, constraints.INVALID_TEXT),
        *constraints.max_length_checks(**rules.lengths),
        Check("in_range", decode_error.isNull(), constraints.OUT_OF_RANGE),
        *constraints.required(primary_key_of(table)),
        *[_required_if_present(name) for name in rules.required],
        *rules.value_checks(),
    ]


def _required_if_present(name: str) -> Check:
    omitted_or_not_null = col(f"omits.{name}") | col(name).isNotNull()
    return Check(
        f"{name}_required", omitted_or_not_null, constraints.NOT_NULL_VIOLATION
    )


def _audit_entries(replayed: DataFrame, table: str) -> DataFrame:
    columns = sorted(columns_of(table).names)
    changed_columns = [
        expr(f"IF(old.{name} <=> new.{name}, NULL, '{name}')") for name in columns
    ]
    audit_columns = {
        "old_values": to_json_text("old"),
        "new_values": to_json_text("new"),
        "changed_columns": when(
            col("action") == "UPDATE", concat_ws(",", *changed_columns)
        ),
    }
    entries = replayed.filter("reason IS NULL").withColumns(audit_columns)
    return to_audit_rows(
        entries, f"row change {table}", concat_ws(" ", "change_id", "record_id")
    )
