"""Enforce unique and foreign key constraints on a multi-table change feed, in write order.

Whether a write satisfies a constraint depends on which earlier writes were accepted. Validation
therefore iterates to a fixed point: all writes are first assumed to be accepted and validated
against the resulting tables, then revalidated using those results until none changes. A result
depends only on earlier ones, so this is equivalent to applying the writes sequentially. It takes
one more pass than the longest chain of results that invalidate each other.

A pass processes only the writes' key columns. The tables are read once, to count the records for
each *constraint key* (the ``fact`` column) that a write checks. A constraint key represents a
record's existence, a unique value in use, or a reference to a record. Later passes process only
the records whose result changed and the constraint keys that they affect.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    substr,
    when,
)

from tallyhouse.operators.change_feed import make_cell
from tallyhouse.operators.joins import (
    bucketed_lookup_join,
    split_by_bloom_filter,
    union_all,
)
from tallyhouse.operators.ordered import RunningAggregates, with_running_aggregates
from tallyhouse.operators.replay import with_before_images
from tallyhouse.scratch import materialize, materialize_and_count

STILL_REFERENCED = "still_referenced"


@dataclass(frozen=True)
class KeyedTable:
    """A table's ``rows``, decoded ``changes`` and key constraints. All key columns are strings.

    ``parents`` maps each foreign key column to the table it references. Deleting a referenced
    parent cascades, one level only, if the column is in ``cascading``, and is otherwise rejected.
    """

    rows: DataFrame
    changes: DataFrame
    key: str
    unique: Sequence[str]
    parents: Mapping[str, str]
    cascading: Collection[str]


@dataclass(frozen=True)
class _KeyConstraint:
    """A unique constraint, or a foreign key constraint if ``parent`` is set."""

    table: str
    column: str
    parent: str | None = None
    cascades: bool = False

    @property
    def name(self) -> str:
        return f"{self.table}_{self.rule}"

    @property
    def rule(self) -> str:
        return f"{self.column}_{'exists' if self.parent else 'unique'}"

    def asked(self, value: Column) -> Column:
        """Return the constraint key to check before writing ``value``."""
        return _namespaced_key(self.parent or self.name, value)

    def stated(self, value: Column) -> Column:
        """Return the constraint key that a stored ``value`` counts toward."""
        return (
            _namespaced_key("uses", self.asked(value))
            if self.parent
            else self.asked(value)
        )


def enforce_key_constraints(tables: Mapping[str, KeyedTable]) -> dict[str, DataFrame]:
    """Return each table's changes and cascaded deletes, with constraint violations in ``flaw``.

    A cascaded delete inherits the ``change_id`` and other metadata of the parent delete.
    """
    constraints = [
        _KeyConstraint(name, column)
        for name, table in tables.items()
        for column in table.unique
    ] + [
        _KeyConstraint(name, column, parent, column in table.cascading)
        for name, table in tables.items()
        for column, parent in table.parents.items()
    ]
    records_df = union_all(
        _rows_as_inserts(name, table, constraints) for name, table in tables.items()
    )
    writes_df = materialize(
        union_all(
            _select_key_writes(name, table, constraints)
            for name, table in tables.items()
        )
    )
    writes_df = union_all(
        [
            writes_df,
            materialize(_find_cascade_candidates(records_df, writes_df, constraints)),
        ]
    )
    candidates_df, _ = split_by_bloom_filter(records_df, writes_df, "record_id")
    initial_records_df = candidates_df.join(
        writes_df.select("record_id").distinct(), "record_id"
    )
    initial_status = {"broken": lit(None).cast("string"), "idle": isnotnull("cause")}
    entries_df, num_entries = materialize_and_count(
        union_all([writes_df, initial_records_df]).withColumns(initial_status)
    )
    required_keys_df = materialize(
        _find_required_constraint_keys(writes_df, constraints)
    )
    initial_counts_df = materialize(
        _count_initial_keys(records_df, required_keys_df, constraints)
    )
    entries_df = _validate_until_stable(
        entries_df, initial_counts_df, required_keys_df, constraints, num_entries
    )

    results_df = entries_df.select(
        "change_id", "record_id", "cause", "broken", "idle", "_fits"
    )
    results_df = materialize(
        results_df.filter("broken IS NOT NULL OR cause IS NOT NULL")
    )
    rejected_df = (
        results_df.filter("cause IS NULL AND _fits")
        .select("change_id", "broken")
        .dropna()
    )
    cascades_df = results_df.filter("cause IS NOT NULL AND NOT idle AND broken IS NULL")
    return {
        name: _with_validation_results(name, tables, rejected_df, cascades_df)
        for name in tables
    }


def _namespaced_key(namespace: str, value: Column | str) -> Column:
    return concat(lit(f"{namespace}/"), value)


def _rows_as_inserts(
    name: str, table: KeyedTable, constraints: list[_KeyConstraint]
) -> DataFrame:
    """Represent a table's existing rows as inserts that precede all changes."""
    return table.rows.select(
        _namespaced_key(name, table.key).alias("record_id"),
        lit(any(c.parent == name for c in constraints)).alias("is_parent"),
        lit("INSERT").alias("action"),
        *[
            make_cell(col(c.column)).alias(c.name)
            for c in constraints
            if c.table == name
        ],
    )


def _select_key_writes(
    name: str, table: KeyedTable, constraints: list[_KeyConstraint]
) -> DataFrame:
    """Select the writes that affect constraints, skipping updates to non-key columns only."""
    is_non_key_update = col("action").eqNullSafe("UPDATE")
    for column in (*table.unique, *table.parents):
        is_non_key_update &= isnull(column)
    valid_df = table.changes.filter("flaw IS NULL AND record_id IS NOT NULL")
    return valid_df.filter(~is_non_key_update).select(
        "change_id",
        _namespaced_key(name, "record_id").alias("record_id"),
        lit(any(c.parent == name for c in constraints)).alias("is_parent"),
        "action",
        *[col(c.column).alias(c.name) for c in constraints if c.table == name],
    )


def _cascade_parent_key(constraints: list[_KeyConstraint], prefix: str = "") -> Column:
    """Return the key of the parent whose deletion would cascade to a record."""
    parent_keys = [
        c.asked(col(f"{prefix}{c.name}.value")) for c in constraints if c.cascades
    ]
    return coalesce(*parent_keys, lit(None).cast("string"))


def _find_cascade_candidates(
    records_df: DataFrame, writes_df: DataFrame, constraints: list[_KeyConstraint]
) -> DataFrame:
    """Build a candidate delete for each record that ever references a deleted parent (``cause``)."""
    deletes_df = writes_df.filter("action = 'DELETE'")
    parent_deletes_df = deletes_df.select(
        "change_id", "action", col("record_id").alias("cause")
    )
    parent_key = _cascade_parent_key(constraints).alias("cause")
    children_df = union_all([records_df, writes_df]).select(
        "record_id", "is_parent", parent_key
    )
    return children_df.dropna().join(parent_deletes_df, "cause").distinct()


def _build_constraint_keys(
    constraints: list[_KeyConstraint], values: Sequence[Column]
) -> list[Column]:
    """Return the constraint keys a record with these values counts toward, null if inapplicable."""
    stored_keys = [
        c.stated(value) for c, value in zip(constraints, values) if not c.cascades
    ]
    return [when(col("is_parent"), col("record_id")), *stored_keys]


def _find_required_constraint_keys(
    writes_df: DataFrame, constraints: list[_KeyConstraint]
) -> DataFrame:
    """Return the distinct constraint keys that the writes may need to check."""
    reference_key = when(
        col("action") == "DELETE", _namespaced_key("uses", "record_id")
    )
    checked_keys = array(
        reference_key, *[c.asked(col(f"{c.name}.value")) for c in constraints]
    )
    return writes_df.select(explode(checked_keys).alias("fact")).dropna().distinct()


def _count_initial_keys(
    records_df: DataFrame,
    required_keys_df: DataFrame,
    constraints: list[_KeyConstraint],
) -> DataFrame:
    values = [col(f"{c.name}.value") for c in constraints]
    keys_df = records_df.select(
        explode(array(*_build_constraint_keys(constraints, values))).alias("fact")
    ).dropna()
    # False positives only produce unused counts, so no exact join is needed.
    candidates_df, _ = split_by_bloom_filter(keys_df, required_keys_df, "fact")
    return candidates_df.groupBy("fact").agg(count("*").alias("delta"))


def _validate_until_stable(
    entries_df: DataFrame,
    initial_counts_df: DataFrame,
    required_keys_df: DataFrame,
    constraints: list[_KeyConstraint],
    num_entries: int,
) -> DataFrame:
    def find_violations(keys_df: DataFrame, evaluated_df: DataFrame) -> DataFrame:
        events_df, _ = split_by_bloom_filter(
            union_all(
                [initial_counts_df, _constraint_events(evaluated_df, constraints)]
            ),
            keys_df,
            "fact",
        )
        order = ["change_id", isnull("rule")]
        running_count = RunningAggregates({"held": col("delta")})
        counts_df = with_running_aggregates(
            events_df, ["fact"], order, running_count, size=8 * num_entries
        )
        failed_df = counts_df.filter((col("held") > 0) != col("must_hold"))
        return failed_df.select("fact", "change_id", "rule")

    evaluated_df = materialize(_with_prior_records(entries_df, constraints))
    violations_df = materialize(find_violations(required_keys_df, evaluated_df))
    while True:
        first_violations_df = materialize(
            violations_df.groupBy("change_id").agg(
                F.min("rule")["name"].alias("now_broken")
            )
        )
        validated_df = _refresh_violations(evaluated_df, first_violations_df)
        changed_ids_df, num_changed = materialize_and_count(
            validated_df.filter("overturned").select("record_id")
        )
        if not num_changed:
            return validated_df
        stale_df, unaffected_df = split_by_bloom_filter(
            evaluated_df, changed_ids_df, "record_id"
        )
        refreshed_df = materialize(
            _with_prior_records(
                _refresh_violations(stale_df, first_violations_df).drop("overturned"),
                constraints,
            )
        )
        evaluated_df = materialize(unaffected_df.unionByName(refreshed_df))
        affected_keys_df = materialize(
            _constraint_events(stale_df.unionByName(refreshed_df), constraints).select(
                "fact"
            )
        )
        _, unchanged_violations_df = split_by_bloom_filter(
            violations_df, affected_keys_df, "fact"
        )
        violations_df = materialize(
            unchanged_violations_df.unionByName(
                find_violations(affected_keys_df, evaluated_df)
            )
        )


def _takes_effect() -> Column:
    return isnull("broken") & ~col("idle")


def _with_prior_records(
    entries_df: DataFrame, constraints: list[_KeyConstraint]
) -> DataFrame:
    """Add each entry's before image, given the current validation results."""
    references_parent = col("_fits") & _cascade_parent_key(constraints, "_").eqNullSafe(
        col("cause")
    )
    evaluated_df = with_before_images(
        entries_df, [c.name for c in constraints], _takes_effect()
    )
    return evaluated_df.withColumn("now_idle", isnotnull("cause") & ~references_parent)


def _constraint_events(
    evaluated_df: DataFrame, constraints: list[_KeyConstraint]
) -> DataFrame:
    """Return each write's count changes (``delta``) and checks (``rule``) per constraint key."""
    action = col("action")
    is_applicable = col("_fits")
    names = [c.name for c in constraints]
    old_values = [when(action != "INSERT", col(f"_{name}.value")) for name in names]
    new_values = [coalesce(name, f"_{name}").value for name in names]
    deltas = [
        struct(
            when(action != excluded_action, key).alias("fact"),
            lit(delta).alias("delta"),
        )
        for values, excluded_action, delta in (
            (old_values, "INSERT", -1),
            (new_values, "DELETE", 1),
        )
        for key in _build_constraint_keys(constraints, values)
    ]
    applied_df = evaluated_df.filter(
        _takes_effect() & is_applicable & isnotnull("change_id")
    )
    deltas_df = applied_df.select("change_id", inline(array(*deltas))).dropna()

    def build_check(rank: int, rule: str, key: Column, must_exist: bool) -> Column:
        ranked_rule = struct(lit(rank).alias("rank"), lit(rule).alias("name"))
        expected = lit(must_exist).alias("must_hold")
        return struct(key.alias("fact"), expected, ranked_rule.alias("rule"))

    upsert_checks = [
        build_check(
            rank, c.rule, when(~old.eqNullSafe(new), c.asked(new)), bool(c.parent)
        )
        for rank, (c, old, new) in enumerate(zip(constraints, old_values, new_values))
    ]
    reference_key = when(col("is_parent"), _namespaced_key("uses", "record_id"))
    delete_checks = array(
        build_check(len(constraints), STILL_REFERENCED, reference_key, False)
    )
    checks = when(action == "DELETE", delete_checks).otherwise(array(*upsert_checks))
    checks_df = (
        evaluated_df.filter("NOT now_idle").select("change_id", inline(checks)).dropna()
    )
    return union_all([deltas_df, checks_df])


def _refresh_violations(
    evaluated_df: DataFrame, first_violations_df: DataFrame
) -> DataFrame:
    """Update each write's violated rule (``broken``) and each cascade's no-op flag (``idle``)."""
    updated_status = {
        "overturned": expr("NOT (broken <=> now_broken AND idle = now_idle)"),
        "broken": col("now_broken"),
        "idle": col("now_idle"),
    }
    return (
        bucketed_lookup_join(evaluated_df, first_violations_df, "change_id")
        .withColumns(updated_status)
        .drop("now_broken")
    )


def _with_validation_results(
    name: str,
    tables: Mapping[str, KeyedTable],
    rejected_df: DataFrame,
    cascades_df: DataFrame,
) -> DataFrame:
    table = tables[name]
    candidates_df, unmatched_df = split_by_bloom_filter(
        table.changes, rejected_df, "change_id"
    )
    joined_df = candidates_df.join(rejected_df, "change_id", "left")
    result_dfs = [
        joined_df.withColumn("flaw", coalesce("flaw", "broken")).drop("broken"),
        unmatched_df,
    ]
    cascaded_deletes_df = cascades_df.filter(
        col("record_id").startswith(f"{name}/")
    ).select("change_id", substr("record_id", lit(len(name) + 2)).alias("record_id"))
    for parent in (tables[table.parents[column]] for column in table.cascading):
        parent_metadata_df = parent.changes.drop("record_id", *parent.rows.columns)
        result_dfs.append(cascaded_deletes_df.join(parent_metadata_df, "change_id"))
    return materialize(union_all(result_dfs))
