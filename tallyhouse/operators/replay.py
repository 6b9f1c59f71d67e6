"""Apply decoded inserts, updates and deletes as if sequentially, across any number of runs.

No single task has to iterate over a record's history. A record exists after any insert and is
absent after any delete, applied or not, and a column holds the last value applied to it. Both are
computed as running aggregates.

Changes may arrive out of order, after later ones have been applied. Each run therefore returns
*history* to persist, and a later run replays the affected records from the beginning. Changes made
by other writers in the meantime are recorded as *external* entries (``_outside``), ordered after
the changes known at that point, so they are neither lost nor reverted. A record's initial state is
also stored as an external entry.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.operators.change_feed import make_cell
from tallyhouse.operators.joins import lookup_join, split_by_bloom_filter, union_all
from tallyhouse.operators.mutations import to_change_records
from tallyhouse.operators.ordered import RunningAggregates, with_running_aggregates
from tallyhouse.scratch import materialize

_REPLAY_ORDER = ["change_id", "_outside"]


@dataclass(frozen=True)
class ReplayResult:
    """The output of one replay run.

    Attributes:
        verdicts: Changes without their cells, each with either a skip ``reason`` or its ``old``
            and ``new`` images. Covers this run's changes and those from earlier runs that are
            ordered after one of them.
        revised: IDs of the changes from earlier runs that are included in ``verdicts``.
        restored: Changes from a record's last reported image to its final image, where external
            writes follow its last reported change.
        changes: The net effect on the table.
        history: Entries to append to the history of earlier runs.
        nearby: The table rows that ``split_by_bloom_filter`` selected as candidates for the
            changes, including false positives.
    """

    verdicts: DataFrame
    revised: DataFrame | None
    restored: DataFrame | None
    changes: DataFrame
    history: DataFrame
    nearby: DataFrame


def replay(
    target_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    history_df: DataFrame | None = None,
) -> ReplayResult:
    """Replay changes, applying inserts to absent records and updates and deletes to existing ones.

    An insert must have a cell for every column.
    """
    columns = [name for name in target_df.columns if name != key]
    invalid_reason = coalesce("flaw", when(isnull("record_id"), "no_record_id"))
    valid_df = changes_df.filter(invalid_reason.isNull()).drop("flaw")
    affected_df = valid_df.groupBy("record_id").agg(F.min("change_id").alias("_since"))
    records_df = target_df.select(
        col(key).alias("record_id"), struct(key, *columns).alias("_now")
    )
    candidates_df, _ = split_by_bloom_filter(records_df, valid_df, "record_id")
    affected_flags_df = affected_df.select("record_id", lit(True).alias("_touched"))
    flagged_candidates_df = materialize(
        candidates_df.join(affected_flags_df, "record_id", "left")
    )
    records_df = flagged_candidates_df.filter("_touched").drop("_touched")

    if history_df is None:
        prior_dfs = []
        empty_state = {"_left": when(lit(False), col("_now")), "_outside": lit(0)}
        states_df = records_df.withColumns(empty_state)
    else:
        is_revised = col("change_id") > col("_since")
        affected_history_df = lookup_join(
            history_df, affected_df, "record_id", "inner"
        ).withColumn("_again", is_revised)
        prior_dfs = [materialize(affected_history_df.drop("_since"))]
        last_state_aggs = _last_image().alias("_left"), *[
            F.max(name).alias(name) for name in _REPLAY_ORDER
        ]
        last_state_df = (
            _evaluate_entries(prior_dfs[0], key, columns)
            .groupBy("record_id")
            .agg(*last_state_aggs)
        )
        states_df = records_df.join(last_state_df, "record_id", "full")
    external_df = _external_change_entries(states_df, columns)
    new_entries_df = union_all(
        [valid_df, materialize(external_df) if prior_dfs else external_df]
    )
    evaluated_df = _evaluate_entries(
        union_all([new_entries_df, *prior_dfs]), key, columns
    )

    metadata_columns = [name for name in valid_df.columns if name not in columns]
    invalid_df = changes_df.select(
        *metadata_columns, invalid_reason.alias("reason")
    ).filter("reason IS NOT NULL")
    results_df = materialize(union_all([evaluated_df, invalid_df]))
    is_reported = isnull("_outside") & expr(
        "_again IS NOT false" if prior_dfs else "true"
    )
    return ReplayResult(
        verdicts=results_df.filter(is_reported).select(
            *metadata_columns, "reason", "old", "new"
        ),
        revised=(
            results_df.filter(is_reported & col("_again")).select("change_id")
            if prior_dfs
            else None
        ),
        restored=_restoring_changes(results_df, is_reported) if prior_dfs else None,
        changes=_net_changes(records_df, results_df, is_reported),
        history=new_entries_df,
        nearby=flagged_candidates_df.select("_now.*"),
    )


def with_before_images(
    entries_df: DataFrame, columns: Sequence[str], counts: Column
) -> DataFrame:
    """Add each column's previous cell as ``_<column>``, and a ``_fits`` flag for applicability.

    An insert is applicable to an absent record, and an update or delete to an existing one.
    Only entries that satisfy the ``counts`` predicate take effect.
    """
    action = col("action")
    is_applicable = (action == "INSERT") != col("_present").eqNullSafe(True)
    steps = (
        RunningAggregates(
            latest={"_present": when(counts & (action != "UPDATE"), action == "INSERT")}
        ),
        RunningAggregates(
            latest={
                f"_{name}": when(counts & is_applicable, col(name)) for name in columns
            }
        ),
    )
    order = [name for name in _REPLAY_ORDER if name in entries_df.columns]
    return with_running_aggregates(entries_df, ["record_id"], order, *steps).withColumn(
        "_fits", is_applicable
    )


def _evaluate_entries(
    entries_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    action = col("action")
    is_applicable = col("_fits")
    primary_key = col("record_id").alias(key)
    old = struct(primary_key, *[col(f"_{name}.value").alias(name) for name in columns])
    new = struct(
        primary_key, *[coalesce(name, f"_{name}").value.alias(name) for name in columns]
    )
    conflict_reason = when(action == "INSERT", "record_exists").otherwise(
        "record_not_found"
    )
    return with_before_images(entries_df, columns, counts=lit(True)).select(
        *[name for name in entries_df.columns if name not in columns],
        when(~is_applicable, conflict_reason).alias("reason"),
        when(is_applicable & (action != "INSERT"), old).alias("old"),
        when(is_applicable & (action != "DELETE"), new).alias("new"),
    )


def _external_change_entries(states_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer external writes by diffing the last known (``_left``) and current (``_now``) states."""
    previous, current = col("_left"), col("_now")
    action = (
        when(current.isNull(), "DELETE")
        .when(previous.isNull(), "INSERT")
        .otherwise("UPDATE")
    )
    cells = {
        name: when(
            previous.isNull() | ~previous[name].eqNullSafe(current[name]),
            make_cell(current[name]),
        )
        for name in columns
    }
    entry_columns = {
        "action": action,
        "_outside": coalesce("_outside", lit(0)) + 1,
        **cells,
    }
    return (
        states_df.filter(~previous.eqNullSafe(current))
        .withColumns(entry_columns)
        .drop("_left", "_now")
    )


def _last_image(condition: Column | bool = True) -> Column:
    return max_by("new", when(isnull("reason") & condition, struct(_REPLAY_ORDER)))


def _was_written(is_reported: Column) -> Column:
    return bool_or(isnotnull("action") & isnull("reason") & is_reported).alias(
        "written"
    )


def _net_changes(
    records_df: DataFrame, evaluated_df: DataFrame, is_reported: Column
) -> DataFrame:
    """Return the change from current to final state for each record that was written or differs."""
    old = any_value("_now", ignoreNulls=True).alias("old")
    new = _last_image().alias("new")
    images_df = (
        union_all([records_df, evaluated_df])
        .groupBy("record_id")
        .agg(old, new, _was_written(is_reported))
    )
    return to_change_records(images_df.filter("written OR NOT old <=> new"))


def _restoring_changes(evaluated_df: DataFrame, is_reported: Column) -> DataFrame:
    old = _last_image(is_reported).alias("old")
    new = _last_image().alias("new")
    images_df = evaluated_df.groupBy("record_id").agg(
        old, new, _was_written(is_reported)
    )
    return to_change_records(images_df.filter("written AND NOT old <=> new"))
