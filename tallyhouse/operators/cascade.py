"""Deletes that respect foreign keys, by cascading to children or being refused by them."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from tallyhouse.functions.money import total
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.mutations import Mutation, delete_matching
from tallyhouse.scratch import materialize


@dataclass(frozen=True)
class Restrict:
    """Rows that keep alive whatever any of their ``columns`` points to."""

    rows: DataFrame
    columns: Sequence[str]


@dataclass(frozen=True)
class Deletable:
    """A table with its dependants. As a dependant itself, it goes with the row in ``parent``."""

    name: str
    rows: DataFrame
    key: str
    dependants: Sequence["Deletable | Restrict"] = ()
    parent: str | None = None


def delete_with_dependants(
    root: Deletable, targets: DataFrame
) -> tuple[DataFrame, dict[str, Mutation]]:
    """Delete each target with all that cascades from it, unless any of that is still needed.

    ``targets`` holds keys of the root table. Returns a verdict per distinct key, with ``outcome``
    ('not_found', 'blocked' or 'deleted'), ``cascaded_rows`` and ``blocking_rows``, and the
    resulting change to every deletable table.
    """
    asked = targets.select(col(root.key).alias("_target")).distinct()
    found = root.rows.select(
        col(root.key).alias("_key"), col(root.key).alias("_target")
    )
    reached = list(_traverse_cascade(root, found.join(asked, "_target", "left_semi")))

    nothing = dict.fromkeys(["found", "cascaded_rows", "blocking_rows"], lit(0))
    tallies = [asked.withColumns(nothing)]
    for table, keys in reached:
        tally = "found" if table is root else "cascaded_rows"
        tallies.append(keys.select("_target", lit(1).alias(tally)))
        restrictions = [each for each in table.dependants if isinstance(each, Restrict)]
        tallies += [
            _count_blocking_references(restriction, keys)
            for restriction in restrictions
        ]

    outcome = (
        when(col("found") == 0, "not_found")
        .when(col("blocking_rows") > 0, "blocked")
        .otherwise("deleted")
    )
    verdicts = materialize(
        union_all(tallies)
        .groupBy("_target")
        .agg(*[total(name, "bigint").alias(name) for name in nothing])
        .select("_target", outcome.alias("outcome"), "cascaded_rows", "blocking_rows")
    )
    deleted = verdicts.filter("outcome = 'deleted'").select("_target")
    mutations = {}
    for table, keys in reached:
        doomed = keys.join(deleted, "_target").withColumnRenamed("_key", table.key)
        mutations[table.name] = delete_matching(table.rows, doomed, table.key)
    return verdicts.withColumnRenamed("_target", root.key), mutations


def _traverse_cascade(
    table: Deletable, keys: DataFrame
) -> Iterator[tuple[Deletable, DataFrame]]:
    """Each table that a cascade reaches, with its affected keys and the target behind each."""
    # With the keys' true size known, a few targets become filters on the scans that follow.
    keys = materialize(keys)
    yield table, keys
    for child in table.dependants:
        if isinstance(child, Deletable):
            parents = keys.withColumnRenamed("_key", child.parent)
            children = child.rows.join(parents, child.parent)
            yield from _traverse_cascade(
                child, children.select(col(child.key).alias("_key"), "_target")
            )


def _count_blocking_references(restrict: Restrict, keys: DataFrame) -> DataFrame:
    """Count rows against their targets, once even if several columns lead to the same one."""
    links = restrict.rows.select(*restrict.columns)
    targets = [f"_target_of_{column}" for column in restrict.columns]
    for column, target in zip(restrict.columns, targets):
        renamed = keys.withColumnsRenamed({"_key": column, "_target": target})
        links = links.join(renamed, column, "left")
    target = explode(array_distinct(array(*targets))).alias("_target")
    blocking = links.filter(coalesce(*targets).isNotNull())
    return blocking.select(target, lit(1).alias("blocking_rows")).filter(
        "_target IS NOT NULL"
    )
