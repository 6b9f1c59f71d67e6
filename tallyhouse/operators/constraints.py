"""Integrity rules, which Parquet does not enforce, checked as jobs.

Rules report standard SQLSTATE codes. A null passes every rule but ``required``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
)

from tallyhouse.operators.joins import flag_matches, lookup_join

INVALID_TEXT = "22P02"
TOO_LONG = "22001"
OUT_OF_RANGE = "22003"
NOT_NULL_VIOLATION = "23502"
FOREIGN_KEY_VIOLATION = "23503"
UNIQUE_VIOLATION = "23505"
CHECK_VIOLATION = "23514"


class ConstraintError(ValueError):
    """Rows break a rule that must hold before they are published."""


@dataclass(frozen=True)
class Check:
    """A condition on a single row, broken only where it is false."""

    name: str
    condition: Column
    sqlstate: str = CHECK_VIOLATION


@dataclass(frozen=True)
class Unique:
    """No two rows share these columns, nor does a row share them with one of ``existing``.

    The row that comes first by ``order`` keeps a contested key; without an order, none does.
    Rows that failed a ``Check`` claim no key unless ``refused_rows_claim`` is set.
    """

    name: str
    columns: Sequence[str]
    order: str | None = None
    existing: DataFrame | None = None
    refused_rows_claim: bool = False
    sqlstate: str = UNIQUE_VIOLATION

    def flag(self, rows: DataFrame, claimants: DataFrame, name: str) -> DataFrame:
        columns = list(self.columns)
        claims = claimants.select(*columns, expr(self.order or "0").alias("_turn"))
        if self.existing is not None:
            wanted = claimants.select(columns).distinct()
            held = self.existing.select(columns).join(wanted, columns, "left_semi")
            claims = claims.unionByName(held, allowMissingColumns=True)
        # An existing row has no turn, so no new row is first in line for its key.
        first = when(count("_turn") == count("*"), F.min("_turn"))
        contested = (
            claims.groupBy(columns)
            .agg(count("*").alias("_claims"), first.alias("_first"))
            .filter("_claims > 1")
        )
        wins = col("_first").eqNullSafe(col(self.order)) if self.order else lit(False)
        return (
            lookup_join(rows, contested, columns)
            .withColumn(name, col("_claims").isNotNull() & ~wins)
            .drop("_claims", "_first")
        )


@dataclass(frozen=True)
class ForeignKey:
    """A column's values occur in ``parent_keys``, a table of one column."""

    name: str
    column: str
    parent_keys: DataFrame
    sqlstate: str = FOREIGN_KEY_VIOLATION

    def flag(self, rows: DataFrame, name: str) -> DataFrame:
        matched = flag_matches(
            rows, self.parent_keys.toDF(self.column), self.column, name
        )
        return matched.withColumn(name, col(self.column).isNotNull() & ~col(name))


Rule = Check | Unique | ForeignKey


def required(*columns: str) -> list[Check]:
    return [
        Check(f"{name}_required", col(name).isNotNull(), NOT_NULL_VIOLATION)
        for name in columns
    ]


def max_length_checks(**limits: int) -> list[Check]:
    return [
        Check(f"{name}_length", length(name) <= limit, TOO_LONG)
        for name, limit in limits.items()
    ]


def allowed_values_check(column: str, allowed: Sequence[str]) -> Check:
    return Check(f"{column}_allowed", col(column).isin(*allowed))


def positive_check(column: str) -> Check:
    return Check(f"{column}_positive", col(column) > 0)


def primary_key(
    *columns: str, order: str | None = None, existing: DataFrame | None = None
) -> list[Rule]:
    return [*required(*columns), Unique("primary_key", columns, order, existing)]


def with_first_violation(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rule`` and ``sqlstate`` of the first rule a row breaks; both are null if it is clean.

    Checks are tried first, then unique keys, then foreign keys, each kind in the order given.
    """
    rules = sorted(
        rules, key=lambda rule: [Check, Unique, ForeignKey].index(type(rule))
    )
    passes = [~_violates_check(rule) for rule in rules if isinstance(rule, Check)]
    flagged, failures = _evaluate_rules(
        rows, rules, rows.filter(reduce(and_, passes, lit(True)))
    )
    return flagged.withColumn("_failure", coalesce(*failures)).select(
        *rows.columns, "_failure.*"
    )


def violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Repeat each row, with ``rule`` and ``sqlstate``, for every rule that it breaks."""
    flagged, failures = _evaluate_rules(rows, rules, rows)
    return flagged.select(*rows.columns, inline(array(*failures))).filter(
        "rule IS NOT NULL"
    )


def summarize_violations(found: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """From a list of violations, each rule's number of them and whether it could be enforced."""
    tallies = [
        struct(
            lit(rule.name).alias("rule"),
            lit(rule.sqlstate).alias("sqlstate"),
            count_if(col("rule") == rule.name).alias("violations"),
        )
        for rule in rules
    ]
    counted = found.agg(array(*tallies).alias("tallies")).select(inline("tallies"))
    return counted.withColumn("can_be_added", col("violations") == 0)


def find_duplicate_keys(
    rows: DataFrame, columns: Sequence[str], *figures: Column
) -> DataFrame:
    """The keys without nulls that several rows share, with ``row_count`` and further aggregates."""
    return (
        rows.filter(reduce(and_, [col(name).isNotNull() for name in columns]))
        .groupBy(*columns)
        .agg(count("*").alias("row_count"), *figures)
        .filter("row_count > 1")
    )


def require_unique(rows: DataFrame, columns: Sequence[str]) -> None:
    duplicate = find_duplicate_keys(rows, columns).first()
    if duplicate is not None:
        raise ConstraintError(
            f"[{UNIQUE_VIOLATION}] Duplicate key {duplicate.asDict()}"
        )


def _violates_check(check: Check) -> Column:
    return check.condition.eqNullSafe(False)


def _evaluate_rules(
    rows: DataFrame, rules: Sequence[Rule], claimants: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Join what the rules need; give per rule a struct that is null unless the row breaks it."""
    flagged, failures = rows, []
    for position, rule in enumerate(rules):
        flag = f"_breaks_{position}"
        if isinstance(rule, Unique):
            flagged = rule.flag(
                flagged, rows if rule.refused_rows_claim else claimants, flag
            )
        elif isinstance(rule, ForeignKey):
            flagged = rule.flag(flagged, flag)
        broken = _violates_check(rule) if isinstance(rule, Check) else col(flag)
        failure = struct(
            lit(rule.name).alias("rule"), lit(rule.sqlstate).alias("sqlstate")
        )
        failures.append(when(broken, failure))
    return flagged, failures
