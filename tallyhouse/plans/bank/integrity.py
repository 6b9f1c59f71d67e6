"""Validate the stored bank tables against constraints that unvalidated writes can violate."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from tallyhouse.operators import constraints
from tallyhouse.operators.constraints import Check, ForeignKey, Rule, Unique
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.bank.row_writes import audit_row_changes
from tallyhouse.plans.bank.tables import BANK_TABLES
from tallyhouse.scratch import materialize, workspace
from tallyhouse.sources.schemas import primary_key_of
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Replace

# Qualified rule names for the report that covers all four tables.
_REPORTED_RULE_NAMES = {
    "currency_allowed": "account_currency",
    "type_allowed": "transaction_type",
    "status_allowed": "transaction_status",
}


def check_bank_integrity(
    spark: SparkSession, source: str, store: str | None = None, as_stored: bool = False
) -> DataFrame:
    """Return all not-null, check, unique and foreign key violations in the bank tables.

    The feed's unvalidated writes are applied first, unless ``as_stored`` is set, which leaves the
    tables unchanged. Rules are evaluated independently, and all rows sharing a duplicate value are
    reported. Violation counts per rule are written to ``integrity_summary``.
    """
    store = Warehouse(spark, source, store).store
    if not as_stored:
        audit_row_changes(spark, source, store)
    warehouse = Warehouse(spark, source, store)
    rules = {table: _integrity_rules(warehouse, table) for table in BANK_TABLES}
    with workspace(spark):
        violations = materialize(
            union_all(
                _find_violations(warehouse, table, table_rules)
                for table, table_rules in rules.items()
            )
        )
        distinct_rules = {
            rule.name: rule for table_rules in rules.values() for rule in table_rules
        }
        summary = constraints.summarize_violations(
            violations, list(distinct_rules.values())
        ).drop("can_be_added")
        warehouse.publish(
            {
                "integrity_violations": Replace(violations),
                "integrity_summary": Replace(summary),
            }
        )
    return warehouse.read("integrity_violations")


def require_unique_party_keys(warehouse: Warehouse) -> None:
    """Raise if a customer id, account id, national id or account number is duplicated.

    Payments look up their parties by these keys, so a duplicate would be paid twice.
    """

    def read_keys(table: str) -> DataFrame:
        key_columns = [primary_key_of(table), *BANK_TABLES[table].unique]
        return warehouse.read(table).unpivot([], key_columns, "column", "value")

    keys = read_keys("bank_customers").union(read_keys("bank_accounts"))
    # Distinct hashes imply distinct keys, so shuffle the full keys only if a hash is duplicated.
    if not keys.groupBy(xxhash64(*keys.columns)).count().filter("count > 1").isEmpty():
        constraints.require_unique(keys, keys.columns)


def _integrity_rules(warehouse: Warehouse, table: str) -> list[Rule]:
    rules = BANK_TABLES[table]
    required_not_null = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in rules.required)
    )
    return [
        Check("required", required_not_null, constraints.NOT_NULL_VIOLATION),
        *[
            replace(check, name=_REPORTED_RULE_NAMES.get(check.name, check.name))
            for check in rules.value_checks()
        ],
        *[Unique(f"unique_{name}", [name]) for name in rules.unique],
        *[
            ForeignKey(
                name.replace("_id", "_exists"),
                name,
                warehouse.read(parent).select(primary_key_of(parent)),
            )
            for name, parent in rules.parents.items()
        ],
    ]


def _find_violations(warehouse: Warehouse, table: str, rules: list[Rule]) -> DataFrame:
    return constraints.violations(warehouse.read(table), rules).select(
        lit(table).alias("table_name"),
        col(primary_key_of(table)).alias("record_id"),
        "rule",
        "sqlstate",
    )
