"""Account opening, sample transaction generation and cascading customer deletes."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    get,
    lit,
    max_by,
    md5,
    sequence,
    struct,
    substring,
    timestamp_micros,
    unix_micros,
)

from tallyhouse.functions.dates import DEFAULT_AS_OF, timestamp_lit, to_microseconds
from tallyhouse.functions.ids import name_based_uuid, hash_bucket
from tallyhouse.functions.money import MONEY, round_to_cents
from tallyhouse.operators.cascade import Deletable, Restrict, delete_with_dependants
from tallyhouse.operators.mutations import complete
from tallyhouse.operators.ordered import number_rows
from tallyhouse.plans.bank.audit import AuditedWrites
from tallyhouse.plans.bank.rates import rate_to, with_quotes
from tallyhouse.plans.bank.tables import BANK_TABLES, HOME_CURRENCY
from tallyhouse.plans.feeds import read_requested_changes
from tallyhouse.scratch import materialize, materialize_and_count
from tallyhouse.sources.schemas import primary_key_of, schema_of
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Append, Write

# Currencies assigned to new accounts in round-robin order.
OPENING_CURRENCIES = ["KZT", "EUR", "RUB", "USD"]
OPENING_BALANCE_RANGE = (10_000, 110_000)
SAMPLE_AMOUNT_RANGE = (50, 1_050)
SAMPLE_PERIOD = timedelta(days=20)


def open_customer_accounts(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Open a funded initial account for every customer, to seed a new or test bank.

    Values are derived from the customer's id and ordinal, so retries produce the same account.
    Later runs process only new customers.
    """
    warehouse = Warehouse(spark, source, store)
    log_table = "opened_accounts"

    def open_accounts(customers: DataFrame) -> dict[str, Write]:
        processed_count = (
            warehouse.read(log_table).count() if warehouse.stores(log_table) else 0
        )
        accounts = materialize(
            _build_initial_accounts(customers, first_ordinal=processed_count + 1)
        )
        new_accounts = materialize(
            accounts.join(
                warehouse.read("bank_accounts"), "account_number", "left_anti"
            )
        )
        audited = AuditedWrites(warehouse, "open_customer_accounts", as_of)
        audited.insert("bank_accounts", new_accounts, opened_at=timestamp_lit(as_of))
        return audited.writes() | {log_table: Append(accounts)}

    warehouse.consume(
        warehouse.read("bank_customers").select("customer_id"),
        "customer_id",
        log_table,
        open_accounts,
    )
    return warehouse.read(log_table)


def generate_transactions(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    per_account: int = 2,
) -> DataFrame:
    """Generate a deterministic history of completed transfers between accounts as test data.

    The rows match the ledger schema but are only returned, never written to the ledger.
    """
    warehouse = Warehouse(spark, source, store)
    accounts = warehouse.read("bank_accounts").select("account_id", "currency")
    numbered, count = materialize_and_count(
        number_rows(accounts, ["account_id"], "ordinal", first=0)
    )
    payee_offset = 1 + hash_bucket("payee", "transaction_id", max(count - 1, 1))
    age_micros = hash_bucket("age", "transaction_id", to_microseconds(SAMPLE_PERIOD))
    transfers = (
        numbered.withColumn("nth", explode(sequence(lit(1), lit(per_account), lit(1))))
        .withColumn(
            "transaction_id", name_based_uuid("sample transfer", "account_id", "nth")
        )
        .select(
            "transaction_id",
            col("account_id").alias("from_account_id"),
            "currency",
            _random_amount("amount", "transaction_id", *SAMPLE_AMOUNT_RANGE).alias(
                "amount"
            ),
            timestamp_micros(unix_micros(timestamp_lit(as_of)) - age_micros).alias(
                "created_at"
            ),
            ((col("ordinal") + payee_offset) % count).alias("ordinal"),
        )
        .join(numbered.toDF("to_account_id", "to_currency", "ordinal"), "ordinal")
        .filter("from_account_id != to_account_id")
    )
    derived_cols = {
        "exchange_rate": rate_to(col("to_currency")),
        "amount_kzt": round_to_cents(col("amount") * rate_to(HOME_CURRENCY)),
        "type": "transfer",
        "status": "completed",
        "completed_at": col("created_at"),
        "description": "initial transfer",
    }
    return complete(
        with_quotes(transfers, warehouse, as_of),
        schema_of("bank_transactions"),
        derived_cols,
    )


def delete_customers_cascade(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply customer deletes from the change feed, subject to referential integrity.

    Deletes cascade to the customer's accounts. If the ledger references any of them, the customer
    and all their accounts are retained so that transaction history stays auditable.
    """
    warehouse = Warehouse(spark, source, store)
    log_table = "bank_customers_deletions"

    def apply_deletes(deletes: DataFrame) -> dict[str, Write]:
        outcomes, deletions = delete_with_dependants(
            _build_deletable(warehouse, "bank_customers"), deletes
        )
        audited = AuditedWrites(warehouse, "delete_customers_cascade", as_of)
        for table, deletion in deletions.items():
            audited.change(table, deletion.changes)
        return audited.writes() | {
            log_table: Append(deletes.join(outcomes, "customer_id"))
        }

    deletes = read_requested_changes(warehouse, "bank_customers", "DELETE").select(
        "change_id", "record_id"
    )
    warehouse.consume(
        deletes.toDF("change_id", "customer_id").dropna(),
        "change_id",
        log_table,
        apply_deletes,
    )
    latest = max_by(struct("outcome", "cascaded_rows", "blocking_rows"), "change_id")
    return (
        warehouse.read(log_table)
        .groupBy("customer_id")
        .agg(latest.alias("latest"))
        .select("customer_id", "latest.*")
        .withColumnRenamed("cascaded_rows", "account_count")
    )


def _build_deletable(
    warehouse: Warehouse, table: str, parent_col: str | None = None
) -> Deletable:
    """Build a bank table's delete tree from the CASCADE and RESTRICT foreign keys to it."""
    dependants = []
    for child, rules in BANK_TABLES.items():
        foreign_keys = [
            name for name, target in rules.parents.items() if target == table
        ]
        cascade_keys = [name for name in foreign_keys if name in rules.cascading]
        dependants += [
            _build_deletable(warehouse, child, name) for name in cascade_keys
        ]
        if restrict_keys := [
            name for name in foreign_keys if name not in rules.cascading
        ]:
            dependants.append(Restrict(warehouse.read(child), restrict_keys))
    return Deletable(
        table, warehouse.read(table), primary_key_of(table), dependants, parent_col
    )


def _build_initial_accounts(customers: DataFrame, first_ordinal: int) -> DataFrame:
    currency_index = ((col("ordinal") - 1) % len(OPENING_CURRENCIES)).cast("int")
    return number_rows(customers, ["customer_id"], "ordinal", first_ordinal).select(
        "customer_id",
        "ordinal",
        name_based_uuid("opened account", "customer_id").alias("account_id"),
        concat(lit("KZ"), substring(md5("customer_id"), 1, 18)).alias("account_number"),
        get(lit(OPENING_CURRENCIES), currency_index).alias("currency"),
        _random_amount("opening balance", "customer_id", *OPENING_BALANCE_RANGE).alias(
            "balance"
        ),
        lit(True).alias("is_active"),
    )


def _random_amount(seed: str, key: str, min_amount: int, max_amount: int) -> Column:
    cents = hash_bucket(seed, key, (max_amount - min_amount) * 100 + 1)
    return (min_amount + cents * lit(Decimal("0.01"))).cast(MONEY)
