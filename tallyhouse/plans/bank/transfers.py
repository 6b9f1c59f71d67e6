"""Validate and settle transfer requests.

Each request gets the first result code that applies:

=========================  ==================================================================
``INVALID_AMOUNT``         the amount is zero or negative
``FROM_ACCOUNT_NOT_FOUND`` the source account number does not exist
``TO_ACCOUNT_NOT_FOUND``   the destination account number does not exist
``FROM_ACCOUNT_INACTIVE``  the source account is inactive
``TO_ACCOUNT_INACTIVE``    the destination account is inactive
``CUSTOMER_NOT_ACTIVE``    the sender is not active; the recipient's status is not checked
``NO_RATE``                no rate from the request currency to the source currency or to KZT
``DAILY_LIMIT_EXCEEDED``   the transfer would put the sender over their daily limit
``INSUFFICIENT_FUNDS``     the source balance is less than the unrounded converted amount
``TRANSFER_FAILED``        the amount or destination rate is missing, or a value overflows
``OK``                     otherwise
=========================  ==================================================================
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    inline,
    isnull,
    lit,
    stack,
    when,
)

from tallyhouse.functions.dates import DEFAULT_AS_OF
from tallyhouse.functions.documents import document
from tallyhouse.functions.ids import name_based_uuid
from tallyhouse.functions.money import (
    MAX_MONEY,
    MONEY,
    coalesce_zero,
    round_posting_amount,
    round_to_cents,
)
from tallyhouse.operators.admission import admit_in_order, credit, debit
from tallyhouse.plans.bank.audit import (
    AUDIT_LOG,
    AuditedWrites,
    to_audit_rows,
    build_audit_log_write,
    stamped,
)
from tallyhouse.plans.bank.integrity import require_unique_party_keys
from tallyhouse.plans.bank.ledger import spent_today
from tallyhouse.plans.bank.postings import post_transactions
from tallyhouse.plans.bank.rates import rate_to, with_quotes
from tallyhouse.plans.bank.tables import HOME_CURRENCY
from tallyhouse.scratch import materialize, workspace
from tallyhouse.sources.layouts import rewrite
from tallyhouse.sources.schemas import schema_of
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.writes import Append, Write

_LIMIT_LEG, _DEBIT_LEG, _CREDIT_LEG = range(3)


def validate_transfers(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Dry-run each request independently of the others, without changing balances.

    Rejections are written to the audit log with the amounts used to validate them.
    """
    warehouse = Warehouse(spark, source, store)
    require_unique_party_keys(warehouse)
    requests = warehouse.read("transfer_requests").distinct()
    priced = _price_requests(warehouse, requests, spent_today(warehouse, as_of), as_of)
    is_self_transfer = col("from_account_id") == col("to_account_id")
    pre_credit_balance = col("to_opening") + when(
        is_self_transfer, round_posting_amount(-col("debit"))
    ).otherwise(0)
    balance_in_range = pre_credit_balance + round_posting_amount(col("credit")) <= lit(
        MAX_MONEY
    )
    validated = materialize(
        priced.withColumn("code", _result_code(col("postable") & balance_in_range))
    )

    audit_rows = _audit_rejections_with_amounts(validated, "transfer dry run", as_of)
    new_audit_rows = warehouse.unseen(audit_rows, "log_id", AUDIT_LOG)
    if new_audit_rows is not None:
        warehouse.publish(
            build_audit_log_write(warehouse, "validate_transfers", new_audit_rows)
        )
    return validated.select(
        "request_id",
        "code",
        _amount_if_ok("amount_kzt"),
        _error_table_name().alias("audit_table"),
    )


def settle_transfers(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    feed: str = "transfer_requests",
) -> DataFrame:
    """Execute transfer requests in ascending id order and return their outcomes.

    New balances, ledger rows, receipts and audit rows are published together. A request that
    already has an outcome in the store is never executed again. ``feed`` may also be the
    ``transfer_queue`` table populated by intake.
    """
    warehouse = Warehouse(spark, source, store)
    with workspace(spark):
        warehouse.publish(settlement(warehouse, warehouse.read(feed), as_of))
    return warehouse.read("transfer_outcomes")


def settlement(
    house: Warehouse, requests: DataFrame, as_of: datetime
) -> dict[str, Write]:
    """Build writes to settle unprocessed requests, accounting for earlier successful transfers."""
    require_unique_party_keys(house)
    return build_settlement_writes(
        house, requests, spent_today(house, as_of), as_of, rewrite
    )


def build_settlement_writes(
    house: Warehouse,
    requests: DataFrame,
    daily_spend: DataFrame,
    as_of: datetime,
    store_balances: Callable[..., Write],
) -> dict[str, Write]:
    """Build settlement writes given each customer's ``daily_spend`` so far.

    Assumes the tables have already passed integrity checks.
    """
    requests = requests.select(schema_of("transfer_requests").names).distinct()
    pending = house.unseen(requests, "request_id", "transfer_outcomes")
    if pending is None:
        return {}
    if house.stores("intake_outcomes"):
        resolved_at_intake = house.read("intake_outcomes").filter("code != 'QUEUED'")
        pending = pending.join(resolved_at_intake, "request_id", "left_anti")
    priced = materialize(_price_requests(house, pending, daily_spend, as_of))
    validated = materialize(
        _with_running_balances(priced).withColumn("code", _result_code(col("accepted")))
    )

    settled = validated.filter("code = 'OK'").withColumns(
        {
            "transaction_id": name_based_uuid("transfer", "request_id"),
            "type": lit("transfer"),
        }
    )
    legs = stack(lit(2), "from_account_id", "debited", "to_account_id", "credited")
    balance_deltas = settled.select(legs.alias("account_id", "delta"))
    outcomes = validated.select(
        "request_id",
        "code",
        _amount_if_ok("amount_kzt"),
        _amount_if_ok("from_balance"),
        _amount_if_ok("to_balance"),
    )
    audited_writes = AuditedWrites(house, "settle_transfers", as_of)
    audited_writes.note(_audit_rejections_with_amounts(validated, "transfer", as_of))
    return post_transactions(
        audited_writes, balance_deltas, settled, store_balances
    ).writes() | {
        "transfer_receipts": Append(_build_receipts(settled)),
        "transfer_outcomes": Append(outcomes),
    }


def validate_parties(
    house: Warehouse, requests: DataFrame, customer_attributes: DataFrame | None = None
) -> DataFrame:
    """Join both accounts and the sender, and set ``refusal`` if an amount or party check fails.

    ``customer_attributes`` is joined to the senders first to avoid an extra shuffle of the requests.
    """
    accounts = house.read("bank_accounts")
    senders = house.read("bank_customers").select(
        "customer_id", col("status").alias("customer_status"), "daily_limit_kzt"
    )
    if customer_attributes is not None:
        senders = senders.join(customer_attributes, "customer_id", "full")

    def alias_account_columns(prefix: str) -> list[Column]:
        aliases = {"balance": "opening", "is_active": "active"}
        return [
            col(name).alias(f"{prefix}_{aliases.get(name, name)}")
            for name in (
                "account_number",
                "account_id",
                "currency",
                "balance",
                "is_active",
            )
        ]

    source_accounts = accounts.select(
        "customer_id", *alias_account_columns("from")
    ).join(senders, "customer_id", "left")
    rejection_code = (
        when(col("amount") <= 0, "INVALID_AMOUNT")
        .when(isnull("from_account_id"), "FROM_ACCOUNT_NOT_FOUND")
        .when(isnull("to_account_id"), "TO_ACCOUNT_NOT_FOUND")
        .when(~col("from_active"), "FROM_ACCOUNT_INACTIVE")
        .when(~col("to_active"), "TO_ACCOUNT_INACTIVE")
        .when(col("customer_status") != "active", "CUSTOMER_NOT_ACTIVE")
    )
    return (
        requests.join(source_accounts, "from_account_number", "left")
        .join(
            accounts.select(*alias_account_columns("to")), "to_account_number", "left"
        )
        .withColumn("refusal", rejection_code)
    )


def audit_rejections(
    rejected: DataFrame, event: str, as_of: datetime, **figures: Column
) -> DataFrame:
    """Build an ERROR audit row per rejected request, with its ``code`` and context as JSON."""
    context = document(
        "request_id",
        "from_account_number",
        "to_account_number",
        "amount",
        "currency",
        "customer_id",
        "customer_status",
        reason=col("code"),
        **figures,
    )
    entries = rejected.select(
        "request_id",
        _error_table_name().alias("table_name"),
        lit("ERROR").alias("action"),
        context.alias("new_values"),
    )
    return to_audit_rows(stamped(entries, as_of), event, "request_id")


def _price_requests(
    house: Warehouse, requests: DataFrame, daily_spend: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the converted amounts and validation results that do not depend on other requests."""
    with_parties = validate_parties(house, requests, daily_spend)
    amount = col("amount")
    from_rate = rate_to(col("from_currency"))
    to_rate = rate_to(col("to_currency"))
    home_rate = rate_to(HOME_CURRENCY)
    amount_kzt = round_to_cents(amount * home_rate)
    no_rate_code = when(from_rate.isNull() | home_rate.isNull(), "NO_RATE")
    derived_columns = {
        "refusal": coalesce("refusal", no_rate_code),
        "exchange_rate": to_rate,
        "debit": amount * from_rate,
        "credit": amount * to_rate,
        "amount_kzt": amount_kzt,
        "postable": to_rate.isNotNull() & amount_kzt.try_cast(MONEY).isNotNull(),
        "spent_kzt": coalesce_zero("spent_kzt"),
        "available": col("from_opening"),
    }
    return (
        with_quotes(with_parties, house, as_of)
        .withColumns(derived_columns)
        .drop("quotes")
    )


def _with_running_balances(priced: DataFrame) -> DataFrame:
    """Update ``spent_kzt`` and ``available`` to reflect earlier requests and add posting amounts."""
    leg = col("leg")
    level = col("level")
    delta = col("delta")
    admission_results = (
        admit_in_order(_build_legs(priced))
        .groupBy(col("order_id").alias("request_id"))
        .agg(
            bool_and("accepted").alias("accepted"),
            F.max(when(leg == _LIMIT_LEG, level)).alias("headroom"),
            F.max(when(leg == _DEBIT_LEG, level)).alias("from_level"),
            F.max(when(leg == _DEBIT_LEG, delta)).alias("debited"),
            F.max(when(leg == _CREDIT_LEG, delta)).alias("credited"),
            F.max(when(leg == _CREDIT_LEG, level + delta)).alias("to_balance"),
        )
    )
    is_self_transfer = col("from_account_id") == col("to_account_id")
    debited_balance = col("from_level") + col("debited")
    return priced.join(admission_results, "request_id", "left").withColumns(
        {
            "spent_kzt": coalesce(
                col("daily_limit_kzt") - col("headroom"), "spent_kzt"
            ),
            "available": coalesce(col("from_level").cast(MONEY), "available"),
            "from_balance": when(is_self_transfer, col("to_balance")).otherwise(
                debited_balance
            ),
        }
    )


def _build_legs(priced: DataFrame) -> DataFrame:
    """Explode each request into daily limit, source debit and destination credit legs."""
    remaining_limit = col("daily_limit_kzt") - col("spent_kzt")
    limit_key = concat(lit("limit of "), "customer_id")
    legs = array(
        debit(_LIMIT_LEG, limit_key, remaining_limit, col("amount_kzt"), capped=False),
        debit(_DEBIT_LEG, col("from_account_id"), col("from_opening"), col("debit")),
        credit(_CREDIT_LEG, col("to_account_id"), col("to_opening"), col("credit")),
    )
    return (
        priced.filter("refusal IS NULL AND amount IS NOT NULL")
        .select(
            col("request_id").alias("order_id"),
            col("customer_id").alias("payer"),
            col("postable").alias("eligible"),
            inline(legs),
        )
        .filter("opening IS NOT NULL")
    )


def _result_code(posts: Column) -> Column:
    over_limit = col("spent_kzt") + col("amount_kzt") > col("daily_limit_kzt")
    return coalesce(
        "refusal",
        when(over_limit, "DAILY_LIMIT_EXCEEDED")
        .when(col("available") < col("debit"), "INSUFFICIENT_FUNDS")
        .when(posts, "OK")
        .otherwise("TRANSFER_FAILED"),
    )


def _amount_if_ok(amount: str) -> Column:
    return when(col("code") == "OK", col(amount)).cast(MONEY).alias(amount)


def _error_table_name() -> Column:
    code = col("code")
    return (
        when(code.isin("FROM_ACCOUNT_INACTIVE", "TO_ACCOUNT_INACTIVE"), "accounts")
        .when(code == "CUSTOMER_NOT_ACTIVE", "customers")
        .otherwise("transactions")
    )


def _audit_rejections_with_amounts(
    validated: DataFrame, event: str, as_of: datetime
) -> DataFrame:
    amount_columns = ("amount_kzt", "spent_kzt", "daily_limit_kzt", "available")
    return audit_rejections(
        validated.filter("code != 'OK'"),
        event,
        as_of,
        **{name: col(name) for name in amount_columns},
        needed=col("debit"),
    )


def _build_receipts(settled: DataFrame) -> DataFrame:
    return settled.select(
        "request_id",
        "transaction_id",
        "customer_id",
        lit("ok").alias("status"),
        col("from_account_number").alias("from_account"),
        col("to_account_number").alias("to_account"),
        "amount",
        "currency",
        col("amount_kzt").cast(MONEY),
        lit("Transfer completed").alias("message"),
    )
