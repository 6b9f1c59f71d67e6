"""Column defaults and integrity constraints for the four bank tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.functions import expr

from tallyhouse.operators.constraints import Check, allowed_values_check

HOME_CURRENCY = "KZT"
ACCOUNT_CURRENCIES = ("KZT", "USD", "EUR", "RUB")
TRANSACTION_TYPES = ("transfer", "deposit", "withdrawal", "salary")
TRANSACTION_STATUSES = ("pending", "completed", "failed", "reversed")


@dataclass(frozen=True)
class TableConstraints:
    """A table's defaults and constraints, in addition to its unique, non-null primary key.

    ``stamped`` columns default to the write timestamp, ``checks`` are named SQL conditions, and
    ``parents`` maps each foreign key column to the table it references. Foreign keys listed in
    ``cascading`` use ON DELETE CASCADE; all others use ON DELETE RESTRICT.
    """

    required: Sequence[str]
    lengths: Mapping[str, int]
    defaults: Mapping[str, object] = field(default_factory=dict)
    stamped: Sequence[str] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)
    unique: Sequence[str] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    cascading: Sequence[str] = ()

    def value_checks(self) -> list[Check]:
        return [
            *[Check(name, expr(condition)) for name, condition in self.checks.items()],
            *[
                allowed_values_check(name, allowed)
                for name, allowed in self.allowed.items()
            ],
        ]


# Listed in dependency order: parent tables precede the tables that reference them.
BANK_TABLES = {
    "bank_customers": TableConstraints(
        required=("iin", "full_name", "status"),
        lengths={"iin": 12, "status": 10},
        defaults={"status": "active", "daily_limit_kzt": 500_000},
        stamped=("created_at",),
        unique=("iin",),
    ),
    "bank_accounts": TableConstraints(
        required=("customer_id", "account_number", "currency", "balance", "is_active"),
        lengths={"currency": 3},
        defaults={"balance": 0, "is_active": True},
        stamped=("opened_at",),
        allowed={"currency": ACCOUNT_CURRENCIES},
        unique=("account_number",),
        parents={"customer_id": "bank_customers"},
        cascading=("customer_id",),
    ),
    "bank_transactions": TableConstraints(
        required=("amount", "currency", "type", "status"),
        lengths={"currency": 3, "type": 20, "status": 20},
        defaults={"status": "pending"},
        stamped=("created_at",),
        checks={"amount_not_negative": "amount >= 0"},
        allowed={"type": TRANSACTION_TYPES, "status": TRANSACTION_STATUSES},
        parents={"from_account_id": "bank_accounts", "to_account_id": "bank_accounts"},
    ),
    "exchange_rates": TableConstraints(
        required=("from_currency", "to_currency", "rate", "valid_from"),
        lengths={"from_currency": 3, "to_currency": 3},
        checks={"rate_positive": "rate > 0"},
    ),
}
