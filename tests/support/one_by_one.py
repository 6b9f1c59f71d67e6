"""Sequential, row-by-row reference implementations of the order-dependent jobs."""

import json
import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from tallyhouse.functions.dates import DEFAULT_AS_OF
from tallyhouse.plans.bank.tables import BANK_TABLES
from tallyhouse.sources.schemas import primary_key_of, schema_of
from tests.support.world import read_tables

BANK_TABLE_NAMES = (
    "bank_customers",
    "bank_accounts",
    "bank_transactions",
    "exchange_rates",
)
INSERT_DEFAULTS = {
    "bank_customers": {"status": "active", "daily_limit_kzt": Decimal(500_000)},
    "bank_accounts": {"balance": Decimal(0), "is_active": True},
    "bank_transactions": {"status": "pending"},
    "exchange_rates": {},
}


class RejectedError(Exception):
    pass


def deduplicate_and_sort(feed: list[dict], key: str) -> list[dict]:
    return [row for _, row in sorted({row[key]: row for row in feed}.items())]


def round_half_up(value: Decimal, scale: int = 2) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)


def require(condition: object, error_code: str) -> None:
    if not condition:
        raise RejectedError(error_code)


def to_stored_amount(value: Decimal, error_code: str) -> Decimal:
    require(abs(round_half_up(value)) < 10**16, error_code)
    return round_half_up(value)


def parse_json(text: str | None):
    try:
        return json.loads(text or "", parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None


class ReferenceBank:
    """In-memory bank model that processes transfers and payroll batches sequentially."""

    def __init__(self, source: str):
        tables = read_tables(source, *BANK_TABLE_NAMES)
        self.customers = {row["customer_id"]: row for row in tables["bank_customers"]}
        self.accounts = {row["account_number"]: row for row in tables["bank_accounts"]}
        self.balances = {
            account_number: row["balance"]
            for account_number, row in self.accounts.items()
        }
        self.payees = {}
        for row in self.accounts.values():
            if row["is_active"]:
                self.payees.setdefault(
                    self.customers[row["customer_id"]]["iin"], []
                ).append(row)

        self.rates = {}
        sorted_rates = sorted(
            tables["exchange_rates"], key=lambda row: row["rate_id"], reverse=True
        )
        for row in sorted(sorted_rates, key=lambda row: row["valid_from"]):
            if (
                not row["valid_to"]
                or row["valid_from"] <= DEFAULT_AS_OF <= row["valid_to"]
            ):
                self.rates[row["from_currency"], row["to_currency"]] = row["rate"]

        account_owners = {
            row["account_id"]: row["customer_id"] for row in self.accounts.values()
        }
        self.spent = Counter()
        for row in tables["bank_transactions"]:
            is_as_of_date = (
                row["created_at"] and row["created_at"].date() == DEFAULT_AS_OF.date()
            )
            if is_as_of_date and row["status"] == "completed":
                self.spent[account_owners.get(row["from_account_id"])] += (
                    row["amount_kzt"] or 0
                )

    def settle(self, requests: list[dict]) -> dict[int, tuple]:
        return self._serve(requests, "request_id", self._transfer, figures=3)

    def pay(self, batches: list[dict]) -> dict[int, tuple]:
        return self._serve(batches, "batch_id", self._pay_batch, figures=4)

    def _serve(
        self, feed: list[dict], key: str, handler, figures: int
    ) -> dict[int, tuple]:
        outcomes = {}
        with localcontext(prec=60):
            for row in deduplicate_and_sort(feed, key):
                try:
                    outcomes[row[key]] = ("OK", *handler(row))
                except RejectedError as error:
                    outcomes[row[key]] = (str(error), *[None] * figures)
        return outcomes

    def _rate(self, source: str | None, target: str) -> Decimal | None:
        return Decimal(1) if source == target else self.rates.get((source, target))

    def _transfer(self, request: dict) -> tuple:
        amount = request["amount"]
        currency = request["currency"]
        payer = request["from_account_number"]
        payee = request["to_account_number"]
        require(amount is None or amount > 0, "INVALID_AMOUNT")
        require(payer in self.accounts, "FROM_ACCOUNT_NOT_FOUND")
        require(payee in self.accounts, "TO_ACCOUNT_NOT_FOUND")
        require(self.accounts[payer]["is_active"], "FROM_ACCOUNT_INACTIVE")
        require(self.accounts[payee]["is_active"], "TO_ACCOUNT_INACTIVE")
        sender_id = self.accounts[payer]["customer_id"]
        require(self.customers[sender_id]["status"] == "active", "CUSTOMER_NOT_ACTIVE")
        debit_rate = self._rate(currency, self.accounts[payer]["currency"])
        credit_rate = self._rate(currency, self.accounts[payee]["currency"])
        require(debit_rate and self._rate(currency, "KZT"), "NO_RATE")
        require(amount, "TRANSFER_FAILED")
        amount_kzt = round_half_up(amount * self._rate(currency, "KZT"))
        limit = self.customers[sender_id]["daily_limit_kzt"]
        require(
            limit is None or self.spent[sender_id] + amount_kzt <= limit,
            "DAILY_LIMIT_EXCEEDED",
        )
        require(self.balances[payer] >= amount * debit_rate, "INSUFFICIENT_FUNDS")
        require(credit_rate and amount_kzt < 10**16, "TRANSFER_FAILED")
        self._post(
            [(payer, -amount * debit_rate), (payee, amount * credit_rate)],
            "TRANSFER_FAILED",
        )
        self.spent[sender_id] += amount_kzt
        return amount_kzt, self.balances[payer], self.balances[payee]

    def _pay_batch(self, batch: dict) -> tuple:
        company_account = batch["company_account_number"]
        payments = parse_json(batch["payments"])
        require(company_account in self.accounts, "COMPANY_ACCOUNT_NOT_FOUND")
        require(self.accounts[company_account]["is_active"], "COMPANY_ACCOUNT_INACTIVE")
        require(isinstance(payments, list), "BAD_PAYMENTS")
        for payment in payments:
            require(isinstance(payment, dict), "BAD_PAYMENTS")
            require(isinstance(payment.get("amount"), Decimal | None), "BAD_PAYMENTS")
        amounts = [
            row.get("amount") and round_half_up(row["amount"]) for row in payments
        ]
        total = sum((amount or 0 for amount in amounts), Decimal(0))
        require(self.balances[company_account] >= total, "INSUFFICIENT_COMPANY_FUNDS")

        currency = self.accounts[company_account]["currency"]
        credits = []
        for payment, amount in zip(payments, amounts):
            payee = min(
                self.payees.get(payment.get("iin"), []),
                key=lambda row: (row["currency"] != currency, row["account_number"]),
                default=None,
            )
            rate = payee and self._rate(currency, payee["currency"])
            if rate:
                kzt_rate = self._rate(currency, "KZT")
                require(
                    amount is not None and amount >= 0 and kzt_rate,
                    "BATCH_APPLY_FAILED",
                )
                to_stored_amount(amount * kzt_rate, "BATCH_APPLY_FAILED")
                credits.append((payee["account_number"], amount * rate))
        to_stored_amount(total, "BATCH_APPLY_FAILED")
        self._post([(company_account, -total), *credits], "BATCH_APPLY_FAILED")
        return (
            len(credits),
            len(payments) - len(credits),
            total,
            self.balances[company_account],
        )

    def _post(self, legs: list[tuple[str, Decimal]], error_code: str) -> None:
        staged = {}
        for account_number, amount in legs:
            staged[account_number] = to_stored_amount(
                staged.get(account_number, self.balances[account_number]) + amount,
                error_code,
            )
        self.balances.update(staged)


def replay(
    source: str, table: str, payload_columns: tuple[str, ...] = ()
) -> tuple[dict, dict]:
    """Replay a table's changes; return final rows by key and (old, new) images by change ID."""
    key_field, *fields = schema_of(table).fields
    tables = read_tables(source, table, "row_changes")
    rows_by_key = {row[key_field.name]: row for row in tables[table]}
    row_images = {}
    for change in deduplicate_and_sort(tables["row_changes"], "change_id"):
        record_id = change["record_id"]
        action = change["action"]
        old_row = rows_by_key.get(record_id)
        new_row = None
        if (
            change["table_name"] != table
            or record_id is None
            or (action == "INSERT") == bool(old_row)
        ):
            continue
        if action != "DELETE":
            payload_fields = [
                field
                for field in fields
                if not payload_columns or field.name in payload_columns
            ]
            try:
                new_values = _cast_values(
                    parse_json(change["new_values"]), payload_fields
                )
            except (RejectedError, ValueError):
                continue
            timestamps = dict.fromkeys(
                ["created_at", "opened_at"], change["changed_at"]
            )
            base_row = old_row or {
                key_field.name: record_id,
                **timestamps,
                **INSERT_DEFAULTS[table],
            }
            new_row = {
                field.name: (base_row | new_values).get(field.name)
                for field in (key_field, *fields)
            }
        row_images[change["change_id"]] = (old_row, new_row)
        rows_by_key[record_id] = new_row
    return {key: row for key, row in rows_by_key.items() if row}, row_images


def parse_row_image(text: str | None, table: str) -> dict | None:
    """Parse a logged JSON row image using the table's schema."""
    return text and _cast_values(parse_json(text), schema_of(table).fields)


def _cast_values(document, fields) -> dict:
    require(isinstance(document, dict), "no object")
    return {
        field.name: _cast_value(document[field.name], field.dataType)
        for field in fields
        if field.name in document
    }


def _cast_value(value, data_type):
    type_name = data_type.typeName()
    if value is None:
        return None
    if type_name == "string":
        return json.dumps(value) if isinstance(value, bool) else str(value)
    if type_name == "timestamp":
        require(
            isinstance(value, str) and re.fullmatch(r"[\d-]{10}T[\d:.]{8,}Z", value),
            type_name,
        )
        return datetime.fromisoformat(value)
    require(isinstance(value, bool if type_name == "boolean" else Decimal), type_name)
    if type_name == "decimal":
        value = round_half_up(value, data_type.scale)
        require(abs(value) < 10 ** (data_type.precision - data_type.scale), type_name)
    return value


class ConstraintCheckedBank:
    """In-memory model of the four bank tables that applies changes in order and enforces constraints."""

    def __init__(self, source: str):
        tables = read_tables(source, *BANK_TABLE_NAMES, "row_changes")
        self.tables = {
            name: {row[primary_key_of(name)]: row for row in tables[name]}
            for name in BANK_TABLE_NAMES
        }
        self.outcomes = Counter()
        for change in deduplicate_and_sort(tables["row_changes"], "change_id"):
            try:
                self._apply(change["table_name"], change["record_id"], change)
                self.outcomes["applied"] += 1
            except (RejectedError, ValueError) as error:
                self.outcomes[str(error)] += 1

    def _apply(self, table: str, record_id: str | None, change: dict) -> None:
        require(table in BANK_TABLE_NAMES and record_id is not None, "no target")
        rows, (key_field, *fields) = self.tables[table], schema_of(table).fields
        require((change["action"] == "INSERT") != (record_id in rows), "presence")
        if change["action"] == "DELETE":
            return self._delete(table, record_id)
        timestamps = dict.fromkeys(["created_at", "opened_at"], change["changed_at"])
        base_row = rows.get(record_id) or {
            key_field.name: record_id,
            **timestamps,
            **INSERT_DEFAULTS[table],
        }
        merged_values = base_row | _cast_values(
            parse_json(change["new_values"]), fields
        )
        new_row = {
            field.name: merged_values.get(field.name) for field in (key_field, *fields)
        }

        constraints = BANK_TABLES[table]
        require(
            all(new_row[column] is not None for column in constraints.required),
            "required",
        )
        require(
            all(
                len(new_row[column]) <= max_length
                for column, max_length in constraints.lengths.items()
            ),
            "length",
        )
        require(
            all(
                new_row[column] in allowed
                for column, allowed in constraints.allowed.items()
            ),
            "value",
        )
        require(new_row.get("amount", 0) >= 0 and new_row.get("rate", 1) > 0, "value")
        for column in constraints.unique:
            require(
                all(
                    row[column] != new_row[column] or key == record_id
                    for key, row in rows.items()
                ),
                "unique",
            )
        for column, parent_table in constraints.parents.items():
            require(
                new_row[column] is None or new_row[column] in self.tables[parent_table],
                "parent",
            )
        rows[record_id] = new_row

    def _delete(self, table: str, record_id: str) -> None:
        accounts = self.tables["bank_accounts"]
        accounts_to_delete = {
            account_id
            for account_id, row in accounts.items()
            if row.get(primary_key_of(table)) == record_id
        }
        for row in self.tables["bank_transactions"].values():
            require(
                accounts_to_delete.isdisjoint(
                    [row["from_account_id"], row["to_account_id"]]
                ),
                "referenced",
            )
        for account_id in accounts_to_delete:
            del accounts[account_id]
        self.tables[table].pop(record_id, None)
