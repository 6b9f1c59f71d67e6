"""Factories for synthetic rows, with defaults so tests specify only the relevant columns."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

NOON = datetime(2024, 6, 30, 12, tzinfo=timezone.utc)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def at(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def customer(name: str, limit=None, **columns) -> dict:
    return {
        "customer_id": name,
        "iin": f"iin-{name}",
        "full_name": name.title(),
        "status": "active",
        "daily_limit_kzt": money(limit),
    } | columns


def account(
    number: str, owner_id: str, balance=0, currency: str = "KZT", **columns
) -> dict:
    return {
        "account_id": number.lower(),
        "customer_id": owner_id,
        "account_number": number,
        "currency": currency,
        "balance": money(balance),
        "is_active": True,
    } | columns


def rate(source: str, target: str, value, **columns) -> dict:
    return {
        "rate_id": f"{source}-{target}-{value}",
        "from_currency": source,
        "to_currency": target,
        "rate": money(value),
        "valid_from": at(days=-1),
    } | columns


def transaction(
    row_id: str, payer: str | None, payee: str | None, kzt_amount=1, **columns
) -> dict:
    return {
        "transaction_id": row_id,
        "from_account_id": payer,
        "to_account_id": payee,
        "amount": abs(money(kzt_amount or 0)),
        "currency": "KZT",
        "amount_kzt": money(kzt_amount),
        "type": "transfer",
        "status": "completed",
        "created_at": NOON,
    } | columns


def request(
    request_id: int, payer: str | None, payee: str | None, amount, currency="KZT"
) -> dict:
    return {
        "request_id": request_id,
        "from_account_number": payer,
        "to_account_number": payee,
        "amount": money(amount),
        "currency": currency,
        "description": f"request {request_id}",
    }


def payroll_batch(batch_id: int, company_account: str | None, payments) -> dict:
    """Build a payroll batch. ``payments`` is raw JSON text or a list of (customer, amount) pairs."""
    if isinstance(payments, list):
        payment_records = [
            {"iin": f"iin-{name}", "amount": amount} for name, amount in payments
        ]
        payments = json.dumps(payment_records)
    return {
        "batch_id": batch_id,
        "company_account_number": company_account,
        "payments": payments,
    }


def change(seq: int, table: str, action: str, row_id, values=None, **columns) -> dict:
    """Build a change record. ``values`` is raw JSON text or a dict to serialize."""
    return {
        "change_id": seq,
        "statement_id": seq,
        "table_name": table,
        "action": action,
        "record_id": None if row_id is None else str(row_id),
        "new_values": json.dumps(values) if isinstance(values, dict) else values,
        "changed_by": "clerk",
        "changed_at": NOON,
    } | columns


def employee(
    row_id: int, department: str | None = "IT", salary=50_000, **columns
) -> dict:
    return {
        "emp_id": row_id,
        "first_name": f"First{row_id}",
        "last_name": f"Last{row_id}",
        "department": department,
        "salary": money(salary),
        "status": "Active",
    } | columns


def department(row_id: int, name: str | None, **columns) -> dict:
    return {"dept_id": row_id, "dept_name": name} | columns


def project(row_id: int, dept_id: int | None, budget, **columns) -> dict:
    return {
        "project_id": row_id,
        "project_name": f"Project {row_id}",
        "dept_id": dept_id,
        "budget": money(budget),
    } | columns


def project_assignment(
    row_id: int, emp_id: int | None, project_id: int | None, hours=1, **columns
) -> dict:
    return {
        "assignment_id": row_id,
        "employee_id": emp_id,
        "project_id": project_id,
        "hours_worked": money(hours),
    } | columns
