import random

import pytest

from tallyhouse.plans.bank import payroll, transfers
from tallyhouse.plans.bank.audit import rebuild_from_log
from tallyhouse.plans.bank.day_close import checked_writes, close_banking_day
from tests.support.awkward import generate_edge_case_tables
from tests.support.one_by_one import ConstraintCheckedBank
from tests.support.parallel import run_cases_concurrently
from tests.support.rows import (
    account,
    payroll_batch,
    change,
    customer,
    request,
    transaction,
)
from tests.support.world import World, bag, by_key

DEPOSIT = {"amount": 7, "currency": "KZT", "type": "deposit"}


@pytest.fixture
def day(world):
    new_account = {"customer_id": "cy", "account_number": "CY", "currency": "KZT"}
    return world.add(
        bank_customers=[customer("ann"), customer("bo"), customer("gone")],
        bank_accounts=[
            account("ANN", "ann", 100),
            account("BO", "bo"),
            account("GONE", "gone"),
        ],
        bank_transactions=[transaction("mistake", "gone", None)],
        row_changes=[
            change(2, "bank_accounts", "INSERT", "cy", new_account),
            change(
                1,
                "bank_customers",
                "INSERT",
                "cy",
                {"iin": "iin-cy", "full_name": "Cy"},
            ),
            change(
                3,
                "bank_accounts",
                "UPDATE",
                "ann",
                {"balance": 500, "account_number": "ANN"},
            ),
            change(4, "bank_accounts", "UPDATE", "bo", {"account_number": "ANN"}),
            change(5, "bank_accounts", "UPDATE", "bo", {"balance": None}),
            change(6, "bank_customers", "DELETE", "gone"),
            change(7, "bank_transactions", "DELETE", "mistake"),
            change(8, "bank_customers", "DELETE", "gone"),
        ],
        transfer_requests=[request(1, "ANN", "CY", 300), request(2, "ANN", "GONE", 1)],
        payroll_batches=[payroll_batch(1, "CY", [("bo", 250)])],
    )


def test_interrupted_day_close_publishes_nothing_and_resumes_to_completion(
    day, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(payroll, "payout", interrupt)
        day.run(close_banking_day)
    assert day.open().stored_tables == []

    monkeypatch.setattr(transfers, "settlement", interrupt)
    summary = {
        (step, outcome): count
        for step, outcome, count in day.run(close_banking_day).collect()
    }

    assert {key: count for key, count in summary.items() if key[0] != "audit"} == {
        ("writes", "applied"): 6,
        ("writes", "account_number_unique"): 1,
        ("writes", "balance_required"): 1,
        ("writes", "still_referenced"): 1,
        ("transfers", "OK"): 1,
        ("transfers", "TO_ACCOUNT_NOT_FOUND"): 1,
        ("payroll", "OK"): 1,
    }
    report = day.read("closing_customer_balance_summary")
    assert bag(day.read("customer_balance_summary")) == bag(report)
    assert bag(day.read("suspicious_activity")) == bag(
        day.read("closing_suspicious_activity")
    )
    assert by_key(report, "account_number", "balance", "balance_rank") == {
        "BO": (250, 1),
        "ANN": (200, 2),
        "CY": (50, 3),
    }
    assert by_key(day.read("bank_transactions"), "type", "amount") == {
        "transfer": 300,
        "salary": 250,
    }
    assert len(by_key(day.read("audit_log"), "log_id")) == 13

    day.run(close_banking_day)
    assert day.open().version == 1


def reused_key_tables() -> dict[str, list[dict]]:
    return {
        "bank_transactions": [transaction("t", None, None)],
        "row_changes": [
            change(1, "bank_transactions", "DELETE", "t"),
            change(2, "bank_transactions", "INSERT", "t", DEPOSIT),
            change(3, "bank_customers", "UPDATE", "nobody", {"iin": "1"}),
            change(
                4, "bank_customers", "INSERT", "ann", {"iin": "1", "full_name": "Ann"}
            ),
            change(
                5, "bank_customers", "UPDATE", "ann", {"iin": "1", "status": "blocked"}
            ),
        ],
    }


def contended_key_tables() -> dict[str, list[dict]]:
    """Build tables with well-formed changes that conflict on primary, unique and foreign keys."""
    choice, names = random.Random(0).choice, "abcdef"

    def make_change(change_id: int) -> dict:
        table, values = choice(
            [
                ("bank_customers", {"iin": choice(names), "full_name": "N"}),
                (
                    "bank_accounts",
                    account(choice(names), choice(names)) | {"balance": change_id},
                ),
                ("bank_transactions", DEPOSIT | {"to_account_id": choice(names)}),
            ]
        )
        action = choice(["INSERT", "INSERT", "UPDATE", "DELETE"])
        return change(
            change_id,
            table,
            action,
            choice(names),
            None if action == "DELETE" else values,
        )

    return {
        "bank_customers": [customer(name, iin=name) for name in "abcd"],
        "bank_accounts": [account(name, name) for name in "abcd"],
        "row_changes": [make_change(change_id) for change_id in range(80)],
    }


def test_key_constraints_are_enforced_in_change_order(spark, tmp_path):
    feeds = {
        "plain": reused_key_tables(),
        "keys": contended_key_tables(),
        "dirty": generate_edge_case_tables(seed=6),
    }

    def run_case(name: str) -> dict:
        warehouse = World(spark, tmp_path / name).add(**feeds[name]).open()
        warehouse.publish(checked_writes(warehouse))
        expected = ConstraintCheckedBank(warehouse.source)
        for table, rows in expected.tables.items():
            assert bag(warehouse.read(table)) == bag(list(rows.values()))
            assert bag(rebuild_from_log(warehouse, table)) == bag(list(rows.values()))
        return expected.outcomes

    outcomes = {
        name: future.result()
        for name, future in run_cases_concurrently(run_case, feeds).items()
    }
    assert outcomes["plain"] == {"applied": 4, "presence": 1}
    assert outcomes["keys"].keys() == {
        "applied",
        "presence",
        "unique",
        "parent",
        "referenced",
    }
