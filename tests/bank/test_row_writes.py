from pathlib import Path

import pytest

from tallyhouse.operators import joins
from tallyhouse.plans.bank.accounts import open_customer_accounts
from tallyhouse.plans.bank.fraud import flag_large_amount
from tallyhouse.plans.bank.loads import load_customers, load_transactions_atomic
from tallyhouse.plans.bank.merges import merge_transaction_status
from tallyhouse.plans.bank.postings import post_pending_transfers
from tests.support.plans import explain_plan, record_writes, count_scans
from tests.support.rows import NOON, account, at, change, customer, transaction
from tests.support.world import bag, by_key


def test_load_stores_valid_rows_and_quarantines_invalid_rows_with_failed_rule(world):
    def make_insert(change_id, key, **values):
        return change(
            change_id, "bank_customers", "INSERT", key, {"full_name": "N", **values}
        )

    world.add(
        bank_customers=[customer("old")],
        row_changes=[
            make_insert(1, "a", iin="1", status=None),
            make_insert(2, "a", iin="1", daily_limit_kzt=None),
            make_insert(3, "b", iin="1"),
            make_insert(4, "old", iin="2"),
            make_insert(5, "c", iin="3"),
        ],
    )
    world.run(load_customers)
    customers = world.read("bank_customers")
    assert by_key(
        customers, "customer_id", "status", "daily_limit_kzt", "created_at"
    ) == {
        "old": ("active", None, None),
        "a": ("active", None, NOON),
        "c": ("active", 500_000, NOON),
    }
    assert by_key(world.read("bank_customers_quarantine"), "change_id", "rule") == {
        1: "status_required",
        3: "iin_unique",
        4: "primary_key",
    }


def test_statement_is_loaded_atomically(world):
    def make_insert(change_id, statement_id, amount):
        values = {"amount": amount, "currency": "KZT", "type": "deposit"}
        return change(
            change_id,
            "bank_transactions",
            "INSERT",
            change_id,
            values,
            statement_id=statement_id,
        )

    world.add(
        row_changes=[
            make_insert(1, 1, 5),
            make_insert(2, 1, 6),
            make_insert(3, 2, 7),
            make_insert(4, 2, -1),
        ]
    )
    world.run(load_transactions_atomic)
    world.add(row_changes=[make_insert(5, 2, 8)])

    results = world.run(load_transactions_atomic)
    assert by_key(results, "statement_id", "row_count", "sqlstate") == {
        1: (2, None),
        2: (3, "23514"),
    }
    ledger = by_key(world.read("bank_transactions"), "transaction_id", "status")
    assert ledger == {"1": "pending", "2": "pending"}
    assert by_key(world.read("bank_transactions_quarantine"), "change_id").keys() == {
        3,
        4,
        5,
    }

    world.add(row_changes=[make_insert(6, 1, -1)]).run(load_transactions_atomic)
    assert world.read("bank_transactions").isEmpty()
    assert len(by_key(world.read("bank_transactions_quarantine"), "change_id")) == 6


def test_merge_accepts_iso8601_timestamps_with_utc_offset(world):
    valid = [
        *(
            "2024-06-30T12:00Z",
            "2024-06-30T17:00:00+05",
            "2024-06-30T17:30:00,000+0530",
        ),
        *("20240630T120000Z", "2024-06-30T08:00-04:00"),
    ]
    invalid = [
        "2024-06-30T12:00:00",
        "2024-06-30",
        "2024-02-30T12:00Z",
        "2024-06-30T12:61Z",
    ]
    world.add(
        bank_transactions=[transaction(text, "a", "b") for text in valid + invalid],
        row_changes=[
            change(
                change_id, "bank_transactions", "UPDATE", text, {"completed_at": text}
            )
            for change_id, text in enumerate(valid + invalid)
        ],
    )
    merged = by_key(
        world.run(merge_transaction_status), "transaction_id", "completed_at"
    )
    assert merged == dict.fromkeys(valid, NOON)


def test_posting_writes_only_changed_partitions_and_keeps_new_rows_visible(world):
    def list_partitions() -> list[str]:
        return sorted(
            path.name for path in Path(world.store).glob("bank_transactions/*/day=*")
        )

    def make_pending(name: str, kzt: int, days: int) -> dict:
        return transaction(
            name, "a", "a", kzt, status="pending", created_at=at(days=days)
        )

    world.add(
        bank_accounts=[account("A", "ann")],
        bank_transactions=[transaction("t", "a", "a")],
    )
    world.run(post_pending_transfers)
    assert list_partitions() == []

    world.add(bank_transactions=[make_pending("small", 1, -1)]).run(
        post_pending_transfers
    )
    world.add(bank_transactions=[make_pending("large", 9_000_000, -1)])
    assert by_key(world.run(flag_large_amount), "transaction_id", "status") == {
        "large": "pending"
    }
    for _ in range(2):
        world.run(post_pending_transfers)
        assert list_partitions() == [
            "day=2024-06-29",
            "day=2024-06-29",
            "day=2024-06-30",
        ]


def test_status_merge_rewrites_only_affected_partitions_and_ignores_arrival_order(
    world,
):
    def make_update(change_id, key, **values):
        return change(change_id, "bank_transactions", "UPDATE", key, values)

    days = {"old": at(days=-3), "new": NOON, "undated": None}
    world.add(
        bank_transactions=[
            transaction(name, "a", "b", created_at=day) for name, day in days.items()
        ],
        row_changes=[
            make_update(5, "new", status="reversed"),
            make_update(6, "gone", status="failed"),
        ],
    )
    world.run(merge_transaction_status)
    unaffected_files = (
        world.open().read("bank_transactions", {"2024-06-27"}).inputFiles()
    )

    late_update = make_update(
        2, "new", status="failed", completed_at="2024-06-30T17:00:00+05:00"
    )
    world.add(row_changes=[late_update, make_update(7, "undated", status="pending")])
    world.run(merge_transaction_status)

    assert by_key(
        world.read("bank_transactions"), "transaction_id", "status", "completed_at"
    ) == {
        "old": ("completed", None),
        "new": ("reversed", NOON),
        "undated": ("pending", None),
    }
    assert (
        world.open().read("bank_transactions", {"2024-06-27"}).inputFiles()
        == unaffected_files
    )
    assert by_key(world.read("skipped_status_updates"), "change_id", "reason") == {
        6: "record_not_found"
    }


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
@pytest.mark.parametrize(
    ("job", "scans"), [(merge_transaction_status, 2), (post_pending_transfers, 3)]
)
def test_completing_transfers_looks_up_ledger_ids_once(
    world, monkeypatch, job, scans, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    ids = [None, None, "twice", "twice", *map(str, range(40))]
    others = [
        transaction(key, None, None, created_at=at(days=n % 3))
        for n, key in enumerate(ids)
    ]
    world.add(
        bank_transactions=others,
        bank_accounts=[account("A", "ann"), account("B", "bo")],
    )
    original_rows = bag(world.read("bank_transactions"))

    def complete_transfers(change_ids: range) -> None:
        values = {"status": "completed"}
        world.add(
            bank_transactions=[
                *[
                    transaction(f"new {n}", "a", "b", status="pending")
                    for n in change_ids
                ],
                transaction(
                    f"new {change_ids[0]}", "a", "b", status="failed", created_at=None
                ),
            ],
            row_changes=[
                change(n, "bank_transactions", "UPDATE", f"new {n}", values)
                for n in change_ids
            ],
        ).run(job)

    written_dfs = record_writes(monkeypatch)
    complete_transfers(range(30))
    assert count_scans("bank_transactions", *written_dfs) == scans
    complete_transfers(range(30, 60))

    ledger = world.read("bank_transactions")
    assert bag(ledger.filter("from_account_id IS NULL")) == original_rows
    status_counts = (
        ledger.filter("from_account_id IS NOT NULL").groupBy("status").count()
    )
    assert by_key(status_counts, "status", "count") == {"completed": 62}


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (open_customer_accounts, "account_number"),
        (load_transactions_atomic, "statement_id"),
    ],
)
def test_join_shared_by_multiple_outputs_runs_once(world, monkeypatch, job, key):
    deposit = {"amount": 7, "currency": "KZT", "type": "deposit"}
    world.add(
        bank_customers=[customer("ann")],
        row_changes=[change(1, "bank_transactions", "INSERT", "t", deposit)],
    )
    written_dfs = record_writes(monkeypatch)
    world.run(job)
    plan_lines = [line for df in written_dfs for line in explain_plan(df).splitlines()]
    assert sum("Join" in line and key in line for line in plan_lines) == 1
    assert world.read("audit_log").count() == 1
