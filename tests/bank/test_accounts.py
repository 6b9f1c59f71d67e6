import hashlib
import json
import uuid
from collections import Counter

from tallyhouse.functions.dates import DEFAULT_AS_OF
from tallyhouse.plans.bank import accounts
from tests.support.rows import account, change, customer, transaction
from tests.support.world import bag, by_key, read_tables, records


def test_new_accounts_are_derived_from_customer_id(spark, sample_source):
    opened = records(accounts.open_customer_accounts(spark, sample_source))
    customers = read_tables(sample_source, "bank_customers")["bank_customers"]
    sorted_ids = sorted(row["customer_id"] for row in customers)

    assert {row["ordinal"]: row["customer_id"] for row in opened} == dict(
        enumerate(sorted_ids, 1)
    )
    assert len({uuid.UUID(row["account_id"]) for row in opened}) == len(customers)
    for row in opened:
        digest = hashlib.md5(row["customer_id"].encode()).hexdigest()
        assert row["account_number"] == f"KZ{digest[:18]}"
        assert row["currency"] == ["USD", "KZT", "EUR", "RUB"][row["ordinal"] % 4]
    balance_histogram = Counter((row["balance"] - 10_000) // 25_000 for row in opened)
    assert balance_histogram.keys() == {0, 1, 2, 3}
    assert min(balance_histogram.values()) > len(opened) / 5


def test_rerun_opens_accounts_only_for_new_customers(world):
    world.add(bank_customers=[customer("m")], bank_accounts=[account("OLD", "m")])
    world.run(accounts.open_customer_accounts)
    opened = world.add(bank_customers=[customer("a")]).run(
        accounts.open_customer_accounts
    )
    assert by_key(opened, "customer_id", "ordinal") == {"m": 1, "a": 2}
    assert len(by_key(world.read("bank_accounts"), "account_number")) == 3


def test_generated_transfers_are_valid_and_deterministic(spark, awkward_source):
    rows = records(accounts.generate_transactions(spark, awkward_source, per_account=3))
    account_ids = {f"a{n}" for n in range(20)}
    assert Counter(row["from_account_id"] for row in rows) == dict.fromkeys(
        account_ids, 3
    )
    for row in rows:
        assert row["to_account_id"] in account_ids - {row["from_account_id"]}
        assert 50 <= row["amount"] <= 1_050
        assert row["currency"] != "KZT" or row["amount_kzt"] == row["amount"]
        assert (
            DEFAULT_AS_OF - accounts.SAMPLE_PERIOD < row["created_at"] <= DEFAULT_AS_OF
        )
    assert bag(
        accounts.generate_transactions(spark, awkward_source, per_account=3)
    ) == bag(rows)


def test_customer_delete_cascades_to_accounts_and_is_audited(world):
    world.add(
        bank_customers=[customer("idle"), customer("busy")],
        bank_accounts=[
            account("IDLE", "idle", 7),
            account("USED", "busy"),
            account("SPARE", "busy"),
        ],
        bank_transactions=[transaction("t", "used", "used")],
        row_changes=[
            change(1, "bank_customers", "DELETE", "idle"),
            change(2, "bank_customers", "DELETE", "busy"),
        ],
    ).run(accounts.delete_customers_cascade)

    assert by_key(world.read("bank_customers"), "customer_id").keys() == {"busy"}
    assert by_key(world.read("bank_accounts"), "account_id").keys() == {"used", "spare"}
    audit_log = by_key(
        world.read("audit_log"), "table_name", "action", "old_values", "new_values"
    )
    action, old, new = audit_log["bank_accounts"]
    assert (len(audit_log), action, json.loads(old)["balance"], new) == (
        2,
        "DELETE",
        7,
        None,
    )
