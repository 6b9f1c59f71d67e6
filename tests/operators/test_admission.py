import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, inline

from tallyhouse.functions.money import HALF_CENT, MAX_MONEY
from tallyhouse.operators import admission
from tallyhouse.operators.admission import admit_in_order, credit, debit
from tests.support.plans import settings
from tests.support.world import by_key


def run_admission(
    spark, balances: dict[str, int], orders: list[tuple[str, str, int]]
) -> list[bool]:
    orders_df = spark.createDataFrame(
        [
            (
                order_id,
                payer,
                payee,
                amount,
                balances.get(payer, 0),
                balances.get(payee, 0),
                True,
            )
            for order_id, (payer, payee, amount) in enumerate(orders)
        ],
        ["order_id", "payer", "payee", "amount", "payer_has", "payee_has", "eligible"],
    )
    legs = array(
        debit(0, col("payer"), col("payer_has"), col("amount")),
        credit(1, col("payee"), col("payee_has"), col("amount")),
    )
    decisions_df = admit_in_order(
        orders_df.select("order_id", "payer", "eligible", inline(legs))
    )
    decisions = by_key(decisions_df.filter("leg = 0"), "order_id", "accepted")
    return [decisions[order_id] for order_id in range(len(orders))]


def test_resolves_funding_chain_longer_than_block(spark, monkeypatch):
    monkeypatch.setattr(admission, "BLOCK_LEGS", 30)
    chain = [(f"a{n}", f"a{n + 1}", 10) for n in range(40)]
    orders = [chain[5], *chain, ("a40", "a0", 11)]
    assert run_admission(spark, {"a0": 10}, orders) == [False, *[True] * 40, False]


def test_only_chains_longer_than_block_are_processed_sequentially(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(admission, "BLOCK_LEGS", 30)
    chain_lengths = {"w": 8, "x": 8, "y": 8, "z": 20}
    orders = [
        (f"{step % 2}{chain}", f"{1 - step % 2}{chain}", 10 + (step == length - 1))
        for step in range(20)
        for chain, length in chain_lengths.items()
        if step < length
    ]
    with caplog.at_level("INFO", admission.logger.name):
        decisions = run_admission(
            spark, {f"0{chain}": 10 for chain in chain_lengths}, orders
        )
    assert decisions == [amount == 10 for *_, amount in orders]
    (sequential_legs,) = [
        record.args[0] for record in caplog.records if "consecutive" in record.msg
    ]
    assert sequential_legs <= 2 * chain_lengths["z"]


def test_detects_insufficient_funds_for_payer_spanning_blocks(spark, monkeypatch):
    monkeypatch.setattr(admission, "BLOCK_LEGS", 30)
    orders = [("hub", f"a{n}", 10) for n in range(60)] + [("hub", "last", 5)]
    assert run_admission(spark, {"hub": 335}, orders) == [
        *[True] * 33,
        *[False] * 27,
        True,
    ]


def test_retains_counter_state_needed_for_funds_overflow_or_rounding(spark, caplog):
    one = Decimal(1)
    opening_balances = {
        "rich": 100 * one,
        "empty": 0 * one,
        "full": MAX_MONEY - 1,
        "owing": -one,
    }
    cases = [
        ("rich", "empty", one, True),
        ("rich", "full", one, True),
        ("rich", "owing", one, True),
        *[("rich", "rich", one, True)] * 3,
        ("empty", "rich", one, True),
        ("rich", "full", one, False),
        ("rich", "owing", HALF_CENT, True),
    ]
    caplog.set_level("INFO", admission.logger.name)
    with settings(spark, {"execution.arrow.maxRecordsPerBatch": 1}):
        decisions = run_admission(spark, opening_balances, [case[:3] for case in cases])
    assert decisions == [accepted for *_, accepted in cases]
    leg_counts = [
        record.args[0]
        for record in caplog.records
        if record.name == admission.logger.name
    ]
    assert leg_counts == [2 * len(cases)]


@pytest.mark.parametrize("count", [400, 800])
def test_work_scales_linearly_for_hot_account_near_zero_balance(
    spark, monkeypatch, caplog, count
):
    monkeypatch.setattr(admission, "BLOCK_LEGS", 300)
    rng = random.Random(0)
    orders = []
    expected = []
    balance = 0
    for _ in range(count):
        amount = rng.randrange(1, 100)
        is_debit = rng.random() < 0.6
        orders.append(("hub", "shop", amount) if is_debit else ("rich", "hub", amount))
        expected.append(not is_debit or amount <= balance)
        balance += expected[-1] * (-amount if is_debit else amount)

    with caplog.at_level("INFO", admission.logger.name):
        assert run_admission(spark, {"rich": 10**9}, orders) == expected
    leg_counts = [
        record.args[0]
        for record in caplog.records
        if record.name == admission.logger.name
    ]
    assert 2 * count < sum(leg_counts) <= 2 * 2 * count
