"""Block decisions must match sequential processing for any partitioning of the pending orders."""

import tracemalloc
from collections import Counter
from decimal import ROUND_FLOOR, Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions.money import HALF_CENT, MAX_MONEY
from tallyhouse.operators.admission_block import CENT, decide_block
from tests.support.one_by_one import round_half_up

DECIMAL_FIELDS = dict.fromkeys(["delta", "low", "high", "needs"], pa.decimal128(38, 2))
BOOLEAN_FIELDS = dict.fromkeys(["capped", "half_cent", "accepted"], pa.bool_())
SCHEMA = pa.schema(
    {"order_id": pa.int64(), "counter": pa.int64(), **DECIMAL_FIELDS, **BOOLEAN_FIELDS}
)

balances = st.sampled_from(
    [-3 * CENT, -CENT, 0 * CENT, 4 * CENT, 9 * CENT, MAX_MONEY - 3 * CENT]
)
accounts = st.integers(0, 2)
amounts = st.integers(1, 12).map(lambda half_cents: half_cents * HALF_CENT)


def admit_sequentially(
    opening_balances: list[Decimal], orders: list[tuple]
) -> list[list[Decimal] | None]:
    """Return the payer and payee balance deltas for each order, or None for a rejected order."""
    current_balances = list(opening_balances)
    results = []
    for payer, payee, amount, _ in orders:
        new_balances, deltas = list(current_balances), []
        for account, change in ((payer, -amount), (payee, amount)):
            deltas.append(
                round_half_up(new_balances[account] + change) - new_balances[account]
            )
            new_balances[account] += deltas[-1]
        accepted = (
            current_balances[payer] >= amount and new_balances[payee] <= MAX_MONEY
        )
        current_balances = new_balances if accepted else current_balances
        results.append(deltas if accepted else None)
    return results


def bounded_legs(opening_balances: list[Decimal], orders: list[tuple]):
    """Yield the block's legs with balance bounds that treat all other orders as undecided."""
    debits, credits = Counter(), Counter()
    for order_id, (payer, payee, amount, in_block) in enumerate(orders):
        for account, change in ((payer, -amount), (payee, amount)):
            delta = (change + HALF_CENT).quantize(CENT, ROUND_FLOOR)
            if in_block:
                yield {
                    "order_id": order_id,
                    "counter": account,
                    "delta": delta,
                    "low": opening_balances[account] + debits[account],
                    "high": opening_balances[account] + credits[account],
                    "needs": round_half_up(amount) if change < 0 else None,
                    "capped": True,
                    "half_cent": change > 0
                    and delta != change
                    and opening_balances[account] < 0,
                }
            (debits if delta < 0 else credits)[account] += delta


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    opening_balances=st.lists(balances, min_size=3, max_size=3),
    orders=st.lists(st.tuples(accounts, accounts, amounts, st.booleans()), max_size=15),
)
def test_decisions_match_reference_and_prefix_is_always_decided(
    opening_balances, orders
):
    block = pa.RecordBatch.from_pylist(
        list(bounded_legs(opening_balances, orders)), SCHEMA
    )
    legs = [leg for batch in decide_block(iter([block])) for leg in batch.to_pylist()]
    expected = admit_sequentially(opening_balances, orders)

    for debit, credit in zip(legs[::2], legs[1::2]):
        order_id = debit["order_id"]
        if debit["accepted"] is None:
            assert not all(in_block for *_, in_block in orders[:order_id])
        else:
            assert expected[order_id] == (
                [debit["delta"], credit["delta"]] if debit["accepted"] else None
            )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    opening_balances=st.lists(balances, min_size=3, max_size=3),
    orders=st.lists(st.tuples(accounts, accounts, amounts, st.just(True)), max_size=15),
    payments_per_order=st.integers(1, 4),
    batch_size=st.integers(1, 7),
)
def test_order_can_span_multiple_batches(
    opening_balances, orders, payments_per_order, batch_size
):
    legs = bounded_legs(opening_balances, orders)
    legs = [leg | {"order_id": leg["order_id"] // payments_per_order} for leg in legs]
    block = pa.Table.from_pylist(legs, SCHEMA)
    unbatched, batched = (
        pa.Table.from_batches(decide_block(iter(block.to_batches(max_rows))), SCHEMA)
        for max_rows in (None, batch_size)
    )
    assert len(batched) == len(legs)
    assert batched.equals(unbatched)


def test_peak_memory_does_not_grow_with_block_size():
    def measure_peak_memory(order_count: int) -> int:
        orders = [
            (order_id % 2, 1 - order_id % 2, CENT, True)
            for order_id in range(order_count)
        ]
        block = pa.RecordBatch.from_pylist(
            list(bounded_legs([CENT, 0 * CENT], orders)), SCHEMA
        )
        tracemalloc.start()
        try:
            accepted = sum(
                batch["accepted"].true_count for batch in decide_block(iter([block]))
            )
            assert accepted == 2 * order_count
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    # Discard the first run as a warm-up, since it also loads modules.
    _ = measure_peak_memory(1)
    small_peak = measure_peak_memory(2_000)
    large_peak = measure_peak_memory(20_000)
    assert large_peak < 1.5 * small_peak
