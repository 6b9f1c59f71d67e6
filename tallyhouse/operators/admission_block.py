"""Executor-side logic for ``admission``: process one bounded block of legs sequentially."""

import sys
from collections.abc import Iterator
from decimal import Context, Decimal, localcontext
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle

from tallyhouse.functions.money import MAX_MONEY

CENT = Decimal("0.01")
# A leg takes about 1 KB as Python objects, so only this many are converted from Arrow at a time.
LEGS_PER_CHUNK = 2_000

_FIELDS = [
    "order_id",
    "counter",
    "delta",
    "low",
    "high",
    "needs",
    "capped",
    "half_cent",
]
_ZERO_SHIFT = (0, 0)


def decide_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set ``accepted`` where the bounds determine the outcome, and ``delta`` to the posted amount.

    Results are streamed chunk by chunk. The only state retained is two bound shifts per counter.
    If the input has a ``doubt_ahead`` column, a counter's state is evicted once the flag is false.
    """
    bound_shifts = {}
    for chunk in _chunk_by_order(batches):
        yield from _decide_chunk(chunk, bound_shifts).to_batches()
        if "doubt_ahead" in chunk.column_names:
            _evict_finished_counters(chunk, bound_shifts)


def _evict_finished_counters(chunk: pa.Table, bound_shifts: dict) -> None:
    for counter, uncertain_leg_follows in zip(
        chunk["counter"].to_pylist(), chunk["doubt_ahead"].to_pylist()
    ):
        if not uncertain_leg_follows:
            bound_shifts.pop(counter, None)


def _chunk_by_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield chunks of about ``LEGS_PER_CHUNK`` legs, without splitting an order."""
    batch_slices = (
        batch.slice(offset, LEGS_PER_CHUNK)
        for batch in batches
        for offset in range(0, len(batch), LEGS_PER_CHUNK)
    )
    buffer = []
    for batch_slice in batch_slices:
        order_ids = batch_slice["order_id"].to_pylist()
        last_order_start = order_ids.index(order_ids[-1])
        if last_order_start:
            buffer.append(batch_slice.slice(0, last_order_start))
        if buffer and buffer[-1]["order_id"][-1].as_py() != order_ids[-1]:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch_slice.slice(last_order_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _decide_chunk(chunk: pa.Table, bound_shifts: dict) -> pa.Table:
    legs = zip(*(chunk[name].to_numpy().tolist() for name in _FIELDS))
    decisions, deltas = [], []
    with localcontext(Context(prec=60)):
        for _, order_legs in groupby(legs, key=itemgetter(0)):
            decision, order_deltas = _decide_order(list(order_legs), bound_shifts)
            decisions += [decision] * len(order_deltas)
            deltas += order_deltas
    for name, values in (("accepted", decisions), ("delta", deltas)):
        column = pa.array(values, chunk.schema.field(name).type)
        chunk = chunk.set_column(chunk.schema.get_field_index(name), name, column)
    return chunk


def _decide_order(
    legs: list[tuple], bound_shifts: dict
) -> tuple[bool | None, list[Decimal]]:
    """Return True (accepted), False (rejected) or None (pending), along with each leg's delta.

    ``bound_shifts`` tracks how far this block's decisions have shifted each counter's bounds. While
    an order is pending, its debits count toward the lower bounds and its credits toward the upper.
    """
    requested_deltas = [delta for _, _, delta, *_ in legs]
    is_certain = True
    posted_deltas = []
    tentative_shifts = {}
    for _, counter, delta, low, high, min_required, capped, half_cent in legs:
        low_shift, high_shift = tentative_shifts.get(counter) or bound_shifts.get(
            counter, _ZERO_SHIFT
        )
        low, high = low + low_shift, high + high_shift
        min_delta = delta - CENT if half_cent and low + delta <= 0 else delta
        max_delta = delta - CENT if half_cent and high + delta <= 0 else delta
        if _violates_limits(high, low + min_delta, min_required, capped):
            _release_reservations(legs, bound_shifts)
            return False, requested_deltas
        is_certain = (
            is_certain
            and min_delta == max_delta
            and not _violates_limits(low, high + max_delta, min_required, capped)
        )
        posted_deltas.append(min_delta)
        tentative_shifts[counter] = low_shift + min_delta - min(
            delta, 0
        ), high_shift + max_delta - max(delta, 0)
    if not is_certain:
        return None, requested_deltas
    bound_shifts.update(tentative_shifts)
    return True, posted_deltas


def _violates_limits(
    before: Decimal, after: Decimal, min_required: Decimal | None, capped: bool
) -> bool:
    return (min_required is not None and before < min_required) or (
        capped and after > MAX_MONEY
    )


def _release_reservations(legs: list[tuple], bound_shifts: dict) -> None:
    for _, counter, delta, *_ in legs:
        low_shift, high_shift = bound_shifts.get(counter, _ZERO_SHIFT)
        bound_shifts[counter] = low_shift - min(delta, 0), high_shift - max(delta, 0)


# Serialize this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
