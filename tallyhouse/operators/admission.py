"""Accept or reject orders against shared counters, with the same result as sequential processing.

An *order*, such as a transfer, consists of *legs*. Each leg updates one *counter*, such as a
balance or a remaining daily limit. An order is accepted if all its legs are within limits when it
is processed, and a rejected order has no effect. A running sum cannot express this: a rejection
frees funds for later orders, and an accepted credit can fund someone else's debit.

Orders are therefore decided in passes. Running sums first give each pending leg a lower and an
upper bound on its counter, valid for any outcome of the other pending orders. The pending orders
are then partitioned into blocks of bounded size, which are processed in parallel. An order is
accepted if it passes in the worst case and rejected if it fails in the best case, and each decision
tightens the bounds for the rest of the block. Decisions are final, so the next pass handles only
orders that are still pending. Even a heavily skewed counter is never collected into a single task.

Passes continue as long as each one halves the number of pending legs. The remaining orders depend
on earlier ones. If they exceed one block, they are split into connected components that share no
counter. Components that fit in a block are processed in parallel. Larger ones are split into
chronological blocks that run sequentially, each starting from the previous block's counter values
and processing its components in parallel. On average a leg is therefore processed at most three
times, regardless of the dependencies between orders.
"""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse import files
from tallyhouse.functions.money import (
    MAX_MONEY,
    TOTAL,
    ends_in_half_cent,
    round_posting_amount,
)
from tallyhouse.operators.admission_block import decide_block
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.ordered import (
    RunningAggregates,
    with_range_index,
    with_running_aggregates,
)
from tallyhouse.scratch import materialize, materialize_and_count, scratch_path

BLOCK_LEGS = 200_000
# The first pass decides most orders under any partitioning, so smaller blocks keep all cores busy.
MIN_BLOCK_LEGS = 5_000

_LEG_ORDER_COLUMNS = ["order_id", "leg"]
_BOUND_COLUMNS = ["low", "high", "doubt_ahead"]

logger = logging.getLogger(__name__)


def debit(
    leg: int, counter: Column, opening: Column, amount: Column, capped: bool = True
) -> Column:
    """Build a leg that subtracts ``amount`` from a counter that must cover the unrounded amount."""
    needs = ceil(amount, 2)
    return _build_leg(lit(leg), counter, opening, -amount, needs, lit(False), capped)


def credit(
    leg: Column | int, counter: Column, opening: Column, amount: Column
) -> Column:
    """Build a leg that adds ``amount`` to a balance, provided the result does not overflow.

    New balances round half away from zero, so half a cent is lost if the balance stays negative.
    Debits never leave a balance negative, so this only affects negative opening balances.
    """
    half_cent = (opening < 0) & ends_in_half_cent(amount)
    return _build_leg(
        lit(leg), counter, opening, amount, lit(None), half_cent, capped=True
    )


def _build_leg(
    leg: Column,
    counter: Column,
    opening: Column,
    signed_amount: Column,
    needs: Column,
    half_cent: Column,
    capped: bool,
) -> Column:
    return struct(
        leg.alias("leg"),
        counter.alias("counter"),
        opening.cast(TOTAL).alias("opening"),
        round_posting_amount(signed_amount).alias("delta"),
        needs.cast(TOTAL).alias("needs"),
        lit(capped).alias("capped"),
        half_cent.alias("half_cent"),
    )


def admit_in_order(legs: DataFrame) -> DataFrame:
    """Accept or reject orders by ascending ``order_id``.

    Each input row has the fields of ``debit`` or ``credit``, plus three order-level columns:
    ``order_id``; ``payer``, which co-locates competing orders in one block; and ``eligible``, false
    for an order that is already rejected but whose counter values should still be reported.

    Returns ``order_id``, ``leg``, ``counter``, ``accepted``, ``level`` (the counter value just
    before the leg) and ``delta`` (the change the leg applied).
    """
    accepted = col("accepted")
    delta = col("delta")
    initial_columns = {
        "accepted": when(~col("eligible"), False),
        "settled": col("opening"),
        # The payer is only used as a partition key, so a short hash is sufficient.
        "payer": F.hash("payer"),
    }
    legs, leg_count = materialize_and_count(
        legs.withColumns(initial_columns).drop("eligible")
    )
    pass_results, prev_pending_count, pending_count = [legs], leg_count, leg_count
    while pending_count:
        bounded = _compute_pending_bounds(pass_results[-1], prev_pending_count)
        if len(pass_results) > 1 and 2 * pending_count > prev_pending_count:
            pass_results += _decide_by_component(bounded, pending_count)
            break
        num_blocks = math.ceil(pending_count / BLOCK_LEGS)
        if len(pass_results) == 1:
            parallelism = legs.sparkSession.sparkContext.defaultParallelism
            num_blocks = max(
                num_blocks, min(parallelism, pending_count // MIN_BLOCK_LEGS)
            )
        logger.info("Walking %d legs in %d parallel blocks", pending_count, num_blocks)
        # Partition by payer so that orders competing for a counter are decided together.
        decided = _decide_blocks(
            bounded.repartitionByRange(num_blocks, "payer", "order_id")
        )
        prev_pending_count, (decided, pending_count) = (
            pending_count,
            materialize_and_count(decided, accepted.isNull()),
        )
        pass_results.append(decided)

    decisions = union_all(
        df.filter(accepted.isNotNull()) for df in pass_results
    ).select(
        *_LEG_ORDER_COLUMNS,
        "counter",
        "opening",
        accepted,
        when(accepted, delta).otherwise(0).alias("delta"),
    )
    level = (col("opening") + col("moved")).alias("level")
    return with_running_aggregates(
        decisions,
        ["counter"],
        _LEG_ORDER_COLUMNS,
        RunningAggregates(sums={"moved": delta}),
        size=leg_count,
    ).select(*_LEG_ORDER_COLUMNS, "counter", accepted, level, delta)


def _decide_blocks(blocks: DataFrame) -> DataFrame:
    sorted_legs = blocks.sortWithinPartitions(*_LEG_ORDER_COLUMNS)
    return sorted_legs.mapInArrow(decide_block, blocks.schema.toNullable()).drop(
        *_BOUND_COLUMNS
    )


def _decide_by_component(legs: DataFrame, count: int) -> list[DataFrame]:
    """Decide all pending legs, parallelizing across components that share no counter."""
    if count <= BLOCK_LEGS:
        logger.info("Walking %d legs in one block", count)
        return [materialize(_decide_blocks(legs.repartition(1)))]
    fits_in_block = col("component_legs") <= BLOCK_LEGS
    legs, parallel_leg_count = materialize_and_count(
        _with_components(materialize(legs)), fits_in_block
    )
    results = []
    if parallel_leg_count:
        num_blocks = math.ceil(parallel_leg_count / BLOCK_LEGS)
        logger.info(
            "Walking %d legs in %d independent blocks", parallel_leg_count, num_blocks
        )
        results.append(
            materialize(
                _decide_blocks(
                    legs.filter(fits_in_block).repartitionByRange(
                        num_blocks, "component"
                    )
                )
            )
        )
    if parallel_leg_count < count:
        results.append(
            _decide_sequentially(
                legs.filter(~fits_in_block), count - parallel_leg_count
            )
        )
    return [df.drop("component", "component_legs") for df in results]


def _with_components(legs: DataFrame) -> DataFrame:
    """Add ``component``, shared by orders linked by counters, and its size ``component_legs``."""
    # Hash collisions are safe: they only make a component larger than necessary.
    legs = legs.withColumn("node", xxhash64("counter"))
    orders = legs.groupBy("order_id").agg(collect_set("node").alias("nodes"))
    components = connected_components(
        orders.select(array_min("nodes"), explode("nodes"))
    )
    legs = lookup_join(legs, components, "node").withColumn(
        "component", coalesce("component", "node")
    )
    component_sizes = legs.groupBy("component").agg(
        F.count("*").alias("component_legs")
    )
    return lookup_join(legs.drop("node"), component_sizes, "component")


def _decide_sequentially(legs: DataFrame, count: int) -> DataFrame:
    """Decide all pending legs one block at a time, in chronological order.

    For each counter that later blocks still use, the net change so far is carried forward as a
    single accepted leg.
    """
    spark = legs.sparkSession
    legs = materialize(legs.drop(*_BOUND_COLUMNS))
    num_blocks = math.ceil(count / BLOCK_LEGS)
    logger.info("Walking %d legs in %d consecutive blocks", count, num_blocks)
    boundaries = legs.approxQuantile(
        "order_id", [i / num_blocks for i in range(num_blocks)], 0.1 / num_blocks
    )
    legs = with_range_index(legs, col("order_id"), lit(boundaries), num_blocks, "block")
    last_blocks = legs.groupBy("counter").agg(F.max("block").alias("last_block"))
    legs = lookup_join(legs, last_blocks, "counter")
    scratch_dir = scratch_path(spark, "blocks")
    legs.repartition("block").write.partitionBy("block").parquet(f"{scratch_dir}/open")

    reader = spark.read.schema(legs.drop("block").schema)
    carryover = []
    partition_names = files.glob_names(spark, f"{scratch_dir}/open/block=*")
    for block in sorted(int(name.removeprefix("block=")) for name in partition_names):
        block_legs = union_all(
            [reader.parquet(f"{scratch_dir}/open/block={block}"), *carryover]
        )
        # A block fits in one task, so it needs no further splitting.
        bounded = _compute_pending_bounds(block_legs, size=0)
        by_component = bounded.repartition(
            spark.sparkContext.defaultParallelism, "component"
        )
        _decide_blocks(by_component).write.parquet(f"{scratch_dir}/decided/{block}")
        decided = union_all(
            [reader.parquet(f"{scratch_dir}/decided/{block}"), *carryover]
        )
        legs_to_carry = decided.filter(col("accepted") & (col("last_block") > block))
        net_deltas = legs_to_carry.groupBy("counter", "last_block", "accepted").agg(
            F.sum("delta").alias("delta")
        )
        carryover = [materialize(net_deltas)]
    return reader.parquet(f"{scratch_dir}/decided/*").drop("last_block")


def _compute_pending_bounds(legs: DataFrame, size: int) -> DataFrame:
    """Add newly accepted deltas to each pending leg's ``settled`` value and compute its bounds.

    A leg is uncertain if its outcome depends on where the counter lies between its bounds. When
    ``doubt_ahead`` is false, no uncertain leg follows, so a task can evict the counter's state.
    """
    accepted = col("accepted")
    delta = col("delta")
    needs = col("needs")
    sums = {
        "newly": when(accepted, delta),
        "low": when(accepted.isNull() & (delta < 0), delta),
        "high": when(accepted.isNull() & (delta > 0), delta),
    }
    settled = col("settled") + col("newly")
    low = settled + col("low")
    high = settled + col("high")
    may_overflow = col("capped") & (high + delta > lit(MAX_MONEY))
    is_uncertain = ((low < needs) & (needs <= high)) | may_overflow | col("half_cent")
    lookahead_flags = {"doubt_ahead": accepted.isNull() & is_uncertain}
    non_rejected = legs.filter(~accepted.eqNullSafe(False))
    return (
        with_running_aggregates(
            non_rejected,
            ["counter"],
            _LEG_ORDER_COLUMNS,
            RunningAggregates(sums),
            size=size,
            may_follow=lookahead_flags,
        )
        .filter(accepted.isNull())
        .withColumns({"settled": settled, "low": low, "high": high})
        .drop("newly")
    )
