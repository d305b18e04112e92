"""Compute one period of an earliest-deadline-first (EDF) schedule, of any length, in parallel.

The period is split into intervals. The backlog of released blocks at any slot depends only on the
release times, and it consists of the lowest-priority blocks that the backlog sizes allow. This
determines which blocks run in each interval, so intervals can be scheduled independently with the
same result as a sequential slot-by-slot pass. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.session import get_shuffle_partitions

SLOTS_PER_INTERVAL = 1024


def schedule_period(
    teams: DataFrame, period: int, interval_slots: int = SLOTS_PER_INTERVAL
) -> DataFrame:
    """Return the ``slot_in_period`` for each ``team`` and ``turn``.

    A team is a group of ``members`` lanes with the same ``weight``; ``period`` is the total weight
    of all lanes. A team's lanes share release times and deadlines and run round-robin, so block
    ``k`` of member ``m`` has turn ``k * members + m``. Deadline ties go to the lower team id.
    """
    spark = teams.sparkSession
    num_intervals = -(-period // interval_slots)
    num_partitions = max(1, min(get_shuffle_partitions(spark), num_intervals))
    grid = (
        spark.range(0, period, interval_slots, num_partitions)
        .select(F.col("id").alias("start"))
        .withColumn("stop", F.least(F.col("start") + interval_slots, F.lit(period)))
        .crossJoin(F.broadcast(teams))
    )
    turn_counts = _count_scheduled_turns(
        _get_last_released_blocks(grid, period).repartition(num_partitions, "start"),
        period,
    )
    first_turn = F.lag("taken", 1, 0).over(Window.partitionBy("team").orderBy("start"))
    turns = (
        turn_counts.withColumn("first", first_turn)
        .filter(F.col("first") < F.col("taken"))
        .repartition(num_partitions, "start")
        .withColumn("turn", F.explode(F.sequence("first", F.col("taken") - 1)))
    )
    return _assign_slots(turns, period)


def release_slot(block: Column, weight: Column, period: int) -> Column:
    """Return the earliest slot in which a block can be scheduled."""
    return integer_divide(_to_wide_integer(block) * period, weight)


def deadline_slot(block: Column, weight: Column, period: int) -> Column:
    """Return a block's deadline slot (exclusive)."""
    return integer_divide(_to_wide_integer(block + 1) * period + weight - 1, weight)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide two integers, discarding the remainder."""
    return F.call_function("div", dividend, F.lit(divisor).cast("bigint"))


def _to_wide_integer(value: Column) -> Column:
    """Cast to decimal, since the product of two row counts can overflow 64 bits."""
    return value.cast("decimal(19, 0)")


def _get_last_released_blocks(grid: DataFrame, period: int) -> DataFrame:
    """Return each team's last ``block`` released before the end of each interval.

    ``room`` is the minimum backlog, counted over all teams, since that block was released.
    """
    block, weight = F.col("block"), F.col("weight")
    carryover_block, last_block = (
        integer_divide(_to_wide_integer(weight) * F.col(bound) + period - 1, period) - 1
        for bound in ("start", "stop")
    )
    # Treat all of a team's earlier releases as a single arrival just before the interval starts.
    arrival_columns = {
        "at": F.greatest(release_slot(block, weight, period), F.col("start") - 1),
        "arrivals": F.when(block == carryover_block, block + 1).otherwise(1)
        * F.col("members"),
    }
    interval_window = Window.partitionBy("start")
    asc_window = interval_window.orderBy("at")
    desc_window = interval_window.orderBy(F.desc("at"))
    next_arrival = F.coalesce(F.lead("at").over(asc_window), "stop")
    since_release_window = Window.partitionBy("team", "block").orderBy("start")
    return (
        grid.withColumn("block", F.explode(F.sequence(carryover_block, last_block)))
        .withColumns(arrival_columns)
        .withColumn("waiting", F.sum("arrivals").over(asc_window) - next_arrival)
        .withColumn("fewest", F.min("waiting").over(desc_window))
        .filter(block == last_block)
        .withColumn("room", F.min("fewest").over(since_release_window))
    )


def _count_scheduled_turns(last_blocks: DataFrame, period: int) -> DataFrame:
    """Count each team's cumulative scheduled turns (``taken``) at the end of each interval.

    A deferred block consumes its own backlog capacity (``room``) and that of every later block,
    which is at least as large. The lowest-priority blocks are deferred while capacity remains, and
    the rest count as scheduled.
    """
    deadline = deadline_slot(F.col("block"), F.col("weight"), period).alias("deadline")
    entry = F.struct(deadline, "team", "weight", "members", "block", "room")

    def defer_block(acc: Column, block: Column) -> Column:
        def update_state(count: Column) -> Column:
            def reduce_capacity(capacity: Column, remaining: Column) -> Column:
                return F.when(capacity >= block["room"], remaining - count).otherwise(
                    remaining
                )

            remaining = F.zip_with("rooms", acc["left"], reduce_capacity)
            return F.struct(
                remaining.alias("left"),
                F.array_append(acc["held"], count).alias("held"),
            )

        limits = F.filter(acc["left"], lambda _, i: F.col("rooms")[i] >= block["room"])
        # Wrap the count in a single-element array so it is evaluated once rather than per use.
        return F.transform(
            F.array(F.least(block["members"], F.array_min(limits))), update_state
        )[0]

    initial = F.struct(
        F.col("rooms").alias("left"), F.array().cast("array<bigint>").alias("held")
    )
    scheduled = (F.col("blocks.block") + 1) * F.col("blocks.members") - F.col("held")
    return (
        last_blocks.groupBy("start")
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("blocks"))
        .withColumn("rooms", F.col("blocks.room"))
        .withColumn("held", F.aggregate("blocks", initial, defer_block)["held"])
        .select("start", F.inline(F.arrays_zip("blocks", "held")))
        .select(
            "start",
            "blocks.team",
            "blocks.weight",
            "blocks.members",
            scheduled.alias("taken"),
        )
    )


def _assign_slots(turns: DataFrame, period: int) -> DataFrame:
    """Assign each turn, in deadline order, its interval's first free slot at or after release."""
    block = integer_divide(F.col("turn"), F.col("members"))
    weight = F.col("weight")
    release_offset = F.greatest(
        release_slot(block, weight, period) - F.col("start"), F.lit(0)
    ).cast("int")
    deadline = deadline_slot(block, weight, period).alias("deadline")
    entry = F.struct(deadline, "team", "turn", release_offset.alias("ready"))

    # Slot occupancy is tracked in a string where "." marks a free slot. Positions are 1-based.
    def assign_slot(acc: Column, turn: Column) -> Column:
        def mark_occupied(position: Column) -> Column:
            slots = F.overlay(acc["slots"], F.lit("x"), position).alias("slots")
            return F.struct(
                slots, F.array_append(acc["places"], position).alias("places")
            )

        first_free = F.position(F.lit("."), acc["slots"], turn["ready"] + 1)
        return F.transform(F.array(first_free), mark_occupied)[0]

    empty_slots = F.repeat(F.lit("."), F.size("turns")).alias("slots")
    initial = F.struct(empty_slots, F.array().cast("array<int>").alias("places"))
    slot = F.col("start") + F.col("places") - 1
    return (
        turns.groupBy("start")
        .agg(F.sort_array(F.collect_list(entry)).alias("turns"))
        .withColumn("places", F.aggregate("turns", initial, assign_slot)["places"])
        .select("start", F.inline(F.arrays_zip("turns", "places")))
        .select("turns.team", "turns.turn", slot.alias("slot_in_period"))
    )
