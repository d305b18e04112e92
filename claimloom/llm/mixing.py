"""Interleave sources according to target weights using proportionate-fair (Pfair) scheduling.

The mix is a sequence of slots, each holding one block of documents. Block ``k`` (0-based) of a
source with share ``w`` is released at slot ``floor(k / w)`` and is due before ``ceil((k + 1) / w)``.
Each slot is assigned to the released block with the earliest deadline. This meets every deadline
(Baruah et al., 1996), so after any number of slots every source is less than one block from its
target share.

With integer weights, the schedule's period is their sum. One period is scheduled, and a join
assigns every block its slot. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.hashing import row_hash
from claimloom.llm import pfair
from claimloom.llm.columns import nest_row, unnest_row
from claimloom.operators.joins import equi_join, lookup
from claimloom.operators.ordering import (
    integer_block,
    compute_lower_medians,
    with_preceding_aggregates,
)
from claimloom.session import get_shuffle_partitions
from claimloom.sources.literals import create_literal_df
from claimloom.sources.scratch import materialize

# The longest period that is broadcast. Also caps the period of explicit weights, unless the
# requested mix is longer.
MAX_PERIOD = 20_000

_GROUP_SCHEMA = "team bigint, weight bigint, members bigint"


@dataclass(frozen=True)
class MixTargets:
    """Relative ``weights`` by source name; the key ``None`` matches the null source.

    All unlisted sources are treated as one source with weight ``others``. ``length`` is the number
    of positions in the mix. If omitted, the mix ends just before any source would be exhausted.
    """

    weights: Mapping[str | None, float]
    others: float = 0
    length: int | None = None


@dataclass(frozen=True)
class SourceQuotas:
    """A ``table`` of any size with the ``quota`` of rows to sample from each ``source``.

    A source's weight is the number of blocks needed to hold its quota. If the last block is
    partial, its remaining positions stay empty.
    """

    table: DataFrame


class _Lanes(NamedTuple):
    """Ranked ``rows`` assigned to scheduling groups (``teams``) that share a ``period``.

    A lane is a source, or several pooled sources, scheduled as one Pfair task. The lanes in a
    group have equal weights.
    """

    rows: DataFrame
    teams: DataFrame
    period: int
    in_mix: Column


def compute_tempered_targets(
    docs: DataFrame, source_column: str = "source", exponent: float = 0.5
) -> SourceQuotas:
    """Compute quotas that downsample large sources and never require repeating a document.

    Sources no larger than the upper median source size are kept in full. A source ``x`` times that
    size gets ``x ** exponent`` times as many positions.
    """
    sizes_df = materialize(
        docs.groupBy(F.col(source_column).cast("string").alias("source")).count()
    )
    size = F.col("count")
    median_row = compute_lower_medians(
        sizes_df.select((-size).alias("negated")), [], "negated"
    ).first()
    median_size = -median_row["median"] if median_row else 1
    quota = F.least(size, F.rint(median_size * (size / median_size) ** exponent)).cast(
        "bigint"
    )
    return SourceQuotas(sizes_df.select("source", quota.alias("quota")))


def mix_sources(
    docs: DataFrame,
    targets: MixTargets | SourceQuotas,
    source_column: str = "source",
    *,
    block_size: int = 1,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``position`` in the schedule and an ``in_mix`` flag marking included rows.

    Also adds the ``target_share`` of the row's source, its ``epoch``, and the ``release``, ``slot``
    and ``deadline`` of its block of ``block_size`` rows. Deadline ties go to the source listed
    first; with quotas they are broken by higher weight, then larger size, then name. Within a
    source, rows are ordered by a hash of ``seed`` and their content. Texts, null ids and duplicate
    rows get no other special handling.

    An exhausted source restarts and repeats its rows, for at most ``epochs`` passes in total; after
    that its positions stay empty. Empty sources are excluded when computing shares. Rows from a
    zero-weight source are not in the mix and have a null position.
    """
    if block_size < 1 or epochs < 1:
        raise ValueError("block_size and epochs must be at least 1")
    nested_df = nest_row(
        docs, lane=F.col(source_column).cast("string"), draw=row_hash(docs, seed)
    )
    if isinstance(targets, SourceQuotas):
        ranked_df, groups_df, period, in_mix = _assign_lanes_by_quota(
            nested_df, targets, block_size
        )
    else:
        ranked_df, groups_df, period, in_mix = _assign_lanes_by_weight(
            nested_df, targets, block_size, epochs
        )

    period_slots_df = materialize(pfair.schedule_period(groups_df, period))
    weight = F.col("weight")
    row_index = F.col("place")
    block = pfair.integer_divide(row_index, block_size)
    slot = pfair.integer_divide(block, weight) * period + F.col("slot_in_period")
    scheduled_df = (
        ranked_df.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
        )
        .withColumn("place", F.col("epoch") * F.col("size") + F.col("rank"))
        .withColumn("turn", block % weight * F.col("members") + F.col("member"))
        .join(
            F.broadcast(period_slots_df) if period <= MAX_PERIOD else period_slots_df,
            ["team", "turn"],
            "left",
        )
    )
    schedule_columns = {
        "target_share": F.zeroifnull(weight / max(period, 1)),
        "release": pfair.release_slot(block, weight, period),
        "slot": slot,
        "deadline": pfair.deadline_slot(block, weight, period),
        "position": slot * block_size + row_index % block_size,
    }
    result_df = (
        scheduled_df.withColumns(schedule_columns)
        .withColumn("in_mix", F.coalesce(in_mix, F.lit(False)))
        .filter(F.col("in_mix") | (F.col("epoch") == 0))
    )
    return unnest_row(result_df, "epoch", *schedule_columns, "in_mix")


def select_mixed_rows(
    docs: DataFrame,
    targets: MixTargets | SourceQuotas,
    source_column: str = "source",
    **options: int,
) -> DataFrame:
    """Return the rows selected by :func:`mix_sources` in mix order, with their original columns."""
    keyed_df = nest_row(docs, source=F.col(source_column), content=row_hash(docs))
    scheduled_df = mix_sources(keyed_df, targets, **options)
    return unnest_row(scheduled_df.filter("in_mix").orderBy("position"))


def _assign_lanes_by_quota(
    df: DataFrame, quotas: SourceQuotas, block_size: int
) -> _Lanes:
    """Assign one lane per source and one scheduling group per distinct weight.

    A period of ``n`` slots has fewer than ``sqrt(2 * n)`` distinct weights.
    """
    by_source = quotas.table.groupBy(F.col("source").cast("string").alias("lane"))
    quotas_df = by_source.agg(F.sum("quota").alias("quota")).filter(F.col("quota") > 0)
    ordered_df = materialize(
        equi_join(df.groupBy("lane").count(), quotas_df, ["lane"], null_safe=True)
        .orderBy(F.desc("count"), "lane")
        .withColumn("order", F.monotonically_increasing_id())
        .withColumn(
            "weight", pfair.integer_divide(F.col("quota") + block_size - 1, block_size)
        )
        .withColumn("team", -F.col("weight"))
    )
    aggregates = {"sums": {"member": F.lit(1)}, "totals": {"members": F.lit(1)}}
    numbered_df = with_preceding_aggregates(
        ordered_df, ["team"], ["order"], integer_block("order"), **aggregates
    )
    lanes_df = materialize(numbered_df.drop("order"))
    groups_df = lanes_df.filter(F.col("member") == 0).select(
        "team", "weight", "members"
    )
    period = lanes_df.agg(F.zeroifnull(F.sum("weight"))).first()[0]
    size_hints = {"counted_in": lanes_df, "weight": "count"}
    ranked_df = lookup(
        _rank_within_lanes(df), lanes_df, ["lane"], "left", null_safe=True, **size_hints
    )
    return _Lanes(ranked_df, groups_df, period, F.col("place") < F.col("quota"))


def _assign_lanes_by_weight(
    df: DataFrame, targets: MixTargets, block_size: int, epochs: int
) -> _Lanes:
    """Assign one lane per target weight, each in its own scheduling group."""
    df = df.withColumn("lane", _lane_index(F.col("lane"), list(targets.weights)))
    sizes = dict(df.groupBy("lane").count().collect())
    target_weights = [*targets.weights.values(), targets.others]
    effective_weights = [
        weight if lane in sizes else 0 for lane, weight in enumerate(target_weights)
    ]
    weights = _to_integer_weights(
        effective_weights, max(MAX_PERIOD, targets.length or 0)
    )
    period, length = sum(weights), targets.length
    if length is None:
        block_counts = {
            lane: size * epochs // block_size
            for lane, size in sizes.items()
            if weights[lane]
        }
        n_slots = min(
            (count * period // weights[lane] for lane, count in block_counts.items()),
            default=0,
        )
        length = n_slots * block_size

    groups_df = create_literal_df(
        df.sparkSession,
        _GROUP_SCHEMA,
        [(lane, w, 1) for lane, w in enumerate(weights) if w],
    )
    group_columns = {
        "team": F.col("lane"),
        "weight": F.nullif(F.lit(weights)[F.col("lane")], F.lit(0)),
        "member": F.lit(0),
        "members": F.lit(1),
    }
    return _Lanes(
        _rank_within_lanes(df).withColumns(group_columns),
        groups_df,
        period,
        F.col("position") < length,
    )


def _lane_index(source: Column, names: Sequence[str | None]) -> Column:
    """Return the index of ``source`` in ``names``, or ``len(names)`` if it is not listed."""
    index = F.array_position(F.lit(names).cast("array<string>"), source) - 1
    default_index = F.lit(len(names))
    null_index = F.lit(names.index(None)) if None in names else default_index
    return (
        F.when(source.isNull(), null_index)
        .when(index >= 0, index)
        .otherwise(default_index)
        .cast("int")
    )


def _to_integer_weights(weights: Sequence[float], max_period: int) -> list[int]:
    """Scale ``weights`` to the smallest integers with the same proportions."""
    rational_weights = [Fraction(weight).limit_denominator(10**9) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in rational_weights))
    scaled = [int(weight * scale) for weight in rational_weights]
    reduced = [weight // (math.gcd(*scaled) or 1) for weight in scaled]
    if min(reduced) < 0 or sum(reduced) > max_period:
        raise ValueError(
            f"weights must be 0 or more, in steps of 1/{max_period} of their sum"
        )
    return reduced


def _rank_within_lanes(df: DataFrame) -> DataFrame:
    """Rank each lane's rows from 0, bucketing by hash range to spread a lane across all tasks."""
    hash_bucket = F.shiftright(
        "draw", 62 - get_shuffle_partitions(df.sparkSession).bit_length()
    )
    aggregates = {"sums": {"rank": F.lit(1)}, "totals": {"size": F.lit(1)}}
    return with_preceding_aggregates(df, ["lane"], ["draw"], hash_bucket, **aggregates)
