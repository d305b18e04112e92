"""Order-dependent operations within groups that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from claimloom.operators.joins import lookup
from claimloom.sources.scratch import materialize

# Each log-scale bin is about 6 percent wide, so 1,400 bins cover all 64-bit integers.
_BINS_PER_LOG_UNIT = 16


def group_by_hash(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` with a leading ``_hash`` column to speed up sort-based aggregation.

    Spark's sort is fast only when the first sort key distinguishes the groups.
    """
    return rows.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)


def max_row_by(order: Sequence[str], tiebreakers: Sequence[str] = ()) -> Column:
    """Build an aggregate returning the maximum row by ``order``, then ``tiebreakers``, as a struct.

    Nulls sort lowest. Unlike a ``row_number`` window, this partially aggregates before the shuffle.
    """
    return F.max(F.struct(*order, *(name for name in tiebreakers if name not in order)))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the latest row by ``order``. Other columns break ties."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(max_row_by(order, value_cols).alias("_row"))
    return latest_df.select(*keys, "_row.*").select(*rows.columns)


def summed_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns."""
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*sums)


def filter_top_ranks(
    rows: DataFrame, keys: Sequence[str], order_col: str, max_rank: int, rank_col: str
) -> DataFrame:
    """Keep each group's top ``max_rank`` dense ranks by descending ``order_col``, including ties.

    Spark applies the limit in every task before the shuffle, so only candidate rows are sorted.
    """
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.desc(order_col)))
    return rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= max_rank)


def integer_block(value: Column | str, bits: int = 16) -> Column:
    """Bucket integers into blocks of width ``2**bits`` for :func:`with_preceding_aggregates`."""
    return F.shiftright(value, bits)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, scaling to groups of any size.

    ``sums`` and ``maxima`` cover the preceding rows (0 and null, respectively, for the first row).
    ``totals`` sum the whole group. Row numbers, lags and running totals can be derived from these.

    ``block`` splits a group into contiguous ranges and must be non-decreasing in ``order``. One
    window runs within each block and another over one summary row per block, so no task holds a
    whole group. ``rows`` is read twice; materialize it first if it is expensive to compute.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    # Struct equality is null-safe, so the join and the within-block window share one shuffle.
    blocked_df = rows.withColumn(
        "_block", F.struct(F.struct(*keys).alias("group"), block.alias("at"))
    )
    preceding_rows = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = Window.partitionBy("_block.group").orderBy("_block.at")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    block_aggs_df = blocked_df.groupBy("_block").agg(
        *(
            F.sum(F.sum(value)).over(preceding_blocks).alias(name)
            for name, value in sums.items()
        ),
        *(
            F.max(F.max(value)).over(preceding_blocks).alias(name)
            for name, value in maxima.items()
        ),
        *(
            F.sum(F.sum(value)).over(all_blocks).alias(name)
            for name, value in totals.items()
        ),
    )
    running_aggs = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in sums.items()
    } | {
        name: F.greatest(name, F.max(value).over(preceding_rows))
        for name, value in maxima.items()
    }
    return (
        blocked_df.join(block_aggs_df, "_block")
        .withColumns(running_aggs)
        .drop("_block")
    )


def compute_lower_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``size`` and the exact lower ``median`` of an integer column.

    A coarse histogram locates the median's bin, then a fine histogram of that bin finds the exact
    value. Only histograms are shuffled and sorted. ``rows`` is read twice.
    """
    log_value = (
        F.signum(value_col)
        * F.log1p(F.abs(F.col(value_col).cast("double")))
        * _BINS_PER_LOG_UNIT
    )
    binned_df = rows.select(*keys, value_col, F.floor(log_value).alias("band"))
    coarse_histogram = (
        binned_df.groupBy(*keys, "band")
        .count()
        .withColumn("size", F.sum("count").over(Window.partitionBy(*keys)))
        .withColumn("place", F.shiftright(F.col("size") + 1, 1))
    )
    median_bins_df = materialize(_find_bin_at_rank(coarse_histogram, keys, "band"))
    fine_histogram = (
        lookup(binned_df, median_bins_df, [*keys, "band"], null_safe=True)
        .groupBy(*keys, "size", "place", value_col)
        .count()
    )
    return _find_bin_at_rank(fine_histogram, keys, value_col).select(
        *keys, "size", F.col(value_col).alias("median")
    )


def _find_bin_at_rank(
    histogram: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Find each group's bin containing rank ``place`` and make ``place`` relative to that bin."""
    preceding_bins = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        histogram.withColumn(
            "place", F.col("place") - F.zeroifnull(F.sum("count").over(preceding_bins))
        )
        .filter(F.col("place").between(1, F.col("count")))
        .drop("count")
    )


def with_island(
    ranges: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Assign an ``island`` ID to each chain of overlapping or adjacent inclusive integer ranges.

    Pre-aggregate to one row per key and start, so the calendar range bounds the size of each group.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn(
            "_opens", F.coalesce(start > max_previous_end + 1, F.lit(True))
        )
        .withColumn("island", F.count_if("_opens").over(window))
        .drop("_opens")
    )
