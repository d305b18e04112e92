"""Tests for the operators that mitigate data skew so a hot key does not overload one task."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from claimloom.operators.joins import equi_join, lookup
from claimloom.operators.keys import get_next_key, with_dense_keys
from claimloom.operators.ordering import (
    integer_block,
    latest_per_key,
    compute_lower_medians,
    filter_top_ranks,
    with_island,
    with_preceding_aggregates,
)
from tests.support import (
    assert_same_rows,
    configured,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

# Disable adaptive execution so that tasks map one-to-one to shuffle partitions.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
}


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition of ``df``."""
    # Collect all columns; otherwise Spark would prune the operation being measured.
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 9,000 rows, of which a third have key 7 and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 1000)
    return spark.range(9000, numPartitions=6).select(
        key.alias("key"), row_id.alias("place")
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(
    spark, no_broadcast, skewed, how, null_safe
):
    lookup_df = create_df(
        spark, "key int, label string", [(7, "a"), (7, "b"), (8, None), (None, "none")]
    )
    salted_df = lookup(skewed, lookup_df, ["key"], how, null_safe=null_safe)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        equi_join(skewed, lookup_df, ["key"], how, null_safe=null_safe)
    )


def test_lookup_spreads_hot_key_across_partitions(spark, no_broadcast, skewed):
    lookup_df = spark.range(1000).groupBy(F.col("id").alias("key")).count()
    with configured(spark, MANY_PARTITIONS_CONF):
        assert max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
        assert (
            max_partition_fraction(lookup(skewed, lookup_df, ["key"], "left")) < 1 / 6
        )


def test_lookup_broadcasts_small_table_without_salting(spark, skewed):
    plan = get_physical_plan(lookup(skewed, spark.range(10).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_lookup_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup(skewed, skewed, ["key"], "full")


def test_dense_keys_are_consecutive_and_follow_sort_order(spark, skewed):
    with configured(spark, MANY_PARTITIONS_CONF):
        keyed_df = with_dense_keys(skewed.select("key"), "number", start=2**40)
        rows = collect_sorted_rows(keyed_df)
    assert [number for number, _ in rows] == list(range(2**40, 2**40 + 9000))
    assert [(key,) for _, key in rows] == collect_sorted_rows(skewed.select("key"))
    assert get_next_key(keyed_df, "number") == 2**40 + 9000
    assert get_next_key(keyed_df.limit(0), "number") == 1


def test_running_aggregates_match_reference_implementation(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", "", None]), position, rng.choice([None, -3, 5, 8]))
        for position in rng.sample(range(-400_000, 400_000), 500)
    ]
    value_col = F.col("value")
    result_df = with_preceding_aggregates(
        create_df(spark, "key string, at bigint, value bigint", rows),
        ["key"],
        ["at"],
        integer_block("at"),
        sums={"before": value_col},
        maxima={"highest": value_col},
        totals={"size": F.lit(1)},
    )
    expected = []
    for key, position, value in rows:
        group = [row for row in rows if row[0] == key]
        preceding = [
            v
            for _, other_position, v in group
            if other_position < position and v is not None
        ]
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding),
                max(preceding, default=None),
                len(group),
            )
        )
    assert_same_rows(result_df, expected)


def test_running_aggregates_spread_large_group_across_partitions(spark, no_broadcast):
    df = spark.range(9000).select(
        F.lit("all").alias("key"), (F.col("id") * 2000).alias("at")
    )
    with configured(spark, MANY_PARTITIONS_CONF):
        result_df = with_preceding_aggregates(
            df, ["key"], ["at"], integer_block("at"), sums={"n": F.lit(1)}
        )
        assert max_partition_fraction(result_df) < 1 / 6


def test_lower_medians_are_exact(spark):
    rng = random.Random(3)
    groups = defaultdict(list, {"single": [4], "even": [1, 2], None: [5, 5, 5, 9]})
    groups["wide"] = [rng.randrange(-(10**6), 10**6) for _ in range(400)] + [0] * 30
    rows = [(key, value) for key, values in groups.items() for value in values]
    assert_same_rows(
        compute_lower_medians(
            create_df(spark, "key string, value bigint", rows), ["key"], "value"
        ),
        [
            (key, len(values), statistics.median_low(values))
            for key, values in groups.items()
        ],
    )


def test_latest_per_key_returns_whole_row_and_aggregates_before_shuffle(spark):
    rows = [
        ("a", 2, None),
        ("a", 1, "z"),
        (None, None, "x"),
        (None, 0, "b"),
        (None, 0, "c"),
    ]
    latest_df = latest_per_key(
        create_df(spark, "key string, at int, note string", rows), ["key"], ["at"]
    )
    assert "partial_max" in get_physical_plan(latest_df)
    assert_same_rows(latest_df, [("a", 2, None), (None, 0, "c")])


def test_filter_top_ranks_keeps_ties_and_limits_before_shuffle(spark):
    df = create_df(
        spark, "key int, spend int", [(1, 9), (1, 9), (1, 8), (1, 7), (None, -1)]
    )
    top_df = filter_top_ranks(df, ["key"], "spend", 2, "rank")
    assert "2, Partial" in get_physical_plan(top_df)
    assert_same_rows(top_df, [(1, 9, 1), (1, 9, 1), (1, 8, 2), (None, -1, 1)])


def test_islands_group_adjacent_and_overlapping_ranges(spark):
    rows = [(0, 1, 10), (0, 2, 3), (0, 11, 11), (0, 13, 14)]
    ranges_df = create_df(spark, "key int, first int, last int", rows)
    islands_df = with_island(ranges_df, ["key"], F.col("first"), F.col("last"))
    assert collect_sorted_rows(islands_df.select("first", "island")) == [
        (1, 1),
        (2, 1),
        (11, 1),
        (13, 2),
    ]
