"""Test the periodic Pfair schedule against a slot-by-slot reference implementation."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest

from claimloom.llm.mixing import (
    MixTargets,
    mix_sources,
    select_mixed_rows,
    compute_tempered_targets,
)
from claimloom.llm.pfair import schedule_period
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def create_corpus_df(spark, **source_counts: int):
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return create_documents_df(
        spark, [(n, "text", "en", source) for n, source in enumerate(sources)]
    )


def reference_schedule(weights: dict[str, int], num_slots: int) -> list[str]:
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    counts, order = Counter(), []
    for slot in range(num_slots):
        released = [s for s in shares if math.floor(counts[s] / shares[s]) <= slot]
        order.append(
            min(released, key=lambda s: math.ceil((counts[s] + 1) / shares[s]))
        )
        counts[order[-1]] += 1
    return order


def collect_in_schedule_order(schedule_df, column: str = "source") -> list:
    return [
        value
        for _, value in collect_sorted_rows(
            schedule_df.filter("in_mix").select("position", column)
        )
    ]


@pytest.mark.parametrize(
    "weights", [{"a": 5, "b": 3, "c": 2}, {"a": 20, **dict.fromkeys("bcdefgh", 1)}]
)
def test_every_prefix_is_within_one_block_of_targets(spark, weights):
    docs_df = create_corpus_df(
        spark, **{source: 6 * weight + 3 for source, weight in weights.items()}
    )
    schedule_df = mix_sources(docs_df, MixTargets(weights))
    order = collect_in_schedule_order(schedule_df)
    total_weight = sum(weights.values())
    assert len(order) >= 6 * total_weight and order == reference_schedule(
        weights, len(order)
    )
    for length in range(len(order) + 1):
        counts = Counter(order[:length])
        assert all(
            abs(counts[s] - Fraction(w * length, total_weight)) < 1
            for s, w in weights.items()
        )
    assert schedule_df.filter("slot < release OR slot >= deadline").isEmpty()
    assert schedule_df.count() == docs_df.count()


def test_each_block_contains_a_single_source(spark):
    targets = MixTargets({"a": 2 / 3, "b": 1 / 3})
    schedule_df = mix_sources(
        create_corpus_df(spark, a=13, b=20), targets, block_size=3
    )
    assert "".join(collect_in_schedule_order(schedule_df)) == "aaaaaabbbaaaaaabbb"


def test_small_source_repeats_up_to_epoch_limit_then_leaves_gaps(spark):
    targets = MixTargets({"big": 1, "small": 1}, length=12)
    schedule_df = mix_sources(
        create_corpus_df(spark, big=20, small=2), targets, epochs=2
    )
    assert collect_in_schedule_order(schedule_df, "position") == [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        10,
    ]
    doc_ids = collect_in_schedule_order(
        schedule_df.filter("source = 'small'"), "doc_id"
    )
    assert sorted(doc_ids[:2]) == [20, 21] and doc_ids[2:] == doc_ids[:2]


def test_order_depends_on_seed_not_partitioning(spark, no_broadcast):
    docs_df = create_corpus_df(spark, a=40, b=20)
    targets = MixTargets({"a": 2, "b": 1})
    order = collect_in_schedule_order(mix_sources(docs_df, targets), "doc_id")
    assert (
        collect_in_schedule_order(
            mix_sources(docs_df.repartition(7), targets), "doc_id"
        )
        == order
    )
    assert (
        collect_in_schedule_order(mix_sources(docs_df, targets, seed=1), "doc_id")
        != order
    )


def test_handles_null_unlisted_missing_and_zero_weight_sources(spark):
    null_source_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, x=2, y=1, z=4).union(null_source_df)
    )
    schedule_df = mix_sources(
        docs_df, MixTargets({None: 3, "absent": 9, "z": 0}, others=1)
    )
    assert [source is None for source in collect_in_schedule_order(schedule_df)] == [
        True,
        True,
        True,
        False,
    ] * 3
    zero_weight_df = schedule_df.filter("source = 'z'").select(
        "position", "in_mix", "target_share", "rank"
    )
    assert collect_sorted_rows(zero_weight_df) == [(None, False, 0.0, "mine")] * 4


def test_tempered_targets_downsample_only_large_sources(spark):
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, hot=160, a=10, b=10, c=6, rare=1)
    )
    quotas = {"hot": 40, "a": 10, "b": 10, "c": 6, "rare": 1}
    targets = compute_tempered_targets(docs_df)
    assert dict(collect_sorted_rows(targets.table)) == quotas
    result_df = select_mixed_rows(docs_df, targets)
    assert result_df.dtypes == docs_df.dtypes
    order = [row.source for row in result_df.collect()]
    assert Counter(order) == quotas
    assert order == reference_schedule(quotas, 67)


def test_long_mix_meets_source_quotas_exactly(spark):
    docs_df = create_corpus_df(
        spark, hot=16_004, a=4001, b=4001, c=3999, d=1237, rare=1
    )
    quotas = {"hot": 8002, "a": 4001, "b": 4001, "c": 3999, "d": 1237, "rare": 1}
    schedule_df = mix_sources(docs_df, compute_tempered_targets(docs_df))
    actual = collect_sorted_rows(
        schedule_df.filter("in_mix").select("position", "source")
    )
    assert Counter(source for _, source in actual) == quotas
    assert actual == list(enumerate(reference_schedule(quotas, sum(quotas.values()))))


def test_many_sources_all_contribute_to_median_and_are_scheduled_separately(
    spark, no_broadcast
):
    large_sources = [f"large{n:03}" for n in range(110)]
    small_sources = [f"small{n:03}" for n in range(190)]
    docs_df = create_corpus_df(
        spark,
        hot=800,
        **dict.fromkeys(large_sources, 8),
        **dict.fromkeys(small_sources, 2),
    )
    quotas = {
        "hot": 40,
        **dict.fromkeys(large_sources, 4),
        **dict.fromkeys(small_sources, 2),
    }
    schedule_df = mix_sources(docs_df, compute_tempered_targets(docs_df))
    actual = collect_sorted_rows(
        schedule_df.filter("in_mix").select("position", "source", "target_share")
    )
    assert [row[:2] for row in actual] == list(
        enumerate(reference_schedule(quotas, 860))
    )
    assert all(
        share == pytest.approx(quotas[source] / 860) for _, source, share in actual
    )
    assert schedule_df.count() == docs_df.count()


def test_quotas_are_met_with_blocks_and_null_source(spark):
    docs_df = create_corpus_df(spark, hot=28, a=7, none=5).replace(
        "none", None, "source"
    )
    result_df = select_mixed_rows(
        docs_df, compute_tempered_targets(docs_df), block_size=3
    )
    assert Counter(row.source for row in result_df.collect()) == {
        "hot": 14,
        "a": 7,
        None: 5,
    }


@pytest.mark.parametrize("stretch_slots", [1, 7, 64])
def test_chunked_schedule_matches_full_period_reference(spark, stretch_slots):
    groups = [
        (0, 3, 4),
        (1, 211, 1),
        (2, 1, 17),
        (3, 59, 2),
        (4, 2, 5),
        (5, 13, 1),
        (6, 7, 3),
    ]
    weights = {
        (group_id, m): weight
        for group_id, weight, group_size in groups
        for m in range(group_size)
    }
    period = sum(weights.values())
    groups_df = create_df(spark, "team int, weight long, members long", groups)
    actual = collect_sorted_rows(
        schedule_period(groups_df, period, stretch_slots).select(
            "slot_in_period", "team", "turn"
        )
    )
    assignments = [
        (slot, (group_id, turn % groups[group_id][2]))
        for slot, group_id, turn in actual
    ]
    assert assignments == list(enumerate(reference_schedule(weights, period)))


def test_empty_input_returns_empty_mix(spark):
    assert (
        select_mixed_rows(
            create_corpus_df(spark), compute_tempered_targets(create_corpus_df(spark))
        ).collect()
        == []
    )


@pytest.mark.parametrize("weight", [-1, math.pi])
def test_rejects_negative_or_overly_precise_weights(spark, weight):
    with pytest.raises(ValueError, match="weights must"):
        mix_sources(
            create_corpus_df(spark, a=1, b=1), MixTargets({"a": 1, "b": weight})
        )
