"""Join helpers that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.hashing import deterministic_random
from claimloom.session import get_shuffle_partitions
from claimloom.sources.literals import create_literal_df

# Salting replicates right-side rows, so only joins driven by the left side stay correct.
_LEFT_DRIVEN_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Salt buckets are sized so that this many add up to the average row count per task.
_SALT_BUCKETS_PER_TASK = 4


def lookup(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    counted_in: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Equi-join ``rows``, whose keys may be skewed, with ``other``, which may be of any size.

    A small ``other`` is left for Spark to broadcast. Otherwise the hot keys of ``rows`` are
    salted. Adaptive query execution alone is not enough: it splits a skewed join only if both
    sides come directly from a shuffle, and ``other`` is usually an aggregate.

    Detecting hot keys requires a scan of the join keys. If ``rows`` is expensive to compute, set
    ``counted_in`` to its stored source table, or to an aggregate whose ``weight`` column holds
    the number of rows in each group.
    """
    if how not in _LEFT_DRIVEN_JOIN_TYPES:
        raise ValueError(f"how must be one of {_LEFT_DRIVEN_JOIN_TYPES}, not {how!r}")
    if fits_broadcast(other):
        return equi_join(rows, other, on, how, null_safe=null_safe)
    salt_counts = _compute_salt_counts(
        rows if counted_in is None else counted_in, on, weight
    )
    if not salt_counts:
        return equi_join(rows, other, on, how, null_safe=null_safe)

    # At most two hot keys per shuffle partition, regardless of data size.
    hot_keys = create_literal_df(
        rows.sparkSession, "_hash bigint, _pieces bigint", salt_counts.items()
    )
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in on)
    )
    num_buckets = F.coalesce("_pieces", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_hash", key_hash).join(
            F.broadcast(hot_keys), "_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    left = add_salt(rows, F.pmod(deterministic_random(rows), num_buckets))
    right = add_salt(other, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return equi_join(left, right, [*on, "_salt"], how, null_safe=null_safe).drop(
        "_salt"
    )


def equi_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join without salting, keeping the key columns of ``rows``; ``null_safe`` lets nulls match."""
    if not null_safe:
        return rows.join(other, list(on), how)
    aliases = {key: f"_other_{key}" for key in on}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the planned size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= threshold


def _compute_salt_counts(
    rows: DataFrame, on: Sequence[str], weight: str | None
) -> dict[int, int]:
    """Return salt bucket counts by key hash, for keys larger than half an average partition."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # Fewer than 2 * num_partitions keys can be that large; the extra row is the grand total.
    key_counts = dict(
        rows.withColumn("_hash", F.xxhash64(*on))
        .rollup("_hash")
        .agg(F.sum(weight or F.lit(1)).alias("count"))
        .orderBy(F.desc("count"))
        .take(2 * num_partitions + 1)
    )
    bucket_size = (
        key_counts.pop(None, 0) // (num_partitions * _SALT_BUCKETS_PER_TASK) + 1
    )
    return {
        key: count // bucket_size + 1
        for key, count in key_counts.items()
        if count > 2 * bucket_size
    }
