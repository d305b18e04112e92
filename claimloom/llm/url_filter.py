"""URL allowlists and blocklists, matched on hashed host-suffix and path-prefix expressions.

Uses only built-in Spark functions and supports rule lists of any size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.columns import ascii_lower, nest_row, unnest_row, sanitize_text
from claimloom.operators.joins import lookup
from claimloom.sources.literals import create_literal_df
from claimloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SCOPE_KEYS = ("host_end", "path_start")


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small collection of ``(verdict, host, path)`` tuples."""
    return create_literal_df(spark, "verdict string, host string, path string", rules)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` to every row.

    The host follows the first ``://``, ends at ``/``, ``?`` or ``#`` and is ASCII-lowercased; the
    path then runs to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a
    prefix of the URL's path; a null path is treated as empty. The longest rule takes precedence,
    then block over allow, then the longer host. If no rule matches, ``rule`` is null and the
    verdict is ``default``. Rules without a host, or with a verdict other than allow or block, are
    ignored. Duplicate rows are preserved.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW!r} or {BLOCK!r}")
    normalized_rules = materialize(_normalize_rules(rules))
    # Safe to collect: the size of each set is bounded by the length of the longest rule.
    depths, lengths = normalized_rules.select(
        F.collect_set("depth"), F.collect_set("path_length")
    ).first()

    url = sanitize_text(url_column)
    host = ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))
    # URLs with the same host suffix and path prefix are evaluated once, however many a host has.
    parsed = nest_row(
        pages, host=host, path=F.regexp_extract(url, _HOST_AND_PATH, 2)
    ).withColumns(
        {
            "host_end": F.substring_index("host", ".", -max(depths, default=0)),
            "path_start": F.substring("path", 1, max(lengths, default=0)),
        }
    )
    expressions = _hash_url_expressions(
        parsed.select(*_SCOPE_KEYS).distinct(), depths, lengths
    )
    best_matches = materialize(
        _match_best_rules(expressions, normalized_rules, prefix_bytes)
    )
    with_verdicts = lookup(parsed, best_matches, _SCOPE_KEYS, "left").fillna(
        {"verdict": default}
    )
    return unnest_row(with_verdicts, "host", "path", "rule", "verdict")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host, path = F.col("host"), F.col("path")
    return (
        rules.select(
            "verdict",
            ascii_lower(host).alias("host"),
            sanitize_text(path).alias("path"),
        )
        .filter(
            F.col("verdict").isin(ALLOW, BLOCK)
            & host.rlike("^[^/]+$")
            & path.rlike("^(/|$)")
        )
        .groupBy(host, path)
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
        .select(
            F.concat(host, path).alias("rule"),
            "blocks",
            _host_depth(host).alias("depth"),
            F.length(path).alias("path_length"),
        )
    )


def _hash_url_expressions(
    scopes: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """Hash each host-suffix and path-prefix pair, at the depths and lengths used by the rules."""
    host, path = (F.col(name) for name in _SCOPE_KEYS)

    def explode_up_to(sizes: list[int], limit: Column) -> Column:
        return F.explode(
            F.filter(F.lit(sizes).cast("array<int>"), lambda size: size <= limit)
        )

    suffix = F.call_function("substring_index", host, F.lit("."), -F.col("depth"))
    return (
        scopes.withColumn("depth", explode_up_to(depths, _host_depth(host)))
        .withColumn("length", explode_up_to(lengths, F.length(path)))
        .select(
            *_SCOPE_KEYS,
            _digest(F.concat(suffix, F.left(path, "length"))).alias("digest"),
        )
    )


def _match_best_rules(
    expressions: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Join on the digest prefix, verify the full digest, and pick the highest-precedence rule."""
    precedence = F.struct(F.length("rule").alias("length"), "blocks", "depth", "rule")
    prefix = F.substring("digest", 1, prefix_bytes).alias("prefix")
    rules_by_prefix = materialize(
        rules.withColumn("digest", _digest(F.col("rule")))
        .groupBy(prefix)
        .agg(
            F.collect_list(F.struct("digest", precedence.alias("fit"))).alias(
                "candidates"
            )
        )
    )
    matches = F.filter(
        "candidates", lambda candidate: candidate["digest"] == F.col("digest")
    )
    return (
        lookup(expressions.select("*", prefix), rules_by_prefix, ["prefix"])
        .select(*_SCOPE_KEYS, F.explode(matches["fit"]).alias("fit"))
        .groupBy(*_SCOPE_KEYS)
        .agg(F.max("fit").alias("best"))
        .select(
            *_SCOPE_KEYS,
            "best.rule",
            F.when(F.col("best.blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
        )
    )


def _host_depth(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))
