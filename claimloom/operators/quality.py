"""Data quality checks, with a scorecard and incident report derived from the check log."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import to_utc_date
from claimloom.functions.numbers import percentage
from claimloom.operators.ordering import latest_per_key, with_preceding_aggregates
from claimloom.operators.staging import COST, is_stageable_claim

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

# Selects the latest result of a check, breaking timestamp ties in favor of the worst result.
RESULT_ORDER = (
    "checked_at",
    "records_failed",
    "records_checked",
    "failure_rate_pct",
    "status",
    "layer",
)

Tolerance = Callable[[Column, Column], Column]


def below_percent(threshold: float) -> Tolerance:
    """Return a tolerance requiring an unrounded failure rate below ``threshold`` percent."""
    return lambda checked, failed: failed * 100 < checked * threshold


def below_count(threshold: int) -> Tolerance:
    """Return a tolerance requiring fewer than ``threshold`` failed records."""
    return lambda checked, failed: failed < threshold


@dataclass(frozen=True)
class QualityCheck:
    """A named rule that evaluates checked and failed record counts to produce a result to log."""

    name: str
    layer: str
    tolerance: Tolerance
    on_breach: str = FAIL

    def result(self, checked: Column, failed: Column) -> Column:
        """Build the check result as a struct. A null failure count is treated as a breach."""
        return F.struct(
            F.lit(self.name).alias("check_name"),
            F.lit(self.layer).alias("layer"),
            checked.alias("records_checked"),
            failed.alias("records_failed"),
            percentage(failed, checked)
            .try_cast("decimal(5,2)")
            .alias("failure_rate_pct"),
            F.when(self.tolerance(checked, failed), PASS)
            .otherwise(self.on_breach)
            .alias("status"),
        )

    def count_failures(
        self,
        df: DataFrame,
        failure_condition: Column,
        *,
        counted_in: DataFrame | None = None,
    ) -> DataFrame:
        """Run a row-level check. An empty table cannot be validated, so it counts as a breach.

        ``counted_in`` is an optional source of the same rows that can be counted from metadata.
        If given, ``failure_condition`` is applied as a filter, so predicate pushdown can skip
        pages whose statistics rule out a failure.
        """
        if counted_in is None:
            failed = F.sum(F.when(failure_condition, 1).otherwise(0))
            return self._judge(
                df.agg(F.count("*").alias("checked"), failed.alias("failed"))
            )
        counts_df = _sizes(checked=counted_in, found=df.filter(failure_condition))
        failed = F.when(F.col("checked") > 0, F.col("found"))
        return self._judge(counts_df.withColumn("failed", failed))

    def reconcile(self, source: DataFrame, target: DataFrame) -> DataFrame:
        """Reconcile the row counts of ``source`` and ``target``."""
        counts_df = _sizes(checked=source, kept=target)
        return self._judge(
            counts_df.withColumn("failed", F.abs(F.col("checked") - F.col("kept")))
        )

    def _judge(self, counts_df: DataFrame) -> DataFrame:
        result = self.result(F.col("checked"), F.col("failed"))
        return counts_df.select(result.alias("result")).select("result.*")


def _sizes(**tables: DataFrame) -> DataFrame:
    """Return one row with each table's row count in a column named after its keyword."""
    count_dfs = (df.agg(F.count("*").alias(name)) for name, df in tables.items())
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    # A count read from file footers is null when all files are empty.
    return combined_df.agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in tables))


# Standard checks for each load, with their layers and tolerances.
NULL_NPI_CHECK = QualityCheck("null_npi_rate", "staging", below_percent(1))
NEGATIVE_COST_CHECK = QualityCheck("negative_drug_cost", "fact", below_count(1))
ROW_RECONCILIATION = QualityCheck(
    "raw_to_staging_row_reconciliation", "staging", below_count(1000), WARN
)


def raw_check_results() -> Column:
    """Build an aggregate over raw rows that evaluates the three standard checks.

    The checks run one layer earlier, before null NPIs are filtered out.
    """
    raw_count = F.count("*")
    staged_count = F.count_if(is_stageable_claim())
    negative_cost_count = F.sum(
        F.when(is_stageable_claim(), (COST.staged() < 0).cast("int"))
    )
    return F.array(
        replace(NULL_NPI_CHECK, layer="raw").result(
            raw_count, raw_count - F.count("prscrbr_npi")
        ),
        replace(NEGATIVE_COST_CHECK, layer="staging").result(
            staged_count, negative_cost_count
        ),
        ROW_RECONCILIATION.result(raw_count, raw_count - staged_count),
    )


def scorecard(check_log: DataFrame) -> DataFrame:
    """Return the latest logged result for each check."""
    return latest_per_key(check_log, ["check_name"], RESULT_ORDER)


def failure_streaks(check_log: DataFrame) -> DataFrame:
    """Return one incident for each streak of consecutive non-passing runs of a check."""
    runs_df = check_log.groupBy("check_name", "checked_at").agg(
        F.bool_or(F.col("status") != PASS).alias("bad"),
        F.max("failure_rate_pct").alias("rate"),
    )
    is_breach = F.col("bad")
    checked_at = F.col("checked_at")
    # An incident's non-passing runs and its recovery run share the same count of prior passes.
    numbered_df = with_preceding_aggregates(
        runs_df,
        ["check_name"],
        [checked_at],
        to_utc_date(checked_at),
        sums={"good_before": (~is_breach).cast("int")},
    )
    return (
        numbered_df.groupBy("check_name", "good_before")
        .agg(
            F.min(F.when(is_breach, checked_at)).alias("started_at"),
            F.max(F.when(is_breach, checked_at)).alias("last_bad_at"),
            F.count_if(is_breach).alias("bad_runs"),
            F.max(F.when(is_breach, F.col("rate"))).alias("worst_rate_pct"),
            F.max(F.when(~is_breach, checked_at)).alias("recovered_at"),
        )
        .filter(F.col("bad_runs") > 0)
        .drop("good_before")
    )
