"""Data profiling for a raw release, before type casting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import sum_where
from claimloom.operators.ordering import summed_per_key
from claimloom.operators.staging import MEASURES
from claimloom.tables import RELEASE_COLUMNS

PREVIEW_COLUMNS = (
    "prscrbr_npi",
    "prscrbr_last_org_name",
    "prscrbr_first_name",
    "brnd_name",
    "tot_clms",
    "tot_drug_cst",
)


def preview(
    raw: DataFrame, num_rows: int = 10, columns: Sequence[str] = PREVIEW_COLUMNS
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows, unsorted so the scan can stop early."""
    return raw.select(*columns).limit(num_rows)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return reduce(
        DataFrame.unionByName,
        (
            df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
            for name, df in tables.items()
        ),
    )


def profile_npi_completeness(raw: DataFrame) -> DataFrame:
    """Return one row with the total record count and the non-null, distinct and null NPI counts."""
    return raw.agg(
        F.count("*").alias("total_records"),
        F.count("prscrbr_npi").alias("non_null_npis"),
        F.count_distinct("prscrbr_npi").alias("unique_providers_loaded"),
        F.count_if(F.col("prscrbr_npi").isNull()).alias("null_npi_count"),
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, blank and exact distinct counts and the maximum length of each string column.

    All statistics are derived from value counts computed in a single scan.
    """
    value_counts_df = (
        df.select(F.posexplode(F.array(*columns)).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    # Add a placeholder with a null count per column so an empty table still lists every column.
    placeholders_df = df.sparkSession.range(len(columns), numPartitions=1).select(
        F.col("id").cast("int").alias("place")
    )
    value = F.col("value")
    return (
        value_counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy(F.get(F.lit(list(columns)), "place").alias("column_name"))
        .agg(
            F.zeroifnull(F.sum("count")).alias("total_rows"),
            sum_where(value.isNull(), "count").alias("null_rows"),
            sum_where(F.trim(value) == "", "count").alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def profile_measures(raw: DataFrame) -> DataFrame:
    """Count missing, withheld, unparseable, negative, zero and positive values by file and measure."""
    categories = ("missing", "withheld", "unreadable", "negative", "zero", "positive")
    signs_df = raw.withColumns(
        {measure.name: F.signum(measure.value()) for measure in MEASURES}
    )
    classified_df = signs_df.select(
        "file_name",
        *(
            F.when(F.col(measure.name) > 0, "positive")
            .when(F.col(measure.name) == 0, "zero")
            .when(F.col(measure.name) < 0, "negative")
            .when(measure.is_withheld(), "withheld")
            .when(measure.is_missing(), "missing")
            .otherwise("unreadable")
            .alias(measure.source)
            for measure in MEASURES
        ),
    )
    # Each file has few distinct category combinations, so aggregate before unpivoting.
    return (
        classified_df.groupBy(*classified_df.columns)
        .count()
        .unpivot(["file_name", "count"], None, "measure_name", "kind")
        .groupBy("file_name", "measure_name")
        .agg(
            *(
                sum_where(F.col("kind") == category, "count").alias(f"{category}_rows")
                for category in categories
            )
        )
    )


def profile_loaded_files(raw: DataFrame, load_log: DataFrame) -> DataFrame:
    """Count the loaded rows, rejected lines, null values and characters of each logged file.

    Rejected lines reveal a wrong delimiter, and null counts reveal an unconfigured null marker.
    """
    non_null_values = F.array_compact(F.array(*RELEASE_COLUMNS))
    row_stats_df = raw.select(
        "file_name",
        F.lit(1).alias("row_count"),
        F.lit(0).alias("error_count"),
        (len(RELEASE_COLUMNS) - F.size(non_null_values)).alias("null_values"),
        F.length(F.concat_ws("", *RELEASE_COLUMNS)).alias("text_length"),
    )
    combined_df = row_stats_df.unionByName(
        load_log.select("file_name", "error_count"), allowMissingColumns=True
    )
    return summed_per_key(combined_df.fillna(0), ["file_name"])
