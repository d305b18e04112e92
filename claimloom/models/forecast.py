"""Linear trend forecasts of claim volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import divide_and_round, to_wide_integer

_DECIMAL_PLACES = 4


def forecast_drug_volume(fact: DataFrame, target_year: int) -> DataFrame:
    """Fit a least-squares trend to yearly claims per state and drug, and forecast ``target_year``.

    Years without claims are excluded, a single year gives a zero slope, and negative forecasts are
    clamped to 0. The normal equations are solved in integer arithmetic, so rounding is exact.
    """
    # Measure years relative to the target year, so the intercept is the forecast.
    x = F.col("reporting_year").cast("bigint") - target_year
    y = F.col("claims")
    sums = (
        fact.groupBy("state", "drug_key", "reporting_year")
        .agg(F.sum("claim_count").alias("claims"))
        .groupBy("state", "drug_key")
        .agg(
            F.count("*").alias("years_seen"),
            F.sum(x).alias("x"),
            F.sum(y).alias("y"),
            F.sum(x * x).alias("xx"),
            F.sum(x * y).alias("xy"),
        )
    )
    n, sx, sy, sxx, sxy = (
        to_wide_integer(F.col(name)) for name in ("years_seen", "x", "y", "xx", "xy")
    )
    determinant = n * sxx - sx * sx
    slope = F.coalesce(
        divide_and_round(n * sxy - sx * sy, determinant, _DECIMAL_PLACES), F.lit(0.0)
    )
    intercept = F.coalesce(
        divide_and_round(sy * sxx - sx * sxy, determinant, _DECIMAL_PLACES), "y"
    )
    return sums.select(
        "state",
        "drug_key",
        "years_seen",
        slope.alias("slope"),
        F.greatest(intercept, F.lit(0.0)).alias("forecast_claims"),
    )
