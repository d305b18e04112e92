"""DuckDB expressions shared by the ``*_sql`` modules."""

from __future__ import annotations

# Cast the cost to DECIMAL to avoid floating-point error in sums.
EXACT_COST = "total_drug_cost::DECIMAL(30, 2)"

PROVIDER_NAME = "concat_ws(', ', last_name, first_name)"

IS_GENERIC = "coalesce(drug_name = generic_name, false)"


def rounded_ratio(dividend: str, divisor: str, places: int) -> str:
    """Build SQL to divide two integers, rounding half away from zero; null if the divisor is 0."""
    scale = 10**places
    numerator = f"abs(({dividend})::HUGEINT) * {scale}"
    denominator = f"nullif(abs({divisor}), 0)"
    scaled_quotient = f"({numerator}) // {denominator} + (2 * (({numerator}) % {denominator}) >= {denominator})::INT"
    return (
        f"(sign({dividend}) * sign({divisor}) * ({scaled_quotient}))::DOUBLE / {scale}"
    )


def failure_rate(failed_count: str, checked_count: str) -> str:
    """Build SQL for the failure percentage of a data quality check."""
    return (
        f"({rounded_ratio(f'100 * {failed_count}', checked_count, 2)})::DECIMAL(5, 2)"
    )
