"""DuckDB SQL equivalents of the queries in :mod:`claimloom.queries.estimates` that are exact."""

from __future__ import annotations

from claimloom.queries.common_sql import rounded_ratio
from claimloom.queries.staging_sql import STAGED_PRESCRIBERS

IDENTITY_GROUPS = f"""
WITH RECURSIVE people AS (
    SELECT npi, upper(last_name) AS last, upper(first_name) AS first, city, state
    FROM ({STAGED_PRESCRIBERS})
), links AS (
    SELECT DISTINCT a.npi, b.npi AS neighbour
    FROM people a JOIN people b USING (last, first, city, state)
), reached AS (
    SELECT npi, npi AS member FROM people
    UNION
    SELECT r.npi, l.neighbour FROM reached r JOIN links l ON l.npi = r.member
)
SELECT npi, min(member) AS group_npi, count(*) AS group_size FROM reached GROUP BY npi"""

_FIT_ITERATION_CTES = "".join(f""", prices_{n} AS (
    SELECT drug_key, fsum(total_drug_cost) / fsum(claim_count * cost_index) AS price
    FROM paid JOIN indexes_{n - 1} USING (npi)
    GROUP BY drug_key
), indexes_{n} AS (
    SELECT npi, fsum(total_drug_cost) AS total_cost, fsum(claim_count * price) AS expected_cost,
           total_cost / expected_cost AS cost_index
    FROM paid JOIN prices_{n} USING (drug_key)
    GROUP BY npi
)""" for n in range(1, 11))

COST_INDEX = f"""
WITH paid AS (FROM claim_history WHERE claim_count > 0 AND total_drug_cost > 0),
indexes_0 AS (SELECT DISTINCT npi, 1 AS cost_index FROM paid){_FIT_ITERATION_CTES}
FROM indexes_10"""

# Multiply deviations from the mean year by the number of years so that they remain integers.
VOLUME_FORECAST = f"""
WITH yearly AS (
    SELECT state, drug_key, sum(claim_count) AS claims,
           reporting_year * count(*) OVER trend - sum(reporting_year) OVER trend AS deviation,
           2026 * count(*) OVER trend - sum(reporting_year) OVER trend AS ahead
    FROM claim_history
    GROUP BY state, drug_key, reporting_year
    WINDOW trend AS (PARTITION BY state, drug_key)
), fitted AS (
    SELECT state, drug_key, ahead, count(*) AS n, sum(claims) AS total,
           sum(deviation * claims) AS moment, greatest(sum(deviation * deviation), 1) AS spread
    FROM yearly
    GROUP BY ALL
)
SELECT state, drug_key, n AS years_seen, {rounded_ratio("n * moment", "spread", 4)} AS slope,
       greatest({rounded_ratio("total * spread + n * moment * ahead", "n * spread", 4)}, 0)
           AS forecast_claims
FROM fitted"""
