"""DuckDB SQL equivalents of the queries in :mod:`claimloom.queries.spend`."""

from __future__ import annotations

from claimloom.queries.common_sql import EXACT_COST
from claimloom.queries.reports_sql import NEWEST_CURRENT_PROVIDERS

SPEND_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT reporting_year, '{grain}' AS grain, {state} AS state, {specialty} AS specialty,
           count(*) AS fact_rows, count(DISTINCT npi) AS prescribers,
           sum(claim_count)::BIGINT AS total_claims, sum({EXACT_COST})::DOUBLE AS total_cost
    FROM claim_history
    GROUP BY ALL"""
    for grain, state, specialty in (
        ("state_specialty", "state", "specialty"),
        ("state", "state", "NULL"),
        ("specialty", "NULL", "specialty"),
        ("year", "NULL", "NULL"),
    )
)

TOP_SUBSTANCES = f"""
SELECT reporting_year, specialty, generic_name, spend::DOUBLE AS total_spend,
       spend / nullif(sum(spend) OVER cell, 0) AS spend_share,
       (dense_rank() OVER (cell ORDER BY spend DESC))::INT AS spend_rank
FROM (
    SELECT reporting_year, specialty, generic_name, sum({EXACT_COST}) AS spend
    FROM claim_history JOIN drug_catalog USING (drug_key)
    WHERE generic_name IS NOT NULL
    GROUP BY ALL
)
WINDOW cell AS (PARTITION BY reporting_year, specialty)
QUALIFY spend_rank <= 10"""

RANK_MOVEMENT = f"""
WITH ranks AS (
    SELECT reporting_year, state, npi, sum({EXACT_COST})::DOUBLE AS total_spend,
           (dense_rank() OVER (PARTITION BY reporting_year, state
                               ORDER BY sum({EXACT_COST}) DESC))::INT AS spend_rank
    FROM claim_history
    GROUP BY reporting_year, state, npi
)
SELECT r.*, e.spend_rank AS previous_rank, e.spend_rank - r.spend_rank AS places_gained
FROM ranks r
LEFT JOIN ranks e ON e.npi = r.npi AND e.state IS NOT DISTINCT FROM r.state
                 AND e.reporting_year = r.reporting_year - 1
WHERE r.spend_rank <= 10"""

YOY_STATE_DRUG_SPEND = f"""
WITH spend AS (
    SELECT state, drug_key, reporting_year, sum({EXACT_COST}) AS amount
    FROM claim_history
    GROUP BY ALL
), paired AS (
    SELECT coalesce(n.state, e.state) AS state, coalesce(n.drug_key, e.drug_key) AS drug_key,
           coalesce(n.reporting_year, e.reporting_year + 1) AS reporting_year,
           coalesce(n.amount, 0)::DOUBLE AS total_spend,
           coalesce(e.amount, 0)::DOUBLE AS previous_spend,
           CASE WHEN e.amount IS NULL THEN 'started' WHEN n.amount IS NULL THEN 'stopped'
                ELSE 'continued' END AS presence,
           100 * (coalesce(n.amount, 0) - e.amount)::DOUBLE / nullif(e.amount, 0) AS pct_change
    FROM spend n
    FULL JOIN spend e ON n.state IS NOT DISTINCT FROM e.state AND n.drug_key = e.drug_key
                     AND n.reporting_year = e.reporting_year + 1
)
FROM paired
WHERE reporting_year IN (SELECT reporting_year FROM spend)
  AND reporting_year - 1 IN (SELECT reporting_year FROM spend)"""

CHANGE_BREAKDOWN = f"""
WITH volume AS (
    SELECT state, drug_key, reporting_year, sum(claim_count) AS claims
    FROM claim_history
    GROUP BY ALL
)
SELECT y.reporting_year, y.state,
       fsum(previous_spend) AS previous_spend, fsum(total_spend) AS total_spend,
       fsum(if(presence = 'started', total_spend, 0)) AS launch_effect,
       fsum(if(presence = 'stopped', -previous_spend, 0)) AS withdrawal_effect,
       fsum(if(e.claims > 0 AND presence = 'continued',
               previous_spend * (n.claims - e.claims) / e.claims, 0)) AS volume_effect,
       fsum(if(presence = 'continued', total_spend - previous_spend, 0)) - volume_effect
           AS price_effect
FROM ({YOY_STATE_DRUG_SPEND}) y
LEFT JOIN volume n ON n.state IS NOT DISTINCT FROM y.state AND n.drug_key = y.drug_key
                  AND n.reporting_year = y.reporting_year
LEFT JOIN volume e ON e.state IS NOT DISTINCT FROM y.state AND e.drug_key = y.drug_key
                  AND e.reporting_year = y.reporting_year - 1
GROUP BY y.reporting_year, y.state"""

CONCENTRATION = f"""
SELECT reporting_year, state, count(*) AS prescribers, sum(spend)::DOUBLE AS total_spend,
       count(*) FILTER (2 * (running - spend) < total) AS prescribers_for_half,
       (count(*) + 1 - 2 * sum(place * spend) / sum(spend)) / count(*) AS gini
FROM (
    SELECT *, sum(spend) OVER (PARTITION BY reporting_year, state) AS total,
           sum(spend) OVER falling AS running, row_number() OVER falling AS place
    FROM (SELECT reporting_year, state, npi, sum({EXACT_COST}) AS spend
          FROM claim_history GROUP BY ALL)
    WHERE spend > 0
    WINDOW falling AS (PARTITION BY reporting_year, state ORDER BY spend DESC, npi)
)
GROUP BY reporting_year, state"""

GENERIC_SAVINGS = """
WITH supply AS (
    FROM claim_history JOIN drug_catalog USING (drug_key)
    WHERE total_drug_cost > 0 AND total_day_supply > 0
), prices AS (
    SELECT reporting_year, generic_name, fsum(total_drug_cost) / sum(total_day_supply) AS price
    FROM supply
    WHERE drug_name = generic_name
    GROUP BY ALL
)
SELECT reporting_year, specialty, count(*) AS brand_rows, fsum(total_drug_cost) AS brand_cost,
       fsum(total_day_supply * price) AS generic_cost, brand_cost - generic_cost AS savings
FROM supply JOIN prices USING (reporting_year, generic_name)
WHERE drug_name <> generic_name
GROUP BY reporting_year, specialty"""

COST_OUTLIERS = f"""
SELECT *, quantile_disc(cents_per_claim, 0.5) OVER market AS median_cents,
       count(*) OVER market AS peers
FROM (
    SELECT reporting_year, drug_key, npi,
           ((100 * sum({EXACT_COST}))::HUGEINT // sum(claim_count))::BIGINT AS cents_per_claim
    FROM claim_history
    WHERE claim_count > 0 AND total_drug_cost > 0
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY reporting_year, drug_key)
QUALIFY peers >= 10 AND cents_per_claim > 5 * median_cents"""

SPEND_RESTATEMENT = f"""
SELECT reporting_year, c.state AS state_then, p.state AS state_now,
       c.state IS DISTINCT FROM p.state AS moved, count(DISTINCT npi) AS prescribers,
       sum({EXACT_COST})::DOUBLE AS total_spend
FROM claim_history c JOIN ({NEWEST_CURRENT_PROVIDERS}) p USING (npi)
GROUP BY ALL"""
