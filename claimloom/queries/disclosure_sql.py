"""DuckDB SQL equivalents of the queries in :mod:`claimloom.queries.disclosure`."""

from __future__ import annotations

from claimloom.queries.common_sql import EXACT_COST, rounded_ratio
from claimloom.queries.staging_sql import TYPED_ROWS, try_cast_count

SUPPRESSION_BOUNDS = f"""
SELECT drug_name, generic_name, count(*) AS claim_rows,
       count(*) FILTER (withheld) AS withheld_rows,
       sum(beneficiary_count)::BIGINT AS reported_total,
       sum(if(withheld, 1, beneficiary_count))::BIGINT AS lower_bound,
       sum(if(withheld, 10, beneficiary_count))::BIGINT AS upper_bound
FROM ({TYPED_ROWS})
WHERE staged
GROUP BY ALL"""

SENIOR_SHARE = f"""
SELECT *, {rounded_ratio("senior_claims", "usable_claims", 4)} AS senior_share
FROM (
    SELECT generic_name, count(*) AS claim_rows, count(*) FILTER (usable) AS usable_rows,
           count(*) FILTER (NOT usable) AS inconsistent_rows,
           sum(if(usable, claim_count, 0))::BIGINT AS usable_claims,
           sum(if(usable, senior, 0))::BIGINT AS senior_claims
    FROM (
        SELECT *, if(trim(ge65_sprsn_flag, ' ') <> '', NULL, {try_cast_count("ge65_tot_clms")}) AS senior,
               senior >= 0 AND senior <= claim_count AS usable
        FROM ({TYPED_ROWS})
        WHERE staged
    )
    GROUP BY generic_name
)"""

# Complementary suppression runs by state on even steps and by specialty on odd steps, until two
# consecutive steps suppress no new cells.
PUBLIC_SUMMARY = f"""
WITH RECURSIVE passes AS (
    SELECT reporting_year, state, specialty, count(DISTINCT npi) AS people,
           sum(claim_count)::BIGINT AS claims, sum({EXACT_COST})::DOUBLE AS cost,
           if(people <= 10, '*', NULL) AS withheld, 0 AS step, 0 AS quiet
    FROM claim_history
    GROUP BY reporting_year, state, specialty
    UNION ALL
    SELECT reporting_year, state, specialty, people, claims, cost, if(covers, '#', withheld),
           step + 1, if(bool_or(covers) OVER (), 0, quiet + 1)
    FROM (
        SELECT *, withheld IS NULL AND count(withheld) OVER (PARTITION BY reporting_year, line) = 1
                  AND row_number() OVER (
                      PARTITION BY reporting_year, line, withheld IS NULL
                      ORDER BY people, state NULLS FIRST, specialty NULLS FIRST) = 1 AS covers
        FROM (SELECT *, if(step % 2 = 0, state, specialty) AS line FROM passes WHERE quiet < 2)
    )
)
SELECT reporting_year, state, specialty, withheld,
       if(withheld IS NULL, people, NULL) AS prescribers,
       if(withheld IS NULL, claims, NULL) AS total_claims,
       if(withheld IS NULL, cost, NULL) AS total_cost
FROM passes
WHERE quiet = 2"""
