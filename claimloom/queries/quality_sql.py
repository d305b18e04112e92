"""DuckDB SQL for the results of :mod:`claimloom.queries.quality`."""

from __future__ import annotations

from claimloom.queries.common_sql import EXACT_COST, failure_rate
from claimloom.queries.staging_sql import NAMED_CLAIMS, STAGED_PRESCRIBERS, TYPED_ROWS
from claimloom.queries.star_sql import RELEASE_FACT


def with_check_status(counts_query: str) -> str:
    """Add the failure rate and status to a query of checked and failed record counts per check."""
    return f"""
    SELECT *, {failure_rate("records_failed", "records_checked")} AS failure_rate_pct,
           CASE check_name
               WHEN 'null_npi_rate' THEN if(100 * records_failed < records_checked, 'PASS', 'FAIL')
               WHEN 'negative_drug_cost' THEN if(records_failed = 0, 'PASS', 'FAIL')
               ELSE if(records_failed < 1000, 'PASS', 'WARN')
           END AS status
    FROM ({counts_query})"""


# Omits checked_at, which is the run timestamp.
CHECK_RESULTS = with_check_status(f"""
SELECT 'null_npi_rate' AS check_name, 'staging' AS layer, count(*) AS records_checked,
       sum((npi IS NULL)::INT)::BIGINT AS records_failed
FROM ({STAGED_PRESCRIBERS})
UNION ALL
SELECT 'negative_drug_cost', 'fact', count(*), sum((total_drug_cost < 0)::INT)::BIGINT
FROM ({RELEASE_FACT})
UNION ALL
SELECT 'raw_to_staging_row_reconciliation', 'staging', count(*), count(*) FILTER (NOT staged)
FROM ({TYPED_ROWS})""")

SCORECARD = """
SELECT DISTINCT ON (check_name) *
FROM dq_log
ORDER BY checked_at DESC, records_failed DESC NULLS LAST, records_checked DESC,
         failure_rate_pct DESC NULLS LAST, status DESC, layer DESC"""

FAILURE_STREAKS = """
WITH runs AS (
    SELECT check_name, checked_at, bool_or(status <> 'PASS') AS bad, max(failure_rate_pct) AS rate
    FROM dq_log
    GROUP BY ALL
)
SELECT b.check_name, min(b.checked_at) AS started_at, max(b.checked_at) AS last_bad_at,
       count(*) AS bad_runs, max(b.rate) AS worst_rate_pct, g.checked_at AS recovered_at
FROM (FROM runs WHERE bad) b
ASOF LEFT JOIN (FROM runs WHERE NOT bad) g
     ON b.check_name = g.check_name AND b.checked_at < g.checked_at
GROUP BY b.check_name, g.checked_at"""

LOSS_WATERFALL = f"""
SELECT fate, lost_at, count(claim_count) AS raw_rows,
       coalesce(sum(claim_count), 0)::BIGINT AS total_claims,
       coalesce(fsum(total_drug_cost), 0) AS total_cost
FROM (VALUES ('null_npi', 'staging'), ('null_brand', 'staging'), ('blank_brand', 'fact'),
             ('no_generic', 'fact'), ('kept', NULL)) AS fates(fate, lost_at)
LEFT JOIN (
    SELECT CASE WHEN prscrbr_npi IS NULL THEN 'null_npi' WHEN brnd_name IS NULL THEN 'null_brand'
                WHEN drug_name IS NULL THEN 'blank_brand'
                WHEN generic_name IS NULL THEN 'no_generic' ELSE 'kept' END AS fate,
           claim_count, total_drug_cost
    FROM ({TYPED_ROWS})
) USING (fate)
GROUP BY ALL"""

PROVIDER_FANOUT = f"""
SELECT p.*, coalesce(claims, 0) AS claim_rows, coalesce(cost, 0) AS staged_cost,
       (provider_rows - 1) * staged_cost AS excess_cost
FROM (
    SELECT npi, count(*) AS provider_rows, count(DISTINCT [last_name, first_name]) AS names,
           count(DISTINCT [city]) AS cities, count(DISTINCT [state]) AS states,
           count(DISTINCT [specialty]) AS specialties,
           count(DISTINCT state) > 1 OR count(DISTINCT specialty) > 1 AS conflicting
    FROM ({STAGED_PRESCRIBERS})
    GROUP BY npi
    HAVING provider_rows > 1
) p
LEFT JOIN (
    SELECT npi, count(*) AS claims, fsum(total_drug_cost) AS cost FROM ({NAMED_CLAIMS}) GROUP BY npi
) USING (npi)"""

FACT_ORPHANS = f"""
SELECT reporting_year, count(*) AS fact_rows,
       count(*) FILTER (NOT known_drug) AS unknown_drug_rows,
       count(*) FILTER (NOT known_npi) AS unknown_npi_rows,
       count(*) FILTER (known_npi AND current_rows = 0) AS no_current_rows,
       count(*) FILTER (current_rows > 1) AS many_current_rows,
       coalesce(sum({EXACT_COST}) FILTER (NOT known_drug OR current_rows = 0), 0)::DOUBLE
           AS lost_cost
FROM (
    SELECT *, drug_key IN (SELECT drug_key FROM drug_catalog) AS known_drug,
           npi IN (SELECT npi FROM provider_versions) AS known_npi,
           (SELECT count(*) FROM provider_versions v WHERE v.npi = c.npi AND is_current)
               AS current_rows
    FROM claim_history c
)
GROUP BY reporting_year"""

RELEASE_DIFF = f"""
SELECT npi,
       CASE WHEN count(was) = 0 THEN 'joined' WHEN count(is_now) = 0 THEN 'left' ELSE 'stayed' END
           AS presence,
       count(*) FILTER (was IS NULL) AS drugs_added,
       count(*) FILTER (was AND is_now) AS drugs_kept,
       count(*) FILTER (is_now IS NULL) AS drugs_dropped
FROM (SELECT DISTINCT npi, drug_name, generic_name, true AS is_now FROM ({NAMED_CLAIMS}))
FULL JOIN (
    SELECT DISTINCT npi, drug_name, generic_name, true AS was
    FROM claim_history JOIN drug_catalog USING (drug_key)
    WHERE reporting_year = 2025 AND drug_name IS NOT NULL AND generic_name IS NOT NULL
) USING (npi, drug_name, generic_name)
GROUP BY npi"""

FACT_DUPLICATES = f"""
SELECT reporting_year, count(*) AS fact_rows, count(DISTINCT (npi, drug_key)) AS prescriber_drugs,
       count(*) FILTER (is_copy) AS copied_rows,
       fact_rows - prescriber_drugs - copied_rows AS rival_rows,
       coalesce(sum({EXACT_COST}) FILTER (is_copy), 0)::DOUBLE AS copied_cost
FROM (SELECT *, row_number() OVER (PARTITION BY c) > 1 AS is_copy FROM claim_history c)
GROUP BY reporting_year"""


def _log2_bucket(expr: str) -> str:
    return f"round(log2(if({expr} > 0, {expr}, NULL)))::INT::VARCHAR"


_DRIFT_COLUMNS = "state, specialty, claim_count, total_drug_cost, total_day_supply"

RELEASE_STABILITY = f"""
WITH claims AS (
    SELECT false AS is_new, {_DRIFT_COLUMNS} FROM claim_history WHERE reporting_year = 2025
    UNION ALL
    SELECT true, {_DRIFT_COLUMNS} FROM ({TYPED_ROWS})
    WHERE staged AND drug_name IS NOT NULL AND generic_name IS NOT NULL
), counts AS (
    SELECT feature, count(*) FILTER (NOT is_new) AS was, count(*) FILTER (is_new) AS now
    FROM (
        SELECT is_new,
               unnest(['state', 'specialty', 'claims', 'cost_per_claim', 'days_per_claim'])
                   AS feature,
               unnest([state, specialty, {_log2_bucket("claim_count")},
                       {_log2_bucket("total_drug_cost / nullif(claim_count, 0)")},
                       {_log2_bucket("total_day_supply / nullif(claim_count, 0)")}]) AS bin
        FROM claims
    )
    GROUP BY feature, bin
), shares AS (
    SELECT *, (was + 0.5)::DOUBLE / sum(was + 0.5) OVER (PARTITION BY feature) AS old_share,
           (now + 0.5)::DOUBLE / sum(now + 0.5) OVER (PARTITION BY feature) AS new_share
    FROM counts
)
SELECT feature, count(*) AS bins, sum(was)::BIGINT AS old_rows, sum(now)::BIGINT AS new_rows,
       if(old_rows > 0 AND new_rows > 0,
          round(sum((new_share - old_share) * ln(new_share / old_share)), 6), NULL)
           AS stability_index,
       CASE WHEN stability_index < 0.1 THEN 'PASS' WHEN stability_index < 0.25 THEN 'WARN'
            ELSE 'FAIL' END AS status
FROM shares
GROUP BY feature"""
