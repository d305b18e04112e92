"""DuckDB SQL for the final results of :mod:`claimloom.queries.streams`."""

from __future__ import annotations

from claimloom.queries.common_sql import PROVIDER_NAME
from claimloom.queries.loading_sql import VALID_ROWS
from claimloom.queries.providers_sql import scd2_merge_query
from claimloom.queries.quality_sql import SCORECARD, with_check_status
from claimloom.queries.reports_sql import CURRENT_PROVIDERS, NEWEST_CURRENT_PROVIDERS
from claimloom.queries.staging_sql import CLAIM_COLUMNS, NAMED_CLAIMS, TYPED_ROWS


def _latest_updates_query(condition: str = "true") -> str:
    return f"""
    SELECT DISTINCT ON (npi) npi, {PROVIDER_NAME} AS provider_name, specialty, state, changed_at
    FROM provider_updates
    WHERE {condition}
    ORDER BY changed_at DESC, update_id DESC"""


# The ``dimension`` table merged with the updates for run date ``$run``; apply to each run in order.
MERGED_RUN = scd2_merge_query(
    "FROM dimension", _latest_updates_query("run_date = $run"), "$run::DATE"
)

STAGED_CLAIMS_OF_LANDED_FILES = f"""
WITH raw_claims AS ({VALID_ROWS})
SELECT file_name, {CLAIM_COLUMNS} FROM ({TYPED_ROWS}) WHERE staged"""

RUNNING_TOTALS = f"""
SELECT state, specialty, count(*) AS fact_rows,
       sum(if(drug_name <> generic_name, claim_count, 0))::BIGINT AS brand_claims,
       sum(if(drug_name = generic_name, claim_count, 0))::BIGINT AS generic_claims,
       fsum(total_drug_cost) AS total_cost
FROM ({NAMED_CLAIMS}) JOIN ({CURRENT_PROVIDERS}) USING (npi)
GROUP BY ALL"""

LATEST_PROVIDERS = f"""
FROM ({_latest_updates_query()})
UNION ALL
SELECT npi, provider_name, specialty, state, NULL
FROM ({NEWEST_CURRENT_PROVIDERS}) ANTI JOIN provider_updates USING (npi)"""

FILE_CHECK_RESULTS = with_check_status(f"""
WITH typed AS ({TYPED_ROWS})
SELECT file_name, 'null_npi_rate' AS check_name, 'raw' AS layer, count(*) AS records_checked,
       count(*) FILTER (prscrbr_npi IS NULL) AS records_failed
FROM typed GROUP BY file_name
UNION ALL
SELECT file_name, 'negative_drug_cost', 'staging', count(*) FILTER (staged),
       (sum((total_drug_cost < 0)::INT) FILTER (staged))::BIGINT
FROM typed GROUP BY file_name
UNION ALL
SELECT file_name, 'raw_to_staging_row_reconciliation', 'staging', count(*),
       count(*) FILTER (NOT staged)
FROM typed GROUP BY file_name""")

LIVE_SCORECARD = f"""
FROM ({SCORECARD})
JOIN (
    SELECT check_name, count(*) AS results_seen,
           max(checked_at) FILTER (status = 'PASS') AS last_pass_at
    FROM dq_log
    GROUP BY check_name
) USING (check_name)"""

LOAD_WINDOWS = """
SELECT to_timestamp(3600 * hour) AS window_start, table_name, count(*) AS attempts,
       count(*) FILTER (status = 'LOAD_FAILED') AS failed_attempts,
       sum(row_count)::BIGINT AS rows_loaded, coalesce(sum(error_count), 0)::BIGINT AS rows_rejected
FROM (
    SELECT *, floor(epoch(loaded_at) / 3600) - unnest([0, 1]) AS hour
    FROM (SELECT DISTINCT * FROM load_log)
)
GROUP BY ALL"""
