"""DuckDB SQL for the results of :mod:`claimloom.queries.refresh`."""

from __future__ import annotations

from claimloom.queries.providers_sql import (
    MERGED_DIMENSION,
    PROVIDER_RECORDS,
    scd2_merge_query,
)
from claimloom.queries.staging_sql import STAGED_CLAIMS, STAGED_PRESCRIBERS

_AFTER_REFRESH = f"""
WITH prescribers AS ({STAGED_PRESCRIBERS}), claims AS ({STAGED_CLAIMS}),
     first_day AS ({MERGED_DIMENSION})"""

ROWS_PER_NPI_AFTER_REFRESH = f"""
{_AFTER_REFRESH}
SELECT *, if(records_failed < 1000, 'PASS', 'WARN') AS status
FROM (
    SELECT npi,
           (SELECT count(*) FROM prescribers p WHERE p.npi = d.npi) AS prescriber_rows,
           (SELECT count(*) FROM claims c WHERE c.npi = d.npi) AS claim_rows,
           count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
           (SELECT count(*) FROM raw_claims WHERE prscrbr_npi IS NULL OR brnd_name IS NULL)
               AS records_failed
    FROM first_day d
    GROUP BY npi
)"""


def _attempt_counts_query(
    attempt_no: int, commit_count: int, dimension_table: str
) -> str:
    return f"""
    SELECT {attempt_no} AS attempt, {commit_count} > 0 AS committed,
           (SELECT count(*) FROM prescribers WHERE {commit_count} > 0) AS prescriber_rows,
           (SELECT count(*) FROM claims WHERE {commit_count} > 0) AS claim_rows,
           count(*) AS dimension_rows, count(*) FILTER (is_current) AS current_rows,
           (SELECT count(*) FROM dq_log) + {commit_count} AS log_rows
    FROM {dimension_table}"""


ROWS_AFTER_EACH_ATTEMPT = f"""
{_AFTER_REFRESH},
second_day AS ({scd2_merge_query("FROM first_day", PROVIDER_RECORDS, "DATE '2026-07-02'")})
{_attempt_counts_query(1, 0, "provider_versions")}
UNION ALL {_attempt_counts_query(2, 1, "first_day")}
UNION ALL {_attempt_counts_query(3, 2, "second_day")}"""
