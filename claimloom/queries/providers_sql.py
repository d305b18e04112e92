"""DuckDB SQL for the results of :mod:`claimloom.queries.providers`."""

from __future__ import annotations

from claimloom.functions.masking import NAME_MASK
from claimloom.queries.common_sql import PROVIDER_NAME
from claimloom.queries.staging_sql import STAGED_PRESCRIBERS, TYPED_ROWS

RUN_DATE = "DATE '2026-07-01'"

PROVIDER_RECORDS = f"""
SELECT npi, {PROVIDER_NAME} AS provider_name, specialty, state FROM ({STAGED_PRESCRIBERS})"""

# Expiry conditions for the current row ``v`` of ``stored``, under the standard and strict rules.
_HAS_TRACKED_CHANGE = """EXISTS (
    FROM incoming i WHERE i.npi = v.npi AND (i.specialty <> v.specialty OR i.state <> v.state))"""
_NOT_NEWEST_MATCH = """v.provider_key IS DISTINCT FROM (
    SELECT max(o.provider_key)
    FROM stored o JOIN incoming i USING (npi)
    WHERE o.npi = v.npi AND o.is_current
      AND o.specialty IS NOT DISTINCT FROM i.specialty AND o.state IS NOT DISTINCT FROM i.state)"""


def _new_versions_query(source_query: str, run_date: str, max_key: str) -> str:
    return f"""
    SELECT {max_key} + row_number() OVER (
               ORDER BY npi, provider_name, specialty NULLS FIRST, state NULLS FIRST
           ) AS provider_key,
           npi, provider_name, specialty, state,
           {run_date} AS effective_date, DATE '9999-12-31' AS expiry_date, true AS is_current
    FROM ({source_query})"""


def scd2_merge_query(
    target_query: str,
    source_query: str,
    run_date: str,
    expiry_condition: str = _HAS_TRACKED_CHANGE,
) -> str:
    """Build SQL for the full dimension after merging ``source_query`` into ``target_query``."""
    unmatched_query = (
        "FROM incoming WHERE npi NOT IN (SELECT npi FROM aged WHERE is_current)"
    )
    max_key = "(SELECT coalesce(max(provider_key), 0) FROM stored)"
    return f"""
    WITH stored AS ({target_query}), incoming AS ({source_query}), aged AS (
        SELECT * EXCLUDE (expires) REPLACE (
            if(expires, {run_date} - 1, expiry_date) AS expiry_date,
            is_current AND NOT expires AS is_current)
        FROM (SELECT *, is_current AND {expiry_condition} AS expires FROM stored v)
    )
    FROM aged
    UNION ALL {_new_versions_query(unmatched_query, run_date, max_key)}"""


SEEDED_DIMENSION = _new_versions_query(PROVIDER_RECORDS, RUN_DATE, "0")

MERGED_DIMENSION = scd2_merge_query(
    "FROM provider_versions", PROVIDER_RECORDS, RUN_DATE
)

_DOMINANT_RECORDS = f"""
SELECT DISTINCT ON (npi) npi, {PROVIDER_NAME} AS provider_name, specialty, state
FROM (
    SELECT npi, last_name, first_name, city, state, specialty, count(*) AS votes
    FROM ({TYPED_ROWS})
    WHERE npi IS NOT NULL
    GROUP BY ALL
)
ORDER BY votes DESC, state NULLS LAST, specialty NULLS LAST, last_name NULLS LAST,
         first_name NULLS LAST, city NULLS LAST"""

STRICTLY_MERGED_DIMENSION = scd2_merge_query(
    "FROM provider_versions", _DOMINANT_RECORDS, RUN_DATE, _NOT_NEWEST_MATCH
)

MERGE_PREVIEW = f"""
SELECT npi,
       CASE WHEN current_rows = 0 THEN 'new' WHEN source_rows = 0 THEN 'absent'
            WHEN rows_to_expire > 0 THEN 'changed' WHEN null_change THEN 'null_change'
            WHEN renamed THEN 'renamed' ELSE 'same' END AS change_kind,
       source_rows, current_rows, rows_to_expire,
       if(rows_to_expire = current_rows, source_rows, 0) AS rows_to_insert
FROM (
    SELECT npi, count(DISTINCT record_no) AS source_rows,
           count(DISTINCT provider_key) AS current_rows,
           count(DISTINCT provider_key) FILTER (i.state <> v.state OR i.specialty <> v.specialty)
               AS rows_to_expire,
           bool_or((i.state IS NULL) <> (v.state IS NULL)
                   OR (i.specialty IS NULL) <> (v.specialty IS NULL)) AS null_change,
           bool_or(i.provider_name IS DISTINCT FROM v.provider_name) AS renamed
    FROM (SELECT *, row_number() OVER () AS record_no FROM ({PROVIDER_RECORDS})) i
    FULL JOIN (FROM provider_versions WHERE is_current) v USING (npi)
    GROUP BY npi
)"""

HISTORY_FROM_UPDATES = f"""
WITH daily AS (
    SELECT DISTINCT ON (npi, day) *, make_timestamp(epoch_us(changed_at))::DATE AS day
    FROM provider_updates
    ORDER BY changed_at DESC, update_id DESC
), starts AS (
    FROM daily
    WINDOW w AS (PARTITION BY npi ORDER BY day)
    QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
         OR specialty IS DISTINCT FROM lag(specialty) OVER w
)
SELECT npi, {PROVIDER_NAME} AS provider_name, specialty, state, day AS effective_date,
       coalesce(lead(day) OVER w - 1, DATE '9999-12-31') AS expiry_date,
       lead(day) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY npi ORDER BY day)"""

COMPACTED_DIMENSION = """
WITH sound AS (
    SELECT *, dense_rank() OVER (ORDER BY npi, specialty, state) AS post
    FROM provider_versions
    WHERE expiry_date >= effective_date
), starts AS (
    SELECT DISTINCT post, effective_date AS first_day
    FROM sound v
    WHERE NOT EXISTS (FROM sound e WHERE e.post = v.post AND e.effective_date < v.effective_date
                                     AND e.expiry_date >= v.effective_date - 1)
)
SELECT min(provider_key) AS provider_key, npi,
       first(provider_name ORDER BY v.effective_date DESC, v.provider_key DESC) AS provider_name,
       specialty, state, first_day AS effective_date, max(expiry_date) AS expiry_date,
       bool_or(is_current) AS is_current, count(*) AS versions_merged
FROM sound v ASOF JOIN starts s ON v.post = s.post AND v.effective_date >= s.first_day
GROUP BY npi, specialty, state, first_day"""

REPAIRED_DIMENSION = """
WITH sound AS (
    SELECT *, max(if(is_current, DATE '9999-12-31', expiry_date)) OVER (PARTITION BY npi) AS ends
    FROM provider_versions
    WHERE expiry_date >= effective_date
    QUALIFY row_number() OVER (
        PARTITION BY npi, effective_date
        ORDER BY is_current DESC, if(is_current, NULL, expiry_date) DESC, provider_key DESC) = 1
)
SELECT v.provider_key, v.npi, v.provider_name, v.specialty, v.state, v.effective_date,
       coalesce(n.effective_date - 1, v.ends) AS expiry_date,
       n.npi IS NULL AND v.ends = DATE '9999-12-31' AS is_current
FROM sound v ASOF LEFT JOIN sound n ON v.npi = n.npi AND v.effective_date < n.effective_date"""

INFERRED_VERSIONS = """
SELECT (SELECT coalesce(max(provider_key), 0) FROM provider_versions)
           + row_number() OVER (ORDER BY npi) AS provider_key,
       *, DATE '9999-12-31' AS expiry_date, true AS is_current
FROM (
    SELECT DISTINCT ON (npi) npi, 'Unknown prescriber ' || npi AS provider_name, specialty, state,
           make_date(min(reporting_year) OVER (PARTITION BY npi), 1, 1) AS effective_date
    FROM claim_history ANTI JOIN provider_versions USING (npi)
    ORDER BY reporting_year DESC, specialty DESC NULLS LAST, state DESC NULLS LAST
)"""

INTEGRITY_PROBLEMS = """
WITH facts AS (
    SELECT *, expiry_date < effective_date AS inverted,
           count(*) FILTER (is_current) OVER (PARTITION BY npi) AS current_rows,
           lead(provider_key) OVER w IS NULL AS is_last,
           max(expiry_date) FILTER (expiry_date >= effective_date)
               OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM provider_versions
    WINDOW w AS (PARTITION BY npi ORDER BY effective_date, provider_key)
)
SELECT provider_key, npi, problem
FROM facts, LATERAL (VALUES
    ('inverted', inverted),
    ('wrong_flag', is_current <> (expiry_date = DATE '9999-12-31')),
    ('many_current', is_current AND current_rows > 1),
    ('no_current', is_last AND current_rows = 0),
    ('overlap', NOT inverted AND effective_date <= covered),
    ('gap', NOT inverted AND effective_date - 1 > covered)
) AS rules(problem, applies)
WHERE applies"""

VERSION_TIMELINE = """
SELECT provider_key, npi, (row_number() OVER w)::INT AS version_no,
       effective_date, state, specialty,
       lag(state) OVER w AS previous_state, lag(specialty) OVER w AS previous_specialty,
       CASE WHEN version_no = 1 THEN 'first'
            WHEN state IS DISTINCT FROM previous_state
            THEN if(specialty IS DISTINCT FROM previous_specialty, 'both', 'state')
            ELSE if(specialty IS DISTINCT FROM previous_specialty, 'specialty', 'none')
       END AS change_kind,
       greatest(least(expiry_date, DATE '2026-06-30') - effective_date + 1, 0)::INT AS days_valid
FROM provider_versions
WINDOW w AS (PARTITION BY npi ORDER BY effective_date, provider_key)"""

MONTHLY_HEADCOUNT = """
WITH present AS (
    SELECT DISTINCT day::DATE AS month_start, state, npi
    FROM generate_series(DATE '2021-12-01', DATE '2026-07-01', INTERVAL 1 MONTH) AS months(day)
    JOIN provider_versions ON day BETWEEN effective_date AND expiry_date
)
SELECT p.month_start, p.state, count(*) AS prescribers, count(*) - count(e.npi) AS arrivals
FROM present p
LEFT JOIN present e ON e.npi = p.npi AND e.state IS NOT DISTINCT FROM p.state
                   AND e.month_start + INTERVAL 1 MONTH = p.month_start
WHERE p.month_start >= DATE '2022-01-01'
GROUP BY ALL"""

CLAIMS_WITH_VALID_VERSION = """
SELECT c.npi, drug_key, reporting_year, claim_count, total_drug_cost,
       provider_key, v.state, v.specialty
FROM (SELECT *, row_number() OVER () AS claim_no FROM claim_history) c
LEFT JOIN provider_versions v
       ON v.npi = c.npi AND make_date(reporting_year, 7, 1) BETWEEN effective_date AND expiry_date
QUALIFY row_number() OVER (
    PARTITION BY claim_no ORDER BY effective_date DESC, provider_key DESC) = 1"""

DIMENSION_BY_ROLE = " UNION ALL ".join(
    f"""
    SELECT '{role}' AS role_name, provider_key, npi, {name_expr} AS provider_name, specialty, state
    FROM provider_versions"""
    for role, name_expr in {
        "ACCOUNTADMIN": "provider_name",
        "DATA_ENGINEER": "provider_name",
        "analyst_restricted": f"'{NAME_MASK.label}'",
    }.items()
)
