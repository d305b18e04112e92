"""DuckDB SQL for the results of :mod:`claimloom.queries.operations`."""

from __future__ import annotations

from claimloom.functions.masking import NAME_MASK
from claimloom.queries.common_sql import EXACT_COST, PROVIDER_NAME
from claimloom.queries.loading_sql import FILE_RECONCILIATION, VALID_ROWS
from claimloom.queries.providers_sql import PROVIDER_RECORDS, scd2_merge_query
from claimloom.queries.quality_sql import CHECK_RESULTS, SCORECARD
from claimloom.queries.reports_sql import (
    BRAND_RATIOS,
    MASKED_TOP_PRESCRIBERS,
    TOP_PRESCRIBERS,
    YOY_DRUG_VOLUME,
)
from claimloom.queries.staging_sql import NAMED_CLAIMS, STAGED_PRESCRIBERS
from claimloom.queries.star_sql import RELEASE_FACT, UPSERTED_DRUG_DIMENSION


def _with_table_overrides(query: str, **overrides: str) -> str:
    """Shadow tables in ``query`` with CTEs, each evaluated against the original tables."""
    override_ctes = ", ".join(
        f"new_{name} AS MATERIALIZED ({sql})" for name, sql in overrides.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in overrides)
    return f"WITH {override_ctes} FROM (WITH {alias_ctes} FROM ({query}))"


def _after_year_load(query: str, year: int) -> str:
    fact_query = f"""
    FROM claim_history WHERE reporting_year <> {year}
    UNION ALL
    SELECT npi, drug_key, state, specialty, claim_count, beneficiary_count, total_drug_cost,
           total_day_supply, {year}
    FROM ({NAMED_CLAIMS})
    JOIN (FROM provider_versions WHERE is_current) USING (npi)
    JOIN (SELECT drug_name, generic_name, min(drug_key) AS drug_key FROM drug_catalog GROUP BY ALL)
         USING (drug_name, generic_name)"""
    run_date = f"DATE '{year}-07-01'"
    return _with_table_overrides(
        _with_table_overrides(query, claim_history=fact_query),
        provider_versions=scd2_merge_query(
            "FROM provider_versions", PROVIDER_RECORDS, run_date
        ),
        drug_catalog=f"SELECT drug_key, drug_name, generic_name FROM ({UPSERTED_DRUG_DIMENSION})",
    )


def _checks_after_load(load_no: int) -> str:
    checks_query = _with_table_overrides(
        CHECK_RESULTS, raw_claims=f"FROM landed WHERE load_no <= {load_no}"
    )
    return f"""
    SELECT {load_no} AS load_no, *,
           (SELECT 3 * count(DISTINCT load_no) FROM files WHERE load_no <= {load_no}) AS log_rows
    FROM ({checks_query})
    WHERE {load_no} IN (SELECT load_no FROM files)"""


SCORECARD_AFTER_EACH_LOAD = f"""
WITH files AS (
    SELECT file_name, CASE WHEN min(arrived_at) < TIMESTAMPTZ '2026-06-25 00:00:00+00' THEN 1
                           WHEN min(arrived_at) < TIMESTAMPTZ '2026-06-28 00:00:00+00' THEN 2
                           ELSE 3 END AS load_no
    FROM landing_lines
    GROUP BY file_name
), landed AS MATERIALIZED (FROM ({VALID_ROWS}) JOIN files USING (file_name))
{" UNION ALL ".join(map(_checks_after_load, (1, 2, 3)))}"""

VOLUME_AFTER_TWO_RELEASES = _after_year_load(
    _with_table_overrides(
        _after_year_load(YOY_DRUG_VOLUME, 2027), raw_claims=VALID_ROWS
    ),
    2026,
)

_IS_MASKED = f"provider_name = '{NAME_MASK.label}'"
_VIEW_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{view_name}' AS view_name, {group_col} AS subject, count(*) AS view_rows,
           fsum({amount_col}) AS amount, count(*) FILTER ({mask_condition}) AS masked_rows
    FROM ({view_query})
    GROUP BY subject"""
    for view_name, view_query, group_col, amount_col, mask_condition in (
        (
            "top_prescribers_by_state",
            TOP_PRESCRIBERS,
            "state",
            "total_spend",
            _IS_MASKED,
        ),
        (
            "masked_top_prescribers",
            MASKED_TOP_PRESCRIBERS,
            "state",
            "total_spend",
            _IS_MASKED,
        ),
        ("specialty_brand_ratios", BRAND_RATIOS, "specialty", "brand_claims", "false"),
        ("yoy_drug_volume", YOY_DRUG_VOLUME, "drug_name", "total_claims", "false"),
        ("dq_scorecard", SCORECARD, "check_name", "records_checked", "false"),
    )
)
_LOG_WITH_NEW_CHECKS = f"""
FROM dq_log
UNION ALL
SELECT *, TIMESTAMPTZ '2026-07-01 00:00:00+00'
FROM ({CHECK_RESULTS.replace(RELEASE_FACT, "FROM claim_history")})"""

VIEW_TOTALS_AROUND_YEAR_LOAD = f"""
SELECT 'before' AS moment, * FROM ({_VIEW_TOTALS})
UNION ALL
SELECT 'after', *
FROM ({_after_year_load(_with_table_overrides(_VIEW_TOTALS, dq_log=_LOG_WITH_NEW_CHECKS), 2026)})"""

_CORRECTED_RECORDS = "SELECT * EXCLUDE (changed) FROM corrected"

DIMENSION_AFTER_CORRECTIONS = f"""
WITH fixes AS (
    SELECT DISTINCT ON (npi) npi, state, specialty
    FROM provider_updates
    ORDER BY changed_at DESC, update_id DESC
), corrected AS (
    SELECT npi, {PROVIDER_NAME} AS provider_name,
           coalesce(f.specialty, s.specialty) AS specialty, coalesce(f.state, s.state) AS state,
           f.specialty IS NOT NULL AND f.specialty IS DISTINCT FROM s.specialty
               OR f.state IS NOT NULL AND f.state IS DISTINCT FROM s.state AS changed
    FROM ({STAGED_PRESCRIBERS}) s LEFT JOIN fixes f USING (npi)
)
SELECT *, (SELECT count(*) FROM corrected c WHERE c.npi = d.npi AND changed) AS corrected_rows
FROM ({scd2_merge_query("FROM provider_versions", _CORRECTED_RECORDS, "DATE '2027-01-01'")}) d"""

_LOGGED_ROWS = f"""
FROM raw_claims
ANTI JOIN (FROM ({FILE_RECONCILIATION}) WHERE verdict = 'unlogged') USING (file_name)"""

FACT_AROUND_RETRACTION = f"""
SELECT state, specialty, count(*) FILTER (early) AS rows_before,
       count(*) FILTER (NOT early) AS rows_after,
       sum(if(early, {EXACT_COST}, 0))::DOUBLE AS cost_before,
       sum(if(early, 0, {EXACT_COST}))::DOUBLE AS cost_after
FROM (
    SELECT *, true AS early FROM ({RELEASE_FACT})
    UNION ALL
    SELECT *, false FROM ({_with_table_overrides(RELEASE_FACT, raw_claims=_LOGGED_ROWS)})
)
GROUP BY ALL"""
