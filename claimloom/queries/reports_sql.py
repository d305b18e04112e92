"""DuckDB SQL equivalents of the queries in :mod:`claimloom.queries.reports`."""

from __future__ import annotations

from claimloom.functions.masking import NAME_MASK
from claimloom.queries.common_sql import EXACT_COST, IS_GENERIC, rounded_ratio

CURRENT_PROVIDERS = "SELECT * FROM provider_versions WHERE is_current"

NEWEST_CURRENT_PROVIDERS = f"""
SELECT DISTINCT ON (npi) * FROM ({CURRENT_PROVIDERS}) ORDER BY provider_key DESC"""


def top_spenders_query(
    fact_sql: str, providers_sql: str, group_columns: str = "provider_name, specialty"
) -> str:
    """Build a query that ranks ``group_columns`` by spend and keeps the top ten ranks per state."""
    return f"""
    SELECT state, {group_columns}, spend::DOUBLE AS total_spend,
           (dense_rank() OVER (PARTITION BY state ORDER BY spend DESC))::INT AS spend_rank
    FROM (
        SELECT state, {group_columns}, sum(cost) AS spend
        FROM (SELECT npi, {EXACT_COST} AS cost FROM ({fact_sql})) JOIN ({providers_sql}) USING (npi)
        GROUP BY ALL
    )
    QUALIFY spend_rank <= 10"""


def yoy_change_query(claims_sql: str) -> str:
    """Build a query comparing each drug name's yearly claims with its previous reported year."""
    return f"""
    WITH volume AS (
        SELECT drug_name, reporting_year, sum(claim_count)::BIGINT AS total_claims
        FROM ({claims_sql})
        GROUP BY ALL
    )
    SELECT *, {rounded_ratio("100 * (total_claims - previous_year_claims)", "previous_year_claims", 2)}
              AS yoy_pct_change
    FROM (
        SELECT *, (SELECT arg_max(e.total_claims, e.reporting_year)
                   FROM volume e
                   WHERE e.drug_name IS NOT DISTINCT FROM v.drug_name
                     AND e.reporting_year < v.reporting_year) AS previous_year_claims
        FROM volume v
    )"""


TOP_PRESCRIBERS = top_spenders_query("FROM claim_history", CURRENT_PROVIDERS)

MASKED_TOP_PRESCRIBERS = top_spenders_query(
    "FROM claim_history",
    f"SELECT * REPLACE ('{NAME_MASK.label}' AS provider_name) FROM ({CURRENT_PROVIDERS})",
)

TOP_PRESCRIBERS_BY_NPI = top_spenders_query(
    "FROM claim_history", NEWEST_CURRENT_PROVIDERS, "npi, provider_name, specialty"
)

TOP_PRESCRIBERS_PAGE = f"""
SELECT (row_number() OVER (ORDER BY state NULLS LAST, spend_rank, provider_name NULLS LAST,
                                    specialty NULLS LAST))::INT AS row_no, *
FROM ({TOP_PRESCRIBERS})
QUALIFY row_no <= 20"""

RANK_OVERFLOW = f"""
SELECT state, count(*) AS prescriber_count, count(*) > 10 AS over_limit
FROM ({TOP_PRESCRIBERS})
GROUP BY state"""

BRAND_RATIOS = f"""
SELECT *, {rounded_ratio("brand_claims", "brand_claims + generic_claims", 4)} AS brand_ratio
FROM (
    SELECT specialty,
           coalesce(sum(claim_count) FILTER (NOT {IS_GENERIC}), 0)::BIGINT AS brand_claims,
           coalesce(sum(claim_count) FILTER ({IS_GENERIC}), 0)::BIGINT AS generic_claims
    FROM claim_history JOIN drug_catalog USING (drug_key)
    GROUP BY specialty
)"""

TOP_BRAND_SPECIALTIES = f"""
SELECT (row_number() OVER (ORDER BY brand_ratio DESC NULLS LAST, specialty NULLS LAST))::INT
           AS row_no, *
FROM ({BRAND_RATIOS})
WHERE greatest(brand_claims, generic_claims) > 100
QUALIFY row_no <= 15"""

YOY_DRUG_VOLUME = yoy_change_query(
    "FROM claim_history JOIN drug_catalog USING (drug_key)"
)

CLAIM_DETAIL = f"""
SELECT provider_name, provider.specialty, provider.state, drug_name,
       if({IS_GENERIC}, 'Y', 'N') AS is_generic, claim_count, total_drug_cost
FROM claim_history
JOIN ({CURRENT_PROVIDERS}) provider USING (npi)
JOIN drug_catalog USING (drug_key)"""
