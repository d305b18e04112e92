"""DuckDB SQL equivalents of the queries in :mod:`claimloom.queries.star`."""

from __future__ import annotations

from claimloom.queries.common_sql import EXACT_COST, IS_GENERIC
from claimloom.queries.loading_sql import VALID_ROWS
from claimloom.queries.providers_sql import MERGED_DIMENSION, PROVIDER_RECORDS
from claimloom.queries.reports_sql import top_spenders_query
from claimloom.queries.staging_sql import (
    NAMED_CLAIMS,
    STAGED_CLAIMS,
    STAGED_PRESCRIBERS,
)

_ROW_NUMBER_BY_NAME = (
    "row_number() OVER (ORDER BY drug_name NULLS FIRST, generic_name NULLS FIRST)"
)
_STAGED_DRUGS = f"SELECT DISTINCT drug_name, generic_name FROM ({STAGED_CLAIMS})"
_DRUG_COLUMNS = f"drug_name, generic_name, if({IS_GENERIC}, 'Y', 'N') AS is_generic"

FLAT_PROVIDER_DIMENSION = PROVIDER_RECORDS

DRUG_DIMENSION = (
    f"SELECT {_ROW_NUMBER_BY_NAME} AS drug_key, {_DRUG_COLUMNS} FROM ({_STAGED_DRUGS})"
)

UPSERTED_DRUG_DIMENSION = f"""
SELECT drug_key, {_DRUG_COLUMNS}, false AS is_new FROM drug_catalog
UNION ALL
SELECT (SELECT coalesce(max(drug_key), 0) FROM drug_catalog) + {_ROW_NUMBER_BY_NAME}, {_DRUG_COLUMNS}, true
FROM ({_STAGED_DRUGS} EXCEPT SELECT drug_name, generic_name FROM drug_catalog)"""

RELEASE_FACT = f"""
SELECT npi, drug_key, drug_name, generic_name, state, specialty, claim_count, beneficiary_count,
       total_drug_cost, total_day_supply, 2026 AS reporting_year
FROM ({NAMED_CLAIMS})
JOIN ({DRUG_DIMENSION}) USING (drug_name, generic_name)
JOIN ({STAGED_PRESCRIBERS}) USING (npi)"""

LAYER_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table_name}' AS table_name, count(*) AS row_count FROM ({table_sql})"
    for table_name, table_sql in {
        "raw_claims": "FROM raw_claims",
        "stg_prescribers": STAGED_PRESCRIBERS,
        "stg_drug_claims": STAGED_CLAIMS,
        "dim_provider": PROVIDER_RECORDS,
        "dim_drug": DRUG_DIMENSION,
        "fct_claims": RELEASE_FACT,
    }.items()
)

TOP_PRESCRIBERS_OF_LANDED_FILES = f"""
WITH raw_claims AS ({VALID_ROWS}) {top_spenders_query(RELEASE_FACT, PROVIDER_RECORDS)}"""

TOTALS_AFTER_YEAR_LOAD = f"""
SELECT reporting_year, state, count(*) AS fact_rows, count(DISTINCT npi) AS prescribers,
       count(DISTINCT drug) AS drugs, sum(claim_count)::BIGINT AS total_claims,
       fsum(total_drug_cost) AS total_cost
FROM (
    SELECT reporting_year, state, npi, [drug_key::TEXT] AS drug, claim_count, total_drug_cost
    FROM claim_history
    WHERE reporting_year <> 2026
    UNION ALL
    SELECT 2026, state, npi, [drug_name, generic_name], claim_count, total_drug_cost
    FROM ({NAMED_CLAIMS}) JOIN ({MERGED_DIMENSION}) USING (npi)
    WHERE is_current
)
GROUP BY ALL"""

CLUSTER_TOTALS = f"""
SELECT state, specialty, reporting_year, count(*) AS fact_rows,
       sum(claim_count)::BIGINT AS total_claims, sum({EXACT_COST})::DOUBLE AS total_cost
FROM claim_history
GROUP BY ALL"""

SLICE_TOTALS = f"""
SELECT scope, state, specialty, fsum(total_drug_cost) AS total_cost,
       sum(claim_count)::BIGINT AS total_claims
FROM (
    SELECT *, unnest(if(reporting_year = 2026, ['all_years', 'year_2026'], ['all_years'])) AS scope
    FROM (FROM claim_history UNION ALL BY NAME {RELEASE_FACT})
)
WHERE state = 'NY' AND specialty = 'Internal Medicine'
GROUP BY ALL"""
