"""DuckDB SQL equivalents of the queries in :mod:`claimloom.queries.staging`."""

from __future__ import annotations

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def _trim_to_null(column: str) -> str:
    return f"nullif(trim({column}, ' '), '')"


def try_cast_amount(column: str) -> str:
    """Return SQL that casts a string column to a finite double, or null if unparseable."""
    cast_expr = f"try_cast({column} AS DOUBLE)"
    return f"if(regexp_full_match({column}, '{_NUMBER_PATTERN}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def try_cast_count(column: str) -> str:
    """Return SQL that casts a string column to a rounded bigint, or null if unparseable."""
    cast_expr = f"try_cast({_trim_to_null(column)} AS BIGINT)"
    return f"if(regexp_full_match({column}, '{_NUMBER_PATTERN}'), {cast_expr}, NULL)"


# Numeric cast for each raw measure; unparseable values become null.
MEASURE_EXPRESSIONS = {
    "tot_benes": try_cast_count("tot_benes"),
    "tot_clms": try_cast_count("tot_clms"),
    "tot_30day_fills": try_cast_amount("tot_30day_fills"),
    "tot_day_suply": try_cast_count("tot_day_suply"),
    "tot_drug_cst": try_cast_amount("tot_drug_cst"),
}

# All raw rows, with the columns of both staging tables appended.
TYPED_ROWS = f"""
SELECT *,
       if(regexp_full_match(prscrbr_npi, ' *[0-9]+ *'), try_cast(prscrbr_npi AS BIGINT), NULL)
           AS npi,
       {_trim_to_null("prscrbr_last_org_name")} AS last_name,
       {_trim_to_null("prscrbr_first_name")} AS first_name,
       upper({_trim_to_null("prscrbr_city")}) AS city,
       upper({_trim_to_null("prscrbr_state_abrvtn")}) AS state,
       {_trim_to_null("prscrbr_type")} AS specialty,
       upper({_trim_to_null("brnd_name")}) AS drug_name,
       upper({_trim_to_null("gnrc_name")}) AS generic_name,
       coalesce({MEASURE_EXPRESSIONS["tot_benes"]}, 0) AS beneficiary_count,
       coalesce({MEASURE_EXPRESSIONS["tot_clms"]}, 0) AS claim_count,
       coalesce({MEASURE_EXPRESSIONS["tot_30day_fills"]}, 0) AS total_30_day_fills,
       coalesce({MEASURE_EXPRESSIONS["tot_day_suply"]}, 0) AS total_day_supply,
       coalesce({MEASURE_EXPRESSIONS["tot_drug_cst"]}, 0) AS total_drug_cost,
       {_trim_to_null("tot_benes")} IS NOT DISTINCT FROM '*' AS withheld,
       prscrbr_npi IS NOT NULL AND brnd_name IS NOT NULL AS staged
FROM raw_claims"""

CLAIM_COLUMNS = """npi, drug_name, generic_name, beneficiary_count, claim_count,
       total_30_day_fills, total_day_supply, total_drug_cost"""

STAGED_PRESCRIBERS = f"""
SELECT DISTINCT npi, last_name, first_name, city, state, specialty
FROM ({TYPED_ROWS})
WHERE npi IS NOT NULL"""

STAGED_CLAIMS = f"SELECT {CLAIM_COLUMNS} FROM ({TYPED_ROWS}) WHERE staged"

NAMED_CLAIMS = f"{STAGED_CLAIMS} AND drug_name IS NOT NULL AND generic_name IS NOT NULL"

CORRECTED_CLAIMS = f"""
SELECT {CLAIM_COLUMNS}, file_name, count(*) OVER claim - 1 AS rows_replaced
FROM ({TYPED_ROWS})
WHERE staged
WINDOW claim AS (PARTITION BY npi, drug_name, generic_name)
QUALIFY row_number() OVER (
    claim ORDER BY loaded_at DESC, file_name DESC, claim_count DESC, total_drug_cost DESC,
                   total_day_supply DESC, beneficiary_count DESC, total_30_day_fills DESC) = 1"""

_HAS_UNPARSEABLE_MEASURE = " OR ".join(
    f"({_trim_to_null(column)} <> '*' AND {cast_expr} IS NULL)"
    for column, cast_expr in MEASURE_EXPRESSIONS.items()
)

QUARANTINED_ROWS = f"""
SELECT file_name, prscrbr_npi, brnd_name, gnrc_name, tot_drug_cst,
       concat_ws(',', if(npi IS NULL, 'bad_npi', NULL),
                      if(drug_name IS NULL OR generic_name IS NULL, 'missing_drug', NULL),
                      if(total_drug_cost < 0, 'negative_cost', NULL),
                      if({_HAS_UNPARSEABLE_MEASURE}, 'unreadable_measure', NULL)) AS reasons
FROM ({TYPED_ROWS})
WHERE reasons <> ''"""
