"""DuckDB SQL equivalents of the queries in :mod:`claimloom.queries.loading`."""

from __future__ import annotations

from claimloom.queries.staging_sql import MEASURE_EXPRESSIONS
from claimloom.tables import RELEASE_COLUMNS


def select_data_lines(delimiter: str) -> str:
    """Build SQL to parse the non-header lines of ``landing_lines``.

    ``good`` flags well-formed lines, and the values in ``fields`` retain their quotes.
    """
    field_pattern = f'(?:"(?:[^"]|"")*"|[^"{delimiter}][^{delimiter}]*|)'
    return f"""
    SELECT *, len(fields) AS field_count, coalesce(len(fields) = 22, false) AS good
    FROM (
        SELECT file_name, line_no, line,
               CASE WHEN regexp_full_match(line, '{field_pattern}(?:[{delimiter}]{field_pattern})*')
                    THEN regexp_extract_all(line || '{delimiter}', '({field_pattern})[{delimiter}]', 1)
               END AS fields
        FROM landing_lines
        WHERE line_no <> 1
    )"""


def _file_report_query(delimiter: str) -> str:
    return f"""
    SELECT file_name,
           CASE WHEN error_count = 0 THEN 'LOADED'
                WHEN row_count = 0 THEN 'LOAD_FAILED'
                ELSE 'PARTIALLY_LOADED' END AS status,
           row_count, row_parsed, error_count, first_error_line
    FROM (
        SELECT file_name,
               count(*) FILTER (good) AS row_count,
               count(good) AS row_parsed,
               count(*) FILTER (NOT good) AS error_count,
               min(line_no) FILTER (NOT good) AS first_error_line
        FROM (SELECT DISTINCT file_name FROM landing_lines)
        LEFT JOIN ({select_data_lines(delimiter)}) USING (file_name)
        GROUP BY file_name
    )"""


_DATA_LINES = select_data_lines(",")

_FIELD_EXPRESSIONS = ", ".join(
    f"CASE WHEN texts[{position}] NOT IN ('', 'NULL', 'null') THEN texts[{position}] END AS {name}"
    for position, name in enumerate(RELEASE_COLUMNS, start=1)
)

VALID_ROWS = f"""
SELECT file_name, {_FIELD_EXPRESSIONS}
FROM (
    SELECT file_name, [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN fields] AS texts
    FROM ({_DATA_LINES})
    WHERE good
)"""

REJECTED_LINES = f"""
SELECT file_name, line_no, line,
       CASE WHEN field_count IS NULL THEN 'bad_quote'
            WHEN field_count < 22 THEN 'too_few_fields'
            ELSE 'too_many_fields' END AS reason,
       field_count::INT AS field_count
FROM ({_DATA_LINES})
WHERE NOT good"""

FILE_REPORT = _file_report_query(",")

SEMICOLON_RETRY_REPORT = f"""
FROM ({_file_report_query(";")})
SEMI JOIN (FROM ({FILE_REPORT}) WHERE status = 'LOAD_FAILED') USING (file_name)"""

INCREMENTAL_LOAD = f"""
SELECT file_name, skipped,
       if(skipped, 0, row_count) AS rows_added,
       if(skipped, 0, error_count) AS rows_rejected,
       rows_before + rows_added AS raw_rows
FROM (
    SELECT f.*,
           EXISTS (FROM load_log l
                   WHERE l.file_name = f.file_name AND l.table_name = 'raw_claims'
                     AND l.status IN ('LOADED', 'PARTIALLY_LOADED')) AS skipped,
           (SELECT count(*) FROM raw_claims r WHERE r.file_name = f.file_name) AS rows_before
    FROM ({FILE_REPORT}) f
)"""

RECENT_LOADS = """
SELECT file_name, status, row_count, row_parsed, error_count
FROM load_log
WHERE table_name = 'raw_claims' AND loaded_at >= TIMESTAMPTZ '2026-06-30 22:00:00+00'"""

RESENT_FILES = """
SELECT file_name, data_lines,
       first_value(file_name) OVER (PARTITION BY content ORDER BY arrived, file_name)
           AS original_file,
       original_file <> file_name AS is_resend
FROM (
    SELECT file_name, min(arrived_at) AS arrived,
           count(*) FILTER (line_no <> 1) AS data_lines,
           list(line ORDER BY line) FILTER (line_no <> 1) AS content
    FROM landing_lines
    GROUP BY file_name
)"""

FILE_RECONCILIATION = """
WITH logged AS (
    SELECT DISTINCT ON (file_name) file_name, row_count AS logged_rows
    FROM load_log
    WHERE table_name = 'raw_claims' AND status IN ('LOADED', 'PARTIALLY_LOADED')
      AND loaded_at >= TIMESTAMPTZ '2026-06-28 00:00:00+00'
    ORDER BY loaded_at DESC, row_count DESC
), landed AS (
    SELECT file_name, count(*) AS landed, count(prscrbr_npi || brnd_name) AS staged
    FROM raw_claims
    GROUP BY file_name
)
SELECT file_name, logged_rows, coalesce(landed, 0) AS raw_rows, coalesce(staged, 0) AS staged_rows,
       CASE WHEN logged_rows IS NULL THEN 'unlogged'
            WHEN logged_rows = raw_rows THEN 'ok'
            WHEN raw_rows = 0 THEN 'missing'
            ELSE 'mismatch' END AS verdict
FROM logged FULL JOIN landed USING (file_name)"""

NPI_COMPLETENESS = """
SELECT count(*) AS total_records,
       count(*) FILTER (prscrbr_npi IS NOT NULL) AS non_null_npis,
       count(DISTINCT prscrbr_npi) AS unique_providers_loaded,
       count(*) FILTER (prscrbr_npi IS NULL) AS null_npi_count
FROM raw_claims"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
           count(*) FILTER (trim({name}, ' ') = '') AS blank_rows,
           count(DISTINCT {name}) AS distinct_values, max(length({name}))::INT AS max_length
    FROM raw_claims""" for name in RELEASE_COLUMNS)

MEASURE_CLASSES = " UNION ALL ".join(f"""
    SELECT file_name, '{name}' AS measure_name,
           count(*) FILTER (bare = '') AS missing_rows,
           count(*) FILTER (bare = '*') AS withheld_rows,
           count(*) FILTER (bare NOT IN ('', '*') AND number IS NULL) AS unreadable_rows,
           count(*) FILTER (number < 0) AS negative_rows,
           count(*) FILTER (number = 0) AS zero_rows,
           count(*) FILTER (number > 0) AS positive_rows
    FROM (
        SELECT file_name, coalesce(trim({name}, ' '), '') AS bare, {cast_expr} AS number FROM raw_claims
    )
    GROUP BY file_name""" for name, cast_expr in MEASURE_EXPRESSIONS.items())
