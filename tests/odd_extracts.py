"""Build test extracts containing edge-case and malformed rows.

All prescribers, drugs and deliberately corrupted lines in this module are synthetic.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimloom.functions.dates import OPEN_END_DATE
from claimloom.sources import extracts
from tests.support import (
    CSV_HEADER,
    create_arrow_table,
    make_csv_line,
    data_dir,
    make_raw_row,
    utc,
    write_extract,
)

SKEWED_NPI = 8_800_000_008

_EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        "  ",
        "*",
        " * ",
        "N/A",
        "NaN",
        "Infinity",
        "$5",
        "1,200",
        "30d",
        "0x10",
        "12\t",
    ),
    *(
        "١٢",
        ".",
        "-",
        "1e",
        "1e400",
        "12.5",
        "-12.5",
        "0.49",
        "-0.4",
        "+7",
        ".5",
        "5.",
        " 007 ",
    ),
    *("1.25E+03", "1e-3", "0", "-0.0"),
)

_EDGE_CASE_LOCATIONS = (
    None,
    "",
    " NY",
    "ny",
    "A/B",
    "x=1, %2F",
    "__HIVE_DEFAULT_PARTITION__",
    "É",
    "😀",
)


def _make_raw_claims() -> list[dict]:
    measure_cols = (
        "tot_clms",
        "tot_30day_fills",
        "tot_day_suply",
        "tot_drug_cst",
        "tot_benes",
    )
    ge65_cols = ("ge65_tot_clms", "ge65_tot_drug_cst")
    rows = [
        make_raw_row(
            prscrbr_npi=str(8_000_000_000 + i),
            **dict.fromkeys(measure_cols + ge65_cols, value),
        )
        for i, value in enumerate(_EDGE_CASE_NUMBERS)
    ]
    drug_names = (
        None,
        "",
        "  ",
        "zorvax",
        " Zorvax ",
        "Zorvax\t",
        "Zorvax\xa0",
        "Z" * 3000,
    )
    rows += [
        make_raw_row(brnd_name=brand, gnrc_name=generic)
        for brand in drug_names
        for generic in drug_names[:4]
    ]
    rows += [
        make_raw_row(tot_clms="9223372036854775808"),
        make_raw_row(prscrbr_npi=" 03000000001 "),
        make_raw_row(prscrbr_npi=None, file_name="only dropped rows.csv"),
        {"prscrbr_npi": "8100000001", "file_name": "", "loaded_at": utc(2026, 6, 30)},
        # One NPI in two states: a standard SCD2 merge expires and reinserts it on every run.
        make_raw_row(prscrbr_npi="8100000002", prscrbr_state_abrvtn="ca"),
        make_raw_row(prscrbr_npi="8100000002", prscrbr_state_abrvtn="NV"),
        make_raw_row(
            prscrbr_npi="8100000003", prscrbr_state_abrvtn=" ", prscrbr_type="Oncology"
        ),
        make_raw_row(
            prscrbr_npi="8100000004", prscrbr_type=None, prscrbr_first_name=None
        ),
        make_raw_row(prscrbr_npi="8100000005", prscrbr_type="Internal Medicine"),
    ]
    # Each NPI shares a city with the next, so the first and last are only connected transitively.
    rows += [
        make_raw_row(
            prscrbr_npi=str(8_200_000_000 + node * 7 % 12),
            prscrbr_city=f"Town {node + offset}",
        )
        for node in range(12)
        for offset in (0, 1)
    ]
    skewed_rows = [
        make_raw_row(
            prscrbr_npi=str(SKEWED_NPI),
            brnd_name=f"Brand {n % 9}",
            tot_clms=str(11 + n % 40),
        )
        for n in range(700)
    ]
    return rows + rows[:10] + skewed_rows


def _make_claim_history() -> list[tuple]:
    rows = [
        (8_100_000_001, 1, location, specialty, 10, 0, 99.99, 300, year)
        for location in _EDGE_CASE_LOCATIONS
        for specialty, year in ((None, 2024), (location, 2025))
    ]
    # Twelve prescribers tie on spend, although their floating-point sums differ.
    for npi in range(8_300_000_000, 8_300_000_012):
        costs = (0.1, 0.2) if npi % 2 else (0.3,)
        rows += [(npi, 2, "ZZ", "Ties", 1, 1, cost, 30, 2025) for cost in costs]
    rows += [
        (8_100_000_002, 900_001, "CA", "Refunds", 0, 0, 0.0, 0, 2024),
        (8_100_000_002, 900_001, "CA", "Refunds", 5, 0, -20.05, 0, 2025),
        (8_100_000_002, 900_002, "CA", "Refunds", -5, 0, 20.05, 30, 2025),
        (
            8_100_000_003,
            900_003,
            "NY",
            "Internal Medicine",
            7,
            7,
            1234567890.12,
            7,
            2026,
        ),
        (8_100_000_004, 999_999, "NY", "Cardiology", 3, 3, 0.01, 3, 2019),
    ]
    skewed_rows = [
        (
            SKEWED_NPI,
            1 + n % 5,
            "NY",
            "Mail",
            11 + n % 40,
            0,
            n % 700 + 0.25,
            90,
            2022 + n % 4,
        )
        for n in range(2400)
    ]
    return rows + rows[:10] + skewed_rows


def _make_provider_versions() -> list[tuple]:
    start = date(2022, 1, 1)
    versions = [
        (8_100_000_001, None, None, None, start, OPEN_END_DATE, True),
        (8_100_000_001, "", None, "", start, OPEN_END_DATE, True),
        (8_100_000_002, "Quill, Ada", "Cardiology", "CA", start, OPEN_END_DATE, True),
        (8_100_000_002, "Quill, Ada", "Cardiology", "CA", start, OPEN_END_DATE, True),
        (8_100_000_003, "Quill, Ada", "Oncology", "NY", start, date(2024, 7, 1), True),
        (
            8_100_000_004,
            "Quill",
            "Cardiology",
            "NY",
            date(2024, 7, 2),
            date(2024, 7, 1),
            False,
        ),
        (
            8_100_000_004,
            "Quill",
            "Cardiology",
            "NY",
            date(2019, 7, 1),
            date(2019, 7, 1),
            False,
        ),
        (
            8_100_000_005,
            "Quill, A.",
            "Internal Medicine",
            "NY",
            date(2027, 1, 1),
            OPEN_END_DATE,
            True,
        ),
        (SKEWED_NPI, "Postal Pharmacy", "Cardiology", "NY", start, OPEN_END_DATE, True),
        *(
            (8_300_000_000 + n, f"Tie {n}", "Ties", "ZZ", start, OPEN_END_DATE, True)
            for n in range(12)
        ),
    ]
    for n in range(70):
        valid_from = date.fromordinal(start.toordinal() + n * 37 % 900)
        valid_to = date.fromordinal(valid_from.toordinal() + n % 30 - 1)
        state = "NY" if n % 2 else None
        versions.append(
            (SKEWED_NPI, f"Postal {n % 4}", "Mail", state, valid_from, valid_to, False)
        )
    return [(2**33 + 40_000 * i, *version) for i, version in enumerate(versions)]


def _make_drug_catalog() -> list[tuple]:
    return [
        (900_001, None, "LONELY"),
        (900_002, "", ""),
        (900_003, "ZORVAX", "ZORVASTATIN"),
    ]


def _make_provider_updates() -> list[tuple]:
    august = date(2026, 8, 1)
    september = date(2026, 9, 1)
    updates = [
        (
            8_100_000_001,
            None,
            None,
            None,
            None,
            None,
            utc(2026, 7, 5, 23, 59, 59),
            august,
        ),
        (8_100_000_001, "Quill", None, None, " ny", "", utc(2026, 7, 6), august),
        (
            8_100_000_002,
            "Quill",
            "Ada",
            "X",
            "NV",
            "Cardiology",
            utc(2026, 7, 9),
            august,
        ),
        (
            8_100_000_002,
            "Quill",
            "Ada",
            "X",
            "CA",
            "Cardiology",
            utc(2026, 7, 9),
            august,
        ),
        (8_100_000_002, "Late", "Ada", "X", "TX", None, utc(2026, 7, 2), september),
    ]
    rows = [(2**33 + i, *update) for i, update in enumerate(updates)]
    return rows + rows


def _make_dq_log() -> list[tuple]:
    noon = utc(2026, 6, 30, 12)
    rate = Decimal("999.99")
    return [
        ("", "fact", 0, None, None, "FAIL", noon),
        ("tied", "fact", 10, None, None, "PASS", noon),
        ("tied", "fact", 10, 0, None, "PASS", noon),
        ("tied", "staging", 10, 0, rate, "pass", noon),
        ("tied", "staging", 10, 0, rate, "pass", noon),
        ("tied", "fact", 99, 99, rate, "WARN", utc(1969, 12, 31, 23)),
    ]


def _make_load_log() -> list[tuple]:
    boundary_ts = utc(2026, 6, 30, 22)
    return [
        ("a.csv", "raw_claims", "LOADED", 5, 5, 0, boundary_ts),
        ("a.csv", "raw_claims", "PARTIALLY_LOADED", 7, 8, 1, boundary_ts),
        ("blank header.csv", "raw_claims", "LOAD_FAILED", 0, None, None, boundary_ts),
        ("blank header.csv", "raw_claims", "LOAD_FAILED", 0, None, None, boundary_ts),
        (
            "blank header.csv",
            "RAW_CLAIMS",
            "LOADED",
            1,
            1,
            0,
            utc(2026, 6, 30, 21, 59, 59),
        ),
        ("copy.csv", "raw_claims", "LOADED", 0, 0, 0, utc(2020, 1, 1)),
    ]


def _make_landing_lines() -> list[tuple]:
    valid_line = make_csv_line()
    edge_case_lines = [
        *(
            "",
            " ",
            ",",
            '"',
            "#" + valid_line[:20],
            valid_line + ",",
            valid_line[:-1],
            '"x"y' + valid_line[10:],
        ),
        make_csv_line(
            prscrbr_last_org_name='"Quill, ""Ace"" \\"', prscrbr_first_name='A"da\\'
        ),
        make_csv_line(
            prscrbr_last_org_name="Null", prscrbr_first_name='"null"', prscrbr_city=" "
        ),
        make_csv_line(
            prscrbr_last_org_name='""""', prscrbr_first_name=' "Ada"', prscrbr_city='""'
        ),
        make_csv_line(prscrbr_npi="", brnd_name="B" * 70_000),
        make_csv_line(gnrc_name='"never closed'),
        CSV_HEADER.replace("prscrbr_npi", "NULL"),
    ]
    files = {
        "sub dir/a+b%20=c [1]*é.csv": [CSV_HEADER, *edge_case_lines],
        "заявки請求" * 25: [CSV_HEADER, valid_line, "not a record"],
        "_hidden.csv": [valid_line, valid_line, valid_line],
        "blank header.csv": ["", valid_line],
        "header only.csv": [CSV_HEADER],
        "copy.csv": ["another header", *reversed(edge_case_lines)],
        "all bad.csv": [CSV_HEADER, valid_line.replace(",", ";")],
    }
    return [
        (file_name, line_number, line, utc(2026, 6, 25))
        for file_name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]


_EDGE_CASE_ROW_FACTORIES = {
    extracts.RAW_CLAIMS: _make_raw_claims,
    extracts.CLAIM_HISTORY: _make_claim_history,
    extracts.PROVIDER_VERSIONS: _make_provider_versions,
    extracts.DRUG_CATALOG: _make_drug_catalog,
    extracts.PROVIDER_UPDATES: _make_provider_updates,
    extracts.DQ_LOG: _make_dq_log,
    extracts.LOAD_LOG: _make_load_log,
    extracts.LANDING_LINES: _make_landing_lines,
}


def write_edge_case_extracts(output_dir: Path) -> str:
    """Write the smallest shared extracts (sf0.001) with edge-case rows appended."""
    for extract, make_rows in _EDGE_CASE_ROW_FACTORIES.items():
        edge_case_table = create_arrow_table(extract.ddl, make_rows())
        base_table = pq.read_table(extract.path(data_dir("sf0.001"))).cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_case_table]), extract.path(output_dir)
        )
    return str(output_dir)


def write_empty_extracts(output_dir: Path) -> str:
    """Write every extract with its schema and no rows."""
    for extract in extracts.ALL_EXTRACTS:
        write_extract(output_dir, extract, [])
    return str(output_dir)
