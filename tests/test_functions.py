"""Tests for column expressions against results computed in plain Python."""

from __future__ import annotations

import csv
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from claimloom.functions import dates, delimited, numbers, text
from tests.support import create_df, utc


def evaluate_expression(spark, data_type: str, values, expression) -> list:
    """Evaluate ``expression`` on ``values`` in a column named ``value``, preserving input order."""
    df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    return [result for _, result in sorted(df.select("place", expression).collect())]


def round_half_up(value: Decimal, scale: int) -> Decimal:
    return value.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)


UNPARSEABLE_NUMBERS = (
    *(None, "", "*", "N/A", "NaN", "Infinity", "$5", "1,200"),
    *("30d", "0x1p3", "7\t", "٧", "."),
)


def test_parse_count_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    expected = {
        " 012 ": 12,
        "12.5": 13,
        "-12.5": -13,
        "12.4999999999999999999": 12,
        "+.5": 1,
        "1.25E+03": 1250,
        "1e-99999999": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.4": -(2**63),
        "9223372036854775808": None,
        "1e99999999": None,
        **dict.fromkeys(UNPARSEABLE_NUMBERS),
    }
    assert evaluate_expression(
        spark, "string", expected, numbers.parse_count("value")
    ) == [*expected.values()]


def test_parse_amount_accepts_only_finite_decimal_numbers(spark):
    expected = {
        " -1200.50 ": -1200.5,
        "5.": 5.0,
        "1.25e-2": 0.0125,
        "1" + "0" * 308: 1e308,
        "1" + "0" * 309: None,
        "-1e400": None,
        **dict.fromkeys(UNPARSEABLE_NUMBERS),
    }
    assert evaluate_expression(
        spark, "string", expected, numbers.parse_amount("value")
    ) == [*expected.values()]


def test_id_parsing_accepts_only_digits(spark):
    expected = {
        " 09900000017 ": 9_900_000_017,
        "+1": None,
        "1.0": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(
        spark, "string", expected, numbers.parse_id("value")
    ) == [*expected.values()]
    with pytest.raises(Exception, match="value is not a whole number: 1.0"):
        evaluate_expression(
            spark, "string", ["1", None, "1.0"], numbers.require_id("value")
        )


def test_to_cents_matches_decimal_rounding(spark):
    amounts = ["0.07", "1.005", "-1.005", "2.675", "0.004", "1234567890.12", "-0.29"]
    cents = evaluate_expression(
        spark, "double", map(float, amounts), numbers.to_cents("value")
    )
    assert cents == [round_half_up(Decimal(amount), 2) * 100 for amount in amounts]


def test_divide_and_round_matches_decimal_division(spark):
    pairs = list(product([0, 1, -1, 201, -201, 10**13 + 1], [0, 3, 8, -8, 200, 2**62]))
    quotient = numbers.divide_and_round(F.col("value")[0], F.col("value")[1], 2)
    expected = [
        float(round_half_up(Decimal(a) / b, 2)) if b else None for a, b in pairs
    ]
    assert evaluate_expression(spark, "array<bigint>", pairs, quotient) == expected


def test_trim_upper_to_null_trims_only_spaces(spark):
    expected = {
        " straße ": "STRASSE",
        "é\t": "É\t",
        "a\xa0": "A\xa0",
        "  ": None,
        None: None,
    }
    assert evaluate_expression(
        spark, "string", expected, text.trim_upper_to_null("value")
    ) == [*expected.values()]


@pytest.mark.parametrize(
    ("require_both", "expected"),
    [
        (False, ["Quill, Ada", "Quill", "Ada", ""]),
        (True, ["Quill, Ada", None, None, None]),
    ],
)
def test_display_name(spark, require_both, expected):
    names = product(["Quill", None], ["Ada", None])
    name = text.display_name("value.last", "value.first", require_both=require_both)
    assert (
        evaluate_expression(spark, "struct<last: string, first: string>", names, name)
        == expected
    )


def test_to_utc_date_uses_utc_day_boundaries(spark):
    timestamps = [utc(2026, 7, 5, 23, 59, 59), utc(2026, 7, 6), utc(1969, 12, 31, 23)]
    utc_dates = evaluate_expression(
        spark, "timestamp", timestamps, dates.to_utc_date("value")
    )
    assert utc_dates == [date(2026, 7, 5), date(2026, 7, 6), date(1969, 12, 31)]


@pytest.mark.parametrize("delimiter", [",", "|", "\t"])
def test_line_parsing_matches_strict_csv_reader(spark, delimiter):
    rng = random.Random(1)
    tokens = [
        '"',
        '""',
        ",",
        ",",
        "a",
        " ",
        "\\",
        "é",
        "#",
        "\t",
        "\0",
        "NULL",
        "null",
        "Null",
    ]
    lines = ["".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(20_000)]
    lines += [
        '"a,null,b",null,"null"',
        '",""null"",",null,null',
        'a",null,b"',
        '"NULL","",""""',
    ]
    lines = [
        line.translate(str.maketrans("," + delimiter, delimiter + ","))
        for line in lines
    ]
    line = F.col("value")
    is_valid = delimited.has_field_count(line, 3, delimiter)
    fields = F.when(is_valid, delimited.parse_fields(line, ["a", "b", "c"], delimiter))
    values = F.array(
        *(delimited.apply_null_markers(F.col(f"fields.{name}")) for name in "abc")
    )
    df = create_df(spark, "value string", [(line,) for line in lines]).withColumn(
        "fields", fields
    )
    field_count = delimited.field_count(line, delimiter)
    parsed_rows = df.select(line, field_count, F.when(is_valid, values)).collect()

    assert sum(actual is not None for _, _, actual in parsed_rows) > 1000
    for line, count, actual in parsed_rows:
        try:
            (expected,) = csv.reader([line], delimiter=delimiter, strict=True)
        except csv.Error:
            assert (count, actual) == (None, None), line
            continue
        assert count == len(expected), line
        expected_with_nulls = [
            None if value in ("", "NULL", "null") else value for value in expected
        ]
        assert actual == (expected_with_nulls if count == 3 else None), line


@pytest.mark.parametrize("delimiter", ["", ";;", '"', "n"])
def test_delimiter_must_be_single_unreserved_character(spark, delimiter):
    with pytest.raises(ValueError, match="cannot separate fields"):
        delimited.has_field_count(F.col("value"), 3, delimiter)


def test_long_fields_are_not_truncated(spark):
    name = 'a ""long"", name ' * 20_000
    line = F.col("value")
    first_field = F.when(
        delimited.has_field_count(line, 2),
        delimited.parse_fields(line, ["a", "b"])["a"],
    )
    assert evaluate_expression(spark, "string", [f'"{name}",1'], first_field) == [
        name.replace('""', '"')
    ]
