"""Strict validation and parsing of delimited release files.

A field is either unquoted (no delimiter, no leading quote) or fully enclosed in double quotes,
with inner quotes doubled; backslashes are literal. Spark's CSV reader silently repairs malformed
quotes and drops blank lines, but a load must account for every line. Each line is therefore
validated with a regex, and Spark parses the valid ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMA = ","

# Strings treated as null by default.
NULL_MARKERS = ("", "NULL", "null")

# Atomic groups keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'(?>"[^"]*")++'

_PARSER_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


@dataclass(frozen=True)
class FileFormat:
    """A supplier's file format. Null markers are matched exactly, after removing quotes."""

    name: str
    delimiter: str = COMMA
    header_lines: int = 1
    null_words: Sequence[str] = NULL_MARKERS

    def __post_init__(self):
        _build_patterns(self.delimiter)
        if self.header_lines < 0:
            raise ValueError("the number of header lines must not be negative")

    def is_header(self, line_no: Column) -> Column:
        return line_no.between(1, self.header_lines)


def has_field_count(line: Column, count: int, delimiter: str = COMMA) -> Column:
    """Check whether ``line`` consists of exactly ``count`` well-formed fields."""
    sep_pattern, field_pattern = _build_patterns(delimiter)
    return line.rlike(
        rf"\A{field_pattern}(?:{sep_pattern}{field_pattern}){{{count - 1}}}+\z"
    )


def field_count(line: Column, delimiter: str = COMMA) -> Column:
    """Return the number of fields in ``line``, or null if its quoting is malformed."""
    sep_pattern, field_pattern = _build_patterns(delimiter)
    field_count = F.regexp_count(
        F.concat(F.lit(delimiter), line), F.lit(sep_pattern + field_pattern)
    )
    return F.when(
        line.rlike(rf"\A{field_pattern}(?:{sep_pattern}{field_pattern})*+\z"),
        field_count,
    )


def parse_fields(
    line: Column, columns: Sequence[str], delimiter: str = COMMA
) -> Column:
    """Parse a well-formed line into a struct of unquoted strings. Empty fields become null."""
    schema = ", ".join(f"{name} string" for name in columns)
    return F.from_csv(line, schema, {**_PARSER_OPTIONS, "sep": delimiter})


def apply_null_markers(
    field: Column, null_markers: Sequence[str] = NULL_MARKERS
) -> Column:
    """Make a field from :func:`parse_fields` null if and only if it is in ``null_markers``."""
    text = F.coalesce(field, F.lit(""))
    return F.when(~text.isin(*null_markers), text)


def _build_patterns(delimiter: str) -> tuple[str, str]:
    """Return the regex patterns for the delimiter and for a single field."""
    if len(delimiter) != 1 or delimiter.isalnum() or delimiter in '"\\\r\n':
        raise ValueError(f"{delimiter!r} cannot separate fields")
    sep_pattern = rf"\x{{{ord(delimiter):x}}}"
    return sep_pattern, rf'(?>{_QUOTED}|[^"{sep_pattern}][^{sep_pattern}]*|)'


RELEASE_CSV = FileFormat("release_csv")
