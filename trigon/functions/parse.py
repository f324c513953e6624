"""The edge-line grammar as Spark Column expressions.

A good line is exactly two comma-separated fields. Each field is optional
white space, an optional sign, ASCII digits in which single underscores may
stand between two digits, and optional white space; its value must fit a
signed 64-bit integer. Everything is evaluated JVM-side with regular
expressions and ``try_cast``, so parsing stays inside whole-stage codegen.

Reasons for a bad line, first that applies:

* ``blank`` - empty or only white space
* ``field_count`` - not exactly two fields
* ``not_integer`` - a field breaks the number grammar
* ``out_of_range`` - both fields are numbers but one lies outside 64 bits
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space accepted around numbers: space, tab, LF, VT, FF, CR.
WHITE = r"[ \t\n\x0B\f\r]"
# A number: optional sign, digits with single inner underscores. The possessive
# quantifiers keep the matcher's stack flat however many digit groups there are.
NUMBER = r"([+-]?[0-9]++(?:_[0-9]++)*+)"
# One field: white space, number, white space.
FIELD_PATTERN = r"\A" + WHITE + "*" + NUMBER + WHITE + r"*\z"
BLANK_PATTERN = r"\A" + WHITE + r"*\z"
# A whole good line. Neither a number nor white space holds a comma, so this
# matches exactly when the line splits into two well-formed fields.
LINE_PATTERN = r"\A" + WHITE + "*" + NUMBER + WHITE + "*," + WHITE + "*" + NUMBER + WHITE + r"*\z"
# The same, with anything at all after a third comma.
LINE_PATTERN_EXTRA = (
    r"(?s)\A" + WHITE + "*" + NUMBER + WHITE + "*," + WHITE + "*" + NUMBER + WHITE + r"*(?:,.*)?\z"
)

BLANK = "blank"
FIELD_COUNT = "field_count"
NOT_INTEGER = "not_integer"
OUT_OF_RANGE = "out_of_range"


def _check_mode(extra_fields: str) -> str:
    if extra_fields not in ("error", "ignore"):
        raise ValueError("extra_fields must be 'error' or 'ignore'")
    return LINE_PATTERN if extra_fields == "error" else LINE_PATTERN_EXTRA


def _to_long(number_text: Column) -> Column:
    return F.replace(number_text, F.lit("_"), F.lit("")).try_cast("bigint")


def line_numbers(value: Column, extra_fields: str = "error") -> tuple[Column, Column]:
    """The two number texts of a well-formed line; '' when the line is malformed.

    One regular expression over the whole line: the common case costs two
    matches, not one per field and check.
    """
    pattern = _check_mode(extra_fields)
    return F.regexp_extract(value, pattern, 1), F.regexp_extract(value, pattern, 2)


def _field_is_number(field: Column) -> Column:
    return F.coalesce(field, F.lit("")).rlike(FIELD_PATTERN)


def edge_fields(value: Column) -> Column:
    """All comma-separated fields of a line, trailing empty fields kept."""
    return F.split(value, ",", -1)


def malformed_reason(value: Column, extra_fields: str = "error") -> Column:
    """Why a line that is not well formed fails: ``blank``, ``field_count`` or ``not_integer``."""
    fields = edge_fields(value)
    n = F.size(fields)
    count_bad = (n != 2) if extra_fields == "error" else (n < 2)
    both_numbers = _field_is_number(F.get(fields, 0)) & _field_is_number(F.get(fields, 1))
    return (
        F.when(value.rlike(BLANK_PATTERN), F.lit(BLANK))
        .when(count_bad, F.lit(FIELD_COUNT))
        .when(~both_numbers, F.lit(NOT_INTEGER))
    )


def reason_from(value: Column, first: Column, src: Column, dst: Column,
                extra_fields: str = "error") -> Column:
    """First failing reason given the line's number texts and values; null when good."""
    _check_mode(extra_fields)
    return F.when(
        first != "", F.when(src.isNull() | dst.isNull(), F.lit(OUT_OF_RANGE))
    ).otherwise(malformed_reason(value, extra_fields))


def parse_reason(value: Column, extra_fields: str = "error") -> Column:
    """First reason a line fails to parse, or null for a good line.

    ``extra_fields="ignore"`` accepts lines with three or more fields when the
    first two are valid numbers, whatever the rest holds.
    """
    first, second = line_numbers(value, extra_fields)
    return reason_from(value, first, _to_long(first), _to_long(second), extra_fields)


def parsed_src(value: Column, extra_fields: str = "error") -> Column:
    """The first field's value; meaningful where ``parse_reason`` is null."""
    return _to_long(line_numbers(value, extra_fields)[0])


def parsed_dst(value: Column, extra_fields: str = "error") -> Column:
    """The second field's value; meaningful where ``parse_reason`` is null."""
    return _to_long(line_numbers(value, extra_fields)[1])
