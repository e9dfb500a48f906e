"""Expressions for parsing a raw CSV line, with `,` as the delimiter and `'` as the quote character.

Spark's CSV reader silently repairs stray quotes and truncates long lines. Quarantining a line requires an exact
error reason, so lines are parsed with regular expressions instead. The patterns never backtrack into a previous
field, so matching takes linear time and constant stack depth regardless of line length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in an input file.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Strings that represent a boolean.
BOOLEAN_TOKENS = ("True", "TRUE", "true", "False", "FALSE", "false")

_FIELD_PATTERN = r"(?:'[^']*+(?:''[^']*+)*+'|(?!')[^,]*+)"
_PLAIN_FIELD_PATTERN = r"(?>'[^',]*'|[^',]*)"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+ *+\z"
)
_OUTER_WHITESPACE_PATTERN = r"(?U)\A[\s\x1c-\x1f]++|[\s\x1c-\x1f]++\z"


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*+\z")


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line is well formed except for an unclosed quote in its last field."""
    return line.rlike(rf"\A(?:{_FIELD_PATTERN},)*+'[^']*+(?:''[^']*+)*+\z")


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes.

    Returns null if the quoting is malformed: a quoted field does not close right before a comma or the end of the line.
    """
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(_all_fields_match(line, _FIELD_PATTERN), fields)


def parse_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if the quoting is malformed.

    Most lines have no embedded commas or quotes, so they use a plain split, which is three times as fast.
    """
    plain_fields = F.split(F.replace(line, F.lit("'")), ",")
    return F.when(
        _all_fields_match(line, _PLAIN_FIELD_PATTERN), plain_fields
    ).otherwise(F.transform(split_raw_fields(line), _unquote))


def _all_fields_match(line: Column, field: str) -> Column:
    return line.rlike(rf"\A{field}(?:,{field})*+\z")


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith("'"), F.replace(content, F.lit("''"), F.lit("'"))
    ).otherwise(field)


def unless_missing(text: Column) -> Column:
    """Return the text, or null if it is a missing-value token."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def clean_name(name: Column) -> Column:
    """Trim surrounding whitespace from a column name, then remove all single quotes."""
    return F.replace(F.regexp_replace(name, _OUTER_WHITESPACE_PATTERN, ""), F.lit("'"))


def as_integer(text: Column) -> Column:
    """Parse the text as a 64-bit integer, or return null if it is invalid."""
    return F.when(
        _matches_numeric_pattern(text, _INTEGER_PATTERN), text.try_cast("bigint")
    )


def as_number(text: Column) -> Column:
    """Parse the text as a finite double, or return null for anything else, such as 'Infinity', '1d' or '1e999'."""
    number = text.try_cast("double")
    return F.when(
        _matches_numeric_pattern(text, _NUMBER_PATTERN),
        F.when(F.abs(number) < math.inf, number),
    )


def parse_label(text: Column) -> Column:
    """Parse the text as a number truncated toward zero, or return null if it is non-numeric or overflows 64 bits."""
    number = as_number(text)
    return F.coalesce(
        as_integer(text),
        F.when((number >= -(2.0**63)) & (number < 2.0**63), number.try_cast("bigint")),
    )


def _matches_numeric_pattern(text: Column, pattern: str) -> Column:
    # Numeric strings always sort before ":", so this cheap comparison skips the regex for alphabetic text.
    return (text < ":") & text.rlike(pattern)
