"""Conversions from raw strings to typed values. Unparseable values become null."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bround,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    nanvl,
    regexp_extract,
    rint,
    transform,
    try_to_date,
    unix_seconds,
    when,
)

from leaselake.functions.text import SPACE_PATTERN, extract_first_group

# Missing-value markers written by spreadsheet and DataFrame tools, matched against the whole value.
NA_VALUES = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

COMPACT_DATE_FORMAT = "yyyyMMdd"
_COMPACT_DATE_PATTERN = "(?!0000)([0-9]{8})"

# Spark's cast also accepts '12d', 'NaN' and 'inf', so numbers must match this pattern first.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _is_na_value(text: Column) -> Column:
    return array_contains(expr(f"array{NA_VALUES!r}"), text)


def is_missing(text: Column) -> Column:
    """Check whether the string is null or one of `NA_VALUES`."""
    return text.isNull() | _is_na_value(text)


def missing_to_null(text: Column) -> Column:
    """Replace `NA_VALUES` with null, leaving other strings unchanged."""
    return when(~_is_na_value(text), text)


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(number, lit(None))


def round_half_even(number: Column, places: int) -> Column:
    """Round a double's decimal representation half-even; integers skip the costly conversion."""
    return when(number == rint(number), number).otherwise(bround(number, places))


def is_finite(number: Column) -> Column:
    """Check that a double is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return F.abs(number) < math.inf


def _parse_double_and_apply(
    text: Column | str, func: Callable[[Column], Column]
) -> Column:
    number = extract_first_group(
        text, rf"\A{SPACE_PATTERN}*+({DECIMAL_PATTERN}){SPACE_PATTERN}*+\z"
    )
    # Using `transform` parses the number only once. It also stops codegen from fusing a row's many
    # conversions into a single method, which the JVM takes many seconds to compile.
    return transform(array(number.try_cast("double")), func)[0]


def to_number(text: Column | str) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, exponent and whitespace padding."""
    return _parse_double_and_apply(text, lambda number: when(is_finite(number), number))


def to_money(text: Column | str, places: int = 2) -> Column:
    """Parse a number and round it half-even, to cents by default."""
    return _parse_double_and_apply(
        text, lambda x: when(is_finite(x), round_half_even(x, places))
    )


def to_integer(text: Column | str) -> Column:
    """Parse a 32-bit integer in any numeric notation, such as '1998', '1998.0' or '2e3'."""
    return _parse_double_and_apply(
        text, lambda number: when(number == rint(number), number)
    ).try_cast("int")


def parse_compact_date(text: Column | str) -> Column:
    """Parse exactly eight digits as a valid yyyyMMdd date."""
    return try_to_date(
        regexp_extract(text, rf"\A{_COMPACT_DATE_PATTERN}\z", 1), COMPACT_DATE_FORMAT
    )


def to_date(text: Column | str) -> Column:
    """Parse a yyyyMMdd date, allowing whitespace padding or float formatting ('20251224.0')."""
    digits = regexp_extract(
        text,
        rf"\A{SPACE_PATTERN}*+{_COMPACT_DATE_PATTERN}(?:\.|{SPACE_PATTERN}*+\z)",
        1,
    )
    return try_to_date(digits, COMPACT_DATE_FORMAT)


def format_compact_date(day: Column | str) -> Column:
    """Format a date as yyyyMMdd."""
    return date_format(day, COMPACT_DATE_FORMAT)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))
