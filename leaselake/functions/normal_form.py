"""Normalization that makes values compare equal when they differ only in formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, when

from leaselake.functions.conversion import (
    DECIMAL_PATTERN,
    parse_compact_date,
    nan_to_null,
    round_half_even,
)
from leaselake.functions.text import strip


def normalize_text(text: Column | str) -> Column:
    """Strip whitespace, and format yyyyMMdd dates as yyyy-MM-dd and numbers to two decimal places.

    For example, a zip code that a spreadsheet exported as '130.0' still equals '00130'.
    """
    stripped = strip(text)
    normalized_number = coalesce(
        parse_compact_date(stripped).cast("string"),
        bround(stripped.try_cast("decimal(38,12)"), 2).cast("string"),
        stripped.try_cast("double").cast("string"),
    )
    return when(stripped.rlike(rf"\A{DECIMAL_PATTERN}\z"), normalized_number).otherwise(
        stripped
    )


def normalize_value(value: Column, data_type: str) -> Column:
    """Normalize a value according to its SQL type, `data_type`."""
    if data_type == "string":
        return normalize_text(value)
    if data_type == "double":
        return round_half_even(nan_to_null(value), 2)
    return value
