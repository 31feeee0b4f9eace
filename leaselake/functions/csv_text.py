"""Parsing of CSV files stored in a string column, where Spark's CSV reader can't be used.

All regex quantifiers are possessive, so matching runs in linear time and long fields don't
overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_BOM_PATTERN = r"(?:\A\ufeff)?+"
_BLANK_LINES_PATTERN = r"(?:\r?\n)*+(?!\z)"
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text into records, header first. Skips blank lines and keeps quoted line breaks."""
    return regexp_extract_all(
        text, lit(rf"\G{_BOM_PATTERN}{_BLANK_LINES_PATTERN}({_RECORD_PATTERN})")
    )


def parse_csv_header(text: Column | str) -> Column:
    """Parse the column names from the first record."""
    return parse_csv_values(
        regexp_extract(
            text, rf"\A{_BOM_PATTERN}{_BLANK_LINES_PATTERN}({_RECORD_PATTERN})", 1
        )
    )


def has_data_records(text: Column | str) -> Column:
    """Check whether any record follows the header."""
    pattern = rf"\A{_BOM_PATTERN}{_BLANK_LINES_PATTERN}{_RECORD_PATTERN}{_BLANK_LINES_PATTERN}"
    return regexp_like(text, lit(pattern))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field, making it multiline."""
    closed_field = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
    return line.contains('"') & line.rlike(
        rf'\A(?:{closed_field},)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def parse_csv_values(record: Column) -> Column:
    """Split a record into its values, unquoted but otherwise unchanged."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"))
    has_quotes = record.contains('"')
    return when(has_quotes, transform(fields, _unquote)).otherwise(split(record, ","))
