"""Tables of hashed lines, and texts without some of their lines. All of it is native SQL."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_sort,
    collect_list,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from leaselake.llm.columns import bind_once, alias_columns, text_or_empty
from leaselake.operators.keyed import null_safe_join

LINE_HASH_COLUMNS = ("hash_high", "hash_low")


def explode_lines(
    docs: DataFrame, text: str, carried: Mapping[str, Column]
) -> DataFrame:
    """A row per line: the `carried` columns, `line_no` from 0 and `line`."""
    # Beside the generator, a carried hash of the whole text would be computed again for each line.
    texts = docs.select(*alias_columns(carried), text_or_empty(text).alias("text"))
    return texts.select(
        *carried, posexplode(split("text", "\n")).alias("line_no", "line")
    )


def line_hash(key: Column) -> list[Column]:
    """128 bits per line, which keep apart the lines of any corpus."""
    return [xxhash64(lit(name), key).alias(name) for name in LINE_HASH_COLUMNS]


def find_lines_to_drop(
    lines: DataFrame, unwanted: DataFrame, identity: Sequence[str], *totals: Column
) -> DataFrame:
    """Per document that has `unwanted` lines: their numbers as `dropped_lines`, and `totals`.

    A very common line is a hot key in this join only, where adaptive execution splits it.
    """
    found = null_safe_join(lines, unwanted, unwanted.columns, "left_semi")
    numbers = array_sort(collect_list("line_no")).alias("dropped_lines")
    return (
        found.drop(*unwanted.columns)
        .distinct()
        .groupBy(*identity)
        .agg(numbers, *totals)
    )


def remove_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines of these numbers, in time linear in its length."""

    def remaining(lines: Column) -> Column:
        numbers = array_except(sequence(lit(0), size(lines) - 1), dropped)
        return array_join(transform(numbers, lambda number: lines[number]), "\n")

    return when(size(dropped) > 0, bind_once(split(text, "\n"), remaining)).otherwise(
        text
    )
