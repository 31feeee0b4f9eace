"""Read numbered records from CSV files of any size, parallelizing within each file.

Spark's CSV reader assigns a whole multiline file to a single task. This module instead reads files
as lines, using regular input splits. A split's initial quote state is unknown, so it is parsed
speculatively for both states, and a small per-split summary then resolves the correct one (Ge et
al., "Speculative Distributed CSV Data Parsing for Big Data Analytics", 2019).
"""

from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from leaselake.functions.csv_text import ends_inside_quotes
from leaselake.workspace import materialize, create_local_df

_SPLIT_KEY = ["path", "split_start"]


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble (`path`, `record_no`, `record`) rows from a scan of LF-delimited text files.

    Each file's header is record 0. Blank lines are skipped and quoted line breaks are preserved.
    """
    lines = materialize(_with_quote_states(lines), "csv-lines")
    resolved_df = lines.join(
        broadcast(_resolve_split_starts(lines)), _SPLIT_KEY
    ).select(
        *_SPLIT_KEY,
        "line_no",
        "line",
        "n_before",
        col("cases")[col("case_no")].alias("case"),
    )
    quote_state = col("case")
    line_without_cr = regexp_replace("line", r"\r\z", "")
    fragments_df = resolved_df.withColumns(
        {
            "record_no": (col("n_before") + quote_state.n_begun - 1).cast("int"),
            "record": when(quote_state.ends_inside, col("line")).otherwise(
                line_without_cr
            ),
        }
    )

    is_multiline = quote_state.begins_inside | quote_state.ends_inside
    single_line_df = fragments_df.filter(~is_multiline & (col("record") != "")).select(
        "path", "record_no", "record"
    )
    sorted_fragments = sort_array(
        collect_list(struct("split_start", "line_no", "record"))
    )
    multiline_record = array_join(sorted_fragments["record"], "\n")
    return single_line_df.union(
        fragments_df.filter(is_multiline)
        .groupBy("path", "record_no")
        .agg(multiline_record)
    )


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Add `cases`: each line's parser state if its split starts outside (0) or inside (1) quotes."""
    lines = lines.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("line_no"),
        make_valid_utf8("value").alias("line"),
    )
    line, opens_quote = col("line"), col("opens")
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line_no")
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Either a line's end state is independent of its start state, or the line toggles the state
    # if and only if it opens a quote.
    resets_state = ends_inside_quotes(concat(lit('"'), line)).cast("int") == opens_quote
    lines = (
        lines.withColumn("opens", ends_inside_quotes(line).cast("int"))
        .withColumn("flips", F.sum(opens_quote).over(running_window))
        .withColumn(
            "forgotten",
            F.max(when(resets_state, col("flips") - opens_quote)).over(running_window),
        )
    )
    cases = []
    for start_state in (0, 1):
        ends_inside = (col("flips") - coalesce("forgotten", lit(-start_state))) % 2 == 1
        lines = lines.withColumn(
            f"inside{start_state}",
            lag(ends_inside, 1, bool(start_state)).over(split_window),
        )
        begins_inside = col(f"inside{start_state}")
        record_count = count_if(~begins_inside & ~line.isin("", "\r")).over(
            running_window
        )
        fields = {
            "begins_inside": begins_inside,
            "ends_inside": ends_inside,
            "n_begun": record_count,
        }
        cases.append(struct(*(value.alias(name) for name, value in fields.items())))
    return lines.select(*_SPLIT_KEY, "line_no", "line", array(*cases).alias("cases"))


def _resolve_split_starts(lines: DataFrame) -> DataFrame:
    """Resolve each split's initial quote state and record offset, collecting one row per split."""
    end_states = lines.groupBy(*_SPLIT_KEY).agg(max_by("cases", "line_no")).collect()
    start_states = []
    for path, splits in groupby(sorted(end_states), lambda row: row.path):
        case_no = record_offset = 0
        for _, split_start, cases in splits:
            start_states.append((path, split_start, case_no, record_offset))
            case_no, record_offset = (
                int(cases[case_no].ends_inside),
                record_offset + cases[case_no].n_begun,
            )
    schema = {
        "path": "string",
        "split_start": "bigint",
        "case_no": "int",
        "n_before": "bigint",
    }
    return create_local_df(lines.sparkSession, start_states, schema)
