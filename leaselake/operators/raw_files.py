"""Parse uploaded raw CSV files by header name, regardless of column layout.

Each upload has a `file_id` (increasing with upload order), a `file_path` like `raw/<yyyyMMdd>/...`
and the file contents in `csv_text`. Only the latest non-empty upload of each path is active.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    split,
    transform,
    when,
)

from leaselake.functions.conversion import parse_compact_date, missing_to_null
from leaselake.functions.csv_text import (
    parse_csv_header,
    split_csv_records,
    parse_csv_values,
    has_data_records,
)
from leaselake.operators.keyed import null_safe_join
from leaselake.schema import FIELDS, FILE_POSITION_SCHEMA

_UPLOAD_COLUMNS = ["file_id", "file_path", "snapshot_date"]
_RECORDS_PER_CHUNK = 1000


def _with_snapshot_date(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "snapshot_date", parse_compact_date(get(split("file_path", "/"), 1))
    )


def _skip_reason() -> Column:
    no_date_reason = when(isnull("snapshot_date"), "no_date")
    return no_date_reason.when(~has_data_records("csv_text"), "no_records")


def build_manifest(files: DataFrame) -> DataFrame:
    """Return one row per upload with its date and, if it has no date or records, a `skip_reason`."""
    return _with_snapshot_date(files).select(
        *_UPLOAD_COLUMNS, _skip_reason().alias("skip_reason")
    )


def get_active_files(manifest: DataFrame) -> DataFrame:
    """Return the latest non-skipped upload for each path in the manifest."""
    valid_files = manifest.filter(isnull("skip_reason"))
    return valid_files.groupBy("snapshot_date", "file_path").agg(
        F.max("file_id").alias("file_id")
    )


def get_skipped_files(manifest: DataFrame) -> DataFrame:
    """Return the inactive uploads with their reason: 'no_date', 'no_records' or 'superseded'."""
    skipped = manifest.join(
        get_active_files(manifest).select("file_id"), "file_id", "left_anti"
    )
    return skipped.select(*_UPLOAD_COLUMNS, "skip_reason").fillna(
        {"skip_reason": "superseded"}
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report missing and unknown columns per day across the dated, non-empty uploads."""
    expected_columns = lit(list(FIELDS))
    columns_by_drift_type = create_map(
        lit("absent"),
        array_except(expected_columns, "header"),
        lit("unknown"),
        array_except("header", expected_columns),
    )
    return (
        _with_snapshot_date(files)
        .filter(isnull(_skip_reason()))
        .withColumn("header", parse_csv_header("csv_text"))
        .select(
            "snapshot_date",
            "file_id",
            explode(columns_by_drift_type).alias("drift", "columns"),
        )
        .withColumn("column_name", explode("columns"))
        .groupBy("snapshot_date", "column_name", "drift")
        .agg(count("*").alias("n_files"), F.min("file_id").alias("first_file_id"))
    )


def filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Keep the rows whose `file_id` appears in `files`."""
    return null_safe_join(df, files.select("file_id"), ["file_id"], "left_semi")


def parse_file_records(files: DataFrame) -> DataFrame:
    """Parse the records of dated uploads into string fields, with missing-value markers as null.

    Fields absent from the header or from a short record are null, and unknown columns are dropped.
    A record with more values than its header is preserved verbatim in `malformed_record`.
    """
    dated_files = _with_snapshot_date(files).filter(isnotnull("snapshot_date"))
    split_files = dated_files.select(
        *_UPLOAD_COLUMNS, split_csv_records("csv_text").alias("records")
    )
    with_positions = _with_field_positions(split_files, get("records", 0))
    records = with_positions.select(
        *_UPLOAD_COLUMNS,
        "places",
        "width",
        posexplode("records").alias("record_no", "record"),
    ).filter(col("record_no") > 0)
    # A file must be split in a single task, so repartition to parse large files in parallel.
    return _map_cells_to_fields(
        records.repartition("file_id", floor(col("record_no") / _RECORDS_PER_CHUNK))
    )


def build_stored_manifest(files: DataFrame, raw_records: DataFrame) -> DataFrame:
    """Build a manifest of stored files from (`path`, `record_no`, `record`) rows, headers included.

    Adds each file's `header` record and `n_earlier`, the record count of that day's earlier files.
    """
    header = F.max(when(col("record_no") == 0, col("record"))).alias("header")
    file_stats = raw_records.groupBy("path").agg(
        header, F.max("record_no").alias("n_records")
    )
    n_records = coalesce("n_records", lit(0))
    day_window = Window.partitionBy("snapshot_date").orderBy("file_id")
    skip_reason = when(isnull("snapshot_date"), "no_date").when(
        n_records == 0, "no_records"
    )
    return _with_snapshot_date(files.join(file_stats, "path", "left")).withColumns(
        {
            "skip_reason": skip_reason,
            "n_earlier": F.sum(n_records).over(day_window) - n_records,
        }
    )


def parse_stored_records(manifest: DataFrame, raw_records: DataFrame) -> DataFrame:
    """Parse the files listed by `build_stored_manifest`, like `parse_file_records`.

    Adds `row_id`, the record's sequence number within its day.
    """
    with_positions = _with_field_positions(
        manifest.filter(isnull("skip_reason")), col("header")
    )
    records = null_safe_join(
        raw_records.filter(col("record_no") > 0), with_positions, ["path"]
    )
    return _map_cells_to_fields(
        records, (col("n_earlier") + col("record_no")).alias("row_id")
    )


def _with_field_positions(files: DataFrame, header: Column) -> DataFrame:
    """Add each field's index in the header (`places`) and the header's column count (`width`)."""
    positions = transform(
        lit(list(FIELDS)), lambda name: array_position("header", name) - 1
    )
    with_header = files.withColumn("header", parse_csv_values(header))
    return with_header.withColumns(
        {"places": positions.cast("array<int>"), "width": size("header")}
    )


def _map_cells_to_fields(records: DataFrame, *extra_columns: Column) -> DataFrame:
    records = records.withColumn(
        "cells", transform(parse_csv_values(col("record")), missing_to_null)
    )
    return records.select(
        *_UPLOAD_COLUMNS,
        "record_no",
        when(size("cells") > col("width"), col("record")).alias("malformed_record"),
        *(
            get("cells", get("places", i)).alias(field)
            for i, field in enumerate(FIELDS)
        ),
        *extra_columns,
    )


def get_well_formed_rows(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the well-formed records as raw rows."""
    valid_records = records.filter(isnull("malformed_record"))
    return valid_records.select(
        *FILE_POSITION_SCHEMA, "snapshot_date", *FIELDS, *extra_columns
    )


def malformed(records: DataFrame) -> DataFrame:
    """Return the malformed records to quarantine, with their source file and record number."""
    malformed_records = records.filter(isnotnull("malformed_record"))
    return malformed_records.select(*_UPLOAD_COLUMNS, "record_no", "malformed_record")
