"""Ingest raw files and write cleaned rows to the cleaned layer."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from leaselake.operators import raw_files
from leaselake.operators.calendar import Calendar, filter_by_days
from leaselake.operators.cleaning import CONVERSION_RULES, ConversionRules, clean_rows
from leaselake.sources.lake import Lake
from leaselake.sources.loose_files import read_raw_folder
from leaselake.sources.tables import COMPRESSED_SPLIT_BYTES
from leaselake.workspace import (
    read_with_split_size,
    materialize,
    run_concurrently,
    write_and_reload,
)

log = logging.getLogger(__name__)


class CleanResult(NamedTuple):
    """The days written, and the days with no raw rows, which downstream steps must skip."""

    written: list[date]
    skipped: list[date]


def read_uploads(files: DataFrame, lake: Lake) -> DataFrame:
    """Return the raw rows of the active CSV uploads.

    Skipped files are recorded in the lake's `skipped_files` table, and records with too many
    values are quarantined in `malformed_records`.
    """
    manifest = materialize(raw_files.build_manifest(files), "uploads")
    active_files = raw_files.filter_by_files(
        files, raw_files.get_active_files(manifest)
    )
    records = materialize(raw_files.parse_file_records(active_files), "records")
    _quarantine_bad_input(manifest, records, lake)
    return raw_files.get_well_formed_rows(records)


def read_folder(root: str, lake: Lake, days: Sequence[date] | None = None) -> DataFrame:
    """Read raw rows like `read_uploads`, from files of any size under `<root>/raw/<yyyyMMdd>/`.

    Adds `row_id`, the row's sequence number within its day. Reads only the given days' folders.
    """
    files, raw_records = read_raw_folder(lake.spark, root, days)
    manifest = materialize(
        raw_files.build_stored_manifest(files, raw_records), "uploads"
    )
    records = materialize(
        raw_files.parse_stored_records(manifest, raw_records), "records"
    )
    _quarantine_bad_input(manifest, records, lake)
    return raw_files.get_well_formed_rows(records, "row_id")


def _quarantine_bad_input(manifest: DataFrame, records: DataFrame, lake: Lake) -> None:
    days = Calendar.of(manifest, "snapshot_date").days
    run_concurrently(
        lake.spark,
        lambda: write_and_reload(
            raw_files.get_skipped_files(manifest), f"{lake.root}/skipped_files"
        ),
        lambda: lake.malformed.replace(raw_files.malformed(records), days),
    )


def clean_days(
    raw: DataFrame,
    lake: Lake,
    days: Sequence[date],
    rules: ConversionRules = CONVERSION_RULES,
    order: Sequence[str] = ("row_id",),
) -> CleanResult:
    """Clean the given days and overwrite their Parquet and CSV partitions in the cleaned layer.

    `order` lists the columns that define the order of the raw rows.
    """
    cleaned = clean_rows(filter_by_days(raw, days), rules, order)
    # Rows that needed a generated row_id are already sorted by day.
    written_days = lake.cleaned.write(
        cleaned, days, gather=len(days) > 1 and "row_id" in order
    )
    if written_days:
        reloaded = read_with_split_size(
            lake.spark,
            COMPRESSED_SPLIT_BYTES,
            lambda session: replace(lake.cleaned, spark=session).read(written_days),
        )
        lake.cleaned_csv.write(reloaded, gather=False)
    skipped_days = sorted(set(days).difference(written_days))
    for day in skipped_days:
        log.warning("%s has no raw rows and is skipped", day)
    return CleanResult(sorted(written_days), skipped_days)
