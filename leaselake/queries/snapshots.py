"""Queries over raw files, raw rows and cleaned snapshots."""

from pyspark.sql import DataFrame, SparkSession

from leaselake.analytics import audit
from leaselake.operators import changes, cleaning, raw_files
from leaselake.operators.calendar import Calendar
from leaselake.plans.clean import clean_days, read_uploads
from leaselake.plans.load import write_changes, write_rejects
from leaselake.schema import UNIT_KEY
from leaselake.sources.lake import Lake
from leaselake.sources.tables import read_table, read_for_parsing
from leaselake.workspace import checkpoint, new_run_folder


def read_raw_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw CSV files with legacy or current schemas into one table of string fields."""
    lake = Lake(spark, new_run_folder(spark, "uploads"))
    return read_uploads(read_table(spark, data_dir, "raw_files"), lake)


def raw_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and extra raw file columns per day, which reading by name would hide."""
    return raw_files.detect_schema_drift(read_table(spark, data_dir, "raw_files"))


def replays_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw days that need a replay because rows arrived after their last run."""
    runs = read_table(spark, data_dir, "run_requests")
    return audit.find_late_arrivals(read_table(spark, data_dir, "raw_units"), runs)


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that are missing or would be lost in cleaning, by day and field."""
    return cleaning.build_quality_report(read_table(spark, data_dir, "raw_units"))


def clean_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate all raw snapshots, write the cleaned layer and read it back."""
    lake = Lake(spark, new_run_folder(spark, "clean"))
    days = Calendar.of(read_table(spark, data_dir, "raw_units"), "snapshot_date").days
    clean_days(read_for_parsing(spark, data_dir, "raw_units"), lake, days)
    return lake.cleaned.read()


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's new and updated units and write them as two CSV partitions per day."""
    cleaned_df = read_table(spark, data_dir, "cleaned_units")
    calendar = Calendar.of(cleaned_df, "snapshot_date")
    changes_df = checkpoint(
        changes.get_changed_rows(cleaned_df, calendar).drop("prev_date")
    )
    write_changes(
        changes_df, Lake(spark, new_run_folder(spark, "changes")), calendar.days
    )
    return changes_df


def update_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily updates by cause to show how many are only date changes."""
    return changes.count_update_causes(read_table(spark, data_dir, "cleaned_units"))


def serving_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine cleaned rows that fail serving validation and return them with the reason."""
    cleaned_df = read_table(spark, data_dir, "cleaned_units")
    lake = Lake(spark, new_run_folder(spark, "rejects"))
    write_rejects(cleaned_df, lake, Calendar.of(cleaned_df, "snapshot_date").days)
    return lake.rejects.read().select(
        "row_id", "snapshot_date", *UNIT_KEY, "reject_reason", "bad_field"
    )


def duplicate_unit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate unit keys within each snapshot and the row that deduplication keeps."""
    return changes.find_duplicate_keys(read_table(spark, data_dir, "cleaned_units"))


def change_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's notification subject and that day's counts of new and updated units."""
    runs = read_table(spark, data_dir, "run_requests")
    return changes.build_run_digest(runs, read_table(spark, data_dir, "cleaned_units"))
