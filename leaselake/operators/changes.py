"""Detect new and updated rows by comparing each cleaned snapshot with the previous one."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from leaselake.functions.conversion import parse_compact_date
from leaselake.functions.display import run_subject
from leaselake.operators.calendar import Calendar, filter_by_days
from leaselake.operators.cleaning import replace_nan_with_null
from leaselake.operators.keyed import with_previous_day_value
from leaselake.schema import (
    FIELDS,
    PROPERTY_FIELDS,
    REVIEW_FIELDS,
    UNIT_KEY,
    VALUE_FIELDS,
)

CHANGE_TYPES = ("new", "updated")


def label_changes(
    cleaned: DataFrame, calendar: Calendar, days: Sequence[date] | None = None
) -> DataFrame:
    """Return the rows for `days` (all by default) with `prev_date` and `change_type` added.

    A row is 'new' if its key is absent from the previous snapshot, so a relisted unit is new again.
    It is 'updated' if any field differs from the key's last row in that snapshot. Otherwise its
    `change_type` is null. Comparisons are null-safe, including on keys, and NaN is treated as null.
    """
    has_changed = col("standing") != col("values")
    change_type = when(isnull("standing"), "new").when(has_changed, "updated")
    return _with_previous_snapshot(
        cleaned, calendar, calendar.days if days is None else days
    ).select(
        "row_id",
        "snapshot_date",
        "prev_date",
        change_type.alias("change_type"),
        *FIELDS,
    )


def _with_previous_snapshot(
    cleaned: DataFrame, calendar: Calendar, days: Sequence[date]
) -> DataFrame:
    """Return the rows for `days` with their `values` and the previous snapshot's (`standing`)."""
    date_col = "snapshot_date"
    dated_values = struct(date_col, struct(*VALUE_FIELDS).alias("values")).alias(
        "sighting"
    )
    df = filter_by_days(replace_nan_with_null(cleaned), calendar.and_previous(days))
    df = df.select("row_id", date_col, *UNIT_KEY, dated_values)
    df = with_previous_day_value(
        df, UNIT_KEY, date_col, "row_id", "sighting", "earlier"
    )
    prev_values = when(
        col("earlier")[date_col] == col("prev_date"), col("earlier.values")
    )
    dated_df = calendar.attach(filter_by_days(df, days), date_col)
    return dated_df.select(
        "*", "sighting.values", "sighting.values.*", prev_values.alias("standing")
    )


def get_changed_rows(
    cleaned: DataFrame, calendar: Calendar, days: Sequence[date] | None = None
) -> DataFrame:
    """Return only the new and updated rows from `label_changes`."""
    return label_changes(cleaned, calendar, days).filter(isnotnull("change_type"))


def count_changes(changes: DataFrame) -> DataFrame:
    """Count new (`n_new`) and updated (`n_updated`) rows per day."""
    counts = (
        count_if(col("change_type") == change_type).alias(f"n_{change_type}")
        for change_type in CHANGE_TYPES
    )
    return changes.groupBy("snapshot_date").agg(*counts)


def count_update_causes(cleaned: DataFrame) -> DataFrame:
    """Count each day's updated rows by their highest-priority cause.

    A unit that is available "Now" gets a new move-in date with every scrape. Such a row counts as
    updated even though the listing didn't change; its cause is 'date_rolled'.
    """

    def any_changed(*fields: str) -> Column:
        return struct(*fields) != struct(*(f"standing.{field}" for field in fields))

    was_available_now = col("standing.unit_avail") == col("prev_date")
    cause = (
        when(any_changed("unit_price"), "rent")
        .when(any_changed("unit_beds", "unit_baths", "unit_sqft"), "floor_plan")
        .when(
            any_changed(*(f for f in PROPERTY_FIELDS[1:] if f not in REVIEW_FIELDS)),
            "property",
        )
        .when(any_changed(*REVIEW_FIELDS), "reviews")
        .when(
            was_available_now & (col("unit_avail") == col("snapshot_date")),
            "date_rolled",
        )
        .otherwise("move_in")
    )
    calendar = Calendar.of(cleaned, "snapshot_date")
    return (
        _with_previous_snapshot(cleaned, calendar, calendar.days[1:])
        .filter(col("standing") != col("values"))
        .groupBy("snapshot_date", cause.alias("cause"))
        .agg(count("*").alias("n_updated"))
    )


def build_run_digest(run_requests: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return each run's notification subject, with change counts if its date has a snapshot."""
    counts = count_changes(
        label_changes(cleaned, Calendar.of(cleaned, "snapshot_date"))
    )
    join_condition = parse_compact_date("date_str") == col("snapshot_date")
    runs = run_requests.join(counts, join_condition, "left")
    subject = run_subject(col("run_mode") == "replay", col("date_str"))
    return runs.select("run_id", subject.alias("subject"), *counts.columns)


def find_duplicate_keys(cleaned: DataFrame) -> DataFrame:
    """Find duplicate unit keys within a snapshot, and report the row kept for each (the last)."""
    variants = (
        replace_nan_with_null(cleaned)
        .groupBy("snapshot_date", *FIELDS)
        .agg(count("*").alias("n_copies"), F.max("row_id").alias("row_id"))
    )
    return (
        variants.groupBy("snapshot_date", *UNIT_KEY)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count("*").alias("n_variants"),
            F.max("row_id").alias("kept_row_id"),
            max_by("unit_price", "row_id").alias("kept_price"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
        )
        .filter(col("n_rows") > 1)
    )
