"""Data quality checks that identify which days need to be scraped or loaded again."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    percentile,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_date,
    when,
)

from leaselake.functions.conversion import parse_compact_date, nan_to_null, to_utc_date
from leaselake.operators.calendar import Calendar
from leaselake.operators.sets import union_by_name
from leaselake.schema import UNIT_KEY


def build_backfill_calendar(history: DataFrame, run_requests: DataFrame) -> DataFrame:
    """Return the row count, previous snapshot and run counts for each date the history spans."""
    date = col("calendar_date")
    run_mode = col("run_mode")
    prev_snapshot_date = when(date == col("ingested_at"), col("prev_date")).otherwise(
        col("ingested_at")
    )
    row_counts = history.groupBy(col("ingested_at").alias("calendar_date")).agg(
        count("*").alias("n_rows")
    )
    run_counts = run_requests.groupBy(
        parse_compact_date("date_str").alias("calendar_date")
    ).agg(
        count_if(run_mode == "daily").alias("n_daily_runs"),
        count_if(run_mode == "replay").alias("n_replays"),
    )
    return (
        Calendar.of(history)
        .every_date(history.sparkSession)
        .join(row_counts, "calendar_date", "left")
        .join(run_counts, "calendar_date", "left")
        .select(
            "calendar_date",
            "n_rows",
            prev_snapshot_date.alias("prev_date"),
            datediff(date, prev_snapshot_date).alias("days_since_prev"),
            "n_daily_runs",
            "n_replays",
        )
        .fillna(0, ["n_rows", "n_daily_runs", "n_replays"])
    )


def detect_low_volume_scrapes(history: DataFrame, lookback: int = 7) -> DataFrame:
    """Flag each snapshot date and city whose property count is below half of its baseline.

    The baseline is the median over the previous `lookback` snapshots. A city with no rows counts
    as 0.
    """
    snapshot_dates = lit(Calendar.of(history).days).cast("array<date>")
    lookback_window = (
        Window.partitionBy("city").orderBy("ingested_at").rowsBetween(-lookback, -1)
    )
    n_properties = coalesce(try_element_at("counts", "ingested_at"), lit(0))
    is_low_volume = col("n_properties") * 2 < col("usual_properties")
    return (
        history.filter(isnotnull("city"))
        .groupBy("city", "ingested_at")
        .agg(count_distinct("id").alias("n"))
        .groupBy("city")
        .agg(map_from_entries(collect_list(struct("ingested_at", "n"))).alias("counts"))
        .withColumn("ingested_at", explode(snapshot_dates))
        .select("ingested_at", "city", n_properties.alias("n_properties"))
        .withColumn(
            "usual_properties", percentile("n_properties", 0.5).over(lookback_window)
        )
        .withColumn("is_alert", coalesce(is_low_volume, lit(False)))
    )


def reconcile_layers(cleaned: DataFrame, history: DataFrame) -> DataFrame:
    """Count, per day, the keys found in only one layer and those whose rents match or differ."""
    key_columns = ["snapshot_date", *UNIT_KEY]
    combined = union_by_name(
        cleaned.dropna(subset=UNIT_KEY).select(*key_columns, "row_id", "unit_price"),
        history.withColumnRenamed("ingested_at", "snapshot_date").select(
            *key_columns, "unit_id", "unit_price"
        ),
    )
    per_key = combined.groupBy(*key_columns).agg(
        (count("row_id") > 0).alias("is_cleaned"),
        (count("unit_id") > 0).alias("is_served"),
        nan_to_null(max_by("unit_price", "row_id")).alias("cleaned_price"),
        max_by("unit_price", "unit_id").alias("served_price"),
    )
    cleaned_price = col("cleaned_price")
    served_price = col("served_price")
    match_status = (
        when(~col("is_served"), "only_cleaned")
        .when(~col("is_cleaned"), "only_history")
        .when(
            cleaned_price.eqNullSafe(served_price)
            | (F.abs(cleaned_price - served_price) < 0.005),
            "same_price",
        )
        .otherwise("other_price")
    )
    statuses = ("only_cleaned", "only_history", "same_price", "other_price")
    return per_key.groupBy("snapshot_date").agg(
        *(count_if(match_status == status).alias(f"n_{status}") for status in statuses)
    )


def find_late_arrivals(raw: DataFrame, run_requests: DataFrame) -> DataFrame:
    """Count, per raw snapshot date, the late-arriving rows that no run covered and need a replay.

    A daily run scrapes first, so it covers rows that land by the end of the UTC day it started on.
    A replay covers only rows that had landed when it was triggered.
    """
    day_end = timestamp_seconds(
        (unix_date(to_utc_date("triggered_at")).cast("bigint") + 1) * 86400
    )
    cutoff = when(col("run_mode") == "replay", col("triggered_at")).otherwise(day_end)
    run_cutoffs = run_requests.groupBy(
        parse_compact_date("date_str").alias("snapshot_date")
    ).agg(F.max(cutoff).alias("covered_until"))
    n_covered = count_if(col("landed_at") < col("covered_until"))
    return (
        # Safe to broadcast: the runs are aggregated to one row per date.
        raw.join(broadcast(run_cutoffs), "snapshot_date", "left")
        .groupBy("snapshot_date", "covered_until")
        .agg(
            F.max("landed_at").alias("last_landed_at"),
            count("*").alias("n_rows"),
            (count("*") - n_covered).alias("n_missed"),
        )
        .withColumn("is_replay_due", col("n_missed") > 0)
    )
