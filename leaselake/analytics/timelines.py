"""Unit lifecycle reports over the daily snapshots.

Every report first deduplicates the history to one row per unit key and day. A window partition
then holds at most one row per snapshot, no matter how many duplicates the key had.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    size,
    struct,
    when,
)

from leaselake.operators.calendar import Calendar, get_latest_day
from leaselake.operators.keyed import null_safe_join, last_row_per_day, last_row_per_key
from leaselake.schema import FIELDS, UNIT_KEY, VALUE_FIELDS

OFFER_TERMS = ("unit_beds", "unit_baths", "unit_sqft", "unit_price")


def get_daily_unit_records(history: DataFrame, *fields: str) -> DataFrame:
    """Return `fields` from the last-loaded row for each unit key and day."""
    df = history.select(*UNIT_KEY, "ingested_at", "unit_id", *fields)
    return last_row_per_day(df, UNIT_KEY, "ingested_at", "unit_id").drop("unit_id")


def get_latest_records(history: DataFrame, *fields: str) -> DataFrame:
    """Return `fields` and `ingested_at` from the last-loaded row on each unit key's latest day."""
    order = ["ingested_at", "unit_id"]
    df = history.select(*UNIT_KEY, *order, *fields)
    return last_row_per_key(df, UNIT_KEY, order).drop("unit_id")


def unit_timeline_window() -> WindowSpec:
    """Return a window partitioned by unit key and ordered by snapshot date."""
    return Window.partitionBy(*UNIT_KEY).orderBy("ingested_at")


def _was_listed_in_previous_snapshot() -> Column:
    return coalesce(
        lag("ingested_at").over(unit_timeline_window()) == col("prev_date"), lit(False)
    )


def find_removals(history: DataFrame) -> DataFrame:
    """Return a row for each time a unit is listed in one snapshot and missing from the next.

    `property_gone` is true if the entire property is missing, which suggests a failed fetch.
    """
    removals = (
        Calendar.of(history)
        .attach(get_daily_unit_records(history, "unit_price"))
        .select(
            *UNIT_KEY,
            col("next_date").alias("removed_on"),
            col("ingested_at").alias("last_seen"),
            col("unit_price").alias("last_price"),
            lead("ingested_at").over(unit_timeline_window()).alias("back_on"),
        )
        .filter(~col("back_on").eqNullSafe(col("removed_on")))
    )
    listing_counts = history.groupBy(
        "id", col("ingested_at").alias("removed_on")
    ).count()
    return null_safe_join(
        removals, listing_counts, ["id", "removed_on"], "left"
    ).select(*removals.columns[:-1], isnull("count").alias("property_gone"), "back_on")


def find_field_changes(history: DataFrame) -> DataFrame:
    """Return the old and new value of each unit field that changed since the previous snapshot."""
    daily_records = Calendar.of(history).attach(
        get_daily_unit_records(history, *VALUE_FIELDS)
    )
    updates = (
        daily_records.withColumn("new", struct(*VALUE_FIELDS))
        .withColumn(
            "old",
            when(
                _was_listed_in_previous_snapshot(),
                lag("new").over(unit_timeline_window()),
            ),
        )
        .filter(col("old") != col("new"))
    )
    comparisons = [
        struct(
            lit(field).alias("field_name"),
            col(f"old.{field}").cast("string").alias("old_value"),
            col(f"new.{field}").cast("string").alias("new_value"),
        )
        for field in VALUE_FIELDS
    ]
    unpivoted = updates.select("ingested_at", *UNIT_KEY, inline(array(*comparisons)))
    return unpivoted.filter(~col("old_value").eqNullSafe(col("new_value")))


def find_price_changes(history: DataFrame) -> DataFrame:
    """Return each change between a unit's consecutive positive rents, regardless of date gaps."""
    preceding_window = unit_timeline_window().rowsBetween(Window.unboundedPreceding, -1)
    old_price = col("old_price")
    new_price = col("new_price")
    prices = (
        get_daily_unit_records(history, "unit_price")
        .filter(col("unit_price") > 0)
        .select(
            *UNIT_KEY,
            "ingested_at",
            lag("ingested_at").over(unit_timeline_window()).alias("prev_date"),
            lag("unit_price").over(unit_timeline_window()).alias("old_price"),
            col("unit_price").alias("new_price"),
            F.min("unit_price").over(preceding_window).alias("lowest_before"),
        )
    )
    return (
        prices.filter(old_price != new_price)
        .withColumns(
            {
                "price_ratio": new_price.cast("double") / old_price.cast("double"),
                "change_no": row_number().over(unit_timeline_window()),
                "is_lowest": new_price < col("lowest_before"),
            }
        )
        .drop("lowest_before")
    )


def build_offer_versions(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions: consecutive snapshots that list a unit with the same offer terms.

    `valid_from` is inclusive. `valid_to` is exclusive, and null for the current version.
    """
    terms = struct(*OFFER_TERMS)
    is_unchanged = _was_listed_in_previous_snapshot() & (
        lag(terms).over(unit_timeline_window()) == terms
    )
    return (
        Calendar.of(history)
        .attach(get_daily_unit_records(history, *OFFER_TERMS))
        .withColumn("is_start", ~is_unchanged)
        .withColumn(
            "version_no", count_if("is_start").over(unit_timeline_window()).cast("int")
        )
        .groupBy(*UNIT_KEY, "version_no", *OFFER_TERMS)
        .agg(
            F.min("ingested_at").alias("valid_from"),
            max_by("next_date", "ingested_at").alias("valid_to"),
        )
    )


def build_listing_spells(history: DataFrame, *first_day_fields: str) -> DataFrame:
    """Group each unit's consecutive snapshots into spells with the first and last non-null rent."""
    price_date = when(isnotnull("unit_price"), col("ingested_at"))
    first_seen = F.min("ingested_at")
    last_seen = F.max("ingested_at")
    return (
        Calendar.of(history)
        .attach(get_daily_unit_records(history, "unit_price", *first_day_fields))
        .withColumn(
            "days_absent", col("day_no") - row_number().over(unit_timeline_window())
        )
        .groupBy(*UNIT_KEY, "days_absent")
        .agg(
            first_seen.alias("first_seen"),
            last_seen.alias("last_seen"),
            (datediff(last_seen, first_seen) + 1).alias("days_listed"),
            count("*").alias("n_snapshots"),
            min_by("unit_price", price_date).alias("first_price"),
            max_by("unit_price", price_date).alias("last_price"),
            bool_or(isnull("next_date")).alias("is_open"),
            bool_and(isnotnull("prev_date")).alias("has_known_start"),
            *(min_by(field, "ingested_at").alias(field) for field in first_day_fields),
        )
        .drop("days_absent")
    )


def compute_survival_by_beds(history: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of new listings over days listed, per bedroom count.

    Spells already active in the first snapshot have an unknown duration and are excluded.
    """
    duration_asc_window = Window.partitionBy("unit_beds").orderBy("days_listed")
    duration_desc_window = Window.partitionBy("unit_beds").orderBy(desc("days_listed"))
    n_ended = col("n_ended")
    return (
        build_listing_spells(history, "unit_beds")
        .filter(col("has_known_start") & isnotnull("unit_beds"))
        .groupBy("unit_beds", "days_listed")
        .agg(
            count_if(~col("is_open")).alias("n_ended"),
            count_if("is_open").alias("n_open"),
        )
        .withColumn(
            "n_at_risk", F.sum(n_ended + col("n_open")).over(duration_desc_window)
        )
        .withColumn(
            "survival",
            product(1 - n_ended / col("n_at_risk")).over(duration_asc_window),
        )
        .select(
            "unit_beds", "days_listed", "n_at_risk", "n_ended", "n_open", "survival"
        )
    )


def get_last_known_listings(history: DataFrame) -> DataFrame:
    """Return the latest record of every unit ever listed, with its first and last seen dates."""
    last_seen = F.max("ingested_at")
    listing_stats = history.groupBy(*UNIT_KEY).agg(
        F.min("ingested_at").alias("first_seen"),
        last_seen.alias("last_seen"),
        size(collect_set("ingested_at")).cast("bigint").alias("n_days"),
        (last_seen == lit(get_latest_day(history))).alias("is_listed"),
    )
    latest = get_latest_records(history, *VALUE_FIELDS).join(
        listing_stats, list(UNIT_KEY)
    )
    return latest.select(*FIELDS, "first_seen", "last_seen", "n_days", "is_listed")
