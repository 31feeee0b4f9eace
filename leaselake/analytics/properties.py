"""Reports on properties and their management companies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    last,
    max_by,
    struct,
    try_divide,
    unix_date,
    when,
)

from leaselake.analytics.timelines import get_daily_unit_records
from leaselake.schema import PROPERTY_FIELDS


def get_latest_details(history: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each property's latest non-null value per field, and its first and last seen dates."""
    # Property fields repeat on every unit, so this leaves about one row per property and day.
    daily = history.groupBy("id", *fields, "ingested_at").agg(
        F.max("unit_id").alias("unit_id")
    )
    # Values rarely change between days, so few rows remain for the expensive per-field `max_by`.
    versions = daily.groupBy("id", *fields).agg(
        F.max(struct("ingested_at", "unit_id")).alias("recency"),
        F.min("ingested_at").alias("first_seen"),
    )
    recency = col("recency")
    return versions.groupBy("id").agg(
        *(
            max_by(field, when(isnotnull(field), recency)).alias(field)
            for field in fields
        ),
        F.min("first_seen").alias("first_seen"),
        F.max(recency["ingested_at"]).alias("last_seen"),
    )


def build_property_directory(history: DataFrame) -> DataFrame:
    """Return each property's latest details with its counts of distinct unit numbers and names."""
    counts = history.groupBy("id").agg(
        count_distinct("unit_no").alias("n_unit_nos"),
        count_distinct("name").alias("n_names"),
    )
    return get_latest_details(history, PROPERTY_FIELDS[1:]).join(counts, "id")


def find_management_changes(history: DataFrame, days: int = 7) -> DataFrame:
    """Return each property's management changes, with mean rent for the `days` before and after."""
    price = when(col("unit_price") > 0, col("unit_price"))
    company = max_by("management", when(isnotnull("management"), col("unit_id")))
    daily = history.groupBy("id", "ingested_at").agg(
        company.alias("new_management"),
        F.sum(price).alias("rents"),
        count(price).alias("n"),
    )
    date_window = Window.partitionBy("id").orderBy(unix_date("ingested_at"))
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)

    def mean_price(start_offset: int, end_offset: int) -> Column:
        window = date_window.rangeBetween(start_offset, end_offset)
        return try_divide(
            F.sum("rents").over(window).cast("double"), F.sum("n").over(window)
        )

    return daily.select(
        "id",
        "ingested_at",
        last("new_management", ignorenulls=True)
        .over(preceding_window)
        .alias("old_management"),
        "new_management",
        mean_price(-days, -1).alias("price_before"),
        mean_price(0, days - 1).alias("price_after"),
    ).filter(col("old_management") != col("new_management"))


def compute_vacancy_rates(history: DataFrame) -> DataFrame:
    """Compute listed units over total units per day and company, across buildings with listings."""
    buildings = history.groupBy("ingested_at", "id").agg(
        max_by(struct("management", "units"), "unit_id").alias("last"),
        count_distinct("unit_no").alias("n_listed"),
    )
    return (
        buildings.select("ingested_at", "last.*", "n_listed")
        .filter(isnotnull("management") & (col("units") > 0))
        .groupBy("ingested_at", "management")
        .agg(
            count("*").alias("n_properties"),
            F.sum("n_listed").alias("n_listed"),
            F.sum("units").alias("total_size"),
        )
        .withColumn("vacancy_rate", col("n_listed") / col("total_size"))
    )


def compute_market_shares(history: DataFrame) -> DataFrame:
    """Return the leading company and the Herfindahl index of listed units per day and city."""
    company_units = col("n")
    total_units = F.sum(company_units)
    return (
        get_daily_unit_records(history, "city", "management")
        .dropna(subset=["city", "management"])
        .groupBy("ingested_at", "city", "management")
        .agg(count("*").alias("n"))
        .groupBy("ingested_at", "city")
        .agg(
            total_units.alias("n_units"),
            count("*").alias("n_companies"),
            F.min(struct(-company_units, "management"))["management"].alias("leader"),
            (F.max(company_units) / total_units).alias("leader_share"),
            (F.sum(F.pow(company_units, 2)) / F.pow(total_units, 2)).alias(
                "concentration"
            ),
        )
    )


def find_dominant_companies(history: DataFrame, percent: float = 1) -> DataFrame:
    """Return the companies that account for at least `percent` of rows with a non-null company.

    Partial aggregation keeps the shuffle small, so no sketch is needed and the counts are exact.
    """
    managed = history.filter(isnotnull("management"))
    counts = managed.groupBy("management").agg(count("*").alias("approx_rows"))
    with_total = counts.withColumn("n_total", managed.agg(count("*")).scalar())
    return with_total.filter(col("approx_rows") * 100 >= col("n_total") * percent)
