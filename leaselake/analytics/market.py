"""Supply and rent metrics by location and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    log,
    map_from_arrays,
    percentile_approx,
    posexplode,
    trunc,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from leaselake.analytics.timelines import unit_timeline_window, get_daily_unit_records
from leaselake.functions.rents import has_rent_and_area, price_per_sqft
from leaselake.operators import rankings
from leaselake.operators.calendar import Calendar
from leaselake.operators.keyed import null_safe_join
from leaselake.operators.ordering import with_positions
from leaselake.operators.quantiles import exact_percentiles
from leaselake.schema import UNIT_KEY

PLACE_LEVELS = ("state", "city", "neighborhood")

# 2^14 registers give a standard error below 1%.
_HLL_PRECISION = 14


def compute_inventory_balance(history: DataFrame) -> DataFrame:
    """Count opening, added, removed and closing units per snapshot date and neighborhood."""
    # Each row counts toward its own snapshot's closing inventory and the next one's opening.
    inventory_dates = posexplode(array("ingested_at", "next_date")).alias(
        "is_opening", "day"
    )
    was_listed = col("was_listed")
    is_listed = col("is_listed")
    return (
        Calendar.of(history)
        .attach(history.filter(isnotnull("neighborhood")))
        .select("neighborhood", *UNIT_KEY, inventory_dates)
        .filter(isnotnull("day"))
        .groupBy(col("day").alias("ingested_at"), "neighborhood", *UNIT_KEY)
        .agg(
            (F.max("is_opening") == 1).alias("was_listed"),
            (F.min("is_opening") == 0).alias("is_listed"),
        )
        .groupBy("ingested_at", "neighborhood")
        .agg(
            count_if(was_listed).alias("n_opening"),
            count_if(~was_listed).alias("n_added"),
            count_if(~is_listed).alias("n_removed"),
            count_if(is_listed).alias("n_closing"),
        )
    )


def compute_rent_quartiles(history: DataFrame) -> DataFrame:
    """Compute exact quartiles of positive rents per day, city and bedroom count."""
    group_keys = ["ingested_at", "city", "unit_beds"]
    priced = history.dropna(subset=group_keys).filter(col("unit_price") > 0)
    return exact_percentiles(
        priced, group_keys, col("unit_price"), {"p25": 25, "p50": 50, "p75": 75}
    )


def find_bargains(
    history: DataFrame, percent: int = 80, min_peers: int = 5
) -> DataFrame:
    """Return listings below `percent` of the median rent by day, neighborhood and bedroom count."""
    group_keys = ["ingested_at", "city", "neighborhood", "unit_beds"]
    # In cents, rents and medians are exact as doubles, so a rent at the threshold is never matched.
    cents = (col("unit_price") * 100).cast("double")
    median = col("median")
    priced = history.dropna(subset=group_keys).filter(col("unit_price") > 0)
    medians = exact_percentiles(priced, group_keys, cents, {"median": 50})
    return (
        null_safe_join(priced, medians.filter(col("n_rows") >= min_peers), group_keys)
        .filter(cents * 100 < median * percent)
        .select(
            "unit_id",
            "ingested_at",
            *UNIT_KEY,
            "unit_price",
            col("n_rows").alias("n_peers"),
            (median / 100).alias("peer_median"),
            (cents / median).alias("price_ratio"),
        )
    )


def compute_location_rollup(history: DataFrame) -> DataFrame:
    """Roll up daily supply and mean rents overall and by state, city and neighborhood."""
    # Pre-aggregate per property so that the four grouping sets expand far fewer rows.
    per_property = history.groupBy("ingested_at", *PLACE_LEVELS, "id").agg(
        count("*").alias("n"),
        F.sum("unit_price").alias("rents"),
        count("unit_price").alias("n_rents"),
        F.sum(price_per_sqft()).alias("ratios"),
        count(price_per_sqft()).alias("n_ratios"),
    )
    grouping_sets = [
        ["ingested_at", *PLACE_LEVELS[:depth]] for depth in range(len(PLACE_LEVELS) + 1)
    ]
    totals = per_property.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        (len(PLACE_LEVELS) - bit_count(grouping_id())).alias("geo_depth"),
        F.sum("n").alias("n_rows"),
        count_distinct("id").alias("n_properties"),
        try_divide(F.sum("rents").cast("double"), F.sum("n_rents")).alias("avg_price"),
        try_divide(F.sum("ratios"), F.sum("n_ratios")).alias("avg_price_per_sqft"),
    )
    return totals.select(
        "ingested_at", "geo_depth", *totals.drop("ingested_at", "geo_depth").columns
    )


def compute_weekly_neighborhood_prices(history: DataFrame) -> DataFrame:
    """Compute mean rent per square foot by neighborhood for the trailing and prior seven days."""
    daily = (
        rankings.priced_rows(history)
        .groupBy("ingested_at", "neighborhood")
        .agg(F.sum(price_per_sqft()).alias("ratios"), count("*").alias("n"))
        .withColumn("day", unix_date("ingested_at"))
    )
    date_window = Window.partitionBy("neighborhood").orderBy("day")
    week = date_window.rangeBetween(-6, 0)
    prev_week = date_window.rangeBetween(-13, -7)
    return daily.select(
        "ingested_at",
        "neighborhood",
        F.sum("n").over(week).alias("n_rows"),
        count("*").over(week).alias("n_days"),
        (F.sum("ratios").over(week) / F.sum("n").over(week)).alias("week_price"),
        (F.sum("ratios").over(prev_week) / F.sum("n").over(prev_week)).alias(
            "prev_week_price"
        ),
    )


def compute_rank_changes(history: DataFrame) -> DataFrame:
    """Return each entry's rank in the two daily rankings and its rank in the previous snapshot."""
    entries = rankings.ranking_entries(
        rankings.management_ratings(history), rankings.neighborhood_prices(history)
    )
    ranked = with_positions(
        entries, rankings.entry_order(), "place", within=["ingested_at", "ranking"]
    )
    date_window = Window.partitionBy("ranking", "entry_name").orderBy("ingested_at")
    was_ranked = lag("ingested_at").over(date_window) == col("prev_date")
    return (
        Calendar.of(history)
        .attach(ranked.withColumn("place", col("place").cast("int")))
        .withColumn("prev_place", when(was_ranked, lag("place").over(date_window)))
        .select("ingested_at", "ranking", "entry_name", "score", "place", "prev_place")
        .withColumn("places_gained", col("prev_place") - col("place"))
    )


def compute_rent_index(history: DataFrame) -> DataFrame:
    """Compute a chained Jevons index (base 100) per city from units in consecutive snapshots.

    Each unit is compared only with itself, so changes in the listing mix don't affect the index.
    """
    priced = get_daily_unit_records(history, "city", "unit_price").filter(
        isnotnull("city") & (col("unit_price") > 0)
    )

    def previous(column: str) -> Column:
        return lag(column).over(unit_timeline_window())

    is_matched_pair = (previous("ingested_at") == col("prev_date")) & (
        previous("city") == col("city")
    )
    log_growth = log(
        col("unit_price").cast("double") / previous("unit_price").cast("double")
    )
    cumulative_window = Window.partitionBy("city").orderBy("ingested_at")
    return (
        Calendar.of(history)
        .attach(priced)
        .withColumn("growth", when(is_matched_pair, log_growth))
        .groupBy("city", "ingested_at")
        .agg(
            count("growth").alias("n_pairs"),
            coalesce(avg("growth"), lit(0.0)).alias("growth"),
        )
        .withColumn("daily_factor", exp("growth"))
        .withColumn("rent_index", 100 * exp(F.sum("growth").over(cumulative_window)))
        .drop("growth")
    )


def count_move_ins_by_week(snapshot: DataFrame) -> DataFrame:
    """Count the listings that become available per city and week.

    Listing pages omit the year, so a date that appears to be in the past is rolled to next year.
    """
    listed_date = col("unit_avail")
    snapshot_date = col("ingested_at")
    available_date = when(
        listed_date < snapshot_date,
        greatest(add_months(listed_date, 12), snapshot_date),
    ).otherwise(listed_date)
    cumulative_window = Window.partitionBy("city").orderBy("week_start")
    return (
        snapshot.dropna(subset=["city", "unit_avail"])
        .groupBy("city", trunc(available_date, "week").alias("week_start"))
        .agg(count("*").alias("n_units"), F.min("unit_price").alias("min_price"))
        .withColumn("n_cumulative", F.sum("n_units").over(cumulative_window))
        .select("city", "week_start", "n_units", "n_cumulative", "min_price")
    )


def estimate_distinct_supply(history: DataFrame) -> DataFrame:
    """Estimate distinct units and properties per city, both weekly and across 'all' weeks.

    The history is scanned once into weekly HyperLogLog sketches, which are merged for the totals.
    """
    weekly_sketches = (
        history.filter(isnotnull("city"))
        .groupBy("city", trunc("ingested_at", "week").alias("week"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(xxhash64(*UNIT_KEY), _HLL_PRECISION).alias("units"),
            hll_sketch_agg(xxhash64("id"), _HLL_PRECISION).alias("properties"),
        )
    )
    periods = explode(array(col("week").cast("string"), lit("all")))
    return (
        weekly_sketches.withColumn("period_label", periods)
        .groupBy("city", "period_label")
        .agg(
            F.sum("n").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("units")).alias("approx_units"),
            hll_sketch_estimate(hll_union_agg("properties")).alias("approx_properties"),
        )
    )


def compute_weekly_price_quantiles(
    history: DataFrame, percentiles: tuple[int, ...] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of rent per square foot by state and week, within 0.1% rank error."""
    quantiles = [percentile / 100 for percentile in percentiles]
    ratio_by_percentile = map_from_arrays(lit(list(percentiles)), "ratios")
    return (
        history.filter(isnotnull("state") & has_rent_and_area())
        .groupBy("state", trunc("ingested_at", "week").alias("week_start"))
        .agg(
            count("*").alias("n_rows"),
            percentile_approx(price_per_sqft(), quantiles, 1000).alias("ratios"),
        )
        .select("*", explode(ratio_by_percentile).alias("pct", "approx_ratio"))
        .select("state", "week_start", "pct", "n_rows", "approx_ratio")
    )
