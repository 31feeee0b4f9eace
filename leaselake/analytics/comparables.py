"""K-nearest-neighbor search for each listing's competing units by floor area.

A self-join within each market would be quadratic. Instead, each market's listings are grouped by
distinct area, keeping a limited number of offers per group. Each listing then searches a bounded
window of the sorted area groups, which is guaranteed to contain its nearest competitors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from leaselake.functions.rents import has_rent_and_area
from leaselake.operators.keyed import top_k_per_key, null_safe_join

MARKET_KEYS = ["city", "neighborhood", "unit_beds"]
_AREA_GROUP_KEYS = [*MARKET_KEYS, "area"]
_OFFER_COLUMNS = ["unit_id", "id", "area", "unit_price"]


def find_nearest_competitors(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """Return each listing's `k` nearest units by area among other properties in its market.

    Ties are broken by the smaller `unit_id`.
    """
    listings = (
        snapshot.dropna(subset=MARKET_KEYS)
        .filter(has_rent_and_area())
        # Scale to integer hundredths, which are much cheaper to compare than decimals.
        .withColumn("area", (col("unit_sqft") * 100).cast("bigint"))
        .select(*MARKET_KEYS, *_OFFER_COLUMNS)
    )
    shortlists = _build_shortlists(
        _collect_candidate_offers(_build_area_groups(listings, k), k), k
    )
    competitors = F.filter("shortlist", lambda offer: offer["id"] != col("id"))
    return (
        null_safe_join(listings, shortlists, _AREA_GROUP_KEYS, "left")
        .select("unit_id", "unit_price", posexplode(F.slice(competitors, 1, k)))
        .select(
            "unit_id",
            (col("pos") + 1).alias("place"),
            col("col.unit_id").alias("comp_unit_id"),
            (col("col.gap") / 100).cast("decimal(10,2)").alias("sqft_gap"),
            (col("unit_price") - col("col.unit_price"))
            .cast("decimal(10,2)")
            .alias("price_gap"),
        )
    )


def _build_area_groups(listings: DataFrame, k: int) -> DataFrame:
    """Collect the first 2k offers per area group, with at most k per property.

    The cap leaves k offers in a full group after excluding any one property. `n_sure` is the
    minimum number of competing offers that the group holds for any property.
    """
    per_property = top_k_per_key(
        listings, [*_AREA_GROUP_KEYS, "id"], ["unit_id"], k, "own_place"
    )
    return (
        top_k_per_key(per_property, _AREA_GROUP_KEYS, ["unit_id"], 2 * k)
        .groupBy(*_AREA_GROUP_KEYS)
        .agg(
            collect_list(struct(*_OFFER_COLUMNS)).alias("offers"),
            (count("*") - F.max("own_place")).alias("n_sure"),
        )
        .withColumn("sole_owner", when(col("n_sure") == 0, col("offers")[0]["id"]))
    )


def _collect_candidate_offers(area_groups: DataFrame, k: int) -> DataFrame:
    """Collect enough offers on each side of an area group to cover k competitors of any property.

    `rise` is a group's weight, where 2 equals one guaranteed competitor, and `height` is its
    running total. A run of consecutive groups with the same single property has a total weight of
    1, since either the run or its neighbor contains a competitor. Only the k groups at each end of
    such a run are ever needed.
    """
    area_window = Window.partitionBy(*MARKET_KEYS).orderBy("area")
    weight = (
        when(col("n_sure") > 0, least(2 * col("n_sure") - 1, lit(k)))
        .when(col("sole_owner") == lag("sole_owner").over(area_window), 0)
        .otherwise(1)
    )
    is_run_interior = lag("height", k).over(area_window) == lead("height", k).over(
        area_window
    )
    # `height` includes the group's own weight (at most k), so the upper bound is extended by k.
    candidate_window = (
        Window.partitionBy(*MARKET_KEYS).orderBy("height").rangeBetween(-2 * k, 3 * k)
    )
    return (
        area_groups.withColumn("rise", weight)
        .withColumn("height", F.sum("rise").over(area_window))
        .withColumn(
            "offers", when(~coalesce(is_run_interior, lit(False)), col("offers"))
        )
        .select(
            *_AREA_GROUP_KEYS,
            flatten(collect_list("offers").over(candidate_window)).alias("in_reach")
        )
    )


def _build_shortlists(candidates: DataFrame, k: int) -> DataFrame:
    """Select up to 3k offers per area group, nearest first, covering each property's k competitors.

    The nearest 2k are enough unless one property owns the majority of them, in which case k more
    offers from other properties are appended.
    """

    def with_gap(offer: Column) -> Column:
        gap = F.abs(offer["area"] - col("area")).alias("gap")
        return struct(
            gap, *(offer[name].alias(name) for name in ("unit_id", "id", "unit_price"))
        )

    def is_majority_owner(owner: Column) -> Column:
        return size(array_remove("owners", owner)) < k

    remaining = F.slice("by_gap", 2 * k + 1, size("by_gap"))
    extra_competitors = F.filter(
        remaining, lambda offer: offer["id"] != col("main_owner")
    )
    nearest = F.slice("by_gap", 1, 2 * k)
    extended = when(
        isnotnull("main_owner"), concat(nearest, F.slice(extra_competitors, 1, k))
    )
    return (
        candidates.withColumn("by_gap", sort_array(transform("in_reach", with_gap)))
        .withColumn("owners", nearest["id"])
        .withColumn("main_owner", get(F.filter("owners", is_majority_owner), 0))
        .select(*_AREA_GROUP_KEYS, coalesce(extended, nearest).alias("shortlist"))
    )
