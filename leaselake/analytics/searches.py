"""Batch evaluation of the dashboard's search log.

Each search filters on a cell: a combination of city (or all cities), bedroom option and bathroom
option. A listing belongs to at most eight cells. Listings are pre-aggregated by cell and `RentTree`
node, and each distinct search combines the few aggregates that cover its rent range. The cost
scales with the sum of searches and listings rather than their product.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    collate,
    concat_ws,
    count,
    count_if,
    desc_nulls_last,
    explode,
    first,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from leaselake.analytics.rent_tree import UNPRICED_NODE, RentTree
from leaselake.functions.conversion import to_utc_date
from leaselake.operators.calendar import Calendar, filter_by_days
from leaselake.operators.keyed import top_k_per_key, null_safe_join
from leaselake.operators.listings import ANY, BATH_OPTIONS, BED_OPTIONS, room_option
from leaselake.operators.sets import union_by_name
from leaselake.schema import UNIT_KEY
from leaselake.workspace import materialize

# Sortable columns in the search form; the first is the default.
SORT_COLUMNS = ("unit_price", "unit_sqft", "unit_avail", "built", "name")

_CELL_KEYS = ["city", "beds", "baths"]
_FILTER_COLUMNS = [*_CELL_KEYS, "min_rent", "max_rent"]


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Normalize requests using the search form's rules and deduplicate them.

    Unknown room options apply no filter. If `min_rent` exceeds `max_rent`, both are set to the
    bound that was edited last.
    """
    min_rent = col("min_rent")
    max_rent = col("max_rent")
    last_edited_bound = when(col("last_edited") == "max", max_rent).otherwise(min_rent)

    def option_or_default(
        column: str, options: tuple[str, ...], default: str
    ) -> Column:
        return when(col(column).isin(*options), col(column)).otherwise(default)

    sort = concat_ws(
        " ",
        option_or_default("sort_column", SORT_COLUMNS, SORT_COLUMNS[0]),
        option_or_default("sort_dir", ("desc",), "asc"),
    )
    return requests.select(
        "request_id",
        to_utc_date("requested_at").alias("requested_on"),
        "city",
        option_or_default("beds", BED_OPTIONS, ANY).alias("beds"),
        option_or_default("baths", BATH_OPTIONS, ANY).alias("baths"),
        when(min_rent > max_rent, last_edited_bound)
        .otherwise(min_rent)
        .alias("min_rent"),
        when(min_rent > max_rent, last_edited_bound)
        .otherwise(max_rent)
        .alias("max_rent"),
        sort.alias("sort"),
    ).distinct()


def compute_facet_counts(snapshot: DataFrame) -> DataFrame:
    """Compute the listing count and rent range for each city, beds and baths filter combination."""
    room_stats = (
        _with_room_options(snapshot.filter(isnotnull("city")))
        .groupBy("city", col("beds").alias("own_beds"), col("baths").alias("own_baths"))
        .agg(
            count("*").alias("n"),
            F.min("unit_price").alias("low"),
            F.max("unit_price").alias("high"),
        )
    )
    is_match = col("beds").isin(ANY, col("own_beds")) & col("baths").isin(
        ANY, col("own_baths")
    )
    return (
        room_stats.withColumn("beds", explode(lit([ANY, *BED_OPTIONS])))
        .withColumn("baths", explode(lit([ANY, *BATH_OPTIONS])))
        .groupBy(*_CELL_KEYS)
        .agg(
            F.sum(when(is_match, col("n")).otherwise(0)).alias("total_units"),
            F.min(when(is_match, col("low"))).alias("min_price"),
            F.max(when(is_match, col("high"))).alias("max_price"),
        )
    )


def count_matches(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Count the listings matching each request in the latest snapshot as of the request date."""
    counts = _with_total_units(requests, history)
    return counts.select(
        "request_id", col("ingested_at").alias("snapshot_date"), "total_units"
    )


def _with_total_units(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return normalized requests with their as-of snapshot date (`ingested_at`) and match count."""
    normalized = materialize(normalize_requests(requests), "requests")
    tree = RentTree(normalized)
    calendar = Calendar.of(history)
    as_of_dates = calendar.every_date(history.sparkSession).select(
        "calendar_date", "ingested_at"
    )
    normalized = normalized.withColumn(
        "calendar_date", least("requested_on", lit(calendar.latest))
    )
    normalized = normalized.join(broadcast(as_of_dates), "calendar_date", "left")

    def sum_counts(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy("ingested_at", *keys).agg(F.sum("n").alias("n"))

    snapshots = filter_by_days(history, Calendar.of(normalized).days, "ingested_at")
    listings = tree.with_leaf(_with_room_options(snapshots)).withColumn("n", lit(1))
    leaves = sum_counts(
        _explode_to_parent_cells(sum_counts(listings, *_CELL_KEYS, "leaf")),
        *_CELL_KEYS,
        "leaf",
    )
    nodes = sum_counts(tree.with_nodes_above(leaves), *_CELL_KEYS, "node")

    search_keys = ["ingested_at", *_FILTER_COLUMNS]
    search_nodes = tree.with_covering_nodes(normalized.select(*search_keys).distinct())
    counts = sum_counts(
        null_safe_join(search_nodes, nodes, ["ingested_at", *_CELL_KEYS, "node"]),
        *_FILTER_COLUMNS,
    )
    joined = null_safe_join(normalized, counts, search_keys, "left")
    return joined.withColumn("total_units", coalesce("n", lit(0)))


def compute_unmet_demand(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Count zero-result searches and average their budgets by city and bedroom option."""
    is_empty = col("total_units") == 0
    return (
        _with_total_units(requests, history)
        .filter(isnotnull("ingested_at"))
        .groupBy("city", "beds")
        .agg(
            count("*").alias("n_requests"),
            count_if(is_empty).alias("n_empty"),
            avg("total_units").alias("avg_matches"),
            avg(when(is_empty, col("max_rent"))).alias("avg_unmet_budget"),
        )
    )


def get_first_pages(
    requests: DataFrame, snapshot: DataFrame, page_size: int = 10
) -> DataFrame:
    """Return the first page of listings for each request, in the requested sort order.

    A listing can be in a search's top k only if it is also in the top k of its leaf and of the
    covering node that contains it, so each step keeps only `page_size` rows per group.
    """
    normalized = materialize(normalize_requests(requests), "requests")
    tree = RentTree(normalized)
    search_keys = [*_FILTER_COLUMNS, "sort"]
    node_keys = [*_CELL_KEYS, "sort", "node"]
    search_nodes = tree.with_covering_nodes(normalized.select(*search_keys).distinct())

    order = [
        asc_nulls_last("number"),
        asc_nulls_last("a_to_z"),
        desc_nulls_last("z_to_a"),
        "unit_id",
    ]

    def top_k(df: DataFrame, keys: list[str]) -> DataFrame:
        return top_k_per_key(df, keys, order, page_size, "list_pos")

    listings = tree.with_leaf(_with_room_options(snapshot))
    listings = listings.select(
        *_CELL_KEYS, "leaf", "unit_id", "unit_price", inline(_build_sort_keys())
    )
    candidates = tree.with_nodes_above(
        _explode_to_parent_cells(top_k(listings, [*_CELL_KEYS, "sort", "leaf"]))
    )
    candidates = top_k(
        null_safe_join(
            candidates,
            search_nodes.select(*node_keys).distinct(),
            node_keys,
            "left_semi",
        ),
        node_keys,
    )

    pages = top_k(null_safe_join(search_nodes, candidates, node_keys), search_keys)
    return null_safe_join(normalized, pages, search_keys).select(
        "request_id", "list_pos", "unit_id", "unit_price"
    )


def find_new_listings(history: DataFrame) -> DataFrame:
    """Return rows of the latest snapshot whose unit key is absent from the previous snapshot."""
    calendar = Calendar.of(history)
    latest = filter_by_days(history, [calendar.latest], "ingested_at")
    previous = filter_by_days(
        history, [calendar.before(calendar.latest)], "ingested_at"
    )
    return null_safe_join(
        latest, previous.select(*UNIT_KEY).distinct(), UNIT_KEY, "left_anti"
    )


def summarize_matches(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the match count, distinct property count and cheapest listing for each request.

    Requests without matches are omitted. Distinct counts are not additive across nodes, so each
    property is counted only at its lowest leaf in the range: the one whose `leaf_before` (the
    property's previous leaf) falls below the range.
    """
    normalized = materialize(normalize_requests(requests), "requests")
    tree = RentTree(normalized)
    price_sort_key = struct(isnull("unit_price"), "unit_price", "unit_id")
    property_window = Window.partitionBy(*_CELL_KEYS, "id").orderBy("leaf")
    # A property with an unpriced listing matches every range, so count it only at the unpriced node.
    is_counted = (first("leaf").over(property_window) != UNPRICED_NODE) | (
        col("leaf") == UNPRICED_NODE
    )
    leaves = (
        _explode_to_parent_cells(tree.with_leaf(_with_room_options(listings)))
        .groupBy(*_CELL_KEYS, "id", "leaf")
        .agg(count("*").alias("n_new"), F.min(price_sort_key).alias("cheapest"))
        .withColumn("leaf_before", lag("leaf").over(property_window))
        .withColumn("n_properties", is_counted.cast("int"))
    )

    def merge_aggregates(df: DataFrame, *keys: str) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_new", "n_properties"))
        return df.groupBy(*keys).agg(*sums, F.min("cheapest").alias("cheapest"))

    nodes = merge_aggregates(
        tree.with_nodes_above(leaves), *_CELL_KEYS, "node", "leaf_before"
    )
    search_nodes = tree.with_covering_nodes(
        normalized.select(*_FILTER_COLUMNS).distinct()
    )
    # Union searches with the node aggregates so each gets its property count from a running sum.
    node_window = Window.partitionBy(*_CELL_KEYS, "node")
    partial_aggregates = (
        union_by_name(
            nodes, search_nodes.withColumn("leaf_before", col("low_leaf") - 1)
        )
        .withColumns(
            {
                "n_new": F.sum("n_new").over(node_window),
                "cheapest": F.min("cheapest").over(node_window),
                "n_properties": F.sum("n_properties").over(
                    node_window.orderBy("leaf_before")
                ),
            }
        )
        .dropna(subset=["low_leaf", "n_new"])
    )
    return null_safe_join(
        normalized,
        merge_aggregates(partial_aggregates, *_FILTER_COLUMNS),
        _FILTER_COLUMNS,
    ).select(
        "request_id",
        "n_new",
        "n_properties",
        col("cheapest.unit_id").alias("cheapest_unit_id"),
        col("cheapest.unit_price").alias("cheapest_price"),
    )


def _with_room_options(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {
            "beds": room_option("unit_beds", BED_OPTIONS),
            "baths": room_option("unit_baths", BATH_OPTIONS),
        }
    )


def _explode_to_parent_cells(df: DataFrame) -> DataFrame:
    """Explode each finest-grained row into its own cell and every wildcard cell containing it."""
    for column, wildcard in zip(_CELL_KEYS, (None, ANY, ANY)):
        value_and_wildcard = array_distinct(array(column, lit(wildcard)))
        df = df.withColumn(column, explode(value_and_wildcard))
    return df


def _build_sort_keys() -> Column:
    """Build one struct per sort option, with the sort key in one of three ordering fields."""
    name = collate("name", "UNICODE")
    null_name = collate(lit(None).cast("string"), "UNICODE")
    null_number = lit(None).cast("double")
    sort_keys = {
        "name asc": (null_number, name, null_name),
        "name desc": (null_number, null_name, name),
    }
    for column in SORT_COLUMNS[:-1]:
        number = (unix_date(column) if column == "unit_avail" else col(column)).cast(
            "double"
        )
        sort_keys[f"{column} asc"] = (number, null_name, null_name)
        sort_keys[f"{column} desc"] = (-number, null_name, null_name)
    fields = ("sort", "number", "a_to_z", "z_to_a")
    return array(
        *(
            struct(
                *(
                    value.alias(field)
                    for field, value in zip(fields, (lit(sort), *keys))
                )
            )
            for sort, keys in sort_keys.items()
        )
    )
