"""Crawl quality checks: selector match rates, fetch coverage, conflicts and link depth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

from leaselake.functions.text import strip
from leaselake.operators.discovery import explode_distinct_links
from leaselake.operators.extraction import (
    PROPERTY_TEXT_FIELDS,
    is_blank_page,
    extract_units,
)
from leaselake.operators.graph import compute_shortest_hops
from leaselake.operators.page_columns import (
    AttributeExtractor,
    CountExtractor,
    extract_columns,
)
from leaselake.operators.selectors import DEFAULT_SELECTORS, Selectors
from leaselake.operators.sets import union_by_name
from leaselake.schema import PAGE_POSITION_SCHEMA, UNIT_KEY
from leaselake.workspace import materialize

PAGE_SELECTORS = (
    *PROPERTY_TEXT_FIELDS,
    "facts",
    "logo",
    "rating",
    "num_ratings",
    "plan",
)


def compute_selector_match_rates(
    pages: DataFrame, selectors: Selectors = DEFAULT_SELECTORS
) -> DataFrame:
    """Compute each page selector's daily match rate on non-blank pages, with the previous rate."""
    extractors = {
        name: CountExtractor(getattr(selectors, name)) for name in PAGE_SELECTORS
    }
    n_matches = col("n_matches")
    selector_window = Window.partitionBy("selector_name").orderBy("snapshot_date")
    return (
        extract_columns(pages.filter(~is_blank_page()), ["snapshot_date"], extractors)
        .unpivot("snapshot_date", list(extractors), "selector_name", "n_matches")
        .groupBy("snapshot_date", "selector_name")
        .agg(
            count("*").alias("n_pages"),
            count_if(n_matches > 0).alias("n_matched"),
            count_if(n_matches > 1).alias("n_multiple"),
        )
        .withColumn("match_share", col("n_matched") / col("n_pages"))
        .withColumn("prev_share", lag("match_share").over(selector_window))
    )


def classify_fetches(
    pages: DataFrame, keep_cols: list[str], selectors: Selectors = DEFAULT_SELECTORS
) -> DataFrame:
    """Flag each fetch with `is_blank` and `is_usable` (the property name selector matches)."""
    flagged = pages.withColumn("is_blank", is_blank_page())
    name_counts = extract_columns(
        flagged, [*keep_cols, "is_blank"], {"n_names": CountExtractor(selectors.name)}
    )
    return name_counts.select(
        *keep_cols, "is_blank", (col("n_names") > 0).alias("is_usable")
    )


def compute_crawl_coverage(
    search_pages: DataFrame,
    listing_pages: DataFrame,
    selectors: Selectors = DEFAULT_SELECTORS,
) -> DataFrame:
    """Count links and fetches per day and URL, labeled 'missed', 'failed', 'unlinked' or 'ok'."""
    linked = _extract_links(search_pages, ["snapshot_date"], selectors).select(
        "snapshot_date", col("link").alias("url"), lit(True).alias("is_link")
    )
    fetched = classify_fetches(
        _with_trimmed_url(listing_pages), ["snapshot_date", "url"], selectors
    )
    coverage_status = (
        when(col("n_fetches") == 0, "missed")
        .when(col("n_usable") == 0, "failed")
        .when(col("n_linking") == 0, "unlinked")
        .otherwise("ok")
    )
    return (
        union_by_name(linked, fetched)
        .groupBy("snapshot_date", "url")
        .agg(
            count("is_link").alias("n_linking"),
            count("is_usable").alias("n_fetches"),
            count_if("is_usable").alias("n_usable"),
        )
        .withColumn("coverage", coverage_status)
    )


def find_conflicting_fetches(
    pages: DataFrame, selectors: Selectors = DEFAULT_SELECTORS
) -> DataFrame:
    """Find units whose rent differs between fetches on the same day, and report the latest rent.

    A page may list the same unit twice, so fetches are compared by their sets of rents.
    """
    position = struct(*PAGE_POSITION_SCHEMA)
    fetches = (
        extract_units(pages, selectors)
        .dropna(subset=[*UNIT_KEY, "unit_price"])
        .groupBy("snapshot_date", *UNIT_KEY, "fetch_id")
        .agg(
            sort_array(collect_set("unit_price")).alias("rents"),
            max_by("unit_price", position).alias("last_price"),
        )
    )
    return (
        fetches.groupBy("snapshot_date", *UNIT_KEY)
        .agg(
            count("*").alias("n_fetches"),
            F.min(array_min("rents")).alias("min_price"),
            F.max(array_max("rents")).alias("max_price"),
            max_by("last_price", "fetch_id").alias("last_price"),
            (F.min("rents") != F.max("rents")).alias("disagree"),
        )
        .filter("disagree")
        .drop("disagree")
    )


def compute_link_depth(
    search_pages: DataFrame,
    listing_pages: DataFrame,
    selectors: Selectors = DEFAULT_SELECTORS,
) -> DataFrame:
    """Compute the fewest property pages between a search page and each URL; null if unreachable."""
    fetched = _with_trimmed_url(listing_pages)
    links = union_by_name(
        _extract_links(fetched, ["url"], selectors),
        _extract_links(search_pages, [], selectors),
    )
    links = materialize(links.toDF("source", "target").distinct(), "links")
    seeds = links.filter(isnull("source")).select(col("target").alias("node"))
    reachable = compute_shortest_hops(seeds, links.filter(isnotnull("source")))
    return (
        union_by_name(
            reachable.withColumnRenamed("node", "url"),
            links.select(col("target").alias("url")),
            fetched.select("url", lit(True).alias("is_fetch")),
        )
        .groupBy("url")
        .agg(F.min("hops").alias("hops"), (count("is_fetch") > 0).alias("is_fetched"))
    )


def _with_trimmed_url(pages: DataFrame) -> DataFrame:
    return pages.withColumn("url", strip("url")).filter(col("url") != "")


def _extract_links(
    pages: DataFrame, keep_cols: list[str], selectors: Selectors
) -> DataFrame:
    hrefs = extract_columns(
        pages, keep_cols, {"hrefs": AttributeExtractor(selectors.property_link, "href")}
    )
    return hrefs.select(
        *keep_cols, explode_distinct_links(transform("hrefs", strip)).alias("link")
    )
