"""Discover the result pages and property links to crawl from stored search pages.

Each search has a start page whose label gives the number of result pages at `/1`, `/2` and so on.
If a page is fetched more than once on the same day, the latest fetch is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat_ws,
    count,
    explode,
    lit,
    regexp_replace,
    sequence,
)

from leaselake.functions.page_fields import parse_page_count
from leaselake.operators.keyed import null_safe_join, last_row_per_key
from leaselake.operators.page_columns import (
    AttributeExtractor,
    TextExtractor,
    extract_columns,
)
from leaselake.operators.selectors import DEFAULT_SELECTORS, Selectors

_FETCH_KEY = ["snapshot_date", "url", "fetch_id"]
_RESULT_PAGE_KEY = ["snapshot_date", "page_url"]


def _is_result_page() -> Column:
    return col("url").rlike(r"/[0-9]+\z")


def explode_distinct_links(hrefs: Column | str) -> Column:
    """Explode a page's array of hrefs into one row per distinct, non-empty value."""
    return explode(array_except(hrefs, array(lit(""), lit(None))))


def extract_result_pages(
    search_pages: DataFrame, selectors: Selectors = DEFAULT_SELECTORS
) -> DataFrame:
    """Return one row per expected result page, based on each start page's page count."""
    start_pages = search_pages.filter(~_is_result_page())
    page_counts = extract_columns(
        start_pages, _FETCH_KEY, {"label": TextExtractor(selectors.results_label)}
    )
    page_counts = page_counts.select(
        *_FETCH_KEY, parse_page_count("label").alias("n_pages")
    )
    numbered_pages = (
        last_row_per_key(page_counts, ["snapshot_date", "url"], ["fetch_id"])
        .filter(col("n_pages") > 0)
        .withColumn("page_no", explode(sequence(lit(1), "n_pages")))
    )
    page_url = concat_ws("/", regexp_replace("url", r"/+\z", ""), "page_no")
    return numbered_pages.select(
        "snapshot_date",
        col("url").alias("search_url"),
        "page_no",
        page_url.alias("page_url"),
    )


def get_result_page_status(
    search_pages: DataFrame, selectors: Selectors = DEFAULT_SELECTORS
) -> DataFrame:
    """Return the expected result pages with an `is_stored` flag for their snapshot date."""
    stored_pages = search_pages.filter(_is_result_page()).select(
        "snapshot_date", col("url").alias("page_url"), lit(True).alias("is_stored")
    )
    expected_pages = extract_result_pages(search_pages, selectors)
    return null_safe_join(
        expected_pages, stored_pages.distinct(), _RESULT_PAGE_KEY, "left"
    ).fillna(False)


def extract_listing_links(
    search_pages: DataFrame, selectors: Selectors = DEFAULT_SELECTORS
) -> DataFrame:
    """Extract property links from the expected result pages, deduplicated within each page only."""
    result_pages = search_pages.filter(_is_result_page())
    hrefs = extract_columns(
        result_pages,
        _FETCH_KEY,
        {"hrefs": AttributeExtractor(selectors.property_link, "href")},
    )
    hrefs = last_row_per_key(
        hrefs.withColumnRenamed("url", "page_url"), _RESULT_PAGE_KEY, ["fetch_id"]
    )
    return (
        extract_result_pages(search_pages, selectors)
        .join(hrefs, _RESULT_PAGE_KEY)
        .select(
            "snapshot_date",
            "search_url",
            "page_no",
            explode_distinct_links("hrefs").alias("href"),
        )
    )


def link_counts(links: DataFrame) -> DataFrame:
    """Count links per day."""
    return links.groupBy("snapshot_date").agg(count("*").alias("n_links"))
