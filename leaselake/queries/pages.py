"""Queries over stored search pages and property pages."""

from pyspark.sql import DataFrame, SparkSession

from leaselake.models.selector_repair import suggest_selectors
from leaselake.operators import crawl_audit, discovery, extraction
from leaselake.operators.calendar import Calendar
from leaselake.plans.recover import recover_days
from leaselake.plans.scrape import discover_links, scrape_days
from leaselake.sources.lake import Lake
from leaselake.sources.tables import read_history, read_table, read_for_parsing
from leaselake.workspace import new_run_folder

ARTICLE_SELECTORS = {
    "headline": "article h1",
    "paragraph": "article p",
    "second_link": "nav ul > li:nth-child(2) a",
    "advert": "div.ad",
    "english_footer": "html[lang='en'] footer",
}


def search_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected result pages for each search, with their fetch status."""
    return discovery.get_result_page_status(
        read_for_parsing(spark, data_dir, "search_pages")
    )


def discover_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract property links from search result pages to build the daily fetch list."""
    lake = Lake(spark, new_run_folder(spark, "links"))
    days = Calendar.of(
        read_table(spark, data_dir, "search_pages"), "snapshot_date"
    ).days
    discover_links(read_for_parsing(spark, data_dir, "search_pages"), lake, days)
    return lake.links.read()


def extract_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each property's identity, contact and location fields, flagging unparseable pages."""
    return extraction.properties(read_for_parsing(spark, data_dir, "listing_pages"))


def extract_property_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract building details, management company and review metrics from each property page."""
    return extraction.parse_property_facts(
        read_for_parsing(spark, data_dir, "listing_pages")
    )


def extract_floor_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each floor plan with its bedroom, bathroom and listed unit counts."""
    return extraction.parse_floor_plans(
        read_for_parsing(spark, data_dir, "listing_pages")
    )


def extract_unit_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the unit number, rent, area and move-in date of each listed unit."""
    return extraction.parse_unit_offers(
        read_for_parsing(spark, data_dir, "listing_pages")
    )


def extract_custom_selectors(
    spark: SparkSession, data_dir: str, selectors: dict[str, str] = ARTICLE_SELECTORS
) -> DataFrame:
    """Extract the values matched by named CSS selectors from another site's pages."""
    return extraction.extract_selector_values(
        read_for_parsing(spark, data_dir, "pages"), selectors
    )


def scrape_units_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per listed unit to daily raw CSV partitions and read them back."""
    lake = Lake(spark, new_run_folder(spark, "scrape"))
    days = Calendar.of(
        read_table(spark, data_dir, "listing_pages"), "snapshot_date"
    ).days
    return lake.raw.read(
        scrape_days(read_for_parsing(spark, data_dir, "listing_pages"), lake, days)
    )


def selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each selector's daily match rate to detect site layout changes."""
    return crawl_audit.compute_selector_match_rates(
        read_for_parsing(spark, data_dir, "listing_pages")
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare discovered links with fetched pages to identify URLs that need refetching."""
    search_pages = read_for_parsing(spark, data_dir, "search_pages")
    return crawl_audit.compute_crawl_coverage(
        search_pages, read_for_parsing(spark, data_dir, "listing_pages")
    )


def refetch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units whose rent differs between same-day fetches, duplicating them in a snapshot."""
    return crawl_audit.find_conflicting_fetches(
        read_for_parsing(spark, data_dir, "listing_pages")
    )


def crawl_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the link depth, in property pages, of each listing missing from search results."""
    search_pages = read_for_parsing(spark, data_dir, "search_pages")
    return crawl_audit.compute_link_depth(
        search_pages, read_for_parsing(spark, data_dir, "listing_pages")
    )


def suggest_selector_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest alternative selectors for each field by locating known values in the pages."""
    pages = read_for_parsing(spark, data_dir, "listing_pages")
    return suggest_selectors(pages, read_history(spark, data_dir))


def recover_redesigned_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract units from redesigned pages using learned rules and write them as daily raw CSV."""
    lake = Lake(spark, new_run_folder(spark, "recover"))
    days = Calendar.of(
        read_table(spark, data_dir, "redesigned_pages"), "snapshot_date"
    ).days
    pages = read_for_parsing(spark, data_dir, "redesigned_pages")
    return lake.raw.read(recover_days(pages, read_history(spark, data_dir), lake, days))
