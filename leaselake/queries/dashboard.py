"""Queries for the dashboard views and its logged search requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leaselake.analytics import searches
from leaselake.operators import listings, rankings
from leaselake.operators.calendar import get_latest_snapshot
from leaselake.sources.json_export import export_json, read_json_export
from leaselake.sources.tables import read_history, read_table
from leaselake.workspace import new_run_folder


def _read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_snapshot(read_history(spark, data_dir))


def dashboard_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listings in the latest snapshot, cheapest first, with the total count."""
    return listings.listing_table(_read_latest_snapshot(spark, data_dir))


def dashboard_top_management(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-rated management companies in the latest snapshot."""
    return rankings.management_panel(
        rankings.management_ratings(_read_latest_snapshot(spark, data_dir))
    )


def dashboard_top_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five neighborhoods with the lowest rent per square foot in the latest snapshot."""
    return rankings.neighborhood_panel(
        rankings.neighborhood_prices(_read_latest_snapshot(spark, data_dir))
    )


def export_latest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest snapshot as JSON Lines and return the rows read back from the export."""
    export_dir = new_run_folder(spark, "export")
    export_json(_read_latest_snapshot(spark, data_dir), export_dir)
    return read_json_export(spark, export_dir)


def search_listings(
    spark: SparkSession,
    data_dir: str,
    beds: str | None = "2",
    baths: str | None = "1",
    min_rent: int | None = 1000,
    max_rent: int | None = 2500,
) -> DataFrame:
    """Return the latest listings matching the filters, with their count. None disables a filter."""
    matches = listings.filter_listings(
        _read_latest_snapshot(spark, data_dir), beds, baths, min_rent, max_rent
    )
    return listings.listing_table(matches)


def sort_listings(
    spark: SparkSession,
    data_dir: str,
    sorts: Sequence[listings.Sort] = (("unit_avail", "desc"), ("name", "asc")),
) -> DataFrame:
    """Return the latest listings' positions after applying the user's column sorts in sequence."""
    output_columns = ["unit_id", "name", "unit_no", "unit_avail", "unit_price"]
    required_columns = dict.fromkeys(
        [*output_columns, *(column for column, _ in sorts)]
    )
    ordered = listings.order_listings(
        _read_latest_snapshot(spark, data_dir).select(*required_columns), sorts
    )
    return ordered.select(*output_columns, "list_pos")


def search_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings per city for each combination of bedroom and bathroom filters."""
    return searches.compute_facet_counts(_read_latest_snapshot(spark, data_dir))


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings matching each logged search, using the snapshot as of the search time."""
    requests = read_table(spark, data_dir, "search_requests")
    return searches.count_matches(requests, read_history(spark, data_dir))


def unmet_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize zero-result searches to help prioritize the cities and unit sizes to scrape."""
    requests = read_table(spark, data_dir, "search_requests")
    return searches.compute_unmet_demand(requests, read_history(spark, data_dir))


def search_first_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged search's first ten results in the latest snapshot, in its sort order."""
    requests = read_table(spark, data_dir, "search_requests")
    return searches.get_first_pages(requests, _read_latest_snapshot(spark, data_dir))


def search_new_unit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the new units in the latest snapshot that match each logged search."""
    new_listings = searches.find_new_listings(read_history(spark, data_dir))
    return searches.summarize_matches(
        read_table(spark, data_dir, "search_requests"), new_listings
    )
