"""Queries that run a streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from leaselake.sources.tables import read_table, stream_table
from leaselake.streaming.pages import FetchHealth, PageExtraction
from leaselake.streaming.searches import SearchDemand
from leaselake.streaming.snapshots import (
    ChangeTracking,
    RankingUpkeep,
    RawFileIngest,
    RowCleaning,
)
from leaselake.streaming.updates import PriceDropAlerts, StateUpsert
from leaselake.workspace import new_run_folder


def stream_extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract units from pages as they arrive and return a per-page summary of the raw layer."""
    job = PageExtraction(spark, new_run_folder(spark, "page-extraction"))
    return job.catch_up(stream_table(spark, data_dir, "listing_pages"))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a running crawl's empty and blocked fetches in ten-minute windows."""
    job = FetchHealth(spark, new_run_folder(spark, "fetch-health"))
    return job.catch_up(stream_table(spark, data_dir, "listing_pages"))


def stream_ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest arriving raw CSV files through all layers and return one row per stored day."""
    job = RawFileIngest(spark, new_run_folder(spark, "raw-file-ingest"))
    return job.catch_up(stream_table(spark, data_dir, "raw_files"))


def stream_clean_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate raw rows as they arrive."""
    job = RowCleaning(spark, new_run_folder(spark, "row-cleaning"))
    return job.catch_up(stream_table(spark, data_dir, "raw_units"))


def stream_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track new and updated rows, handling partial and late-arriving snapshots."""
    job = ChangeTracking(spark, new_run_folder(spark, "change-tracking"))
    return job.catch_up(stream_table(spark, data_dir, "cleaned_units"))


def stream_daily_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each day's top five companies and neighborhoods as rows are loaded."""
    job = RankingUpkeep(spark, new_run_folder(spark, "ranking-upkeep"))
    return job.catch_up(stream_table(spark, data_dir, "unit_history"))


def stream_upsert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming updates into the keyed table of current units."""
    state = read_table(spark, data_dir, "unit_state")
    job = StateUpsert(spark, new_run_folder(spark, "state-upsert"), state)
    return job.catch_up(stream_table(spark, data_dir, "unit_updates"))


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a scraped rent is at least 5% below the unit's last known rent."""
    state = read_table(spark, data_dir, "unit_state")
    job = PriceDropAlerts(spark, new_run_folder(spark, "price-drops"), state)
    return job.catch_up(stream_table(spark, data_dir, "unit_updates"))


def stream_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated dashboard searches per city over sliding day windows."""
    job = SearchDemand(spark, new_run_folder(spark, "search-demand"))
    return job.catch_up(stream_table(spark, data_dir, "search_requests"))
