"""Queries that track units and properties over time, and data quality checks on the history."""

from pyspark.sql import DataFrame, SparkSession

from leaselake.analytics import audit, identity, names, properties, timelines
from leaselake.sources.tables import read_history, read_table
from leaselake.workspace import new_run_folder, write_and_reload


def removed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units delisted between snapshots, which the daily change sets omit."""
    return timelines.find_removals(read_history(spark, data_dir))


def changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields changed by each update, with their old and new values."""
    return timelines.find_field_changes(read_history(spark, data_dir))


def unit_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change in a unit's asking rent."""
    return timelines.find_price_changes(read_history(spark, data_dir))


def unit_versions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compact the snapshots into versions of each offer and write them to a table under `root`."""
    versions = timelines.build_offer_versions(read_history(spark, data_dir))
    return write_and_reload(
        versions, f"{root or new_run_folder(spark, 'history')}/unit_versions"
    )


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's time on the market and how its rent changed during that period."""
    return timelines.build_listing_spells(read_history(spark, data_dir)).drop(
        "has_known_start"
    )


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of new listings still on the market after N days, by bedroom count."""
    return timelines.compute_survival_by_beds(read_history(spark, data_dir))


def last_known_units(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the keyed table of current units from the history and write it under `root`."""
    units = timelines.get_last_known_listings(read_history(spark, data_dir))
    return write_and_reload(
        units, f"{root or new_run_folder(spark, 'history')}/last_known_units"
    )


def property_directory(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build one golden record per property and write the records to a table under `root`."""
    records = properties.build_property_directory(read_history(spark, data_dir))
    return write_and_reload(
        records, f"{root or new_run_folder(spark, 'history')}/property_directory"
    )


def management_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return properties that changed management company, with their mean rent before and after."""
    return properties.find_management_changes(read_history(spark, data_dir))


def property_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster property ids into buildings, linked transitively by shared phone or address."""
    return identity.build_identity_clusters(read_history(spark, data_dir))


def similar_property_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: pairs of properties in the same city with near-identical names."""
    return names.find_similar_names(read_history(spark, data_dir))


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored and missing days with their previous snapshot and runs, for backfill planning."""
    runs = read_table(spark, data_dir, "run_requests")
    return audit.build_backfill_calendar(read_history(spark, data_dir), runs)


def incomplete_scrape_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a city has far fewer properties than usual, which can cause false removals."""
    return audit.detect_low_volume_scrapes(read_history(spark, data_dir))


def reconcile_cleaned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cleaned layer with the served history to find days that need reloading."""
    cleaned = read_table(spark, data_dir, "cleaned_units")
    return audit.reconcile_layers(cleaned, read_history(spark, data_dir))
