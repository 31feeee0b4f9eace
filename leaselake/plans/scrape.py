"""Extract property links and raw-layer units from stored pages."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leaselake.operators.calendar import filter_by_days
from leaselake.operators.discovery import link_counts, extract_listing_links
from leaselake.operators.extraction import extract_units
from leaselake.operators.keyed import null_safe_join
from leaselake.operators.selectors import DEFAULT_SELECTORS, Selectors
from leaselake.sources.lake import Lake
from leaselake.workspace import create_local_df

log = logging.getLogger(__name__)


def discover_links(
    search_pages: DataFrame,
    lake: Lake,
    days: Sequence[date],
    selectors: Selectors = DEFAULT_SELECTORS,
) -> dict[date, int]:
    """Store the property links to fetch for each day, then store, log and return their counts."""
    lake.links.replace(
        extract_listing_links(filter_by_days(search_pages, days), selectors), days
    )
    counts = dict.fromkeys(days, 0) | dict(link_counts(lake.links.read(days)).collect())
    lake.link_counts.write(
        create_local_df(lake.spark, counts.items(), lake.link_counts.layout)
    )
    for day, count in counts.items():
        log.info("%s: %d property links", day, count)
    return counts


def scrape_days(
    listing_pages: DataFrame,
    lake: Lake,
    days: Sequence[date],
    links: DataFrame | None = None,
    selectors: Selectors = DEFAULT_SELECTORS,
) -> list[date]:
    """Write the given days' listed units to the raw layer and return the days that had any.

    If `links` is given, only pages linked on the same day are kept. Nearly all pages match, so the
    join runs after extraction, where it shuffles a few fields per unit instead of whole pages.
    """
    units = extract_units(filter_by_days(listing_pages, days), selectors)
    if links is not None:
        linked_urls = links.select("snapshot_date", col("href").alias("url")).distinct()
        units = null_safe_join(units, linked_urls, linked_urls.columns, "left_semi")
    return lake.raw.write(units, days, gather=False)
