"""Daily job that builds the raw, cleaned, change, history and ranking tables from stored pages."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from leaselake.functions.conversion import format_compact_date
from leaselake.functions.display import run_subject
from leaselake.operators.calendar import filter_by_days
from leaselake.operators.discovery import link_counts, extract_listing_links
from leaselake.operators.selectors import DEFAULT_SELECTORS, Selectors
from leaselake.plans.clean import clean_days
from leaselake.plans.load import get_load_counts, load_from_lake, get_ranking_leaders
from leaselake.plans.reports import build_daily_report, count_rows_per_day
from leaselake.plans.scrape import scrape_days
from leaselake.schema import PAGE_POSITION_SCHEMA
from leaselake.sources.lake import Lake
from leaselake.workspace import materialize, create_local_df

log = logging.getLogger(__name__)


def run_days(
    search_pages: DataFrame,
    listing_pages: DataFrame,
    lake: Lake,
    days: Sequence[date],
    selectors: Selectors = DEFAULT_SELECTORS,
) -> DataFrame:
    """Run the daily job for the given days and return one report row per day.

    The job never reads the system clock. Multiple days are processed together in each step, with
    the same result as running them individually in chronological order. A day with no units is
    skipped: nothing is written for it, and its `subject` is null.
    """
    days = sorted(set(days))
    links = materialize(
        extract_listing_links(filter_by_days(search_pages, days), selectors), "links"
    )
    scraped_days = scrape_days(listing_pages, lake, days, links, selectors)
    for day in sorted(set(days).difference(scraped_days)):
        log.warning("%s has no units and is skipped", day)
    if scraped_days:
        clean_days(
            lake.raw_text.read(scraped_days),
            lake,
            scraped_days,
            order=list(PAGE_POSITION_SCHEMA),
        )
        load_from_lake(lake, scraped_days)

    report = build_daily_report(
        create_local_df(lake.spark, zip(days), {"snapshot_date": "date"}),
        link_counts(links),
        count_rows_per_day(lake.raw, scraped_days, "n_raw"),
        count_rows_per_day(lake.cleaned, scraped_days, "n_cleaned"),
        *get_load_counts(lake, scraped_days),
        *get_ranking_leaders(lake, scraped_days),
    ).fillna(0)
    subject = run_subject(lit(False), format_compact_date("snapshot_date"))
    return report.withColumn("subject", when(col("n_raw") > 0, subject))
