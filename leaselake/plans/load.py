"""Load the cleaned layer into the change set, quarantine, history and ranking tables.

Each step overwrites whole day partitions with output that depends only on the cleaned layer. Days
can therefore be loaded in any order, and an interrupted load is completed by rerunning it.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from leaselake.operators import rankings
from leaselake.operators.calendar import Calendar, filter_by_days
from leaselake.operators.changes import CHANGE_TYPES, count_changes, get_changed_rows
from leaselake.operators.serving import (
    id_blocks,
    refused_rows,
    served_rows,
    with_unit_ids,
)
from leaselake.plans.reports import build_daily_report, count_rows_per_day
from leaselake.sources.lake import Lake
from leaselake.workspace import run_concurrently, create_local_df


def bootstrap_lake(
    lake: Lake, cleaned: DataFrame | None = None, history: DataFrame | None = None
) -> None:
    """Initialize a lake from an existing cleaned layer or history, preserving history row ids."""
    copy_tasks = []
    if cleaned is not None:
        copy_tasks.append(partial(lake.cleaned.copy_from, cleaned))
    if history is not None:
        # Record the imported ids once, up front, so loads don't have to scan the history for them.
        adoption_no = lit(len(lake.adopted_ids.partitions()))
        lake.adopted_ids.write(
            id_blocks(history).withColumn("adoption_no", adoption_no), gather=False
        )
        with_source_id = history.withColumn("source_id", col("unit_id"))
        copy_tasks.append(partial(lake.history.copy_from, with_source_id))
    run_concurrently(lake.spark, *copy_tasks)


def write_changes(changes: DataFrame, lake: Lake, days: Sequence[date]) -> None:
    """Overwrite the change sets of new and updated rows for the given days."""
    lake.changes.replace(changes, product(days, CHANGE_TYPES))


def write_rejects(cleaned: DataFrame, lake: Lake, days: Sequence[date]) -> None:
    """Overwrite the given days' quarantine partitions with the rows the serving table rejects."""
    lake.rejects.replace(refused_rows(filter_by_days(cleaned, days)), days)


def replace_history(cleaned: DataFrame, lake: Lake, days: Sequence[date]) -> None:
    """Quarantine rejected rows, then overwrite the given days' history with the valid rows."""
    _, valid_rows = run_concurrently(
        lake.spark,
        lambda: write_rejects(cleaned, lake, days),
        lambda: served_rows(with_unit_ids(cleaned, days, lake.adopted_ids.read())),
    )
    lake.history.replace(valid_rows, days, gather=False)


def refresh_rankings(history: DataFrame, lake: Lake, days: Sequence[date]) -> None:
    """Recompute and overwrite the given days in both ranking tables."""
    rows = filter_by_days(history, days, "ingested_at")
    run_concurrently(
        lake.spark,
        lambda: lake.top_management.replace(rankings.management_ratings(rows), days),
        lambda: lake.top_neighborhood.replace(rankings.neighborhood_prices(rows), days),
    )


def load_days(
    cleaned: DataFrame,
    lake: Lake,
    days: Sequence[date],
    calendar: Calendar | None = None,
) -> None:
    """Load the given days that exist in the cleaned layer.

    Pass `calendar` to avoid looking up the layer's days. Changes are also recomputed for the next
    stored day after each one, since a late-arriving day becomes its previous snapshot.
    """
    calendar = calendar or Calendar.of(cleaned, "snapshot_date")
    days_to_load = sorted(set(days).intersection(calendar.days))
    days_to_compare = sorted(
        set(calendar.and_following(days)).intersection(calendar.days)
    )

    def refresh_serving_tables() -> None:
        replace_history(cleaned, lake, days_to_load)
        refresh_rankings(lake.history.read(days_to_load), lake, days_to_load)

    def refresh_changes() -> None:
        write_changes(
            get_changed_rows(cleaned, calendar, days_to_compare), lake, days_to_compare
        )

    if days_to_compare:
        run_concurrently(lake.spark, refresh_serving_tables, refresh_changes)


def load_from_lake(lake: Lake, days: Sequence[date]) -> Calendar:
    """Load the given days from the lake's cleaned layer and return that layer's calendar."""
    calendar = Calendar(lake.cleaned.partitions())
    required_days = calendar.and_previous(calendar.and_following(days))
    load_days(lake.cleaned.read(required_days), lake, days, calendar)
    return calendar


def clear_days(lake: Lake, days: Sequence[date]) -> None:
    """Clear the given days from all downstream layers after their raw rows have been removed."""
    tables = (
        lake.cleaned,
        lake.cleaned_csv,
        lake.rejects,
        lake.history,
        lake.top_management,
        lake.top_neighborhood,
    )
    for table in tables:
        table.empty(days)
    lake.changes.empty(product(days, CHANGE_TYPES))


def get_load_counts(lake: Lake, days: Sequence[date]) -> list[DataFrame]:
    """Return daily `n_new`, `n_updated`, `n_loaded` and `n_rejected` from the stored tables."""
    return [
        count_changes(lake.changes.read(days)),
        count_rows_per_day(lake.history, days, "n_loaded"),
        count_rows_per_day(lake.rejects, days, "n_rejected"),
    ]


def get_ranking_leaders(lake: Lake, days: Sequence[date]) -> list[DataFrame]:
    """Return each day's `best_management` and `cheapest_neighborhood` from the stored rankings."""
    best = rankings.best_managements(lake.top_management.read(days), 1)
    cheapest = rankings.cheapest_neighborhoods(lake.top_neighborhood.read(days), 1)
    snapshot_date = col("ingested_at").alias("snapshot_date")
    return [
        best.select(snapshot_date, col("management").alias("best_management")),
        cheapest.select(
            snapshot_date, col("neighborhood").alias("cheapest_neighborhood")
        ),
    ]


def build_load_report(
    lake: Lake, days: Sequence[date], calendar: Calendar
) -> DataFrame:
    """Build a report with one row per loaded day, summarizing the data stored for it."""
    date_pairs = [(day, calendar.before(day)) for day in days]
    return build_daily_report(
        create_local_df(
            lake.spark, date_pairs, {"snapshot_date": "date", "prev_date": "date"}
        ),
        *get_load_counts(lake, days),
        count_rows_per_day(lake.top_management, days, "n_managements"),
        count_rows_per_day(lake.top_neighborhood, days, "n_neighborhoods"),
        *get_ranking_leaders(lake, days),
    ).fillna(0)
