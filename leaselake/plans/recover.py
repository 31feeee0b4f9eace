"""Backfill the raw layer from stored pages for days when a site redesign broke extraction."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from leaselake.models.redesign import (
    RepairThresholds,
    learn_repairs,
    extract_units_with_repairs,
)
from leaselake.operators.calendar import filter_by_days
from leaselake.operators.selectors import DEFAULT_SELECTORS, Selectors
from leaselake.sources.lake import Lake
from leaselake.workspace import create_local_df

log = logging.getLogger(__name__)


def recover_days(
    pages: DataFrame,
    history: DataFrame,
    lake: Lake,
    days: Sequence[date],
    selectors: Selectors = DEFAULT_SELECTORS,
    thresholds: RepairThresholds = RepairThresholds(),
) -> list[date]:
    """Write the given days' listed units to the raw layer and return the days that had any.

    Broken property fields are extracted from their new page locations, inferred from the history.
    Each day's repaired and unrecoverable fields are logged and stored in `lake.field_repairs`.
    Other days are not modified.
    """
    pages = filter_by_days(pages, days)
    repairs = learn_repairs(pages, history, selectors, thresholds)
    written_days = lake.raw.write(
        extract_units_with_repairs(pages, repairs, selectors), days, gather=False
    )
    lake.field_repairs.replace(
        create_local_df(lake.spark, repairs, lake.field_repairs.layout), days
    )
    for repair in repairs:
        outcome = "is repaired" if repair.is_repaired else "stays lost"
        log.info("%s: %s %s", repair.snapshot_date, repair.field_name, outcome)
    return written_days
