"""Rebuild all tables downstream of the raw layer for selected days, without re-scraping."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from leaselake.functions.conversion import format_compact_date, parse_compact_date
from leaselake.functions.display import run_subject
from leaselake.operators.changes import count_changes
from leaselake.plans.clean import clean_days
from leaselake.plans.load import load_from_lake
from leaselake.plans.reports import build_daily_report, count_rows_per_day
from leaselake.sources.lake import Lake
from leaselake.workspace import create_local_df, write_and_reload

log = logging.getLogger(__name__)


def replay_days(
    raw: DataFrame, lake: Lake, days: Sequence[date], order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Rerun the clean and load steps for the given days and report each day's outcome.

    `raw` is not modified. A day is 'replayed', or 'skipped' if it has no raw rows. The next stored
    day after a replayed one is 'refreshed', meaning its change sets are recomputed.
    """
    replayed_days, skipped_days = clean_days(raw, lake, days, order=order)
    calendar = load_from_lake(lake, replayed_days)
    compared_days = calendar.and_following(replayed_days)

    outcomes = {day: ("skipped", None) for day in skipped_days}
    for day in compared_days:
        outcomes[day] = (
            "replayed" if day in replayed_days else "refreshed",
            calendar.before(day),
        )
    schema = {"snapshot_date": "date", "outcome": "string", "prev_date": "date"}
    report = build_daily_report(
        create_local_df(
            lake.spark, [(day, *outcome) for day, outcome in outcomes.items()], schema
        ),
        count_rows_per_day(lake.cleaned, compared_days, "n_cleaned"),
        count_changes(lake.changes.read(compared_days)),
        count_rows_per_day(lake.history, replayed_days, "n_loaded"),
    ).fillna(0)

    is_compared = col("outcome") != "skipped"
    is_replayed = col("outcome") == "replayed"
    return report.withColumns(
        {
            **{
                name: when(is_compared, col(name))
                for name in ("n_cleaned", "n_new", "n_updated")
            },
            "n_loaded": when(is_replayed, col("n_loaded")),
            "subject": when(
                is_replayed,
                run_subject(is_replayed, format_compact_date("snapshot_date")),
            ),
        }
    )


def replay_requests(run_requests: DataFrame, raw: DataFrame, lake: Lake) -> DataFrame:
    """Replay every day specified by a replay request.

    Requests without a valid date are written to the lake's `malformed_requests` table.
    """
    requests = run_requests.filter(col("run_mode") == "replay")
    requested_day = parse_compact_date("date_str")
    write_and_reload(
        requests.filter(requested_day.isNull()), f"{lake.root}/malformed_requests"
    )
    counts_by_day = dict(requests.groupBy(requested_day).count().collect())
    if n_malformed := counts_by_day.pop(None, 0):
        log.warning("%d replay requests name no real day", n_malformed)
    return replay_days(raw, lake, sorted(counts_by_day))
