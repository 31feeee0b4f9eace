"""Command-line interface for running jobs from a scheduler."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leaselake.operators import listings, rankings
from leaselake.plans.clean import clean_days, read_folder
from leaselake.plans.daily import run_days
from leaselake.plans.load import load_from_lake, build_load_report, bootstrap_lake
from leaselake.plans.merge import (
    MergeLog,
    get_batch_numbers,
    merge_batch,
    open_state_table,
)
from leaselake.plans.publish import publish_day
from leaselake.plans.recover import recover_days
from leaselake.plans.replay import replay_days
from leaselake.queries.index import all_queries
from leaselake.schema import PAGE_POSITION_SCHEMA
from leaselake.session import build_session
from leaselake.sources.catalog import ServingCatalog
from leaselake.sources.jdbc import ServingDatabase
from leaselake.sources.json_export import export_json
from leaselake.sources.lake import Lake
from leaselake.sources.tables import (
    BYTES_PER_BATCH,
    read_history,
    read_table,
    read_for_parsing,
    stream_table,
)
from leaselake.streaming.pages import FetchHealth, PageExtraction
from leaselake.streaming.searches import SearchDemand
from leaselake.streaming.snapshots import (
    ChangeTracking,
    RankingUpkeep,
    RawFileIngest,
    RowCleaning,
)
from leaselake.streaming.updates import PriceDropAlerts, StateUpsert

# Exit code returned when none of the days had rows, so the scheduler can skip downstream tasks.
EXIT_SKIPPED = 99

_CONSUMERS = {
    "page-extraction": (PageExtraction, "listing_pages"),
    "fetch-health": (FetchHealth, "listing_pages"),
    "raw-file-ingest": (RawFileIngest, "raw_files"),
    "row-cleaning": (RowCleaning, "raw_units"),
    "change-tracking": (ChangeTracking, "cleaned_units"),
    "ranking-upkeep": (RankingUpkeep, "unit_history"),
    "state-upsert": (StateUpsert, "unit_updates"),
    "price-drops": (PriceDropAlerts, "unit_updates"),
    "search-demand": (SearchDemand, "search_requests"),
}

# Each subcommand is a function below; its CLI options are derived from the function's parameters.
_OPTIONS = {
    "inputs": {"help": "folder of the input tables"},
    "root": {"help": "folder of the tables that the job keeps"},
    "days": {
        "help": "yyyyMMdd or yyyy-MM-dd",
        "nargs": "+",
        "type": date.fromisoformat,
    },
    "raw_folder": {"help": "folder that holds CSV files under raw/<yyyyMMdd>/"},
    "output": {"help": "folder to write to"},
    "database": {"help": "the database's name in the catalog"},
    "reset": {"help": "drop and recreate the tables", "action": "store_true"},
    "url": {
        "help": "JDBC url; the login comes from LEASELAKE_DB_USER and LEASELAKE_DB_PASSWORD"
    },
    "name": {
        "help": "see the `list` command",
        "choices": all_queries(),
        "metavar": "QUERY",
    },
    "consumer": {"choices": _CONSUMERS},
    "every": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "batch_bytes": {
        "help": "how many bytes of input files one batch may take",
        "type": int,
    },
    "beds": {"help": "such as 2 or 5+"},
    "baths": {"help": "such as 1 or 3+"},
    "min_rent": {"type": int},
    "max_rent": {"type": int},
    "sort": {
        "help": "column:asc or column:desc; the last one decides first",
        "nargs": "+",
    },
}


def _report_daily_results(daily_results: DataFrame, has_output) -> int:
    report = daily_results.toPandas().sort_values("snapshot_date")
    print(report.to_string(index=False))
    return 0 if has_output(report) else EXIT_SKIPPED


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _read_raw_input(
    lake: Lake, days, inputs, raw_folder
) -> tuple[DataFrame, list[str]]:
    """Return raw rows from the source selected by the options, along with their sort columns."""
    if raw_folder:
        return read_folder(raw_folder, lake, days), ["row_id"]
    if inputs:
        return read_for_parsing(lake.spark, inputs, "raw_units"), ["row_id"]
    return lake.raw_text.read(days), [*PAGE_POSITION_SCHEMA]


def daily(spark, inputs, root, days):
    """Run the daily job on stored search and listing pages."""
    pages = (
        read_for_parsing(spark, inputs, name)
        for name in ("search_pages", "listing_pages")
    )
    return _report_daily_results(
        run_days(*pages, Lake(spark, root), days), lambda report: report.n_raw.any()
    )


def clean(spark, root, days, inputs=None, raw_folder=None):
    """Clean the given days from the lake's raw layer, the raw_units input or a raw folder."""
    lake = Lake(spark, root)
    raw, order = _read_raw_input(lake, days, inputs, raw_folder)
    return 0 if clean_days(raw, lake, days, order=order).written else EXIT_SKIPPED


def load(spark, root, days):
    """Load cleaned days into the change sets, the history and the rankings."""
    lake = Lake(spark, root)
    calendar = load_from_lake(lake, days)
    return _report_daily_results(
        build_load_report(lake, sorted(set(days) & set(calendar.days)), calendar), len
    )


def replay(spark, root, days, inputs=None, raw_folder=None):
    """Reprocess (clean and load) days from the lake's raw layer, raw_units or a raw folder."""
    lake = Lake(spark, root)
    raw, order = _read_raw_input(lake, days, inputs, raw_folder)
    return _report_daily_results(
        replay_days(raw, lake, days, order),
        lambda report: "replayed" in set(report.outcome),
    )


def recover(spark, inputs, root, days):
    """Ingest redesigned_pages into the raw layer, using the lake's history to locate fields."""
    lake = Lake(spark, root)
    pages = read_for_parsing(spark, inputs, "redesigned_pages")
    written = recover_days(pages, lake.history.read(), lake, days)
    return _report_daily_results(lake.field_repairs.read(days), lambda _: written)


def adopt(spark, inputs, root):
    """Bootstrap a lake from the cleaned_units and unit_history input tables."""
    cleaned = read_table(spark, inputs, "cleaned_units")
    bootstrap_lake(Lake(spark, root), cleaned, read_history(spark, inputs))


def merge(spark, inputs, root):
    """Classify new unit_updates and merge them into the state table, seeded from unit_state."""
    state, updates = (
        read_table(spark, inputs, name) for name in ("unit_state", "unit_updates")
    )
    table = open_state_table(state, root)
    log = MergeLog(spark, root)
    for batch_no in get_batch_numbers(updates):
        counts = merge_batch(
            table, updates.where(updates.batch_no == batch_no), batch_no, log
        )
        print(counts or f"batch {batch_no} is merged already")


def init(spark, database, root, reset=False):
    """Set up the serving tables in the catalog and register the lake's daily partitions."""
    catalog = ServingCatalog(spark, database, root)
    catalog.set_up(reset)
    print(f"{database} shows the lake at {catalog.root()}")


def publish(spark, root, url):
    """Publish the lake's latest snapshot and its rankings to a relational database."""
    credentials = {
        key: os.environ.get(f"LEASELAKE_DB_{key.upper()}")
        for key in ("user", "password")
    }
    database = ServingDatabase(
        spark, url, {key: value for key, value in credentials.items() if value}
    )
    publish_day(Lake(spark, root).latest_listings(), database, root)


def export(spark, root, output):
    """Export the lake's latest snapshot as JSON lines."""
    export_json(Lake(spark, root).latest_listings(), output)


def top(spark, root):
    """Show the top-rated companies and the cheapest neighborhoods in the latest snapshot."""
    ratings, prices = Lake(spark, root).latest_rankings()
    for panel in (
        rankings.management_panel(ratings),
        rankings.neighborhood_panel(prices),
    ):
        panel.orderBy("place").show(truncate=False)


def search(
    spark,
    root,
    beds=None,
    baths=None,
    min_rent=None,
    max_rent=None,
    sort=None,
    output=None,
):
    """Filter and sort the latest snapshot; write the result as Parquet, or show its first rows."""
    latest = Lake(spark, root).latest_listings()
    matches = listings.filter_listings(latest, beds, baths, min_rent, max_rent)
    _write_or_show(
        listings.listing_table(
            matches, [tuple(spec.split(":")) for spec in sort or ()]
        ),
        output,
    )


def stream(spark, consumer, inputs, root, every=None, batch_bytes=None):
    """Run a streaming job from its checkpoint, either until it catches up or continuously."""
    job_class, source = _CONSUMERS[consumer]
    initial_state = (
        [read_table(spark, inputs, "unit_state")] if source == "unit_updates" else []
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    stream_df = stream_table(
        spark, inputs, source, bytes_per_batch=batch_bytes or BYTES_PER_BATCH
    )
    job_class(spark, root, *initial_state).start(
        stream_df, **trigger
    ).awaitTermination()


def query(spark, name, inputs, output=None):
    """Run a predefined query; write its result as Parquet, or show its first rows."""
    _write_or_show(all_queries()[name](spark, inputs), output)


_COMMANDS = (
    daily,
    replay,
    recover,
    clean,
    load,
    adopt,
    merge,
    stream,
    init,
    publish,
    export,
    top,
    search,
    query,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leaselake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        job=None
    )
    for job in _COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + name.replace("_", "-"), required=is_required, **_OPTIONS[name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    if job is None:
        for name, query_fn in all_queries().items():
            print(f"{name:30}{query_fn.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("leaselake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"leaselake {job.__name__}"
    )
    return job(spark, **options) or 0
