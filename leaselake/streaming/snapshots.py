"""Streaming jobs that build the daily layers from files and rows arriving in any order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from leaselake.operators import rankings, raw_files
from leaselake.operators.calendar import Calendar
from leaselake.operators.changes import get_changed_rows
from leaselake.operators.cleaning import convert_fields
from leaselake.operators.keyed import top_k_per_key
from leaselake.plans.clean import clean_days
from leaselake.plans.load import get_load_counts, load_from_lake, clear_days
from leaselake.plans.reports import build_daily_report, count_rows_per_day
from leaselake.schema import (
    CLEANED_SCHEMA,
    FILE_POSITION_SCHEMA,
    HISTORY_SCHEMA,
    RAW_SCHEMA,
    SNAPSHOT_SCHEMA,
)
from leaselake.sources.lake import Lake
from leaselake.sources.partitioned import PartitionedTable
from leaselake.streaming.base import MicroBatchStore, StreamJob
from leaselake.workspace import run_concurrently


class RawFileIngest(StreamJob):
    """Ingests uploaded raw CSV files into the cleaned, changes, history and ranking tables.

    Each upload is parsed once. Its day is then rebuilt from the active files, so a late or
    repeated upload corrects both that day and the next day's changes. Empty or already
    superseded uploads do not trigger a rebuild.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.lake = Lake(spark, root)
        upload_schema = {
            "file_id": "bigint",
            "file_path": "string",
            "snapshot_date": "date",
        }
        self.uploads = MicroBatchStore(
            spark, f"{root}/uploads", upload_schema | {"skip_reason": "string"}
        )
        self.records = MicroBatchStore(
            spark, f"{root}/records", self.lake.malformed.layout | RAW_SCHEMA
        )

    def process(self, batch_df, batch_id):
        manifest_df = raw_files.build_manifest(batch_df).filter(
            isnotnull("snapshot_date")
        )
        _, days = run_concurrently(
            self.spark,
            lambda: self.uploads.add(manifest_df, batch_id),
            lambda: self.records.add(raw_files.parse_file_records(batch_df), batch_id),
        )
        previously_active_df = raw_files.get_active_files(
            self.uploads.read(days, before_batch=batch_id)
        )
        newly_active_df = self._counting_files(days).subtract(previously_active_df)
        if days := Calendar.of(newly_active_df, "snapshot_date").days:
            self._rebuild(days)

    def _rebuild(self, days: list[date]) -> None:
        records_df = self._counting_records(days)
        raw_df = raw_files.get_well_formed_rows(records_df)
        _, clean_result = run_concurrently(
            self.spark,
            lambda: self.lake.malformed.replace(raw_files.malformed(records_df), days),
            lambda: clean_days(
                raw_df, self.lake, days, order=list(FILE_POSITION_SCHEMA)
            ),
        )
        clear_days(self.lake, clean_result.skipped)
        load_from_lake(self.lake, days)

    def result(self) -> DataFrame:
        """Return the previous date, file count and per-layer row counts for each stored day."""
        calendar = Calendar(self.lake.cleaned.partitions())
        days = calendar.days

        def count_per_day(df: DataFrame, count_col: str) -> DataFrame:
            return df.groupBy("snapshot_date").agg(count("*").alias(count_col))

        return build_daily_report(
            calendar.table(self.spark, "snapshot_date").select(
                "snapshot_date", "prev_date"
            ),
            count_per_day(self._counting_files(days), "n_files"),
            count_per_day(
                raw_files.get_well_formed_rows(self._counting_records(days)), "n_raw"
            ),
            count_rows_per_day(self.lake.cleaned, days, "n_cleaned"),
            *get_load_counts(self.lake, days),
        ).fillna(0)

    def _counting_files(self, days: list[date]) -> DataFrame:
        return raw_files.get_active_files(self.uploads.read(days))

    def _counting_records(self, days: list[date]) -> DataFrame:
        return raw_files.filter_by_files(
            self.records.read(days), self._counting_files(days)
        )


class RowCleaning(StreamJob):
    """Converts raw rows to typed rows and deduplicates per day, however late duplicates arrive."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.layout = {"snapshot_date": "date"} | CLEANED_SCHEMA
        self.cleaned = MicroBatchStore(spark, f"{root}/cleaned", self.layout)

    def process(self, batch_df, batch_id):
        existing_df = self.cleaned.read(
            Calendar.of(batch_df, "snapshot_date").days, before_batch=batch_id
        )
        self.cleaned.add(
            convert_fields(batch_df).select(*self.layout).subtract(existing_df),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.cleaned.read()


class ChangeTracking(StreamJob):
    """Maintains the table of new and updated rows as snapshots arrive across micro-batches."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.cleaned = MicroBatchStore(spark, f"{root}/cleaned", SNAPSHOT_SCHEMA)
        changes_schema = {
            "row_id": "bigint",
            "snapshot_date": "date",
            "prev_date": "date",
        }
        changes_schema |= dict.fromkeys(["id", "unit_no", "change_type"], "string")
        self.changes = PartitionedTable(spark, f"{root}/changes", changes_schema)

    def process(self, batch_df, batch_id):
        batch_days = self.cleaned.add(batch_df, batch_id)
        calendar = Calendar(self.cleaned.table.partitions())
        affected_days = calendar.and_following(batch_days)
        snapshots_df = self.cleaned.read(calendar.and_previous(affected_days))
        self.changes.replace(
            get_changed_rows(snapshots_df, calendar, affected_days), affected_days
        )

    def result(self) -> DataFrame:
        return self.changes.read()


class RankingUpkeep(StreamJob):
    """Incrementally refreshes the management and neighborhood rankings as history rows load.

    Each batch is pre-aggregated into rated properties and per-neighborhood sums. Rankings for the
    affected days are then recomputed from those aggregates, without rescanning unit rows.
    """

    def __init__(self, spark: SparkSession, root: str, k: int = 5):
        super().__init__(spark, root)
        self.k = k
        self.lake = Lake(spark, root)
        rating_cols = ("ingested_at", "name", "management", "rating", "num_ratings")
        self.rated = MicroBatchStore(
            spark,
            f"{root}/rated",
            {c: HISTORY_SCHEMA[c] for c in rating_cols},
            "ingested_at",
        )
        sums_schema = {"ingested_at": "date", "neighborhood": "string"}
        sums_schema |= {"ratio_sum": "decimal(26,6)", "unit_count": "bigint"}
        self.sums = MicroBatchStore(
            spark, f"{root}/neighborhood_sums", sums_schema, "ingested_at"
        )

    def process(self, batch_df, batch_id):
        def refresh_management_ranking() -> None:
            days = self.rated.add(rankings.rated_properties(batch_df), batch_id)
            self.lake.top_management.write(
                rankings.management_ratings(self.rated.read(days))
            )

        def refresh_neighborhood_ranking() -> None:
            days = self.sums.add(rankings.neighborhood_sums(batch_df), batch_id)
            self.lake.top_neighborhood.write(
                rankings.prices_from_sums(self.sums.read(days))
            )

        run_concurrently(
            self.spark, refresh_management_ranking, refresh_neighborhood_ranking
        )

    def result(self) -> DataFrame:
        """Return the top `k` entries of both rankings for each day."""
        lake = self.lake
        key_cols = ["ingested_at", "ranking"]
        entries_df = rankings.ranking_entries(
            lake.top_management.read(), lake.top_neighborhood.read()
        )
        top_k_df = top_k_per_key(entries_df, key_cols, rankings.entry_order(), self.k)
        return top_k_df.select(*key_cols, "place", "entry_name", "score", "n_counted")
