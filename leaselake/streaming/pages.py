"""Streaming jobs that process fetched property pages."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit, window

from leaselake.operators.crawl_audit import classify_fetches
from leaselake.operators.extraction import extract_units
from leaselake.operators.selectors import DEFAULT_SELECTORS, Selectors
from leaselake.sources.lake import Lake
from leaselake.sources.versioned import VersionedTable
from leaselake.streaming.base import StreamJob
from leaselake.workspace import clone_session, create_local_df

_STATE_STORE_PARTITIONS = 8


class PageExtraction(StreamJob):
    """Appends each page's units to the raw layer exactly once, using the file sink's commit log."""

    def __init__(
        self, spark: SparkSession, root: str, selectors: Selectors = DEFAULT_SELECTORS
    ):
        super().__init__(spark, root)
        self.selectors = selectors
        self.raw = Lake(spark, root).raw

    def writer(self, stream_df):
        return self.raw.stream_writer(extract_units(stream_df, self.selectors))

    def result(self) -> DataFrame:
        """Return the unit count, priced unit count and rent range for each page with units."""
        return (
            self.raw.read_streamed()
            .groupBy("fetch_id", "snapshot_date", "id")
            .agg(
                count("*").alias("n_units"),
                count("unit_price").alias("n_priced"),
                F.min("unit_price").alias("min_price"),
                F.max("unit_price").alias("max_price"),
            )
        )


class FetchHealth(StreamJob):
    """Counts blank and refused fetches in 10-minute tumbling windows to detect a blocked crawl.

    State is one row per window (144 per day regardless of volume), so Spark's state store retains
    all of it and late fetches still update the correct window.
    """

    def __init__(
        self, spark: SparkSession, root: str, selectors: Selectors = DEFAULT_SELECTORS
    ):
        super().__init__(spark, root)
        self.selectors = selectors
        metrics_schema = dict.fromkeys(
            ["n_fetches", "n_blank", "n_nameless", "total_chars"], "bigint"
        )
        empty_df = create_local_df(
            spark, [], {"window_start": "timestamp"} | metrics_schema
        )
        self.windows = VersionedTable(f"{root}/fetch_health", empty_df)

    def writer(self, stream_df):
        with_length_df = stream_df.withColumn(
            "n_chars", coalesce(length("html"), lit(0))
        )
        windowed_df = (
            classify_fetches(with_length_df, ["fetched_at", "n_chars"], self.selectors)
            .groupBy(window("fetched_at", "10 minutes"))
            .agg(
                count("*").alias("n_fetches"),
                count_if("is_blank").alias("n_blank"),
                count_if(~col("is_blank") & ~col("is_usable")).alias("n_nameless"),
                F.sum("n_chars").alias("total_chars"),
            )
            .withColumn("window_start", col("window.start"))
        )
        return super().writer(windowed_df).outputMode("complete")

    def start(self, stream_df, **trigger_options):
        # A query opens one state store per shuffle partition, using the session's value at startup.
        cloned_df = _clone_stream_with_conf(
            stream_df, {"spark.sql.shuffle.partitions": str(_STATE_STORE_PARTITIONS)}
        )
        return super().start(cloned_df, **trigger_options)

    def process(self, batch_df, batch_id):
        self.windows.commit(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


def _clone_stream_with_conf(
    stream_df: DataFrame, conf_overrides: dict[str, str]
) -> DataFrame:
    """Return the stream bound to a clone of its session with `conf_overrides` applied."""
    spark = stream_df.sparkSession
    cloned_session = clone_session(spark, conf_overrides)
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
