"""Streaming jobs that process the dashboard search log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, window

from leaselake.functions.conversion import to_utc_date
from leaselake.operators.calendar import filter_by_days
from leaselake.sources.partitioned import PartitionedTable
from leaselake.streaming.base import MicroBatchStore, StreamJob

_ONE_DAY = timedelta(days=1)


class SearchDemand(StreamJob):
    """Counts deduplicated searches per city in 24-hour windows that slide every 6 hours."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        request_schema = {
            "request_id": "bigint",
            "requested_at": "timestamp",
            "city": "string",
        }
        request_schema |= {"max_rent": "int", "day": "date"}
        self.requests = MicroBatchStore(
            spark, f"{root}/requests", request_schema, "day"
        )
        window_schema = {
            "window_start": "timestamp",
            "city": "string",
            "n_requests": "bigint",
        }
        window_schema |= {"avg_max_rent": "double", "day": "date"}
        self.windows = PartitionedTable(
            spark, f"{root}/search_demand", window_schema, ("day",)
        )

    def process(self, batch_df, batch_id):
        requests_df = batch_df.filter(isnotnull("city")).withColumn(
            "day", to_utc_date("requested_at")
        )
        affected_days = self.requests.add(requests_df, batch_id)
        # A window can span two days: the day it starts on and the next.
        start_days = {start for day in affected_days for start in (day - _ONE_DAY, day)}
        days_to_read = {
            day for start in start_days for day in (start, start + _ONE_DAY)
        }
        windowed_df = (
            self.requests.read(days_to_read)
            .distinct()
            .groupBy(window("requested_at", "24 hours", "6 hours"), "city")
            .agg(count("*").alias("n_requests"), avg("max_rent").alias("avg_max_rent"))
            .withColumns(
                {
                    "window_start": col("window.start"),
                    "day": to_utc_date("window.start"),
                }
            )
        )
        self.windows.write(filter_by_days(windowed_df, start_days, "day"))

    def result(self) -> DataFrame:
        return self.windows.read().drop("day")
