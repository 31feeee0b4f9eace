"""Per-day run reports, computed from the data a job actually wrote."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from leaselake.operators.sets import union_by_name
from leaselake.sources.partitioned import PartitionedTable


def count_rows_per_day(
    table: PartitionedTable, days: Sequence[date], count_column: str
) -> DataFrame:
    """Count the table's rows for each of the given days, omitting days with no rows."""
    snapshot_date = col(table.partition_by[0]).alias("snapshot_date")
    return table.read(days).groupBy(snapshot_date).agg(count("*").alias(count_column))


def build_daily_report(*metric_dfs: DataFrame) -> DataFrame:
    """Combine metric DataFrames into one row per `snapshot_date`.

    Each input must have at most one row per day. Its columns are null for days it doesn't cover.
    """
    metrics = union_by_name(*metric_dfs)
    columns = metrics.drop("snapshot_date").columns
    return metrics.groupBy("snapshot_date").agg(
        *(F.max(column).alias(column) for column in columns)
    )
