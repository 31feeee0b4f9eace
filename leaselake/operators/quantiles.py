"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    percentile,
)

from leaselake.operators.keyed import null_safe_join, find_oversized_groups

# Buckets are about 3% wide, so a group has at most a few thousand of them.
_BUCKETS_PER_LOG_UNIT = 32


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    percentiles: dict[str, int],
    max_rows_per_task: int = 50_000,
) -> DataFrame:
    """Return each group's non-null count (`n_rows`) and one column per entry in `percentiles`.

    Percentile p is at zero-based position p% of (n_rows - 1) in the ascending values, linearly
    interpolated between the two adjacent values.

    Spark's `percentile` holds a group's distinct values in one task's memory, so it is used only for
    groups of up to `max_rows_per_task` rows. Larger groups are bucketed by value.
    """
    df = df.select(*group_cols, value.cast("double").alias("value")).filter(
        isnotnull("value")
    )
    oversized_df = find_oversized_groups(df, group_cols, max_rows_per_task)
    if oversized_df is None:
        return _percentiles_in_memory(df, group_cols, percentiles)
    small_groups_df = _percentiles_in_memory(
        null_safe_join(df, oversized_df, group_cols, "left_anti"),
        group_cols,
        percentiles,
    )
    return small_groups_df.union(
        _percentiles_by_buckets(
            null_safe_join(df, oversized_df, group_cols, "left_semi"),
            group_cols,
            percentiles,
        )
    )


def _percentiles_in_memory(
    df: DataFrame, group_cols: Sequence[str], percentiles: dict[str, int]
) -> DataFrame:
    percentile_values = percentile(
        "value", [percent / 100 for percent in percentiles.values()]
    )
    percentile_cols = (
        percentile_values[i].alias(name) for i, name in enumerate(percentiles)
    )
    return df.groupBy(*group_cols).agg(count("*").alias("n_rows"), *percentile_cols)


def _percentiles_by_buckets(
    df: DataFrame, group_cols: Sequence[str], percentiles: dict[str, int]
) -> DataFrame:
    """Count rows per bucket, then sort distinct values only in buckets containing a target rank."""
    counts_df = (
        df.groupBy(*group_cols, "value")
        .agg(count("*").alias("n"))
        .withColumn("band", floor(asinh("value") * _BUCKETS_PER_LOG_UNIT))
    )
    # Positions are in hundredths of a rank so that they stay integers.
    positions = {
        name: (col("n_rows") - 1) * percent for name, percent in percentiles.items()
    }
    n, n_before = col("n"), col("n_before")

    def interpolation_weight(position):
        """Return the weight at `position`, in hundredths, of the `n` ranks after `n_before`."""
        distance = greatest(
            n_before * 100 - position, position - (n_before + n - 1) * 100, lit(0)
        )
        return greatest(100 - distance, lit(0))

    group_window = Window.partitionBy(*group_cols)
    target_buckets_df = (
        counts_df.groupBy(*group_cols, "band")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "n_before": F.sum("n").over(group_window.orderBy("band")) - n,
                "n_rows": F.sum("n").over(group_window),
            }
        )
        .filter(sum(map(interpolation_weight, positions.values())) > 0)
        .drop("n")
    )
    bucket_window = Window.partitionBy(*group_cols, "band").orderBy("value")
    ranked_df = null_safe_join(counts_df, target_buckets_df, [*group_cols, "band"])
    ranked_df = ranked_df.withColumn(
        "n_before", n_before + F.sum("n").over(bucket_window) - n
    )
    weighted_sums = {
        name: F.sum(col("value") * interpolation_weight(position))
        for name, position in positions.items()
    }
    return ranked_df.groupBy(*group_cols, "n_rows").agg(
        *((weighted_sums[name] / 100).alias(name) for name in weighted_sums)
    )
