"""Skew-resistant per-key operations that stay distributed when one key holds many of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnull,
    lag,
    lead,
    lit,
    map_from_arrays,
    max_by,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType

from leaselake.workspace import materialize

_BUCKETS_PER_PARTITION = 16


def last_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_cols`, which must be unique within a key.

    Null is treated as a regular key. Each task shuffles only one row per key.
    """
    value_fields = [field for field in df.schema if field.name not in key_cols]
    if len(order_cols) == 1 and all(
        isinstance(f.dataType, (NumericType, DateType)) for f in value_fields
    ):
        # Fixed-width values allow hash aggregation, which avoids a sort.
        last_df = df.groupBy(*key_cols).agg(
            *(max_by(f.name, order_cols[0]).alias(f.name) for f in value_fields)
        )
    else:
        last_df = top_k_per_key(
            df, key_cols, [desc(column) for column in order_cols], 1, "_place"
        )
    return last_df.select(*df.columns)


def top_k_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `k` rows per key by `order_cols`, with a 1-based rank in `rank_col`.

    For `k` up to 1,000, Spark applies the limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table using null-safe equality on the join keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A plain join to an aggregate on the same key reuses that aggregate's partitioning and
    loses skew handling; a null-safe join partitions by different expressions and so keeps it.
    """
    aliases = {name: f"_lookup_{name}" for name in key_cols}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def find_oversized_groups(
    df: DataFrame, key_cols: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than `max_rows` rows and their `n_rows`, or None if none exist."""
    counts_df = df.groupBy(*key_cols).agg(count("*").alias("n_rows"))
    oversized_df = materialize(
        counts_df.filter(col("n_rows") > max_rows), "large-groups"
    )
    return None if oversized_df.isEmpty() else oversized_df


def estimate_partitions_per_key(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Estimate how many average-sized shuffle partitions each key fills. Above 1, the key is hot.

    Rows are counted per hash bucket, which reads only the key columns and shuffles very little; the
    few keys that share a hot key's bucket get the same estimate. Usually no key is hot, and the
    result is a literal that lets Spark prune the hot-key branches from the plan.
    """
    conf = df.sparkSession.conf
    num_partitions = int(
        conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
        or conf.get("spark.sql.shuffle.partitions")
    )
    bucket_bits = (num_partitions * _BUCKETS_PER_PARTITION).bit_length()
    bucket = shiftrightunsigned(xxhash64(*key_cols), 64 - bucket_bits)
    counts_df = df.select(bucket.alias("bucket")).rollup("bucket").count()
    top_counts = dict(counts_df.orderBy(desc("count")).take(num_partitions + 1))
    avg_partition_size = top_counts.pop(None, 0) / num_partitions
    hot_buckets = {
        bucket_id: math.ceil(size / avg_partition_size)
        for bucket_id, size in top_counts.items()
        if size > avg_partition_size
    }
    if not hot_buckets:
        return lit(1)
    partitions_by_bucket = map_from_arrays(
        lit(list(hot_buckets)).cast("array<bigint>"), lit(list(hot_buckets.values()))
    )
    return when(bucket.isin(list(hot_buckets)), partitions_by_bucket[bucket]).otherwise(
        1
    )


def last_row_per_day(
    df: DataFrame, key_cols: Sequence[str], day_col: str, order_col: str
) -> DataFrame:
    """Return the last row per key and day, partitioned by key and sorted by day.

    Downstream windows over a key's days need no further shuffle. Only hot-key rows are shuffled
    twice, to deduplicate them first.
    """
    is_hot = estimate_partitions_per_key(df, key_cols) > 1
    reduced_df = df.filter(~is_hot).union(
        last_row_per_key(df.filter(is_hot), [*key_cols, day_col], [order_col])
    )
    next_day = lead(day_col).over(
        Window.partitionBy(*key_cols).orderBy(day_col, order_col)
    )
    flagged_df = reduced_df.withColumn("_is_last", ~next_day.eqNullSafe(col(day_col)))
    return flagged_df.filter("_is_last").drop("_is_last")


def with_previous_day_value(
    df: DataFrame,
    key_cols: Sequence[str],
    day_col: str,
    order_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: `value_col` from the key's last row on its latest earlier day, or null.

    All rows go through one shuffle. Hot keys are salted, and their last row of each day is
    replicated to every salt.
    """
    num_salts = estimate_partitions_per_key(df, key_cols)
    salt = when(num_salts > 1, pmod(xxhash64(order_col), num_salts)).otherwise(0)
    replicas_df = last_row_per_key(
        df.filter(num_salts > 1), [*key_cols, day_col], [order_col]
    )
    replicas_df = replicas_df.select(
        "*", explode(sequence(lit(0), num_salts - 1)), lit(True)
    )
    salted_df = df.select("*", salt.alias("_salt"), lit(False).alias("_is_copy")).union(
        replicas_df
    )

    day_window = Window.partitionBy(*key_cols, "_salt").orderBy(unix_date(day_col))
    prior_days_window = day_window.rangeBetween(Window.unboundedPreceding, -1)
    result_df = salted_df.withColumn(
        output_col,
        max_by(value_col, struct(day_col, order_col)).over(prior_days_window),
    )
    return result_df.filter(~col("_is_copy")).select(*df.columns, output_col)


def with_previous_value(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: `value_col` from the key's previous row, or null for its first row."""
    is_hot = estimate_partitions_per_key(df, key_cols) > 1
    previous_value = lag(value_col).over(
        Window.partitionBy(*key_cols).orderBy(*order_cols)
    )
    unskewed_df = df.filter(~is_hot).withColumn(output_col, previous_value)
    return unskewed_df.union(
        _lag_by_range_partition(
            df.filter(is_hot), key_cols, order_cols, value_col, output_col
        )
    )


def _lag_by_range_partition(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Compute lag within range partitions; only their boundary rows are brought together per key."""
    partitioned_df = df.repartitionByRange(*key_cols, *order_cols).withColumn(
        "_slice", spark_partition_id()
    )
    partition_window = Window.partitionBy(*key_cols, "_slice").orderBy(*order_cols)
    is_partition_start = isnull(lag("_slice").over(partition_window))
    lagged_df = partitioned_df.withColumns(
        {
            output_col: lag(value_col).over(partition_window),
            "_opens_slice": is_partition_start,
            "_inner_slice": when(
                ~is_partition_start, lead("_slice").over(partition_window)
            ),
        }
    )
    boundary_window = Window.partitionBy(*key_cols, "_inner_slice").orderBy(*order_cols)
    previous_value = when(
        col("_opens_slice"), lag(value_col).over(boundary_window)
    ).otherwise(col(output_col))
    return lagged_df.select(*df.columns, previous_value.alias(output_col))
