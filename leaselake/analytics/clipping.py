"""Sigma-clipped neighborhood rent per square foot, to exclude mistyped rents and areas.

Ratios more than three standard deviations from their group's mean are removed iteratively until
none remain. Groups within the size limit are collected into an array and clipped in a single task.
Larger groups are never collected: they are clipped by repeated distributed aggregation.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
)

from leaselake.functions.rents import price_per_sqft
from leaselake.operators.keyed import null_safe_join, find_oversized_groups
from leaselake.operators.rankings import priced_rows
from leaselake.operators.sets import union_by_name
from leaselake.workspace import materialize

GROUP_KEYS = ["ingested_at", "neighborhood"]
CLIP_STDDEVS = 3
# Prevents floating-point error from clipping a group of identical ratios.
CLIP_TOLERANCE = 1e-6


def compute_sigma_clipped_prices(
    history: DataFrame, max_rows_in_task: int = 50_000
) -> DataFrame:
    """Return total and retained rows, iteration count and clipped mean per day and neighborhood."""
    ratios = priced_rows(history).select(*GROUP_KEYS, price_per_sqft().alias("ratio"))
    oversized = find_oversized_groups(ratios, GROUP_KEYS, max_rows_in_task)
    if oversized is None:
        return _clip_groups_locally(ratios)
    return union_by_name(
        _clip_groups_locally(
            null_safe_join(ratios, oversized, GROUP_KEYS, "left_anti")
        ),
        *_clip_groups_distributed(
            null_safe_join(ratios, oversized, GROUP_KEYS, "left_semi"), oversized
        ),
    )


def _clip_groups_locally(ratios: DataFrame) -> DataFrame:
    @arrow_udf(
        "n_rows bigint, n_kept bigint, n_rounds int, clipped_price_per_sqft double"
    )
    def sigma_clip(groups: pa.Array) -> pa.Array:
        sizes = groups.value_lengths().to_numpy().astype("int64")
        values = groups.flatten().to_numpy()
        group_ids = np.repeat(np.arange(len(groups)), sizes)
        n_kept = sizes.copy()
        n_rounds = np.zeros(len(groups), "int32")
        means = np.zeros(len(groups))
        while len(values):
            is_active = np.bincount(group_ids, minlength=len(groups)) > 0
            means = np.where(
                is_active, np.bincount(group_ids, values, len(groups)) / n_kept, means
            )
            deviations = np.abs(values - means[group_ids])
            stddevs = np.sqrt(
                np.bincount(group_ids, deviations**2, len(groups)) / n_kept
            )
            is_outlier = deviations > CLIP_TOLERANCE + CLIP_STDDEVS * stddevs[group_ids]
            n_removed = np.bincount(group_ids[is_outlier], minlength=len(groups))
            n_kept -= n_removed
            n_rounds += n_removed > 0
            next_round_mask = ~is_outlier & (n_removed > 0)[group_ids]
            values = values[next_round_mask]
            group_ids = group_ids[next_round_mask]
        field_names = ["n_rows", "n_kept", "n_rounds", "clipped_price_per_sqft"]
        return pa.StructArray.from_arrays([sizes, n_kept, n_rounds, means], field_names)

    collected = ratios.groupBy(*GROUP_KEYS).agg(collect_list("ratio").alias("ratios"))
    return collected.withColumn("clipped", sigma_clip("ratios")).select(
        *GROUP_KEYS, "clipped.*"
    )


def _clip_groups_distributed(ratios: DataFrame, groups: DataFrame):
    """Yield the groups that converge in each iteration, tracking only each group's ratio bounds."""
    ratios = materialize(ratios, "ratios")
    ratio, mean = col("ratio"), avg("ratio")
    max_deviation = CLIP_TOLERANCE + CLIP_STDDEVS * stddev_pop("ratio")
    bounds = groups.withColumns({"low": lit(-math.inf), "high": lit(math.inf)})
    n_rounds = 0
    while not bounds.isEmpty():
        inliers = null_safe_join(ratios, bounds, GROUP_KEYS).filter(
            ratio.between(col("low"), col("high"))
        )
        summary = inliers.groupBy(*GROUP_KEYS, "n_rows").agg(
            count("*").alias("n_kept"),
            lit(n_rounds).alias("n_rounds"),
            mean.alias("clipped_price_per_sqft"),
            greatest(F.min(ratio), mean - max_deviation).alias("low"),
            least(F.max(ratio), mean + max_deviation).alias("high"),
            (
                (F.min(ratio) >= mean - max_deviation)
                & (F.max(ratio) <= mean + max_deviation)
            ).alias("is_settled"),
        )
        summary = materialize(summary, "clipping")
        yield summary.filter("is_settled").drop("low", "high", "is_settled")
        bounds = summary.filter(~col("is_settled")).select(
            *GROUP_KEYS, "n_rows", "low", "high"
        )
        n_rounds += 1
