"""Anomaly scores for flagging listings that may be scraping errors or bait offers."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from leaselake.functions.rents import price_per_sqft
from leaselake.operators.keyed import null_safe_join
from leaselake.schema import UNIT_KEY
from leaselake.workspace import materialize

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


class AnomalyCheck(NamedTuple):
    """A metric compared within a peer group. `least_spread` floors its standard deviation."""

    name: str
    measure: Column
    least_spread: float


def _build_checks_by_peer_group() -> dict[tuple[str, ...], list[AnomalyCheck]]:
    def safe_log(value: Column, floor: float) -> Column:
        # Zero is an extreme outlier, so clamp it rather than let log(0) return null.
        return log(when(value < floor, floor).otherwise(value))

    return {
        ("city", "neighborhood"): [
            AnomalyCheck(
                "rent per square foot", safe_log(price_per_sqft(), 0.001), 0.15
            ),
        ],
        ("city", "unit_beds"): [
            AnomalyCheck("rent for its bedrooms", safe_log(col("unit_price"), 1), 0.2),
            AnomalyCheck("area for its bedrooms", safe_log(col("unit_sqft"), 1), 0.15),
            AnomalyCheck(
                "bathrooms for its bedrooms", col("unit_baths").cast("double"), 0.6
            ),
            AnomalyCheck(
                "units per story", safe_log(try_divide("units", "stories"), 0.01), 1.0
            ),
        ],
    }


def score_listings(history: DataFrame, review_threshold: float = 4.0) -> DataFrame:
    """Score each row by its largest absolute robust z-score relative to its peer groups.

    `finding` names that metric and its direction. Medians and quartiles are used because they are
    robust to the outliers being detected.
    """
    listings_df, check_results = history, []
    for group_cols, checks in _build_checks_by_peer_group().items():
        quartiles_df = history.groupBy(*group_cols).agg(
            *(
                percentile_approx(c.measure, [0.25, 0.5, 0.75], 1000).alias(c.name)
                for c in checks
            )
        )
        listings_df = null_safe_join(
            listings_df, materialize(quartiles_df, "peers"), group_cols
        )
        check_results += map(_score_check, checks)
    return (
        listings_df.withColumn("worst", greatest(*check_results))
        .select(
            "unit_id", "ingested_at", *UNIT_KEY, "unit_price", "unit_sqft", "worst.*"
        )
        .withColumn("needs_review", col("anomaly_score") > review_threshold)
    )


def _score_check(check: AnomalyCheck) -> Column:
    quartiles = col(check.name)
    robust_stddev = greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, lit(check.least_spread)
    )
    z_score = (check.measure - quartiles[1]) / robust_stddev
    finding = when(z_score > 0, f"high {check.name}").when(
        z_score < 0, f"low {check.name}"
    )
    score = coalesce(F.abs(z_score), lit(0.0))
    return struct(score.alias("anomaly_score"), finding.alias("finding"))
