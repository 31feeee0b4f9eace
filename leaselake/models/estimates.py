"""Out-of-fold estimates of fair rent and floor area, which exclude each unit's own value."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    regexp_replace,
    when,
)

from leaselake.analytics.timelines import get_latest_records
from leaselake.models.held_out import (
    clip_feature,
    fit_out_of_fold,
    assign_fold,
    shrunk_mean,
    replicate_per_model,
)
from leaselake.operators.keyed import null_safe_join
from leaselake.schema import UNIT_KEY
from leaselake.workspace import checkpoint, materialize

# Targets are log ratios to these baselines, which are also the estimates without training data.
TYPICAL_RENT = 1500
TYPICAL_SQFT = 900

# Values off by more than a factor of four are treated as data entry errors.
_MAX_LOG_ERROR = math.log(4)
# Prior weight, in properties, when shrinking a location's effect toward its parent level.
_LOCATION_PRIOR_WEIGHT = 0.3


def _room_features() -> dict[str, Column]:
    return {
        "x_beds": clip_feature(col("unit_beds") - 2, 6),
        "x_baths": clip_feature(col("unit_baths") - 1.5, 5),
    }


def estimate_rents(history: DataFrame) -> DataFrame:
    """Estimate rent from size, building, city and neighborhood for each unit with a floor area.

    Folds are grouped by property, so rents from a unit's own property never leak into its estimate.
    Properties are weighted equally, regardless of how many units they list.
    """
    attribute_cols = (
        "city",
        "neighborhood",
        "built",
        "stories",
        "rating",
        "unit_beds",
        "unit_baths",
    )
    features = _room_features() | {
        "x_area": clip_feature(log(col("unit_sqft") / TYPICAL_SQFT), 3),
        "x_built": clip_feature((col("built") - 2000.0) / 25, 5),
        "x_stories": clip_feature(log(col("stories") / 4), 3),
        "x_rating": clip_feature(col("rating") - 4, 3),
    }
    units_df = get_latest_records(
        history, *attribute_cols, "unit_sqft", "unit_price"
    ).withColumns(
        {
            **features,
            "neighborhood": lower(
                regexp_replace("neighborhood", r"[^\p{L}\p{N}]+", "")
            ),
            "fold": assign_fold("id"),
            "target": log(col("unit_price").cast("double") / TYPICAL_RENT),
        }
    )
    units_df = materialize(units_df.filter(col("unit_sqft") > 0), "units")
    weights_df = units_df.groupBy("id").agg((1 / count("*")).alias("weight"))
    weighted_df = checkpoint(null_safe_join(units_df, weights_df, ["id"]))
    prediction = fit_out_of_fold(weighted_df, list(features), _MAX_LOG_ERROR)

    residual = col("target") - prediction
    neighborhood_stats_df = (
        replicate_per_model(weighted_df)
        .filter((col("model") != col("fold")) & (F.abs(residual) <= _MAX_LOG_ERROR))
        .groupBy("model", "city", "neighborhood")
        .agg(
            F.sum(col("weight") * residual).alias("near_total"),
            F.sum("weight").alias("near_weight"),
        )
    )
    city_stats_df = neighborhood_stats_df.groupBy("model", "city").agg(
        F.sum("near_total").alias("city_total"),
        F.sum("near_weight").alias("city_weight"),
    )
    scoring_df = units_df.withColumnRenamed("fold", "model")
    scoring_df = null_safe_join(scoring_df, city_stats_df, ["model", "city"], "left")
    scoring_df = null_safe_join(
        scoring_df, neighborhood_stats_df, ["model", "city", "neighborhood"], "left"
    )
    city_effect = shrunk_mean(
        col("city_total"), col("city_weight"), 0.0, _LOCATION_PRIOR_WEIGHT
    )
    location_effect = shrunk_mean(
        col("near_total"), col("near_weight"), city_effect, _LOCATION_PRIOR_WEIGHT
    )
    estimate = TYPICAL_RENT * exp(prediction + location_effect)
    return scoring_df.select(*UNIT_KEY, "unit_price", estimate.alias("estimated_rent"))


def estimate_areas(history: DataFrame) -> DataFrame:
    """Estimate each unit's floor area from its room counts and the other units in its property.

    Leave-one-out residual means are shrunk hierarchically: units with the same floor plan have the
    most influence, then units with the same bedroom count, then the whole property.
    """
    features = _room_features() | {"x_beds_squared": _room_features()["x_beds"] ** 2}
    units_df = get_latest_records(
        history, "unit_beds", "unit_baths", "unit_sqft"
    ).withColumns(
        {
            **features,
            "fold": assign_fold(*UNIT_KEY),
            "weight": lit(1.0),
            "target": log(col("unit_sqft").cast("double") / TYPICAL_SQFT),
        }
    )
    units_df = materialize(units_df, "units")
    prediction = fit_out_of_fold(units_df, list(features), _MAX_LOG_ERROR)

    # Cast to decimal so a unit's own residual can be subtracted from a sum with no rounding error.
    error = col("target") - prediction
    residual = when(F.abs(error) <= _MAX_LOG_ERROR, error.cast("decimal(8,6)"))
    plan_key = ["model", "id", "unit_beds", "unit_baths"]
    levels = {
        "property": (plan_key[:2], 0.5),
        "bedrooms": (plan_key[:3], 1.0),
        "plan": (plan_key, 0.3),
    }

    plan_stats_df = (
        replicate_per_model(units_df)
        .groupBy(*plan_key)
        .agg(F.sum(residual).alias("total"), count(residual).alias("n"))
    )
    plan_stats_df = plan_stats_df.withColumns(
        {
            f"{level}_{stat}": F.sum(stat).over(Window.partitionBy(*group_cols))
            for level, (group_cols, _) in levels.items()
            for stat in ("total", "n")
        }
    )
    effect = lit(0.0)
    for level, (_, prior_weight) in levels.items():
        peer_total = col(f"{level}_total") - coalesce("own", lit(0))
        peer_count = col(f"{level}_n") - isnotnull("own").cast("int")
        effect = shrunk_mean(
            peer_total.cast("double"), peer_count, effect, prior_weight
        )

    scoring_df = units_df.withColumnRenamed("fold", "model").withColumn("own", residual)
    return null_safe_join(scoring_df, plan_stats_df, plan_key).select(
        *UNIT_KEY,
        "unit_sqft",
        isnull("target").alias("is_missing"),
        (TYPICAL_SQFT * exp(prediction + effect)).alias("estimated_sqft"),
    )
