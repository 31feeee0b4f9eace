"""Week-ahead forecasts of neighborhood median rent per square foot, with the last week held out.

The model applies exponential smoothing to log prices. A rolling-origin backtest over all earlier
days selects the decay factor and calibrates the prediction intervals.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    element_at,
    exp,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    posexplode,
    reverse,
    sequence,
    struct,
    transform,
    unix_date,
    zip_with,
)

from leaselake.functions.rents import has_rent_and_area, price_per_sqft
from leaselake.operators.calendar import get_latest_day
from leaselake.operators.keyed import last_row_per_key
from leaselake.operators.quantiles import exact_percentiles
from leaselake.workspace import checkpoint

HORIZON_DAYS = 7

# Candidate decay factors: each value's weight relative to the next. 0 is the naive forecast.
_DECAYS = (0.0, 0.2, 0.4, 0.6)
_SMOOTHING_WINDOW = 7
# The default daily log change for a neighborhood's first observation, and the cap on any change.
_TYPICAL_CHANGE = 0.02
_MAX_CHANGE = 0.25
# Keeps a constant series inside its prediction interval despite log/exp rounding error.
_EPSILON = 1e-9


def forecast_prices(history: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Return actuals, out-of-sample forecasts and prediction intervals for the last seven dates."""
    latest_day = get_latest_day(history)
    cutoff = lit(latest_day and latest_day - timedelta(days=HORIZON_DAYS)).cast("date")
    valid_df = history.filter(isnotnull("neighborhood") & has_rent_and_area())
    group_cols = ["neighborhood", "ingested_at"]
    medians_df = checkpoint(
        exact_percentiles(valid_df, group_cols, price_per_sqft(), {"price": 50}).drop(
            "n_rows"
        )
    )

    origins_df = _build_forecast_origins(
        medians_df.filter(col("ingested_at") <= cutoff)
    )
    decay_index, interval_multipliers = _backtest(origins_df, coverage)

    level = col("levels")[decay_index]
    horizon = least(datediff("forecast_date", "ingested_at"), lit(HORIZON_DAYS))
    half_width = (
        col("volatility") * element_at(lit(interval_multipliers), horizon) + _EPSILON
    )
    forecast_dates = sequence(date_add(cutoff, 1), date_add(cutoff, HORIZON_DAYS))
    return (
        last_row_per_key(origins_df.drop("outcomes"), ["neighborhood"], ["ingested_at"])
        .withColumn("forecast_date", explode(forecast_dates))
        .join(
            medians_df.toDF("neighborhood", "forecast_date", "actual_price"),
            ["neighborhood", "forecast_date"],
            "left",
        )
        .select(
            "neighborhood",
            "forecast_date",
            "actual_price",
            exp(level).alias("forecast_price"),
            exp(level - half_width).alias("low_price"),
            exp(level + half_width).alias("high_price"),
        )
    )


def _build_forecast_origins(medians_df: DataFrame) -> DataFrame:
    """Compute `levels` and `volatility` as of each observation, and the next week's `outcomes`."""
    series_window = Window.partitionBy("neighborhood").orderBy("day")
    trailing_window = series_window.rowsBetween(1 - _SMOOTHING_WINDOW, 0)
    horizon_window = series_window.rangeBetween(1, HORIZON_DAYS)
    abs_change = coalesce(
        F.abs(col("value") - F.lag("value").over(series_window)), lit(_TYPICAL_CHANGE)
    )
    return (
        medians_df.withColumns({"value": log("price"), "day": unix_date("ingested_at")})
        .withColumns(
            {
                "move": least(abs_change, lit(_MAX_CHANGE)),
                "newest_first": reverse(collect_list("value").over(trailing_window)),
                "outcomes": collect_list(struct("day", "value")).over(horizon_window),
            }
        )
        .select(
            "neighborhood",
            "ingested_at",
            transform(lit(list(_DECAYS)), _smoothed_level).alias("levels"),
            avg("move").over(series_window).alias("volatility"),
            "outcomes",
        )
    )


def _smoothed_level(decay: Column) -> Column:
    weights = transform("newest_first", lambda _, lag: F.pow(decay, lag))
    weighted = zip_with("newest_first", weights, lambda value, weight: value * weight)
    return _array_sum(weighted) / _array_sum(weights)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _backtest(origins_df: DataFrame, coverage: float) -> tuple[int, list[float]]:
    """Return the lowest-error decay's index and per-horizon volatility multipliers for `coverage`."""
    abs_error = F.abs(col("value") - col("level"))
    metrics = (
        origins_df.select("*", inline("outcomes"))
        .select("*", posexplode("levels").alias("choice", "level"))
        .groupBy("choice", (col("day") - unix_date("ingested_at")).alias("ahead"))
        .agg(
            F.sum(abs_error).alias("error"),
            percentile_approx(abs_error / col("volatility"), coverage).alias("width"),
        )
        .collect()
    )
    best_index = min(
        range(len(_DECAYS)),
        key=lambda i: sum(row.error for row in metrics if row.choice == i),
    )
    multipliers = {row.ahead: row.width for row in metrics if row.choice == best_index}
    return best_index, [
        multipliers.get(horizon, horizon**0.5) for horizon in range(1, HORIZON_DAYS + 1)
    ]
