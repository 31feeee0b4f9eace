"""Market metrics and model estimates computed from the unit history."""

from pyspark.sql import DataFrame, SparkSession

from leaselake.analytics import clipping, comparables, market, properties
from leaselake.models import (
    anomalies,
    delisting,
    estimates,
    forecast,
    premiums,
    segments,
)
from leaselake.operators import rankings
from leaselake.operators.calendar import get_latest_snapshot
from leaselake.sources.tables import read_history
from leaselake.workspace import new_run_folder


def neighborhood_prices_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rent per square foot by neighborhood, ignoring case and accents in names."""
    return rankings.folded_neighborhood_prices(read_history(spark, data_dir))


def clipped_neighborhood_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rent per square foot by neighborhood, excluding outliers from mistyped values."""
    return clipping.compute_sigma_clipped_prices(read_history(spark, data_dir))


def rolling_neighborhood_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each neighborhood's rolling seven-day rent per square foot with the prior week."""
    return market.compute_weekly_neighborhood_prices(read_history(spark, data_dir))


def ranking_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute company and neighborhood rank changes between consecutive snapshots."""
    return market.compute_rank_changes(read_history(spark, data_dir))


def inventory_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each neighborhood's listed inventory between consecutive snapshots."""
    return market.compute_inventory_balance(read_history(spark, data_dir))


def rent_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rent quartiles by day, city and bedroom count."""
    return market.compute_rent_quartiles(read_history(spark, data_dir))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily supply and rent by state, city and neighborhood, with overall totals."""
    return market.compute_location_rollup(read_history(spark, data_dir))


def same_unit_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily rent index per city that controls for changes in the unit mix."""
    return market.compute_rent_index(read_history(spark, data_dir))


def below_market_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings priced well below similar units in their neighborhood on the same day."""
    return market.find_bargains(read_history(spark, data_dir))


def comparable_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar units at nearby competing properties for each current listing."""
    return comparables.find_nearest_competitors(
        get_latest_snapshot(read_history(spark, data_dir))
    )


def availability_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current listings that become available in each upcoming week, by city."""
    return market.count_move_ins_by_week(
        get_latest_snapshot(read_history(spark, data_dir))
    )


def vacancy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily vacancy per company: listed units over total units in its listed buildings."""
    return properties.compute_vacancy_rates(read_history(spark, data_dir))


def management_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market concentration among management companies in each city."""
    return properties.compute_market_shares(read_history(spark, data_dir))


def approx_dominant_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies that account for at least 1% of all listing rows."""
    return properties.find_dominant_companies(read_history(spark, data_dir))


def approx_distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of listed units and properties per city, by week and overall."""
    return market.estimate_distinct_supply(read_history(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of rent per square foot by state and week."""
    return market.compute_weekly_price_quantiles(read_history(spark, data_dir))


def rent_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rent premium per square foot of each neighborhood, company and bedroom count."""
    return premiums.fit_premiums(read_history(spark, data_dir))


def rent_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a fair rent for each unit, holding its own property's rents out of training."""
    return estimates.estimate_rents(read_history(spark, data_dir))


def area_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each unit's floor area so per-square-foot metrics can include units missing one."""
    return estimates.estimate_areas(read_history(spark, data_dir))


def delisting_risk(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Backtest delisting risk predictions on last week's listings and save the model."""
    model_path = model_path or new_run_folder(spark, "delisting-model")
    return delisting.backtest_risk(read_history(spark, data_dir), model_path)


def current_delisting_risk(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score each current listing's risk of delisting within a week, so renters can prioritize."""
    return delisting.score_latest_day(read_history(spark, data_dir), model_path)


def property_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster properties into six market segments by price level, unit size, age and height."""
    return segments.segment_properties(read_history(spark, data_dir))


def neighborhood_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast median rent per square foot by neighborhood, alongside last week's values."""
    return forecast.forecast_prices(read_history(spark, data_dir))


def listing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and explain anomalies in each listing's rent, area, room and building attributes."""
    return anomalies.score_listings(read_history(spark, data_dir))
