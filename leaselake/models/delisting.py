"""Predict the probability that a listed unit is delisted a week later."""

from bisect import bisect_left
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    broadcast,
    col,
    collect_list,
    datediff,
    first,
    isnotnull,
    isnull,
    lit,
    log,
)

from leaselake.analytics.timelines import unit_timeline_window, get_daily_unit_records
from leaselake.models.held_out import clip_feature
from leaselake.operators.calendar import Calendar, filter_by_days
from leaselake.operators.keyed import null_safe_join
from leaselake.schema import UNIT_KEY
from leaselake.sources import folders
from leaselake.workspace import materialize, create_local_df

HORIZON = timedelta(days=7)

# Rent scales roughly with this power of floor area. Used to normalize rents across unit sizes.
_AREA_ELASTICITY = 0.7
_DEFAULT_RISK = 0.5


def build_listing_examples(
    history: DataFrame, calendar: Calendar, end_date: date | None
) -> DataFrame:
    """Build `features` and the week-ahead `is_gone` label per unit key and day through `end_date`.

    The label is null if the outcome is not yet known. No data after `end_date` is read.
    """
    days = [day for day in calendar.days if end_date and day <= end_date]
    outcome_dates = [
        (day, [*days, None][bisect_left(days, day + HORIZON)]) for day in days
    ]
    schema = {"ingested_at": "date", "outcome_on": "date"}
    outcome_dates_df = create_local_df(history.sparkSession, outcome_dates, schema)

    observed_df = filter_by_days(history, days, "ingested_at")
    log_rent = log("unit_price")
    adjusted_log_rent = log_rent - _AREA_ELASTICITY * log("unit_sqft")
    property_avg_df = observed_df.groupBy("id").agg(
        avg(adjusted_log_rent).alias("usual_level")
    )
    listed_dates = collect_list("ingested_at").over(Window.partitionBy(*UNIT_KEY))
    daily_df = (
        get_daily_unit_records(
            observed_df, "unit_beds", "unit_price", "unit_sqft", "unit_avail"
        )
        .join(broadcast(outcome_dates_df), "ingested_at")
        .withColumns(
            {
                "is_gone": (~array_contains(listed_dates, col("outcome_on"))).cast(
                    "double"
                ),
                "rent_change": log_rent
                - first(log_rent, ignorenulls=True).over(unit_timeline_window()),
            }
        )
    )
    days_until_available = datediff("unit_avail", "ingested_at")
    features = array(
        clip_feature(col("unit_beds") - 2, 5),
        clip_feature(adjusted_log_rent - col("usual_level"), 0.2),
        clip_feature(col("rent_change"), 0.2),
        clip_feature(days_until_available == 0, 1),
        clip_feature(days_until_available.between(1, HORIZON.days), 1),
        clip_feature(days_until_available.isNull(), 1),
    )
    return null_safe_join(daily_df, property_avg_df, ["id"]).select(
        *UNIT_KEY, "ingested_at", features.alias("features"), "is_gone"
    )


def fit_risk_model(examples_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit a classifier for `is_gone`, or return None if the history is too short to have labels."""
    labeled_df = examples_df.filter(isnotnull("is_gone"))
    if labeled_df.isEmpty():
        return None
    estimator = LogisticRegression(
        labelCol="is_gone", family="binomial", regParam=1e-3, tol=1e-9
    )
    return estimator.fit(labeled_df.withColumn("features", array_to_vector("features")))


def score_risk(
    examples_df: DataFrame, model: LogisticRegressionModel | None, day: date | None
) -> DataFrame:
    """Return the `risk` of each unit key listed on `day`, defaulting to 0.5 without a model."""
    listed_df = filter_by_days(examples_df, [day], "ingested_at")
    risk = lit(_DEFAULT_RISK)
    if model:
        listed_df = model.transform(
            listed_df.withColumn("features", array_to_vector("features"))
        )
        risk = vector_to_array("probability")[1]
    return listed_df.select(
        *UNIT_KEY, col("ingested_at").alias("scored_on"), risk.alias("risk")
    )


def save_model(spark: SparkSession, model: LogisticRegressionModel, path: str) -> None:
    """Save a model as the next version under `path`, retaining older versions for their readers."""
    version = (
        max(map(int, folders.list_partition_values(spark, path, "version")), default=0)
        + 1
    )
    model.save(f"{path}/version={version}")
    folders.touch(spark, f"{path}/version={version}/_COMPLETE")


def load_model(spark: SparkSession, path: str) -> LogisticRegressionModel:
    """Load the latest complete version under `path`, falling back to a model at `path` itself."""
    for version in sorted(
        map(int, folders.list_partition_values(spark, path, "version")), reverse=True
    ):
        if folders.exists(spark, f"{path}/version={version}/_COMPLETE"):
            return LogisticRegressionModel.load(f"{path}/version={version}")
    return LogisticRegressionModel.load(path)


def score_latest_day(history: DataFrame, model_path: str | None = None) -> DataFrame:
    """Score current listings with a saved model if given, or one fitted on the full history."""
    calendar = Calendar.of(history)
    examples_df = build_listing_examples(history, calendar, calendar.latest)
    if model_path:
        return score_risk(
            examples_df, load_model(history.sparkSession, model_path), calendar.latest
        )
    examples_df = materialize(examples_df, "examples")
    return score_risk(examples_df, fit_risk_model(examples_df), calendar.latest)


def backtest_risk(history: DataFrame, model_path: str) -> DataFrame:
    """Fit and save a model as of a week ago, and return each unit's risk and `was_gone` outcome."""
    calendar = Calendar.of(history)
    scoring_day = max(
        (day for day in calendar.days if calendar.latest - day >= HORIZON), default=None
    )
    examples_df = materialize(
        build_listing_examples(history, calendar, scoring_day), "examples"
    )
    if model := fit_risk_model(examples_df):
        save_model(history.sparkSession, model, model_path)
    still_listed_df = (
        filter_by_days(history, [calendar.latest], "ingested_at")
        .groupBy(*UNIT_KEY)
        .count()
    )
    outcomes_df = score_risk(examples_df, model, scoring_day).join(
        still_listed_df, list(UNIT_KEY), "left"
    )
    return outcomes_df.select(
        *UNIT_KEY, "scored_on", isnull("count").alias("was_gone"), "risk"
    )
