"""Tests for the models: accuracy on held-out data and absence of data leakage."""

import math
from datetime import timedelta
from operator import itemgetter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, mode, regexp_replace, when

from leaselake.models import premiums
from leaselake.models.anomalies import score_listings
from leaselake.models.delisting import backtest_risk, score_latest_day
from leaselake.models.estimates import estimate_areas, estimate_rents
from leaselake.models.forecast import forecast_prices
from leaselake.models.segments import segment_properties
from leaselake.models.selector_repair import SELECTOR_NAME_BY_FIELD, suggest_selectors
from leaselake.operators.calendar import get_latest_day, get_latest_snapshot
from leaselake.operators.extraction import properties, parse_property_facts
from leaselake.operators.selectors import Selectors
from leaselake.schema import PAGE_SCHEMA, REVIEW_FIELDS
from leaselake.sources.tables import read_history, read_table
from tests.listings import day, history
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    records,
    get_sample_dir,
    table,
    values,
)


@pytest.fixture(scope="module")
def sample(spark):
    return read_history(spark, get_sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return read_history(spark, awkward_dir)


def compute_error_vs_median_baseline(
    history_df, estimates_df, actual_col, estimate_col
):
    return connect_duckdb(unit_history=history_df, estimates=estimates_df).sql(f"""
        WITH beds AS (
            SELECT id, unit_no, last(unit_beds ORDER BY ingested_at, unit_id) AS unit_beds
            FROM unit_history GROUP BY ALL
        ),
        compared AS (
            SELECT {actual_col}::DOUBLE AS actual, {estimate_col} AS estimate,
                   median(actual) OVER (PARTITION BY unit_beds) AS plain
            FROM estimates JOIN beds USING (id, unit_no) WHERE {actual_col} > 0
        )
        SELECT median(abs(estimate / actual - 1)) / median(abs(plain / actual - 1)) FROM compared
    """).fetchall()[0][0]


def scale_column_where(df, condition, column, factor):
    scaled = when(expr(condition), col(column) * factor).otherwise(col(column))
    return df.withColumn(column, scaled.cast("decimal(10,2)"))


def test_rent_estimates_beat_median_baseline_without_property_leakage(sample):
    estimates_df = estimate_rents(sample)
    assert (
        compute_error_vs_median_baseline(
            sample, estimates_df, "unit_price", "estimated_rent"
        )
        < 0.6
    )

    is_largest_property = f"id = '{sample.agg(mode('id')).first()[0]}'"
    perturbed_df = estimate_rents(
        scale_column_where(sample, is_largest_property, "unit_price", 3)
    )
    assert_same_rows(
        *(
            df.where(is_largest_property).drop("unit_price")
            for df in (perturbed_df, estimates_df)
        )
    )


def test_area_estimates_beat_median_baseline_without_target_leakage(sample):
    estimates_df = estimate_areas(sample)
    assert (
        compute_error_vs_median_baseline(
            sample, estimates_df, "unit_sqft", "estimated_sqft"
        )
        < 0.5
    )

    is_target_unit = "id = '{}' AND unit_no = '{}'".format(
        *estimates_df.where("NOT is_missing").first()
    )
    perturbed_df = estimate_areas(
        scale_column_where(sample, is_target_unit, "unit_sqft", 2)
    )
    assert_same_rows(
        *(
            df.where(is_target_unit).drop("unit_sqft")
            for df in (perturbed_df, estimates_df)
        )
    )


@pytest.mark.parametrize(
    "estimate, column",
    [(estimate_rents, "estimated_rent"), (estimate_areas, "estimated_sqft")],
)
def test_estimates_are_positive_and_finite_for_null_and_extreme_inputs(
    spark, awkward, estimate, column
):
    extreme_row = {
        "built": -(2**31),
        "stories": 2**31 - 1,
        "unit_beds": 99.9,
        "unit_price": None,
        "city": None,
    }
    for history_df in (awkward, history(spark, extreme_row)):
        predictions = values(estimate(history_df), column)
        assert predictions and all(0 < value < math.inf for (value,) in predictions)


def assert_risks_calibrated(risks_pdf: pd.DataFrame) -> None:
    n_delisted = risks_pdf.was_gone.sum()
    rank_sum = risks_pdf.risk.rank()[risks_pdf.was_gone].sum()
    assert (rank_sum - n_delisted * (n_delisted + 1) / 2) / n_delisted / (
        len(risks_pdf) - n_delisted
    ) > 0.6
    assert abs(risks_pdf.risk.mean() - risks_pdf.was_gone.mean()) < 0.06


def test_latest_risk_scores_predict_next_week_delistings(sample):
    train_df = sample.where(col("ingested_at") <= get_latest_day(sample) - timedelta(7))
    risks_pdf = score_latest_day(train_df).toPandas()
    still_listed = set(values(get_latest_snapshot(sample), "id", "unit_no"))
    risks_pdf["was_gone"] = [
        key not in still_listed for key in zip(risks_pdf.id, risks_pdf.unit_no)
    ]
    assert_risks_calibrated(risks_pdf)


def test_risk_backtest_ranks_delistings_without_future_leakage(sample, tmp_path):
    backtest_df = backtest_risk(sample, str(tmp_path / "model"))
    risks_pdf = backtest_df.toPandas()
    assert_risks_calibrated(risks_pdf)

    perturbed_df = sample.where(
        (col("ingested_at") <= risks_pdf.scored_on[0]) | (col("unit_beds") == 1)
    )
    assert_same_rows(
        backtest_risk(perturbed_df, str(tmp_path / "model")).drop("was_gone"),
        backtest_df.drop("was_gone"),
    )

    latest_scores_df = score_latest_day(sample, str(tmp_path / "model"))
    assert values(latest_scores_df, "id", "unit_no") == sorted(
        set(values(get_latest_snapshot(sample), "id", "unit_no"))
    )


@pytest.mark.parametrize("days, n_scored", [((1, 7), 0), ((1, 8), 1), ((1, 8, 15), 1)])
def test_risk_backtest_handles_short_history(spark, tmp_path, days, n_scored):
    risks_df = backtest_risk(
        history(spark, *({"ingested_at": day(n)} for n in days)),
        str(tmp_path / "model"),
    )
    assert [0 <= risk <= 1 for (risk,) in values(risks_df, "risk")] == [True] * n_scored


def test_segments_are_compact_and_converged(sample):
    features_pdf = (
        connect_duckdb(unit_history=sample, segments=segment_properties(sample)).sql("""
        SELECT segment_no, n_rows = count(*) AS is_counted_right, avg(built),
               avg(ln(unit_price / unit_sqft)), avg(ln(unit_sqft)), avg(ln(stories))
        FROM unit_history LEFT JOIN segments USING (id)
        WHERE built NOT NULL AND unit_price > 0 AND unit_sqft > 0 AND stories > 0
        GROUP BY id, segment_no, n_rows""").df()
    )
    assert features_pdf.is_counted_right.all() and set(features_pdf.segment_no) == set(
        range(6)
    )
    points, labels = (
        features_pdf.to_numpy(float)[:, 2:],
        features_pdf.segment_no.to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(6)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() > 0.98
    assert distances[np.arange(len(labels)), labels].sum() < 0.55 * (points**2).sum()


@pytest.mark.parametrize(
    "years, n_segments", [((1990,), 1), ((1990, 1990), 1), ((1990, 2020), 2)]
)
def test_segmentation_handles_few_properties(spark, years, n_segments):
    history_df = history(
        spark,
        *({"id": f"p{n}", "built": year, "stories": 3} for n, year in enumerate(years)),
    )
    assert len(set(values(segment_properties(history_df), "segment_no"))) == n_segments


def test_forecasts_are_comparable_to_naive_baseline_and_cover_most_actuals(sample):
    cutoff = get_latest_day(sample) - timedelta(days=7)
    forecasts_df = forecast_prices(sample)
    actuals_match, relative_mae, coverage = (
        connect_duckdb(unit_history=sample, forecasts=forecasts_df).sql(f"""
        WITH daily AS (
            SELECT neighborhood, ingested_at AS forecast_date,
                   median(unit_price / unit_sqft) AS price
            FROM unit_history WHERE unit_price > 0 AND unit_sqft > 0 AND neighborhood NOT NULL
            GROUP BY ALL
        ),
        plain AS (
            SELECT neighborhood, arg_max(price, forecast_date) AS last_price
            FROM daily WHERE forecast_date <= DATE '{cutoff}' GROUP BY ALL
        )
        SELECT bool_and(coalesce(abs(price - actual_price) < 1e-9,
                                 price IS NOT DISTINCT FROM actual_price))
                   AND count(*) = 7 * (SELECT count(*) FROM plain),
               avg(abs(forecast_price - price)) / avg(abs(last_price - price)),
               avg((price BETWEEN low_price AND high_price)::INTEGER)
        FROM forecasts JOIN plain USING (neighborhood)
        LEFT JOIN daily USING (neighborhood, forecast_date)
    """).fetchall()[0]
    )
    assert actuals_match and relative_mae < 1.15 and 0.65 < coverage < 0.92

    perturbed_df = forecast_prices(
        scale_column_where(sample, f"ingested_at > '{cutoff}'", "unit_price", 2)
    )
    assert_same_rows(
        perturbed_df.drop("actual_price"), forecasts_df.drop("actual_price")
    )


def test_prediction_intervals_contain_point_forecast(spark, awkward):
    for history_df in (awkward, history(spark, {}, {"ingested_at": day(20)})):
        intervals = values(
            forecast_prices(history_df), "low_price", "forecast_price", "high_price"
        )
        assert intervals and all(
            0 < low <= forecast <= high < math.inf for low, forecast, high in intervals
        )


def compute_expected_premiums(history_df):
    observations = connect_duckdb(unit_history=history_df).sql("""
        SELECT neighborhood, management, unit_beds::VARCHAR AS unit_beds,
               avg(ln(unit_price / unit_sqft)) AS y
        FROM unit_history WHERE unit_price > 0 AND unit_sqft > 0
        GROUP BY id, neighborhood, management, unit_beds""").df().dropna()
    y = observations.pop("y")
    design = pd.get_dummies(observations, prefix_sep="=", dtype=float)
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]), design.T @ (y - y.mean())
    )
    for term, effect in zip(design, effects):
        name, _, value = term.partition("=")
        n_observations = int(design[term].sum())
        yield {
            "factor_name": name,
            "factor_value": value,
            "n_observations": n_observations,
            "multiplier": math.exp(effect),
        }


def test_premiums_match_closed_form_ridge_solution(sample, awkward):
    for history_df in (sample, awkward):
        assert_same_rows(
            premiums.fit_premiums(history_df), compute_expected_premiums(history_df)
        )


@pytest.mark.parametrize("n_effects", [300, 5000])
def test_premiums_stay_exact_with_high_cardinality_factors(spark, n_effects):
    history_df = spark.range(n_effects).selectExpr(
        "id",
        f"string(id % {n_effects * 4 // 5}) AS neighborhood",
        f"string(pmod(hash(id), {n_effects // 5})) AS management",
        "decimal(id % 3) AS unit_beds",
        "500 + pmod(hash(id, 1), 3000) AS unit_price",
        "700 AS unit_sqft",
    )
    assert_same_rows(
        premiums.fit_premiums(history_df), compute_expected_premiums(history_df)
    )


def test_multi_block_premium_fit_converges_or_raises(spark):
    history_df = history(
        spark,
        {},
        {"id": "q", "unit_price": 1500},
        {"management": "a=b", "unit_price": 700},
    )
    assert_same_rows(
        premiums.fit_premiums(history_df, entries_per_block=6),
        compute_expected_premiums(history_df),
    )
    with pytest.raises(RuntimeError, match="converge"):
        premiums.fit_premiums(history_df, entries_per_block=6, max_steps=1)


def test_flags_injected_anomalies_with_few_false_positives(sample):
    # Inject synthetic errors: rents ten times too high and areas ten times too small.
    has_wrong_rent = "unit_id % 200 = 0"
    has_wrong_area = "unit_id % 200 = 1"
    plausible_df = sample.where(
        "units > 5 AND unit_sqft > 200 AND try_divide(unit_price, unit_sqft) BETWEEN 1 AND 4"
    )
    corrupted_df = scale_column_where(
        scale_column_where(plausible_df, has_wrong_rent, "unit_price", 10),
        has_wrong_area,
        "unit_sqft",
        0.1,
    )
    scores_pdf = score_listings(corrupted_df).toPandas()
    is_injected = scores_pdf.unit_id % 200 < 2
    assert len(scores_pdf) == corrupted_df.count()
    assert (
        scores_pdf.needs_review[is_injected].mean() > 0.98
        and scores_pdf.needs_review[~is_injected].mean() < 0.02
    )
    assert (
        scores_pdf.finding[scores_pdf.unit_id % 200 == 0]
        .str.startswith("high rent")
        .all()
    )


def test_every_edge_case_row_gets_a_finite_anomaly_score(awkward):
    scores = values(score_listings(awkward), "anomaly_score")
    assert len(scores) == awkward.count() and all(
        0 <= score < math.inf for (score,) in scores
    )


def test_suggested_selectors_recover_fields_after_site_redesign(spark, sample):
    pages_df = read_table(spark, get_sample_dir("sf0.01"), "listing_pages")
    # Simulate a site redesign that breaks every property selector on the last day.
    is_last_day = (
        col("snapshot_date") == pages_df.agg(F.max("snapshot_date")).first()[0]
    )
    name_pattern = (
        "propertyName|phoneNumber|propertyAddressContainer|breadcrumbs-container"
        "|profileV2FeesWrapper|(?<![-/])logo(?![.])|averageRating|renterReviewsLabel"
    )
    redesigned_html = regexp_replace("html", name_pattern, "new-$0")
    redesigned_df = pages_df.withColumn(
        "html", when(is_last_day, redesigned_html).otherwise(col("html"))
    )

    def extract_last_day(df, selectors=Selectors()):
        last_day_df = df.where(is_last_day)
        return records(
            properties(last_day_df, selectors).join(
                parse_property_facts(last_day_df, selectors), "fetch_id"
            )
        )

    top_suggestions = records(
        suggest_selectors(redesigned_df, sample).where("place = 1")
    )
    assert sorted(row["field_name"] for row in top_suggestions) == sorted(
        SELECTOR_NAME_BY_FIELD
    )
    repairs = dict(values(top_suggestions, "selector_name", "suggested_selector"))
    extractions = (
        extract_last_day(pages_df),
        extract_last_day(redesigned_df),
        extract_last_day(redesigned_df, Selectors(**repairs)),
    )
    history_rows = records(sample.select("id", *SELECTOR_NAME_BY_FIELD).distinct())
    for field in SELECTOR_NAME_BY_FIELD:
        normalize = float if field == "rating" else lambda value: value
        known_values = {
            (row["id"], normalize(row[field]))
            for row in history_rows
            if row[field] is not None
        }
        n_correct_original, n_correct_broken, n_correct_repaired = (
            sum((row["id"], row[field]) in known_values for row in rows)
            for rows in extractions
        )
        n_non_null = sum(row[field] is not None for row in extractions[0])
        # Even without the redesign, pages often show review values that aren't in the history yet.
        min_match_rate = 0.5 if field in REVIEW_FIELDS else 0.8
        assert (
            n_correct_repaired
            >= n_correct_original
            > min_match_rate * n_non_null
            > n_correct_broken
            == 0
        ), field


def test_reports_fields_with_no_replacement_selector(spark):
    page = {
        "url": "/p/",
        "html": "<h1 class=propertyName>Oak Court</h1><p>Built in 1999 <b>new</b>",
    }
    suggestions_df = suggest_selectors(
        table(spark, [page], PAGE_SCHEMA), history(spark, {"built": 1999}), k=1
    )
    by_field = {row["field_name"]: row for row in records(suggestions_df)}
    get_outcome = itemgetter("suggested_selector", "n_broken", "n_unrecovered")
    assert get_outcome(by_field["built"]) == ("p", 1, 0)
    assert (
        get_outcome(by_field["management"])
        == get_outcome(by_field["num_ratings"])
        == (None, 1, 1)
    )
