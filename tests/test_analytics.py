"""Tests for optimized reports against brute-force references, and for approximation error bounds."""

import math
import random
from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from leaselake.analytics import names, searches
from leaselake.analytics.clipping import compute_sigma_clipped_prices
from leaselake.analytics.comparables import find_nearest_competitors
from leaselake.analytics.names import find_similar_names
from leaselake.analytics.rent_tree import RentTree
from leaselake.queries import dashboard, market, load_query_sql
from leaselake.sources.tables import read_history
from tests.listings import history
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    records,
    get_sample_dir,
    values,
)


def test_finds_competitors_when_one_property_dominates_neighborhood(spark):
    rng = random.Random(1)
    rows = [
        {
            "neighborhood": f"{share}-{n_areas}",
            "id": "big" if rng.random() < share else rng.choice("abc"),
            "unit_sqft": 100 + rng.randrange(n_areas),
            "unit_price": rng.randrange(500, 3000),
        }
        for share in (0.3, 0.9, 0.99, 1)
        for n_areas in (1, 5, 60, 2000)
        for _ in range(300)
    ]
    history_df = history(spark, *rows)
    assert_same_rows(
        find_nearest_competitors(history_df),
        connect_duckdb(unit_history=history_df).sql(load_query_sql("comparable_units")),
    )


def test_finds_all_similar_names_across_name_lengths(spark, monkeypatch):
    monkeypatch.setattr("leaselake.analytics.names._IDS_PER_PART", 1)
    rng, variants = random.Random(1), []
    for length in (3, 4, 5, 6, 9, 12, 20, 40, 75, 90, 105, 130, 250):
        chars = rng.choices("abcdefghijklmnop", k=length)
        for _ in range(12):
            variants.append("".join(chars))
            edit_pos = rng.choice([len(chars), rng.randrange(len(chars))])
            chars[edit_pos : edit_pos + rng.randint(0, 1)] = rng.choices(
                "abcdefghijklmnop", k=1 + length // 15
            )
    history_df = history(
        spark,
        *(
            {"id": f"p{n}", "name": name}
            for n, name in enumerate(variants + variants[::9])
        ),
    )
    expected = records(
        connect_duckdb(unit_history=history_df).sql(
            load_query_sql("similar_property_names")
        )
    )
    assert len(expected) > 200
    assert_same_rows(find_similar_names(history_df), expected)


@pytest.mark.parametrize(
    "name", ["search_match_counts", "search_first_page", "search_new_unit_alerts"]
)
def test_searches_match_sql_when_rent_bounds_exceed_max_edges(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(searches, "RentTree", partial(RentTree, max_edges=3))
    assert_same_rows(
        getattr(dashboard, name)(spark, awkward_dir),
        connect_duckdb(awkward_dir).sql(load_query_sql(name)),
    )


def compute_expected_sigma_clipping(history_df):
    groups = defaultdict(list)
    for row in records(
        connect_duckdb(unit_history=history_df).sql(
            load_query_sql("shared/priced_rows")
        )
    ):
        groups[row["ingested_at"], row["neighborhood"]].append(row["ratio"])
    for (day, neighborhood), ratios in groups.items():
        inliers, n_rounds = np.array(ratios), 0
        while (
            is_outlier := abs(inliers - inliers.mean()) > 1e-6 + 3 * inliers.std()
        ).any():
            inliers = inliers[~is_outlier]
            n_rounds = n_rounds + 1
        yield {
            "ingested_at": day,
            "neighborhood": neighborhood,
            "n_rows": len(ratios),
            "n_kept": len(inliers),
            "n_rounds": n_rounds,
            "clipped_price_per_sqft": float(inliers.mean()),
        }


def test_sigma_clipping_matches_reference(spark, data_dir):
    expected = compute_expected_sigma_clipping(read_history(spark, data_dir))
    assert_same_rows(market.clipped_neighborhood_prices(spark, data_dir), expected)


def test_sigma_clipping_handles_groups_above_task_row_limit(spark):
    rng = random.Random(1)
    rents = {
        "tailed": [rng.randrange(900, 1100) for _ in range(200)]
        + [1, 3000, 30_000, 3_000_000],
        "equal": [1000.10] * 100,
        "small": [1000] * 20 + [9000],
    }
    history_df = history(
        spark,
        *(
            {"neighborhood": name, "unit_price": rent}
            for name in rents
            for rent in rents[name]
        ),
    )
    expected = list(compute_expected_sigma_clipping(history_df))
    assert max(row["n_rounds"] for row in expected) >= 3
    assert_same_rows(
        compute_sigma_clipped_prices(history_df, max_rows_in_task=50), expected
    )


def test_approx_distinct_counts_are_within_tolerance(spark):
    data_dir = get_sample_dir("sf0.1")
    exact_rows = connect_duckdb(data_dir).sql("""
        SELECT city, coalesce(week::VARCHAR, 'all'),
               count(*), count(DISTINCT (id, unit_no)), count(DISTINCT id)
        FROM (SELECT *, date_trunc('week', ingested_at)::DATE AS week FROM unit_history)
        WHERE city NOT NULL
        GROUP BY city, ROLLUP (week)""").fetchall()
    approx_df = market.approx_distinct_units(spark, data_dir)
    for actual, expected in zip(
        values(approx_df, *approx_df.columns), sorted(exact_rows), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03, abs=1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_approx_quantile_rank_error_is_within_one_percent(spark, scale):
    groups = connect_duckdb(get_sample_dir(scale)).sql("""
        SELECT state, date_trunc('week', ingested_at)::DATE,
               list_sort(list(unit_price::DOUBLE / unit_sqft::DOUBLE))
        FROM unit_history WHERE state NOT NULL AND unit_price > 0 AND unit_sqft > 0
        GROUP BY ALL""").fetchall()
    ratios_by_group = {(state, week): ratios for state, week, ratios in groups}
    approx_rows = records(market.approx_price_quantiles(spark, get_sample_dir(scale)))
    assert len(approx_rows) == 5 * len(groups)
    for row in approx_rows:
        ratios, n = ratios_by_group[row["state"], row["week_start"]], row["n_rows"]
        min_rank = max((row["pct"] - 1) * n // 100, 1)
        max_rank = min(math.ceil((row["pct"] + 1) * n / 100), n)
        assert (
            n == len(ratios)
            and ratios[min_rank - 1] <= row["approx_ratio"] <= ratios[max_rank - 1]
        )


def test_candidate_pairs_are_bounded_and_grow_no_faster_than_matches(
    spark, monkeypatch
):
    syllables = "ba ren ko lis mar tu vel ny or ash den fi gro hul ja pe qui sto wy zen"
    syllable_exprs = (
        f"split('{syllables}', ' ')[pmod(hash(id, {n}), 20)]" for n in range(6)
    )
    name_expr = f"concat({', '.join(syllable_exprs)}, array('', ' Court', ' Apartments')[int(id % 3)])"
    original_candidates = names._candidates
    candidate_counts = []
    match_counts = []

    def spy_candidates(*args):
        pairs_df = original_candidates(*args)
        candidate_counts.append(pairs_df.filter("set_a != set_b").count())
        return pairs_df

    monkeypatch.setattr(names, "_candidates", spy_candidates)
    for n in (10_000, 40_000):
        history_df = spark.range(n).selectExpr(
            "string(id)",
            f"{name_expr} name",
            "'Ash' city",
            "date'2025-01-01' ingested_at",
            "id unit_id",
        )
        match_counts.append(find_similar_names(history_df).count())
        assert candidate_counts[-1] < n * names._N_BANDS
    assert (
        candidate_counts[1] / candidate_counts[0] <= match_counts[1] / match_counts[0]
    ), (candidate_counts, match_counts)


def test_extreme_bound_does_not_increase_rent_tree_height(spark):
    bounds_df = spark.range(300).selectExpr("int(id) min_rent", "2000000000 max_rent")
    assert RentTree(bounds_df).height == 9
