"""Tests for the shared operators on skewed and edge-case data."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lag
from leaselake.operators.calendar import Calendar
from leaselake.operators.changes import get_changed_rows
from leaselake.operators.graph import find_connected_components, compute_shortest_hops
from leaselake.operators.keyed import with_previous_value
from leaselake.operators.quantiles import exact_percentiles
from leaselake.sources.partitioned import PartitionedTable
from tests.listings import cleaned, day, history
from tests.support import assert_same_rows, table, values


@pytest.fixture
def many_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which most rows share one key."""
    return spark.range(3000).selectExpr(
        "if(id % 5 < 3, 0, id % 7) AS key",
        "xxhash64(id) AS at",
        "nullif(id % 11, 3) AS value",
    )


def test_previous_value_matches_lag_across_partition_boundaries(
    lopsided, many_partitions
):
    expected_df = lopsided.withColumn(
        "before", lag("value").over(Window.partitionBy("key").orderBy("at"))
    )
    assert_same_rows(
        with_previous_value(lopsided, ["key"], ["at"], "value", "before"), expected_df
    )


@pytest.mark.parametrize("max_rows_in_task", [0, 10, 5000])
def test_percentiles_are_exact(spark, max_rows_in_task):
    rng = random.Random(1)
    groups = {
        size: [
            rng.choice([0.0, 1.0, rng.gauss(0, 1), rng.lognormvariate(7, 0.01)])
            for _ in range(size)
        ]
        for size in (1, 2, 3, 4, 5, 10, 101, 2000)
    }
    rows = [{"g": size, "x": x} for size, xs in groups.items() for x in [*xs, None]]
    percentiles = {f"p{p}": p for p in (0, 1, 25, 50, 90, 100)}
    expected = [
        {
            "g": size,
            "n_rows": size,
            **{name: float(np.percentile(xs, p)) for name, p in percentiles.items()},
        }
        for size, xs in groups.items()
    ]
    input_df = table(spark, rows, {"g": "int", "x": "double"})
    assert_same_rows(
        exact_percentiles(input_df, ["g"], col("x"), percentiles, max_rows_in_task),
        expected,
    )


def create_edges_df(spark, pairs):
    return table(
        spark,
        [{"source": a, "target": b} for a, b in pairs],
        {"source": "int", "target": "int"},
    )


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(300), 300)
    star = [(2000, leaf) for leaf in range(1000, 1200)]
    components_df = find_connected_components(
        create_edges_df(spark, [*zip(chain, chain[1:]), *star, (5000, 5000)])
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1200), 2000]
    ]
    assert values(components_df, "node", "root") == expected


def test_hops_follow_shortest_directed_path(spark):
    edges_df = create_edges_df(
        spark, [(0, 1), (1, 2), (2, 3), (3, 1), (3, 4), (1, 3), (4, 0), (9, 0), (4, 4)]
    )
    hops_df = compute_shortest_hops(
        table(spark, [{"node": 0}], {"node": "int"}), edges_df
    )
    assert values(hops_df, "node", "hops") == [(0, 0), (1, 1), (2, 2), (3, 2), (4, 3)]


def test_hops_on_long_chain_converge_in_few_iterations(spark, monkeypatch):
    chain = (
        [(n, n + 1) for n in range(400)]
        + [(n + 1, n) for n in range(400)]
        + [(100, 150)]
    )
    original_write = PartitionedTable.write
    write_calls = []
    monkeypatch.setattr(
        PartitionedTable,
        "write",
        lambda *args, **kwargs: write_calls.append(1)
        or original_write(*args, **kwargs),
    )
    hops_df = compute_shortest_hops(
        table(spark, [{"node": 0}], {"node": "int"}), create_edges_df(spark, chain)
    )
    assert values(hops_df, "node", "hops") == [
        (n, min(n, 101 + abs(n - 150))) for n in range(401)
    ]
    assert len(write_calls) < 20


def test_previous_day_is_latest_earlier_snapshot_date():
    calendar = Calendar([day(5), day(1), day(2)])
    assert [calendar.before(day(n)) for n in (1, 2, 4, 5, 9)] == [
        None,
        day(1),
        day(2),
        day(2),
        day(5),
    ]
    assert calendar.and_following([day(3), day(5)]) == [day(3), day(5)]


def test_relisted_unit_is_new_and_duplicate_keys_are_classified_independently(spark):
    duplicate_key_rows = [
        {"id": "twice", "unit_price": price} for price in (900.0, 950.0)
    ]
    cleaned_df = cleaned(
        spark,
        {},
        *duplicate_key_rows,
        *(row | {"snapshot_date": day(2)} for row in duplicate_key_rows),
        {"snapshot_date": day(5)},
    )
    changes_df = get_changed_rows(
        cleaned_df, Calendar.of(cleaned_df, "snapshot_date"), [day(2), day(5)]
    )
    assert values(changes_df, "snapshot_date", "unit_price", "change_type") == [
        (day(2), 900.0, "updated"),
        (day(5), 1000.0, "new"),
    ]
