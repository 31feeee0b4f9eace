"""Test the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, sha2, spark_partition_id, when

from leaselake.operators.calendar import Calendar, get_latest_snapshot
from leaselake.operators.changes import get_changed_rows
from leaselake.operators.extraction import extract_units
from leaselake.operators.keyed import (
    null_safe_join,
    last_row_per_day,
    last_row_per_key,
    estimate_partitions_per_key,
    with_previous_value,
)
from leaselake.plans.load import bootstrap_lake
from leaselake.queries import dashboard
from leaselake.schema import SNAPSHOT_SCHEMA
from leaselake.sources.tables import read_table
from tests.listings import day, history
from tests.support import get_sample_dir


def get_executed_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def like_a_large_cluster(settings):
    """Simulate large inputs by disabling auto-broadcast and lowering AQE size thresholds to 4 KB."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )


def test_search_pushes_down_filters_and_prunes_columns(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        dashboard.dashboard_top_neighborhoods(spark, get_sample_dir("sf0.001"))
    )
    assert "EqualTo(ingested_at," in plan and "GreaterThan(unit_sqft,0.00)" in plan
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == ["neighborhood", "unit_price", "unit_sqft", "ingested_at"]


def test_latest_snapshot_prunes_partitions(spark, lake):
    bootstrap_lake(lake, history=history(spark, {}, {"ingested_at": day(2)}))
    assert re.search(
        rf"PartitionFilters: \[.*= {day(2)}",
        get_executed_plan(get_latest_snapshot(lake.history.read())),
    )


def test_pages_are_parsed_once_without_shuffle(spark):
    plan = get_executed_plan(
        extract_units(read_table(spark, get_sample_dir("sf0.001"), "listing_pages"))
    )
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "carried, reduction", [("unit_price", "partial_max_by"), ("name", "1, Partial")]
)
def test_last_row_per_key_reduces_before_shuffle(spark, carried, reduction):
    df = read_table(spark, get_sample_dir("sf0.001"), "unit_history").select(
        "id", "unit_id", carried
    )
    _, map_side_plan = get_executed_plan(
        last_row_per_key(df, ["id"], ["unit_id"])
    ).split("Exchange")
    assert reduction in map_side_plan


def test_join_to_aggregate_splits_skewed_partition(spark, like_a_large_cluster):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_executed_plan(joined_df)


def get_max_partition_share(rows) -> float:
    """Return the fraction of rows in the largest output partition."""
    sizes = [size for _, size in rows.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def create_snapshots(spark, has_hot_key: bool):
    """Create two daily snapshots of 15,000 distinct rows; with `has_hot_key`, a third have a null key."""
    row_id = col("row_id")
    column_exprs = {
        "row_id": row_id,
        "snapshot_date": when(row_id % 2 == 0, day(1)).otherwise(day(2)),
        "id": when(row_id % 3 != 0, row_id) if has_hot_key else row_id,
        "name": sha2(row_id.cast("string"), 256),
    }
    columns = (
        column_exprs.get(name, lit(None)).cast(dtype)
        for name, dtype in SNAPSHOT_SCHEMA.items()
    )
    return (
        spark.range(0, 30_000, 1, 8)
        .toDF("row_id")
        .select(*columns)
        .toDF(*SNAPSHOT_SCHEMA)
    )


def compared(rows):
    return get_changed_rows(rows, Calendar([day(1), day(2)]), [day(2)])


def lagged(rows):
    return with_previous_value(rows, ["id"], ["row_id"], "name", "before").filter(
        "NOT name <=> before"
    )


def one_per_day(rows):
    return last_row_per_day(rows, ["id"], "snapshot_date", "row_id")


@pytest.mark.parametrize("step", [compared, lagged, one_per_day])
def test_unskewed_keys_are_shuffled_once(spark, like_a_large_cluster, step):
    plan = get_executed_plan(step(create_snapshots(spark, has_hot_key=False)))
    assert len(re.findall(r"\bExchange", plan)) == 1


@pytest.mark.parametrize("step", [compared, lagged])
def test_hot_key_is_spread_across_partitions(spark, settings, step):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    assert (
        get_max_partition_share(step(create_snapshots(spark, has_hot_key=True))) < 0.15
    )


def test_last_row_per_day_reduces_hot_key_before_shuffle(spark):
    df = create_snapshots(spark, has_hot_key=True)
    assert (
        10_000
        <= df.filter(estimate_partitions_per_key(df, ["id"]) == 3).count()
        < 10_500
    )
    assert "1, Partial" in get_executed_plan(one_per_day(df))
