"""Tests that per-task memory use stays bounded as tables grow. All test data is synthetic."""

import os
import tracemalloc
from weakref import WeakValueDictionary

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    input_file_name,
    lit,
    octet_length,
    repeat,
    shiftleft,
    unix_date,
)

from leaselake.operators.extraction import properties
from leaselake.operators.markup import SelectorMatcher
from leaselake.operators.page_columns import Extractor, extract_columns
from leaselake.plans.clean import clean_days
from leaselake.plans.load import replace_history, bootstrap_lake
from leaselake.queries import pages
from leaselake.schema import HISTORY_SCHEMA, PAGE_SCHEMA, SNAPSHOT_SCHEMA
from leaselake.sources.partitioned import PartitionedTable
from leaselake.sources.tables import (
    INPUT_SCHEMAS,
    read_history,
    read_table,
    stream_table,
)
from tests.listings import day
from tests.support import Stopped, build_arrow_table, table, values, write_tables


def create_large_pages_df(spark):
    """Create a single-partition DataFrame containing 40 MB of HTML."""
    html = concat(lit("<p>"), repeat(lit("text "), 4000), "id")
    return spark.range(0, 2000, 1, 1).select(
        col("id").alias("fetch_id"), html.alias("html")
    )


def pages_held(pages_df):
    """Return a DataFrame with the page count and the peak number of results a worker buffered."""

    class TrackedResult(list):
        pass

    class LiveResultCounter(Extractor):
        arrow_type = pa.list_(pa.int64())

        def take(self, matches, tokens, found):
            live_results = vars(self).setdefault("alive", WeakValueDictionary())
            result = TrackedResult([len(live_results)])
            live_results[id(result)] = result
            return result

    counts_df = extract_columns(pages_df, [], {"held": LiveResultCounter("p")})
    return counts_df.agg(count("*"), F.max(col("held")[0]))


def test_worker_page_buffering_is_bounded(spark):
    n_read, max_buffered = pages_held(create_large_pages_df(spark)).first()
    assert n_read == 2000 and max_buffered < 300


def test_worker_page_buffering_is_bounded_with_large_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000000"})
    n_read, max_buffered = pages_held(create_large_pages_df(spark)).first()
    assert n_read == 2000 and max_buffered < 60


def test_large_arrow_batch_preserves_page_content_and_columns(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000000"})
    names = [
        f"{n}" + "北😀é" * length
        for n, length in enumerate([90_000, 1, 400_000, 0, 30_000])
    ]
    html_pages = [None, *(f"<h1 class=propertyName>{name}" for name in names)]
    pages_df = table(
        spark,
        [{"fetch_id": n, "html": html} for n, html in enumerate(html_pages)],
        PAGE_SCHEMA,
    )
    actual = values(properties(pages_df.coalesce(1)), "fetch_id", "name")
    assert actual == list(enumerate([None, *names]))


def test_worker_page_buffering_is_bounded_when_streaming(spark, tmp_path):
    create_large_pages_df(spark).write.parquet(f"{tmp_path}/listing_pages.parquet")
    stream_df = stream_table(spark, str(tmp_path), "listing_pages").coalesce(1)
    writer = pages_held(stream_df).writeStream.format("memory").queryName("pages_held")
    writer.outputMode("complete").trigger(availableNow=True).start().awaitTermination()
    n_read, max_buffered = spark.table("pages_held").first()
    spark.catalog.dropTempView("pages_held")
    assert n_read == 2000 and max_buffered < 300


@pytest.fixture
def longest_row_for_python(spark, tmp_path, monkeypatch):
    """Return a function measuring the max HTML bytes per row sent to a query's first mapInArrow."""
    fetch_columns = {
        "url": lit("/search/1"),
        "snapshot_date": lit("2025-01-01").cast("date"),
    }
    for name in ("search_pages", "listing_pages"):
        create_large_pages_df(spark).limit(2).withColumns(fetch_columns).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    write_tables(tmp_path, {"cleaned_units": [], "unit_history": []})

    def fake_map_in_arrow(df, *_):
        raise Stopped(df.agg(F.max(octet_length("html"))).first()[0])

    def measure_query(query) -> int:
        monkeypatch.setattr(type(spark.range(0)), "mapInArrow", fake_map_in_arrow)
        with pytest.raises(Stopped) as exc_info:
            query(spark, str(tmp_path))
        return exc_info.value.args[0]

    return measure_query


def test_property_extraction_sends_html_to_python_in_small_chunks(
    longest_row_for_python,
):
    assert longest_row_for_python(pages.extract_properties) == 512


def test_page_spanning_multiple_arrow_batches_is_reassembled(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    start_tag = "<h1 class=propertyName>"
    names = [
        "北😀é" * 900,
        *("x" * (size - len(start_tag)) for size in (511, 512, 513, 1024)),
    ]
    html_pages = [None, "", *(start_tag + name for name in names)]
    pages_df = table(
        spark,
        [{"fetch_id": n, "html": html} for n, html in enumerate(html_pages)],
        PAGE_SCHEMA,
    )
    actual = values(properties(pages_df.coalesce(1)), "fetch_id", "name")
    assert actual == list(enumerate([None, None, *names]))


def test_link_depth_sends_html_to_python_in_small_chunks(longest_row_for_python):
    assert longest_row_for_python(pages.crawl_link_depth) == 512


@pytest.fixture
def heavy_dir(tmp_path, settings):
    """Write input tables whose history has 12 files, each with an 8 MB open cost.

    minPartitionNum is 1 so that Spark does not shrink the splits to use idle cores.
    """
    settings(
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "8m",
        }
    )
    os.mkdir(history_dir := tmp_path / "unit_history.parquet")
    for n in range(12):
        pq.write_table(
            build_arrow_table([{"unit_id": n}], HISTORY_SCHEMA),
            history_dir / f"{n}.parquet",
        )
    return write_tables(
        tmp_path, {name: [] for name in INPUT_SCHEMAS if name != "unit_history"}
    )


def test_read_history_uses_small_splits_without_changing_session_config(
    spark, heavy_dir
):
    original_conf = spark.conf.getAll
    history_df = read_history(spark, heavy_dir)
    assert history_df.rdd.getNumPartitions() == 6
    assert values(history_df, "unit_id") == [(n,) for n in range(12)]
    assert history_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_read_history_respects_smaller_session_split_size(spark, heavy_dir, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    assert read_history(spark, heavy_dir).rdd.getNumPartitions() == 12


@pytest.fixture
def tasks_copying_history(spark, heavy_dir, monkeypatch):
    """Return a function counting the tasks a query would use to partition the history by day."""

    def fake_copy_from(_, source_df):
        if "unit_id" in source_df.columns:
            raise Stopped(source_df.rdd.getNumPartitions())

    def measure_query(query) -> int:
        monkeypatch.setattr(PartitionedTable, "copy_from", fake_copy_from)
        with pytest.raises(Stopped) as exc_info:
            query(spark, heavy_dir)
        return exc_info.value.args[0]

    return measure_query


def make_page_with_links(page_no: int) -> str:
    """Return HTML with 60 long anchor tags that are unique to this page."""
    css_classes = " ".join(f"look-{n}" for n in range(45))
    link_template = '<a class="property-link {}" href="/home/{}-{}/">Nearby</a>'
    return "".join(link_template.format(css_classes, page_no, n) for n in range(60))


def measure_peak_memory_mb(func):
    """Call `func` and return its result and its peak Python memory use in MB."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_tag_cache_memory_is_bounded_across_pages():
    matcher = SelectorMatcher(["a.property-link"])
    selector = "a.property-link"
    counts, peak_mb = measure_peak_memory_mb(
        lambda: [
            len(matcher.find(make_page_with_links(n))[1][selector]) for n in range(100)
        ]
    )
    assert counts == [60] * 100 and peak_mb < 15


@pytest.fixture
def python_step_over_links(spark, tmp_path, monkeypatch):
    """Return a function that runs a query's first mapInArrow step on the driver.

    The function returns the number of pages read and the peak memory use in MB.
    """
    fetch_fields = {"url": "/search/1", "snapshot_date": day(1)}
    page_rows = [
        {"fetch_id": n, "html": make_page_with_links(n), **fetch_fields}
        for n in range(100)
    ]
    write_tables(tmp_path, dict.fromkeys(["search_pages", "listing_pages"], page_rows))
    write_tables(tmp_path, {"cleaned_units": [], "unit_history": []})

    def fake_map_in_arrow(df, map_func, _):
        batches = df.toArrow().to_batches()
        raise Stopped(*measure_peak_memory_mb(lambda: sum(map(len, map_func(batches)))))

    def measure_query(query) -> tuple[int, float]:
        monkeypatch.setattr(type(spark.range(0)), "mapInArrow", fake_map_in_arrow)
        with pytest.raises(Stopped) as exc_info:
            query(spark, str(tmp_path))
        return exc_info.value.args

    return measure_query


def test_property_extraction_memory_is_bounded_with_unique_tags(python_step_over_links):
    n_read, peak_mb = python_step_over_links(pages.extract_properties)
    assert n_read == 100 and peak_mb < 20


def test_link_depth_memory_is_bounded_with_unique_tags(python_step_over_links):
    n_read, peak_mb = python_step_over_links(pages.crawl_link_depth)
    assert n_read == 100 and peak_mb < 20


@pytest.fixture
def python_step_over_one_batch(spark, tmp_path_factory, monkeypatch):
    """Return a function that runs a query's first mapInArrow step on the driver.

    The function passes `n_pages` pages as one Arrow batch and returns the peak memory use in MB.
    """
    html = (
        "<h1 class=propertyName>Elm</h1><a class=property-link href=/oak/>"
        + "text " * 4000
    )
    fetch_fields = {"url": "/elm/", "snapshot_date": day(1), "html": html}

    def fake_map_in_arrow(df, map_func, _):
        batches = df.toArrow().combine_chunks().to_batches()
        raise Stopped(*measure_peak_memory_mb(lambda: sum(map(len, map_func(batches)))))

    def measure_query(query, n_pages: int) -> float:
        page_rows = [{"fetch_id": n, **fetch_fields} for n in range(n_pages)]
        tables = dict.fromkeys(["search_pages", "listing_pages"], page_rows)
        monkeypatch.setattr(type(spark.range(0)), "mapInArrow", fake_map_in_arrow)
        with pytest.raises(Stopped) as exc_info:
            query(spark, write_tables(tmp_path_factory.mktemp("pages"), tables))
        n_read, peak_mb = exc_info.value.args
        assert n_read == n_pages
        return peak_mb

    return measure_query


def test_property_extraction_memory_does_not_grow_with_page_count(
    python_step_over_one_batch,
):
    small_peak_mb, large_peak_mb = (
        python_step_over_one_batch(pages.extract_properties, n) for n in (200, 2000)
    )
    assert large_peak_mb < 1.2 * small_peak_mb < 10


def test_link_depth_memory_does_not_grow_with_page_count(python_step_over_one_batch):
    small_peak_mb, large_peak_mb = (
        python_step_over_one_batch(pages.crawl_link_depth, n) for n in (200, 2000)
    )
    assert large_peak_mb < 1.2 * small_peak_mb < 10


def create_units_df(spark, n_rows: int, schema, id_column: str, day_column: str):
    """Create `n_rows` units for one day in a single partition, with all non-key columns null."""
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in schema.items()
    }
    key_columns = {
        id_column: col("n"),
        day_column: lit(day(1)),
        "id": lit("p"),
        "unit_no": lit("1"),
    }
    return (
        spark.range(0, n_rows, 1, 1)
        .toDF("n")
        .withColumns(null_columns | key_columns)
        .select(*schema)
    )


def get_max_rows_per_file(df) -> int:
    file_counts_df = df.select(input_file_name().alias("file")).groupBy("file").count()
    return file_counts_df.agg(F.max("count")).first()[0]


def test_bootstrap_splits_large_history_row_group_across_tasks(spark, lake, tmp_path):
    n_rows = 2_100_000
    units_df = create_units_df(spark, n_rows, HISTORY_SCHEMA, "unit_id", "ingested_at")
    units_df.write.parquet(f"{tmp_path}/unit_history.parquet")
    bootstrap_lake(lake, history=read_history(spark, str(tmp_path)))
    history_df = lake.history.read()
    assert tuple(history_df.agg(count("*"), count_distinct("unit_id")).first()) == (
        n_rows,
        n_rows,
    )
    assert get_max_rows_per_file(history_df) < 500_000


def test_replace_history_assigns_sequential_ids_in_small_partitions(
    spark, lake, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})
    n_rows = 600_000
    replace_history(
        create_units_df(spark, n_rows, SNAPSHOT_SCHEMA, "row_id", "snapshot_date"),
        lake,
        [day(1)],
    )
    history_df = lake.history.read()
    first_id = shiftleft(unix_date("ingested_at").cast("bigint"), 38) + 1
    sequential_id_count = count_if(col("unit_id") == first_id + col("source_id"))
    assert tuple(history_df.agg(count("*"), sequential_id_count).first()) == (
        n_rows,
        n_rows,
    )
    assert get_max_rows_per_file(history_df) < 400_000


@pytest.fixture
def heavy_raw_dir(tmp_path, settings):
    """Write a raw_units table with 12 daily files, each with an 8 MB open cost."""
    settings(
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "8m",
        }
    )
    os.mkdir(raw_units_dir := tmp_path / "raw_units.parquet")
    for n in range(1, 13):
        arrow_table = build_arrow_table(
            [{"row_id": n, "snapshot_date": day(n)}], INPUT_SCHEMAS["raw_units"]
        )
        pq.write_table(arrow_table, raw_units_dir / f"{n}.parquet")
    return str(tmp_path)


def test_raw_rows_are_read_in_small_splits(spark, heavy_raw_dir):
    raw_df = read_table(spark, heavy_raw_dir, "raw_units")
    assert raw_df.rdd.getNumPartitions() == 6
    assert values(raw_df, "row_id") == [(n,) for n in range(1, 13)]


def test_cleaned_days_are_copied_to_csv_in_small_splits(spark, lake, heavy_raw_dir):
    days = [day(n) for n in range(1, 13)]
    clean_days(read_table(spark, heavy_raw_dir, "raw_units"), lake, days)
    csv_df = lake.cleaned_csv.read()
    assert values(csv_df, "row_id", "snapshot_date") == list(enumerate(days, 1))
    task_ids = {os.path.basename(file).split("-")[1] for file in csv_df.inputFiles()}
    assert len(task_ids) == 6
