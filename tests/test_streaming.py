"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, spark_partition_id

from leaselake import cli
from leaselake.queries import load_query_sql, streams
from leaselake.sources.tables import INPUT_SCHEMAS, read_table, stream_table
from leaselake.streaming.pages import FetchHealth, PageExtraction
from leaselake.streaming.searches import SearchDemand
from leaselake.streaming.snapshots import (
    ChangeTracking,
    RankingUpkeep,
    RawFileIngest,
    RowCleaning,
)
from leaselake.streaming.updates import PriceDropAlerts, StateUpsert
from tests.by_hand import pages
from tests.support import (
    Stopped,
    build_arrow_table,
    assert_same_rows,
    connect_duckdb,
    read_input_rows,
    get_sample_dir,
    table,
)


def shuffled(rows):
    return random.Random(1).sample(rows, len(rows))


def run_stream_with_failure(
    spark, base_dir, table_name, rows, job_factory, inject_failure=True
):
    """Stream the rows as three files, optionally failing once between a batch and its commit."""
    landing_dir = base_dir / f"{table_name}.parquet"
    landing_dir.mkdir()

    def write_part_file(n):
        path = landing_dir / f"part-{n}.parquet"
        pq.write_table(
            build_arrow_table(
                rows[len(rows) * n // 3 : len(rows) * (n + 1) // 3],
                INPUT_SCHEMAS[table_name],
            ),
            path,
        )
        os.utime(path, (1000 + n, 1000 + n))

    def process_available_files(job):
        return job.catch_up(
            stream_table(spark, str(base_dir), table_name, files_per_batch=1)
        )

    write_part_file(0)
    write_part_file(1)
    job = job_factory()
    if inject_failure:
        original_process = job.process

        def process_then_fail(batch_df, batch_id):
            original_process(batch_df, batch_id)
            if batch_id == 1:
                raise Stopped

        job.process = process_then_fail
        with pytest.raises(StreamingQueryException, match="Stopped"):
            process_available_files(job)
    else:
        process_available_files(job)
    write_part_file(2)
    return process_available_files(job_factory())


@pytest.mark.parametrize(
    "job, name, statement",
    [
        (RowCleaning, "raw_units", "stream_clean_units"),
        (ChangeTracking, "cleaned_units", "stream_snapshot_changes"),
        (RankingUpkeep, "unit_history", "stream_daily_rankings"),
        (SearchDemand, "search_requests", "stream_search_demand"),
    ],
)
@pytest.mark.parametrize(
    "arrival", [shuffled, lambda rows: rows[::-1]], ids=["shuffled", "latest-first"]
)
def test_result_is_independent_of_arrival_order_and_restarts(
    spark, awkward_dir, tmp_path, job, name, statement, arrival
):
    rows = arrival(read_input_rows(awkward_dir, name))
    result = run_stream_with_failure(
        spark, tmp_path, name, rows, lambda: job(spark, str(tmp_path / "job"))
    )
    assert_same_rows(result, connect_duckdb(awkward_dir).sql(load_query_sql(statement)))


def test_upsert_handles_out_of_order_updates(spark, awkward_dir, tmp_path):
    def create_job():
        return StateUpsert(
            spark, str(tmp_path / "job"), read_table(spark, awkward_dir, "unit_state")
        )

    rows = shuffled(read_input_rows(awkward_dir, "unit_updates"))
    result = run_stream_with_failure(spark, tmp_path, "unit_updates", rows, create_job)
    assert_same_rows(
        result, connect_duckdb(awkward_dir).sql(load_query_sql("stream_upsert_state"))
    )
    assert (
        create_job().rejects.read().count()
        == sum(None in (row["id"], row["unit_no"]) for row in rows)
        > 0
    )


def test_price_state_persists_across_restart(spark, awkward_dir, tmp_path):
    def create_job():
        return PriceDropAlerts(
            spark, str(tmp_path / "job"), read_table(spark, awkward_dir, "unit_state")
        )

    rows = sorted(
        read_input_rows(awkward_dir, "unit_updates"),
        key=lambda row: (row["batch_no"], row["row_id"]),
    )
    result = run_stream_with_failure(spark, tmp_path, "unit_updates", rows, create_job)
    assert_same_rows(
        result,
        connect_duckdb(awkward_dir).sql(load_query_sql("stream_price_drop_alerts")),
    )


def page_summaries(stored):
    for page in stored:
        if units := list(pages.units_of(page)):
            prices = [
                unit["unit_price"] for unit in units if unit["unit_price"] is not None
            ]
            yield {
                "fetch_id": page["fetch_id"],
                "snapshot_date": page["snapshot_date"],
                "id": units[0]["id"] or None,
                "n_units": len(units),
                "n_priced": len(prices),
                "min_price": min(prices, default=None),
                "max_price": max(prices, default=None),
            }


def fetch_windows(stored):
    pages_by_window = defaultdict(list)
    for page in stored:
        ts = page["fetched_at"]
        pages_by_window[
            ts.replace(minute=ts.minute // 10 * 10, second=0, microsecond=0)
        ].append(page)
    for window_start, window_pages in pages_by_window.items():
        non_blank_pages = [page for page in window_pages if page["html"]]
        yield {
            "window_start": window_start,
            "n_fetches": len(window_pages),
            "n_blank": len(window_pages) - len(non_blank_pages),
            "n_nameless": sum(
                pages.extract_property(page)["name"] is None for page in non_blank_pages
            ),
            "total_chars": sum(len(page["html"]) for page in non_blank_pages),
        }


@pytest.mark.parametrize(
    "query, name, by_hand",
    [
        (streams.stream_extract_pages, "listing_pages", page_summaries),
        (streams.stream_fetch_health, "listing_pages", fetch_windows),
    ],
)
def test_streaming_queries_match_reference_on_sample_data(spark, query, name, by_hand):
    data_dir = get_sample_dir("sf0.001")
    assert_same_rows(query(spark, data_dir), by_hand(read_input_rows(data_dir, name)))


@pytest.mark.parametrize(
    "job, by_hand", [(PageExtraction, page_summaries), (FetchHealth, fetch_windows)]
)
def test_page_jobs_match_reference_across_micro_batches(
    spark, awkward_dir, tmp_path, job, by_hand
):
    rows = shuffled(read_input_rows(awkward_dir, "listing_pages"))
    root = str(tmp_path / "job")
    result = run_stream_with_failure(
        spark,
        tmp_path,
        "listing_pages",
        rows,
        lambda: job(spark, root),
        job is FetchHealth,
    )
    assert_same_rows(result, by_hand(rows))


def test_superseded_upload_does_not_rewrite_downstream_layers(spark, tmp_path):
    def ingest_and_list_files(file_id, batch_id):
        row = {
            "file_id": file_id,
            "file_path": "raw/20250101/a.csv",
            "csv_text": "id,unit_no\np,1",
        }
        RawFileIngest(spark, str(tmp_path)).process(
            table(spark, [row], INPUT_SCHEMAS["raw_files"]), batch_id
        )
        return {
            path
            for layer in ("cleaned", "changes", "unit")
            for path in tmp_path.glob(f"{layer}/**/part-*")
        }

    written_files = ingest_and_list_files(2, 0)
    assert written_files and ingest_and_list_files(1, 1) == written_files


def test_extraction_is_exactly_once_after_mid_batch_failure(
    spark, awkward_dir, tmp_path
):
    job = PageExtraction(spark, str(tmp_path))
    listing_pages = read_input_rows(awkward_dir, "listing_pages")
    stream_df = stream_table(spark, awkward_dir, "listing_pages")
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    fail_last_tasks = assert_true(spark_partition_id() < n_tasks - 2, "Stopped")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.catch_up(stream_df.repartition(n_tasks).filter(fail_last_tasks.isNull()))
    assert_same_rows(job.catch_up(stream_df), page_summaries(listing_pages))


def test_fetch_health_batches_by_bytes_without_changing_session_config(
    spark, awkward_dir, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "5"})
    pages_df = read_table(spark, awkward_dir, "listing_pages")
    pages_df.repartition(2).write.parquet(str(tmp_path / "listing_pages.parquet"))
    root = tmp_path / "job"
    with monkeypatch.context() as patch:
        patch.setattr(
            spark.conf, "set", lambda *setting: pytest.fail(f"{setting} was changed")
        )
        cli.stream(spark, "fetch-health", str(tmp_path), str(root), batch_bytes=1)
    assert len(list(root.glob("_progress/commits/[0-9]"))) == 2
    assert len(list(root.glob("_progress/state/0/[0-9]"))) == 8
    expected = fetch_windows(read_input_rows(awkward_dir, "listing_pages"))
    assert_same_rows(FetchHealth(spark, str(root)).result(), expected)
