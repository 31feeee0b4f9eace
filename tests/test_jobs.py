"""End-to-end tests for the batch jobs: reports, persisted output and rerun behavior."""

import itertools
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count, lit

from leaselake import cli
from leaselake.functions.conversion import to_money
from leaselake.operators.cleaning import CONVERSION_RULES
from leaselake.plans.clean import clean_days, read_uploads
from leaselake.plans.daily import run_days
from leaselake.plans.load import (
    load_days,
    load_from_lake,
    replace_history,
    bootstrap_lake,
)
from leaselake.plans.merge import (
    open_change_log_table,
    merge_batches,
    open_state_table,
    write_change_log,
)
from leaselake.plans.scrape import discover_links
from leaselake.queries import load_query_sql
from leaselake.queries.snapshots import raw_layout_drift
from leaselake.schema import CLEANED_SCHEMA, UPDATE_SCHEMA
from leaselake.sources.lake import Lake
from leaselake.sources.partitioned import PartitionedTable
from leaselake.sources.tables import read_table
from leaselake.sources.versioned import VersionedTable
from tests.awkward_tables import CRAWL_DAYS
from tests.by_hand import pages, snapshots
from tests.listings import DEFAULT_UNIT, cleaned, day, history
from tests.support import (
    Stopped,
    assert_same_rows,
    connect_duckdb,
    read_input_rows,
    records,
    table,
    values,
    write_tables,
)

LOAD_COUNT_METRICS = ("n_cleaned", "n_new", "n_updated", "n_loaded", "n_rejected")
TOP_RANKED_METRICS = ("best_management", "cheapest_neighborhood")
LAYERS = (
    "raw",
    "cleaned",
    "cleaned_csv",
    "changes",
    "rejects",
    "history",
    "top_management",
    "top_neighborhood",
)


def assert_lakes_equal(left: Lake, right: Lake) -> None:
    for layer in LAYERS:
        assert_same_rows(getattr(left, layer).read(), getattr(right, layer).read())


def test_interrupted_incremental_runs_match_single_batch_run(
    spark, awkward_dir, tmp_path, monkeypatch
):
    crawl_dfs = [
        read_table(spark, awkward_dir, name)
        for name in ("search_pages", "listing_pages")
    ]
    batch_lake = Lake(spark, str(tmp_path / "a"))
    incremental_lake = Lake(spark, str(tmp_path / "b"))
    run_days(*crawl_dfs, batch_lake, CRAWL_DAYS[:3])
    run_days(*crawl_dfs, incremental_lake, CRAWL_DAYS[1:3])

    original_write = PartitionedTable.write
    for max_writes in (1, 3, 6):
        call_counter = itertools.count()

        def write_or_fail(*args, **kwargs):
            if next(call_counter) >= max_writes:
                raise Stopped
            return original_write(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(PartitionedTable, "write", write_or_fail)
            run_days(*crawl_dfs, incremental_lake, CRAWL_DAYS[:1])
    run_days(*crawl_dfs, incremental_lake, CRAWL_DAYS[:1])

    assert_lakes_equal(batch_lake, incremental_lake)
    assert not list(tmp_path.glob(f"**/*={CRAWL_DAYS[2]}"))


def test_links_are_counted_per_day(spark, awkward_dir, lake):
    links_per_day = Counter(
        link["snapshot_date"]
        for link in pages.links(read_input_rows(awkward_dir, "search_pages"))
    )
    expected = [(crawl_day, links_per_day[crawl_day]) for crawl_day in CRAWL_DAYS]
    counts = discover_links(
        read_table(spark, awkward_dir, "search_pages"), lake, CRAWL_DAYS
    )
    assert (
        list(counts.items())
        == values(lake.link_counts.read(), "snapshot_date", "n_links")
        == expected
    )


def test_read_uploads_records_malformed_rows_and_skipped_files(spark, data_dir, lake):
    files = read_input_rows(data_dir, "raw_files")
    expected_rows, expected_malformed = snapshots.read_raw_rows(files)
    assert_same_rows(
        read_uploads(read_table(spark, data_dir, "raw_files"), lake), expected_rows
    )
    assert_same_rows(
        lake.malformed.read().select("file_id", "record_no"), expected_malformed
    )
    skipped_ids = values(spark.read.parquet(f"{lake.root}/skipped_files"), "file_id")
    effective_ids = [
        (file_id,) for file_id, *_ in snapshots.select_effective_uploads(files)
    ]
    assert sorted(skipped_ids + effective_ids) == values(files, "file_id")


def test_reports_schema_drift(spark, data_dir):
    file_ids_by_drift = defaultdict(list)
    for upload in read_input_rows(data_dir, "raw_files"):
        for file_id, snapshot_date, header, _ in snapshots.select_effective_uploads(
            [upload]
        ):
            for column in set(header).symmetric_difference(CLEANED_SCHEMA):
                file_ids_by_drift[
                    snapshot_date, column, "unknown" if column in header else "absent"
                ].append(file_id)
    drift_df = raw_layout_drift(spark, data_dir)
    assert values(drift_df, *drift_df.columns) == sorted(
        (*key, len(ids), min(ids)) for key, ids in file_ids_by_drift.items()
    )


def test_clean_days_handles_custom_rules_missing_columns_and_empty_days(spark, lake):
    schema = {"row_id": "bigint", "snapshot_date": "date"} | dict.fromkeys(
        ["id", "rating", "unit_avail"], "string"
    )
    row = {
        "row_id": 5,
        "snapshot_date": day(1),
        "id": "007",
        "rating": "4.125",
        "unit_avail": "20250314",
    }
    rules = {**CONVERSION_RULES, "rating": to_money, "deposit": to_money}
    result = clean_days(table(spark, [row], schema), lake, [day(1), day(2)], rules)

    assert result == ([day(1)], [day(2)])
    assert values(lake.cleaned.read(), "row_id", "id", "rating", "built") == [
        (5, "007", 4.12, None)
    ]
    assert_same_rows(lake.cleaned_csv.read(), lake.cleaned.read())
    (csv_path,) = Path(lake.cleaned_csv.path).glob("*/*.csv")
    assert csv_path.read_text().endswith(",2025-03-14\n")


def test_unit_ids_avoid_bootstrapped_ids_and_are_stable_on_rerun(spark, tmp_path):
    cleaned_df = cleaned(
        spark, {"row_id": -(2**63)}, {"row_id": 0}, {"row_id": 2**63 - 1}
    )
    fresh_lake = Lake(spark, str(tmp_path / "a"))
    bootstrapped_lake = Lake(spark, str(tmp_path / "b"))
    replace_history(cleaned_df, fresh_lake, [day(1)])
    default_ids = values(fresh_lake.history.read(), "unit_id")

    bootstrap_lake(
        bootstrapped_lake,
        history=history(
            spark, *({"unit_id": n, "ingested_at": day(9)} for (n,) in default_ids)
        ),
    )
    replace_history(cleaned_df, bootstrapped_lake, [day(1)])
    first_run_ids = values(bootstrapped_lake.history.read(), "unit_id", "source_id")
    assert len(dict(first_run_ids)) == 6
    replace_history(cleaned_df, bootstrapped_lake, [day(1)])
    assert (
        values(bootstrapped_lake.history.read(), "unit_id", "source_id")
        == first_run_ids
    )


def test_fully_rejected_day_clears_its_history_and_ranking_partitions(spark, lake):
    load_days(cleaned(spark, {}, {"snapshot_date": day(2)}), lake, [day(1), day(2)])
    load_days(
        cleaned(spark, {"unit_no": None}, {"snapshot_date": day(2)}),
        lake,
        [day(1), day(3)],
    )
    for layer in (lake.history, lake.top_management, lake.top_neighborhood):
        assert layer.partitions() == [day(2)]
    assert values(lake.rejects.read(), "name", "reject_reason") == [
        ("Oak Court", "null_key")
    ]


def test_late_arriving_day_recomputes_next_day_changes_but_keeps_latest_rankings(
    spark, lake
):
    price_increase = {"unit_price": 1100.0}
    bootstrap_lake(lake, cleaned(spark, {}, price_increase | {"snapshot_date": day(5)}))
    load_from_lake(lake, [day(1), day(5)])
    assert values(lake.changes.read([day(5)]), "change_type") == [("updated",)]

    bootstrap_lake(lake, cleaned(spark, price_increase | {"snapshot_date": day(3)}))
    load_from_lake(lake, [day(3)])
    assert values(lake.changes.read(), "snapshot_date", "change_type") == [
        (day(1), "new"),
        (day(3), "updated"),
    ]
    for change_type in ("new", "updated"):
        (empty_csv,) = Path(lake.changes.folder((day(5), change_type))).glob("*.csv")
        assert empty_csv.read_text() == ",".join(["row_id", *CLEANED_SCHEMA]) + "\n"
    assert [
        values(ranking_df, "ingested_at") for ranking_df in lake.latest_rankings()
    ] == [[(day(5),)]] * 2


def updates(spark, *rows):
    return table(
        spark,
        [
            {**DEFAULT_UNIT, "row_id": n, "snapshot_date": day(1), **row}
            for n, row in enumerate(rows)
        ],
        UPDATE_SCHEMA,
    )


def test_interrupted_merge_resumes_from_first_uncommitted_batch(
    spark, tmp_path, monkeypatch
):
    state_df = table(spark, [DEFAULT_UNIT], CLEANED_SCHEMA)
    root = str(tmp_path)
    updates_df = updates(
        spark,
        {"batch_no": 1, "unit_price": 900.0},
        {"batch_no": 2, "unit_price": None},
        {"batch_no": 2, "id": None},
    )
    original_commit = VersionedTable.commit
    attempted_versions = []

    def commit_with_one_failure(self, rows, version):
        attempted_versions.append(version)
        if attempted_versions == [1, 2]:
            raise Stopped
        original_commit(self, rows, version)

    monkeypatch.setattr(VersionedTable, "commit", commit_with_one_failure)
    with pytest.raises(Stopped):
        merge_batches(state_df, updates_df, root)
    assert values(open_state_table(state_df, root).read(), "unit_price") == [(900.0,)]
    assert values(
        merge_batches(state_df, updates_df, root), "unit_price", "rating"
    ) == [(None, 4.0)]
    assert attempted_versions == [1, 2, 2]
    assert values(spark.read.parquet(f"{root}/rejected_updates"), "row_id") == [(2,)]


def test_rerun_overwrites_merge_change_log(spark, tmp_path):
    state_df = table(spark, [], CLEANED_SCHEMA)
    change_log = open_change_log_table(spark, str(tmp_path))
    write_change_log(
        state_df,
        updates(spark, {"batch_no": 1}, {"batch_no": 1, "unit_price": 950.0}),
        str(tmp_path),
    )
    assert values(change_log.read(), "change_type", "unit_price") == [
        ("inserted", 1000.0),
        ("updated", 950.0),
    ]
    write_change_log(
        state_df,
        updates(spark, {"batch_no": 1}, {"batch_no": 1, "name": "Oak Court "}),
        str(tmp_path),
    )
    assert values(change_log.read(), "change_type") == [("inserted",)]
    assert len(list(Path(change_log.folder((1, "updated"))).glob("*.csv"))) == 1


def test_cli_runs_and_replays_a_day(spark, awkward_dir, lake, capsys):
    common_args = ["--root", lake.root, "--days"]
    assert (
        cli.main(["daily", "--inputs", awkward_dir, *common_args, f"{CRAWL_DAYS[2]}"])
        == cli.EXIT_SKIPPED
    )
    assert (
        cli.main(
            ["daily", "--inputs", awkward_dir, *common_args, f"{CRAWL_DAYS[0]:%Y%m%d}"]
        )
        == 0
    )
    history_rows = records(lake.history.read())
    raw_paths = sorted(Path(lake.raw.path).rglob("*"))

    assert cli.main(["replay", *common_args, f"{CRAWL_DAYS[0]}"]) == 0
    assert_same_rows(lake.history.read(), history_rows)
    assert sorted(Path(lake.raw.path).rglob("*")) == raw_paths
    assert f"Replay Successful - {CRAWL_DAYS[0]:%Y%m%d}" in capsys.readouterr().out


def test_cli_queries_data_replayed_from_raw_folder(spark, lake, tmp_path, capsys):
    path = tmp_path / "old" / "raw" / "20250101" / "result.csv"
    path.parent.mkdir(parents=True)
    path.write_text(
        "id,unit_no,neighborhood,unit_beds,unit_price,unit_sqft\n"
        "p,1,Hill,2.0,1000,500\np,2,Hill,1,900,300\n"
    )
    root_args = ["--root", lake.root]
    assert (
        cli.main(
            [
                "replay",
                *root_args,
                "--raw-folder",
                str(tmp_path / "old"),
                "--days",
                "20250101",
            ]
        )
        == 0
    )

    assert cli.main(["top", *root_args]) == 0
    assert "$2.50" in capsys.readouterr().out
    output_path = str(tmp_path / "found")
    assert (
        cli.main(
            [
                "search",
                *root_args,
                "--max-rent",
                "1000",
                "--sort",
                "unit_sqft:desc",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(output_path), "list_pos", "unit_no") == [
        (1, "1"),
        (2, "2"),
    ]


def test_cli_resumes_stream(spark, awkward_dir, tmp_path):
    command = [
        "stream",
        "--consumer",
        "search-demand",
        "--inputs",
        awkward_dir,
        "--root",
        str(tmp_path),
    ]
    assert cli.main(command) == cli.main(command) == 0
    output_df = spark.read.parquet(str(tmp_path / "search_demand")).drop("day")
    assert_same_rows(
        output_df,
        connect_duckdb(awkward_dir).sql(load_query_sql("stream_search_demand")),
    )


def test_unit_ids_are_independent_of_load_batching_and_order(spark, lake):
    narrow_id_rows = [{"row_id": n} for n in (10, 20, 30)]
    cleaned_df = cleaned(
        spark,
        *narrow_id_rows,
        *({"row_id": n, "snapshot_date": day(2)} for n in (0, 2**40)),
    )
    replace_history(cleaned_df, lake, [day(1), day(2)])
    expected_ids = values(lake.history.read(), "source_id", "unit_id")
    for load_order in ([1, 2], [2, 1]):
        incremental_lake = Lake(spark, f"{lake.root}-{load_order[0]}")
        for n in load_order:
            replace_history(cleaned_df, incremental_lake, [day(n)])
        assert (
            values(incremental_lake.history.read(), "source_id", "unit_id")
            == expected_ids
        )


def test_load_does_not_read_unrelated_history_partitions(spark, lake):
    bootstrap_lake(lake, history=history(spark, {"ingested_at": day(9)}))
    # Inject a synthetic corrupt file so that any read of this partition fails.
    (Path(lake.history.folder(day(9))) / "damaged.parquet").write_text("not Parquet")
    load_days(cleaned(spark, {}), lake, [day(1)])
    assert lake.history.read([day(1)]).count() == 1


def test_subsequent_merge_classifies_changes_against_persisted_state(
    spark, tmp_path, capsys
):
    root = str(tmp_path / "merged")
    for batch_no, rents in ((1, [900.0]), (2, [900.0]), (3, [950.0]), (3, [1.0])):
        batch = [
            {
                **DEFAULT_UNIT,
                "row_id": batch_no,
                "batch_no": batch_no,
                "unit_price": rent,
            }
            for rent in rents
        ]
        input_dir = write_tables(tmp_path, {"unit_state": [], "unit_updates": batch})
        assert cli.main(["merge", "--inputs", input_dir, "--root", root]) == 0
    changes = values(
        open_change_log_table(spark, root).read(),
        "batch_no",
        "change_type",
        "unit_price",
    )
    assert changes == [(1, "inserted", 900.0), (3, "updated", 950.0)]
    assert "batch_no=3, n_inserted=0, n_updated=1, n_total=1" in capsys.readouterr().out


def get_shuffle_write_bytes(spark) -> int:
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()


def test_small_batch_does_not_rewrite_or_shuffle_large_table(spark, tmp_path):
    key_exprs = {"id": col("id"), "unit_no": lit("1")}
    columns = (
        key_exprs.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in CLEANED_SCHEMA.items()
    )
    state_df = spark.range(1_000_000).select(*columns)
    batch_df = updates(
        spark, *({"batch_no": 1, "id": str(999_950 + n)} for n in range(100))
    )

    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    merged_df = merge_batches(state_df, batch_df, str(tmp_path))
    assert tuple(merged_df.agg(count("*"), count("name")).first()) == (1_000_050, 100)
    assert 0 < get_shuffle_write_bytes(spark) - shuffle_bytes_before < 200_000
    assert spark.read.parquet(str(tmp_path / "unit_state" / "*")).count() == 100
