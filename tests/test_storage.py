"""Test file, catalog and relational database storage. All corrupt content is synthetic."""

import csv
import json
import os
import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from leaselake import workspace
from leaselake.operators.calendar import get_latest_snapshot
from leaselake.plans.clean import read_folder, read_uploads
from leaselake.plans.load import bootstrap_lake
from leaselake.queries import dashboard
from leaselake.schema import HISTORY_SCHEMA
from leaselake.sources.catalog import ServingCatalog
from leaselake.sources.json_export import export_json, read_json_export
from leaselake.sources.lake import Lake
from leaselake.sources.loose_files import read_page_files
from leaselake.sources.partitioned import PartitionedTable
from leaselake.sources.tables import INPUT_SCHEMAS, read_history
from leaselake.sources.versioned import VersionedTable
from tests.listings import day, history
from tests.support import assert_same_rows, table, values

NOTE_SCHEMA = {"text": "string", "n": "int", "snapshot_date": "date"}


def create_notes_df(spark, *days):
    return table(
        spark,
        [{"n": n, "snapshot_date": day(d)} for n, d in enumerate(days)],
        NOTE_SCHEMA,
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_write_overwrites_only_partitions_with_new_rows(spark, tmp_path, file_format):
    notes_table = PartitionedTable(
        spark, str(tmp_path), NOTE_SCHEMA, file_format=file_format
    )
    assert notes_table.partitions() == [] and notes_table.read().isEmpty()
    notes_table.write(create_notes_df(spark, 1, 1, 2, 3))
    untouched_files = sorted(Path(notes_table.folder(day(2))).iterdir())

    assert notes_table.write(create_notes_df(spark, 1), [day(1), day(3), day(4)]) == [
        day(1)
    ]
    assert values(notes_table.read(), "snapshot_date", "n") == [
        (day(1), 0),
        (day(2), 2),
        (day(3), 3),
    ]

    notes_table.replace(create_notes_df(spark, 1), [day(1), day(3)])
    assert values(notes_table.read([day(2), day(3), day(9)]), "n") == [(2,)]
    assert sorted(Path(notes_table.folder(day(2))).iterdir()) == untouched_files


def test_emptied_parquet_partition_is_not_listed(spark, tmp_path):
    notes_table = PartitionedTable(spark, str(tmp_path), NOTE_SCHEMA)
    notes_table.write(create_notes_df(spark, 1, 2))
    notes_table.empty([day(1), day(7)])
    assert notes_table.partitions() == [day(2)]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    alphabet = [
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "\0",
        "a",
        "0",
        "é",
        "😀",
        "\N{BYTE ORDER MARK}",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(5000)]
    rows = [
        {"text": text, "n": n, "snapshot_date": day(1)}
        for n, text in enumerate(["N/A", "text", *texts])
    ]
    notes_table = PartitionedTable(spark, str(tmp_path), NOTE_SCHEMA, file_format="csv")
    notes_table.write(table(spark, rows, NOTE_SCHEMA))
    assert_same_rows(notes_table.read(), rows)

    csv_reader_rows = []
    for path in Path(notes_table.folder(day(1))).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            csv_reader_rows += [
                (int(row["n"]), row["text"]) for row in csv.DictReader(file)
            ]
    assert sorted(csv_reader_rows) == values(rows, "n", "text")


def test_corrupt_file_raises_despite_ignore_corrupt_files(spark, settings, tmp_path):
    settings({"spark.sql.files.ignoreCorruptFiles": "true"})
    notes_table = PartitionedTable(spark, str(tmp_path), NOTE_SCHEMA)
    notes_table.write(create_notes_df(spark, 1))
    (Path(notes_table.folder(day(1))) / "part-9.parquet").write_text(
        "not a Parquet file"
    )
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        notes_table.read().collect()


def test_uncommitted_version_is_not_read(spark, tmp_path):
    versioned_table = VersionedTable(str(tmp_path), create_notes_df(spark, 1))
    assert versioned_table.version() is None and versioned_table.read().count() == 1
    versioned_table.commit(create_notes_df(spark, 1, 2), 9)
    create_notes_df(spark, 1, 2, 3).write.parquet(str(tmp_path / "version=10"))
    assert versioned_table.has_reached(9) and not versioned_table.has_reached(10)
    assert versioned_table.read().count() == 2
    versioned_table.commit(create_notes_df(spark), 10)
    assert versioned_table.read().isEmpty()


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default=None: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_run_folder(spark, "job")


def test_json_export_round_trip(spark, data_dir):
    exported_df = dashboard.export_latest_json(spark, data_dir)
    assert_same_rows(
        exported_df.drop("json_text"),
        get_latest_snapshot(read_history(spark, data_dir)),
    )
    for text, zip_code, price in values(exported_df, "json_text", "zip", "unit_price"):
        record = json.loads(text)
        assert list(record) == list(HISTORY_SCHEMA) and len(text.splitlines()) == 1
        assert (record["zip"], record["unit_price"]) == (
            zip_code,
            price and float(price),
        )


def test_json_export_writes_array_format_and_overwrites_previous_export(
    spark, tmp_path
):
    export_json(history(spark, {}, {}), str(tmp_path))
    export_json(
        history(spark, {"zip": "007", "name": 'a "b"\N{LINE SEPARATOR}'}), str(tmp_path)
    )
    (record,) = (
        json.loads(text)
        for (text,) in values(read_json_export(spark, str(tmp_path)), "json_text")
    )
    (line,) = (
        line
        for path in tmp_path.glob("arrays/part-*")
        for line in path.read_text().splitlines()
    )
    assert json.loads(line) == list(record.values())


def test_page_files_are_left_joined_to_fetch_log(spark, tmp_path):
    (tmp_path / "a b.html").write_text("<p>é\n</p>", encoding="utf-8")
    fetch_log = [
        {"url": "a", "file_name": "a b.html"},
        {"url": "b", "file_name": "lost.html"},
    ]
    pages_df = read_page_files(
        table(spark, fetch_log, {"url": "string", "file_name": "string"}), str(tmp_path)
    )
    assert values(pages_df, "url", "html") == [("a", "<p>é\n</p>"), ("b", None)]


def test_raw_files_with_different_headers_are_read_by_column_name(
    spark, tmp_path, lake
):
    csv_by_day = {
        "20250102": "unit_no,id,rating\n01,p,4.5\n",
        "20250101": "id,unit_no\np,N/A\n",
    }
    for age, (day_dir, text) in enumerate(csv_by_day.items()):
        path = tmp_path / "raw" / day_dir / "result.csv"
        path.parent.mkdir(parents=True)
        path.write_text(text)
        os.utime(path, (1000 - age, 1000 - age))
    raw_df = read_folder(str(tmp_path), lake)
    assert values(raw_df, "file_id", "snapshot_date", "id", "unit_no", "rating") == [
        (1, day(1), "p", None, None),
        (2, day(2), "p", "01", "4.5"),
    ]


def test_catalog_overwrites_only_given_days_and_reset_empties_tables(spark, tmp_path):
    catalog = ServingCatalog(spark, "with_reset", str(tmp_path / "it's here"))
    catalog.set_up()
    catalog.replace_days("unit", history(spark, {}, {}, {"ingested_at": day(2)}))
    catalog.replace_days("unit", history(spark, {"unit_id": 7}))
    assert values(catalog.table("unit"), "ingested_at", "unit_id") == [
        (day(1), 7),
        (day(2), 2),
    ]
    catalog.set_up(reset=True)
    assert catalog.table("unit").isEmpty()


def test_catalog_serves_lake_at_relative_path_but_rejects_reset(spark, lake):
    bootstrap_lake(lake, history=history(spark, {}, {"ingested_at": day(2)}))
    catalog = ServingCatalog(spark, "over_lake", os.path.relpath(lake.root))
    catalog.set_up()
    with pytest.raises(ValueError, match="doesn't own"):
        catalog.set_up(reset=True)
    assert spark.sql("SELECT * FROM over_lake.unit").count() == 2


def test_split_reads_match_whole_file_reads(spark, tmp_path, lake, settings):
    rng = random.Random(2)
    tokens = [
        "a",
        "é",
        ",",
        ",",
        '"',
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\\",
        "N/A",
    ]
    bodies = ["".join(rng.choices(tokens, k=600)) + "end" for _ in range(3)]
    headers = ["\ufeffid,unit_no,name\r\n", '\n"name",other,id\n', "unit_no,id\n"]
    texts = [
        *map(str.__add__, headers, bodies),
        'id\n"' + "long\n" * 90 + '"\n\nlast\n',
        "id\n",
    ]
    uploads = []
    for n, text in enumerate(texts, 1):
        path = tmp_path / f"raw/2025010{1 + n % 2}/area {n}/result.csv"
        path.parent.mkdir(parents=True)
        path.write_bytes(text.encode())
        os.utime(path, (n, n))
        uploads.append(
            {
                "file_id": n,
                "file_path": str(path.relative_to(tmp_path)),
                "csv_text": text,
            }
        )
    reference_lake = Lake(spark, str(tmp_path / "whole"))
    expected = read_uploads(
        table(spark, uploads, INPUT_SCHEMAS["raw_files"]), reference_lake
    ).toArrow()

    settings(
        {
            "spark.sql.files.minPartitionNum": "40",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    actual = read_folder(str(tmp_path), lake).toArrow()
    assert_same_rows(actual.drop_columns("row_id"), expected)
    rows_by_position = values(actual, "snapshot_date", "file_id", "record_no", "row_id")
    assert [(row[0], row[-1]) for row in rows_by_position] == values(
        actual, "snapshot_date", "row_id"
    )
    assert not reference_lake.malformed.read().isEmpty()
    assert_same_rows(lake.malformed.read(), reference_lake.malformed.read())
    assert_same_rows(
        *(spark.read.parquet(f"{x.root}/skipped_files") for x in (lake, reference_lake))
    )


def test_reset_works_when_tables_are_not_registered_in_catalog(spark, tmp_path):
    first, second, third = (
        ServingCatalog(spark, f"session_{n}", str(tmp_path)) for n in range(3)
    )
    first.set_up()
    first.replace_days("unit", history(spark, {}))
    second.set_up(reset=True)
    assert second.table("unit").isEmpty()
    second.replace_days("unit", history(spark, {"ingested_at": day(2)}))
    third.set_up()
    assert values(third.table("unit"), "ingested_at") == [(day(2),)]
