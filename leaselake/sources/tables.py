"""Schemas and readers for the input tables, each a file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from leaselake.schema import (
    CLEANED_SCHEMA,
    HISTORY_SCHEMA,
    PAGE_SCHEMA,
    RAW_SCHEMA,
    SNAPSHOT_SCHEMA,
    UPDATE_SCHEMA,
    Schema,
    to_ddl,
)
from leaselake.sources import folders
from leaselake.workspace import (
    has_few_splits,
    read_with_split_size,
    repartition_if_few_splits,
)

INPUT_SCHEMAS: dict[str, Schema] = {
    "search_pages": PAGE_SCHEMA,
    "listing_pages": PAGE_SCHEMA,
    "redesigned_pages": PAGE_SCHEMA,
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "raw_files": {
        "file_id": "bigint",
        "file_path": "string",
        "landed_at": "timestamp",
        "csv_text": "string",
    },
    "raw_units": {"row_id": "bigint", "snapshot_date": "date", "landed_at": "timestamp"}
    | RAW_SCHEMA,
    "cleaned_units": SNAPSHOT_SCHEMA,
    "unit_history": HISTORY_SCHEMA,
    "unit_state": CLEANED_SCHEMA,
    "unit_updates": UPDATE_SCHEMA,
    "search_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "city": "string",
        "beds": "string",
        "baths": "string",
        "min_rent": "int",
        "max_rent": "int",
        "last_edited": "string",
        "sort_column": "string",
        "sort_dir": "string",
    },
    "run_requests": {
        "run_id": "bigint",
        "run_mode": "string",
        "date_str": "string",
        "triggered_at": "timestamp",
    },
}
BYTES_PER_BATCH = 64 << 30
_PARSE_HEAVY_TABLES = ("search_pages", "listing_pages", "pages", "raw_units")
# These tables repeat property fields on every unit row, so they expand to about 30x their on-disk
# size during a sort or aggregation. Spark's default 128 MB split would need gigabytes per task.
_HIGHLY_COMPRESSED_TABLES = ("unit_history", "cleaned_units", "raw_units")
COMPRESSED_SPLIT_BYTES = 16 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""

    def read(session: SparkSession) -> DataFrame:
        return session.read.schema(to_ddl(INPUT_SCHEMAS[table_name])).parquet(
            f"{data_dir}/{table_name}.parquet"
        )

    if table_name in _HIGHLY_COMPRESSED_TABLES:
        return read_with_split_size(spark, COMPRESSED_SPLIT_BYTES, read)
    return read(spark)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the serving-layer history table, which has one row per listed unit and day."""
    return read_table(spark, data_dir, "unit_history")


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of pages or raw text with enough partitions to parse it on all cores.

    Text compresses so well that a single input split can take minutes to parse. A table with
    fewer splits than cores is repartitioned by its row ID; otherwise it is not shuffled.
    """
    df = read_table(spark, data_dir, table_name)
    return repartition_if_few_splits(df, df.columns[0])


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, oldest files first.

    Micro-batches are limited by `files_per_batch` if given, otherwise by `bytes_per_batch`, so a
    failure during a backlog loses only one batch of work. A file over the byte limit is
    processed as its own batch.
    """
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[table_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # By default, Spark ignores files more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    path = f"{data_dir}/{table_name}.parquet"
    if not folders.is_folder(spark, path):
        # The file stream source accepts a directory or a glob, but not a single file path.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    stream_df = reader.parquet(path)
    if table_name in _PARSE_HEAVY_TABLES and has_few_splits(
        read_table(spark, data_dir, table_name)
    ):
        return stream_df.repartition(
            spark.sparkContext.defaultParallelism, stream_df.columns[0]
        )
    return stream_df
