"""Load HTML pages and raw CSV files from directories as input DataFrames for the jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, regexp_extract, substring_index

from leaselake.operators.keyed import null_safe_join
from leaselake.operators.ordering import with_positions
from leaselake.sources import folders
from leaselake.sources.csv_records import assemble_records


def _recursive_reader(spark: SparkSession, pattern: str) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)


def read_page_files(fetch_log: DataFrame, pages_dir: str) -> DataFrame:
    """Join a crawler's fetch log to the page files on `file_name`, adding their content as `html`.

    `html` is null when the file is missing or empty.
    """
    files = (
        _recursive_reader(fetch_log.sparkSession, "*")
        .load(pages_dir, "binaryFile")
        .select(
            substring_index("path", "/", -1).alias("file_name"),
            make_valid_utf8(col("content").cast("string")).alias("html"),
        )
    )
    return null_safe_join(fetch_log, files, ["file_name"], "left").drop("file_name")


def read_raw_folder(
    spark: SparkSession, root: str, days: Sequence[date] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the CSV files under `<root>/raw/<yyyyMMdd>/` and their records (`assemble_records`).

    Each file row has its full `path`, a relative `file_path` starting at `raw/`, and a `file_id`
    assigned from oldest to newest by modification time.
    """
    paths = (
        [f"{root}/raw"]
        if days is None
        else [f"{root}/raw/{day:%Y%m%d}" for day in set(days)]
    )
    paths = [path for path in paths if folders.exists(spark, path)]
    files = (
        _recursive_reader(spark, "*.csv")
        .load(paths, "binaryFile")
        .select(
            col("_metadata.file_path").alias("path"),
            regexp_extract("path", r"(?s).*/(raw/[^/]+/.*)", 1).alias("file_path"),
            "modificationTime",
        )
    )
    lines = _recursive_reader(spark, "*.csv").load(
        paths, "text", "value string", lineSep="\n"
    )
    return with_positions(
        files, ["modificationTime", "path"], "file_id"
    ), assemble_records(lines)
