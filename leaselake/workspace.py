"""Helpers for persisting intermediate results to shared storage and for running Spark jobs."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from leaselake.schema import Schema, to_ddl

# A listing row uses about 0.5 KB of memory during a sort, regardless of its compressed size.
_ROWS_PER_RANGE = 250_000


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def has_few_splits(df: DataFrame) -> bool:
    """Return whether a table scan has fewer input splits than there are cores."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def repartition_if_few_splits(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition by `id_col` to use all cores, unless the scan already has enough splits."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, id_col) if has_few_splits(df) else df


def get_split_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the total row count and the largest split's row count, without reading any columns."""
    split_counts_df = (
        df.select(spark_partition_id().alias("split")).groupBy("split").count()
    )
    n_rows, max_split_rows = split_counts_df.agg(F.sum("count"), F.max("count")).first()
    return n_rows or 0, max_split_rows or 0


def range_partition(
    df: DataFrame, n_rows: int, sort_cols: Sequence[Column | str]
) -> DataFrame:
    """Range-partition `df` by `sort_cols`, using `n_rows` to size partitions for in-memory sorts."""
    if n_rows <= _ROWS_PER_RANGE:
        return df.repartitionByRange(*sort_cols)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(
        max(n_cores, math.ceil(n_rows / _ROWS_PER_RANGE)), *sort_cols
    )


def clone_session(spark: SparkSession, conf_overrides: dict[str, str]) -> SparkSession:
    """Create a session with the configuration of `spark` and `conf_overrides` applied on top."""
    cloned_session = spark.newSession()
    for key, value in (spark.conf.getAll | conf_overrides).items():
        # Keys without the "spark." prefix are filesystem options, such as storage credentials.
        if cloned_session.conf.isModifiable(key) or not key.startswith("spark."):
            cloned_session.conf.set(key, value)
    return cloned_session


def read_with_split_size(
    spark: SparkSession, max_bytes: int, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run `read_fn` with input splits of at most `max_bytes` and bind the result to `spark`.

    A scan takes its split size from the session that created it, so using a cloned session leaves
    the caller's configuration unchanged.
    """
    conf_key = "spark.sql.files.maxPartitionBytes"
    parse_byte_size = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    if parse_byte_size(spark.conf.get(conf_key)) <= max_bytes:
        return read_fn(spark)
    df = read_fn(clone_session(spark, {conf_key: str(max_bytes)}))
    return create_local_df(spark, [], dict(df.dtypes)).limit(0).union(df)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`.

    Only a single-process session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="leaselake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/leaselake/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, preserving partitioning and ordering."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` as Parquet, overwriting any existing data, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as a Parquet table in the shared directory.

    Unlike a checkpoint, a table supports column pruning and gives the optimizer accurate size
    statistics for join planning.
    """
    return write_and_reload(df, new_run_folder(df.sparkSession, prefix))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from driver-side rows without starting a Python worker."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(schema, map(list, columns)))), to_ddl(schema)
    )


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
