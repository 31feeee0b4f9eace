"""Path and directory utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_entries(spark: SparkSession, path: str):
    """Yield the entry names visible to Spark's readers, or nothing if the directory is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        name = statuses.next().getPath().getName()
        if not name.startswith(("_", ".")):
            yield name


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of the `column=value` partition directories directly under `path`."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_entries(spark, path)
        if name.startswith(prefix)
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)
