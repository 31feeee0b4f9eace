"""Tables partitioned by day or batch, with partition-level reads and overwrites."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from leaselake.schema import Schema, to_ddl
from leaselake.sources import folders
from leaselake.workspace import (
    has_few_splits,
    range_partition,
    run_concurrently,
    create_local_df,
    get_split_sizes,
)

# RFC 4180 quoting. Padding, backslashes and line breaks survive a round trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": 500_000,
}
_FORMAT_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}
_PARTITION_VALUE_PARSERS = {"date": date.fromisoformat, "int": int, "bigint": int}
# Sorting this many listing rows for a partitioned write uses about 1 GB of memory per task.
_MAX_DIRECT_COPY_ROWS = 2_000_000


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet or CSV table with Hive-style (`column=value`) partitioning.

    A partition is identified by a value of the first partition column, or by a tuple of values
    for the leading partition columns.
    """

    spark: SparkSession
    path: str
    layout: Schema
    partition_by: tuple[str, ...] = ("snapshot_date",)
    file_format: str = "parquet"

    def folder(self, partition) -> str:
        """Return the directory path of a partition."""
        values = partition if isinstance(partition, tuple) else (partition,)
        return "/".join([self.path, *map("{}={}".format, self.partition_by, values)])

    def partitions(self) -> list:
        """List the top-level partition values that have files, ascending, without reading data."""
        column = self.partition_by[0]
        parse = _PARTITION_VALUE_PARSERS[self.layout[column]]
        values = map(
            parse, folders.list_partition_values(self.spark, self.path, column)
        )
        return sorted(filter(self._first_entry, values))

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing any others.

        Missing partitions are skipped, but an unreadable file raises an error.
        """
        paths = [self.path] if partitions is None else map(self.folder, set(partitions))
        paths = [path for path in paths if folders.exists(self.spark, path)]
        if not paths:
            return create_local_df(self.spark, [], self.layout)
        reader = self.spark.read.format(self.file_format).schema(to_ddl(self.layout))
        reader = reader.options(basePath=self.path, ignoreCorruptFiles=False)
        return reader.load(paths, **_FORMAT_OPTIONS[self.file_format]).select(
            *self.layout
        )

    def write(
        self, df: DataFrame, expected_partitions: Iterable = (), gather: bool = True
    ) -> list:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Rows are first rebalanced by partition to produce evenly sized files. Set `gather=False`
        to skip that shuffle when the data is already clustered by partition.

        Returns the `expected_partitions` that were written. Every write generates new file
        names, so these are detected from directory listings and `df` is computed only once.
        """
        entries_before = {
            partition: self._first_entry(partition) for partition in expected_partitions
        }
        df = df.select(*self.layout)
        if gather:
            df = df.hint("rebalance", *self.partition_by)
        self._writer(df, "dynamic").partitionBy(*self.partition_by).save(self.path)
        return [
            p for p, entry in entries_before.items() if self._first_entry(p) != entry
        ]

    def replace(self, df: DataFrame, partitions: Iterable, gather: bool = True) -> None:
        """Write `df` like `write`, then truncate any of `partitions` that received no rows."""
        partitions = set(partitions)
        self.empty(partitions.difference(self.write(df, partitions, gather)))

    def copy_from(self, source_df: DataFrame) -> None:
        """Copy a source table, shuffling only if its input splits are too few or too large.

        Each task sorts all its rows by partition, and no split size can subdivide a Parquet row
        group. A table with very large row groups is therefore range-partitioned first, by the
        partition columns and its ID (the first non-partition column).
        """
        n_rows, max_split_rows = get_split_sizes(source_df)
        if max_split_rows <= _MAX_DIRECT_COPY_ROWS:
            self.write(source_df, gather=has_few_splits(source_df))
        else:
            id_col = next(name for name in self.layout if name not in self.partition_by)
            self.write(
                range_partition(source_df, n_rows, [*self.partition_by, id_col]),
                gather=False,
            )

    def empty(self, partitions: Iterable) -> None:
        """Truncate the given partitions. CSV keeps a header-only file for consumers to find."""
        run_concurrently(
            self.spark, *(partial(self._write_empty, p) for p in partitions)
        )

    def stream_writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return an exactly-once, append-only stream writer. Read it back with `read_streamed`."""
        writer = stream_df.select(*self.layout).writeStream.format(self.file_format)
        writer = writer.options(path=self.path, **_FORMAT_OPTIONS[self.file_format])
        return writer.partitionBy(*self.partition_by)

    def read_streamed(self) -> DataFrame:
        """Read the rows committed to the sink's log, ignoring files from interrupted batches."""
        # With a sink log, Spark would look for declared partition columns inside the CSV files.
        data_schema = {
            name: dtype
            for name, dtype in self.layout.items()
            if name not in self.partition_by
        }
        reader = self.spark.read.format(self.file_format).schema(to_ddl(data_schema))
        df = reader.load(self.path, **_FORMAT_OPTIONS[self.file_format])
        return create_local_df(self.spark, [], self.layout).unionByName(
            df, allowMissingColumns=True
        )

    def _write_empty(self, partition) -> None:
        if self.file_format != "csv" and not self._first_entry(partition):
            return
        empty_df = create_local_df(self.spark, [], self.layout)
        if self.file_format == "csv":
            writer = self._writer(empty_df.drop(*self.partition_by), "static")
        else:
            # An empty partitioned write creates no files, so the partition is no longer listed.
            writer = self._writer(empty_df, "static").partitionBy(*self.partition_by)
        writer.save(self.folder(partition))

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        writer = df.write.format(self.file_format).mode("overwrite")
        return writer.options(
            partitionOverwriteMode=overwrite_mode, **_FORMAT_OPTIONS[self.file_format]
        )

    def _first_entry(self, partition) -> str | None:
        return next(folders.list_entries(self.spark, self.folder(partition)), None)
