"""Line-level deduplication across documents, using leveled sorted runs of line hashes.

Uses only native Spark SQL. Runs are stored as bucketed Parquet tables, sorted within each bucket,
so a sort-merge join with a new batch shuffles only the batch.
"""

import string
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count_distinct,
    lit,
    pmod,
    size,
    split,
    translate,
    xxhash64,
)

from leaselake.llm.columns import row_identity, text_or_empty, join_lookup
from leaselake.llm.lines import (
    LINE_HASH_COLUMNS,
    line_hash,
    find_lines_to_drop,
    explode_lines,
    remove_lines,
)
from leaselake.sources import folders
from leaselake.workspace import new_run_folder

_WHITESPACE = " \t\n\x0b\x0c\r"
_LINE_COUNT_SCHEMA = "hash_high long, hash_low long, n_documents long"


class LineCountRun(NamedTuple):
    """Metadata for a sorted run of per-line document counts over a range of batches."""

    first_batch: int
    last_batch: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        """The partition value used in the run's directory name."""
        return "_".join(map(str, self))


@dataclass(frozen=True)
class IncrementalLineCounter:
    """Incrementally count the documents containing each line, across batches and Spark sessions.

    Each batch is anti-joined against the lines that have reached `min_documents` in any run, since
    they need no further counting. The remaining counts are written as a level-0 run. Once a level
    has `fanout` runs, they are compacted into one run at the next level, so each hash is rewritten
    only once per level.

    All rows with the same id must arrive in the same batch. A run becomes visible once its
    completion marker is written. Runs superseded by compaction are left in `path` for the storage
    retention policy to clean up. The bucket count is fixed by the first batch, using the session's
    `spark.sql.shuffle.partitions`.
    """

    spark: SparkSession
    path: str
    min_documents: int = 10
    fanout: int = 4
    doc_id: str = "doc_id"
    text: str = "text"

    def __post_init__(self):
        if self.fanout < 2 or self.min_documents < 1:
            raise ValueError("fanout must be at least 2 and min_documents at least 1")

    def runs(self) -> list[LineCountRun]:
        """Return the completed runs not superseded by compaction, oldest first."""
        run_names = folders.list_partition_values(self.spark, self._root, "run")
        stored_runs = [LineCountRun(*map(int, name.split("_"))) for name in run_names]
        active_runs: list[LineCountRun] = []
        for run in sorted(stored_runs, key=lambda run: (run.first_batch, -run.level)):
            is_superseded = active_runs and run.last_batch <= active_runs[-1].last_batch
            if not is_superseded and folders.exists(self.spark, self._marker(run)):
                active_runs.append(run)
        return active_runs

    def add(self, docs: DataFrame, batch_no: int) -> None:
        """Count a batch's lines. A `batch_no` not above the latest one is skipped as a replay."""
        self._add_lines(self._hashed_lines(docs), batch_no)

    def strip(self, docs: DataFrame) -> DataFrame:
        """Add the `drop_common_lines` output columns, using the counts from all batches so far."""
        return self._strip_lines(docs, self._hashed_lines(docs))

    def add_and_strip(self, docs: DataFrame, n_batches: int) -> DataFrame:
        """Count `docs` as `n_batches` new batches, then remove common lines. Hashes lines once."""
        first_batch = max((run.last_batch + 1 for run in self.runs()), default=0)
        batch_col = first_batch + pmod(xxhash64("doc_id"), lit(n_batches))
        lines = self._hashed_lines(docs).withColumn("batch_no", batch_col)
        staging_path = new_run_folder(self.spark, "lines")
        lines.write.partitionBy("batch_no").parquet(staging_path)
        lines = self.spark.read.schema(lines.schema).parquet(staging_path)
        for batch_no in range(first_batch, first_batch + n_batches):
            self._add_lines(lines.filter(col("batch_no") == batch_no), batch_no)
        return self._strip_lines(docs, lines.drop("batch_no"))

    def _hashed_lines(self, docs: DataFrame) -> DataFrame:
        lines = explode_lines(docs, self.text, row_identity(self.doc_id, self.text))
        trimmed = btrim("line", lit(_WHITESPACE))
        normalized = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
        return (
            lines.filter(col("line").rlike(f"[^{_WHITESPACE}]"))
            .withColumn("line", normalized)
            .select("*", *line_hash(col("line")))
            .drop("line")
        )

    def _add_lines(self, lines: DataFrame, batch_no: int) -> None:
        runs = self.runs()
        if not runs or runs[-1].last_batch < batch_no:
            n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            run = LineCountRun(
                batch_no, batch_no, 0, runs[0].buckets if runs else n_partitions
            )
            self._write(self._unsettled_counts(lines, runs), run)
        self._compact()

    def _unsettled_counts(
        self, lines: DataFrame, runs: Sequence[LineCountRun]
    ) -> DataFrame:
        counts = lines.groupBy(*LINE_HASH_COLUMNS).agg(
            count_distinct("doc_id").alias("n_documents")
        )
        for run in runs:
            common_lines = self._read(run).filter(
                col("n_documents") >= self.min_documents
            )
            counts = counts.join(
                common_lines.hint("merge"), list(LINE_HASH_COLUMNS), "left_anti"
            )
        return counts

    def _compact(self) -> None:
        while len(latest_runs := self.runs()[-self.fanout :]) == self.fanout:
            first, last = latest_runs[0], latest_runs[-1]
            if first.level > last.level:
                return
            merged_run = LineCountRun(
                first.first_batch, last.last_batch, last.level + 1, last.buckets
            )
            self._write(self._totals(latest_runs), merged_run)

    def _totals(self, runs: Sequence[LineCountRun]) -> DataFrame:
        # Read the files directly: given a union of the bucketed tables, Spark 4.1 would aggregate
        # each run separately.
        counts = self.spark.read.schema(_LINE_COUNT_SCHEMA).parquet(
            *map(self._folder, runs)
        )
        return counts.groupBy(*LINE_HASH_COLUMNS).agg(
            F.sum("n_documents").alias("n_documents")
        )

    def _common_among(self, lines: DataFrame) -> DataFrame:
        """Return the hashes in `lines` that reached `min_documents`, without shuffling any run."""
        counts = lines.select(*LINE_HASH_COLUMNS).distinct().withColumn("total", lit(0))
        running_total = (col("total") + coalesce("n_documents", lit(0))).alias("total")
        for run in self.runs():
            counts = counts.join(
                self._read(run).hint("merge"), list(LINE_HASH_COLUMNS), "left"
            )
            counts = counts.select(*LINE_HASH_COLUMNS, running_total)
        return counts.filter(col("total") >= self.min_documents).select(
            *LINE_HASH_COLUMNS
        )

    def _strip_lines(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        row_key = row_identity(self.doc_id, self.text)
        text = text_or_empty(self.text)
        lines_to_drop = find_lines_to_drop(
            lines, self._common_among(lines), list(row_key)
        )
        dropped_lines = coalesce("dropped_lines", array())
        return join_lookup(docs, row_key, lines_to_drop).withColumns(
            {
                "dropped_lines": dropped_lines,
                "n_lines": size(split(text, "\n")).cast("long"),
                "n_dropped": size(dropped_lines).cast("long"),
                "clean_text": remove_lines(text, dropped_lines),
            }
        )

    def _write(self, counts: DataFrame, run: LineCountRun) -> None:
        writer = counts.repartition(run.buckets, *LINE_HASH_COLUMNS).write
        with self._table_name() as table_name:
            writer.bucketBy(run.buckets, *LINE_HASH_COLUMNS).sortBy(
                *LINE_HASH_COLUMNS
            ).saveAsTable(table_name, "parquet", "overwrite", path=self._folder(run))
        folders.touch(self.spark, self._marker(run))

    def _read(self, run: LineCountRun) -> DataFrame:
        bucket_cols = ", ".join(LINE_HASH_COLUMNS)
        location = self._folder(run).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({_LINE_COUNT_SCHEMA}) USING parquet CLUSTERED BY ({bucket_cols}) "
                f"SORTED BY ({bucket_cols}) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Bucketing requires a catalog table. Dropping an external table leaves its files in place.
        """
        table_name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    @property
    def _root(self) -> str:
        """The base path for runs, specific to `min_documents` because counting stops there."""
        return f"{folders.qualify_path(self.spark, self.path)}/min_documents={self.min_documents}"

    def _folder(self, run: LineCountRun) -> str:
        return f"{self._root}/run={run.name}"

    def _marker(self, run: LineCountRun) -> str:
        return f"{self._folder(run)}/_COMPLETE"


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    n_batches: int = 4,
    fanout: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines that appear in at least `min_documents` documents from every document.

    Adds `dropped_lines` (zero-based line numbers), `n_lines` (before removal), `n_dropped` and
    `clean_text`. Lines are compared after trimming ASCII whitespace and lowercasing A-Z. Blank
    lines are always kept. Counting uses a new `IncrementalLineCounter`; `n_batches` and `fanout`
    do not affect the result.

    Documents are counted by distinct id: duplicate rows count once, and rows with a null id are
    cleaned but not counted. Null or empty text is treated as one empty line. Long texts are not
    truncated, output columns overwrite existing columns of the same name, and empty input produces
    empty output.
    """
    spark = docs.sparkSession
    counter = IncrementalLineCounter(
        spark, new_run_folder(spark, "line-runs"), min_documents, fanout, doc_id, text
    )
    return counter.add_and_strip(docs, n_batches)
