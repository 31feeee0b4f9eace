"""Maintain the keyed table of current units through batch upserts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from leaselake.operators.keyed import null_safe_join
from leaselake.operators.upsert import (
    MERGE_OUTCOMES,
    has_key,
    label_updates,
    merge_rows,
    to_tracked_state,
    to_tracked_updates,
)
from leaselake.schema import FIELDS, UNIT_KEY, UPDATE_SCHEMA
from leaselake.sources.keyed_table import KeyedTable
from leaselake.sources.partitioned import PartitionedTable
from leaselake.workspace import checkpoint, run_concurrently, create_local_df


class MergeCounts(NamedTuple):
    """A batch's inserted and updated row counts, and the table's key count after the merge."""

    batch_no: int
    n_inserted: int
    n_updated: int
    n_total: int


class MergeLog:
    """Per-batch audit tables: `change_sets`, `labels` (with prior rent), `counts` and `rejects`."""

    def __init__(self, spark: SparkSession, root: str):
        def open_table(name, schema):
            return PartitionedTable(spark, f"{root}/{name}", schema, ("batch_no",))

        label_schema = {
            name: UPDATE_SCHEMA[name]
            for name in ("batch_no", "row_id", *UNIT_KEY, "unit_price")
        }
        counts_schema = dict.fromkeys(MergeCounts._fields, "bigint") | {
            "batch_no": "int"
        }
        self.change_sets = open_change_log_table(spark, root)
        self.labels = open_table(
            "labels", label_schema | {"change_type": "string", "stored_price": "double"}
        )
        self.counts = open_table("merge_counts", counts_schema)
        self.rejects = open_table("rejected_updates", UPDATE_SCHEMA)


def get_batch_numbers(updates: DataFrame) -> list[int]:
    """Return the distinct batch numbers in ascending order."""
    return sorted(
        batch_no for (batch_no,) in updates.select("batch_no").distinct().collect()
    )


def open_state_table(initial_state: DataFrame, root: str) -> KeyedTable:
    """Open the keyed state table under `root`, which has one version per merged batch."""
    return KeyedTable(
        f"{root}/unit_state", to_tracked_state(initial_state), UNIT_KEY, merge_rows
    )


def merge_batches(initial_state: DataFrame, updates: DataFrame, root: str) -> DataFrame:
    """Merge pending batches in order, without labeling changes, and return the stored table.

    Rows with a null key are written to `rejected_updates`. An interrupted run leaves the table at
    the last committed batch.
    """
    table = open_state_table(initial_state, root)
    merge_log = MergeLog(updates.sparkSession, root)
    pending = [
        batch_no
        for batch_no in get_batch_numbers(updates)
        if not table.has_reached(batch_no)
    ]
    merge_log.rejects.replace(
        updates.filter(col("batch_no").isin(pending) & ~has_key()), pending
    )
    for batch_no in pending:
        table.commit(
            to_tracked_updates(updates.filter(col("batch_no") == batch_no)), batch_no
        )
    return table.read().select(*FIELDS)


def merge_batch(
    table: KeyedTable, batch: DataFrame, batch_no: int, merge_log: MergeLog
) -> MergeCounts | None:
    """Label changes against the stored table, log them, and merge the rows as batch `batch_no`.

    The merge is committed last, so retrying an interrupted run writes the same log entries.
    Returns None without writing anything if the table has already reached this batch.
    """
    if table.has_reached(batch_no):
        return None
    spark, batch = batch.sparkSession, batch.withColumn("batch_no", lit(batch_no))
    existing_rows = checkpoint(table.rows_for(batch))
    stored_prices = existing_rows.select(
        *UNIT_KEY, col("unit_price").alias("stored_price")
    )
    changes = label_updates(existing_rows, batch).filter(isnotnull("change_type"))
    changes = checkpoint(null_safe_join(changes, stored_prices, UNIT_KEY, "left"))

    def write_counts() -> MergeCounts:
        counts_by_type = dict(changes.groupBy("change_type").count().collect())
        n_inserted, n_updated = (
            counts_by_type.get(outcome, 0) for outcome in MERGE_OUTCOMES
        )
        previous_counts = merge_log.counts.read([table.version()]).first()
        previous_total = (
            previous_counts.n_total if previous_counts else table.read().count()
        )
        counts = MergeCounts(
            batch_no, n_inserted, n_updated, previous_total + n_inserted
        )
        merge_log.counts.write(
            create_local_df(spark, [counts], merge_log.counts.layout), gather=False
        )
        return counts

    counts, *_ = run_concurrently(
        spark,
        write_counts,
        lambda: merge_log.change_sets.replace(
            changes, [(batch_no, outcome) for outcome in MERGE_OUTCOMES]
        ),
        lambda: merge_log.labels.replace(changes, [batch_no], gather=False),
        lambda: merge_log.rejects.replace(
            batch.filter(~has_key()), [batch_no], gather=False
        ),
    )
    table.commit(to_tracked_updates(batch), batch_no)
    return counts


def open_change_log_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Open the CSV change log of inserted and updated rows, partitioned by batch and change type."""
    schema = UPDATE_SCHEMA | {"unit_avail": "date", "change_type": "string"}
    return PartitionedTable(
        spark, f"{root}/change_log", schema, ("batch_no", "change_type"), "csv"
    )


def write_change_log(state: DataFrame, updates: DataFrame, root: str) -> DataFrame:
    """Overwrite the change sets of all batches since `state` at once and return the changed rows."""
    changes = checkpoint(label_updates(state, updates).filter(isnotnull("change_type")))
    partitions = [
        (batch_no, outcome)
        for batch_no in get_batch_numbers(updates)
        for outcome in MERGE_OUTCOMES
    ]
    open_change_log_table(updates.sparkSession, root).replace(changes, partitions)
    return changes
