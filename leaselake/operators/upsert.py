"""Upsert scraped batches into a table with one row per unit key.

Updates are applied in order of `batch_no`, then `row_id`. They overwrite every field they supply,
even with null, and never delete rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from leaselake.functions.conversion import parse_compact_date
from leaselake.functions.normal_form import normalize_value
from leaselake.functions.text import strip
from leaselake.operators.cleaning import replace_nan_with_null
from leaselake.operators.keyed import with_previous_value
from leaselake.operators.sets import union_by_name
from leaselake.schema import (
    CLEANED_SCHEMA,
    FIELDS,
    REVIEW_FIELDS,
    UPDATE_PAYLOAD_SCHEMA,
    UNIT_KEY,
)

UPDATE_ORDER = ("batch_no", "row_id")
MERGE_OUTCOMES = ("inserted", "updated")
_OVERWRITTEN_FIELDS = [
    field for field in UPDATE_PAYLOAD_SCHEMA if field not in UNIT_KEY
]


def has_key() -> Column:
    """Return a predicate that is true when both merge key columns are non-null."""
    return isnotnull("id") & isnotnull("unit_no")


def cast_updates(updates: DataFrame) -> DataFrame:
    """Drop updates with a null key and cast the rest to the table's types."""
    valid_updates = replace_nan_with_null(updates.filter(has_key()))
    return valid_updates.withColumn(
        "unit_avail", parse_compact_date(strip("unit_avail"))
    )


def to_tracked_state(state: DataFrame) -> DataFrame:
    """Initialize the tracking columns that `merge_rows` maintains on a table with no merges yet."""
    return replace_nan_with_null(state).select(
        *FIELDS,
        lit(None).cast("int").alias("batch_no"),
        lit(None).cast("bigint").alias("row_id"),
        lit(0).cast("bigint").alias("n_updates"),
    )


def to_tracked_updates(updates: DataFrame) -> DataFrame:
    """Convert the updates with a non-null key to the tracked state schema."""
    null_review_columns = {
        field: lit(None).cast(CLEANED_SCHEMA[field]) for field in REVIEW_FIELDS
    }
    n_updates = lit(1).cast("bigint").alias("n_updates")
    return (
        cast_updates(updates)
        .withColumns(null_review_columns)
        .select(*FIELDS, *UPDATE_ORDER, n_updates)
    )


def merge_rows(rows: DataFrame) -> DataFrame:
    """Merge tracked state rows, tracked updates and previous merge results into one row per key.

    Each key keeps the `batch_no` and `row_id` of its latest update, so an older update that
    arrives late only increments `n_updates`.
    """
    latest_update = max_by(
        struct(*_OVERWRITTEN_FIELDS, *UPDATE_ORDER), struct(*UPDATE_ORDER)
    )
    merged = rows.groupBy(*UNIT_KEY).agg(
        latest_update.alias("winner"),
        *(F.max(field).alias(field) for field in REVIEW_FIELDS),
        F.sum("n_updates").alias("n_updates"),
    )
    return merged.select("*", "winner.*").select(*rows.columns)


def label_updates(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Cast the updates and add `change_type`: 'inserted', 'updated' or null if unchanged.

    Each update's normalized values are compared with the previous update for the same key, even
    within the same batch, or with the key's row in `state` if there is no previous update.
    """
    normalized = struct(
        *(
            normalize_value(col(f), CLEANED_SCHEMA[f]).alias(f)
            for f in _OVERWRITTEN_FIELDS
        )
    )
    # State rows have a null batch_no, so they sort before every update.
    rows = union_by_name(
        cast_updates(updates), state.select(*UPDATE_PAYLOAD_SCHEMA)
    ).withColumn("form", normalized)
    with_previous = with_previous_value(
        rows, UNIT_KEY, UPDATE_ORDER, "form", "form_before"
    )
    previous = col("form_before")
    change_type = when(previous.isNull(), "inserted").when(
        previous != col("form"), "updated"
    )
    return with_previous.filter(isnotnull("batch_no")).select(
        *updates.columns, change_type.alias("change_type")
    )


def count_batch_outcomes(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each batch's row counts by outcome and the table's key count after the batch."""
    outcomes = union_by_name(
        label_updates(state, updates)
        .select("batch_no", "change_type")
        .fillna("unchanged"),
        updates.filter(~has_key()).select(
            "batch_no", lit("rejected").alias("change_type")
        ),
        # Treat the initial state's keys as inserted before the first batch.
        state.select(*UNIT_KEY).distinct().select(lit("inserted").alias("change_type")),
    )
    outcome_types = ("rejected", *MERGE_OUTCOMES, "unchanged")
    counts = outcomes.groupBy("batch_no").agg(
        count("*").alias("n_rows"),
        *(
            count_if(col("change_type") == outcome).alias(f"n_{outcome}")
            for outcome in outcome_types
        ),
    )
    # The running total uses a single array, which holds only one small struct per batch.
    batches = counts.agg(
        sort_array(collect_list(struct(*counts.columns))).alias("batches")
    )
    insert_counts = F.slice(col("batches.n_inserted"), 1, col("pos") + 1)
    running_total = aggregate(
        insert_counts, lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    batch_totals = batches.select("batches", posexplode("batches")).select(
        "col.*", running_total.alias("n_total")
    )
    return batch_totals.filter(isnotnull("batch_no"))
