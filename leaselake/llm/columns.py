"""Helpers for adding columns to a DataFrame whose schema is not known in advance."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    transform,
    when,
    xxhash64,
)

MAX_BROADCAST_BYTES = 64 << 20


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def row_identity(id_col: str, *content_cols: str) -> dict[str, Column]:
    """Return a key that identifies a row across scans. A content hash disambiguates shared IDs."""
    hash_inputs = [
        expr for name in content_cols for expr in (isnull(name), text_or_empty(name))
    ]
    return {"doc_id": col(id_col), "fingerprint": xxhash64(*hash_inputs)}


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda references it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast join hint if the measured size is at most `MAX_BROADCAST_BYTES`."""
    return broadcast(df) if n_bytes <= MAX_BROADCAST_BYTES else df


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in `df` starts with."""
    prefix = "_spare"
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix = f"_{prefix}"
    return prefix


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns. `explode` stops downstream filters from recomputing it."""
    temp_col = unused_column_prefix(df)
    df = df.select("*", explode(array(struct)).alias(temp_col))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in fields}).drop(temp_col)


def join_lookup(
    df: DataFrame, join_keys: Mapping[str, Column], lookup_df: DataFrame
) -> DataFrame:
    """Left join a lookup table with one row per key, adding its non-key columns to `df`.

    `join_keys` maps each key column of `lookup_df` to an expression on `df`. The join is null-safe.
    """
    prefix = unused_column_prefix(df)
    prefixed_df = lookup_df.toDF(
        *(f"{prefix}_their_{name}" for name in lookup_df.columns)
    )
    # Compute the keys before the join. Inlining them in the join condition would shuffle their
    # inputs, which can be entire documents.
    key_cols = {f"{prefix}_our_{name}": expr for name, expr in join_keys.items()}
    conditions = [
        col(f"{prefix}_our_{name}").eqNullSafe(col(f"{prefix}_their_{name}"))
        for name in join_keys
    ]
    value_cols = {
        name: col(f"{prefix}_their_{name}")
        for name in lookup_df.columns
        if name not in join_keys
    }
    joined_df = df.withColumns(key_cols).join(prefixed_df, conditions, "left")
    return joined_df.withColumns(value_cols).drop(*key_cols, *prefixed_df.columns)


def rewrite_text(
    docs: DataFrame,
    clean_fn: Callable[[DataFrame], DataFrame],
    *required_cols: str,
    text: str = "text",
) -> DataFrame:
    """Return the rows `clean_fn` keeps, in the schema of `docs`, with `clean_text` as their text.

    `clean_fn` sees only `text` and `required_cols`, so its output cannot overwrite other columns.
    Where the text changes, `n_chars` is updated if present; other rows are returned unchanged.
    """
    # Pack the row into a struct without its text, so a shuffle in `clean_fn` doesn't move it twice.
    row_struct = F.struct("*").withField(text, lit("")).alias("_row")
    cleaned_df = clean_fn(
        docs.select(row_struct, col(text).alias("text"), *required_cols)
    )
    new_text = when(col("clean_text") != text_or_empty("text"), col("clean_text"))
    new_col, old_col = (
        unused_column_prefix(docs) + suffix for suffix in ("_new", "_old")
    )
    updates = {text: coalesce(new_col, old_col)}
    if "n_chars" in docs.columns:
        length = F.length(new_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(length, "n_chars")
    unpacked_df = cleaned_df.select(
        "_row.*", new_text.alias(new_col), col("text").alias(old_col)
    )
    return unpacked_df.withColumns(updates).drop(new_col, old_col)
