"""Export history rows as JSON Lines for the web page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    concat_ws,
    from_json,
    lit,
    struct,
    to_json,
)

from leaselake.schema import HISTORY_SCHEMA, to_ddl

# Escape non-ASCII characters so Unicode line separators can't split a record across lines.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
}


def export_json(df: DataFrame, export_dir: str) -> None:
    """Write `records` (objects keyed by column) and legacy `arrays` (values in column order)."""
    # Spark arrays hold a single type, so serialize each value separately and strip the brackets.
    json_values = (
        btrim(to_json(array(column), _JSON_OPTIONS), lit("[]"))
        for column in HISTORY_SCHEMA
    )
    formats = {
        "records": to_json(struct(*HISTORY_SCHEMA), _JSON_OPTIONS),
        "arrays": concat(lit("["), concat_ws(",", *json_values), lit("]")),
    }
    for name, json_col in formats.items():
        df.select(json_col).write.mode("overwrite").text(f"{export_dir}/{name}")


def read_json_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported records, returning the raw `json_text` and the parsed columns."""
    lines = spark.read.text(f"{export_dir}/records").toDF("json_text")
    parsed_df = lines.withColumn(
        "record", from_json("json_text", to_ddl(HISTORY_SCHEMA), {"mode": "FAILFAST"})
    )
    first_col, *other_cols = HISTORY_SCHEMA
    return parsed_df.select("json_text", "record.*").select(
        first_col, "json_text", *other_cols
    )
