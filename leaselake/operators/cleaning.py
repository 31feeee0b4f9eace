"""Convert raw string rows to typed, deduplicated rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from leaselake.functions.conversion import (
    is_missing,
    missing_to_null,
    nan_to_null,
    to_date,
    to_integer,
    to_money,
    to_number,
)
from leaselake.operators.ordering import with_positions
from leaselake.schema import CLEANED_SCHEMA, FIELDS, SNAPSHOT_SCHEMA

ConversionRules = Mapping[str, Callable[[Column], Column]]

# Converter for each non-string field. Identifiers such as zip and unit_no remain strings.
CONVERSION_RULES: ConversionRules = {
    "built": to_integer,
    "units": to_integer,
    "stories": to_integer,
    "rating": to_number,
    "num_ratings": to_integer,
    "unit_beds": to_integer,
    "unit_baths": to_number,
    "unit_price": to_money,
    "unit_sqft": to_integer,
    "unit_avail": to_date,
}


def convert_fields(
    raw: DataFrame, rules: ConversionRules = CONVERSION_RULES
) -> DataFrame:
    """Cast listing fields to their cleaned types and replace missing-value markers with null.

    Rules for columns absent from `raw` are skipped, and absent listing fields are added as null.
    """
    input_cols = set(raw.columns)
    converted = {}
    for name in input_cols.intersection([*FIELDS, *rules]):
        text = missing_to_null(col(name))
        converted[name] = rules[name](text) if name in rules else text
    for name, dtype in CLEANED_SCHEMA.items():
        converted[name] = converted.get(name, lit(None)).try_cast(dtype)
    return raw.withColumns(converted)


def drop_duplicate_rows(
    df: DataFrame, order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Deduplicate each day's rows on all fields (null-safe), keeping the first by `order_by`."""
    grouped = df.groupBy("snapshot_date", *FIELDS)
    if len(order_by) == 1:
        return grouped.agg(F.min(order_by[0]).alias(order_by[0]))
    first_rows = grouped.agg(F.min(struct(*order_by)).alias("first"))
    return first_rows.select("snapshot_date", *FIELDS, "first.*")


def clean_rows(
    raw: DataFrame,
    rules: ConversionRules = CONVERSION_RULES,
    order_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Convert raw snapshots and then deduplicate them, so '4' and '4.0' count as the same value.

    Unless `order_by` includes `row_id`, rows are numbered within each day by `order_by`.
    """
    cleaned = drop_duplicate_rows(convert_fields(raw, rules), order_by)
    if "row_id" not in order_by:
        cleaned = with_positions(cleaned, order_by, "row_id", within=["snapshot_date"])
    return cleaned.select(*SNAPSHOT_SCHEMA)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def build_quality_report(
    raw: DataFrame, rules: ConversionRules = CONVERSION_RULES
) -> DataFrame:
    """Report missing and invalid counts per day and field, with the most common invalid value.

    Values are aggregated first so that each distinct value is converted only once.
    """
    field_name = col("field_name")
    value = col("value")
    count = col("n")
    value_counts = (
        raw.unpivot("snapshot_date", list(FIELDS), "field_name", "value")
        .withColumn("is_missing", is_missing(value))
        .withColumn(
            "value", when(field_name.isin(list(rules)) & ~col("is_missing"), value)
        )
        .groupBy("snapshot_date", "field_name", "is_missing", "value")
        .agg(F.count("*").alias("n"))
    )
    conversion_failed = lit(False)
    for rule in dict.fromkeys(rules.values()):
        rule_fields = [field for field in rules if rules[field] is rule]
        conversion_failed |= field_name.isin(rule_fields) & isnull(rule(value))
    n_invalid = col("n_invalid")
    return (
        value_counts.withColumn(
            "n_invalid", when(value.isNotNull() & conversion_failed, count).otherwise(0)
        )
        .groupBy("snapshot_date", "field_name")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(col("is_missing"), count).otherwise(0)).alias("n_missing"),
            F.sum(n_invalid).alias("n_invalid"),
            F.min(when(n_invalid > 0, struct(-count, value)))["value"].alias(
                "top_invalid"
            ),
        )
    )
