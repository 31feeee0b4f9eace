"""Listing fields and their schemas in each layer.

A schema is a dict mapping column names to SQL types, in column order.
"""

Schema = dict[str, str]

PROPERTY_FIELDS = (
    "id",
    "url",
    "name",
    "tel",
    "address",
    "city",
    "state",
    "zip",
    "neighborhood",
    "built",
    "units",
    "stories",
    "management",
    "rating",
    "num_ratings",
)
OFFER_FIELDS = (
    "unit_no",
    "unit_beds",
    "unit_baths",
    "unit_price",
    "unit_sqft",
    "unit_avail",
)
FIELDS = PROPERTY_FIELDS + OFFER_FIELDS

UNIT_KEY = ("id", "unit_no")
VALUE_FIELDS = tuple(field for field in FIELDS if field not in UNIT_KEY)
REVIEW_FIELDS = ("rating", "num_ratings")

RAW_SCHEMA: Schema = dict.fromkeys(FIELDS, "string")

CLEANED_SCHEMA: Schema = RAW_SCHEMA | {
    "built": "int",
    "units": "int",
    "stories": "int",
    "rating": "double",
    "num_ratings": "int",
    "unit_beds": "int",
    "unit_baths": "double",
    "unit_price": "double",
    "unit_sqft": "int",
    "unit_avail": "date",
}

SCRAPED_SCHEMA: Schema = CLEANED_SCHEMA | {"unit_price": "int", "unit_avail": "string"}

SERVING_SCHEMA: Schema = CLEANED_SCHEMA | {
    "rating": "decimal(4,2)",
    "unit_beds": "decimal(3,1)",
    "unit_baths": "decimal(3,1)",
    "unit_price": "decimal(10,2)",
    "unit_sqft": "decimal(10,2)",
}

# Update batches for the keyed table omit the review fields and encode dates as yyyyMMdd strings.
UPDATE_PAYLOAD_SCHEMA: Schema = {
    field: dtype
    for field, dtype in CLEANED_SCHEMA.items()
    if field not in REVIEW_FIELDS
} | {"unit_avail": "string"}

TEXT_FIELDS = tuple(
    field for field, dtype in SERVING_SCHEMA.items() if dtype == "string"
)
MAX_TEXT_LENGTH = 255

PAGE_SCHEMA: Schema = {
    "fetch_id": "bigint",
    "snapshot_date": "date",
    "fetched_at": "timestamp",
    "url": "string",
    "html": "string",
}
PAGE_POSITION_SCHEMA: Schema = {
    "fetch_id": "bigint",
    "plan_no": "int",
    "unit_pos": "int",
}
FILE_POSITION_SCHEMA: Schema = {"file_id": "bigint", "record_no": "int"}
SNAPSHOT_SCHEMA: Schema = {"row_id": "bigint", "snapshot_date": "date"} | CLEANED_SCHEMA
UPDATE_SCHEMA: Schema = {
    "row_id": "bigint",
    "batch_no": "int",
    "snapshot_date": "date",
} | UPDATE_PAYLOAD_SCHEMA
HISTORY_SCHEMA: Schema = (
    {"unit_id": "bigint"} | SERVING_SCHEMA | {"ingested_at": "date"}
)

TOP_MANAGEMENT_SCHEMA: Schema = {
    "management": "string",
    "avg_rating": "decimal(4,2)",
    "rating_count": "bigint",
    "ingested_at": "date",
}
TOP_NEIGHBORHOOD_SCHEMA: Schema = {
    "neighborhood": "string",
    "avg_price_per_sqft": "decimal(12,2)",
    "unit_count": "bigint",
    "ingested_at": "date",
}
SERVING_TABLES = {
    "unit": HISTORY_SCHEMA,
    "top_management": TOP_MANAGEMENT_SCHEMA,
    "top_neighborhood": TOP_NEIGHBORHOOD_SCHEMA,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a Spark DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
