"""Build small listing DataFrames, using defaults for any field a test does not specify."""

from datetime import date
from decimal import Decimal

from leaselake.schema import HISTORY_SCHEMA, SNAPSHOT_SCHEMA
from tests.support import table

DEFAULT_UNIT = {
    "id": "p",
    "unit_no": "1",
    "name": "Oak Court",
    "city": "Ash",
    "neighborhood": "Hill",
    "management": "acme",
    "rating": 4.0,
    "num_ratings": 10,
    "unit_beds": 2,
    "unit_baths": 1.0,
    "unit_price": 1000.0,
    "unit_sqft": 500,
}


def day(n: int) -> date:
    return date(2025, 1, n)


def cleaned(spark, *rows: dict):
    """Build a cleaned-layer DataFrame, assigning `row_id` in argument order."""
    full_rows = [
        {**DEFAULT_UNIT, "row_id": n, "snapshot_date": day(1), **row}
        for n, row in enumerate(rows)
    ]
    return table(spark, full_rows, SNAPSHOT_SCHEMA)


def history(spark, *rows: dict):
    """Build a unit history DataFrame, assigning `unit_id` in argument order."""
    full_rows = [
        {**DEFAULT_UNIT, "unit_id": n, "ingested_at": day(1), **row}
        for n, row in enumerate(rows)
    ]
    decimal_columns = [
        name
        for name, data_type in HISTORY_SCHEMA.items()
        if data_type.startswith("decimal")
    ]
    for row in full_rows:
        row.update(
            {
                name: Decimal(str(row[name]))
                for name in decimal_columns
                if row[name] is not None
            }
        )
    return table(spark, full_rows, HISTORY_SCHEMA)
