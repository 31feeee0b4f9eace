"""Rent-per-square-foot expressions over the `unit_price` and `unit_sqft` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when


def has_rent_and_area() -> Column:
    """Check that rent and area are both positive, as required for log transforms."""
    return (col("unit_price") > 0) & (col("unit_sqft") > 0)


def price_per_sqft() -> Column:
    """Return the unrounded rent per square foot, or null without a rent and a positive area."""
    area = col("unit_sqft")
    return when(area > 0, col("unit_price").cast("double") / area.cast("double"))


def decimal_price_per_sqft() -> Column:
    """Return the rent per square foot as a six-place decimal, so sums don't depend on row order."""
    # Widening the divisor gives the quotient enough scale to avoid double-rounding errors.
    area = col("unit_sqft").cast("decimal(16,2)")
    return try_divide("unit_price", area).cast("decimal(16,6)")
