"""Column expressions for prices and platform commission."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The platform keeps 10% of what customers pay.
COMMISSION_RATE = Decimal("0.1")


def commission(sales: Column) -> Column:
    """Calculate the platform commission on ``sales`` using exact decimal arithmetic."""
    return (sales * F.lit(COMMISSION_RATE)).cast("decimal(25,2)")


def price_or_zero() -> Column:
    """Return the order price for use in totals, treating null as zero."""
    return F.coalesce("product_price", F.lit(0))
