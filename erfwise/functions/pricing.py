"""Column expressions for sales: the cleaning rule, price per m² and the luxury flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A sale is luxury when its price is strictly above this many rand.
LUXURY_THRESHOLD_ZAR = 3_000_000

#: The nine columns of a landed sales row, in table order.
SALES_COLUMNS = ("sale_id", "date", "region", "suburb", "property_type",
                 "price_zar", "sq_meters", "source_file", "landed_at")


def is_clean_sale(price: str = "price_zar", area: str = "sq_meters") -> Column:
    """A usable sale has a price (zero and negative prices stay) and a positive area."""
    return F.col(price).isNotNull() & (F.col(area) > 0)


def price_per_sqm(price: str = "price_zar", area: str = "sq_meters") -> Column:
    """Unrounded price ÷ area as a double; null for a null operand or a zero area."""
    return F.try_divide(F.col(price).cast("double"), F.col(area).cast("double"))


def rounded_price_per_sqm(price: str = "price_zar", area: str = "sq_meters",
                          places: int = 2) -> Column:
    """Price ÷ area rounded half away from zero; null when the area is 0 or missing."""
    return F.round(price_per_sqm(price, area), places)


def is_luxury(price: str = "price_zar", threshold: int = LUXURY_THRESHOLD_ZAR) -> Column:
    """True strictly above ``threshold``, false at or below it, null for a null price."""
    return F.col(price) > F.lit(threshold)
