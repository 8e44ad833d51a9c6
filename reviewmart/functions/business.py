"""Business rules shared by several jobs: line amounts, cancellations and regions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# States counted as the West region; every other value, NULL included, is East.
WEST_STATES = (
    "Alaska",
    "Arizona",
    "California",
    "Colorado",
    "Hawaii",
    "Idaho",
    "Montana",
    "Nevada",
    "New Mexico",
    "Oregon",
    "Utah",
    "Washington",
    "Wyoming",
)


def line_amount(quantity: Column | None = None, unit_price: Column | None = None) -> Column:
    """quantity x unit_price, exact in decimal; NULL when either is NULL."""
    q = F.col("quantity") if quantity is None else quantity
    p = F.col("unit_price") if unit_price is None else unit_price
    return q * p


def is_cancellation(invoice_number: Column | None = None) -> Column:
    """True when the invoice number starts with upper-case 'C'; false for NULL."""
    inv = F.col("invoice_number") if invoice_number is None else invoice_number
    return F.coalesce(inv.startswith("C"), F.lit(False))


def region_bucket(
    location: Column,
    members: Iterable[str] = WEST_STATES,
    label: str = "West",
    fallback: str = "East",
) -> Column:
    """``label`` when the value is exactly one of ``members``, else ``fallback``."""
    return F.when(location.isin(list(members)), F.lit(label)).otherwise(F.lit(fallback))
