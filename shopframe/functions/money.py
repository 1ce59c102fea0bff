"""Exact decimal money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_TOTAL_TYPE = "decimal(12,2)"


def line_total(quantity: Column, unit_price: Column, discount_percent: Column) -> Column:
    """quantity × unit_price × (100 − discount) / 100, rounded half away from zero to cents.

    A NULL discount is the omitted default 0. The product is exact decimal
    arithmetic; a value that does not fit ``decimal(12,2)`` becomes NULL.
    """
    discount = F.coalesce(discount_percent, F.lit(0).cast("decimal(5,2)"))
    gross = quantity.cast("decimal(10,0)") * unit_price * (F.lit(100).cast("decimal(3,0)") - discount)
    exact = gross * F.lit("0.01").cast("decimal(3,2)")
    return F.round(exact, 2).try_cast(LINE_TOTAL_TYPE)


def loyalty_points(total_amount: Column) -> Column:
    """Points earned by one order: floor(total / 100), floored per order."""
    return F.floor(total_amount / F.lit(100)).cast("bigint")
