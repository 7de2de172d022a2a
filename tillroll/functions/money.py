"""Money expressions. Everything stays in decimal arithmetic, so rounding is exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARGIN_TYPE = "decimal(10,2)"


def list_margin(cost: Column | str = "costprice", sale: Column | str = "saleprice") -> Column:
    """Margin as a fraction of list price, ``(sale - cost) / sale``; null at a zero
    price or when either price is null. It may be negative."""
    cost_c = F.col(cost) if isinstance(cost, str) else cost
    sale_c = F.col(sale) if isinstance(sale, str) else sale
    return (sale_c - cost_c) / F.nullif(sale_c, F.lit(0))


def rounded_margin(value: Column) -> Column:
    """Round to cents of a unit, half away from zero, as ``decimal(10,2)``."""
    return F.round(value, 2).try_cast(MARGIN_TYPE)
