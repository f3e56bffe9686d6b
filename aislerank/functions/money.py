"""Helpers that keep monetary amounts as exact decimals end to end."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

MONEY = "decimal(38,4)"
SMALLEST_AMOUNT = Decimal("0.0001")


def sum_money(amount: Column | str = "nmv") -> Column:
    """Sum the amounts as `MONEY`, returning null if all of them are null."""
    return F.sum(amount).cast(MONEY)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to `MONEY`."""
    return coalesce(amount, lit(0)).cast(MONEY)
