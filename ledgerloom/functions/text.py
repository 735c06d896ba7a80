"""Display text for amounts, hours and quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_label(amount: Column, symbol: Column) -> Column:
    """symbol + amount with thousands separators and 2 decimals; '-' before the symbol.

    The amount is rounded half away from zero first, because format_number
    alone rounds half to even.
    """
    r = F.round(amount.cast("decimal(38,9)"), 2)
    body = F.format_number(F.abs(r), 2)
    return F.when(amount.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(r < 0, F.lit("-")).otherwise(F.lit("")), symbol, body)
    )


def plain_amount(amount: Column) -> Column:
    """Two decimals without thousands separators ('1234.50')."""
    return F.round(amount, 2).cast("decimal(38,2)").cast("string")


def hour_label(hour: Column) -> Column:
    """0 → '12AM', 11 → '11AM', 12 → '12PM', 23 → '11PM'."""
    h12 = F.when(F.pmod(hour, F.lit(12)) == 0, F.lit(12)).otherwise(F.pmod(hour, F.lit(12)))
    return F.concat(h12.cast("string"), F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")))


def trim_decimal(x: Column) -> Column:
    """A decimal without trailing zeros: 2.000 → '2', 0.125 → '0.125'."""
    s = x.cast("string")
    stripped = F.regexp_replace(s, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(stripped, r"\.$", "")
