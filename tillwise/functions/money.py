"""Exact money arithmetic and display.

Sales are stored as doubles with at most four decimals. A sum converts each
value to an exact ``decimal(18,4)`` and adds its integer number of
ten-thousandths as two longs, whole millions and the rest: exact, independent
of the order in which partitions combine, and faster than a decimal sum (whose
wide buffer is handled as a big decimal). Neither long can overflow below
9 * 10**12 values. Totals are returned as ``decimal(38,4)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.parsing import SALES_TYPE


def as_money(c: Column | str) -> Column:
    """A stored sales value as an exact ``decimal(18,4)``."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(SALES_TYPE)


UNITS_PER_DOLLAR = 10000


def money_units(c: Column | str) -> Column:
    """A sales value as a whole number of ten-thousandths of a dollar."""
    return (as_money(c) * F.lit(UNITS_PER_DOLLAR)).cast("long")


def exact_sum(c: Column | str) -> Column:
    """Exact sum of the non-null values as ``decimal(38,4)``, 0 when there are none."""
    units, million = money_units(c), F.lit(1_000_000).cast("long")
    rest = units % million
    total = lambda part: F.coalesce(F.sum(part), F.lit(0).cast("long")).cast("decimal(20,0)")
    # A million ten-thousandths are a hundred dollars.
    return (total(((units - rest) / million).cast("long")) * F.lit(Decimal(100))
            + total(rest) * F.lit(Decimal("0.0001"))).cast("decimal(38,4)")


def exact_sum_double(c: Column | str) -> Column:
    """``exact_sum`` returned as a double."""
    return exact_sum(c).cast("double")


def format_currency(c: Column | str) -> Column:
    """``$`` and the amount with comma thousands separators and two decimals,
    exact halves rounded to even: 1234567.125 gives ``$1,234,567.12``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("$"), F.format_number(c.cast("double"), 2))
