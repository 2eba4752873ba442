"""Date expressions for reports and forecast features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days from 0001-01-01 (day 1 of the proleptic Gregorian calendar) to 1970-01-01.
ORDINAL_OF_UNIX_EPOCH = 719163

# The calendar features of the monthly forecast models, in model order.
CALENDAR_FEATURES = ("month", "year", "day_of_year", "quarter")


def month_label(c: Column | str) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(c, "yyyy-MM")


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the given calendar month."""
    return F.make_date(F.col(year) if isinstance(year, str) else year,
                       F.col(month) if isinstance(month, str) else month, F.lit(1))


def date_ordinal(c: Column | str) -> Column:
    """Day number with 0001-01-01 as 1 (2017-11-08 is 736641)."""
    return F.unix_date(F.col(c) if isinstance(c, str) else c) + F.lit(ORDINAL_OF_UNIX_EPOCH)


def calendar_feature_columns(c: Column | str) -> dict[str, Column]:
    """month, year, day_of_year and quarter of a date, keyed by feature name."""
    c = F.col(c) if isinstance(c, str) else c
    return {
        "month": F.month(c),
        "year": F.year(c),
        "day_of_year": F.dayofyear(c),
        "quarter": F.quarter(c),
    }
