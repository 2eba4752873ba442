"""Column expressions that type raw order-line text.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that an export writes for a missing value. These are the default
# missing-value markers of the common CSV readers, matched exactly
# (case-sensitive, no trimming).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Day/month/year with one- or two-digit day and month and a four-digit year.
DAY_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Digits, optionally followed by a decimal point and zeros ("42420.0").
POSTAL_CODE = r"^[0-9]+(\.0+)?\z"
# A plain decimal number with an optional sign.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

SALES_TYPE = "decimal(18,4)"


def is_missing(c: Column | str) -> Column:
    """True when the value is null or one of the missing-value tokens (compared as text)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | c.cast("string").isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The value, or null when it is a missing-value token."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~is_missing(c), c)


def parse_day_first_date(c: Column | str) -> Column:
    """``d/M/yyyy`` text to a date; anything else, including padding spaces or
    impossible dates such as 31/2, gives null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DAY_FIRST_DATE), F.try_to_date(c, "d/M/yyyy"))


def parse_postal_code(c: Column | str) -> Column:
    """Postal-code text to an integer; leading zeros vanish, ``.0`` suffixes are
    accepted and anything else gives null."""
    c = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(c, r"^([0-9]+)", 1)
    return F.when(c.rlike(POSTAL_CODE), _try_cast(digits, "bigint"))


def parse_sales(c: Column | str) -> Column:
    """Decimal text to ``decimal(18,4)``, rounded half away from zero; text that
    is not a plain decimal number, or does not fit, gives null."""
    c = F.col(c) if isinstance(c, str) else c
    # The fifth decimal alone decides the rounding; a cast of all of them would round first.
    wide = _try_cast(F.regexp_replace(c, r"(\.[0-9]{5})[0-9]+\z", "$1"), "decimal(38,18)")
    return F.when(c.rlike(DECIMAL_NUMBER), _try_cast(F.round(wide, 4), SALES_TYPE))


def _try_cast(c: Column, to: str) -> Column:
    return c.try_cast(to)
