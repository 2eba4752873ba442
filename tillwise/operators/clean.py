"""Typing and cleaning of landed order lines.

One narrow pass (no shuffle): missing-value tokens become nulls, dates,
postal codes and sales are typed, and each line is either kept, with eight
date columns added, or set aside with the first reason it fails. Exact
repeats are kept: a line is never deduplicated by value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import month_label
from tillwise.functions.parsing import (
    is_missing, null_if_missing, parse_day_first_date, parse_postal_code, parse_sales,
)
from tillwise.sources.tables import BUSINESS_FIELDS, LANDING_FIELDS, RAW_LINE_SCHEMA, TEXT_FIELDS, conform

# Typed fields and their parsers.
PARSERS = {
    "order_date": parse_day_first_date,
    "ship_date": parse_day_first_date,
    "postal_code": parse_postal_code,
    "sales": parse_sales,
}

# Reasons a line is rejected, in the order they are tested.
REJECT_REASONS = ("missing_value", "bad_order_date", "bad_ship_date", "bad_postal_code", "bad_sales")

CLEAN_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "country", "city", "state", "postal_code", "region", "product_id", "category",
    "sub_category", "product_name", "sales", "order_month_year", "ship_month_year", "order_day",
    "order_month", "order_year", "ship_day", "ship_month", "ship_year", "file_name", "landed_at",
)
# Columns counted in the cleaned shape: business fields plus the eight date columns.
CLEANED_SHAPE_COLUMNS = len(BUSINESS_FIELDS) + 8


def any_missing(fields=BUSINESS_FIELDS) -> Column:
    return reduce(lambda a, b: a | b, [is_missing(F.col(c)) for c in fields])


def scan_raw_lines(raw: DataFrame) -> DataFrame:
    """Raw lines bound by name to the declared text schema, tokens mapped to null."""
    raw = conform(raw, RAW_LINE_SCHEMA)
    return raw.select("row_id", *[null_if_missing(c).alias(c) for c in TEXT_FIELDS], *LANDING_FIELDS)


def _with_parsed(raw: DataFrame) -> DataFrame:
    """Raw columns plus ``_p_<field>`` typed values, ``_bad_<field>`` flags and ``_missing``."""
    raw = conform(raw, RAW_LINE_SCHEMA)
    typed = {f"_p_{name}": parse(F.col(name)) for name, parse in PARSERS.items()}
    out = raw.withColumns(typed)
    flags = {f"_bad_{name}": ~is_missing(F.col(name)) & F.col(f"_p_{name}").isNull() for name in PARSERS}
    return out.withColumns({**flags, "_missing": any_missing()})


def parse_line_fields(raw: DataFrame) -> DataFrame:
    """Typed dates, postal code and sales of every line, with failure flags."""
    p = _with_parsed(raw)
    return p.select(
        "row_id", *[F.col(f"_p_{n}").alias(n) for n in PARSERS],
        *[F.col(f"_bad_{n}").alias(f"{n}_bad") for n in PARSERS],
        F.col("_missing").alias("any_missing"))


def _reason() -> Column:
    return (F.when(F.col("_missing"), F.lit("missing_value"))
            .when(F.col("_bad_order_date"), F.lit("bad_order_date"))
            .when(F.col("_bad_ship_date"), F.lit("bad_ship_date"))
            .when(F.col("_bad_postal_code"), F.lit("bad_postal_code"))
            .when(F.col("_bad_sales"), F.lit("bad_sales")))


def classify_lines(raw: DataFrame) -> DataFrame:
    """Every line with its typed fields and ``reason`` (null when the line is kept)."""
    return _with_parsed(raw).withColumn("reason", _reason())


def _enriched(classified: DataFrame) -> DataFrame:
    od, sd = F.col("_p_order_date"), F.col("_p_ship_date")
    typed = {name: F.col(f"_p_{name}") for name in PARSERS}
    return classified.withColumns({
        **typed,
        "order_month_year": month_label(od), "ship_month_year": month_label(sd),
        "order_day": F.dayofmonth(od), "order_month": F.month(od), "order_year": F.year(od),
        "ship_day": F.dayofmonth(sd), "ship_month": F.month(sd), "ship_year": F.year(sd),
    }).select(*CLEAN_COLUMNS)


def kept_lines(classified: DataFrame) -> DataFrame:
    """The cleaned lines of a ``classify_lines`` result."""
    return _enriched(classified.filter(F.col("reason").isNull()))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantined lines of a ``classify_lines`` result with their reason."""
    return classified.filter(F.col("reason").isNotNull()).select("row_id", "file_name", "reason")


def clean_orders(raw: DataFrame) -> DataFrame:
    """Complete, typed, date-enriched lines; exact repeats are kept."""
    return kept_lines(classify_lines(raw))


def quarantine_rejected_lines(raw: DataFrame) -> DataFrame:
    """Every line the cleaning drops, with the first reason it fails."""
    return rejected_lines(classify_lines(raw))


def quarantine_reasons_by_file(raw: DataFrame) -> DataFrame:
    """Rejected lines per landed file and first failing reason, with the file's
    total lines: points at exports that arrive broken."""
    counts = classify_lines(raw).groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))
    # A file has one row for its kept lines and one per reason.
    read = counts.withColumn("lines_read", F.sum("lines").over(Window.partitionBy("file_name")))
    return read.filter(F.col("reason").isNotNull() & F.col("file_name").isNotNull()).select(
        "file_name", "reason", "lines", "lines_read")
