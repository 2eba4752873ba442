"""The cleaning job and the raw-line profiles, over a folder holding
``order_lines.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillwise.operators import clean, profile
from tillwise.session import new_run_folder, remove_run_folder
from tillwise.sources.csv_io import read_csv, write_csv
from tillwise.sources.tables import BUSINESS_FIELDS, read_order_lines


def scan_raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.scan_raw_lines(read_order_lines(spark, base_dir))


def parse_line_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.parse_line_fields(read_order_lines(spark, base_dir))


def clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the cleaning job into a folder of this run; returns the cleaned table."""
    out = new_run_folder(spark, "cleaned")
    run_cleaning(spark, read_order_lines(spark, base_dir), out)
    return spark.read.schema(clean_schema()).parquet(f"{out}/cleaned_lines")


def quarantine_rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.quarantine_rejected_lines(read_order_lines(spark, base_dir))


def quarantine_reasons_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.quarantine_reasons_by_file(read_order_lines(spark, base_dir))


def preview_lines(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    return profile.preview_lines(read_order_lines(spark, base_dir), n)


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.table_shape(read_order_lines(spark, base_dir))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.describe_numeric(read_order_lines(spark, base_dir))


def column_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.column_info(read_order_lines(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.null_counts(read_order_lines(spark, base_dir))


def rows_with_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.rows_with_nulls(read_order_lines(spark, base_dir))


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.approx_column_profile(read_order_lines(spark, base_dir))


def clean_schema() -> T.StructType:
    """Declared schema of the cleaned lines."""
    types = {"row_id": T.LongType(), "order_date": T.DateType(), "ship_date": T.DateType(),
             "postal_code": T.LongType(), "sales": T.DecimalType(18, 4), "landed_at": T.TimestampType()}
    ints = {"order_day", "order_month", "order_year", "ship_day", "ship_month", "ship_year"}
    return T.StructType([T.StructField(c, types.get(c, T.IntegerType() if c in ints else T.StringType()))
                         for c in clean.CLEAN_COLUMNS])


def export_cleaned_csv_to(spark: SparkSession, cleaned: DataFrame, target: str,
                          mode: str = "errorifexists") -> DataFrame:
    """Write cleaned lines as headed CSV to ``target`` and return them read back
    with the cleaned schema. ``mode="overwrite"`` replaces what the folder holds."""
    write_csv(cleaned, target, mode=mode)
    return read_csv(spark, target, clean_schema())


def export_cleaned_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the landed lines, export them as CSV to a fresh folder of this run and read them back."""
    target = new_run_folder(spark, "cleaned_csv")
    return export_cleaned_csv_to(spark, clean.clean_orders(read_order_lines(spark, base_dir)), target, mode="overwrite")


def run_cleaning(spark: SparkSession, raw: DataFrame, out_dir: str, csv_dir: str | None = None) -> DataFrame:
    """The cleaning job: write cleaned lines and quarantined lines as Parquet tables
    under ``out_dir`` and return the before/after shape report. The cleaned lines
    are also written as headed CSV to ``csv_dir`` if one is given.

    The raw lines are parsed once, into a staged copy that both tables are
    written from; the report counts the written rows.
    """
    staged = new_run_folder(spark, "classified")
    clean.classify_lines(raw).write.parquet(staged)
    classified = spark.read.parquet(staged)
    written = []
    for name, rows in (("cleaned_lines", clean.kept_lines(classified)), ("quarantine", clean.rejected_lines(classified))):
        rows.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        written.append(spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}").count())
    if csv_dir:
        write_csv(clean.kept_lines(classified), csv_dir)
    remove_run_folder(spark, staged)
    return spark.createDataFrame([("raw", sum(written), len(BUSINESS_FIELDS)),
                                  ("cleaned", written[0], clean.CLEANED_SHAPE_COLUMNS)],
                                 "stage string, n_rows long, n_cols int")
