"""Table locations and declared schemas.

Every reader binds columns by name and casts to the declared type, so the
column order of a file never matters and every scan reads only the columns
a query asks for (Parquet column pruning and filter pushdown stay intact).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 18 business fields of a landed order line, in export order.
BUSINESS_FIELDS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name", "sales",
)
# The business fields that arrive as text.
TEXT_FIELDS = BUSINESS_FIELDS[1:]
# Columns describing the landed file a line came from.
LANDING_FIELDS = ("file_name", "landed_at")

RAW_LINE_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in TEXT_FIELDS]
    + [T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType())]
)

DIM_CUSTOMER_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in (
    "customer_id", "customer_name", "segment", "country", "city", "state", "postal_code", "region")])
DIM_PRODUCT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in (
    "product_id", "product_name", "category", "sub_category")])
DIM_TIME_SCHEMA = T.StructType([
    T.StructField("time_id", T.LongType()), T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("day", T.IntegerType())])
FACT_SALES_SCHEMA = T.StructType([
    T.StructField("sales_id", T.LongType()), T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("time_id", T.LongType()), T.StructField("ship_mode", T.StringType()),
    T.StructField("sales", T.DoubleType())])
STATE_CENTERS_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("state_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())])

STAR_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "dim_time": DIM_TIME_SCHEMA,
    "fact_sales": FACT_SALES_SCHEMA,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_table(spark: SparkSession, base_dir: str, name: str,
                       schema: T.StructType | None = None) -> DataFrame:
    """``<base_dir>/<name>.parquet`` conformed to ``schema`` when one is given."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return conform(df, schema) if schema is not None else df


def read_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed raw order lines, all business fields as exported."""
    return read_parquet_table(spark, base_dir, "order_lines", RAW_LINE_SCHEMA)


def read_state_centers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_parquet_table(spark, base_dir, "state_centers", STATE_CENTERS_SCHEMA)


@dataclass(frozen=True)
class Star:
    """The four tables of the sales star schema."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_time: DataFrame
    fact_sales: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_star(spark: SparkSession, base_dir: str) -> Star:
    """The star schema stored as ``<name>.parquet`` folders under ``base_dir``."""
    return Star(**{name: read_parquet_table(spark, base_dir, name, schema)
                   for name, schema in STAR_SCHEMAS.items()})


def register_star_views(star: Star, state_centers: DataFrame | None = None) -> None:
    """Register the star tables as temporary views so reports can also be written in SQL."""
    for name in STAR_SCHEMAS:
        star.table(name).createOrReplaceTempView(name)
    if state_centers is not None:
        state_centers.createOrReplaceTempView("state_centers")
