"""Profiles of the raw landed lines: preview, shape, statistics, nulls.

Every profile is one aggregation over the scan (or a top-k), computed on the
executors; only the small profile table reaches the caller.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.parsing import is_missing
from tillwise.operators.clean import CLEANED_SHAPE_COLUMNS, classify_lines, scan_raw_lines
from tillwise.operators.sequence import exact_quantiles
from tillwise.session import new_run_folder
from tillwise.sources.tables import BUSINESS_FIELDS, RAW_LINE_SCHEMA, conform


def preview_lines(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lines with the smallest row_id (a top-k, not a full sort)."""
    return scan_raw_lines(raw).orderBy("row_id").limit(n)


def table_shape(raw: DataFrame) -> DataFrame:
    """Row and column counts before and after cleaning, from one pass."""
    counts = classify_lines(raw).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("reason").isNull()).alias("clean_rows"))
    shapes = F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw_rows").alias("n_rows"),
                 F.lit(len(BUSINESS_FIELDS)).alias("n_cols")),
        F.struct(F.lit("cleaned").alias("stage"), F.col("clean_rows").alias("n_rows"),
                 F.lit(CLEANED_SHAPE_COLUMNS).alias("n_cols")))
    return counts.select(F.explode(shapes).alias("s")).select(
        "s.stage", F.col("s.n_rows").cast("long").alias("n_rows"), F.col("s.n_cols").cast("int").alias("n_cols"))


NUMERIC_FIELDS = ("row_id", "postal_code", "sales")
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def numeric_values(raw: DataFrame) -> DataFrame:
    """Typed values of the numeric raw fields; missing and unparseable ones are null."""
    parsed = classify_lines(raw)
    return parsed.select(F.col("row_id").cast("double").alias("row_id"),
                         F.col("_p_postal_code").cast("double").alias("postal_code"),
                         F.col("_p_sales").cast("double").alias("sales"))


def describe_numeric(raw: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per numeric field.

    The typed values are written once below the checkpoint folder (one parse
    of the raw lines, lineage cut); all
    moments come from one aggregation; quartiles are exact order statistics
    found without gathering any column into one task.
    """
    spark = raw.sparkSession
    staged = f"{new_run_folder(spark, 'describe')}/values"
    numeric_values(raw).write.parquet(staged)
    values = spark.read.parquet(staged)
    aggs = []
    for name in NUMERIC_FIELDS:
        aggs += [F.count(name).alias(f"{name}__n"), F.avg(name).alias(f"{name}__mean"),
                 F.when(F.count(name) >= 2, F.stddev_samp(name)).alias(f"{name}__std"),
                 F.min(name).alias(f"{name}__min"), F.max(name).alias(f"{name}__max")]
    moments = values.agg(*aggs)
    one = F.lit(1).alias("_one")
    parts = []
    for name in NUMERIC_FIELDS:
        quart = exact_quantiles(values.select(name), name, QUARTILES)
        # Both sides are single rows, matched on a constant key.
        row = moments.select("*", one).join(F.broadcast(quart.select("*", one)), "_one", "left").select(
            F.lit(name).alias("column_name"), F.col(f"{name}__n").cast("long").alias("n"),
            F.col(f"{name}__mean").alias("mean"), F.col(f"{name}__std").alias("std"),
            F.col(f"{name}__min").alias("min"), "q25", "q50", "q75", F.col(f"{name}__max").alias("max"))
        parts.append(row)
    return reduce(DataFrame.unionByName, parts)


def column_info(raw: DataFrame) -> DataFrame:
    """Name, position, Spark SQL type and non-null count of each scanned column."""
    scanned = scan_raw_lines(raw)
    counts = scanned.agg(*[F.count(c).alias(c) for c in scanned.columns])
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f.name).cast("long").alias("non_null"))
               for i, f in enumerate(scanned.schema.fields, start=1)]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def null_counts(raw: DataFrame) -> DataFrame:
    """Missing values per business field, largest first (ties by name)."""
    raw = conform(raw, RAW_LINE_SCHEMA)
    counts = raw.agg(*[F.count_if(is_missing(F.col(c))).alias(c) for c in BUSINESS_FIELDS])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n_missing"))
               for c in BUSINESS_FIELDS]
    long = counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    # A window over the 18 profile rows.
    rank = F.row_number().over(Window.orderBy(F.col("n_missing").desc(), F.col("column_name")))
    return long.select("column_name", "n_missing", rank.cast("int").alias("rank"))


def rows_with_nulls(raw: DataFrame) -> DataFrame:
    """Scanned lines with at least one missing business field."""
    scanned = scan_raw_lines(raw)
    return scanned.filter(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in BUSINESS_FIELDS]))


def approx_column_profile(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact non-missing counts and HyperLogLog++ distinct estimates per business field.

    Values are unpivoted to (field, text) pairs and grouped by field, so each
    task keeps one sketch per field instead of one wide row of 18 sketches
    (which defeats code generation and was several times slower).
    """
    scanned = scan_raw_lines(raw)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                for c in BUSINESS_FIELDS]))
    long = scanned.select(pairs.alias("p")).select("p.*")
    return long.groupBy("column_name").agg(
        F.count("value").alias("non_missing"),
        F.approx_count_distinct("value", rsd).alias("approx_distinct"))
