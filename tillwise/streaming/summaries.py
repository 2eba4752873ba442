"""Summary tables kept current by upserting each landed file's lines.

A summary is a versioned table in a ``CommitLog``: the first version is built
from the warehouse, and every micro-batch writes the next version as the
previous one merged with the batch's per-key partial sums (existing keys
updated, new keys inserted), then commits it together with the names of the
landings it covered. A micro-batch that is replayed after a stop is
known by its number and skipped, and a file that lands again is left out, so
every line counts once. Sums are kept as exact decimals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import exact_sum
from tillwise.operators import clean
from tillwise.session import new_run_folder, remove_run_folder
from tillwise.sources.commit_log import CommitLog
from tillwise.sources.landings import landings_of, lines_of_first_landings
from tillwise.sources.tables import read_star
from tillwise.streaming.landing import landed_lines_stream, run_to_completion

SUMMARY = "summary"


def upsert(current: DataFrame, partial: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Merge partial sums into a summary: matching keys add up, new keys are inserted."""
    both = current.unionByName(partial)
    return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def run_summary_stream(spark: SparkSession, source: str, state_root: str, initial: DataFrame,
                       partial_of: Callable[[DataFrame], DataFrame], keys: list[str], sums: list[str],
                       max_files_per_trigger: int | None = None) -> CommitLog:
    """Keep the summary under ``state_root`` current with every file under ``source``."""
    log = CommitLog(spark, state_root)
    schema = initial.schema
    if log.latest(SUMMARY, schema) is None:
        attempt = log.new_attempt()
        log.write(SUMMARY, initial, attempt)
        log.commit(attempt, -1, spark.createDataFrame([], "file_name string, landed_at timestamp"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.has_step(batch_id):
            return
        # Stage the batch once and continue from the outer session (adaptive execution).
        batch_folder = new_run_folder(spark, "stream_batch")
        staged = f"{batch_folder}/classified"
        clean.classify_lines(batch).write.parquet(staged)
        classified = lines_of_first_landings(spark.read.parquet(staged), log.landings())
        if classified.isEmpty():
            remove_run_folder(spark, batch_folder)
            return
        # A file whose lines reach several micro-batches counts as a file once.
        seen = log.landings().select("file_name").distinct().withColumn("seen_before", F.lit(True))
        partial = partial_of(classified.join(seen, "file_name", "left"))
        merged = upsert(log.latest(SUMMARY, schema), partial.select(*schema.fieldNames()), keys, sums)
        attempt = log.new_attempt()
        log.write(SUMMARY, merged.select(*schema.fieldNames()), attempt)
        log.commit(attempt, batch_id, landings_of(classified))
        remove_run_folder(spark, batch_folder)

    run_to_completion(landed_lines_stream(spark, source, max_files_per_trigger), handle, f"{state_root}/_source")
    return log


def initial_monthly(star) -> DataFrame:
    """Facts joined to their date pair: exact sales and fact count per (year, month)."""
    joined = star.fact_sales.select("time_id", "sales").join(star.dim_time.select("time_id", "year", "month"),
                                                             "time_id")
    return joined.groupBy("year", "month").agg(exact_sum("sales").cast("decimal(38,4)").alias("sales_dec"),
                                               F.count(F.lit(1)).alias("lines"))


def monthly_partial(classified: DataFrame) -> DataFrame:
    cleaned = clean.kept_lines(classified)
    return cleaned.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        exact_sum("sales").cast("decimal(38,4)").alias("sales_dec"), F.count(F.lit(1)).alias("lines"))


def initial_customer_totals(star) -> DataFrame:
    facts = star.fact_sales.filter(F.col("customer_id").isNotNull())
    return facts.groupBy("customer_id").agg(exact_sum("sales").cast("decimal(38,4)").alias("sales_dec"),
                                            F.count(F.lit(1)).alias("lines"))


def customer_partial(classified: DataFrame) -> DataFrame:
    cleaned = clean.kept_lines(classified)
    return cleaned.groupBy("customer_id").agg(exact_sum("sales").cast("decimal(38,4)").alias("sales_dec"),
                                              F.count(F.lit(1)).alias("lines"))


def _source(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/order_line[s].parquet"


def incremental_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly summary from the warehouse under ``base_dir``, upserted with its landed lines."""
    log = run_summary_stream(spark, _source(base_dir), new_run_folder(spark, "monthly_summary"),
                             initial_monthly(read_star(spark, base_dir)), monthly_partial,
                             ["year", "month"], ["sales_dec", "lines"])
    out = log.latest(SUMMARY, initial_monthly(read_star(spark, base_dir)).schema)
    return out.select("year", "month", F.col("sales_dec").cast("double").alias("sales"),
                      F.col("lines").cast("long").alias("lines"))


def incremental_customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer totals from the warehouse under ``base_dir``, upserted with its landed lines."""
    initial = initial_customer_totals(read_star(spark, base_dir))
    log = run_summary_stream(spark, _source(base_dir), new_run_folder(spark, "customer_summary"),
                             initial, customer_partial, ["customer_id"], ["sales_dec", "lines"])
    out = log.latest(SUMMARY, initial.schema)
    return out.select("customer_id", F.col("sales_dec").cast("double").alias("total_sales"),
                      F.col("lines").cast("long").alias("total_lines"))


def hourly_landing_counts(raw: DataFrame) -> DataFrame:
    """Per clock hour of landing: files, lines read, lines kept by cleaning and their sales.

    Each file has one landing time, so it falls in exactly one hour.
    """
    classified = clean.classify_lines(raw)
    kept = F.col("reason").isNull()
    return classified.groupBy(F.window("landed_at", "1 hour").start.alias("window_start")).agg(
        F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines_read"),
        F.count_if(kept).alias("lines_kept"),
        F.coalesce(F.sum(F.when(kept, F.col("_p_sales"))), F.lit(0)).cast("double").alias("sales"))


HOURLY_SCHEMA = "window_start timestamp, files long, lines_read long, lines_kept long, sales_dec decimal(38,4)"


def hourly_partial(classified: DataFrame) -> DataFrame:
    """Per landing hour of one micro-batch: files, lines, kept lines, kept sales.

    A file lands at one instant. Files that an earlier micro-batch has counted
    (``seen_before``) are left out, so adding the counts counts every file once.
    """
    kept = F.col("reason").isNull()
    return classified.groupBy(F.window("landed_at", "1 hour").start.alias("window_start")).agg(
        F.count_distinct(F.when(F.col("seen_before").isNull(), F.col("file_name"))).alias("files"), F.count(F.lit(1)).alias("lines_read"),
        F.count_if(kept).alias("lines_kept"),
        exact_sum(F.when(kept, F.col("_p_sales"))).alias("sales_dec"))


def landing_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly landing counts, reading the landed lines under ``base_dir`` as a stream."""
    initial = spark.createDataFrame([], HOURLY_SCHEMA)
    log = run_summary_stream(spark, _source(base_dir), new_run_folder(spark, "hourly_landing"), initial,
                             hourly_partial, ["window_start"], ["files", "lines_read", "lines_kept", "sales_dec"])
    out = log.latest(SUMMARY, initial.schema)
    return out.select("window_start", F.col("files").cast("long"), F.col("lines_read").cast("long"),
                      F.col("lines_kept").cast("long"), F.col("sales_dec").cast("double").alias("sales"))
