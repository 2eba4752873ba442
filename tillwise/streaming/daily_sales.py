"""Running daily sales from landed files, leaving out lines that arrive too late.

Files with the same landing time form one step. The watermark of a step is
the latest order date among cleaned lines of all earlier steps minus a delay;
a cleaned line whose order date is before its step's watermark is late: it is
written to a side table instead of the daily totals. Each micro-batch adds
per-day partial sums, its late lines and its per-step latest dates to a
``CommitLog``; the running result is the sum of the committed partials.

Spark's built-in event-time watermark is not used for this job: it advances
per micro-batch rather than per landing step, it only guarantees to keep data
newer than the watermark (older rows may still be aggregated, as they are in
update mode), and it has no side output for the rows it drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.money import exact_sum
from tillwise.operators import clean
from tillwise.session import new_run_folder, remove_run_folder
from tillwise.sources.commit_log import CommitLog
from tillwise.sources.landings import landings_of, lines_of_first_landings
from tillwise.streaming.landing import landed_lines_stream, run_to_completion

DEFAULT_DELAY_DAYS = 30

DAILY_PARTIAL = T.StructType([T.StructField("order_date", T.DateType()),
                              T.StructField("sales_dec", T.DecimalType(38, 4)),
                              T.StructField("lines", T.LongType())])
LATE_SCHEMA = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("file_name", T.StringType()),
                            T.StructField("order_date", T.DateType()), T.StructField("watermark", T.DateType())])
STEP_SCHEMA = T.StructType([T.StructField("landed_at", T.TimestampType()),
                            T.StructField("step_max", T.DateType())])


def late_line_handler(spark: SparkSession, log: CommitLog, delay_days: int = DEFAULT_DELAY_DAYS):
    """foreachBatch handler applying the per-step watermark to one micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.has_step(batch_id):
            return
        # Stage the batch once; reading it back through the outer session also
        # restores adaptive execution, which micro-batch plans run without.
        batch_folder = new_run_folder(spark, "stream_batch")
        staged = f"{batch_folder}/classified"
        clean.classify_lines(batch).write.parquet(staged)
        classified = lines_of_first_landings(spark.read.parquet(staged), log.landings())
        if classified.isEmpty():
            remove_run_folder(spark, batch_folder)
            return
        kept = clean.kept_lines(classified).select("row_id", "file_name", "landed_at", "order_date", "sales")
        steps = classified.select("landed_at").distinct().join(
            kept.groupBy("landed_at").agg(F.max("order_date").alias("step_max")), "landed_at", "left")
        # One row per landing step, earlier micro-batches included: a file may reach
        # several of them, and its step's watermark follows from earlier steps alone.
        known = log.read("step_max", STEP_SCHEMA).unionByName(steps).groupBy("landed_at").agg(
            F.max("step_max").alias("step_max"))
        earlier = F.max("step_max").over(Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1))
        watermarks = known.withColumn("watermark", F.date_sub(earlier, delay_days)).select("landed_at", "watermark")
        tagged = kept.join(watermarks, "landed_at")
        is_late = F.coalesce(F.col("order_date") < F.col("watermark"), F.lit(False))
        daily = tagged.filter(~is_late).groupBy("order_date").agg(
            exact_sum("sales").alias("sales_dec"), F.count(F.lit(1)).alias("lines"))
        attempt = log.new_attempt()
        log.write("daily", daily, attempt)
        log.write("late", tagged.filter(is_late).select("row_id", "file_name", "order_date", "watermark"), attempt)
        log.write("step_max", steps.select("landed_at", "step_max"), attempt)
        log.commit(attempt, batch_id, landings_of(classified))
        remove_run_folder(spark, batch_folder)

    return handle


def daily_totals(log: CommitLog) -> DataFrame:
    """The running daily result from the committed partials."""
    return log.read("daily", DAILY_PARTIAL).groupBy("order_date").agg(
        F.sum("sales_dec").cast("double").alias("sales"), F.sum("lines").cast("long").alias("lines"))


def late_lines(log: CommitLog) -> DataFrame:
    return log.read("late", LATE_SCHEMA)


def run_stream_daily_sales(spark: SparkSession, source: str, state_root: str,
                           delay_days: int = DEFAULT_DELAY_DAYS,
                           max_files_per_trigger: int | None = None) -> CommitLog:
    """Process every landed file under ``source`` not yet processed into ``state_root``.

    Files sharing a landing time must reach the same micro-batch to form one
    step; leave ``max_files_per_trigger`` unset unless landing times are distinct.
    """
    log = CommitLog(spark, state_root)
    run_to_completion(landed_lines_stream(spark, source, max_files_per_trigger),
                      late_line_handler(spark, log, delay_days), f"{state_root}/_source")
    return log


def _landed_source(base_dir: str) -> str:
    # A glob matching the landed-lines table, read by the file stream source.
    return f"{base_dir.rstrip('/')}/order_line[s].parquet"


def stream_daily_sales(spark: SparkSession, base_dir: str, delay_days: int = DEFAULT_DELAY_DAYS) -> DataFrame:
    log = run_stream_daily_sales(spark, _landed_source(base_dir), new_run_folder(spark, "stream_daily_sales"),
                                 delay_days)
    return daily_totals(log)


def stream_late_lines(spark: SparkSession, base_dir: str, delay_days: int = DEFAULT_DELAY_DAYS) -> DataFrame:
    log = run_stream_daily_sales(spark, _landed_source(base_dir), new_run_folder(spark, "stream_daily_sales"),
                                 delay_days)
    return late_lines(log)

