"""Append-only commit log for outputs written in steps.

A step writes its files to a fresh attempt folder, then appends one log
record naming the attempt and the landings it covered. Readers only see
attempts that have a record. A step that stops before its record leaves
files nobody reads, so re-running it neither loses nor repeats input.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("attempt", T.StringType()), T.StructField("step", T.LongType()),
    T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("committed_at", T.TimestampType())])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


@dataclass
class CommitLog:
    spark: SparkSession
    root: str

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def records(self) -> DataFrame:
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def landings(self) -> DataFrame:
        """``(file_name, landed_at)`` of everything that committed steps covered."""
        return self.records().filter(F.col("file_name").isNotNull()).select("file_name", "landed_at").distinct()

    def has_step(self, step: int) -> bool:
        """Whether a step is committed: a micro-batch replayed after a stop has the same number."""
        return not self.records().filter(F.col("step") == step).isEmpty()

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    def output_path(self, name: str, attempt: str) -> str:
        return f"{self.root}/{name}/attempt={attempt}"

    def write(self, name: str, rows: DataFrame, attempt: str) -> None:
        rows.write.mode("errorifexists").parquet(self.output_path(name, attempt))

    def commit(self, attempt: str, step: int, landings: DataFrame) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rec = landings.select(F.lit(attempt).alias("attempt"), F.lit(step).cast("long").alias("step"),
                              "file_name", "landed_at", F.lit(now).cast("timestamp").alias("committed_at"))
        # A step that covered no file still records itself.
        marker = self.spark.createDataFrame([(attempt, step, None, None, now)], LOG_SCHEMA)
        rec.unionByName(marker).coalesce(1).write.mode("append").parquet(self.log_path)

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of every committed attempt of output ``name``."""
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        full = T.StructType(schema.fields + [T.StructField("attempt", T.StringType())])
        rows = self.spark.read.schema(full).parquet(path)
        attempts = self.records().select("attempt").distinct()
        return rows.join(F.broadcast(attempts), "attempt", "left_semi").select(*schema.fieldNames())

    def latest(self, name: str, schema: T.StructType) -> DataFrame | None:
        """Rows of the most recently committed attempt of ``name`` (a versioned table)."""
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return None
        last = self.records().filter(F.col("file_name").isNull()).orderBy(
            F.col("step").desc()).limit(1).collect()
        if not last:
            return None
        return self.spark.read.schema(schema).parquet(self.output_path(name, last[0]["attempt"]))
