"""A star schema stored as Parquet: read-only base tables plus committed loads.

Layout under ``root``::

    <table>/load_id=<id>/part-*.parquet   rows added by one load
    _loads/part-*.parquet                 commit log: (load_id, file_name, landed_at, committed_at)

A load becomes visible only when its commit record is appended; readers keep
increments whose ``load_id`` appears in the log. A load that stops before its
commit leaves invisible files and no change, so a re-run neither loses nor
repeats a landed file. Base tables (an existing warehouse) are read in place
and never rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.sources.commit_log import path_exists
from tillwise.sources.landings import lines_of_first_landings
from tillwise.sources.tables import STAR_SCHEMAS, Star, conform, read_parquet_table
from tillwise.sources.tables import read_star as read_tables

LOG_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("committed_at", T.TimestampType())])


#: Loads by a stream are named after their micro-batch.
STREAM_PREFIX = "micro-batch-"


@dataclass
class WarehouseStore:
    spark: SparkSession
    root: str
    base_dir: str | None = None

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def commit_log(self) -> DataFrame:
        path = self._path("_loads")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(path)

    def lines_to_load(self, lines: DataFrame, micro_batch: int | None = None) -> DataFrame:
        """``lines`` without those that committed loads have covered.

        A batch load reads files whole, so files with committed lines are left
        out. A stream may bring the parts of a landing one by one: it leaves out
        files that batch loads have read, later landings of the same file, and
        what the same micro-batch has committed before a stop.
        """
        if micro_batch is None and not path_exists(self.spark, self._path("_loads")):
            return lines  # no load has covered any, so they need not be shuffled to compare their files
        log = self.commit_log()
        if micro_batch is None:
            return lines.join(log.select("file_name").distinct(), "file_name", "left_anti")
        whole = ~F.col("load_id").startswith(STREAM_PREFIX)
        replayed = F.col("load_id").startswith(f"{STREAM_PREFIX}{micro_batch}-")
        covered = log.filter(whole | replayed).select("file_name").distinct()
        return lines_of_first_landings(lines, log.select("file_name", "landed_at")).join(covered, "file_name", "left_anti")

    def table(self, name: str) -> DataFrame:
        schema = STAR_SCHEMAS[name]
        if self.base_dir is not None:
            out = read_parquet_table(self.spark, self.base_dir, name, schema)
        else:
            out = self.spark.createDataFrame([], schema)
        path = self._path(name)
        if path_exists(self.spark, path):
            added = self.spark.read.schema(T.StructType(schema.fields + [
                T.StructField("load_id", T.StringType())])).parquet(path)
            committed = self.commit_log().select("load_id").distinct()
            out = out.unionByName(conform(added.join(committed, "load_id", "left_semi"), schema))
        return out

    def increments(self, name: str, schema: T.StructType) -> DataFrame:
        """Committed rows of a table that only loads write (no base table)."""
        path = self._path(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        added = self.spark.read.schema(T.StructType(schema.fields + [
            T.StructField("load_id", T.StringType())])).parquet(path)
        committed = self.commit_log().select("load_id").distinct()
        return conform(added.join(committed, "load_id", "left_semi"), schema)

    def star(self, with_fact_dates: bool = False) -> Star:
        """The committed star schema. ``with_fact_dates`` keeps the ``order_date``
        that loaded facts carry (null for base facts), for row-group pruning."""
        tables = {name: self.table(name) for name in STAR_SCHEMAS}
        if with_fact_dates:
            tables["fact_sales"] = self.dated_facts()
        return Star(**tables)

    def dated_facts(self) -> DataFrame:
        schema = T.StructType(STAR_SCHEMAS["fact_sales"].fields + [T.StructField("order_date", T.DateType())])
        if self.base_dir is not None:
            base = read_parquet_table(self.spark, self.base_dir, "fact_sales", STAR_SCHEMAS["fact_sales"])
            out = base.withColumn("order_date", F.lit(None).cast("date"))
        else:
            out = self.spark.createDataFrame([], schema)
        path = self._path("fact_sales")
        if path_exists(self.spark, path):
            added = self.spark.read.schema(T.StructType(schema.fields + [
                T.StructField("load_id", T.StringType())])).parquet(path)
            committed = self.commit_log().select("load_id").distinct()
            out = out.unionByName(conform(added.join(committed, "load_id", "left_semi"), schema))
        return out

    def create_if_absent(self) -> list[str]:
        """Create empty star tables that neither a base warehouse nor an earlier
        load provides; returns the names created. Notes where the base tables lie."""
        if self.base_dir is not None and not path_exists(self.spark, self._path("_base")):
            self.spark.createDataFrame([(self.base_dir,)], "base_dir string").write.parquet(self._path("_base"))
        missing = [name for name in STAR_SCHEMAS
                   if self.base_dir is None and not path_exists(self.spark, self._path(name))]
        if missing:
            load_id = f"create-{uuid.uuid4().hex}"
            for name in missing:
                self.write_increment(name, self.spark.createDataFrame([], STAR_SCHEMAS[name]), load_id)
            self.commit(load_id, self.spark.createDataFrame([], "file_name string, landed_at timestamp"))
        return missing

    def write_increment(self, name: str, rows: DataFrame, load_id: str) -> None:
        """Write rows of one load; invisible until ``commit``."""
        rows.write.mode("append").parquet(f"{self._path(name)}/load_id={load_id}")

    def commit(self, load_id: str, landings: DataFrame) -> None:
        """Append the commit record that makes a load visible: one row per landing
        (file_name, landed_at), written as one small file by one job."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        records = landings.select(F.lit(load_id).alias("load_id"), "file_name", "landed_at",
                                  F.lit(now).cast("timestamp").alias("committed_at"))
        records.coalesce(1).write.mode("append").parquet(self._path("_loads"))


def open_warehouse(spark: SparkSession, folder: str) -> WarehouseStore:
    """The store that loads have written below ``folder``, on the base tables it began with."""
    base = f"{folder.rstrip('/')}/_base"
    found = spark.read.parquet(base).first() if path_exists(spark, base) else None
    return WarehouseStore(spark, folder.rstrip("/"), found["base_dir"] if found else None)


def read_star(spark: SparkSession, folder: str) -> Star:
    """The star schema under ``folder``: a warehouse that loads have written, or
    plain ``<name>.parquet`` tables."""
    if path_exists(spark, f"{folder.rstrip('/')}/_loads"):
        return open_warehouse(spark, folder).star()
    return read_tables(spark, folder)
