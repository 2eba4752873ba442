"""Streaming ingest: clean and load each landed file exactly once.

Each micro-batch of landed files goes through the batch loading job
(``load_batch``): its lines are cleaned, merged and audited, and become
visible with one commit record. A restart resumes from the stream checkpoint;
a micro-batch replayed after a stop finds itself committed and adds nothing.

Spark offers files in the order they were last written, which need not be the
order they landed in. So a micro-batch takes every file that waits, and a
backlog is divided here, by landing time, into the loads it is worked off in.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.plans.warehouse_jobs import FILE_STATS_SCHEMA, load_batch
from tillwise.session import new_run_folder, remove_run_folder
from tillwise.sources.csv_io import exact_path, read_landed_csv
from tillwise.sources.landings import landings_of
from tillwise.sources.warehouse_store import WarehouseStore
from tillwise.streaming.landing import landed_file_stream, landed_lines_stream, run_to_completion


def _in_landing_order(spark: SparkSession, lines: DataFrame, files_per_load: int) -> Iterator[DataFrame]:
    """The lines of so many landed files at a time, first landed first.

    They are written once, a folder for each load, so that a load reads only its own.
    """
    folder = new_run_folder(spark, "backlog")
    # One row per landed file, few enough to be numbered by one task.
    place = F.row_number().over(Window.orderBy("landed_at", "file_name")) - 1
    loads = landings_of(lines).withColumn("_load", F.floor(place / files_per_load))
    lines.join(loads, ["file_name", "landed_at"]).write.partitionBy("_load").parquet(folder)
    written = spark.read.parquet(folder)
    for row in written.select("_load").distinct().orderBy("_load").collect():
        yield written.filter(F.col("_load") == row["_load"]).drop("_load")
    remove_run_folder(spark, folder)


def run_ingest(spark: SparkSession, source: str, store: WarehouseStore,
               files_per_load: int | None = None, csv: bool = False) -> WarehouseStore:
    """Load every file under ``source`` (Parquet, or CSV exports) that the store has not loaded yet.

    ``files_per_load`` divides a backlog into loads of so many landed files;
    without it, what waits is one load. Customers and products take their
    attributes from the first file that names them, either way.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = read_landed_csv(spark, [exact_path(r["path"]) for r in batch.collect()]) if csv else batch
        loads = _in_landing_order(spark, lines, files_per_load) if files_per_load else [lines]
        for i, load in enumerate(loads):
            # The first load audits the warehouse it builds on; later ones only add to audited tables.
            load_batch(spark, store, load, full_audit=batch_id == i == 0, micro_batch=batch_id)

    stream = landed_file_stream if csv else landed_lines_stream
    run_to_completion(stream(spark, source), handle, f"{store.root}/_source")
    return store


def ingested_files(store: WarehouseStore) -> DataFrame:
    """One row per loaded file: lines read, loaded and rejected."""
    counts = store.increments("file_stats", FILE_STATS_SCHEMA)
    return counts.groupBy("file_name", "landed_at").agg(*[
        F.sum(c).alias(c) for c in ("lines_read", "lines_loaded", "lines_rejected")])


def ingest_landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed lines under ``base_dir`` into a new warehouse of this run
    whose base tables are the star schema under ``base_dir``."""
    store = WarehouseStore(spark, new_run_folder(spark, "ingest"), base_dir)
    run_ingest(spark, f"{base_dir.rstrip('/')}/order_line[s].parquet", store)
    return ingested_files(store)
