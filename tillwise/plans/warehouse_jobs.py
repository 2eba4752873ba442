"""The loading job and the warehouse merge queries.

``load_batch`` merges cleaned lines into a ``WarehouseStore``: it skips files
an earlier load committed, computes new dimension rows and facts, stages
them under the checkpoint folder (cutting their lineage once), audits the
would-be warehouse, and only then writes dimensions, facts and finally the
commit record. A violation raises before anything reaches the warehouse.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.operators import addresses, clean, reports, warehouse
from tillwise.plans.cleaning_jobs import clean_schema
from tillwise.session import new_run_folder, remove_run_folder
from tillwise.sources.csv_io import read_landed_csv, write_csv
from tillwise.sources.landings import landings_of
from tillwise.sources.tables import STAR_SCHEMAS, Star, read_order_lines, read_state_centers
from tillwise.sources.warehouse_store import STREAM_PREFIX, WarehouseStore, read_star


class IntegrityError(RuntimeError):
    """The merged warehouse would break a key constraint; nothing was written."""


def _batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.clean_orders(read_order_lines(spark, base_dir))


def _written(rows: DataFrame, name: str) -> DataFrame:
    """Write a merged table below a folder of this run and return it read back."""
    path = f"{new_run_folder(rows.sparkSession, 'merged')}/{name}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def merge_dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the customer dimension merged with the landed lines."""
    return _written(warehouse.merge_dim_customer(read_star(spark, base_dir).dim_customer, _batch(spark, base_dir)),
                    "dim_customer")


def merge_dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the product dimension merged with the landed lines."""
    return _written(warehouse.merge_dim_product(read_star(spark, base_dir).dim_product, _batch(spark, base_dir)),
                    "dim_product")


def merge_dim_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the date-pair dimension merged with the landed lines."""
    return _written(warehouse.merge_dim_time(read_star(spark, base_dir).dim_time, _batch(spark, base_dir)), "dim_time")


def append_fact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the landed lines' facts to the fact table of a new warehouse folder
    on the given base tables; returns the new facts."""
    star = read_star(spark, base_dir)
    batch = _batch(spark, base_dir)
    store = WarehouseStore(spark, new_run_folder(spark, "warehouse"), base_dir)
    facts = warehouse.append_fact_sales(star.fact_sales, batch, warehouse.merge_dim_time(star.dim_time, batch))
    load_id = uuid.uuid4().hex
    store.write_increment("fact_sales", facts, load_id)
    store.commit(load_id, landings_of(batch))
    return store.increments("fact_sales", STAR_SCHEMAS["fact_sales"])


def warehouse_integrity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.warehouse_integrity_audit(read_star(spark, base_dir))


def customer_address_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.customer_address_conflicts(read_star(spark, base_dir).dim_customer, _batch(spark, base_dir))


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the dated address history of the landed lines' customers."""
    return _written(addresses.customer_history(_batch(spark, base_dir)), "customer_history")


def conform_customer_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the customer dimension with agreed spellings; returns its addresses."""
    conformed = addresses.conform_customer_addresses(read_star(spark, base_dir).dim_customer,
                                                     read_state_centers(spark, base_dir))
    return _written(conformed, "dim_customer").select("customer_id", "city", "state", "state_code", "postal_code")


def _row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables from one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n") for name, df in tables.items()]
    return {r.t: r.n for r in reduce(DataFrame.unionByName, parts).collect()}


def new_rows_audit(before: Star, staged: dict[str, DataFrame]) -> DataFrame:
    """The key checks restricted to what a load adds, for warehouses too large to
    re-audit in full on every load: new keys must be non-null and unique among
    old and new rows, and new facts must reference merged dimension rows."""
    after = Star(**{name: before.table(name).unionByName(staged[name]) for name in staged})
    parts = []
    for table, key in (("dim_product", "product_id"), ("dim_customer", "customer_id"),
                       ("dim_time", "time_id"), ("fact_sales", "sales_id")):
        new_keys = staged[table].select(key)
        nulls = new_keys.agg(F.count_if(F.col(key).isNull()).alias("v"))
        # Repeated keys that involve a new row: new keys seen more than once among old and new.
        per_key = after.table(table).select(key).join(new_keys.distinct(), key, "left_semi") \
            .groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        dup = per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("v"))
        parts += [nulls.select(F.lit(f"{table}.{key} null").alias("check_name"), F.col("v").cast("long").alias("violations")),
                  dup.select(F.lit(f"{table}.{key} duplicate").alias("check_name"), F.col("v").cast("long").alias("violations"))]
    new_facts = Star(after.dim_customer, after.dim_product, after.dim_time, staged["fact_sales"])
    parts += [warehouse._orphans(new_facts.fact_sales, after.dim_product, "product_id"),
              warehouse._orphans(new_facts.fact_sales, after.dim_customer, "customer_id"),
              warehouse._orphans(new_facts.fact_sales, after.dim_time, "time_id")]
    return reduce(DataFrame.unionByName, parts)


def load_batch(spark: SparkSession, store: WarehouseStore, raw: DataFrame, full_audit: bool = True,
               micro_batch: int | None = None) -> DataFrame:
    """Clean and load the landed lines of files not loaded before.

    The classified lines are staged once below the checkpoint folder; cleaned
    lines, quarantine, per-file counts, new dimension rows and new facts are
    all derived from that one copy, so the raw files are parsed only once.
    With ``full_audit`` the whole would-be warehouse is audited; otherwise only
    the keys the load adds (``new_rows_audit``), which scales with the load
    rather than with the warehouse. A stream passes the number of its
    ``micro_batch``: the parts of one landing may then come in several loads,
    and new customers and products take the attributes of the line that landed
    first. Returns one row per table: rows before, rows added and rows after.
    """
    store.create_if_absent()
    pending = store.lines_to_load(raw, micro_batch)
    order = warehouse.BY_ROW if micro_batch is None else warehouse.BY_LANDING
    before = store.star()
    counts_before = _row_counts({name: before.table(name) for name in ("dim_customer", "dim_product",
                                                                        "dim_time", "fact_sales")})
    added = {name: 0 for name in counts_before}
    if not pending.isEmpty():
        staged_dir = new_run_folder(spark, "warehouse_staging")
        clean.classify_lines(pending).write.parquet(f"{staged_dir}/classified")
        classified = spark.read.parquet(f"{staged_dir}/classified")
        batch = clean.kept_lines(classified)
        staged = {
            "dim_customer": warehouse.new_customers(before.dim_customer, batch, order),
            "dim_product": warehouse.new_products(before.dim_product, batch, order),
            "dim_time": warehouse.new_date_pairs(before.dim_time, batch),
        }
        # Stage dimensions first: the facts' date-pair keys read the staged pairs.
        for name, rows in staged.items():
            rows.write.parquet(f"{staged_dir}/{name}")
            staged[name] = spark.read.parquet(f"{staged_dir}/{name}")
        merged_time = before.dim_time.unionByName(staged["dim_time"])
        facts = warehouse.new_facts(batch, merged_time, warehouse.next_key(before.fact_sales, "sales_id"), keep_order_date=True)
        facts.write.parquet(f"{staged_dir}/fact_sales")
        dated_facts = spark.read.parquet(f"{staged_dir}/fact_sales")
        staged["fact_sales"] = dated_facts.drop("order_date")
        if full_audit:
            after = Star(**{name: before.table(name).unionByName(staged[name]) for name in counts_before})
            audit = warehouse.warehouse_integrity_audit(after)
        else:
            audit = new_rows_audit(before, staged)
        violations = audit.filter(F.col("violations") > 0).collect()
        if violations:
            remove_run_folder(spark, staged_dir)
            raise IntegrityError("load refused, key checks failed: " +
                                 ", ".join(f"{r.check_name}={r.violations}" for r in violations))
        load_id = uuid.uuid4().hex if micro_batch is None else f"{STREAM_PREFIX}{micro_batch}-{uuid.uuid4().hex}"
        for name in ("dim_customer", "dim_product", "dim_time"):
            store.write_increment(name, staged[name], load_id)
        # Facts keep their order date, sorted within files, so Parquet row-group
        # statistics let date-filtered reports skip old data.
        store.write_increment("fact_sales", dated_facts.sortWithinPartitions("order_date"), load_id)
        added = _row_counts(staged)
        # Cleaned lines, quarantine and per-file counts of the same load.
        store.write_increment("cleaned_lines", batch, load_id)
        store.write_increment("quarantine", clean.rejected_lines(classified), load_id)
        store.write_increment("file_stats", file_stats(classified), load_id)
        store.commit(load_id, landings_of(classified))
        remove_run_folder(spark, staged_dir)
    rows = [(name, counts_before[name], added[name], counts_before[name] + added[name]) for name in counts_before]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


FILE_STATS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("lines_read", T.LongType()), T.StructField("lines_loaded", T.LongType()),
    T.StructField("lines_rejected", T.LongType())])


def file_stats(classified: DataFrame) -> DataFrame:
    """Per landed file: lines read, loaded (kept by cleaning) and rejected."""
    return classified.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("lines_read"), F.count_if(F.col("reason").isNull()).alias("lines_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("lines_rejected"))


def load_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landed lines under ``base_dir`` into a new warehouse folder of this
    run whose base tables are the star schema under ``base_dir``."""
    store = WarehouseStore(spark, new_run_folder(spark, "warehouse"), base_dir)
    return load_batch(spark, store, read_order_lines(spark, base_dir))


def report_from_exports(spark: SparkSession, exports: str, store: WarehouseStore) -> DataFrame:
    """From headed CSV exports to the headline figures per region and year.

    The exports are cleaned and loaded into ``store``, which keeps the rejected
    lines with their reasons; the cleaned lines are also written as headed CSV,
    gzipped, to a folder of this run. The figures come from the warehouse as written.
    """
    load_batch(spark, store, read_landed_csv(spark, exports))
    write_csv(store.increments("cleaned_lines", clean_schema()), f"{new_run_folder(spark, 'exports')}/cleaned_csv",
              compression="gzip")
    return reports.headline_by_region_year(reports.wide_sales_view(store.star()))
