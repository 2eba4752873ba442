"""Merging a cleaned batch into the star schema.

* Dimensions are insert-if-absent: existing rows never change and a new key
  takes the attributes of its batch line with the lowest ``row_id``, or of the
  first to land if a stream loads them (one whole row, so attributes never mix
  lines). ``min_by`` is a partial
  aggregate, so a customer holding a large share of the lines is reduced on
  the map side before the shuffle.
* ``dim_time`` has one row per (order date, ship date) pair; new pairs get
  consecutive keys in order of their first line.
* Every batch line becomes one fact, exact repeats included, with consecutive
  ``sales_id`` in ``row_id`` order; lines that share a ``row_id`` are identical.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.sequence import assign_sequential_ids
from tillwise.sources.tables import Star

CUSTOMER_ATTRS = ("customer_name", "segment", "country", "city", "state", "postal_code", "region")
PRODUCT_ATTRS = ("product_name", "category", "sub_category")
FACT_COLUMNS = ("sales_id", "order_id", "product_id", "customer_id", "time_id", "ship_mode", "sales")


#: Orders in which a line can come first.
BY_ROW, BY_LANDING = ("row_id",), ("landed_at", "file_name", "row_id")


def _first_seen(batch: DataFrame, key: str, attrs: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    first = F.min_by(F.struct(*[F.col(a) for a in attrs]), F.struct(*order))
    return (batch.filter(F.col(key).isNotNull()).groupBy(key).agg(first.alias("_a"))
            .select(key, *[F.col(f"_a.{a}").alias(a) for a in attrs]))


def next_key(existing: DataFrame, key: str) -> int:
    """Largest existing key plus one (1 for an empty table): a one-row aggregate."""
    top = existing.agg(F.max(key)).first()[0]
    return 1 if top is None else int(top) + 1


def new_customers(dim_customer: DataFrame, batch: DataFrame, order: tuple[str, ...] = BY_ROW) -> DataFrame:
    """Customers of the batch that the dimension lacks, with first-seen attributes."""
    batch = batch.withColumn("postal_code", F.col("postal_code").cast("string"))
    return _first_seen(batch, "customer_id", CUSTOMER_ATTRS, order).join(
        dim_customer.select("customer_id"), "customer_id", "left_anti")


def merge_dim_customer(dim_customer: DataFrame, batch: DataFrame) -> DataFrame:
    return dim_customer.unionByName(new_customers(dim_customer, batch))


def new_products(dim_product: DataFrame, batch: DataFrame, order: tuple[str, ...] = BY_ROW) -> DataFrame:
    return _first_seen(batch, "product_id", PRODUCT_ATTRS, order).join(
        dim_product.select("product_id"), "product_id", "left_anti")


def merge_dim_product(dim_product: DataFrame, batch: DataFrame) -> DataFrame:
    return dim_product.unionByName(new_products(dim_product, batch))


def new_date_pairs(dim_time: DataFrame, batch: DataFrame) -> DataFrame:
    """Unseen (order date, ship date) pairs with consecutive ``time_id`` from the
    largest existing one, in order of each pair's first line."""
    pairs = batch.groupBy("order_date", "ship_date").agg(F.min("row_id").alias("_first"))
    unseen = pairs.join(dim_time.select("order_date", "ship_date"), ["order_date", "ship_date"], "left_anti")
    keyed = assign_sequential_ids(unseen, "_first", "time_id", next_key(dim_time, "time_id"))
    return keyed.select("time_id", "order_date", "ship_date", F.year("order_date").alias("year"),
                        F.month("order_date").alias("month"), F.dayofmonth("order_date").alias("day"))


def merge_dim_time(dim_time: DataFrame, batch: DataFrame) -> DataFrame:
    return dim_time.unionByName(new_date_pairs(dim_time, batch))


def new_facts(batch: DataFrame, merged_dim_time: DataFrame, next_sales_id: int,
              keep_order_date: bool = False) -> DataFrame:
    """One fact per batch line with consecutive ``sales_id`` in row order and the
    smallest ``time_id`` of its date pair. ``keep_order_date`` adds the line's
    order date, which stored facts keep so date filters can skip row groups."""
    lines = batch.select("row_id", "order_id", "product_id", "customer_id", "ship_mode", "sales",
                         "order_date", "ship_date")
    pair_key = merged_dim_time.groupBy("order_date", "ship_date").agg(F.min("time_id").alias("time_id"))
    keyed = assign_sequential_ids(lines, "row_id", "sales_id", next_sales_id).join(
        pair_key, ["order_date", "ship_date"], "left")
    extra = ["order_date"] if keep_order_date else []
    return keyed.select("sales_id", "order_id", "product_id", "customer_id", F.col("time_id").cast("long"),
                        "ship_mode", F.col("sales").cast("double").alias("sales"), *extra)


def append_fact_sales(fact_sales: DataFrame, batch: DataFrame, merged_dim_time: DataFrame) -> DataFrame:
    """The new fact rows for ``batch`` (only the new rows)."""
    return new_facts(batch, merged_dim_time, next_key(fact_sales, "sales_id"))


def _key_checks(df: DataFrame, table: str, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    missing, n = F.col(key).isNull(), F.col("n")
    sums = per_key.agg(*[F.coalesce(F.sum(F.when(wrong, n)), F.lit(0)).cast("long").alias(name) for name, wrong in
                         (("null", missing), ("duplicate", ~missing & (n > 1)))])
    return sums.select(F.explode(F.array(*[
        F.struct(F.lit(f"{table}.{key} {name}").alias("check_name"), F.col(name).alias("violations"))
        for name in ("null", "duplicate")])).alias("c")).select("c.*")


def _orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    missing = fact.filter(F.col(key).isNotNull()).select(key).join(dim.select(key), key, "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(f"fact_sales.{key} orphan").alias("check_name"), "violations")


def warehouse_integrity_audit(star: Star) -> DataFrame:
    """Eleven key checks: null and repeated primary keys, and fact keys without a dimension row."""
    parts = [
        _key_checks(star.dim_product, "dim_product", "product_id"),
        _key_checks(star.dim_customer, "dim_customer", "customer_id"),
        _key_checks(star.dim_time, "dim_time", "time_id"),
        _key_checks(star.fact_sales, "fact_sales", "sales_id"),
        _orphans(star.fact_sales, star.dim_product, "product_id"),
        _orphans(star.fact_sales, star.dim_customer, "customer_id"),
        _orphans(star.fact_sales, star.dim_time, "time_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def customer_address_conflicts(dim_customer: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch addresses of customers that differ from the address the merged
    dimension keeps; null equals null."""
    merged = merge_dim_customer(dim_customer, batch).select(
        "customer_id", F.col("city").alias("kept_city"), F.col("state").alias("kept_state"),
        F.col("postal_code").alias("kept_postal_code"))
    addresses = (batch.select("customer_id", "city", "state", F.col("postal_code").cast("string").alias("postal_code"))
                 .groupBy("customer_id", "city", "state", "postal_code").agg(F.count(F.lit(1)).alias("lines")))
    joined = addresses.join(merged, "customer_id")
    differs = ~(F.col("city").eqNullSafe(F.col("kept_city")) & F.col("state").eqNullSafe(F.col("kept_state"))
                & F.col("postal_code").eqNullSafe(F.col("kept_postal_code")))
    return joined.filter(differs).select("customer_id", "kept_city", "kept_state", "kept_postal_code",
                                         "city", "state", "postal_code", "lines")
