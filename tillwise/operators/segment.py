"""Customer segmentation: per-customer features, z-scores and k-means.

Features are one partially aggregated group-by per customer (a customer with a
large share of the facts is reduced on the map side). Scaling statistics are
a one-row aggregate. K-means runs in MLlib over the customers; its input is
laid out canonically (hash-partitioned and sorted by customer id) so that the
result does not depend on the input's row order or partitioning.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.money import exact_sum
from tillwise.sources.tables import Star

SEGMENT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("total_sales", T.DoubleType()),
    T.StructField("total_orders", T.LongType()), T.StructField("cluster", T.IntegerType())])

# Extra k-means starts tried besides the requested seed; the lowest cost wins.
RESTART_SEEDS = (1, 7)
# Fixed, so that sums add up in the same order at every size and cluster.
CUSTOMER_PARTITIONS = 32


def customer_totals(star: Star) -> DataFrame:
    """Facts joined to customers only: total sales and lines with an order id."""
    facts = star.fact_sales.join(star.dim_customer.select("customer_id"), "customer_id")
    return facts.groupBy("customer_id").agg(
        exact_sum("sales").cast("double").alias("total_sales"),
        F.count("order_id").alias("total_orders"))


def customer_features(wide: DataFrame) -> DataFrame:
    """Per customer of the wide view: summed sales and lines with a segment."""
    return wide.groupBy("customer_id").agg(
        exact_sum("sales").cast("double").alias("total_sales"),
        F.count("segment").alias("total_orders"))


def standardize(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add z-score columns ``{source: target}`` using the population deviation.

    A constant column scores 0 everywhere. The means and deviations are one
    aggregate row, read once and inlined as literals.
    """
    aggs = []
    for src in columns:
        aggs += [F.avg(F.col(src).cast("double")).alias(f"m_{src}"),
                 F.stddev_pop(F.col(src).cast("double")).alias(f"s_{src}")]
    stats = df.agg(*aggs).first()
    out = df
    for src, dst in columns.items():
        mean, dev = stats[f"m_{src}"], stats[f"s_{src}"]
        if mean is None or dev is None or dev == 0 or math.isnan(dev):
            out = out.withColumn(dst, F.lit(0.0))
        else:
            out = out.withColumn(dst, (F.col(src).cast("double") - F.lit(mean)) / F.lit(dev))
    return out


def standardize_customer_features(features: DataFrame) -> DataFrame:
    return standardize(features, {"total_sales": "z_sales", "total_orders": "z_orders"})


def _canonical(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(CUSTOMER_PARTITIONS, key).sortWithinPartitions(key)


def segment_customers(scaled: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 300) -> DataFrame:
    """K-means clusters of standardized customers, numbered by ascending mean sales.

    Keeps ``customer_id``, the features, their z-scores and ``cluster``. Tries the
    given seed and a few more starts and keeps the lowest within-cluster cost.
    With fewer than ``k`` distinct points there is no clustering and no row.
    """
    points = scaled.select("z_sales", "z_orders").distinct().limit(k).count()
    spark = scaled.sparkSession
    if points < k:
        scaled_schema = T.StructType(SEGMENT_SCHEMA.fields + [T.StructField("z_sales", T.DoubleType()),
                                                              T.StructField("z_orders", T.DoubleType())])
        return spark.createDataFrame([], scaled_schema)
    vectors = VectorAssembler(inputCols=["z_sales", "z_orders"], outputCol="features").transform(
        _canonical(scaled, "customer_id")).persist()
    best = None
    for s in (seed, *RESTART_SEEDS):
        model = KMeans(k=k, seed=s, maxIter=max_iter, tol=1e-9, featuresCol="features",
                       predictionCol="_raw").fit(vectors)
        cost = model.summary.trainingCost
        if best is None or cost < best[0] - 1e-12:
            best = (cost, model)
    labelled = best[1].transform(vectors).drop("features")
    # Renumber by ascending mean sales (k rows, broadcast).
    order = labelled.groupBy("_raw").agg(F.avg("total_sales").alias("_m"))
    order = order.select("_raw", F.row_number().over(Window.orderBy("_m", "_raw")).alias("_n"))
    out = labelled.join(F.broadcast(order), "_raw").withColumn("cluster", (F.col("_n") - 1).cast("int"))
    return out.select("customer_id", "total_sales", F.col("total_orders").cast("long"), "cluster",
                      "z_sales", "z_orders")


def customer_segmentation(features: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """customer_id, unscaled features and cluster."""
    return segment_customers(standardize_customer_features(features), k, seed).select(
        "customer_id", "total_sales", "total_orders", "cluster")


def segment_profile(segmented: DataFrame) -> DataFrame:
    """Size, mean features and centre in z units of each cluster."""
    return segmented.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("total_sales").alias("mean_sales"),
        F.avg("total_orders").alias("mean_orders"), F.avg("z_sales").alias("centre_z_sales"),
        F.avg("z_orders").alias("centre_z_orders"))


def segment_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose segment differs between two segmentations (clusters are
    numbered by mean sales in both, so numbers are comparable); customers new in
    ``after`` appear with a null old cluster."""
    old = before.select("customer_id", F.col("cluster").alias("old_cluster"),
                        F.col("total_sales").alias("old_total_sales"))
    new = after.select("customer_id", F.col("cluster").alias("new_cluster"),
                       F.col("total_sales").alias("new_total_sales"))
    both = old.join(new, "customer_id", "full")
    return both.filter(~F.col("old_cluster").eqNullSafe(F.col("new_cluster"))).select(
        "customer_id", "old_cluster", "new_cluster", "old_total_sales", "new_total_sales")
