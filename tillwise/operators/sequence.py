"""Dense numbers and exact order statistics over a global order.

"1, 2, 3, ... in row order" and quartiles both need to know how many rows come
before each row. A window ordered over the whole table would move every row
into one task. Instead the rows are range-partitioned and sorted by Spark, and
each row keeps its range and its place in it. The number of ranges is the
session's number of shuffle partitions, whatever the size of the table, so the
ranges' sizes are few and are added up and broadcast back as offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import checkpoint_root

# ``monotonically_increasing_id`` holds the partition above this many bits of position.
PLACE_BITS = 33


def _in_sorted_ranges(df: DataFrame, order_col: str, ranges: int | None) -> DataFrame:
    """All rows with ``_range``, ascending with ``order_col``, and ``_place`` in it from 0.

    Rows with the same value may lie in several ranges, so a value that many
    rows share is spread over tasks. The result is checkpointed: places are
    stored and stay as they are when an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    by = [order_col, "_tie"]
    ranged = df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(
        *([ranges] if ranges else []), *by).sortWithinPartitions(*by)
    numbered = ranged.withColumn("_at", F.monotonically_increasing_id())
    return numbered.select(*df.columns, F.shiftright("_at", PLACE_BITS).alias("_range"),
                           F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("_place")).checkpoint()


def _with_offsets(sizes: DataFrame) -> DataFrame:
    """``_range`` and ``_size`` with the summed size of all earlier ranges: one row per range."""
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))


def assign_sequential_ids(df: DataFrame, order_col: str, id_col: str, start: int = 1,
                          ranges: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ascending ``order_col``.

    Rows with the same value get consecutive numbers; they should be equal, as
    nothing else decides their order.
    """
    placed = _in_sorted_ranges(df, order_col, ranges)
    offsets = _with_offsets(placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))).drop("_size")
    number = F.lit(start) + F.col("_offset") + F.col("_place")
    return placed.join(F.broadcast(offsets), "_range").select(*df.columns, number.cast("long").alias(id_col))


def exact_quantiles(values: DataFrame, value_col: str, probs: dict[str, float],
                    ranges: int | None = None) -> DataFrame:
    """Quantiles interpolated linearly between order statistics at ``p * (n - 1)``.

    Values are first collapsed to (distinct value, count) by a partially
    aggregated group-by. The ranges' sizes tell which of them hold a quantile,
    and only those are counted through. Returns one row with a column per
    entry of ``probs`` (null when there are no values).
    """
    counts = (values.select(F.col(value_col).cast("double").alias("v")).filter(F.col("v").isNotNull())
              .groupBy("v").agg(F.count(F.lit(1)).alias("c")))
    placed = _in_sorted_ranges(counts, "v", ranges)
    offsets = _with_offsets(placed.groupBy("_range").agg(F.sum("c").alias("_size")))
    total = offsets.agg(F.sum("_size").alias("n"))
    # The (at most two) order statistics each quantile needs: tiny, so broadcast.
    wanted = total.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("q"), F.lit(p).alias("p"), F.col("n")) for name, p in probs.items()
    ])).alias("w")).select("w.*").filter(F.col("n") > 0)
    wanted = wanted.select("q", (F.col("p") * (F.col("n") - 1)).alias("pos"))
    wanted = wanted.select("q", "pos", F.explode(F.array(
        F.floor("pos").cast("long"), F.ceil("pos").cast("long"))).alias("rank")).distinct()
    holding = offsets.join(F.broadcast(wanted), (F.col("rank") >= F.col("_offset"))
                           & (F.col("rank") < F.col("_offset") + F.col("_size"))).select("_range", "_offset").distinct()
    within = Window.partitionBy("_range").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = placed.join(F.broadcast(holding), "_range").withColumn(
        "before", F.col("_offset") + F.coalesce(F.sum("c").over(within), F.lit(0)))
    hits = ranked.join(F.broadcast(wanted),
                       (F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("c")))
    per_q = hits.groupBy("q", "pos").agg(
        F.min_by("v", "rank").alias("lo"), F.max_by("v", "rank").alias("hi"))
    value = F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("pos") - F.floor("pos"))
    out = per_q.groupBy().pivot("q", list(probs)).agg(F.first(value))
    return out.select(*[F.col(name).cast("double").alias(name) for name in probs])
