"""Running totals along a hashed order, in DataFrame operations only.

Rows are put in an arbitrary but repeatable order by a 64-bit hash. The top
bits of the hash cut every group into equally filled buckets, however large
the group is, so that a group holding a third of all rows is summed by many
tasks: totals per bucket are added up first, and only rows of one bucket meet
in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12


def with_total_before(rows: DataFrame, group: str, order_hash: Column, tie: str, value: str,
                      out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``group``
    that come earlier in the hashed order.

    ``group`` must not be null. ``tie`` orders rows of equal hash. Two further
    columns, ``bucket`` and ``place``, tell a group's rows apart even when
    every other column repeats.
    """
    rows = (rows.withColumn("order_hash", order_hash)
            .withColumn("bucket", F.shiftrightunsigned("order_hash", 64 - BUCKET_BITS).cast("int")))
    earlier = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (rows.groupBy(group, "bucket").agg(F.sum(value).alias("in_bucket"))
             .select(group, "bucket", F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("base")))
    inside = Window.partitionBy(group, "bucket").orderBy("order_hash", tie)
    before = F.coalesce(F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (rows.join(bases, [group, "bucket"])
            .withColumn(out, (F.col("base") + before).cast("long"))
            .withColumn("place", F.row_number().over(inside))
            .drop("base", "order_hash"))
