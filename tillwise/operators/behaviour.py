"""How orders ship, customers return, products sell together and daily sales move.

All take the wide view of ``reports.wide_sales_view`` (or the facts) and
aggregate before they join or rank, so what is shuffled is counts, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.money import UNITS_PER_DOLLAR, exact_sum, money_units


def with_delay(wide: DataFrame) -> DataFrame:
    """Lines with a ship mode and both dates, and ``delay``: days from order to ship."""
    known = F.col("ship_mode").isNotNull() & F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()
    return wide.filter(known).withColumn("delay", F.datediff("ship_date", "order_date"))


def usual_delays(wide: DataFrame, percent: int = 90) -> DataFrame:
    """Per ship mode the smallest delay that at least ``percent`` of its lines keep to."""
    counts = with_delay(wide).groupBy("ship_mode", "delay").agg(F.count(F.lit(1)).alias("lines"))
    mode = Window.partitionBy("ship_mode")
    upto = F.sum("lines").over(mode.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0))
    reached = counts.select("ship_mode", "delay", (upto * 100 >= F.sum("lines").over(mode) * percent).alias("reached"))
    return reached.filter("reached").groupBy("ship_mode").agg(F.min("delay").alias("usual_delay"))


def judged_shipments(wide: DataFrame, selected: DataFrame) -> DataFrame:
    """``selected`` lines with a region, each marked ``late`` if it took longer than
    is usual for its ship mode among all lines of ``wide``.

    The usual delays, one row per mode, go to the lines: dealt out by mode, the
    lines of the commonest mode would all meet in one task."""
    lines = with_delay(selected).filter(F.col("region").isNotNull())
    return (lines.join(F.broadcast(usual_delays(wide)), "ship_mode")
            .withColumn("late", F.col("delay") > F.col("usual_delay")))


def late_shipments(judged: DataFrame) -> DataFrame:
    """Lines and late lines per region and calendar month of the order."""
    counts = judged.groupBy("region", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("late").alias("late_lines"))
    return counts.withColumn("late_share", F.col("late_lines") / F.col("lines"))


def cohort_retention(wide: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, followed month by month.

    One row per cohort and month in which any of its customers ordered; the
    months are counted from the cohort's own, which is month 0.
    """
    active = (wide.filter(F.col("order_date").isNotNull())
              .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
              .agg(exact_sum("sales").alias("sales_dec"))
              .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id"))))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    per_month = active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("sales_dec").alias("sales_dec"))
    # Every customer of a cohort is active in its month 0.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return per_month.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        F.col("sales_dec").cast("double").alias("sales"))


def products_bought_together(facts: DataFrame, n: int = 10) -> DataFrame:
    """For each product the ``n`` products that share most orders with it.

    ``share`` is the part of the product's orders that hold the companion, and
    ``lift`` that share relative to the companion's share of all orders. Each
    pair is counted once, from its smaller id, and mirrored after the counting.
    """
    held = facts.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id").distinct()
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    other = held.withColumnRenamed("product_id", "companion_id")
    pairs = (held.join(other, "order_id").filter("product_id < companion_id")
             .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together")))
    both = pairs.unionByName(pairs.select(F.col("companion_id").alias("product_id"),
                                          F.col("product_id").alias("companion_id"), "orders_together"))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    top = both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
    all_orders = held.agg(F.count_distinct("order_id")).scalar()
    companions = orders.select(F.col("product_id").alias("companion_id"), F.col("orders").alias("companion_orders"))
    share = F.col("orders_together") / F.col("orders")
    return (top.join(orders, "product_id").join(companions, "companion_id")
            .select("product_id", "rank", "companion_id", "orders_together", share.alias("share"),
                    (share / (F.col("companion_orders") / all_orders)).alias("lift")))


def unusual_sales_days(wide: DataFrame, window: int = 28, limit: float = 3.0) -> DataFrame:
    """Days on which a region's sales of a category left their recent level.

    A day is compared with the ``window`` calendar days before it, days without
    sales counting as 0, and returned if it differs from their mean by more than
    ``limit`` population standard deviations. Sums and squares are kept in whole
    ten-thousandths of a dollar, so a steady series has a deviation of exactly 0.
    """
    known = F.col("region").isNotNull() & F.col("category").isNotNull() & F.col("order_date").isNotNull()
    series = ["region", "category"]
    sold = (wide.filter(known).groupBy(*series, F.col("order_date").alias("date"))
            .agg(F.coalesce(F.sum(money_units("sales")), F.lit(0)).cast("decimal(18,0)").alias("units")))
    days = sold.groupBy(*series).agg(F.min("date").alias("first"), F.max("date").alias("last")).select(
        *series, F.explode(F.sequence("first", "last")).alias("date"))
    daily = days.join(sold, [*series, "date"], "left").withColumn(
        "units", F.coalesce("units", F.lit(0).cast("decimal(18,0)")))
    order = Window.partitionBy(*series).orderBy("date")
    before = order.rowsBetween(-window, -1)
    judged = daily.select(
        *series, "date", "units", F.row_number().over(order).alias("day"),
        F.sum("units").over(before).cast("decimal(19,0)").alias("total"),
        F.sum(F.col("units") * F.col("units")).over(before).alias("squares")).filter(F.col("day") > window)
    spread = F.sqrt((F.col("squares") * window - F.col("total") * F.col("total")).cast("double"))
    gap = F.abs(F.col("units") * window - F.col("total")).cast("double")
    return judged.filter(gap > spread * limit).select(
        *series, "date", (F.col("units").cast("double") / UNITS_PER_DOLLAR).alias("sales"),
        (F.col("total").cast("double") / (window * UNITS_PER_DOLLAR)).alias("expected"),
        (spread / (window * UNITS_PER_DOLLAR)).alias("deviation"))
