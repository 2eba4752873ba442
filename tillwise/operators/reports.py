"""Dashboard reports over the star schema.

Every report starts from the wide view (each fact joined to its product,
customer and date-pair rows), narrows it with one shared ``SalesFilter`` and
aggregates. Sums are exact decimal sums returned as doubles. The functions
return lazy DataFrames; Catalyst prunes the wide view to the columns a report
reads and pushes the date and location predicates below the joins.

Join strategy: dimension tables are joined with Spark's size-checked planning
(``autoBroadcastJoinThreshold`` on file statistics, re-checked by AQE at run
time), so a small dimension is broadcast and a large one is shuffled, with
AQE splitting the partitions of a hot customer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import month_start
from tillwise.functions.money import exact_sum, format_currency
from tillwise.sources.tables import Star

ALL = "All"
# Start of the date filter when the wide view has no order date at all.
EMPTY_VIEW_START = dt.date(2014, 1, 1)

WIDE_COLUMNS = (
    "sales_id", "order_id", "product_id", "customer_id", "time_id", "ship_mode", "sales",
    "product_name", "category", "sub_category", "customer_name", "segment",
    "order_date", "ship_date", "year", "month", "day", "region", "state", "city",
)


def wide_sales_view(star: Star, fact_filter: Column | None = None) -> DataFrame:
    """Each fact with its product, customer and date-pair attributes (inner joins).

    Facts written by loads may carry their order date; ``fact_filter`` is then
    applied to the fact scan before any join, where Parquet statistics can
    skip whole row groups. The date pair's order date stays authoritative.
    """
    f = star.fact_sales
    if "order_date" in f.columns:
        if fact_filter is not None:
            f = f.filter(fact_filter)
        f = f.drop("order_date")
    p = star.dim_product.select("product_id", "product_name", "category", "sub_category")
    c = star.dim_customer.select("customer_id", "customer_name", "segment", "region", "state", "city")
    t = star.dim_time.select("time_id", "order_date", "ship_date", "year", "month", "day")
    return (f.join(p, "product_id").join(c, "customer_id").join(t, "time_id")
            .select(*WIDE_COLUMNS))


@dataclass(frozen=True)
class SalesFilter:
    """The dashboard filter shared by all reports.

    ``region``, ``state`` and ``city`` are ``"All"`` (no condition) or one value
    compared exactly. ``start_date`` and ``end_date`` are inclusive bounds on the
    order date; by default the range is open at both ends, which equals starting
    at the earliest order date of the view. Rows without an order date never pass.
    """

    region: str = ALL
    state: str = ALL
    city: str = ALL
    start_date: dt.date | None = None
    end_date: dt.date | None = None

    def fact_date_condition(self) -> Column | None:
        """The date bounds for facts that carry their own (possibly null) order date."""
        cond = None
        for bound, op in ((self.start_date, "ge"), (self.end_date, "le")):
            if bound is None:
                continue
            col = F.col("order_date")
            test = col >= F.lit(bound) if op == "ge" else col <= F.lit(bound)
            test = col.isNull() | test
            cond = test if cond is None else cond & test
        return cond

    def condition(self) -> Column:
        cond = F.col("order_date").isNotNull()
        for name in ("region", "state", "city"):
            value = getattr(self, name)
            if value != ALL:
                cond = cond & (F.col(name) == F.lit(value))
        if self.start_date is not None:
            cond = cond & (F.col("order_date") >= F.lit(self.start_date))
        if self.end_date is not None:
            cond = cond & (F.col("order_date") <= F.lit(self.end_date))
        return cond


NO_FILTER = SalesFilter()


def filtered_detail(star: Star, flt: SalesFilter = NO_FILTER) -> DataFrame:
    """The data-overview page: wide-view rows that pass the filter."""
    return wide_sales_view(star, flt.fact_date_condition()).filter(flt.condition())


def _sales_by(wide: DataFrame, *keys: str) -> DataFrame:
    """Exact decimal sales per non-null key combination (decimal column ``sales_dec``)."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return wide.filter(cond).groupBy(*keys).agg(exact_sum("sales").alias("sales_dec"))


def _finish(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*cols, F.col("sales_dec").cast("double").alias("sales"))


def sales_by(wide: DataFrame, key: str) -> DataFrame:
    """Sales per distinct non-null value of one wide-view column."""
    return _finish(_sales_by(wide, key), key)


def sales_by_category(wide: DataFrame) -> DataFrame:
    return sales_by(wide, "category")


def sales_by_sub_category(wide: DataFrame) -> DataFrame:
    return sales_by(wide, "sub_category")


def sales_by_region(wide: DataFrame) -> DataFrame:
    return sales_by(wide, "region")


def sales_by_state(wide: DataFrame) -> DataFrame:
    return sales_by(wide, "state")


def sales_by_segment(wide: DataFrame) -> DataFrame:
    """Sales per customer segment (Consumer, Corporate, Home Office as stored)."""
    return sales_by(wide, "segment")


def sales_by_product_name(wide: DataFrame) -> DataFrame:
    """Product ids that share a name are one group."""
    return sales_by(wide, "product_name")


def daily_sales(wide: DataFrame) -> DataFrame:
    """Sales per order date (days without rows are absent)."""
    return sales_by(wide, "order_date")


def category_sales_for_region_year(star: Star, region: str = "West", year: int = 2024) -> DataFrame:
    """Sales by category for one region and calendar year."""
    flt = SalesFilter(region=region, start_date=dt.date(year, 1, 1), end_date=dt.date(year, 12, 31))
    return sales_by_category(filtered_detail(star, flt))


def sales_share(wide: DataFrame, key: str) -> DataFrame:
    """Sales per key and each key's share of the total of all output rows.

    The window over all rows runs on the aggregated rows only (one per key).
    """
    agg = _sales_by(wide, key)
    total = F.sum("sales_dec").over(Window.partitionBy())
    return agg.select(
        key, F.col("sales_dec").cast("double").alias("sales"),
        F.try_divide(F.col("sales_dec").cast("double"), total.cast("double")).alias("share"))


def region_sales_share(wide: DataFrame) -> DataFrame:
    return sales_share(wide, "region")


def category_sales_share(wide: DataFrame) -> DataFrame:
    return sales_share(wide, "category")


def monthly_sales(wide: DataFrame) -> DataFrame:
    """Sales per (year, month) of the date pair, dated to the month's first day."""
    agg = _sales_by(wide, "year", "month")
    return agg.select("year", "month", month_start("year", "month").alias("date"),
                      F.col("sales_dec").cast("double").alias("sales"))


def sales_by_city_product(wide: DataFrame) -> DataFrame:
    """Sales per city name and product name; namesakes merge on both sides."""
    return _finish(_sales_by(wide, "city", "product_name"),
                   "city", "product_name")


def top_product_per_city(wide: DataFrame) -> DataFrame:
    """Each city's best product name by revenue; ties go to the smaller name.

    The ranking window runs over the (city, product) aggregates, and Spark turns
    ``row_number() == 1`` into a per-partition group limit before the shuffle.
    """
    agg = _sales_by(wide, "city", "product_name")
    w = Window.partitionBy("city").orderBy(F.col("sales_dec").desc(), F.col("product_name").asc())
    return _finish(agg.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1"),
                   "city", "product_name")


def _top_n(agg: DataFrame, key: str, n: int) -> DataFrame:
    """The n rows with the largest sales, ties by ascending key, numbered from 1.

    ``orderBy().limit()`` plans as a top-k per partition; the numbering window
    then sees at most n rows.
    """
    top = agg.orderBy(F.col("sales_dec").desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("sales_dec").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).alias("rank"), key,
                      F.col("sales_dec").cast("double").alias("sales"))


def top_products(wide: DataFrame, n: int = 10) -> DataFrame:
    return _top_n(_sales_by(wide, "product_name"), "product_name", n)


def _in_state(wide: DataFrame, in_state: str) -> DataFrame:
    return wide if in_state == ALL else wide.filter(F.col("state") == F.lit(in_state))


def sales_by_city(wide: DataFrame, in_state: str = ALL) -> DataFrame:
    """Sales per city name, optionally within one state; namesakes merge."""
    return _finish(_sales_by(_in_state(wide, in_state), "city"), "city")


def top_cities(wide: DataFrame, n: int = 10, in_state: str = ALL) -> DataFrame:
    return _top_n(_sales_by(_in_state(wide, in_state), "city"), "city", n)


def states_ranked(wide: DataFrame) -> DataFrame:
    """All states by descending sales, ties by state, ranked without gaps.

    The global window runs over one row per distinct state value.
    """
    agg = _sales_by(wide, "state")
    w = Window.orderBy(F.col("sales_dec").desc(), F.col("state").asc())
    return agg.select(F.row_number().over(w).alias("rank"), "state",
                      F.col("sales_dec").cast("double").alias("sales"))


def _headline_aggs() -> list[Column]:
    return [
        exact_sum("sales").alias("sales_dec"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("product_id").alias("total_products"),
        F.count_distinct("customer_id").alias("unique_customers"),
    ]


def home_headline(wide: DataFrame) -> DataFrame:
    """One row: total sales, its currency text and distinct orders, products, customers."""
    agg = wide.agg(*_headline_aggs())
    total = F.col("sales_dec").cast("double")
    return agg.select(total.alias("total_sales"), format_currency(total).alias("total_sales_text"),
                      "total_orders", "total_products", "unique_customers")


def headline_by_region_year(wide: DataFrame) -> DataFrame:
    """Home-page headline figures for every (region, order year) in one pass."""
    wide = wide.filter(F.col("region").isNotNull() & F.col("year").isNotNull())
    agg = wide.groupBy("region", "year").agg(*_headline_aggs())
    return agg.select("region", "year", F.col("sales_dec").cast("double").alias("total_sales"),
                      "total_orders", "total_products", "unique_customers")


def customer_lifetime(wide: DataFrame) -> DataFrame:
    """First and last order month, active months and total sales per customer."""
    monthly = wide.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        exact_sum("sales").alias("sales_dec"))
    return monthly.groupBy("customer_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("month").alias("active_months"),
        F.sum("sales_dec").cast("double").alias("total_sales"))


def suspected_double_loads(star: Star) -> DataFrame:
    """Facts equal to one with a smaller key in everything but their keys, as
    left by a batch that was loaded twice; date pairs compare by their dates."""
    same = ["order_id", "product_id", "customer_id", "ship_mode", "sales", "order_date", "ship_date"]
    facts = star.fact_sales.select("sales_id", "time_id", *same[:5]).join(
        star.dim_time.select("time_id", "order_date", "ship_date"), "time_id", "left")
    repeated = (facts.groupBy(*same).agg(F.min("sales_id").alias("first_sales_id"), F.count(F.lit(1)).alias("n"))
                .filter("n > 1").select("first_sales_id", *[F.col(c).alias(f"_{c}") for c in same]))
    equal = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]
    return facts.join(repeated, equal).filter("sales_id > first_sales_id").select(
        "sales_id", "first_sales_id", "order_id", "order_date", "sales")


def approx_distinct_counts(wide: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Exact lines and HyperLogLog estimates of distinct orders and customers
    per (region, year), within about 1%. Each estimate is a small binary sketch
    merged across partitions, so no per-value shuffle is needed."""
    wide = wide.filter(F.col("region").isNotNull() & F.col("year").isNotNull())
    estimate = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, log2_buckets))
    return wide.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("lines"), estimate("order_id").alias("approx_orders"),
        estimate("customer_id").alias("approx_customers"))


def approx_sales_quantiles(wide: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: exact line count and approximate quartiles and 99th percentile
    of line sales, from a mergeable quantile sketch (relative rank error 1/accuracy)."""
    wide = wide.filter(F.col("sales").isNotNull() & F.col("category").isNotNull())
    q = F.percentile_approx("sales", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = wide.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("category", "n", *[F.col("_q")[i].alias(name) for i, name in
                                          enumerate(("p25", "p50", "p75", "p99"))])


def filter_options(wide: DataFrame) -> DataFrame:
    """Distinct non-null regions, states and cities of the unfiltered view, as
    (field, value) rows; one scan with partial aggregation before the shuffle."""
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("value"))
                                for n in ("region", "state", "city")]))
    return (wide.select(pairs.alias("p")).select("p.field", "p.value")
            .filter(F.col("value").isNotNull()).distinct())


def date_bounds(wide: DataFrame) -> DataFrame:
    """Earliest (2014-01-01 when there is none) and latest order date of the view."""
    return wide.agg(
        F.coalesce(F.min("order_date"), F.lit(EMPTY_VIEW_START)).alias("min_date"),
        F.max("order_date").alias("max_date"))


def repeat_customers(wide: DataFrame) -> DataFrame:
    """Per (region, order year): customers with sales lines, how many of them
    bought in more than one month of that year, and that share. One partially
    aggregated pass to (region, year, customer, month), then per customer."""
    keyed = wide.filter(F.col("region").isNotNull() & F.col("year").isNotNull()
                        & F.col("customer_id").isNotNull() & F.col("month").isNotNull())
    months = keyed.groupBy("region", "year", "customer_id", "month").agg(F.count(F.lit(1)).alias("_l"))
    per_customer = months.groupBy("region", "year", "customer_id").agg(F.count(F.lit(1)).alias("_m"))
    out = per_customer.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_m") > 1).alias("repeat_customers"))
    return out.select("region", "year", "customers", "repeat_customers",
                      (F.col("repeat_customers") / F.col("customers")).alias("repeat_share"))


def category_growth(wide: DataFrame) -> DataFrame:
    """Sales per (category, region, order year) with the previous year's sales and
    the relative change; the change is null without a previous year or when the
    previous year's sales are 0. The window runs over one row per year of each
    category and region."""
    agg = _sales_by(wide, "category", "region", "year")
    prev_year = Window.partitionBy("category", "region").orderBy("year")
    prev = F.lag("sales_dec").over(prev_year)
    prev_y = F.lag("year").over(prev_year)
    out = agg.select("category", "region", "year", "sales_dec",
                     F.when(prev_y == F.col("year") - 1, prev).alias("prev_dec"))
    return out.select("category", "region", "year", F.col("sales_dec").cast("double").alias("sales"),
                      F.col("prev_dec").cast("double").alias("previous_sales"),
                      F.try_divide(F.col("sales_dec").cast("double") - F.col("prev_dec").cast("double"),
                                   F.col("prev_dec").cast("double")).alias("growth"))


def ship_delay_by_mode(wide: DataFrame) -> DataFrame:
    """Days from order to ship per ship mode: count, mean, extremes and quartiles
    (interpolated between order statistics at p(n-1)); ships dated before their
    orders count as negative days.

    Delays are whole days in a narrow range, so each mode is reduced to a
    histogram of (delay, lines) before any shuffle; quartiles are read from
    running counts over that histogram, exactly, however many lines a mode has.
    """
    delays = wide.filter(F.col("ship_mode").isNotNull() & F.col("order_date").isNotNull()
                         & F.col("ship_date").isNotNull()).select(
        "ship_mode", F.datediff("ship_date", "order_date").alias("delay"))
    hist = delays.groupBy("ship_mode", "delay").agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy("ship_mode").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("upto", F.sum("c").over(running))
    n = F.sum("c")
    aggs = [n.alias("n"), (F.sum(F.col("c") * F.col("delay")) / n).alias("mean"),
            F.min("delay").alias("min"), F.max("delay").alias("max")]
    per_mode = hist.withColumn("n_all", F.sum("c").over(Window.partitionBy("ship_mode")))
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        pos = F.lit(p) * (F.col("n_all") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        per_mode = per_mode.withColumn(f"{name}_pos", pos).withColumn(
            f"{name}_lo", F.when(F.col("upto") > lo, F.col("delay"))).withColumn(
            f"{name}_hi", F.when(F.col("upto") > hi, F.col("delay")))
        value = F.min(f"{name}_lo") + (F.min(f"{name}_hi") - F.min(f"{name}_lo")) * (
            F.first(f"{name}_pos") - F.floor(F.first(f"{name}_pos")))
        aggs.append(value.cast("double").alias(name))
    out = per_mode.groupBy("ship_mode").agg(*aggs)
    return out.select("ship_mode", F.col("n").cast("long"), F.col("mean").cast("double"),
                      F.col("min").cast("int"), "q25", "q50", "q75", F.col("max").cast("int"))


def has_rows(df: DataFrame) -> bool:
    """True when the selection is not empty (reads at most one row)."""
    return not df.isEmpty()
