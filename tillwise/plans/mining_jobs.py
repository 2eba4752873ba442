"""Segmentation and forecast jobs over a star schema stored under one folder."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.calendar import calendar_feature_columns, month_start
from tillwise.functions.money import exact_sum
from tillwise.operators import forecast, reports, segment
from tillwise.session import new_run_folder
from tillwise.sources.tables import Star
from tillwise.sources.warehouse_store import read_star


def _star(spark: SparkSession, base_dir: str) -> Star:
    return read_star(spark, base_dir)


def customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment.customer_totals(_star(spark, base_dir))


def customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment.customer_features(reports.wide_sales_view(_star(spark, base_dir)))


def _stored_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer features written once: scaling and k-means read them several
    times, and the star join behind them is costly."""
    path = f"{new_run_folder(spark, 'features')}/customers"
    customer_features(spark, base_dir).write.parquet(path)
    return spark.read.parquet(path)


def standardize_customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment.standardize_customer_features(_stored_features(spark, base_dir))


def customer_segmentation(spark: SparkSession, base_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    return segment.customer_segmentation(_stored_features(spark, base_dir), k, seed)


def segment_profile(spark: SparkSession, base_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    scaled = standardize_customer_features(spark, base_dir)
    return segment.segment_profile(segment.segment_customers(scaled, k, seed))


def segment_drift(spark: SparkSession, base_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Segment changes caused by merging the landed lines under ``base_dir`` into
    its warehouse: customers segmented before and after the merge."""
    from tillwise.operators import clean, warehouse
    from tillwise.sources.tables import read_order_lines
    star = _star(spark, base_dir)
    batch = clean.clean_orders(read_order_lines(spark, base_dir))
    merged_time = warehouse.merge_dim_time(star.dim_time, batch)
    facts = star.fact_sales.unionByName(warehouse.append_fact_sales(star.fact_sales, batch, merged_time))
    after = Star(warehouse.merge_dim_customer(star.dim_customer, batch),
                 warehouse.merge_dim_product(star.dim_product, batch), merged_time, facts)
    # Features are written once (lineage cut): scaling and k-means read them
    # several times, and the merged warehouse is costly to recompute.
    folder = new_run_folder(spark, "segment_drift")
    segmented = []
    for name, state in (("before", star), ("after", after)):
        segment.customer_features(reports.wide_sales_view(state)).write.parquet(f"{folder}/{name}")
        feats = spark.read.parquet(f"{folder}/{name}")
        segmented.append(segment.customer_segmentation(feats, k, seed))
    return segment.segment_drift(*segmented)


def mining_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.mining_input(_star(spark, base_dir))


def monthly_model_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.monthly_model_input(mining_input(spark, base_dir))


def future_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.future_months(monthly_model_input(spark, base_dir))


def month_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.month_split(monthly_model_input(spark, base_dir).persist())


def _monthly_and_split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    monthly = monthly_model_input(spark, base_dir).persist()
    return monthly, forecast.month_split(monthly).persist()


def fit_forest(spark: SparkSession, base_dir: str) -> str:
    """Fit the forest and write the model and its forecast; returns their folder."""
    folder = new_run_folder(spark, "forest")
    fitted = forecast.forecast_random_forest(*_monthly_and_split(spark, base_dir))
    fitted.model.write().save(f"{folder}/model")
    fitted.forecast.write.parquet(f"{folder}/forecast")
    return folder


def fit_linear(spark: SparkSession, base_dir: str) -> str:
    """Fit least squares and write the coefficients and their forecast; returns their folder."""
    folder = new_run_folder(spark, "linear")
    fitted = forecast.forecast_linear(*_monthly_and_split(spark, base_dir))
    forecast.linear_coefficients(spark, fitted).write.parquet(f"{folder}/model")
    fitted.forecast.write.parquet(f"{folder}/forecast")
    return folder


def forecast_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{fit_forest(spark, base_dir)}/forecast")


def forecast_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{fit_linear(spark, base_dir)}/forecast")


def feature_importances(spark: SparkSession, base_dir: str, fitted: str | None = None) -> DataFrame:
    """Importances from the stored model in the folder ``fitted``, by default of a forest fitted now."""
    model = RandomForestRegressionModel.load(f"{fitted or fit_forest(spark, base_dir)}/model")
    return forecast.feature_importances(spark, model)


def linear_coefficients(spark: SparkSession, base_dir: str, fitted: str | None = None) -> DataFrame:
    """The stored coefficients in the folder ``fitted``, by default of a fit made now."""
    return spark.read.parquet(f"{fitted or fit_linear(spark, base_dir)}/model")


def forecast_holdout_error(spark: SparkSession, base_dir: str) -> DataFrame:
    monthly, split = _monthly_and_split(spark, base_dir)
    forest = forecast.forecast_random_forest(monthly, split).forecast
    linear = forecast.forecast_linear(monthly, split).forecast
    return forecast.holdout_error(forest, split, "random_forest").unionByName(
        forecast.holdout_error(linear, split, "linear"))


def daily_sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.daily_sales_totals(_star(spark, base_dir))


def daily_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.daily_history(daily_sales_totals(spark, base_dir))


def forecast_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_daily_trend(daily_history(spark, base_dir))


def shared_mining_aggregate(star: Star) -> DataFrame:
    """One pass over the facts feeding segmentation and both forecasts.

    Facts are left-joined to each dimension with a match flag and reduced to
    one row per (customer, segment present, order date, year, month, flags):
    far fewer rows than facts, and each mining input is a filter and a
    re-aggregation of it.
    """
    f = star.fact_sales.select("customer_id", "product_id", "time_id", "sales")
    p = star.dim_product.select("product_id", F.lit(True).alias("_p"))
    c = star.dim_customer.select("customer_id", "segment", F.lit(True).alias("_c"))
    t = star.dim_time.select("time_id", "order_date", "year", "month", F.lit(True).alias("_t"))
    joined = f.join(p, "product_id", "left").join(c, "customer_id", "left").join(t, "time_id", "left")
    flags = [F.coalesce(F.col(x), F.lit(False)).alias(x) for x in ("_p", "_c", "_t")]
    keyed = joined.select("customer_id", F.col("segment").isNotNull().alias("_seg"), "order_date", "year",
                          "month", "sales", *flags)
    return keyed.groupBy("customer_id", "_seg", "order_date", "year", "month", "_p", "_c", "_t").agg(
        exact_sum("sales").alias("sales_dec"), F.count(F.lit(1)).alias("lines"))


def run_mining_tables(spark: SparkSession, star: Star, k: int = 3, seed: int = 42) -> dict[str, DataFrame]:
    """Segmentation, monthly forest and linear forecasts and the daily trend.

    The shared aggregate is written once below the checkpoint folder (cutting
    its lineage) and every result reads from it.
    """
    folder = new_run_folder(spark, "mining")
    shared_mining_aggregate(star).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    wide_rows = shared.filter("_p AND _c AND _t")
    features = wide_rows.groupBy("customer_id").agg(
        F.sum("sales_dec").cast("double").alias("total_sales"),
        F.sum(F.when(F.col("_seg"), F.col("lines")).otherwise(0)).cast("long").alias("total_orders"))
    segmented = segment.segment_customers(segment.standardize_customer_features(features), k, seed)
    mining_rows = shared.filter("_c AND _t AND year IS NOT NULL AND month IS NOT NULL")
    monthly_agg = mining_rows.groupBy("year", "month").agg(F.sum("sales_dec").alias("_s"))
    monthly = monthly_agg.select(month_start("year", "month").alias("date"),
                                 F.col("_s").cast("double").alias("sales"))
    monthly = monthly.select("date", *[c.alias(n) for n, c in calendar_feature_columns("date").items()],
                             "sales").persist()
    split = forecast.month_split(monthly).persist()
    forest = forecast.forecast_random_forest(monthly, split)
    linear = forecast.forecast_linear(monthly, split)
    daily = (shared.filter("_t AND order_date IS NOT NULL").groupBy("order_date")
             .agg(F.sum("sales_dec").cast("double").alias("total_sales")))
    history = forecast.daily_history(daily)
    return {
        "customer_segmentation": segmented.select("customer_id", "total_sales", "total_orders", "cluster"),
        "segment_profile": segment.segment_profile(segmented),
        "monthly_model_input": monthly,
        "month_split": split,
        "forecast_random_forest": forest.forecast,
        "feature_importances": forecast.feature_importances(spark, forest.model),
        "forecast_linear": linear.forecast,
        "linear_coefficients": forecast.linear_coefficients(spark, linear),
        "forecast_holdout_error": forecast.holdout_error(forest.forecast, split, "random_forest").unionByName(
            forecast.holdout_error(linear.forecast, split, "linear")),
        "daily_history": history,
        "forecast_daily_trend": forecast.forecast_daily_trend(history),
    }


def run_mining(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all mining results over the whole warehouse; one summary row per result."""
    tables = run_mining_tables(spark, _star(spark, base_dir))
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("result"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
