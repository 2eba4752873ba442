"""Sales forecasts: monthly models on calendar features and a daily trend.

All the volume is in the aggregation from facts to months or days, which
runs as ordinary partially aggregated group-bys. The monthly series has one
row per month, so windows over it (the seeded hold-out ranking) and model
fitting handle a few hundred rows; MLlib still fits the forest on the
executors. Least squares is solved from cross-product sums that Spark
aggregates; only the 4 x 4 system reaches the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import CALENDAR_FEATURES, calendar_feature_columns, date_ordinal, month_start
from tillwise.functions.money import exact_sum
from tillwise.sources.tables import Star

HORIZON_MONTHS = 12
HORIZON_DAYS = 30
HOLD_OUT_FRACTION = 0.2


def mining_input(star: Star) -> DataFrame:
    """Each fact with its customer's segment and its date pair's year and month."""
    f = star.fact_sales.select("customer_id", "time_id", "sales")
    c = star.dim_customer.select("customer_id", "segment")
    t = star.dim_time.select("time_id", "year", "month")
    return f.join(c, "customer_id").join(t, "time_id").select("customer_id", "segment", "sales", "year", "month")


def monthly_model_input(mining: DataFrame) -> DataFrame:
    """One row per observed (year, month): month-start date, calendar features, sales."""
    agg = (mining.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
           .groupBy("year", "month").agg(exact_sum("sales").alias("_s")))
    dated = agg.select(month_start("year", "month").alias("date"), F.col("_s").cast("double").alias("sales"))
    return dated.select("date", *[c.alias(n) for n, c in calendar_feature_columns("date").items()], "sales")


def future_months(monthly: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """The month ends of the ``horizon`` months after the last observed month."""
    last = monthly.agg(F.max("date").alias("_last")).filter(F.col("_last").isNotNull())
    steps = last.select("_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_i"))
    dated = steps.select(F.last_day(F.add_months("_last", F.col("_i"))).alias("date"))
    return dated.select("date", *[c.alias(n) for n, c in calendar_feature_columns("date").items()])


def month_split(monthly: DataFrame, fraction: float = HOLD_OUT_FRACTION, seed: int = 42) -> DataFrame:
    """Hold out exactly ceil(fraction * n) months, chosen by a seeded hash of the date.

    The choice depends only on the set of months and the seed. ``n`` is counted
    once (the monthly series is one row per month; callers cache it); fewer than
    two months fail. The ranking window runs over one row per month.
    """
    n = monthly.count()
    if n < 2:
        raise ValueError(f"the monthly forecast needs at least two months, found {n}")
    held_count = math.ceil(Fraction(str(fraction)) * n)
    order = Window.orderBy(F.xxhash64(F.lit(seed), F.col("date")), F.col("date"))
    ranked = monthly.select("date", "sales", F.row_number().over(order).alias("_r"))
    return ranked.select("date", "sales", (F.col("_r") <= F.lit(held_count)).alias("held_out"))


def _features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(CALENDAR_FEATURES), outputCol="features").transform(df)


def _history_and_future(monthly: DataFrame, future: DataFrame, predicted) -> DataFrame:
    hist = monthly.select("date", F.col("sales").alias("actual_sales"), *CALENDAR_FEATURES)
    fut = future.select("date", F.lit(None).cast("double").alias("actual_sales"), *CALENDAR_FEATURES)
    rows = hist.unionByName(fut)
    return predicted(rows).select("date", "actual_sales", F.col("predicted_sales").cast("double"))


@dataclass
class ForestForecast:
    model: RandomForestRegressionModel
    forecast: DataFrame


def forecast_random_forest(monthly: DataFrame, split: DataFrame, num_trees: int = 100,
                           seed: int = 42) -> ForestForecast:
    """Regression forest (bootstrap, all features per split, unpruned up to depth 30)
    on the training months; predictions for every month and the horizon. Months are
    sorted before the bootstrap draws from them, so that partitioning changes nothing.
    They are shuffled to one partition: merely coalesced, one task would run the join
    for all partitions and hold the memory of each."""
    train = monthly.join(split.filter(~F.col("held_out")).select("date"), "date")
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="sales", predictionCol="predicted_sales", numTrees=num_trees,
        featureSubsetStrategy="all", maxDepth=30, maxBins=1024, minInstancesPerNode=1,
        minInfoGain=0.0, bootstrap=True, subsamplingRate=1.0, seed=seed)
    model = forest.fit(_features(train).repartition(1).sortWithinPartitions("date"))
    out = _history_and_future(monthly, future_months(monthly), lambda rows: model.transform(_features(rows)))
    return ForestForecast(model, out)


@dataclass
class LinearForecast:
    intercept: float
    coefficients: dict[str, float]
    forecast: DataFrame


def fit_least_squares(df: DataFrame, features: tuple[str, ...], label: str) -> tuple[float, np.ndarray]:
    """Ordinary least squares with an intercept; minimum-norm coefficients when the
    features are collinear. Spark aggregates centred cross-products; only the
    small normal equations are solved locally."""
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in (*features, label)]).first()
    centred = {c: F.col(c).cast("double") - F.lit(means[c]) for c in (*features, label)}
    sums = [F.sum(centred[a] * centred[b]).alias(f"{a}*{b}") for i, a in enumerate(features)
            for b in features[i:]]
    sums += [F.sum(centred[a] * centred[label]).alias(f"{a}*y") for a in features]
    row = df.agg(*sums).first()
    p = len(features)
    xtx = np.zeros((p, p))
    for i, a in enumerate(features):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"{a}*{features[j]}"]
    xty = np.array([row[f"{a}*y"] for a in features])
    # Eigen-decomposition of the symmetric system; directions with negligible
    # variance are dropped, which gives the minimum-norm solution.
    vals, vecs = np.linalg.eigh(xtx)
    keep = vals > vals.max() * 1e-12 if vals.max() > 0 else np.zeros_like(vals, dtype=bool)
    inv = (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T
    beta = inv @ xty
    intercept = means[label] - float(np.dot(beta, [means[c] for c in features]))
    return intercept, beta


def forecast_linear(monthly: DataFrame, split: DataFrame) -> LinearForecast:
    """Least squares on the training months; predictions for every month and the horizon."""
    train = monthly.join(split.filter(~F.col("held_out")).select("date"), "date")
    intercept, beta = fit_least_squares(train, CALENDAR_FEATURES, "sales")
    coefs = {name: float(b) for name, b in zip(CALENDAR_FEATURES, beta)}

    def predicted(rows: DataFrame) -> DataFrame:
        expr = F.lit(intercept)
        for name, b in coefs.items():
            expr = expr + F.lit(b) * F.col(name).cast("double")
        return rows.withColumn("predicted_sales", expr)

    out = _history_and_future(monthly, future_months(monthly), predicted)
    return LinearForecast(intercept, coefs, out)


def _ranked(spark: SparkSession, rows: list[tuple[str, float]], value: str) -> DataFrame:
    df = spark.createDataFrame(rows, f"feature string, {value} double")
    return df.select("feature", value, F.row_number().over(
        Window.orderBy(F.col(value).desc(), F.col("feature"))).cast("int").alias("rank"))


def feature_importances(spark: SparkSession, model: RandomForestRegressionModel) -> DataFrame:
    """Mean impurity decrease per feature, normalised to sum to 1, largest first."""
    imp = model.featureImportances.toArray()
    return _ranked(spark, [(n, float(v)) for n, v in zip(CALENDAR_FEATURES, imp)], "importance")


def linear_coefficients(spark: SparkSession, fit: LinearForecast) -> DataFrame:
    """Coefficient per feature ordered by signed value (no intercept row)."""
    return _ranked(spark, list(fit.coefficients.items()), "coefficient")


def holdout_error(forecast: DataFrame, split: DataFrame, model_name: str) -> DataFrame:
    """Mean absolute and root mean squared error over the held-out months."""
    held = forecast.join(split.filter(F.col("held_out")).select("date"), "date")
    err = F.col("predicted_sales") - F.col("actual_sales")
    return held.agg(F.count(F.lit(1)).alias("held_out_months"), F.avg(F.abs(err)).alias("mae"),
                    F.sqrt(F.avg(err * err)).alias("rmse")).select(
        F.lit(model_name).alias("model"), "held_out_months", "mae", "rmse")


def daily_sales_totals(star: Star) -> DataFrame:
    """Total sales per order date, facts joined to their date pair only."""
    t = star.dim_time.select("time_id", "order_date")
    joined = star.fact_sales.select("time_id", "sales").join(t, "time_id").filter(F.col("order_date").isNotNull())
    return joined.groupBy("order_date").agg(exact_sum("sales").cast("double").alias("total_sales"))


def daily_history(daily: DataFrame) -> DataFrame:
    return daily.select("order_date", "total_sales", date_ordinal("order_date").cast("int").alias("order_date_ordinal"))


def forecast_daily_trend(history: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Straight line of daily totals on the day number, fitted on every day, predicted
    for ``horizon`` days starting on the last observed day. The fit is one
    aggregate (slope, means, last day); the prediction is written around the mean
    day so large day numbers do not cancel."""
    fit = history.agg(
        F.regr_slope("total_sales", "order_date_ordinal").alias("b"),
        F.avg("total_sales").alias("my"), F.avg(F.col("order_date_ordinal").cast("double")).alias("mx"),
        F.max("order_date").alias("last"), F.count(F.lit(1)).alias("n"))
    fit = fit.filter((F.col("n") >= 2) & F.col("b").isNotNull())
    days = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_i"))
    dated = days.select("*", F.date_add("last", F.col("_i")).alias("date"))
    pred = F.col("my") + F.col("b") * (date_ordinal("date").cast("double") - F.col("mx"))
    return dated.select("date", pred.alias("predicted_sales"))

