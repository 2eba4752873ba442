"""Laws for queries whose exact output SQL cannot state, on the given tables."""

import math
import os

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tests.helpers import duck
from tillwise.operators import clean, reports
from tillwise.plans import cleaning_jobs, mining_jobs, report_jobs, warehouse_jobs
from tillwise.sources.tables import read_order_lines, read_star
from tillwise.streaming import ingest


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def sf_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("tables missing")
    return path


def test_approx_distinct_counts_within_five_percent(spark, sf_dir):
    got = {(r.region, r.year): r for r in report_jobs.approx_distinct_counts(spark, sf_dir).collect()}
    exact = report_jobs.headline_by_region_year(spark, sf_dir).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r.region, r.year)]
        for est, true in ((g.approx_orders, r.total_orders), (g.approx_customers, r.unique_customers)):
            assert abs(est - true) <= 0.05 * true


def test_approx_column_profile_within_five_percent(spark, sf_dir):
    got = {r.column_name: r for r in cleaning_jobs.approx_column_profile(spark, sf_dir).collect()}
    scanned = cleaning_jobs.scan_raw_lines(spark, sf_dir)
    exact = scanned.agg(*[F.count_distinct(c).alias(c) for c in got], *[F.count(c).alias("n_" + c) for c in got]).first()
    assert len(got) == 18
    for c, r in got.items():
        assert r.non_missing == exact["n_" + c]
        assert abs(r.approx_distinct - exact[c]) <= 0.05 * exact[c]


def test_approx_quantiles_are_close_ranked_sales(spark, sf_dir):
    got = report_jobs.approx_sales_quantiles(spark, sf_dir).collect()
    wide = reports.wide_sales_view(read_star(spark, sf_dir)).filter("sales IS NOT NULL AND category IS NOT NULL")
    for r in got:
        values = np.sort(np.array([x.sales for x in wide.filter(F.col("category") == r.category).select("sales").collect()]))
        n = len(values)
        assert r.n == n and r.p25 <= r.p50 <= r.p75 <= r.p99
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert lo <= hi, "not a sales value"
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_segmentation_is_a_good_local_optimum(spark, sf_dir):
    seg = mining_jobs.segment_profile(spark, sf_dir).orderBy("cluster").collect()
    scaled = mining_jobs.standardize_customer_features(spark, sf_dir)
    from tillwise.operators import segment
    out = segment.segment_customers(scaled).toPandas()
    assert sorted(out.cluster.unique()) == [0, 1, 2]
    means = out.groupby("cluster").total_sales.mean()
    assert list(means) == sorted(means)
    centres = out.groupby("cluster")[["z_sales", "z_orders"]].mean()
    pts = out[["z_sales", "z_orders"]].to_numpy()
    d = ((pts[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    assert (d[np.arange(len(out)), out.cluster.to_numpy()] <= d.min(axis=1) + 1e-9).all()
    cost = d[np.arange(len(out)), out.cluster.to_numpy()].sum()
    vec = VectorAssembler(inputCols=["z_sales", "z_orders"], outputCol="features").transform(scaled)
    best = min(KMeans(k=3, seed=s, maxIter=300).fit(vec).summary.trainingCost for s in range(10, 20))
    assert cost <= best * 1.01 + 1e-9
    assert sum(r.customers for r in seg) == scaled.count()


def test_month_split_and_forecast_laws(spark, sf_dir):
    split = mining_jobs.month_split(spark, sf_dir).collect()
    n = len(split)
    assert sum(r.held_out for r in split) == math.ceil(n / 5)
    forest = mining_jobs.forecast_random_forest(spark, sf_dir).collect()
    assert len(forest) == n + 12 and sum(r.actual_sales is None for r in forest) == 12
    train = [r.sales for r in split if not r.held_out]
    assert all(min(train) - 1e-6 <= r.predicted_sales <= max(train) + 1e-6 for r in forest)
    errors = {r.model: r for r in mining_jobs.forecast_holdout_error(spark, sf_dir).collect()}
    assert set(errors) == {"random_forest", "linear"}
    assert all(e.held_out_months == math.ceil(n / 5) and e.rmse >= e.mae >= 0 for e in errors.values())
    coefs = mining_jobs.linear_coefficients(spark, sf_dir).collect()
    assert [r.rank for r in coefs] == [1, 2, 3, 4]
    assert [r.coefficient for r in coefs] == sorted((r.coefficient for r in coefs), reverse=True)


def test_load_and_ingest_account_for_every_line(spark, sf_dir):
    lines = read_order_lines(spark, sf_dir)
    kept = clean.clean_orders(lines).count()
    total = lines.count()
    load = {r.table_name: r for r in warehouse_jobs.load_warehouse(spark, sf_dir).collect()}
    assert load["fact_sales"].rows_added == kept
    assert all(r.rows_after == r.rows_before + r.rows_added for r in load.values())
    files = ingest.ingest_landed_files(spark, sf_dir).collect()
    assert sum(r.lines_read for r in files) == total
    assert sum(r.lines_loaded for r in files) == kept
    assert all(r.lines_read == r.lines_loaded + r.lines_rejected for r in files)
    con = duck(sf_dir)
    merged = con.sql("SELECT count(*) FROM dim_customer").fetchall()[0][0] + load["dim_customer"].rows_added
    assert load["dim_customer"].rows_after == merged


def test_linear_forecast_matches_numpy_least_squares(spark, sf_dir):
    from tillwise.operators import forecast
    monthly = mining_jobs.monthly_model_input(spark, sf_dir).persist()
    split = forecast.month_split(monthly)
    fit = forecast.forecast_linear(monthly, split)
    train = monthly.join(split.filter("NOT held_out").select("date"), "date").toPandas()
    x = train[["month", "year", "day_of_year", "quarter"]].to_numpy(dtype=float)
    y = train["sales"].to_numpy(dtype=float)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    beta = np.linalg.lstsq(xc, yc, rcond=None)[0]
    intercept = y.mean() - x.mean(axis=0) @ beta
    got = np.array([fit.coefficients[n] for n in ("month", "year", "day_of_year", "quarter")])
    scale = np.abs(y).max()
    pred_np = intercept + x @ beta
    pred_spark = fit.intercept + x @ got
    assert np.allclose(pred_spark, pred_np, atol=1e-6 * scale)


def test_shared_mining_pass_equals_single_jobs(spark, sf_dir):
    from tests.helpers import canonical
    tables = mining_jobs.run_mining_tables(spark, read_star(spark, sf_dir))
    pairs = {
        "monthly_model_input": mining_jobs.monthly_model_input(spark, sf_dir),
        "daily_history": mining_jobs.daily_history(spark, sf_dir),
        "forecast_daily_trend": mining_jobs.forecast_daily_trend(spark, sf_dir),
        "month_split": mining_jobs.month_split(spark, sf_dir),
    }
    for name, direct in pairs.items():
        assert canonical(tuple(r) for r in tables[name].collect()) == canonical(tuple(r) for r in direct.collect()), name
    seg = tables["customer_segmentation"].select("customer_id", "total_sales", "total_orders")
    feats = mining_jobs.customer_features(spark, sf_dir)
    assert canonical(tuple(r) for r in seg.collect()) == canonical(tuple(r) for r in feats.collect())


def test_segment_drift_lists_exactly_the_changed_customers(spark, sf_dir):
    drift = mining_jobs.segment_drift(spark, sf_dir).collect()
    assert all(r.old_cluster != r.new_cluster for r in drift)
    before = {r.customer_id: r.cluster for r in mining_jobs.customer_segmentation(spark, sf_dir).collect()}
    for r in drift:
        assert before.get(r.customer_id) == r.old_cluster
        assert r.new_cluster is None or r.new_cluster in (0, 1, 2)
