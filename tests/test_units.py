"""Edge cases on small rows built by the tests."""

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.functions.money import format_currency
from tillwise.functions.parsing import parse_day_first_date, parse_postal_code, parse_sales
from tillwise.operators import behaviour, forecast, geo, reports, segment, warehouse
from tillwise.operators.sequence import assign_sequential_ids, exact_quantiles
from tillwise.sources.tables import (
    DIM_CUSTOMER_SCHEMA, DIM_PRODUCT_SCHEMA, DIM_TIME_SCHEMA, FACT_SALES_SCHEMA, STATE_CENTERS_SCHEMA, Star,
)

D = dt.date


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_day_first_dates(spark):
    df = one_col(spark, ["8/11/2017", "08/11/2017", "31/02/2017", "11/23/2017", "2017-11-08", " 8/11/2017",
                         "unknown", None])
    got = [r[0] for r in df.select(parse_day_first_date("v")).collect()]
    assert got == [D(2017, 11, 8), D(2017, 11, 8), None, None, None, None, None, None]


def test_postal_codes_and_sales(spark):
    df = one_col(spark, ["42420.0", "05401", "1.5", "4242-1234", "42420."])
    assert [r[0] for r in df.select(parse_postal_code("v")).collect()] == [42420, 5401, None, None, None]
    df = one_col(spark, ["1.23455", "-0.00005", "+2", ".5", "1e3", "12.3.4", "8.063500000000001"])
    got = [r[0] for r in df.select(parse_sales("v")).collect()]
    assert got == [Decimal("1.2346"), Decimal("-0.0001"), Decimal("2.0000"), Decimal("0.5000"), None, None,
                   Decimal("8.0635")]


def test_currency_text(spark):
    df = one_col(spark, [1234567.125, -1234.5, 0.0], "double")
    assert [r[0] for r in df.select(format_currency("v")).collect()] == ["$1,234,567.12", "$-1,234.50", "$0.00"]


def test_exact_quantiles_interpolate(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 4.0], "double")
    row = exact_quantiles(df, "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).first()
    assert (row.q25, row.q50, row.q75) == (1.75, 2.5, 3.25)


def test_exact_quantiles_match_numpy_across_ranges(spark):
    rng = random.Random(5)
    values = [float(rng.randint(0, 50)) for _ in range(300)] + [7.0] * 100
    df = one_col(spark, values, "double").repartition(7)
    # A tiny range size forces many ranges and the offset arithmetic between them.
    row = exact_quantiles(df, "v", {"a": 0.1, "b": 0.5, "c": 0.99}, ranges=4).first()
    for name, p in (("a", 0.1), ("b", 0.5), ("c", 0.99)):
        assert row[name] == pytest.approx(float(np.quantile(values, p)))


def test_describe_keeps_a_row_for_a_column_without_values(spark):
    from tillwise.operators.profile import describe_numeric
    from tillwise.sources.tables import RAW_LINE_SCHEMA
    # Invented lines for the test: every postal code and sales value is unusable.
    rows = [(i, "O", "1/1/2024", "2/1/2024", "x", "C", "n", "s", "US", "c", "st", "NA", "r", "P", "c", "s", "p",
             "bad", "f.csv", dt.datetime(2024, 1, 2)) for i in (1, 2)]
    got = {r.column_name: r for r in describe_numeric(spark.createDataFrame(rows, RAW_LINE_SCHEMA)).collect()}
    assert set(got) == {"row_id", "postal_code", "sales"}
    assert got["sales"].n == 0 and got["sales"].mean is None and got["sales"].q50 is None
    assert got["row_id"].q50 == 1.5 and got["row_id"].std == pytest.approx(0.70710678)


def test_exact_quantiles_empty(spark):
    row = exact_quantiles(one_col(spark, [None], "double"), "v", {"q": 0.5}).collect()
    assert row == [] or row[0]["q"] is None


def test_sequential_ids_are_dense_in_order(spark):
    keys = list(range(1000, 1060, 3))
    random.Random(1).shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    got = assign_sequential_ids(df, "k", "id", start=41, ranges=3).orderBy("k").collect()
    assert [r.id for r in got] == list(range(41, 41 + len(keys)))
    assert [r.k for r in got] == sorted(keys)


def _batch_line(spark, rows):
    cols = ("row_id long, order_id string, order_date date, ship_date date, ship_mode string, customer_id string, "
            "customer_name string, segment string, country string, city string, state string, postal_code long, "
            "region string, product_id string, category string, sub_category string, product_name string, "
            "sales decimal(18,4)")
    return spark.createDataFrame(rows, cols)


def _line(row_id, customer="C1", city="Austin", product="P1", name="Chair", od=D(2024, 1, 5), sd=D(2024, 1, 7),
          sales="10.5000"):
    return (row_id, f"O{row_id}", od, sd, "First Class", customer, "Ann", "Consumer", "United States", city,
            "Texas", 73301, "Central", product, "Furniture", "Chairs", name, Decimal(sales))


def _star(spark, customers=(), products=(), times=(), facts=()):
    return Star(spark.createDataFrame(list(customers), DIM_CUSTOMER_SCHEMA),
                spark.createDataFrame(list(products), DIM_PRODUCT_SCHEMA),
                spark.createDataFrame(list(times), DIM_TIME_SCHEMA),
                spark.createDataFrame(list(facts), FACT_SALES_SCHEMA))


def test_first_seen_customer_wins_and_existing_rows_stay(spark):
    batch = _batch_line(spark, [_line(2, city="Boston"), _line(1, city="Austin"), _line(3, customer="C0")])
    existing = spark.createDataFrame([("C0", "Old", "Corporate", "US", "Reno", "Nevada", "89501", "West")],
                                     DIM_CUSTOMER_SCHEMA)
    merged = {r.customer_id: r for r in warehouse.merge_dim_customer(existing, batch).collect()}
    assert merged["C1"].city == "Austin" and merged["C1"].postal_code == "73301"
    assert merged["C0"].city == "Reno"
    again = warehouse.merge_dim_customer(warehouse.merge_dim_customer(existing, batch), batch)
    assert again.count() == 2
    conflicts = warehouse.customer_address_conflicts(existing, batch).collect()
    assert {(r.customer_id, r.city) for r in conflicts} == {("C1", "Boston"), ("C0", "Austin")}


def test_product_name_variant_does_not_change_product(spark):
    batch = _batch_line(spark, [_line(1, name="Chair"), _line(2, name="CHAIR v2")])
    merged = warehouse.merge_dim_product(spark.createDataFrame([], DIM_PRODUCT_SCHEMA), batch).collect()
    assert [(r.product_id, r.product_name) for r in merged] == [("P1", "Chair")]


def test_date_pairs_continue_keys_in_first_line_order(spark):
    times = [(7, D(2024, 1, 5), D(2024, 1, 7), 2024, 1, 5), (9, D(2024, 1, 5), D(2024, 1, 7), 2024, 1, 5)]
    dim_time = spark.createDataFrame(times, DIM_TIME_SCHEMA)
    batch = _batch_line(spark, [_line(5, od=D(2024, 3, 1), sd=D(2024, 2, 28)), _line(2, od=D(2024, 2, 1)),
                                _line(1), _line(9, od=D(2024, 2, 1))])
    new = warehouse.new_date_pairs(dim_time, batch).orderBy("time_id").collect()
    assert [(r.time_id, r.order_date, r.ship_date) for r in new] == [
        (10, D(2024, 2, 1), D(2024, 1, 7)), (11, D(2024, 3, 1), D(2024, 2, 28))]
    facts = warehouse.new_facts(batch, dim_time.unionByName(warehouse.new_date_pairs(dim_time, batch)), 100)
    got = {r.order_id: (r.sales_id, r.time_id) for r in facts.collect()}
    assert got == {"O1": (100, 7), "O2": (101, 10), "O5": (102, 11), "O9": (103, 10)}


def test_repeated_lines_each_become_a_fact(spark):
    rows = [_line(1)] + [_line(2)] * 10 + [_line(3)] * 2
    batch = _batch_line(spark, rows).repartition(4)
    dim_time = spark.createDataFrame([(1, D(2024, 1, 5), D(2024, 1, 7), 2024, 1, 5)], DIM_TIME_SCHEMA)
    facts = warehouse.new_facts(batch, dim_time, 1).collect()
    assert sorted(r.sales_id for r in facts) == list(range(1, 14))
    by_order = {}
    for r in facts:
        by_order.setdefault(r.order_id, []).append(r.sales_id)
    assert by_order["O1"] == [1] and sorted(by_order["O2"]) == list(range(2, 12))
    assert sorted(by_order["O3"]) == [12, 13]


def test_audit_counts_orphans_and_duplicates(spark):
    star = _star(spark, customers=[("C1", None, None, None, None, None, None, None)],
                 products=[("P1", "a", "b", "c"), ("P1", "a", "b", "c")],
                 times=[(1, D(2024, 1, 1), D(2024, 1, 1), 2024, 1, 1)],
                 facts=[(1, "O", "P9", "C1", 1, None, 1.0), (2, "O", None, "C1", 1, None, 1.0)])
    got = {r.check_name: r.violations for r in warehouse.warehouse_integrity_audit(star).collect()}
    assert len(got) == 11
    assert got["fact_sales.product_id orphan"] == 1
    assert got["dim_product.product_id duplicate"] == 2
    assert sum(got.values()) == 3


def _wide_star(spark, facts):
    customers = [("C1", "Ann", "Consumer", "US", "Austin", "Texas", "1", "Central"),
                 ("C2", "Bob", "Consumer", "US", "Austin", "TX", "2", "Central")]
    products = [("A", "a", "Furniture", "Chairs"), ("B", "b", "Furniture", "Chairs")]
    times = [(1, D(2024, 1, 1), D(2024, 1, 2), 2024, 1, 1), (2, D(2025, 6, 1), D(2025, 6, 2), 2025, 6, 1)]
    return _star(spark, customers, products, times, facts)


def test_city_ties_go_to_smaller_name_and_empty_filters(spark):
    star = _wide_star(spark, [(1, "O1", "B", "C1", 1, None, 5.0), (2, "O2", "A", "C2", 1, None, 5.0)])
    wide = reports.wide_sales_view(star)
    assert [tuple(r) for r in reports.top_product_per_city(wide).collect()] == [("Austin", "a", 10.0 / 2)]
    none = reports.filtered_detail(star, reports.SalesFilter(region="Nowhere"))
    assert tuple(reports.home_headline(none).first()) == (0.0, "$0.00", 0, 0, 0)
    assert reports.sales_by_category(none).count() == 0
    one_state = reports.sales_by_city(wide, in_state="TX").collect()
    assert [tuple(r) for r in one_state] == [("Austin", 5.0)]


def test_date_filter_keeps_both_bounds_and_later_orders(spark):
    star = _wide_star(spark, [(1, "O1", "A", "C1", 1, None, 1.0), (2, "O2", "A", "C1", 2, None, 2.0)])
    flt = reports.SalesFilter(start_date=D(2024, 1, 1), end_date=D(2025, 6, 1))
    assert reports.filtered_detail(star, flt).count() == 2
    assert reports.filtered_detail(star).count() == 2


def test_state_matching_rules(spark):
    centers = spark.createDataFrame([("TX", "Texas", 31.0, -99.0), ("NE", "Nebraska", 41.5, -99.8),
                                     ("NY", "New York", 42.9, -75.5)], STATE_CENTERS_SCHEMA)
    dim = spark.createDataFrame([(f"C{i}", None, None, None, None, s, None, None) for i, s in
                                 enumerate(["Texas", "TX", " texas", "New York", "Atlantis"])], DIM_CUSTOMER_SCHEMA)
    got = {r.state: (r.code, r.latitude) for r in geo.state_coordinates(dim, centers).collect()}
    assert got["Texas"] == got["TX"] == got[" texas"] == ("TX", 31.0)
    assert got["Atlantis"] == (None, 0.0) and got["New York"] == ("NY", 42.9)
    legacy = {r.state: (r.code, r.latitude) for r in geo.state_coordinates(dim, centers, "prefix").collect()}
    assert legacy["New York"] == ("NE", 41.5) and legacy[" texas"] == (" T", 0.0)


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = segment.standardize(df, {"a": "za", "b": "zb"}).orderBy("a").collect()
    assert [round(r.za, 4) for r in got] == [-1.2247, 0.0, 1.2247]
    assert [r.zb for r in got] == [0.0, 0.0, 0.0]


def test_kmeans_recovers_separated_groups_in_sales_order(spark):
    rows = []
    for i in range(30):
        rows.append((f"hi{i}", 1000.0 + i, 50))
        rows.append((f"lo{i}", 10.0 + i, 2))
        rows.append((f"mid{i}", 300.0 + i, 20))
    feats = spark.createDataFrame(rows, "customer_id string, total_sales double, total_orders long")
    out = segment.segment_customers(segment.standardize_customer_features(feats.repartition(3)))
    clusters = {r.customer_id: r.cluster for r in out.collect()}
    assert {clusters[f"lo{i}"] for i in range(30)} == {0}
    assert {clusters[f"mid{i}"] for i in range(30)} == {1}
    assert {clusters[f"hi{i}"] for i in range(30)} == {2}
    # Every customer is nearest its own cluster's mean.
    pdf = out.toPandas()
    centres = pdf.groupby("cluster")[["z_sales", "z_orders"]].mean()
    for _, r in pdf.iterrows():
        d = ((centres - r[["z_sales", "z_orders"]].astype(float)) ** 2).sum(axis=1)
        assert d[r.cluster] <= d.min() + 1e-9


def test_kmeans_needs_k_distinct_points(spark):
    feats = spark.createDataFrame([("a", 1.0, 1), ("b", 1.0, 1)], "customer_id string, total_sales double, "
                                                                  "total_orders long")
    assert segment.customer_segmentation(feats).count() == 0


def _monthly(spark, months):
    df = spark.createDataFrame([(D(y, m, 1), float(100 + 3 * i)) for i, (y, m) in enumerate(months)],
                               "date date, sales double")
    from tillwise.functions.calendar import calendar_feature_columns
    return df.select("date", *[c.alias(n) for n, c in calendar_feature_columns("date").items()], "sales")


def test_future_months_are_month_ends(spark):
    monthly = _monthly(spark, [(2018, m) for m in range(1, 13)])
    got = [r.date for r in forecast.future_months(monthly).orderBy("date").collect()]
    assert got[0] == D(2019, 1, 31) and got[-1] == D(2019, 12, 31) and len(got) == 12


def test_month_split_sizes_and_stability(spark):
    months = [(2015 + i // 12, i % 12 + 1) for i in range(48)]
    monthly = _monthly(spark, months)
    a = forecast.month_split(monthly)
    b = forecast.month_split(monthly.repartition(5).orderBy(F.rand(3)))
    held_a = {r.date for r in a.filter("held_out").collect()}
    assert len(held_a) == 10
    assert held_a == {r.date for r in b.filter("held_out").collect()}
    fifteen = forecast.month_split(_monthly(spark, months[:15]))
    assert fifteen.filter("held_out").count() == 3
    with pytest.raises(ValueError):
        forecast.month_split(_monthly(spark, months[:1]))
    with pytest.raises(ValueError):
        forecast.month_split(_monthly(spark, []))


def test_forecasts_laws(spark):
    months = [(2015 + i // 12, i % 12 + 1) for i in range(36)]
    monthly = _monthly(spark, months)
    split = forecast.month_split(monthly)
    forest = forecast.forecast_random_forest(monthly, split, num_trees=20)
    rows = forest.forecast.collect()
    train = [r.sales for r in monthly.join(split.filter("not held_out"), ["date", "sales"]).collect()]
    assert sum(r.actual_sales is None for r in rows) == 12 and len(rows) == 48
    assert all(min(train) - 1e-6 <= r.predicted_sales <= max(train) + 1e-6 for r in rows)
    imp = forecast.feature_importances(spark, forest.model).collect()
    assert math.isclose(sum(r.importance for r in imp), 1.0) and [r.rank for r in imp] == [1, 2, 3, 4]
    linear = forecast.forecast_linear(monthly, split)
    res = (linear.forecast.join(split.filter("not held_out"), "date")
           .agg(F.sum(F.col("actual_sales") - F.col("predicted_sales"))).first()[0])
    assert abs(res) < 1e-6
    err = forecast.holdout_error(linear.forecast, split, "linear").first()
    assert err.held_out_months == 8 and err.rmse >= err.mae >= 0


def test_no_task_of_the_forest_joins_for_all_partitions(spark, monkeypatch):
    monthly = _monthly(spark, [(2015 + i // 12, i % 12 + 1) for i in range(24)]).repartition(6)
    split, given, fit = forecast.month_split(monthly), [], forecast.RandomForestRegressor.fit
    monkeypatch.setattr(forecast.RandomForestRegressor, "fit", lambda self, df: given.append(df) or fit(self, df))
    forecast.forecast_random_forest(monthly, split, num_trees=2)
    assert given[0].rdd.getNumPartitions() == 1 and given[0].count() == 19
    assert "Coalesce " not in given[0]._jdf.queryExecution().executedPlan().toString()


def test_late_lines_are_not_dealt_out_by_ship_mode(spark):
    mode = F.when(F.col("id") < 90, "Common").otherwise("Rare")
    lines = spark.range(100).select(mode.alias("ship_mode"), F.lit("West").alias("region"), F.lit(D(2024, 1, 1)).alias("order_date"),
                                    F.date_add(F.lit(D(2024, 1, 1)), (F.col("id") % 10).cast("int")).alias("ship_date"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = behaviour.judged_shipments(lines, lines)
        plan = judged._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert [tuple(r) for r in behaviour.late_shipments(judged).collect()] == [("West", D(2024, 1, 1), 100, 10, 0.1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_linear_minimum_norm_on_single_year(spark):
    monthly = _monthly(spark, [(2020, m) for m in range(1, 13)])
    split = monthly.select("date", "sales", F.lit(False).alias("held_out"))
    fit = forecast.forecast_linear(monthly, split)
    assert fit.coefficients["year"] == pytest.approx(0.0, abs=1e-6)
    res = fit.forecast.filter("actual_sales is not null").agg(
        F.max(F.abs(F.col("actual_sales") - F.col("predicted_sales")))).first()[0]
    assert res < 1.0


def test_daily_trend_line(spark):
    hist = forecast.daily_history(spark.createDataFrame(
        [(D(2020, 1, 1), 10.0), (D(2020, 1, 2), 20.0), (D(2020, 1, 3), 30.0)], "order_date date, total_sales double"))
    got = forecast.forecast_daily_trend(hist).orderBy("date").collect()
    assert len(got) == 30 and got[0].date == D(2020, 1, 3)
    assert [round(r.predicted_sales, 6) for r in got] == [30.0 + 10 * i for i in range(30)]
    one = forecast.daily_history(spark.createDataFrame([(D(2020, 1, 1), 1.0)], "order_date date, total_sales double"))
    assert forecast.forecast_daily_trend(one).count() == 0
    ordinal = forecast.daily_history(spark.createDataFrame([(D(2017, 11, 8), 1.0)],
                                                           "order_date date, total_sales double"))
    assert ordinal.first().order_date_ordinal == 736641


def test_ship_delay_quartiles_match_numpy(spark):
    rng = random.Random(3)
    rows = []
    for mode, n in (("Standard Class", 57), ("Same Day", 1), ("First Class", 8)):
        for _ in range(n):
            od = D(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 300))
            rows.append((mode, od, od + dt.timedelta(days=rng.randint(-3, 9))))
    rows.append((None, D(2024, 1, 1), D(2024, 1, 2)))
    wide = spark.createDataFrame(rows, "ship_mode string, order_date date, ship_date date").repartition(3)
    got = {r.ship_mode: r for r in reports.ship_delay_by_mode(wide).collect()}
    assert set(got) == {"Standard Class", "Same Day", "First Class"}
    for mode in got:
        delays = np.array([(s - o).days for m, o, s in rows if m == mode], dtype=float)
        r = got[mode]
        assert r.n == len(delays) and r.mean == pytest.approx(delays.mean())
        assert (r.min, r.max) == (delays.min(), delays.max())
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert r[name] == pytest.approx(float(np.quantile(delays, p)))
