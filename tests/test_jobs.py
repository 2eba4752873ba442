"""Jobs that write: loading, CSV export, streaming ingest and restarts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import canonical
from tillwise.operators import clean
from tillwise.plans import cleaning_jobs
from tillwise.sources.csv_io import RECORDS_PER_FILE, read_csv, read_landed_csv, write_csv
from tillwise.sources.tables import read_order_lines
from tillwise.plans.warehouse_jobs import IntegrityError, load_batch
from tillwise.sources.tables import (
    DIM_CUSTOMER_SCHEMA, DIM_PRODUCT_SCHEMA, DIM_TIME_SCHEMA, FACT_SALES_SCHEMA, RAW_LINE_SCHEMA,
)
from tillwise.sources.warehouse_store import WarehouseStore
from tillwise.streaming import daily_sales, ingest

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def raw_line(row_id, file_name, landed_at, order_date="5/1/2025", customer="C1", city="Austin",
             product="P1", name="Desk Chair", sales="10.50"):
    # Invented order line for the test.
    return (row_id, f"O-{row_id}", order_date, "7/1/2025", "First Class", customer, "Ann Example", "Consumer",
            "United States", city, "Texas", "73301", "Central", product, "Furniture", "Chairs", name, sales,
            file_name, landed_at)


def write_base(spark, folder, facts=(), products=(("P1", "Desk Chair", "Furniture", "Chairs"),)):
    spark.createDataFrame([("C0", "Old", "Corporate", "US", "Reno", "Nevada", "89501", "West")],
                          DIM_CUSTOMER_SCHEMA).write.parquet(f"{folder}/dim_customer.parquet")
    spark.createDataFrame(list(products), DIM_PRODUCT_SCHEMA).write.parquet(f"{folder}/dim_product.parquet")
    spark.createDataFrame([(1, dt.date(2024, 1, 1), dt.date(2024, 1, 3), 2024, 1, 1)],
                          DIM_TIME_SCHEMA).write.parquet(f"{folder}/dim_time.parquet")
    spark.createDataFrame(list(facts) or [(1, "O-0", "P1", "C0", 1, "First Class", 3.25)],
                          FACT_SALES_SCHEMA).write.parquet(f"{folder}/fact_sales.parquet")


def test_load_is_idempotent_per_file(spark, scratch):
    write_base(spark, f"{scratch}/base")
    store = WarehouseStore(spark, f"{scratch}/wh", f"{scratch}/base")
    lines = [raw_line(1, "a.csv", T0), raw_line(2, "a.csv", T0, customer="C2", city="Boston"),
             raw_line(2, "a.csv", T0, customer="C2", city="Boston"), raw_line(3, "a.csv", T0, order_date="31/2/2025")]
    raw = spark.createDataFrame(lines, RAW_LINE_SCHEMA)
    first = {r.table_name: (r.rows_before, r.rows_added, r.rows_after) for r in load_batch(spark, store, raw).collect()}
    assert first == {"dim_customer": (1, 2, 3), "dim_product": (1, 0, 1), "dim_time": (1, 1, 2),
                     "fact_sales": (1, 3, 4)}
    again = {r.table_name: r.rows_added for r in load_batch(spark, store, raw).collect()}
    assert set(again.values()) == {0}
    facts = store.star().fact_sales.orderBy("sales_id").collect()
    assert [r.sales_id for r in facts] == [1, 2, 3, 4]
    assert store.increments("quarantine", clean.rejected_lines(clean.classify_lines(raw)).schema).count() == 1
    # A new file appends, reusing the known date pair.
    more = spark.createDataFrame([raw_line(4, "b.csv", T0 + dt.timedelta(hours=1))], RAW_LINE_SCHEMA)
    added = {r.table_name: r.rows_added for r in load_batch(spark, store, more).collect()}
    assert added == {"dim_customer": 0, "dim_product": 0, "dim_time": 0, "fact_sales": 1}


def test_load_refuses_a_broken_warehouse(spark, scratch):
    write_base(spark, f"{scratch}/base", facts=[(1, "O-0", "P404", "C0", 1, None, 1.0)])
    store = WarehouseStore(spark, f"{scratch}/wh", f"{scratch}/base")
    raw = spark.createDataFrame([raw_line(1, "a.csv", T0)], RAW_LINE_SCHEMA)
    with pytest.raises(IntegrityError):
        load_batch(spark, store, raw)
    assert store.commit_log().count() == 0
    assert store.star().fact_sales.count() == 1 and store.star().dim_customer.count() == 1


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    names = ['Panel, 14" x 9"', "two\nlines", "  padded  ", "Ünïcødé café", "x" * 600, "quote \" inside"]
    lines = [raw_line(i, "a.csv", T0, name=n, sales="1.23456") for i, n in enumerate(names, start=1)]
    lines.append(lines[0])
    cleaned = clean.clean_orders(spark.createDataFrame(lines, RAW_LINE_SCHEMA))
    back = cleaning_jobs.export_cleaned_csv_to(spark, cleaned, f"{scratch}/csv")
    assert back.schema == cleaning_jobs.clean_schema()
    assert canonical(tuple(r) for r in back.collect()) == canonical(tuple(r) for r in cleaned.collect())
    assert {r.sales for r in back.collect()} == {Decimal("1.2346")}


def test_no_csv_file_grows_with_the_table(spark, scratch):
    n = RECORDS_PER_FILE + 1
    write_csv(spark.range(n, numPartitions=1), f"{scratch}/csv")
    files = spark.read.format("binaryFile").load(f"{scratch}/csv/*.csv").select("path")
    back = read_csv(spark, f"{scratch}/csv", "id long")
    assert files.count() == 2 and back.distinct().count() == back.count() == n


def test_a_first_load_takes_all_lines_as_they_are(spark, scratch):
    write_base(spark, f"{scratch}/base")
    store = WarehouseStore(spark, f"{scratch}/wh", f"{scratch}/base")
    raw = spark.createDataFrame([raw_line(1, "a.csv", T0), raw_line(2, "b.csv", T0)], RAW_LINE_SCHEMA)
    assert "Join" not in store.lines_to_load(raw)._jdf.queryExecution().optimizedPlan().toString()
    load_batch(spark, store, raw.filter("row_id = 1"))
    assert [r.row_id for r in store.lines_to_load(raw).collect()] == [2]


def _land(spark, folder, lines):
    spark.createDataFrame(lines, RAW_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stream_ingest_resumes_without_loss_or_repeats(spark, scratch):
    write_base(spark, f"{scratch}/base")
    landing = f"{scratch}/landing"
    first = [raw_line(1, "a.csv", T0), raw_line(2, "a.csv", T0, customer="C2"), raw_line(2, "a.csv", T0, customer="C2")]
    second = [raw_line(3, "b.csv", T0 + dt.timedelta(hours=2), sales="NA"), raw_line(4, "b.csv", T0 + dt.timedelta(hours=2))]
    _land(spark, landing, first)
    store = WarehouseStore(spark, f"{scratch}/wh", f"{scratch}/base")
    ingest.run_ingest(spark, landing, store)
    _land(spark, landing, second)
    ingest.run_ingest(spark, landing, store)
    ingest.run_ingest(spark, landing, store)
    stats = {r.file_name: (r.lines_read, r.lines_loaded, r.lines_rejected) for r in ingest.ingested_files(store).collect()}
    assert stats == {"a.csv": (3, 3, 0), "b.csv": (2, 1, 1)}
    assert store.star().fact_sales.count() == 1 + 4


def test_stream_daily_sales_watermark_and_replay(spark, scratch):
    landing = f"{scratch}/landing"
    # Step 1 reaches 10 March; step 2 lands lines from 1 March (on time) and 1 January (late).
    _land(spark, landing, [raw_line(1, "a.csv", T0, order_date="10/3/2025", sales="5")])
    _land(spark, landing, [raw_line(2, "b.csv", T0 + dt.timedelta(days=1), order_date="1/3/2025", sales="2"),
                           raw_line(3, "b.csv", T0 + dt.timedelta(days=1), order_date="1/1/2025", sales="7")])
    state = f"{scratch}/state"
    log = daily_sales.run_stream_daily_sales(spark, landing, state)
    totals = {r.order_date: (r.sales, r.lines) for r in daily_sales.daily_totals(log).collect()}
    assert totals == {dt.date(2025, 3, 10): (5.0, 1), dt.date(2025, 3, 1): (2.0, 1)}
    late = [tuple(r) for r in daily_sales.late_lines(log).collect()]
    assert late == [(3, "b.csv", dt.date(2025, 1, 1), dt.date(2025, 2, 8))]
    # Replaying a processed micro-batch, as after a stop before the source checkpoint, changes nothing.
    handler = daily_sales.late_line_handler(spark, log)
    handler(spark.read.schema(RAW_LINE_SCHEMA).parquet(landing), 0)
    again = {r.order_date: (r.sales, r.lines) for r in daily_sales.daily_totals(log).collect()}
    assert again == totals and daily_sales.late_lines(log).count() == 1
    with_all = daily_sales.daily_totals(log).agg(F.sum("lines")).first()[0] + daily_sales.late_lines(log).count()
    assert with_all == 3


def test_new_rows_audit_agrees_on_a_clean_load_and_catches_orphans(spark, scratch):
    write_base(spark, f"{scratch}/base")
    store = WarehouseStore(spark, f"{scratch}/wh", f"{scratch}/base")
    raw = spark.createDataFrame([raw_line(1, "a.csv", T0), raw_line(2, "a.csv", T0, product="P2")], RAW_LINE_SCHEMA)
    out = {r.table_name: r.rows_added for r in load_batch(spark, store, raw, full_audit=False).collect()}
    assert out["fact_sales"] == 2 and out["dim_product"] == 1
    from tillwise.plans.warehouse_jobs import new_rows_audit
    before = store.star()
    bad = {"dim_customer": before.dim_customer.limit(0), "dim_product": before.dim_product.limit(0),
           "dim_time": before.dim_time.limit(0),
           "fact_sales": spark.createDataFrame([(99, "O", "P404", "C0", 1, None, 1.0)], FACT_SALES_SCHEMA)}
    got = {r.check_name: r.violations for r in new_rows_audit(before, bad).collect()}
    assert len(got) == 11 and got["fact_sales.product_id orphan"] == 1 and sum(got.values()) == 1


def test_landed_csv_binds_headers_and_keeps_quotes(spark, scratch):
    # Invented export file for the test; columns in an unusual order.
    text = ('Sales,Order ID,Row ID,Product Name,Order Date,Ship Date,City\n'
            '12.5,O-1,1,"Panel, 14"" x 9""",8/11/2017,9/11/2017,Austin\n'
            'NA,O-2,2,,31/02/2017,unknown,"two\nlines"\n')
    with open(f"{scratch}/orders_1.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    raw = clean.scan_raw_lines(read_landed_csv(
        spark, f"{scratch}/orders_1.csv")).orderBy("row_id").collect()
    assert raw[0].product_name == 'Panel, 14" x 9"' and raw[0].sales == "12.5"
    assert raw[1].sales is None and raw[1].product_name is None and raw[1].city == "two\nlines"
    assert raw[0].file_name.endswith("orders_1.csv") and raw[0].landed_at is not None
    parsed = clean.parse_line_fields(spark.createDataFrame([tuple(r) for r in raw], RAW_LINE_SCHEMA)).collect()
    assert parsed[0].order_date == dt.date(2017, 11, 8) and parsed[1].order_date is None and parsed[1].order_date_bad


def test_star_views_answer_sql(spark, data_root):
    from tillwise.sources.tables import read_star, register_star_views
    star = read_star(spark, f"{data_root}/sf0.001")
    register_star_views(star)
    n = spark.sql("SELECT count(*) FROM fact_sales f JOIN dim_time t ON f.time_id = t.time_id").first()[0]
    assert n == star.fact_sales.join(star.dim_time, "time_id").count()


def test_summaries_are_the_same_file_by_file(spark, scratch, data_root):
    from tillwise.sources.tables import read_order_lines, read_star
    from tillwise.streaming import summaries
    sf_dir = f"{data_root}/sf0.001"
    landing = f"{scratch}/landing"
    # Land the table as one file per export, then stream them one file per micro-batch.
    lines = read_order_lines(spark, sf_dir)
    for (name,) in lines.select("file_name").distinct().collect():
        lines.filter(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)
    initial = summaries.initial_monthly(read_star(spark, sf_dir))
    one_by_one = summaries.run_summary_stream(spark, landing, f"{scratch}/s1", initial, summaries.monthly_partial,
                                              ["year", "month"], ["sales_dec", "lines"], max_files_per_trigger=1)
    all_at_once = summaries.run_summary_stream(spark, landing, f"{scratch}/s2", initial, summaries.monthly_partial,
                                               ["year", "month"], ["sales_dec", "lines"])
    a = sorted(tuple(r) for r in one_by_one.latest(summaries.SUMMARY, initial.schema).collect())
    b = sorted(tuple(r) for r in all_at_once.latest(summaries.SUMMARY, initial.schema).collect())
    assert a == b and len(a) > 0
    assert one_by_one.records().select("step").distinct().count() > 2


def test_load_creates_an_empty_warehouse_first(spark, scratch):
    store = WarehouseStore(spark, f"{scratch}/wh")
    raw = spark.createDataFrame([raw_line(1, "a.csv", T0), raw_line(1, "a.csv", T0)], RAW_LINE_SCHEMA)
    out = {r.table_name: (r.rows_before, r.rows_added) for r in load_batch(spark, store, raw).collect()}
    assert out == {"dim_customer": (0, 1), "dim_product": (0, 1), "dim_time": (0, 1), "fact_sales": (0, 2)}
    assert store.create_if_absent() == []
    assert sorted(r.sales_id for r in store.star().fact_sales.collect()) == [1, 2]
    assert [r.time_id for r in store.star().dim_time.collect()] == [1]


def test_loaded_facts_carry_dates_that_prune_without_changing_reports(spark, scratch):
    import datetime as dt2

    from tillwise.operators import reports
    write_base(spark, f"{scratch}/base")
    store = WarehouseStore(spark, f"{scratch}/wh", f"{scratch}/base")
    lines = [raw_line(1, "a.csv", T0, order_date="5/1/2023"), raw_line(2, "a.csv", T0, order_date="6/1/2025"),
             raw_line(3, "b.csv", T0, order_date="7/1/2025", sales="1.25")]
    load_batch(spark, store, spark.createDataFrame(lines, RAW_LINE_SCHEMA))
    flt = reports.SalesFilter(start_date=dt2.date(2025, 1, 1))
    dated = reports.filtered_detail(store.star(with_fact_dates=True), flt)
    plain = reports.filtered_detail(store.star(), flt)
    assert canonical(tuple(r) for r in dated.collect()) == canonical(tuple(r) for r in plain.collect())
    assert dated.count() == 2
    plan = dated._jdf.queryExecution().executedPlan().toString()
    assert "IsNull(order_date)" in plan and "GreaterThanOrEqual(order_date,2025-01-01)" in plan
    assert store.dated_facts().filter("order_date IS NOT NULL").count() == 3



def test_stream_daily_sales_carries_the_watermark_across_micro_batches(spark, scratch):
    import time
    landing = f"{scratch}/landing"
    _land(spark, landing, [raw_line(1, "a.csv", T0, order_date="10/3/2025", sales="5")])
    time.sleep(1.1)
    _land(spark, landing, [raw_line(2, "b.csv", T0 + dt.timedelta(days=1), order_date="1/3/2025", sales="2"),
                           raw_line(3, "b.csv", T0 + dt.timedelta(days=1), order_date="1/1/2025", sales="7")])
    time.sleep(1.1)
    _land(spark, landing, [raw_line(4, "c.csv", T0 + dt.timedelta(days=2), order_date="20/1/2025", sales="1")])
    split = daily_sales.run_stream_daily_sales(spark, landing, f"{scratch}/one_by_one", max_files_per_trigger=1)
    whole = daily_sales.run_stream_daily_sales(spark, landing, f"{scratch}/whole")
    assert split.records().select("step").distinct().count() == 3
    for log in (split, whole):
        totals = {r.order_date: r.lines for r in daily_sales.daily_totals(log).collect()}
        assert totals == {dt.date(2025, 3, 10): 1, dt.date(2025, 3, 1): 1}
        late = sorted((r.row_id, r.watermark) for r in daily_sales.late_lines(log).collect())
        assert late == [(3, dt.date(2025, 2, 8)), (4, dt.date(2025, 2, 8))]


def test_command_line_report_and_clean(spark, scratch, data_root, capsys):
    from tillwise.__main__ import main
    main(["report", "top_products", "--tables", f"{data_root}/sf0.001", "--region", "West",
          "--out", f"{scratch}/top"])
    assert spark.read.parquet(f"{scratch}/top").columns == ["rank", "product_name", "sales"]
    tables = ["--tables", f"{data_root}/sf0.001"]
    main(["report", "top_cities", *tables, "--top", "3", "--in-state", "Texas", "--out", f"{scratch}/cities"])
    main(["report", "warehouse_sql", *tables, "--out", f"{scratch}/sql", "--sql",
          "SELECT city, sum(sales) AS s FROM fact_sales JOIN dim_customer USING (customer_id) JOIN dim_time USING (time_id) "
          "JOIN dim_product USING (product_id) WHERE state = 'Texas' AND city IS NOT NULL GROUP BY city ORDER BY s DESC LIMIT 3"])
    cities, by_sql = (spark.read.parquet(f"{scratch}/{x}").collect() for x in ("cities", "sql"))
    assert sorted(r.city for r in cities) == sorted(r.city for r in by_sql) != []
    with pytest.raises(SystemExit):
        main(["report", "sales_by_region", *tables, "--top", "3"])
    main(["clean", "--tables", f"{data_root}/sf0.001", "--out", f"{scratch}/clean", "--csv-out", f"{scratch}/cleaned_csv"])
    assert read_csv(spark, f"{scratch}/cleaned_csv", cleaning_jobs.clean_schema()).count() == \
        spark.read.parquet(f"{scratch}/clean/cleaned_lines").count()
    assert "cleaned" in capsys.readouterr().out
    assert spark.read.parquet(f"{scratch}/clean/cleaned_lines").count() + \
        spark.read.parquet(f"{scratch}/clean/quarantine").count() == read_order_lines(spark, f"{data_root}/sf0.001").count()
