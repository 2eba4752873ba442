"""A landed file may reach a stream in parts; sums may exceed a long; forests must not follow partitioning."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillwise.functions.money import exact_sum
from tillwise.functions.parsing import parse_day_first_date, parse_postal_code, parse_sales
from tillwise.sources.tables import RAW_LINE_SCHEMA
from tillwise.sources.warehouse_store import WarehouseStore
from tillwise.streaming import daily_sales, ingest, summaries


def _lines(spark, n):
    # Invented order lines of one file.
    row = {f.name: "x" for f in RAW_LINE_SCHEMA.fields} | {
        "order_date": "3/2/2025", "ship_date": "4/2/2025", "postal_code": "10001", "sales": "2.5",
        "file_name": "one.csv", "landed_at": dt.datetime(2025, 3, 1, 10)}
    return spark.createDataFrame([tuple((row | {"row_id": i})[f.name] for f in RAW_LINE_SCHEMA.fields)
                                  for i in range(n)], RAW_LINE_SCHEMA)


def test_lines_of_a_file_in_several_micro_batches_all_count(spark, scratch):
    source = f"{scratch}/landing"
    parts = _lines(spark, 6).repartition(3)
    parts.write.parquet(source)
    store = WarehouseStore(spark, f"{scratch}/store")
    for low in (0, 2, 4):
        parts.filter(f"row_id BETWEEN {low} AND {low + 1}").write.mode("append").parquet(f"{scratch}/arriving")
        ingest.run_ingest(spark, f"{scratch}/arriving", store)
    assert store.table("fact_sales").count() == 6
    assert store.table("dim_customer").count() == store.table("dim_time").count() == 1
    assert [tuple(r)[2:] for r in ingest.ingested_files(store).collect()] == [(6, 6, 0)]
    ingest.run_ingest(spark, f"{scratch}/arriving", store, files_per_load=1)
    assert store.table("fact_sales").count() == 6

    log = daily_sales.run_stream_daily_sales(spark, source, f"{scratch}/daily", max_files_per_trigger=1)
    assert [tuple(r) for r in daily_sales.daily_totals(log).collect()] == [(dt.date(2025, 2, 3), 15.0, 6)]

    empty = spark.createDataFrame([], summaries.HOURLY_SCHEMA)
    log = summaries.run_summary_stream(
        spark, source, f"{scratch}/hourly", empty, summaries.hourly_partial, ["window_start"],
        ["files", "lines_read", "lines_kept", "sales_dec"], max_files_per_trigger=1)
    assert [tuple(r)[1:4] for r in log.latest(summaries.SUMMARY, empty.schema).collect()] == [(1, 6, 6)]


def test_sums_beyond_a_long_are_exact(spark):
    big = spark.range(200).select(F.lit(Decimal("99999999999999.9999")).alias("s"), F.lit(-1.25).alias("t"))
    got = big.agg(exact_sum("s"), exact_sum("t")).first()
    assert got[0] == 200 * Decimal("99999999999999.9999") and got[1] == Decimal(-250)


def test_trailing_line_breaks_and_long_decimals(spark):
    rows = spark.createDataFrame([("42420\n", "12.5\n", "3/2/2025\n"), ("42420", "0.0000499999999999999999", "3/2/2025"),
                                  ("42420.0", "0.00005", "3/2/2025")], "p string, s string, d string")
    got = rows.select(parse_postal_code("p"), parse_sales("s"), parse_day_first_date("d")).collect()
    assert tuple(got[0]) == (None, None, None)
    assert [r[1] for r in got[1:]] == [Decimal("0.0000"), Decimal("0.0001")]
