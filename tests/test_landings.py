"""Files that are sent again, and backlogs written in another order than they landed in."""

import datetime as dt

import pytest

from tests.test_jobs import _land, raw_line, write_base
from tillwise.operators import clean, warehouse
from tillwise.sources.tables import RAW_LINE_SCHEMA
from tillwise.sources.warehouse_store import WarehouseStore
from tillwise.streaming import daily_sales, ingest, summaries

FIRST = dt.datetime(2025, 3, 1, 10)
AGAIN = FIRST + dt.timedelta(hours=3)


def _send(spark, landing, row_ids, at, name="a.csv"):
    _land(spark, landing, [raw_line(i, name, at, sales="2.5") for i in row_ids])


def _loaded(spark, landing, state):
    store = ingest.run_ingest(spark, landing, WarehouseStore(spark, state))
    return [tuple(r) for r in ingest.ingested_files(store).collect()], store.table("fact_sales").count()


def _daily(spark, landing, state):
    log = daily_sales.run_stream_daily_sales(spark, landing, state)
    return [(r.sales, r.lines) for r in daily_sales.daily_totals(log).collect()], daily_sales.late_lines(log).count()


def _summary(partial_of, schema, keys, sums):
    def run(spark, landing, state):
        empty = spark.createDataFrame([], schema)
        log = summaries.run_summary_stream(spark, landing, state, empty, partial_of, keys, sums)
        return [tuple(r)[len(keys):] for r in log.latest(summaries.SUMMARY, empty.schema).collect()]
    return run


SUMS = ["sales_dec", "lines"]
STREAMS = {
    "ingest": _loaded,
    "daily sales and late lines": _daily,
    "monthly sales": _summary(summaries.monthly_partial, "year int, month int, sales_dec decimal(38,4), lines long", ["year", "month"], SUMS),
    "customer totals": _summary(summaries.customer_partial, "customer_id string, sales_dec decimal(38,4), lines long", ["customer_id"], SUMS),
    "hourly counts": _summary(summaries.hourly_partial, summaries.HOURLY_SCHEMA, ["window_start"], ["files", "lines_read", "lines_kept", "sales_dec"]),
}


@pytest.mark.parametrize("stream", STREAMS)
def test_parts_count_and_files_sent_again_do_not(spark, scratch, stream):
    run, landing = STREAMS[stream], f"{scratch}/landing"
    _send(spark, landing, [1, 2], FIRST)
    run(spark, landing, f"{scratch}/state")
    _send(spark, landing, [3], FIRST)  # a late part of the first landing
    parts = run(spark, landing, f"{scratch}/state")
    _send(spark, landing, [1, 2, 3], AGAIN)
    assert run(spark, landing, f"{scratch}/state") == parts
    # The same when everything waits at once.
    assert run(spark, landing, f"{scratch}/at_once") == parts
    assert "3" in str(parts)


def test_a_backlog_is_loaded_in_landing_order(spark, scratch):
    write_base(spark, f"{scratch}/base")
    landing = f"{scratch}/landing"
    # Written in another order than landed: the customer lived in Reno first.
    cities = {"late.csv": ("Austin", AGAIN, 1), "early.csv": ("Reno", FIRST, 9), "last.csv": ("Erie", AGAIN + dt.timedelta(1), 5)}
    for name, (city, at, row_id) in cities.items():
        line = dict(zip(RAW_LINE_SCHEMA.names, raw_line(row_id, name, at, customer="NEW"))) | {"city": city}
        _land(spark, landing, [tuple(line[n] for n in RAW_LINE_SCHEMA.names)])
    for files in (1, 2, None):
        store = WarehouseStore(spark, f"{scratch}/loads_{files}", f"{scratch}/base")
        ingest.run_ingest(spark, landing, store, files_per_load=files)
        assert [r.city for r in store.table("dim_customer").filter("customer_id = 'NEW'").collect()] == ["Reno"]
        assert store.table("fact_sales").filter("customer_id = 'NEW'").count() == 3
        assert store.commit_log().select("load_id").distinct().count() == {1: 3, 2: 2, None: 1}[files]
    lines = clean.clean_orders(spark.read.schema(RAW_LINE_SCHEMA).parquet(landing))
    by_row = warehouse.new_customers(spark.read.parquet(f"{scratch}/base/dim_customer.parquet"), lines)
    assert [r.city for r in by_row.collect()] == ["Austin"]
