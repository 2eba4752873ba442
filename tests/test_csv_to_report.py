"""From CSV exports to a report over the warehouse loaded from them."""

import gzip

from tillwise.__main__ import main
from tillwise.sources.csv_io import EXPORT_HEADERS, read_landed_csv
from tillwise.sources.warehouse_store import WarehouseStore
from tillwise.streaming.ingest import run_ingest


def test_exports_with_different_column_orders_reach_a_report(spark, scratch):
    # Invented exports; the second has City and State swapped and a line without an id.
    names = ["Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID", "Customer Name", "Segment",
             "Country", "City", "State", "Postal Code", "Region", "Product ID", "Category", "Sub-Category",
             "Product Name", "Sales"]
    line = ["1", "O1", "5/1/2024", "7/1/2024", "First Class", "C1", "Ann", "Consumer", "United States", "Austin",
            "Texas", "78701", "Central", "P1", "Furniture", "Chairs", "Chair", "10.5"]
    other = ["2", "O2", "6/1/2024", "8/1/2024", "First Class", "C2", "Bo", "Consumer", "United States", "Nevada",
             "Reno", "89501", "West", "P1", "Furniture", "Chairs", "Chair", "4"]
    swapped = [*names[:9], "State", "City", *names[11:]]
    for name, rows in (("a", [names, line]), ("b", [swapped, other, ["NA", *other[1:]]])):
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as file:
            file.writelines(",".join(row) + "\n" for row in rows)
    main(["load", "--csv", f"{scratch}/*.csv", "--warehouse", f"{scratch}/warehouse"])
    for report in ("sales_by_region", "sales_by_city"):
        main(["report", report, "--tables", f"{scratch}/warehouse", "--out", f"{scratch}/{report}"])
    rows = spark.read.parquet(f"{scratch}/sales_by_region").collect()
    assert sorted((r.region, r.sales) for r in rows) == [("Central", 10.5), ("West", 4.0)]
    assert {r.city for r in spark.read.parquet(f"{scratch}/sales_by_city").collect()} == {"Austin", "Reno"}


def test_wide_exports_load_fully(spark, scratch):
    # Invented exports of 200 columns, the order's fields last; one is compressed, one has a line break in a header.
    names = [name for name in EXPORT_HEADERS]
    line = ["1", "O1", "5/1/2024", "7/1/2024", "First Class", "C1", 'Ann "A"', "Consumer", "United States", "Austin",
            "Texas", "78701", "Central", "P1", "Furniture", "Chairs", "Chair, red", "10.5"]
    extra = [f"Extra {i}" for i in range(182)]
    write = lambda rows: "\n".join(",".join('"' + x.replace('"', '""') + '"' for x in row) for row in rows) + "\n"
    with open(f"{scratch}/wide [1].csv", "w", encoding="utf-8") as file:
        file.write(write([extra + names, ["x"] * 182 + line, extra + names, ["x"] * 182 + ["2", *line[1:]]]))
    with gzip.open(f"{scratch}/zipped.csv.gz", "wt", encoding="utf-8") as file:
        file.write("﻿" + write([["two\nlines", *names[::-1]], ["x", *line[::-1]]]))
    with open(f"{scratch}/empty.csv", "w"):
        pass
    found = read_landed_csv(spark, scratch)
    rows = sorted((r.file_name, r.row_id, r.customer_name, r.product_name, r.sales) for r in found.collect())
    assert rows == [("wide [1].csv", 1, 'Ann "A"', "Chair, red", "10.5"), ("wide [1].csv", 2, 'Ann "A"', "Chair, red", "10.5"),
                    ("zipped.csv.gz", 1, 'Ann "A"', "Chair, red", "10.5")]
    store = run_ingest(spark, scratch, WarehouseStore(spark, f"{scratch}/_warehouse"), csv=True)
    assert store.table("fact_sales").count() == 3
