"""Command line: run a report, the cleaning job, a load, a streaming ingest or the mining job.

    python -m tillwise report sales_by_category --tables DIR [--region West --start 2024-01-01 --end 2024-12-31]
    python -m tillwise report top_cities --tables DIR --top 5 --in-state Texas
    python -m tillwise report warehouse_sql --tables DIR --sql 'SELECT count(*) FROM fact_sales'
    python -m tillwise clean (--tables DIR | --csv PATH) --out DIR [--csv-out DIR]
    python -m tillwise load (--tables DIR | --csv PATH) --warehouse DIR [--incremental-audit]
    python -m tillwise ingest --landing PATH --warehouse DIR [--base DIR] [--files-per-load N] [--csv]
    python -m tillwise mine --tables DIR --out DIR

``--tables`` is a folder of ``<name>.parquet`` tables (landed ``order_lines``, the
star schema, ``state_centers``); reports and mining also take a folder that
``load`` or ``ingest`` has written. Results are shown, or written as Parquet
under ``--out``. Stateful work goes below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import build_session


def _date(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def _landed_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    from tillwise.sources.csv_io import read_landed_csv
    from tillwise.sources.tables import read_order_lines
    return read_landed_csv(spark, args.csv) if args.csv else read_order_lines(spark, args.tables)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillwise")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="one report under the dashboard filter")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--region", default="All")
    rep.add_argument("--state", default="All")
    rep.add_argument("--city", default="All")
    rep.add_argument("--start")
    rep.add_argument("--end")
    rep.add_argument("--top", type=int, help="rows of a ranking")
    rep.add_argument("--in-state", help="the state whose cities are listed")
    rep.add_argument("--sql", help="the statement that warehouse_sql answers")
    rep.add_argument("--out")

    cl = sub.add_parser("clean", help="write cleaned and quarantined lines")
    cl.add_argument("--tables")
    cl.add_argument("--csv", help="headed CSV exports instead of a table of landed lines")
    cl.add_argument("--out", required=True)
    cl.add_argument("--csv-out", help="also write the cleaned lines as headed CSV to this new folder")

    ld = sub.add_parser("load", help="load landed lines into a warehouse")
    ld.add_argument("--tables", help="landed lines beside the base warehouse tables")
    ld.add_argument("--csv", help="headed CSV exports instead of a table of landed lines")
    ld.add_argument("--warehouse", required=True)
    ld.add_argument("--incremental-audit", action="store_true")

    ing = sub.add_parser("ingest", help="stream landed files into a warehouse")
    ing.add_argument("--landing", required=True)
    ing.add_argument("--warehouse", required=True)
    ing.add_argument("--base")
    ing.add_argument("--csv", action="store_true", help="the landed files are CSV exports")
    ing.add_argument("--files-per-load", type=int, help="divide a backlog into loads of so many landed files")

    mn = sub.add_parser("mine", help="segmentation and forecasts")
    mn.add_argument("--tables", required=True)
    mn.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = build_session(args.master)

    if args.command == "report":
        from tillwise.operators.reports import SalesFilter
        from tillwise.plans import report_jobs
        job = getattr(report_jobs, args.name)
        flt = SalesFilter(args.region, args.state, args.city, _date(args.start), _date(args.end))
        takes = inspect.signature(job).parameters
        given = {"n": args.top, "in_state": args.in_state, "statement": args.sql}
        given = {name: value for name, value in given.items() if value is not None}
        if unknown := given.keys() - takes.keys():
            parser.error(f"{args.name} does not take {', '.join(sorted(unknown))}")
        df = job(spark, args.tables, **given, **({"flt": flt} if "flt" in takes else {}))
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)
    elif args.command == "clean":
        from tillwise.plans.cleaning_jobs import run_cleaning
        run_cleaning(spark, _landed_lines(spark, args), args.out, args.csv_out).show()
    elif args.command == "load":
        from tillwise.plans.warehouse_jobs import load_batch
        from tillwise.sources.warehouse_store import WarehouseStore
        store = WarehouseStore(spark, args.warehouse, args.tables)
        load_batch(spark, store, _landed_lines(spark, args), not args.incremental_audit).show()
    elif args.command == "ingest":
        from tillwise.sources.warehouse_store import WarehouseStore
        from tillwise.streaming.ingest import ingested_files, run_ingest
        store = WarehouseStore(spark, args.warehouse, args.base)
        run_ingest(spark, args.landing, store, args.files_per_load, args.csv)
        ingested_files(store).show(50, truncate=False)
    elif args.command == "mine":
        from tillwise.plans.mining_jobs import run_mining_tables
        from tillwise.sources.warehouse_store import read_star
        for name, df in run_mining_tables(spark, read_star(spark, args.tables)).items():
            df.write.mode("errorifexists").parquet(f"{args.out}/{name}")


if __name__ == "__main__":
    main()
