import datetime as dt
import math

import pandas as pd

TABLES = ["order_lines", "dim_customer", "dim_product", "dim_time", "fact_sales", "state_centers"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def canonical(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(sf_dir):
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con
