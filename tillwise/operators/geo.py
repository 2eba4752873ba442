"""Map coordinates for customer state values.

``state_centers`` is a fixed lookup of the fifty states (100 keys once codes
and names are both indexed), so it is always broadcast; the lookup runs after
aggregation, once per distinct state value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.reports import _sales_by


def _normalised(c: Column) -> Column:
    """Lower case without surrounding white space."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def _center_keys(state_centers: DataFrame) -> DataFrame:
    """One row per lookup key: each state's code and its full name, normalised."""
    by_code = state_centers.select(_normalised(F.col("code")).alias("_key"), "code", "latitude", "longitude")
    by_name = state_centers.select(_normalised(F.col("state_name")).alias("_key"), "code", "latitude", "longitude")
    return by_code.unionByName(by_name)


def add_state_coordinates(df: DataFrame, state_centers: DataFrame, state_col: str = "state",
                          match: str = "name_or_code") -> DataFrame:
    """Add ``code``, ``latitude`` and ``longitude`` for ``state_col``.

    ``match='name_or_code'`` matches the trimmed, case-folded value against a
    state's full name or two-letter code. ``match='prefix'`` keeps the legacy
    rule: the upper-cased first two characters must equal a code. Unmatched
    values get a null code and (0.0, 0.0).
    """
    if match == "prefix":
        centers = state_centers.select(F.col("code").alias("_key"), "code", "latitude", "longitude")
        key = F.upper(F.substring(F.col(state_col), 1, 2))
        keyed = df.withColumn("_key", key)
        out = keyed.join(F.broadcast(centers), "_key", "left")
        return out.drop("_key").withColumn("code", key).select(
            *df.columns, "code",
            F.coalesce("latitude", F.lit(0.0)).alias("latitude"),
            F.coalesce("longitude", F.lit(0.0)).alias("longitude"))
    if match != "name_or_code":
        raise ValueError(f"unknown match rule: {match}")
    keyed = df.withColumn("_key", _normalised(F.col(state_col)))
    out = keyed.join(F.broadcast(_center_keys(state_centers)), "_key", "left")
    return out.select(*df.columns, "code",
                      F.coalesce("latitude", F.lit(0.0)).alias("latitude"),
                      F.coalesce("longitude", F.lit(0.0)).alias("longitude"))


def state_coordinates(dim_customer: DataFrame, state_centers: DataFrame,
                      match: str = "name_or_code") -> DataFrame:
    """Map point for every distinct non-null state value stored on customers."""
    states = dim_customer.select("state").filter(F.col("state").isNotNull()).distinct()
    return add_state_coordinates(states, state_centers, "state", match).select(
        "state", "code", "latitude", "longitude")


def sales_by_map_point(wide: DataFrame, state_centers: DataFrame,
                       match: str = "name_or_code") -> DataFrame:
    """Sales per state value of the (filtered) wide view with the state's map point."""
    agg = _sales_by(wide, "state")
    located = add_state_coordinates(agg, state_centers, "state", match)
    return located.select("state", "latitude", "longitude",
                          F.col("sales_dec").cast("double").alias("sales"))
