"""Customer addresses: their dated history, and one agreed spelling for each place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADDRESS = ("city", "state", "postal_code", "region")


def customer_history(cleaned: DataFrame) -> DataFrame:
    """The periods during which each customer's cleaned lines show one address.

    The address of a day is that of its line with the lowest ``row_id``. A
    period starts where the address differs from that of the customer's order
    date before, and ends the day before the next period starts; the last is open.
    """
    address = F.struct("city", "state", F.col("postal_code").cast("string").alias("postal_code"), "region")
    daily = cleaned.groupBy("customer_id", "order_date").agg(F.min_by(address, "row_id").alias("address"))
    dates = Window.partitionBy("customer_id").orderBy("order_date")
    starts = daily.withColumn("before", F.lag("address").over(dates)).filter(
        ~F.col("address").eqNullSafe(F.col("before")))
    return starts.select("customer_id", F.col("order_date").alias("valid_from"),
                         F.date_sub(F.lead("order_date").over(dates), 1).alias("valid_to"),
                         *[F.col(f"address.{c}").alias(c) for c in ADDRESS])


def _tidy(c: str) -> Column:
    """Text without surrounding white space and with single spaces inside; empty text is null."""
    return F.nullif(F.trim(F.regexp_replace(c, r"\s+", " ")), F.lit(""))


def conform_customer_addresses(dim_customer: DataFrame, state_centers: DataFrame) -> DataFrame:
    """The customer dimension with one spelling per state, city and postal code.

    States known by name or code get their full name and ``state_code``. Cities
    of a state that differ only in letter case take their most frequent
    spelling, the first in code-point order among equals. Postal codes of up to
    five digits are padded with zeros to five; anything else becomes null.
    """
    keys = state_centers.select(F.explode(F.array_distinct(F.array(F.lower("code"), F.lower("state_name")))).alias("_key"),
                                F.col("code").alias("state_code"), "state_name")
    tidy = dim_customer.withColumns({"state": _tidy("state"), "city": _tidy("city")})
    named = (tidy.join(keys, F.lower("state") == F.col("_key"), "left")
             .withColumns({"state": F.coalesce("state_name", "state"), "_city": F.lower("city")}))
    spellings = named.filter("city is not null").groupBy("state", "_city", "city").agg(F.count(F.lit(1)).alias("n"))
    agreed = spellings.groupBy(F.col("state").alias("_state"), F.col("_city").alias("_folded")).agg(
        F.min_by("city", F.struct(-F.col("n"), "city")).alias("_agreed"))
    same_city = F.col("state").eqNullSafe(F.col("_state")) & (F.col("_city") == F.col("_folded"))
    digits = F.when(F.col("postal_code").rlike(r"\A[0-9]{1,5}\z"), F.lpad("postal_code", 5, "0"))
    return named.join(agreed, same_city, "left").withColumns({"city": F.col("_agreed"), "postal_code": digits}).select(
        *dim_customer.columns, "state_code")
