"""Which landing of a file counts.

A landing is a file name with the time it landed. The lines of one landing may
arrive in several parts, which all count. A file that lands again later was
sent twice: its lines are known already and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def landings_of(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "landed_at").distinct()


def lines_of_first_landings(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """``lines`` without those of a file's later landings.

    ``ledger`` (file_name, landed_at) holds the landings counted so far. A file
    that it lacks counts with its earliest landing among ``lines``.
    """
    counted = ledger.groupBy("file_name").agg(F.min("landed_at").alias("_counted"))
    first = (lines.groupBy("file_name").agg(F.min("landed_at").alias("_first")).join(counted, "file_name", "left")
             .select("file_name", F.coalesce("_counted", "_first").alias("_landing")))
    return (lines.join(first, "file_name", "left")
            .filter(F.col("_landing").isNull() | F.col("landed_at").eqNullSafe(F.col("_landing"))).drop("_landing"))
