"""Top-k search of stated queries against all vectors, block by block.

Vectors are dealt into blocks by a hash of their id, queries into sheets. A
task gets one block and one sheet, however large either table is, and returns
the best hits of each query in its block; the best of those are the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS, SHEET_ROWS = 1 << 14, 1 << 12


def finite_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)`` without null vectors, empty ones, and those with a null or non-finite component."""
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
            .filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & usable))


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def best_rows(query: np.ndarray, hit: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores, ties to the smaller hit."""
    order = np.lexsort((hit, -score, query))
    ordered = query[order]
    first = np.searchsorted(ordered, ordered)
    return order[np.arange(len(order)) - first < k]


def search_blocks(vectors: DataFrame, is_query: Column, k: int, score_type: str,
                  search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple]) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for the rows that ``is_query`` marks.

    ``search(block_ids, block, query_ids, queries)`` returns arrays
    ``(query_id, vec_id, score)`` with at least the ``k`` best hits of each query in
    the block, or all there are, leaving out the query's own row.
    """
    sizes = vectors.agg(F.count("*").alias("n"), F.count_if(is_query).alias("queries"),
                        F.max(F.size("vector")).alias("width")).first()
    blocks = -(-sizes["n"] // BLOCK_ROWS) or 1
    sheets = -(-sizes["queries"] // SHEET_ROWS) or 1
    width = sizes["width"] or 1
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = (vectors.withColumn("block", deal(blocks, "block")).withColumn("sheet", every(sheets)))
    right = (vectors.filter(is_query).withColumn("sheet", deal(sheets, "sheet")).withColumn("block", every(blocks)))

    def run(block: pd.DataFrame, sheet: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(sheet):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query, hit, score = search(block["vec_id"].to_numpy(), as_matrix(block["vector"], width),
                                   sheet["vec_id"].to_numpy(), as_matrix(sheet["vector"], width))
        best = best_rows(query, hit, score, k)
        return pd.DataFrame({"query_id": query[best], "vec_id": hit[best], "score": score[best]})

    hits = left.groupBy("block", "sheet").cogroup(right.groupBy("block", "sheet")).applyInPandas(
        run, f"query_id long, vec_id long, score {score_type}")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
