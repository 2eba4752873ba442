"""Exact top-k search for the largest inner products, pruned by vector length.

Within a block, vectors stand in buckets of similar length, longest first. A
query keeps the lowest score of its best hits so far. Divided by the query's
length and the bucket's greatest length, that score is the cosine that a
vector in the bucket needs. Above 1, no vector of this bucket or of a later
one can enter. A high cosine bounds every coordinate, so vectors outside the
bounds of the query's largest coordinates are left out; a low one leaves out
only vectors that are too short. Whatever remains is multiplied out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.vector_blocks import finite_vectors, search_blocks

BUCKET_ROWS = 1024
#: Above this cosine coordinates are compared; below it their bounds leave out hardly any vector.
HIGH_COSINE = 0.8
FOCUS = 3
#: Rounding allowed for, as a share of a product. Coordinates follow from the root of 1 - cosine², which magnifies it.
ROUNDING, COORDINATE_ROUNDING = 1e-12, 1e-7


def coordinate_bounds(query: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``FOCUS`` largest coordinates of a unit vector, and the least and
    greatest values there of unit vectors at ``cosine`` or nearer to it."""
    focus = np.argsort(-np.abs(query))[:FOCUS]
    middle = query[focus] * cosine
    reach = np.sqrt(np.maximum(1 - query[focus] ** 2, 0) * max(1 - cosine ** 2, 0))
    low = np.where(-query[focus] >= cosine, -1.0, middle - reach)
    high = np.where(query[focus] >= cosine, 1.0, middle + reach)
    return focus, low, high


def search_buckets(block_ids: np.ndarray, block: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                   k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every hit that was among the ``k`` best of its query when it was met."""
    length = np.linalg.norm(block, axis=1)
    order = np.lexsort((block_ids, -length))
    block_ids, block, length = block_ids[order], block[order], length[order]
    unit = block / np.maximum(length, 1e-300)[:, None]
    query_length = np.linalg.norm(queries, axis=1)
    best_score = np.full((len(queries), k), -np.inf)
    best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
    for start in range(0, len(block), BUCKET_ROWS):
        ids, rows = block_ids[start:start + BUCKET_ROWS], block[start:start + BUCKET_ROWS]
        lengths = length[start:start + BUCKET_ROWS]
        floor, reach = best_score[:, -1], query_length * lengths[0]
        cosine = np.where(np.isneginf(floor), -1.0, floor / np.maximum(reach, 1e-300) - ROUNDING)
        alive = np.flatnonzero(floor <= reach * (1 + ROUNDING))
        if not len(alive):
            continue
        allowed = np.ones((len(alive), len(ids)), bool)
        for i in np.flatnonzero(cosine[alive] >= HIGH_COSINE):
            q = alive[i]
            focus, low, high = coordinate_bounds(queries[q] / query_length[q], cosine[q])
            part = unit[start:start + BUCKET_ROWS][:, focus]
            allowed[i] = ((part >= low - COORDINATE_ROUNDING) & (part <= high + COORDINATE_ROUNDING)).all(axis=1)
        few = cosine[alive] < HIGH_COSINE
        least = floor[alive[few], None]
        allowed[few] = lengths[None, :] * query_length[alive[few], None] >= least - ROUNDING * np.abs(least)
        allowed &= query_ids[alive][:, None] != ids[None, :]
        scores = np.where(allowed, queries[alive] @ rows.T, -np.inf)
        # Only scores that reach a query's floor can change its best hits.
        i, row = np.nonzero(scores >= np.maximum(floor[alive], -np.finfo(float).max)[:, None])
        all_q = np.concatenate([np.repeat(alive, k), alive[i]])
        all_id = np.concatenate([best_id[alive].ravel(), ids[row]])
        all_score = np.concatenate([best_score[alive].ravel(), scores[i, row]])
        ranked = np.lexsort((all_id, -all_score, all_q))
        place = np.arange(len(ranked)) - np.searchsorted(all_q[ranked], all_q[ranked])
        kept = ranked[place < k]
        best_score[alive], best_id[alive] = all_score[kept].reshape(-1, k), all_id[kept].reshape(-1, k)
    found = ~np.isneginf(best_score)
    return np.repeat(query_ids, k)[found.ravel()], best_id[found], best_score[found].astype(np.int64)


def largest_products(table: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of
    each row that ``is_query`` (over ``vec_id``) marks with all other rows,
    after each component x became the integer ``floor(scale * x)``.

    The result is exact. Vectors that are null or hold a null or non-finite
    component take no part; zero vectors do, and shorter ones count as ending
    in zeros. Ties go to the smaller ``vec_id``.
    """
    vectors = finite_vectors(table, id_col, vector_col).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return search_blocks(vectors, is_query, k, "long", lambda *parts: search_buckets(*parts, k))
