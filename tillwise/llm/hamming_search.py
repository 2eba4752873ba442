"""Approximate nearest neighbours by multi-index hashing of binary codes.

A rotation learned on a sample turns each vector into a binary code whose bits
lose as little as possible. Codes are cut into bytes, and each byte is indexed
on its own. Two codes that differ in at most ``r`` of their bits differ in at
most ``r / bytes`` bits of some byte, so probing every byte's near values
finds all codes within that radius; their original vectors decide the order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.vector_blocks import as_matrix, finite_vectors, search_blocks

#: Vectors that the rotation and the radius are learned from, at most.
SAMPLE_ROWS = 4096
#: Share of true neighbours in the sample that the radius must hold.
WITHIN = 0.95
DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


@dataclass
class BinaryCodes:
    middle: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes per vector."""
        return np.packbits((vectors - self.middle) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, k: int, rounds: int = 30) -> BinaryCodes:
    """Alternate between the bits of the rotated sample and the rotation that
    brings the sample closest to them; then take the radius that holds
    ``WITHIN`` of the sample's nearest pairs. Neighbours in the whole table are
    nearer than those in a sample of it, so the radius suffices there, too."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    middle = unit.mean(axis=0)
    width = -(-unit.shape[1] // 8) * 8
    random = np.random.default_rng(5)
    rotation = np.linalg.qr(random.normal(size=(width, width)))[0][:unit.shape[1]]
    for _ in range(rounds):
        bits = np.sign((unit - middle) @ rotation)
        a, _, b = np.linalg.svd((unit - middle).T @ bits, full_matrices=False)
        rotation = a @ b
    codes = BinaryCodes(middle, rotation, width)
    some = codes.encode(unit)
    asked = np.arange(min(256, len(unit)))
    products = sample[asked] @ sample.T
    products[asked, asked] = -np.inf
    near = np.argsort(-products, axis=1)[:, :min(k, max(len(unit) - 1, 1))]
    apart = np.bitwise_count(some[asked][:, None, :] ^ some[near]).sum(axis=2)
    codes.radius = int(np.quantile(apart, WITHIN, method="higher"))
    return codes


def probe(codes: np.ndarray, asked: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (row of ``asked``, row of ``codes``) within ``radius`` bits."""
    parts = codes.shape[1]
    found = np.zeros((len(asked), len(codes)), bool)
    for part in range(parts):
        order = np.argsort(codes[:, part], kind="stable")
        bounds = np.searchsorted(codes[order, part], np.arange(257))
        for value in np.unique(asked[:, part]):
            buckets = np.flatnonzero(DISTANCE[value] <= radius // parts)
            members = np.concatenate([order[bounds[b]:bounds[b + 1]] for b in buckets])
            found[np.ix_(asked[:, part] == value, members)] = True
    query, row = np.nonzero(found)
    near = np.bitwise_count(asked.view(np.uint64)[query] ^ codes.view(np.uint64)[row]).sum(axis=1) <= radius
    return query[near], row[near]


def nearest_by_codes(table: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the largest
    inner product found for each row that ``is_query`` (over ``vec_id``) marks.

    Vectors that are null, zero, or hold a null or non-finite component take no
    part; shorter vectors count as ending in zeros. Where a block holds fewer
    than ``k`` codes within the radius, the radius widens until there are as
    many or the block is exhausted. Ties go to the smaller ``vec_id``.
    """
    vectors = finite_vectors(table, id_col, vector_col).filter(F.exists("vector", lambda x: x != 0))
    sample = (vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS)).toPandas()["vector"]
    width = max(map(len, sample), default=1)
    codes = learn_codes(as_matrix(sample, width), k) if len(sample) else None

    def search(block_ids, block, query_ids, queries):
        norm = lambda v: codes.encode(v[:, :width] / np.linalg.norm(v, axis=1, keepdims=True))
        stored, hits = _padded(norm(block)), []
        for start in range(0, len(query_ids), 256):
            ids, asked = query_ids[start:start + 256], queries[start:start + 256]
            waiting, bits, radius = np.arange(len(ids)), _padded(norm(asked)), codes.radius
            while len(waiting):
                q, row = probe(stored, bits[waiting], radius)
                q = waiting[q]
                other = ids[q] != block_ids[row]
                q, row = q[other], row[other]
                enough = np.bincount(q, minlength=len(ids)) >= min(k, len(block_ids) - 1)
                if radius >= 8 * stored.shape[1]:
                    enough[:] = True
                bounds = np.searchsorted(q, np.arange(len(ids) + 1))
                for i in waiting[enough[waiting]]:
                    near = row[bounds[i]:bounds[i + 1]]
                    score = block[near] @ asked[i]
                    if len(score) > k:  # all that tie with the last of the best go on
                        best = score >= np.partition(score, -k)[-k]
                        near, score = near[best], score[best]
                    hits.append((np.full(len(near), ids[i]), block_ids[near], score))
                waiting, radius = waiting[~enough[waiting]], radius + 8
        return tuple(np.concatenate(x) for x in zip(*hits))

    return search_blocks(vectors, is_query, k, "double", search)


def _padded(codes: np.ndarray) -> np.ndarray:
    """Codes in whole groups of eight bytes, so that they compare as 64-bit integers."""
    return np.ascontiguousarray(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))))
