"""Rank all documents for stated items by weighted shared terms.

A term is a run of ASCII letters, digits and characters beyond ASCII, with A
to Z as small letters. Rare terms weigh more, and repeats within a document
count less and less, the more so in long documents.

Items are taken a sheet at a time, whose vocabulary is small enough for every
task. Documents are read once per sheet and reduced to how often they hold the
sheet's terms. Then tiles of documents by terms are multiplied with tiles of
terms by items as dense matrices. All factors are integers; a tile ends before
a sum of its products could reach 2**53, up to where floating point is exact.
Each task keeps only the best documents of every item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.text_batches import map_texts
from tillwise.llm.vector_blocks import best_rows
from tillwise.session import checkpoint_root

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Items, and pairs of an item and one of its terms, in a sheet.
SHEET_ITEMS, SHEET_TERMS = 1024, 1 << 19
#: Documents and terms in a tile.
TILE_DOCUMENTS, TILE_TERMS = 1024, 4096
#: What one occurrence of a term of weight 1 can add to a score at most.
FULL_IMPACT = 10**6
EXACT = 2**53
PIECE_BYTES = 1 << 22

_TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def count_terms(text: bytes) -> Counter:
    """How often a UTF-8 text holds each of its terms."""
    found, at = Counter(), 0
    while at < len(text):
        stop = at + PIECE_BYTES
        piece = text[at:stop].translate(_TO_TERMS)
        while stop < len(text) and piece[-1] != 32:
            more = text[stop:stop + 4096].translate(_TO_TERMS)
            gap = more.find(b" ") + 1
            piece += more[:gap] if gap else more
            stop += gap or 4096
        found.update(piece.split())
        at = stop
    return found


def _item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(item_id, term, uses)`` of all items; equal rows count once."""
    terms = F.regexp_extract_all(F.translate(F.col(text_col).cast("string"), CAPITALS, SMALL), F.lit(TERM), F.lit(0))
    return (items.select(F.col(id_col).alias("item_id"), F.col(text_col)).distinct()
            .select("item_id", F.explode(terms).alias("term")).groupBy("item_id", "term").agg(F.count("*").alias("uses")))


def tile_edges(heaviest: np.ndarray) -> np.ndarray:
    """Where tiles of terms begin and end, given each term's greatest weight in
    any item: no item's products of one tile add up to 2**53, unless a single
    term's do."""
    edges, total = [0], 0
    for i, weight in enumerate(heaviest.tolist()):
        if i > edges[-1] and (i - edges[-1] == TILE_TERMS or (total + weight) * FULL_IMPACT >= EXACT):
            edges.append(i)
            total = 0
        total += weight
    return np.array([*edges, len(heaviest)])


class SheetScorer:
    """Scores documents for the items of one sheet.

    ``item``, ``term`` and ``weight`` are parallel: the number of an item, that
    of one of its terms, and the term's weight times its uses in the item.
    """

    def __init__(self, item: np.ndarray, term: np.ndarray, weight: np.ndarray, items: int, terms: int):
        order = np.argsort(term, kind="stable")
        self.item, self.term, self.weight, self.items = item[order], term[order], weight[order], items
        heaviest = np.zeros(terms, np.int64)
        np.maximum.at(heaviest, term, weight)
        self.edges = tile_edges(heaviest)

    def scores(self, owner: np.ndarray, term: np.ndarray, impact: np.ndarray, documents: int) -> np.ndarray:
        """Exact scores, documents by items; the parallel arrays say which document holds which term."""
        order = np.argsort(term, kind="stable")
        owner, term, impact = owner[order], term[order], impact[order]
        total = np.zeros((documents, self.items), np.int64)
        for low, high in zip(self.edges, self.edges[1:]):
            a, b = np.searchsorted(term, [low, high])
            c, d = np.searchsorted(self.term, [low, high])
            if high - low == 1:
                # A single term may be too heavy for floating point.
                held, weight = np.zeros(documents, np.int64), np.zeros(self.items, np.int64)
                held[owner[a:b]], weight[self.item[c:d]] = impact[a:b], self.weight[c:d]
                total += held[:, None] * weight[None, :]
                continue
            held, weight = np.zeros((documents, high - low)), np.zeros((high - low, self.items))
            held[owner[a:b], term[a:b] - low] = impact[a:b]
            weight[self.term[c:d] - low, self.item[c:d]] = self.weight[c:d]
            total += (held @ weight).astype(np.int64)
        return total


def _best_documents(scorer: SheetScorer, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3
        floor = np.ones(scorer.items, np.int64)
        for whole in batches:
            for at in range(0, len(whole), TILE_DOCUMENTS):
                rows = whole.slice(at, TILE_DOCUMENTS)
                doc_id, damping = rows.column(0).to_numpy(), rows.column(1).to_numpy()
                owner = np.repeat(np.arange(len(rows)), pc.list_value_length(rows.column(2)).to_numpy())
                times = rows.column(3).flatten().to_numpy()
                impact = 1_000_000_000 * times // (1000 * times + 12 * damping[owner])
                scores = scorer.scores(owner, rows.column(2).flatten().to_numpy(), impact, len(rows))
                if len(rows) > k:
                    floor = np.maximum(floor, np.partition(scores, -k, axis=0)[-k])
                # Scores equal to the floor stay, so that ties are settled by id.
                row, item = np.nonzero(scores >= floor)
                best = [np.concatenate(x) for x in zip(best, (item, doc_id[row], scores[row, item]))]
                kept = best_rows(*best, k)
                best = [x[kept] for x in best]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], names=["item", "doc_id", "score"])

    return run


def _rank_sheet(docs: DataFrame, sheet: list, k: int, id_type: str) -> DataFrame:
    """The result for the items of one sheet, given as rows ``(item_id, term, uses)``."""
    ids, terms = {}, {}
    item = np.array([ids.setdefault(x["item_id"], len(ids)) for x in sheet])
    term = np.array([terms.setdefault(x["term"].encode(), len(terms)) for x in sheet])

    def make():
        def count(texts: pa.Array) -> list[list]:
            size, found, times = [], [], []
            for text in texts.cast(pa.large_binary()):
                counts = count_terms(text.as_py())
                shared = counts.keys() & terms.keys()
                size.append(counts.total())
                found.append([terms[x] for x in shared])
                times.append([counts[x] for x in shared])
            return [size, pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]

        return count

    held = map_texts(docs, make, "size long, terms array<int>, times array<long>").filter("size > 0").checkpoint()
    total = held.agg(F.count("*").alias("documents"), F.sum("size").alias("terms")).first()
    holding = np.zeros(len(terms), np.int64)
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    n = total["documents"]
    rarity = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    scorer = SheetScorer(item, term, rarity[term] * np.array([x["uses"] for x in sheet]), len(ids), len(terms))
    damping = F.expr(f"75 + (size * {25 * n}BD) div {total['terms'] or 1}BD").cast("long")
    best = held.select("doc_id", damping.alias("damping"), "terms", "times").mapInArrow(
        _best_documents(scorer, k), "item long, doc_id long, score long")
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    named = docs.sparkSession.createDataFrame([(i, x) for x, i in ids.items()], f"item long, item_id {id_type}")
    return (best.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "item_id",
                   text_col: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` highest-scoring documents of
    every item, those with a score above 0, ties to the smaller ``doc_id``.

    With ``N`` documents that hold a term, ``df`` of them this one, a term
    weighs ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``; ``tf`` uses of it
    in a document count ``10**9 * tf div (1000 * tf + 12 * m)``, where ``m`` is 75
    plus 25 times the document's length in terms over the mean length.

    Null texts hold no term. Documents without an id take no part; rows that
    repeat are ranked each. Items that share an id, null included, are one item
    with the terms of all its different texts; an item without terms, or whose
    terms no document holds, returns no row. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    wanted = _item_terms(items, id_col, text_col).checkpoint()
    size = wanted.agg(F.count_distinct(F.struct("item_id")).alias("items"), F.count("*").alias("terms")).first()
    sheets = max(1, -(-size["items"] // SHEET_ITEMS), -(-size["terms"] // SHEET_TERMS))
    sheet_of: Column = F.pmod(F.xxhash64("item_id", F.lit("sheet")), F.lit(sheets))
    id_type = wanted.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for i in range(sheets):
        sheet = wanted.filter(sheet_of == i).collect()
        if sheet:
            found = found.union(_rank_sheet(docs, sheet, k, id_type))
    return found
