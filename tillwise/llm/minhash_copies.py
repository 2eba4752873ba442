"""Near copies by MinHash: bands of hash minima propose pairs, full sets confirm them.

A text is the set of its runs of two words. 240 universal hash functions are
applied to every set; the smallest value of each is kept. Two sets agree on a
minimum with the probability of their Jaccard similarity. Sets that agree on
all minima of one of 40 bands share a bucket. A pair at the threshold of 0.8
shares none with a probability of five in a million.

Equal sets are one node, and no bucket is turned into all of its pairs:

1. Every set is compared with one pivot per bucket: the set that shares most
   buckets with others, which is the original in a group of altered copies.
2. Links found so far join sets into components. Only buckets that still hold
   several components go on. There, sets outside the pivot's component meet
   the other members in blocks, and those whose signatures agree on enough
   minima are compared.

Links, always confirmed on the full sets, then become components by
alternating large-star and small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import component_roots
from tillwise.llm.spaced_words import word_hashes
from tillwise.llm.text_batches import map_texts
from tillwise.llm.words import mix
from tillwise.session import checkpoint_root

BANDS, ROWS = 40, 6
MINIMA = BANDS * ROWS
#: Percent of the union that two linked sets share at least.
THRESHOLD = 80
#: Minima that a linked pair agrees on: 192 on average, and fewer than this once in several million pairs.
LEAST_AGREEMENT = 160
#: Members of a cell that one block holds, apart from those outside the pivots' component.
BLOCK = 1024


def shingles_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit hashes of each text's runs of two words, in order, and
    where each text's begin. One word is a run of its own."""
    word, first = word_hashes(texts, lower=True)
    count = np.diff(first)
    own = np.maximum(count - 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(own)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], own)
    after = np.concatenate([word, np.zeros(1, np.uint64)])[at + 1]
    after[np.repeat(count == 1, own)] = 0
    run = mix(word[at] * np.uint64(0x2545F4914F6CDD1D) + after)
    text = np.repeat(np.arange(len(count)), own)
    order = np.lexsort((run, text)) if len(count) > 1 else np.argsort(run)
    run, text = run[order], text[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (text[1:] != text[:-1])
    run, text = run[new], text[new]
    return run, np.searchsorted(text, np.arange(len(count) + 1))


def _signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``minima``, two bytes for each hash function."""
    random = np.random.default_rng(5)
    times = random.integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    plus = random.integers(0, 2**32, MINIMA, dtype=np.uint32)

    def make():
        def sign(texts: pa.Array) -> list[pa.Array]:
            run, begin = shingles_of(texts)
            size = np.diff(begin)
            some = np.flatnonzero(size)
            starts = begin[:-1][some]
            minima = np.zeros((len(some), MINIMA), np.uint16)
            keys = np.zeros((len(some), 2), np.uint64)
            if len(some):
                short = (run >> np.uint64(32)).astype(np.uint32)
                for i in range(MINIMA):
                    minima[:, i] = np.minimum.reduceat(short * times[i] + plus[i], starts) >> np.uint32(16)
                for i in range(2):
                    keys[:, i] = np.add.reduceat(mix(run + np.uint64(i + 1)), starts)
            row = np.full(len(texts), -1)
            row[some] = np.arange(len(some))
            taken = pa.array(row, mask=row < 0)
            as_rows = lambda a: pa.array([x.tobytes() for x in a], pa.binary()).take(taken)
            return [pa.array(size.astype(np.int64)), as_rows(keys), as_rows(minima)]

        return sign

    return map_texts(docs, make, "n_shingles long, set_key binary, minima binary")


def _buckets(sets: DataFrame) -> DataFrame:
    """``(bucket, set_id, n)`` for buckets of at least two sets."""
    band = lambda i: F.xxhash64(i, F.substring("minima", i * 2 * ROWS + 1, F.lit(2 * ROWS)))
    held = sets.select("set_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("bucket"))
    shared = held.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    return held.join(shared, "bucket")


def _confirmed(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    side = lambda x: shingles.select(F.col("set_id").alias(x), F.col("shingles").alias(f"of_{x}"))
    common = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).cast("long").alias("both"))
            .filter(F.col("common") * 100 >= (F.col("both") - F.col("common")) * THRESHOLD).select("a", "b"))


def _block_links(minima: np.ndarray, sets: list[np.ndarray], ids: np.ndarray, part: np.ndarray, home: np.ndarray,
                 outer: np.ndarray, slice_no: int) -> Iterator[tuple[int, int]]:
    """Linked pairs of different components in one block. Of two outer members,
    which stand in every block of their cell, the lower home compares them."""
    size = np.array([len(s) for s in sets])
    for i in np.flatnonzero(outer):
        other = (part != part[i]) & ~outer
        if home[i] == slice_no:
            other |= (part != part[i]) & outer & ((home > slice_no) | ((home == slice_no) & (ids > ids[i])))
        at = np.flatnonzero(other)
        at = at[(minima[at] == minima[i]).sum(axis=1) >= LEAST_AGREEMENT]
        if not len(at):
            continue
        run = np.concatenate([sets[j] for j in at])
        held = sets[i][np.minimum(np.searchsorted(sets[i], run), size[i] - 1)] == run
        common = np.add.reduceat(held.astype(np.int64), np.concatenate([[0], np.cumsum(size[at])[:-1]]))
        for j in at[100 * common >= THRESHOLD * (size[at] + size[i] - common)]:
            yield ids[i], ids[j]


def _meet_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams members sorted by cell and slice, and returns the links between them."""
    def links_of(rows: pa.Table) -> list[tuple[int, int]]:
        column = lambda c: rows.column(c).to_numpy()
        minima = np.frombuffer(b"".join(rows.column("minima").to_pylist()), np.uint16).reshape(-1, MINIMA)
        sets = [np.sort(s.values.to_numpy().view(np.uint64)) for s in rows.column("shingles")]
        return list(_block_links(minima, sets, column("set_id"), column("component"), column("home"), column("outer"),
                                 column("slice")[0]))

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        cell, slice_no = rows.column("cell").to_numpy(), rows.column("slice").to_numpy()
        cuts = [0, *(np.flatnonzero((cell[1:] != cell[:-1]) | (slice_no[1:] != slice_no[:-1])) + 1).tolist()]
        found = [x for a, b in zip(cuts, cuts[1:]) for x in links_of(rows.slice(a, b - a))]
        rest = rows.slice(cuts[-1])
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["a", "b"])
    found = links_of(rest) if rest is not None and len(rest) else []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["a", "b"])


def _remaining_links(buckets: DataFrame, pivots: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between sets of buckets that ``links`` leave in several components.
    ``sets`` has each set's minima and shingles.

    The buckets whose pivots lie in one component form a cell, in which each
    set stands once, however many of them it shares.
    """
    roots = component_roots(links).select(F.col("a").alias("set_id"), F.col("b").alias("root")).checkpoint()
    member = (buckets.filter("n > 2").join(roots, "set_id", "left")
              .select("bucket", "set_id", F.coalesce("root", "set_id").alias("component")))
    several = (member.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
               .filter("least != most").select("bucket"))
    cells = (pivots.join(several, "bucket").join(roots.withColumnRenamed("set_id", "pivot"), "pivot", "left")
             .select("bucket", F.coalesce("root", "pivot").alias("cell")))
    member = member.join(cells, "bucket").select("cell", "set_id", "component").distinct().checkpoint()
    slices = F.ceil(F.col("n") / BLOCK).cast("int")
    member = (member.join(member.groupBy("cell").agg(F.count("*").alias("n")), "cell")
              .withColumn("outer", F.col("component") != F.col("cell"))
              .withColumn("home", F.pmod(F.xxhash64("set_id", F.lit("home")), slices).cast("int"))
              .withColumn("slice", F.explode(F.when(F.col("outer"), F.sequence(F.lit(0), slices - 1)).otherwise(F.array("home")))))
    return (member.join(sets, "set_id")
            .select("cell", "slice", "set_id", "component", "home", "outer", "minima", "shingles")
            .repartition("cell", "slice").sortWithinPartitions("cell", "slice")
            .mapInArrow(_meet_in_blocks, "a long, b long"))


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (distinct runs of two
    words; one for a text of one word), ``component_id`` (the smallest id that
    links lead to) and ``kept`` (whether that is the document's own id).

    Letter case (A to Z) and the kind of white space do not count. Documents
    are linked when their sets share at least 80 % of their union. Null texts
    and texts without words have no runs and stand alone. Rows without an id
    take no part: their component is null and they are not kept. Rows that
    share an id count as linked. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = _signatures(docs).checkpoint()
    sets = (signed.filter("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key")
            .agg(F.min("doc_id").alias("set_id"), F.first("minima").alias("minima")).checkpoint())
    buckets = _buckets(sets).checkpoint()

    shared = buckets.groupBy("set_id").agg(F.sum("n").alias("shared"))
    pivots = (buckets.join(shared, "set_id").groupBy("bucket")
              .agg(F.max_by("set_id", F.struct("shared", -F.col("set_id"))).alias("pivot")))
    pivots = pivots.checkpoint()
    pairs = (buckets.join(pivots, "bucket").filter("set_id != pivot")
             .select(F.least("set_id", "pivot").alias("a"), F.greatest("set_id", "pivot").alias("b")).distinct().checkpoint())

    def make():
        def full(texts: pa.Array) -> list[pa.Array]:
            run, begin = shingles_of(texts)
            return [pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(run.view(np.int64)))]

        return full

    involved = shared.select(F.col("set_id").alias("doc_id"))
    shingles = (map_texts(docs.join(involved, "doc_id"), make, "shingles array<long>")
                .withColumnRenamed("doc_id", "set_id").checkpoint())
    links = _confirmed(pairs, shingles).checkpoint()
    more = _remaining_links(buckets, pivots, links, sets.select("set_id", "minima").join(shingles, "set_id"))
    roots = component_roots(links.union(more))
    known = (sets.select("set_key", "set_id").join(roots.select(F.col("a").alias("set_id"), F.col("b").alias("root")), "set_id", "left")
             .select("set_key", F.coalesce("root", "set_id").alias("root")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return signed.select("doc_id", "n_shingles", "set_key").join(known, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"))
