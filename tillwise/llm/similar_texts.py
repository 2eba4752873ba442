"""Find texts that share most of their word sequences, by a chosen-path join.

A text is the set of its runs of five words. Sets are split recursively on
sampled shared tokens: in each run, a set follows the path of its smallest
tokens under random orders, and two sets stay together with the probability of
their similarity. Paths that few sets share end in a leaf, where all pairs are
compared exactly; crowded ones are split on. Runs repeat until a pair at the
threshold is missed less often than the target recall allows. Every split can
part a pair, so sets on crowded paths go through more runs than the others.
Large groups of altered copies never split. They are found by holding the sets
of a crowded path against one of them, and are compared once instead of in
every run. Links are counted one by one, so in such a group that work grows
with the square of its size.

Equal texts are one set. A leaf returns one row per set, never its pairs: how
many documents the set is linked to, and the smallest set it is connected to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import component_roots
from tillwise.llm.text_batches import map_texts
from tillwise.llm.words import Words, mix, words_of
from tillwise.session import checkpoint_root

WORDS_IN_TOKEN = 5
#: Sets in a leaf, at most.
LEAF = 512
#: Tokens that every path begins with. One alone can be part of a passage that many unlike texts quote.
START = 3
#: Tokens along a path; what is still crowded then is compared tile by tile.
LEVELS = 5
#: Share of the smallest tokens that a set has in common with the one that it is kin to. Any value gives the same links.
KIN = 0.5


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and where each text's begin. A text of
    fewer words is one run; one without words has none."""
    count = words.per_text()
    own = np.maximum(count - WORDS_IN_TOKEN + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(own)])
    at = np.arange(begin[-1]) + np.repeat(words.first[:-1] - begin[:-1], own)
    last = np.repeat(words.first[1:], own)
    token = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.hash, np.zeros(WORDS_IN_TOKEN, np.uint64)])
    for i in range(WORDS_IN_TOKEN):
        token = mix(token * np.uint64(0x2545F4914F6CDD1D) + np.where(at + i < last, padded[at + i], np.uint64(i)))
    return token, begin


def survival(threshold: float, splits: int) -> float:
    """The probability that two sets of similarity ``threshold`` still share a
    path of one run after so many splits. The paths of a run that follow the
    same order stay shared or part together."""
    second = min(1 / threshold - 1, 1)
    shared = {0: 1 - threshold ** START, 1: threshold ** START}
    for _ in range(splits):
        after: dict[int, float] = {}
        for n, p in shared.items():
            for k in range(n + 1):
                forked = p * math.comb(n, k) * second ** k * (1 - second) ** (n - k)
                for left, chance in ((n + k, threshold ** 2), (n, threshold * (1 - threshold)),
                                     (k, threshold * (1 - threshold)), (0, (1 - threshold) ** 2)):
                    after[left] = after.get(left, 0) + forked * chance
        shared = after
    return 1 - shared[0]


def runs_needed(threshold: float, recall: float, splits: int) -> int:
    """Runs until a pair at the threshold has met with the probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - survival(threshold, splits)))


def _signatures(docs: DataFrame, runs: int) -> DataFrame:
    """``doc_id``, ``text_key`` (equal for equal word sequences, null without
    words) and ``path``, a hash of the set's smallest token for each run and level."""
    orders = np.random.default_rng(3).integers(1, 2**63, runs * LEVELS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def make():
        def sign(texts: pa.Array) -> list[pa.Array]:
            words = words_of(texts)
            token, begin = tokens_of(words)
            some = np.flatnonzero(np.diff(begin) > 0)
            first = begin[:-1][some]
            place = np.arange(len(token)) - np.repeat(begin[:-1], np.diff(begin))
            path = np.zeros((len(some), len(orders)), np.int32)
            keys = np.zeros((len(some), 2), np.uint64)
            if len(some):
                for i, order in enumerate(orders):
                    path[:, i] = (mix(np.minimum.reduceat(token * order, first)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                for i in range(2):
                    placed = mix(token + np.uint64(i) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                    keys[:, i] = np.add.reduceat(placed, first)
            row = np.full(len(texts), -1)
            row[some] = np.arange(len(some))
            taken = pa.array(row, mask=row < 0)
            raw = keys.tobytes()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * len(orders)),
                                             pa.array(path.ravel()))
            return [pa.array([raw[i:i + 16] for i in range(0, len(raw), 16)], pa.binary()).take(taken), lists.take(taken)]

        return sign

    return map_texts(docs, make, "text_key binary, path array<int>")


def _first_nodes(sets: DataFrame, runs: range) -> DataFrame:
    """``(set_id, run, node)``: where each set's path begins in each of the runs."""
    starts = F.transform(F.sequence(F.lit(runs.start), F.lit(runs.stop - 1)),
                         lambda r: F.struct(r.alias("run"), F.xxhash64(r, *[F.get("path", r * LEVELS + i) for i in range(START)]).alias("node")))
    return sets.select("set_id", F.explode(starts).alias("at")).select("set_id", "at.run", "at.node")


def _sized(at: DataFrame, kin: DataFrame | None = None) -> DataFrame:
    """``at`` with the number ``n`` of sets in each node, without sets that are
    alone and without nodes whose members all belong to one kin."""
    nodes = at.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
    if kin is not None:
        held = at.join(kin, "set_id").groupBy("node", "kin").agg(F.count("*").alias("n"))
        nodes = nodes.join(held, ["node", "n"], "left_anti")
    return at.join(nodes, "node").checkpoint()


def _kin(crowded: DataFrame, sets: DataFrame) -> DataFrame:
    """``(set_id, kin)``: sets of crowded nodes that resemble one another, with the smallest of each kin.

    A node's members are held against one of them, the set that stands in most
    crowded nodes: in a group of altered copies that is the original. Where
    half of a node is kin, the others of this node join them.
    """
    often = crowded.groupBy("set_id").agg(F.count("*").alias("often"))
    pivots = (crowded.join(often, "set_id").groupBy("node")
              .agg(F.max_by("set_id", F.struct("often", -F.col("set_id"))).alias("pivot")))
    pairs = crowded.join(pivots, "node").filter("set_id != pivot").select("set_id", "pivot").distinct()
    path = sets.select("set_id", "path")
    same = F.size(F.filter(F.zip_with("path", "of_pivot", lambda x, y: x == y), lambda x: x))
    near = (pairs.join(path, "set_id").join(path.toDF("pivot", "of_pivot"), "pivot")
            .filter(same >= KIN * F.size("path")).select(F.col("set_id").alias("a"), F.col("pivot").alias("b")))
    roots = component_roots(near)
    kin = roots.union(roots.select("b", "b").distinct()).toDF("set_id", "kin").checkpoint()
    mostly = crowded.join(kin, "set_id").groupBy("node", "n", "kin").agg(F.count("*").alias("held")).filter("held * 2 >= n")
    return kin.union(crowded.join(mostly.select("node", "kin"), "node").select("set_id", "kin")).distinct().checkpoint()


def _tiled(at: DataFrame, group: str) -> DataFrame:
    """``(leaf, set_id)``: groups of ``n`` sets as leaves. Larger ones are dealt into tiles, every two of which meet."""
    tiles = F.when(F.col("n") > LEAF, F.ceil(F.col("n") * 2 / LEAF)).otherwise(1).cast("int")
    own = F.pmod(F.xxhash64("set_id", F.lit("tile")), tiles).cast("int")
    met = at.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    return met.select(F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("leaf"), "set_id")


def _leaves(sets: DataFrame, few: int, runs: int, threshold: float) -> DataFrame:
    """``(leaf, set_id)`` for all leaves of at least two sets, one of each membership.

    All sets go through ``few`` runs, and those that meet a crowded node
    through all ``runs``: two sets that meet in such a node are both among them.
    Kin would stay together at every split of every run. They meet once, in
    leaves of their own, and paths that only they share end.
    """
    sized = _sized(_first_nodes(sets, range(few)))
    crowding = sized.filter(F.col("n") > LEAF).select("set_id").distinct()
    done = kin = None
    if not crowding.isEmpty():
        # From here on only these sets' paths are needed.
        sets = sets.select("set_id", "path").join(crowding, "set_id", "left_semi").checkpoint()
        kin = _kin(sized.filter(F.col("n") > LEAF), sets)
        done = _tiled(kin.join(kin.groupBy("kin").agg(F.count("*").alias("n")), "kin"), "kin")
        more = _first_nodes(sets, range(few, runs))
        sized = _sized(sized.select("set_id", "run", "node").union(more), kin)
    for level in range(START, LEVELS + 1):
        small = sized.filter(F.col("n") <= LEAF).select(F.col("node").alias("leaf"), "set_id")
        done = small if done is None else done.union(small)
        crowded = sized.filter(F.col("n") > LEAF)
        if crowded.isEmpty():
            break
        if level == LEVELS:
            done = done.union(_tiled(crowded, "node"))
            break
        # One more token for every path, and a second one for as many as keep 1 / threshold paths per set.
        second = F.pmod(F.xxhash64("node", F.lit("second")), F.lit(1000)) < int(1000 * (1 / threshold - 1))
        step = lambda run: F.xxhash64("node", F.get("path", F.pmod(run, F.lit(runs)) * LEVELS + level))
        nexts = F.when(second, F.array(step(F.col("run")), step(F.col("run") + 1))).otherwise(F.array(step(F.col("run"))))
        sized = _sized(crowded.join(sets.select("set_id", "path"), "set_id")
                       .select("set_id", "run", F.explode(nexts).alias("node")), kin)
    done = done.distinct()
    members = done.groupBy("leaf").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("who"),
                                       F.min("set_id").alias("least"))
    once = members.filter("n > 1").groupBy("n", "who", "least").agg(F.min("leaf").alias("leaf")).select("leaf")
    return done.join(once, "leaf")


def link_leaf(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of the sets (sorted arrays of tokens) have a Jaccard similarity of at least ``threshold``."""
    size = np.array([len(s) for s in sets])
    token = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), size)
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    number = np.cumsum(np.concatenate([[0], token[1:] != token[:-1]]))
    shared = np.bincount(number)[number] > 1
    number, owner = np.unique(number[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 8192
    edges = np.searchsorted(number, np.arange(0, (number[-1] if len(number) else -1) + 1 + width, width))
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], number[a:b] - i * width] = 1
        common += held @ held.T
    return common >= threshold * (size[:, None] + size[None, :] - common) - 1e-6


def _link_members(threshold: float):
    """Streams rows sorted by leaf; returns for each member its links, counted in the
    first leaf that a pair shares, and the smallest set that these links connect it
    with. Members all of whose links another leaf returns are left out."""
    def leaf_rows(rows: pd.DataFrame) -> pd.DataFrame:
        ids, copies = rows["set_id"].to_numpy(), rows["copies"].to_numpy()
        linked = link_leaf([np.frombuffer(t, np.uint32) for t in rows["tokens"]], threshold)
        np.fill_diagonal(linked, False)
        leaf = rows["leaf"].iloc[0]
        earlier = [[x for x in leaves if x < leaf] for leaves in rows["leaves"]]
        new = linked
        if any(earlier):
            number = {x: i for i, x in enumerate({x for e in earlier for x in e})}
            inside = np.zeros((len(ids), len(number)), np.float32)
            for i, e in enumerate(earlier):
                inside[i, [number[x] for x in e]] = 1
            new = linked & (inside @ inside.T == 0)
        root = ids.copy()
        while True:
            least = np.minimum(root, np.where(new, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (least == root).all():
                break
            root = least
        some = new.any(axis=1)
        return pd.DataFrame({"set_id": ids, "links": new @ copies, "root": root})[some]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            leaf = rows["leaf"].to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], leaf[1:] != leaf[:-1]])) if len(leaf) else []
            found = [leaf_rows(rows.iloc[a:b]) for a, b in zip(cuts, cuts[1:])]
            rest = rows.iloc[cuts[-1]:] if len(cuts) else rows
            if found:
                yield pd.concat(found, ignore_index=True)
        if rest is not None and len(rest):
            yield leaf_rows(rest)

    return run


def similar_texts(docs: DataFrame, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id among
    the documents that links connect it with), ``links`` (the number of other
    documents at a Jaccard similarity of ``threshold`` or more) and ``copies``
    (how many documents, itself included, have the same words in the same order).

    Letter case, spacing and punctuation do not count. Texts that are null or
    have no words are alone in their class. Ids must be unique and not null.
    A pair at the threshold is found with a probability of about ``recall``,
    a closer one more surely; every link returned is exact.
    """
    checkpoint_root(docs.sparkSession)
    few, runs = runs_needed(threshold, recall, 0), runs_needed(threshold, recall, LEVELS - START)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = _signatures(docs, runs).checkpoint()
    sets = signed.filter("text_key IS NOT NULL").groupBy("text_key").agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies"), F.first("path").alias("path")).checkpoint()
    leaves = _leaves(sets, few, runs, threshold).checkpoint()
    member = (leaves.groupBy("set_id").agg(F.collect_list("leaf").alias("leaves"))
              .join(sets.select("set_id", "copies"), "set_id"))

    def make():
        def tokens(texts: pa.Array) -> list[pa.Array]:
            token, begin = tokens_of(words_of(texts))
            small = (token >> np.uint64(32)).astype(np.uint32)
            return [pa.array([np.unique(small[a:b]).tobytes() for a, b in zip(begin, begin[1:])], pa.binary())]

        return tokens

    # Tokens take less room than texts, so texts are turned into them before the join may shuffle them.
    compared = map_texts(docs, make, "tokens binary").withColumnRenamed("doc_id", "set_id").join(member, "set_id")
    spread = (compared.select("set_id", "copies", "leaves", "tokens", F.explode("leaves").alias("leaf"))
              .repartition("leaf").sortWithinPartitions("leaf"))
    found = spread.mapInPandas(_link_members(threshold), "set_id long, links long, root long").checkpoint()
    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    roots = component_roots(found.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    known = (sets.select("text_key", "set_id", "copies").join(links, "set_id", "left")
             .join(roots.select(F.col("a").alias("set_id"), F.col("b").alias("root")), "set_id", "left")
             .select("text_key", "copies", F.coalesce("root", "set_id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return signed.select("doc_id", "text_key").join(known, "text_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"), F.coalesce("copies", F.lit(1)).cast("long").alias("copies"))
