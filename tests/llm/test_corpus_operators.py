"""Sharding, mixing, near copies, vectors, language and toxicity on small invented rows."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import hamming_search, language_id, mixing, product_search, sharding, similar_texts, toxicity


def test_a_new_shard_only_takes_rows(spark):
    docs = spark.createDataFrame([(i, "é", 1) for i in range(3000)] + [(7, None, 1), (None, "é", 1)],
                                 "doc_id long, text string, shard int")
    rows = sharding.assign_shards(docs).toPandas()
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) == {8} and 0.08 < len(moved) / len(rows) < 0.15
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    assert sorted(rows["size"].unique()) == [1, 3]
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_sources_meet_their_targets(spark):
    rows = [(i, "word " * (i % 7), ["a", "b", "c", None][i % 4]) for i in range(400)] + [(400, None, "a"), (401, "x " * 900, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    mixed = mixing.mix_sources(docs).toPandas().set_index("doc_id")
    assert len(mixed) == 402 and (mixed["taken"] <= 2 * mixed["size"]).all()
    source = {i: s for i, _, s in rows}
    by = mixed.groupby([str(source[i]) for i in mixed.index]).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (by["source_size"] == by["size"]).all() and ((by["taken"] - by["target"]).abs() <= 1).all()
    # Weights 3, 1, 2, 3 for a, b, c and null; full sources hand on what they cannot give.
    size, weight = by["size"].to_dict(), {"a": 3, "b": 1, "c": 2, "None": 3}
    goal, full = {}, set()
    while True:
        rest = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        goal = {s: 2 * size[s] if s in full else rest * weight[s] / sum(weight[x] for x in weight if x not in full) for s in size}
        over = {s for s in goal if goal[s] > 2 * size[s] + 1e-9}
        if not over:
            break
        full |= over
    assert by["target"].to_dict() == pytest.approx(goal)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_near_copies_match_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(900)}" for _ in range(60)] for _ in range(12)]
    texts = [None, "", "!?", "two words", "Two, words!"]
    for words in base:
        for _ in range(rng.randrange(1, 9)):
            copy = list(words)
            copy[rng.randrange(60)] = rng.choice(["other", copy[0]])
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def tokens(text):
        w = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [tokens(t) for t in texts]
    links, root = [0] * len(texts), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            root = [root[a] if r == root[b] else r for r in root]
    least = [min(i for i in range(len(root)) if root[i] == r) for r in root]
    for leaf, kin in ((512, 0.5), (4, 0.5), (4, 2)):  # crowded paths are compared by kin or, where there is none, split and tiled
        monkeypatch.setattr(similar_texts, "LEAF", leaf)
        monkeypatch.setattr(similar_texts, "KIN", kin)
        rows = {r.doc_id: r for r in similar_texts.similar_texts(docs, recall=1 - 1e-9).collect()}
        assert [rows[i].class_id for i in range(len(texts))] == least
        assert [rows[i].links for i in range(len(texts))] == links
    assert similar_texts.similar_texts(docs.limit(0)).count() == 0


def test_pairs_on_crowded_paths_are_found_as_surely_as_others(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "LEAF", 1)  # every shared path counts as crowded and is split to the end
    monkeypatch.setattr(similar_texts, "KIN", 2)
    rng = random.Random(9)
    rows = []
    for i in range(400):  # invented pairs at a similarity of just over 0.8
        words = [f"t{rng.randrange(10**9)}" for _ in range(120)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:-12] + ["new"] * 12))]
    found = similar_texts.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in found if r.links != 1] == []


def test_vector_searches_against_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 16)) * rng.uniform(0.2, 3, size=(600, 1))
    x[40:60] = x[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (601, [float("nan")] * 16), (602, [None] * 16), (603, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = F.col("vec_id") % 20 == 0

    def best(v):
        s = v @ v.T
        return {q: [int(i) for i in np.lexsort((np.arange(600), -s[q])) if i != q][:20] for q in range(0, 600, 20)}

    exact = product_search.largest_products(table, asked).orderBy("query_id", "rank").toPandas()
    assert exact.groupby("query_id")["vec_id"].apply(list).to_dict() == best(np.floor(64 * x))
    near = hamming_search.nearest_by_codes(table, asked).toPandas().groupby("query_id")["vec_id"].apply(set)
    truth = best(x)
    assert np.mean([len(near[q] & set(v)) / 20 for q, v in truth.items()]) >= 0.9
    few = table.filter("vec_id < 5")
    assert hamming_search.nearest_by_codes(few, asked).count() == product_search.largest_products(few, asked).count() == 4
    assert hamming_search.nearest_by_codes(table.limit(0), asked).count() == 0


def test_long_and_nearly_parallel_vectors_are_not_lost_to_rounding(monkeypatch):
    monkeypatch.setattr(product_search, "BUCKET_ROWS", 16)  # so that many buckets are pruned
    rng = np.random.default_rng(8)
    for case in range(200):
        line = rng.integers(-10**6, 10**6, 4)
        x = (line * rng.integers(1, 4, (120, 1)) + rng.integers(-1, 2, (120, 4)) * (case % 3)).astype(float)
        ids = rng.permutation(120)
        asked = ids % 20 == 0
        query, found, score = product_search.search_buckets(ids, x, ids[asked], x[asked], 5)
        for q, v in zip(ids[asked], x[asked]):
            product = x @ v
            best = [i for i in np.lexsort((ids, -product)) if ids[i] != q][:5]
            hits = sorted(zip(-score[query == q], found[query == q]))[:5]
            assert [int(i) for _, i in hits] == [int(ids[i]) for i in best]


def _corpus(spark):
    """Invented texts of two languages; some hold made-up insults."""
    rng = random.Random(1)
    stems = {"aa": ["bel", "nor", "tis", "ka"], "bb": ["zun", "wex", "gry", "öl"]}
    rows = []
    for i in range(300):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(rng.choices(stems[lang], k=rng.randrange(1, 4))) for _ in range(40)]
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(40)] = "snarfle" + rng.choice(["", "s", "d"])
        rows.append((i, " ".join(words), lang, int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_languages_and_toxicity_of_held_out_texts(spark):
    rows = _corpus(spark)
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "12 — 34"), (1003, "belnor")], "doc_id long, text string")
    seen, held = rows.filter("doc_id < 200"), rows.filter("doc_id >= 200")
    model = language_id.learn_languages(seen)
    found = language_id.identify_languages(held, model, ("doc_id", "lang")).toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.95 and found["score"].between(0, 1).all()
    assert {r.doc_id: r.lang_pred for r in language_id.identify_languages(odd, model).collect()} == {
        1000: "und", 1001: "und", 1002: "und", 1003: "aa"}
    assert language_id.learn_languages(seen.limit(0)) is None

    judge = toxicity.learn_toxicity(rows.select("doc_id", "text"), seen.select("doc_id", "toxic"))
    scored = toxicity.score_texts(held.union(odd.selectExpr("*", "'aa'", "0")), judge, ("doc_id", "toxic")).toPandas()
    assert ((scored["score"] >= 0.3) == (scored["toxic"] == 1)).mean() > 0.95
    blank = toxicity.learn_toxicity(rows, seen.select("doc_id", "toxic").limit(0))
    assert {r.score for r in toxicity.score_texts(odd, blank).collect()} == {0.0}
