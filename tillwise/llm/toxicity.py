"""Score texts for toxicity with class-conditional Kneser-Ney models.

Two models over the characters of words, one for toxic and one for ordinary
documents, say how likely each word is in either class. Both back off to the
same continuation counts, which are taken from all documents, so that rare
expressions do not decide by chance. A word's evidence is the difference of
its two log-likelihoods. A document's evidence is that of its most toxic word
and, per word of the document, what its words have beyond a few levels. A
logistic curve turns it into a probability.

Characters are reduced to 32 symbols and histories to three characters. That
bounds every table at 32**4 entries, whatever the size of the corpus, and lets
the model know a stem by any of its endings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text_batches import bound_arrow_batches, bounded_slices, map_texts
from tillwise.llm.words import Words, distinct_words, spread_forms, words_of

SYMBOLS, ORDER, DISCOUNT = 32, 4, 0.75
#: Labelled documents that the class models and the curve learn from, at most.
LABELLED_ROWS = 50_000
#: A text is called toxic if it is at least this likely to be.
TOXIC = 0.3
#: Evidence that a word needs to count, for three of the document's figures, and what stands for none.
LEVELS, SLIGHT = (0.5, 1.0, 2.0), 0.003


def _symbols() -> np.ndarray:
    """0 is a word's edge, 1 to 26 are letters, 27 begins and 28 to 31 continue any other character."""
    table = np.zeros(256, np.int64)
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    table[0x80:0xC0] = 28 + np.arange(64) % 4
    table[0xC0:] = 27
    return table


def word_grams(words: Words, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of the four symbols that end at each character (and at the edge
    after it) of the words at ``place``, and where each word's codes begin."""
    raw, begin = spread_forms(words, place, ORDER - 1)
    symbols = _symbols()[raw]
    codes = np.zeros(len(raw), np.int64)
    for back in range(ORDER - 1, -1, -1):
        codes[back:] += symbols[:len(raw) - back] * SYMBOLS ** back
    sizes = np.diff(begin) - (ORDER - 1)
    edge = np.zeros(len(raw), bool)
    edge[(begin[:-1][:, None] + np.arange(ORDER - 1)).ravel()] = True
    return codes[~edge], np.concatenate([[0], np.cumsum(sizes)])


def count_grams(docs: DataFrame, labelled: DataFrame) -> np.ndarray:
    """Counts per code: in toxic, in ordinary and in all documents.

    ``labelled`` holds at most ``LABELLED_ROWS`` rows and is broadcast. Each
    task adds up its own documents first.
    """
    bound_arrow_batches(docs.sparkSession)
    rows = docs.join(F.broadcast(labelled), "doc_id", "left").select("toxic", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, SYMBOLS ** ORDER))
        for whole in batches:
            for batch, texts in bounded_slices(whole, pc.fill_null(whole.column(1), "")):
                words = words_of(texts, digits=False)
                if not len(words.start):
                    continue
                number, place = distinct_words(words)
                codes, begin = word_grams(words, place)
                label = pc.fill_null(batch.column(0), 2).to_numpy(zero_copy_only=False)[words.text_of()]
                for row, chosen in enumerate((label == 1, label == 0, slice(None))):
                    times = np.bincount(number[chosen], minlength=len(place))
                    total[row] += np.bincount(codes, np.repeat(times, np.diff(begin)), SYMBOLS ** ORDER)
        seen = np.flatnonzero(total[2])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen, pa.int32()), *(pa.array(x[seen].astype(np.int64)) for x in total)],
            names=["code", "toxic", "ordinary", "all"])

    sums = rows.mapInArrow(count, "code int, toxic long, ordinary long, `all` long").groupBy("code").agg(
        *[F.sum(c).cast("double").alias(c) for c in ("toxic", "ordinary", "all")]).toPandas()
    counts = np.zeros((3, SYMBOLS ** ORDER))
    counts[:, sums["code"].to_numpy(np.int64)] = sums[["toxic", "ordinary", "all"]].to_numpy().T
    return counts


def smoothed(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Kneser-Ney probabilities of the last symbol given those before it."""
    after = counts.reshape(-1, SYMBOLS)
    lower = np.tile(lower, len(counts) // len(lower)).reshape(-1, SYMBOLS)
    total = after.sum(axis=1, keepdims=True)
    kept = np.maximum(after - DISCOUNT, 0) + DISCOUNT * (after > 0).sum(axis=1, keepdims=True) * lower
    return np.where(total > 0, kept / np.maximum(total, 1), lower).ravel()


def continuation(counts: np.ndarray) -> np.ndarray:
    """Backoff probabilities from the number of different symbols that precede each shorter code."""
    kinds = (counts.reshape(SYMBOLS, -1) > 0).sum(axis=0).astype(float)
    if len(kinds) == SYMBOLS:
        return (kinds + 0.1) / (kinds + 0.1).sum()
    return smoothed(kinds, continuation(kinds))


@dataclass
class ToxicityModel:
    evidence: np.ndarray         #: log-likelihood difference per code
    curve: np.ndarray | None = None

    def features(self, texts: pa.Array) -> np.ndarray:
        """A row per text: the evidence of its most toxic word, then the
        logarithm of its evidence beyond each of ``LEVELS`` per word."""
        words = words_of(texts, digits=False)
        found = np.zeros((len(texts), 1 + len(LEVELS)))
        if len(words.start):
            number, place = distinct_words(words)
            codes, begin = word_grams(words, place)
            score = np.add.reduceat(self.evidence[codes], begin[:-1]).astype(np.float64)
            some = words.per_text() > 0
            first, count = words.first[:-1][some], words.per_text()[some]
            found[some, 0] = np.maximum.reduceat(score[number], first)
            for i, level in enumerate(LEVELS):
                found[some, 1 + i] = np.add.reduceat(np.maximum(score - level, 0)[number], first) / count
        found[:, 1:] = np.log(found[:, 1:] + SLIGHT)
        return found

    def probability(self, features: np.ndarray) -> np.ndarray:
        if self.curve is None:
            return np.zeros(len(features))
        return 1 / (1 + np.exp(-np.clip(features @ self.curve[:-1] + self.curve[-1], -50, 50)))


def fit_curve(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression and its offset, by Newton steps."""
    middle, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([(features - middle) / spread, np.ones(len(features))])
    at = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        at -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(len(at)), x.T @ (p - toxic) + at)
    weights = at[:-1] / spread
    return np.append(weights, at[-1] - weights @ middle)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Labels are a sample of ``LABELLED_ROWS`` rows at most, the first in hashed
    order; backoff counts cover every document. Without labels of both kinds
    every text scores 0.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    labelled = (labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
                .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))
    counts = count_grams(docs, labelled)
    if not counts[0].any() or not counts[1].any():
        return ToxicityModel(np.zeros(SYMBOLS ** ORDER, np.float32))
    shared = continuation(counts[2])
    evidence = np.log(smoothed(counts[0], shared)) - np.log(smoothed(counts[1], shared))
    model = ToxicityModel(evidence.astype(np.float32))
    known = score_texts(docs.join(F.broadcast(labelled), "doc_id"), model, ("toxic",)).toPandas()
    model.curve = fit_curve(np.stack(known["evidence"].to_numpy()), known["toxic"].to_numpy() == 1)
    return model


def score_texts(docs: DataFrame, model: ToxicityModel, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``carry``, ``evidence`` (the figures that the score follows
    from) and ``score``, the probability of a toxic text. Null, empty and
    wordless texts have the evidence of harmless ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def score(texts: pa.Array) -> list:
            features = shared.value.features(texts)
            ends = np.arange(len(texts) + 1, dtype=np.int32) * features.shape[1]
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(features.ravel())),
                    shared.value.probability(features)]

        return score

    return map_texts(docs, make, "evidence array<double>, score double", carry)
