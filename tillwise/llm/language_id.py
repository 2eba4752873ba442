"""Name the language of texts, word by word, with a linear-chain random field.

Each word has evidence for every language from its affixes and other character
n-grams and from a lexicon; learned transitions say how readily a writer
switches from one language to another. Forward-backward passes combine both
into each word's probabilities, which add up to those of the text. The field
is trained on stretches of labelled documents, shuffled into code-switched
sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.text_batches import map_texts
from tillwise.llm.words import Words, distinct_words, spread_forms, words_of

#: What the field learns from: about so many documents of each language, and so many words of each.
DOCS_PER_LANGUAGE, WORDS_PER_DOC = 300, 150
#: Words in a chain. A longer text is labelled in several.
CHAIN = 128
ORDERS, BUCKETS = 4, 1 << 15
#: Words in a row of one language in the sequences that the field is trained on, on average.
STRETCH = 25
#: A text whose fit is below this is in none of the learned languages. So many words
#: of full fit are added to each text, so that a short one is not judged by a few words.
LEAST_FIT, ASSUMED_WORDS = 0.6, 10


def form_features(words: Words, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the words at ``place``: hashed n-grams of one to four
    bytes, with the word's edges. Also where each word's rows begin."""
    raw, begin = spread_forms(words, place, 1)
    offset = np.arange(len(raw)) - np.repeat(begin[:-1], np.diff(begin))
    features = np.zeros((len(raw), ORDERS), np.int64)
    code = np.zeros(len(raw), np.uint64)
    for n in range(ORDERS):
        code[n:] += raw[:len(raw) - n].astype(np.uint64) << np.uint64(8 * n)
        number = (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64)
        features[:, n] = np.where(offset >= n, 1 + n * BUCKETS + number, 0)
    return features, begin


def lead(evidence: np.ndarray, label: np.ndarray) -> np.ndarray:
    """How far each word's evidence for its language exceeds the mean of the others."""
    own = evidence[np.arange(len(label)), label]
    return own - (evidence.sum(axis=1) - own) / max(evidence.shape[1] - 1, 1)


def chain_posteriors(evidence: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains: ``evidence`` is (chains, words, languages)
    in logarithms, ``transitions`` has rows that add up to 1. Returns each
    word's probabilities and the expected number of each transition. Words of
    no evidence at a chain's end leave the others as they are."""
    e = np.exp(evidence - evidence.max(axis=2, keepdims=True))
    forward, backward = np.empty_like(e), np.ones_like(e)
    forward[:, 0] = e[:, 0] / e[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, e.shape[1]):
        a = (forward[:, t - 1] @ transitions) * e[:, t]
        forward[:, t] = a / a.sum(axis=1, keepdims=True)
    expected = np.zeros_like(transitions)
    for t in range(e.shape[1] - 2, -1, -1):
        ahead = e[:, t + 1] * backward[:, t + 1]
        b = ahead @ transitions.T
        both = (forward[:, t] * b).sum(axis=1, keepdims=True)
        expected += transitions * ((forward[:, t] / both).T @ ahead)
        backward[:, t] = b / b.sum(axis=1, keepdims=True)
    p = forward * backward
    return p / p.sum(axis=2, keepdims=True), expected


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray      #: per feature and language; feature 0 is unused
    lexicon: np.ndarray      #: sorted hashes of known words
    known: np.ndarray        #: per word of the lexicon and language
    transitions: np.ndarray
    usual_lead: np.ndarray   #: per language, the mean lead of the words it was learned from

    def form_evidence(self, features: np.ndarray, begin: np.ndarray, entry: np.ndarray) -> np.ndarray:
        grams = sum(self.weights[features[:, n]] for n in range(ORDERS))
        return np.add.reduceat(grams, begin[:-1]) + self.known[entry]

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        """Row of ``known`` for each hash; the last row, all 0, for other words."""
        at = np.minimum(np.searchsorted(self.lexicon, hashes), max(len(self.lexicon) - 1, 0))
        found = self.lexicon[at] == hashes if len(self.lexicon) else np.zeros(len(hashes), bool)
        return np.where(found, at, len(self.lexicon))

    def label_words(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """The words of the texts, each word's probabilities and its fit: the lead of
        its language, as a share of the usual one. With a single language to learn
        from, there is no lead, and every word fits."""
        words = words_of(texts, digits=False)
        if not len(words.start):
            return words, np.zeros((0, len(self.languages)), np.float32), np.zeros(0)
        number, place = distinct_words(words)
        evidence = self.form_evidence(*form_features(words, place), self.entries(words.hash[place]))
        chains = -(-words.per_text() // CHAIN)
        before = np.cumsum(chains) - chains
        in_text = np.arange(len(number)) - np.repeat(words.first[:-1], words.per_text())
        chain, at = np.repeat(before, words.per_text()) + in_text // CHAIN, in_text % CHAIN
        laid_out = np.zeros((chains.sum(), CHAIN, len(self.languages)), np.float32)
        laid_out[chain, at] = evidence[number]
        p = chain_posteriors(laid_out, self.transitions)[0][chain, at]
        label = p.argmax(axis=1)
        usual = self.usual_lead[label]
        fit = np.where(usual > 0, lead(evidence[number], label) / np.where(usual > 0, usual, 1), 1.0)
        return words, p, fit


def _sample(docs: DataFrame) -> list[tuple[str, str]]:
    """About ``DOCS_PER_LANGUAGE`` stretches of ``WORDS_PER_DOC`` words for each
    language, chosen by hash: ``(lang, text)``."""
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, DOCS_PER_LANGUAGE / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    words = F.split("text", r"\s+")
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.size("words") - WORDS_PER_DOC, F.lit(1)))
    return [(r["lang"], r["part"]) for r in known.filter(draw < share[F.col("lang")])
            .select("doc_id", "lang", words.alias("words"))
            .select("doc_id", "lang", F.array_join(F.slice("words", start.cast("int"), F.lit(WORDS_PER_DOC)), " ").alias("part"))
            .orderBy("doc_id", "part").collect()]


def learn_languages(docs: DataFrame, steps: int = 40) -> LanguageModel | None:
    """Train on ``docs`` (doc_id, text, lang); None if no document has a language."""
    sample = _sample(docs)
    if not sample:
        return None
    languages = sorted({lang for lang, _ in sample})
    random = np.random.default_rng(11)
    runs = []
    for lang, text in sample:
        rest = text.split()
        while rest:
            n = int(random.geometric(1 / STRETCH))
            runs.append((languages.index(lang), " ".join(rest[:n])))
            rest = rest[n:]
    runs = [runs[i] for i in random.permutation(len(runs))]
    words = words_of(pa.array([text for _, text in runs]), digits=False)
    label = np.repeat([lang for lang, _ in runs], words.per_text())
    number, place = distinct_words(words)
    if not len(number):
        return None
    features, begin = form_features(words, place)
    times = np.bincount(number)
    k = len(languages)
    lexicon = np.sort(words.hash[place[times >= 5]])
    model = LanguageModel(languages, np.zeros((1 + ORDERS * BUCKETS, k), np.float32), lexicon,
                          np.zeros((len(lexicon) + 1, k), np.float32), np.full((k, k), 1 / k, np.float32), np.zeros(k))
    entry = model.entries(words.hash[place])

    padded = -(-len(label) // CHAIN) * CHAIN
    real = (np.arange(padded) < len(label)).reshape(-1, CHAIN)
    truth = np.zeros((padded, k), np.float32)
    truth[np.arange(len(label)), label] = 1
    truth = truth.reshape(-1, CHAIN, k)
    switches = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    free = np.zeros((k, k))
    parts = [model.weights, model.known, free]
    first, second = [np.zeros(p.shape) for p in parts], [np.zeros(p.shape) for p in parts]
    for step in range(1, steps + 1):
        evidence = np.zeros((padded, k), np.float32)
        evidence[:len(label)] = model.form_evidence(features, begin, entry)[number]
        p, expected = chain_posteriors(evidence.reshape(-1, CHAIN, k), model.transitions)
        wrong = ((truth - p) * real[:, :, None]).reshape(padded, k)[:len(label)]
        by_form = np.column_stack([np.bincount(number, wrong[:, j], len(place)) for j in range(k)])
        by_row = np.repeat(by_form, np.diff(begin), axis=0)
        weights = np.column_stack([sum(np.bincount(features[:, n], by_row[:, j], len(model.weights))
                                       for n in range(ORDERS)) for j in range(k)])
        weights[0] = 0
        known = np.column_stack([np.bincount(entry, by_form[:, j], len(model.known)) for j in range(k)])
        known[-1] = 0
        moved = switches - expected
        moved = moved - model.transitions * moved.sum(axis=1, keepdims=True)
        for i, (part, slope) in enumerate(zip(parts, (weights - 0.1 * model.weights, known - 0.1 * model.known, moved - free))):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope ** 2
            part += 0.05 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-3)
        row = np.exp(free - free.max(axis=1, keepdims=True))
        model.transitions[:] = row / row.sum(axis=1, keepdims=True)
    if k > 1:
        leads = lead(model.form_evidence(features, begin, entry)[number], label)
        model.usual_lead = np.bincount(label, leads, k) / np.maximum(np.bincount(label, minlength=k), 1)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``carry``, ``lang_pred``, ``score`` (the mean probability of
    that language over the text's words), ``switches``, how often the
    language changes from one word to the next, and ``fit``: how strongly the
    words speak for their languages, where 1 is usual for learned ones and less
    than ``LEAST_FIT`` means that the text is in none of them.

    Texts that are null or hold no letter get ``und``, score 0 and fit 0. If
    there is no model, all texts get ``und`` and score 0, and those with a
    letter fit 1, as nothing speaks against them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in carry if c not in ("lang_pred", "score", "switches", "fit")]
    has_letter = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*dict.fromkeys([*kept, "text"]), has_letter.alias("text has a letter"))

    def make():
        def identify(texts: pa.Array) -> list:
            model = shared.value
            if model is None:
                return [pa.nulls(len(texts), pa.string()), np.zeros(len(texts)), np.zeros(len(texts), np.int32),
                        np.ones(len(texts))]
            words, p, word_fit = model.label_words(texts)
            sums = np.concatenate([np.zeros((1, p.shape[1])), np.cumsum(p, axis=0, dtype=np.float64)])
            total = sums[words.first[1:]] - sums[words.first[:-1]]
            best = total.argmax(axis=1)
            score = total[np.arange(len(best)), best] / np.maximum(words.per_text(), 1)
            label, text = p.argmax(axis=1), words.text_of()
            changed = (label[1:] != label[:-1]) & (text[1:] == text[:-1])
            switches = np.bincount(text[1:][changed], minlength=len(texts)).astype(np.int32)
            fit = ((np.bincount(text, word_fit, len(texts)) + ASSUMED_WORDS) / (words.per_text() + ASSUMED_WORDS))
            return [pa.array(model.languages).take(pa.array(best)), np.clip(score, 0, 1), switches, fit]

        return identify

    found = map_texts(rows, make, "lang_pred string, score double, switches int, fit double", (*kept, "text has a letter"))
    named = F.col("text has a letter") & F.col("lang_pred").isNotNull()
    return found.select(*kept, F.when(named, F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(named, F.col("score")).otherwise(0.0).alias("score"),
                        F.when(named, F.col("switches")).otherwise(0).alias("switches"),
                        F.when(F.col("text has a letter"), F.col("fit")).otherwise(0.0).alias("fit"))
