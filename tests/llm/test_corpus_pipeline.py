"""The stages of the corpus pipeline on small invented documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tillwise.llm import queries, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_no_document_that_is_called_toxic_is_kept(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([(i, "text", "en", "web", 4) for i in range(10)], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.selectExpr("doc_id", "0 AS toxic").write.parquet(f"{scratch}/labels.parquet")
    monkeypatch.setattr(toxicity, "learn_toxicity", lambda docs, labels: None)
    monkeypatch.setattr(toxicity, "score_texts", lambda docs, model, carry=("doc_id",): docs.select(
        *carry, (F.col("doc_id") / 10).alias("score")))
    toxic = {r.doc_id for r in queries.document_toxicity(spark, scratch).collect() if r.predicted}
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, scratch).collect()}
    assert toxic and kept == set(range(10)) - toxic


def test_null_and_repeated_ids_neither_lose_nor_add_documents(spark, scratch):
    texts = [(None, "a text of its own without an id"), (7, "one row that is there twice"), (7, "one row that is there twice"),
             (None, "a copy without an id"), (3, "A copy, without an id!")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, scratch).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, texts[0][1]), (3, texts[4][1]), (7, texts[1][1])]

    # One source is taken one and a half times: 20 rows of ten words become 30.
    same = spark.createDataFrame([(None if i < 4 else i // 2, "word " * 10, "en", "web", 50) for i in range(20)], SCHEMA)
    mixed = [r.doc_id for r in corpus_pipeline.mix_to_weights(spark, same, scratch).collect()]
    assert len(mixed) == 30 and 4 <= mixed.count(None) <= 8


def test_only_texts_in_none_of_the_learned_languages_are_dropped(spark, scratch):
    # Invented languages; no document is labelled with the third.
    rng, stems = random.Random(1), [["bel", "nor", "tis", "ka"], ["zun", "wex", "gry", "öl"], ["фуд", "qip", "jaj", "мо"]]
    texts = [" ".join("".join(rng.choices(stems[i % 3], k=rng.randrange(1, 4))) for _ in range(60)) for i in range(300)]
    rows = [(i, t, ["aa", "bb", None][i % 3], "web", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (300, "12 34", "aa", "web", 5), (301, None, None, "web", 0)], SCHEMA)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()}
    assert kept == {i for i in range(300) if i % 3 < 2}

    # Without labels nothing speaks against a text with letters.
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, scratch).count() == 300
