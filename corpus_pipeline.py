"""Prepare a text corpus for training, stage by stage.

Each stage takes what the one before it kept, as a table like ``documents``
(doc_id, text, lang, source, n_chars), and returns such a table; the last one
returns token ids. ``run`` writes every stage's result to the shared folder
and reads it back for the next, so that a lost executor never sets the
pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import language_id, mixing, similar_texts, token_codec, toxicity
from tillwise.llm.queries import tokenizer_path
from tillwise.session import checkpoint_root, new_run_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored ``row_id``: a document's own id can be null or stand in several rows."""
    checkpoint_root(docs.sparkSession)
    return docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row_id")).checkpoint()


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages, and those without text or letters."""
    found = language_id.identify_languages(docs, language_id.learn_languages(docs), COLUMNS)
    return found.filter(F.col("fit") >= language_id.LEAST_FIT).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, learned from all labels, takes for toxic."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_texts(docs, model, COLUMNS).filter(F.col("score") < toxicity.TOXIC).select(*COLUMNS)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: that of the smallest id, null last."""
    rows = _numbered(docs)
    classes = similar_texts.similar_texts(rows.select(F.col("row_id").alias("doc_id"), "text"))
    first = (rows.select("row_id", "doc_id").join(classes.select(F.col("doc_id").alias("row_id"), "class_id"), "row_id")
             .groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_id")).alias("kept"))
             .select("kept.row_id"))
    return rows.join(first, "row_id", "left_semi").select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document is returned as often as the mix takes its words, rounded: not at
    all, once or twice.
    """
    rows = _numbered(docs)
    taken = mixing.mix_sources(rows.select(F.col("row_id").alias("doc_id"), "source", "text")).select(
        F.col("doc_id").alias("row_id"), F.round(F.col("taken") / F.col("size")).cast("int").alias("times"))
    return (rows.join(taken.filter("times > 0"), "row_id")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and the text they decode to."""
    return token_codec.encode_texts(docs, tokenizer_path(), ("doc_id", "source"), decode=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_each_class),
    ("source mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result."""
    folder = new_run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
