"""The corpus operators over stored tables, each applied to the whole table.

Every function takes the session and the folder that holds ``documents``,
``labels`` and ``embeddings``, and returns one row per document or hit.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (hamming_search, language_id, minhash_copies, mixing, product_search, ranked_search, sharding,
                          similar_texts, token_codec, token_counts, token_files, toxicity)
from tillwise.session import new_run_folder

WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The word-level BPE tokenizer that the corpus is encoded with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def token_count_per_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return token_counts.count_tokens(_table(spark, base_dir, "documents"), tokenizer_path())


def encoded_document_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = token_codec.encode_texts(_table(spark, base_dir, "documents"), tokenizer_path())
    decoded = token_codec.decode_ids(encoded, tokenizer_path())
    return decoded.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, each document ended by id 2, and read them back."""
    folder = new_run_folder(spark, "token-files")
    parts = token_files.write_token_files(_table(spark, base_dir, "documents"), tokenizer_path(), folder, end_id=2)
    return token_files.read_token_files(parts, folder)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place among eight shards, and its shard among nine."""
    return sharding.assign_shards(_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of 150 % of the corpus takes."""
    return mixing.mix_sources(_table(spark, base_dir, "documents"))


def _held_out() -> F.Column:
    """A quarter of the documents, which no model learns labels from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = _table(spark, base_dir, "documents")
    model = language_id.learn_languages(docs.filter(~_held_out()))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "switches")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that are not held out."""
    docs = _table(spark, base_dir, "documents")
    model = toxicity.learn_toxicity(docs, _table(spark, base_dir, "labels").filter(~_held_out()))
    found = toxicity.score_texts(docs, model)
    return found.select("doc_id", _held_out().alias("held_out"), "score",
                        (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest rows found for every twentieth embedding."""
    return hamming_search.nearest_by_codes(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def largest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 largest integer inner products of every twentieth embedding with all others."""
    return product_search.largest_products(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's class of near copies (similarity 0.8 or more) and its number of links."""
    return similar_texts.similar_texts(_table(spark, base_dir, "documents"))


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that share most with every item of ``benchmark``, rare terms counting more."""
    return ranked_search.rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's component of near copies by runs of two words, and the one that is kept."""
    return minhash_copies.near_copies(_table(spark, base_dir, "documents"))
