"""Spread documents over shards by jump consistent hashing.

The shard of a document follows from its id and the number of shards alone;
there is no table of ring positions to keep. When a shard is appended, only
the share of documents that the new shard is due moves, and all of it moves
into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.hashed_order import with_total_before


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards - 1``) of a key.

    A key starts in shard 0 and jumps forward. From shard ``b`` the next jump
    goes to ``floor((b + 1) / r)``, where ``r`` is uniform in (0, 1] and hashed
    from the key and ``b``; the last place before ``shards`` is the key's
    shard. Jumps do not depend on ``shards``, hence the stability. Each jump
    advances by at least one, so ``shards`` steps always suffice.
    """
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, _: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / F.lit(float(1 << 53))
        target = F.least(F.floor((state["next"] + 1) / uniform), F.lit(shards)).cast("long")
        return (F.when(state["next"] >= shards, state)
                .otherwise(F.struct(state["next"].alias("at"), target.alias("next"))))

    steps = F.sequence(F.lit(1), F.lit(shards))
    return F.aggregate(steps, start, jump, lambda state: state["at"]).cast("int")


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``law`` (always ``key``), ``shard``, ``slot`` (its place in
    the shard, gapless from 0) and ``grown_shard`` (its shard if one more is
    appended).

    A null text counts as an empty one. Repeated rows each get a slot. A null
    id is a key like any other. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = F.col(id_col).cast("long")
    rows = docs.select(
        key.alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        jump_shard(key, shards).alias("shard"), jump_shard(key, shards + 1).alias("grown_shard"),
        F.lit(1).alias("one"))
    placed = with_total_before(rows, "shard", F.xxhash64("doc_id", F.lit("slot")), "doc_id", "one", "slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
