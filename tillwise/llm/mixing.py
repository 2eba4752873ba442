"""Mix sources to target weights along a low-discrepancy schedule.

Every source's documents stand in a shuffled line of words, cut into blocks
of equally many words. A schedule of slots says which source comes next: slot
``i`` takes the point ``frac(i * golden ratio)`` through the cumulative
targets, so that any stretch of the schedule holds each source close to its
share. The slots of a source are ranked and joined to its blocks in order; a
source whose target exceeds its size starts its line again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.hashed_order import with_total_before
from tillwise.session import checkpoint_root

GOLDEN = 0.6180339887498949
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: tuple[float, ...], volume: float, max_passes: float) -> DataFrame:
    """One row per source: its size, its target in words and its number.

    Sources in code-point order (null last) take ``weights`` in turn and share
    ``volume`` times all words. A target stops at ``max_passes`` times its
    source's size; what exceeds that is shared again by weight. The targets
    that this ends in are ``least(cap, weight * level)`` for one common level,
    found by running sums over the sources in the order in which they fill up.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    sources = (sized.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.col("source_no") % len(weights) + 1).cast("int")))
               .withColumn("cap", max_passes * F.col("source_size")))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    return (sources
            .withColumn("full", F.coalesce(F.sum("cap").over(
                filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("volume", volume * F.sum("source_size").over(everything))
            .withColumn("level", F.max((F.col("volume") - F.col("full")) / F.col("open")).over(everything))
            .select("source_no", "source", "source_size", "volume",
                    F.least("cap", F.col("weight") * F.col("level")).alias("target")))


def block_schedule(targets: DataFrame, slots: int) -> DataFrame:
    """The schedule: ``(slot, source_no, words, block, take)``, one row per slot.

    A slot takes ``take`` words of a source's ``block``; blocks hold ``words``
    words. ``slots`` bounds the schedule at any data size, and the length of a
    block follows from it. The points leave a source at most a few slots short
    of its target or over it: missing slots close the schedule, and those
    beyond the target are left out.
    """
    spark = targets.sparkSession
    shares = (targets.filter("target > 0")
              .withColumn("upto", F.sum("target").over(Window.orderBy("source_no")))
              .withColumn("words", F.greatest(F.ceil(F.col("volume") / slots), F.lit(1)).cast("long"))
              .withColumn("blocks", F.ceil(F.col("source_size") / F.col("words"))))
    passes = F.floor(F.col("target") / F.col("source_size"))
    rest = F.round(F.col("target")) - passes * F.col("source_size")
    shares = shares.withColumn(
        "needed", (passes * F.col("blocks") + F.ceil(F.greatest(rest, F.lit(0)) / F.col("words"))).cast("long"))

    # The place of a point among the sources' cumulative shares: the last lower
    # bound at or before it. One row per slot and per source are sorted here.
    bounds = shares.select(
        ((F.col("upto") - F.col("target")) / F.sum("target").over(Window.partitionBy())).alias("x"),
        F.lit(-1).cast("long").alias("slot"), "source_no")
    points = spark.range(slots).select(
        ((F.col("id") * GOLDEN) % 1.0).alias("x"), F.col("id").alias("slot"),
        F.lit(None).cast("int").alias("source_no"))
    drawn = (bounds.union(points)
             .withColumn("source_no", F.last("source_no", ignorenulls=True).over(Window.orderBy("x", "slot")))
             .filter("slot >= 0")
             .withColumn("rank", F.row_number().over(Window.partitionBy("source_no").orderBy("slot")) - 1))
    have = drawn.groupBy("source_no").agg(F.count("*").alias("have"))
    missing = (shares.join(have, "source_no", "left")
               .withColumn("have", F.coalesce("have", F.lit(0).cast("long"))).filter("have < needed")
               .select("source_no", F.explode(F.sequence("have", F.col("needed") - 1)).alias("rank")))
    ranked = (drawn.select("slot", "source_no", F.col("rank").cast("long"))
              .union(missing.select(slots + F.col("rank"), "source_no", "rank")))
    block = F.col("rank") % F.col("blocks")
    due = F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size") + block * F.col("words")
    return (ranked.join(shares, "source_no").filter("rank < needed")
            .select("slot", "source_no", "words", block.cast("long").alias("block"),
                    F.least(F.col("words"), F.round("target") - due).cast("long").alias("take"))
            .filter("take > 0"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), volume: float = 1.5,
                max_passes: float = 2.0, slots: int = 1 << 16) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` in words, its source's
    ``source_size`` and ``target``, and ``taken``, the words that the mix takes
    of it, repeats counted.

    A source's taken words add up to its target, to the word. A document at
    the end of what is taken may be taken in part; none is taken more than
    ``max_passes`` times (rounded up). A null text has no words, and a document
    without words has nothing taken. A null source is a source like any other.
    Repeated rows count as documents of their own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))
    # Targets, blocks and totals all read the sizes: count the words of every text once.
    checkpoint_root(docs.sparkSession)
    sized = sized.checkpoint()
    targets = source_targets(sized, weights, volume, max_passes)
    known = targets.select("source_no", F.col("source").alias("of_source"), "source_size", "target", "volume")
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source", "source")
    lined = with_total_before(rows, "source_no", F.xxhash64("doc_id", F.lit("mix")), "doc_id", "size", "start")

    words = F.greatest(F.ceil(F.col("volume") / slots), F.lit(1)).cast("long")
    end = F.col("start") + F.col("size")
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / words), F.floor((end - 1) / words)))
    parts = lined.withColumn("end", end).withColumn("block", F.explode_outer(blocks))
    takes = (block_schedule(targets, slots).groupBy("source_no", "block")
             .agg(F.first("words").alias("words"), F.collect_list("take").alias("takes")))
    at = F.col("block") * F.col("words")
    overlap = F.aggregate("takes", F.lit(0).cast("long"), lambda total, take: total + F.greatest(
        F.least(F.col("end"), at + take) - F.greatest(F.col("start"), at), F.lit(0)))
    return (parts.join(takes, ["source_no", "block"], "left")
            .withColumn("part", F.coalesce(overlap, F.lit(0).cast("long")))
            .groupBy("source_no", "bucket", "place")
            .agg(F.first("doc_id").alias("doc_id"), F.first("size").alias("size"),
                 F.first("source_size").alias("source_size"), F.first("target").alias("target"),
                 F.sum("part").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))
