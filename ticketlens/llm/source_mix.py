"""Mixing sources to target weights with a low-discrepancy schedule.

Each source gets a share of all words by its weight, but at most
``max_repeats`` times what it has; what that leaves over goes to the others by
weight. The mix is a sequence of slots. Slot k looks at the k-th point of the
golden-ratio sequence and takes the source whose stretch of the cumulative
weights holds that point, so any run of slots, however short, is close to the
target weights. A source's slots are ranked and filled in turn with equal
blocks of words, cut from its documents in shuffled order; a source that runs
out starts again from its first document.

A null text has no words. Null sources are one source, the last. Documents
without words are never taken. An empty table gives an empty mix. Repeated rows
count each on its own. Other columns of the input are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.prefix_sums import parts_for, running_total
from ticketlens.llm.storage import stored
from ticketlens.llm.text_columns import word_count

GOLDEN = 0.6180339887498949
WEIGHTS = (1, 2, 3)
BLOCK_WORDS = 1024
SLOTS_PER_PART = 1 << 16


class Mix(NamedTuple):
    """documents: row_no, key, size, source_size, target. pieces: slot, row_no, key, repeat, start, words.

    ``row_no`` is a number that tells repeated rows apart.
    """

    documents: DataFrame
    pieces: DataFrame


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """Per source: number from 1 in code-point order, its words, target and quota in whole words.

    Sources at their limit are those with the least limit per weight, so one
    sorted pass finds what a unit of weight is worth to all others.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(every)))
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("source_no") - 1) % len(weights) + 1)
    sources = sources.withColumn("weight", weight).withColumn("most", max_repeats * F.col("source_size"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0))
    worth = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (sources.withColumn("worth", worth)
            .withColumn("target", F.least(F.col("most").cast("double"),
                                          F.max("worth").over(whole) * F.col("weight")))
            .withColumn("quota", F.round("target").cast("long"))
            .select("source", "source_no", "source_size", "target", "quota"))


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """slot, source_no and rank (from 0) among the slots of that source."""
    spark = sources.sparkSession
    grid = 4 * sources.count() + 1
    upto = Window.orderBy("source_no")
    total = F.sum("quota").over(Window.partitionBy(F.lit(0)))
    stretches = (sources.filter("quota > 0")
                 .withColumn("high", F.sum("quota").over(upto) / total)
                 .withColumn("low", F.coalesce(F.lag("high").over(upto), F.lit(0.0)))
                 .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * grid), F.floor(F.col("high") * grid))))
                 .select("source_no", "low", "high", "cell"))
    points = (spark.range(slots).select(F.col("id").alias("slot"))
              .withColumn("point", F.col("slot") * GOLDEN - F.floor(F.col("slot") * GOLDEN))
              .withColumn("cell", F.floor(F.col("point") * grid)))
    drawn = (points.join(stretches, "cell")
             .filter((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
             .select("slot", "source_no", F.floor(F.col("slot") / SLOTS_PER_PART).alias("part"),
                     F.lit(1).cast("long").alias("one")))
    return running_total(drawn, "source_no", "part", ["slot"], "one", "rank").select("slot", "source_no", "rank")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, max_repeats: int = 3, block_words: int = BLOCK_WORDS,
                seed: int = 17) -> Mix:
    """The mix as pieces of documents in slot order, and each document's source and target."""
    sizes = stored(docs.select(F.monotonically_increasing_id().alias("row_no"), F.col(key).alias("key"), F.col(source).alias("source"),
                               word_count(F.col(text)).alias("size")), "word-counts")
    n_rows, total = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    sources = stored(source_targets(sizes, weights, max_repeats), "targets")
    slots = stored(schedule(sources, -(-total // block_words)), "schedule")
    blocks = slots.groupBy("source_no").agg(F.count(F.lit(1)).alias("n_slots"))
    sources = stored(sources.join(blocks, "source_no", "left")
                     .withColumn("block", F.ceil(F.col("quota") / F.greatest(F.coalesce("n_slots", F.lit(1)),
                                                                             F.lit(1)))), "blocks")
    matched = sizes.join(sources.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own")))
    shuffled = (matched.withColumn("draw", F.xxhash64(F.lit(seed), "key"))
                .withColumn("part", F.pmod("draw", F.lit(parts_for(n_rows))).cast("int")))
    placed = running_total(shuffled, "source_no", "part", ["draw", "key", "size", "row_no"], "size", "place")
    # A document's words come again each time its source starts over.
    turns = (placed.filter("size > 0")
             .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
             .withColumn("begin", F.col("place") + F.col("repeat") * F.col("source_size"))
             .withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("quota")))
             .filter("begin < end"))
    cut = (turns.withColumn("rank", F.explode(F.sequence(F.expr("begin div block"), F.expr("(end - 1) div block"))))
           .withColumn("from", F.greatest("begin", F.col("rank") * F.col("block")))
           .withColumn("upto", F.least("end", (F.col("rank") + 1) * F.col("block"))))
    # A source too small for any slot comes after the last one.
    pieces = cut.join(slots, ["source_no", "rank"], "left").select(
        F.coalesce("slot", F.lit(-(-total // block_words)) + F.col("source_no")).alias("slot"),
        "row_no", F.col("key").alias(key), "repeat", (F.col("from") - F.col("begin")).alias("start"),
        (F.col("upto") - F.col("from")).alias("words"))
    return Mix(matched.select("row_no", F.col("key").alias(key), "size", "source_size", "target"), pieces)


def words_taken(mix: Mix) -> DataFrame:
    """Every document with the words that the mix takes from it, repeats counted."""
    taken = mix.pieces.groupBy("row_no").agg(F.sum("words").alias("taken"))
    return (mix.documents.join(taken, "row_no", "left").drop("row_no")
            .withColumn("taken", F.coalesce("taken", F.lit(0).cast("long"))))
