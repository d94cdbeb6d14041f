"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all that the stage before
it kept. All but the last return the columns of the documents. ``run`` writes
every stage's result to the cluster's shared folder and reads it back, so a
failed stage can start from there.

Stages decide on keys first. The list of decisions is broadcast to where the
documents are read, if it has at most ``LISTED`` rows; only a longer one is joined
by shuffling the documents.

Extra columns of any name pass through all stages but the last. Null and empty
texts fail the quality rules. Rows equal in id and text are one document. An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.jobs import packed, table
from ticketlens.llm.quality_rules import apply_quality_rules
from ticketlens.llm.repeated_passages import remove_repeats
from ticketlens.llm.similar_documents import group_similar
from ticketlens.llm.source_mix import mix_sources, words_taken
from ticketlens.llm.storage import stored
from ticketlens.operators.joins import bounded_broadcast

LISTED = 1 << 21


def _wrapped(docs: DataFrame, *hashed: str) -> DataFrame:
    """``row``, which is equal for repeated rows, and the whole document in ``doc``, where no column name can clash."""
    return docs.select(F.struct("doc_id", F.xxhash64(*hashed).alias("text_hash")).alias("row"), F.struct("*").alias("doc"))


def _listed(decisions: DataFrame) -> DataFrame:
    return bounded_broadcast(decisions, LISTED)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rejected = stored(apply_quality_rules(docs).filter(~F.col("kept")).select(F.col("doc_id").alias("id")), "rejected")
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(_listed(rejected), F.col("doc.doc_id") == F.col("id"), "left_anti").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the least id, and of repeated rows one."""
    rows = _wrapped(docs, "text")
    groups = group_similar(rows.select("row", "doc.text"), key="row").groupBy("row").agg(
        F.min("component_id").alias("kept_row"), F.count(F.lit(1)).alias("n"))
    dropped = stored(groups.filter("row != kept_row or n > 1"), "copies")
    repeated = dropped.filter("row = kept_row").select("row")
    once = rows.join(_listed(dropped.select("row")), "row", "left_anti")
    return (once.unionByName(rows.join(_listed(repeated), "row", "left_semi").dropDuplicates(["row"]))
            .select("doc.*"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that another one keeps; those left without a word go."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = remove_repeats(docs, carry=others)
    cut = cut.filter((F.col("removed_words") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    cut = cut.select("doc_id", "text", *[F.col("carried")[c].alias(c) for c in others],
                     F.length("text").cast("long").alias("n_chars"))
    return cut.select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weighted mix takes them, rounded to whole ones."""
    rows = _wrapped(docs, "text", "source")
    taken = words_taken(mix_sources(rows.select("row", "doc.text", "doc.source"), key="row"))
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    copies = stored(taken.groupBy("row").agg(F.sum(times).alias("copies"), F.count(F.lit(1)).alias("n"))
                    .filter("copies > 0"), "copies")
    # Repeated rows are equal, so one of them stands for the copies of all.
    chosen = rows.join(_listed(copies.filter("n = 1")), "row").unionByName(
        rows.join(_listed(copies.filter("n > 1")), "row").dropDuplicates(["row"]))
    return chosen.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in packed sequences."""
    return packed(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
