"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.balanced_shards import assign_shards
from ticketlens.llm.labelled_neighbours import score_by_neighbours
from ticketlens.llm.masked_scores import score_documents
from ticketlens.llm.packing import byte_tokenizer, pack_documents
from ticketlens.llm.quality_model import score_quality
from ticketlens.llm.quality_rules import apply_quality_rules
from ticketlens.llm.repeated_passages import remove_repeats
from ticketlens.llm.similar_documents import group_similar
from ticketlens.llm.source_mix import mix_sources, words_taken
from ticketlens.llm.storage import shared_folder
from ticketlens.llm.token_alignment import align_texts, byte_level, count_links, word_pieces
from ticketlens.llm.vector_search import top_k
from ticketlens.llm.web_archive import read_archives, write_archives


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return apply_quality_rules(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of equal size in bytes."""
    placed = assign_shards(table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix of sources takes from every document."""
    return words_taken(mix_sources(table(spark, folder, "documents")))


def packed(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 tokens, with a checksum of each piece's ids."""
    ranks = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(docs, lambda: byte_tokenizer(ranks), capacity=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches, by inner product, of every twentieth vector among all others."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back, each with what the archives say of it."""
    path = shared_folder(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    records = read_archives(spark, path).select(
        F.col("page").cast("long").alias("page_id"), "record_type", F.col("refers_to").cast("long").alias("refers_to"),
        "header_digest", F.octet_length("payload").cast("long").alias("own_bytes"), F.sha1("payload").alias("own_digest"))
    stored_pages = (records.filter("record_type = 'response'").groupBy(F.col("page_id").alias("stored_page"))
                    .agg(F.max("own_bytes").alias("stored_bytes")))
    return (records.join(stored_pages, F.col("refers_to") == F.col("stored_page"), "left")
            .select("page_id", F.coalesce("stored_bytes", "own_bytes").alias("payload_bytes"),
                    F.when(F.col("record_type") == "revisit", F.col("header_digest"))
                    .otherwise(F.col("own_digest")).alias("payload_digest"), "record_type", "refers_to"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, folder, "labels").filter(~held_out)
    scores = score_quality(table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that another document keeps."""
    return remove_repeats(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return group_similar(table(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well every document's words can be predicted from their neighbours."""
    return score_documents(table(spark, folder, "documents"))


def aligned_tokenizers(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document, and how usual the matches are."""
    files = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    aligned = align_texts(table(spark, folder, "documents"),
                          lambda: byte_level(os.path.join(files, "byte_bpe_50k.tiktoken")),
                          lambda: word_pieces(os.path.join(files, "piece_bpe_32k.model")))
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return count_links(aligned.withColumn("groups_sha256", checksum).drop("groups"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by its nearest examples among two thirds of the labelled documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = table(spark, folder, "labels").filter(~held_out)
    scores = score_by_neighbours(table(spark, folder, "documents"), labels, "toxic")
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"), "evidence")
