"""Web archives (WARC): writing pages as records and reading records back in parallel.

Writing: one record per page. Of pages with equal payloads of some size, the
one with the largest key is stored; the others become revisit records that
refer to it. Archives are written by Spark's own writer and so may lie in any
store that Spark reaches.

Reading: an archive is read in splits, cut at every occurrence of the version
line that opens a record. Payloads may hold that line too, so each occurrence
is only a candidate. Its length header names the offset where the next record
must begin. Runs of candidates that lead to each other are joined inside each
split; pointer jumping from the start of the file then follows the runs, and
only candidates on that chain are records. Nearly every candidate is a whole
record, so only the others are listed. The payloads are then read where they lie:
the list is joined to them, by broadcast if it has at most ``LISTED`` rows.

A null payload counts as empty, a null address is left out, and a null key gives
a record whose page is read back as null; such a page is always stored. Repeated rows of
the largest key are all stored. An empty table gives archives without records.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.prefix_sums import running_total
from ticketlens.llm.storage import stored
from ticketlens.operators.joins import bounded_broadcast

VERSION_LINE = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
MIN_REVISIT_BYTES = 1000
LISTED = 1 << 20


def _page_name(column: str):
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", address: str = "url",
                   payload: str = "html") -> None:
    """Write one record per row of ``pages`` into archives in the new folder ``path``."""
    rows = pages.select(F.col(key).alias("key"), F.regexp_replace(F.col(address), r"[\x00-\x20]", "").alias("address"),
                        F.coalesce(F.col(payload), F.lit("")).alias("body"))
    rows = rows.withColumns({"bytes": F.octet_length("body"), "digest": F.sha1(F.col("body"))})
    stores = (rows.filter(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("key").alias("stored_key"), F.count(F.lit(1)).alias("n")).filter("n > 1")
              .select(F.col("digest").alias("shared"), "stored_key"))
    rows = rows.join(bounded_broadcast(stored(stores, "shared-payloads"), LISTED), F.col("digest") == F.col("shared"), "left")
    revisit = (F.col("bytes") >= MIN_REVISIT_BYTES) & (F.col("stored_key") != F.col("key"))
    revisit = F.coalesce(revisit, F.lit(False))

    def header(name: str, value) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    record = F.concat(
        F.lit(VERSION_LINE),
        header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", _page_name("key")),
        F.coalesce(header("WARC-Target-URI", F.col("address")), F.lit("")),
        F.when(revisit, header("WARC-Refers-To", _page_name("stored_key"))).otherwise(F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("Content-Type", F.lit("text/html; charset=utf-8")),
        F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string"), F.lit(BLANK),
        F.when(revisit, F.lit("")).otherwise(F.col("body")))
    rows.select(record.alias("value")).write.option("lineSep", BLANK).text(path)


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """What lies between two version lines, in file order within each split."""
    return (spark.read.option("lineSep", VERSION_LINE).text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                    F.monotonically_increasing_id().alias("seq"), F.col("value").cast("binary").alias("value")))


def _running_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each chunk begins within its split. A split is read in order by one task."""
    split, upto = None, 0
    for batch in batches:
        places = []
        for own in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if own[:2] != split:
                split, upto = own[:2], 0
            places.append(upto)
            upto += own[2]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(places, pa.int64()), batch.column(3)],
                                         ["file", "split", "within", "value"])


def _placed_chunks(spark: SparkSession, path: str, starts: DataFrame) -> DataFrame:
    """file, at and value of every chunk, without a shuffle. ``starts`` says where each split's first chunk begins."""
    spans = (F.octet_length("value") + len(VERSION_LINE)).cast("long")
    return (_chunks(spark, path).select("file", "split", spans.alias("span"), "value")
            .mapInArrow(_running_spans, "file string, split long, within long, value binary")
            .join(F.broadcast(starts), ["file", "split"])  # one row for each task of the scan
            .select("file", (F.col("first_at") + F.col("within")).alias("at"), "value"))


def _follow(runs: DataFrame) -> DataFrame:
    """Runs reached from the start of each file, with the offset at which the chain enters them.

    ``runs`` has file, run, and next_run with next_entry, where its last record leads.
    """
    reached = stored(runs.filter("is_start").select("file", "run", F.col("first").alias("entry")), "reached")
    jumps = stored(runs.filter("next_run is not null").select("file", "run", "next_run", "next_entry"), "jumps")
    n = reached.count()
    while True:
        new = reached.join(jumps, ["file", "run"]).select("file", F.col("next_run").alias("run"),
                                                          F.col("next_entry").alias("entry"))
        reached = stored(reached.unionByName(new), "reached")
        before, n = n, reached.count()
        if n == before:
            return reached
        onward = jumps.select("file", F.col("run").alias("next_run"), F.col("next_run").alias("far_run"),
                              F.col("next_entry").alias("far_entry"))
        jumps = stored(jumps.join(onward, ["file", "next_run"]).select(
            "file", "run", F.col("far_run").alias("next_run"), F.col("far_entry").alias("next_entry")), "jumps")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``.

    Returns file, offset (of the record's version line), page (the record's
    number as text), record_type, address, refers_to (null except for
    revisits), header_digest and payload.
    """
    mark = len(VERSION_LINE)
    head = F.substring_index(F.col("value").cast("string"), BLANK, 1)
    length = F.regexp_extract(head, r"(?im)^Content-Length: *(\d{1,18}) *$", 1)
    parts = _chunks(spark, path).select(
        "file", "split", "seq", (F.octet_length("value") + mark).cast("long").alias("span"),
        (F.octet_length(head) + len(BLANK)).alias("head_bytes"),
        F.when(length != "", length).cast("long").alias("content_bytes"))
    # "at" is where the text after a version line begins.
    parts = running_total(parts, "file", "split", ["seq"], "span", "at").withColumn(
        "next", F.col("at") + F.col("head_bytes") + F.col("content_bytes") + len(BLANK) + mark)
    in_split = Window.partitionBy("file", "split").orderBy("at")
    breaks = F.when(F.lag("next").over(in_split) == F.col("at"), 0).otherwise(1)
    nodes = parts.withColumn("breaks", breaks).withColumn("run", F.struct("split", F.sum("breaks").over(in_split)
                                                                          .alias("no")))
    nodes = stored(nodes.drop("span", "breaks"), "candidates")
    ends = nodes.filter("at > 0").groupBy("file", "run").agg(
        F.min("at").alias("first"), F.max_by("next", "at").alias("next_entry"))
    goals = nodes.select(F.col("file").alias("goal_file"), F.col("at").alias("goal"), F.col("run").alias("next_run"))
    runs = (ends.join(goals, (F.col("file") == F.col("goal_file")) & (F.col("next_entry") == F.col("goal")), "left")
            .withColumn("is_start", F.col("first") == mark))
    entered = _follow(runs).withColumnRenamed("entry", "from")
    # A record that holds version lines in its payload owns the chunks up to the next record.
    so_far = Window.partitionBy("file").orderBy("at")
    owned = (nodes.join(entered, ["file", "run"], "left")
             .withColumn("begins", F.coalesce((F.col("at") >= F.col("from")) & F.col("content_bytes").isNotNull(),
                                              F.lit(False)))
             .withColumn("owner", F.last(F.when(F.col("begins"), F.col("at")), ignorenulls=True).over(so_far))
             .withColumn("shared", F.lead("begins", 1, True).over(so_far) == F.lit(False))
             .withColumn("whole", F.col("begins") & ~F.col("shared")))
    others = stored(owned.filter("not whole").select("file", "at", "owner"), "others")
    starts = stored(nodes.groupBy("file", "split").agg(F.min("at").alias("first_at")), "split-starts")
    chunks = _placed_chunks(spark, path, starts)
    whole = chunks.join(bounded_broadcast(others.select("file", "at"), LISTED), ["file", "at"], "left_anti")
    pieces = (chunks.join(bounded_broadcast(others.filter("owner is not null"), LISTED), ["file", "at"])
              .groupBy("file", F.col("owner").alias("record"))
              .agg(F.sort_array(F.collect_list(F.struct(F.col("at").alias("place"), "value"))).alias("all"))
              .withColumnRenamed("record", "at"))
    pieces = pieces.select("file", "at", F.aggregate(
        F.slice("all", 2, F.size("all")), F.element_at("all", 1)["value"],
        lambda text, x: F.concat(text, F.lit(VERSION_LINE.encode()), x["value"])).alias("value"))
    head = F.substring_index(F.col("value").cast("string"), BLANK, 1)
    records = whole.unionByName(pieces).withColumn("head", head)

    def field(name: str, pattern: str) -> Column:
        found = F.regexp_extract("head", rf"(?im)^{name}: *{pattern} *$", 1)
        return F.when(found != "", found)

    size = field("Content-Length", r"(\d+)").cast("int")
    return records.select(
        "file", (F.col("at") - mark).alias("offset"), field("WARC-Record-ID", "<urn:page:(.*)>").alias("page"),
        field("WARC-Type", r"(\S+)").alias("record_type"), field("WARC-Target-URI", r"(\S+)").alias("address"),
        field("WARC-Refers-To", "<urn:page:(.*)>").alias("refers_to"),
        field("WARC-Payload-Digest", r"sha1:(\S+)").alias("header_digest"),
        F.substring("value", F.octet_length("head") + len(BLANK) + 1, size).alias("payload"))
