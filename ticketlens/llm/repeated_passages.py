"""Removal of passages that repeat within or across documents.

A gear hash rolls over each text; a chunk begins at the word where it is smaller
than at the three words on either side. The cut depends only on the bytes around
it, so the same passage falls into the same chunks wherever it stands, whatever
was inserted before it, and chunks stay near seven words. What is compared are
passages: the shortest runs of chunks with ``min_words`` words or more, from each
chunk on and up to each chunk, by a digest of all their words. One document keeps
a repeated passage, the others lose it. Shorter repeats, such as headings or
common phrases, stay, also where several of them meet.

A null text stays null. Texts without words are returned as they are. Rows that
are equal in key and text count as one document and are treated alike. An empty
table gives an empty result. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.byte_words import Words, mix, word_blocks

MIN_WORDS = 16
GEAR_BYTES = 12
NEIGHBOURS = 3
_GEAR = (mix(np.arange(256, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def chunks(words: Words) -> np.ndarray:
    """The first word of every chunk of a block of texts."""
    n = len(words.start)
    if not n:
        return np.zeros(0, int)
    gear = np.zeros(n, dtype=np.uint32)
    for k in range(GEAR_BYTES):
        gear += _GEAR[words.data[np.maximum(words.end - 1 - k, 0)]] << np.uint32(2 * k)
    top = np.iinfo(np.uint32).max
    gear[words.end - words.offsets[words.doc] < GEAR_BYTES] = top
    cut = gear < top
    for k in range(1, min(NEIGHBOURS, n - 1) + 1):
        near = words.doc[k:] == words.doc[:-k]
        cut[k:] &= ~near | (gear[k:] < gear[:-k])
        cut[:-k] &= ~near | (gear[:-k] <= gear[k:])
    cut[0] = True
    cut[1:] |= words.doc[1:] != words.doc[:-1]
    return np.flatnonzero(cut)


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n + 1, factor, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def passages(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and digest of every passage of a block of texts, in order."""
    first, n = chunks(words), len(words.start)
    if not n:
        return first, first, np.zeros(0, np.uint64)
    ends = np.append(first[1:], n)
    onward = np.searchsorted(ends, first + min_words)
    back = np.searchsorted(first, ends - min_words, side="right") - 1
    begin = np.concatenate([first, first[np.maximum(back, 0)]])
    end = np.concatenate([ends[np.minimum(onward, len(ends) - 1)], ends])
    inside = np.concatenate([onward < len(ends), back >= 0]) & (words.doc[begin] == words.doc[end - 1])
    begin, end = np.divmod(np.unique(begin[inside] * (n + 1) + end[inside]), n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words.hash * _powers(_FACTOR, n)[:n], out=sums[1:])
    return begin, end, mix((sums[end] - sums[begin]) * _powers(_INVERSE, n)[begin] + (end - begin).astype(np.uint64))


def _own_repeats(doc: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Whether the same text has the passage before."""
    order = np.lexsort((digest, doc))
    again = np.zeros(len(order), dtype=bool)
    again[order[1:]] = (doc[order][1:] == doc[order][:-1]) & (digest[order][1:] == digest[order][:-1])
    return again


def _digests(min_words: int):
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0).to_numpy()
            for words in word_blocks(batch.column(1)):
                begin, _, digest = passages(words, min_words)
                doc = words.doc[begin]
                number = np.arange(len(doc)) - np.searchsorted(doc, doc, side="left")
                new = ~_own_repeats(doc, digest)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digest[new].view(np.int64)), pa.array(row[words.first + doc[new]]),
                     pa.array(number[new].astype(np.int32))], ["digest", "row", "number"])

    return digests


def _cutter(min_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(1).to_pylist(), np.zeros(batch.num_rows, dtype=np.int64)
            for words in word_blocks(batch.column(1)):
                begin, end, digest = passages(words, min_words)
                doc = words.doc[begin]
                firsts = np.searchsorted(doc, np.arange(len(words.offsets)), side="left")
                repeated = _own_repeats(doc, digest)
                for d in range(len(words.offsets) - 1):
                    elsewhere = batch.column(2)[words.first + d].as_py()
                    if elsewhere:
                        repeated[firsts[d] + np.array(elsewhere)] = True
                if not repeated.any():
                    continue
                n = len(words.start)
                gone = np.cumsum(np.bincount(begin[repeated], minlength=n + 1)
                                 - np.bincount(end[repeated], minlength=n + 1))[:n] > 0
                # Runs of words with equal mark in the same text.
                edge = np.flatnonzero(np.concatenate(
                    [[True], (gone[1:] != gone[:-1]) | (words.doc[1:] != words.doc[:-1])]))
                upto = np.append(edge[1:], n)
                spans: dict[int, list] = {}
                for a, b in zip(edge[gone[edge]], upto[gone[edge]]):
                    d = int(words.doc[a])
                    same_text = b < n and words.doc[b] == d
                    spans.setdefault(d, []).append((words.start[a], words.start[b] if same_text else words.offsets[d + 1]))
                    removed[words.first + d] += b - a
                for d, cuts in spans.items():
                    at, kept = words.offsets[d], []
                    for start, stop in cuts:
                        kept.append(words.data[at:start])
                        at = stop
                    kept.append(words.data[at:words.offsets[d + 1]])
                    texts[words.first + d] = np.concatenate(kept).tobytes().decode()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(removed),
                                              batch.column(3)], ["key", "text", "removed_words", "carried"])

    return cut


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   min_words: int = MIN_WORDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """key, text without the repeats, and removed_words, for every document.

    The columns named in ``carry`` come along unchanged, as fields of the struct ``carried``.
    """
    carried = F.struct(*carry) if carry else F.lit(None).cast("int")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("body"), F.xxhash64(key, text).alias("row"),
                       carried.alias("carried"))
    found = rows.select("row", "body").mapInArrow(_digests(min_words), "digest long, row long, number int")
    # min and max differ where more than one document has the passage; the smallest keeps it.
    shared = (found.groupBy("digest").agg(F.min("row").alias("keeper"), F.max("row").alias("last"))
              .filter("keeper != last").select("digest", "keeper"))
    lost = (found.join(shared, "digest").filter("row != keeper").groupBy(F.col("row").alias("lost_row"))
            .agg(F.collect_set("number").alias("numbers")))
    kind = docs.schema[key].dataType.simpleString()
    out = (rows.join(lost, F.col("row") == F.col("lost_row"), "left").select("key", "body", "numbers", "carried")
           .mapInArrow(_cutter(min_words), f"key {kind}, text string, removed_words long, "
                                           f"carried {rows.schema['carried'].dataType.simpleString()}")
           .withColumnsRenamed({"key": key, "text": text}))
    return out if carry else out.drop("carried")
