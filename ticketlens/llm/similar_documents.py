"""Groups of near-duplicate documents: an exact similarity join on word shingles.

A document is the set of its distinct five-word shingles. Two documents are
linked when their sets' intersection is at least 80 % of their union, and a
group is what links connect.

Candidates come from prefixes. All sets are read in one order, the rarest
shingles first. Two linked sets differ in few shingles, so they must share some
near the start. Rare shingles are indexed one by one. Frequent ones are dealt
into classes and indexed as pairs within a class; the prefix is extended until a
linked partner cannot miss all of its pairs. How frequent a shingle is comes
from a table of 2**22 counters over all documents, whose size does not depend on
theirs. Each index entry also says how many shingles a partner can have in
common if this is the first entry they share, which rules out most partners
that only quote the same passages.

Equal sets are one node. Candidates are first held against parity bitmaps, which
bound the intersection from above, then verified on the shingles themselves.
Only pairs not yet connected are looked at: first with one partner per index
entry, then with another, last all that remain. So a group of thousands of near
copies costs a few checks for each, and no link between groups is missed.

Shingles are compared by 64-bit hashes, of which verification uses 48 bits.
Texts that are null or without words have no shingles and are linked with
nothing. Repeated rows are equal documents. An empty table gives an empty
result. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.byte_words import hash_runs, mix, word_blocks
from ticketlens.llm.components import component_roots
from ticketlens.llm.storage import lasting, stored, temporary_tables

SHINGLE_WORDS = 5
PERCENT = 80
SLOT_BITS = 22
FREQUENT_LEVEL = 5
_PIECES = 256
_PAIR = np.uint64(0xA24BAED4963EE407)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text that has a word."""
    for words in word_blocks(texts):
        doc, hashes = hash_runs(words, SHINGLE_WORDS)
        edges = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])) if len(doc) else []
        for begin, end in zip(edges, [*edges[1:], len(doc)]):
            own = np.sort(hashes[begin:end])
            yield words.first + int(doc[begin]), own[np.concatenate([[True], own[1:] != own[:-1]])]


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    waiting, size = [], 0
    for batch in batches:
        for _, own in shingle_sets(batch.column(0)):
            waiting.append((own >> np.uint64(64 - SLOT_BITS)).astype(np.int32))
            size += len(own)
            if size > 1 << SLOT_BITS:
                total += np.bincount(np.concatenate(waiting), minlength=len(total))
                waiting, size = [], 0
    if waiting:
        total += np.bincount(np.concatenate(waiting), minlength=len(total))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(_PIECES, dtype=np.int32)), pa.array([_planes(p) for p in np.split(total, _PIECES)])],
        ["piece", "counts"])


def _planes(counts: np.ndarray) -> bytes:
    """The lowest bytes of all counts, then the next ones, and so on: mostly zeros, which compress well."""
    return counts.view(np.uint8).reshape(-1, 8).T.tobytes()


def _counts(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _add_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            totals[piece] = totals.get(piece, 0) + _counts(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int32()), pa.array([_planes(t) for t in totals.values()], pa.binary())],
        ["piece", "counts"])


def slot_levels(bodies: DataFrame) -> np.ndarray:
    """For each of the 2**22 slots of shingle hashes, how far its count lies above the usual one, 0 to 255.

    The unit is the spread that chance alone gives the counts. From
    ``FREQUENT_LEVEL`` on, the slot holds a frequent shingle.
    """
    kind = "piece int, counts binary"
    rows = (bodies.mapInArrow(_count_slots, kind).repartition("piece").mapInArrow(_add_slots, kind)
            .orderBy("piece").collect())  # always 32 MB
    if not rows:
        return np.zeros(1 << SLOT_BITS, np.uint8)
    counts = np.concatenate([_counts(r["counts"]) for r in rows])
    usual = np.median(counts)
    return np.clip((counts - usual) / (np.sqrt(usual) + 3), 0, 255).astype(np.uint8)


def index_entries(own: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes under which a set is indexed, and the reach of each.

    Any two linked, unequal sets share an entry. The reach bounds the
    intersection with a set whose first shared entry this is; at that entry,
    the reach of both linked sets is at least the size of their intersection.
    """
    n = len(own)
    if n < 4:  # a partner with 80 % in common could only be equal
        return own[:0], np.zeros(0, np.int32)
    need = n - -(-PERCENT * n // 100) + 1
    level = levels[own >> np.uint64(64 - SLOT_BITS)]
    ranked = own[np.argsort(level, kind="stable")]
    n_rare = int(np.count_nonzero(level < FREQUENT_LEVEL))
    single = min(need, n_rare)
    entries, reach = [ranked[:single]], [np.arange(n, n - single, -1)]
    if n_rare >= need:
        return entries[0], reach[0].astype(np.int32)
    need -= n_rare
    common = ranked[n_rare:]
    # The number of classes goes with the size of the smaller partner, which is one of these two.
    for band in {n.bit_length(), (-(-PERCENT * n // 100)).bit_length()}:
        classes = max(1, (1 << band) // 20)
        cls = (mix(common ^ _PAIR) % np.uint64(classes)).astype(np.int64)
        later = np.ones(len(common), dtype=bool)
        later[np.unique(cls, return_index=True)[1]] = False
        missed = np.cumsum(later)
        size = int(np.searchsorted(missed, need)) + 1
        # Before the first shared pair is complete, each class has one shared shingle at most.
        most = len(common) - (missed - later)
        order = np.argsort(cls[:size], kind="stable")
        cls, members, most = cls[:size][order], common[:size][order], most[:size][order]
        for lag in range(1, len(members)):
            same = cls[lag:] == cls[:-lag]
            if not same.any():
                break
            entries.append(mix(members[:-lag][same] * _PAIR + mix(members[lag:][same]) + np.uint64(band)))
            reach.append(most[lag:][same])
    return np.concatenate(entries), np.concatenate(reach).astype(np.int32)


def set_name(own: np.ndarray) -> int:
    return int(mix(np.array([own.sum(dtype=np.uint64) + np.uint64(len(own))])).view(np.int64)[0])


def parity_bits(own: np.ndarray) -> bytes:
    size = max(64, 1 << (len(own) - 1).bit_length())
    return np.packbits((np.bincount((own & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1)
                       .astype(np.uint8)).tobytes()


def most_in_common(n_a: int, n_b: int, bits_a: bytes, bits_b: bytes) -> int:
    """An upper bound of the intersection: each bit that differs takes one shingle that is not shared."""
    a, b = np.frombuffer(bits_a, np.uint8), np.frombuffer(bits_b, np.uint8)
    while len(a) != len(b):
        if len(a) < len(b):
            a, b = b, a
        a = a[:len(a) // 2] ^ a[len(a) // 2:]
    return (n_a + n_b - int(np.bitwise_count(a ^ b).sum())) // 2


def _linked(common: int, n_a: int, n_b: int) -> bool:
    return 100 * common >= PERCENT * (n_a + n_b - common)


def _describe(levels) -> Callable:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes = np.zeros(batch.num_rows, dtype=np.int64)
            names: list = [None] * batch.num_rows
            bits, entries, reach = list(names), list(names), list(names)
            for row, own in shingle_sets(batch.column(1)):
                sizes[row] = len(own)
                name = set_name(own)
                names[row] = name
                if name not in seen:  # the first of equal sets in this task speaks for them
                    seen.add(name)
                    bits[row] = parity_bits(own)
                    hashes, reach[row] = index_entries(own, levels.value)
                    entries[row] = hashes.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(names, pa.int64()), pa.array(bits, pa.binary()),
                 pa.array(entries, pa.list_(pa.int64())), pa.array(reach, pa.list_(pa.int32()))],
                ["key", "n_shingles", "name", "bits", "entries", "reach"])

    return describe


def _shared_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by entry, those whose entry is not alone. Rows at a batch's edges stay, to be safe."""
    for batch in batches:
        entry = batch.column(0).to_numpy()
        if len(entry):
            next_same = entry[1:] == entry[:-1]
            keep = np.concatenate([[True], next_same]) | np.concatenate([next_same, [True]])
            yield batch.filter(pa.array(keep))


def _close_enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_a, n_b, bits_a, bits_b = (batch.column(i).to_pylist() for i in range(2, 6))
        keep = [_linked(most_in_common(*x), x[0], x[1]) for x in zip(n_a, n_b, bits_a, bits_b)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The name of each text's set and the set itself, as six bytes a shingle."""
    for batch in batches:
        names, shingles = [], []
        for _, own in shingle_sets(batch.column(0)):
            names.append(set_name(own))
            shingles.append(own.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(shingles, pa.binary())],
                                         ["name", "shingles"])


def _unpacked(shingles: bytes) -> np.ndarray:
    wide = np.zeros((len(shingles) // 6, 8), dtype=np.uint8)
    wide[:, 2:] = np.frombuffer(shingles, np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).ravel()


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = _unpacked(x.as_py()), _unpacked(y.as_py())
            both = np.sort(np.concatenate([x, y]))
            keep.append(_linked(int((both[1:] == both[:-1]).sum()), len(x), len(y)))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    return (members.join(roots, F.col("name") == F.col("node"), "left")
            .select("entry", "name", "n", "reach", F.coalesce("root", "name").alias("root")))


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_shingles and component_id, the least key of the group, for every document."""
    with temporary_tables(docs.sparkSession):
        return lasting(_grouped(docs, key, text), "groups")


def _grouped(docs: DataFrame, key: str, text: str) -> DataFrame:
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("body"))
    levels = docs.sparkSession.sparkContext.broadcast(slot_levels(rows.select("body")))
    described = stored(rows.mapInArrow(
        _describe(levels), f"key {kind}, n_shingles long, name long, bits binary, entries array<long>, "
                           "reach array<int>"), "sets")
    sketches = stored(described.filter("bits is not null").groupBy("name").agg(
        F.min("n_shingles").alias("n"), F.min("bits").alias("bits"), F.min("key").alias("speaker")), "sketches")
    members = stored(described.select("name", F.col("n_shingles").cast("int").alias("n"),
                                      F.inline(F.arrays_zip(F.col("entries").alias("entry"), "reach")))
                     .select("entry", "name", "n", "reach")
                     .repartitionByRange("entry", "name").sortWithinPartitions("entry", "name")
                     .mapInArrow(_shared_entries, "entry long, name long, n int, reach int"), "members")
    known: list[DataFrame] = []

    def shingles_of(pairs: DataFrame) -> DataFrame:
        """The sets of all names in ``pairs``; those met before are not read from the texts again."""
        names = pairs.select(F.col("a").alias("name")).unionByName(pairs.select(F.col("b").alias("name"))).distinct()
        for sets in known:
            names = names.join(sets.select("name"), "name", "left_anti")
        speakers = stored(sketches.join(names, "name").select("speaker").distinct(), "speakers")
        known.append(stored(rows.join(speakers, F.col("key") == F.col("speaker"), "left_semi").select("body")
                            .mapInArrow(_packed_sets, "name long, shingles binary"), "shingles"))
        return reduce(DataFrame.unionByName, known)

    def links(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        left = sketches.select(F.col("name").alias("a"), F.col("n").alias("n_a"), F.col("bits").alias("bits_a"))
        right = sketches.select(F.col("name").alias("b"), F.col("n").alias("n_b"), F.col("bits").alias("bits_b"))
        near = (pairs.join(left, "a").join(right, "b")
                .filter(100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b"))
                .select("a", "b", "n_a", "n_b", "bits_a", "bits_b").mapInArrow(_close_enough, "a long, b long"))
        near = stored(near, "candidates")
        sets = shingles_of(near)
        return stored(near.join(sets.select(F.col("name").alias("a"), F.col("shingles").alias("x")), "a")
                      .join(sets.select(F.col("name").alias("b"), F.col("shingles").alias("y")), "b")
                      .select("a", "b", "x", "y").mapInArrow(_verified, "a long, b long"), "links")

    leaders = members.groupBy("entry").agg(F.min("name").alias("leader"))
    found = links(members.join(leaders, "entry").filter("name != leader")
                  .select(F.col("name").alias("a"), F.col("leader").alias("b")))
    roots = component_roots(found)
    for every_pair in (False, True):
        rooted = _with_roots(members, roots)
        split = (rooted.groupBy("entry").agg(F.min("root").alias("r1"), F.max("root").alias("r2"),
                                             F.min_by(F.struct("name", "root"), F.xxhash64("name", "entry")).alias("pick"))
                 .filter("r1 != r2").select("entry", "pick"))
        open_rows = stored(rooted.join(split, "entry"), "open")
        if every_pair:
            other = open_rows.select("entry", *[F.col(c).alias(f"other_{c}") for c in ("name", "root", "n", "reach")])
            in_reach = ((100 + PERCENT) * F.least("reach", "other_reach").cast("long")
                        >= PERCENT * (F.col("n").cast("long") + F.col("other_n")))
            pairs = (open_rows.join(other, "entry").filter("name < other_name and root != other_root").filter(in_reach)
                     .select(F.col("name").alias("a"), F.col("other_name").alias("b")))
        else:
            pairs = open_rows.filter("root != pick.root").select(F.col("name").alias("a"), F.col("pick.name").alias("b"))
        found = links(pairs)
        roots = component_roots(found.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    grouped = (described.join(roots, F.col("name") == F.col("node"), "left")
               .select("key", "n_shingles", F.coalesce("root", "name").alias("root")))
    least = (grouped.filter("root is not null").groupBy(F.col("root").alias("group")).agg(F.min("key").alias("least")))
    return (grouped.join(least, F.col("root") == F.col("group"), "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("least", "key").alias("component_id")))
