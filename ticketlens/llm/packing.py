"""Packing tokenised documents into sequences of one length, without padding.

Documents are cut into whole sequences first; what is left of each is shorter
than a sequence. These rests are combined so that they fill sequences exactly:
for the longest rest, a subset-sum table held as the bits of one integer shows
which sums the other lengths can reach, and backtracking tells how many of
each length to take. Rests that fit no sequence wait for more documents. At the
end of a task, those that still wait fill each sequence as far as whole rests
reach, and one more rest is cut to close the gap. The last sequences are shorter,
each a power of two.

Each task packs its own documents, so nothing is shuffled, and holds at most
``WAITING_TOKENS`` of them. A task that is run again gives the same rows, as
long as its input is read from files. A null text counts as empty; repeated
rows are packed each on its own; an empty table gives an empty result. Other
columns of the input are ignored.
"""

from __future__ import annotations

import base64
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WAITING_TOKENS = 1 << 21
PACK_AT = 1 << 20
# The pattern that splits text before byte-pair merging, for the byte-level vocabularies.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
END_OF_TEXT = "<|endoftext|>"


def byte_tokenizer(rank_file: str) -> Callable[[str], np.ndarray]:
    """The ids of a text under a byte-level vocabulary given as a file of ranks."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: len(ranks)})
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())


def _sums(lengths: list[int], counts: dict[int, int], room: int) -> tuple[int, list[tuple[int, int]]]:
    """The table of sums up to ``room``, and what it was before each length. Bit s says that sum s can be reached."""
    reach, steps, full = 1, [], (1 << (room + 1)) - 1
    for i in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[i]
        steps.append((length, reach))
        left, times = min(counts[length], room // length), 1
        while left:
            take = min(times, left)
            reach |= (reach << (take * length)) & full
            left, times = left - take, times * 2
        if reach >> room & 1:
            break
    return reach, steps


def closest_sum(lengths: list[int], counts: dict[int, int], room: int) -> int:
    """The highest sum of the sorted ``lengths`` that is not above ``room``."""
    return _sums(lengths, counts, room)[0].bit_length() - 1


def fill_exactly(lengths: list[int], counts: dict[int, int], room: int) -> dict[int, int] | None:
    """How many of each of the sorted ``lengths`` add up to exactly ``room``, or None if none do."""
    if not room:
        return {}
    reach, steps = _sums(lengths, counts, room)
    if not reach >> room & 1:
        return None
    taken = {}
    for length, before in reversed(steps):
        n = 0
        while not before >> room & 1:
            room, n = room - length, n + 1
        if n:
            taken[length] = n
    return taken


class _Packer:
    """Rests by length, and the pieces that are ready."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.rests: dict[int, list] = {}
        self.lengths: list[int] = []
        self.waiting = 0
        self.ready: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, start, total, ids in pieces:
            self.ready.append((key, start, len(ids), total, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def add(self, key, ids: np.ndarray) -> None:
        total, whole = len(ids), len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self.emit([(key, start, total, ids[start:start + self.capacity])])
        if whole < total:
            self.wait(key, whole, total, ids[whole:].copy())

    def wait(self, key, start: int, total: int, rest: np.ndarray) -> None:
        if len(rest) not in self.rests:
            insort(self.lengths, len(rest))
            self.rests[len(rest)] = []
        self.rests[len(rest)].append((key, start, total, rest))
        self.waiting += len(rest)

    def take(self, length: int) -> tuple:
        piece = self.rests[length].pop()
        self.waiting -= length
        if not self.rests[length]:
            del self.rests[length]
            self.lengths.remove(length)
        return piece

    def pack(self) -> None:
        """Fill sequences exactly, the longest rests first; the others go on waiting."""
        aside = []
        while self.lengths:
            longest = self.take(self.lengths[-1])
            counts = {length: len(pieces) for length, pieces in self.rests.items()}
            taken = fill_exactly(self.lengths, counts, self.capacity - len(longest[3]))
            if taken is None:
                aside.append(longest)
                continue
            self.emit([longest, *(self.take(length) for length, n in taken.items() for _ in range(n))])
        for rest in aside:
            self.wait(*rest)

    def flush(self) -> None:
        """Empty the packer: whole rests as far as they reach, then a cut one; the last sequences are powers of two."""
        while self.waiting:
            room = min(self.capacity, 1 << (self.waiting.bit_length() - 1))
            counts = {length: len(pieces) for length, pieces in self.rests.items()}
            filled = closest_sum(self.lengths, counts, room)
            taken = fill_exactly(self.lengths, counts, filled)
            sequence = [self.take(length) for length, n in taken.items() for _ in range(n)]
            gap = room - filled
            if gap:  # every rest left is longer, or it would have been taken
                key, start, total, ids = self.take(self.lengths[-1])
                sequence.append((key, start, total, ids[:gap]))
                self.wait(key, start + gap, total, ids[gap:])
            self.emit(sequence)


def pack_documents(docs: DataFrame, tokenizer: Callable[[], Callable[[str], np.ndarray]], key: str = "doc_id",
                   text: str = "text", capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all documents with their place in the packed sequences.

    ``tokenizer`` is called once per task and returns the function that turns
    a text into ids. ``capacity`` must be a power of two. Returns key, start,
    length, doc_tokens, sequence_id, offset and ids, the piece's ids as
    little-endian unsigned 32-bit numbers.
    """
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    kind = docs.schema[key].dataType.simpleString()
    schema = (f"key {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer()
        packer = _Packer(capacity, TaskContext.get().partitionId() << 36)
        end = np.array([end_id], dtype="<u4")

        def ready(key_type: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*packer.ready)) or [[]] * 7
            packer.ready = []
            kinds = [key_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        key_type, grown = pa.int64(), 0
        for batch in batches:
            key_type = batch.schema.field(0).type
            for i in range(batch.num_rows):
                ids = encode(batch.column(1)[i].as_py()).astype("<u4", copy=False)
                before = packer.waiting
                packer.add(batch.column(0)[i].as_py(), np.concatenate([ids, end]))
                grown += packer.waiting - before
                if grown > PACK_AT:
                    packer.pack()
                    grown = 0
                    if packer.waiting > WAITING_TOKENS:
                        packer.flush()
                if len(packer.ready) > 4096:
                    yield ready(key_type)
        packer.pack()
        packer.flush()
        yield ready(key_type)

    return source.mapInArrow(pack, schema).withColumnRenamed("key", key)
