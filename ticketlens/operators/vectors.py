"""Feature vectors in compact form: leading values, the place of a single 1 behind them, and a weight.

One-hot flags are never stored. A row carries the position of its flag, so its
size does not depend on how many flags there are, and sums and distances over
the flags are look-ups by that position. Fits read each different vector once,
with the number of rows that have it (``distinct_vectors``), and fits with many
passes read them in packed form (``pack_vectors``).
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many leading values a distance is written out as plain arithmetic, which whole-stage
# code generation compiles; longer vectors use a fold.
_INLINE_TERMS = 256


PACKED = ("leading", "hot", "weight")


@dataclass(frozen=True)
class Layout:
    """Which columns make up a feature vector.

    ``leading`` names number columns or arrays of numbers, in order. ``hot`` is
    an int column with the position of the single 1 in a block of ``block``
    flags behind them (null or negative: no 1). ``weight`` says how many rows a
    vector stands for (1 if left out). In a ``packed`` table each row holds many vectors.
    """

    leading: tuple[str, ...]
    hot: str | None = None
    block: int = 0
    weight: str | None = None
    packed: bool = False

    @property
    def columns(self) -> list[str]:
        if self.packed:
            return list(PACKED)
        return [*self.leading, *([self.hot] if self.hot else []), *([self.weight] if self.weight else [])]


def as_layout(features: str | Layout) -> Layout:
    return features if isinstance(features, Layout) else Layout((features,))


def input_columns(features: str | Layout) -> list[str]:
    return as_layout(features).columns


def distinct_vectors(rows: DataFrame, features: str | Layout, order: list[str] = (),
                     subset: str | None = None) -> tuple[DataFrame, Layout]:
    """Each different vector once (per value of ``subset``), and the layout that reads it.

    The column ``rows`` counts the rows with the vector; ``first`` is the least
    value of the ``order`` columns among them.
    """
    layout = as_layout(features)
    keys = [*layout.leading, *([layout.hot] if layout.hot else []), *([subset] if subset else [])]
    count = F.sum(layout.weight) if layout.weight else F.count(F.lit(1))
    firsts = [F.min(F.struct(*order)).alias("first")] if order else []
    return (rows.groupBy(*keys).agg(count.cast("bigint").alias("rows"), *firsts), replace(layout, weight="rows"))


def _packed(values: np.ndarray) -> bytes:
    """The values in NumPy's file format, whole numbers in as few bytes as hold them all."""
    with np.errstate(invalid="ignore"):
        small = next((v for v in map(values.astype, (np.int16, np.int32)) if np.array_equal(v, values)), values)
    out = io.BytesIO()
    np.save(out, small, allow_pickle=False)
    return out.getvalue()


def pack_vectors(vectors: DataFrame, features: str | Layout, width: int,
                 subset: str | None = None) -> tuple[DataFrame, Layout]:
    """The vectors with a few thousand to a row, ordered by flag, and the layout that reads them.

    A pass over packed vectors costs little besides its arithmetic. All vectors of a row
    have the same value of ``subset``.
    """
    layout = as_layout(features)

    def run(batches):
        for batch in batches:
            x = read_vectors(batch, layout, width)
            values = batch.column(batch.schema.get_field_index(subset)) if subset else pa.nulls(len(x), pa.int8())
            codes = values.dictionary_encode(null_encoding="encode")
            place = codes.indices.to_numpy(zero_copy_only=False)
            for code, value in enumerate(codes.dictionary):
                rows = np.flatnonzero(place == code)
                part = x.pick(rows[np.argsort(x.hot[rows], kind="stable")])
                columns = [pa.array([_packed(getattr(part, name))], pa.binary()) for name in PACKED]
                yield pa.RecordBatch.from_arrays(columns + ([pa.array([value.as_py()], values.type)] if subset else []),
                                                 names=[*PACKED, *([subset] if subset else [])])

    fields = [T.StructField(name, T.BinaryType()) for name in PACKED] + ([vectors.schema[subset]] if subset else [])
    rows = vectors.select(*layout.columns, *([subset] if subset else [])).mapInArrow(run, T.StructType(fields))
    return rows, replace(layout, packed=True)


@dataclass
class VectorBatch:
    """``leading`` (rows x values), ``hot`` (-1: none) and ``weight`` of the vectors of an Arrow batch."""

    leading: np.ndarray
    hot: np.ndarray
    weight: np.ndarray
    block: int

    def __len__(self) -> int:
        return len(self.weight)

    def pick(self, rows: np.ndarray | slice) -> VectorBatch:
        return VectorBatch(self.leading[rows], self.hot[rows], self.weight[rows], self.block)

    def full(self) -> np.ndarray:
        """The vectors with their flags written out."""
        x = np.zeros((len(self), self.leading.shape[1] + self.block))
        x[:, :self.leading.shape[1]] = self.leading
        flagged = np.flatnonzero(self.hot >= 0)
        x[flagged, self.leading.shape[1] + self.hot[flagged]] = 1.0
        return x

    def distances(self, centres: np.ndarray) -> np.ndarray:
        """Squared distances, the leading values added in order and then the flags (as the SQL form does)."""
        d = np.zeros((len(self), len(centres)))
        for j in range(self.leading.shape[1]):
            gap = self.leading[:, j:j + 1] - centres[None, :, j]
            d += gap * gap
        return d + flag_distances(centres, self.block)[self.hot] if self.block else d

    def parts(self, size: int) -> Iterator[VectorBatch]:
        """The vectors in pieces small enough for the processor's cache."""
        return (self.pick(slice(at, at + size)) for at in range(0, len(self), size))

    def distances_by_centre(self, centres: np.ndarray) -> np.ndarray:
        """A row of squared distances for each centre, through one matrix product (rounding differs from ``distances``)."""
        own = centres[:, :self.leading.shape[1]]
        d = (-2.0 * own) @ self.leading.T
        d += (self.leading ** 2).sum(axis=1)
        d += (own ** 2).sum(axis=1)[:, None]
        np.maximum(d, 0.0, out=d)
        if self.block:
            d += np.take(flag_distances(centres, self.block).T, self.hot, axis=1, mode="wrap")
        return d

    def distance_to(self, centres: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to its own centre, added like ``distances``."""
        d = np.zeros(len(self))
        for j in range(self.leading.shape[1]):
            gap = self.leading[:, j] - centres[labels, j]
            d += gap * gap
        return d + flag_distances(centres, self.block)[self.hot, labels] if self.block else d

    def sums_of_fits(self, labels: np.ndarray, k: int) -> np.ndarray:
        """Per fit (a row of ``labels``) and label: the sum of its rows, flags written out, then their number."""
        many, block = len(labels), self.block
        values = np.column_stack([self.leading, np.ones(len(self))]) * self.weight[:, None]
        member = (labels[:, None] == np.arange(k)[:, None]).astype(np.float64)
        own = (member.reshape(many * k, len(self)) @ values).reshape(many, k, -1)
        # The last place is for vectors without a flag.
        places = (np.arange(many)[:, None] * k + labels) * (block + 1) + self.hot % (block + 1)
        flags = np.bincount(places.ravel(), np.tile(self.weight, many), many * k * (block + 1))
        return np.concatenate([own[:, :, :-1], flags.reshape(many, k, block + 1)[:, :, :block], own[:, :, -1:]], axis=2)


def flag_distances(centres: np.ndarray, block: int) -> np.ndarray:
    """Squared distance from each flag position to the flags of each centre; the last row is for no flag."""
    flags = np.asarray(centres, dtype=np.float64)[:, np.shape(centres)[1] - block:]
    none = (flags ** 2).sum(axis=1)
    return np.vstack([np.maximum(none + (1.0 - 2.0 * flags.T), 0.0), none])


def read_vectors(batch: pa.RecordBatch, features: str | Layout, width: int) -> VectorBatch:
    """The vectors of a batch; fails if they have another width."""
    layout, n = as_layout(features), batch.num_rows

    def column(name: str) -> pa.Array:
        return batch.column(batch.schema.get_field_index(name))

    parts = []
    for name in layout.leading:
        values = column(name)
        if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
            values = values.flatten()
        parts.append(values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(n, -1)
                     if n else np.zeros((0, 0)))
    leading = np.concatenate(parts, axis=1) if n else np.zeros((0, width - layout.block))
    if leading.shape[1] != width - layout.block:
        raise ValueError(f"feature vectors must all have length {width}")
    hot = (column(layout.hot).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64) if layout.hot
           else np.full(n, -1))
    weight = column(layout.weight).to_numpy(zero_copy_only=False).astype(np.float64) if layout.weight else np.ones(n)
    return VectorBatch(leading, hot, weight, layout.block)


def read_batches(batches: Iterable[pa.RecordBatch], features: str | Layout,
                 width: int) -> Iterator[tuple[VectorBatch, pa.RecordBatch]]:
    """The vectors of each batch that has any, with that batch; of packed vectors, those of each row with that row."""
    layout = as_layout(features)
    for batch in batches:
        if not layout.packed:
            if batch.num_rows:
                yield read_vectors(batch, layout, width), batch
            continue
        for i in range(batch.num_rows):
            leading, hot, weight = [
                np.load(io.BytesIO(batch.column(batch.schema.get_field_index(name))[i].as_py()), allow_pickle=False)
                for name in PACKED]
            yield (VectorBatch(leading.astype(np.float64), hot.astype(np.int64), weight.astype(np.float64), layout.block),
                   batch.slice(i, 1))


def squared_distance(features: str | Layout, centre) -> Column:
    """The same distance as ``VectorBatch.distances`` in SQL functions, added in the same order."""
    layout = as_layout(features)
    n = len(centre) - layout.block
    # An array comes first, or an array alone; single numbers follow.
    single = [F.col(name).cast("double") for name in layout.leading[1:]]
    total = F.lit(0.0)
    if n <= _INLINE_TERMS:
        values = [F.element_at(layout.leading[0], j + 1).cast("double") for j in range(n - len(single))]
        for value, own in zip([*values, *single], centre):
            gap = value - F.lit(float(own))
            total = total + gap * gap
    else:
        values = F.concat(F.transform(layout.leading[0], lambda v: v.cast("double")), F.array(*single).cast("array<double>"))
        own = F.array(*[F.lit(float(v)) for v in centre[:n]])
        total = F.aggregate(F.zip_with(values, own, lambda a, b: (a - b) * (a - b)), total, lambda acc, v: acc + v)
    if layout.block:
        flags = flag_distances(np.asarray([centre]), layout.block)[:, 0].tolist()
        table = F.array(*[F.lit(v) for v in flags])
        total = total + F.element_at(table, F.when(F.col(layout.hot) >= 0, F.col(layout.hot) + 1).otherwise(-1))
    return total
