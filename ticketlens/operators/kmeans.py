"""k-means on feature rows: Lloyd iterations as distributed aggregations.

One Lloyd pass is a single scan of the persisted feature rows:

* each task reads its rows as Arrow batches (``mapInArrow``), assigns
  every row to its nearest centre with NumPy and emits only partial sums
  per (fit, cluster): row count, per-feature sums, squared-distance sum and
  the number of rows whose label changed since the previous pass;
* Spark adds the partial sums with a partial/final ``groupBy``, so no
  task and not the driver ever sees more than ``fits x k x features``
  numbers;
* the driver turns sums into new centres and starts the next pass from
  the same persisted frame, so the plan never grows with the iterations.

Several independent fits (the values of k of an elbow curve, the train /
test / all subsets of a split, the restarts of a seeded fit) advance
together: every pass serves all fits still running, so a sweep costs the
scans of its slowest fit rather than the sum over fits.  Within a pass, fits
with as many centres are measured together, and the distances measured for
one fit settle many labels of a fit that has no such company.

Vectors are read in compact form, each different one once with the number
of its rows, and packed by the thousand before the first pass (see ``vectors``).

The JVM-side labelling adds squared differences in feature order.  The
passes rank centres with one matrix product, then re-score near-ties (and
each row's own distance) with that same ordered sum, so both sides give
the same labels; ties go to the lowest cluster index.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.vectors import (Layout, VectorBatch, as_layout, distinct_vectors, input_columns, pack_vectors,
                                          read_batches, read_vectors, squared_distance)
from ticketlens.session import persist

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pseudo positions of the per-cluster statistics in the partial-sum rows.
_COUNT, _SSE, _CHANGED, _MEASURED = -1, -2, -3, -4
_PARTIAL_SCHEMA = "fit int, cluster int, pos int, value double"


@dataclass
class FitSpec:
    """One fit: its start centres and, optionally, the subset of rows it uses."""

    centres: np.ndarray
    subset_value: object = None  # rows with subset column == this value; None = all rows


@dataclass
class KMeansResult:
    """A finished fit.

    ``centres`` are the final centres; ``assign_centres`` the centres that
    produced the last assignment (equal unless the iteration cap was hit,
    after which centres are updated once more).  ``measured`` counts the
    distances between vectors and centres that its labels took.
    """

    centres: np.ndarray
    assign_centres: np.ndarray
    tickets: np.ndarray
    sse: np.ndarray
    iterations: int
    converged: bool
    measured: int = 0

    @property
    def inertia(self) -> float:
        return float(self.sse.sum())

    @property
    def k(self) -> int:
        return int(self.centres.shape[0])


# Rows whose two nearest centres are closer than this share of the distance
# scale are re-scored with the ordered sum.  The matrix-product rounding
# error is about 1e-14 of the scale, so this leaves a wide margin.
_TIE_MARGIN = 1e-9


# Vectors whose distances are measured at a time.
_PART = 2048


def _ranked(x: VectorBatch, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per fit and vector: the nearest centre exactly as the ordered sum ranks it (ties to the lowest), how much nearer
    it is than the next, and its distance (not measured for a single centre).

    ``fits`` has the centres of several fits, as many in each (fits x k x features).
    The matrix-product distances decide every vector whose best two centres are
    clearly apart; the remaining near-ties are re-scored with the ordered sum.
    """
    many, k, width = fits.shape
    labels, best = np.zeros((many, len(x)), dtype=np.int64), np.full((many, len(x)), np.inf)
    if k == 1:
        return labels, best, best
    second = best.copy()
    by_place = x.distances_by_centre(fits.transpose(1, 0, 2).reshape(-1, width)).reshape(k, many, len(x))
    for j, d in enumerate(by_place):
        np.minimum(second, np.maximum(best, d), out=second)
        np.copyto(labels, j, where=d < best)
        np.minimum(best, d, out=best)
    scale = (x.leading ** 2).sum(axis=1) + (fits ** 2).sum(axis=2).max(axis=1)[:, None] + 2.0
    near_tie = second - best <= _TIE_MARGIN * scale
    for f in np.flatnonzero(near_tie.any(axis=1)):
        labels[f, near_tie[f]] = np.argmin(x.pick(near_tie[f]).distances(fits[f]), axis=1)
    best = np.sqrt(best)
    return labels, np.sqrt(second) - best, best


def _nearest(x: VectorBatch, centres: np.ndarray) -> np.ndarray:
    return _ranked(x, centres[None])[0][0]


def _alike(fits: dict) -> list[tuple[object, list, np.ndarray]]:
    """(subset value, fit ids, their centres stacked) of the fits that share a subset and a number of centres."""
    groups: dict = {}
    for fit, (value, centres) in fits.items():
        groups.setdefault((value, len(centres)), []).append(fit)
    return [(value, ids, np.stack([fits[f][1] for f in ids])) for (value, _), ids in groups.items()]


def _rounding(*centres: np.ndarray) -> float:
    """A length below which rounding could decide which of two centres is nearer."""
    return 1e-6 * np.sqrt(1.0 + sum((c ** 2).sum(axis=1).max() for c in centres))


def _settled(anchors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per anchor: its nearest centre, and the distance within which every vector has that same nearest centre.

    With the anchor's nearest centre at distance g and the next at h, a vector at
    distance r from the anchor is at most r + g from the one and at least h - r from
    all others, by the triangle inequality. So r < (h - g) / 2 settles its label.
    """
    gaps = np.sqrt(np.stack([((anchors - c) ** 2).sum(axis=1) for c in centres], axis=1))
    if len(centres) == 1:
        return np.zeros(len(anchors), dtype=np.int64), np.full(len(anchors), np.inf)
    two = np.partition(gaps, 1, axis=1)
    return gaps.argmin(axis=1), (two[:, 1] - two[:, 0]) / 2 - _rounding(anchors, centres)


def _lloyd_partials(plan, width: int, features_col: str | Layout, subset_col: str | None):
    """Build the per-partition function of one pass.

    ``plan`` maps fit id -> (subset value or None, label centres,
    previous label centres or None, distance centres or None).  Fits with the same subset and number
    of centres are measured together.  For a fit that has no such company, the centres of the largest fit of its subset
    are anchors: only vectors that ``_settled`` leaves open are measured.  A previous label is measured
    only where the centres have moved by enough to change it.
    """
    groups: dict = {}
    alike = _alike({fit: (value, centres) for fit, (value, centres, *_) in plan.items()})
    for value, ids, stack in sorted(alike, key=lambda group: -group[2].shape[1]):
        of_subset = groups.setdefault(value, [])
        of_subset.append((ids, stack, _settled(of_subset[0][1][0], stack[0]) if of_subset and len(ids) == 1 else None))

    def run(batches):
        acc = {}
        for x_all, batch in read_batches(batches, features_col, width):
            for value, of_subset in groups.items():
                for x, (ids, stack, settled) in product(_subset(x_all, batch, subset_col, value).parts(_PART), of_subset):
                    k = stack.shape[1]
                    if settled is None:
                        (labels, lead, distance), measured = _ranked(x, stack), len(x) * k
                    else:
                        nearest, limit = settled
                        labels, lead = nearest[anchor][None], 2 * (limit[anchor] - reach)[None]
                        unsettled = np.flatnonzero(lead[0] <= 0)
                        labels[:, unsettled], lead[:, unsettled], _ = _ranked(x.pick(unsettled), stack)
                        measured = len(unsettled) * k
                    if stack is of_subset[0][1]:
                        anchor, reach = labels[0], distance[0]
                    totals = x.sums_of_fits(labels, k)
                    for f, fit in enumerate(ids):
                        _, centres, before, measured_from = plan[fit]
                        found = acc.setdefault(fit, [np.zeros(k), np.zeros((k, width)), np.zeros(k), np.zeros(k), np.zeros(k)])
                        found[0] += totals[f, :, -1]
                        found[1] += totals[f, :, :-1]
                        found[4][0] += measured
                        if measured_from is not None:
                            squares = x.distance_to(measured_from, labels[f]) * x.weight
                            found[2] += np.bincount(labels[f], weights=squares, minlength=k)
                        if before is not None and not np.array_equal(before, centres):
                            moved = np.sqrt(((centres - before) ** 2).sum(axis=1).max())
                            unsure = np.flatnonzero(lead[f] <= 2 * (moved + _rounding(centres, before)))
                            other = _nearest(x.pick(unsure), before) != labels[f, unsure]
                            found[3] += np.bincount(labels[f, unsure], other * x.weight[unsure], k)
                            found[4][0] += len(unsure) * k
        fits, clusters, poss, values = [], [], [], []
        for fit, (counts, sums, *others) in acc.items():
            k = counts.shape[0]
            for c in range(k):
                fits.extend([fit] * (width + 4))
                clusters.extend([c] * (width + 4))
                poss.extend(list(range(width)) + [_COUNT, _SSE, _CHANGED, _MEASURED])
                values.extend(list(sums[c]) + [counts[c], *[o[c] for o in others]])
        if fits:
            yield pa.RecordBatch.from_arrays(
                [pa.array(fits, pa.int32()), pa.array(clusters, pa.int32()),
                 pa.array(poss, pa.int32()), pa.array(values, pa.float64())],
                names=["fit", "cluster", "pos", "value"])

    return run


def lloyd_pass(base: DataFrame, plan: dict, width: int, features_col: str | Layout = "features",
               subset_col: str | None = None) -> dict:
    """Run one pass; return fit -> (counts k, sums k x width, sse k, changed k, measured distances k)."""
    cols = input_columns(features_col) + ([subset_col] if subset_col else [])
    partial = base.select(*cols).mapInArrow(_lloyd_partials(plan, width, features_col, subset_col),
                                            _PARTIAL_SCHEMA)
    totals = partial.groupBy("fit", "cluster", "pos").agg(F.sum("value").alias("value")).collect()
    out = {}
    for fit, (_, c_label, _, _) in plan.items():
        k = c_label.shape[0]
        out[fit] = [np.zeros(k), np.zeros((k, width)), np.zeros(k), np.zeros(k), np.zeros(k)]
    for r in totals:
        o = out[r["fit"]]
        if r["pos"] == _COUNT:
            o[0][r["cluster"]] = r["value"]
        elif r["pos"] == _SSE:
            o[2][r["cluster"]] = r["value"]
        elif r["pos"] == _CHANGED:
            o[3][r["cluster"]] = r["value"]
        elif r["pos"] == _MEASURED:
            o[4][r["cluster"]] = r["value"]
        else:
            o[1][r["cluster"], r["pos"]] = r["value"]
    return out


def _update(centres: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Means of the assigned rows; a centre without rows stays where it is."""
    new = centres.copy()
    nz = counts > 0
    new[nz] = sums[nz] / counts[nz][:, None]
    return new


def lloyd(base: DataFrame, fits: dict, width: int, max_iter: int = 300,
          features_col: str | Layout = "features", subset_col: str | None = None, stop: str = "labels") -> dict:
    """Run Lloyd iterations for several fits at once.

    Each fit assigns every row to its nearest centre (ties to the lowest
    index) and moves each centre to the mean of its rows (a centre without
    rows stays).  With ``stop="labels"`` a fit stops, from the second
    assignment on, when no label changed - the exact rule, which costs a
    second distance computation per row.  With ``stop="centres"`` it stops
    when the cluster sizes repeat and the centres stop moving (within
    1e-12), which is the same fixed point found without tracking labels;
    the rows' distances to their centres are then added up once, at the end.
    After ``max_iter`` assignments the centres are updated once more.
    """
    packed, layout = base, as_layout(features_col)
    if not layout.packed:
        packed, layout = pack_vectors(base, layout, width, subset_col)
        packed = persist(packed)
    try:
        return _lloyd(packed, fits, width, max_iter, layout, subset_col, stop == "labels")
    finally:
        if packed is not base:
            packed.unpersist()


def _lloyd(base: DataFrame, fits: dict, width: int, max_iter: int, features_col: Layout, subset_col: str | None,
           exact: bool) -> dict:
    state = {f: {"c": np.asarray(s.centres, dtype=np.float64), "prev": None, "counts": None,
                 "value": s.subset_value, "measured": 0} for f, s in fits.items()}
    done: dict = {}
    assignment = 0
    while state:
        assignment += 1
        plan = {f: (st["value"], st["c"], st["prev"] if exact else None, st["c"] if exact else None)
                for f, st in state.items()}
        stats = lloyd_pass(base, plan, width, features_col, subset_col)
        for f in list(state):
            st = state[f]
            counts, sums, sse, changed, measured = stats[f]
            st["measured"] += int(measured.sum())
            new = _update(st["c"], counts, sums)
            if exact and assignment >= 2 and changed.sum() == 0:
                done[f] = KMeansResult(st["c"], st["c"], counts.astype(np.int64), sse, assignment, True, st["measured"])
                del state[f]
                continue
            if (not exact and st["counts"] is not None and np.array_equal(counts, st["counts"])
                    and np.allclose(new, st["c"], rtol=1e-12, atol=1e-12)):
                done[f] = KMeansResult(new, new, counts.astype(np.int64), None, assignment, True, st["measured"])
                del state[f]
                continue
            if assignment >= max_iter:
                done[f] = KMeansResult(new, st["c"], counts.astype(np.int64), None, assignment, False,
                                       st["measured"])
                del state[f]
                continue
            st["prev"], st["c"], st["counts"] = st["c"], new, counts
        if assignment >= max_iter:
            break
    unmeasured = {f: r for f, r in done.items() if r.sse is None}
    if unmeasured:
        plan = {f: (fits[f].subset_value, r.assign_centres, None, r.centres) for f, r in unmeasured.items()}
        stats = lloyd_pass(base, plan, width, features_col, subset_col)
        for f, r in unmeasured.items():
            r.sse = stats[f][2]
    return done


def silhouette_sums(base: DataFrame, fits: dict, width: int, features_col="features") -> DataFrame:
    """fit, cluster, tickets and total: the summed silhouettes (squared Euclidean) of each cluster of each fit.

    ``fits`` maps whole numbers to finished fits. The mean squared distance
    from a row to a cluster is its squared distance to the centre plus the
    cluster's own mean squared distance, so no pair of rows is compared. A row
    alone in its cluster has silhouette 0. Each task emits one row per cluster.
    """
    def sums(batches):
        totals = {f: np.zeros((fit.k, 2)) for f, fit in fits.items()}
        for x, _ in read_batches(batches, features_col, width):
            rows = np.arange(len(x))
            for f, fit in fits.items():
                labels = _nearest(x, fit.assign_centres)
                size = np.where(fit.tickets > 0, fit.tickets, np.nan)
                mean = x.distances(fit.centres) + fit.sse / size
                own = mean[rows, labels] * fit.tickets[labels] / np.maximum(fit.tickets[labels] - 1, 1)
                mean[rows, labels] = np.inf
                other = np.where(np.isnan(mean), np.inf, mean).min(1)
                most = np.maximum(own, other)
                real = (fit.tickets[labels] > 1) & np.isfinite(most) & (most > 0)
                value = np.where(real, other - own, 0.0) / np.where(real, most, 1.0)
                totals[f] += np.column_stack([np.bincount(labels, x.weight, minlength=fit.k),
                                              np.bincount(labels, value * x.weight, minlength=fit.k)])
        found = [(f, j, int(n), total) for f, t in totals.items() for j, (n, total) in enumerate(t) if n]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(list(zip(*found)) or [[]] * 4,
                                            [pa.int32(), pa.int32(), pa.int64(), pa.float64()])],
            ["fit", "cluster", "tickets", "total"])

    parts = base.select(*input_columns(features_col)).mapInArrow(sums, "fit int, cluster int, tickets long, total double")
    return parts.groupBy("fit", "cluster").agg(F.sum("tickets").alias("tickets"), F.sum("total").alias("total"))


def first_distinct_rows(base: DataFrame, order_cols, count: int, features_col: str | Layout = "features") -> np.ndarray:
    """The first ``count`` pairwise distinct feature vectors in ``order_cols`` order.

    Every vector is represented by its first row, so only ``count`` rows
    reach the driver, however many rows are equal.
    """
    vectors, layout = distinct_vectors(base, features_col, order_cols)
    rows = vectors.orderBy("first").limit(count).select(*layout.columns).toArrow()
    if rows.num_rows < count:
        raise ValueError(f"only {rows.num_rows} distinct feature vectors; cannot start {count} clusters")
    batch = rows.combine_chunks().to_batches()[0]
    width = layout.block + sum(len(column[0]) if pa.types.is_list(column.type) else 1
                               for column in map(batch.column, layout.leading))
    return read_vectors(batch, layout, width).full()


# ---------------------------------------------------------------------------
# JVM-side scoring against fixed centres.

def _argmin(cols: list[str]) -> Column:
    """Index of the smallest column value, ties to the lowest index."""
    if len(cols) == 1:
        return F.lit(0)
    m = F.least(*[F.col(c) for c in cols])
    label = F.lit(len(cols) - 1)
    for j in range(len(cols) - 2, -1, -1):
        label = F.when(F.col(cols[j]) == m, F.lit(j)).otherwise(label)
    return label


def assign(df: DataFrame, assign_centres, centres=None, features_col: str | Layout = "features",
           label_col: str = "predict_cluster_kmeans", distance_col: str = "distance",
           squared_col: str | None = None) -> DataFrame:
    """Add the nearest-centre label and the Euclidean distance to that cluster's final centre.

    Each squared distance is computed once into its own column, so the
    label and distance expressions stay small.
    """
    centres = assign_centres if centres is None else centres
    k = len(assign_centres)
    d_cols = [f"_kd{j}" for j in range(k)]
    out = df.select("*", *[squared_distance(features_col, c).alias(n) for n, c in zip(d_cols, assign_centres)])
    out = out.withColumn(label_col, _argmin(d_cols).cast("int"))
    same = np.array_equal(np.asarray(centres), np.asarray(assign_centres))
    f_cols = d_cols
    if not same:
        f_cols = [f"_kf{j}" for j in range(k)]
        out = out.select("*", *[squared_distance(features_col, c).alias(n) for n, c in zip(f_cols, centres)])
    sq = F.col(f_cols[-1])
    for j in range(k - 2, -1, -1):
        sq = F.when(F.col(label_col) == j, F.col(f_cols[j])).otherwise(sq)
    out = out.withColumn(distance_col, F.sqrt(sq))
    if squared_col:
        out = out.withColumn(squared_col, sq)
    return out.drop(*set(d_cols + f_cols))


def renumber_order(centres: np.ndarray) -> list[int]:
    """new label of each old label: rank of its centre in ascending lexicographic order, ties by old label."""
    order = sorted(range(len(centres)), key=lambda j: (tuple(centres[j]), j))
    new = [0] * len(centres)
    for rank, j in enumerate(order):
        new[j] = rank
    return new


def renumbered(result: KMeansResult) -> KMeansResult:
    """The same fit with clusters numbered by ascending centre."""
    new = renumber_order(result.centres)
    inv = np.argsort(new)
    return KMeansResult(result.centres[inv], result.assign_centres[inv], result.tickets[inv],
                        result.sse[inv], result.iterations, result.converged, result.measured)


def closed_form_inertia(base: DataFrame, width: int, features_col: str | Layout = "features") -> float:
    """k = 1 inertia: sum over positions of n times the population variance."""
    aggs = [F.var_pop(F.element_at(features_col, j + 1)) for j in range(width)]
    row = base.agg(F.count(F.lit(1)).alias("n"), *aggs).collect()[0]
    n = row[0]
    return float(sum(n * (v or 0.0) for v in row[1:]))


# ---------------------------------------------------------------------------
# Seeded fits: k-means|| seeding (Bahmani et al., 2012), many restarts at once.

def _subset_mask(batch: pa.RecordBatch, subset_col, value) -> np.ndarray:
    """Rows of the batch whose subset column equals ``value`` (Arrow compute, no Python objects)."""
    import pyarrow.compute as pc

    col = batch.column(batch.schema.get_field_index(subset_col))
    return pc.fill_null(pc.equal(col, pa.scalar(value, col.type)), False).to_numpy(zero_copy_only=False)


def _subset(x: VectorBatch, batch: pa.RecordBatch, subset_col, value) -> VectorBatch:
    """The vectors of ``batch`` in the subset; packed vectors are all in it or none."""
    return x if value is None else x.pick(np.broadcast_to(_subset_mask(batch, subset_col, value), len(x)))


def _stack_by_subset(cands):
    """subset value -> (stacked candidates, [(restart, lo, hi)])."""
    groups: dict = {}
    for r, (value, c) in cands.items():
        groups.setdefault(value, []).append((r, c))
    out = {}
    for value, items in groups.items():
        spans, pos = [], 0
        for r, c in items:
            spans.append((r, pos, pos + c.shape[0]))
            pos += c.shape[0]
        out[value] = (np.vstack([c for _, c in items]), spans)
    return out


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _vector_hash(x: VectorBatch) -> np.ndarray:
    h = _mix(x.hot.astype(np.uint64))
    for j in range(x.leading.shape[1]):
        h = _mix(h * np.uint64(3) + np.ascontiguousarray(x.leading[:, j] + 0.0).view(np.uint64))
    return h


def _draw(cands, take: dict, width: int, features_col: str | Layout, subset_col, stream: int):
    """Per partition: the vectors that each restart may draw, with the key that decides.

    A vector's key is an exponential variable over its rows times their squared
    distance to the restart's candidates; the least keys of all partitions are a
    draw without replacement in proportion to that product. The variable comes from a
    hash of the vector, so the draw is the same however rows are dealt to tasks.
    """
    stacked = _stack_by_subset(cands)

    def run(batches):
        drawn = {r: (np.zeros(0), np.zeros((0, width))) for r in cands}
        for x_all, batch in read_batches(batches, features_col, width):
            for value, (c_all, spans) in stacked.items():
                x = _subset(x_all, batch, subset_col, value)
                if not len(x):
                    continue
                hashes, nearest = _vector_hash(x), np.ones((len(spans), len(x)))
                for at in range(0, len(x) if len(c_all) else 0, _PART):
                    d_all = x.pick(slice(at, at + _PART)).distances_by_centre(c_all)
                    for i, (_, lo, hi) in enumerate(spans):
                        if hi > lo:
                            nearest[i, at:at + _PART] = d_all[lo:hi].min(axis=0)
                for (r, _, _), d in zip(spans, nearest):
                    bits = _mix(hashes ^ _mix(np.array([stream * 1_000_003 + r], dtype=np.uint64)))
                    chance = ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53
                    far = np.flatnonzero(d > 1e-9)
                    keys = -np.log(chance[far]) / (d[far] * x.weight[far])
                    least = np.argsort(keys, kind="stable")[:take[r]]
                    keys = np.concatenate([drawn[r][0], keys[least]])
                    rows = np.concatenate([drawn[r][1], x.pick(far[least]).full()])
                    least = np.argsort(keys, kind="stable")[:take[r]]
                    drawn[r] = keys[least], rows[least]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r for r, (keys, _) in drawn.items() for _ in keys], pa.int32()),
             pa.array([k for keys, _ in drawn.values() for k in keys.tolist()], pa.float64()),
             pa.array([x for _, rows in drawn.values() for x in rows.tolist()], pa.list_(pa.float64()))],
            names=["restart", "key", "x"])

    return run


def _candidate_weights(cands, width: int, features_col: str | Layout, subset_col):
    """Per partition: rows nearest each candidate, per restart (long form)."""
    groups = _alike(cands)

    def run(batches):
        weights = {r: np.zeros(c.shape[0]) for r, (_, c) in cands.items()}
        for x_all, batch in read_batches(batches, features_col, width):
            for value, ids, stack in groups:
                for x in _subset(x_all, batch, subset_col, value).parts(_PART):
                    for r, labels in zip(ids, _ranked(x, stack)[0]):
                        weights[r] += np.bincount(labels, x.weight, stack.shape[1])
        rs, idx, vals = [], [], []
        for r, w in weights.items():
            rs.extend([r] * len(w))
            idx.extend(range(len(w)))
            vals.extend(w.tolist())
        yield pa.RecordBatch.from_arrays([pa.array(rs, pa.int32()), pa.array(idx, pa.int32()),
                                          pa.array(vals, pa.float64())], names=["restart", "idx", "value"])

    return run


def _gaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)


def _local_kmeans_pp(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator,
                     iters: int = 30) -> np.ndarray:
    """Weighted k-means++ then weighted Lloyd on the small candidate set."""
    n = points.shape[0]
    w0 = weights / weights.sum()
    centres = [points[rng.choice(n, p=w0)]]
    d = _gaps(points, np.asarray(centres)).min(axis=1)
    while len(centres) < k:
        w = weights * d
        if w.sum() <= 0:
            break
        nxt = rng.choice(n, p=w / w.sum())
        centres.append(points[nxt])
        d = np.minimum(d, _gaps(points, points[nxt][None, :])[:, 0])
    c = np.asarray(centres)
    for _ in range(iters):
        lab = np.argmin(_gaps(points, c), axis=1)
        new = c.copy()
        for j in range(c.shape[0]):
            m = lab == j
            if weights[m].sum() > 0:
                new[j] = (points[m] * weights[m][:, None]).sum(axis=0) / weights[m].sum()
        if np.array_equal(new, c):
            break
        c = new
    return c


def seeded_starts(base: DataFrame, specs: dict, width: int, n_init: int = 10, seed: int = 0, rounds: int = 2,
                  features_col: str | Layout = "features", subset_col: str | None = None) -> dict:
    """k-means|| starts for many fits at once.

    ``specs`` maps a fit key to (k, subset value or None).  Each of the
    ``n_init`` restarts of each fit starts from one random row of its
    subset; each round then scans the rows once for all restarts and draws 2k
    of them per restart, in proportion to their squared distance to the
    restart's candidates.  The candidates, weighted by the rows nearest to
    them, are reduced to k centres with weighted k-means++ on the driver,
    which never holds more than O(k x rounds) rows per restart.  The same seed
    gives the same starts however the rows are partitioned.  ``base`` must hold
    each vector once (see ``distinct_vectors``).  Returns (key, restart) ->
    (k, subset value, centres).
    """
    restarts = {}
    for key, (k, value) in specs.items():
        for r in range(n_init):
            restarts[len(restarts)] = (key, r, k, value)
    cands = {rid: (value, np.zeros((0, width))) for rid, (_, _, _, value) in restarts.items()}
    cols = input_columns(features_col) + ([subset_col] if subset_col else [])
    by_key = Window.partitionBy("restart").orderBy("key", "x")
    for rnd in range(rounds + 1):
        take = {rid: 2 * k if rnd else 1 for rid, (_, _, k, _) in restarts.items()}
        rows = (base.select(*cols).mapInArrow(_draw(cands, take, width, features_col, subset_col, seed * 7919 + rnd),
                                              "restart int, key double, x array<double>")
                .withColumn("place", F.row_number().over(by_key)).filter(F.col("place") <= max(take.values()))
                .orderBy("restart", "place").collect())
        drawn: dict = {}
        for row in rows:
            if row["place"] <= take[row["restart"]]:
                drawn.setdefault(row["restart"], []).append(row["x"])
        if not rnd and len(drawn) < len(restarts):
            raise ValueError("no rows to cluster")
        for rid, found in drawn.items():
            cands[rid] = (cands[rid][0], np.vstack([cands[rid][1], np.asarray(found, dtype=np.float64)]))
    wrows = (base.select(*cols).mapInArrow(_candidate_weights(cands, width, features_col, subset_col),
                                           "restart int, idx int, value double")
             .groupBy("restart", "idx").agg(F.sum("value").alias("value")).collect())
    weights = {rid: np.zeros(c.shape[0]) for rid, (_, c) in cands.items()}
    for row in wrows:
        weights[row["restart"]][row["idx"]] = row["value"]
    starts = {}
    for rid, (key, r, k, value) in restarts.items():
        pts = cands[rid][1]
        starts[(key, r)] = (k, value, _local_kmeans_pp(pts, weights[rid] + 1e-12, k,
                                                        np.random.default_rng([seed, rid])))
    return starts


def fit_best_of_many(base: DataFrame, specs: dict, width: int, n_init: int = 10, seed: int = 0,
                     max_iter: int = 300, features_col: str | Layout = "features",
                     subset_col: str | None = None) -> dict:
    """Best of ``n_init`` seeded fits by inertia for every fit key, run to a fixed point, renumbered.

    All restarts of all keys are seeded together and iterate together, so
    the whole sweep costs about ``rounds + 2`` seeding scans plus the Lloyd
    scans of its slowest restart.  Equal rows are read once.  A fit in which
    a cluster ended without rows is taken only if no other restart has one with rows in all.
    """
    vectors = base
    if not (isinstance(features_col, Layout) and features_col.weight):
        vectors, features_col = distinct_vectors(base, features_col, subset=subset_col)
    vectors, features_col = pack_vectors(vectors, features_col, width, subset_col)
    vectors = persist(vectors)
    starts = seeded_starts(vectors, specs, width, n_init, seed, features_col=features_col, subset_col=subset_col)
    ids = {}
    fits = {}
    for (key, r), (k, value, centres) in starts.items():
        if centres.shape[0] < k:
            continue
        fid = len(ids)
        ids[fid] = key
        fits[fid] = FitSpec(centres, value)
    results = lloyd(vectors, fits, width, max_iter, features_col, subset_col, stop="centres")
    vectors.unpersist()

    def rank(fit: KMeansResult) -> tuple:
        return bool((fit.tickets == 0).any()), fit.inertia, fit.iterations

    best: dict = {}
    for fid, res in results.items():
        key = ids[fid]
        if key not in best or rank(res) < rank(best[key]):
            best[key] = res
    missing = set(specs) - set(best)
    if missing:
        raise ValueError(f"too few distinct rows to seed fits {sorted(missing)}")
    return {key: renumbered(res) for key, res in best.items()}


def fit_best_of(base: DataFrame, k: int, width: int, n_init: int = 10, seed: int = 0,
                max_iter: int = 300, features_col: str | Layout = "features") -> KMeansResult:
    """Best of ``n_init`` seeded k-means fits on all rows."""
    return fit_best_of_many(base, {k: (k, None)}, width, n_init, seed, max_iter, features_col)[k]
