"""Exact top-k search by inner product with a KD-tree per shard.

Median splits learnt on a sample of vectors divide space into regions, and every vector goes
to its region. Regions of more than ``SHARD_ROWS`` vectors, such as many copies of one, are
dealt into several shards by key. Each shard is split at the median of its widest component,
again and again, into leaves with tight bounding boxes.

A box gives an upper bound for the product of a query with any vector inside. A query first
searches one shard of the region with the highest bound. The k-th score found there is passed
on: the query then goes only to shards of regions whose bound reaches it, and within a shard
visits the leaves in the order of their bounds and stops where these fall below its k-th best
score. A task reads a shard once, builds its tree and streams the queries past it, so vectors
are shuffled at most twice, however many queries there are.

Components are scaled and rounded down to whole numbers, and products are exact
while they stay below 2**53. Vectors that are null, empty or hold a null or
non-finite component take no part. Vectors are compared only with those of the
same length. A query never meets rows with its own key. Ties go to the smaller
key. A query whose row is repeated is searched once; a repeated row among the
candidates is matched as often as it occurs. Fewer candidates than k give fewer rows; an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.storage import stored

SHARD_ROWS = 16384
BLOCK_QUERIES = 1024
LEAF_ROWS = 256
# About so many vectors are sampled to place the splits between regions; all are searched.
SAMPLE_ROWS = 8192
MAX_SPLIT_DEPTH = 8
FOUND = "query_id long, vec_id long, score long"
PLACE = ["width", "region", "shard"]


def leaves_of(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers per leaf of a KD-tree with median splits along the widest component."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_ROWS:
            done.append(rows)
            continue
        inside = points[rows]
        widest = np.argmax(inside.max(0) - inside.min(0))
        half = len(rows) // 2
        order = np.argpartition(inside[:, widest], half)
        todo += [rows[order[:half]], rows[order[half:]]]
    return done


def box_bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The highest product that each query can have with a vector inside each box."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


class Tree:
    """The vectors of one shard in leaves with tight boxes."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        leaves = leaves_of(points)
        self.points = [points[rows] for rows in leaves]
        self.ids = [ids[rows] for rows in leaves]
        self.low = np.array([p.min(0) for p in self.points])
        self.high = np.array([p.max(0) for p in self.points])

    def search(self, queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best (score, id) per query, best first; -inf where there are fewer or all lie below ``floor``."""
        bounds = box_bounds(queries, self.low, self.high)
        order = np.argsort(-bounds, axis=1, kind="stable")
        scores = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        for leaf in order.T:
            needed = np.maximum(scores[:, -1], floor)
            active = np.flatnonzero(bounds[np.arange(len(queries)), leaf] >= needed)
            if not len(active):
                break
            active = active[np.argsort(leaf[active], kind="stable")]
            for group in np.split(active, np.flatnonzero(np.diff(leaf[active])) + 1):
                ids = self.ids[leaf[group[0]]]
                new = queries[group] @ self.points[leaf[group[0]]].T
                new[query_ids[group][:, None] == ids[None, :]] = -np.inf
                hits = (new >= needed[group][:, None]) & (new > -np.inf)
                rows, columns = hits.any(1), hits.any(0)
                group, new, ids = group[rows], new[rows][:, columns], ids[columns]
                every = np.concatenate([scores[group], new], axis=1)
                names = np.concatenate([found[group], np.broadcast_to(ids, new.shape)], axis=1)
                best = np.lexsort((names, -every), axis=-1)[:, :k]
                scores[group] = np.take_along_axis(every, best, 1)
                found[group] = np.take_along_axis(names, best, 1)
        return scores, found


def _search(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One shard: first its vectors, then the queries that come to it."""
        points, ids, tree = [], [], None
        for batch in batches:
            asks = batch["asks"].to_numpy(bool)
            vectors, queries = batch[~asks], batch[asks]
            if len(vectors):
                if tree:
                    raise ValueError("the vectors of a shard must come before its queries")
                points.append(np.stack(vectors["v"].to_numpy()))
                ids.append(vectors["key"].to_numpy(np.int64))
            if not len(queries) or not points:
                continue
            tree = tree or Tree(np.concatenate(points), np.concatenate(ids))
            for start in range(0, len(queries), BLOCK_QUERIES):
                block = queries.iloc[start:start + BLOCK_QUERIES]
                query_ids = block["key"].to_numpy(np.int64)
                scores, found = tree.search(np.stack(block["v"].to_numpy()), query_ids,
                                            block["floor"].fillna(-np.inf).to_numpy(float), k)
                real = np.isfinite(scores)
                yield pd.DataFrame({"query_id": np.repeat(query_ids, k)[real.ravel()], "vec_id": found[real],
                                    "score": scores[real].astype(np.int64)})

    return run


def _matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best matches of each query in each shard that it is sent to."""
    columns = [*PLACE, "asks", "key", "v", "floor"]
    both = (vectors.withColumn("asks", F.lit(False)).withColumn("floor", F.lit(None).cast("double")).select(*columns)
            .unionByName(queries.withColumn("asks", F.lit(True)).select(*columns)))
    return (both.repartition(*PLACE).sortWithinPartitions(*PLACE, "asks").groupBy(*PLACE)
            .applyInPandas(_search(k), FOUND))


def median_splits(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Component and value of each split of a full binary tree; the splits below number i are 2i + 1 and 2i + 2."""
    axes, cuts, inside = np.zeros(2 ** depth - 1, int), np.zeros(2 ** depth - 1), {0: points}
    for i in range(len(axes)):
        here = inside.pop(i)
        if len(here):
            axes[i] = np.argmax(here.max(0) - here.min(0))
            cuts[i] = np.median(here[:, axes[i]])
        left = here[:, axes[i]] <= cuts[i]
        inside[2 * i + 1], inside[2 * i + 2] = here[left], here[~left]
    return axes, cuts


def region_of(points: np.ndarray, axes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The region, from 0, in which each point lies."""
    at = np.zeros(len(points), int)
    while len(at) and at[0] < len(axes):
        at = 2 * at + 1 + (points[np.arange(len(points)), axes[at]] > cuts[at])
    return at - len(axes)


class Regions:
    """Regions for vectors of the commonest length; those of any other length are in region 0 of their own length."""

    def __init__(self, rows: DataFrame):
        common = rows.groupBy("width").count().orderBy(F.desc("count"), "width").first()
        self.width, n = common or (0, 0)
        self.depth = min(MAX_SPLIT_DEPTH, int(np.ceil(np.log2(max(n / SHARD_ROWS, 1)))))
        if self.depth:
            sample = (rows.filter(F.col("width") == self.width).select("v")
                      .sample(min(1.0, SAMPLE_ROWS / n), seed=7).toPandas())
            self.splits = median_splits(np.stack(sample["v"].to_numpy()), self.depth)

    def place(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``region``."""
        if not self.depth:
            return rows.withColumn("region", F.lit(0))
        width, splits = self.width, self.splits

        @F.pandas_udf("int")
        def region(v: pd.Series) -> pd.Series:
            common = v.map(len).to_numpy() == width
            regions = np.zeros(len(v), int)
            if common.any():
                regions[common] = region_of(np.stack(v[common].to_numpy()), *splits)
            return pd.Series(regions)

        return rows.withColumn("region", region("v"))

    def measure(self, placed: DataFrame) -> None:
        """Find the box of each region: at most 2 ** MAX_SPLIT_DEPTH times two numbers per component."""
        if self.depth:
            ends = (placed.filter(F.col("width") == self.width).select("region", F.posexplode("v"))
                    .groupBy("region", "pos").agg(F.min("col").alias("low"), F.max("col").alias("high")).toPandas())
            boxes = ends.pivot(index="region", columns="pos", values=["low", "high"])
            self.boxes = boxes.index.to_numpy(), boxes["low"].to_numpy(), boxes["high"].to_numpy()

    def reached(self, queries: DataFrame, only_best: bool) -> DataFrame:
        """``queries`` once for each ``region`` whose bound is not below their floor, or for the one of highest bound."""
        if not self.depth:
            return queries.withColumn("region", F.lit(0))
        width, (numbers, low, high) = self.width, self.boxes

        @F.pandas_udf("array<int>")
        def regions(v: pd.Series, floor: pd.Series) -> pd.Series:
            common = np.flatnonzero(v.map(len).to_numpy() == width)
            out = [[0]] * len(v)
            if len(common):
                bounds = box_bounds(np.stack(v.iloc[common].to_numpy()), low, high)
                needed = bounds.max(1) if only_best else floor.iloc[common].fillna(-np.inf).to_numpy(float)
                for i, reach in zip(common, bounds >= needed[:, None]):
                    out[i] = numbers[reach][:1 if only_best else None].tolist()
            return pd.Series(out)

        return queries.withColumn("region", F.explode(regions("v", "floor")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
          scale: float = 64.0) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best rows for every query."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = (vectors.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
            .select(F.col(key).cast("long").alias("key"), is_query.alias("asks"), F.size(vector).alias("width"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v")))
    regions = Regions(rows)
    placed = stored(regions.place(rows), "placed-vectors")
    regions.measure(placed)
    sizes = stored(placed.groupBy("width", "region").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).cast("int").alias("shards")),
                   "region-sizes")
    dealt = placed.join(sizes, ["width", "region"]).withColumn("shard", F.pmod(F.xxhash64("key"), "shards").cast("int"))

    queries = placed.filter("asks").select("key", "v", "width").distinct()
    first = regions.reached(queries.withColumn("floor", F.lit(None).cast("double")), only_best=True)
    first = stored(first.withColumn("shard", F.lit(0)), "queries")
    home = stored(_matches(dealt.filter("shard = 0"), first, k), "first-matches")
    kth = home.groupBy("query_id").agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n"))
    bounded = (first.join(kth, F.col("key") == F.col("query_id"), "left")
               .select("key", "v", "width", F.col("region").alias("home"),
                       F.when(F.col("n") >= k, F.col("kth").cast("double")).alias("floor")))
    others = (regions.reached(bounded, only_best=False).join(sizes, ["width", "region"])
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
              .filter("region != home or shard != 0"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (home.unionByName(_matches(dealt, others, k)).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
