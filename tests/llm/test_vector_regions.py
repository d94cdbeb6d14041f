"""Vector search over regions: clusters, many copies of one vector, and two vector lengths."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ticketlens.llm import vector_search


def brute_force(frame: pd.DataFrame, every: int, k: int) -> list[tuple]:
    out = []
    for _, part in frame.groupby(frame["embedding"].map(len)):
        ids, whole = part["vec_id"].to_numpy(), np.floor(np.stack(part["embedding"].to_numpy()) * 64).astype(int)
        for row in np.flatnonzero(ids % every == 0):
            scores = whole @ whole[row]
            best = [i for i in np.lexsort((ids, -scores)) if i != row][:k]
            out += [(ids[row], rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)]
    return sorted(out)


def test_clusters_copies_and_two_lengths(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    draw = np.random.default_rng(8)
    clusters = np.repeat(draw.normal(0, 5, (8, 5)), 100, axis=0) + draw.normal(0, 0.1, (800, 5))
    copies = np.repeat(draw.normal(0, 3, (1, 5)), 400, axis=0)
    vectors = [*clusters.tolist(), *copies.tolist(), *draw.normal(0, 1, (250, 3)).tolist()]
    frame = pd.DataFrame({"vec_id": draw.permutation(len(vectors)), "embedding": vectors})
    found = vector_search.top_k(spark.createDataFrame(frame), F.col("vec_id") % 10 == 0, k=6)
    assert sorted(map(tuple, found.collect())) == brute_force(frame, 10, 6)


def test_query_skips_regions_that_cannot_hold_a_match(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 50)
    draw = np.random.default_rng(9)
    centres = np.array([[9.0, 0.0], [0.0, 9.0], [-9.0, 0.0], [0.0, -9.0]])
    points = np.repeat(centres, 50, axis=0) + draw.normal(0, 0.1, (200, 2))
    rows = spark.createDataFrame([(i, 2, p.tolist()) for i, p in enumerate(points)], "key long, width int, v array<double>")
    regions = vector_search.Regions(rows)
    placed = regions.place(rows)
    regions.measure(placed)
    asked = rows.withColumn("floor", F.lit(60.0))
    per_query = regions.reached(asked, only_best=False).groupBy("key").count().agg(F.avg("count")).first()[0]
    assert placed.select("region").distinct().count() == 4 and per_query < 2.5
