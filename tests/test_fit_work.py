"""Iterative fits do no more work than their results need."""

import numpy as np
from pyspark.sql import functions as F
from ticketlens.operators import kmeans as km
from ticketlens.operators.features import store_flags
from ticketlens.operators.vectors import Layout, pack_vectors, read_batches


def test_store_flags_of_known_unknown_and_missing_stores(spark):
    rows = spark.createDataFrame([("1",), ("3",), ("9",), (None,)], "location string")
    found = [r[0] for r in rows.select(store_flags("location", ["1", "2", "3"])).collect()]
    assert found == [[1, 0, 0], [0, 0, 1], [0, 0, 0], [None] * 3]
    assert "lambda" not in rows.select(store_flags(F.col("location"), ["1", "2"]))._jdf.queryExecution().toString()


def test_inertia_is_added_up_once_for_fits_that_stop_by_centres(spark, monkeypatch):
    draw = np.random.default_rng(4)
    x = np.concatenate([draw.normal(size=(60, 2)), draw.normal(size=(60, 2)) + 3])
    rows = spark.createDataFrame([(r,) for r in x.tolist()], "features array<double>")
    plans, lloyd_pass = [], km.lloyd_pass
    monkeypatch.setattr(km, "lloyd_pass", lambda base, plan, *a: plans.append(plan) or lloyd_pass(base, plan, *a))
    fit = km.lloyd(rows, {0: km.FitSpec(x[:2])}, 2, stop="centres")[0]
    assert [plan[0][3] is not None for plan in plans] == [False] * (len(plans) - 1) + [True]
    assert np.isclose(fit.inertia, ((x[:, None] - fit.centres) ** 2).sum(axis=2).min(axis=1).sum())


def test_packed_vectors_keep_every_value_and_subset(spark):
    data = [([i % 7, 40_000 * (i % 2)], i / 3, i % 4 if i % 5 else None, i + 1, [None, "a", "b"][i % 3]) for i in range(300)]
    rows = spark.createDataFrame(data, "counts array<bigint>, part double, hot int, n bigint, side string").repartition(3)
    packed, layout = pack_vectors(rows, Layout(("counts", "part"), "hot", 4, "n"), 7, "side")
    found = []
    for x, batch in read_batches(packed.toArrow().to_batches(), layout, 7):
        found += [(*v, w, batch.column("side")[0].as_py()) for v, w in zip(x.full().tolist(), x.weight)]
    expected = [(*c, p, *[float(hot == j) for j in range(4)], n, side) for c, p, hot, n, side in data]
    assert sorted(found, key=lambda r: r[-2]) == expected


def test_passes_of_a_fit_scan_packed_vectors(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("array(double(id % 50), double(id % 7)) AS features").coalesce(2)
    scanned, lloyd_pass = [], km.lloyd_pass
    monkeypatch.setattr(km, "lloyd_pass", lambda base, *a: scanned.append(base.count()) or lloyd_pass(base, *a))
    fit = km.lloyd(rows, {0: km.FitSpec(np.array([[5.0, 3.0], [40.0, 3.0]]))}, 2)[0]
    assert fit.tickets.sum() == 3000 and max(scanned) <= 4
