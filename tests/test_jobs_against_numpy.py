"""Segment, mixture and wait-time jobs on the given tables, recomputed from their inputs with numpy and pandas."""

import datetime as dt

import numpy as np
import pytest

from ticketlens.plans import feature_jobs, segment_jobs, wait_jobs

KEY = ["ticket_id", "location", "order_timestamp"]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def features(spark, folder):
    return feature_jobs.ticket_features(spark, folder).toPandas()


@pytest.fixture(scope="module")
def labelled(spark, folder, features):
    labels = segment_jobs.kmeans_given_start_labels(spark, folder).toPandas()
    both = features.merge(labels, on=KEY)
    assert len(both) == len(labels) == len(features)
    return both.rename(columns={segment_jobs.LABEL: "cluster"})


def test_labels_and_inertia_follow_from_the_centres(spark, folder, labelled):
    fit = segment_jobs.kmeans_given_start(spark, folder).orderBy("cluster").toPandas()
    x, centres = np.stack(labelled["features"]), np.stack(fit["centre"])
    squares = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
    assert np.allclose(squares[np.arange(len(x)), labelled["cluster"]], squares.min(axis=1))
    assert np.allclose(labelled["distance"] ** 2, squares.min(axis=1))
    assert all(np.allclose(x[labelled["cluster"] == j].mean(axis=0), centres[j]) for j in range(3))
    inertia = segment_jobs.kmeans_inertia(spark, folder).first()
    curve = {r["k"]: r["inertia"] for r in segment_jobs.elbow_given_starts(spark, folder).collect()}
    assert inertia["rows"] == len(x) and np.isclose(inertia["inertia"], squares.min(axis=1).sum())
    assert np.isclose(curve[3], inertia["inertia"]) and np.isclose(curve[1], ((x - x.mean(axis=0)) ** 2).sum())


@pytest.mark.parametrize("job, group", [("segment_share_by_hour", "hour"), ("segment_share_by_week", "week_start")])
def test_shares_add_up_to_the_labelled_rows(spark, folder, labelled, job, group):
    rows = labelled.assign(week_start=[d.date() - dt.timedelta(d.weekday()) for d in labelled["order_timestamp"]])
    expected = rows.groupby([group, "cluster"]).size()
    sizes = rows.groupby(group).size()
    found = getattr(segment_jobs, job)(spark, folder).collect()
    assert {(r[group], r["cluster"]): r["tickets"] for r in found} == expected.to_dict()
    assert all(np.isclose(r["share"], r["tickets"] / sizes[r[group]]) for r in found)


def test_store_map_and_ties_name_the_most_common_segments(spark, folder, labelled):
    counts = labelled.groupby(["location", "cluster"]).size()
    most = {store: sorted(n[n == n.max()].index.get_level_values("cluster")) for store, n in counts.groupby("location")}
    tied = {r["store"]: r["segments"] for r in segment_jobs.tied_store_modes(spark, folder).collect()}
    assert tied == {store: labels for store, labels in most.items() if len(labels) > 1}
    found: dict = {}
    for r in segment_jobs.store_segment_map(spark, folder).collect():
        if r["store"] is not None:
            found.setdefault(r["location"], set()).add(r[segment_jobs.LABEL])
    assert {store: sorted(labels) for store, labels in found.items()} == most


def test_wait_components_follow_from_the_fit(spark, folder):
    p = wait_jobs.em_fit(spark, folder).first()
    waits = wait_jobs.em_wait_components(spark, folder).toPandas()
    near, far = [np.exp(-((waits["x"] - p[u]) / p[s]) ** 2 / 2) / p[s] for u, s in (("u0", "std0"), ("u1", "std1"))]
    with np.errstate(invalid="ignore"):
        gamma = p["alpha"] * far / (p["alpha"] * far + (1 - p["alpha"]) * near)
    usual = np.isfinite(gamma)
    assert usual.mean() > 0.9 and np.allclose(waits["gamma"][usual], gamma[usual], atol=1e-9)
    assert (waits["component"] == (waits["gamma"] > 0.5)).all() and len(waits) == p["n"]
    modes = wait_jobs.em_component_by_service_mode(spark, folder).toPandas()
    assert modes["rows"].sum() == len(waits)
    assert np.allclose(modes.groupby("service_mode", dropna=False)["share"].sum(), 1)
