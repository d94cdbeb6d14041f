"""Validation, features and k-means on six tickets whose answers are known by hand."""

import math

import numpy as np
import pytest

from helpers import SIX_TICKETS, line_rows, lines_frame, menu_frame, sites_frame
from ticketlens.operators import kmeans as km
from ticketlens.operators.cleaning import check_lines, repeated_ticket_items
from ticketlens.operators.features import decode_store, pivot_items, ticket_features
from ticketlens.operators.profiles import group_modes, group_profile
from ticketlens.operators.segmentation import segment
from ticketlens.operators.vocabulary import FeatureSpace


@pytest.fixture(scope="module")
def six(spark):
    lines = lines_frame(spark, line_rows(SIX_TICKETS))
    checked = check_lines(lines, menu_frame(spark), sites_frame(spark))
    space = FeatureSpace(("burger", "fries", "salad", "shake"), ("1", "2", "3"))
    features = ticket_features(checked.clean, space).cache()
    return checked, space, features


def _by_ticket(features):
    return {r["ticket_id"]: r for r in features.collect()}


def test_feature_rows(six):
    _, space, features = six
    rows = _by_ticket(features)
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert rows[3]["counts"] == [2, 0, 3, 0]
    assert rows[3]["hour"] == 12
    assert rows[3]["store_flags"] == [0, 1, 0]
    assert rows[5]["features"] == [0.0, 1.0, 0.0, 1.0, 23.0, 0.0, 0.0, 1.0]
    assert all(len(r["features"]) == space.width for r in rows.values())


def test_fixed_start_profile_and_inertia(six):
    _, space, features = six
    rows = _by_ticket(features)
    start = np.array([rows[1]["features"], rows[4]["features"]])
    fit = km.lloyd(features, {0: km.FitSpec(start)}, space.width)[0]
    assert math.isclose(fit.inertia, 68 / 3, rel_tol=1e-12)
    labelled = km.assign(features, fit.assign_centres, fit.centres)
    prof = {r["predict_cluster_kmeans"]: r for r in group_profile(labelled, "predict_cluster_kmeans", space).collect()}
    assert prof[0]["tickets"] == 3 and prof[1]["tickets"] == 3
    assert prof[0]["item_means"] == pytest.approx([2, 2, 1, 0])
    assert prof[0]["hour_mean"] == pytest.approx(12)
    assert prof[0]["store_tickets"] == [2, 1, 0]
    assert prof[1]["item_means"] == pytest.approx([0, 1, 0, 2])
    assert prof[1]["hour_mean"] == pytest.approx(22)
    assert prof[1]["store_tickets"] == [0, 1, 2]


def test_single_cluster_inertia_is_closed_form(six):
    _, space, features = six
    assert math.isclose(km.closed_form_inertia(features, space.width), 189.0, rel_tol=1e-12)
    one = km.lloyd(features, {0: km.FitSpec(km.first_distinct_rows(features, ["ticket_id"], 1))}, space.width)[0]
    assert one.iterations == 2
    assert math.isclose(one.inertia, 189.0, rel_tol=1e-12)


def test_store_map_keeps_tied_modes(six):
    _, space, features = six
    rows = _by_ticket(features)
    start = np.array([rows[1]["features"], rows[4]["features"]])
    fit = km.lloyd(features, {0: km.FitSpec(start)}, space.width)[0]
    labelled = km.assign(features, fit.assign_centres, fit.centres)
    stores = labelled.withColumn("store", decode_store("store_flags", space.stores))
    modes = [(r["store"], r["predict_cluster_kmeans"]) for r in group_modes(stores, "store", "predict_cluster_kmeans").collect()]
    assert modes == [("1", 0), ("2", 0), ("2", 1), ("3", 1)]


def test_odd_lines_are_validated_and_normalised(spark):
    # Made-up lines: decomposed accents, stray case and spaces, a redelivered copy,
    # unknown item, void count, unknown store and a missing order time.
    odd = [
        (1, "Crème Brûlée ", 1, "1", "2024-01-01 10:00:00"),
        (1, " FRIES", 2, "1", "2024-01-01 10:00:00"),
        (1, "fries", 1, "1", "2024-01-01 10:00:00"),
        (2, "open food", 1, "1", "2024-01-01 11:00:00"),
        (2, "burger", -1, "1", "2024-01-01 11:00:00"),
        (3, "burger", 1, "99", "2024-01-01 11:00:00"),
        (4, "burger", 1, "1", None),
        (5, None, 1, "1", "2024-01-01 11:00:00"),
    ]
    rows = line_rows(odd)
    rows.append(rows[1])
    lines = lines_frame(spark, rows)
    menu = menu_frame(spark, ("burger", "fries", "crème brûlée"))
    checked = check_lines(lines, menu, sites_frame(spark))
    clean = {r["line_id"]: r["item_name"] for r in checked.clean.collect()}
    assert clean == {100: "crème brûlée", 101: "fries", 102: "fries"}
    reasons = {r["line_id"]: r["reason"] for r in checked.quarantine.collect()}
    assert reasons == {103: "unknown_item", 104: "bad_count", 105: "unknown_location", 106: "null_time",
                       107: "null_item"}
    repeats = repeated_ticket_items(checked.clean).collect()
    assert [(r["ticket_id"], r["item_name"], r["lines"], r["total_count"], r["line_ids"]) for r in repeats] == \
        [(1, "fries", 2, 3, [101, 102])]


def test_ticket_with_two_order_times_keeps_full_counts(spark):
    rows = line_rows([(7, "burger", 1, "1", "2024-01-01 10:00:00"), (7, "fries", 2, "1", "2024-01-01 10:01:00")])
    checked = check_lines(lines_frame(spark, rows), menu_frame(spark), sites_frame(spark))
    space = FeatureSpace(("burger", "fries", "salad", "shake"), ("1",))
    feats = ticket_features(checked.clean, space).collect()
    assert len(feats) == 2
    assert all(r["counts"] == [1, 2, 0, 0] for r in feats)


def test_decode_uses_last_set_flag_and_whole_codes(spark):
    df = spark.createDataFrame([([1, 0, 1],), ([0, 0, 0],), ([0, 1, 0],)], "store_flags array<int>")
    got = [r[0] for r in df.select(decode_store("store_flags", ["north_2", "07", "10"])).collect()]
    assert got == ["10", None, "07"]


def _brute_force_lloyd(x, start, max_iter=300):
    c = start.copy()
    prev = None
    for a in range(1, max_iter + 1):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        labels = d.argmin(axis=1)
        if prev is not None and (labels == prev).all():
            return c, labels, a
        new = c.copy()
        for j in range(c.shape[0]):
            if (labels == j).any():
                new[j] = x[labels == j].mean(axis=0)
        c, prev = new, labels
    return c, labels, max_iter


def test_lloyd_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(m, 1.0, size=(60, 3)) for m in (0.0, 4.0, 9.0)]).round(1)
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)],
                               "id long, features array<double>").repartition(5)
    start = x[[0, 1, 2]]
    fit = km.lloyd(df, {0: km.FitSpec(start)}, 3)[0]
    centres, labels, iterations = _brute_force_lloyd(x, start)
    assert fit.iterations == iterations
    np.testing.assert_allclose(fit.centres, centres, rtol=1e-12)
    got = {r["id"]: r["predict_cluster_kmeans"] for r in km.assign(df, fit.assign_centres, fit.centres).collect()}
    assert [got[i] for i in range(len(x))] == labels.tolist()


def test_seeded_fit_is_a_renumbered_fixed_point(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(m, 0.5, size=(80, 2)) for m in (0.0, 5.0, 10.0)])
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)],
                               "id long, features array<double>").repartition(4)
    fit = km.fit_best_of(df, 3, 2, n_init=4, seed=1)
    assert [tuple(c) for c in fit.centres] == sorted(tuple(c) for c in fit.centres)
    labels = ((x[:, None, :] - fit.centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    for j in range(3):
        np.testing.assert_allclose(x[labels == j].mean(axis=0), fit.centres[j], rtol=1e-9)
    assert sorted(np.bincount(labels).tolist()) == [80, 80, 80]


def test_profile_of_three_thousand_stores(spark):
    stores = sorted(str(i) for i in range(3000))
    lines = line_rows([(i, "burger", 1 + i % 3, s, f"2024-01-01 {10 + i % 2}:00:00") for i, s in enumerate(stores)])
    features = ticket_features(lines_frame(spark, lines), FeatureSpace(("burger",), tuple(stores)))
    profile = {r["hour"]: r for r in group_profile(features, "hour", FeatureSpace(("burger",), tuple(stores))).collect()}
    for hour in (10, 11):
        assert profile[hour]["store_tickets"] == [int(10 + i % 2 == hour) for i in range(3000)]
        assert profile[hour]["item_means"] == [2.0]
    some = features.where("ticket_id < 40")
    x = np.array([r["features"] for r in some.orderBy("ticket_id").collect()])
    got = km.assign(some, x[:3]).orderBy("ticket_id").collect()
    distances = np.sqrt(((x[:, None] - x[None, :3]) ** 2).sum(axis=2))
    assert [r["predict_cluster_kmeans"] for r in got] == distances.argmin(axis=1).tolist()
    assert [r["distance"] for r in got] == pytest.approx(distances.min(axis=1).tolist())


def test_segments_on_chosen_features(spark):
    rows = [(i, float(i % 2 * 10), i, None if i == 3 else 1.0) for i in range(20)]
    frame = spark.createDataFrame(rows, "id long, size double, noise long, weight double")
    found = segment(frame, ["size"], 2, {"size": "mean", "noise": "max", "weight": "sum"}, n_init=2)
    assert [tuple(r) for r in found.profile.collect()] == [(0, 10, 0.0, 18, 10.0), (1, 10, 10.0, 19, 9.0)]
    assert found.rows.columns == ["id", "size", "noise", "weight", "cluster", "distance"]
    with pytest.raises(ValueError, match="unknown rules"):
        segment(frame, ["size"], 2, {"size": "average"})


def test_strict_pivot_refuses_repeated_items(spark):
    once = lines_frame(spark, line_rows([(1, "burger", 1, "1", None), (1, "fries", 2, "1", None)]))
    assert [r["counts"] for r in pivot_items(once, ["burger", "fries"], strict=True).collect()] == [[1, 2]]
    with pytest.raises(Exception, match="repeated on ticket 1"):
        pivot_items(once.unionByName(once), ["burger", "fries"], strict=True).collect()
