"""EM, Gaussian mixtures, the exact split, declared schemas and the streaming feature table."""

import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import SIX_TICKETS, line_rows, lines_frame, menu_frame, sites_frame
from ticketlens.operators import em
from ticketlens.operators.cleaning import check_lines
from ticketlens.operators.features import ticket_features
from ticketlens.operators.vocabulary import FeatureSpace
from ticketlens.sources.tables import SchemaMismatch, TICKET_LINES_SCHEMA, read_declared
from ticketlens.streaming.jobs import run_feature_stream

FOUR_POINT_START = {"u0": 98, "u1": 2, "std0": 1, "std1": 1, "alpha": 0.5}


def _sample(spark, values):
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, x double")


def test_em_trace_of_four_far_apart_points(spark):
    fit = em.fit_em(_sample(spark, [-1, 1, 99, 101]), "x", FOUR_POINT_START)
    trace = {t: (p, ll, rel) for t, p, ll, rel in fit.trace}
    assert sorted(trace) == [0, 1, 2, 3]
    assert trace[0][1] == pytest.approx(-16.448343, abs=1e-6)
    assert trace[1][0]["std0"] == pytest.approx(math.sqrt(5))
    assert trace[1][1] == pytest.approx(-10.067219, abs=1e-6)
    assert trace[1][2] == pytest.approx(0.387949, abs=1e-6)
    assert trace[2][1] == pytest.approx(-8.448343, abs=1e-6)
    assert trace[3][2] == 0.0
    assert fit.converged and fit.iterations == 3
    assert fit.log_likelihood == pytest.approx(-8.448343, abs=1e-6)
    gammas = em.responsibility_trace(_sample(spark, [-1, 1, 99, 101]), "id", "x", fit).collect()
    assert len(gammas) == 12


def test_em_stops_early_and_reports_the_previous_log_likelihood(spark):
    fit = em.fit_em(_sample(spark, [-1, 1, 99, 101]), "x", FOUR_POINT_START, tol=0.2)
    assert fit.iterations == 2
    assert fit.log_likelihood == pytest.approx(-10.067219, abs=1e-6)


def test_em_floors_deviations_and_survives_far_points(spark):
    fit = em.fit_em(_sample(spark, [0, 0, 100, 100]), "x", {"u0": 100, "u1": 0, "std0": 1, "std1": 1, "alpha": 0.5},
                    max_iter=3)
    assert fit.trace[2][1]["std0"] == 1e-6 and fit.trace[2][1]["std1"] == 1e-6
    far = em.responsibilities(_sample(spark, [1e6]), "x", {"u0": 15, "u1": 1, "std0": 1, "std1": 1, "alpha": 0.25})
    g = far.collect()[0]["gamma"]
    assert 0.0 <= g <= 1.0 and not math.isnan(g)


def test_em_rejects_empty_sample(spark):
    with pytest.raises(em.EMError):
        em.fit_em(_sample(spark, []).where("x > 0"), "x", FOUR_POINT_START)


def test_em_recovers_planted_mixture_and_resumes(spark):
    rng = np.random.default_rng(11)
    values = np.concatenate([3 + 1.5 * rng.standard_normal(300), 10 + 0.75 * rng.standard_normal(700)])
    sample = _sample(spark, values).repartition(4).cache()
    start = {"u0": 15, "u1": 1, "std0": 1, "std1": 1, "alpha": 0.25}
    fit = em.fit_em(sample, "x", start, max_iter=200)
    p = fit.params
    assert p["u0"] == pytest.approx(10, abs=0.2) and p["u1"] == pytest.approx(3, abs=0.4)
    assert p["alpha"] == pytest.approx(0.3, abs=0.05)
    lls = [ll for _, _, ll, _ in fit.trace]
    assert all(b >= a - 1e-6 * abs(a) for a, b in zip(lls, lls[1:]))
    full = em.fit_em(sample, "x", start)
    resumed = em.fit_em(sample, "x", start, saved_trace=full.trace[:4])
    assert [t for t, *_ in resumed.trace] == [t for t, *_ in full.trace]
    for (_, pa, la, _), (_, pb, lb, _) in zip(resumed.trace, full.trace):
        assert la == pytest.approx(lb, rel=1e-12)
        assert all(pa[k] == pytest.approx(pb[k], rel=1e-12) for k in em.PARAMS)


def test_grouped_em_matches_separate_fits(spark):
    rng = np.random.default_rng(5)
    rows = [("a", float(v)) for v in np.concatenate([rng.normal(2, 1, 100), rng.normal(12, 2, 200)])]
    rows += [("b", float(v)) for v in np.concatenate([rng.normal(1, 1, 150), rng.normal(20, 3, 50)])]
    df = spark.createDataFrame(rows, "g string, x double").cache()
    start = {"u0": 15, "u1": 1, "std0": 1, "std1": 1, "alpha": 0.25}
    grouped = {r["group"]: r for r in em.fit_em_grouped(df, "x", "g", start)}
    for g in ("a", "b"):
        single = em.fit_em(df.where(F.col("g") == g), "x", start)
        assert grouped[g]["iterations"] == single.iterations
        assert grouped[g]["log_likelihood"] == pytest.approx(single.log_likelihood, rel=1e-10)
        assert all(grouped[g]["params"][k] == pytest.approx(single.params[k], rel=1e-10) for k in em.PARAMS)


def _numpy_gmm_steps(x, weights, means, covs, steps, reg=1e-6):
    for _ in range(steps):
        k = len(weights)
        logp = np.zeros((len(x), k))
        for j in range(k):
            diff = x - means[j]
            inv = np.linalg.inv(covs[j])
            logp[:, j] = (np.log(weights[j]) - 0.5 * np.einsum("ij,jk,ik->i", diff, inv, diff)
                          - 0.5 * np.log(np.linalg.det(2 * np.pi * covs[j])))
        r = np.exp(logp - logp.max(axis=1, keepdims=True))
        r /= r.sum(axis=1, keepdims=True)
        nk = r.sum(axis=0)
        weights = nk / len(x)
        means = (r.T @ x) / nk[:, None]
        covs = np.array([((x - means[j]) * r[:, j:j + 1]).T @ (x - means[j]) / nk[j] + reg * np.eye(x.shape[1])
                         for j in range(k)])
    return weights, means, covs


def test_declared_schema_names_missing_and_unreadable_columns(spark, tmp_path):
    rows = line_rows(SIX_TICKETS[:2])
    lines_frame(spark, rows).drop("note").write.parquet(str(tmp_path / "missing"))
    with pytest.raises(SchemaMismatch, match="note"):
        read_declared(spark, str(tmp_path / "missing"), TICKET_LINES_SCHEMA, "ticket_lines")
    lines_frame(spark, rows).withColumn("item_count", F.col("item_count").cast("string")) \
        .write.parquet(str(tmp_path / "badtype"))
    with pytest.raises(SchemaMismatch, match="item_count"):
        read_declared(spark, str(tmp_path / "badtype"), TICKET_LINES_SCHEMA, "ticket_lines")


def test_streaming_feature_table_survives_restart_and_redelivery(spark, tmp_path):
    tables = tmp_path / "tables"
    menu_frame(spark).write.parquet(str(tables / "menu_items.parquet"))
    sites_frame(spark).write.parquet(str(tables / "store_sites.parquet"))
    rows = line_rows(SIX_TICKETS)
    # A late line for ticket 1 and a redelivered copy of an early line arrive in the second half.
    late = line_rows([(1, "salad", 5, "1", "2024-01-01 12:05:00")], start_id=900)
    source = tmp_path / "feed"
    lines_frame(spark, rows[:6]).coalesce(1).write.mode("append").parquet(str(source))
    state, checkpoint = str(tmp_path / "state"), str(tmp_path / "checkpoint")
    run_feature_stream(spark, str(source), str(tables), state, checkpoint)
    lines_frame(spark, rows[6:] + late + [rows[0]]).coalesce(1).write.mode("append").parquet(str(source))
    result = run_feature_stream(spark, str(source), str(tables), state, checkpoint)
    all_lines = lines_frame(spark, rows + late)
    checked = check_lines(all_lines, menu_frame(spark), sites_frame(spark))
    expected = ticket_features(checked.clean, FeatureSpace(("burger", "fries", "salad", "shake"), ("1", "2", "3")))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))
    one = [r for r in result.collect() if r["ticket_id"] == 1][0]
    assert one["counts"] == [2, 2, 5, 0]
    assert os.path.isdir(checkpoint)
