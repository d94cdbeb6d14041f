"""Compact vectors, repeatable seeding, strict checks and columns that single files lack."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from ticketlens.operators import kmeans as km
from ticketlens.operators.features import pivot_items, pivot_unrepeated
from ticketlens.operators.segmentation import segment
from ticketlens.operators.vectors import Layout, distinct_vectors
from ticketlens.session import scratch_path
from ticketlens.sources.tables import TICKET_LINES_SCHEMA, read_ticket_lines


@pytest.fixture(scope="module")
def rows(spark):
    """600 rows, many of them equal; ``full`` is the same vector with its flags written out."""
    draw = np.random.default_rng(2)
    data = [(i, [int(v) for v in draw.integers(0, 4, 2)], int(draw.integers(0, 5)), int(draw.integers(-1, 4))) for i in range(600)]
    frame = spark.createDataFrame(data, "id long, counts array<bigint>, hour int, hot int")
    flags = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (i == F.col("hot")).cast("double"))
    return frame.withColumn("full", F.concat(F.transform("counts", lambda v: v.cast("double")),
                                             F.array(F.col("hour").cast("double")), flags)).cache()


LAYOUT = Layout(("counts", "hour"), "hot", 4)


def test_distinct_vectors_give_the_fit_of_all_rows(rows):
    vectors, weighted = distinct_vectors(rows, LAYOUT, ["id"])
    assert vectors.count() < 400 and vectors.agg(F.sum("rows")).first()[0] == 600
    start = km.first_distinct_rows(rows, ["id"], 4, "full")
    assert np.array_equal(start, km.first_distinct_rows(vectors, ["first"], 4, weighted))
    plain = km.lloyd(rows, {0: km.FitSpec(start)}, 7, features_col="full")[0]
    compact = km.lloyd(vectors, {0: km.FitSpec(start)}, 7, features_col=weighted)[0]
    assert np.allclose(plain.centres, compact.centres, rtol=1e-12) and np.array_equal(plain.tickets, compact.tickets)
    assert plain.iterations == compact.iterations and np.isclose(plain.inertia, compact.inertia)
    both = km.assign(km.assign(rows, plain.centres, features_col="full", label_col="a", distance_col="da"),
                     compact.centres, features_col=LAYOUT, label_col="b", distance_col="db")
    assert both.filter("a != b or abs(da - db) > 1e-9").count() == 0


def test_seeded_fits_do_not_depend_on_partitions(rows):
    fits = [km.fit_best_of(rows.repartition(n), 5, 7, n_init=3, seed=8, features_col=LAYOUT) for n in (3, 7)]
    assert np.array_equal(fits[0].centres, fits[1].centres) and (fits[0].tickets > 0).all()
    other = km.seeded_starts(*[distinct_vectors(rows, LAYOUT)[0], {0: (5, None)}, 7, 3, 9],
                             features_col=distinct_vectors(rows, LAYOUT)[1])
    assert not any(np.array_equal(np.sort(s[2], axis=0), np.sort(fits[0].centres, axis=0)) for s in other.values())


def test_feature_names_may_hold_any_character(spark):
    frame = spark.createDataFrame([(float(i % 2), i) for i in range(20)], "`dr. pepper` double, `a``b` long")
    found = segment(frame, ["dr. pepper", "a`b"], 2, {"dr. pepper": "mean", "a`b": "max"})
    assert found.profile.count() == 2 and found.profile.columns == ["cluster", "rows", "dr. pepper", "a`b"]


def test_strict_pivots_fail_whatever_is_read(spark):
    lines = spark.createDataFrame([(1, "tea", 1), (1, "tea", 1), (2, "pie", 1)], "ticket_id long, item_name string, item_count long")
    for result in (pivot_unrepeated(lines, ["tea", "pie"]), pivot_items(lines, ["tea", "pie"], strict=True)):
        for read in (lambda: result.count(), lambda: result.select("ticket_id").collect()):
            with pytest.raises(Exception, match="repeated|more than once"):
                read()
    assert pivot_unrepeated(lines.distinct(), ["tea", "pie"]).count() == 2


def test_one_file_without_a_column_fails(spark, data_root):
    folder = scratch_path(spark, "lines")
    lines = spark.read.schema(TICKET_LINES_SCHEMA).parquet(f"{data_root}/sf0.001/ticket_lines.parquet").limit(20)
    lines.write.parquet(f"{folder}/ticket_lines.parquet")
    assert read_ticket_lines(spark, folder).exceptAll(lines).count() == 0
    assert read_ticket_lines(spark, folder).schema == TICKET_LINES_SCHEMA
    lines.drop("item_count").write.mode("append").parquet(f"{folder}/ticket_lines.parquet")
    with pytest.raises(Exception, match="no column 'item_count'"):
        read_ticket_lines(spark, folder).collect()


def test_bounds_between_centres_save_distances_and_change_no_label(spark):
    """Five made-up heaps: fits for k = 1 to 6 advance together and must equal plain numpy, with fewer distances."""
    draw = np.random.default_rng(4)
    x = np.concatenate([draw.normal(c, 1.0, (150, 2)) for c in ((0, 0), (20, 0), (0, 20), (20, 20), (50, 50))]).round(2)
    base = spark.createDataFrame([(v,) for v in x.tolist()], "features array<double>")
    starts = x[draw.permutation(len(x))[:6]]
    fits = km.lloyd(base, {k: km.FitSpec(starts[:k]) for k in range(1, 7)}, 2)
    plain = 0
    for k, fit in fits.items():
        centres, labels, passes = starts[:k], None, 0
        while True:
            new = ((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
            passes += 1
            if labels is not None and (new == labels).all():
                break
            labels = new
            centres = np.array([x[labels == j].mean(axis=0) if (labels == j).any() else centres[j] for j in range(k)])
        assert fit.iterations == passes and np.allclose(fit.centres, centres)
        assert np.isclose(fit.inertia, ((x - centres[labels]) ** 2).sum())
        plain += (2 * passes - 1) * k * len(x)
    assert sum(fit.measured for fit in fits.values()) < plain * 2 / 3
