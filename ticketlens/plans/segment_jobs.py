"""k-means segmentation jobs: fits, labels, profiles, store maps and shares.

Fixed-start fits (``kmeans_given_start`` and everything built on it)
start from the first k pairwise distinct feature vectors in ascending
(ticket_id, order_timestamp) order, so their labels and centres are
exactly defined.  Seeded fits (``kmeans_segments`` and the jobs that, like
the original analysis, use k-means++ style seeding) take the best of ten
k-means|| starts, run to an exact fixed point and renumbered by ascending
centre.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.functions.text import wall_clock
from ticketlens.operators import kmeans as km
from ticketlens.operators.features import HEADER_KEY, decode_store
from ticketlens.operators.joins import bounded_broadcast
from ticketlens.operators.profiles import group_modes, group_profile, shares
from ticketlens.operators.segmentation import segment
from ticketlens.operators.split import train_test_split as add_split
from ticketlens.operators.vectors import Layout, distinct_vectors
from ticketlens.plans.prepare import START_ORDER, Prepared, job_output, prepare
from ticketlens.session import persist
from ticketlens.sources.sinks import write_profile_csv, write_rows_csv

LABEL = "predict_cluster_kmeans"
SCORING_CUTOFF = dt.datetime(2026, 8, 1)


def given_start_fit(vectors: DataFrame, width: int, layout: Layout, k: int = 3, max_iter: int = 300) -> km.KMeansResult:
    """Fit from the first ``k`` distinct vectors; ``vectors`` has each once, with its ``first`` row."""
    start = km.first_distinct_rows(vectors, ["first"], k, layout)
    return km.lloyd(vectors, {0: km.FitSpec(start)}, width, max_iter, layout)[0]


def fit_table(spark: SparkSession, fit: km.KMeansResult) -> DataFrame:
    schema = T.StructType([T.StructField("cluster", T.IntegerType()),
                           T.StructField("tickets", T.LongType()),
                           T.StructField("centre", T.ArrayType(T.DoubleType())),
                           T.StructField("sse", T.DoubleType()),
                           T.StructField("iterations", T.IntegerType())])
    rows = [(j, int(fit.tickets[j]), [float(v) for v in fit.centres[j]], float(fit.sse[j]), int(fit.iterations))
            for j in range(fit.k)]
    return spark.createDataFrame(rows, schema)


def labelled(features: DataFrame, fit: km.KMeansResult, layout: str | Layout) -> DataFrame:
    return km.assign(features, fit.assign_centres, fit.centres, layout, LABEL)


class Segments:
    """The fixed-start fit of one folder and the frames derived from it."""

    def __init__(self, p: Prepared, k: int = 3):
        self.p = p
        self.k = k
        self.fit = given_start_fit(p.vectors, p.space.width, p.layout, k)

    @property
    def rows(self) -> DataFrame:
        return labelled(self.p.features, self.fit, self.p.row_layout)

    def with_store(self) -> DataFrame:
        return self.rows.withColumn("store", decode_store("store_flags", self.p.space.stores))

    def modes(self) -> DataFrame:
        return group_modes(self.with_store(), "store", LABEL)


def kmeans_given_start(spark: SparkSession, folder: str) -> DataFrame:
    s = Segments(prepare(spark, folder))
    return fit_table(spark, s.fit)


def kmeans_given_start_labels(spark: SparkSession, folder: str) -> DataFrame:
    s = Segments(prepare(spark, folder))
    return s.rows.select(*HEADER_KEY, LABEL, "distance")


def kmeans_inertia(spark: SparkSession, folder: str) -> DataFrame:
    s = Segments(prepare(spark, folder))
    rows = km.assign(s.p.features, s.fit.assign_centres, s.fit.centres, s.p.row_layout, squared_col="_sq")
    return rows.agg(F.sum("_sq").alias("inertia"), F.count(F.lit(1)).alias("rows"))


def kmeans_profile(spark: SparkSession, folder: str) -> DataFrame:
    p = prepare(spark, folder)
    s = Segments(p)
    return group_profile(s.rows, LABEL, p.space, group_alias="cluster")


def cluster_renumbering(spark: SparkSession, folder: str) -> DataFrame:
    s = Segments(prepare(spark, folder))
    new = km.renumber_order(s.fit.centres)
    return spark.createDataFrame([(j, new[j]) for j in range(len(new))], "cluster int, new_cluster int")


def store_cluster_modes(spark: SparkSession, folder: str) -> DataFrame:
    return Segments(prepare(spark, folder)).modes()


def tied_store_modes(spark: SparkSession, folder: str) -> DataFrame:
    modes = Segments(prepare(spark, folder)).modes()
    return (modes.groupBy("store")
            .agg(F.array_sort(F.collect_list(LABEL)).alias("segments"), F.max("tickets").alias("tickets"))
            .where(F.size("segments") >= 2)
            .orderBy("store"))


def store_map(p: Prepared, modes: DataFrame) -> DataFrame:
    """Distinct till coordinates of each store joined to its most common segment(s)."""
    coords = p.delivered.select("location", "lat", "long").distinct()
    # The size check before the broadcast counts the modes, and the join reads them.
    return (coords.join(bounded_broadcast(persist(modes.select("store", LABEL))),
                        F.col("location") == F.col("store"), "left")
            .select("location", "lat", "long", "store", LABEL))


def store_segment_map(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The store map, written as a CSV folder with a header and no row numbers."""
    p = prepare(spark, folder)
    out = job_output(spark, "store-map", output_dir)
    result = persist(store_map(p, Segments(p).modes()))
    write_rows_csv(result, f"{out}/store_locations")
    return result


def store_map_registry(spark: SparkSession, folder: str) -> DataFrame:
    p = prepare(spark, folder)
    modes = Segments(p).modes()
    sites = (p.sites.where(F.col("closed_on").isNull())
             .select("location", F.btrim("store_name", F.lit(" \t\n\x0b\x0c\r")).alias("store_name"), "lat", "long"))
    return (sites.join(bounded_broadcast(modes.select("store", LABEL)),
                       F.col("location") == F.col("store"), "left")
            .select("location", "store_name", "lat", "long", LABEL))


def segment_share_by_store(spark: SparkSession, folder: str) -> DataFrame:
    rows = Segments(prepare(spark, folder)).rows
    return shares(rows, "location", LABEL, "cluster")


def segment_share_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    rows = Segments(prepare(spark, folder)).rows
    return shares(rows, "hour", LABEL, "cluster")


def segment_share_by_week(spark: SparkSession, folder: str) -> DataFrame:
    rows = Segments(prepare(spark, folder)).rows
    week = F.trunc(F.to_date("order_timestamp"), "week")
    return shares(rows.withColumn("week_start", week), "week_start", LABEL, "cluster")


def kmeans_score_tickets(spark: SparkSession, folder: str, cutoff: dt.datetime = SCORING_CUTOFF) -> DataFrame:
    """Fit on tickets before ``cutoff``; assign every later ticket to the nearest fixed centre."""
    p = prepare(spark, folder)
    train = p.features.where(F.col("order_timestamp") < wall_clock(cutoff))
    vectors, layout = distinct_vectors(train, p.row_layout, START_ORDER)
    fit = given_start_fit(persist(vectors), p.space.width, layout)
    scored = p.features.where(F.col("order_timestamp") >= wall_clock(cutoff))
    return km.assign(scored, fit.centres, features_col=p.row_layout, label_col="cluster").select(*HEADER_KEY, "cluster", "distance")


# ---------------------------------------------------------------------------
# Train / test comparisons.

SPLITS = ("train", "test", "all")


def split_features(p: Prepared, test_size: float = 0.33, seed: int = 42) -> DataFrame:
    return add_split(p.features, "ticket_id", test_size, seed)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return split_features(prepare(spark, folder)).select(*HEADER_KEY, "split")


def _split_labelled(base: DataFrame, fits: dict, layout: Layout) -> DataFrame:
    """Rows of each subset labelled by that subset's own fit, with a ``split`` column."""
    parts = []
    for name in SPLITS:
        rows = base if name == "all" else base.where(F.col("split") == name)
        fit = fits[name]
        parts.append(labelled(rows.drop("split"), fit, layout)
                     .withColumn("split", F.lit(name)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _split_vectors(p: Prepared, base: DataFrame) -> DataFrame:
    """The different vectors of each subset with their number of rows."""
    return persist(distinct_vectors(base, p.row_layout, START_ORDER, "split")[0])


def split_given_start_fits(p: Prepared, base: DataFrame, k: int = 3) -> dict:
    vectors, specs = _split_vectors(p, base), {}
    for i, name in enumerate(SPLITS):
        rows = vectors if name == "all" else vectors.where(F.col("split") == name)
        specs[i] = km.FitSpec(km.first_distinct_rows(rows, ["first"], k, p.layout), None if name == "all" else name)
    results = km.lloyd(vectors, specs, p.space.width, features_col=p.layout, subset_col="split")
    return {name: results[i] for i, name in enumerate(SPLITS)}


def split_seeded_fits(p: Prepared, base: DataFrame, k: int = 3, n_init: int = 10, seed: int = 0) -> dict:
    """Three independent seeded fits, one per subset, seeded and iterated together."""
    specs = {name: (k, None if name == "all" else name) for name in SPLITS}
    return km.fit_best_of_many(_split_vectors(p, base), specs, p.space.width, n_init=n_init, seed=seed,
                               features_col=p.layout, subset_col="split")


def _split_profiles(p: Prepared, fits: dict, base: DataFrame) -> DataFrame:
    prof = group_profile(_split_labelled(base, fits, p.row_layout), ["split", LABEL], p.space, group_alias="cluster")
    return prof.select("cluster", "tickets", "item_means", "hour_mean", "store_tickets", "split")


def split_profiles_given_start(spark: SparkSession, folder: str) -> DataFrame:
    p = prepare(spark, folder)
    base = split_features(p)
    return _split_profiles(p, split_given_start_fits(p, base), base)


def split_profiles(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Three independent seeded k = 3 fits (train, test, all), profiled; each profile written as CSV."""
    p = prepare(spark, folder)
    base = split_features(p)
    fits = split_seeded_fits(p, base)
    prof = _split_profiles(p, fits, base)
    out = job_output(spark, "split-profiles", output_dir)
    names = {"train": "train_cluster_summary", "test": "test_cluster_summary", "all": "cluster_summary"}
    for split, name in names.items():
        write_profile_csv(prof.where(F.col("split") == split).drop("split"), f"{out}/{name}", p.space, "cluster")
    return prof


def train_test_profile_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from each test segment centre to the nearest train segment centre."""
    p = prepare(spark, folder)
    base = split_features(p)
    prof = _split_profiles(p, split_given_start_fits(p, base), base).collect()
    sizes = {r["split"]: 0 for r in prof}
    centres = {}
    for r in prof:
        sizes[r["split"]] += r["tickets"]
        vec = list(r["item_means"]) + [r["hour_mean"]] + [s / r["tickets"] for s in r["store_tickets"]]
        centres[(r["split"], r["cluster"])] = (np.asarray(vec), r["tickets"])
    train = sorted((c, v) for (s, c), v in centres.items() if s == "train")
    rows = []
    for (s, c), (vec, n) in sorted(centres.items()):
        if s != "test":
            continue
        gaps = [(float(np.sqrt(((vec - tv) ** 2).sum())), tc, tn) for tc, (tv, tn) in train]
        gap, tc, tn = min(gaps, key=lambda g: (g[0], g[1]))
        rows.append((c, tc, gap, n / sizes["test"], tn / sizes["train"]))
    return spark.createDataFrame(rows, "test_cluster int, train_cluster int, gap double, "
                                       "share_test double, share_train double")


# ---------------------------------------------------------------------------
# Elbow curves.

def given_start_fits(p: Prepared, ks) -> dict[int, km.KMeansResult]:
    """Fixed-start fits for several numbers of segments, all in the same passes."""
    starts = km.first_distinct_rows(p.vectors, ["first"], max(ks), p.layout)
    return km.lloyd(p.vectors, {k: km.FitSpec(starts[:k]) for k in ks}, p.space.width, features_col=p.layout)


def elbow_given_starts(spark: SparkSession, folder: str, ks=range(1, 10)) -> DataFrame:
    p = prepare(spark, folder)
    ks = list(ks)
    fits = given_start_fits(p, ks)
    rows = [(k, fits[k].inertia, fits[k].iterations) for k in ks]
    return spark.createDataFrame(rows, "k int, inertia double, iterations int")


def seeded_elbow(p: Prepared, ks=range(1, 10), n_init: int = 10, seed: int = 0) -> list:
    """(k, inertia) of seeded best-of-``n_init`` fits for every k, all fitted together."""
    ks = list(ks)
    fits = km.fit_best_of_many(p.vectors, {k: (k, None) for k in ks}, p.space.width, n_init=n_init, seed=seed,
                               features_col=p.layout)
    return [(k, fits[k].inertia) for k in ks]


def elbow_curve(spark: SparkSession, folder: str, ks=range(1, 10), n_init: int = 10, seed: int = 0) -> DataFrame:
    """Inertia of seeded best-of-``n_init`` fits for each k."""
    return spark.createDataFrame(seeded_elbow(prepare(spark, folder), ks, n_init, seed), "k int, inertia double")


# ---------------------------------------------------------------------------
# Seeded segmentation (the original analysis' main job).

def seeded_segments(p: Prepared, k: int = 3, n_init: int = 10, seed: int = 0):
    fit = km.fit_best_of(p.vectors, k, p.space.width, n_init=n_init, seed=seed, features_col=p.layout)
    return fit, labelled(p.features, fit, p.row_layout)


def kmeans_labels(spark: SparkSession, folder: str) -> DataFrame:
    _, rows = seeded_segments(prepare(spark, folder))
    return rows.select(*HEADER_KEY, LABEL, "distance")


def kmeans_segments(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Seeded k = 3 segments profiled; profile CSV and labelled rows CSV written."""
    p = prepare(spark, folder)
    fit, rows = seeded_segments(p)
    prof = group_profile(rows, LABEL, p.space, group_alias="cluster")
    out = job_output(spark, "segments", output_dir)
    write_profile_csv(prof, f"{out}/cluster_summary", p.space, "cluster")
    write_labelled_rows(rows, p, f"{out}/clustering_output")
    return prof.withColumn("inertia", F.lit(fit.inertia))


def write_labelled_rows(rows: DataFrame, p: Prepared, path: str) -> None:
    """Features, label and decoded store for every ticket header, as CSV."""
    flat = rows.select("ticket_id", *[F.element_at("counts", i + 1).alias(name) for i, name in enumerate(p.space.items)],
                       "hour", *[F.element_at("store_flags", j + 1).alias(name) for j, name in enumerate(p.space.flag_names)],
                       LABEL, decode_store("store_flags", p.space.stores).alias("store"))
    write_rows_csv(flat, path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests to check the split above.

def _split_sql() -> str:
    from ticketlens.plans.feature_jobs import FEATURE_ROWS_SQL

    return ("WITH f AS (" + FEATURE_ROWS_SQL + """),
t AS (SELECT DISTINCT ticket_id FROM f),
r AS (SELECT ticket_id, row_number() OVER (ORDER BY md5('42:' || ticket_id::VARCHAR), ticket_id) AS rn,
             count(*) OVER () AS n FROM t)
SELECT f.ticket_id, f.location, f.order_timestamp,
       CASE WHEN r.rn <= ceil(0.33::DOUBLE * r.n) THEN 'test' ELSE 'train' END AS split
FROM f JOIN r USING (ticket_id)
""")


TRAIN_TEST_SPLIT_SQL = _split_sql()


# ---------------------------------------------------------------------------
# Segments on chosen features.

def item_segment_profile(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Segments found on the item counts alone, so that hour and store cannot shape them, with their mean hour."""
    p = prepare(spark, folder)
    items = [f"item_{i}" for i in range(len(p.space.items))]
    rows = p.features.select(*HEADER_KEY, "hour", *[F.element_at("counts", i + 1).alias(c) for i, c in enumerate(items)])
    found = segment(rows, items, k, dict.fromkeys([*items, "hour"], "mean"))
    return found.profile.select("cluster", F.col("rows").alias("tickets"), F.array(*items).alias("item_means"),
                                F.col("hour").alias("hour_mean"))


# ---------------------------------------------------------------------------
# Segments against kitchen service times.

def segment_wait_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Wait times per fixed-start k = 3 segment: do larger orders wait longer?

    Feature rows join the distinct service records with a usable wait on
    ``ticket_id`` (a shuffle join: both sides grow with the data).  Per
    segment: feature rows with a wait, mean wait and approximate quartiles
    (mergeable sketches, rank error at most 1/10,000 of the group).
    """
    from ticketlens.operators.approx import QUANTILE_ACCURACY
    from ticketlens.plans.wait_jobs import wait_sample

    rows = Segments(prepare(spark, folder)).rows.select("ticket_id", LABEL)
    waits = wait_sample(spark, folder).select("ticket_id", "x")
    joined = rows.join(waits, "ticket_id")
    q = F.percentile_approx("x", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (joined.groupBy(F.col(LABEL).alias("cluster"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("x").alias("mean_wait"), q.alias("_q"))
            .select("cluster", "rows", "mean_wait", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"))
            .orderBy("cluster"))
