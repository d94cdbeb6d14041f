"""Kitchen wait-time jobs: densities, the two-component EM and its reports.

The sample is every distinct service record (resent copies share their
``ticket_id`` and are equal) whose wait is neither null nor NaN; negative
and very long waits stay in unless a job says otherwise.  The default
start is the original analysis' (u0 = 15, u1 = 1, std0 = std1 = 1,
alpha = 0.25, alpha being component 1's weight), with at most 10
iterations and a relative log-likelihood change of 1e-6.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions import density as dens
from ticketlens.functions.text import service_mode_key
from ticketlens.operators import em
from ticketlens.operators.approx import approx_quantiles
from ticketlens.plans.prepare import prepare
from ticketlens.session import persist, scratch_path
from ticketlens.sources.tables import read_events

START = {"u0": 15.0, "u1": 1.0, "std0": 1.0, "std1": 1.0, "alpha": 0.25}
EVENTS_START = {"u0": 100.0, "u1": 20.0, "std0": 50.0, "std1": 20.0, "alpha": 0.5}
MAX_ITER = 10
TOL = 1e-6


def wait_sample(spark: SparkSession, folder: str, plausible: bool = False) -> DataFrame:
    """Distinct service records with a usable wait, as (ticket_id, location, service_mode, x)."""
    waits = prepare(spark, folder).waits.dropDuplicates(["ticket_id"])
    sample = em.sample_values(waits, "wait_minutes")
    if plausible:
        sample = sample.where((F.col("wait_minutes") > 0) & (F.col("wait_minutes") <= 60))
    return sample.select("ticket_id", "location", "service_mode", F.col("wait_minutes").alias("x"))


def normal_density(spark: SparkSession, folder: str, mean: float = 10.0, std: float = 2.0) -> DataFrame:
    x = F.col("x")
    return wait_sample(spark, folder).select("ticket_id", "x",
                                             dens.normal_density(x, mean, std).alias("density"),
                                             dens.normal_log_density(x, mean, std).alias("log_density"))


def mixture_density(spark: SparkSession, folder: str, params: dict = START) -> DataFrame:
    x = F.col("x")
    lmd = dens.mixture_log_density(x, *(params[k] for k in em.PARAMS))
    return wait_sample(spark, folder).select("ticket_id", "x", F.exp(lmd).alias("mixture_density"),
                                             lmd.alias("log_mixture_density"))


def em_e_step(spark: SparkSession, folder: str, params: dict = START) -> DataFrame:
    return em.responsibilities(wait_sample(spark, folder), "x", params).select("ticket_id", "x", "gamma")


def em_m_step(spark: SparkSession, folder: str, params: dict = START) -> DataFrame:
    stats = em.one_pass(wait_sample(spark, folder), "x", params)
    new = em.m_step(stats, params)
    return spark.createDataFrame([tuple(new[k] for k in em.PARAMS)],
                                 "u0 double, u1 double, std0 double, std1 double, alpha double")


def em_log_likelihood(spark: SparkSession, folder: str, params: dict = START) -> DataFrame:
    stats = em.one_pass(wait_sample(spark, folder), "x", params)
    return spark.createDataFrame([(int(stats["n"]), float(stats["ll"]))], "n bigint, log_likelihood double")


def save_trace_row(spark: SparkSession, path: str):
    """A callback writing each new trace row to ``path`` (one small file per iteration)."""

    def save(row):
        t, p, ll, rel = row
        spark.createDataFrame([tuple(p[k] for k in em.PARAMS) + (t, ll, rel)], em.TRACE_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(path)

    return save


def load_trace(spark: SparkSession, path: str) -> list:
    rows = spark.read.schema(em.TRACE_SCHEMA).parquet(path).collect()
    by_t = {}
    for r in rows:
        by_t[r["iteration"]] = (r["iteration"], {k: r[k] for k in em.PARAMS}, r["log_likelihood"],
                                r["relative_change"])
    return [by_t[t] for t in sorted(by_t)]


def fit_waits(spark: SparkSession, folder: str, trace_path: str | None = None,
              start: dict = START, plausible: bool = False) -> em.EMFit:
    """EM on the wait sample, saving the trace after every iteration under ``trace_path``."""
    sample = persist(wait_sample(spark, folder, plausible))
    try:
        path = trace_path or scratch_path(spark, "em-trace")
        return em.fit_em(sample, "x", start, MAX_ITER, TOL, on_iteration=save_trace_row(spark, path))
    finally:
        sample.unpersist()


def resume_waits(spark: SparkSession, folder: str, trace_path: str, start: dict = START) -> em.EMFit:
    """Continue an interrupted fit from the trace saved under ``trace_path``."""
    saved = load_trace(spark, trace_path)
    sample = persist(wait_sample(spark, folder))
    try:
        return em.fit_em(sample, "x", start, MAX_ITER, TOL, saved_trace=saved,
                         on_iteration=save_trace_row(spark, trace_path))
    finally:
        sample.unpersist()


def em_fit(spark: SparkSession, folder: str) -> DataFrame:
    return em.fit_frame(spark, fit_waits(spark, folder))


def em_parameter_trace(spark: SparkSession, folder: str) -> DataFrame:
    return em.trace_frame(spark, fit_waits(spark, folder))


def em_fit_resume(spark: SparkSession, folder: str, trace_path: str) -> DataFrame:
    return em.trace_frame(spark, resume_waits(spark, folder, trace_path))


def em_responsibility_trace(spark: SparkSession, folder: str) -> DataFrame:
    fit = fit_waits(spark, folder)
    return em.responsibility_trace(wait_sample(spark, folder), "ticket_id", "x", fit)


def em_fit_per_store(spark: SparkSession, folder: str) -> DataFrame:
    sample = persist(wait_sample(spark, folder))
    try:
        results = em.fit_em_grouped(sample, "x", "location", START, MAX_ITER, TOL)
    finally:
        sample.unpersist()
    rows = []
    for r in results:
        p = r["params"] or {k: None for k in em.PARAMS}
        rows.append((p["u0"], p["u1"], p["std0"], p["std1"], p["alpha"], r["group"], r["n"],
                     r["iterations"], r["converged"], r["log_likelihood"]))
    return spark.createDataFrame(rows, "u0 double, u1 double, std0 double, std1 double, alpha double, "
                                       "location string, n bigint, iterations int, converged boolean, "
                                       "log_likelihood double")


def wait_components(spark: SparkSession, folder: str, params: dict | None = None) -> DataFrame:
    """Each wait's responsibility for component 1 under the fitted parameters, and its likelier component."""
    params = params or fit_waits(spark, folder).params
    scored = em.responsibilities(wait_sample(spark, folder), "x", params)
    return scored.withColumn("component", F.when(F.col("gamma") > 0.5, 1).otherwise(0))


def em_wait_components(spark: SparkSession, folder: str) -> DataFrame:
    return wait_components(spark, folder).select("ticket_id", "x", "gamma", "component")


def em_component_by_service_mode(spark: SparkSession, folder: str) -> DataFrame:
    scored = wait_components(spark, folder).withColumn("mode", service_mode_key("service_mode"))
    counts = scored.groupBy("mode", "component").agg(F.count(F.lit(1)).alias("rows"),
                                                     F.avg("x").alias("mean_x"))
    w = Window.partitionBy("mode")
    return counts.select(F.col("mode").alias("service_mode"), "component", "rows", "mean_x",
                         (F.col("rows") / F.sum("rows").over(w)).alias("share"))


def em_fit_event_values(spark: SparkSession, folder: str) -> DataFrame:
    """EM on every usable ``events.value`` (repeated rows all count), started on that scale."""
    sample = persist(em.sample_values(read_events(spark, folder), "value"))
    try:
        fit = em.fit_em(sample, "value", EVENTS_START, MAX_ITER, TOL)
    finally:
        sample.unpersist()
    return em.fit_frame(spark, fit)


def em_fit_plausible_waits(spark: SparkSession, folder: str) -> DataFrame:
    return em.fit_frame(spark, fit_waits(spark, folder, plausible=True))


def approx_wait_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    sample = wait_sample(spark, folder).withColumn("service_mode", service_mode_key("service_mode"))
    return approx_quantiles(sample, "x", ["location", "service_mode"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests to check the jobs above.  The
# fit is unrolled into one CTE step per iteration.

_SAMPLE_SQL = ("sample AS (SELECT DISTINCT ticket_id, wait_minutes AS x FROM ticket_waits "
               "WHERE wait_minutes IS NOT NULL AND NOT isnan(wait_minutes))")
_HALF_LOG_2PI = "0.9189385332046727"


def _logs_sql(p: str) -> tuple[str, str]:
    l0 = (f"(ln(1 - {p}.alpha) - 0.5 * ((x - {p}.u0) / {p}.std0) * ((x - {p}.u0) / {p}.std0)"
          f" - ln({p}.std0) - {_HALF_LOG_2PI})")
    l1 = (f"(ln({p}.alpha) - 0.5 * ((x - {p}.u1) / {p}.std1) * ((x - {p}.u1) / {p}.std1)"
          f" - ln({p}.std1) - {_HALF_LOG_2PI})")
    return l0, l1


def _lse_sql(l0: str, l1: str) -> str:
    return f"(greatest({l0}, {l1}) + ln(1 + exp(-abs({l0} - {l1}))))"


def _start_sql(p: dict) -> str:
    return ("SELECT " + ", ".join(f"{float(p[k])!r}::DOUBLE AS {k}" for k in em.PARAMS))


def _em_trace_sql(start: dict, iterations: int = MAX_ITER, tol: float = TOL) -> str:
    ctes = [_SAMPLE_SQL, f"p0 AS ({_start_sql(start)})"]
    for t in range(iterations + 1):
        l0, l1 = _logs_sql(f"p{t}")
        lse = _lse_sql(l0, l1)
        ctes.append(f"a{t} AS (SELECT count(*)::BIGINT AS n, sum({lse}) AS ll, sum(exp({l1} - {lse})) AS sg, "
                    f"sum(exp({l0} - {lse})) AS sh, sum(exp({l1} - {lse}) * x) AS sgx, "
                    f"sum(exp({l0} - {lse}) * x) AS shx, "
                    f"sum(exp({l1} - {lse}) * (x - p{t}.u1) * (x - p{t}.u1)) AS sgd, "
                    f"sum(exp({l0} - {lse}) * (x - p{t}.u0) * (x - p{t}.u0)) AS shd FROM sample, p{t})")
        if t < iterations:
            ctes.append(f"p{t + 1} AS (SELECT shx / sh AS u0, sgx / sg AS u1, greatest(sqrt(shd / sh), 1e-6) AS std0, "
                        f"greatest(sqrt(sgd / sg), 1e-6) AS std1, sg / n AS alpha FROM a{t})")
    rows = " UNION ALL ".join(f"SELECT {t} AS iteration, p{t}.*, a{t}.ll, a{t}.n FROM p{t}, a{t}"
                              for t in range(iterations + 1))
    ctes.append(f"steps AS ({rows})")
    ctes.append("ranked AS (SELECT *, abs((ll - lag(ll) OVER (ORDER BY iteration)) / lag(ll) OVER (ORDER BY iteration))"
                " AS relative_change FROM steps)")
    ctes.append(f"last AS (SELECT coalesce(min(iteration) FILTER (WHERE relative_change < {tol!r}), {iterations})"
                " AS t FROM ranked WHERE iteration >= 1)")
    return "WITH " + ",\n".join(ctes) + "\n"


_TRACE_CTES = _em_trace_sql(START)

EM_PARAMETER_TRACE_SQL = _TRACE_CTES + """
SELECT u0, u1, std0, std1, alpha, iteration::INTEGER AS iteration, ll AS log_likelihood, relative_change
FROM ranked WHERE iteration <= (SELECT t FROM last)
"""

EM_FIT_SQL = _TRACE_CTES + f"""
SELECT r.u0, r.u1, r.std0, r.std1, r.alpha, r.iteration::INTEGER AS iterations,
       r.relative_change < {TOL!r} AS converged,
       CASE WHEN r.relative_change < {TOL!r} THEN prev.ll ELSE r.ll END AS log_likelihood, r.n
FROM ranked r JOIN ranked prev ON prev.iteration = r.iteration - 1
WHERE r.iteration = (SELECT t FROM last)
"""

_L0, _L1 = _logs_sql("p")
_START_CTE = f"p AS ({_start_sql(START)})"

NORMAL_DENSITY_SQL = f"""WITH {_SAMPLE_SQL}
SELECT ticket_id, x, exp(-0.5 * ((x - 10) / 2) * ((x - 10) / 2)) / (2 * sqrt(2 * pi())) AS density,
       -0.5 * ((x - 10) / 2) * ((x - 10) / 2) - ln(2.0) - {_HALF_LOG_2PI} AS log_density
FROM sample
"""

MIXTURE_DENSITY_SQL = f"""WITH {_SAMPLE_SQL}, {_START_CTE}
SELECT ticket_id, x, exp({_lse_sql(_L0, _L1)}) AS mixture_density, {_lse_sql(_L0, _L1)} AS log_mixture_density
FROM sample, p
"""

EM_E_STEP_SQL = f"""WITH {_SAMPLE_SQL}, {_START_CTE}
SELECT ticket_id, x, exp({_L1} - {_lse_sql(_L0, _L1)}) AS gamma FROM sample, p
"""

EM_LOG_LIKELIHOOD_SQL = f"""WITH {_SAMPLE_SQL}, {_START_CTE}
SELECT count(*)::BIGINT AS n, sum({_lse_sql(_L0, _L1)}) AS log_likelihood FROM sample, p
"""

EM_M_STEP_SQL = _TRACE_CTES + "SELECT u0, u1, std0, std1, alpha FROM p1"
