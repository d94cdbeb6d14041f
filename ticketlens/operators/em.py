"""Two-component, one-dimensional Gaussian mixture fitted by EM.

The M-step is the original analysis' variant: new means and weight are
the usual responsibility-weighted ones, but each variance is taken about
the component's *previous* mean, and each deviation is floored at 1e-6::

    u0' = S((1-g) x) / S(1-g)                      u1' = S(g x) / S(g)
    s0' = max(sqrt(S((1-g)(x-u0)^2) / S(1-g)), 1e-6)
    s1' = max(sqrt(S(g (x-u1)^2) / S(g)), 1e-6)    alpha' = S(g) / n

Each pass over the persisted sample is one aggregate computing, under the
current parameters, the log-likelihood and the six weighted sums of the
next M-step, so T iterations cost T + 1 scans and only a handful of sums
reach the driver.  The loop stops after iteration t when
``|(LL_t - LL_{t-1}) / LL_{t-1}| < tol`` or after ``max_iter`` iterations.
As in the original, the log-likelihood it reports lags one iteration when
it stops on the tolerance, and its responsibilities lag the parameters.

Fits per group (one per store, say) run together: the parameters of all
groups still running sit in a small table joined to the sample, and one
grouped aggregate per pass serves every group, so a hot store never
gathers its rows in one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.functions.density import component_logs, log_sum_exp
from ticketlens.operators.joins import bounded_broadcast

PARAMS = ("u0", "u1", "std0", "std1", "alpha")
STD_FLOOR = 1e-6
TRACE_SCHEMA = T.StructType([T.StructField(n, T.DoubleType()) for n in PARAMS]
                            + [T.StructField("iteration", T.IntegerType()),
                               T.StructField("log_likelihood", T.DoubleType()),
                               T.StructField("relative_change", T.DoubleType())])


class EMError(ValueError):
    """Empty sample, or a component whose total weight is zero."""


@dataclass
class EMFit:
    params: dict
    iterations: int
    converged: bool
    log_likelihood: float  # as the original returns it: LL_{T-1} when converged, else LL_T
    n: int
    trace: list = field(default_factory=list)  # (iteration, params, LL_t, rel_t)

    def trace_rows(self):
        return [tuple(p[k] for k in PARAMS) + (t, ll, rel) for t, p, ll, rel in self.trace]


def sample_values(df: DataFrame, value: str) -> DataFrame:
    """Rows whose value is neither null nor NaN."""
    return df.where(F.col(value).isNotNull() & ~F.isnan(value))


def _pass_aggs(x: Column, p: dict) -> list[Column]:
    l0, l1 = component_logs(x, p["u0"], p["u1"], p["std0"], p["std1"], p["alpha"])
    lse = log_sum_exp(l0, l1)
    g = F.exp(l1 - lse)
    h = F.exp(l0 - lse)
    c = (lambda v: v if isinstance(v, Column) else F.lit(float(v)))
    d0 = x - c(p["u0"])
    d1 = x - c(p["u1"])
    return [F.count(F.lit(1)).alias("n"),
            F.sum(lse).alias("ll"),
            F.sum(g).alias("sg"), F.sum(h).alias("sh"),
            F.sum(g * x).alias("sgx"), F.sum(h * x).alias("shx"),
            F.sum(g * d1 * d1).alias("sgd"), F.sum(h * d0 * d0).alias("shd")]


def m_step(stats, prev: dict) -> dict:
    """New parameters from one pass's sums; raises EMError on a weightless component."""
    n, sg, sh = stats["n"], stats["sg"], stats["sh"]
    if not n:
        raise EMError("EM needs a non-empty sample")
    if not sg or not sh or sg <= 0 or sh <= 0:
        raise EMError("a mixture component has zero total weight")
    return {"u0": stats["shx"] / sh,
            "u1": stats["sgx"] / sg,
            "std0": max(math.sqrt(stats["shd"] / sh), STD_FLOOR),
            "std1": max(math.sqrt(stats["sgd"] / sg), STD_FLOOR),
            "alpha": sg / n}


def relative_change(ll: float, prev_ll: float) -> float:
    if prev_ll == 0:
        return 0.0 if ll == 0 else math.inf
    return abs((ll - prev_ll) / prev_ll)


def _check_start(p: dict) -> None:
    if not 0.0 < p["alpha"] < 1.0:
        raise EMError("alpha must lie strictly between 0 and 1")
    if p["std0"] <= 0 or p["std1"] <= 0:
        raise EMError("deviations must be positive")


def one_pass(sample: DataFrame, value: str, params: dict) -> dict:
    row = sample.agg(*_pass_aggs(F.col(value), params)).collect()[0]
    return row.asDict()


def fit_em(sample: DataFrame, value: str, start: dict, max_iter: int = 10, tol: float = 1e-6,
           saved_trace: list | None = None, on_iteration=None) -> EMFit:
    """Fit one mixture; ``sample`` should be persisted by the caller.

    ``saved_trace`` (rows (iteration, params, LL, rel) for 0..m) resumes an
    interrupted fit: saved rows are kept as they are and the loop goes on
    from iteration m.  ``on_iteration(row)`` is called with every new trace
    row, so a caller can save the trace as it grows.
    """
    start = {k: float(start[k]) for k in PARAMS}
    _check_start(start)
    if saved_trace:
        trace = [tuple(r) for r in sorted(saved_trace, key=lambda r: r[0])]
        t, params, ll, rel = trace[-1]
        stats = one_pass(sample, value, params)
        if rel is not None and rel < tol:
            return _finish(trace, stats["n"], converged=True)
        if t >= max_iter:
            return _finish(trace, stats["n"], converged=False)
    else:
        params = start
        stats = one_pass(sample, value, params)
        if not stats["n"]:
            raise EMError("EM needs a non-empty sample")
        ll = stats["ll"]
        trace = [(0, params, ll, None)]
        if on_iteration:
            on_iteration(trace[-1])
        t = 0
    while t < max_iter:
        t += 1
        new = m_step(stats, params)
        stats = one_pass(sample, value, new)
        rel = relative_change(stats["ll"], ll)
        trace.append((t, new, stats["ll"], rel))
        if on_iteration:
            on_iteration(trace[-1])
        params, ll = new, stats["ll"]
        if rel < tol:
            return _finish(trace, stats["n"], converged=True)
    return _finish(trace, stats["n"], converged=False)


def _finish(trace, n, converged: bool) -> EMFit:
    t, params, ll, _ = trace[-1]
    reported = trace[-2][2] if converged and len(trace) >= 2 else ll
    return EMFit(params, t, converged, reported, int(n), trace)


def trace_frame(spark: SparkSession, fit: EMFit) -> DataFrame:
    return spark.createDataFrame(fit.trace_rows(), TRACE_SCHEMA)


def fit_frame(spark: SparkSession, fit: EMFit) -> DataFrame:
    schema = ("u0 double, u1 double, std0 double, std1 double, alpha double, "
              "iterations int, converged boolean, log_likelihood double, n bigint")
    p = fit.params
    return spark.createDataFrame([(p["u0"], p["u1"], p["std0"], p["std1"], p["alpha"],
                                   fit.iterations, fit.converged, fit.log_likelihood, fit.n)], schema)


def responsibilities(df: DataFrame, value: str, params: dict, out: str = "gamma") -> DataFrame:
    x = F.col(value)
    l0, l1 = component_logs(x, params["u0"], params["u1"], params["std0"], params["std1"], params["alpha"])
    return df.withColumn(out, F.exp(l1 - log_sum_exp(l0, l1)))


def responsibility_trace(sample: DataFrame, key: str, value: str, fit: EMFit) -> DataFrame:
    """(key, iteration t, gamma_t) for t = 1..T, gamma_t under the parameters before iteration t.

    Each row carries the short literal list of parameter sets and explodes
    it: n x T output rows, no join.
    """
    steps = [F.struct(F.lit(t + 1).alias("iteration"),
                      *[F.lit(float(p[k])).alias(k) for k in PARAMS])
             for t, p, _, _ in fit.trace[:-1]]
    if not steps:
        return sample.select(F.col(key), F.lit(None).cast("int").alias("iteration"),
                             F.lit(None).cast("double").alias("gamma")).limit(0)
    exploded = sample.select(key, value, F.explode(F.array(*steps)).alias("_p"))
    x = F.col(value)
    pcols = {k: F.col(f"_p.{k}") for k in PARAMS}
    l0, l1 = component_logs(x, pcols["u0"], pcols["u1"], pcols["std0"], pcols["std1"], pcols["alpha"])
    return exploded.select(key, F.col("_p.iteration").alias("iteration"),
                           F.exp(l1 - log_sum_exp(l0, l1)).alias("gamma"))


# ---------------------------------------------------------------------------
# One fit per group, all groups advancing together.

def fit_em_grouped(sample: DataFrame, value: str, group: str, start: dict,
                   max_iter: int = 10, tol: float = 1e-6) -> list[dict]:
    """One EM fit per non-null ``group`` value; returns one result dict per group.

    A group whose fit meets a weightless component gets null parameters and
    log-likelihood, converged False and ``iterations`` the failing t.
    """
    spark = sample.sparkSession
    start = {k: float(start[k]) for k in PARAMS}
    _check_start(start)
    rows = sample.where(F.col(group).isNotNull())
    state = {}
    stats = _grouped_pass(spark, rows, value, group, {None: start})
    for g, s in stats.items():
        state[g] = {"params": start, "stats": s, "ll": s["ll"], "t": 0, "n": s["n"]}
    results = []
    while state:
        new_params = {}
        for g, st in list(state.items()):
            t = st["t"] + 1
            try:
                new_params[g] = m_step(st["stats"], st["params"])
            except EMError:
                results.append({"group": g, "n": st["n"], "params": None, "iterations": t,
                                "converged": False, "log_likelihood": None})
                del state[g]
                continue
            st["t"] = t
        if not state:
            break
        stats = _grouped_pass(spark, rows, value, group, new_params)
        for g in list(state):
            st = state[g]
            s = stats[g]
            rel = relative_change(s["ll"], st["ll"])
            prev_ll = st["ll"]
            st.update(params=new_params[g], stats=s, ll=s["ll"])
            if rel < tol or st["t"] >= max_iter:
                conv = rel < tol
                results.append({"group": g, "n": st["n"], "params": new_params[g], "iterations": st["t"],
                                "converged": conv, "log_likelihood": prev_ll if conv else s["ll"]})
                del state[g]
    return sorted(results, key=lambda r: r["group"])


def _grouped_pass(spark: SparkSession, rows: DataFrame, value: str, group: str, params: dict) -> dict:
    """Sums per group under each group's parameters (``None`` key: same parameters for all)."""
    if list(params) == [None]:
        agg = rows.groupBy(group).agg(*_pass_aggs(F.col(value), params[None]))
    else:
        schema = T.StructType([T.StructField("_g", rows.schema[group].dataType)]
                              + [T.StructField(f"_{k}", T.DoubleType()) for k in PARAMS])
        table = spark.createDataFrame([(g, *[float(p[k]) for k in PARAMS]) for g, p in params.items()], schema)
        joined = rows.join(bounded_broadcast(table), F.col(group) == F.col("_g"))
        pcols = {k: F.col(f"_{k}") for k in PARAMS}
        agg = joined.groupBy(group).agg(*_pass_aggs(F.col(value), pcols))
    return {r[group]: r.asDict() for r in agg.collect()}
