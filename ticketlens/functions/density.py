"""Normal densities and two-component mixtures as Column expressions.

Everything is computed in log space: ``log N(x; m, s) = -z^2/2 - ln(s sqrt(2 pi))``
and the mixture log-density is a two-term log-sum-exp, so a point far
from both means still gets a finite log-density and a responsibility in
[0, 1] where raw densities would underflow to 0/0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def normal_log_density(x: Column, mean, std) -> Column:
    z = (x - _c(mean)) / _c(std)
    return -(z * z) / F.lit(2.0) - F.log(_c(std)) - F.lit(HALF_LOG_2PI)


def normal_density(x: Column, mean, std) -> Column:
    z = (x - _c(mean)) / _c(std)
    return F.exp(-(z * z) / F.lit(2.0)) / (_c(std) * F.lit(math.sqrt(2.0 * math.pi)))


def log_sum_exp(a: Column, b: Column) -> Column:
    """ln(e^a + e^b) without overflow or underflow."""
    return F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))


def _log_weight(w: Column) -> Column:
    """ln(w), minus infinity for a component without weight (Spark's log gives null there)."""
    return F.when(w > 0, F.log(w)).otherwise(F.lit(float("-inf")))


def component_logs(x: Column, u0, u1, std0, std1, alpha) -> tuple[Column, Column]:
    """(ln((1 - alpha) f0(x)), ln(alpha f1(x))); alpha is component 1's weight."""
    l0 = _log_weight(F.lit(1.0) - _c(alpha)) + normal_log_density(x, u0, std0)
    l1 = _log_weight(_c(alpha)) + normal_log_density(x, u1, std1)
    return l0, l1


def mixture_log_density(x: Column, u0, u1, std0, std1, alpha) -> Column:
    l0, l1 = component_logs(x, u0, u1, std0, std1, alpha)
    return log_sum_exp(l0, l1)


def responsibility(x: Column, u0, u1, std0, std1, alpha) -> Column:
    """Posterior probability of component 1: alpha f1 / ((1 - alpha) f0 + alpha f1)."""
    l0, l1 = component_logs(x, u0, u1, std0, std1, alpha)
    return F.exp(l1 - log_sum_exp(l0, l1))
