"""Segments of any table: choose the features, the number of segments and a rule per profile column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.operators import kmeans as km
from ticketlens.session import persist

RULES = {"mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max, "median": F.median, "mode": F.mode}


def quoted(name: str) -> str:
    """A column name that may hold any character, for use in expressions."""
    return f"`{name.replace('`', '``')}`"


@dataclass(frozen=True)
class Segmentation:
    """The fitted model, the input rows with their segment and distance, and one profile row per segment."""

    fit: km.KMeansResult
    rows: DataFrame
    profile: DataFrame


def segment(frame: DataFrame, features: list[str], k: int, rules: dict[str, str], label: str = "cluster",
            n_init: int = 10, seed: int = 0) -> Segmentation:
    """Cluster ``frame`` on the numeric columns ``features`` and profile the segments.

    ``rules`` names for every column of the profile how it is aggregated (see
    ``RULES``).  Nulls in features count as zero.  The profile also has ``rows``,
    the size of each segment.
    """
    unknown = set(rules.values()) - set(RULES)
    if unknown:
        raise ValueError(f"unknown rules {sorted(unknown)}; choose from {sorted(RULES)}")
    vector = F.array(*[F.coalesce(F.col(quoted(c)).cast("double"), F.lit(0.0)) for c in features])
    base = persist(frame.withColumn("_vector", vector))
    fit = km.fit_best_of(base, k, len(features), n_init=n_init, seed=seed, features_col="_vector")
    rows = km.assign(base, fit.assign_centres, fit.centres, features_col="_vector", label_col=label).drop("_vector")
    profile = (rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"), *[RULES[r](quoted(c)).alias(c) for c, r in rules.items()])
               .orderBy(label))
    return Segmentation(fit, rows, profile)
