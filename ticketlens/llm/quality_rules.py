"""Quality rules: fixed limits on a document, then robust outliers among its peers.

Every document gets counts of words, symbols, repeated lines and repeated
phrases. Two fixed limits catch texts that are too short or mostly
repetition. The rest is judged against documents of the same language and
source: a minimum-covariance-determinant estimate describes the bulk of each
such group, and documents whose transformed counts lie far from it, by
Mahalanobis distance, are rejected.

Null texts count as empty and fail the length limit. Null languages and
sources form groups of their own. Repeated rows are judged each on its own
and alike. An empty table gives an empty result. Input columns other than the
key, text, language and source are ignored, so no name can clash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.storage import stored
from ticketlens.llm.text_columns import words

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Statistics compared between documents, each with a spread that means nothing
# by itself. It is added to a group's own spread, so estimates stay sound in groups
# of few rows. The first repeated line is not counted: it is no outlier by itself.
# Among peers that repeat nothing, either kind of repetition alone rejects a
# document from a share of 38 % on (0.1 ** 2 * MAX_DISTANCE).
FEATURES = {"word_length": 0.03, "symbols": 0.04, "repeated_lines": 0.1, "repeated_words": 0.1}
CORE_SHARE = 0.75
REFITS = 3
# Squared distance of a document that is still accepted. For four normal
# statistics, one document in 10 million lies beyond it.
MAX_DISTANCE = 38.0
# The core of normal statistics is narrower than the whole by about this factor.
CORE_TO_WHOLE = 1.6


def _repeated_words(ws: Column, bits: Column, low: Column) -> tuple[Column, Callable[[Column], Column]]:
    """Words inside three-word windows that occur at least twice.

    Each window becomes one long: its position in the lowest ``bits``, which
    ``low`` masks, and a hash above. Sorting the longs brings equal windows
    together; equal hashes are confirmed on the words themselves.
    """
    def at(window: Column, k: int) -> Column:
        return F.element_at(ws, (window.bitwiseAND(low) + k).cast("int"))

    windows = F.transform(
        F.sequence(F.lit(1), F.size(ws) - 2),
        lambda i: F.xxhash64(F.element_at(ws, i), F.element_at(ws, i + 1), F.element_at(ws, i + 2))
        .bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")))
    ordered = F.sort_array(windows)

    def repeated(arr: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            hashes = F.call_function("shiftright", a, bits) == F.call_function("shiftright", b, bits)
            return hashes & (at(a, 0) == at(b, 0)) & (at(a, 1) == at(b, 1)) & (at(a, 2) == at(b, 2))

        return F.filter(arr, lambda x, i: F.coalesce(same(x, F.get(arr, i - 1)), F.lit(False))
                        | F.coalesce(same(x, F.get(arr, i + 1)), F.lit(False)))

    return ordered, repeated


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """One row per document: key, groups and the counts that the rules use."""
    base = docs.select(F.col(key).alias("key"), *[F.col(g).alias(f"g{i}") for i, g in enumerate(groups)],
                       F.coalesce(F.col(text), F.lit("")).alias("body"))
    base = base.withColumn("ws", words(F.col("body")))
    ws = F.col("ws")
    # As many bits for positions as this text needs.
    base = base.withColumn("bits", F.length(F.bin(F.size("ws"))))
    low = F.col("low")
    base = base.withColumn("low", F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1)
    ordered, repeated = _repeated_words(ws, F.col("bits"), low)
    base = base.withColumn("ordered", F.when(F.size(ws) >= 3, ordered).otherwise(F.array().cast("array<long>")))
    base = base.withColumn("hits", F.sort_array(F.transform(
        repeated(F.col("ordered")), lambda x: x.bitwiseAND(low))))
    lines = F.filter(F.split("body", "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != "")
    base = base.withColumn("lines", lines)
    hits = F.col("hits")
    covered = F.aggregate(
        F.transform(hits, lambda p, i: F.least(F.coalesce(F.get(hits, i + 1) - p, F.lit(3)), F.lit(3))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return base.select(
        "key", *[f"g{i}" for i in range(len(groups))],
        F.size("ws").cast("long").alias("n_words"),
        F.length(F.array_join("ws", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.size("lines").alias("n_lines"))


def _group_estimate(rows: DataFrame, by: list[str]) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each group's core rows."""
    names = list(FEATURES)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    moments = rows.groupBy(*by).agg(
        *[F.avg(x).alias(f"mean_{i}") for i, x in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"cov_{i}{j}") for i, j in pairs])
    out = moments
    for i, j in pairs:
        cov = CORE_TO_WHOLE * F.col(f"cov_{i}{j}")
        if i == j:
            cov = cov + FEATURES[names[i]] ** 2
        for k in range(j):
            cov = cov - F.col(f"chol_{i}{k}") * F.col(f"chol_{j}{k}")
        out = out.withColumn(f"chol_{i}{j}", F.sqrt(cov) if i == j else cov / F.col(f"chol_{j}{j}"))
    return out.drop(*[f"cov_{i}{j}" for i, j in pairs])


def _with_distance(rows: DataFrame, estimate: DataFrame, by: list[str]) -> DataFrame:
    """Add the squared Mahalanobis distance to the own group's centre, by forward substitution."""
    est = estimate.select(*[F.col(b).alias(f"e_{b}") for b in by],
                          *[c for c in estimate.columns if c not in by])
    same = [F.col(b).eqNullSafe(F.col(f"e_{b}")) for b in by]
    out = rows.join(est, on=same, how="left")
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"mean_{i}")
        for k in range(i):
            rest = rest - F.col(f"chol_{i}{k}") * F.col(f"z_{k}")
        out = out.withColumn(f"z_{i}", rest / F.col(f"chol_{i}{i}"))
    distance = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(FEATURES))), F.lit(0.0))
    return out.withColumn("distance", distance).select(*rows.columns, "distance")


def apply_quality_rules(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts, distance and verdict of every document.

    Returns key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and distance (null where a fixed limit already failed).
    """
    by = [f"g{i}" for i in range(len(groups))]
    stats = stored(text_statistics(docs, key, text, groups), "statistics")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    rows = stats.withColumn("base_failed", failed)
    n = F.greatest(F.col("n_words"), F.lit(1))
    rows = rows.withColumns({
        "word_length": F.log1p(F.col("word_chars") / n),
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        "repeated_lines": F.sqrt(F.greatest(F.col("n_dup_lines") - 1, F.lit(0)) / F.greatest(F.col("n_lines"), F.lit(1))),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / n)})
    peers = rows.filter(~F.col("base_failed")).select(*by, *FEATURES)
    # The first core is what lies nearest to the medians, in units of the fixed spreads.
    medians = peers.groupBy(*by).agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"mean_{i}")
                                       for i, x in enumerate(FEATURES)])
    estimate = medians.withColumns({
        f"chol_{i}{j}": F.lit(spread if i == j else 0.0)
        for i, spread in enumerate(FEATURES.values()) for j in range(i + 1)})
    for _ in range(REFITS):
        measured = _with_distance(peers, stored(estimate, "estimate"), by)
        edges = measured.groupBy(*by).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("edge"))
        edges = stored(edges, "edges").select(*[F.col(b).alias(f"e_{b}") for b in by], "edge")
        core = measured.join(edges, on=[F.col(b).eqNullSafe(F.col(f"e_{b}")) for b in by])
        estimate = _group_estimate(core.filter(F.col("distance") <= F.col("edge")), by)
    judged = _with_distance(rows, stored(estimate, "estimate"), by)
    distance = F.when(~F.col("base_failed"), F.col("distance"))
    return judged.select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).alias("kept"), distance.alias("distance"))
