"""Quality rules: statistics of a text, and robust multivariate outliers among them.

Documents that are too short or mostly repeat themselves fail outright.  The
others are judged against their own language and source: the centre and
covariance of the most concentrated part of the group (minimum covariance
determinant, by concentration steps) describe its normal text, and documents
far from it by Mahalanobis distance are rejected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.words import WORD, words_of
from cohortlab.session import checkpoint

#: The judged statistics, each with the spread that is always allowed: one standard deviation of harmless variation.
FEATURES = {"word_length": 0.15, "symbols": 0.25, "repeats": 0.2, "duplicate_lines": 0.2}


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside 3-word windows that occur at least twice in the text."""
    window = F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("i")))
    df = df.select("*", F.sort_array(window).alias("_windows")).drop("_words")
    same = lambda x, i: F.coalesce(F.get("_windows", i)["h"] == x["h"], F.lit(False))
    starts = F.transform(F.filter("_windows", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])
    df = df.select("*", F.sort_array(starts).alias("_starts")).drop("_windows")
    covered = F.aggregate(
        F.transform("_starts", lambda s, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - s, F.lit(3)))),
        F.lit(0), lambda a, b: a + b)
    return df.select("*", covered.cast("long").alias("n_repeat_words")).drop("_starts")


def quality_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                       source: str = "source") -> DataFrame:
    """One row of counts per row of ``docs``, with its language and source."""
    plain = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(plain, "\n"), lambda line: line.rlike(WORD))
    return _with_repeats(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"),
        F.regexp_count(plain, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("_lines"), words_of(F.col(text)).alias("_words")).select(
        "doc_id", "lang", "source", "n_symbols", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), "_words"))


def _features() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    return [F.log(F.greatest("word_chars", F.lit(1)) / words).alias("word_length"),
            F.log1p(20 * F.col("n_symbols") / words).alias("symbols"),
            (F.col("n_repeat_words") / words).alias("repeats"),
            (F.col("n_dup_lines") / words * 10).alias("duplicate_lines")]


def _chi2(q: float, dof: int) -> float:
    """P(X <= q) of a chi-squared variable with an even number of degrees of freedom."""
    return 1 - math.exp(-q / 2) * sum((q / 2) ** k / math.factorial(k) for k in range(dof // 2))


def _chi2_quantile(p: float, dof: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(80):
        low, high = (low, mid) if _chi2(mid := (low + high) / 2, dof) >= p else (mid, high)
    return high


def _estimate(points: DataFrame, consistency: float) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each group's points."""
    names = list(FEATURES)
    moments = points.groupBy("cell").agg(
        *[F.avg(a).alias(f"m_{a}") for a in names],
        *[F.covar_pop(a, b).alias(f"c_{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1]])
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = F.col(f"c_{a}_{b}") * F.lit(consistency) + F.lit(FEATURES[a] ** 2 if a == b else 0.0)
            for k in names[:j]:
                rest = rest - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
            moments = moments.withColumn(f"l_{a}_{b}", F.sqrt(rest) if a == b else rest / F.col(f"l_{b}_{b}"))
    return moments.select("cell", *[f"m_{a}" for a in names],
                          *[f"l_{a}_{b}" for i, a in enumerate(names) for b in names[: i + 1]])


def _distances(points: DataFrame, estimate: DataFrame, how: str = "inner") -> DataFrame:
    """Add the squared Mahalanobis distance of each point from its group's centre."""
    names = list(FEATURES)
    out = points.join(estimate, "cell", how)
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        out = out.withColumn(f"z_{a}", rest / F.col(f"l_{a}_{a}"))
    return out.select(*points.columns, sum(F.col(f"z_{a}") * F.col(f"z_{a}") for a in names).alias("distance2"))


def reject_outliers(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, core: float = 0.75,
                    steps: int = 3, confidence: float = 0.9999, min_group: int = 50, **columns: str) -> DataFrame:
    """Counts and verdict of each row of ``docs``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, distance2``; other columns are ignored.
    A null, blank or short text fails the base rules, and so does one whose
    repeated windows hold over ``max_repeat_percent`` of its words.  Null
    languages and sources form groups of their own.  Sources with fewer than
    ``min_group`` judged documents in a language are judged together.
    ``core`` is the share of a group that must fit the estimate.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    stats = checkpoint(quality_statistics(docs, **columns)).withColumn("base_failed", failed)
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("null"))
    judged = stats.where("not base_failed").select("lang", "source", *_features())
    sizes = judged.groupBy("lang", "source").agg(F.count("*").alias("n"))
    cells = checkpoint(sizes.select("lang", "source", F.when(F.col("n") >= min_group, F.concat_ws(
        "\n", name("lang"), name("source"))).otherwise(name("lang")).alias("cell")).select(
        F.col("lang").alias("_l"), F.col("source").alias("_s"), "cell"))
    in_cell = F.col("lang").eqNullSafe(F.col("_l")) & F.col("source").eqNullSafe(F.col("_s"))
    points = judged.join(cells, in_cell).select("cell", *FEATURES)

    # Start from medians and the allowed spread, then let each group concentrate on its closest points.
    start = points.groupBy("cell").agg(*[F.percentile_approx(a, 0.5).alias(f"m_{a}") for a in FEATURES])
    names = list(FEATURES)
    estimate = start.select("*", *[F.lit(FEATURES[a] if a == b else 0.0).alias(f"l_{a}_{b}")
                                   for i, a in enumerate(names) for b in names[: i + 1]])
    inner = _chi2_quantile(core, len(FEATURES))
    consistency = core / _chi2(inner, len(FEATURES) + 2)
    for _ in range(steps):
        near = _distances(points, estimate)
        limit = near.groupBy("cell").agg(F.percentile_approx("distance2", core, 1000).alias("limit"))
        estimate = checkpoint(_estimate(near.join(limit, "cell").where("distance2 <= limit"), consistency))
    scored = _distances(stats.join(cells, in_cell, "left").select(*stats.columns, "cell", *_features()), estimate, "left")
    return scored.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance2", F.lit(0.0)) <= F.lit(
        _chi2_quantile(confidence, len(FEATURES))))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance2")
