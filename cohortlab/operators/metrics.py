"""Evaluation: ROC curve and area, cluster purity, classification metrics, confusion matrix.

The ROC curve is built from per-score class counts and distributed running
sums, so the number of distinct scores is not limited by one task.  The
area is the Mann-Whitney statistic over those counts: ties count one half.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.indexing import running_totals


def _score_counts(scored: DataFrame, score_col: str, label_col: str) -> DataFrame:
    return scored.where(F.col(score_col).isNotNull()).groupBy(F.col(score_col).cast("double").alias("threshold")).agg(
        F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label_col) == 1, 0).otherwise(1)).cast("long").alias("neg"))


def _class_totals(counts: DataFrame) -> tuple[int, int]:
    row = counts.agg(F.sum("pos"), F.sum("neg")).first()
    return int(row[0] or 0), int(row[1] or 0)


def roc_curve(scored: DataFrame, score_col: str = "score", label_col: str = "label") -> DataFrame:
    """(threshold, fpr, tpr) for every distinct score, plus a start point (null, 0, 0).

    At threshold t, tpr = positives scoring >= t / positives and fpr likewise
    for negatives.  Collinear points are kept.  Rates are null when a class is
    absent.
    """
    counts = _score_counts(scored, score_col, label_col)
    n_pos, n_neg = _class_totals(counts)
    cum = running_totals(counts, [F.desc("threshold")], ["pos", "neg"])
    def rate(c, n):
        return F.try_divide(F.col(c).cast("double"), F.lit(n).cast("double"))

    points = cum.select("threshold", rate("neg_cum", n_neg).alias("fpr"), rate("pos_cum", n_pos).alias("tpr"))
    spark = scored.sparkSession
    start = spark.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    if n_pos == 0 or n_neg == 0:
        start = start.select("threshold", F.lit(None).cast("double").alias("fpr") if n_neg == 0 else "fpr",
                             F.lit(None).cast("double").alias("tpr") if n_pos == 0 else "tpr")
    return start.unionByName(points)


def roc_auc(scored: DataFrame, score_col: str = "score", label_col: str = "label") -> DataFrame:
    """One row (auc, n_pos, n_neg); auc is null when a class is absent."""
    counts = _score_counts(scored, score_col, label_col)
    cum = running_totals(counts, [F.desc("threshold")], ["pos"])
    above = F.col("pos_cum") - F.col("pos")
    return cum.agg(
        F.try_divide(F.sum(F.col("neg") * (above + F.col("pos") / F.lit(2.0))),
                     (F.sum("pos") * F.sum("neg")).cast("double")).alias("auc"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("n_neg"))


def grouped_auc(scored: DataFrame, by: Sequence[str], score_col: str = "score", label_col: str = "label") -> DataFrame:
    """``(*by, auc)``: the ROC area of each group; null when a class is absent.

    All groups share one distributed running sum, so the scores of a group never
    have to fit in one task.
    """
    is_one = F.col(label_col) == 1
    counts = scored.groupBy(*by, F.col(score_col).alias("_score")).agg(F.count_if(is_one).alias("pos"), F.count_if(~is_one).alias("neg"))
    cum = running_totals(counts, [*by, F.desc("_score")], ["pos"])
    before = F.min(F.col("pos_cum") - F.col("pos"))
    pairs = F.sum(F.col("neg") * (F.col("pos_cum") - F.col("pos") / 2)) - before * F.sum("neg")
    return cum.groupBy(*by).agg(F.try_divide(pairs, (F.sum("pos") * F.sum("neg")).cast("double")).alias("auc"))


def cluster_contingency(df: DataFrame, cluster: str = "cluster", label: str = "label") -> DataFrame:
    """Rows per (cluster, class)."""
    return df.groupBy(cluster, label).agg(F.count(F.lit(1)).alias("count"))


def purity(df: DataFrame, cluster: str = "cluster", label: str = "label") -> DataFrame:
    """One row (purity, n): sum over clusters of the largest class count, divided by all rows."""
    table = cluster_contingency(df, cluster, label)
    best = table.groupBy(cluster).agg(F.max("count").alias("_best"), F.sum("count").alias("_n"))
    return best.agg(F.try_divide(F.sum("_best").cast("double"), F.sum("_n").cast("double")).alias("purity"),
                    F.sum("_n").cast("long").alias("n"))


def classification_metrics(scored: DataFrame, by: Sequence[str] = ("split",), label: str = "label",
                           predicted: str = "predicted", probabilities: str = "probabilities") -> DataFrame:
    """Per group: rows, accuracy in percent, and mean cross-entropy -ln p(true class)."""
    p_true = F.element_at(F.col(probabilities), F.col(label) + 1)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(100.0) * F.avg(F.when(F.col(predicted) == F.col(label), 1.0).otherwise(0.0))).alias("accuracy"),
        F.avg(-F.log(F.greatest(p_true, F.lit(1e-300)))).alias("loss"))


def confusion_matrix(scored: DataFrame, n_classes: int, label: str = "label",
                     predicted: str = "predicted") -> DataFrame:
    """Every (true, predicted) cell with its count and the rate within the true class."""
    spark = scored.sparkSession
    grid = (spark.range(1).select(F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))).alias("true_class"))
            .select("true_class", F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))).alias("predicted_class")))
    counts = scored.groupBy(F.col(label).alias("true_class"), F.col(predicted).alias("predicted_class")).agg(
        F.count(F.lit(1)).alias("count"))
    cells = grid.join(counts, ["true_class", "predicted_class"], "left").select(
        F.col("true_class").cast("int"), F.col("predicted_class").cast("int"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    row_total = F.sum("count").over(Window.partitionBy("true_class"))
    return cells.withColumn("rate", F.try_divide(F.col("count").cast("double"), row_total.cast("double")))


def learning_curve(metrics: DataFrame, select_split: str = "validation") -> DataFrame:
    """Per (epoch, split) metrics with ``best`` marking the earliest epoch of top accuracy on ``select_split``."""
    chosen = metrics.where(F.col("split") == select_split).select(
        "epoch", F.row_number().over(Window.orderBy(F.desc("accuracy"), F.asc("epoch"))).alias("_r"))
    best = chosen.where(F.col("_r") == 1).select("epoch", F.lit(True).alias("best"))
    return metrics.join(F.broadcast(best), "epoch", "left").withColumn("best", F.coalesce("best", F.lit(False)))
