"""Choice of learning rate and regularization of the logistic model by cross-validation.

The models of one fold differ only in their two parameters, so a single pass
over the fold's training samples fits all of them side by side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.scalar import sigmoid
from cohortlab.operators.indexing import lookup_join
from cohortlab.operators.learning import bound_samples, fit_in_order, widened
from cohortlab.operators.metrics import grouped_auc
from cohortlab.session import checkpoint


def _fit_settings(settings: list[tuple[float, float]]):
    rate = np.array([[eta] for eta, _ in settings])
    decay = np.array([[1.0 - 2.0 * mu * eta] for eta, mu in settings])

    def fit(samples: Iterator[tuple]) -> pd.DataFrame:
        weights = np.zeros((len(settings), 0))
        for at, values, label in samples:
            weights = widened(weights, int(at.max(initial=-1)) + 1)
            own = weights[:, at]
            p = 0.5 * (1.0 + np.tanh(0.5 * (own @ values)))
            weights[:, at] = decay * own - rate * (p - label)[:, None] * values
        used = np.flatnonzero(weights.any(axis=0))
        return pd.DataFrame({"idx": used, "weights": list(weights[:, used].T)})

    return fit


def cross_validate(samples: DataFrame, etas: Sequence[float], mus: Sequence[float], folds: int,
                   order_col: str = "patient_id", max_rows: int | None = None) -> DataFrame:
    """``eta, mu, n, loss, auc, best`` of every pair of parameters over sparse samples with a ``fold`` from 0 on.

    A fold is scored by models fitted on the other folds, in one pass of stochastic
    gradient descent in ascending ``order_col`` over all their samples, or at most ``max_rows``.
    Loss and ROC area are taken over all folds together; ``best`` marks the least
    loss, of equal ones the smallest ``eta``, then ``mu``.  Without samples the
    result is empty.
    """
    settings = list(product(sorted(etas), sorted(mus)))
    samples = checkpoint(samples.select(order_col, "label", "indices", "values", "fold"))
    others = F.array_remove(F.sequence(F.lit(0), F.lit(folds - 1)), F.col("fold"))
    training = samples.withColumn("held_out", F.explode(others))
    if max_rows is not None:
        training = bound_samples(training, ["held_out"], order_col, max_rows)
    schema = T.StructType([training.schema["held_out"], T.StructField("idx", T.IntegerType()),
                           T.StructField("weights", T.ArrayType(T.DoubleType()))])
    weights = checkpoint(fit_in_order(training, ["held_out"], order_col, _fit_settings(settings), schema)
                         .withColumnRenamed("held_out", "fold"))

    entries = samples.select(order_col, "fold", F.inline(F.arrays_zip(F.col("indices").alias("idx"), F.col("values").alias("value"))))
    margins = lookup_join(entries, weights, ["fold", "idx"]).groupBy(order_col).agg(F.array(*[
        F.sum(F.col("weights")[i] * F.col("value")) for i in range(len(settings))]).alias("margins"))
    of_setting = F.array(*[F.struct(F.lit(eta).alias("eta"), F.lit(mu).alias("mu"), F.coalesce(F.col("margins")[i], F.lit(0.0)).alias("margin"))
                           for i, (eta, mu) in enumerate(settings)])
    scored = checkpoint(samples.join(margins, order_col, "left").select("label", F.inline(of_setting)))

    # ln(1 + exp(x)) without overflow, where x is the margin towards the wrong class.
    wrong = F.when(F.col("label") == 1, -F.col("margin")).otherwise(F.col("margin"))
    loss = F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs("margin")))
    areas = grouped_auc(scored.withColumn("score", F.round(sigmoid("margin"), 10)), ["eta", "mu"])
    result = scored.groupBy("eta", "mu").agg(F.count("*").alias("n"), F.avg(loss).alias("loss")).join(areas, ["eta", "mu"])
    return result.withColumn("best", F.row_number().over(Window.orderBy("loss", "eta", "mu")) == 1)
