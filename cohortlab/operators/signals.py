"""Fixed-length signals: array columns, a multilayer perceptron, and batch scoring.

Signals are ``array<float>`` columns.  Classifiers are ``pyspark.ml`` models
trained epoch by epoch (each epoch continues from the previous weights), so
a learning curve and the best epoch by validation accuracy come from one
training run.  ``score_batches`` applies any caller-supplied predictor to
Arrow batches inside the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.scalar import argmax, softmax
from cohortlab.operators.metrics import classification_metrics


def signal_table(df: DataFrame, sample_cols: Sequence[str], label: str = "y", id_col: str = "signal_id",
                 keep: Sequence[str] = ("split",)) -> DataFrame:
    """(id, *keep, signal array<float>, label 0-based) from one column per sample."""
    return df.select(id_col, *keep, F.array(*[F.col(c) for c in sample_cols]).cast("array<float>").alias("signal"),
                     (F.col(label) - 1).cast("int").alias("label"))


@dataclass
class EpochModel:
    epoch: int
    scaler: StandardScalerModel
    model: MultilayerPerceptronClassificationModel

    def predict(self, df: DataFrame, input_col: str = "signal") -> DataFrame:
        """Add ``probabilities`` (array<double>) and ``predicted`` (largest probability, ties lower)."""
        vec = df.withColumn("_raw", array_to_vector(F.col(input_col).cast("array<double>")))
        scored = self.model.transform(self.scaler.transform(vec))
        return (scored.withColumn("probabilities", vector_to_array("probability"))
                .withColumn("predicted", argmax("probabilities"))
                .drop("_raw", "_scaled", "rawPrediction", "probability", "prediction"))


def train_mlp_epochs(train: DataFrame, hidden: Sequence[int] = (45, 20), n_classes: int = 5, epochs: int = 10,
                     iterations_per_epoch: int = 20, seed: int = 6250, input_col: str = "signal",
                     label: str = "label") -> list[EpochModel]:
    """Train a sigmoid multilayer perceptron, returning the model after every epoch."""
    vec = train.select(array_to_vector(F.col(input_col).cast("array<double>")).alias("_raw"),
                       F.col(label).cast("double").alias("_label"))
    scaler = StandardScaler(withMean=True, withStd=True, inputCol="_raw", outputCol="_scaled").fit(vec)
    data = scaler.transform(vec).persist()
    dim = len(data.select("_raw").first()[0])
    layers = [dim, *hidden, n_classes]
    models, weights = [], None
    for epoch in range(1, epochs + 1):
        mlp = MultilayerPerceptronClassifier(layers=layers, maxIter=iterations_per_epoch, seed=seed,
                                             featuresCol="_scaled", labelCol="_label", blockSize=128)
        if weights is not None:
            mlp.setInitialWeights(weights)
        fitted = mlp.fit(data)
        weights = fitted.weights
        models.append(EpochModel(epoch, scaler, fitted))
    data.unpersist()
    return models


def epoch_metrics(models: list[EpochModel], df: DataFrame, by: Sequence[str] = ("split",)) -> DataFrame:
    """classification_metrics of every epoch's model, with an ``epoch`` column."""
    parts = [classification_metrics(m.predict(df), by).withColumn("epoch", F.lit(m.epoch)) for m in models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("epoch", *by, "n", "accuracy", "loss")


def score_batches(df: DataFrame, make_predictor: Callable[[], Callable[[list], np.ndarray]], input_col: str,
                  id_col: str, n_outputs: int, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Apply a caller-supplied model to every row, batch by batch, inside the executors.

    ``make_predictor()`` runs once per task and returns a function from a
    list of inputs (fixed-size arrays, or ragged nested sequences) to a
    (rows, n_outputs) array of logits.  Returns id, logits, probabilities
    (softmax) and the predicted class (largest logit, ties lower).
    """
    base = df.select(id_col, *extra_cols, input_col)
    schema = T.StructType([base.schema[id_col], *[base.schema[c] for c in extra_cols],
                           T.StructField("logits", T.ArrayType(T.DoubleType()))])

    def run(batches):
        predictor = make_predictor()
        for pdf in batches:
            if pdf.empty:
                continue
            logits = np.asarray(predictor(list(pdf[input_col])), dtype=np.float64).reshape(len(pdf), n_outputs)
            out = pdf[[id_col, *extra_cols]].copy()
            out["logits"] = list(logits)
            yield out

    scored = base.mapInPandas(run, schema)
    return scored.withColumn("probabilities", softmax("logits")).withColumn("predicted", argmax("logits"))


def linear_predictor(weights: np.ndarray, bias: np.ndarray) -> Callable[[], Callable[[list], np.ndarray]]:
    """A predictor factory for a linear model: logits = x W^T + b."""
    w = np.asarray(weights, dtype=np.float64)
    b = np.asarray(bias, dtype=np.float64)

    def make():
        def predict(rows: list) -> np.ndarray:
            return np.stack([np.asarray(r, dtype=np.float64) for r in rows]) @ w.T + b
        return predict

    return make


def fading_memory(decay: float = 0.5) -> Callable[[], Callable[[list], np.ndarray]]:
    """A predictor factory for visit sequences: a recurrent model of one state with fixed category weights.

    Each visit turns the state h into tanh(decay * h + the weights of its
    distinct categories); the logits are -h and h.
    """
    def make():
        def predict(rows: list) -> np.ndarray:
            states = []
            for visits in rows:
                state = 0.0
                for visit in visits:
                    codes = np.unique(np.asarray(visit, dtype=np.int64))
                    state = np.tanh(decay * state + ((37 * codes % 129 - 64) / 64).sum())
                states.append(state)
            return np.stack([-np.array(states), np.array(states)], axis=1)
        return predict

    return make
