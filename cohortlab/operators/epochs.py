"""A perceptron trained by whole passes over rows that stay distributed.

The rows are packed once into cached blocks of matrices.  A pass sends the
current weights to every block, and each block answers with its gradient and
its counts of right answers; the answers are summed in a tree, so the driver
receives a few vectors as long as the weights however many rows there are.  A
lost block is packed again from the table.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Layers = list[tuple[np.ndarray, np.ndarray]]

CURVE = "epoch int, split string, n long, accuracy double, loss double, best boolean"


@dataclass
class Perceptron:
    """Weights and bias of each layer, and the mean and scale that its inputs are brought to."""

    mean: np.ndarray
    scale: np.ndarray
    layers: Layers

    def predictor(self) -> Callable[[], Callable[[list], np.ndarray]]:
        """The model as ``score_batches`` takes it."""
        mean, scale, layers = self.mean, self.scale, self.layers

        def make():
            def predict(rows: list) -> np.ndarray:
                out = (np.stack([np.asarray(r, dtype=np.float64) for r in rows]) - mean) / scale
                for weights, bias in layers[:-1]:
                    out = np.tanh(out @ weights + bias)
                return out @ layers[-1][0] + layers[-1][1]
            return predict

        return make

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per layer; row 0 holds the mean and scale of the inputs."""
        rows = [(0, self.scale.tolist(), self.mean.tolist())]
        rows += [(k, w.ravel().tolist(), b.tolist()) for k, (w, b) in enumerate(self.layers, 1)]
        spark.createDataFrame(rows, "layer int, weights array<double>, bias array<double>").coalesce(1).write.mode(
            "overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Perceptron:
        first, *layers = spark.read.parquet(path).orderBy("layer").collect()
        return cls(np.array(first.bias), np.array(first.weights),
                   [(np.array(r.weights).reshape(-1, len(r.bias)), np.array(r.bias)) for r in layers])


@dataclass
class Training:
    """The best model and ``(epoch, split, n, accuracy, loss, best)`` of every epoch."""

    model: Perceptron
    curve: list[tuple] = field(default_factory=list)


def measure(layers: Layers) -> Callable[[tuple], np.ndarray]:
    """A function from a block of rows to one vector: rows, hits and loss of both splits, then the gradient.

    The gradient is that of the summed loss of the training rows, layer by layer, weights before bias.
    """
    def of_block(block: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        inputs, label, train = block
        outputs, at = [inputs], np.arange(len(label))
        for weights, bias in layers[:-1]:
            outputs.append(np.tanh(outputs[-1] @ weights + bias))
        logits = outputs[-1] @ layers[-1][0] + layers[-1][1]
        logits -= logits.max(axis=1, keepdims=True)
        log_p = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
        hit, loss = log_p.argmax(axis=1) == label, -log_p[at, label]
        counts = [v[rows].sum() for rows in (train, ~train) for v in (np.ones(len(label)), hit, loss)]
        delta = np.exp(log_p)
        delta[at, label] -= 1
        delta[~train] = 0
        parts = []
        for (weights, _), out in zip(reversed(layers), reversed(outputs)):
            parts += [delta.sum(axis=0), (out.T @ delta).ravel()]
            delta = delta @ weights.T * (1 - out**2)
        return np.concatenate([counts, *reversed(parts)])

    return of_block


def _unpack(flat: np.ndarray, sizes: Sequence[int]) -> Layers:
    layers, at = [], 0
    for n_in, n_out in zip(sizes, sizes[1:]):
        end = at + n_in * n_out
        layers.append((flat[at:end].reshape(n_in, n_out), flat[end : end + n_out]))
        at = end + n_out
    return layers


def train_by_epochs(rows: DataFrame, n_classes: int, hidden: Sequence[int] = (45, 20), epochs: int = 500,
                    rate: float = 0.01, seed: int = 6250, input_col: str = "signal", label: str = "label",
                    split: str = "split", block_rows: int = 4096) -> Training:
    """Train on the rows of split 'train' and choose the epoch by its accuracy on split 'validation'.

    An epoch is one pass over all training rows and one step of adaptive moment
    estimation (Adam) with the mean gradient.  Both splits are scored with the
    weights after the epoch, in the pass that also yields the next gradient.  The
    earliest epoch with the highest validation accuracy is the best one; without
    validation rows none is marked and the last model is returned.  Other splits
    and rows without input or label are left out; without training rows a
    ``ValueError`` is raised.
    """
    used = rows.where(F.col(split).isin("train", "validation") & F.col(input_col).isNotNull() & F.col(label).isNotNull())
    inputs = F.col(input_col).cast("array<double>")
    train = used.where(F.col(split) == "train").select(array_to_vector(inputs).alias("inputs"))
    if train.isEmpty():
        raise ValueError("there are no training rows")
    stats = train.select(Summarizer.metrics("mean", "std").summary(F.col("inputs")).alias("s")).first().s
    mean, scale = stats["mean"].toArray(), stats["std"].toArray()
    scale = np.where(scale > 0, scale, 1.0)

    def pack(part: Iterator) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        while some := list(islice(part, block_rows)):
            values, labels, train = zip(*some)
            yield (np.array(values) - mean) / scale, np.array(labels, dtype=np.int64), np.array(train, dtype=bool)

    blocks = used.select(inputs, F.col(label).cast("int"), F.col(split) == "train").rdd.mapPartitions(pack).persist(
        StorageLevel.MEMORY_AND_DISK)
    sizes, draw = [len(mean), *hidden, n_classes], np.random.default_rng(seed)
    flat = np.concatenate([np.append(draw.normal(0, n_in**-0.5, n_in * n_out), np.zeros(n_out))
                           for n_in, n_out in zip(sizes, sizes[1:])])
    first, second = np.zeros_like(flat), np.zeros_like(flat)
    curve, best_epoch, best_hits, best = [], None, -1.0, flat
    try:
        for done in range(epochs + 1):
            answer = blocks.map(measure(_unpack(flat, sizes))).treeReduce(operator.add)
            counts, gradient = answer[:6].reshape(2, 3), answer[6:] / answer[0]
            if done:
                curve += [(done - 1, name, int(n), 100.0 * hits / n, loss / n)
                          for name, (n, hits, loss) in zip(("train", "validation"), counts.tolist()) if n]
                if counts[1, 0] == 0:
                    best = flat
                elif counts[1, 1] > best_hits:
                    best_epoch, best_hits, best = done - 1, counts[1, 1], flat
            first = 0.9 * first + 0.1 * gradient
            second = 0.999 * second + 0.001 * gradient**2
            step = first / (1 - 0.9 ** (done + 1)) / (np.sqrt(second / (1 - 0.999 ** (done + 1))) + 1e-8)
            flat = flat - rate * step
    finally:
        blocks.unpersist()
    return Training(Perceptron(mean, scale, _unpack(best, sizes)), [(*row, row[0] == best_epoch) for row in curve])
