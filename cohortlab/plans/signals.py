"""EEG segments: five-class seizure classification and streaming k-means clustering.

Reads ``eeg_signals``: 178 samples per one-second segment, a class y in 1..5
(seizure, tumour area, healthy area, eyes closed, eyes open) and a split.
The classifier is a 178-45-20-5 perceptron trained on 'train' epoch by
epoch; the epoch with the best 'validation' accuracy (earliest on ties) is
kept and predicts 'test'.  The clustering updates three centres, started at
the three earliest segments, with all segments as one batch.
"""

from __future__ import annotations


import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import clustering as CL
from cohortlab.operators import metrics as ME
from cohortlab.operators import signals as SG
from cohortlab.operators.epochs import CURVE, train_by_epochs
from cohortlab.session import output_dir
from cohortlab.sources.tables import SIGNAL_COLUMNS, read_table
from cohortlab.sources.text import write_delimited

N_CLASSES = 5
HIDDEN = (45, 20)
EPOCHS = 10
ITERATIONS_PER_EPOCH = 20
SEED = 6250
N_CENTRES = 3


def load_seizure_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SG.signal_table(read_table(spark, tables_dir, "eeg_signals"), SIGNAL_COLUMNS)


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    eeg = read_table(spark, tables_dir, "eeg_signals")
    return eeg.select("signal_id", "y", F.array(*SIGNAL_COLUMNS).cast("array<double>").alias("x"))


def _updated_centres(spark: SparkSession, tables_dir: str) -> CL.Centres:
    vectors = _vectors(spark, tables_dir)
    first = vectors.orderBy("signal_id").limit(N_CENTRES).collect()
    start = CL.Centres([list(r.x) for r in first], [0.5] * len(first))
    return CL.online_kmeans_update(vectors, "x", start, decay=1.0, unit="points")


def online_kmeans_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.centres_frame(spark, _updated_centres(spark, tables_dir))


def _clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CL.assign_clusters(_vectors(spark, tables_dir), "x", _updated_centres(spark, tables_dir))


def cluster_contingency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ME.cluster_contingency(_clustered(spark, tables_dir).withColumnRenamed("y", "class"), "cluster", "class")


def cluster_purity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ME.purity(_clustered(spark, tables_dir), "cluster", "y")


class SeizureModel:
    """The trained epochs, their metrics per split, and the chosen best epoch."""

    def __init__(self, signals: DataFrame):
        self.signals = signals
        self.epochs = SG.train_mlp_epochs(signals.where(F.col("split") == "train"), HIDDEN, N_CLASSES, EPOCHS,
                                          ITERATIONS_PER_EPOCH, SEED)
        self.curve = ME.learning_curve(SG.epoch_metrics(self.epochs, signals)).persist()
        best = self.curve.where(F.col("best")).select("epoch").first()
        self.best = self.epochs[(best.epoch if best else EPOCHS) - 1]

    def predictions(self) -> DataFrame:
        return self.best.predict(self.signals)


def _seizure_model(spark: SparkSession, tables_dir: str) -> SeizureModel:
    return SeizureModel(load_seizure_signals(spark, tables_dir))


def seizure_signal_classification(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict every test segment with the best epoch; store it, its metrics and its confusion table."""
    out = out_dir or output_dir(spark, "seizure_classifier")
    sm = _seizure_model(spark, tables_dir)
    sm.best.model.write().overwrite().save(f"{out}/model")
    sm.best.scaler.write().overwrite().save(f"{out}/scaler")
    scored = sm.predictions()
    write_delimited(ME.classification_metrics(scored), f"{out}/metrics")
    write_delimited(ME.confusion_matrix(scored.where(F.col("split") == "test"), N_CLASSES), f"{out}/confusion")
    return scored.where(F.col("split") == "test").select("signal_id", "label", "predicted", "probabilities")


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ME.classification_metrics(_seizure_model(spark, tables_dir).predictions()).select(
        "split", "n", "accuracy", "loss")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    test = _seizure_model(spark, tables_dir).predictions().where(F.col("split") == "test")
    return ME.confusion_matrix(test, N_CLASSES)


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss and accuracy per (epoch, split); ``best`` marks the chosen epoch."""
    return _seizure_model(spark, tables_dir).curve


def learning_curve_columns(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy and loss after each of 500 passes over the training segments; stores the model of the best epoch."""
    fitted = train_by_epochs(load_seizure_signals(spark, tables_dir), N_CLASSES, HIDDEN, seed=SEED)
    fitted.model.save(spark, f"{out_dir or output_dir(spark, 'seizure_epochs')}/model")
    return spark.createDataFrame(fitted.curve, CURVE)


def batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every segment with a trained multinomial linear model applied batch by batch."""
    signals = load_seizure_signals(spark, tables_dir)
    train = signals.where(F.col("split") == "train").select(
        array_to_vector(F.col("signal").cast("array<double>")).alias("features"),
        F.col("label").cast("double").alias("label"))
    fitted = LogisticRegression(family="multinomial", maxIter=50, regParam=1e-3).fit(train)
    make = SG.linear_predictor(fitted.coefficientMatrix.toArray(), np.asarray(fitted.interceptVector.toArray()))
    return SG.score_batches(signals, make, "signal", "signal_id", N_CLASSES, extra_cols=["split", "label"])
