"""Streaming k-means over a Structured Streaming source.

Each micro-batch updates the centres once (see ``online_kmeans_update``).
The model after batch n is stored under ``state_path/batch=n``; a batch
starts from the newest stored model of an earlier batch.  A replayed batch
(after a failure between the update and the source commit) therefore
recomputes the same model from the same predecessor and overwrites it, so
no micro-batch is counted twice, and a restarted query continues from the
last committed model.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.clustering import Centres, online_kmeans_update


def _state(spark: SparkSession, state_path: str, before: int | None = None) -> tuple[int, Centres] | None:
    try:
        stored = spark.read.parquet(f"{state_path}/models")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None  # no batch has stored a model yet
    if before is not None:
        stored = stored.where(F.col("batch") < before)
    last = stored.agg(F.max("batch")).first()[0]
    if last is None:
        return None
    rows = sorted(stored.where(F.col("batch") == last).collect(), key=lambda r: r.cluster)
    return int(last), Centres([list(r.center) for r in rows], [float(r.weight) for r in rows])


def latest_centres(spark: SparkSession, state_path: str) -> DataFrame:
    """The newest stored model as (batch, cluster, weight, center)."""
    stored = spark.read.parquet(f"{state_path}/models")
    last = stored.agg(F.max("batch")).first()[0]
    return stored.where(F.col("batch") == last).select("batch", "cluster", "weight", "center")


def online_kmeans_stream(stream: DataFrame, features: str, initial: Centres, state_path: str,
                         decay: float = 1.0, unit: str = "points", available_now: bool = True):
    """Start the streaming update; returns the running ``StreamingQuery``."""
    spark = stream.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        previous = _state(spark, state_path, before=batch_id)
        model = previous[1] if previous else initial
        if not batch.isEmpty():
            model = online_kmeans_update(batch, features, model, decay, unit)
        rows = [(batch_id, c, w, v) for c, w, v in model.rows()]
        (spark.createDataFrame(rows, "batch long, cluster int, weight double, center array<double>")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(f"{state_path}/models"))

    writer = (stream.writeStream.foreachBatch(update)
              .option("checkpointLocation", f"{state_path}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
