"""Session construction and the shared folders every job relies on.

Iterative operators cut their lineage with reliable checkpoints, and jobs
write their results to a shared folder.  Both must live on storage that all
executors see, so they are read from the session: ``spark.checkpoint.dir``
for checkpoints and ``cohortlab.output.dir`` for job outputs.  Only a local
session (tests, a laptop) gets a fresh temporary folder when none is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortlab",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the operators assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in _DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``.
    A local session without either gets a fresh temporary folder; a cluster
    session without either is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="cohortlab-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and cut its lineage.

    The rows are persisted while the checkpoint is written, so the plan runs
    once rather than once for the action and again for the checkpoint file.
    """
    checkpoint_dir(df.sparkSession)
    held = df.persist()
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def _output_root(spark: SparkSession) -> str:
    root = spark.conf.get("cohortlab.output.dir", None) or checkpoint_dir(spark).rstrip("/") + "/cohortlab-output"
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """The one folder that all runs of ``job`` write to, so that a rerun replaces earlier results."""
    return f"{_output_root(spark)}/{job}"


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``.

    It lies under ``cohortlab.output.dir`` when set, else beside the
    checkpoints, so that it is shared storage whenever checkpoints are.
    """
    return f"{_output_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
