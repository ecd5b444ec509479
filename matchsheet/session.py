"""Session helpers: a builder with sensible defaults and the reliable checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "matchsheet", **conf: str) -> SparkSession:
    """Build (or reuse) a session configured for the jobs in this package.

    AQE stays on so joins against small lookup tables can switch to broadcast at run time and
    skewed shuffle partitions are split. Timestamps are handled in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``SparkContext.setCheckpointDir`` or the ``spark.checkpoint.dir``
    setting. Jobs that cut lineage or keep state write below it, so it must be a folder every
    executor can reach (HDFS, object store, shared file system).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where two jobs must see exactly the same rows (for example a sampled range partitioning
    and the offsets computed from it), and so that a lost executor does not force a recompute of
    the whole upstream plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    Used for tables that feed several later steps of one job (cleaned staging tables, the
    dimensions every fact joins): they are computed once instead of once per consumer, a lost
    executor re-reads files instead of recomputing the upstream plan, and the re-read table has
    real file sizes, so the planner picks broadcast or shuffle joins from measured sizes and later
    steps prune columns and push filters into the scan.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    """Let jobs that run inside the block hand rows to Python in Arrow batches of about ``most_bytes`` at most.

    A batch ends with the row that reaches the limit. Spark's own limit, 64 MB, is meant for narrow rows: a Python
    worker holds two batches, and an executor has a worker per core.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(most_bytes))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
