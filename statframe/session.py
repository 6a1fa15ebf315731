"""Session-level helpers: the shared work folder and table loading.

Jobs that write files (Parquet sinks, CSV round trips, quarantine tables, stream
checkpoints) put them under the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder is shared storage, so a lost executor never loses a file
another stage still needs.  Only when the setting is absent (a laptop, a test run) do
we create a private folder and register it as the checkpoint folder ourselves.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering a private one only if none is set.

    A folder named in ``spark.checkpoint.dir`` is also registered with the SparkContext
    so that ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="statframe-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder path for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/statframe/{job}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; selecting ``columns`` lets the scan prune the rest."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a frame reading it.

    Used for small aggregated tables that later steps read several times (each read
    would otherwise replay the scan and aggregation), and before iterative work, so
    that a lost executor re-reads checkpointed blocks instead of the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``partitions`` tasks (default: the cluster's parallelism).

    A small input stored as one file arrives as one partition, and heavy per-row work
    (regular expressions over long text, many derived rows per input row) would then
    run in a single task.  Inputs that already have enough partitions, as any large
    table does, are returned unchanged, so no shuffle is added at scale.
    """
    try:
        target = partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # sessions without RDD access (a remote client) keep the input's partitioning
        return df
    if current >= target:
        return df
    return df.repartition(target)
