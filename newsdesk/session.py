"""Spark session helpers shared by the jobs, the command line and the tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "newsdesk") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive query execution stays on so that Spark coalesces small shuffle
    partitions, converts joins to broadcast joins from runtime sizes and
    splits skewed join partitions.  Streaming state lives in RocksDB so that
    large dedup and aggregation state spills to local disk instead of the
    heap.  ``master`` and ``shuffle_partitions`` are left to the cluster
    configuration when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               # Checkpoints of intermediates are removed by Spark once no
               # plan refers to them any more.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Raw pages reach 20 KB; smaller Arrow batches keep Python
               # workers' memory flat when pages are parsed.
               .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2000"))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the whole cluster for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir``.  Without that setting, a
    local run gets a new temporary folder and a cluster run fails, as its
    executors could not see such a folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext.getCheckpointDir()
        path = jdir if jdir else None
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        path = tempfile.mkdtemp(prefix="newsdesk-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below :func:`shared_dir` for one run."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Compute ``df`` once and cut its lineage into :func:`shared_dir`.

    Used for small intermediates that a plan reads several times (monthly
    counts, trending pairs, bucket tables), so the large input behind them is
    scanned once; the reliable checkpoint also survives executor loss.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whichever store its path names."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
