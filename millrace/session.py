"""Session settings and the shared working folder.

Every job reads and writes times as UTC wall clock, so each entry point pins the
session time zone.  Jobs that write (streams, versioned tables, exports) put their
output and checkpoints under the folder the cluster names in ``spark.checkpoint.dir``,
which all executors can reach.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


#: Bytes of rows that Spark and a Python worker exchange at once.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand long texts to Python workers a few megabytes at a time.

    Spark otherwise counts rows, and both it and the worker hold a whole batch, several
    times over while it grows.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


# Target bytes per scan split and per shuffle partition.  Both keep a task's input
# well inside executor memory; AQE starts shuffles at a high partition count and
# merges partitions up to the advisory size, so one setting serves small and very
# large inputs.
PARTITION_BYTES = "256m"
INITIAL_SHUFFLE_PARTITIONS = 4000


def builder(app_name: str = "millrace", master: str | None = None, shuffle_partitions: int | None = None):
    """A session builder with the settings these jobs assume.

    AQE stays on so shuffle partition counts and skewed joins are re-planned at run
    time, starting from ``INITIAL_SHUFFLE_PARTITIONS`` and coalescing to about
    ``PARTITION_BYTES`` each; scans split files at the same size; streaming state
    lives in RocksDB so per-key state (machines, windows, record positions) can
    outgrow executor memory; the UI is off because jobs run unattended.  Stateful
    streams fix their partition count at the first checkpoint, so
    ``shuffle_partitions`` should be set before a stream first starts.
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", PARTITION_BYTES)
        .config("spark.sql.files.maxPartitionBytes", PARTITION_BYTES)
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    elif not (master or "").startswith("local"):
        b = b.config("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(INITIAL_SHUFFLE_PARTITIONS))
    return b


def spread(df, spark: SparkSession | None = None):
    """Spread a batch scan that yields fewer tasks than the cluster has cores.

    A table stored as a few large row groups scans in a few tasks; CPU-heavy parsing
    after it would then run on a few cores.  Below the default parallelism the rows
    are redistributed round-robin; a scan with enough tasks is returned unchanged.
    """
    if df.isStreaming:
        return df
    spark = spark or df.sparkSession
    target = spark.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder: the session's checkpoint directory.

    On a cluster this must be set (``spark.checkpoint.dir``).  Only a local-mode
    session without one gets a fresh temporary folder, which is then registered as
    its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a writing job, under the shared folder."""
    return posixpath.join(shared_dir(spark), "jobs", f"{name}-{uuid.uuid4().hex[:12]}")
