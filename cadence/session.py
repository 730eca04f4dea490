"""Session settings and the shared work folder used by jobs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    All inputs carry wall-clock times without a zone; truncations and
    date parts must not shift them.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of about 8 MB, unless the session has a limit of its own.

    A batch is held several times over, by Spark and by the Python process that
    reads it. With Spark's own limit of 64 MB and several tasks to an executor
    that is a large part of its memory.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(limit, spark.conf.get(limit, "8m"))


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder named by ``spark.checkpoint.dir`` is used as is. When the
    session has none, a local session gets a fresh private folder, so that
    ``checkpoint()`` and the jobs have somewhere to write; a cluster, whose
    machines would not share it, raises ``ValueError``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="cadence-ckpt-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for one job's tables below the checkpoint root.

    ``fresh=True`` gives a new, unique folder per call (used when a query
    materialises intermediate tables that must not mix with another run).
    """
    root = checkpoint_root(spark)
    base = f"{root}/cadence/{name}"
    if fresh:
        base = f"{base}/run-{uuid.uuid4().hex[:12]}"
    return base


def output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where a job publishes its tables for one input folder.

    Below the checkpoint root, keyed by a digest of the input folder so that
    runs over different inputs never share a table.
    """
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/cadence/{job}/{digest}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None when remote."""
    if path.startswith("file:"):
        stripped = path[len("file:"):]
        while stripped.startswith("//"):
            stripped = stripped[1:]
        return stripped
    if "://" in path:
        return None
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    lp = local_path(path)
    if lp is not None:
        return os.path.exists(lp)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    lp = local_path(path)
    if lp is not None:
        return os.path.isdir(lp)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from it.

    Used where a plan reads the same derived rows several times (a probe, a
    quantile pass and a join): later passes read the written rows instead of
    re-running the scan, parse and de-duplication, and an executor loss does
    not send them back to the raw input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df, partitions: int | None = None):
    """Round-robin ``df`` over the cluster's parallelism before a step multiplies its rows.

    Small inputs arrive in one or a few partitions (one file, or a shuffle
    that adaptive execution coalesced); exploding them there would run the
    multiplied work in a few tasks. Inputs that are already that wide are
    returned unchanged, so at scale this adds no shuffle.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= target else df.repartition(target)
