"""Session settings and shared scratch folders.

Every job in this package is a plain function from DataFrames to DataFrames.
This module holds the few things that depend on the session: the settings the
jobs assume (UTC wall clock, adaptive execution) and the shared folder where
jobs keep checkpoints, staged tables and streaming state.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import weakref
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  Times in the logs are UTC wall-clock
# times, adaptive execution re-plans joins and coalesces small shuffles, and
# skewed join partitions are split at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "loglens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Private folders for local-mode applications that name no shared folder,
# by application id.
_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, S3,
    a shared mount), so it is never invented here.  Only a local-mode
    application without the setting gets a private temporary folder (also used
    for RDD checkpoints), which is enough for single-machine runs and tests.
    """
    configured = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
                  or spark.conf.get("spark.checkpoint.dir", None))
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that checkpoint or stage data")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_FOLDERS:
        folder = tempfile.mkdtemp(prefix="loglens-")
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
        _LOCAL_FOLDERS[app] = folder
    return _LOCAL_FOLDERS[app]


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


# Folders behind the tables that materialize() returned, for discard().
_SAVED: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def materialize(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage like a checkpoint, computes ``df`` once (an uncached
    checkpoint computes it twice), and the written table survives the loss of
    any executor.  Spark also knows the size of a saved table, so it broadcasts
    small ones in joins by itself and shuffles large ones.  The files go when the
    application ends, or earlier with ``discard``.
    """
    path = run_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    files, folder = file_system(df.sparkSession, path)
    files.deleteOnExit(folder)
    saved = df.sparkSession.read.schema(df.schema).parquet(path)
    _SAVED[saved] = path
    return saved


def file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as that file system takes it."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(context._jsc.hadoopConfiguration()), folder


def discard(saved: DataFrame) -> None:
    """Delete the files of a table that ``materialize`` returned, once nothing reads it any more."""
    files, folder = file_system(saved.sparkSession, _SAVED.pop(saved))
    files.delete(folder, True)


def mounted_path(spark: SparkSession, folder: str, what: str) -> str:
    """A job's folder as ordinary file code takes it, the same on every machine.

    Jobs keep their folders where all executors reach them.  On a mounted file system
    (a local disk, NFS) a plain file there is shared as well; HDFS or S3 hold no such
    files, so there the caller must name a shared store.
    """
    files, path = file_system(spark, folder)
    uri = files.makeQualified(path).toUri()
    if uri.getScheme() != "file":
        raise ValueError(f"{what} needs a mounted folder, not {folder}; pass a shared store")
    return uri.getPath()


def require_local(spark: SparkSession, what: str) -> None:
    """Fail unless the session runs in local mode.

    An embedded database lives in the driver JVM, so tasks only see it when they
    run in the driver's process; on a cluster the caller must name a shared store.
    """
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError(f"{what} is only reachable in local mode; pass a shared store")
