"""Session settings the jobs rely on, and where they keep state."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC wall clock for all timestamps, adaptive
# execution for runtime re-planning (partition coalescing, skew splitting,
# broadcast conversion with measured sizes).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Streaming state (one entry per record and per player of every open window)
    # lives on local disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs depend on; returns the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "gridiron",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.update(REQUIRED_CONF)
    conf["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    That is ``spark.checkpoint.dir``, or else the folder set with
    ``setCheckpointDir``. Without either, a local run gets a fresh private
    folder, once per application; a cluster's executors could not see one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="gridiron-state-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later steps neither recompute it nor depend on any executor. Spark deletes
    the files once nothing refers to them, where
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root, for one job's state or output."""
    return os.path.join(checkpoint_root(spark), *parts)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def folder_exists(spark: SparkSession, path: str) -> bool:
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder."""
    files, hadoop_path = _file_system(spark, path)
    return [status.getPath().getName() for status in files.listStatus(hadoop_path)]


def delete_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made below the checkpoint root in this run."""
    files, hadoop_path = _file_system(spark, path)
    files.delete(hadoop_path, True)
