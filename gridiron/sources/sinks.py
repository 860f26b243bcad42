"""Result tables: batch-partitioned logs and versioned snapshots.

* A log is appended one micro-batch at a time into the partition
  ``batch_id=N`` with dynamic overwrite, so a retried batch rewrites its own
  partition and adds nothing.
* A snapshot is replaced as a whole by writing a new ``version=N`` folder;
  readers take the highest finished version, so a reader never sees it empty or
  half written, and a snapshot is never overwritten while a plan reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.session import delete_made, folder_exists, folder_names


def append_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write ``df`` as the log partition of ``batch_id`` (idempotent per batch)."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").format(fmt).save(root))


def snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    """Finished versions under a snapshot root (folders ``version=N`` that Spark marked as complete)."""
    if not folder_exists(spark, root):
        return []
    names = [name for name in folder_names(spark, root) if name.startswith("version=")]
    return sorted(int(name.split("=", 1)[1]) for name in names if folder_exists(spark, f"{root}/{name}/_SUCCESS"))


_written: dict[str, list[int]] = {}


def write_snapshot(df: DataFrame, root: str, version: int, fmt: str = "parquet", keep: int = 3) -> None:
    """Publish ``df`` as snapshot ``version`` (a retry of the same version rewrites it).

    Of the versions that this process wrote, the newest ``keep`` stay, so a
    reader that has just opened the one before can finish; older ones go.
    """
    df.write.mode("overwrite").format(fmt).save(f"{root}/version={version:012d}")
    own = sorted({*_written.get(root, []), version})
    for old in own[:-keep]:
        delete_made(df.sparkSession, f"{root}/version={old:012d}")
    _written[root] = own[-keep:]


def read_snapshot(spark: SparkSession, root: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The latest snapshot, or an empty frame of ``schema`` if none was written."""
    versions = snapshot_versions(spark, root)
    if not versions:
        if schema is None:
            raise FileNotFoundError(f"no snapshot under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{root}/version={versions[-1]:012d}")


def read_log(spark: SparkSession, root: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """A batch-partitioned log with its ``batch_id`` column."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(root)


def publish_messages(messages: DataFrame, target: str, fmt: str = "parquet", **options: str) -> None:
    """Publish keyed messages (``key`` bytes, ``value`` text).

    ``fmt="kafka"`` sends them to the topic named by the ``topic`` option
    (needs the Kafka connector); any file format appends them to the folder
    ``target``.
    """
    frame = messages.select("key", "value")
    if fmt == "kafka":
        frame.write.format("kafka").options(**options).save()
    else:
        frame.write.mode("append").format(fmt).options(**options).save(target)
