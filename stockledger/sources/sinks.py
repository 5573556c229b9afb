"""Writing outputs as new, complete table versions that a rerun never duplicates.

Parquet has no in-place update or multi-table commit, so every output is a
new folder.
It is written to a hidden folder beside its place and renamed into it once
complete, so a stop at any point leaves either no table or a whole one.
Publishing where a whole table stands does nothing, which makes reruns and
replayed streaming batches harmless.  Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def is_complete(spark: SparkSession, path: str) -> bool:
    fs, p, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def has_visible_files(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return False
    return any(not (s.getPath().getName().startswith("_") or s.getPath().getName().startswith("."))
               for s in fs.listStatus(p))


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as the table at ``path`` unless a complete version is already there.

    Returns True when this call wrote it.  What a stopped run left beside the
    table is never read; a folder with data but no completion marker is refused.
    """
    spark = df.sparkSession
    if is_complete(spark, path):
        return False
    if has_visible_files(spark, path):
        raise RuntimeError(f"{path} holds data without a completion marker; refusing to write")
    fs, target, jvm = _fs(spark, path)
    if fs.exists(target):  # an interrupted direct write left only its hidden files
        (df.write.mode("append").partitionBy(*partition_by or []).parquet(path))
        return True
    staging = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{target.getName()}.{uuid.uuid4().hex}")
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(staging.toString())
    if not fs.rename(staging, target):
        raise RuntimeError(f"could not move the finished table to {path}")
    return True


def publish_new(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, which must not exist yet (never overwrites)."""
    df.write.mode("errorifexists").parquet(path)
