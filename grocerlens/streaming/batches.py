"""Tables that a stream writes batch by batch, each into a folder ``batch_id=<n>``."""

from __future__ import annotations

from pyspark.sql import SparkSession


def finished_batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids under ``folder`` whose write completed, in ascending order."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)
