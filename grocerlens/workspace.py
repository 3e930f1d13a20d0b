"""Where jobs write their tables.

Jobs that must persist a result (the prepared table, ingest output, model
iterations) write under the cluster's shared checkpoint folder, which the
session names in ``spark.checkpoint.dir``.  Only a local-mode session without
that setting gets a private folder of its own; on a cluster the setting is
required, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Folders named by :func:`new_output_dir` in this run, the only ones that may be removed.
_made: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, read from the session."""
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_KEY} to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="grocerlens-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job that writes tables."""
    path = f"{shared_dir(spark)}/grocerlens/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """One Parquet table of the store, by name, from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def one_table(tables_dir: str, name: str) -> str:
    """A path pattern that only one table matches, be it a single file or a folder of parts.

    A stream lists the files under a pattern in both cases, but takes a plain path for a folder.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def materialize(df, spark: SparkSession | None = None, name: str = "stage"):
    """Write ``df`` once as Parquet in the shared folder and return it read back.

    Cuts the lineage of iterative jobs (each level or round starts from stored
    data) and, unlike ``DataFrame.checkpoint``, computes the plan only once.
    The files survive the loss of any executor.
    """
    spark = spark or df.sparkSession
    path = new_output_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder from :func:`new_output_dir` that is no longer needed; any other is refused."""
    if path not in _made:
        raise ValueError(f"not a folder of this run: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def ship_package(spark: SparkSession) -> str | None:
    """Make this package importable by Python workers (once per session).

    Operators that run NumPy or pandas inside tasks need the package on the
    executors.  The package is zipped in memory, written into the shared
    folder and added with ``addPyFile``, which Spark distributes to every
    executor.  A remote shared folder is written through Hadoop's file system.
    Returns the archive's path, or None when this session already has it.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_grocerlens_shipped", False):
        return None
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    archive = f"{new_output_dir(spark, 'pyfiles')}/grocerlens.zip"
    if "://" in archive and not archive.startswith("file:"):
        jvm = spark._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(archive)
        fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(bytearray(buffer.getvalue()))
        finally:
            stream.close()
    else:
        local = archive[len("file:") :] if archive.startswith("file:") else archive
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "wb") as fh:
            fh.write(buffer.getvalue())
    sc.addPyFile(archive)
    sc._grocerlens_shipped = True
    return archive
