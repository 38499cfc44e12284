"""Intermediate tables under the cluster's shared checkpoint folder.

An intermediate result that several later steps read is written once, to a
fresh folder under ``spark.checkpoint.dir``, and read back. That cuts the
lineage: a lost executor costs a re-read, not a recomputation. The folders are
registered for deletion when the application ends, so they need no cleaning
job; :func:`scratch_scope` frees them earlier.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_open = threading.local()  # .scopes: for each open scratch_scope of a thread, what frees the things made inside


def scratch_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Intermediate tables and checkpoints go there, never to a machine-local
    folder. The folder must be configured on the session."""
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a SparkContext (Spark Connect)
        path = None
    path = path or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for it")
    return path.rstrip("/")


def new_location(spark: SparkSession, prefix: str) -> str:
    """A fresh, unused folder name under the shared checkpoint folder."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and the file system that it lies on."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    hadoop_path, fs = file_system(spark, path)
    fs.delete(hadoop_path, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as parquet to a fresh scratch folder and return it
    read back. The folder is deleted when the application ends."""
    spark = df.sparkSession
    path = new_location(spark, name)
    df.write.parquet(path, compression="zstd")
    free_with_scope(lambda: delete_folder(spark, path))
    hadoop_path, fs = file_system(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def free_with_scope(free: Callable[[], None]) -> None:
    """Let the innermost open :func:`scratch_scope`, if any, call ``free`` when it ends."""
    if scopes := getattr(_open, "scopes", None):
        scopes[-1].append(free)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the folders that :func:`materialize` makes inside this block, and
    the fresh warehouses made there, when it ends. Nothing lazy may leave the
    block that still reads them."""
    made: list[Callable[[], None]] = []
    _open.scopes = [*getattr(_open, "scopes", []), made]
    try:
        yield
    finally:
        _open.scopes.remove(made)
        for free in made:
            free()
