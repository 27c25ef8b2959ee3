"""Temporary folders and intermediate tables on durable storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from dealtape.session import is_local


def _resolve_hadoop_path(context: SparkContext, path: str):
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.exists(hadoop_path)


def has_partitions(spark: SparkSession, table_path: str) -> bool:
    fs, pattern = _resolve_hadoop_path(spark.sparkContext, f"{table_path}/*=*")
    return len(fs.globStatus(pattern)) > 0


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of `folder`, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark.sparkContext, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="dealtape-"))
    return context.getCheckpointDir()


@cache
def _get_run_dir(context: SparkContext, parent: str) -> str:
    run_dir = f"{parent.rstrip('/')}/dealtape-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(context, run_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return run_dir


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's directory, which is deleted on application exit."""
    run_dir = _get_run_dir(spark.sparkContext, get_checkpoint_dir(spark))
    return f"{run_dir}/{label}-{uuid.uuid4().hex[:12]}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if `path` already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss, lets several consumers
    reuse the parsed messages, and gives the optimizer accurate size statistics.
    """
    return write_table(rows, new_temp_path(rows.sparkSession, label))


class ManagedFolders:
    """Tracks the folders created by this run, so that only those can be deleted."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._made = spark, set()

    def claim(self, folder: str) -> str:
        """Register `folder` before it is written. Pre-existing folders are never registered."""
        if not exists(self._spark, folder):
            self._made.add(folder)
        return folder

    def remove(self, *folders: str) -> None:
        """Delete the given folders, skipping any that were not registered by `claim`."""
        for folder in self._made.intersection(folders):
            fs, hadoop_path = _resolve_hadoop_path(self._spark.sparkContext, folder)
            fs.delete(hadoop_path, True)
            self._made.remove(folder)


@contextmanager
def stored(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the `with` block exits."""
    managed_folders = ManagedFolders(rows.sparkSession)
    folder = managed_folders.claim(new_temp_path(rows.sparkSession, label))
    try:
        yield write_table(rows, folder)
    finally:
        managed_folders.remove(folder)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch within the `with` block. Partitions lost with an executor are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
