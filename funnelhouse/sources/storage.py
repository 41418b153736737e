"""Parquet output helpers and shared scratch storage that lets jobs survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from funnelhouse.functions.expressions import named_columns

# Overwrite the whole table and write a _SUCCESS marker, regardless of the cluster's defaults.
REPLACE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# Overwrite only the partitions present in the written data.
REPLACE_PARTITIONS_OPTIONS = REPLACE_OPTIONS | {"partitionOverwriteMode": "dynamic"}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch: ContextVar[list | None] = ContextVar("scoped_scratch", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary one.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can read and write."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="funnelhouse-"))
    return context.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: ``out_dir`` if given, otherwise a new path under the shared folder."""
    return out_dir or f"{shared_folder(spark)}/funnelhouse/run-{uuid.uuid4().hex}"


def write_parquet(
    rows: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    rows.write.options(**REPLACE_OPTIONS).parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the write, avoiding a second pass."""
    observation = Observation()
    return rows.observe(observation, *named_columns(**metrics)), observation


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table, to reuse them without recomputation or to truncate a long lineage.

    Unlike a cache, the table survives executor loss and gives the planner an accurate size. It is written to a new
    folder, which is deleted when the enclosing :func:`scratch_scope` exits or, without one, when the application does.
    """
    spark = rows.sparkSession
    folder = f"{shared_folder(spark)}/funnelhouse/scratch-{uuid.uuid4().hex}"
    materialized = write_parquet(rows, folder)
    file_system, path = _hadoop_path(spark, folder)
    if (scratch_paths := _scoped_scratch.get()) is None:
        file_system.deleteOnExit(path)
    else:
        scratch_paths.append((file_system, path))
    return materialized


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    rows, observation = observe_metrics(rows, n_rows="count(*)")
    return materialize(rows), observation.get["n_rows"]


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created inside the block on exit, so they don't accumulate in long-running jobs.

    Yields a variant of :func:`materialize` for results that must outlive the block.
    """
    scratch_paths, outer_context = [], copy_context()
    token = _scoped_scratch.set(scratch_paths)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scoped_scratch.reset(token)
        for file_system, path in scratch_paths:
            file_system.delete(path, True)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action instead of waiting for garbage collection.

    Useful for jobs that write a table at every step: peak disk usage is that of the largest step, not the sum of all.
    """
    original_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if original_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, original_value)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Tune Spark to list and read hundreds of files per task, instead of one folder or a few files per task.

    Settings already configured on the session are not overridden.
    """
    tuned_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4
        * spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 2**17,
    }
    unset_keys = [name for name in tuned_settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, tuned_settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or folder exists."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.exists(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker from a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def file_version(spark: SparkSession, location: str) -> str | None:
    """Return a version string built from the file's modification time and size, or None for a folder."""
    file_system, path = _hadoop_path(spark, location)
    status = file_system.getFileStatus(path)
    return (
        None
        if status.isDirectory()
        else f"{status.getModificationTime()}-{status.getLen()}"
    )


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a short string to a file, overwriting any existing one."""
    file_system, path = _hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Read a file written by :func:`write_text_file`, or return None if it does not exist."""
    file_system, path = _hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the values of ``column`` that have a partition folder under ``folder``."""
    file_system, pattern = _hadoop_path(spark, f"{folder}/{column}=*")
    return [
        status.getPath().getName().partition("=")[2]
        for status in file_system.globStatus(pattern) or []
    ]


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the immediate subfolders of ``folder`` that have a ``_SUCCESS`` marker."""
    file_system, pattern = _hadoop_path(spark, f"{folder}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or []
    ]


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Resolve a path to the fully qualified URI, including the scheme, that Spark would use."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def hadoop_setting(spark: SparkSession, name: str) -> str | None:
    """Look up a Hadoop setting as Spark's readers do: in the session config first, then the application's."""
    return (
        spark.conf.get(name, None) or spark._jsc.hadoopConfiguration().get(name) or None
    )


def _hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
