"""Shared storage utilities: file system lookups, scratch tables and default output directories.

Paths are resolved through the Hadoop FileSystem API, so any store that Spark can access works.
"""

import logging
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"

_scoped_scratch: ContextVar[list[str] | None] = ContextVar(
    "scoped_scratch", default=None
)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_committed(spark: SparkSession, *folders: str) -> bool:
    """Return whether Spark committed a write to every directory, in the given order.

    An output older than an upstream output is stale data from an earlier run and does not count.
    """
    commit_times = []
    for folder in folders:
        file_system, marker = resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
        if not file_system.exists(marker):
            return False
        commit_times.append(file_system.getFileStatus(marker).getModificationTime())
    return commit_times == sorted(commit_times)


def finished_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subdirectories that contain a committed Spark write."""
    file_system, marker_glob = resolve_hadoop_path(
        spark, f"{folder}/*/{SUCCESS_MARKER}"
    )
    markers = file_system.globStatus(marker_glob) or ()
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file without running a Spark job."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def stored_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return the columns of the first Parquet file at or under the path, or None if there is none.

    Spark's schema inference also reads a single file, but runs a job to do so.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    for status in file_system.listStatus(hadoop_path):
        entry = status.getPath()
        if re.fullmatch(r"\..*|_[^=]*|.*\._COPYING_", entry.getName()):
            continue
        if status.isFile():
            reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
            footer = reader.readFooter(spark._jsc.hadoopConfiguration(), status)
            return [
                field.getName()
                for field in footer.getFileMetaData().getSchema().getFields()
            ]
        if columns := stored_columns(spark, entry.toString()):
            return columns
    return None


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tierwise-"))
    return context.getCheckpointDir()


def _unique_path(spark: SparkSession, label: str) -> str:
    return f"{shared_root(spark)}/tierwise-{label}-{uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new unique path in shared storage."""
    if output_dir is None:
        output_dir = _unique_path(spark, "output")
        log.info("Writing to %s", output_dir)
    return output_dir


def scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory in shared storage.

    It is deleted when the enclosing :func:`scratch_scope` exits or, outside a scope, when the
    application exits.
    """
    path = _unique_path(spark, "scratch")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    scratch_paths = _scoped_scratch.get()
    if scratch_paths is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits."""
    scratch_paths: list[str] = []
    token = _scoped_scratch.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def releases_scratch[Job: Callable](job: Job) -> Job:
    """Wrap a job in its own scratch scope. Its result may depend only on its persisted outputs."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    Unlike a cache, the table survives executor loss, so every later scan sees bit-identical
    values, and scans of a few columns benefit from column pruning.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark)
    rows.write.parquet(path, mode="append")
    return spark.read.schema(read_as or rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage, preserving its partitioning and row order."""
    spark = rows.sparkSession
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return rows.checkpoint()
