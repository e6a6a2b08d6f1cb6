"""Shared storage paths: scratch tables that survive executor loss, and partitions that a rerun overwrites."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import quote, unquote
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The folder name that Spark uses for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_application_folders: WeakKeyDictionary[SparkContext, dict[str | None, str]] = (
    WeakKeyDictionary()
)
_allocated_scratch_paths: WeakKeyDictionary[SparkContext, set[str]] = (
    WeakKeyDictionary()
)
_scoped_scratch_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "scratch paths"
)


def hadoop_path(spark: SparkSession, path: object) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and the fully qualified path. For use on the driver."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(jvm_path)


def arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Convert a path qualified by `hadoop_path` to an Arrow FileSystem and a path within it. For use in tasks."""
    scheme, _, rest = qualified_path.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def exists(spark: SparkSession, path: object) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def names_in(spark: SparkSession, folder: object) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jvm_path))


def shared_folder(spark: SparkSession) -> str | None:
    """Return the session's checkpoint folder, which all executors share, if one is configured."""
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def application_folder(spark: SparkSession) -> str:
    """Get or create this application's folder under `spark.checkpoint.dir`. It is deleted when the application exits.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = shared_folder(spark)
    if not root and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    folders = _application_folders.setdefault(sc, {})
    if root not in folders:
        path = (
            f"{root}/lossbook-{uuid.uuid4().hex}"
            if root
            else f"file:{tempfile.mkdtemp(prefix='lossbook-')}"
        )
        fs, jvm_path = hadoop_path(spark, path)
        fs.mkdirs(jvm_path)
        fs.deleteOnExit(jvm_path)
        folders[root] = jvm_path.toString()
    return folders[root]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Allocate a unique path in the `application_folder`.

    Unlike a cache, a table written there survives executor loss. It also truncates the lineage and gives the
    planner accurate size statistics, so that only small tables are broadcast.
    """
    path = f"{application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    _allocated_scratch_paths.setdefault(spark.sparkContext, set()).add(path)
    _scoped_scratch_paths.get([]).append((spark, path))
    return path


def release_scratch(spark: SparkSession, *paths: str) -> None:
    """Delete scratch tables that are no longer needed. Only paths allocated by `scratch_path` are accepted."""
    for path in paths:
        if path not in _allocated_scratch_paths.get(spark.sparkContext, ()):
            raise ValueError(f"{path} is not a scratch path of this application")
        fs, jvm_path = hadoop_path(spark, path)
        fs.delete(jvm_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch paths on exit, so they do not accumulate in a long-running application.

    DataFrames created in the block may depend on those paths, so only published output is safe to use afterwards.
    """
    allocated: list[tuple[SparkSession, str]] = []
    token = _scoped_scratch_paths.set(allocated)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for spark, path in allocated:
            release_scratch(spark, path)
            _allocated_scratch_paths[spark.sparkContext].remove(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in the block instead of waiting for garbage collection.

    A job that shuffles its entire input in several steps then needs disk space for the largest step, not their sum.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def list_partitions(spark: SparkSession, table: str) -> dict[str, str]:
    """Map each value of a table's first partition column, as a string (empty for null), to its folder."""
    values = {
        name: unquote(name.partition("=")[2])
        for name in names_in(spark, table)
        if "=" in name
    }
    return {
        "" if value == _HIVE_DEFAULT_PARTITION else value: f"{table}/{name}"
        for name, value in values.items()
    }
