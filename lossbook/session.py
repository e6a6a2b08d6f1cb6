"""Spark session helpers and the settings the jobs are tuned for. Job results are the same on any other session."""

import io
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import copy_context
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from lossbook.storage import application_folder, hadoop_path

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Versions can arrive weeks late and must still be processed, so streaming state is kept on disk and never evicted.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Jobs share most of their steps, but the default codegen cache of 100 classes would make each job recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_METHOD_SIZE_SETTING = "spark.sql.codegen.hugeMethodLimit"
# The JVM never JIT-compiles a method whose bytecode exceeds this size.
_MAX_COMPILED_METHOD_SIZE = 8000

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("lossbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Wait for all actions to finish, then return their results in order or raise the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def small_generated_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap whole-stage codegen methods at the JVM's JIT size limit, which code for wide rows exceeds."""
    original_limit = spark.conf.get(_METHOD_SIZE_SETTING)
    # When blocks overlap across threads, only one that lowered the limit may restore it.
    if int(original_limit) <= _MAX_COMPILED_METHOD_SIZE:
        yield
        return
    spark.conf.set(_METHOD_SIZE_SETTING, _MAX_COMPILED_METHOD_SIZE)
    try:
        yield
    finally:
        spark.conf.set(_METHOD_SIZE_SETTING, original_limit)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not it is installed on the executors."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive that Spark already distributes.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        fs, zip_path = hadoop_path(
            spark, f"{application_folder(spark)}/{package_dir.name}-modules.zip"
        )
        with closing(fs.create(zip_path, False)) as stream:
            stream.write(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.toUri().toString())
        _shipped_contexts.add(spark.sparkContext)
