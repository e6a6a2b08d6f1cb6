"""Read the physical columns of a Parquet table's files, caching footers so that each is read only once.

The cache key is a file's path, size and modification time. For large tables, executors read the footers and persist
them to a cache table shared across runs and applications, so a daily run reads only that day's new files. For small
tables, footers are read concurrently on the driver and cached in memory for the lifetime of the process.
"""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import lru_cache
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis

from lossbook.session import ship_library
from lossbook.storage import (
    application_folder,
    arrow_path,
    exists,
    hadoop_path,
    shared_folder,
)

# Footer cache location. Defaults to a directory under `spark.checkpoint.dir`. The cache is rebuilt if lost.
FOOTER_CACHE_DIR_KEY = "spark.lossbook.footerDir"

_FILE_KEYS = ["path", "length", "modified"]
_FOOTER_CACHE_SCHEMA = "path string, length long, modified long, columns array<string>"
_THREADS, _FILES_AT_ONCE = 16, 10_000

FileMetadata = tuple[str, int, int]


def read_column_lists(
    spark: SparkSession, path: str
) -> tuple[dict[tuple[str, ...], str], list[str]]:
    """Return a mapping from each distinct column list to its first file, and the table's partition columns."""
    listing_df = spark.read.format("binaryFile").load(path)
    partition_columns = [
        name
        for name in listing_df.columns
        if name not in ("modificationTime", "content", *_FILE_KEYS)
    ]
    # Keep the paths in the JVM unless their count is within Spark's threshold for listing on the driver.
    input_files = listing_df._jdf.inputFiles()
    if len(input_files) > int(
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold")
    ):
        return _get_cached_column_lists(listing_df, path), partition_columns
    files = sorted(
        (_get_file_metadata(spark, unquote(uri)) for uri in input_files), reverse=True
    )
    files = [file for file in files if file[1]]
    return (
        dict(zip(_read_footers_on_driver(spark, files), (file[0] for file in files))),
        partition_columns,
    )


def _get_cached_column_lists(
    listing_df: DataFrame, table_path: str
) -> dict[tuple[str, ...], str]:
    """Return the listed files' column lists from the table's footer cache, adding any missing entries first."""
    spark = listing_df.sparkSession
    num_partitions = spark.sparkContext.defaultParallelism
    default_dir = (
        f"{shared_folder(spark) or application_folder(spark)}/lossbook-footers"
    )
    table_key = hashlib.sha256(
        hadoop_path(spark, table_path)[1].toString().encode()
    ).hexdigest()
    cache_path = f"{spark.conf.get(FOOTER_CACHE_DIR_KEY, default_dir)}/{table_key}"
    files_df = listing_df.select(
        "path", "length", unix_millis("modificationTime").alias("modified")
    ).coalesce(num_partitions)

    def join_with_cache() -> DataFrame:
        cache_df = (
            spark.read.schema(_FOOTER_CACHE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(cache_path)
        )
        return files_df.join(cache_df, _FILE_KEYS, "left")

    def collect_column_lists(df: DataFrame) -> dict:
        rows = df.groupBy("columns").agg(F.min("path")).collect()
        return {
            None if columns is None else tuple(columns): first_path
            for columns, first_path in rows
        }

    uncached_df = files_df
    if exists(spark, cache_path):
        joined_df = join_with_cache()
        if None not in (column_lists := collect_column_lists(joined_df)):
            return column_lists
        uncached_df = joined_df.filter(col("columns").isNull()).drop("columns")

    # Each write goes to a unique subdirectory, so runs can safely share the cache.
    if _is_arrow_accessible(spark, table_path):
        ship_library(spark)
        uncached_df.repartition(num_partitions, "path").mapInArrow(
            _read_footers_on_executor, _FOOTER_CACHE_SCHEMA
        ).write.parquet(f"{cache_path}/{uuid.uuid4().hex}")
    else:
        pending_files = map(tuple, uncached_df.toLocalIterator())
        while batch := list(islice(pending_files, _FILES_AT_ONCE)):
            footer_table = pa.table(
                [*zip(*batch), _read_footers_on_driver(spark, batch)],
                [*_FILE_KEYS, "columns"],
            )
            spark.createDataFrame(footer_table, _FOOTER_CACHE_SCHEMA).coalesce(
                1
            ).write.parquet(f"{cache_path}/{uuid.uuid4().hex}")
    # Files modified during this run are picked up by the next one.
    return {
        columns: first_path
        for columns, first_path in collect_column_lists(join_with_cache()).items()
        if columns is not None
    }


def _read_footers_on_executor(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def read_column_names(file: str) -> list[str]:
        fs, path = arrow_path(file)
        return pq.read_schema(path, filesystem=fs).names

    with ThreadPoolExecutor(_THREADS) as pool:
        for batch in batches:
            columns = pa.array(
                pool.map(read_column_names, batch["path"].to_pylist()),
                pa.list_(pa.string()),
            )
            yield batch.append_column("columns", columns)


def _read_footers_on_driver(
    spark: SparkSession, files: Sequence[FileMetadata]
) -> list[tuple[str, ...]]:
    """Read footers in driver threads using the Hadoop API, which supports every filesystem that Spark does."""
    with ThreadPoolExecutor(_THREADS) as pool:
        map_fn = pool.map if len(files) > 1 else map
        return list(map_fn(lambda file: _columns_of(spark, file), files))


@lru_cache(maxsize=4096)
def _columns_of(spark: SparkSession, file: FileMetadata) -> tuple[str, ...]:
    fs, path = hadoop_path(spark, file[0])
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(reader_class.open(fs.getConf(), path)) as reader:
        fields = reader.getFileMetaData().getSchema().getFields()
    return tuple(fields.get(index).getName() for index in range(fields.size()))


def _get_file_metadata(spark: SparkSession, name: str) -> FileMetadata:
    fs, path = hadoop_path(spark, name)
    status = fs.getFileStatus(path)
    return name, status.getLen(), status.getModificationTime()


def _is_arrow_accessible(spark: SparkSession, path: str) -> bool:
    try:
        arrow_path(hadoop_path(spark, path)[1].toString())
    except (OSError, pa.ArrowInvalid):
        return False
    return True
