"""Read and write review sheets as hand-editable, semicolon-delimited CSV files on any file system Spark supports.

In Spark, a sheet is represented as (`folder`, `file_name`, `row_no`, `cells`) rows, where row 0 is the header.
"""

import csv
import re
from collections.abc import Collection, Iterator, Mapping
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lossbook.publishing import staging_folder
from lossbook.session import ship_library
from lossbook.storage import (
    exists,
    hadoop_path,
    names_in,
    list_partitions,
    scratch_path,
)
from lossbook.tables import REVIEW_FILES, InputRejected

# Spreadsheet applications create a lock file with this prefix next to an open sheet.
LOCK_FILE_PREFIX = "~$"

# Patterns for paths relative to the root: lock and Hadoop checksum files, and hidden paths that Spark's readers skip.
_IGNORED_FILE_PATTERN = rf"(^|/)({re.escape(LOCK_FILE_PREFIX)}|\.[^/]*\.crc$)"
_HIDDEN_PATH_PATTERN = r"(^|/)[._]"
# Skip checksum verification for local files, because editing a sheet makes its checksum file stale.
_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "lineSep": "\n",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_ROWS_PER_BATCH = 4096

# A file's size and modification time.
FileSignature = tuple[int, int]


def read_sheet_folder(
    spark: SparkSession, root: str, only: Collection[str] | None = None
) -> DataFrame:
    """Recursively read all files under `root`, or the relative paths in `only`, into one row of cells per record.

    Spark lists the files and reads their lines in parallel. Its CSV reader requires a fixed number of columns, so the
    tasks parse the lines themselves. Cells may contain line breaks, so each file is streamed through a single task
    in line order. Empty lines are not numbered, and trailing empty cells are dropped.

    A file that is empty, has no `.csv` extension (case-insensitive), or is not valid UTF-8 CSV gets an empty header.
    Validation then reports all of its columns as missing.
    """
    if not exists(spark, root):
        raise InputRejected(f"there is no file to read under {root}")
    name = col("name")
    is_wanted = lit(True) if only is None else name.isin(*only)
    lines = _read_visible_lines(
        spark,
        root,
        is_wanted & ~name.rlike(f"{_HIDDEN_PATH_PATTERN}|{_IGNORED_FILE_PATTERN}"),
    )
    if hidden_files := [
        file for file in _list_hidden_files(spark, root) if only is None or file in only
    ]:
        lines = lines.unionByName(_read_hidden_lines(spark, root, hidden_files))

    ship_library(spark)
    path = scratch_path(spark, "sheet-cells")
    sorted_lines = lines.repartition(
        spark.sparkContext.defaultParallelism, name
    ).sortWithinPartitions(name, "place")
    sorted_lines.select(name, "line").mapInArrow(
        _parse_batches, REVIEW_FILES
    ).write.parquet(path)
    cells = spark.read.schema(REVIEW_FILES).parquet(path)
    if cells.isEmpty():
        raise InputRejected(f"there is no file to read under {root}")
    return cells


def _read_visible_lines(spark: SparkSession, root: str, is_wanted: Column) -> DataFrame:
    """Read the lines of non-hidden CSV files whose `name` satisfies `is_wanted`, with `place` as the sort key.

    Other files are not opened. Every matching file, CSV or not, also gets a placeholder row with a null `line`.
    """
    root_path = hadoop_path(spark, root)[1]
    raw_lines = spark.read.options(**_READ_OPTIONS).text(
        _escape_glob(root_path.toString())
    )

    def to_relative_path(uri_col: str) -> Column:
        path = url_decode(
            replace(
                regexp_replace(uri_col, "^[^/]*(//[^/]*)?", ""), lit("+"), lit("%2B")
            )
        )
        return substr(
            path, lit(len(root_path.toUri().getPath().rstrip("/")) + 2)
        ).alias("name")

    named_lines = raw_lines.withColumn("name", to_relative_path("_metadata.file_path"))
    lines = named_lines.where(is_wanted & lower("name").endswith(".csv")).select(
        "name",
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        col("value").cast("binary").alias("line"),
    )
    # Empty files appear in the file listing but not in the scan. Pass the listing directly from the JVM to the tasks.
    jvm = spark._jvm
    input_files = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        raw_lines._jdf.inputFiles()
    )
    files_ds = spark._jsparkSession.createDataset(
        input_files, getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    files = (
        DataFrame(files_ds.toDF(), spark)
        .select(to_relative_path("value"))
        .where(is_wanted)
    )
    return lines.unionByName(files, allowMissingColumns=True)


def _list_hidden_files(spark: SparkSession, root: str) -> list[str]:
    """List the files under `root` that Spark skips because their name or a parent folder starts with `.` or `_`."""
    fs, root_path = hadoop_path(spark, root)
    base_path = root_path.toString().rstrip("/")
    hidden_files = set()
    for depth in count():
        level_glob = _escape_glob(base_path) + "/*" * depth
        if not fs.globStatus(hadoop_path(spark, level_glob)[1]):
            return sorted(
                name
                for name in hidden_files
                if not re.search(_IGNORED_FILE_PATTERN, name)
            )
        for status in fs.globStatus(hadoop_path(spark, f"{level_glob}/[._]*")[1]):
            entries = fs.listFiles(status.getPath(), True)
            while entries.hasNext():
                hidden_files.add(
                    entries.next().getPath().toString()[len(base_path) + 1 :]
                )


def _read_hidden_lines(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Read the lines of hidden files. These are rare, so each is copied to a scratch folder under a numeric name."""
    scratch_dir = scratch_path(spark, "hidden-sheets")
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    for index, name in enumerate(names):
        fs, copy_path = hadoop_path(spark, f"{scratch_dir}/{index}.csv")
        if name.lower().endswith(".csv"):
            file_util.copy(
                *hadoop_path(spark, f"{root}/{name}"),
                fs,
                copy_path,
                False,
                fs.getConf(),
            )
        else:
            fs.createNewFile(copy_path)
    index = substring_index("name", ".", 1).try_cast("int")
    return _read_visible_lines(spark, scratch_dir, lit(True)).withColumn(
        "name", get(lit(names), index)
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    lines = (
        pair
        for batch in batches
        for pair in zip(batch["name"].to_pylist(), batch["line"].to_pylist())
    )
    rows = (
        row
        for name, group in groupby(lines, itemgetter(0))
        for row in _parse_records(name, map(itemgetter(1), group))
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(REVIEW_FILES))


def _parse_records(name: str, lines: Iterator[bytes | None]) -> Iterator[dict]:
    """Parse one file's lines into rows. The header is yielded last, so that it can be left empty if parsing fails."""
    folder, _, file_name = name.rpartition("/")
    text = (
        part.decode()
        for line in lines
        if line is not None
        for part in (line + b"\n").splitlines(keepends=True)
    )
    header = []
    try:
        for row_no, cells in enumerate(
            filter(None, csv.reader(text, delimiter=";", strict=True))
        ):
            while cells and not cells[-1]:
                cells.pop()
            if row_no:
                yield {
                    "folder": folder,
                    "file_name": file_name,
                    "row_no": row_no,
                    "cells": cells,
                }
            else:
                header = cells
    except (UnicodeDecodeError, csv.Error):
        header = []
    yield {"folder": folder, "file_name": file_name, "row_no": 0, "cells": header}


def get_file_signatures(
    spark: SparkSession, folder: str, names: Collection[str]
) -> dict[str, FileSignature]:
    """Return the signature of each file in `names` that exists in `folder`."""
    return {
        name: _get_file_signature(spark, f"{folder}/{name}")
        for name in names_in(spark, folder)
        if name in names
    }


def _get_file_signature(spark: SparkSession, path: str) -> FileSignature | None:
    fs, file_path = hadoop_path(spark, path)
    if not fs.exists(file_path):
        return None
    status = fs.getFileStatus(file_path)
    return status.getLen(), status.getModificationTime()


def write_sheets(
    cells: DataFrame, folder: str, expected_signatures: Mapping[str, FileSignature]
) -> dict[str, FileSignature]:
    """Write one sheet per `file_name` and return the signatures of the written files.

    Spark chooses its own output file names, so files are staged next to their targets and renamed once all are
    complete. An existing sheet is overwritten only if it still matches its entry in `expected_signatures`. If it was
    modified concurrently, the run fails.
    """
    spark = cells.sparkSession
    quote = lit('"')
    # Run the per-cell escaping only on rows that contain a quote.
    doubled_quotes = transform("cells", lambda cell: replace(cell, quote, lit('""')))
    escaped_cells = when(
        array_join("cells", "").contains(quote), doubled_quotes
    ).otherwise(col("cells"))
    line = when(size("cells") == 0, "").otherwise(
        concat(quote, array_join(escaped_cells, '";"', ""), quote)
    )
    lines = cells.select("file_name", "row_no", line.alias("line"))
    # There are many small sheets, so distribute the work by file rather than by data size.
    lines = lines.repartition(spark.sparkContext.defaultParallelism, "file_name")
    writer = (
        lines.sortWithinPartitions("file_name", "row_no")
        .drop("row_no")
        .write.partitionBy("file_name")
    )

    new_signatures = {}
    with staging_folder(spark, folder, LOCK_FILE_PREFIX) as staging_dir:
        writer.options(maxRecordsPerFile=0, compression="none").text(staging_dir)
        for name, partition_dir in list_partitions(spark, staging_dir).items():
            if _get_file_signature(
                spark, f"{folder}/{name}"
            ) != expected_signatures.get(name):
                raise InputRejected(
                    f"{folder}/{name} was saved while its successor was being written; run again"
                )
            [part_file] = (
                entry
                for entry in names_in(spark, partition_dir)
                if entry.endswith(".txt")
            )
            _move_over(spark, f"{partition_dir}/{part_file}", folder, name)
            new_signatures[name] = _get_file_signature(spark, f"{folder}/{name}")
    return new_signatures


def _move_over(spark: SparkSession, staged: str, folder: str, name: str) -> None:
    """Rename a staged file, overwriting any existing target. The rename is atomic where the file system supports it."""
    (fs, source), (_, target) = hadoop_path(spark, staged), hadoop_path(
        spark, f"{folder}/{name}"
    )
    # Delete the checksum file first, or it would be moved too and cause read errors once the sheet is edited.
    parent_dir, _, part_file = staged.rpartition("/")
    fs.delete(hadoop_path(spark, f"{parent_dir}/.{part_file}.crc")[1], False)
    if not fs.rename(source, target):
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
        hadoop_fs.FileContext.getFileContext(target.toUri(), fs.getConf()).rename(
            source, target, rename_options
        )
