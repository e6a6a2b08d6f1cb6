"""Verify that schema validation reads each Parquet footer once, and never sequentially on the Spark driver."""

import os
import threading
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lossbook import InputRejected, footers
from lossbook.tables import ID, require_columns, schema_of

SCHEMA = schema_of(a=ID, b=ID)


def write(table_dir: Path, file_numbers, columns: str = "ab") -> list[Path]:
    table_dir.mkdir(exist_ok=True)
    paths = [table_dir / f"{number:03}.parquet" for number in file_numbers]
    for path in paths:
        pq.write_table(pa.table(dict.fromkeys(columns, [1])), path)
    return paths


def corrupt_files(paths: list[Path]) -> None:
    """Zero out files while preserving size and mtime, so the corruption is detectable only by rereading them."""
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.mark.parametrize("through_hadoop", [False, True])
def test_rerun_reads_only_new_and_modified_files(
    spark, tmp_path, hadoop_only, configure, through_hadoop
):
    configure({footers.FOOTER_CACHE_DIR_KEY: str(tmp_path / "record")})
    table_path = f"{hadoop_only if through_hadoop else tmp_path}/the table"

    def validate_after_simulated_restart() -> int:
        footers._columns_of.cache_clear()
        require_columns(spark, table_path, SCHEMA)
        return (
            spark.read.option("recursiveFileLookup", True)
            .parquet(str(tmp_path / "record"))
            .count()
        )

    initial_paths = write(tmp_path / "the table", range(40))
    assert validate_after_simulated_restart() == 40
    corrupt_files(initial_paths)
    assert validate_after_simulated_restart() == 40
    write(tmp_path / "the table", [40, 41])
    assert validate_after_simulated_restart() == 42
    original_size = initial_paths[7].stat().st_size
    assert write(tmp_path / "the table", [7], "ac")[0].stat().st_size == original_size
    for _ in range(2):
        with pytest.raises(InputRejected, match="007.parquet lacks the columns b"):
            validate_after_simulated_restart()
    write(tmp_path / "the table", [7])
    assert validate_after_simulated_restart() == 44


def test_small_table_footers_are_cached_and_revalidated_for_each_schema(
    spark, tmp_path
):
    paths = write(tmp_path, range(3), "ba")
    require_columns(spark, str(tmp_path), SCHEMA)
    corrupt_files(paths)
    with pytest.raises(InputRejected, match="000.parquet has its columns reordered"):
        require_columns(spark, str(tmp_path), SCHEMA, exact=True)


def test_large_table_footers_are_read_on_executors_or_concurrently_on_driver(
    spark, tmp_path, hadoop_only, monkeypatch
):
    barrier = threading.Barrier(8, timeout=20)
    opened_files = []

    def read_footer_with_barrier(_, file) -> tuple:
        barrier.wait()
        opened_files.append(file)
        return "a", "b"

    monkeypatch.setattr(footers, "_columns_of", read_footer_with_barrier)
    write(tmp_path / "table", range(40))
    require_columns(spark, f"{tmp_path}/table", SCHEMA)
    assert not opened_files
    require_columns(spark, f"{hadoop_only}/table", SCHEMA)
    assert len(opened_files) == 40


def test_missing_table_is_rejected(spark, tmp_path):
    with pytest.raises(InputRejected, match="nowhere cannot be read"):
        require_columns(spark, f"{tmp_path}/nowhere", SCHEMA)
