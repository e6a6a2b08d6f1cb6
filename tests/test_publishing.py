"""Test that the previous output remains readable when a run fails at any point. All failures are simulated."""

from itertools import count

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, when

from lossbook import publishing
from lossbook.cli import all_jobs
from lossbook.publishing import (
    list_archived_versions,
    every,
    only_written,
    publish,
    publish_partitions,
    replacing,
    restore,
)
from tests.building import collect_sorted_tuples


def snapshot_files(folder) -> dict:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_output_is_overwritten_archived_and_restored(spark, hadoop_only):
    path = f"{hadoop_only}/report/period=1"
    publish(spark.range(3), path)
    assert collect_sorted_tuples(
        publish(spark.read.parquet(path).filter("id > 1"), path)
    ) == [(2,)]
    assert collect_sorted_tuples(spark.read.parquet(f"{hadoop_only}/report")) == [
        (2, 1)
    ]
    assert [
        spark.read.parquet(version).count()
        for version in list_archived_versions(spark, path)
    ] == [3]
    for expected_count in (3, 1):
        restore(spark, path)
        assert spark.read.parquet(path).count() == expected_count


def test_task_failure_or_partial_write_leaves_output_unchanged(spark, tmp_path):
    path = str(tmp_path / "result")
    publish(spark.range(3), path)
    before = snapshot_files(tmp_path)
    fail_on_last_row = when(col("id") < 8, 1).otherwise(raise_error("made-up crash"))
    with pytest.raises(Exception, match="made-up crash"):
        publish(spark.range(0, 9, 1, 3).select(fail_on_last_row), path)
    with pytest.raises(ZeroDivisionError), replacing(spark, path) as staging_dir:
        spark.range(1).write.parquet(f"{staging_dir}/first")
        spark.range(1 // 0).write.parquet(f"{staging_dir}/second")
    assert snapshot_files(tmp_path) == before


def test_interrupted_commit_is_rolled_back_or_restorable(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "result")
    original_move = publishing._move
    publish(spark.range(3), path)

    def publish_with_failing_moves(*failing_indices: int) -> None:
        move_counter = iter(range(3))
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(
                publishing,
                "_move",
                lambda *args: (
                    1 / 0
                    if next(move_counter) in failing_indices
                    else original_move(*args)
                ),
            )
            publish(spark.range(5), path)

    publish_with_failing_moves(1)
    assert spark.read.parquet(path).count() == 3
    publish_with_failing_moves(1, 2)
    restore(spark, path)
    assert spark.read.parquet(path).count() == 3


OLD_ROWS = {(1, "a", "x"), (2, "a", None), (3, "b/%", "x"), (4, "outside", "x")}
NEW_ROWS = {(5, "a", "x"), (6, "b/%", "x"), (7, "c", "y")}
MERGED_ROWS = NEW_ROWS | {(4, "outside", "x")}


def publish_studies(spark, path: str, rows: set) -> None:
    df = spark.createDataFrame(
        list(rows), "id long, study string, desk string"
    ).coalesce(1)
    publish_partitions(df, path, study=lambda name: name != "outside", desk=every)


def read_stored_rows(spark, path: str) -> set:
    return set(map(tuple, spark.read.parquet(path).collect()))


def test_in_scope_partitions_are_overwritten_cleared_and_restored_together(
    spark, tmp_path, hadoop_only
):
    path = f"{hadoop_only}/table"
    publish_studies(spark, path, OLD_ROWS)
    out_of_scope_files = snapshot_files(tmp_path / "table" / "study=outside")
    publish_studies(spark, path, NEW_ROWS)
    assert read_stored_rows(spark, path) == MERGED_ROWS
    for restored_rows, archived_rows in (
        (OLD_ROWS, NEW_ROWS),
        (MERGED_ROWS, OLD_ROWS - MERGED_ROWS),
    ):
        restore(spark, path)
        assert read_stored_rows(spark, path) == restored_rows
        assert [
            read_stored_rows(spark, version)
            for version in list_archived_versions(spark, path)
        ] == [archived_rows]
    assert snapshot_files(tmp_path / "table" / "study=outside") == out_of_scope_files


def test_empty_input_clears_only_in_scope_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    publish_studies(spark, path, OLD_ROWS)
    empty_df = spark.read.parquet(path).limit(0)
    publish_partitions(empty_df, path, study=only_written, desk=every)
    assert read_stored_rows(spark, path) == OLD_ROWS
    publish_partitions(empty_df, path, study=every, desk=every)
    assert read_stored_rows(spark, path) == set()


@pytest.mark.parametrize("happens", [False, True])
def test_failure_at_any_rename_preserves_existing_partitions(
    spark, tmp_path, monkeypatch, happens
):
    path = str(tmp_path / "table")
    original_move = publishing._move
    publish_studies(spark, path, OLD_ROWS)
    before = snapshot_files(tmp_path)

    def inject_move_failure(failing_index: int) -> None:
        move_counter = count()

        def flaky_move(*args) -> None:
            should_fail = next(move_counter) == failing_index
            if happens or not should_fail:
                original_move(*args)
            if should_fail:
                raise OSError("made-up failure")

        monkeypatch.setattr(publishing, "_move", flaky_move)

    for failing_index in range(8):
        inject_move_failure(failing_index)
        with pytest.raises(OSError, match="made-up failure"):
            publish_studies(spark, path, NEW_ROWS)
        assert snapshot_files(tmp_path) == before and not list_archived_versions(
            spark, path
        )
    inject_move_failure(8)
    publish_studies(spark, path, NEW_ROWS)
    assert read_stored_rows(spark, path) == MERGED_ROWS


@pytest.mark.parametrize("survived", [1, 2, 5, 7])
def test_partitions_are_restored_after_killed_run(
    spark, tmp_path, monkeypatch, survived
):
    path = str(tmp_path / "table")
    original_move = publishing._move
    move_counter = count()
    publish_studies(spark, path, OLD_ROWS)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            publishing,
            "_move",
            lambda *args: (
                original_move(*args) if next(move_counter) < survived else 1 / 0
            ),
        )
        publish_studies(spark, path, NEW_ROWS)
    restore(spark, path)
    assert read_stored_rows(spark, path) == OLD_ROWS


@pytest.mark.parametrize(
    ("name", "last_write"),
    [
        *(
            (name, name)
            for name in (
                "research_base",
                "reconcile_corrections",
                "savings_dataset",
                "cancelled_extract",
            )
        ),
        ("build_cohort", "report"),
    ],
)
def test_job_preserves_previous_output_when_final_write_fails(
    spark, data_root, tmp_path, monkeypatch, name, last_write
):
    output_path = tmp_path / ("daily_cohort/cohort" if name == "build_cohort" else name)
    spark.range(3).write.parquet(str(output_path))
    before = snapshot_files(tmp_path)
    original_parquet = DataFrameWriter.parquet

    def fail_on_last_write(writer: DataFrameWriter, path: str) -> None:
        failing_writer = (
            spark.range(1)
            .select(raise_error("made-up crash").cast("int"))
            .write.mode("overwrite")
        )
        original_parquet(
            failing_writer if path.endswith(f"/{last_write}") else writer, path
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_on_last_write)
    with pytest.raises(Exception, match="made-up crash"):
        all_jobs()[name](spark, str(data_root / "sf0.001"), str(tmp_path))
    assert snapshot_files(tmp_path) == before
