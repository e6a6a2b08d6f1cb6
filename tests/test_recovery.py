"""After a crash between renames, the next run rolls the output back to its previous state. All crashes are simulated."""

from contextlib import contextmanager
from datetime import date
from itertools import count

import pytest

from lossbook import InputRejected, publishing
from lossbook.audit import audit_due_runs
from lossbook.publishing import (
    list_archived_versions,
    every,
    only_written,
    publish,
    publish_partitions,
    recover,
    restore,
)
from lossbook.study import compare_periods, finalize_period
from lossbook.watchlists import cancelled_follow_up
from tests.building import booking, paid, ticket, collect_sorted_tuples, make_warehouse

OLD = {(1, "a"), (2, "b/%"), (3, "d")}
NEW = {(4, "a"), (5, "b/%"), (6, "c")}
# One rename to create the archived version, two per existing partition, and one for the new partition.
NUM_RENAMES = 8


class SimulatedCrash(BaseException):
    pass


@contextmanager
def killed_after(renames: int):
    """Simulate a crash after the given number of renames, blocking all later ones, including rollbacks."""
    original_move = publishing._move
    call_counter = count(1)

    def crashing_move(*args) -> None:
        call_number = next(call_counter)
        if call_number <= renames:
            original_move(*args)
        if call_number >= renames:
            raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(publishing, "_move", crashing_move)
        yield


def write(spark, path: str, rows: set, overwrite_scope=every) -> None:
    values = ", ".join(f"({row_id}L, '{study}')" for row_id, study in rows)
    publish_partitions(
        spark.sql(f"VALUES {values}").toDF("id", "study").coalesce(1),
        path,
        study=overwrite_scope,
    )


def read_stored_rows(spark, path: str) -> set:
    return set(
        map(tuple, spark.read.schema("id long, study string").parquet(path).collect())
    )


@pytest.mark.parametrize("renames", range(NUM_RENAMES + 1))
def test_publishing_other_partitions_rolls_back_interrupted_write(
    spark, tmp_path, renames
):
    path = str(tmp_path / "table")
    write(spark, path, OLD)
    with killed_after(renames):
        write(spark, path, NEW)
    write(spark, path, {(7, "e")}, only_written)
    assert read_stored_rows(spark, path) == OLD | {(7, "e")}
    restore(spark, path)
    assert read_stored_rows(spark, path) == OLD


def test_recovery_resumes_from_another_uri_after_crash_at_each_step(
    spark, tmp_path, hadoop_only
):
    uris = [str(tmp_path / "table"), f"{hadoop_only}/table"]
    write(spark, uris[0], OLD)
    with killed_after(NUM_RENAMES):
        write(spark, uris[0], NEW)
    for step in range(NUM_RENAMES):
        with killed_after(1):
            recover(spark, uris[step % 2])
    assert [recover(spark, uri) for uri in uris] == [True, False]
    assert read_stored_rows(spark, uris[0]) == OLD and not list_archived_versions(
        spark, uris[0]
    )


@pytest.mark.parametrize("renames", [1, 2])
def test_interrupted_restore_preserves_both_versions(spark, tmp_path, renames):
    path = str(tmp_path / "result")
    for row_count in (3, 5):
        publish(spark.range(row_count), path)
    with killed_after(renames):
        restore(spark, path)
    assert publish(spark.range(7), path).count() == 7
    assert [
        spark.read.parquet(version).count()
        for version in list_archived_versions(spark, path)
    ] == [3, 5]


def test_recovery_from_truncated_journal_leaves_table_unchanged(spark, tmp_path):
    path = str(tmp_path / "table")
    journal = tmp_path / publishing.ARCHIVE_DIR / "table" / publishing._JOURNAL_FILE
    write(spark, path, OLD)
    journal.parent.mkdir(parents=True)
    journal.write_text('[["/_next-0/table", "/tab')
    assert recover(spark, path) and read_stored_rows(spark, path) == OLD


def test_daily_audit_reports_logged_days_after_interrupted_rerun(spark, tmp_path):
    resolve_dates = {1: "2025-03-19", 2: "2025-03-20"}
    source = make_warehouse(
        spark,
        tickets=[
            ticket(ticket_id, resolve_dt=day)
            for ticket_id, day in resolve_dates.items()
        ],
        bookings=[booking(ticket_id) for ticket_id in resolve_dates],
        payment_history=[
            paid(600, ticket_id=ticket_id, payment_id=ticket_id)
            for ticket_id in resolve_dates
        ],
    )

    def run_audit(**options) -> list[tuple]:
        return collect_sorted_tuples(
            audit_due_runs(spark, source, tmp_path, today=date(2025, 3, 21), **options),
            "run_date",
            "tickets",
        )

    assert run_audit() == (logged_runs := [("2025-03-20", 1), ("2025-03-21", 1)])
    with killed_after(2):
        run_audit(redo_from=date(2025, 3, 20))
    assert run_audit() == logged_runs


def test_follow_up_resumes_from_last_committed_start_date(spark, data_root, tmp_path):
    source = str(data_root / "sf0.01")
    next_start_path = f"{tmp_path}/cancelled_follow_up/next_start"
    assert not cancelled_follow_up(spark, source, str(tmp_path)).isEmpty()
    future_start_df = spark.sql(
        "VALUES (DATE '2030-01-01', 'ru'), (DATE '2030-01-01', 'global')"
    ).toDF("next_start", "db_type")
    publish_partitions(future_start_df, next_start_path, db_type=only_written)
    with killed_after(2):
        publish_partitions(future_start_df, next_start_path, db_type=only_written)
    assert cancelled_follow_up(spark, source, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("job", "option", "table"),
    [
        (finalize_period, "results_dir", "review_outcomes"),
        (compare_periods, "datasets_dir", "periods/datasets"),
    ],
)
def test_downstream_job_rejects_partially_published_input(
    spark, data_root, tmp_path, job, option, table
):
    write(spark, f"{tmp_path}/{table}", OLD)
    with killed_after(3):
        write(spark, f"{tmp_path}/{table}", NEW)
    with pytest.raises(InputRejected, match="half replaced"):
        job(spark, str(data_root / "sf0.001"), **{option: str(tmp_path)})
