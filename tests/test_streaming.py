"""Tests for the streaming jobs with late data, duplicates, restarts and mid-batch crashes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from lossbook import InputRejected
from lossbook import streams as jobs
from lossbook.payments import ticket_money
from lossbook.sheets import DAILY_HEADER, build_cohort
from lossbook.streams import KeyedTable
from lossbook.tables import ID, SHEET_VERSIONS, TABLES, schema_of
from tests.building import (
    arrow_table,
    booking,
    collect_by_key,
    make_dataframe,
    make_ticket_link,
    paid,
    received,
    make_sheet,
    ticket,
    collect_sorted_tuples,
    make_warehouse,
)


class Inbox:
    def __init__(self, folder: Path) -> None:
        self.folder = folder / "inbox"
        self.options = dict(out_dir=str(folder / "out"), inbox=str(self.folder))

    def deliver(self, table: str, *rows: dict) -> None:
        table_dir = self.folder / table
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark ignores dot-prefixed names, so the file only becomes visible once it is fully written.
        pq.write_table(
            arrow_table(TABLES.get(table, SHEET_VERSIONS), list(rows)),
            table_dir / ".incoming",
        )
        (table_dir / ".incoming").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )


@pytest.fixture
def inbox(tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    return Inbox(tmp_path)


def make_payment_version(
    version_id: int, payment_id: int, day: int, row: dict, ticket_id: int | None = 1
) -> dict:
    return dict(
        row,
        row_version_id=version_id,
        payment_id=payment_id,
        ticket_id=ticket_id,
        modified_dt=f"2025-03-{day:02}",
    )


def crash_once(run_job, last_table: str) -> None:
    """Fail a job after it writes its next micro-batch but before the checkpoint commit, so the batch is replayed."""

    class CrashingKeyedTable(KeyedTable):
        def upsert(self, *args, **kwargs):
            result = super().upsert(*args, **kwargs)
            if self._path.endswith(last_table):
                raise RuntimeError("made-up crash")
            return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(jobs, "KeyedTable", CrashingKeyedTable)
        run_job()


def test_keyed_table_upserts_deletes_and_snapshots(spark, tmp_path):
    schema = schema_of(key=ID, value=ID)
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], col("key"), snapshot_every=2
    )
    assert table.read().isEmpty()
    for batch_id, changes in enumerate(
        [{1: 10, 2: 20, None: 1}, {1: 11, None: 2}, {2: -1, 3: 30}, {2: 22, 3: -1}]
    ):
        batch_df = make_dataframe(
            spark,
            schema,
            [dict(key=key, value=value) for key, value in changes.items()],
        )
        table.upsert(batch_df, batch_id, remove_if=col("value") < 0)
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "changes" / "4").mkdir()
    (tmp_path / "changes" / "4" / "part-0.parquet").write_text("not a Parquet file")

    assert sorted(folder.name for folder in tmp_path.glob("snapshots/3/range=*")) == [
        "range=2",
        "range=3",
    ]
    [scanned_file] = table.read(among=spark.range(1, 2).toDF("key")).inputFiles()
    assert "/snapshots/1/range=1/" in scanned_file
    assert collect_by_key(table.read(), "key", "value") == {1: 11, 2: 22, None: 2}
    assert collect_by_key(table.read(before=2), "key", "value") == {
        1: 11,
        2: 20,
        None: 2,
    }
    assert collect_by_key(
        table.read(before=3, among=spark.range(2, 9).toDF("key")), "key", "value"
    ) == {3: 30}


def test_late_version_does_not_overwrite_newer_version(spark, inbox):
    inbox.deliver(
        "payment_history",
        make_payment_version(5, 1, 10, paid(None)),
        make_payment_version(6, 2, 10, paid(20)),
    )
    assert collect_by_key(
        jobs.stream_current_payments(spark, **inbox.options), "payment_id", "paid_sum"
    ) == {1: None, 2: 20}
    inbox.deliver(
        "payment_history",
        make_payment_version(9, 1, 9, paid(11)),
        make_payment_version(7, 2, 10, paid(21)),
    )
    inbox.deliver("payment_history", make_payment_version(1, 3, 1, paid(30)))
    current_df = jobs.stream_current_payments(spark, **inbox.options)
    assert collect_by_key(current_df, "payment_id", "paid_sum") == {
        1: None,
        2: 21,
        3: 30,
    }

    source = make_warehouse(spark, tickets=[ticket(1)])
    history_df = jobs.stream_current_payments(spark, **inbox.options, as_history=True)
    history_df.write.mode("append").parquet(f"{source}/payment_history.parquet")
    ticket_money_df = ticket_money(spark, source)
    assert collect_by_key(ticket_money_df, "ticket_id", "losses") == {1: 51}


def test_running_query_processes_newly_arrived_files(spark, inbox):
    inbox.deliver("payment_history", make_payment_version(1, 1, 3, paid(10)))
    with ThreadPoolExecutor(1) as pool:
        trigger = {"processingTime": "200 milliseconds"}
        future = pool.submit(
            jobs.stream_current_payments, spark, **inbox.options, trigger=trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            inbox.deliver("payment_history", make_payment_version(2, 1, 4, paid(20)))
            # A file listing may already be in progress, so wait for the next one too.
            for _ in range(2):
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_by_key(future.result(), "payment_id", "paid_sum") == {1: 20}


def test_edits_are_counted_exactly_once_by_event_week_after_crash(spark, inbox):
    sunday_edit = make_payment_version(
        1, 1, 9, paid(1, modified_by_id=None, version_created_at="2025-03-10")
    )
    inbox.deliver(
        "payment_history",
        sunday_edit,
        make_payment_version(2, 1, 31, paid(1, is_dispute=True)),
    )
    jobs.stream_weekly_edit_counts(spark, **inbox.options)
    inbox.deliver(
        "payment_history",
        sunday_edit,
        dict(sunday_edit, row_version_id=3, version_created_at="2025-03-10 00:00:01"),
    )
    crash_once(lambda: jobs.stream_weekly_edit_counts(spark, **inbox.options), "weeks")
    counts = collect_sorted_tuples(
        jobs.stream_weekly_edit_counts(spark, **inbox.options),
        "week_start",
        "edits",
        "flagged",
        "late",
    )
    assert counts == [("2025-03-03", 2, 0, 1), ("2025-03-31", 1, 1, 0)]


def test_dispute_status_uses_event_time_not_arrival_order(spark, inbox):
    statuses = ["Pending", "Not refunded", "Documents PENDING"]
    opened, decided, reopened = (
        dict(
            row_version_id=n,
            generation="new",
            dispute_id=1,
            status=status,
            modified_dt=f"2025-03-{n}1",
        )
        for n, status in enumerate(statuses)
    )
    inbox.deliver(
        "dispute_history", reopened, dict(decided, generation="old", row_version_id=9)
    )
    inbox.deliver("dispute_history", decided, opened, reopened)
    status_df = jobs.stream_dispute_status(spark, **inbox.options, files_per_batch=1)
    assert collect_by_key(
        status_df, "generation", "status", "versions", "days_to_verdict", "reopened"
    ) == {
        "new": ("Pending", 3, 10, True),
        "old": ("Not refunded", 1, 0, False),
    }


def test_watchlist_tracks_reassigned_payments_and_recovers_from_crash(spark, inbox):
    source = make_warehouse(spark)
    small_payment = make_payment_version(3, 3, 3, paid(300), 3)
    inbox.deliver(
        "payment_history",
        make_payment_version(1, 1, 3, paid(500)),
        make_payment_version(2, 2, 3, received(50), 2),
        small_payment,
    )
    watchlist_df = jobs.stream_threshold_watch(spark, source, **inbox.options)
    assert collect_by_key(watchlist_df, "ticket_id", "losses", "tier") == {
        1: (500, 1),
        2: (-50, 2),
    }

    inbox.deliver(
        "payment_history",
        make_payment_version(4, 1, 4, paid(250), 3),
        make_payment_version(5, 2, 1, received(1), 2),
        small_payment,
    )
    crash_once(
        lambda: jobs.stream_threshold_watch(spark, source, **inbox.options), "listed"
    )
    watchlist_df = jobs.stream_threshold_watch(spark, source, **inbox.options)
    assert collect_by_key(watchlist_df, "ticket_id", "payments", "losses") == {
        2: (1, -50),
        3: (2, 550),
    }


def test_email_within_one_week_closes_alert_regardless_of_arrival_time(spark, inbox):
    source = make_warehouse(
        spark,
        tickets=[ticket(1), ticket(2)],
        bookings=[booking(1, supplier_id="drx"), booking(2)],
    )

    def make_email(created_dt: str, recipient: str = "RECON@example.org") -> dict:
        return dict(ticket_id=1, created_dt=created_dt, to_emails=recipient)

    def get_open_alerts() -> list[int]:
        return [
            row[0]
            for row in collect_sorted_tuples(
                jobs.stream_refunds_without_mail(spark, source, **inbox.options)
            )
        ]

    refunds = [
        make_payment_version(day, day, day, received(1000)) for day in range(1, 32)
    ]
    partial_refund = make_payment_version(98, 98, 1, received(999))
    non_direct_refund = make_payment_version(99, 99, 1, received(1000), 2)
    inbox.deliver("payment_history", *refunds[:20], partial_refund, non_direct_refund)
    inbox.deliver(
        "ticket_mail",
        make_email("2025-04-05 00:00:01"),
        make_email("2025-03-01", "guest@example.net"),
    )
    assert get_open_alerts() == list(range(1, 21))
    inbox.deliver("payment_history", *refunds[15:])
    inbox.deliver("ticket_mail", make_email("2025-03-10"))
    assert get_open_alerts() == [1, 2, *range(18, 30)]


def test_sheets_are_deduplicated_and_rejected_sheets_can_be_resubmitted(spark, inbox):
    header = ["ticket_id", "state_date", "ticket_link", "log", "com"]
    valid_sheet = make_sheet(
        "daily",
        "a.csv",
        header,
        ["1", "2026-01-05", make_ticket_link(1)],
        ["1", "2026-01-09", make_ticket_link(1)],
    )

    def run_cohort_upsert() -> list[tuple]:
        return collect_sorted_tuples(
            jobs.stream_cohort_upsert(spark, **inbox.options).drop("com", "db_type")
        )

    inbox.deliver(
        "review_files",
        *valid_sheet,
        *valid_sheet,
        *make_sheet("daily", "b.csv", header, ["1", "soon", make_ticket_link(1), "ok"]),
    )
    assert run_cohort_upsert() == [(1, "2026-01-05", None, 2, "2026-01-09")]
    problems_df = spark.read.parquet(
        inbox.options["out_dir"] + "/cohort_upsert/quarantine/*/problems"
    )
    assert collect_sorted_tuples(problems_df, "file_name", "problem") == [
        ("b.csv", "empty")
    ]
    inbox.deliver(
        "review_files",
        *valid_sheet,
        *make_sheet(
            "daily", "b.csv", header, ["1", "2026-01-07", make_ticket_link(1), "ok"]
        ),
    )
    assert run_cohort_upsert() == [(1, "2026-01-07", "ok", 3, "2026-01-09")]


def test_sheets_split_across_micro_batches_match_batch_cohort(spark, inbox):
    header = ["ticket_id", "state_date", "ticket_link", "log", "com"]
    large_sheet = make_sheet(
        "daily",
        "a.csv",
        header,
        *([str(n), "2026-01-05", make_ticket_link(n)] for n in range(400)),
    )
    invalid_sheet = make_sheet(
        "daily",
        "b.csv",
        header,
        ["1", "2026-01-06", make_ticket_link(1), "x"],
        ["900", "2026-01-06", make_ticket_link(900)],
        ["?"],
    )
    inbox.deliver("review_files", *large_sheet[300:], *invalid_sheet[:3])
    inbox.deliver("review_files", *large_sheet[:7])
    assert (
        jobs.stream_cohort_upsert(spark, **inbox.options, files_per_batch=1).count()
        == 108
    )
    inbox.deliver("review_files", *large_sheet[5:300], *invalid_sheet[3:])
    stream_cohort_df = jobs.stream_cohort_upsert(spark, **inbox.options)
    batch_cohort_df = build_cohort(
        spark, make_warehouse(spark, review_files=large_sheet + invalid_sheet)
    )
    assert collect_sorted_tuples(
        stream_cohort_df, *batch_cohort_df.columns[:5], "times_listed"
    ) == [(*row[:5], 1) for row in collect_sorted_tuples(batch_cohort_df)]


def test_file_with_missing_column_fails_run_and_is_processed_after_replacement(
    spark, inbox
):
    inbox.deliver("payment_history", make_payment_version(1, 1, 3, paid(10)))
    inbox.deliver("payment_history", make_payment_version(2, 2, 3, paid(20)))
    second_file = inbox.folder / "payment_history" / "2.parquet"
    original_table = pq.read_table(second_file)
    # Simulate a malformed export.
    pq.write_table(original_table.drop_columns("paid_sum"), second_file)
    with pytest.raises(InputRejected, match="2.parquet lacks the columns paid_sum"):
        jobs.stream_current_payments(spark, **inbox.options)

    pq.write_table(original_table, second_file)
    assert collect_by_key(
        jobs.stream_current_payments(spark, **inbox.options), "payment_id", "paid_sum"
    ) == {1: 10, 2: 20}


def make_daily_sheet(file_name: str, *rows: tuple, **extra_fields) -> list[dict]:
    """Build a daily sheet from (ticket_id, log) tuples."""
    cells = (
        [str(ticket_id), "2026-01-05", make_ticket_link(ticket_id), log]
        for ticket_id, log in rows
    )
    return [
        row | extra_fields
        for row in make_sheet("daily", file_name, list(DAILY_HEADER), *cells)
    ]


@pytest.mark.parametrize("files_per_batch", [1, 9])
def test_resubmitted_sheet_with_fewer_rows_replaces_original(
    spark, inbox, files_per_batch
):
    original_sheets = make_daily_sheet(
        "a.csv", (1, "wrong"), (2, ""), ("n/a", "")
    ) + make_daily_sheet("b.csv", (3, ""), (4, "ok"))
    resubmitted_sheets = make_daily_sheet(
        "a.csv", (1, "right"), (2, "")
    ) + make_daily_sheet("b.csv", (3, ""))
    for file_number, rows in enumerate((original_sheets, resubmitted_sheets), 1):
        inbox.deliver("review_files", *rows)
        os.utime(
            inbox.folder / "review_files" / f"{file_number}.parquet",
            (0, time.time() - 10 + file_number),
        )
    cohort_df = jobs.stream_cohort_upsert(
        spark, **inbox.options, files_per_batch=files_per_batch
    )
    assert collect_by_key(cohort_df, "ticket_id", "log", "times_listed") == {
        1: ("right", 1),
        2: (None, 1),
        3: (None, 1),
    }


def test_newer_sheet_version_updates_cohort_and_quarantine_and_stale_version_is_ignored(
    spark, inbox, tmp_path
):
    def run_corrections(
        out_dir: str = inbox.options["out_dir"], stream_source=inbox.options["inbox"]
    ) -> tuple[dict, list]:
        cohort_df = jobs.stream_sheet_corrections(spark, out_dir, inbox=stream_source)
        quarantined = collect_sorted_tuples(
            jobs.quarantined_sheets(spark, out_dir), "file_name", "version", "problem"
        )
        return (
            collect_by_key(
                cohort_df, "ticket_id", "log", "file_name", "version", "times_listed"
            ),
            quarantined,
        )

    original_sheets = make_daily_sheet(
        "a.csv", (1, "ok"), (2, "ok"), version=1
    ) + make_daily_sheet("b.csv", (1, ""), version=1)
    original_sheets += make_daily_sheet(
        "c.csv", (3, "ok"), ("n/a", ""), version=1
    ) + make_daily_sheet("d.csv", (4, "ok"), version=1)
    inbox.deliver("sheet_versions", *original_sheets)
    expected_cohort = {
        1: ("ok", "a.csv", 1, 2),
        2: ("ok", "a.csv", 1, 1),
        4: ("ok", "d.csv", 1, 1),
    }
    assert run_corrections() == (expected_cohort, [("c.csv", 1, "empty")])

    corrected_sheet = make_daily_sheet("c.csv", (3, "fine"), version=3)
    invalid_sheet = make_daily_sheet("d.csv", ("?", ""), version=2)
    inbox.deliver(
        "sheet_versions",
        *make_daily_sheet("a.csv", version=2),
        *invalid_sheet,
        corrected_sheet[1],
    )
    crash_once(run_corrections, "listings")
    inbox.deliver(
        "sheet_versions",
        corrected_sheet[0],
        *original_sheets,
        *make_daily_sheet("c.csv", (3, "late"), (5, "late"), version=2),
    )
    expected_final = {1: (None, "b.csv", 1, 1), 3: ("fine", "c.csv", 3, 1)}, [
        ("d.csv", 2, "empty")
    ]
    assert run_corrections() == expected_final

    single_batch_stream = spark.readStream.schema(SHEET_VERSIONS).parquet(
        str(inbox.folder / "sheet_versions")
    )
    assert (
        run_corrections(str(tmp_path / "again"), single_batch_stream) == expected_final
    )
