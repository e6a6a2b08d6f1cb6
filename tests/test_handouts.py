"""Test merging handouts into manually edited review sheets. All edits and file corruption are simulated."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc

from lossbook import InputRejected, Period, Thresholds, handouts, sheet_files
from lossbook.audit import daily_review_sheets, read_daily_sheets, reissue_review_sheets
from lossbook.ledger import weekly_review_sheets
from lossbook.sheets import build_cohort
from tests.building import (
    booking,
    collect_by_key,
    paid,
    ticket,
    collect_sorted_tuples,
    make_warehouse,
)

OCTOBER = Period(date(2025, 10, 1), date(2025, 10, 31))
NOVEMBER = Period(date(2025, 11, 1), date(2025, 11, 30))
HEADER = ["ticket_id", "losses", "log", "com"]
REMARK = ' a;"b"\r\nc\\ ждём '


def load(path: Path) -> list[list[str]]:
    with path.open(encoding="utf-8-sig", newline="") as file:
        return list(csv.reader(file, delimiter=";"))


def save(path: Path, rows: list[list[str]]) -> None:
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, delimiter=";").writerows(rows)


def mark_ticket(path: Path, ticket_id: int, log: str, comment: str = "") -> None:
    header, *rows = load(path)
    [row] = (row for row in rows if row[header.index("ticket_id")] == str(ticket_id))
    row[header.index("log")], row[header.index("com")] = log, comment
    save(path, [header, *rows])


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.iterdir()}


def hand_out(
    spark, folder, target_sheets: str, *rows: tuple, withdraw=None
) -> dict[str, dict]:
    """Upsert (sheet, ticket, losses) rows into sheets with single-letter names and return the report for each sheet."""
    file_rows = [(f"{sheet}.csv", *row) for sheet, *row in rows]
    incoming_df = spark.createDataFrame(
        file_rows, "file_name string, ticket_id long, losses int"
    ).coalesce(1)
    report_df = handouts.hand_out(
        incoming_df,
        str(folder),
        [f"{name}.csv" for name in target_sheets],
        [desc("losses")],
        withdraw,
    )
    return {
        row[0][0]: {name: row[name] for name in report_df.columns[1:] if row[name]}
        for row in report_df.collect()
    }


def test_hand_out_preserves_manual_edits_and_is_idempotent(
    spark, tmp_path, hadoop_only
):
    save(
        tmp_path / "a.csv",
        [
            [" comm ", "ticket_id", "dop_check", "log", "log"],
            [REMARK, " 1.0", "", "ok", "twice", "beside"],
            ["", "1", "true", "again"],
            ["", "1"],
            ["", "", ""],
            ["", "n/a", "", "lost its id"],
            ["", "3", "", " "],
        ],
    )
    save(tmp_path / "z.csv", [HEADER, ["2", "0", "outside"]])
    out_of_scope_mtime = (tmp_path / "z.csv").stat().st_mtime_ns
    assert hand_out(spark, hadoop_only, "ab", ("a", 1, 10), ("a", 2, 20)) == {
        "a": dict(added=1, renewed=2, kept=2)
    }
    assert load(tmp_path / "a.csv") == [
        [" comm ", "ticket_id", "dop_check", "log", "log", "", "losses"],
        ["", "2", "", "", "", "", "20"],
        [REMARK, "1", "", "ok", "twice", "beside", "10"],
        ["", "1", "true", "again", "", "", "10"],
        ["", "3", "", " ", "", "", ""],
        ["", "n/a", "", "lost its id", "", "", ""],
    ]
    before = read_folder_contents(tmp_path)
    hand_out(spark, hadoop_only, "ab", ("a", 1, 10), ("a", 2, 20))
    assert read_folder_contents(tmp_path) == before and set(before) == {
        "a.csv",
        "z.csv",
    }
    assert (tmp_path / "z.csv").stat().st_mtime_ns == out_of_scope_mtime


def test_reports_unreadable_sheets_and_withdraws_only_unannotated_rows(spark, tmp_path):
    corrupt_files = {
        "a.csv": "ticket_id;log;com\n1;ждём;\n".encode("cp1251"),
        "b.csv": b"",
        "c.csv": b"ticket_id;Log;com\n",
    }
    for name, content in corrupt_files.items():
        (tmp_path / name).write_bytes(content)
    save(
        tmp_path / "d.csv", [HEADER, ["1", "50", "", "stays"], ["5", "50"], ["6", "5"]]
    )
    save(tmp_path / "e.csv", [HEADER, ["7", "50"]])
    rows = ("a", 1, 0), ("a", 2, 0), ("c", 3, 0), ("d", 4, 9)
    assert hand_out(spark, tmp_path, "abcde", *rows, withdraw=col("losses") > 10) == {
        "a": dict(held_back=2, problem="cannot be read"),
        "b": dict(problem="cannot be read"),
        "c": dict(held_back=1, problem="lacks log"),
        "d": dict(added=1, kept=2, withdrawn=1),
        "e": dict(withdrawn=1),
    }
    assert corrupt_files.items() <= read_folder_contents(tmp_path).items()
    assert [row[0] for row in load(tmp_path / "d.csv")[1:]] == ["1", "4", "6"] and load(
        tmp_path / "e.csv"
    ) == [HEADER]


@pytest.mark.parametrize("renames", [1, 3])
def test_annotations_move_with_tickets_across_sheets_despite_partial_failure(
    spark, tmp_path, monkeypatch, renames
):
    save(tmp_path / "a.csv", [[*HEADER, "asked"], ["1", "0", "first", "", "Ann"]])
    save(tmp_path / "b.csv", [HEADER, ["2", "0", "second"]])
    original_move = sheet_files._move_over
    remaining_moves = iter(range(renames, -1, -1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            sheet_files,
            "_move_over",
            lambda *args: 1 / next(remaining_moves) and original_move(*args),
        )
        hand_out(spark, tmp_path, "ab", ("b", 1, 10), ("a", 2, 20))
    assert all(
        annotation in b"".join(read_folder_contents(tmp_path).values())
        for annotation in (b"first", b"second", b"Ann")
    )

    hand_out(spark, tmp_path, "ab", ("b", 1, 10), ("a", 2, 20))
    assert load(tmp_path / "a.csv") == [
        [*HEADER, "asked"],
        ["2", "20", "second", "", ""],
    ]
    assert load(tmp_path / "b.csv") == [
        [*HEADER, "asked"],
        ["1", "10", "first", "", "Ann"],
    ]


def test_concurrently_modified_sheet_is_not_overwritten(spark, tmp_path, monkeypatch):
    save(tmp_path / "a.csv", [HEADER, ["1", "0", "", ""]])

    def write_after_concurrent_edit(*args):
        mark_ticket(tmp_path / "a.csv", 1, "just now")
        return sheet_files.write_sheets(*args)

    monkeypatch.setattr(handouts, "write_sheets", write_after_concurrent_edit)
    with pytest.raises(InputRejected, match="a.csv was saved"):
        hand_out(spark, tmp_path, "a", ("a", 1, 10))
    assert b"just now" in read_folder_contents(tmp_path)["a.csv"]


def test_daily_sheet_spanning_two_months_preserves_tiers_and_annotations(
    spark, tmp_path
):
    """31 October 2025 is a Friday, so its sheet also covers the first two days of November."""
    losses = {
        (1, "10-30"): 10,
        (2, "10-31"): 600,
        (3, "10-31"): 20,
        (4, "11-01"): 650,
        (5, "11-02"): 900,
    }
    source = make_warehouse(
        spark,
        tickets=[
            ticket(ticket_id, resolve_dt=f"2025-{day}") for ticket_id, day in losses
        ],
        bookings=[booking(ticket_id) for ticket_id, _ in losses],
        payment_history=[
            paid(amount, ticket_id=ticket_id, payment_id=ticket_id)
            for (ticket_id, _), amount in losses.items()
        ],
    )
    assert (
        daily_review_sheets(
            spark, source, sheets_dir=str(tmp_path), period=OCTOBER
        ).count()
        == 3
    )
    mark_ticket(tmp_path / "daily" / "2025-10-31_2025-11-02_audit.csv", 3, "ok", REMARK)
    stricter_thresholds = Thresholds(700, -30)
    report_df = reissue_review_sheets(
        spark,
        source,
        sheets_dir=str(tmp_path),
        period=NOVEMBER,
        thresholds=stricter_thresholds,
    )
    assert collect_sorted_tuples(report_df, "file_name", "added", "kept") == [
        ("2025-10-31_2025-11-02_audit.csv", 2, 2)
    ]
    assert collect_by_key(
        read_daily_sheets(spark, str(tmp_path)), "ticket_id", "row_no", "tier", "com"
    ) == {
        1: (1, None, None),
        5: (1, 1, None),
        2: (2, 1, None),
        4: (3, None, None),
        3: (4, None, REMARK),
    }
    cohort_df = build_cohort(spark, source, sheets_dir=str(tmp_path), strict=True)
    assert collect_by_key(cohort_df, "ticket_id", "log") == {
        1: None,
        2: None,
        3: "ok",
        4: None,
        5: None,
    }


def test_weekly_sheet_spanning_two_months_has_no_duplicate_tickets(spark, tmp_path):
    """The week of 27 October 2025 ends in November. The loss amount of ticket 2 changes in both months."""
    edits = [
        (1, "10-28", 10),
        (2, "10-29", 20),
        (2, "11-01", 25),
        (3, "11-02", 30),
        (4, "11-05", 40),
    ]
    source = make_warehouse(
        spark,
        tickets=[
            ticket(ticket_id, resolve_dt="2025-11-12" if ticket_id == 1 else None)
            for ticket_id in range(1, 5)
        ],
        bookings=[booking(ticket_id) for ticket_id in range(1, 5)],
        ticket_history=[
            dict(
                ticket_id=ticket_id,
                order_item_id=ticket_id,
                losses_sum=amount,
                is_active=True,
            )
            | dict.fromkeys(("modified_dt", "version_created_at"), f"2025-{day}")
            for ticket_id, day, amount in edits
        ],
    )
    weekly_review_sheets(spark, source, sheets_dir=str(tmp_path), period=OCTOBER)
    shared_sheet = "2025-10-27_2025-11-02_weekly.csv"
    mark_ticket(tmp_path / "Main" / shared_sheet, 2, "ok", REMARK)
    result_df = weekly_review_sheets(
        spark, source, sheets_dir=str(tmp_path), period=NOVEMBER
    )
    assert collect_sorted_tuples(
        result_df, "folder", "file_name", "ticket_id", "losses"
    ) == [
        ("Closed", "2025-11-10_2025-11-16_weekly.csv", 1, 10),
        *(
            ("Main", shared_sheet, ticket_id, amount)
            for ticket_id, amount in ((1, 10), (2, 25), (3, 30))
        ),
        ("Main", "2025-11-03_2025-11-09_weekly.csv", 4, 40),
    ]
    assert [row[-2:] for row in load(tmp_path / "Main" / shared_sheet)[1:]] == [
        ["", ""],
        ["ok", REMARK],
        ["", ""],
    ]
