"""Tests for the review sheet jobs on deliberately malformed input. All data is synthetic."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from lossbook import InputRejected
from lossbook import sheets as jobs
from lossbook.sheet_files import _read_visible_lines, read_sheet_folder
from lossbook.sql import spec_sql
from tests.building import (
    collect_by_key,
    make_ticket_link,
    make_sheet,
    collect_sorted_tuples,
    make_warehouse,
)
from tests.comparing import assert_matches_sql, connect

HEADER = ["ticket_id", "state_date", "ticket_link", "log", "com"]
WEEKLY_HEADER = ["ticket_id", "state_date", "log", "com", "min_weekly_change_counter"]
VALID_SHEETS = [
    *make_sheet(
        "Daily",
        "a.csv",
        ["comm", " log\t", "resolve_date", "ticket_link", "ticket_id", "dop_check"],
        [
            None,
            "  ",
            "2026-01-05 10:00:00",
            f'=hyperlink( "{make_ticket_link(1)}";"open")',
            " 1.0 ",
        ],
        [None, None, "2026-01-06"],
        ["second look", "x", "2026-01-06", make_ticket_link(2), "2", " TRUE "],
    ),
    *make_sheet(
        "daily",
        "b.csv",
        HEADER,
        [
            "1",
            "2026-01-09",
            make_ticket_link(1, "global"),
            "fixed ",
            "a;b",
            "past the header",
        ],
    ),
    *make_sheet("daily", "~$b.csv", ["locked"], ["by someone"]),
]
INVALID_SHEETS = [
    *make_sheet(
        "daily",
        "c.csv",
        [*HEADER[:4], "dop_check"],
        ["n/a", "2026-02-30", "https://example.net/3", "", "false"],
    ),
    *make_sheet("Misc", "d.csv", HEADER),
    *make_sheet("zero_losses", "headless.csv", HEADER, ["4"])[1:],
]


def write_sheet(
    path: Path, rows: list[list], encoding: str = "utf-8", line_terminator: str = "\n"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, delimiter=";", lineterminator=line_terminator).writerows(rows)


def test_validation_reports_all_problems_in_all_sheets(spark, tmp_path):
    source = make_warehouse(spark, review_files=VALID_SHEETS + INVALID_SHEETS)
    with pytest.raises(InputRejected, match="have problems"):
        jobs.validate_extracts(spark, source, tmp_path, strict=True)
    report_df = spark.read.parquet(str(tmp_path / "extract_problems"))
    assert collect_sorted_tuples(
        report_df, "file_name", "column_name", "problem", "bad_rows"
    ) == [
        ("c.csv", "com", "missing", None),
        ("c.csv", "dop_check", "not_true", 1),
        ("c.csv", "state_date", "empty", 1),
        ("c.csv", "ticket_id", "empty", 1),
        ("c.csv", "ticket_link", "unknown_prefix", 1),
        ("d.csv", "folder", "unknown_category", None),
        *(
            ("headless.csv", name, "missing", None)
            for name in ("com", "log", "state_date", "ticket_id")
        ),
    ]


@pytest.mark.parametrize("job", [jobs.ingest_extracts, jobs.validate_extracts])
def test_rejects_batch_without_sheets(spark, tmp_path, job):
    source = make_warehouse(spark, review_files=VALID_SHEETS[-2:])
    with pytest.raises(InputRejected, match="no review file"):
        job(spark, source)
    with pytest.raises(InputRejected, match="no file"):
        job(spark, source, sheets_dir=str(tmp_path))


def test_cohort_keeps_marked_row_and_quarantines_invalid_sheets(spark, tmp_path):
    source = make_warehouse(spark, review_files=VALID_SHEETS + INVALID_SHEETS)
    with pytest.raises(InputRejected, match="c.csv"):
        jobs.build_cohort(spark, source, tmp_path, strict=True)
    assert not any(tmp_path.iterdir())

    cohort_df = jobs.build_cohort(spark, source, tmp_path)
    assert collect_sorted_tuples(cohort_df) == [
        (1, "2026-01-09", "fixed ", "a;b", "global", "b.csv", 1)
    ]
    output_dir = tmp_path / "daily_cohort"
    assert '1;2026-01-09;fixed ;"a;b";global' in "".join(
        file.read_text() for file in output_dir.glob("cohort/*.csv")
    )
    quarantined_df = spark.read.parquet(str(output_dir / "quarantine" / "files"))
    assert collect_sorted_tuples(quarantined_df, "file_name", "row_no") == [
        ("c.csv", 0),
        ("c.csv", 1),
    ]
    total_df = spark.read.parquet(str(output_dir / "report")).filter("grain = 'total'")
    assert collect_sorted_tuples(total_df) == [
        ("total", "all", 2, 1, 1, 1, "2026-01-05", "2026-01-09")
    ]


def test_weekly_cohorts_are_deduplicated_independently(spark):
    main_sheet = make_sheet(
        "Main",
        "a.csv",
        WEEKLY_HEADER,
        ["1", "2025-01-08", "", "", "1"],
        ["2", "2025-01-08", "x", "", "2"],
    )
    zero_loss_sheet = make_sheet(
        "zero_losses", "a.csv", WEEKLY_HEADER[:4], ["1", "2025-01-09", "seen"]
    )
    cohorts_df = jobs.build_category_cohorts(
        spark,
        make_warehouse(spark, review_files=main_sheet + zero_loss_sheet),
        strict=True,
    )
    assert collect_sorted_tuples(cohorts_df, "cohort", "ticket_id", "category") == [
        ("all", 1, "zero_losses"),
        ("main", 1, "main"),
    ]
    with pytest.raises(InputRejected, match="main cohort"):
        jobs.build_category_cohorts(
            spark, make_warehouse(spark, review_files=zero_loss_sheet), strict=True
        )


MARK_SHEETS = [
    *make_sheet(
        "marks",
        "a.csv",
        HEADER[2:],
        [make_ticket_link(1), "", "x"],
        [make_ticket_link(1) + "/", " ok "],
        [make_ticket_link(9), "lost"],
    ),
    *make_sheet(
        "marks", "b.csv", HEADER[2:], [make_ticket_link(3), "ok"], ["see above", "ok"]
    ),
]


def test_unparseable_link_rejects_entire_mark_sheet(spark, tmp_path):
    source = make_warehouse(spark, review_files=MARK_SHEETS)
    with pytest.raises(InputRejected, match="see above"):
        jobs.export_marks(spark, source, tmp_path, strict=True)
    exported_df = jobs.export_marks(spark, source, tmp_path)
    assert collect_sorted_tuples(exported_df) == [
        ("a.csv", 1, 2, "ok", ""),
        ("a.csv", 9, 3, "lost", ""),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "marks" / "report"))
    ) == [("a.csv", 3, 2, 1)]
    assert [folder.name for folder in tmp_path.glob("marks/files/file_name=*")] == [
        "file_name=a.csv"
    ]


def test_transfer_marks_preserves_other_columns_and_is_idempotent(spark, tmp_path):
    extracts = [
        *make_sheet(
            "zero_losses",
            "a.csv",
            ["note", "ticket_id", "com"],
            ["keep", "1", "old", "aside"],
            ["too", "2", "old"],
        ),
        *make_sheet("zero_losses", "b.csv", ["ticket_id", "log"], ["3", "old"]),
    ]
    first_run_df = jobs.transfer_marks(
        spark, make_warehouse(spark, review_files=MARK_SHEETS + extracts), tmp_path
    )
    actions = collect_by_key(first_run_df, "ticket_id", "action", "log")
    assert actions == {1: ("matched", "ok"), 2: ("cleared", ""), 3: ("skipped", "old")}

    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / "marked_zero_losses" / name))

    updated_rows = collect_sorted_tuples(read_output("sheets"))
    assert [row[3] for row in updated_rows] == [
        ["note", "ticket_id", "com", "log"],
        ["keep", "1", "", "ok", "aside"],
        ["too", "2", "", ""],
        ["ticket_id", "log"],
        ["3", "old"],
    ]
    assert [row[1:] for row in collect_sorted_tuples(read_output("report"))] == [
        ("a.csv", True, 2, 1, 1),
        ("b.csv", False, 1, 1, 0),
    ]

    rerun_source = make_warehouse(
        spark,
        review_files=[row.asDict() for row in read_output("sheets").collect()]
        + MARK_SHEETS,
    )
    jobs.transfer_marks(spark, rerun_source, tmp_path)
    assert collect_sorted_tuples(read_output("sheets")) == updated_rows


def test_cohort_csv_round_trip_preserves_free_text(spark):
    texts = [
        "a;b",
        '"',
        '""',
        'say "hi"',
        "end\\",
        '\\"',
        "two\nlines",
        "\r\n",
        "a\rb",
        " pad\t",
        " ",
    ]
    texts += ["NULL", "ждём ✓", "#x", "\x00", "\ufeffx", "x" * 100_000, "", None]
    rows = [
        dict(
            ticket_id=n,
            study="a b/c",
            state_date="2025-03-05",
            db_type="ru",
            log=text,
            com=text,
        )
        for n, text in enumerate(texts)
    ]
    loaded_df = jobs.cohort_csv_round_trip(
        spark, make_warehouse(spark, review_cohort=rows)
    )
    expected = {
        n: ("a b/c", text or None, text or None) for n, text in enumerate(texts)
    }
    assert collect_by_key(loaded_df, "ticket_id", "study", "log", "com") == expected


def test_load_cohort_files_overwrites_matching_studies_unless_row_is_malformed(
    spark, tmp_path
):
    def write_and_load(dir_name: str, *rows: list) -> list[tuple]:
        write_sheet(
            tmp_path / dir_name / "x.csv",
            [["ticket_id", "study", "state_date", "db_type", "log", "com"], *rows],
        )
        return collect_sorted_tuples(
            jobs.load_cohort_files(spark, str(tmp_path / dir_name), str(tmp_path)),
            "study",
            "ticket_id",
        )

    common_cells = ["2025-03-05", "ru", "", ""]
    assert write_and_load(
        "first", ["1", "a", *common_cells], ["2", "b", *common_cells]
    ) == [("a", 1), ("b", 2)]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        write_and_load("broken", ["n/a", "a", *common_cells])
    assert write_and_load("second", ["3", "b", *common_cells]) == [("a", 1), ("b", 3)]


def test_trims_rows_outside_period_in_file_name(spark, tmp_path):
    rows = [
        ["1", "2025-01-05", "0"],
        ["2", "2025-01-06", "0.00"],
        ["3", "2025-01-12", "0.01"],
    ]
    rows += [["4", "2025-01-13"], ["5"]]
    sheet = make_sheet(
        "zero_losses",
        "2025-01-06_2025-01-12_x.csv",
        ["ticket_id", "state_date", "losses_sum_usd"],
        *rows,
    )
    report_df = jobs.extract_period_check(
        spark, make_warehouse(spark, review_files=sheet), tmp_path
    )
    assert [row[4:] for row in collect_sorted_tuples(report_df)] == [
        (5, 1, 1, 1, 3, False)
    ]
    for name, expected_ids in (("within", [2, 3]), ("trimmed", [1, 4, 5])):
        assert [
            row[0]
            for row in collect_sorted_tuples(
                spark.read.parquet(str(tmp_path / "period_check" / name)), "ticket_id"
            )
        ] == expected_ids


def test_header_contract_requires_exact_columns(spark):
    matching_sheet = make_sheet("daily", "a.csv", HEADER)
    jobs.header_contract_check(
        spark, make_warehouse(spark, review_files=matching_sheet), strict=True
    )
    mismatched_sheets = make_sheet("daily", "b.csv", HEADER[::-1]) + make_sheet(
        "daily", "c.csv", [*HEADER[:4], "comm", None]
    )
    source = make_warehouse(spark, review_files=matching_sheet + mismatched_sheets)
    assert collect_by_key(
        jobs.header_contract_check(spark, source),
        "file_name",
        "missing",
        "extra",
        "verdict",
    ) == {
        "a.csv": ("", "", "ok"),
        "b.csv": ("", "", "reordered"),
        "c.csv": ("com", "comm,", "different"),
    }
    with pytest.raises(InputRejected, match="reordered"):
        jobs.header_contract_check(spark, source, strict=True)


def test_reads_special_file_names_byte_order_marks_and_multiline_cells(spark, tmp_path):
    root = tmp_path / "in box"
    write_sheet(root / "top.csv", [["a"], ["1"]])
    write_sheet(
        root / "daily" / "отчёт 1+1%.csv",
        [["a", "b"], ["two\nlines", 'x;"y"']],
        "utf-8-sig",
        "\r\n",
    )
    write_sheet(root / "daily" / "notes.txt", [["no sheet"]])
    actual = [
        (*row[:3], [cell for cell in row[3] if cell])
        for row in collect_sorted_tuples(read_sheet_folder(spark, str(root)))
    ]
    assert actual == [
        ("", "top.csv", 0, ["a"]),
        ("", "top.csv", 1, ["1"]),
        ("daily", "notes.txt", 0, []),
        ("daily", "отчёт 1+1%.csv", 0, ["a", "b"]),
        ("daily", "отчёт 1+1%.csv", 1, ["two\nlines", 'x;"y"']),
    ]


@pytest.mark.parametrize("name", ["ingest_extracts", "header_contract_check"])
def test_csv_folder_input_matches_table_input(spark, data_root, tmp_path, name):
    sample_dir = data_root / "sf0.01"
    sheets = connect(sample_dir).sql(
        "SELECT folder, file_name, list(cells ORDER BY row_no) FROM review_files GROUP BY ALL"
    )
    for folder, file_name, rows in sheets.fetchall():
        write_sheet(
            tmp_path / folder / file_name,
            [cells if len(cells) > 1 else [*cells, "", ""] for cells in rows],
        )
    assert_matches_sql(
        getattr(jobs, name)(spark, str(sample_dir), sheets_dir=str(tmp_path)),
        spec_sql(name),
        sample_dir,
    )


def test_cohort_includes_transferred_marks(spark):
    zero_loss_sheet = make_sheet(
        "zero_losses",
        "a.csv",
        WEEKLY_HEADER[:2],
        ["1", "2025-01-09"],
        ["2", "2025-01-09", "aside"],
    )
    skipped_sheet = make_sheet(
        "zero_losses", "c.csv", WEEKLY_HEADER[:2], ["3", "2025-01-09"]
    )
    main_sheet = make_sheet(
        "Main", "a.csv", WEEKLY_HEADER, ["1", "2025-01-08", "", "", "1"]
    )
    cohorts_df = jobs.cohorts_with_marks(
        spark,
        make_warehouse(
            spark,
            review_files=MARK_SHEETS + zero_loss_sheet + skipped_sheet + main_sheet,
        ),
    )
    assert collect_sorted_tuples(cohorts_df, "cohort", "ticket_id", "log") == [
        ("all", 1, "ok"),
        ("all", 2, None),
        ("main", 1, None),
    ]


def test_each_file_is_fully_ingested_or_reported(spark, tmp_path):
    rows = [
        ["ticket_id", "state_date", "two\nlines", "log", "com"],
        ["1", "2025-01-09", "a\nb", "ok", "remark"],
    ]
    folder = tmp_path / "zero_losses"
    for name in ("a.csv", "B.CSV", "_c.csv", "~$a.csv", "book.xlsx"):
        write_sheet(folder / name, rows)
    write_sheet(folder / "empty.csv", [])
    write_sheet(
        folder / "legacy.csv", [*rows, ["2", "2025-01-09", "", "ждём"]], "cp1251"
    )
    ingested_df = jobs.ingest_extracts(spark, "", sheets_dir=str(tmp_path))
    assert collect_by_key(ingested_df, "file_name", "log", "com") == dict.fromkeys(
        ("a.csv", "B.CSV", "_c.csv"), ("ok", "remark")
    )
    problems_df = jobs.validate_extracts(spark, "", sheets_dir=str(tmp_path))
    assert set(collect_sorted_tuples(problems_df, "file_name")) == {
        ("book.xlsx",),
        ("empty.csv",),
        ("legacy.csv",),
    }


def test_reads_empty_and_hidden_files_on_hadoop_only_filesystem(
    spark, tmp_path, hadoop_only
):
    rows = [WEEKLY_HEADER, ["1", "2025-01-09", "ok"]]
    root = tmp_path / "sheets [1] 100%"
    for name in (
        "zero_losses/a+b.csv",
        "zero_losses/.b.csv",
        "zero_losses/_c=d.csv",
        "_old/e.csv",
        "~$open/f.csv",
    ):
        write_sheet(root / name, rows)
    for name in ("empty.csv", "_empty.csv", ".settings", ".a+b.csv.crc"):
        (root / "zero_losses" / name).touch()
    sheets_dir = f"{hadoop_only}/{root.name}"
    ingested_df = jobs.ingest_extracts(spark, "", sheets_dir=sheets_dir)
    assert collect_by_key(ingested_df, "file_name", "log") == dict.fromkeys(
        ("a+b.csv", ".b.csv", "_c=d.csv", "e.csv"), "ok"
    )
    reported_files = {
        name
        for name, in collect_sorted_tuples(
            jobs.validate_extracts(spark, "", sheets_dir=sheets_dir), "file_name"
        )
    }
    assert reported_files == {"empty.csv", "_empty.csv", ".settings", "e.csv"}


def test_reads_multi_split_sheet_modified_after_spark_write(spark, tmp_path, configure):
    spark.range(1).coalesce(1).write.csv(str(tmp_path / "daily"))
    [path] = (tmp_path / "daily").glob("*.csv")
    rows = [
        [str(row_no), "line\r\n" * (row_no % 4) + 'end\r"\n\n']
        for row_no in range(3000)
    ]
    write_sheet(path, rows)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 4096,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    cells_df = read_sheet_folder(spark, str(tmp_path), only=[f"daily/{path.name}"])
    assert collect_sorted_tuples(cells_df, "row_no", "cells") == list(enumerate(rows))


def test_file_filter_prunes_unselected_sheets_from_scan(spark, tmp_path, configure):
    write_sheet(tmp_path / "a.csv", [["x"]])
    write_sheet(tmp_path / "b.csv", [["x" * 99]] * 1000)
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    partition_counts = [
        _read_visible_lines(
            spark, str(tmp_path), col("name") == f"{name}.csv"
        ).rdd.getNumPartitions()
        for name in "ab"
    ]
    assert partition_counts[0] < 4 and partition_counts[1] > 100
