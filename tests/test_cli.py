"""Test the command-line interface."""

import csv
import json

import pytest

from lossbook.cli import all_jobs, main
from lossbook.publishing import publish
from tests.building import (
    REVIEWER,
    booking,
    paid,
    ticket,
    collect_sorted_tuples,
    make_warehouse,
)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_jobs())


def test_report_is_written_to_directory_named_after_job(spark, data_root, tmp_path):
    source_args = ["--source", str(data_root / "sf0.001")]
    assert (
        main(
            [
                "ticket_money",
                *source_args,
                "--out-dir",
                str(tmp_path),
                "--period",
                "2025-03-01:2025-04-30",
            ]
        )
        == 0
    )
    resolve_dates = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "ticket_money")), "resolve_date"
    )
    assert ("2025-03-01",) <= resolve_dates[0] <= resolve_dates[-1] <= ("2025-04-30",)


def test_restore_rolls_back_to_previous_output(spark, tmp_path, capsys):
    path = str(tmp_path / "result")
    publish(spark.range(3), path)
    assert (
        main(["restore", path]) == 1 and "no earlier version" in capsys.readouterr().err
    )
    publish(spark.range(5), path)
    assert main(["restore", path]) == 0 and spark.read.parquet(path).count() == 3


def test_loads_rulebook_and_company_settings_from_files(spark, data_root, tmp_path):
    catch_all_rule = dict(
        code="0",
        segment="DIRECT",
        condition="supplier_id = 'ALV'",
        meaning="trial",
        before="2.1",
    )
    (tmp_path / "rules.json").write_text(
        json.dumps({"add": [catch_all_rule], "tolerances": {"with_margin": 0.2}})
    )
    (tmp_path / "company.json").write_text(json.dumps({"direct_suppliers": ["ALV"]}))
    settings_args = [
        "--rulebook",
        str(tmp_path / "rules.json"),
        "--company",
        str(tmp_path / "company.json"),
    ]
    main(
        [
            "direct_rule_verdicts",
            "--source",
            str(data_root / "sf0.001"),
            "--out-dir",
            str(tmp_path),
            *settings_args,
        ]
    )
    assert set(
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "direct_rule_verdicts")), "code"
        )
    ) == {("0",)}


def test_missing_or_invalid_sheets_return_exit_code_one(spark, tmp_path, capsys):
    assert main(["validate_extracts", "--sheets-dir", str(tmp_path)]) == 1
    assert "no file" in capsys.readouterr().err
    (tmp_path / "zero_losses").mkdir()
    for ticket_id, exit_code in (("1", 0), ("n/a", 1)):
        (tmp_path / "zero_losses" / "a.csv").write_text(
            f"ticket_id;state_date;log;com\n{ticket_id};2025-01-06;;\n"
        )
        assert main(["validate_extracts", "--sheets-dir", str(tmp_path)]) == exit_code


def test_exported_review_sheet_round_trips_to_outcomes_without_reformatting(
    spark, tmp_path
):
    reviewer_edit = paid(
        550,
        ticket_id=2,
        payment_id=2,
        modified_by_id=REVIEWER,
        modified_dt="2025-03-21",
    )
    warehouse = make_warehouse(
        spark,
        tickets=[ticket(1), ticket(2, cause_comment=' a;"b"\r\nc\\')],
        bookings=[booking(1), booking(2)],
        payment_history=[
            paid(10, ticket_id=1, payment_id=1),
            paid(600, ticket_id=2, payment_id=2),
            reviewer_edit,
        ],
    )
    common_args = ["--source", warehouse, "--out-dir", str(tmp_path)]
    sheet_args = ["--sheets-dir", str(tmp_path / "sheets")]
    assert main(["daily_review_sheets", *common_args, *sheet_args]) == 0
    [sheet_path] = (tmp_path / "sheets" / "daily").iterdir()
    with sheet_path.open(encoding="utf-8", newline="") as file:
        header, first_row, second_row = csv.reader(file, delimiter=";")
    assert sheet_path.name == "2025-03-20_2025-03-20_audit.csv"
    assert first_row[header.index("cause_comment")] == ' a;"b"\r\nc\\'
    first_row[header.index("log")] = "fixed"
    with sheet_path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, delimiter=";").writerows([header, first_row, second_row])

    assert main(["build_cohort", *common_args, *sheet_args, "--strict"]) == 0
    assert (
        main(
            [
                "review_outcomes",
                *common_args,
                "--cohort",
                str(tmp_path / "daily_cohort/cohort"),
                "--studies",
                "x",
            ]
        )
        == 0
    )
    outcomes_df = spark.read.parquet(str(tmp_path / "review_outcomes"))
    assert collect_sorted_tuples(
        outcomes_df, "study", "ticket_id", "is_checked", "net"
    ) == [("x", 1, 0, 0), ("x", 2, 1, -50)]
