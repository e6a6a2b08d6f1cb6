"""Tests for period finalisation, period comparison and resuming the study pipeline."""

import pytest

from lossbook import InputRejected
from lossbook import study as jobs
from lossbook.sql import spec_sql
from lossbook.tables import PERIOD_DATASET
from tests.building import (
    REVIEWER,
    booking,
    collect_by_key,
    make_dataframe,
    make_ticket_link,
    paid,
    make_sheet,
    ticket,
    collect_sorted_tuples,
    make_warehouse,
)
from tests.comparing import assert_matches_sql

STUDIES = ("before", "after")


def period(
    study: str,
    pool_size: int,
    checked_count: int,
    nets: list[int],
    mails: list[int],
    disputes: list[int],
) -> list[dict]:
    rows = [
        dict(
            study=study, ticket_id=n, is_checked=int(n < checked_count), net=0, gross=0
        )
        for n in range(pool_size)
    ]
    for row, net in zip(rows, nets):
        row |= dict(net=net, gross=abs(net), is_error=1)
    for kind, amounts in (("mail", mails), ("dispute", disputes)):
        for row, amount in zip(rows, amounts):
            row |= {f"is_{kind}": 1, f"{kind}_sum": amount}
    return rows


def compare(spark, rows: list[dict]) -> dict:
    dataset = make_dataframe(spark, jobs.STORED_DATASET_SCHEMA, rows)
    comparison_df = jobs.comparison(jobs.period_measures(dataset, STUDIES), *STUDIES)
    return collect_by_key(
        comparison_df, "metric", "before_value", "after_value", "diff", "pct"
    )


def test_comparison_matches_hand_calculated_metrics(spark):
    before = period(
        "before", 2000, 2000, [50] * 520 + [-50] * 280, [200] * 300, [250] * 100
    )
    after = period(
        "after", 1600, 800, [45] * 320 + [-45] * 160, [220] * 200, [280] * 96
    )
    metrics = compare(spark, before + after)
    assert len(metrics) == 22
    assert metrics["rvi"] == pytest.approx((20, 13.5, -6.5, -0.325))
    assert metrics["net_avg"] == (15, 15, 0, 0)
    assert metrics["errors_share"] == (0.4, 0.3, None, None)
    expected_changes = {
        "checked": (-800, -1 / 2),
        "errors": (-160, -1 / 4),
        "mails": (-40, -1 / 6),
        "disputes": (16, 1 / 5),
    }
    for name, change in expected_changes.items():
        assert metrics[f"{name}_pool_adjusted"][2:] == pytest.approx(change)


def test_comparison_reports_all_metrics_for_empty_period(spark):
    metrics = compare(spark, period("after", 2, 1, [-10], [], []))
    assert len(metrics) == 22
    assert (metrics["pool"], metrics["rvi"]) == ((0, 2, 2, None), (None, 5, None, None))
    assert metrics["errors_pool_adjusted"] == (None, None, None, None)


def test_finalize_period_validates_before_writing_and_overwrites_only_its_study(
    spark, tmp_path
):
    partitions = [("before", "ru"), ("after", "ru"), ("after", "global")]
    source = make_warehouse(
        spark,
        review_cohort=[
            dict(study=study, db_type=db_type) for study, db_type in partitions
        ],
    )

    def write_outcomes(
        study: str,
        db_type: str,
        nets: dict[int, int],
        columns: list[str] = PERIOD_DATASET.names,
    ) -> None:
        df = make_dataframe(
            spark,
            PERIOD_DATASET,
            [dict(ticket_id=n, net=net, gross=abs(net)) for n, net in nets.items()],
        )
        path = tmp_path / "review_outcomes" / f"study={study}" / f"db_type={db_type}"
        df.write.mode("overwrite").parquet(str(path))
        if columns != PERIOD_DATASET.names:
            df.selectExpr(*columns).write.mode("append").parquet(str(path))

    def finalize(study: str) -> None:
        jobs.finalize_period(
            spark, source, tmp_path, results_dir=str(tmp_path), studies=[study]
        )

    def read_output(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "periods" / name)), *columns
        )

    write_outcomes("before", "ru", {1: 5})
    finalize("before")
    write_outcomes("after", "ru", {1: -1000, 2: 100})
    with pytest.raises(InputRejected, match="perimeter global is missing"):
        finalize("after")

    write_outcomes("after", "global", {2: 90})
    finalize("after")
    expected = [("after", -100), ("after", 90), ("after", 100), ("before", 5)]
    assert read_output("datasets", "study", "net") == expected
    assert read_output("limits", "study", "cap_limit", "outliers") == [
        ("after", 100, 1),
        ("before", None, 0),
    ]
    assert read_output("repeated_tickets", "sources", "sample_ids") == [
        ("global + ru", "2")
    ]

    columns = PERIOD_DATASET.names
    for invalid_columns, message in (
        (columns[:-1], "lacks"),
        ([*columns, "1 AS note"], "extra"),
        (columns[::-1], "reordered"),
    ):
        write_outcomes("after", "global", {3: 1}, invalid_columns)
        with pytest.raises(InputRejected, match=message):
            finalize("after")
    assert read_output("datasets", "study", "net") == expected


def test_study_resumes_after_any_stage_and_reruns_partially_written_stage(
    spark, data_root, tmp_path
):
    sample_dir = data_root / "sf0.001"

    def run_study(**options) -> list[str]:
        return jobs.run_stages(spark, str(sample_dir), str(tmp_path), **options)

    assert run_study(through="cohorts") == ["cohorts"]
    # Simulate partial output from an interrupted write.
    partial_dir = tmp_path / "review_outcomes" / "study=before" / "db_type=all"
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-0.parquet").write_text("not a Parquet file")
    assert run_study(through="outcomes") == ["outcomes"]
    assert run_study(through="datasets") == ["datasets"]
    assert run_study() == ["comparison"]
    assert run_study() == []
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "comparison")),
        spec_sql("before_after_study"),
        sample_dir,
    )


def test_outlier_correction_is_capped_reported_and_attributed_to_its_alert(spark):
    amounts = [1000, 500, 400]
    source = make_warehouse(
        spark,
        review_cohort=[
            dict(ticket_id=n, study="after", state_date="2025-03-05", db_type="ru")
            for n in range(3)
        ],
        payment_history=[
            paid(a, ticket_id=n, payment_id=n, modified_by_id=REVIEWER)
            for n, a in enumerate(amounts)
        ],
        tickets=[ticket(0, status="Terminated"), ticket(1), ticket(2)],
        bookings=[booking(n) for n in range(3)],
    )
    report = collect_sorted_tuples(
        jobs.outlier_report(spark, source),
        "place",
        "ratio",
        "group_no",
        "cap_limit",
        "sum_after",
    )
    assert report == [
        (1, 2, 1, 500, 1400),
        (2, 1.25, 2, 500, 1400),
        (3, None, 2, 500, 1400),
    ]
    totals = collect_sorted_tuples(
        jobs.robustness_check(spark, source, top=1),
        "study",
        "variant",
        "large_errors",
        "gross_sum",
    )
    assert totals[:2] == [("after", "all", 2, 1400), ("after", "without_top_1", 1, 900)]
    hits = collect_sorted_tuples(
        jobs.alert_hit_rates(spark, source), "alert", "beyond_threshold", "gross"
    )
    assert hits == [("1.1", True, 1000), ("none", False, 400), ("none", True, 500)]


def test_builds_period_datasets_from_review_sheets(spark):
    header = [
        "ticket_id",
        "state_date",
        "ticket_link",
        "log",
        "com",
        "min_weekly_change_counter",
    ]

    def make_ticket_sheet(folder: str, ticket_id: int, log: str = "") -> list[dict]:
        return make_sheet(
            folder,
            "a.csv",
            header,
            [str(ticket_id), "2025-03-21", make_ticket_link(ticket_id), log, "", "1"],
        )

    weekly_sheets = (
        make_ticket_sheet("Main", 2)
        + make_ticket_sheet("zero_losses", 3)
        + make_ticket_sheet("marks", 3, "ok")
    )
    correction = paid(
        550,
        ticket_id=1,
        payment_id=1,
        modified_by_id=REVIEWER,
        modified_dt="2025-03-24",
    )
    source = make_warehouse(
        spark,
        payment_history=[paid(600, ticket_id=1, payment_id=1), correction],
        review_files=make_ticket_sheet("daily", 1, "ok") + weekly_sheets,
    )
    assert collect_sorted_tuples(
        jobs.period_datasets_from_sheets(spark, source),
        "study",
        "ticket_id",
        "is_checked",
        "net",
    ) == [
        ("after", 1, 1, -50),
        ("before", 2, 0, 0),
        ("before", 3, 1, 0),
        ("before_main", 2, 0, 0),
    ]
