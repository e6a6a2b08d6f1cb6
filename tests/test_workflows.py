"""Tests for the review backlog and workflow comparison, using hand-calculated expected results."""

from datetime import date

from lossbook import Period
from lossbook.workflows import review_backlog, workflow_switch_coverage
from tests.building import (
    booking,
    collect_by_key,
    make_ticket_link,
    paid,
    make_sheet,
    ticket,
    collect_sorted_tuples,
    make_warehouse,
)


def test_backlog_assigns_review_status_to_every_queued_ticket(spark, tmp_path):
    def make_row(ticket_id, log: str = "", recheck_flag: str = "") -> list[str]:
        return [
            str(ticket_id),
            "2025-03-21",
            make_ticket_link(ticket_id),
            log,
            "",
            recheck_flag,
        ]

    header = ["ticket_id", "state_date", "ticket_link", "log", "com", "dop_check"]
    losses = {1: 900, 2: 800, 3: 700, 4: 600, 5: 650, 6: 10, 7: 10, 8: 990}
    rows = (
        make_row(1),
        make_row(1, "ok"),
        make_row(2, " "),
        make_row(3),
        make_row(4, "ok", "TRUE"),
        make_row(6, "ok"),
        make_row(7),
    )
    valid_sheet = make_sheet("Daily", "a.csv", header, *rows)
    source = make_warehouse(
        spark,
        tickets=[
            ticket(ticket_id, db_type="ru" if ticket_id == 8 else "global")
            for ticket_id in losses
        ],
        bookings=[booking(ticket_id) for ticket_id in losses],
        payment_history=[
            paid(amount, ticket_id=ticket_id, payment_id=ticket_id)
            for ticket_id, amount in losses.items()
        ],
        review_files=valid_sheet
        + make_sheet(
            "daily",
            "b.csv",
            header,
            make_row(1),
            make_row(3, "ok"),
            make_row(5, "ok", "true"),
            make_row("n/a"),
        ),
    )
    backlog_df = review_backlog(spark, source, str(tmp_path), as_of=date(2025, 3, 31))
    assert collect_by_key(
        backlog_df,
        "ticket_id",
        "db_type",
        "review_status",
        "log",
        "days_waiting",
        "backlog_position",
    ) == {
        1: ("global", "reviewed", "ok", None, None),
        2: ("global", "unmarked", " ", 11, 1),
        3: ("global", "rejected_sheet", None, 11, 2),
        5: ("global", "not_returned", None, 11, 3),
        4: ("global", "not_returned", None, 11, 4),
        6: ("ru", "unqueued", "ok", None, None),
        8: ("ru", "not_returned", None, 11, 1),
    }
    output_dir = tmp_path / "review_backlog"
    assert [
        row.ticket_id
        for row in spark.read.parquet(f"{output_dir}/waiting/db_type=global").collect()
    ] == [2, 3, 5, 4]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/quarantine/problems"), "file_name", "problem"
    ) == [("b.csv", "empty")]


def test_workflow_switch_coverage_classifies_each_ticket(spark):
    """All losses are booked in the week of 3 March 2025. Thursday 20 March is audited on Friday 21 March."""
    ticket_overrides = {
        1: {},
        2: {},
        3: dict(product="Flight", category="Warning"),
        4: dict(category="Warning", resolve_dt=None),
        5: dict(resolve_dt=None),
        6: dict(resolve_dt="2025-04-01"),
        7: dict(order_item_id=99),
        8: {},
        9: {},
        10: {},
    }
    timestamps = dict.fromkeys(("modified_dt", "version_created_at"), "2025-03-04")
    zero_loss_fields = dict(compensation_sum=5, compensation_rate=1, losses_sum=0)
    source = make_warehouse(
        spark,
        tickets=[
            ticket(ticket_id, **fields)
            for ticket_id, fields in ticket_overrides.items()
        ],
        bookings=[booking(ticket_id) for ticket_id in ticket_overrides],
        payment_history=[
            paid(loss, ticket_id=n, payment_id=n)
            for n, loss in {1: 600, 2: 6, 9: 600, 10: 6}.items()
        ],
        ticket_history=[
            dict(
                ticket_id=n,
                order_item_id=n,
                is_active=True,
                **timestamps,
                **(zero_loss_fields if n == 2 else dict(losses_sum=9)),
            )
            for n in range(1, 9)
        ],
    )
    coverage_df = workflow_switch_coverage(
        spark, source, period=Period(date(2025, 3, 1), date(2025, 3, 31))
    )
    drop_reasons = ("product", "category", "open", "period", "no_booking", "no_money")
    assert collect_by_key(
        coverage_df, "ticket_id", "outcome", "drop_reason", "days_sooner"
    ) == {
        1: ("kept", None, 3),
        2: ("below_threshold", None, -11),
        **{
            ticket_id: ("dropped", reason, None)
            for ticket_id, reason in enumerate(drop_reasons, 3)
        },
        9: ("added", None, None),
        10: ("listed_only", None, None),
    }
    flags = collect_by_key(
        coverage_df, "ticket_id", "in_main", "in_zero", "in_closed", "in_audit"
    )
    assert [flags[ticket_id] for ticket_id in (1, 2, 5)] == [
        (1, 0, 1, 1),
        (0, 1, 0, 1),
        (1, 0, 0, 0),
    ]
