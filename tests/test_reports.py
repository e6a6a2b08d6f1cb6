"""Tests for the smaller reports against hand-calculated results, each including a boundary case."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, lit, when

from lossbook import audit, labels, payments, watchlists
from tests.building import (
    booking,
    collect_by_key,
    constant_fx_rates,
    paid,
    received,
    ticket,
    collect_sorted_tuples,
    make_warehouse,
)


def test_fraud_watchlist_finds_unlinked_bookings_and_original_candidates(spark):
    def make_guest_booking(item_id: int, arrival_day: int, **fields) -> dict:
        return booking(
            item_id,
            guest_name="Ann Lee",
            arrival_date=f"2025-02-{arrival_day}",
            **fields,
        )

    bookings = [
        make_guest_booking(1, 20, contract_id=901),
        make_guest_booking(2, 20, contract_id=901, parent_item_id=5),
        booking(
            3,
            contract_id=901,
            parent_item_id=5,
            parent_link_deleted=True,
            created_at="2026-12-31 23:59:59",
        ),
        booking(4, contract_id=901, created_at="2027-01-01"),
        make_guest_booking(5, 23, created_at="2025-01-20")
        | dict(guest_name=" ann  LEE"),
        make_guest_booking(6, 24, created_at="2025-01-20"),
        make_guest_booking(7, 20),
    ]
    source = make_warehouse(spark, bookings=bookings)
    assert collect_sorted_tuples(
        watchlists.unlinked_bookings(spark, source), "item_id"
    ) == [(1,), (3,)]
    assert collect_sorted_tuples(
        watchlists.original_booking_candidates(spark, source)
    ) == [(1, 1, 5, 3), (3, 0, None, None)]


def test_follow_up_resumes_at_earliest_pending_cancellation(spark, tmp_path):
    free_cancellation = dict(
        status="cancelled",
        cancellation_reason="user",
        free_cancellation_before="2025-04-01",
    )
    bookings = [
        booking(n, cancelled_at=f"2025-03-1{n}", **free_cancellation) for n in (1, 2, 3)
    ]
    bookings += [
        booking(8, parent_item_id=2, status="cancelled"),
        booking(9, parent_item_id=3, status=None),
    ]
    source = make_warehouse(
        spark,
        tickets=[
            ticket(n, compensation_sum=5, losses_sum=losses)
            for n, losses in ((1, 0), (2, 5), (3, None))
        ],
        bookings=bookings,
        payment_history=[
            paid(5, ticket_id=n, version_created_at="2025-03-03") for n in (1, 2, 3)
        ],
    )
    first_run_df = watchlists.cancelled_follow_up(
        spark, source, tmp_path, as_of=date(2025, 3, 20)
    )
    assert collect_sorted_tuples(
        first_run_df, "ticket_id", "outcome", "days_pending", "next_start"
    ) == [
        (1, "returned", None, "2025-03-13"),
        (2, "alternative_cancelled", None, "2025-03-13"),
        (3, "pending", 7, "2025-03-13"),
    ]
    second_run_df = watchlists.cancelled_follow_up(
        spark, source, tmp_path, as_of=date(2025, 3, 27)
    )
    assert collect_sorted_tuples(second_run_df, "ticket_id", "days_pending") == [
        (3, 14)
    ]


def test_only_separate_non_terminated_bug_report_overrides_fault(spark):
    bug_fields = dict(category="Bug report", source="TPP")
    tickets = [
        ticket(1),
        ticket(11, order_item_id=1, **bug_fields),
        ticket(2),
        ticket(3, source=None),
    ]
    tickets += [ticket(12, order_item_id=2, status="Terminated", **bug_fields)]
    actual = collect_by_key(
        audit.ticket_fault(spark, make_warehouse(spark, tickets=tickets)),
        "ticket_id",
        "bug_verdict",
        "fault",
    )
    assert actual == {
        1: ("TPP", "TPP"),
        2: (None, "OWN"),
        3: (None, "Empty"),
        11: (None, "TPP"),
        12: (None, "TPP"),
    }


def test_missing_fx_rate_is_reported_with_previous_rate_estimate(spark):
    versions = [
        paid(10, payment_id=1, paid_currency_rate=81),
        paid(7, payment_id=2, modified_dt="2025-03-09"),
    ]
    source = make_warehouse(
        spark,
        payment_history=versions,
        fx_rates=constant_fx_rates(80, without=("2025-03-09",)),
    )
    converted = collect_by_key(
        payments.payments_in_usd(spark, source),
        "payment_id",
        "usd_via_base",
        "gap",
        "rate_missing",
    )
    assert converted == {
        1: (Decimal("10.13"), Decimal("-0.13"), False),
        2: (None, None, True),
    }
    assert collect_sorted_tuples(payments.missing_rate_report(spark, source)) == [
        ("2025-03-09", "USD", 1, 0, 7, "2025-03-08", 7)
    ]


def test_usd_estimate_is_rounded_once_at_any_magnitude(spark):
    amounts = [("EUR", "9999999999999999.99")] * 11 + [
        ("GBP", "0.01"),
        ("CHF", "2000000.01"),
    ]
    rates = {"EUR": "1.00000001", "GBP": "0.49999999", "CHF": "0.5"}
    source = make_warehouse(
        spark,
        payment_history=[
            paid(amount, payment_id=payment_id, paid_currency=currency)
            for payment_id, (currency, amount) in enumerate(amounts)
        ],
        fx_rates=[
            dict(
                actual_date="2025-03-02",
                currency_from=currency,
                currency_to="USD",
                avg_rate=rate,
            )
            for currency, rate in rates.items()
        ],
    )
    assert collect_by_key(
        payments.missing_rate_report(spark, source), "currency", "estimated_usd"
    ) == {
        "EUR": Decimal("110000001099999999.89"),
        "GBP": Decimal("0.00"),
        "CHF": Decimal("1000000.01"),
    }


def test_rollup_attributes_losses_to_team_as_of_ticket_creation(spark):
    team_assignments = [("2025-01-01", "Old"), ("2025-03-01", "New")]
    source = make_warehouse(
        spark,
        team_history=[
            dict(user_id=1, system_name="kim", started_at=day, team_name=team)
            for day, team in team_assignments
        ],
        tickets=[
            ticket(1, owner_id=1),
            ticket(2, owner_id=1, created_dt="2025-02-28 23:59:59"),
        ],
        payment_history=[
            paid(500, ticket_id=1, payment_id=1),
            received(49, ticket_id=2, payment_id=2),
        ],
    )
    assert collect_sorted_tuples(
        payments.team_loss_rollup(spark, source),
        "grain",
        "team_name",
        "beyond_threshold",
        "losses",
    ) == [
        ("month", None, 1, 451),
        *(
            (grain, *team)
            for grain in ("owner", "team")
            for team in (("New", 1, 500), ("Old", 0, -49))
        ),
        ("total", None, 1, 451),
    ]


def test_complaint_uses_matching_route_with_lowest_id(spark):
    common_fields = dict(ticket_type="Service complaint", cause="Other")
    routes = [
        dict(
            common_fields,
            route_id=9,
            source="Desk",
            b2c_source="Guest",
            other_source="Partner",
        ),
        dict(
            common_fields,
            route_id=2,
            subtype="Request",
            b2c_source="Workflow",
            other_source="Workflow",
        ),
    ]
    cases = [
        (1, "Request", "Desk"),
        (1, None, "Desk"),
        (2, "Incident", "Desk"),
        (3, None, "Desk"),
        (1, None, "desk"),
    ]
    complaints = [
        dict(
            common_fields,
            ticket_id=ticket_id,
            order_item_id=item_id,
            subtype=subtype,
            source=logged_source,
        )
        for ticket_id, (item_id, subtype, logged_source) in enumerate(cases)
    ]
    source = make_warehouse(
        spark,
        complaint_intake=[*complaints, dict(ticket_id=5)],
        complaint_routes=routes,
        bookings=[
            booking(1, brand_name="whitelabel"),
            booking(2, brand_name="B2A Int"),
        ],
    )
    assert collect_by_key(
        labels.routed_complaints(spark, source),
        "ticket_id",
        "route_id",
        "problem_source",
    ) == {
        0: (2, "Workflow"),
        1: (9, "Guest"),
        2: (9, "Partner"),
        3: (9, "Partner"),
        4: (None, "desk"),
        5: (None, None),
    }


def test_built_in_routes_match_sample_routing_table(spark, data_root):
    complaints_df = labels.routed_complaints(
        spark, str(data_root / "sf0.1")
    ).withColumns(
        {
            "category": lit("Complaint"),
            "brand_unit": when(col("brand").isin("B2C Ru", "B2C Int"), "B2C"),
        }
    )
    comparison_df = complaints_df.withColumn("built_in", labels.problem_source())
    mismatches_df = comparison_df.filter(
        ~col("built_in").eqNullSafe(col("problem_source"))
    ).drop("ticket_id", "brand")
    assert collect_sorted_tuples(mismatches_df.distinct()) == []
    assert not complaints_df.dropna(subset="route_id").isEmpty()
