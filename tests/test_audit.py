"""Test the audit on handcrafted tickets: one case per rule, boundary conditions, and persisted job output."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from lossbook import Period
from lossbook import audit as jobs
from lossbook.payments import ticket_money
from lossbook.rulebook import STANDARD_RULES, Rule, Rulebook
from lossbook.sql import spec_sql
from lossbook.watchlists import cancelled_extract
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
from tests.comparing import assert_matches_sql
from tests.roughening import fuzz_warehouse

MARCH = Period(date(2025, 3, 1), date(2025, 3, 31))


def make_amendment(amount_buy=None, penalty=None, synced=True) -> dict:
    return dict(
        amount_buy=amount_buy,
        supplier_penalty=penalty,
        is_synced=synced,
        created_dt="2025-03-04",
    )


def make_case(
    *rows: dict, on_ticket: dict | None = None, on_booking: dict | None = None
) -> tuple:
    return rows, on_ticket or {}, on_booking or {}


def make_cases_warehouse(spark, cases: list[tuple], **extra_tables) -> str:
    """Build a warehouse where case n has ticket and booking ID n. Case rows are payments, amendments or emails."""
    table_rows = dict(
        tickets=[], bookings=[], payment_history=[], amendments=[], ticket_mail=[]
    )
    for case_id, (rows, ticket_overrides, booking_overrides) in enumerate(cases):
        table_rows["tickets"].append(ticket(case_id, **ticket_overrides))
        table_rows["bookings"].append(booking(case_id, **booking_overrides))
        for row in rows:
            if "payment_type" in row:
                table_rows["payment_history"].append(
                    dict(
                        row,
                        ticket_id=case_id,
                        payment_id=len(table_rows["payment_history"]),
                    )
                )
            else:
                table_rows[
                    "amendments" if "is_synced" in row else "ticket_mail"
                ].append(dict(row, ticket_id=case_id))
    return make_warehouse(spark, **table_rows, **extra_tables)


TO_CLIENT = paid(100)
TO_HOTEL = paid(100, payment_party_type="Hotel")
TOPUP = paid(
    50,
    payment_type="Additional payment",
    payment_method="CREDIT LINE (old)",
    payment_party_type="Supplier",
)
MAIL = dict(to_emails="desk@example.net; Recon@Example.com", created_dt="2025-03-05")
MODIFICATIONS_TEAM = dict(owner_team="Modifications")
WELL_LOGGED = dict(
    MODIFICATIONS_TEAM,
    ticket_type="Rate discrepancy",
    subtype="Payment discrepancy",
    cause="Autocancel",
)
FREE_CANCELLATION = dict(
    status="cancelled", cancelled_at="2025-03-10", free_cancellation_before="2025-03-11"
)
DIRECT = dict(supplier_id="DIR")

CASES_BY_RULE = {
    "1.1": make_case(TO_CLIENT, on_ticket=dict(status="Terminated")),
    "1.2": make_case(TO_CLIENT, on_ticket=MODIFICATIONS_TEAM),
    "1.3": make_case(TO_CLIENT, on_ticket=WELL_LOGGED),
    "1.4": make_case(paid(100, is_business_decision=True), on_ticket=WELL_LOGGED),
    "1.5": make_case(TO_CLIENT, on_ticket=dict(source="TPP")),
    "1.6": make_case(received("1050.01")),
    "1.7": make_case(TO_HOTEL, on_booking=FREE_CANCELLATION),
    "1.8": make_case(make_amendment(penalty=0)),
    "1.9": make_case(make_amendment(950)),
    "1.10": make_case(make_amendment(800)),
    "1.11": make_case(TOPUP, on_booking=dict(supplier_id="HMA")),
    "1.12": make_case(TOPUP),
    "1.13": make_case(TOPUP, make_amendment()),
    "1.14": make_case(TOPUP, make_amendment("950.01")),
    "1.15": make_case(received(200)),
    "1.16": make_case(received(200), make_amendment(720, 720)),
    "1.17": make_case(received(200), make_amendment()),
    "1.18": make_case(received(200), make_amendment(500)),
    "1.19": make_case(received(1000)),
    "1.20": make_case(received(1000), make_amendment(0)),
    "1.21": make_case(received(1000), make_amendment(penalty=10)),
    "1.22": make_case(received(1050)),
    "1.23": make_case(received(200), make_amendment(720, synced=False)),
    "1.24": make_case(received(200), make_amendment(720)),
    "2.1": make_case(TO_CLIENT, on_ticket=dict(status="Terminated"), on_booking=DIRECT),
    "2.2": make_case(TO_HOTEL, on_booking=DIRECT | FREE_CANCELLATION),
    "2.3": make_case(received(1000), on_booking=DIRECT),
    "2.4": make_case(TO_HOTEL, on_booking=DIRECT),
    "2.5": make_case(TO_CLIENT, MAIL, on_booking=DIRECT),
    "2.6": make_case(make_amendment(950), on_booking=DIRECT),
    "2.7": make_case(make_amendment(800), on_booking=DIRECT),
    "2.8": make_case(TOPUP, on_booking=dict(DIRECT, perimeter="ru")),
    "2.9": make_case(TOPUP, on_booking=DIRECT),
    "2.10": make_case(TOPUP, make_amendment(), on_booking=DIRECT),
    "2.11": make_case(TOPUP, make_amendment(960), on_booking=DIRECT),
    "2.12": make_case(received(200), make_amendment(500), on_booking=DIRECT),
    "2.13": make_case(received(1050), on_booking=DIRECT),
    "2.14": make_case(
        received(200), make_amendment(720, synced=False), on_booking=DIRECT
    ),
    "2.15": make_case(received(200), on_booking=DIRECT),
    "3.1": make_case(TO_CLIENT, on_booking=dict(supplier_kind="Chain")),
}


@pytest.fixture(scope="module")
def witnesses(spark):
    return make_cases_warehouse(spark, list(CASES_BY_RULE.values()))


def test_each_rule_matches_its_example_ticket(spark, witnesses):
    assert list(CASES_BY_RULE) == STANDARD_RULES.codes
    silent_codes = ("1.4", "1.11", "1.24", "2.8", "2.15")
    expected = {
        ticket_id: (code, code not in silent_codes)
        for ticket_id, code in enumerate(CASES_BY_RULE)
    }
    assert (
        collect_by_key(
            jobs.audit_explain(spark, witnesses), "ticket_id", "verdict", "is_alert"
        )
        == expected
    )


def test_rulebook_from_settings_reclassifies_only_affected_tickets(spark, witnesses):
    unamended_condition = "partial_refund AND NOT has_amend"
    new_rule = dict(
        code="2.16",
        segment="DIRECT",
        condition=unamended_condition,
        meaning="No amendment",
        before="2.12",
    )
    settings = dict(
        skip_cross=False,
        tolerances=dict(refund_excess=Decimal("0.02")),
        remove=["1.23"],
        add=[new_rule],
    )
    impact_df = jobs.rule_change_impact(
        spark, witnesses, proposed=Rulebook.from_settings(settings)
    )
    changed_codes = {
        old: new
        for old, new in collect_by_key(impact_df, "old_code", "new_code").items()
        if old != new
    }
    assert changed_codes == {
        "1.11": "1.12",
        "1.22": "1.6",
        "1.23": "1.24",
        "2.8": "2.9",
        "2.15": "2.16",
    }


def test_invalid_rule_changes_are_rejected():
    with pytest.raises(ValueError, match="only once"):
        STANDARD_RULES.with_rule(Rule("1.1", "TPP", "true", "again"), before="1.2")
    with pytest.raises(ValueError, match="9.9"):
        STANDARD_RULES.without("9.9")
    with pytest.raises(ValueError, match="skip"):
        Rulebook.from_settings({"skip": False})


def test_refund_tolerance_bounds_are_inclusive(spark):
    cases = [
        make_case(
            received(200),
            make_amendment(700),
            on_booking=dict(original_amount_sell=1000),
        ),
        make_case(
            received(300),
            make_amendment(700),
            on_booking=dict(original_amount_sell=1500),
        ),
        make_case(
            received("299.99"),
            make_amendment(700),
            on_booking=dict(original_amount_sell=1500),
        ),
        make_case(
            received(440),
            make_amendment(700),
            on_booking=dict(original_amount_sell=1800),
        ),
        make_case(
            received("440.01"),
            make_amendment(700),
            on_booking=dict(original_amount_sell=1800),
        ),
        make_case(
            received(210), make_amendment(700), on_booking=dict(original_amount_sell=0)
        ),
        make_case(
            received("210.01"),
            make_amendment(700),
            on_booking=dict(original_amount_sell=0),
        ),
        make_case(received(-100), make_amendment(1000)),
        make_case(received(200)),
    ]
    markers_df = jobs.refund_markers(
        spark,
        make_cases_warehouse(spark, cases, fx_rates=constant_fx_rates("81.23456789")),
    )
    expected = [True, True, False, True, False, True, None, False, None]
    assert collect_by_key(markers_df, "ticket_id", "in_range") == dict(
        enumerate(expected)
    )


def test_only_first_transit_payment_is_exempt_from_dispute(spark):
    disputed_payment = paid(100, is_dispute=True)
    cases = [
        make_case(TO_CLIENT, disputed_payment, received(100)),
        make_case(disputed_payment, TO_CLIENT, received(100), received(100)),
        make_case(TO_CLIENT, received(100)),
        make_case(paid(2000), disputed_payment, received(2000)),
        make_case(paid(None)),
        make_case(paid(None), received(5)),
        make_case(),
    ]
    markers_df = jobs.payment_markers(spark, make_cases_warehouse(spark, cases))
    expected = [
        (True, 200),
        (False, 200),
        (False, 100),
        (False, 2100),
        (False, None),
        (False, 0),
        (False, 0),
    ]
    assert collect_by_key(markers_df, "ticket_id", "all_disputed", "paid_raw") == dict(
        enumerate(expected)
    )


def test_ticket_money_counts_payments_once_unless_fanout_is_enabled(spark):
    cases = [
        make_case(TO_CLIENT, make_amendment(1), make_amendment(2)),
        make_case(paid(100, is_active=False), received(30)),
        make_case(paid(100, paid_currency="XTS")),
        make_case(
            paid(100, payment_type="Loyalty compensation - promo"),
            paid(-5),
            make_amendment(),
        ),
    ]
    warehouse = make_cases_warehouse(spark, cases)
    assert collect_by_key(ticket_money(spark, warehouse), "ticket_id", "losses") == {
        0: 100,
        1: 70,
        2: 0,
    }
    fanout_df = ticket_money(spark, warehouse, amendment_fanout=True)
    assert collect_by_key(fanout_df, "ticket_id", "losses") == {0: 200, 1: 70, 2: 0}


def test_no_dispute_note_must_be_in_last_three_distinct_comments_of_every_bug_report(
    spark,
):
    def make_bug_report(ticket_id: int, item_id: int) -> dict:
        return ticket(ticket_id, order_item_id=item_id, category="Bug report")

    long_prefix = "x" * 30_000
    comments_by_ticket = {
        11: [
            "cannot dispute",
            long_prefix + "a",
            long_prefix + "b",
            long_prefix + "b",
            long_prefix + "a",
        ],
        12: ["cannot dispute", long_prefix + "a", long_prefix + "b", long_prefix + "c"],
        13: [long_prefix + " NO CHARGEBACK"],
        14: ["fixed"],
    }
    comments = [
        dict(ticket_id=ticket_id, body=body, is_active=True, created_dt="2025-03-02")
        for ticket_id, bodies in comments_by_ticket.items()
        for body in bodies
    ]
    tickets = [
        ticket(1),
        ticket(2),
        ticket(3),
        make_bug_report(11, 1),
        make_bug_report(12, 2),
        make_bug_report(13, 3),
        make_bug_report(14, 3),
    ]
    evidence_df = jobs.ticket_evidence(
        spark, make_warehouse(spark, tickets=tickets, ticket_comments=comments)
    )
    assert collect_sorted_tuples(
        evidence_df.filter("no_dispute_note"), "ticket_id"
    ) == [(1,), (14,)]


def test_review_queue_thresholds_are_inclusive_and_output_is_sorted(spark, tmp_path):
    def make_refund(amount) -> dict:
        return received(amount, payment_type="Compensation")

    rows = [
        paid(500),
        paid("499.99"),
        make_refund(50),
        make_refund("49.99"),
        make_refund(80),
        paid(900),
        TOPUP,
        paid(500),
    ]
    queue_df = jobs.review_queue(
        spark, make_cases_warehouse(spark, [make_case(row) for row in rows]), tmp_path
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            queue_df, "queue_position", "tier", "ticket_id"
        )
    ] == [
        (1, 5),
        (1, 0),
        (1, 7),
        (2, 4),
        (2, 2),
        (3, 6),
    ]
    written_rows = [
        row
        for file in sorted(tmp_path.rglob("*.parquet"))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert [
        (row["queue_position"], row["log"], row["com"]) for row in written_rows
    ] == [(n, "", "") for n in range(1, 7)]
    assert written_rows[-1]["ticket_link"] == "https://global.example.com/tickets/6"
    assert (written_rows[0]["alert"], written_rows[-1]["alert"]) == (
        None,
        "A top-up for our own fault has no amendment",
    )


def test_rerun_overwrites_only_selected_perimeter_partitions(spark, tmp_path):
    def run_audit(cases: list[tuple], **options) -> list[tuple]:
        jobs.audit_extract(
            spark, make_cases_warehouse(spark, cases), tmp_path, **options
        )
        return collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "audit_extract")), "db_type", "losses"
        )

    ru_overrides = dict(db_type="ru")
    assert run_audit(
        [make_case(paid(1)), make_case(paid(2), on_ticket=ru_overrides)]
    ) == [("global", 1), ("ru", 2)]
    assert run_audit([make_case(paid(10))], perimeter="ru") == [("global", 1)]


def test_period_audit_matches_filtered_full_audit(spark, data_root, tmp_path):
    warehouse_dir = fuzz_warehouse(data_root / "sf0.01", tmp_path, seed=2)
    expected_sql = f"FROM ({spec_sql('audit_extract')}) WHERE resolve_date BETWEEN '{MARCH.start}' AND '{MARCH.end}'"
    assert (
        assert_matches_sql(
            jobs.audit_extract(spark, str(warehouse_dir), period=MARCH),
            expected_sql,
            warehouse_dir,
        )
        > 20
    )


def test_daily_audit_resumes_reprocesses_and_logs_only_completed_runs(spark, tmp_path):
    thursday_to_monday = [f"2025-03-{day}" for day in (20, 21, 22, 23, 24)]
    warehouse = make_cases_warehouse(
        spark,
        [
            make_case(paid(600), on_ticket=dict(resolve_dt=day))
            for day in thursday_to_monday
        ],
    )

    def run_audit(month: int, day: int, **options) -> list[tuple]:
        report_df = jobs.audit_due_runs(
            spark, warehouse, tmp_path, today=date(2025, month, day), **options
        )
        return collect_sorted_tuples(report_df, "run_date", "period_start", "tickets")

    def list_output_files() -> set:
        return set(tmp_path.glob("daily_audit/tickets/*/*.parquet"))

    assert run_audit(3, 23) == [("2025-03-21", "2025-03-20", 1)]
    initial_files = list_output_files()
    assert len(run_audit(3, 23)) == 1 and list_output_files() == initial_files

    failing_rule = Rule(
        "0", "TPP", "raise_error('made-up crash') IS NULL", "fails the write"
    )
    with pytest.raises(Exception, match="made-up crash"):
        run_audit(
            6,
            30,
            rulebook=Rulebook(STANDARD_RULES.with_rule(failing_rule, before="1.1")),
        )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "daily_audit" / "runs"))
    )[-1] == ("2025-03-21",)

    report = run_audit(6, 30, redo_from=date(2025, 3, 21))
    assert not list_output_files() & initial_files
    assert report == [
        ("2025-03-21", "2025-03-20", 1),
        ("2025-03-24", "2025-03-21", 3),
        ("2025-03-25", "2025-03-24", 1),
    ]


def test_cancelled_extract_requires_free_cancellation_after_payout(spark, tmp_path):
    def make_payout_case(created_at: str) -> tuple:
        ticket_overrides = dict(compensation_sum=100, losses_sum="100.50")
        booking_overrides = dict(FREE_CANCELLATION, cancellation_reason="user")
        return make_case(
            paid(100, version_created_at=created_at),
            on_ticket=ticket_overrides,
            on_booking=booking_overrides,
        )

    warehouse = make_cases_warehouse(
        spark, [make_payout_case("2025-03-09 23:59:59"), make_payout_case("2025-03-10")]
    )
    january = Period(date(2025, 1, 1), date(2025, 1, 31))
    assert cancelled_extract(spark, warehouse, tmp_path, period=january).isEmpty()
    assert collect_sorted_tuples(
        cancelled_extract(spark, warehouse, tmp_path), "ticket_id", "losses"
    ) == [(0, 101)]


def test_alert_summary_excludes_silent_rules_and_does_not_add_already_queued_tickets(
    spark, witnesses
):
    actual = collect_by_key(
        jobs.monthly_alert_summary(spark, witnesses),
        "check_code",
        "tickets",
        "added_to_review",
        "losses",
    )
    assert (len(actual), actual["1.1"], actual["1.19"]) == (
        35,
        (1, 1, 100),
        (1, 0, -1000),
    )
