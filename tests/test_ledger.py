"""Test the ledger jobs on synthetic ticket and dispute histories."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from lossbook import InputRejected, Period
from lossbook import ledger as jobs
from lossbook.ledger import LedgerProfile
from lossbook.scans import TASK_ROWS_SETTING
from lossbook.tables import DAY, ID, TOTAL, schema_of
from tests.building import (
    booking,
    collect_by_key,
    make_dataframe,
    ticket,
    collect_sorted_tuples,
    make_warehouse,
)


def make_ticket_version(
    ticket_id: int, day: str, losses, source: str = "Client", **overrides
) -> dict:
    defaults = dict(
        order_item_id=ticket_id,
        modified_dt=day,
        version_created_at=day,
        source=source,
        is_active=True,
    )
    defaults |= dict(losses_sum=losses, compensation_sum=100, compensation_rate=1)
    return {"ticket_id": ticket_id, **defaults, **overrides}


def make_dispute_version(
    dispute_id: int,
    ticket_id: int,
    day: str,
    status: str,
    amount=80,
    party: str = "nobody",
    **overrides,
) -> dict:
    defaults = dict(
        generation="new",
        modified_dt=day,
        version_created_at=day,
        status=status,
        is_active=True,
    )
    defaults |= dict(
        dispute_sum=amount,
        dispute_sum_currency="USD",
        refunded_by="TPP",
        refunded_by_name=party,
    )
    return {"dispute_id": dispute_id, "ticket_id": ticket_id, **defaults, **overrides}


@pytest.fixture(scope="module")
def tables(spark):
    return make_warehouse(
        spark,
        tickets=[ticket(n, resolve_dt="2025-04-10") for n in range(1, 7)],
        bookings=[booking(n) for n in range(1, 7)],
        ticket_history=[
            make_ticket_version(1, "2025-03-03", 100, "TPP"),
            make_ticket_version(2, "2025-03-03", 100, "TPP"),
            *(
                make_ticket_version(3, f"2025-03-{day}", losses)
                for day, losses in ((24, 100), (25, 200), (26, 100))
            ),
            make_ticket_version(4, "2025-03-03", 100),
            make_ticket_version(4, "2025-03-09", 0),
            make_ticket_version(5, "2025-03-03", 10),
            make_ticket_version(5, "2026-03-02", 20),
            make_ticket_version(6, "2025-03-03", "100.50", "Hotel service"),
        ],
        dispute_history=[
            make_dispute_version(1, 2, "2025-03-05", "Documents pending"),
            make_dispute_version(
                1, 2, "2025-03-20", "Documents pending", is_active=False
            ),
        ],
    )


def collect_ticket_history(ledger_df, ticket_id: int, *columns: str) -> list[tuple]:
    return collect_sorted_tuples(
        ledger_df.filter(f"ticket_id = {ticket_id}"), "state_date", *columns
    )


def test_ledger_changes_match_expected_values(spark, tables):
    ledger_df = jobs.loss_ledger(spark, tables)
    assert collect_ticket_history(ledger_df, 1, "adj_losses", "adj_losses_delta") == [
        ("2025-03-03", 35, 35),
        ("2025-03-16", 100, 65),
    ]
    assert collect_ticket_history(
        ledger_df, 2, "adj_losses", "pending_adj", "pending_adj_delta"
    ) == [
        ("2025-03-03", 35, 0, None),
        ("2025-03-05", 48, 28, 28),
        ("2025-03-20", 100, 0, None),
    ]
    assert collect_ticket_history(ledger_df, 3, "losses") == [
        ("2025-03-24", 100),
        ("2025-03-25", 200),
    ]


def test_revert_to_earlier_state_is_recorded_only_when_enabled(spark, tables):
    ledger_df = jobs.loss_ledger(
        spark, tables, profile=LedgerProfile(keep_returns=True)
    )
    assert [row[1] for row in collect_ticket_history(ledger_df, 3, "losses")] == [
        100,
        200,
        100,
    ]
    assert collect_sorted_tuples(jobs.ledger_missed_returns(spark, tables)) == [
        (3, 200, 100, 100)
    ]


def test_missed_returns_match_history_replay(spark):
    rng = random.Random(6)
    histories = {
        n: [rng.choice([None, 0, -5, 100, 200]) for _ in range(rng.randrange(7))]
        for n in range(60)
    }
    versions = [
        make_ticket_version(n, f"2025-03-{10 + index // 2} 0{index}:00", losses)
        for n, edits in histories.items()
        for index, losses in enumerate(edits)
    ]
    versions_with_ids = [
        dict(row, row_version_id=version_id) for version_id, row in enumerate(versions)
    ]
    tables = make_warehouse(
        spark,
        tickets=[ticket(n) for n in histories],
        bookings=[booking(n) for n in histories],
        ticket_history=rng.sample(versions_with_ids * 2, 2 * len(versions_with_ids)),
    )
    final_losses = {
        n: (list(dict.fromkeys(edits))[-1] or 0, edits[-1] or 0)
        for n, edits in histories.items()
        if edits
    }
    actual = collect_by_key(
        jobs.ledger_missed_returns(spark, tables),
        "ticket_id",
        "ledger_losses",
        "actual_losses",
    )
    assert actual and actual == {
        n: pair for n, pair in final_losses.items() if pair[0] != pair[1]
    }


def test_rerun_with_earlier_as_of_date_overwrites_entire_ledger(
    spark, tables, tmp_path
):
    jobs.loss_ledger(spark, tables, tmp_path)
    assert (tmp_path / "loss_ledger" / "report_month=2026-03-01").is_dir()
    ledger_df = jobs.loss_ledger(spark, tables, tmp_path, as_of=date(2025, 3, 15))
    assert collect_sorted_tuples(ledger_df, "state_date")[-1] == ("2025-03-09",)


def test_week_numbers_merge_across_years_only_when_enabled(spark, tables):
    def collect_first_week(**profile_options) -> list[tuple]:
        return collect_ticket_history(
            jobs.weekly_new_losses(
                spark, tables, profile=LedgerProfile(**profile_options)
            ),
            5,
            "losses",
        )

    assert collect_first_week() == [("2025-03-03", 10)]
    assert collect_first_week(merge_week_numbers=True) == [("2026-03-02", 20)]


def test_payout_offset_in_same_week_is_zero_loss(spark, tables):
    extract_df = jobs.zero_loss_extract(spark, tables)
    assert collect_sorted_tuples(extract_df, "ticket_id", "state_date", "payout") == [
        (4, "2025-03-09", 100)
    ]


def test_closed_extract_ignores_expiry_and_rounds_to_whole_dollars(spark, tables):
    extract_df = jobs.closed_extract(spark, tables, details=["country"])
    closed_tickets = collect_by_key(
        extract_df, "ticket_id", "losses", "adj_losses", "country"
    )
    assert (closed_tickets[1], closed_tickets[6]) == (
        (100, 35, "Elsewhere"),
        (101, 101, "Elsewhere"),
    )


def test_overlapping_research_ranges_do_not_duplicate_tickets(spark, tables):
    ranges = [
        Period(date(2025, 3, 4), date(2025, 3, 9)),
        Period(date(2025, 3, 9), date(2025, 3, 31)),
    ]
    assert collect_by_key(
        jobs.research_base(spark, tables, ranges=ranges), "ticket_id", "changes"
    ) == {2: 2, 3: 2, 4: 2}


def test_recovery_rate_requires_minimum_sample_size_and_small_margin_of_error(spark):
    half_refunded = ["Refunded", "Not refunded"] * 48
    statuses_by_party = {
        "thirty": ["Pending"] * 30,
        "silent": ["Pending"] * 31,
        "wide": half_refunded,
        "narrow": [*half_refunded, "Frozen"],
    }
    claims = [
        (party, status)
        for party, statuses in statuses_by_party.items()
        for status in statuses
    ]
    disputes = [
        make_dispute_version(n, 1, "2025-03-05", status, party=party)
        for n, (party, status) in enumerate(claims)
    ]
    tables = make_warehouse(spark, tickets=[ticket(1)], dispute_history=disputes)
    rates_df = jobs.recovery_rates(spark, tables, as_of=date(2025, 3, 5))
    assert collect_by_key(rates_df, "party_name", "disputes", "rate") == {
        "silent": (31, 0),
        "narrow": (97, Decimal("0.5")),
    }


def make_extract_df(spark, *rows: tuple):
    schema = schema_of(ticket_id=ID, state_date=DAY, week_start=DAY, losses=TOTAL)
    return make_dataframe(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def test_weekly_rerun_overwrites_only_dates_in_period(spark, tmp_path):
    def publish(start_day: int, end_day: int, *rows: tuple) -> list[int]:
        folder = str(tmp_path / "weeks")
        period = Period(date(2025, 3, start_day), date(2025, 3, end_day))
        jobs.publish_weeks(
            make_extract_df(spark, *rows), folder, period, "week_start", "state_date"
        )
        return [
            row[0]
            for row in collect_sorted_tuples(spark.read.parquet(folder), "ticket_id")
        ]

    days_and_week_starts = [(4, 3), (10, 10), (13, 10), (18, 17), (25, 24)]
    initial_rows = [
        (n, date(2025, 3, day), date(2025, 3, week_start), 1)
        for n, (day, week_start) in enumerate(days_and_week_starts)
    ]
    assert publish(1, 31, *initial_rows) == [0, 1, 2, 3, 4]
    assert publish(12, 23, (9, "2025-03-14", "2025-03-10", 1)) == [0, 1, 4, 9]


@pytest.mark.parametrize(
    "row", [(1, "2025-03-04", "2025-03-03", "0.01"), (1, "2025-03-10", "2025-03-03", 0)]
)
def test_invalid_zero_loss_rows_are_rejected(spark, row):
    with pytest.raises(InputRejected, match="outside their week"):
        jobs.require_zero_losses_in_week(make_extract_df(spark, row))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_loss_over_sixteen_digits_does_not_overflow(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    large_loss_version = make_ticket_version(
        1, "2025-03-03", 10**15, "TPP", losses_rate=10**9
    )
    source = make_warehouse(
        spark,
        tickets=[ticket(1)],
        bookings=[booking(1)],
        ticket_history=[large_loss_version],
    )
    assert collect_sorted_tuples(
        jobs.loss_ledger(spark, source), "losses", "adj_losses"
    ) == [(10**24, 35 * 10**22), (10**24, 10**24)]


def test_rate_only_change_is_not_a_missed_return(spark):
    versions = [
        make_ticket_version(1, "2025-03-03 10:00", 100),
        make_ticket_version(1, "2025-03-03 11:00", 100, losses_rate=2),
    ]
    source = make_warehouse(
        spark, tickets=[ticket(1)], bookings=[booking(1)], ticket_history=versions
    )
    assert jobs.ledger_missed_returns(spark, source).isEmpty()


def test_daily_weekly_and_monthly_aggregates_match_expected_values(spark, tables):
    daily_balances = collect_by_key(
        jobs.daily_loss_balance(spark, tables), "state_date", "loss_tickets", "pending"
    )
    assert [daily_balances[date(2025, 3, day)] for day in (2, 3, 5, 9, 19, 20)] == [
        (0, 0),
        (5, 0),
        (5, 80),
        (4, 80),
        (4, 80),
        (4, 0),
    ]
    weekly_df = jobs.weekly_loss_rollup(spark, tables)
    assert collect_ticket_history(weekly_df, 2, "changes", "week_adj_losses_delta") == [
        ("2025-03-05", 2, 48),
        ("2025-03-20", 1, 52),
    ]
    monthly_rows = collect_sorted_tuples(
        jobs.monthly_loss_report(spark, tables),
        "source",
        "report_month",
        "new_tickets",
        "losses_balance",
    )
    assert monthly_rows[:2] == [
        ("Client", "2025-03-01", 3, 210),
        ("Client", "2026-03-01", 0, 220),
    ]


def test_detects_state_changes_and_history_gaps(spark):
    versions = [
        make_ticket_version(1, f"2025-03-0{day}", losses)
        for day, losses in enumerate((5, 5, 6, 5), 1)
    ]
    versions += [
        make_ticket_version(2, "2025-03-01", 5),
        make_ticket_version(4, "2025-03-01", 5),
    ]
    tickets = [
        ticket(n, compensation_sum=100, losses_sum=losses)
        for n, losses in ((1, 5), (2, "5.01"), (3, 0))
    ]
    source = make_warehouse(spark, tickets=tickets, ticket_history=versions)
    state_changes = collect_sorted_tuples(
        jobs.ticket_state_changes(spark, source),
        "ticket_id",
        "state_no",
        "versions",
        "seen_before",
    )
    assert state_changes[:3] == [(1, 1, 2, False), (1, 2, 1, False), (1, 3, 1, True)]
    gaps = collect_by_key(
        jobs.history_gap_report(spark, source), "ticket_id", "problem"
    )
    assert gaps == {2: "stale", 3: "no_history", 4: "no_ticket"}


@pytest.mark.parametrize("edits_of_first", [2, 200])
def test_partition_size_stays_bounded_as_history_grows(
    spark, configure, edits_of_first
):
    ids = range(1, 601)
    history = [
        make_ticket_version(n, f"2025-03-0{day}", day) for n in ids for day in (3, 4)
    ]
    history += [
        make_ticket_version(1, "2025-03-04", 100 + edit)
        for edit in range(edits_of_first)
    ]
    source = make_warehouse(
        spark,
        tickets=list(map(ticket, ids)),
        bookings=list(map(booking, ids)),
        ticket_history=history,
    )
    configure({TASK_ROWS_SETTING: 40})

    timeline_df = jobs.ticket_loss_timeline(spark, source)
    partition_sizes = Counter(
        row.task
        for row in timeline_df.withColumn("task", spark_partition_id()).collect()
    )
    assert sum(partition_sizes.values()) == 1200 and max(partition_sizes.values()) <= 80
    daily_balances = collect_by_key(
        jobs.daily_loss_balance(spark, source), "state_date", "loss_tickets", "losses"
    )
    assert daily_balances[date(2025, 3, 2)] == (0, 0) and daily_balances[
        date(2025, 3, 3)
    ] == (600, 1800)
    assert daily_balances[date(2026, 12, 31)] == (600, 599 * 4 + 99 + edits_of_first)


def test_new_loss_and_zero_loss_sheets_share_one_history_replay(spark, monkeypatch):
    history = [
        make_ticket_version(1, "2025-03-03", 100),
        make_ticket_version(2, "2025-03-04", 0),
        make_ticket_version(2, "2025-03-12", 30),
    ]
    source = make_warehouse(
        spark,
        tickets=[ticket(1), ticket(2)],
        bookings=[booking(1), booking(2)],
        ticket_history=history,
    )
    replayed_profiles = []
    original_valued_states = jobs._valued_states
    monkeypatch.setattr(
        jobs,
        "_valued_states",
        lambda *args: replayed_profiles.append(args[-1].profile)
        or original_valued_states(*args),
    )
    original_method_limit = spark.conf.get("spark.sql.codegen.hugeMethodLimit")

    sheets_df = jobs.weekly_review_sheets(
        spark, source, period=Period(date(2025, 3, 1), date(2025, 3, 31))
    )
    assert collect_sorted_tuples(
        sheets_df, "folder", "ticket_id", "state_date", "losses"
    ) == [
        ("Closed", 1, "2025-03-03", 100),
        ("Closed", 2, "2025-03-12", 30),
        ("Main", 1, "2025-03-03", 100),
        ("Main", 2, "2025-03-12", 30),
        ("zero_losses", 2, "2025-03-04", 0),
    ]
    assert Counter(replayed_profiles) == {jobs.WEEKLY: 1, jobs.CLOSED: 1}
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == original_method_limit
