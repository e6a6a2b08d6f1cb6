"""Test edit attribution on handcrafted histories. Every cohort ticket has a state date of Wednesday 2025-03-05."""

from decimal import Decimal

import pytest

from lossbook import attribution as jobs
from tests.building import (
    AGENT,
    REVIEWER,
    booking,
    collect_by_key,
    constant_fx_rates,
    paid,
    received,
    ticket,
    collect_sorted_tuples,
    make_warehouse,
)

BY_REVIEWER = dict(modified_by_id=REVIEWER)
DISPUTED_BY_REVIEWER = dict(BY_REVIEWER, is_dispute=True)

# Each case is (versions of one payment, oldest first; expected net amount attributed to the review).
EDIT_CASES = [
    ([paid(100), paid(80, **BY_REVIEWER)], -20),
    ([paid(100), paid(80, **BY_REVIEWER), paid(90), paid(70, **BY_REVIEWER)], -20),
    ([paid(50, **BY_REVIEWER)], 50),
    ([paid(100), paid(100, is_active=False, **BY_REVIEWER)], -100),
    ([received(10), received(40, **BY_REVIEWER)], -30),
    ([paid(100), paid(None, **BY_REVIEWER)], -100),
    ([paid(100), paid(90, modified_by_id=None), paid(80, **BY_REVIEWER)], -20),
    ([paid(100, is_active=False), paid(100, is_active=None, **BY_REVIEWER)], 0),
    (
        [
            paid(100),
            paid(100, **DISPUTED_BY_REVIEWER),
            paid(100, **BY_REVIEWER),
            paid(100, **DISPUTED_BY_REVIEWER),
        ],
        0,
    ),
    ([paid(100), paid(100, **DISPUTED_BY_REVIEWER), paid(100, **BY_REVIEWER)], 0),
    ([paid(100, is_dispute=True), paid(100, **DISPUTED_BY_REVIEWER)], 0),
]


def make_cohort_rows(ticket_count: int) -> list[dict]:
    return [
        dict(ticket_id=n, study=study, state_date="2025-03-05", db_type="ru")
        for n in range(ticket_count)
        for study in ("before", "research")
    ]


@pytest.fixture(scope="module")
def tables(spark):
    versions = [
        dict(version, ticket_id=n, payment_id=n, modified_dt=f"2025-03-06 10:0{minute}")
        for n, (history, _) in enumerate(EDIT_CASES)
        for minute, version in enumerate(history)
    ]
    return make_warehouse(
        spark, review_cohort=make_cohort_rows(len(EDIT_CASES)), payment_history=versions
    )


def test_review_outcomes_count_latest_edit_and_dispute_flags_still_set(
    spark, tables, tmp_path
):
    outcomes_df = jobs.review_outcomes(spark, tables, tmp_path)
    assert collect_by_key(outcomes_df, "ticket_id", "net") == {
        n: net for n, (_, net) in enumerate(EDIT_CASES)
    }
    assert collect_by_key(
        outcomes_df.filter("is_dispute = 1"), "ticket_id", "dispute_sum"
    ) == {8: 100}
    partition_df = spark.read.parquet(
        str(tmp_path / "review_outcomes" / "study=before" / "db_type=ru")
    )
    assert (
        partition_df.columns == outcomes_df.columns[2:]
        and len(partition_df.columns) == 12
    )


def test_savings_dataset_counts_each_time_dispute_flag_is_set(spark, tables):
    savings_df = jobs.savings_dataset(spark, tables).filter("dispute_count = 1")
    assert collect_by_key(savings_df, "ticket_id", "dispute_sum") == {8: 200, 9: 100}


def test_null_amount_gives_null_delta_when_null_as_zero_is_disabled(spark, tables):
    corrections_df = jobs.payment_corrections(spark, tables, null_as_zero=False).filter(
        "study = 'before'"
    )
    deltas = collect_by_key(corrections_df, "ticket_id", "paid_delta")
    assert (deltas[0], deltas[3], deltas[5]) == (-20, -100, None)


def test_review_windows_span_monday_through_final_sunday(spark):
    timestamps = [
        "03-02 23:59:59",
        "03-03",
        "03-16 23:59:59",
        "03-17",
        "03-30 23:59:59",
        "03-31",
    ]
    versions = [
        paid(10**n, ticket_id=0, payment_id=n, modified_dt=f"2025-{ts}", **BY_REVIEWER)
        for n, ts in enumerate(timestamps)
    ]
    totals_df = jobs.review_window_sensitivity(
        spark,
        make_warehouse(
            spark, review_cohort=make_cohort_rows(1), payment_history=versions
        ),
    )
    assert collect_by_key(totals_df, "weeks", "net_sum") == {
        1: 110,
        3: 11_110,
        5: 111_110,
    }


def test_correction_below_half_a_cent_is_not_an_error(spark):
    versions = [
        paid(amount, ticket_id=n, payment_id=n, **BY_REVIEWER)
        for n, amount in enumerate(["0.39", "0.40"])
    ]
    warehouse = make_warehouse(
        spark,
        review_cohort=make_cohort_rows(2),
        payment_history=versions,
        fx_rates=constant_fx_rates(80),
    )
    outcomes_df = jobs.review_outcomes(spark, warehouse)
    assert collect_by_key(outcomes_df, "ticket_id", "net", "is_error") == {
        0: (0, 0),
        1: (Decimal("0.01"), 1),
    }


def test_edit_runs_end_on_author_change_and_baseline_skips_tied_timestamps(spark):
    edits = [
        (1, AGENT, 10),
        (2, AGENT, 20),
        (2, REVIEWER, 30),
        (3, REVIEWER, 40),
        (4, None, 50),
        (5, REVIEWER, 60),
    ]
    versions = [
        dict(
            ticket_id=0,
            modified_dt=f"2025-03-0{day}",
            modified_by_id=author,
            losses_sum=losses,
        )
        for day, author, losses in edits
    ]
    warehouse = make_warehouse(
        spark, review_cohort=make_cohort_rows(1), ticket_history=versions
    )
    runs_df = jobs.reviewer_edit_runs(spark, warehouse)
    assert collect_sorted_tuples(
        runs_df, "run_no", "edits", "losses_before", "losses_after"
    ) == [(1, 2, 10, 40), (2, 1, 20, 60)]
    reconciled_df = jobs.reconcile_corrections(spark, warehouse)
    assert collect_by_key(reconciled_df, "horizon", "losses_delta") == {
        "all": 40,
        "1w": 60,
        "2w": 60,
    }


def test_amendment_savings(spark):
    amended_fields = [
        dict(supplier_penalty=0),
        dict(supplier_penalty=100),
        dict(amount_buy=950),
        dict(amount_buy=0),
    ]
    amendments = [
        dict(
            fields,
            ticket_id=n,
            order_item_id=1,
            created_by_id=REVIEWER,
            created_dt="2025-03-06",
            is_row_deleted=False,
        )
        for n, fields in enumerate(amended_fields)
    ]
    amendments.append(dict(amendments[0], ticket_id=4, is_row_deleted=None))
    warehouse = make_warehouse(
        spark,
        review_cohort=make_cohort_rows(5),
        amendments=amendments,
        bookings=[booking(1, amount_buy=850)],
    )
    savings_df = jobs.amendment_savings(spark, warehouse).filter("study = 'research'")
    assert collect_by_key(savings_df, "ticket_id", "saved_usd") == {
        0: 850,
        1: 800,
        2: -50,
        3: 0,
    }


def test_dispute_counts_if_latest_version_in_window_is_refunded(spark):
    def make_edit(n: int, status: str, timestamp: str, **overrides) -> dict:
        defaults = dict(
            generation="new",
            is_active=True,
            dispute_sum=40,
            dispute_sum_rate=2,
            **BY_REVIEWER,
        )
        return dict(
            defaults,
            ticket_id=n,
            dispute_id=n,
            status=status,
            modified_dt=f"2025-03-{timestamp}",
            **overrides,
        )

    disputes = [make_edit(n, "Refunded", "30 23:59:58") for n in (0, 1)]
    disputes += [
        make_edit(0, "Pending", "31"),
        make_edit(1, "Pending", "30 23:59:59"),
        make_edit(2, "Refunded", "06", is_active=False),
    ]
    disputes += [
        make_edit(3, "Refunded", "06", dispute_sum_rate=None),
        make_edit(4, "Refunded", "06", modified_by_id=AGENT),
    ]
    outcomes_df = jobs.review_outcomes(
        spark,
        make_warehouse(
            spark, review_cohort=make_cohort_rows(5), dispute_history=disputes
        ),
    )
    assert collect_by_key(outcomes_df, "ticket_id", "net") == {
        0: -80,
        1: 0,
        2: 0,
        3: -40,
        4: 0,
    }


def test_emails_are_deduplicated_and_price_counts_once_per_ticket(spark):
    def make_email(
        ticket_id: int,
        mail_id: int,
        subject: str = "Re: СВЕРКА",
        timestamp: str = "03-16 23:59:59",
    ) -> dict:
        return dict(
            ticket_id=ticket_id,
            mail_id=mail_id,
            subject=subject,
            created_dt=f"2025-{timestamp}",
            created_by_id=REVIEWER,
        )

    emails = [
        make_email(0, 1),
        make_email(0, 1),
        make_email(0, 2),
        make_email(1, 3, "Hello"),
        make_email(1, 4, timestamp="03-17"),
        make_email(2, 1),
    ]
    warehouse = make_warehouse(
        spark,
        review_cohort=make_cohort_rows(3),
        ticket_mail=emails,
        tickets=[ticket(0)],
        bookings=[booking(0)],
    )
    actual = collect_by_key(
        jobs.savings_dataset(spark, warehouse), "ticket_id", "mail_count", "mail_sum"
    )
    assert actual == {0: (2, 1000), 1: (0, None), 2: (1, None)}


def test_edit_after_first_week_is_included_in_longer_horizons(spark):
    versions = [
        paid(100),
        paid(80, **BY_REVIEWER),
        paid(50, modified_dt="2025-03-17", **BY_REVIEWER),
    ]
    history = [dict(version, ticket_id=0, payment_id=0) for version in versions]
    history[0]["modified_dt"] = "2025-03-01"
    warehouse = make_warehouse(
        spark, review_cohort=make_cohort_rows(1), payment_history=history
    )
    horizon_totals = collect_by_key(
        jobs.horizon_totals(spark, warehouse),
        "horizon",
        "payments_gross",
        "after_first_week",
    )
    assert horizon_totals == {"1w": (20, 0), "2w": (50, 30), "all": (50, 30)}
    editor_totals = collect_by_key(
        jobs.editor_money_moved(spark, warehouse),
        "modified_by_id",
        "created",
        "corrections",
        "net_base",
    )
    assert editor_totals == {AGENT: (1, 0, 100), REVIEWER: (0, 2, -50)}
