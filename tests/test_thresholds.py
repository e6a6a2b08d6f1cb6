"""Boundary-value tests for the threshold analyses."""

from decimal import Decimal

import pytest

from lossbook import thresholds as jobs
from lossbook.tables import TEXT, TOTAL, schema_of
from tests.building import (
    REVIEWER,
    booking,
    collect_by_key,
    make_dataframe,
    paid,
    ticket,
    collect_sorted_tuples,
    make_warehouse,
)

# Maps each loss to its net correction. Corrections use powers of two so a sum identifies the tickets it includes.
TICKETS = {-50: 1, -30: -2, 0: 4, "499.99": 8, 500: -16, "500.00": 0, 700: 32, None: 64}


def run(job, spark, net_by_loss: dict = TICKETS):
    rows = [
        dict(losses=losses, net=net, gross=abs(net), brand="CTM Ru")
        for losses, net in net_by_loss.items()
    ]
    dataset = make_dataframe(
        spark, schema_of(losses=TOTAL, net=TOTAL, gross=TOTAL, brand=TEXT), rows
    )
    return job(spark, make_warehouse(spark), dataset=dataset)


def test_policies_differ_at_their_boundaries(spark):
    actual = collect_by_key(
        run(jobs.threshold_policies, spark),
        "policy",
        "reviewed",
        "missed_gross",
        "extra_reviewed",
    )
    assert actual == {
        "all": (7, 0, 4),
        "option_1": (3, 28, 0),
        "option_2": (5, 12, 2),
        "adopted": (4, 14, 1),
    }


def test_all_policies_are_reported_for_empty_input(spark):
    actual = collect_by_key(
        run(jobs.threshold_policies, spark, {}),
        "policy",
        "reviewed",
        "reduction",
        "missed_net",
    )
    assert actual == dict.fromkeys(jobs.POLICIES, (0, None, 0))


def test_sweep_keeps_lower_threshold_fixed_and_groups_equal_losses(spark):
    actual = collect_by_key(
        run(jobs.threshold_sweep, spark),
        "threshold",
        "reviewed",
        "errors_caught",
        "gross_caught",
    )
    assert actual == {700: (2, 2, 33), 500: (4, 3, 49), Decimal("499.99"): (5, 4, 57)}
    assert run(jobs.threshold_sweep, spark, {}).isEmpty()


def test_brand_efficiency_includes_only_positive_losses(spark):
    actual = collect_by_key(
        run(jobs.brand_efficiency, spark), "loss_limit", "efficiency", "monthly_gain"
    )
    assert actual == {
        200: (1, pytest.approx(8 / 13)),
        500: pytest.approx((40 / 48, 16 / 13)),
        700: (8 / 32, None),
    }


def test_median_review_value_is_robust_to_outlier(spark):
    net_by_loss = {110: 0, 120: 10, 130: 20, 140: -30, 150: 940, 210: 0}
    buckets_df = run(jobs.bucket_review_value, spark, net_by_loss)
    actual = collect_by_key(
        buckets_df, "lower_edge", "median_impact", "rvi_median", "rvi_mean"
    )
    assert actual == {100: (25, 20, 200), 200: (None, 0, 0)}


def test_loss_shares_and_savings_coverage_at_threshold(spark):
    rows = [
        dict(losses=0, adj_losses=9, mail_sum=10),
        dict(losses="499.99", adj_losses=100, mail_sum=10),
    ]
    rows += [dict(losses=500, adj_losses=300, mail_sum=60)]
    columns = [
        "losses",
        "adj_losses",
        *(
            f"{kind}_{suffix}"
            for kind in jobs.SAVING_KINDS
            for suffix in ("count", "sum")
        ),
    ]
    dataset = make_dataframe(spark, schema_of(**dict.fromkeys(columns, TOTAL)), rows)
    assert collect_by_key(
        jobs.loss_pareto(spark, "", dataset=dataset), "lower_edge", "cumulative_share"
    ) == {400: 0.25, 500: 1}
    coverage_df = jobs.savings_coverage(spark, "", dataset=dataset)
    assert set(collect_sorted_tuples(coverage_df, "kind", "lost_share")) == {
        ("mail", 0.25),
        ("dispute", None),
        ("ora", None),
    }


def test_threshold_study_end_to_end(spark):
    """The review reduces a loss of 600 by 50 and increases a loss of -40 by 7."""
    losses = {1: 600, 2: 800, 3: -40}
    correction_fields = dict(modified_by_id=REVIEWER, modified_dt="2025-04-09")
    source = make_warehouse(
        spark,
        tickets=[ticket(ticket_id) for ticket_id in losses],
        bookings=[booking(ticket_id) for ticket_id in losses],
        ticket_history=[
            dict(
                ticket_id=ticket_id,
                order_item_id=ticket_id,
                losses_sum=loss,
                is_active=True,
                modified_dt="2025-04-08",
            )
            for ticket_id, loss in losses.items()
        ],
        payment_history=[
            *(
                paid(amount, ticket_id=ticket_id, payment_id=ticket_id)
                for ticket_id, amount in ((1, 600), (3, 10))
            ),
            *(
                paid(
                    amount,
                    ticket_id=ticket_id,
                    payment_id=ticket_id,
                    **correction_fields,
                )
                for ticket_id, amount in ((1, 550), (3, 17))
            ),
        ],
    )
    assert collect_by_key(
        jobs.threshold_study(spark, source),
        "policy",
        "reviewed",
        "missed_net",
        "unreviewed_adj_losses",
    ) == {
        "all": (3, 0, 0),
        "option_1": (2, -50, 600),
        "option_2": (3, 0, 0),
        "adopted": (2, 7, -40),
    }
