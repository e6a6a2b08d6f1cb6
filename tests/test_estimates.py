"""Validate approximate aggregates against exact results, the bootstrap against theory, and models on held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.ml import PipelineModel

from lossbook.attribution import approx_tickets_touched
from lossbook.models import dispute_recovery_model, review_error_model
from lossbook.payments import approx_loss_quantiles
from lossbook.sql import spec_sql
from lossbook.study import rvi_bootstrap
from lossbook.thresholds import approx_bucket_impact
from tests.building import (
    REVIEWER,
    collect_by_key,
    constant_fx_rates,
    paid,
    ticket,
    collect_sorted_tuples,
    make_warehouse,
)
from tests.comparing import connect


def is_within_rank_tolerance(
    sorted_values: list, value, target_rank: float, tolerance: float
) -> bool:
    """Return whether `value` occurs in `sorted_values` at a rank within `tolerance` of `target_rank`."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_approx_loss_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(1)
    losses = sorted(
        rng.choice([0, rng.randrange(-5_000, 100_000)]) for _ in range(5000)
    )
    tickets = [
        ticket(n, losses_sum=loss)
        for n, loss in enumerate(rng.sample(losses, len(losses)))
    ]
    tickets += [ticket(-1), ticket(-2, losses_sum=5, resolve_dt=None)]
    tickets += [ticket(-3, losses_sum=5, resolve_dt="2025-03-09")]
    warehouse = make_warehouse(
        spark, tickets=tickets, fx_rates=constant_fx_rates(without=("2025-03-09",))
    )
    [(_, _, count, *quantiles)] = collect_sorted_tuples(
        approx_loss_quantiles(spark, warehouse, accuracy=2000)
    )
    assert count == len(losses)
    assert all(
        is_within_rank_tolerance(losses, value, q * count, 6)
        for value, q in zip(quantiles, (0.05, 0.5, 0.9, 0.99))
    )


def test_approx_medians_are_observed_corrections_within_rank_tolerance(spark):
    tickets_df = spark.range(20_000).selectExpr(
        "'CTM Ru' AS brand",
        "CAST(CASE WHEN id = 0 THEN 0 WHEN id > 1 THEN 150 END AS decimal(30,2)) AS losses",
        "CAST(IF(id % 4 = 0, 0, pmod(hash(id), 100000) / 100) AS decimal(30,2)) AS gross",
    )
    corrections = [
        row[0]
        for row in collect_sorted_tuples(
            tickets_df.filter("losses > 0 AND gross > 0"), "gross"
        )
    ]
    impact_df = approx_bucket_impact(spark, make_warehouse(spark), dataset=tickets_df)
    bucket_stats = collect_by_key(
        impact_df, "bucket", "tickets", "errors", "median_impact", "rvi_median"
    )
    assert bucket_stats[6] == (1, 0, None, 0) and bucket_stats[8][:2] == (
        19_998,
        len(corrections),
    )
    assert is_within_rank_tolerance(
        corrections, bucket_stats[8][2], len(corrections) / 2, 0.002 * len(corrections)
    )
    assert bucket_stats[8][3] == pytest.approx(
        len(corrections) / 19_998 * float(bucket_stats[8][2])
    )


def test_approx_ticket_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    versions = [
        paid(1, ticket_id=n, modified_dt=f"2025-0{1 + n % 2}-10") for n in range(20_000)
    ]
    versions += [paid(1, ticket_id=n, modified_by_id=2) for n in (1, 1, 2, None)] + [
        paid(1, modified_by_id=None)
    ]
    baseline_counts, reversed_duplicate_counts = (
        collect_sorted_tuples(
            approx_tickets_touched(spark, make_warehouse(spark, payment_history=rows))
        )
        for rows in (versions, versions[::-1] * 2)
    )
    assert baseline_counts == reversed_duplicate_counts
    expected = {
        (1, "2025-01"): 10_000,
        (1, "2025-02"): 10_000,
        (1, "all"): 20_000,
        (2, "2025-03"): 2,
        (2, "all"): 2,
    }
    assert {row[:2]: row[2] for row in baseline_counts} == pytest.approx(
        expected, rel=0.05
    )


def test_bootstrap_matches_analytical_standard_error(spark, data_root):
    sample_dir = data_root / "sf0.01"
    exact_sql = f"SELECT study, count(*), avg(gross), stddev_pop(gross) FROM ({spec_sql('finalize_period')}) GROUP BY study"
    estimates = collect_by_key(
        rvi_bootstrap(spark, str(sample_dir)),
        "study",
        "pool",
        "rvi",
        "std_error",
        "low",
        "high",
    )
    for study, expected_size, mean, stddev in (
        connect(sample_dir).sql(exact_sql).fetchall()
    ):
        size, rvi, std_error, ci_low, ci_high = estimates.pop(study)
        expected_std_error = stddev / math.sqrt(expected_size)
        assert (size, rvi) == (expected_size, pytest.approx(mean))
        assert std_error == pytest.approx(expected_std_error, rel=0.15)
        assert (
            0 <= ci_low <= rvi <= ci_high
            and 3 * expected_std_error < ci_high - ci_low < 5 * expected_std_error
        )
    assert not estimates


def area_under_roc(labeled_scores: list[tuple]) -> float:
    positives, negatives = (
        [score for label, score in labeled_scores if label == target]
        for target in (1, 0)
    )
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )


def test_error_model_outperforms_thresholds_on_held_out_tickets(
    spark, data_root, tmp_path
):
    scores_df = review_error_model(spark, str(data_root / "sf0.1"), tmp_path)
    assert scores_df.filter("risk IS NULL OR risk NOT BETWEEN 0 AND 1").isEmpty()
    test_rows = collect_sorted_tuples(
        scores_df.filter("split = 'test'"), "is_error", "risk"
    )
    metrics_df = spark.read.parquet(str(tmp_path / "review_error_model" / "quality"))
    reported_auc = collect_by_key(metrics_df, "predictor", "area_under_roc")
    assert reported_auc["model"] == pytest.approx(area_under_roc(test_rows))
    assert reported_auc["model"] > max(reported_auc["thresholds"], 0.65)


def test_error_model_has_no_leakage_from_test_labels_or_review_edits(spark):
    def predict_risks(corrected_ids: set[int]) -> dict:
        state_dates = {n: "2025-03-05" if n < 40 else "2026-01-07" for n in range(50)}
        cohort = [
            dict(ticket_id=n, study="research", state_date=day)
            for n, day in state_dates.items()
        ]
        tickets = [
            ticket(n, source=["TPP", "Client"][n % 2] if n < 48 else "Unseen")
            for n in range(49)
        ]
        edits = [
            paid(
                5,
                ticket_id=n,
                payment_id=n,
                modified_by_id=REVIEWER,
                modified_dt=state_dates[n],
            )
            for n in corrected_ids
        ]
        warehouse = make_warehouse(
            spark, review_cohort=cohort, tickets=tickets, payment_history=edits
        )
        return collect_by_key(review_error_model(spark, warehouse), "ticket_id", "risk")

    baseline_risks = predict_risks(set(range(0, 40, 2)))
    assert (
        len(baseline_risks) == 50
        and baseline_risks[40] > baseline_risks[49] > baseline_risks[41]
    )
    assert predict_risks(set(range(0, 40, 2)) | {41, 43, 49}) == baseline_risks


def test_recovery_model_outperforms_fallback_rate_on_held_out_disputes(
    spark, data_root, tmp_path
):
    scores_df = dispute_recovery_model(spark, str(data_root / "sf0.1"), tmp_path)
    test_rows = collect_sorted_tuples(
        scores_df.filter("split = 'test'"), "refunded", "chance"
    )
    output_dir = tmp_path / "dispute_recovery_model"
    reported_mse = collect_by_key(
        spark.read.parquet(str(output_dir / "quality")),
        "predictor",
        "mean_squared_error",
    )
    assert reported_mse["model"] == pytest.approx(
        sum((label - prob) ** 2 for label, prob in test_rows) / len(test_rows)
    )
    assert reported_mse["model"] < 0.8 * reported_mse["fallback_rate"]
    assert len(PipelineModel.load(str(output_dir / "model")).stages) == 2


def test_recovery_model_uses_fallback_rate_without_training_data(spark):
    versions = [
        dict(
            generation="new",
            dispute_id=n,
            status=status,
            is_active=True,
            modified_dt=datetime(2026, 5, 1),
        )
        for n, status in enumerate(["Refunded", "Pending", None])
    ]
    scores_df = dispute_recovery_model(
        spark, make_warehouse(spark, dispute_history=versions)
    )
    assert collect_by_key(scores_df, "dispute_id", "split", "chance") == {
        0: ("test", 0.65),
        1: ("open", 0.65),
        2: ("open", 0.65),
    }
