"""Verify that every job with a reference SQL query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lossbook.audit import monthly_alert_summary
from lossbook.cli import all_jobs
from lossbook.rulebook import STANDARD_RULES
from lossbook.scans import SLICE_ROWS_SETTING
from lossbook.sql import spec_files, spec_sql
from tests.comparing import assert_matches_sql
from tests.roughening import fuzz_warehouse

JOBS = {name: job for name, job in all_jobs().items() if name in spec_files()}
# Together, these jobs cover every stage of every query plan.
FUZZED_DATA_JOBS = """audit_extract review_queue refund_markers payment_markers transit_payments ticket_fault
    ticket_evidence missing_rate_report loss_ledger closed_extract daily_loss_balance ticket_state_changes
    reviewer_edit_runs editor_money_moved reconcile_corrections savings_dataset outlier_report cap_top_outliers
    bucket_review_value threshold_sweep ingest_extracts validate_extracts transfer_marks extract_period_check
    header_contract_check original_booking_candidates rebooking_chain_roots linked_ticket_cases cohorts_with_marks
    cancelled_follow_up review_backlog""".split()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently because small jobs leave most cores idle."""
    # Simulate large tables: disable auto-broadcast joins and treat any key with a few dozen rows as skewed.
    large_scale_session = spark.newSession()
    large_scale_session.conf.set(SLICE_ROWS_SETTING, 20)
    large_scale_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    large_scale_session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    environments = {
        "sample": (spark, data_root / "sf0.01"),
        "rough": (
            large_scale_session,
            fuzz_warehouse(data_root / "sf0.01", tmp_path_factory.mktemp("rough")),
        ),
    }

    def compare_with_sql(data: str, name: str) -> int:
        session, warehouse_dir = environments[data]
        return assert_matches_sql(
            JOBS[name](session, str(warehouse_dir)), spec_sql(name), warehouse_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        (case["data"], case["name"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_alert_summary_matches_sql_and_includes_rule_descriptions(spark, data_root):
    summary_df = monthly_alert_summary(spark, str(data_root / "sf0.001"))
    assert_matches_sql(
        summary_df.drop("meaning"),
        spec_sql("monthly_alert_counts"),
        data_root / "sf0.001",
    )
    rule_descriptions = {(row.check_code, row.meaning) for row in summary_df.collect()}
    assert rule_descriptions <= {
        (rule.code, rule.meaning) for rule in STANDARD_RULES if not rule.silent
    }
