"""Tests for table schema validation, scratch storage and physical query plans."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from lossbook import Company, InputRejected, audit, ledger, publishing, storage
from lossbook.cli import all_jobs
from lossbook.config import DEFAULT_PERIOD
from lossbook.labels import booking_classes
from lossbook.payments import ticket_money
from lossbook.session import run_concurrently
from lossbook.tables import TABLES, require_tables
from tests.building import (
    arrow_table,
    booking,
    make_dataframe,
    paid,
    ticket,
    collect_sorted_tuples,
    make_warehouse,
)
from tests.comparing import physical_plan


@pytest.mark.parametrize("files", [3, 40])
@pytest.mark.parametrize("faulty", [0, -1])
def test_rejects_table_when_any_file_is_missing_a_column(
    spark, tmp_path, files, faulty
):
    table_dir = tmp_path / "ware house" / "tickets.parquet"
    table_dir.mkdir(parents=True)
    table = arrow_table(TABLES["tickets"], [ticket(1)])
    paths = [table_dir / f"{n:02}.parquet" for n in range(files)]
    for path in paths:
        pq.write_table(table, path)
    require_tables(spark, str(table_dir.parent), "tickets")
    pq.write_table(table.drop_columns("cause"), paths[faulty])
    with pytest.raises(
        InputRejected, match=f"{paths[faulty].name} lacks the columns cause"
    ):
        require_tables(spark, str(table_dir.parent), "tickets")


def test_audit_preserves_previous_extract_when_validation_fails(spark, tmp_path):
    payments = [paid(100, ticket_id=1, payment_id=1)]
    source = make_warehouse(
        spark, tickets=[ticket(1)], bookings=[booking(1)], payment_history=payments
    )
    audit.audit_extract(spark, source, tmp_path)
    make_dataframe(spark, "payment_history", payments).drop("paid_sum").write.parquet(
        f"{source}/payment_history.parquet", "append"
    )
    with pytest.raises(InputRejected, match="lacks the columns paid_sum"):
        audit.audit_extract(spark, source, tmp_path)
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "audit_extract")), "ticket_id", "payout"
    ) == [(1, 100)]


def test_classifies_partitioned_bookings_with_custom_company_config(spark, tmp_path):
    bookings_df = make_dataframe(
        spark,
        "bookings",
        [booking(1, supplier_id="OWN", perimeter="eu", country="Utopia")],
    )
    bookings_df.write.partitionBy("perimeter").parquet(
        str(tmp_path / "bookings.parquet")
    )
    company = Company(
        home_perimeter="eu", home_countries=("Utopia",), direct_suppliers=("OWN",)
    )
    classes_df = booking_classes(spark, str(tmp_path), company=company)
    assert collect_sorted_tuples(classes_df, "segment", "hotel_side", "route") == [
        ("DIRECT", "eu", "r2r")
    ]


def test_scratch_path_uses_shared_folder(spark, tmp_path):
    settings = {storage.SHARED_FOLDER_SETTING: str(tmp_path)}
    stub_session = SimpleNamespace(
        conf=settings, sparkContext=spark.sparkContext, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert storage.scratch_path(stub_session, "trial").startswith(f"file:{tmp_path}/")


def test_scratch_path_requires_shared_folder_on_cluster():
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.scratch_path(stub_session, "trial")


def test_scratch_scope_cleans_up_only_its_own_tables_across_threads(spark):
    def write_scratch_table() -> str:
        path = storage.scratch_path(spark, "numbers")
        spark.range(1).write.parquet(path)
        return path

    unscoped_path = write_scratch_table()
    with storage.scratch_scope():
        scoped_paths = [
            write_scratch_table(),
            *run_concurrently(spark, write_scratch_table),
        ]
    assert [
        bool(storage.names_in(spark, path)) for path in (unscoped_path, *scoped_paths)
    ] == [True, False, False]


def test_rerun_clears_and_lists_only_target_partitions(spark, tmp_path, monkeypatch):
    def publish(
        value, partition: str, target_partition: str | None = None
    ) -> list[tuple]:
        df = spark.range(1).select(
            lit(value).cast("int").alias("value"), lit(partition).alias("part")
        )
        publishing.publish_partitions(
            df, str(tmp_path), part=lambda name: name == target_partition
        )
        return collect_sorted_tuples(spark.read.parquet(str(tmp_path)))

    publish(1, "a b/100%")
    with pytest.raises(Exception, match="made-up crash"):
        publish(raise_error("made-up crash"), "a b/100%", "a b/100%")
    assert publish(2, "c") == [(1, "a b/100%"), (2, "c")]
    assert publish(3, "d", "a b/100%") == [(2, "c"), (3, "d")]
    assert publish(4, "")[-1] == (4, None)
    listed_dirs, names_in = [], storage.names_in
    monkeypatch.setattr(
        storage,
        "names_in",
        lambda session, folder: listed_dirs.append(folder) or names_in(session, folder),
    )
    assert publish(5, "c", "") == [(3, "d"), (5, "c")]
    assert len(set(listed_dirs)) == 2


def test_run_concurrently_returns_results_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_root, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = physical_plan(ticket_money(spark, str(data_root / "sf0.001")))
    assert "EqualTo(product,Hotel)" in plan and "GreaterThanOrEqual(resolve_dt," in plan
    assert "cause_comment" not in plan and "payment_method" not in plan
    assert re.search(r"WindowGroupLimit \[payment_id.*Partial", plan)


def test_histories_and_comments_are_filtered_by_join_before_windowing(
    spark, data_root, configure
):
    def find_operator_after_scan(table: str, plan: str) -> str:
        return re.findall(
            "Join|Window|Exchange", plan[: plan.index(f"/{table}.parquet")]
        )[-1]

    configure({"spark.sql.maxMetadataStringLength": 1000})
    source = str(data_root / "sf0.001")
    assert (
        find_operator_after_scan(
            "ticket_history", physical_plan(ledger.ticket_loss_timeline(spark, source))
        )
        == "Join"
    )
    markers_plan = physical_plan(
        audit.build_ticket_markers(spark, source, DEFAULT_PERIOD, Company())
    )
    for table in (
        "ticket_comments",
        "payment_history",
        "dispute_history",
        "amendments",
    ):
        assert find_operator_after_scan(table, markers_plan) == "Join"
    assert "/bookings.parquet" not in markers_plan


@pytest.mark.parametrize(
    "name",
    "rule_change_impact monthly_loss_report savings_coverage horizon_totals duplicate_report".split(),
)
def test_plans_avoid_python_udfs_and_use_equi_joins(spark, data_root, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = physical_plan(all_jobs()[name](spark, str(data_root / "sf0.001")))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)
