"""Tests for jobs that read catalog tables and for the storage layout of tables the library writes."""

import json
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, udf, when

from lossbook import Company, InputRejected, Period, audit
from lossbook.audit import audit_extract, build_ticket_markers
from lossbook.cli import main
from lossbook.config import DEFAULT_PERIOD
from lossbook.labels import ticket_labels
from lossbook.tables import read_table
from lossbook.warehouses import (
    EXTRACT_TABLES,
    store_warehouses,
    warehouse_extracts,
    warehouse_in,
)
from tests.building import booking, paid, ticket, collect_sorted_tuples, make_warehouse
from tests.comparing import physical_plan


@pytest.fixture(scope="module")
def folder(spark) -> str:
    cancellation = dict(
        status="cancelled", cancellation_reason="user", cancelled_at="2025-04-02 10:00"
    )
    return make_warehouse(
        spark,
        tickets=[
            ticket(1, db_type="ru", compensation_sum=5, losses_sum=5),
            ticket(2),
            ticket(3, db_type="other"),
        ],
        bookings=[
            booking(1, **cancellation, free_cancellation_before="2025-05-01"),
            booking(2, contract_id=901),
            booking(3),
        ],
        payment_history=[
            paid(10, ticket_id=1, payment_id=1, version_created_at="2025-03-03"),
            paid(20, ticket_id=2, payment_id=1, modified_dt="2025-03-04"),
            paid(30, ticket_id=3, payment_id=3),
        ],
    )


@pytest.fixture(scope="module")
def stored(spark, folder, tmp_path_factory) -> dict[str, dict]:
    store_warehouses(
        spark,
        folder,
        str(tmp_path_factory.mktemp("warehouses")),
        prefix="desk",
        buckets=4,
    )
    return {
        perimeter: warehouse_in(f"desk_{perimeter}") for perimeter in ("ru", "global")
    }


def register_view(df, name: str) -> str:
    df.createOrReplaceTempView(name)
    return name


def test_audit_returns_same_rows_from_catalog_and_folder_sources(
    spark, folder, tmp_path
):
    catalog_names = {
        name: register_view(read_table(spark, folder, name), f"v{index}")
        for index, name in enumerate(EXTRACT_TABLES)
    }
    tickets_df = spark.table(catalog_names["tickets"]).withColumn(
        "owner_id", col("owner_id").cast("int")
    )
    catalog_names["tickets"] = register_view(
        tickets_df.select(
            lit(0).alias("losses"), *map(str.upper, tickets_df.columns[::-1])
        ),
        "t",
    )
    expected = collect_sorted_tuples(audit_extract(spark, folder))
    assert (
        collect_sorted_tuples(audit_extract(spark, catalog_names)) == expected
        and len(expected) == 2
    )

    (tmp_path / "names.json").write_text(json.dumps(catalog_names))
    assert (
        main(
            [
                "ticket_labels",
                "--source",
                str(tmp_path / "names.json"),
                "--out-dir",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "ticket_labels")).count() == 3


def test_bucketed_tickets_and_bookings_join_without_shuffle(
    spark, stored, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = physical_plan(ticket_labels(spark, stored["ru"]))
    assert "SortMergeJoin" in plan and "Exchange" not in plan

    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    build_ticket_markers(spark, stored["ru"], DEFAULT_PERIOD, Company())
    [scope_plan] = (plan for path, plan in plans.items() if "audit-scope" in path)
    assert re.search(r"SortMergeJoin \[order_item_id", scope_plan) and not re.search(
        r"partitioning\(\w*item_id", scope_plan
    )


def test_perimeter_extracts_are_isolated_and_overwritten_independently(
    spark, stored, tmp_path
):
    def read_published_cases() -> list[tuple]:
        return collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/warehouse_extracts/[a-z]*/cases").select(
                columns
            )
        )

    columns = ["db_type", "extract_name", "case_id", "case_date", "amount"]
    global_rows = [
        ("global", "audit", 2, "2025-03-20", 20),
        ("global", "unlinked", 2, "2025-02-01", 1000),
    ]
    ru_rows = [
        ("ru", "audit", 1, "2025-03-20", 10),
        ("ru", "cancelled", 1, "2025-04-02", 5),
    ]
    assert (
        collect_sorted_tuples(
            warehouse_extracts(spark, None, str(tmp_path), warehouses=stored), *columns
        )
        == global_rows + ru_rows
    )

    failing_expr = when(col("ticket_id") > 0, raise_error("made-up crash")).cast(
        "string"
    )
    failing_view = register_view(
        spark.table(stored["ru"]["payment_history"]).withColumn(
            "payment_type", failing_expr
        ),
        "broken",
    )
    april = Period(date(2025, 4, 1), date(2025, 4, 30))
    with pytest.raises(Exception, match="made-up crash"):
        warehouse_extracts(
            spark,
            None,
            str(tmp_path),
            warehouses={"ru": stored["ru"] | {"payment_history": failing_view}},
        )
    assert read_published_cases() == global_rows + ru_rows
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/warehouse_extracts/ru/audit_extract"), "payout"
    ) == [(10,)]
    warehouse_extracts(
        spark, None, str(tmp_path), warehouses={"ru": stored["ru"]}, period=april
    )
    assert read_published_cases() == global_rows + ru_rows[1:]


def test_invalid_warehouse_fails_before_any_extract_is_written(spark, stored, tmp_path):
    valid_tables = stored["global"]
    mail_df = spark.table(stored["global"]["ticket_mail"])
    invalid_sources = {
        "no catalog name": {name: valid_tables[name] for name in EXTRACT_TABLES[1:]},
        "nowhere cannot serve": valid_tables | {"fx_rates": "nowhere"},
        "lacks the columns subject": valid_tables
        | {"ticket_mail": register_view(mail_df.drop("subject"), "short")},
        "mistyped cannot serve": valid_tables
        | {
            "ticket_mail": register_view(
                mail_df.withColumn("mail_id", lit("x")), "mistyped"
            )
        },
    }
    for message, tables in invalid_sources.items():
        with pytest.raises(InputRejected, match=message):
            warehouse_extracts(
                spark,
                None,
                str(tmp_path),
                warehouses={"ru": stored["ru"], "global": tables},
            )
    assert not list(tmp_path.iterdir())


def test_store_warehouses_does_not_overwrite_existing_table(
    spark, folder, stored, tmp_path
):
    with pytest.raises(InputRejected, match="already has desk_ru.tickets"):
        store_warehouses(spark, folder, str(tmp_path), prefix="desk")


def test_store_warehouses_reads_each_version_once_per_warehouse_and_sorts_each_file(
    spark, tmp_path
):
    versions = [paid(1, ticket_id=n % 5, payment_id=-n) for n in range(40)]
    source = make_warehouse(
        spark, tickets=[ticket(n) for n in range(5)], payment_history=versions
    )
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda ticket_id: read_count.add(1) or ticket_id, "long", useArrow=False
    ).asNondeterministic()
    catalog_names = {
        "tickets": register_view(read_table(spark, source, "tickets"), "few_tickets"),
        "payment_history": register_view(
            read_table(spark, source, "payment_history").withColumn(
                "ticket_id", counting_udf("ticket_id")
            ),
            "counted",
        ),
    }
    store_warehouses(
        spark,
        catalog_names,
        str(tmp_path),
        prefix="once",
        tables=["payment_history"],
        buckets=2,
    )
    assert 40 <= read_count.value <= 40 * len(Company().perimeters)

    rows_per_file = [
        pq.read_table(file).to_pylist()
        for file in tmp_path.glob("once_global/payment_history/*.parquet")
    ]
    keys_per_file = [
        [(row["ticket_id"], row["payment_id"]) for row in rows]
        for rows in rows_per_file
    ]
    assert sum(map(len, keys_per_file)) == 40 and all(
        keys == sorted(keys) for keys in keys_per_file
    )


def test_extract_evaluates_each_ticket_verdict_once(
    spark, stored, tmp_path, monkeypatch
):
    eval_count = spark.sparkContext.accumulator(0)
    original_with_verdict = audit.with_verdict
    counting_udf = udf(
        lambda segment: eval_count.add(1) or segment, "string", useArrow=False
    ).asNondeterministic()
    monkeypatch.setattr(
        audit,
        "with_verdict",
        lambda *args: original_with_verdict(*args).withColumn(
            "segment", counting_udf("segment")
        ),
    )
    cases_df = warehouse_extracts(
        spark, None, str(tmp_path), warehouses={"ru": stored["ru"]}
    )
    assert (
        collect_sorted_tuples(cases_df, "extract_name", "case_id")
        == [("audit", 1), ("cancelled", 1)]
        and eval_count.value == 1
    )
