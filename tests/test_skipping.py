"""Data skipping tests: ID range filters prune most of a clustered table without dropping any required rows."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lossbook import Period
from lossbook.audit import audit_extract
from lossbook.payments import ticket_money
from lossbook.skipping import MAX_RANGES, IdSet, covering_ranges
from lossbook.storage import arrow_path
from tests.building import (
    booking,
    paid,
    received,
    ticket,
    collect_sorted_tuples,
    make_warehouse,
)

LOWEST, HIGHEST = -(2**63), 2**63 - 1
ID_SETS = {
    "none": [None],
    "single": [-7, -7],
    "extremes": [LOWEST, -1, 0, HIGHEST],
    "two_days": [5, *range(10**12, 10**12 + 300, 3)],
    "wrapping": [32_700, 32_767, 32_768, 65_000],
    "scattered": [(-3) ** power for power in range(39)]
    + [n * 10**17 for n in range(80)],
}


def test_ranges_cover_all_ids_and_exclude_wide_gaps(spark):
    rows = [tuple(ids[i % len(ids)] for ids in ID_SETS.values()) for i in range(120)]
    rows = spark.createDataFrame(rows, ", ".join(f"{name} long" for name in ID_SETS))
    ranges_by_column = covering_ranges(rows, *ID_SETS)
    for name, ranges in ranges_by_column.items():
        assert len(ranges) <= MAX_RANGES
        assert all(
            any(low <= value <= high for low, high in ranges)
            for value in ID_SETS[name]
            if value is not None
        )
    assert (ranges_by_column["none"], ranges_by_column["single"]) == ([], [(-7, -7)])
    assert ranges_by_column["wrapping"] == [(32_700, 32_768), (65_000, 65_000)]
    assert sum(high - low for low, high in ranges_by_column["two_days"]) < 10**12 / 250

    id_set = IdSet.of(rows, "none", "extremes")
    assert [id_set.restrict(rows, name).count() for name in ("none", "extremes")] == [
        0,
        120,
    ]


def corrupt_row_groups(file: Path, should_keep) -> float:
    """Rewrite a file in small row groups, corrupt those with no row matching `should_keep`, and return the fraction corrupted."""
    table = pq.read_table(file)
    pq.write_table(table, file, row_group_size=20)
    content = bytearray(file.read_bytes())
    footer = pq.read_metadata(file)
    num_corrupted = 0
    for group_index in range(footer.num_row_groups):
        if not any(map(should_keep, table.slice(20 * group_index, 20).to_pylist())):
            num_corrupted += 1
            for chunk in map(
                footer.row_group(group_index).column, range(footer.num_columns)
            ):
                start = chunk.dictionary_page_offset or chunk.data_page_offset
                content[start : start + chunk.total_compressed_size] = (
                    b"\xff" * chunk.total_compressed_size
                )
    file.write_bytes(content)
    return num_corrupted / footer.num_row_groups


def test_single_day_audit_skips_most_row_groups_without_changing_results(spark):
    """Twenty tickets are resolved per day. The audited day also includes an old ticket and two reassigned payments."""
    audit_date = date(2025, 4, 20)
    ticket_ids = range(2000)
    audited_ids = {3, *range(1000, 1020)}
    resolve_dates = {
        n: audit_date if n in audited_ids else date(2025, 3, 1) + timedelta(n // 20)
        for n in ticket_ids
    }
    payments = [
        (paid, received)[n % 2](n // 2 + 1, ticket_id=n // 2, payment_id=n)
        for n in range(2 * len(ticket_ids))
    ]
    reassigned_payments = [
        paid(1, ticket_id=1999, payment_id=2 * 1001, modified_dt="2025-06-01")
    ]
    reassigned_payments += [
        paid(77, ticket_id=1002, payment_id=2 * 500, modified_dt="2025-06-01")
    ]
    common_fields = dict(created_dt="2025-03-02")
    source = make_warehouse(
        spark,
        tickets=[
            ticket(n, resolve_dt=str(resolve_dates[n])) for n in ticket_ids if n != 1019
        ]
        + [ticket(1019, order_item_id=1018, category="Bug report")],
        bookings=[booking(n) for n in ticket_ids],
        payment_history=payments + reassigned_payments,
        dispute_history=[
            dict(
                generation="new",
                dispute_id=n,
                ticket_id=n,
                modified_dt="2025-03-02",
                is_active=n % 2 == 0,
            )
            for n in ticket_ids
        ],
        amendments=[
            dict(ticket_id=n, amount_buy=800 + n % 3 * 100, **common_fields)
            for n in ticket_ids
        ],
        ticket_comments=[
            dict(ticket_id=n, body="no dispute", is_active=True, **common_fields)
            for n in ticket_ids
        ],
        ticket_mail=[
            dict(ticket_id=n, to_emails="recon@example.com", **common_fields)
            for n in ticket_ids
        ],
    )
    full_scan_df = audit_extract(spark, source).filter(
        Period(audit_date, audit_date).holds("resolve_date")
    )
    expected_audit = collect_sorted_tuples(full_scan_df)
    expected_money = collect_sorted_tuples(
        full_scan_df, "ticket_id", "resolve_date", "payout", "refund", "losses"
    )
    assert len(expected_audit) == 20 and [row[2] for row in expected_money[2:4]] == [
        0,
        1003 + 77,
    ]

    def is_required(row: dict) -> bool:
        return (
            row.get("ticket_id", row.get("item_id")) in audited_ids
            or row.get("payment_id") == 2 * 500
        )

    for name in (
        "bookings",
        "payment_history",
        "dispute_history",
        "amendments",
        "ticket_comments",
        "ticket_mail",
    ):
        assert (
            corrupt_row_groups(
                Path(arrow_path(source)[1]) / f"{name}.parquet/rows.parquet",
                is_required,
            )
            > 0.9
        )
    assert (
        collect_sorted_tuples(
            audit_extract(spark, source, period=Period(audit_date, audit_date))
        )
        == expected_audit
    )
    assert (
        collect_sorted_tuples(
            ticket_money(spark, source, period=Period(audit_date, audit_date))
        )
        == expected_money
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ticket_money(spark, source).collect()
