"""Builders for small test warehouses. All names, amounts and texts in the tests are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossbook.storage import arrow_path, scratch_path
from lossbook.tables import TABLES

REVIEWER, AGENT = 7001, 1
_AUTO_INCREMENT_COLUMNS = ("row_version_id", "amendment_id", "comment_id", "mail_id")


def _coerce_value(value, dtype: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(dtype):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(dtype):
        return datetime.fromisoformat(value)
    return (
        date.fromisoformat(value)
        if isinstance(value, str) and pa.types.is_date(dtype)
        else value
    )


def arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from plain numbers and ISO strings. Missing columns are null; row ids auto-increment."""
    fields = to_arrow_schema(schema)
    assert all(
        set(row) <= set(fields.names) for row in rows
    ), "a row names an unknown column"
    rows_with_ids = [
        {**dict.fromkeys(_AUTO_INCREMENT_COLUMNS, row_id), **row}
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        [
            {f.name: _coerce_value(row.get(f.name), f.type) for f in fields}
            for row in rows_with_ids
        ],
        fields,
    )


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: list[dict]
) -> DataFrame:
    schema = TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def constant_fx_rates(
    usd_rub_rate: float = 1, without: tuple[str, ...] = ()
) -> list[dict]:
    """Return constant daily USD and RUB rates for 2025 and January 2026, except for the dates in `without`."""
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(396)]
    pairs = [("USD", "RUB", usd_rub_rate), ("USD", "USD", 1), ("RUB", "RUB", 1)]
    return [
        dict(actual_date=day, currency_from=source, currency_to=target, avg_rate=rate)
        for day in days
        if str(day) not in without
        for source, target, rate in pairs
    ]


def make_warehouse(spark: SparkSession, **tables: list[dict]) -> str:
    """Write a test warehouse and return its path. FX rates default to constant rates, other tables to empty."""
    tables.setdefault("fx_rates", constant_fx_rates())
    warehouse_path = scratch_path(spark, "warehouse")
    filesystem, folder = arrow_path(warehouse_path)
    for name, schema in TABLES.items():
        filesystem.create_dir(f"{folder}/{name}.parquet")
        table = arrow_table(schema, tables.get(name, []))
        pq.write_table(
            table, f"{folder}/{name}.parquet/rows.parquet", filesystem=filesystem
        )
    return warehouse_path


def ticket(ticket_id: int, **fields) -> dict:
    defaults = dict(
        db_type="global",
        order_item_id=ticket_id,
        product="Hotel",
        category="Incident",
        status="Closed",
    )
    defaults |= dict(
        source="Client",
        is_active=True,
        created_dt="2025-03-01",
        resolve_dt="2025-03-20",
    )
    return {"ticket_id": ticket_id, **defaults, **fields}


def booking(item_id: int, **fields) -> dict:
    defaults = dict(
        order_id=item_id,
        perimeter="global",
        status="completed",
        supplier_id="ALV",
        country="Elsewhere",
    )
    defaults |= dict(
        original_amount_sell=1000,
        amount_sell=1000,
        sell_currency="USD",
        amount_sell_usd=1000,
    )
    defaults |= dict(original_amount_buy=900, amount_buy=900, buy_currency="USD")
    return {
        "item_id": item_id,
        "created_at": "2025-02-01",
        "departure_date": "2025-03-01",
        **defaults,
        **fields,
    }


def paid(amount, **fields) -> dict:
    defaults = dict(
        compensation_type="Money paid",
        payment_type="Compensation",
        payment_method="Bank card",
    )
    defaults |= dict(payment_party_type="Client", paid_sum=amount, paid_currency="USD")
    return {
        "is_active": True,
        "modified_by_id": AGENT,
        "modified_dt": "2025-03-03",
        **defaults,
        **fields,
    }


def received(amount, **fields) -> dict:
    defaults = dict(
        compensation_type="Money received",
        payment_type="Refund",
        payment_method="Credit line",
    )
    defaults |= dict(received_sum=amount, received_currency="USD")
    return {
        "is_active": True,
        "modified_by_id": AGENT,
        "modified_dt": "2025-03-03",
        **defaults,
        **fields,
    }


def make_sheet(folder: str, file_name: str, *rows: list) -> list[dict]:
    """Build a review sheet from its header and data rows."""
    return [
        dict(folder=folder, file_name=file_name, row_no=row_no, cells=cells)
        for row_no, cells in enumerate(rows)
    ]


def make_ticket_link(ticket_id: int, perimeter: str = "ru") -> str:
    return f"https://{perimeter}.example.com/tickets/{ticket_id}"


def collect_by_key(df: DataFrame, key_col: str, *value_cols: str) -> dict:
    """Collect a DataFrame into a dict mapping each unique key to a value, or to a tuple for multiple columns."""
    rows = df.select(key_col, *value_cols).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key_col} is not unique"
    return {row[0]: row[1] if len(value_cols) == 1 else tuple(row[1:]) for row in rows}


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with dates converted to ISO strings."""
    columns = columns or df.columns
    rows = df.select(*columns).orderBy(*columns).collect()
    return [
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in rows
    ]
