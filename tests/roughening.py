"""Generate a deliberately corrupted copy of a sample warehouse as synthetic test data.

Keys are preserved and required columns stay non-null. The fuzzer injects nulls, swapped foreign keys, zero and
negative amounts and rates, tied timestamps, skewed keys, duplicate rows, and duplicate header names.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (key columns, other non-nullable columns).
_PRESERVED_COLUMNS = {
    "tickets": (["ticket_id"], ["db_type"]),
    "bookings": (["item_id"], []),
    "payment_history": (["row_version_id"], ["payment_id", "modified_dt"]),
    "ticket_history": (["row_version_id"], ["ticket_id", "modified_dt"]),
    "dispute_history": (
        ["row_version_id"],
        ["generation", "dispute_id", "modified_dt"],
    ),
    "amendments": (["amendment_id"], ["created_dt"]),
    "ticket_comments": (["comment_id"], ["created_dt"]),
    "ticket_mail": (["mail_id", "ticket_id"], ["created_dt"]),
    "review_cohort": (["study", "ticket_id"], ["db_type", "state_date"]),
    "review_files": (["folder", "file_name", "row_no"], ["cells"]),
    "team_history": (["user_id", "started_at"], []),
    "fx_rates": (["actual_date", "currency_from", "currency_to"], []),
}
_EDGE_CASE_AMOUNTS = [Decimal(text) for text in ("0", "1", "-1", "0.01", "100", "-100")]
_EDGE_CASE_HEADERS = [
    "log",
    "com",
    " comm\t",
    "state_date",
    "resolve_date",
    None,
    "",
    "x",
    "Log",
    "dop_check",
]
_EDGE_CASE_CELLS = [
    "",
    " ",
    None,
    "12.0",
    "12.00",
    "2025-02-30",
    "2025-02-03x",
    "TRUE\n",
    "1",
    "１２",
    "1" * 19,
    "0.",
    "0.00",
]


def _fuzz_sheet_row(row: dict, rng: random.Random) -> None:
    if rng.random() < (0.01 if row["row_no"] else 0.25):
        cells = row["cells"]
        edge_value = rng.choice(
            _EDGE_CASE_CELLS if row["row_no"] else _EDGE_CASE_HEADERS
        )
        index = rng.choice([len(cells), rng.randrange(len(cells) + 1)])
        row["cells"] = [*cells[:index], edge_value, *cells[index + 1 :]]


def _fuzz_version(row: dict, hot_key_row: dict, rng: random.Random) -> None:
    for column in ("payment_id", "dispute_id", "ticket_id"):
        if column in row and rng.random() < 0.15:
            row[column] = hot_key_row[column]
    if rng.random() < 0.25:
        row["modified_by_id"] = 7001
    if "is_dispute" in row and rng.random() < 0.3:
        row["is_dispute"] = True


def _fuzz_booking(row: dict, rng: random.Random) -> None:
    if rng.random() < 0.33:
        row["guest_name"] = rng.choice(["A  b", "a b ", "\tA\nB"])
        for column in ("arrival_date", "departure_date"):
            row[column] = date(2025, 5, 1) + timedelta(days=rng.randrange(9))
    if rng.random() < 0.4:
        row["parent_item_id"] = row["item_id"] + rng.choice([-1, -1, -1, 0, 1, 50])
    if rng.random() < 0.15:
        row["contract_id"] = 901


def fuzz_warehouse(source_dir: Path, target_dir: Path, seed: int = 1) -> Path:
    rng = random.Random(seed)
    for table_name, (key_cols, required_cols) in _PRESERVED_COLUMNS.items():
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        unique_rows = list(
            {
                tuple(row[column] for column in key_cols): row
                for row in table.to_pylist()
            }.values()
        )
        rows = [dict(row) for row in unique_rows]
        fuzzable_fields = (
            []
            if table_name == "review_files"
            else [field for field in table.schema if field.name not in key_cols]
        )
        for row in rows:
            for field in fuzzable_fields:
                random_value = rng.random()
                if random_value < 0.03 and field.name not in required_cols:
                    row[field.name] = None
                elif random_value < 0.09:
                    row[field.name] = rng.choice(unique_rows)[field.name]
                elif random_value < 0.12 and pa.types.is_decimal(field.type):
                    row[field.name] = rng.choice(_EDGE_CASE_AMOUNTS)
                elif random_value > 0.3 and isinstance(row[field.name], datetime):
                    row[field.name] = datetime.combine(
                        row[field.name].date(), datetime.min.time()
                    )
            if table_name == "review_files":
                _fuzz_sheet_row(row, rng)
            elif table_name == "bookings":
                _fuzz_booking(row, rng)
            elif "row_version_id" in row:
                _fuzz_version(row, unique_rows[len(unique_rows) // 2], rng)
        if key_cols[0] in ("row_version_id", "mail_id"):
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )
    return target_dir
