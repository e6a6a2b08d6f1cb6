"""Input table schemas, and helpers to read and validate the tables from a directory or the catalog."""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lossbook.footers import read_column_lists

# A job's input location: a directory containing `<table>.parquet`, or a mapping of table names to Spark catalog names.
Source = str | Mapping[str, str]

ID = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DAY, MOMENT = DateType(), TimestampNTZType()
MONEY = DecimalType(18, 2)
TOTAL = DecimalType(30, 2)
RATE = DecimalType(18, 8)


class InputRejected(ValueError):
    """Raised when an input table or file fails validation, stopping the job before it publishes its result."""


def schema_of(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TICKETS = schema_of(
    ticket_id=ID,
    db_type=TEXT,
    order_item_id=ID,
    owner_id=ID,
    owner_team=TEXT,
    product=TEXT,
    category=TEXT,
    status=TEXT,
    ticket_type=TEXT,
    subtype=TEXT,
    source=TEXT,
    cause=TEXT,
    cause_comment=TEXT,
    outcome=TEXT,
    created_dt=MOMENT,
    resolve_dt=MOMENT,
    is_active=FLAG,
    compensation_sum=MONEY,
    losses_sum=MONEY,
)
BOOKINGS = schema_of(
    item_id=ID,
    order_id=ID,
    perimeter=TEXT,
    status=TEXT,
    supplier_id=TEXT,
    supplier_kind=TEXT,
    supplier_type=TEXT,
    external_id=TEXT,
    hotel_id=ID,
    hotel_name=TEXT,
    country=TEXT,
    brand_name=TEXT,
    booking_source=TEXT,
    level_2=TEXT,
    level_3=TEXT,
    contract_id=ID,
    contract_name=TEXT,
    partner_region=TEXT,
    partner_order_ref=TEXT,
    guest_name=TEXT,
    original_amount_sell=MONEY,
    amount_sell=MONEY,
    sell_currency=TEXT,
    original_amount_buy=MONEY,
    amount_buy=MONEY,
    buy_currency=TEXT,
    amount_sell_usd=MONEY,
    created_at=MOMENT,
    arrival_date=DAY,
    departure_date=DAY,
    free_cancellation_before=MOMENT,
    cancelled_at=MOMENT,
    cancellation_reason=TEXT,
    parent_item_id=ID,
    parent_link_deleted=FLAG,
)
PAYMENT_HISTORY = schema_of(
    row_version_id=ID,
    payment_id=ID,
    ticket_id=ID,
    modified_by_id=ID,
    modified_dt=MOMENT,
    version_created_at=MOMENT,
    compensation_type=TEXT,
    payment_type=TEXT,
    payment_method=TEXT,
    payment_party_type=TEXT,
    paid_sum=MONEY,
    paid_currency=TEXT,
    paid_currency_rate=RATE,
    received_sum=MONEY,
    received_currency=TEXT,
    received_currency_rate=RATE,
    is_dispute=FLAG,
    is_business_decision=FLAG,
    is_active=FLAG,
)
TICKET_HISTORY = schema_of(
    row_version_id=ID,
    ticket_id=ID,
    order_item_id=ID,
    modified_by_id=ID,
    modified_dt=MOMENT,
    version_created_at=MOMENT,
    compensation_date=DAY,
    source=TEXT,
    is_active=FLAG,
    compensation_sum=MONEY,
    compensation_rate=RATE,
    losses_sum=MONEY,
    losses_rate=RATE,
    provider_refund_sum=MONEY,
    provider_refund_rate=RATE,
)
DISPUTE_HISTORY = schema_of(
    row_version_id=ID,
    generation=TEXT,
    dispute_id=ID,
    ticket_id=ID,
    modified_by_id=ID,
    modified_dt=MOMENT,
    version_created_at=MOMENT,
    status=TEXT,
    is_active=FLAG,
    dispute_sum=MONEY,
    dispute_sum_currency=TEXT,
    dispute_sum_rate=RATE,
    refunded_by=TEXT,
    refunded_by_name=TEXT,
    supplier_id=TEXT,
)
AMENDMENTS = schema_of(
    amendment_id=ID,
    ticket_id=ID,
    order_item_id=ID,
    created_by_id=ID,
    created_dt=MOMENT,
    amount_buy=MONEY,
    amount_sell=MONEY,
    supplier_penalty=MONEY,
    is_synced=FLAG,
    is_row_deleted=FLAG,
)
TICKET_COMMENTS = schema_of(
    comment_id=ID, ticket_id=ID, body=TEXT, is_active=FLAG, created_dt=MOMENT
)
TICKET_MAIL = schema_of(
    mail_id=ID,
    ticket_id=ID,
    created_by_id=ID,
    created_dt=MOMENT,
    subject=TEXT,
    to_emails=TEXT,
)
REVIEW_COHORT = schema_of(
    ticket_id=ID, study=TEXT, state_date=DAY, db_type=TEXT, log=TEXT, com=TEXT
)
REVIEW_FILES = schema_of(folder=TEXT, file_name=TEXT, row_no=INT, cells=ArrayType(TEXT))
SHEET_VERSIONS = schema_of(
    folder=TEXT, file_name=TEXT, version=INT, row_no=INT, cells=ArrayType(TEXT)
)
TEAM_HISTORY = schema_of(
    user_id=ID, started_at=MOMENT, system_name=TEXT, team_name=TEXT
)
FX_RATES = schema_of(
    actual_date=DAY, currency_from=TEXT, currency_to=TEXT, avg_rate=RATE
)
COMPLAINT_INTAKE = schema_of(
    ticket_id=ID,
    order_item_id=ID,
    ticket_type=TEXT,
    subtype=TEXT,
    source=TEXT,
    cause=TEXT,
    created_dt=MOMENT,
)
ROUTE_TABLE = schema_of(
    route_id=ID,
    ticket_type=TEXT,
    subtype=TEXT,
    source=TEXT,
    cause=TEXT,
    b2c_source=TEXT,
    other_source=TEXT,
)
TABLES = {
    "tickets": TICKETS,
    "bookings": BOOKINGS,
    "payment_history": PAYMENT_HISTORY,
    "ticket_history": TICKET_HISTORY,
    "dispute_history": DISPUTE_HISTORY,
    "amendments": AMENDMENTS,
    "ticket_comments": TICKET_COMMENTS,
    "ticket_mail": TICKET_MAIL,
    "review_cohort": REVIEW_COHORT,
    "review_files": REVIEW_FILES,
    "team_history": TEAM_HISTORY,
    "fx_rates": FX_RATES,
    "complaint_intake": COMPLAINT_INTAKE,
    "complaint_routes": ROUTE_TABLE,
}

# History tables store one full-row snapshot (a version) per edit. Versions are ordered by these columns.
VERSION_ORDER = ("modified_dt", "row_version_id")

# Per-ticket review outcomes for a period. Column names and order are fixed.
PERIOD_DATASET = schema_of(
    ticket_id=ID,
    state_date=DAY,
    log=TEXT,
    com=TEXT,
    is_checked=INT,
    net=TOTAL,
    gross=TOTAL,
    is_error=INT,
    is_mail=INT,
    mail_sum=TOTAL,
    is_dispute=INT,
    dispute_sum=TOTAL,
)


def read_table(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. Raise `InputRejected` if the table or a column is missing.

    A catalog table is validated against its catalog metadata, and keeps its partitions, buckets and statistics.
    A directory has no schema enforcement, so each of its files is validated.
    """
    schema = TABLES[table_name]
    if not isinstance(source, Mapping):
        require_columns(spark, f"{source}/{table_name}.parquet", schema)
        return spark.read.schema(schema).parquet(f"{source}/{table_name}.parquet")
    if table_name not in source:
        raise InputRejected(f"no catalog name is given for the table {table_name}")
    try:
        df = spark.table(source[table_name])
        if missing := _format_missing_columns(df.columns, schema.names):
            raise InputRejected(f"{source[table_name]} lacks the columns {missing}")
        return df.to(schema)
    except AnalysisException as exc:
        raise InputRejected(
            f"{source[table_name]} cannot serve as the table {table_name}: {exc.getMessage()}"
        ) from exc


def require_tables(spark: SparkSession, source: Source, *table_names: str) -> None:
    """Fail fast if `read_table` would reject any of the given tables."""
    for table_name in table_names:
        read_table(spark, source, table_name)


def require_columns(
    spark: SparkSession, path: str, schema: StructType, exact: bool = False
) -> None:
    """Reject a Parquet table if any of its files is missing a column, which Spark would silently read as nulls.

    With `exact`, extra and reordered columns are rejected too.
    """
    try:
        first_file_by_columns, partition_columns = read_column_lists(spark, path)
    except AnalysisException as exc:
        raise InputRejected(f"{path} cannot be read: {exc.getMessage()}") from exc
    expected_columns = tuple(
        name for name in schema.names if name not in partition_columns
    )
    for actual_columns, file in sorted(first_file_by_columns.items()):
        if missing := _format_missing_columns(actual_columns, expected_columns):
            raise InputRejected(f"{file} lacks the columns {missing}")
        if exact and (
            extra := [name for name in actual_columns if name not in expected_columns]
        ):
            raise InputRejected(f"{file} has the extra columns {', '.join(extra)}")
        if exact and actual_columns != expected_columns:
            raise InputRejected(
                f"{file} has its columns reordered: {', '.join(actual_columns)}"
            )


def _format_missing_columns(
    actual_columns: Sequence[str], expected_columns: Sequence[str]
) -> str:
    return ", ".join(
        name for name in expected_columns if name not in map(str.lower, actual_columns)
    )
