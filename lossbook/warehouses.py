"""Create a warehouse of catalog tables per legal entity and run the three routine extracts against them.

A warehouse is a plain mapping from each table in `tables.py` to its Spark catalog name, and any job accepts one as its
`source`. The tables can be created externally. Those written by `store_warehouses` are optimized for the jobs: tickets
and bookings are bucketed on their join key to avoid a shuffle, and the ticket child tables are sorted by ticket ID
within each file, so a query over a short period can skip most of the data.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lossbook.audit import audit_extract
from lossbook.config import COMPANY_PAID_CONTRACTS, DEFAULT_PERIOD, Company, Period
from lossbook.publishing import replacing
from lossbook.rulebook import Rulebook
from lossbook.session import small_generated_methods
from lossbook.storage import hadoop_path, scratch_path
from lossbook.tables import (
    DAY,
    ID,
    TABLES,
    TEXT,
    TOTAL,
    InputRejected,
    Source,
    read_table,
    require_tables,
    schema_of,
)
from lossbook.watchlists import cancelled_extract, unlinked_bookings

__all__ = ["warehouse_extracts", "store_warehouses"]

# Child tables of `tickets`, each mapped to the column that sorts its rows within a ticket.
ENTITY_KEY_BY_TABLE = {
    "payment_history": "payment_id",
    "dispute_history": "dispute_id",
    "amendments": "amendment_id",
    "ticket_comments": "comment_id",
    "ticket_mail": "mail_id",
    "ticket_history": "row_version_id",
    "review_cohort": "study",
}
# Co-bucketed tables, each mapped to its bucket key (the booking ID) and sort column (the one jobs filter on).
BUCKETED_TABLES = {
    "tickets": ("order_item_id", "resolve_dt"),
    "bookings": ("item_id", "item_id"),
}
EXTRACT_TABLES = (
    "tickets",
    "bookings",
    "payment_history",
    "dispute_history",
    "amendments",
    "ticket_comments",
    "ticket_mail",
    "fx_rates",
    "team_history",
)
CASES = schema_of(
    db_type=TEXT,
    extract_name=TEXT,
    case_id=ID,
    case_date=DAY,
    amount=TOTAL,
    link=TEXT,
    supplier_id=TEXT,
    route=TEXT,
    owner=TEXT,
    check_code=TEXT,
)
# Each extract's source columns for the case ID, date, amount and link.
CASE_COLUMNS = {
    "audit": ("ticket_id", "resolve_date", "losses", "ticket_link"),
    "cancelled": ("ticket_id", "cancelled_at", "losses", "ticket_link"),
    "unlinked": ("item_id", "created_date", "amount_sell_usd", "order_link"),
}

Warehouse = Mapping[str, str]


def warehouse_extracts(
    spark: SparkSession,
    source: Source | None = None,
    out_dir: str | None = None,
    *,
    warehouses: Mapping[str, Warehouse] | None = None,
    period: Period = DEFAULT_PERIOD,
    contracts: Sequence[int] = COMPANY_PAID_CONTRACTS,
    rulebook: Rulebook = Rulebook(),
    company: Company = Company(),
) -> DataFrame:
    """Run the audit, cancellation and fraud watchlist extracts on each entity's tables and return all cases.

    `warehouses` maps each perimeter to process to its table names. If omitted, `source` is first written as one
    warehouse per perimeter, kept for the lifetime of the application. Each extract reads only its own warehouse, and
    the fraud watchlist runs only on the international one.

    The required tables of every warehouse are validated before any extract is written. A perimeter's extracts and
    `cases` then replace `<out_dir>/warehouse_extracts/<perimeter>` together, once all of them are complete.
    """
    if source is None and not warehouses:
        raise ValueError("name the warehouses, or a source to store as warehouses")
    if not warehouses:
        prefix = f"lossbook_{uuid.uuid4().hex[:12]}"
        store_warehouses(
            spark,
            source,
            scratch_path(spark, "warehouses"),
            prefix=prefix,
            company=company,
        )
        warehouses = {
            perimeter: warehouse_in(f"{prefix}_{perimeter}")
            for perimeter in company.perimeters
        }
    for tables in warehouses.values():
        require_tables(spark, tables, *EXTRACT_TABLES)
    path = f"{out_dir or scratch_path(spark, 'output')}/warehouse_extracts"

    def run_extracts(perimeter: str, tables: Warehouse) -> DataFrame:
        jobs = {
            "audit": partial(audit_extract, rulebook=rulebook),
            "cancelled": cancelled_extract,
        }
        if perimeter == company.foreign_perimeter:
            jobs["unlinked"] = partial(unlinked_bookings, contracts=contracts)
        with replacing(spark, f"{path}/{perimeter}") as folder:
            extracts = [
                job(spark, tables, folder, period=period, company=company)
                for job in jobs.values()
            ]
            cases = map(partial(_as_cases, perimeter), jobs, extracts)
            reduce(DataFrame.unionByName, cases).write.parquet(f"{folder}/cases")
        return spark.read.schema(CASES).parquet(f"{path}/{perimeter}/cases")

    # Run the extracts sequentially, since each one holds its query plans and broadcasts in driver memory.
    return reduce(
        DataFrame.unionByName, [run_extracts(*entry) for entry in warehouses.items()]
    )


def store_warehouses(
    spark: SparkSession,
    source: Source,
    out_dir: str,
    *,
    prefix: str,
    tables: Sequence[str] = EXTRACT_TABLES,
    buckets: int | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Write each perimeter's data to the catalog database `<prefix>_<perimeter>` and return the table names.

    A warehouse contains its perimeter's tickets, the child rows that reference them, and full copies of the other
    tables. Files are written to `out_dir`. `buckets` defaults to the number of shuffle partitions. Tables are never
    overwritten: if any target already exists, `InputRejected` is raised before anything is written.
    """
    inputs = {
        name: read_table(spark, source, name)
        for name in dict.fromkeys(["tickets", *tables])
    }
    targets = [
        (perimeter, name, f"{prefix}_{perimeter}.{name}")
        for perimeter in company.perimeters
        for name in inputs
    ]
    if existing := [
        catalog_name
        for *_, catalog_name in targets
        if spark.catalog.tableExists(catalog_name)
    ]:
        raise InputRejected(f"the catalog already has {', '.join(existing)}")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = hadoop_path(spark, out_dir)[1].toString()
    for database in (f"{prefix}_{perimeter}" for perimeter in company.perimeters):
        sql_args = {"name": database, "location": f"{folder}/{database}"}
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            sql_args,
        )

    def write_table(perimeter: str, name: str, catalog_name: str) -> None:
        tickets = inputs["tickets"].filter(F.col("db_type") == perimeter)
        df = tickets if name == "tickets" else inputs[name]
        writer = df.write
        if name in BUCKETED_TABLES:
            # Repartition to one task per bucket so that each bucket is written as a single file.
            bucket_key, sort_key = BUCKETED_TABLES[name]
            writer = (
                df.repartition(buckets, bucket_key)
                .write.bucketBy(buckets, bucket_key)
                .sortBy(sort_key)
            )
        elif name in ENTITY_KEY_BY_TABLE:
            df = df.join(tickets, "ticket_id", "left_semi")
            sort_key = ["ticket_id", ENTITY_KEY_BY_TABLE[name]]
            writer = (
                df.sortWithinPartitions(*sort_key).select(*inputs[name].columns).write
            )
        writer.format("parquet").saveAsTable(catalog_name)

    with small_generated_methods(spark):
        for target in targets:
            write_table(*target)
    return spark.createDataFrame(
        targets, "db_type string, table string, catalog_name string"
    )


def warehouse_in(database: str) -> dict[str, str]:
    """Map each standard table name to its qualified name in the catalog database."""
    return {name: f"{database}.{name}" for name in TABLES}


def _as_cases(perimeter: str, extract_name: str, extract: DataFrame) -> DataFrame:
    """Conform an extract to the shared `CASES` schema, filling missing columns with null."""
    exprs: dict[str, Column] = {name: F.col(name) for name in extract.columns}
    exprs |= dict(
        zip(
            ("case_id", "case_date", "amount", "link"),
            map(F.col, CASE_COLUMNS[extract_name]),
        )
    )
    exprs |= {"db_type": lit(perimeter), "extract_name": lit(extract_name)}
    return extract.select(
        *(
            exprs.get(col.name, lit(None)).cast(col.dataType).alias(col.name)
            for col in CASES
        )
    )
