"""Streaming jobs that update results incrementally as row versions, emails and review sheets arrive.

Each job processes the Parquet files that have landed in `<inbox>/<table>` since its last run on the same `out_dir`,
`files_per_batch` at a time, and then returns its stored result. With a `trigger` such as
`{"processingTime": "5 minutes"}` it keeps running until its query is stopped.

A run fails at startup if a file in its inbox is missing a column. None of that file is ingested, so it can be
replaced and the job rerun. Files that land during a run are validated only when the next one starts.

A version may arrive weeks late and must still be processed, so no job uses a watermark. Replaying a batch
after a crash is idempotent.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    floor,
    inline,
    lit,
    lower,
    make_dt_interval,
    max_by,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    substring,
    trunc,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from lossbook import sheets
from lossbook.config import Company, Thresholds
from lossbook.labels import contains_any
from lossbook.ledger import DISPUTE_KEYS, dispute_labels
from lossbook.payments import current_payments, with_usd_amounts
from lossbook.session import run_concurrently
from lossbook.skipping import IdSet
from lossbook.storage import (
    hadoop_path,
    names_in,
    list_partitions,
    scratch_path,
    scratch_scope,
)
from lossbook.tables import (
    DAY,
    DISPUTE_HISTORY,
    FLAG,
    ID,
    INT,
    MOMENT,
    MONEY,
    PAYMENT_HISTORY,
    REVIEW_FILES,
    SHEET_VERSIONS,
    TEXT,
    TICKET_MAIL,
    TOTAL,
    VERSION_ORDER,
    Source,
    read_table,
    require_columns,
    require_tables,
    schema_of,
)

__all__ = [
    "stream_current_payments",
    "stream_weekly_edit_counts",
    "stream_dispute_status",
    "stream_threshold_watch",
    "stream_refunds_without_mail",
    "stream_cohort_upsert",
    "stream_sheet_corrections",
]

AVAILABLE_NOW_TRIGGER = {"availableNow": True}
FILES_PER_BATCH = 1000
# Number of consecutive ids, or days, per partition of a stored table.
IDS_PER_RANGE, DAYS_PER_RANGE = 2**20, 91
# Partition numbers wrap around after this many ranges.
MAX_PARTITIONS = 4096

_TICKET_SHEET_KEY = ["ticket_id", *sheets.FILE_KEY]


def stream_current_payments(
    spark: SparkSession,
    out_dir: str,
    *,
    inbox: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    as_history: bool = False,
) -> DataFrame:
    """Maintain the latest version of each payment. A late version is processed, but never overwrites a newer one.

    With `as_history` the result has all columns of `payment_history` and can replace that table in the main audit.
    """
    folder = f"{out_dir}/current_payments"
    by_payment = col("payment_id") / IDS_PER_RANGE
    table = KeyedTable(
        spark, f"{folder}/payments", PAYMENT_HISTORY, ["payment_id"], by_payment
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        table.upsert(updates, batch_id)

    require_columns(spark, f"{inbox}/payment_history", PAYMENT_HISTORY)
    versions = spark.readStream.schema(PAYMENT_HISTORY).option(
        "maxFilesPerTrigger", files_per_batch
    )
    latest = (
        versions.parquet(f"{inbox}/payment_history")
        .groupBy("payment_id")
        .agg(
            max_by(struct(*PAYMENT_HISTORY.names), struct(*VERSION_ORDER)).alias("last")
        )
        .select("last.*")
    )
    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    writer.start(checkpointLocation=f"{folder}/progress").awaitTermination()
    drop_cols = (
        ()
        if as_history
        else ("version_created_at", "paid_currency_rate", "received_currency_rate")
    )
    payments = table.read()
    return payments.select(
        "payment_id", *payments.drop("payment_id", *drop_cols).columns
    )


def stream_weekly_edit_counts(
    spark: SparkSession,
    out_dir: str,
    *,
    inbox: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Count payment edits per author and week, with separate counts of flagged, deactivating and late-stored edits.

    Versions are deduplicated across batches and counted in the week of the edit, regardless of arrival time.
    """
    folder = f"{out_dir}/weekly_edit_counts"
    keys = ["week_start", "modified_by_id"]
    counts_schema = schema_of(
        week_start=DAY,
        modified_by_id=ID,
        edits=ID,
        flagged=ID,
        deactivated=ID,
        late=ID,
        last_edit_at=MOMENT,
    )
    seen_schema = StructType([*schema_of(row_version_id=ID), *counts_schema])
    seen = KeyedTable(
        spark,
        f"{folder}/seen",
        seen_schema,
        ["row_version_id"],
        col("row_version_id") / IDS_PER_RANGE,
    )
    weekly = KeyedTable(
        spark,
        f"{folder}/weeks",
        counts_schema,
        keys,
        unix_date("week_start") / DAYS_PER_RANGE,
    )

    def process_batch(edits: DataFrame, batch_id: int) -> None:
        unseen = edits.join(
            seen.read(batch_id, among=edits.select("row_version_id")),
            "row_version_id",
            "left_anti",
        )
        unseen = seen.upsert(unseen.distinct(), batch_id).drop("row_version_id")
        sums = [
            F.sum(name).alias(name)
            for name in ("edits", "flagged", "deactivated", "late")
        ]
        combined = unseen.unionByName(weekly.read(batch_id, among=unseen.select(*keys)))
        weekly.upsert(
            combined.groupBy(*keys).agg(
                *sums, F.max("last_edit_at").alias("last_edit_at")
            ),
            batch_id,
        )

    require_columns(spark, f"{inbox}/payment_history", PAYMENT_HISTORY)
    versions = spark.readStream.schema(PAYMENT_HISTORY).option(
        "maxFilesPerTrigger", files_per_batch
    )
    is_late = col("version_created_at") > col("modified_dt") + make_dt_interval(
        hours=lit(24)
    )
    edits = versions.parquet(f"{inbox}/payment_history").select(
        "row_version_id",
        trunc("modified_dt", "week").alias("week_start"),
        "modified_by_id",
        lit(1).alias("edits"),
        when(col("is_dispute"), 1).otherwise(0).alias("flagged"),
        when(~col("is_active"), 1).otherwise(0).alias("deactivated"),
        when(is_late, 1).otherwise(0).alias("late"),
        col("modified_dt").alias("last_edit_at"),
    )
    writer = edits.writeStream.foreachBatch(process_batch).trigger(**trigger)
    writer.start(checkpointLocation=f"{folder}/progress").awaitTermination()
    return weekly.read()


def stream_dispute_status(
    spark: SparkSession,
    out_dir: str,
    *,
    inbox: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Track each dispute's current status, days to its first verdict, and whether it was reopened afterwards.

    The state holds only a count and min/max aggregates, so the result is independent of arrival order.
    """
    folder = f"{out_dir}/dispute_status"
    version_schema = schema_of(
        modified_dt=MOMENT, row_version_id=ID, ticket_id=ID, status=TEXT, is_active=FLAG
    )
    timestamp_fields = dict.fromkeys(
        ("opened_at", "first_verdict_at", "last_pending_at"), MOMENT
    )
    state_schema = schema_of(
        generation=TEXT,
        dispute_id=ID,
        last=version_schema,
        versions=ID,
        **timestamp_fields,
    )
    seen_schema = StructType([*schema_of(row_version_id=ID), *state_schema])
    seen = KeyedTable(
        spark,
        f"{folder}/seen",
        seen_schema,
        ["row_version_id"],
        col("row_version_id") / IDS_PER_RANGE,
    )
    disputes = KeyedTable(
        spark,
        f"{folder}/disputes",
        state_schema,
        DISPUTE_KEYS,
        col("dispute_id") / IDS_PER_RANGE,
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        unseen = events.join(
            seen.read(batch_id, among=events.select("row_version_id")),
            "row_version_id",
            "left_anti",
        )
        unseen = seen.upsert(unseen.distinct(), batch_id).drop("row_version_id")
        merged = (
            unseen.unionByName(
                disputes.read(batch_id, among=unseen.select(*DISPUTE_KEYS))
            )
            .groupBy(*DISPUTE_KEYS)
            .agg(
                F.sum("versions").alias("versions"),
                *(
                    F.min(name).alias(name)
                    for name in ("opened_at", "first_verdict_at")
                ),
                *(F.max(name).alias(name) for name in ("last", "last_pending_at")),
            )
        )
        disputes.upsert(merged, batch_id)

    require_columns(spark, f"{inbox}/dispute_history", DISPUTE_HISTORY)
    versions = spark.readStream.schema(DISPUTE_HISTORY).option(
        "maxFilesPerTrigger", files_per_batch
    )
    versions = versions.parquet(f"{inbox}/dispute_history").withColumns(
        dispute_labels()
    )
    status = col("status")
    modified_at = col("modified_dt")
    events = versions.select(
        "row_version_id",
        *DISPUTE_KEYS,
        struct(*version_schema.names).alias("last"),
        lit(1).alias("versions"),
        modified_at.alias("opened_at"),
        when(status.isin("Refunded", "Not refunded"), modified_at).alias(
            "first_verdict_at"
        ),
        when(status == "Pending", modified_at).alias("last_pending_at"),
    )
    writer = events.writeStream.foreachBatch(process_batch).trigger(**trigger)
    writer.start(checkpointLocation=f"{folder}/progress").awaitTermination()
    return disputes.read().select(
        *DISPUTE_KEYS,
        "last.ticket_id",
        "last.status",
        "last.is_active",
        "versions",
        "opened_at",
        "first_verdict_at",
        datediff("first_verdict_at", "opened_at").alias("days_to_verdict"),
        (col("last_pending_at") > col("first_verdict_at"))
        .eqNullSafe(True)
        .alias("reopened"),
    )


def stream_threshold_watch(
    spark: SparkSession,
    source: Source,
    out_dir: str,
    *,
    inbox: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Track the tickets that exceed a review threshold, so that large errors are caught before the ticket closes.

    Totals are updated incrementally: a new payment version adds its contribution to a ticket and retracts that of
    the version it replaces. The ticket's other payments are never reread, however many it has.
    """
    folder = f"{out_dir}/threshold_watch"
    metrics = ("payments", "payout", "refund")
    share_schema = schema_of(ticket_id=ID, payments=ID, payout=TOTAL, refund=TOTAL)
    version_schema = schema_of(modified_dt=MOMENT, row_version_id=ID)
    payment_schema = schema_of(
        payment_id=ID, version=version_schema, share=share_schema, replaced=share_schema
    )
    ticket_schema = StructType(
        [*share_schema, *schema_of(losses=TOTAL, tier=INT, was_listed=FLAG)]
    )
    shares = KeyedTable(
        spark,
        f"{folder}/shares",
        payment_schema,
        ["payment_id"],
        col("payment_id") / IDS_PER_RANGE,
    )
    totals = KeyedTable(
        spark,
        f"{folder}/totals",
        ticket_schema,
        ["ticket_id"],
        col("ticket_id") / IDS_PER_RANGE,
    )
    watchlist = KeyedTable(
        spark,
        f"{folder}/listed",
        ticket_schema,
        ["ticket_id"],
        col("ticket_id") / IDS_PER_RANGE,
    )

    def process_batch(versions: DataFrame, batch_id: int) -> None:
        rates = read_table(spark, source, "fx_rates")
        incoming = with_usd_amounts(current_payments(versions), rates).select(
            "payment_id",
            struct(*VERSION_ORDER).alias("version"),
            struct(
                "ticket_id",
                col("counted").cast("long").alias("payments"),
                "payout",
                "refund",
            ).alias("share"),
        )
        existing = shares.read(batch_id, among=versions.select("payment_id"))
        existing = existing.select(
            "payment_id", col("version").alias("held"), col("share").alias("replaced")
        )
        is_newer = col("held").isNull() | (col("version") > col("held"))
        updates = shares.upsert(
            incoming.join(existing, "payment_id", "left").filter(is_newer), batch_id
        )

        reversals = updates.select(
            "replaced.ticket_id",
            *((-col(f"replaced.{name}")).alias(name) for name in metrics),
        )
        deltas = updates.select("share.*").unionByName(reversals)
        deltas = deltas.filter(col("ticket_id").isNotNull() & (col("payments") != 0))
        tickets = (
            totals.read(batch_id, among=deltas.select("ticket_id"))
            .unionByName(deltas, allowMissingColumns=True)
            .groupBy("ticket_id")
            .agg(
                *(F.sum(name).alias(name) for name in metrics),
                (count("tier") > 0).alias("was_listed"),
            )
            .withColumn("losses", col("payout") - col("refund"))
            .withColumn("tier", thresholds.tier())
        )
        tickets = totals.upsert(tickets, batch_id).filter(
            col("was_listed") | col("tier").isNotNull()
        )
        watchlist.upsert(tickets, batch_id, remove_if=col("tier").isNull())

    require_tables(spark, source, "fx_rates")
    require_columns(spark, f"{inbox}/payment_history", PAYMENT_HISTORY)
    versions = spark.readStream.schema(PAYMENT_HISTORY).option(
        "maxFilesPerTrigger", files_per_batch
    )
    writer = (
        versions.parquet(f"{inbox}/payment_history")
        .writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
    )
    writer.start(checkpointLocation=f"{folder}/progress").awaitTermination()
    return watchlist.read().drop("was_listed")


def stream_refunds_without_mail(
    spark: SparkSession,
    source: Source,
    out_dir: str,
    *,
    inbox: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    days: int = 7,
    company: Company = Company(),
) -> DataFrame:
    """Alert on full refunds of direct bookings that were not reported to finance, as the hotel would still be paid.

    A reconciliation email within `days` before or after the refund closes the alert, however late it arrives. Time is
    bucketed into slots of that length. An email covers all of its own slot, the end of the previous one and the start
    of the next, so two timestamps per ticket and slot summarize any number of emails and avoid a refund-to-email join.
    """
    folder = f"{out_dir}/refunds_without_mail"
    slot_key = ["ticket_id", "slot"]
    by_ticket = col("ticket_id") / IDS_PER_RANGE
    id_fields = dict.fromkeys(("row_version_id", "payment_id", "ticket_id"), ID)
    alert_schema = schema_of(
        **id_fields,
        modified_dt=MOMENT,
        received_sum=MONEY,
        received_currency=TEXT,
        slot=ID,
    )
    coverage_schema = schema_of(
        ticket_id=ID, slot=ID, covered_until=MOMENT, covered_from=MOMENT
    )
    alerts = KeyedTable(
        spark, f"{folder}/alerts", alert_schema, ["row_version_id"], by_ticket
    )
    coverage = KeyedTable(
        spark, f"{folder}/cover", coverage_schema, slot_key, by_ticket
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        slot_offset = col("step")
        sent_at = col("created_dt")
        tolerance = make_dt_interval(lit(days))
        spans = events.filter(sent_at.isNotNull()).withColumn(
            "step", explode(lit([-1, 0, 1]))
        )
        spans = spans.select(
            "ticket_id",
            (col("slot") + slot_offset).alias("slot"),
            when(slot_offset >= 0, sent_at + tolerance).alias("covered_until"),
            when(slot_offset < 0, sent_at - tolerance).alias("covered_from"),
        )
        spans = spans.unionByName(
            coverage.read(batch_id, among=spans.select(*slot_key))
        ).groupBy(*slot_key)
        spans = spans.agg(
            F.max("covered_until").alias("covered_until"),
            F.min("covered_from").alias("covered_from"),
        )
        updated_spans = coverage.upsert(spans, batch_id)

        # Read only the tickets and bookings referenced by this batch's refunds.
        is_full_refund = col("received_sum").isin(
            col("original_amount_sell"), col("amount_sell")
        )
        with scratch_scope():
            incoming = IdSet.of(events.filter(sent_at.isNull()).distinct(), "ticket_id")
            tickets = read_table(spark, source, "tickets").filter(
                incoming.covers("ticket_id")
            )
            with_item_ids = incoming.rows.join(
                tickets.select("ticket_id", "order_item_id"), "ticket_id"
            )
            refunds = IdSet.of(
                with_item_ids.withColumnRenamed("order_item_id", "item_id"), "item_id"
            )
            bookings = read_table(spark, source, "bookings").filter(
                refunds.covers("item_id")
            )
            direct_bookings = bookings.filter(
                contains_any("supplier_id", company.direct_suppliers)
            )
            new_alerts = (
                refunds.rows.join(direct_bookings, "item_id")
                .filter(is_full_refund)
                .select(*alert_schema.names)
            )

            candidates = new_alerts.unionByName(
                alerts.read(batch_id, among=updated_spans.select(*slot_key))
            ).distinct()
            current_spans = coverage.read(
                batch_id + 1, among=events.select("ticket_id")
            ).hint("rebalance")
            covered = (col("modified_dt") <= col("covered_until")) | (
                col("modified_dt") >= col("covered_from")
            )
            alerts.upsert(
                candidates.join(current_spans, slot_key, "left"),
                batch_id,
                remove_if=covered,
            )

    require_tables(spark, source, "tickets", "bookings")
    require_columns(spark, f"{inbox}/payment_history", PAYMENT_HISTORY)
    versions = spark.readStream.schema(PAYMENT_HISTORY).option(
        "maxFilesPerTrigger", files_per_batch
    )
    refunds = versions.parquet(f"{inbox}/payment_history").filter(
        col("is_active")
        & (col("compensation_type") == "Money received")
        & (col("payment_type") == "Refund")
    )
    require_columns(spark, f"{inbox}/ticket_mail", TICKET_MAIL)
    emails = spark.readStream.schema(TICKET_MAIL).option(
        "maxFilesPerTrigger", files_per_batch
    )
    emails = emails.parquet(f"{inbox}/ticket_mail").filter(
        contains_any("to_emails", company.reconciliation_mailboxes)
    )
    events = (
        refunds.unionByName(emails, allowMissingColumns=True)
        .dropna(subset="ticket_id")
        .withColumn(
            "slot",
            floor(unix_date(coalesce("modified_dt", "created_dt").cast("date")) / days),
        )
        .select(*alert_schema.names, "created_dt")
    )
    writer = events.writeStream.foreachBatch(process_batch).trigger(**trigger)
    writer.start(checkpointLocation=f"{folder}/progress").awaitTermination()
    return alerts.read().drop("slot")


def stream_cohort_upsert(
    spark: SparkSession,
    out_dir: str,
    *,
    inbox: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    company: Company = Company(),
) -> DataFrame:
    """Maintain the daily cohort as review sheets arrive, including how often each ticket was listed.

    These sheets have no version column, so file arrival order is used instead. A sheet may arrive in parts, and a
    redelivered row overwrites the previous one. A redelivered header replaces the entire sheet, deleting all rows that
    arrived earlier. Every change revalidates the whole sheet. If it is valid its tickets are listed; otherwise it is
    quarantined and its previous listings are retracted.
    """
    require_columns(spark, f"{inbox}/review_files", REVIEW_FILES)
    cells = spark.readStream.schema(REVIEW_FILES).option(
        "maxFilesPerTrigger", files_per_batch
    )
    arrival_order = struct("_metadata.file_modification_time", "_metadata.file_path")
    cells = cells.parquet(f"{inbox}/review_files").withColumn("version", arrival_order)

    is_new_header = (col("row_no") == 0) & (col("version") > col("first_version"))
    cutoff_version = F.max(when(is_new_header, col("version")))
    cohort = LiveCohort(
        spark,
        f"{out_dir}/cohort_upsert",
        cells.schema["version"].dataType.toNullable(),
        company,
    )
    return cohort.follow(cells, cutoff_version, trigger).drop(
        *sheets.ROW_KEY, "version"
    )


def stream_sheet_corrections(
    spark: SparkSession,
    out_dir: str,
    *,
    inbox: str | DataFrame,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    company: Company = Company(),
) -> DataFrame:
    """Maintain the daily cohort as corrected sheets arrive: a higher `version` replaces the entire sheet.

    Sheets land in `<inbox>/sheet_versions`, or `inbox` is any streaming DataFrame with the columns of `SHEET_VERSIONS`.
    Only a sheet's highest version applies, regardless of arrival order and even if it is rejected. A ticket that loses
    its top-ranked row falls back to the next, or leaves the cohort. `quarantined_sheets` lists current rejections.
    """
    if not isinstance(inbox, DataFrame):
        require_columns(spark, f"{inbox}/sheet_versions", SHEET_VERSIONS)
        reader = spark.readStream.schema(SHEET_VERSIONS).option(
            "maxFilesPerTrigger", files_per_batch
        )
        inbox = reader.parquet(f"{inbox}/sheet_versions")
    # Default a null version to 0 so that it sorts before versions numbered from 1.
    cells = (
        inbox.select(*SHEET_VERSIONS.names).to(SHEET_VERSIONS).fillna(0, ["version"])
    )
    cohort = LiveCohort(spark, f"{out_dir}/sheet_corrections", INT, company).follow(
        cells, F.max("version"), trigger
    )
    return cohort.drop("folder", "last_listed")


def quarantined_sheets(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return one row per validation problem for sheets whose highest version `stream_sheet_corrections` rejected."""
    rejected = LiveCohort(spark, f"{out_dir}/sheet_corrections", INT).rejected.read()
    return rejected.select(*sheets.FILE_KEY, "version", inline("problems"))


class LiveCohort:
    """Persistent cohort state, updated from a stream of daily sheets whose rows have a `version`.

    Stores each sheet's current rows, the ticket listings of each valid sheet, the `rejected` sheets, and the cohort
    itself. A batch reads and writes only its own sheets and the tickets that they list now or listed before.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        version: DataType,
        company: Company = Company(),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._company = company
        self._best_row = schema_of(
            state_date=DAY,
            log=TEXT,
            com=TEXT,
            db_type=TEXT,
            folder=TEXT,
            file_name=TEXT,
            version=version,
            row_no=INT,
        )
        row_schema = StructType(
            [*REVIEW_FILES, *schema_of(version=version, first_version=version)]
        )
        listing_schema = StructType(
            [
                *schema_of(ticket_id=ID),
                *self._best_row,
                *schema_of(times_listed=ID, last_listed=DAY),
            ]
        )
        problems_type = ArrayType(
            schema_of(column_name=TEXT, problem=TEXT, bad_rows=ID, file_rows=ID)
        )
        rejection_schema = schema_of(
            folder=TEXT, file_name=TEXT, version=version, problems=problems_type
        )
        # Sheet names start with a date, so hashing the first seven characters partitions them by month.
        by_month = F.hash(substring("file_name", 1, 7))
        by_ticket = col("ticket_id") / IDS_PER_RANGE
        self._rows = KeyedTable(
            spark, f"{folder}/sheets", row_schema, sheets.ROW_KEY, by_month
        )
        self._listings = KeyedTable(
            spark, f"{folder}/listings", listing_schema, _TICKET_SHEET_KEY, by_ticket
        )
        self._cohort = KeyedTable(
            spark, f"{folder}/cohort", listing_schema, ["ticket_id"], by_ticket
        )
        self.rejected = KeyedTable(
            spark, f"{folder}/rejected", rejection_schema, sheets.FILE_KEY, by_month
        )

    def follow(
        self, cells: DataFrame, cutoff_version: Column, trigger: Mapping
    ) -> DataFrame:
        """Run the stream and return the cohort. Rows older than `cutoff_version`, a per-sheet aggregate, are dropped."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self._store(batch, batch_id, cutoff_version)

        is_daily_sheet = (lower("folder") == sheets.DAILY) & ~col(
            "file_name"
        ).startswith(sheets.LOCK_FILE_PREFIX)
        writer = (
            cells.filter(is_daily_sheet)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        writer.start(checkpointLocation=f"{self._folder}/progress").awaitTermination()
        return self._cohort.read()

    def _store(self, batch: DataFrame, batch_id: int, cutoff_version: Column) -> None:
        incoming = self._stored(batch.withColumn("first_version", col("version")))
        existing = self._stored(
            self._rows.read(batch_id, among=incoming.select(*sheets.FILE_KEY))
        )
        merged = (
            incoming.unionByName(existing)
            .groupBy(*sheets.ROW_KEY)
            .agg(
                F.max(struct("version", "cells")).alias("newest"),
                F.min("first_version").alias("first_version"),
            )
            .select(*sheets.ROW_KEY, "newest.*", "first_version")
        )
        cutoffs = (
            merged.groupBy(*sheets.FILE_KEY)
            .agg(cutoff_version.alias("replaced_at"))
            .hint("rebalance")
        )
        merged = self._stored(merged.join(cutoffs, sheets.FILE_KEY))
        is_replaced = (col("version") < col("replaced_at")).eqNullSafe(True)

        current = merged.filter(~is_replaced).withColumn(
            "sheet_kind", lit(sheets.DAILY)
        )
        parsed, problems = sheets.validate_sheets(
            current, self._company, f"{self._folder}/quarantine/{batch_id}"
        )
        accepted = parsed.join(problems, sheets.FILE_KEY, "left_anti").filter(
            ~sheets.is_recheck()
        )
        run_concurrently(
            self._spark,
            lambda: self._rows.upsert(merged, batch_id, remove_if=is_replaced),
            lambda: self._reject(current, problems, batch_id),
            lambda: self._relist(
                accepted, sheets.parse_rows(existing, self._company), batch_id
            ),
        )

    def _reject(self, df: DataFrame, problems: DataFrame, batch_id: int) -> None:
        """Record the sheets that have problems, and release the others."""
        problem = struct(*problems.drop(*sheets.FILE_KEY).columns)
        failed = problems.groupBy(*sheets.FILE_KEY).agg(
            sort_array(collect_list(problem)).alias("problems")
        )
        results = (
            df.groupBy(*sheets.FILE_KEY)
            .agg(F.max("version").alias("version"))
            .join(failed, sheets.FILE_KEY, "left")
        )
        self.rejected.upsert(results, batch_id, remove_if=col("problems").isNull())

    def _relist(self, accepted: DataFrame, earlier: DataFrame, batch_id: int) -> None:
        """Replace the sheets' `earlier` listings with `accepted`, and recompute the affected tickets' cohort rows."""
        is_unlisted = col("times_listed").isNull()
        accepted = accepted.withColumns(
            {"times_listed": lit(1), "last_listed": col("state_date")}
        )
        earlier = earlier.select(*_TICKET_SHEET_KEY).dropna().distinct()
        listings = self._merged(accepted, _TICKET_SHEET_KEY).join(
            earlier, _TICKET_SHEET_KEY, "full"
        )
        tickets = (
            self._listings.upsert(listings, batch_id, remove_if=is_unlisted)
            .select("ticket_id")
            .distinct()
        )
        current = self._merged(
            self._listings.read(batch_id + 1, among=tickets), ["ticket_id"]
        )
        self._cohort.upsert(
            tickets.join(current, "ticket_id", "left"), batch_id, remove_if=is_unlisted
        )

    def _merged(self, df: DataFrame, keys: list[str]) -> DataFrame:
        value_cols = [name for name in self._best_row.names if name not in keys]
        totals = df.groupBy(*keys).agg(
            min_by(struct(*value_cols), struct(*sheets.ticket_dedup_order())).alias(
                "best"
            ),
            F.sum("times_listed").alias("times_listed"),
            F.max("last_listed").alias("last_listed"),
        )
        return totals.select(*keys, "best.*", "times_listed", "last_listed")

    def _stored(self, df: DataFrame) -> DataFrame:
        path = scratch_path(self._spark, "sheets")
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


class KeyedTable:
    """A merge-on-read upsert table on plain Parquet: one row per key, partitioned by the floor of `key_range`.

    Each batch writes only its changes, to its own folder. Partial writes are never read, and a replayed batch
    sees the table as it was before its first attempt. Lookups are pruned to the partitions of their keys, and
    changed partitions are compacted every `snapshot_every` batches. Change folders older than the latest
    snapshot are no longer read and may be expired by a storage lifecycle policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        key_range: Column,
        snapshot_every: int = 16,
    ) -> None:
        self._spark = spark
        self._path = path
        self._names = schema.names
        self._stored = StructType(
            [*schema, *schema_of(_batch=ID, _removed=FLAG, _partition=ID)]
        )
        self._keys = keys
        self._partition = pmod(zeroifnull(floor(key_range)), lit(MAX_PARTITIONS))
        self._snapshot_every = snapshot_every

    def upsert(
        self, df: DataFrame, batch_id: int, remove_if: Column | bool = False
    ) -> DataFrame:
        """Upsert a batch's rows, at most one per key, and return them. Keys matching `remove_if` are deleted."""
        is_removed = lit(remove_if).eqNullSafe(True)
        metadata_cols = {
            "_batch": lit(batch_id),
            "_removed": is_removed,
            "_partition": self._partition,
        }
        self._write(
            df.withColumns(metadata_cols).to(self._stored), f"changes/{batch_id}"
        )
        if (batch_id + 1) % self._snapshot_every == 0:
            last_snapshot_id = max(self._batches("snapshots", batch_id + 1), default=-1)
            if changed_partitions := {
                name
                for paths in self._changes(last_snapshot_id, batch_id + 1)
                for name in paths
            }:
                df = self._latest(
                    self._load(self._folders(batch_id + 1, changed_partitions))
                )
                # Retain tombstones for one snapshot, so that an emptied partition still masks its older rows.
                self._write(
                    df.filter(~col("_removed") | (col("_batch") > last_snapshot_id)),
                    f"snapshots/{batch_id}",
                )
        return self._load(
            list_partitions(self._spark, f"{self._path}/changes/{batch_id}").values()
        ).select(*self._names)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the state prior to batch `before`. `among` filters by a semi join on its columns."""
        folders = self._folders(before)
        if folders and among is not None:
            partitions = {
                str(row[0])
                for row in among.select(self._partition).distinct().collect()
            }
            # Compare the keys as structs to make the join null-safe.
            lookup_keys = among.distinct().select(struct(*among.columns).alias("_key"))
            df = self._load(self._folders(before, partitions))
            df = df.join(
                lookup_keys, struct(*among.columns) == col("_key"), "left_semi"
            )
        else:
            df = self._load(folders)
        return self._latest(df).filter(~col("_removed")).select(*self._names)

    def _latest(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self._keys).orderBy(desc("_batch"))
        return (
            df.withColumn("_age", row_number().over(window))
            .filter(col("_age") == 1)
            .drop("_age")
        )

    def _folders(
        self, before: int | None, partitions: set[str] | None = None
    ) -> list[str]:
        """Return the folders of each partition's latest snapshot and subsequent changes."""
        snapshot_ids = self._batches("snapshots", before)
        snapshot_paths = {}
        for batch_id in reversed(snapshot_ids):
            if partitions is None or not partitions <= snapshot_paths.keys():
                snapshot_paths = (
                    list_partitions(self._spark, f"{self._path}/snapshots/{batch_id}")
                    | snapshot_paths
                )
        path_maps = [
            snapshot_paths,
            *self._changes(max(snapshot_ids, default=-1), before),
        ]
        return [
            folder
            for paths in path_maps
            for name, folder in paths.items()
            if partitions is None or name in partitions
        ]

    def _changes(self, after: int, before: int | None) -> list[dict[str, str]]:
        batch_ids = self._batches("changes", before, after)
        return [
            list_partitions(self._spark, f"{self._path}/changes/{batch_id}")
            for batch_id in batch_ids
        ]

    def _batches(self, kind: str, before: int | None, after: int = -1) -> list[int]:
        """Return the ids of committed batches strictly between `after` and `before`."""
        ids = sorted(
            int(name)
            for name in names_in(self._spark, f"{self._path}/{kind}")
            if name.isdigit()
        )
        ids = [
            batch_id
            for batch_id in ids
            if after < batch_id and (before is None or batch_id < before)
        ]
        return [
            batch_id
            for batch_id in ids
            if "_SUCCESS" in names_in(self._spark, f"{self._path}/{kind}/{batch_id}")
        ]

    def _write(self, df: DataFrame, folder: str) -> None:
        writer = (
            df.withColumn("range", col("_partition"))
            .hint("rebalance", "range")
            .write.partitionBy("range")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{self._path}/{folder}"
        )
        fs, success_marker = hadoop_path(self._spark, f"{self._path}/{folder}/_SUCCESS")
        fs.createNewFile(success_marker)

    def _load(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self._stored).limit(0)
        return self._spark.read.schema(self._stored).parquet(*folders)
