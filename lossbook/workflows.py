"""Review process monitoring: the backlog, and the impact of switching from weekly to daily extracts."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_add,
    datediff,
    lit,
    min_by,
    struct,
    when,
)

from lossbook import audit, ledger, sheets
from lossbook.config import (
    AUDITED_CATEGORIES,
    DEFAULT_PERIOD,
    Company,
    Period,
    Thresholds,
)
from lossbook.labels import ticket_link
from lossbook.publishing import publish, replacing
from lossbook.rulebook import Rulebook
from lossbook.session import run_concurrently
from lossbook.storage import scratch_path
from lossbook.tables import Source, read_table

__all__ = ["review_backlog", "workflow_switch_coverage"]

BACKLOG_COLUMNS = [
    "ticket_id",
    "db_type",
    "review_status",
    "tier",
    "losses",
    "check_code",
    "log",
    "com",
    "days_waiting",
    "backlog_position",
]
# A weekly extract is delivered on the Monday after the week it covers.
HAND_OUT_DELAY_DAYS = 7


def review_backlog(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    as_of: date | None = None,
    thresholds: Thresholds = Thresholds(),
    sheets_dir: str | None = None,
    rulebook: Rulebook = Rulebook(),
    company: Company = Company(),
) -> DataFrame:
    """Reconcile the review queue with the returned daily sheets and assign each ticket a review status.

    A ticket marked in a valid sheet is 'reviewed', or 'unqueued' if it is not in the queue. Other queued tickets are
    pending: 'rejected_sheet' if their sheet must be fixed first, 'unmarked' if a valid sheet lists them, and otherwise
    'not_returned'. `days_waiting` runs from the ticket's resolution to `as_of`, which defaults to the period's end.

    Writes three datasets to `<out_dir>/review_backlog`: `tickets` (all tickets), `waiting` (each perimeter's pending
    tickets in review order, with links) and `quarantine` (rejected sheets with their validation errors).
    """
    path = f"{out_dir or scratch_path(spark, 'output')}/review_backlog"
    cells = sheets.read_sheets(spark, source, sheets_dir).filter(
        col("sheet_kind") == sheets.DAILY
    )
    is_queued = col("tier").isNotNull()
    is_marked = sheets.is_marked()
    status = (
        when(~is_queued, "unqueued")
        .when(is_marked, "reviewed")
        .when(col("in_rejected_sheet"), "rejected_sheet")
        .when(col("listed_under").isNotNull(), "unmarked")
        .otherwise("not_returned")
    )
    with replacing(spark, path) as folder:
        queued, returned = run_concurrently(
            spark,
            lambda: audit.build_review_queue(
                spark, source, period, thresholds, rulebook, company
            ),
            lambda: _returned_tickets(cells, company, f"{folder}/quarantine"),
        )
        classified = (
            queued.join(returned, "ticket_id", "full")
            .filter(is_queued | is_marked)
            .withColumns(
                {
                    "review_status": status,
                    "db_type": coalesce("db_type", "listed_under"),
                }
            )
        )
        scratch_dir = scratch_path(spark, "backlog")
        classified.write.parquet(scratch_dir)
        classified = spark.read.schema(classified.schema).parquet(scratch_dir)

        age = datediff(lit(as_of or period.end), "resolve_date")
        pending = audit.with_queue_position(
            classified.filter(~is_marked), "backlog_position"
        ).withColumn("days_waiting", age)
        tickets = pending.unionByName(
            classified.filter(is_marked), allowMissingColumns=True
        ).select(*BACKLOG_COLUMNS)
        tickets = publish(tickets, f"{folder}/tickets")

        order_cols = ["db_type", "backlog_position"]
        backlog = tickets.dropna(subset="backlog_position").withColumn(
            "ticket_link", ticket_link(company)
        )
        writer = (
            backlog.repartitionByRange(*order_cols)
            .sortWithinPartitions(*order_cols)
            .write.partitionBy("db_type")
        )
        writer.parquet(f"{folder}/waiting")
    return spark.read.schema(tickets.schema).parquet(f"{path}/tickets")


def workflow_switch_coverage(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    as_of: date | None = None,
    thresholds: Thresholds = Thresholds(),
    rulebook: Rulebook = Rulebook(),
    company: Company = Company(),
) -> DataFrame:
    """Compare ticket coverage and delivery dates between the weekly extracts and the daily audit.

    A ticket in the new-loss, zero-loss or closed extract is 'kept' if the audit queues it, 'below_threshold' if the
    audit only lists it, and otherwise 'dropped', with the first audit filter it fails as `drop_reason`.
    Any other audited ticket is 'added' or 'listed_only'. `old_date` is the latest date on which a weekly extract would
    deliver the ticket for review, and `new_date` is the date on which the audit does.
    """
    in_weekly = col("old_date").isNotNull()
    is_queued = col("tier").isNotNull()
    in_audit = col("in_audit")
    job_args = (spark, source, period, as_of or period.end, company)

    def build_weekly_extract(job: Callable[..., DataFrame], week_col: str) -> DataFrame:
        return job(*job_args).select(
            "ticket_id", date_add(week_col, HAND_OUT_DELAY_DAYS).alias("old_date")
        )

    def build_daily_extract() -> DataFrame:
        audited = audit.with_verdict(
            audit.build_ticket_markers(spark, source, period, company),
            rulebook,
            company,
        )
        review_cols = {
            "new_date": audit.run_date("resolve_date"),
            "tier": audit.review_tier(thresholds),
        }
        return audited.withColumns(review_cols).select("ticket_id", *review_cols)

    extracts = {
        "in_main": partial(build_weekly_extract, ledger.first_loss_weeks, "week_start"),
        "in_zero": partial(build_weekly_extract, ledger.zero_loss_weeks, "week_start"),
        "in_closed": partial(
            build_weekly_extract, ledger.weeks_before_closing, "closed_week"
        ),
        "in_audit": build_daily_extract,
    }

    def materialize_extract(name: str) -> DataFrame:
        df = extracts[name]().withColumn("extract", lit(name))
        scratch_dir = scratch_path(spark, "listed")
        df.write.parquet(scratch_dir)
        return spark.read.schema(df.schema).parquet(scratch_dir)

    extract_dfs = run_concurrently(
        spark, *(partial(materialize_extract, name) for name in extracts)
    )
    coverage = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), extract_dfs)
        .groupBy("ticket_id")
        .agg(
            *(bool_or(col("extract") == name).alias(name) for name in extracts),
            *(F.max(name).alias(name) for name in ("old_date", "new_date", "tier")),
        )
    )
    outcome = (
        when(is_queued, when(in_weekly, "kept").otherwise("added"))
        .when(in_audit, when(in_weekly, "below_threshold").otherwise("listed_only"))
        .otherwise("dropped")
    )
    reasons = _drop_reasons(
        spark, source, coverage.filter(~in_audit).select("ticket_id"), period
    )
    report = coverage.join(reasons, "ticket_id", "left").select(
        "ticket_id",
        *extracts,
        "old_date",
        "new_date",
        datediff("old_date", "new_date").alias("days_sooner"),
        "tier",
        outcome.alias("outcome"),
        "drop_reason",
    )
    return publish(
        report, f"{out_dir or scratch_path(spark, 'output')}/workflow_switch_coverage"
    )


def _returned_tickets(
    cells: DataFrame, company: Company, quarantine_dir: str
) -> DataFrame:
    """Deduplicate sheet rows by ticket, excluding rechecks.

    Each ticket gets an `in_rejected_sheet` flag and the marks from its top-ranked row in a valid sheet, if any.
    """
    sheet_rows, validation_errors = sheets.validate_sheets(
        cells, company, quarantine_dir
    )
    rejected_files = validation_errors.select(
        *sheets.FILE_KEY, lit(True).alias("rejected")
    ).distinct()
    valid_row_order = when(
        col("rejected").isNull(), struct(*sheets.ticket_dedup_order())
    )
    return (
        sheet_rows.filter(col("ticket_id").isNotNull() & ~sheets.is_recheck())
        .join(rejected_files.hint("rebalance"), sheets.FILE_KEY, "left")
        .groupBy("ticket_id")
        .agg(
            bool_or("rejected").alias("in_rejected_sheet"),
            min_by(
                struct("log", "com", col("db_type").alias("listed_under")),
                valid_row_order,
            ).alias("best"),
        )
        .select("ticket_id", "in_rejected_sheet", "best.*")
    )


def _drop_reasons(
    spark: SparkSession, source: Source, dropped: DataFrame, period: Period
) -> DataFrame:
    """Return the first failing audit filter for each ticket excluded from the period's audit."""
    booking_ids = read_table(spark, source, "bookings").select("item_id")
    reason = (
        when(~col("product").eqNullSafe("Hotel"), "product")
        .when(~col("category").isin(*AUDITED_CATEGORIES).eqNullSafe(True), "category")
        .when(col("resolve_dt").isNull(), "open")
        .when(~period.holds("resolve_dt"), "period")
        .when(col("item_id").isNull(), "no_booking")
        .otherwise("no_money")
    )
    return (
        read_table(spark, source, "tickets")
        .join(dropped, "ticket_id", "left_semi")
        .join(booking_ids, col("order_item_id") == col("item_id"), "left")
        .select("ticket_id", reason.alias("drop_reason"))
    )
