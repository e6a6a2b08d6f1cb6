"""Audit resolved tickets against the rulebook and prioritize them for manual review.

Publishing jobs come first, followed by reports on individual steps, then the underlying transformations. Rules
compare unrounded amounts in the base currency, converted at the exchange rate on the order date.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    explode_outer,
    lit,
    min_by,
    next_day,
    row_number,
    sequence,
    sha2,
    trunc,
    unhex,
    weekday,
    when,
    zeroifnull,
)

from lossbook import handouts, sheets
from lossbook.config import (
    DEFAULT_PERIOD,
    EXTERNAL_SOURCES,
    Company,
    Period,
    Thresholds,
    Tolerances,
)
from lossbook.labels import (
    audit_labels,
    contains_any,
    label_bookings,
    ticket_link,
    with_owner,
)
from lossbook.money import UNROUNDED_TYPE, compare_products, with_exchange_rate
from lossbook.payments import (
    current_payments,
    latest_amendments,
    resolved_tickets,
    with_usd_amounts,
)
from lossbook.publishing import publish, publish_partitions, recover
from lossbook.rulebook import PROPOSED_RULEBOOK, Rulebook
from lossbook.scans import SLICE, scan, slice_hot_keys
from lossbook.session import run_concurrently, small_generated_methods
from lossbook.skipping import IdSet, get_full_histories
from lossbook.storage import names_in, scratch_path
from lossbook.tables import TOTAL, Source, read_table

__all__ = [
    "audit_extract",
    "audit_explain",
    "review_queue",
    "daily_review_sheets",
    "reissue_review_sheets",
    "audit_due_runs",
    "audit_daily_runs",
    "supplier_rule_verdicts",
    "direct_rule_verdicts",
    "rule_change_impact",
    "monthly_alert_summary",
    "ticket_fault",
    "recent_distinct_comments",
    "ticket_evidence",
    "transit_payments",
    "ticket_amounts",
    "payment_markers",
    "refund_markers",
]

EXTRACT_COLUMNS = [
    "resolve_date",
    "ticket_id",
    "order_id",
    "payout",
    "refund",
    "losses",
    "brand",
    "supplier_id",
    "business_unit",
    "category",
    "ticket_type",
    "subtype",
    "source",
    "cause",
    "cause_comment",
    "owner",
    "team_name",
    "has_dispute",
    "partner_region",
    "perimeter",
    "route",
    "external_id",
    "ticket_link",
    "check_code",
    "segment",
    "db_type",
]
REVIEW_ORDER = ["tier", "urgency", "ticket_id"]
MAX_RECENT_COMMENTS = 3
# Mismatch report outcomes that attribute fault to the supplier.
NO_MISMATCH_PHRASES = ("No mismatch on our side", "No API mismatch on our side")

_SHEET_SUFFIX = "audit.csv"
_FRIDAY = 4
_ONE_DAY = timedelta(days=1)


def audit_extract(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    perimeter: str | None = None,
    rulebook: Rulebook = Rulebook(),
    company: Company = Company(),
) -> DataFrame:
    """Publish the main audit: tickets resolved in the period, with USD losses and at most one alert each.

    Writes one extract per perimeter, sorted by losses descending. A rerun overwrites that period's partitions for
    the selected perimeters. The rulebook defines the rules, the tolerances and the `skip_cross` flag.
    """
    extract = _build_audit_extract(spark, source, period, rulebook, company, perimeter)
    path = f"{out_dir or scratch_path(spark, 'output')}/audit_extract/period={period.label}"
    sorted_extract = _materialize_and_sort(
        extract, "db_type", desc("losses"), "ticket_id"
    )
    publish_partitions(
        sorted_extract, path, db_type=lambda name: perimeter in (None, name)
    )
    published = (
        spark.read.schema(extract.schema)
        .parquet(path)
        .fillna("", ["db_type"])
        .select(*EXTRACT_COLUMNS)
    )
    return (
        published
        if perimeter is None
        else published.filter(col("db_type") == perimeter)
    )


def audit_explain(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    rulebook: Rulebook = Rulebook(),
    company: Company = Company(),
) -> DataFrame:
    """Publish every audited ticket's verdict for rule maintainers, including verdicts that raise no alert."""
    verdicts = with_verdict(
        build_ticket_markers(spark, source, period, company), rulebook, company
    )
    # An open ticket has no final decision yet, so its status takes precedence over all rules.
    is_open = col("status").isin("Closed", "Terminated").eqNullSafe(False)
    report = verdicts.select(
        "ticket_id",
        "segment",
        "status",
        "losses",
        when(is_open, "not closed").otherwise(col("code")).alias("verdict"),
        (col("check_code").isNotNull() & ~is_open).alias("is_alert"),
    )
    path = f"{out_dir or scratch_path(spark, 'output')}/audit_explain/period={period.label}"
    return publish(_materialize_and_sort(report, desc("losses"), "ticket_id"), path)


def review_queue(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    perimeter: str | None = None,
    thresholds: Thresholds = Thresholds(),
    rulebook: Rulebook = Rulebook(),
    company: Company = Company(),
) -> DataFrame:
    """Publish the manual review queue: tickets that breach a threshold first, then other tickets with an alert.

    Each perimeter's published queue also includes the ticket's date and link, the alert description, and empty
    `log` and `com` columns for reviewer annotations.
    """
    queued_tickets = build_review_queue(
        spark, source, period, thresholds, rulebook, company, perimeter
    )
    result_columns = [
        "db_type",
        "queue_position",
        "tier",
        "ticket_id",
        "losses",
        "check_code",
    ]
    queue = with_queue_position(queued_tickets, "queue_position").select(
        *result_columns,
        "resolve_date",
        ticket_link(company).alias("ticket_link"),
        rulebook.rules.meaning("check_code").alias("alert"),
        lit("").alias("log"),
        lit("").alias("com"),
    )

    path = (
        f"{out_dir or scratch_path(spark, 'output')}/review_queue/period={period.label}"
    )
    sort_keys = ["db_type", "queue_position"]
    sorted_queue = queue.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    publish_partitions(
        sorted_queue, path, db_type=lambda name: perimeter in (None, name)
    )
    published = (
        spark.read.schema(queue.schema)
        .parquet(path)
        .fillna("", ["db_type"])
        .select(*result_columns)
    )
    return (
        published
        if perimeter is None
        else published.filter(col("db_type") == perimeter)
    ).orderBy(*sort_keys)


def daily_review_sheets(
    spark: SparkSession,
    source: Source,
    *,
    sheets_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    thresholds: Thresholds = Thresholds(),
    rulebook: Rulebook = Rulebook(),
    company: Company = Company(),
) -> DataFrame:
    """Export the audit as one editable sheet per working day, in review order, and read the sheets back.

    Sheets are written to `<sheets_dir>/daily`, where `validate_extracts` and `build_cohort` read them with or without
    annotations. Existing sheets keep their other rows and all annotations, as in a strict `reissue_review_sheets`.
    """
    sheets_dir = sheets_dir or scratch_path(spark, "sheets")
    settings = {
        "period": period,
        "thresholds": thresholds,
        "rulebook": rulebook,
        "company": company,
    }
    reissue_review_sheets(spark, source, sheets_dir=sheets_dir, strict=True, **settings)
    return read_daily_sheets(spark, sheets_dir, company)


def reissue_review_sheets(
    spark: SparkSession,
    source: Source,
    *,
    sheets_dir: str,
    period: Period = DEFAULT_PERIOD,
    thresholds: Thresholds = Thresholds(),
    strict: bool = False,
    rulebook: Rulebook = Rulebook(),
    company: Company = Company(),
) -> DataFrame:
    """Upsert a period's audit results into manually edited review sheets and report each sheet's status.

    Annotations stay with their ticket and all other rows are preserved, even in a sheet that the period only
    partially covers. Each sheet in the period is then sorted into review order again.

    An unreadable sheet is never overwritten. It is reported with its `problem`, and the remaining sheets are still
    exported. With `strict`, the job then raises; on the command line it exits with status 1.
    """
    first_day, last_day = _run_date_range(run_date("resolve_date"))
    extract = _build_audit_extract(
        spark, source, period, rulebook, company
    ).withColumns(
        {
            "tier": review_tier(thresholds),
            "file_name": concat_ws("_", first_day, last_day, lit(_SHEET_SUFFIX)),
        }
    )
    sort_keys = [asc_nulls_last("tier"), asc_nulls_last(_urgency_sort_key())]
    report = handouts.hand_out(
        extract, f"{sheets_dir}/{sheets.DAILY}", _sheet_names(period), sort_keys
    )
    if strict:
        handouts.require_all_sheets_exported(report)
    return report


def read_daily_sheets(
    spark: SparkSession, sheets_dir: str, company: Company = Company()
) -> DataFrame:
    """Read the current contents of the daily sheets, including reviewer annotations."""
    extra_columns = ["tier", "losses", "check_code", "cause_comment"]
    return sheets.read_handout_rows(
        spark, sheets_dir, [sheets.DAILY], company, extra_columns
    ).select(
        "file_name",
        "row_no",
        "ticket_id",
        "state_date",
        "ticket_link",
        "db_type",
        col("tier").try_cast("int"),
        col("losses").try_cast(TOTAL),
        "check_code",
        "cause_comment",
        "log",
        "com",
    )


def audit_due_runs(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    today: date,
    redo_from: date | None = None,
    first_day: date = DEFAULT_PERIOD.start,
    thresholds: Thresholds = Thresholds(),
    rulebook: Rulebook = Rulebook(),
    company: Company = Company(),
) -> DataFrame:
    """Process the audit runs due by `today`, then summarize all runs to date. Schedule this job each morning.

    A run is due each working day and covers the days since the previous run. Processing resumes after the last
    logged run, or at the `redo_from` run if that is earlier. Runs are logged only after their tickets are written,
    so an interrupted run is retried on the next invocation.
    """
    audit_dir = f"{out_dir or scratch_path(spark, 'output')}/daily_audit"
    recover(spark, f"{audit_dir}/tickets")
    start = first_day
    if "runs" in names_in(spark, audit_dir):
        start = (
            spark.read.schema("run_date date")
            .parquet(f"{audit_dir}/runs")
            .agg(F.max("run_date"))
            .first()[0]
            or start
        )
    if redo_from is not None:
        start = max(min(start, _latest_working_day(redo_from - _ONE_DAY)), first_day)
    end = _latest_working_day(today) - _ONE_DAY

    if start <= end:
        period = Period(start, end)
        extract = _build_audit_extract(spark, source, period, rulebook, company)
        sorted_extract = _materialize_and_sort(
            extract, "resolve_date", desc("losses"), "ticket_id"
        )
        publish_partitions(
            sorted_extract,
            f"{audit_dir}/tickets",
            resolve_date=lambda day: date.fromisoformat(day) in period,
        )
        processed_days = spark.range(1).select(
            explode(sequence(lit(start), lit(end))).alias("day")
        )
        processed_days.select(run_date("day").alias("run_date")).distinct().write.mode(
            "append"
        ).parquet(f"{audit_dir}/runs")

    read_schema = (
        "resolve_date date, db_type string, losses decimal(30,2), check_code string"
    )
    if "tickets" in names_in(spark, audit_dir):
        published = spark.read.schema(read_schema).parquet(f"{audit_dir}/tickets")
    else:
        published = spark.createDataFrame([], read_schema)
    due_date = run_date("resolve_date")
    period_start, period_end = _run_date_range(due_date)
    return published.groupBy(
        due_date.alias("run_date"),
        "db_type",
        period_start.alias("period_start"),
        period_end.alias("period_end"),
    ).agg(
        count("*").alias("tickets"),
        count("check_code").alias("alerts"),
        count(review_tier(thresholds)).alias("to_review"),
        F.sum("losses").cast(TOTAL).alias("losses"),
    )


def audit_daily_runs(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    stops: Sequence[date] = (date(2025, 12, 31), date(2027, 1, 1)),
    first_day: date = DEFAULT_PERIOD.start,
    rulebook: Rulebook = Rulebook(),
    company: Company = Company(),
) -> DataFrame:
    """Backfill the daily audit in batches ending on the given dates, then summarize all runs.

    Each batch resumes from persisted state only and starts by reprocessing the previous batch's last run.
    """
    if not stops:
        raise ValueError("a backfill needs at least one day to stop on")
    out_dir = out_dir or scratch_path(spark, "output")
    stops = sorted(stops)
    settings = {"first_day": first_day, "rulebook": rulebook, "company": company}
    for today, last_run in zip(stops, [None, *map(_latest_working_day, stops)]):
        report = audit_due_runs(
            spark, source, out_dir, today=today, redo_from=last_run, **settings
        )
    return report


def supplier_rule_verdicts(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    rulebook: Rulebook = Rulebook(),
    company: Company = Company(),
) -> DataFrame:
    """Return the first matching rule for each audited ticket on a third-party supplier booking."""
    verdicts = with_verdict(
        build_ticket_markers(spark, source, period, company, segment="TPP"),
        rulebook,
        company,
    )
    return verdicts.select(
        "ticket_id", "code", col("check_code").isNull().alias("silent")
    )


def direct_rule_verdicts(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    rulebook: Rulebook = Rulebook(),
    company: Company = Company(),
) -> DataFrame:
    """Return the first matching rule for each audited ticket on a direct hotel booking."""
    verdicts = with_verdict(
        build_ticket_markers(spark, source, period, company, segment="DIRECT"),
        rulebook,
        company,
    )
    return verdicts.select(
        "ticket_id", "code", col("check_code").isNull().alias("silent")
    )


def rule_change_impact(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    rulebook: Rulebook = Rulebook(),
    proposed: Rulebook = PROPOSED_RULEBOOK,
    company: Company = Company(),
) -> DataFrame:
    """Preview a rule change by aggregating ticket counts and losses by current and proposed verdict."""
    current_verdicts = with_verdict(
        build_ticket_markers(spark, source, period, company), rulebook, company
    )
    return (
        with_verdict(
            current_verdicts.withColumnRenamed("code", "old_code"), proposed, company
        )
        .groupBy("old_code", col("code").alias("new_code"))
        .agg(count("*").alias("tickets"), F.sum("losses").cast(TOTAL).alias("losses"))
    )


def monthly_alert_summary(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    thresholds: Thresholds = Thresholds(),
    rulebook: Rulebook = Rulebook(),
    company: Company = Company(),
) -> DataFrame:
    """Summarize each alert by month: its description, count, losses and tickets queued only because of it."""
    return (
        with_verdict(
            build_ticket_markers(spark, source, period, company), rulebook, company
        )
        .dropna(subset="check_code")
        .groupBy(trunc("resolve_date", "month").alias("report_month"), "check_code")
        .agg(
            count("*").alias("tickets"),
            count_if(~thresholds.beyond()).alias("added_to_review"),
            F.sum("losses").cast(TOTAL).alias("losses"),
        )
        .withColumn("meaning", rulebook.rules.meaning("check_code"))
    )


def ticket_fault(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute fault for each ticket, accounting for bug and mismatch reports on the same booking."""
    tickets = read_table(spark, source, "tickets")
    reports = _filter_active_reports(tickets).withColumn(
        "noted", lit(None).cast("boolean")
    )
    return _with_related_reports(tickets, reports).select(
        "ticket_id", "bug_verdict", "mismatch_verdict", "fault"
    )


def recent_distinct_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three most recent distinct comments per ticket, keeping the latest of any duplicates."""
    comments = read_table(spark, source, "ticket_comments")
    return _get_recent_comments(comments).select(
        "ticket_id", "recency", "comment_id", "created_dt", "body"
    )


def ticket_evidence(
    spark: SparkSession, source: Source, *, company: Company = Company()
) -> DataFrame:
    """Flag whether each ticket has a reconciliation email, an active dispute, or a note ruling out a dispute."""
    tickets = read_table(spark, source, "tickets")
    comments = read_table(spark, source, "ticket_comments")
    emails = read_table(spark, source, "ticket_mail")
    disputes = read_table(spark, source, "dispute_history")

    enriched = _with_related_reports(
        tickets,
        _with_no_dispute_note(_filter_active_reports(tickets), comments, company),
    )
    evidence = _with_mail_and_dispute(
        enriched, emails, _filter_current_system_disputes(disputes), company
    )
    return evidence.select("ticket_id", "has_mail", "has_dispute", "no_dispute_note")


def transit_payments(
    spark: SparkSession, source: Source, *, company: Company = Company()
) -> DataFrame:
    """Return each ticket's pass-through payout, which only forwards a supplier refund and so needs no dispute."""
    return (
        _build_ticket_financials(spark, source, company)
        .filter(col("transit_candidates") > 0)
        .select("ticket_id", "transit_id", "transit_sum", "transit_candidates")
        .toDF("ticket_id", "payment_id", "paid_sum", "candidates")
    )


def ticket_amounts(
    spark: SparkSession, source: Source, *, company: Company = Company()
) -> DataFrame:
    """Return each ticket's latest amendment and booking prices in the base currency used by the rules."""
    price_columns = [
        col(name).cast(UNROUNDED_TYPE)
        for name in ("sell_base", "buy_base", "amend_buy_base", "effective_buy_base")
    ]
    tickets = _build_ticket_financials(spark, source, company)
    return tickets.select(
        "ticket_id",
        "has_amend",
        "amend_buy",
        "amend_penalty",
        "amend_synced",
        *price_columns,
    )


def payment_markers(
    spark: SparkSession, source: Source, *, company: Company = Company()
) -> DataFrame:
    """Return the flags and totals of each ticket's active payments, as used by the rules."""
    return _build_ticket_financials(spark, source, company).select(
        "ticket_id",
        "n_payments",
        "topup",
        "has_refund",
        "credit_received",
        "paid_client",
        "paid_non_client",
        "all_business",
        "all_disputed",
        "paid_raw",
        "received_raw",
        "paid_base",
        "received_base",
        "topup_base",
        "credit_refund_base",
    )


def refund_markers(
    spark: SparkSession,
    source: Source,
    *,
    tolerances: Tolerances = Tolerances(),
    company: Company = Company(),
) -> DataFrame:
    """Flag whether each ticket's refunds are partial or full, and whether they match its amendment."""
    tickets = _build_ticket_financials(spark, source, company).withColumn(
        "in_range", _refund_in_range(tolerances)
    )
    return tickets.select(
        "ticket_id",
        "partial_refund",
        "full_refund",
        "needs_mail",
        "cancel_residue",
        "in_range",
    )


def build_ticket_markers(
    spark: SparkSession,
    source: Source,
    period: Period,
    company: Company,
    *,
    perimeter: str | None = None,
    segment: str | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Build one row per audited ticket, with its booking and all rule inputs.

    A ticket is audited if it was resolved in the period, has a booking, and has a counted payment or amended amounts.
    `perimeter`, `segment` and `among` optionally filter to one perimeter, one segment or a set of ticket IDs.

    The IDs in scope are materialized first and used to filter the other tables at read time, so a daily run processes
    only that day's rows. Each table is aggregated to one row per ticket or booking before it is joined.
    """
    tickets = read_table(spark, source, "tickets")
    resolved = resolved_tickets(tickets, period)
    if perimeter is not None:
        resolved = resolved.filter(col("db_type") == perimeter)
    if among is not None:
        resolved = resolved.join(among, "ticket_id", "left_semi")
    ids = IdSet.of(resolved.select("ticket_id", "order_item_id"))
    rates = read_table(spark, source, "fx_rates")

    def materialize_scope() -> DataFrame:
        bookings = read_table(spark, source, "bookings").filter(
            ids.covers("order_item_id", "item_id")
        )
        scope = resolved.join(label_bookings(bookings, company), "order_item_id")
        if segment is not None:
            scope = scope.filter(col("segment") == segment)
        scope = _with_base_currency_prices(
            scope.drop("guest_name", "hotel_name", "partner_order_ref"), rates, company
        )
        scope = scope.withColumns(
            {**audit_labels(company), "resolve_date": col("resolve_dt").cast("date")}
        )
        path = scratch_path(spark, "audit-scope")
        with small_generated_methods(spark):
            scope.write.parquet(path)
        return spark.read.schema(scope.schema).parquet(path)

    def load_reports_with_notes() -> DataFrame:
        reports = IdSet.of(
            ids.restrict(_filter_active_reports(tickets), "order_item_id"), "ticket_id"
        )
        comments = read_table(spark, source, "ticket_comments").filter(
            reports.covers("ticket_id")
        )
        return _with_no_dispute_note(reports.rows, comments, company)

    scope, reports, versions, disputes, amendments, emails = run_concurrently(
        spark,
        materialize_scope,
        load_reports_with_notes,
        lambda: get_full_histories(
            read_table(spark, source, "payment_history"), ids, "payment_id"
        ),
        lambda: get_full_histories(
            _filter_current_system_disputes(
                read_table(spark, source, "dispute_history")
            ),
            ids,
            "dispute_id",
        ),
        lambda: ids.restrict(read_table(spark, source, "amendments"), "ticket_id"),
        lambda: ids.restrict(read_table(spark, source, "ticket_mail"), "ticket_id"),
    )
    enriched = _with_amendment(_with_related_reports(scope, reports), amendments)
    enriched = _with_payment_markers(
        enriched, _aggregate_payments(scope, versions, rates, company)
    )
    return _with_mail_and_dispute(
        enriched.filter(col("counted") | col("sets_amounts")), emails, disputes, company
    )


def with_verdict(markers: DataFrame, rulebook: Rulebook, company: Company) -> DataFrame:
    """Add the first matching rule's `code`, and `check_code` if that rule raises an alert."""
    is_cross_booking = col("route").isin("i2r", "r2i") | contains_any(
        "supplier_type", [company.cross_supplier]
    )
    refund_vs_price = compare_products(
        [col("received_base")],
        [col("sell_base")],
        1 + rulebook.tolerances.refund_excess,
    )
    derived_columns = {
        "skipped": is_cross_booking & lit(rulebook.skip_cross),
        "refund_exceeds_price": refund_vs_price > 0,
        "in_range": _refund_in_range(rulebook.tolerances),
    }
    # The explode blocks predicate pushdown, which would inline all the rules into each downstream filter on `code`.
    return (
        markers.withColumns(derived_columns)
        .withColumn("code", explode_outer(array(rulebook.rules.first_match())))
        .withColumn("check_code", when(rulebook.rules.is_alert("code"), col("code")))
        .drop(*derived_columns)
    )


def _build_audit_extract(
    spark: SparkSession,
    source: Source,
    period: Period,
    rulebook: Rulebook,
    company: Company,
    perimeter: str | None = None,
) -> DataFrame:
    """Evaluate the rules, add ticket owners and links, and select the reviewer-facing columns."""
    teams = read_table(spark, source, "team_history")
    verdicts = with_verdict(
        build_ticket_markers(spark, source, period, company, perimeter=perimeter),
        rulebook,
        company,
    )
    return (
        with_owner(verdicts, teams)
        .withColumn("ticket_link", ticket_link(company))
        .select(*EXTRACT_COLUMNS)
    )


def _materialize_and_sort(verdicts: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Materialize verdicts before sorting, since a sort reads its input twice and would re-evaluate the rules."""
    spark = verdicts.sparkSession
    path = scratch_path(spark, "verdicts")
    with small_generated_methods(spark):
        verdicts.write.parquet(path)
    return (
        spark.read.schema(verdicts.schema)
        .parquet(path)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )


def build_review_queue(
    spark: SparkSession,
    source: Source,
    period: Period,
    thresholds: Thresholds,
    rulebook: Rulebook,
    company: Company,
    perimeter: str | None = None,
) -> DataFrame:
    """Materialize and return the audited tickets that need manual review, including the `REVIEW_ORDER` columns."""
    verdicts = with_verdict(
        build_ticket_markers(spark, source, period, company, perimeter=perimeter),
        rulebook,
        company,
    )
    queue = (
        verdicts.withColumn("tier", review_tier(thresholds))
        .dropna(subset="tier")
        .withColumn("urgency", _urgency_sort_key())
    )
    queue = queue.select(
        "db_type", *REVIEW_ORDER, "losses", "check_code", "resolve_date"
    )
    path = scratch_path(spark, "review-queue")
    queue.write.parquet(path)
    return spark.read.schema(queue.schema).parquet(path)


def with_queue_position(queue: DataFrame, name: str) -> DataFrame:
    """Add a 1-based row number per perimeter in review order, avoiding a single-task sort."""
    sliced = slice_hot_keys(queue, ["db_type"], REVIEW_ORDER)
    return scan(sliced, ["db_type"], REVIEW_ORDER, totals={name: lit(1)}).drop(SLICE)


def review_tier(thresholds: Thresholds) -> Column:
    """Return tier 1 for large losses, 2 for negative losses, 3 for other alerts, or null if no review is needed."""
    return coalesce(thresholds.tier(), when(col("check_code").isNotNull(), 3))


def _urgency_sort_key() -> Column:
    """Return an ascending sort key within `tier`: most negative loss first in tier 2, largest first otherwise."""
    return when(col("tier") == 2, col("losses")).otherwise(-col("losses"))


def _sheet_names(period: Period) -> set[str]:
    """Return the names of sheets overlapping the period: one per working day, with Friday's covering the weekend."""
    days = (
        period.start + timedelta(offset)
        for offset in range((period.end - period.start).days + 1)
    )
    start_dates = set(map(_latest_working_day, days))
    return {
        f"{day}_{day + timedelta(2 if day.weekday() == _FRIDAY else 0)}_{_SHEET_SUFFIX}"
        for day in start_dates
    }


def run_date(day: str) -> Column:
    """Return the first working day (Monday to Friday) strictly after the date in column `day`."""
    return when(weekday(day) >= _FRIDAY, next_day(day, "Mon")).otherwise(
        date_add(day, 1)
    )


def _run_date_range(due_date: Column) -> tuple[Column, Column]:
    """Return the first and last dates covered by the run on `due_date`."""
    return date_sub(due_date, when(weekday(due_date) == 0, 3).otherwise(1)), date_sub(
        due_date, 1
    )


def _latest_working_day(day: date) -> date:
    return day - timedelta(days=max(day.weekday() - _FRIDAY, 0))


def _filter_active_reports(tickets: DataFrame) -> DataFrame:
    """Return bug reports and content mismatch reports that have a booking and are not terminated."""
    category = col("category")
    is_report = (category == "Bug report") | (
        (category == "Mismatch report") & (col("source") == "Content")
    )
    return tickets.filter(
        is_report & (col("status") != "Terminated") & col("order_item_id").isNotNull()
    ).select(
        "ticket_id",
        "order_item_id",
        "source",
        "outcome",
        (category == "Bug report").alias("is_bug"),
    )


def _get_recent_comments(comments: DataFrame) -> DataFrame:
    """Return each ticket's latest active comments, deduplicated by body and ranked by `recency`."""
    recency_window = Window.orderBy(desc("created_dt"), desc("comment_id"))
    return (
        comments.filter(col("is_active") & col("ticket_id").isNotNull())
        .withColumn(
            "copy", row_number().over(recency_window.partitionBy("ticket_id", "body"))
        )
        .filter(col("copy") == 1)
        .withColumn(
            "recency", row_number().over(recency_window.partitionBy("ticket_id"))
        )
        .filter(col("recency") <= MAX_RECENT_COMMENTS)
    )


def _with_no_dispute_note(
    reports: DataFrame, comments: DataFrame, company: Company
) -> DataFrame:
    """Add `noted`: whether a recent comment on a bug report rules out a dispute, or null if it has no comments."""
    bug_comments = comments.join(
        reports.filter(col("is_bug")).select("ticket_id"), "ticket_id", "left_semi"
    )
    # Comments can contain pasted logs, so search the full body but sort only its SHA-256 digest.
    flagged_comments = bug_comments.withColumns(
        {
            "noted": contains_any("body", company.no_dispute_phrases),
            "body": unhex(sha2("body", 256)),
        }
    )
    notes = (
        _get_recent_comments(flagged_comments)
        .groupBy("ticket_id")
        .agg(bool_or("noted").alias("noted"))
    )
    return reports.join(notes, "ticket_id", "left")


def _with_related_reports(tickets: DataFrame, reports: DataFrame) -> DataFrame:
    """Add `bug_verdict`, `mismatch_verdict`, `fault` and `no_dispute_note` from other reports on the same booking.

    An external source takes precedence. Otherwise the company is at fault, unless a report blames the supplier.
    `no_dispute_note` is true if at least one other bug report has comments and all such reports rule out a dispute.
    """
    is_bug, source, outcome, ticket_id = map(
        col, ("is_bug", "source", "outcome", "ticket_id")
    )
    conditions = {
        "bug": is_bug,
        "supplier_bug": is_bug & (source == "TPP"),
        "mismatch": ~is_bug & ~outcome.eqNullSafe("No mismatch"),
        "supplier_mismatch": ~is_bug & outcome.isin(*NO_MISMATCH_PHRASES),
        "noted_bug": col("noted"),
        "unnoted_bug": ~col("noted"),
    }
    # The min and max IDs show whether a report other than the ticket itself exists, avoiding a many-to-many join.
    reports_by_booking = reports.groupBy("order_item_id").agg(
        *(
            F.min(when(condition, ticket_id)).alias(f"first_{kind}")
            for kind, condition in conditions.items()
        ),
        *(
            F.max(when(condition, ticket_id)).alias(f"last_{kind}")
            for kind, condition in conditions.items()
        ),
    )
    has_other = {
        kind: (
            (col(f"first_{kind}") != ticket_id) | (col(f"last_{kind}") != ticket_id)
        ).eqNullSafe(True)
        for kind in conditions
    }
    fault = (
        when(source.isin(*EXTERNAL_SOURCES), source)
        .when(source.isNull(), "Empty")
        .when(has_other["supplier_bug"] | has_other["supplier_mismatch"], "TPP")
        .otherwise("OWN")
    )
    # The rebalance separates the aggregation from the join, so Spark can split partitions skewed by one booking.
    return tickets.join(
        reports_by_booking.hint("rebalance"), "order_item_id", "left"
    ).withColumns(
        {
            "bug_verdict": when(has_other["supplier_bug"], "TPP").when(
                has_other["bug"], "OWN"
            ),
            "mismatch_verdict": when(has_other["supplier_mismatch"], "TPP").when(
                has_other["mismatch"], "OWN"
            ),
            "fault": fault,
            "no_dispute_note": has_other["noted_bug"] & ~has_other["unnoted_bug"],
        }
    )


def _filter_current_system_disputes(history: DataFrame) -> DataFrame:
    """Filter to versions from the current dispute system, the only one the audit considers."""
    return history.filter(col("generation") == "new")


def _with_mail_and_dispute(
    tickets: DataFrame, emails: DataFrame, disputes: DataFrame, company: Company
) -> DataFrame:
    """Add `has_mail` (a reconciliation email, regardless of sender or date) and `has_dispute` (an active dispute)."""
    reconciliation_emails = emails.filter(
        contains_any("to_emails", company.reconciliation_mailboxes)
    )
    recency_window = Window.partitionBy("dispute_id").orderBy(
        desc("modified_dt"), desc("row_version_id")
    )
    active_disputes = disputes.withColumn(
        "age", row_number().over(recency_window)
    ).filter((col("age") == 1) & col("is_active"))
    evidence = (
        reconciliation_emails.select("ticket_id", lit(True).alias("is_mail"))
        .unionByName(active_disputes.select("ticket_id", lit(False).alias("is_mail")))
        .groupBy("ticket_id")
        .agg(
            bool_or("is_mail").alias("has_mail"),
            bool_or(~col("is_mail")).alias("has_dispute"),
        )
    )
    return tickets.join(evidence, "ticket_id", "left").fillna(
        False, ["has_mail", "has_dispute"]
    )


def _build_ticket_financials(
    spark: SparkSession, source: Source, company: Company
) -> DataFrame:
    """Return every ticket that has a booking, with its prices, latest amendment and payment markers."""
    tickets = read_table(spark, source, "tickets")
    bookings = read_table(spark, source, "bookings")
    versions = read_table(spark, source, "payment_history")
    amendments = read_table(spark, source, "amendments")
    rates = read_table(spark, source, "fx_rates")

    priced_tickets = _with_base_currency_prices(
        tickets.join(label_bookings(bookings, company), "order_item_id"), rates, company
    )
    payment_summaries = _aggregate_payments(priced_tickets, versions, rates, company)
    return _with_payment_markers(
        _with_amendment(priced_tickets, amendments), payment_summaries
    )


def _with_base_currency_prices(
    df: DataFrame, rates: DataFrame, company: Company
) -> DataFrame:
    """Add the booking's original prices in the base currency as `sell_base` and `buy_base`."""
    for side in ("sell", "buy"):
        df = with_exchange_rate(
            df,
            rates,
            f"{side}_currency",
            "created_at",
            company.base_currency,
            f"{side}_rate",
        )
        df = df.withColumn(
            f"{side}_base", col(f"original_amount_{side}") * col(f"{side}_rate")
        )
    return df


def _with_amendment(priced_tickets: DataFrame, amendments: DataFrame) -> DataFrame:
    """Add the ticket's latest amendment, the effective buy price owed to the supplier, and the resulting `price_cut`.

    For third-party suppliers, fall back to the penalty when the amendment has no buy price.
    """
    effective_buy = coalesce(
        "amend_buy", when(col("segment") == "TPP", col("amend_penalty"))
    ) * col("buy_rate")
    return priced_tickets.join(
        latest_amendments(amendments), "ticket_id", "left"
    ).withColumns(
        {
            "has_amend": col("sets_amounts").isNotNull(),
            "amend_buy_base": col("amend_buy") * col("buy_rate"),
            "effective_buy_base": effective_buy,
            "price_cut": col("buy_base") - effective_buy,
        }
    )


def _aggregate_payments(
    priced_tickets: DataFrame, versions: DataFrame, rates: DataFrame, company: Company
) -> DataFrame:
    """Aggregate the given tickets' current payments to one row per ticket, omitting tickets without payments.

    A transit (pass-through) payment forwards a refund to the client: its amount equals that of a received payment
    and is at most the sell price. Aggregating by amount, then by ticket, identifies it without a self-join.
    """
    prices = priced_tickets.select(
        "ticket_id",
        "created_at",
        "segment",
        "original_amount_sell",
        "amount_sell",
        "sell_base",
    )
    payments = with_usd_amounts(
        current_payments(versions).filter(col("eligible")).join(prices, "ticket_id"),
        rates,
    )
    payments = with_exchange_rate(
        payments, rates, "currency", "created_at", company.base_currency, "base_rate"
    )

    is_active = col("is_active")
    amount = col("amount")
    by_credit = col("by_credit")
    is_paid = is_active & col("paid")
    is_received = is_active & col("received")
    base_amount = amount * col("base_rate")
    is_topup = is_paid & col("is_additional") & by_credit
    is_refund = is_received & col("is_refund")
    is_supplier_refund = is_refund & (col("segment") == "TPP")
    is_hotel_refund = is_refund & (col("segment") == "DIRECT")
    original_price = col("original_amount_sell")
    current_price = col("amount_sell")
    flag_conditions = {
        "counted": col("counted"),
        "topup": is_topup,
        "has_refund": is_refund,
        "credit_received": is_received & by_credit & amount.isNotNull(),
        "paid_client": is_paid & col("to_client"),
        "paid_non_client": is_paid & ~col("to_client"),
        "partial_refund": (is_supplier_refund & (base_amount < col("sell_base")))
        | (is_hotel_refund & (amount < original_price)),
        "full_refund": is_supplier_refund & (amount == original_price),
        "needs_mail": is_hotel_refund & amount.isin(original_price, current_price),
    }
    count_conditions = {
        "n_payments": is_active,
        "n_paid": is_paid,
        "n_received": is_received,
        "n_business": is_paid & col("is_business_decision"),
        "n_disputed": is_paid & col("is_dispute"),
    }
    # Non-matching active payments contribute 0, so a sum is null only if every payment matches and all values are null.
    sum_exprs = {
        "paid_raw": when(is_paid, amount).when(is_active, 0),
        "received_raw": when(is_received, amount).when(is_active, 0),
        "paid_base": when(is_paid, base_amount).when(is_active, 0),
        "received_base": when(is_received, base_amount).when(is_active, 0),
        "topup_base": when(is_topup, base_amount).when(is_active, 0),
        "credit_refund_base": when(is_refund & by_credit, base_amount).when(
            is_active, 0
        ),
        "payout": col("payout"),
        "refund": col("refund"),
    }
    payments_by_amount = payments.groupBy("ticket_id", "amount").agg(
        *(
            bool_or(condition).alias(name)
            for name, condition in flag_conditions.items()
        ),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items()),
        bool_or(amount <= current_price).alias("within_price"),
        F.min(when(is_paid, col("payment_id"))).alias("first_paid"),
        F.min(when(count_conditions["n_disputed"], col("payment_id"))).alias(
            "first_disputed"
        ),
    )
    is_transit = (col("n_received") > 0) & col("within_price")
    transit_id = when(is_transit, col("first_paid"))
    return payments_by_amount.groupBy("ticket_id").agg(
        *(bool_or(name).alias(name) for name in flag_conditions),
        *(F.sum(name).alias(name) for name in (*count_conditions, *sum_exprs)),
        F.sum(when(is_transit, col("n_paid")).otherwise(0)).alias("transit_candidates"),
        F.min(transit_id).alias("transit_id"),
        min_by("amount", transit_id).alias("transit_sum"),
        F.min(when(is_transit, col("first_disputed"))).alias("first_disputed_transit"),
    )


def _with_payment_markers(
    priced_tickets: DataFrame, payment_summaries: DataFrame
) -> DataFrame:
    """Join payment summaries to tickets and add derived markers. Without payments, flags are false and sums are 0."""
    flag_columns = [
        name for name, dtype in payment_summaries.dtypes if dtype == "boolean"
    ]
    sum_types = dict.fromkeys(
        ("paid_base", "received_base", "topup_base", "credit_refund_base"),
        UNROUNDED_TYPE,
    )
    sum_types |= {"paid_raw": TOTAL, "received_raw": TOTAL}
    n_payments = col("n_payments")
    n_paid = col("n_paid")
    transit_id = col("transit_id")
    joined = priced_tickets.join(payment_summaries, "ticket_id", "left").withColumns(
        {
            **{name: col(name).eqNullSafe(True) for name in flag_columns},
            **{
                name: zeroifnull(name)
                for name in (
                    "n_payments",
                    "n_paid",
                    "n_received",
                    "n_business",
                    "n_disputed",
                )
            },
            **{
                name: when(n_payments > 0, col(name)).otherwise(0).cast(dtype)
                for name, dtype in sum_types.items()
            },
            **{name: zeroifnull(name).cast(TOTAL) for name in ("payout", "refund")},
        }
    )
    n_non_transit_paid = n_paid - transit_id.isNotNull().cast("int")
    n_non_transit_disputed = col("n_disputed") - when(
        transit_id == col("first_disputed_transit"), 1
    ).otherwise(0)
    is_free_cancellation = (col("booking_status") == "cancelled") & (
        col("cancelled_at") < col("free_cancellation_before")
    )
    has_residual_balance = (col("paid_raw") != col("received_raw")) & ~(
        (n_payments == 1) & col("paid_client")
    )
    return joined.withColumns(
        {
            "losses": (col("payout") - col("refund")).cast(TOTAL),
            "all_business": (n_paid > 0) & (col("n_business") == n_paid),
            "all_disputed": (n_non_transit_paid > 0)
            & (n_non_transit_disputed == n_non_transit_paid),
            "cancel_residue": (is_free_cancellation & has_residual_balance).eqNullSafe(
                True
            ),
        }
    )


def _refund_in_range(tolerances: Tolerances) -> Column:
    """Check whether the credit refund matches the amendment's price cut, with or without the company's margin.

    Evaluates to null if neither check passes and one of them has a null input. A price increase never matches.
    """
    refund, buy, sell, price_cut = map(
        col, ("credit_refund_base", "buy_base", "sell_base", "price_cut")
    )

    def is_within_tolerance(
        left: list[Column], right: list[Column], tolerance: Decimal
    ) -> Column:
        return (compare_products(left, right, 1 - tolerance) >= 0) & (
            compare_products(left, right, 1 + tolerance) <= 0
        )

    # Compare refund * buy / sell by cross-multiplying, so rounding cannot exclude a value exactly on a bound.
    numerator = when(sell < 0, -buy).otherwise(buy)
    divisor = when(sell != 0, F.abs(sell))
    matches_at_cost = is_within_tolerance(
        [refund, numerator], [price_cut, divisor], tolerances.with_margin
    )
    return when(
        price_cut.isNotNull(),
        is_within_tolerance([refund], [price_cut], tolerances.without_margin)
        | matches_at_cost,
    )
