"""Build the loss ledger and its extracts. The ledger records daily changes in ticket losses, net of expected recovery.

A ticket's value can change only on the date of a ticket version, the date of a dispute version, or
when its grace period ends. Only those dates are evaluated, so the cost scales with the number of edits rather
than tickets times days. Histories are filtered to the tickets in scope and reduced to one row per day before
any cumulative window, so window size is bounded by the number of days even for a ticket with millions of edits.

In the jobs, `as_of` is the last day of known history and defaults to the period's end. `details` lists extra
ticket or booking columns to include in an extract, such as `cause_comment` or `country`. Pass the result of
`materialize_deltas` as `moves` to share a single history replay between extracts.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    upper,
    weekofyear,
    when,
    zeroifnull,
)

from lossbook import handouts, labels, sheets
from lossbook.config import (
    DEFAULT_PERIOD,
    EXTERNAL_SOURCES,
    Company,
    Period,
    RecoveryPolicy,
)
from lossbook.money import USD, divide, to_base_currency, with_dollar_rate
from lossbook.publishing import every, publish, publish_partitions
from lossbook.scans import SLICE, scan, slice_hot_keys, estimate_task_count
from lossbook.session import run_concurrently, small_generated_methods
from lossbook.skipping import IdSet
from lossbook.storage import names_in, scratch_path
from lossbook.tables import TOTAL, VERSION_ORDER, InputRejected, Source, read_table

__all__ = [
    "loss_ledger",
    "weekly_new_losses",
    "zero_loss_extract",
    "closed_extract",
    "weekly_review_sheets",
    "research_base",
    "weekly_loss_rollup",
    "dispute_timeline",
    "recovery_rates",
    "dispute_exposure",
    "ticket_loss_timeline",
    "adjusted_loss_states",
    "daily_loss_balance",
    "monthly_loss_report",
    "ledger_missed_returns",
    "ticket_state_changes",
    "history_gap_report",
]

RESEARCH_RANGES = (
    Period(date(2025, 3, 31), date(2025, 11, 2)),
    Period(date(2025, 11, 3), date(2026, 5, 3)),
)
# Ticket version columns that the ledger tracks for changes.
VERSION_STATE_COLUMNS = (
    "compensation_sum",
    "losses_sum",
    "provider_refund_sum",
    "is_active",
    "source",
)
MEASURES = ("payout", "losses", "adj_losses", "adj_less_frozen", "pending_adj")
# Dispute IDs are not unique across the two dispute systems.
DISPUTE_KEYS = ["generation", "dispute_id"]
PARTY_KEYS = ["party_type", "party_name"]
STATUS_SUMS = {
    "refunded": "Refunded",
    "pending": "Pending",
    "rejected": "Not refunded",
    "frozen": "Frozen",
}
# Ticket and booking columns included in the weekly sheets.
SHEET_DETAIL_COLUMNS = (
    "db_type",
    "created_date",
    "ticket_type",
    "subtype",
    "cause",
    "cause_comment",
    "order_id",
    "booking_status",
    "supplier_id",
    "country",
    "contract_name",
    "partner_region",
    "perimeter",
    "brand",
    "channel",
    "route",
    "external_id",
)

_TICKET_STATE_COLUMNS = (
    "compensation_date",
    "payout",
    "losses",
    "saved",
    "source",
    "party",
    "anchor",
)


@dataclass(frozen=True)
class LedgerProfile:
    """Settings that differ between the three extracts. The defaults produce the weekly ledger."""

    # Months of history to replay before the reporting period.
    lookback_months: int = 24
    recovery: RecoveryPolicy = RecoveryPolicy()
    # Version timestamp column. Versions where it is null are ignored.
    version_time: str = "modified_dt"
    # Sources whose losses may be recovered from a third party.
    external_sources: tuple[str, ...] = EXTERNAL_SOURCES
    # Whether to exclude days on which a ticket was inactive.
    active_days_only: bool = False
    # Whether grace period expiry alone counts as a state change.
    expiry_is_a_state: bool = True
    # Whether to keep reversions to an earlier state. If False, the sequence A, B, A ends in state B.
    keep_returns: bool = False
    # Whether to merge weeks with the same ISO number across years, as legacy reports do.
    merge_week_numbers: bool = False
    # Decimal scales for ticket amounts, dispute totals and reported measures.
    amount_scale: int = 2
    dispute_scale: int = 2
    report_scale: int = 2
    # A state counts as a change if any of these measures has a nonzero delta.
    change_measures: tuple[str, ...] = (
        "losses",
        "adj_losses",
        "adj_less_frozen",
        "pending_adj",
    )


WEEKLY = LedgerProfile()
ZERO_LOSS = LedgerProfile(change_measures=(*WEEKLY.change_measures, "payout"))
CLOSED = LedgerProfile(
    version_time="version_created_at",
    external_sources=("TPP", "Metasearch"),
    active_days_only=True,
    expiry_is_a_state=False,
    amount_scale=6,
    dispute_scale=3,
    report_scale=0,
    change_measures=("losses", "adj_losses", "adj_less_frozen"),
)


@dataclass(frozen=True)
class LedgerRun:
    """Scope of a ledger run, which reports on `period` and tracks the tickets created within `days`."""

    period: Period
    as_of: date
    company: Company
    profile: LedgerProfile = WEEKLY
    # The tracked tickets, once materialized.
    followed: IdSet | None = None
    # If set, limits valuation to these tickets. Recovery rates still use all tracked tickets.
    valued: IdSet | None = None
    # The result of `materialize_deltas`, if the histories have already been replayed.
    moves: DataFrame | None = None

    @property
    def days(self) -> Period:
        start = self.period.start
        year, month = divmod(
            start.year * 12 + start.month - self.profile.lookback_months, 12
        )
        month_end = date(year, month + 1, 1) - timedelta(days=1)
        return Period(
            month_end.replace(day=min(start.day, month_end.day)),
            min(self.period.end, self.as_of),
        )


def loss_ledger(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    as_of: date | None = None,
    profile: LedgerProfile = WEEKLY,
    company: Company = Company(),
) -> DataFrame:
    """Publish one row, with deltas, for each day on which a ticket's raw or recovery-adjusted loss changed.

    The table is partitioned by `report_month`. Each run rebuilds it from the histories, which picks up
    late-arriving versions.
    """
    ledger_df = _changes(
        spark, source, LedgerRun(period, as_of or period.end, company, profile)
    ).select(
        "ticket_id",
        "state_date",
        "change_no",
        "week_start",
        "report_month",
        "source",
        "has_dispute",
        "losses",
        "losses_delta",
        "adj_losses",
        "adj_losses_delta",
        "adj_less_frozen",
        "adj_less_frozen_delta",
        "pending_adj",
        "pending_adj_delta",
    )
    path = f"{out_dir or scratch_path(spark, 'output')}/loss_ledger"
    publish_partitions(
        ledger_df.hint("rebalance", "report_month"), path, report_month=every
    )
    return spark.read.schema(ledger_df.schema).parquet(path).select(*ledger_df.columns)


def weekly_new_losses(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    as_of: date | None = None,
    profile: LedgerProfile = WEEKLY,
    routes: Sequence[labels.ComplaintRoute] = labels.COMPLAINT_ROUTES,
    details: Sequence[str] = (),
    company: Company = Company(),
    moves: DataFrame | None = None,
) -> DataFrame:
    """Publish weekly extracts with the end-of-week state of tickets whose loss first changed that week."""
    first_weeks = first_loss_weeks(
        spark, source, period, as_of or period.end, company, profile, moves
    )
    output_columns = [
        "ticket_id",
        "state_date",
        "week_start",
        "losses",
        "adj_losses",
        "has_dispute",
        "category",
        "order_id",
        "supplier_id",
        "brand",
        "channel",
        "route",
        "owner",
        "team_name",
        "ticket_link",
        "problem_source",
        "business_unit",
    ]
    # This extract attributes losses logged against a contracted hotel to the wholesaler.
    problem = col("problem_source")
    extract_df = (
        _with_details(spark, source, first_weeks, company)
        .withColumns(
            {
                "supplier_id": upper("supplier_id"),
                "problem_source": labels.problem_source(routes),
            }
        )
        .withColumn(
            "business_unit",
            labels.business_unit(problem, wholesale=problem == "Hotel (Extr)"),
        )
        .select(*dict.fromkeys([*output_columns, *details]))
    )
    path = f"{out_dir or scratch_path(spark, 'output')}/weekly_new_losses"
    return publish_weeks(extract_df, path, period, "week_start", "state_date")


def zero_loss_extract(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    as_of: date | None = None,
    profile: LedgerProfile = ZERO_LOSS,
    details: Sequence[str] = (),
    company: Company = Company(),
    moves: DataFrame | None = None,
) -> DataFrame:
    """Publish weekly extracts of new payouts that are exactly offset by refunds and so never appear as losses."""
    zero_loss_df = zero_loss_weeks(
        spark, source, period, as_of or period.end, company, profile, moves
    )
    staging_path = scratch_path(spark, "zero-losses")
    zero_loss_df.write.parquet(staging_path)
    zero_loss_df = spark.read.schema(zero_loss_df.schema).parquet(staging_path)
    require_zero_losses_in_week(zero_loss_df)

    output_columns = [
        "ticket_id",
        "state_date",
        "week_start",
        "payout",
        "losses",
        "adj_losses",
        "category",
        "order_id",
        "supplier_id",
        "brand",
        "route",
        "owner",
        "team_name",
        "ticket_link",
    ]
    extract_df = _with_details(spark, source, zero_loss_df, company).select(
        *dict.fromkeys([*output_columns, *details])
    )
    path = f"{out_dir or scratch_path(spark, 'output')}/zero_loss_extract"
    return publish_weeks(extract_df, path, period, "week_start", "state_date")


def closed_extract(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    as_of: date | None = None,
    profile: LedgerProfile = CLOSED,
    details: Sequence[str] = (),
    company: Company = Company(),
) -> DataFrame:
    """Publish one extract per closing week of tickets that had a loss before that week and were reviewed while open.

    The lookback is measured from the first day of the `as_of` month.
    """
    last_weeks = weeks_before_closing(
        spark, source, period, as_of or period.end, company, profile
    )
    output_columns = [
        "ticket_id",
        "closed_week",
        "state_date",
        "min_weekly_change_counter",
        "losses",
        "adj_losses",
        "resolve_dt",
        "category",
        "source",
        "owner",
        "team_name",
        "ticket_link",
    ]
    df = _with_details(spark, source, last_weeks, company, booking=bool(details))
    path = f"{out_dir or scratch_path(spark, 'output')}/closed_extract"
    return publish_weeks(
        df.select(*dict.fromkeys([*output_columns, *details])),
        path,
        period,
        "closed_week",
        "resolve_dt",
    )


def weekly_review_sheets(
    spark: SparkSession,
    source: Source,
    *,
    sheets_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    as_of: date | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Export the new, closed and zero-loss extracts as editable weekly sheets, then read the sheets back.

    Sheets are written to the Main, Closed and zero_losses folders of `sheets_dir`, where the sheet jobs read them
    directly. A rerun upserts the period's rows and deletes those that no longer qualify, unless they were manually
    edited. Reviewer annotations are preserved, as are out-of-period rows in partially covered weeks. Unreadable
    sheets are skipped, and the run raises after exporting all the others.
    """
    sheets_dir = sheets_dir or scratch_path(spark, "sheets")
    mondays = _truncate_to_week_starts(period)
    weeks = [
        mondays.start + timedelta(days=days)
        for days in range(0, (mondays.end - mondays.start).days + 1, 7)
    ]
    file_names = [
        f"{monday}_{monday + timedelta(days=6)}_weekly.csv" for monday in weeks
    ]

    def export_sheets(
        job: Callable[..., DataFrame], folder: str, week_col: str, date_col: str
    ) -> DataFrame:
        df = job(
            spark,
            source,
            period=period,
            as_of=as_of,
            details=[sheets.COUNTER_COLUMN, *SHEET_DETAIL_COLUMNS],
            company=company,
        )
        export_df = df.withColumn(
            "file_name",
            concat_ws("_", week_col, date_add(week_col, 6), lit("weekly.csv")),
        )
        return handouts.hand_out(
            export_df,
            f"{sheets_dir}/{folder}",
            file_names,
            [desc("losses")],
            period.holds(date_col),
        )

    def export_first_week_sheets() -> list[DataFrame]:
        deltas = materialize_deltas(spark, source, period, as_of or period.end, company)
        return run_concurrently(
            spark,
            lambda: export_sheets(
                partial(weekly_new_losses, moves=deltas),
                "Main",
                "week_start",
                "state_date",
            ),
            lambda: export_sheets(
                partial(zero_loss_extract, moves=deltas),
                "zero_losses",
                "week_start",
                "state_date",
            ),
        )

    with small_generated_methods(spark):
        first_week_results, closed_result = run_concurrently(
            spark,
            export_first_week_sheets,
            lambda: export_sheets(
                closed_extract, "Closed", "closed_week", "resolve_dt"
            ),
        )
    handouts.require_all_sheets_exported(
        reduce(DataFrame.unionByName, [*first_week_results, closed_result])
    )

    output_columns = [
        "losses",
        "adj_losses",
        "category",
        "owner",
        "team_name",
        "ticket_link",
        *SHEET_DETAIL_COLUMNS,
    ]
    column_types = {
        sheets.COUNTER_COLUMN: "int",
        "losses": TOTAL,
        "adj_losses": TOTAL,
        "created_date": "date",
    }
    column_types |= {"order_id": "long", "external_id": "long"}
    return (
        sheets.read_handout_rows(
            spark, sheets_dir, sheets.WEEKLY_KINDS, company, output_columns
        )
        .withColumns(
            {
                name: col(name).try_cast(data_type)
                for name, data_type in column_types.items()
            }
        )
        .select(
            "folder",
            "file_name",
            "ticket_id",
            "state_date",
            sheets.COUNTER_COLUMN,
            *output_columns,
        )
    )


def research_base(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    ranges: Sequence[Period] = RESEARCH_RANGES,
    period: Period = DEFAULT_PERIOD,
    as_of: date | None = None,
    details: Sequence[str] = (),
    company: Company = Company(),
) -> DataFrame:
    """Publish the threshold research dataset: each ticket's first loss week, with hotel and contract details.

    All report `ranges` are filtered from a single ledger for `period`, so they share a schema and recovery
    rates, and each ticket appears once even if ranges overlap.
    """
    span = Period(
        min(part.start for part in (period, *ranges)),
        max(part.end for part in (period, *ranges)),
    )
    weeks = _aggregate_ticket_weeks(
        spark, source, LedgerRun(span, as_of or span.end, company)
    )
    in_any_range = reduce(operator.or_, (part.holds("state_date") for part in ranges))
    first_weeks = weeks.filter((col("min_weekly_change_counter") == 1) & in_any_range)
    research_df = _with_details(
        spark, source, first_weeks, company, contact=False
    ).select(
        "ticket_id",
        col("state_date").alias("report_dt"),
        trunc("state_date", "month").alias("report_month"),
        weekofyear("state_date").alias("report_week"),
        "changes",
        "losses",
        "week_losses_delta",
        "adj_losses",
        "week_adj_losses_delta",
        "category",
        "cause",
        upper("supplier_id").alias("supplier_id"),
        "hotel_id",
        "country",
        "contract_name",
        "brand",
        "channel",
        *details,
    )
    return publish(
        research_df, f"{out_dir or scratch_path(spark, 'output')}/research_base"
    )


def weekly_loss_rollup(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    as_of: date | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Return the end-of-week state and net change for every week in which a ticket's loss changed."""
    return _aggregate_ticket_weeks(
        spark, source, LedgerRun(period, as_of or period.end, company)
    )


def dispute_timeline(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    as_of: date | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Return end-of-day dispute states from both systems, in USD, with validity intervals."""
    return _build_dispute_states(
        spark, source, LedgerRun(period, as_of or period.end, company)
    )


def recovery_rates(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    as_of: date | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Return each party's daily recovery rate (refunded / decided dispute amount), where statistically reliable."""
    run = LedgerRun(period, as_of or period.end, company)
    return _compute_recovery_rates(_build_dispute_states(spark, source, run), run)


def dispute_exposure(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    as_of: date | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Return each ticket's disputed amounts by status over time. A row is valid until the ticket's next row."""
    exposure, _ = _compute_exposure_and_rates(
        spark, source, LedgerRun(period, as_of or period.end, company)
    )
    return exposure


def ticket_loss_timeline(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    as_of: date | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Return each ticket's end-of-day payout, loss and savings in USD, with validity intervals."""
    return _build_ticket_states(
        spark, source, LedgerRun(period, as_of or period.end, company)
    )


def adjusted_loss_states(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    as_of: date | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Return each distinct ticket state with its loss net of expected recovery."""
    return _valued_states(
        spark, source, LedgerRun(period, as_of or period.end, company)
    ).select(
        "ticket_id",
        "state_date",
        "source",
        "has_dispute",
        "expired",
        "payout",
        "losses",
        "frozen",
        "pending_adj",
        "adj_losses",
    )


def daily_loss_balance(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    as_of: date | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Return total booked losses and pending dispute amounts across all tickets for each day of the ledger."""
    run = _materialize_run_tickets(
        spark, source, LedgerRun(period, as_of or period.end, company)
    )
    booked_losses = _build_ticket_states(spark, source, run).select(
        "valid_from",
        "valid_to",
        (col("losses") != 0).cast("int").alias("loss_tickets"),
        "payout",
        "losses",
    )
    pending_disputes = (
        _build_dispute_states(spark, source, run)
        .filter(col("is_active") & (col("status") == "Pending"))
        .select(
            "valid_from",
            "valid_to",
            lit(1).alias("pending_disputes"),
            col("sum_usd").alias("pending"),
        )
    )
    # Add an empty state per day so that days without changes still get a row.
    date_spine = (
        spark.range(1)
        .select(
            explode(sequence(lit(run.days.start), lit(run.days.end))).alias(
                "valid_from"
            )
        )
        .withColumn("valid_to", date_add("valid_from", 1))
    )
    states = booked_losses.unionByName(
        pending_disputes, allowMissingColumns=True
    ).unionByName(date_spine, allowMissingColumns=True)
    measures = ["loss_tickets", "payout", "losses", "pending_disputes", "pending"]
    balances = compute_running_balances(
        clip_validity_intervals(states, run.days), [], measures, run.days.end
    )
    return balances.withColumns(
        {name: col(name).cast(TOTAL) for name in ("payout", "losses", "pending")}
    )


def monthly_loss_report(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    as_of: date | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Build the management report: monthly deltas and running balances of raw and adjusted losses by source."""
    cumulative_window = Window.partitionBy("source").orderBy("report_month")
    measures = ("losses", "adj_losses")
    return (
        _changes(spark, source, LedgerRun(period, as_of or period.end, company))
        .fillna("Empty", ["source"])
        .groupBy("report_month", "source")
        .agg(
            count("*").alias("changes"),
            count_distinct("ticket_id").alias("tickets"),
            count_if(col("change_no") == 1).alias("new_tickets"),
            *(
                F.sum(f"{name}_delta").cast(TOTAL).alias(f"{name}_delta")
                for name in measures
            ),
        )
        .withColumns(
            {
                f"{name}_balance": F.sum(f"{name}_delta")
                .over(cumulative_window)
                .cast(TOTAL)
                for name in measures
            }
        )
    )


def ledger_missed_returns(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    as_of: date | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Find tickets whose ledger loss is incorrect because their last edit reverted to an earlier state."""

    def get_closing_losses(profile: LedgerProfile, output_col: str) -> DataFrame:
        run = LedgerRun(period, as_of or period.end, company, profile)
        closing_states = clip_validity_intervals(
            _build_ticket_states(spark, source, run), Period(run.days.end, run.days.end)
        )
        return closing_states.select("ticket_id", col("losses").alias(output_col))

    return (
        get_closing_losses(WEEKLY, "ledger_losses")
        .join(
            get_closing_losses(LedgerProfile(keep_returns=True), "actual_losses"),
            "ticket_id",
        )
        .withColumn(
            "overstated", (col("ledger_losses") - col("actual_losses")).cast(TOTAL)
        )
        .filter(col("overstated") != 0)
    )


def ticket_state_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return consecutive ticket states with validity intervals. `seen_before` flags reversions the ledger skips."""
    history = read_table(spark, source, "ticket_history")

    ticket_keys, state = ["ticket_id"], col("state")
    versions = history.select("ticket_id", *VERSION_ORDER, *VERSION_STATE_COLUMNS)
    versions = slice_hot_keys(versions, ticket_keys, VERSION_ORDER, distinct=True)
    versions = versions.withColumn("state", struct(*VERSION_STATE_COLUMNS))
    lead_columns = {"next_at": col("modified_dt")}
    versions = scan(
        versions,
        ticket_keys,
        VERSION_ORDER,
        previous={"before": state},
        following=lead_columns,
    )
    state_changed = ~state.eqNullSafe(col("before"))
    versions = scan(
        versions,
        ticket_keys,
        VERSION_ORDER,
        totals={"state_no": state_changed.cast("int")},
    )
    versions = scan(
        versions, [*ticket_keys, "state"], VERSION_ORDER, totals={"repeat_no": lit(1)}
    )
    intervals = versions.groupBy("ticket_id", "state_no", *VERSION_STATE_COLUMNS).agg(
        F.min("modified_dt").alias("valid_from"),
        when(count("next_at") == count("*"), F.max("next_at")).alias("valid_to"),
        count("*").alias("versions"),
        (F.min("repeat_no") > 1).alias("seen_before"),
    )
    return intervals.select(
        "ticket_id",
        "state_no",
        "valid_from",
        "valid_to",
        "versions",
        *VERSION_STATE_COLUMNS,
        "seen_before",
    )


def history_gap_report(spark: SparkSession, source: Source) -> DataFrame:
    """Find tickets whose latest version does not match their current amounts, so history-based figures are wrong."""
    tickets = read_table(spark, source, "tickets")
    history = read_table(spark, source, "ticket_history")

    current_amounts = tickets.select(
        "ticket_id",
        zeroifnull("losses_sum").cast(TOTAL).alias("current_losses"),
        zeroifnull("compensation_sum").alias("current_payout"),
    )
    latest_first = Window.partitionBy("ticket_id").orderBy(
        desc("modified_dt"), desc("row_version_id")
    )
    latest_versions = (
        history.withColumn("age", row_number().over(latest_first))
        .filter(col("age") == 1)
        .select(
            "ticket_id",
            to_base_currency("losses_sum", "losses_rate")
            .cast(TOTAL)
            .alias("history_losses"),
            zeroifnull("compensation_sum").alias("history_payout"),
            col("modified_dt").alias("last_version_at"),
        )
    )
    current_losses = col("current_losses")
    history_losses = col("history_losses")
    problem = (
        when(history_losses.isNull(), "no_history")
        .when(current_losses.isNull(), "no_ticket")
        .when(
            (current_losses != history_losses)
            | (col("current_payout") != col("history_payout")),
            "stale",
        )
    )
    return (
        current_amounts.join(latest_versions, "ticket_id", "full")
        .select(
            "ticket_id",
            problem.alias("problem"),
            "current_losses",
            "history_losses",
            "last_version_at",
        )
        .dropna(subset="problem")
    )


def _materialize_run_tickets(
    spark: SparkSession, source: Source, run: LedgerRun
) -> LedgerRun:
    """Return the run with its tracked tickets, materializing them if needed. They are used to filter history reads."""
    if run.followed:
        return run
    tickets = read_table(spark, source, "tickets")
    tickets = tickets.filter(
        col("is_active") & col("category").isin("Warning", "Incident", "Complaint")
    )
    tickets = tickets.filter(run.days.holds("created_dt")).select(
        "ticket_id", "created_dt", "resolve_dt"
    )
    return replace(run, followed=IdSet.of(tickets, "ticket_id"))


def dispute_labels() -> dict[str, Column]:
    """Return expressions for a dispute version's `status` and counterparty, normalizing all variants of "pending".

    Guests are grouped with the partners they booked through.
    """
    supplier = when(col("generation") == "new", col("supplier_id"))
    return {
        "status": when(lower("status").contains("pending"), "Pending").otherwise(
            col("status")
        ),
        "party_type": when(col("refunded_by") == "Guest", "Partner").otherwise(
            col("refunded_by")
        ),
        "party_name": lower(coalesce("refunded_by_name", supplier, lit("undefined"))),
    }


def _build_dispute_states(
    spark: SparkSession, source: Source, run: LedgerRun
) -> DataFrame:
    """Build end-of-day dispute states in USD for the tracked tickets. Days without a USD rate are skipped."""
    history = read_table(spark, source, "dispute_history")
    fx_rates = read_table(spark, source, "fx_rates")

    time_col = run.profile.version_time
    versions = _materialize_run_tickets(spark, source, run).followed.restrict(
        history, "ticket_id"
    )
    latest_first = Window.partitionBy(*DISPUTE_KEYS, "valid_from").orderBy(
        desc(time_col), desc("row_version_id")
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*DISPUTE_KEYS).orderBy("valid_from")
    )
    amount = col("dispute_sum")
    converted_amount = divide(amount * col("dispute_sum_rate"), col("dollar_rate"), 6)
    return (
        with_dollar_rate(
            versions, fx_rates, time_col, run.company.base_currency, "inner"
        )
        .withColumn("valid_from", col(time_col).cast("date"))
        .withColumn("age", row_number().over(latest_first))
        .filter(col("age") == 1)
        .withColumns(
            {
                "valid_to": coalesce(
                    next_valid_from, lit(run.as_of + timedelta(days=1))
                ),
                "sum_usd": when(col("dispute_sum_currency") == USD, amount).otherwise(
                    converted_amount
                ),
                **dispute_labels(),
            }
        )
        .select(
            *DISPUTE_KEYS,
            "valid_from",
            "valid_to",
            "ticket_id",
            "is_active",
            "status",
            "sum_usd",
            *PARTY_KEYS,
        )
    )


def _compute_recovery_rates(states: DataFrame, run: LedgerRun) -> DataFrame:
    """Compute the recovery rate (refunded / decided amount) per party and day, where statistically reliable.

    A rate changes only when one of the party's disputes does, so rates are computed on those dates and
    only the reliable ones are exploded to daily rows.
    """
    policy = run.profile.recovery
    total_type = f"decimal(30,{run.profile.dispute_scale})"
    status, amount, rate, dispute_count = map(
        col, ("status", "sum_usd", "rate", "disputes")
    )
    measures = {
        "disputes": lit(1),
        "refunded": when(status == "Refunded", amount),
        "decided": when(status.isin("Refunded", "Not refunded"), amount),
    }
    eligible_states = states.filter(col("is_active") & amount.isNotNull()).withColumns(
        measures
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*PARTY_KEYS).orderBy("valid_from")
    )
    proportion = rate.cast("double")
    reliable_rates = (
        compute_running_balances(
            eligible_states, PARTY_KEYS, list(measures), run.days.end
        )
        .withColumnRenamed("state_date", "valid_from")
        .withColumn(
            "valid_to", coalesce(next_valid_from, lit(run.days.end + timedelta(days=1)))
        )
        .withColumn(
            "rate",
            zeroifnull(
                divide(
                    col("refunded").cast(total_type), col("decided").cast(total_type), 3
                )
            ),
        )
        .withColumn(
            "margin",
            sqrt(try_divide(proportion * (1 - proportion), dispute_count))
            * policy.z_score,
        )
        .filter(
            (dispute_count > policy.min_disputes)
            & rate.between(0, 1)
            & (col("margin") < policy.max_margin)
        )
    )
    state_date = explode(sequence("valid_from", date_sub("valid_to", 1))).alias(
        "state_date"
    )
    return clip_validity_intervals(reliable_rates, run.days).select(
        state_date, *PARTY_KEYS, "disputes", rate.cast("decimal(9,3)"), "margin"
    )


def _with_lost_share(
    states: DataFrame, rates: DataFrame, party: list[str], policy: RecoveryPolicy
) -> DataFrame:
    """Add `lost_share`: 1 minus the party's recovery rate on `valid_from`, using the fallback rate if it is missing."""
    rate_lookup = rates.select(col("state_date").alias("valid_from"), *party, "rate")
    lost_share = (1 - coalesce("rate", lit(policy.fallback_rate))).cast("decimal(4,3)")
    return states.join(rate_lookup, ["valid_from", *party], "left").withColumn(
        "lost_share", lost_share
    )


def _compute_exposure_and_rates(
    spark: SparkSession, source: Source, run: LedgerRun
) -> tuple[DataFrame, DataFrame]:
    """Return each ticket's disputed amounts by status on every change date, and the recovery rates used.

    `pending_adj` is the pending amount expected to be lost. All totals are null if there is no active dispute.
    """
    staging_path = scratch_path(spark, "disputes")
    states = _build_dispute_states(spark, source, run).drop(*DISPUTE_KEYS)
    states.write.parquet(f"{staging_path}/states")
    states = spark.read.schema(states.schema).parquet(f"{staging_path}/states")
    rates = _compute_recovery_rates(states, run)
    rates.write.parquet(f"{staging_path}/rates")
    rates = spark.read.schema(rates.schema).parquet(f"{staging_path}/rates")
    if run.valued:
        states = run.valued.restrict(states, "ticket_id")

    is_active = col("is_active")
    amount = col("sum_usd")
    amounts = {
        name: when(is_active & (col("status") == status), amount)
        for name, status in STATUS_SUMS.items()
    }
    amounts["pending_adj"] = amounts["pending"] * col("lost_share")
    measures = {"active": is_active.cast("int"), **amounts}
    states = _with_lost_share(
        states, rates, PARTY_KEYS, run.profile.recovery
    ).withColumns(measures)
    has_dispute = col("active") > 0
    total_type = f"decimal(30,{run.profile.dispute_scale})"
    exposure = compute_running_balances(
        states, ["ticket_id"], list(measures), run.days.end
    ).select(
        "ticket_id",
        "state_date",
        has_dispute.alias("has_dispute"),
        *(
            when(has_dispute, col(name)).cast(total_type).alias(name)
            for name in amounts
        ),
    )
    return exposure, rates


def _build_ticket_states(
    spark: SparkSession, source: Source, run: LedgerRun
) -> DataFrame:
    """Build end-of-day ticket states in USD, using the exchange rate on the compensation or creation date.

    The partition count scales with the number of versions, so a longer history adds tasks instead of enlarging them.
    """
    history = read_table(spark, source, "ticket_history")
    bookings = labels.label_bookings(read_table(spark, source, "bookings"), run.company)
    fx_rates = read_table(spark, source, "fx_rates")

    profile = run.profile
    tickets = run.valued or _materialize_run_tickets(spark, source, run).followed
    dated_history = history.withColumn("modified_dt", col(profile.version_time)).filter(
        col("modified_dt").isNotNull()
    )
    num_partitions, has_hot_key = estimate_task_count(
        tickets.restrict(dated_history, "ticket_id"), ["ticket_id"], ["row_version_id"]
    )
    versions = dated_history.filter(tickets.covers("ticket_id"))
    # Skip repartitioning if there is a hot key: Spark splits the skewed join and prunes versions before each shuffle.
    if num_partitions and not has_hot_key:
        versions = versions.repartition(num_partitions, "ticket_id")
    versions = versions.join(tickets.rows, "ticket_id")
    # Both branches keep the first version of each state.
    if profile.keep_returns:
        state = struct(*VERSION_STATE_COLUMNS)
        versions = slice_hot_keys(versions, ["ticket_id"], VERSION_ORDER, distinct=True)
        versions = scan(
            versions, ["ticket_id"], VERSION_ORDER, previous={"before": state}
        )
        first_versions = versions.filter(~state.eqNullSafe(col("before"))).drop(SLICE)
    else:
        earliest_first = Window.partitionBy(
            "ticket_id", *VERSION_STATE_COLUMNS
        ).orderBy(*VERSION_ORDER)
        first_versions = versions.withColumn(
            "visit", row_number().over(earliest_first)
        ).filter(col("visit") == 1)

    latest_first = Window.partitionBy("ticket_id", "valid_from").orderBy(
        desc("modified_dt"), desc("row_version_id")
    )
    daily_states = (
        first_versions.withColumn("valid_from", col("modified_dt").cast("date"))
        .withColumn("age", row_number().over(latest_first))
        .filter(col("age") == 1)
        # Force a sort-merge join at scale: Spark underestimates the column-pruned bookings and would broadcast them.
        .join(bookings.hint("merge") if num_partitions else bookings, "order_item_id")
        .withColumn(
            "rate_date", coalesce("compensation_date", col("created_dt").cast("date"))
        )
    )
    daily_states = with_dollar_rate(
        daily_states, fx_rates, "rate_date", run.company.base_currency, "inner"
    )
    if num_partitions:
        daily_states = daily_states.repartition(num_partitions, "ticket_id")

    def convert_to_usd(amount_col: str, rate: Column) -> Column:
        return divide(
            zeroifnull(col(amount_col) * rate), col("dollar_rate"), profile.amount_scale
        )

    next_valid_from = lead("valid_from").over(
        Window.partitionBy("ticket_id").orderBy("valid_from")
    )
    compensation_date = col("compensation_date")
    departure_date = col("departure_date")
    return daily_states.select(
        "ticket_id",
        "valid_from",
        coalesce(next_valid_from, lit(run.as_of + timedelta(days=1))).alias("valid_to"),
        "source",
        "is_active",
        "compensation_date",
        convert_to_usd("compensation_sum", col("compensation_rate")).alias("payout"),
        convert_to_usd("losses_sum", coalesce(F.round("losses_rate", 2), lit(1))).alias(
            "losses"
        ),
        convert_to_usd("provider_refund_sum", col("provider_refund_rate")).alias(
            "saved"
        ),
        when(compensation_date > departure_date, compensation_date)
        .otherwise(departure_date)
        .alias("anchor"),
        labels.responsible_party(profile.external_sources).alias("party"),
    )


def _valued_states(spark: SparkSession, source: Source, run: LedgerRun) -> DataFrame:
    """Return each ticket state on its start date, with `adj_losses`: the loss net of expected recovery.

    Before a dispute is opened, and within the grace period, the party's recovery rate applies to the
    full loss. While a dispute is pending, it applies to the pending amount.
    """
    run, profile, grace_days = (
        _materialize_run_tickets(spark, source, run),
        run.profile,
        run.profile.recovery.grace_days,
    )
    exposure, rates = _compute_exposure_and_rates(spark, source, run)
    # Tickets have no party type, so use the rate based on the most disputes.
    most_disputes_first = Window.partitionBy("state_date", "party").orderBy(
        desc("disputes"), asc_nulls_last("party_type")
    )
    rates = rates.withColumnRenamed("party_name", "party").withColumn(
        "choice", row_number().over(most_disputes_first)
    )
    rates = rates.filter(col("choice") == 1)
    ticket_states = _with_lost_share(
        _build_ticket_states(spark, source, run), rates, ["party"], profile.recovery
    )

    # Evaluate each version on its start date and on the day after its grace period ends.
    valid_from = col("valid_from")
    expiry = date_add("anchor", grace_days + 1)
    expires_in_interval = (expiry > valid_from) & (expiry < col("valid_to"))
    version_events = clip_validity_intervals(ticket_states, run.days).select(
        "ticket_id",
        explode(
            when(expires_in_interval, array(valid_from, expiry)).otherwise(
                array(valid_from)
            )
        ).alias("state_date"),
        struct(*_TICKET_STATE_COLUMNS, "is_active", "lost_share").alias("version"),
    )
    dispute_events = exposure.select(
        "ticket_id", "state_date", struct(*STATUS_SUMS, "pending_adj").alias("exposure")
    )
    # The default window frame includes all rows with the same date, so they are forward-filled identically.
    cumulative_window = Window.partitionBy("ticket_id").orderBy("state_date")
    daily_states = (
        version_events.unionByName(dispute_events, allowMissingColumns=True)
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(cumulative_window)
                for name in ("version", "exposure")
            }
        )
        .filter(col("version").isNotNull())
        .select("ticket_id", "state_date", "version.*", "exposure.*")
        .withColumn("has_dispute", col("pending").isNotNull())
        .withColumn("expired", datediff("state_date", "anchor") > grace_days)
    )
    if profile.active_days_only:
        daily_states = daily_states.filter(col("is_active"))

    state_columns = [
        *_TICKET_STATE_COLUMNS,
        *STATUS_SUMS,
        *(["expired"] if profile.expiry_is_a_state else []),
    ]
    if profile.keep_returns:
        states = daily_states.withColumn(
            "before", lag(struct(*state_columns)).over(cumulative_window)
        )
        states = states.filter(~struct(*state_columns).eqNullSafe(col("before")))
    else:
        occurrence = row_number().over(
            Window.partitionBy("ticket_id", *state_columns).orderBy("state_date")
        )
        states = daily_states.withColumn("visit", occurrence).filter(col("visit") == 1)

    losses = col("losses")
    pending = col("pending")
    exact_type = f"decimal(33,{profile.amount_scale + 3})"
    is_recoverable = col("source").isin(*profile.external_sources) & (losses > 0)
    loss_while_pending = (
        col("payout") - col("saved") - col("refunded") - pending + col("pending_adj")
    )
    return states.withColumn(
        "adj_losses",
        when(
            is_recoverable & ~col("has_dispute") & ~col("expired"),
            (losses * col("lost_share")).cast(exact_type),
        )
        .when(is_recoverable & (pending > 0), loss_while_pending.cast(exact_type))
        .otherwise(losses.cast(exact_type)),
    )


def _compute_deltas(spark: SparkSession, source: Source, run: LedgerRun) -> DataFrame:
    """Return ticket states with a delta for each measure. Deltas are computed at full precision, then rounded."""
    ticket_window = Window.partitionBy("ticket_id").orderBy("state_date")
    measure_exprs = {name: col(name) for name in MEASURES}
    measure_exprs |= {
        f"{name}_delta": col(name) - lag(name, 1, 0).over(ticket_window)
        for name in MEASURES
    }
    measure_exprs["pending_adj_delta"] = when(
        col("has_dispute"), measure_exprs["pending_adj_delta"]
    )
    return (
        _valued_states(spark, source, run)
        .withColumn("adj_less_frozen", col("adj_losses") - zeroifnull("frozen"))
        .withColumn("pending_adj", zeroifnull("pending_adj"))
        .withColumns(
            {
                name: expr.cast(f"decimal(30,{run.profile.report_scale})")
                for name, expr in measure_exprs.items()
            }
        )
    )


def _has_nonzero_delta(measures: Sequence[str]) -> Column:
    return reduce(operator.or_, (col(f"{name}_delta") != 0 for name in measures))


def materialize_deltas(
    spark: SparkSession,
    source: Source,
    period: Period,
    as_of: date,
    company: Company,
    profile: LedgerProfile = WEEKLY,
) -> DataFrame:
    """Materialize the states with any nonzero delta, keeping the columns needed for weekly aggregation.

    Extracts with the same period and `as_of` can reuse the result if their profiles differ only in `change_measures`.
    """
    deltas = _compute_deltas(
        spark, source, LedgerRun(period, as_of, company, profile)
    ).filter(_has_nonzero_delta(MEASURES))
    delta_columns = [f"{name}_delta" for name in MEASURES]
    deltas = deltas.select(
        "ticket_id",
        "state_date",
        "has_dispute",
        "payout",
        "losses",
        "adj_losses",
        *delta_columns,
    )
    path = scratch_path(spark, "moves")
    deltas.write.parquet(path)
    return spark.read.schema(deltas.schema).parquet(path)


def _changes(spark: SparkSession, source: Source, run: LedgerRun) -> DataFrame:
    """Return the states that change any of the profile's `change_measures`, numbered per ticket."""
    ticket_window = Window.partitionBy("ticket_id").orderBy("state_date")
    return (
        (_compute_deltas(spark, source, run) if run.moves is None else run.moves)
        .filter(_has_nonzero_delta(run.profile.change_measures))
        .withColumns(
            {
                "change_no": row_number().over(ticket_window),
                "week_start": trunc("state_date", "week"),
                "report_month": trunc("state_date", "month"),
            }
        )
    )


def _aggregate_ticket_weeks(
    spark: SparkSession, source: Source, run: LedgerRun
) -> DataFrame:
    """Aggregate changes by ticket and week into the latest state, summed deltas and first change number."""
    week = (
        weekofyear("state_date")
        if run.profile.merge_week_numbers
        else col("week_start")
    )
    return (
        _changes(spark, source, run)
        .groupBy("ticket_id", week.alias("week"))
        .agg(
            F.max("week_start").alias("week_start"),
            F.max("state_date").alias("state_date"),
            F.min("change_no").alias("min_weekly_change_counter"),
            count("*").cast("int").alias("changes"),
            *(
                max_by(name, "state_date").alias(name)
                for name in ("payout", "losses", "adj_losses", "has_dispute")
            ),
            *(
                F.sum(name).cast(TOTAL).alias(f"week_{name}")
                for name in ("losses_delta", "adj_losses_delta")
            ),
        )
        .drop("week")
    )


def first_loss_weeks(
    spark: SparkSession,
    source: Source,
    period: Period,
    as_of: date,
    company: Company,
    profile: LedgerProfile = WEEKLY,
    moves: DataFrame | None = None,
) -> DataFrame:
    """Return the week of each ticket's first change, if that week's latest state falls within the period."""
    weeks = _aggregate_ticket_weeks(
        spark, source, LedgerRun(period, as_of, company, profile, moves=moves)
    )
    return weeks.filter(
        (col("min_weekly_change_counter") == 1) & period.holds("state_date")
    )


def zero_loss_weeks(
    spark: SparkSession,
    source: Source,
    period: Period,
    as_of: date,
    company: Company,
    profile: LedgerProfile = ZERO_LOSS,
    moves: DataFrame | None = None,
) -> DataFrame:
    """Return the week of each ticket's first change, if it ends with a positive payout and zero loss."""
    first_weeks = first_loss_weeks(
        spark, source, period, as_of, company, profile, moves
    )
    return first_weeks.filter((col("losses") == 0) & (col("payout") > 0))


def weeks_before_closing(
    spark: SparkSession,
    source: Source,
    period: Period,
    as_of: date,
    company: Company,
    profile: LedgerProfile = CLOSED,
) -> DataFrame:
    """Return the latest week with a change before `closed_week` for each ticket resolved in the period."""
    run = _materialize_run_tickets(
        spark,
        source,
        LedgerRun(Period(as_of.replace(day=1), as_of), as_of, company, profile),
    )
    closed_tickets = IdSet.of(
        run.followed.rows.filter(period.holds("resolve_dt")), "ticket_id"
    )
    return (
        _aggregate_ticket_weeks(spark, source, replace(run, valued=closed_tickets))
        .join(
            closed_tickets.rows.select(
                "ticket_id", trunc("resolve_dt", "week").alias("closed_week")
            ),
            "ticket_id",
        )
        .filter(col("week_start") < col("closed_week"))
        .withColumn(
            "age",
            row_number().over(
                Window.partitionBy("ticket_id").orderBy(desc("week_start"))
            ),
        )
        .filter(col("age") == 1)
    )


def _with_details(
    spark: SparkSession,
    source: Source,
    weeks: DataFrame,
    company: Company,
    booking: bool = True,
    contact: bool = True,
) -> DataFrame:
    """Join current ticket attributes, and optionally the labelled `booking` and `contact` details (owner and link)."""
    tickets = read_table(spark, source, "tickets")
    enriched_df = weeks.join(
        tickets.withColumn("created_date", col("created_dt").cast("date")), "ticket_id"
    )
    if booking:
        bookings = read_table(spark, source, "bookings")
        enriched_df = enriched_df.join(
            labels.label_bookings(bookings, company), "order_item_id", "left"
        )
    if contact:
        teams = read_table(spark, source, "team_history")
        enriched_df = labels.with_owner(enriched_df, teams).withColumn(
            "ticket_link", labels.ticket_link(company)
        )
    return enriched_df


def require_zero_losses_in_week(df: DataFrame) -> None:
    """Raise `InputRejected` unless every row has zero loss and a `state_date` within its week."""
    is_valid = (col("losses") == 0) & datediff("state_date", "week_start").between(0, 6)
    invalid_ids = [
        row.ticket_id for row in df.filter(~is_valid.eqNullSafe(True)).take(5)
    ]
    if invalid_ids:
        raise InputRejected(
            f"zero-loss rows have a loss or lie outside their week, such as tickets {invalid_ids}"
        )


def publish_weeks(
    df: DataFrame, path: str, period: Period, week_col: str, date_col: str
) -> DataFrame:
    """Overwrite and return the rows whose `date_col` falls within the period, in a table partitioned by `week_col`.

    For partially covered weeks, rows that earlier runs wrote for dates outside the period are preserved.
    """
    spark = df.sparkSession
    schema = df.schema
    mondays = _truncate_to_week_starts(period)
    staging_path = scratch_path(spark, "weekly-extract")
    df.write.parquet(staging_path)
    if names_in(spark, path):
        boundary_weeks = (
            spark.read.schema(schema)
            .parquet(path)
            .filter(col(week_col).isin(mondays.start, mondays.end))
        )
        preserved_df = boundary_weeks.filter(~period.holds(date_col)).join(
            spark.read.parquet(staging_path), "ticket_id", "left_anti"
        )
        preserved_df.write.mode("append").parquet(staging_path)

    sort_keys = [week_col, desc("losses"), "ticket_id"]
    sorted_df = (
        spark.read.schema(schema)
        .parquet(staging_path)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    publish_partitions(
        sorted_df,
        path,
        **{week_col: lambda monday: date.fromisoformat(monday) in mondays},
    )
    published_df = spark.read.schema(schema).parquet(path)
    return published_df.filter(mondays.holds(week_col) & period.holds(date_col)).select(
        *schema.names
    )


def _truncate_to_week_starts(period: Period) -> Period:
    return Period(
        *(day - timedelta(days=day.weekday()) for day in (period.start, period.end))
    )


def clip_validity_intervals(states: DataFrame, days: Period) -> DataFrame:
    """Clip each half-open interval [`valid_from`, `valid_to`) to `days` and drop empty intervals."""
    bounds = {
        "valid_from": greatest("valid_from", lit(days.start)),
        "valid_to": least("valid_to", lit(days.end + timedelta(days=1))),
    }
    return states.withColumns(bounds).filter(col("valid_from") < col("valid_to"))


def compute_running_balances(
    states: DataFrame, keys: Sequence[str], measures: Sequence[str], end_date: date
) -> DataFrame:
    """Sum each key's valid states on every `state_date` on which a state starts or ends. Nulls count as zero.

    Measures are added at `valid_from` and subtracted at `valid_to`, so the cost scales with the number of states
    rather than states times days. Window size is bounded by the number of days, regardless of key skew.
    """
    events = states.select(
        "*", posexplode(array("valid_from", "valid_to")).alias("closes", "state_date")
    )
    deltas = {
        name: when(col("closes") == 1, -col(name)).otherwise(col(name))
        for name in measures
    }
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("state_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.filter(col("state_date") <= end_date)
        .groupBy(*keys, "state_date")
        .agg(*(zeroifnull(F.sum(delta)).alias(name) for name, delta in deltas.items()))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in measures})
    )
