"""Attribute financial impact to one reviewer's actions on cohort tickets within their review windows.

A review window covers the week a ticket was listed for review plus a given number of following weeks. Amounts stay
in unrounded base currency until reporting, when they are converted to USD at the rate on the ticket's listing date.

In the jobs, `cohort` overrides the `review_cohort` table with other ticket lists that have the same columns, such as
those loaded by `sheets.read_cohort_files`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_format,
    desc,
    explode,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trim,
    trunc,
    weekofyear,
    when,
    zeroifnull,
)

from lossbook.config import DEFAULT_REVIEWER, LOYALTY_TYPES, Company
from lossbook.labels import contains_any, label_bookings
from lossbook.money import (
    PRODUCT_TYPE,
    UNROUNDED_TYPE,
    USD,
    divide,
    to_base_currency,
    with_dollar_rate,
    with_exchange_rate,
)
from lossbook.publishing import publish, publish_partitions
from lossbook.scans import scan, slice_hot_keys
from lossbook.session import run_concurrently
from lossbook.skipping import IdSet
from lossbook.storage import scratch_path
from lossbook.tables import PERIOD_DATASET, TOTAL, VERSION_ORDER, Source, read_table

__all__ = [
    "review_outcomes",
    "reconcile_corrections",
    "horizon_totals",
    "correction_dataset",
    "savings_dataset",
    "payment_corrections",
    "amendment_savings",
    "dispute_flag_edges",
    "reviewer_edit_runs",
    "review_window_sensitivity",
    "editor_money_moved",
    "approx_tickets_touched",
]

STUDY_TICKET_KEYS = ["study", "ticket_id"]
PERIOD_STUDIES = ("before", "after")
PERIOD_WEEKS = 3
RESEARCH_STUDY, RESEARCH_WEEKS = "research", 1
# Review window lengths in weeks. None means unbounded.
HORIZONS = {"all": None, "1w": 1, "2w": 2}
RECONCILIATION_MEASURES = (
    "touched",
    "paid_delta",
    "received_delta",
    "payments_gross",
    "losses_delta",
    "losses_gross",
)
CORRECTION_COLUMNS = [
    "ticket_id",
    "state_date",
    "report_month",
    "report_week",
    "losses",
    "brand",
    "gross",
    "net",
]
SAVINGS_COLUMNS = [
    "ticket_id",
    "state_date",
    "losses",
    "brand",
    "amount_sell",
    "gross",
    "net",
    "mail_count",
    "mail_sum",
    "dispute_count",
    "dispute_sum",
    "ora_count",
    "ora_sum",
]

_EDIT_COLUMNS = (
    "row_version_id",
    "payment_id",
    "ticket_id",
    "modified_by_id",
    "modified_dt",
    "is_active",
)


def review_outcomes(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cohort: DataFrame | None = None,
    studies: Sequence[str] = PERIOD_STUDIES,
    perimeter: str | None = None,
    reviewer: int = DEFAULT_REVIEWER,
    weeks: int = PERIOD_WEEKS,
    company: Company = Company(),
) -> DataFrame:
    """Build the period dataset: the impact of the reviewer's edits, emails and dispute flags on each cohort ticket.

    The output is partitioned by study and perimeter. Only the partitions covered by this run are overwritten.
    """
    in_scope = col("study").isin(*studies) & (
        lit(True) if perimeter is None else col("db_type") == perimeter
    )
    windows = (
        load_study_tickets(spark, source, studies, cohort)
        .filter(in_scope)
        .withColumns(review_window_bounds(weeks))
    )
    outcomes = compute_window_outcomes(
        spark, source, windows, STUDY_TICKET_KEYS, reviewer, company
    )
    outcomes = outcomes.select("study", "db_type", *PERIOD_DATASET.names)

    path = f"{out_dir or scratch_path(spark, 'output')}/review_outcomes"
    partition_filters = {
        "study": lambda name: name in studies,
        "db_type": lambda name: perimeter in (None, name),
    }
    publish_partitions(
        outcomes.hint("rebalance", *partition_filters), path, **partition_filters
    )
    return (
        spark.read.schema(outcomes.schema)
        .parquet(path)
        .filter(in_scope)
        .select(*outcomes.columns)
    )


def reconcile_corrections(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cohort: DataFrame | None = None,
    study: str = RESEARCH_STUDY,
    reviewer: int = DEFAULT_REVIEWER,
    company: Company = Company(),
) -> DataFrame:
    """Validate the method by comparing corrections derived from payments with those from the ticket's loss field.

    Writes a wide table with one row per ticket and columns suffixed by horizon, such as `touched_1w`. Returns
    the long format, with one row per ticket and horizon.
    """
    reconciled = _reconcile_corrections(
        spark,
        source,
        load_study_tickets(spark, source, [study], cohort),
        reviewer,
        company,
    )
    pivot_columns = [
        F.max(when(col("horizon") == horizon, col(name))).alias(f"{name}_{horizon}")
        for horizon in HORIZONS
        for name in RECONCILIATION_MEASURES
    ]
    pivoted = reconciled.groupBy("ticket_id", "state_date").agg(*pivot_columns)
    path = f"{out_dir or scratch_path(spark, 'output')}/reconcile_corrections"
    publish(pivoted, path)

    def build_horizon_struct(horizon: str) -> Column:
        measures = [
            col(f"{name}_{horizon}").alias(name) for name in RECONCILIATION_MEASURES
        ]
        return struct(lit(horizon).alias("horizon"), "state_date", *measures)

    return (
        spark.read.schema(pivoted.schema)
        .parquet(path)
        .select("ticket_id", inline(array(*map(build_horizon_struct, HORIZONS))))
    )


def horizon_totals(
    spark: SparkSession,
    source: Source,
    *,
    study: str = RESEARCH_STUDY,
    reviewer: int = DEFAULT_REVIEWER,
    company: Company = Company(),
) -> DataFrame:
    """Sum payment and loss-field corrections per horizon, with the volume that a one-week review would miss."""
    gross = col("payments_gross")
    # The unpartitioned window is safe because its input has only one row per horizon.
    first_week_gross = F.max(when(col("horizon") == "1w", gross)).over(
        Window.partitionBy()
    )
    return (
        _reconcile_corrections(
            spark, source, load_study_tickets(spark, source, [study]), reviewer, company
        )
        .groupBy("horizon")
        .agg(
            count("*").alias("tickets"),
            count_if("touched").alias("touched_tickets"),
            *(
                zeroifnull(F.sum(name)).cast(TOTAL).alias(name)
                for name in ("payments_gross", "losses_gross")
            ),
        )
        .withColumn("gap", (gross - col("losses_gross")).cast(TOTAL))
        .withColumn("after_first_week", (gross - first_week_gross).cast(TOTAL))
    )


def correction_dataset(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cohort: DataFrame | None = None,
    study: str = RESEARCH_STUDY,
    reviewer: int = DEFAULT_REVIEWER,
    company: Company = Company(),
) -> DataFrame:
    """Publish the input for the threshold analyses: each ticket's loss and its first review week's corrections."""
    cohort = load_study_tickets(spark, source, [study], cohort)
    dataset = build_research_dataset(spark, source, cohort, reviewer, company).select(
        *CORRECTION_COLUMNS
    )
    return publish(
        dataset, f"{out_dir or scratch_path(spark, 'output')}/correction_dataset"
    )


def savings_dataset(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cohort: DataFrame | None = None,
    study: str = RESEARCH_STUDY,
    reviewer: int = DEFAULT_REVIEWER,
    company: Company = Company(),
) -> DataFrame:
    """Publish cash savings from emails, dispute flags and amendments alongside the accounting-only corrections."""
    cohort = load_study_tickets(spark, source, [study], cohort)
    dataset = build_research_dataset(
        spark, source, cohort, reviewer, company, savings=True
    ).select(*SAVINGS_COLUMNS)
    return publish(
        dataset, f"{out_dir or scratch_path(spark, 'output')}/savings_dataset"
    )


def payment_corrections(
    spark: SparkSession,
    source: Source,
    *,
    reviewer: int = DEFAULT_REVIEWER,
    weeks: int = PERIOD_WEEKS,
    null_as_zero: bool = True,
) -> DataFrame:
    """Return each payment edited in a review, with its base-currency delta from another user's earlier version.

    Setting a payment's amount to null reverses its full value. If `null_as_zero` is False, the delta is null instead.
    """
    windows = load_study_tickets(spark, source).withColumns(review_window_bounds(weeks))
    edits, histories = _get_latest_payment_edits(
        spark, source, windows, STUDY_TICKET_KEYS, reviewer
    )
    corrections = _compute_corrections(
        edits, histories, STUDY_TICKET_KEYS, reviewer, null_as_zero
    ).drop("moved")
    return corrections.withColumns(
        {
            name: col(name).cast(UNROUNDED_TYPE)
            for name in ("paid_delta", "received_delta")
        }
    )


def amendment_savings(
    spark: SparkSession,
    source: Source,
    *,
    reviewer: int = DEFAULT_REVIEWER,
    weeks: int = RESEARCH_WEEKS,
) -> DataFrame:
    """Return the supplier cost savings from the latest amendment made in each ticket's review."""
    windows = load_study_tickets(spark, source).withColumns(review_window_bounds(weeks))
    return _get_latest_amendments(spark, source, windows, STUDY_TICKET_KEYS, reviewer)


def dispute_flag_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return every edit, by any user, that flagged a payment for dispute."""
    return _filter_newly_disputed(
        _load_eligible_payment_versions(spark, source)
    ).withColumn("paid_base", col("paid_base").cast(UNROUNDED_TYPE))


def reviewer_edit_runs(
    spark: SparkSession, source: Source, *, reviewer: int = DEFAULT_REVIEWER
) -> DataFrame:
    """Group the reviewer's consecutive ticket edits into runs and compute each run's change to the loss field."""
    return (
        _get_ticket_edit_runs(spark, source, reviewer)
        .groupBy("ticket_id", "run_no")
        .agg(
            F.min("modified_dt").alias("started_at"),
            F.max("modified_dt").alias("ended_at"),
            count("*").alias("edits"),
            zeroifnull(F.max("baseline.losses_sum")).alias("losses_before"),
            max_by("losses_sum", struct(*VERSION_ORDER)).alias("losses_after"),
        )
        .withColumn(
            "losses_delta", (col("losses_after") - col("losses_before")).cast(TOTAL)
        )
    )


def review_window_sensitivity(
    spark: SparkSession,
    source: Source,
    *,
    studies: Sequence[str] = PERIOD_STUDIES,
    reviewer: int = DEFAULT_REVIEWER,
    window_weeks: Sequence[int] = (1, 3, 5),
    company: Company = Company(),
) -> DataFrame:
    """Compute uncapped period totals for several review window lengths to show their sensitivity to that choice."""
    windows = _explode_horizons(
        load_study_tickets(spark, source, studies),
        "weeks",
        {weeks: weeks for weeks in window_weeks},
    )
    return (
        compute_window_outcomes(
            spark, source, windows, [*STUDY_TICKET_KEYS, "weeks"], reviewer, company
        )
        .groupBy("study", "weeks")
        .agg(
            count("*").alias("pool"),
            F.sum("is_error").alias("errors"),
            F.sum("is_mail").alias("mails"),
            F.sum("is_dispute").alias("disputes"),
            F.sum("gross").cast(TOTAL).alias("gross_sum"),
            F.sum("net").cast(TOTAL).alias("net_sum"),
        )
    )


def editor_money_moved(spark: SparkSession, source: Source) -> DataFrame:
    """Count payment entries and corrections per user and month, with net and gross changes in base currency."""
    value = (
        when(~col("is_active"), 0)
        .otherwise(col("paid_base") - col("received_base"))
        .cast(PRODUCT_TYPE)
    )
    versions = _load_eligible_payment_versions(spark, source).withColumn("value", value)
    versions = versions.select("payment_id", *VERSION_ORDER, "modified_by_id", "value")
    versions = slice_hot_keys(versions, ["payment_id"], VERSION_ORDER, distinct=True)
    delta = col("value") - zeroifnull("before")
    return (
        scan(versions, ["payment_id"], VERSION_ORDER, previous={"before": col("value")})
        .groupBy("modified_by_id", trunc("modified_dt", "month").alias("report_month"))
        .agg(
            count("*").alias("edits"),
            count_if(col("before").isNull()).alias("created"),
            count_if(col("value") != col("before")).alias("corrections"),
            F.sum(delta).cast(TOTAL).alias("net_base"),
            F.sum(F.abs(delta)).cast(TOTAL).alias("gross_base"),
        )
    )


def approx_tickets_touched(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct tickets affected by each user's payment edits, per month and over all time.

    A theta sketch keeps each month's 4,096 smallest ticket hashes. It is exact up to that count, within a few
    percent above it, and independent of row order. The monthly sketches are merged for the all-time estimate.
    """
    return (
        _load_eligible_payment_versions(spark, source)
        .dropna(subset=["modified_by_id", "ticket_id"])
        .groupBy("modified_by_id", trunc("modified_dt", "month").alias("month"))
        .agg(
            theta_sketch_agg("ticket_id").alias("sketch"),
            F.min("modified_dt").alias("first_edit_at"),
            F.max("modified_dt").alias("last_edit_at"),
        )
        .withColumn("span", explode(array(date_format("month", "yyyy-MM"), lit("all"))))
        .groupBy("modified_by_id", "span")
        .agg(
            theta_sketch_estimate(theta_union_agg("sketch")).alias("tickets"),
            F.min("first_edit_at").alias("first_edit_at"),
            F.max("last_edit_at").alias("last_edit_at"),
        )
    )


def load_study_tickets(
    spark: SparkSession,
    source: Source,
    studies: Sequence[str] | None = None,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Load the tickets for `studies` (all if None) from `cohort`, falling back to the `review_cohort` table."""
    if cohort is None:
        cohort = read_table(spark, source, "review_cohort")
    return cohort if studies is None else cohort.filter(col("study").isin(*studies))


def review_window_bounds(weeks: int | None) -> dict[str, Column]:
    """Return the inclusive start and end dates of a ticket's review window, which is unbounded if `weeks` is None."""
    if weeks is None:
        return {
            "window_start": lit("0001-01-01").cast("date"),
            "window_end": lit("9999-12-31").cast("date"),
        }
    week_start = trunc("state_date", "week")
    return {
        "window_start": week_start,
        "window_end": date_add(week_start, 7 * weeks + 6),
    }


def compute_window_outcomes(
    spark: SparkSession,
    source: Source,
    windows: DataFrame,
    keys: list[str],
    reviewer: int,
    company: Company,
) -> DataFrame:
    """Compute the period dataset columns for each review window, identified by `keys`.

    A correction under half a cent does not count as an error. A payment is counted once as flagged if its
    dispute flag was set and the latest edit left it flagged and active.
    """
    rates = read_table(spark, source, "fx_rates")

    edits, histories = _get_latest_payment_edits(spark, source, windows, keys, reviewer)
    flag_events = _filter_reviewer_events_in_window(
        _filter_newly_disputed(histories), windows, keys, reviewer
    )
    flagged_payments = edits.filter(col("is_active") & col("is_dispute")).join(
        flag_events, [*keys, "payment_id"], "left_semi"
    )
    # Union all action types so they are aggregated in a single shuffle.
    totals = (
        _compute_corrections(edits, histories, keys, reviewer)
        .select(*keys, "moved")
        .unionByName(_get_refunded_disputes(spark, source, windows, keys, reviewer))
        .unionByName(
            _aggregate_reconciliation_mails(
                spark, source, windows, keys, reviewer, company
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            flagged_payments.select(*keys, col("paid_base").alias("flagged")),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("moved", "mail_count", "mail_sum", "flagged")
            )
        )
    )
    net = zeroifnull(divide(col("moved"), col("dollar_rate")))
    return with_dollar_rate(
        windows.join(totals, keys, "left"), rates, "state_date", company.base_currency
    ).withColumns(
        {
            "is_checked": when(trim("log") != "", 1).otherwise(0),
            "net": net,
            "gross": F.abs(net),
            "is_error": (net != 0).cast("int"),
            "is_mail": col("mail_count").isNotNull().cast("int"),
            "mail_sum": col("mail_sum").cast(TOTAL),
            "is_dispute": col("flagged").isNotNull().cast("int"),
            "dispute_sum": divide(col("flagged"), col("dollar_rate")),
        }
    )


def build_research_dataset(
    spark: SparkSession,
    source: Source,
    cohort: DataFrame,
    reviewer: int,
    company: Company,
    savings: bool = False,
) -> DataFrame:
    """Enrich one study's tickets with `losses` as of the listing date, first-week `net` and `gross`, and booking data.

    `savings` adds count and sum columns for emails, dispute flags and amendments (`ora`). In this dataset an active
    payment counts each time its flag was set. An existing `losses` column in the cohort is preserved.
    """
    tickets = read_table(spark, source, "tickets")
    bookings = read_table(spark, source, "bookings")
    history = read_table(spark, source, "ticket_history")
    rates = read_table(spark, source, "fx_rates")

    keys = ["ticket_id"]
    windows = cohort.withColumns(review_window_bounds(RESEARCH_WEEKS))
    dollar_rate = col("dollar_rate")
    edits, histories = _get_latest_payment_edits(spark, source, windows, keys, reviewer)
    actions = _compute_corrections(edits, histories, keys, reviewer).select(
        "ticket_id", "moved"
    )
    union_inputs = [_get_refunded_disputes(spark, source, windows, keys, reviewer)]
    net = zeroifnull(divide(col("moved"), dollar_rate))
    output_columns = {
        "net": net,
        "gross": F.abs(net),
        "brand": coalesce("brand_label", lit("Other")),
        "report_month": trunc("state_date", "month"),
        "report_week": weekofyear("state_date"),
    }
    if "losses" not in cohort.columns:
        recency_window = Window.partitionBy("ticket_id").orderBy(
            desc("modified_dt"), desc("row_version_id")
        )
        union_inputs.append(
            history.join(cohort.select("ticket_id", "state_date"), "ticket_id")
            .filter(col("modified_dt").cast("date") <= col("state_date"))
            .withColumn("age", row_number().over(recency_window))
            .filter(col("age") == 1)
            .select(
                "ticket_id",
                to_base_currency("losses_sum", "losses_rate").alias("listed_losses"),
            )
        )
        output_columns["losses"] = divide(col("listed_losses"), dollar_rate)
    if savings:
        flag_events = _filter_reviewer_events_in_window(
            _filter_newly_disputed(histories), windows, keys, reviewer
        ).filter(col("is_active"))
        amendments = _get_latest_amendments(spark, source, windows, keys, reviewer)
        union_inputs += [
            _aggregate_reconciliation_mails(
                spark, source, windows, keys, reviewer, company
            ),
            flag_events.select("ticket_id", col("paid_base").alias("flagged")),
            amendments.select(
                "ticket_id",
                lit(1).alias("ora_count"),
                col("saved_usd").alias("ora_sum"),
            ),
        ]
        output_columns |= {
            "amount_sell": col("amount_sell_usd").cast(TOTAL),
            "dispute_count": col("flagged").isNotNull().cast("int"),
            "dispute_sum": divide(col("flagged"), dollar_rate),
            **{
                name: zeroifnull(name).cast("int")
                for name in ("mail_count", "ora_count")
            },
            **{name: col(name).cast(TOTAL) for name in ("mail_sum", "ora_sum")},
        }

    for df in union_inputs:
        actions = actions.unionByName(df, allowMissingColumns=True)
    totals = actions.groupBy("ticket_id").agg(
        *(F.sum(name).alias(name) for name in actions.columns[1:])
    )
    return (
        with_dollar_rate(
            windows.join(totals, "ticket_id", "left"),
            rates,
            "state_date",
            company.base_currency,
        )
        .join(tickets.drop("db_type"), "ticket_id", "left")
        .join(label_bookings(bookings, company), "order_item_id", "left")
        .withColumns(output_columns)
    )


def _reconcile_corrections(
    spark: SparkSession,
    source: Source,
    cohort: DataFrame,
    reviewer: int,
    company: Company,
) -> DataFrame:
    """Compute one study's corrections per horizon, both from payments and from the ticket's loss field.

    The loss-field correction is the change made by the last run of ticket edits in the review window. Runs are
    computed once over the full history. Truncating a run at the window start would only remove its baseline, so a
    baseline before the window is treated as missing.
    """
    rates = read_table(spark, source, "fx_rates")

    keys = ["ticket_id", "horizon"]
    windows = _explode_horizons(cohort, "horizon", HORIZONS)
    (edits, histories), ticket_edits = run_concurrently(
        spark,
        lambda: _get_latest_payment_edits(spark, source, windows, keys, reviewer),
        lambda: _get_ticket_edit_runs(spark, source, reviewer, among=cohort),
    )
    recency_window = Window.partitionBy(*keys).orderBy(
        desc("modified_dt"), desc("row_version_id")
    )
    baseline = when(
        col("baseline.modified_dt").cast("date") >= col("window_start"),
        col("baseline.losses_sum"),
    )
    last_runs = (
        _filter_reviewer_events_in_window(ticket_edits, windows, keys, reviewer)
        .withColumn("age", row_number().over(recency_window))
        .filter(col("age") == 1)
        .select(*keys, (col("losses_sum") - zeroifnull(baseline)).alias("losses_delta"))
    )
    measures = ("paid_delta", "received_delta", "moved", "losses_delta")
    totals = (
        _compute_corrections(edits, histories, keys, reviewer)
        .unionByName(last_runs, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    usd_measures = {name: divide(col(name), col("dollar_rate")) for name in measures}
    return with_dollar_rate(
        windows.join(totals, keys, "left"), rates, "state_date", company.base_currency
    ).select(
        *keys,
        "state_date",
        col("moved").isNotNull().alias("touched"),
        usd_measures["paid_delta"].alias("paid_delta"),
        usd_measures["received_delta"].alias("received_delta"),
        zeroifnull(F.abs(usd_measures["moved"])).alias("payments_gross"),
        usd_measures["losses_delta"].alias("losses_delta"),
        F.abs(usd_measures["losses_delta"]).alias("losses_gross"),
    )


def _explode_horizons(
    cohort: DataFrame, name: str, horizons: Mapping[str | int, int | None]
) -> DataFrame:
    """Explode to one row per ticket and horizon, labelled in column `name`, to process all horizons in one pass."""
    windows = [
        struct(
            lit(label).alias(name),
            *(
                bound.alias(bound_name)
                for bound_name, bound in review_window_bounds(weeks).items()
            ),
        )
        for label, weeks in horizons.items()
    ]
    return cohort.select("*", inline(array(*windows)))


def _filter_reviewer_events_in_window(
    events: DataFrame,
    windows: DataFrame,
    keys: list[str],
    reviewer: int,
    action: str = "modified",
) -> DataFrame:
    """Return events the reviewer 'modified' or 'created' in their ticket's review windows, once per matching window."""
    return (
        events.filter(col(f"{action}_by_id") == reviewer)
        .join(windows.select(*keys, "window_start", "window_end"), "ticket_id")
        .filter(
            col(f"{action}_dt")
            .cast("date")
            .between(col("window_start"), col("window_end"))
        )
    )


def _load_eligible_payment_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Load non-loyalty payment versions, with their paid and received amounts in base currency."""
    versions = read_table(spark, source, "payment_history")
    return versions.filter(~col("payment_type").isin(*LOYALTY_TYPES)).select(
        *_EDIT_COLUMNS,
        "is_dispute",
        "paid_sum",
        "received_sum",
        to_base_currency("paid_sum", "paid_currency_rate").alias("paid_base"),
        to_base_currency("received_sum", "received_currency_rate").alias(
            "received_base"
        ),
    )


def _get_latest_payment_edits(
    spark: SparkSession,
    source: Source,
    windows: DataFrame,
    keys: list[str],
    reviewer: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the reviewer's latest edit per payment and review window, and all versions of those payments.

    Few payments are edited in a review, so both results are materialized and downstream steps read only this subset.
    """
    versions = _load_eligible_payment_versions(spark, source)
    recency_window = Window.partitionBy(*keys, "payment_id").orderBy(
        desc("modified_dt"), desc("row_version_id")
    )
    edits = _filter_reviewer_events_in_window(
        versions, windows, keys, reviewer
    ).withColumn("age", row_number().over(recency_window))
    edits = IdSet.of(edits.filter(col("age") == 1), "payment_id")

    histories = edits.restrict(versions, "payment_id")
    path = scratch_path(spark, "edited-payments")
    histories.write.parquet(path)
    return edits.rows, spark.read.schema(histories.schema).parquet(path)


def _compute_corrections(
    edits: DataFrame,
    histories: DataFrame,
    keys: list[str],
    reviewer: int,
    null_as_zero: bool = True,
) -> DataFrame:
    """Compare each latest edit with the last preceding version by another user. `moved` is the net change in loss.

    The baseline may predate the review window. Deactivating a payment reverses its full value.
    """

    def get_edited_amount(side: str) -> Column:
        is_known = lit(null_as_zero) | col(f"{side}_sum").isNotNull()
        return (
            when(~col("is_active"), 0)
            .when(is_known, col(f"{side}_base"))
            .alias(f"edit_{side}")
        )

    payment_keys = [*keys, "payment_id"]
    edits = edits.select(
        *payment_keys,
        col("row_version_id").alias("edit_id"),
        col("modified_dt").alias("edited_at"),
        get_edited_amount("paid"),
        get_edited_amount("received"),
    )
    is_baseline = (
        (col("modified_by_id") != reviewer) & (col("modified_dt") < col("edited_at"))
    ).eqNullSafe(True)
    baseline_paid, baseline_received = (
        when(is_baseline, col(name)).otherwise(0)
        for name in ("paid_base", "received_base")
    )
    baseline_window = Window.partitionBy(*payment_keys).orderBy(
        is_baseline.desc(), desc("modified_dt"), desc("row_version_id")
    )
    # Each edit also matches its own version, so the inner join retains edits that have no baseline.
    # Unlike an outer join, an inner join allows skewed partitions to be split on the history side.
    return (
        histories.join(edits, ["ticket_id", "payment_id"])
        .filter(is_baseline | (col("row_version_id") == col("edit_id")))
        .withColumn("choice", row_number().over(baseline_window))
        .filter(col("choice") == 1)
        .select(
            *payment_keys,
            "edited_at",
            when(is_baseline, col("modified_dt")).alias("baseline_at"),
            (col("edit_paid") - baseline_paid).cast(PRODUCT_TYPE).alias("paid_delta"),
            (baseline_received - col("edit_received"))
            .cast(PRODUCT_TYPE)
            .alias("received_delta"),
        )
        .withColumn("moved", col("paid_delta") + col("received_delta"))
    )


def _filter_newly_disputed(versions: DataFrame) -> DataFrame:
    """Return payment versions where the dispute flag became true after being false, null or absent."""
    versions = versions.select(*_EDIT_COLUMNS, "is_dispute", "paid_base")
    versions = slice_hot_keys(versions, ["payment_id"], VERSION_ORDER, distinct=True)
    versions = scan(
        versions,
        ["payment_id"],
        VERSION_ORDER,
        previous={"was_on": col("is_dispute").eqNullSafe(True)},
    )
    return versions.filter(col("is_dispute") & ~col("was_on").eqNullSafe(True)).select(
        *_EDIT_COLUMNS, "paid_base"
    )


def _get_refunded_disputes(
    spark: SparkSession,
    source: Source,
    windows: DataFrame,
    keys: list[str],
    reviewer: int,
) -> DataFrame:
    """Return disputes closed as refunded by the reviewer's latest edit. `moved` reduces the loss by the full amount."""
    disputes = read_table(spark, source, "dispute_history")
    recency_window = Window.partitionBy(*keys, "dispute_id").orderBy(
        desc("modified_dt"), desc("row_version_id")
    )
    return (
        _filter_reviewer_events_in_window(
            disputes.filter(col("generation") == "new"), windows, keys, reviewer
        )
        .withColumn("age", row_number().over(recency_window))
        .filter((col("age") == 1) & col("is_active") & (col("status") == "Refunded"))
        .select(
            *keys, (-to_base_currency("dispute_sum", "dispute_sum_rate")).alias("moved")
        )
    )


def _aggregate_reconciliation_mails(
    spark: SparkSession,
    source: Source,
    windows: DataFrame,
    keys: list[str],
    reviewer: int,
    company: Company,
) -> DataFrame:
    """Count distinct emails that stop a hotel payment (`mail_count`) and add the booking's USD price (`mail_sum`)."""
    mail = read_table(spark, source, "ticket_mail")
    tickets = read_table(spark, source, "tickets")
    bookings = read_table(spark, source, "bookings")

    mail = mail.filter(contains_any("subject", company.reconciliation_subjects))
    return (
        _filter_reviewer_events_in_window(mail, windows, keys, reviewer, "created")
        .groupBy(*keys)
        .agg(count_distinct("mail_id").alias("mail_count"))
        .join(tickets, "ticket_id", "left")
        .join(bookings, col("order_item_id") == col("item_id"), "left")
        .select(*keys, "mail_count", col("amount_sell_usd").alias("mail_sum"))
    )


def _get_latest_amendments(
    spark: SparkSession,
    source: Source,
    windows: DataFrame,
    keys: list[str],
    reviewer: int,
) -> DataFrame:
    """Return the latest non-deleted amendment per review window, with its supplier cost savings as `saved_usd`."""
    amendments = read_table(spark, source, "amendments")
    bookings = read_table(spark, source, "bookings")
    rates = read_table(spark, source, "fx_rates")

    prices = bookings.withColumnsRenamed(
        {"item_id": "order_item_id", "amount_buy": "current_buy"}
    )
    recency_window = Window.partitionBy(*keys).orderBy(
        desc("created_dt"), desc("amendment_id")
    )
    latest_amendments = (
        _filter_reviewer_events_in_window(
            amendments.filter(~col("is_row_deleted")),
            windows,
            keys,
            reviewer,
            "created",
        )
        .withColumn("age", row_number().over(recency_window))
        .filter(col("age") == 1)
        .join(prices, "order_item_id", "left")
    )
    penalty, new_price, original_price = map(
        col, ("supplier_penalty", "amount_buy", "original_amount_buy")
    )
    rate = col("usd_rate")
    saved_usd = (
        when(penalty == 0, col("current_buy") * rate)
        .when(penalty.isNotNull(), (original_price - penalty) * rate)
        .when(new_price != 0, (original_price - new_price) * rate)
        .otherwise(0)
    )
    amendments_with_rate = with_exchange_rate(
        latest_amendments, rates, "buy_currency", "created_dt", USD, "usd_rate"
    )
    return amendments_with_rate.select(
        *keys, "amendment_id", saved_usd.cast(TOTAL).alias("saved_usd")
    )


def _get_ticket_edit_runs(
    spark: SparkSession, source: Source, reviewer: int, among: DataFrame | None = None
) -> DataFrame:
    """Return the reviewer's ticket versions, with `run_no` identifying each run of their consecutive edits.

    `baseline` is the latest version by another non-null author with a timestamp strictly before the run started.
    """
    history = read_table(spark, source, "ticket_history")

    author = col("modified_by_id")
    ticket_keys = ["ticket_id"]
    is_reviewer_edit = author.eqNullSafe(reviewer)
    edited_tickets = history.filter(author == reviewer).select("ticket_id").distinct()
    scratch_dir = scratch_path(spark, "ticket-edits")
    (
        edited_tickets
        if among is None
        else edited_tickets.join(among, "ticket_id", "left_semi")
    ).write.parquet(f"{scratch_dir}/tickets")
    edited_tickets = spark.read.schema(edited_tickets.schema).parquet(
        f"{scratch_dir}/tickets"
    )
    versions = history.join(edited_tickets, ticket_keys, "left_semi").select(
        *ticket_keys, *VERSION_ORDER, author, "losses_sum"
    )
    versions.write.parquet(f"{scratch_dir}/histories")
    versions = spark.read.schema(versions.schema).parquet(f"{scratch_dir}/histories")

    lag_columns = {
        "was_own": is_reviewer_edit,
        "previous_at": col("modified_dt"),
        "baseline": when(author != reviewer, struct("modified_dt", "losses_sum")),
    }
    versions = slice_hot_keys(versions, ticket_keys, VERSION_ORDER, distinct=True)
    versions = scan(versions, ticket_keys, VERSION_ORDER, previous=lag_columns)
    # Forward-fill the baseline from each timestamp's first version, where it is strictly earlier, then from each run's.
    group_start_conditions = {
        "instant_no": ~col("previous_at").eqNullSafe(col("modified_dt")),
        "run_no": is_reviewer_edit & ~col("was_own").eqNullSafe(True),
    }
    for group_column, is_group_start in group_start_conditions.items():
        fill_columns = {"held": when(is_group_start, struct("baseline"))}
        versions = scan(
            versions,
            ticket_keys,
            VERSION_ORDER,
            previous=fill_columns,
            totals={group_column: is_group_start.cast("int")},
        )
        baseline = when(is_group_start, col("baseline")).otherwise(col("held.baseline"))
        versions = versions.withColumn("baseline", baseline).drop("held")
    return versions.filter(is_reviewer_edit).select(
        "ticket_id", *VERSION_ORDER, author, "losses_sum", "run_no", "baseline"
    )
