"""Per-ticket payouts and refunds in USD, with reports on losses and exchange rates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    last,
    lit,
    lower,
    percentile_approx,
    row_number,
    struct,
    trunc,
    when,
    zeroifnull,
)

from lossbook.config import (
    AUDITED_CATEGORIES,
    DEFAULT_PERIOD,
    LOYALTY_TYPES,
    Company,
    Period,
    Thresholds,
)
from lossbook.labels import with_owner
from lossbook.money import USD, divide, with_dollar_rate, with_exchange_rate
from lossbook.skipping import IdSet, get_full_histories
from lossbook.tables import TOTAL, Source, read_table

__all__ = [
    "ticket_money",
    "team_loss_rollup",
    "payments_in_usd",
    "missing_rate_report",
    "approx_loss_quantiles",
]


def ticket_money(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    amendment_fanout: bool = False,
) -> DataFrame:
    """Return the USD payout, refund and loss of each ticket resolved in the period with payments or amended amounts.

    `amendment_fanout` counts payments once per amendment, to reconcile with reports that have this join fan-out.
    """
    tickets = _tickets_with_payments_and_amendments(
        spark, source, period, amendment_fanout
    )
    return tickets.select("ticket_id", "resolve_date", "payout", "refund", "losses")


def team_loss_rollup(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Aggregate losses and review workload by month, team and owner, with subtotals at every level."""
    teams = read_table(spark, source, "team_history")
    group_cols = ["report_month", "team_name", "owner"]
    amount_cols = ["payout", "refund", "losses"]
    sum_exprs = [F.sum(name).cast(TOTAL).alias(name) for name in amount_cols]
    # Pre-aggregate by owner, because a rollup duplicates its input once per grouping level.
    owner_totals = (
        with_owner(_tickets_with_payments_and_amendments(spark, source, period), teams)
        .fillna("unknown", ["team_name", "owner"])
        .withColumn("report_month", trunc("resolve_date", "month"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("tickets"),
            count_if(thresholds.beyond()).alias("beyond_threshold"),
            *sum_exprs,
        )
    )
    level = grouping_id()
    grain = (
        when(level == 0, "owner")
        .when(level == 1, "team")
        .when(level == 3, "month")
        .otherwise("total")
    )
    rollup_df = owner_totals.rollup(*group_cols).agg(
        grain.alias("grain"),
        F.sum("tickets").alias("tickets"),
        F.sum("beyond_threshold").alias("beyond_threshold"),
        *sum_exprs,
    )
    return rollup_df.select(
        "grain", *group_cols, "tickets", "beyond_threshold", *amount_cols
    )


def payments_in_usd(
    spark: SparkSession, source: Source, *, company: Company = Company()
) -> DataFrame:
    """Convert each payment to USD using both the audit and ledger methods, and report the difference."""
    versions = read_table(spark, source, "payment_history")
    rates = read_table(spark, source, "fx_rates")

    payments = current_payments(versions).filter(col("paid") | col("received"))
    payments = with_exchange_rate(
        payments, rates, "currency", "modified_dt", USD, "usd_rate"
    )
    usd_by_pair = (col("amount") * col("usd_rate")).cast(TOTAL)
    usd_via_base = divide(col("amount") * col("own_rate"), col("dollar_rate"))
    return with_dollar_rate(
        payments, rates, "modified_dt", company.base_currency
    ).select(
        "payment_id",
        "ticket_id",
        col("modified_dt").cast("date").alias("rate_date"),
        "currency",
        "amount",
        usd_by_pair.alias("usd_by_pair"),
        usd_via_base.alias("usd_via_base"),
        (usd_by_pair - usd_via_base).cast(TOTAL).alias("gap"),
        col("usd_rate").isNull().alias("rate_missing"),
    )


def missing_rate_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report missing exchange rates that make the audit count payments as 0, and estimate the omitted USD amount."""
    versions = read_table(spark, source, "payment_history")
    rates = read_table(spark, source, "fx_rates")

    missing_rates = (
        with_usd_amounts(current_payments(versions), rates)
        .filter(col("counted") & (zeroifnull("usd_rate") == 0))
        .groupBy(col("modified_dt").cast("date").alias("rate_date"), "currency")
        .agg(
            count("*").alias("payments"),
            count_distinct("ticket_id").alias("tickets"),
            F.sum("amount").cast(TOTAL).alias("amount"),
        )
    )
    published_rates = rates.filter(
        (col("currency_to") == USD) & (col("avg_rate") > 0)
    ).select(
        col("actual_date").alias("rate_date"),
        col("currency_from").alias("currency"),
        struct("actual_date", "avg_rate").alias("rate"),
    )
    # There is one row per currency and day, so each window partition is bounded by the number of days.
    prior_days = (
        Window.partitionBy("currency")
        .orderBy("rate_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Split the amount so the estimate is rounded only once; Spark would first round the full product to six decimals.
    # Whole millions times a rate are exact in cents, and the remainder's precision is low enough to keep its scale.
    remainder = col("amount") % 1_000_000
    rate = col("rate.avg_rate")
    estimate = ((col("amount") - remainder) * rate).cast(TOTAL) + (
        remainder * rate
    ).cast(TOTAL)
    return (
        missing_rates.unionByName(published_rates, allowMissingColumns=True)
        .withColumn("rate", last("rate", ignorenulls=True).over(prior_days))
        .filter(col("payments").isNotNull())
        .withColumns(
            {
                "last_rate_date": col("rate.actual_date"),
                "estimated_usd": estimate.cast(TOTAL),
            }
        )
        .drop("rate")
    )


def approx_loss_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    accuracy: int = 10_000,
    company: Company = Company(),
) -> DataFrame:
    """Estimate monthly loss quantiles per perimeter, to check whether the review thresholds are still appropriate.

    Each quantile is an observed loss with a rank error of at most 1 / `accuracy` of the month's ticket count.
    """
    tickets = read_table(spark, source, "tickets")
    rates = read_table(spark, source, "fx_rates")

    probs = {"p05": 0.05, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    tickets = tickets.filter(
        (col("product") == "Hotel") & col("category").isin(*AUDITED_CATEGORIES)
    )
    loss = divide(col("losses_sum"), col("dollar_rate"))
    return (
        with_dollar_rate(
            tickets.dropna(subset="losses_sum"),
            rates,
            "resolve_dt",
            company.base_currency,
            "inner",
        )
        .groupBy("db_type", trunc("resolve_dt", "month").alias("report_month"))
        .agg(
            count("*").alias("tickets"),
            percentile_approx(loss, list(probs.values()), accuracy).alias("found"),
        )
        .withColumns({name: col("found")[index] for index, name in enumerate(probs)})
        .drop("found")
    )


def _tickets_with_payments_and_amendments(
    spark: SparkSession, source: Source, period: Period, amendment_fanout: bool = False
) -> DataFrame:
    """Join resolved tickets to payments and amendments, each pre-aggregated by ticket to avoid join fan-out."""
    tickets = resolved_tickets(read_table(spark, source, "tickets"), period)
    ticket_ids = IdSet.of(tickets.select("ticket_id"))
    versions = get_full_histories(
        read_table(spark, source, "payment_history"), ticket_ids, "payment_id"
    )
    amendments = ticket_ids.restrict(
        read_table(spark, source, "amendments"), "ticket_id"
    )
    rates = read_table(spark, source, "fx_rates")

    payment_totals = (
        with_usd_amounts(current_payments(versions), rates)
        .filter(col("counted"))
        .groupBy("ticket_id")
        .agg(F.sum("payout").alias("payout"), F.sum("refund").alias("refund"))
    )
    fanout_factor = (
        coalesce(col("amendments").cast("int"), lit(1)) if amendment_fanout else 1
    )
    return (
        tickets.join(payment_totals, "ticket_id", "left")
        .join(latest_amendments(amendments), "ticket_id", "left")
        .filter(col("payout").isNotNull() | col("sets_amounts"))
        .withColumns(
            {
                name: zeroifnull(col(name) * fanout_factor).cast(TOTAL)
                for name in ("payout", "refund")
            }
        )
        .withColumn("losses", (col("payout") - col("refund")).cast(TOTAL))
        .withColumn("resolve_date", col("resolve_dt").cast("date"))
    )


def resolved_tickets(tickets: DataFrame, period: Period) -> DataFrame:
    """Return hotel tickets in the audited payout categories that were resolved in the period."""
    is_audited = (col("product") == "Hotel") & col("category").isin(*AUDITED_CATEGORIES)
    return tickets.filter(is_audited & period.holds("resolve_dt"))


def current_payments(versions: DataFrame) -> DataFrame:
    """Return each payment's latest version, with its direction and the matching `amount`, `currency` and `own_rate`.

    String columns are reduced to flags before the shuffle. Apply filters after this deduplication, so that a stale
    version is never selected as the latest.
    """
    is_paid = col("compensation_type").eqNullSafe("Money paid")
    is_received = col("compensation_type").eqNullSafe("Money received")

    def select_by_direction(field: str) -> Column:
        return when(is_paid, col(f"paid_{field}")).when(
            is_received, col(f"received_{field}")
        )

    payment_type = col("payment_type")
    enriched_df = versions.withColumns(
        {
            "paid": is_paid,
            "received": is_received,
            "amount": select_by_direction("sum"),
            "currency": select_by_direction("currency"),
            "own_rate": select_by_direction("currency_rate"),
            "eligible": ~payment_type.isin(*LOYALTY_TYPES),
            "by_credit": lower("payment_method")
            .contains("credit line")
            .eqNullSafe(True),
            "is_refund": payment_type.eqNullSafe("Refund"),
            "is_additional": payment_type.eqNullSafe("Additional payment"),
            "to_client": col("payment_party_type") == "Client",
        }
    )
    latest_first = Window.partitionBy("payment_id").orderBy(
        desc("modified_dt"), desc("row_version_id")
    )
    return (
        enriched_df.withColumn("age", row_number().over(latest_first))
        .filter(col("age") == 1)
        .drop("age")
    )


def with_usd_amounts(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the `counted` flag and each current payment's USD contribution to its ticket's `payout` and `refund`.

    Each payment is converted at the rate for its version date and rounded before aggregation. A payment with no
    rate contributes 0. Inactive payments are included.
    """
    is_counted = (col("eligible") & (col("amount") > 0)).eqNullSafe(True)
    usd_amount = zeroifnull(col("amount") * col("usd_rate")).cast(TOTAL)
    return with_exchange_rate(
        payments, rates, "currency", "modified_dt", USD, "usd_rate"
    ).withColumns(
        {
            "counted": is_counted,
            "payout": when(is_counted & col("paid"), usd_amount).otherwise(0),
            "refund": when(is_counted & col("received"), usd_amount).otherwise(0),
        }
    )


def latest_amendments(amendments: DataFrame) -> DataFrame:
    """Aggregate non-deleted amendments per ticket: their count, the latest values, and whether any sets an amount."""
    latest = F.max(
        struct(
            "created_dt", "amendment_id", "amount_buy", "supplier_penalty", "is_synced"
        )
    )
    return (
        amendments.filter(~col("is_row_deleted").eqNullSafe(True))
        .groupBy("ticket_id")
        .agg(
            count("*").alias("amendments"),
            bool_or(
                coalesce("amount_buy", "amount_sell", "supplier_penalty").isNotNull()
            ).alias("sets_amounts"),
            latest.amount_buy.alias("amend_buy"),
            latest.supplier_penalty.alias("amend_penalty"),
            latest.is_synced.alias("amend_synced"),
        )
    )
