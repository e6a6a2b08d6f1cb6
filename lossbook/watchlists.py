"""Watchlists that supplement the main audit, and the booking and ticket linkage used to investigate them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lit,
    lower,
    nullif,
    regexp_replace,
    sequence,
    struct,
    when,
    zeroifnull,
)

from lossbook.config import (
    AUDITED_CATEGORIES,
    COMPANY_PAID_CONTRACTS,
    DEFAULT_PERIOD,
    WHITE_SPACE,
    Company,
    Period,
)
from lossbook.graphs import connected_components, find_terminal_nodes
from lossbook.labels import label_bookings, ticket_link, with_owner
from lossbook.money import divide, with_dollar_rate
from lossbook.publishing import only_written, publish, publish_partitions, recover
from lossbook.scans import scan, slice_hot_keys
from lossbook.skipping import IdSet
from lossbook.storage import names_in, scratch_path
from lossbook.tables import TOTAL, Source, read_table

__all__ = [
    "cancelled_extract",
    "cancelled_follow_up",
    "unlinked_bookings",
    "original_booking_candidates",
    "rebooking_chain_roots",
    "linked_ticket_cases",
]

_STAY = ["guest", "arrival_date", "departure_date"]


def cancelled_extract(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    company: Company = Company(),
) -> DataFrame:
    """Publish compensated bookings that were later cancelled for free, making the compensation recoverable.

    The output is a single extract sorted by descending loss. Each run, usually over a wider period, overwrites it.
    """
    extract = _compensated_then_cancelled(spark, source, period, company).select(
        "ticket_id",
        "order_id",
        "losses",
        "supplier_id",
        "cancellation_reason",
        "cancelled_at",
        "first_payout_at",
        "owner",
        "team_name",
        "db_type",
        "perimeter",
        "route",
        "external_id",
        ticket_link(company).alias("ticket_link"),
    )
    path = f"{out_dir or scratch_path(spark, 'output')}/cancelled_extract"
    return publish(extract.orderBy(desc("losses"), "ticket_id"), path)


def cancelled_follow_up(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    as_of: date = DEFAULT_PERIOD.end,
    first_day: date | None = None,
    company: Company = Company(),
) -> DataFrame:
    """Classify each free cancellation as compensation returned, replacement stay cancelled, or pending.

    Writes the `pending` tickets and each perimeter's `next_start` watermark: its earliest pending cancellation date,
    or the day after `as_of`. A run without `first_day` resumes from the watermark, so no pending ticket is skipped.
    """
    bookings = read_table(spark, source, "bookings")
    folder = f"{out_dir or scratch_path(spark, 'output')}/cancelled_follow_up"
    recover(spark, f"{folder}/next_start")
    starts = spark.createDataFrame([], "db_type string, next_start date")
    if first_day is None and "next_start" in names_in(spark, folder):
        starts = spark.read.schema(starts.schema).parquet(f"{folder}/next_start")
    first_day = first_day or DEFAULT_PERIOD.start
    earliest_start = min(
        first_day, as_of, starts.agg(F.min("next_start")).first()[0] or as_of
    )

    cancelled_on = col("cancelled_at").cast("date")
    tickets = _compensated_then_cancelled(
        spark, source, Period(earliest_start, as_of), company
    )
    tickets = tickets.join(starts, "db_type", "left").filter(
        cancelled_on >= coalesce("next_start", lit(first_day))
    )
    replacements = (
        bookings.filter(
            col("parent_item_id").isNotNull()
            & ~col("parent_link_deleted").eqNullSafe(True)
        )
        .filter(col("parent_item_id") != col("item_id"))
        .groupBy(col("parent_item_id").alias("order_item_id"))
        .agg(
            count("*").alias("alternatives"),
            count_if(~col("status").eqNullSafe("cancelled")).alias("open_alternatives"),
        )
    )
    outcome = (
        when(col("losses_sum") <= 0, "returned")
        .when(
            (col("alternatives") > 0) & (col("open_alternatives") == 0),
            "alternative_cancelled",
        )
        .otherwise("pending")
    )
    is_pending = col("outcome") == "pending"
    classified = (
        tickets.join(replacements.hint("rebalance"), "order_item_id", "left")
        .fillna(0, ["alternatives", "open_alternatives"])
        .withColumn("outcome", outcome)
        .select(
            "ticket_id",
            "db_type",
            "cancelled_at",
            "losses",
            "owner",
            "alternatives",
            "open_alternatives",
            "outcome",
            when(is_pending, datediff(lit(as_of), cancelled_on)).alias("days_pending"),
        )
    )
    scratch_dir = scratch_path(spark, "cancellations")
    classified.write.parquet(scratch_dir)
    classified = spark.read.schema(classified.schema).parquet(scratch_dir)

    publish(classified.filter(is_pending), f"{folder}/pending")
    next_starts = classified.groupBy("db_type").agg(
        F.min(when(is_pending, cancelled_on)).alias("next_start")
    )
    watermarks = next_starts.withColumn(
        "next_start", coalesce("next_start", date_add(lit(as_of), 1))
    )
    publish_partitions(watermarks, f"{folder}/next_start", db_type=only_written)
    return classified.join(next_starts.hint("rebalance"), "db_type").select(
        *classified.columns, "next_start"
    )


def unlinked_bookings(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    period: Period = DEFAULT_PERIOD,
    contracts: Sequence[int] = COMPANY_PAID_CONTRACTS,
    company: Company = Company(),
) -> DataFrame:
    """Publish the fraud watchlist of company-paid bookings that are not linked to an original booking.

    These are suspicious because the company pays only for replacement stays.
    """
    bookings = read_table(spark, source, "bookings")
    extract = (
        _company_paid_without_original(bookings, period, contracts, company)
        .withColumn(
            "order_link",
            concat(
                lit(company.site(company.foreign_perimeter) + "orders/"), "order_id"
            ),
        )
        .withColumn("created_date", col("created_at").cast("date"))
        .select(
            "item_id",
            "order_link",
            "created_date",
            "arrival_date",
            "departure_date",
            "amount_sell_usd",
            "status",
            "hotel_id",
            "hotel_name",
            "supplier_id",
            "partner_order_ref",
            "contract_name",
            "created_at",
        )
    )
    path = f"{out_dir or scratch_path(spark, 'output')}/unlinked_bookings/period={period.label}"
    return publish(extract.orderBy("created_at", "item_id"), path).drop("created_at")


def original_booking_candidates(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    contracts: Sequence[int] = COMPANY_PAID_CONTRACTS,
    max_days: int = 3,
    company: Company = Company(),
) -> DataFrame:
    """Match each booking on the fraud watchlist to the same guest's earlier booking that it most likely replaces.

    A candidate's arrival and departure dates must each be within `max_days`. A pairwise self-join is avoided because
    millions of bookings can share a placeholder guest name. Instead, each replacement is inserted into the timeline
    of every matching stay, and an ordered scan yields the number of preceding originals and the latest one.
    """
    bookings = read_table(spark, source, "bookings")
    guest_name = nullif(btrim("guest_name", lit(WHITE_SPACE)), lit(""))
    bookings = bookings.withColumn(
        "guest", regexp_replace(lower(guest_name), f"[{WHITE_SPACE}]+", " ")
    )
    unlinked = _company_paid_without_original(bookings, period, contracts, company)
    replacements = unlinked.select("item_id", "created_at", *_STAY).dropna()

    scratch_dir = scratch_path(spark, "originals")
    originals = (
        bookings.filter(~col("contract_id").isin(*contracts).eqNullSafe(True))
        .select(*replacements.columns)
        .dropna()
        .join(
            replacements.select("guest").distinct().hint("rebalance"),
            "guest",
            "left_semi",
        )
    )
    originals.write.parquet(f"{scratch_dir}/stays")
    originals = spark.read.schema(originals.schema).parquet(f"{scratch_dir}/stays")

    departure_gap = F.abs(datediff("departure_date", "leaves"))
    replacement_events = (
        replacements.withColumn(
            "shift", explode(sequence(lit(-max_days), lit(max_days)))
        )
        .withColumn("arrival_date", date_add("arrival_date", "shift"))
        .withColumnRenamed("departure_date", "leaves")
        .join(originals.select(*_STAY).distinct(), ["guest", "arrival_date"])
        .filter(departure_gap <= max_days)
        .select(
            *replacements.columns, (F.abs("shift") + departure_gap).alias("day_gap")
        )
    )
    events = replacement_events.unionByName(
        originals, allowMissingColumns=True
    ).withColumns(
        {
            "is_original": col("day_gap").isNull(),
            "descending_id": bitwise_not("item_id"),
        }
    )
    events.write.parquet(f"{scratch_dir}/events")
    events = spark.read.schema(events.schema).parquet(f"{scratch_dir}/events")

    # On timestamp ties, replacements sort first so only strictly earlier originals count, and the lowest ID sorts last.
    order_cols = ["created_at", "is_original", "descending_id"]
    is_original = col("is_original")
    scanned_events = scan(
        slice_hot_keys(events, _STAY, order_cols),
        _STAY,
        order_cols,
        previous={"latest": when(is_original, struct("created_at", "descending_id"))},
        totals={"earlier": is_original.cast("int")},
    )
    best_match = F.max(struct(-col("day_gap"), "latest")).latest
    matches = (
        scanned_events.filter(~is_original & (col("earlier") > 0))
        .groupBy("item_id")
        .agg(
            F.sum("earlier").alias("candidates"),
            bitwise_not(best_match.descending_id).alias("original_item_id"),
            F.min("day_gap").alias("day_gap"),
        )
    )
    return (
        unlinked.select("item_id")
        .join(matches, "item_id", "left")
        .fillna(0, ["candidates"])
    )


def rebooking_chain_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each replacement booking's parent chain to a 'root', a 'missing' booking, or a cycle ('loop')."""
    bookings = read_table(spark, source, "bookings")
    linked = bookings.filter(
        col("parent_item_id").isNotNull() & ~col("parent_link_deleted").eqNullSafe(True)
    )
    terminal_nodes = find_terminal_nodes(
        linked.select("item_id", "parent_item_id").toDF("node", "target")
    )
    roots = bookings.select(
        col("item_id").alias("target"), "order_id", lit(True).alias("is_booking")
    )
    outcome = (
        when(col("is_booking"), "root")
        .when(col("target").isNull(), "loop")
        .otherwise("missing")
    )
    return terminal_nodes.join(roots, "target", "left").select(
        col("node").alias("item_id"),
        outcome.alias("outcome"),
        col("target").alias("root_item_id"),
        col("order_id").alias("root_order_id"),
        col("depth").cast("int"),
    )


def linked_ticket_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Group tickets transitively linked by a shared booking or email into cases, and sum each case's losses.

    A loss split over several tickets can stay under the review threshold in each and exceed it as a case.
    """
    tickets = read_table(spark, source, "tickets")
    mail = read_table(spark, source, "ticket_mail")

    by_mail = (
        mail.select("mail_id", "ticket_id")
        .distinct()
        .join(tickets.select("ticket_id"), "ticket_id", "left_semi")
    )
    links = (
        tickets.select(
            "ticket_id",
            lit("booking").alias("kind"),
            col("order_item_id").alias("link"),
        )
        .unionByName(
            by_mail.select(
                "ticket_id", lit("mail").alias("kind"), col("mail_id").alias("link")
            )
        )
        .dropna()
    )
    # Connect each group as a star around its lowest ticket ID to avoid generating all pairwise edges.
    hubs = links.groupBy("kind", "link").agg(
        F.min("ticket_id").alias("b"), count("*").alias("members")
    )
    edges = links.join(
        hubs.filter(col("members") > 1).hint("rebalance"), ["kind", "link"]
    )
    components = connected_components(
        edges.select(col("ticket_id").alias("a"), "b")
    ).toDF("ticket_id", "component")

    members = tickets.join(components, "ticket_id", "left").select(
        "ticket_id", coalesce("component", "ticket_id").alias("component"), "losses_sum"
    )
    path = scratch_path(spark, "case-members")
    members.write.parquet(path)
    members = spark.read.schema(members.schema).parquet(path)
    cases = members.groupBy("component").agg(
        F.min("ticket_id").alias("case_id"),
        count("*").alias("case_size"),
        zeroifnull(F.sum("losses_sum")).cast(TOTAL).alias("case_losses"),
    )
    return members.join(cases.hint("rebalance"), "component").select(
        "ticket_id", "case_id", "case_size", "case_losses"
    )


def _compensated_then_cancelled(
    spark: SparkSession, source: Source, period: Period, company: Company
) -> DataFrame:
    """Return tickets whose booking the customer cancelled for free after the first payout was recorded."""
    tickets = read_table(spark, source, "tickets")
    bookings = read_table(spark, source, "bookings")
    payment_history = read_table(spark, source, "payment_history")
    rates = read_table(spark, source, "fx_rates")
    teams = read_table(spark, source, "team_history")

    cancelled = bookings.filter(
        (col("status") == "cancelled")
        & col("cancellation_reason").isin("user", "partner")
        & period.holds("cancelled_at")
        & (col("cancelled_at") < col("free_cancellation_before"))
    )
    candidates = (
        tickets.filter(
            col("category").isin(*AUDITED_CATEGORIES) & (col("compensation_sum") > 0)
        )
        .join(label_bookings(cancelled, company), "order_item_id")
        .select(
            "ticket_id",
            "db_type",
            "owner_id",
            "created_dt",
            "losses_sum",
            "order_item_id",
            "order_id",
            "supplier_id",
            "cancellation_reason",
            "cancelled_at",
            "perimeter",
            "route",
            "external_id",
        )
    )
    candidates = IdSet.of(candidates, "ticket_id")
    first_payouts = (
        candidates.restrict(payment_history, "ticket_id")
        .filter(col("is_active") & (col("compensation_type") == "Money paid"))
        .groupBy("ticket_id")
        .agg(F.min("version_created_at").alias("first_payout_at"))
    )
    matched = candidates.rows.join(first_payouts, "ticket_id").filter(
        col("first_payout_at") < col("cancelled_at")
    )
    enriched = with_dollar_rate(
        with_owner(matched, teams), rates, "first_payout_at", company.base_currency
    )
    return enriched.withColumn(
        "losses", divide(col("losses_sum"), col("dollar_rate"), 0)
    )


def _company_paid_without_original(
    bookings: DataFrame, period: Period, contracts: Sequence[int], company: Company
) -> DataFrame:
    """Return completed international bookings on a company-paid contract that have no active parent link."""
    return bookings.filter(
        col("contract_id").isin(*contracts)
        & (col("perimeter") == company.foreign_perimeter)
        & period.holds("created_at")
        & (col("status") == "completed")
        & (col("parent_item_id").isNull() | col("parent_link_deleted"))
    )
