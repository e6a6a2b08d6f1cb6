"""Threshold analysis: find the minimum loss at which a ticket is worth reviewing manually.

Each analysis accepts the named job's stored output as `dataset`, or builds it from the source tables.
Tickets with a null loss are excluded. Unpartitioned windows run only over small aggregated results, never
over ticket-level data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    count,
    count_if,
    explode,
    get,
    inline,
    lead,
    lit,
    percentile_approx,
    stack,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lossbook import attribution, ledger
from lossbook.config import DEFAULT_REVIEWER, Company, Period, Thresholds
from lossbook.publishing import publish, replacing
from lossbook.scans import scan, slice_hot_keys
from lossbook.session import run_concurrently
from lossbook.storage import scratch_path
from lossbook.tables import TOTAL, Source

__all__ = [
    "threshold_study",
    "bucket_review_value",
    "approx_bucket_impact",
    "threshold_policies",
    "threshold_sweep",
    "loss_pareto",
    "brand_efficiency",
    "savings_coverage",
]

# Each policy reviews the tickets at or beyond its thresholds.
POLICIES = {
    "all": Thresholds(high=0, low=0),
    "option_1": Thresholds(high=700, low=-30),
    "option_2": Thresholds(high=500, low=Decimal("-0.01")),
    "adopted": Thresholds(high=500, low=-50),
}
# The length of the research period.
RESEARCH_MONTHS, RESEARCH_WEEKS = 13, 56
SAVING_KINDS = ("mail", "dispute", "ora")


@dataclass(frozen=True)
class LossBuckets:
    """USD loss buckets, numbered in ascending order from 1. A loss of exactly 0 has its own bucket."""

    edges: tuple[int, ...] = (
        -1000,
        -100,
        -50,
        -30,
        0,
        *range(100, 1001, 100),
        1500,
        5000,
    )
    include_lower_edge: bool = True

    def __post_init__(self) -> None:
        if 0 not in self.edges or list(self.edges) != sorted(set(self.edges)):
            raise ValueError("bucket edges must rise strictly and include 0")

    def number(self, losses: str = "losses") -> Column:
        """Return the bucket number: 1 plus the number of edges crossed, with 0 acting as two edges (>= 0 and > 0)."""
        loss = F.col(losses)
        edge_checks = [
            loss >= edge if self.include_lower_edge else loss > edge
            for edge in self.edges
            if edge != 0
        ]
        return sum(
            (check.cast("int") for check in (loss >= 0, loss > 0, *edge_checks)), lit(1)
        )

    def lower_edge(self, bucket_col: str = "bucket") -> Column:
        """Return the lower edge for a bucket number, or null for the first bucket, which is unbounded below."""
        return get(lit(sorted([*self.edges, 0])), F.col(bucket_col) - 2)


def threshold_study(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    ranges: Sequence[Period] = ledger.RESEARCH_RANGES,
    reviewer: int = DEFAULT_REVIEWER,
    policies: Mapping[str, Thresholds] = POLICIES,
    months: int = RESEARCH_MONTHS,
    weeks: int = RESEARCH_WEEKS,
    company: Company = Company(),
) -> DataFrame:
    """Run the full study from the edit histories and return each policy's review workload and missed amounts.

    The stored `research_base` provides both the cohort and its losses. All intermediate datasets and reports are
    written to `<out_dir>/threshold_study`.
    """
    path = f"{out_dir or scratch_path(spark, 'output')}/threshold_study"
    missed = {"unreviewed_adj_losses": "adj_losses"} | {
        f"missed_{kind}_sum": f"{kind}_sum" for kind in SAVING_KINDS
    }
    with replacing(spark, path) as folder:
        base = ledger.research_base(
            spark, source, folder, ranges=ranges, company=company
        )
        cohort = base.select(
            "ticket_id", F.col("report_dt").alias("state_date"), "losses", "adj_losses"
        )
        tickets = attribution.build_research_dataset(
            spark, source, cohort, reviewer, company, savings=True
        )
        tickets = tickets.select(
            *attribution.SAVINGS_COLUMNS, "report_month", "report_week", "adj_losses"
        )
        tickets = publish(tickets, f"{folder}/savings_dataset")
        tables = {
            "correction_dataset": tickets.select(*attribution.CORRECTION_COLUMNS),
            "loss_ranges": bucket_review_value(spark, source, dataset=tickets),
            "loss_pareto": loss_pareto(spark, source, dataset=base),
            "brand_efficiency": brand_efficiency(
                spark, source, dataset=tickets, months=months
            ),
            "savings_coverage": savings_coverage(spark, source, dataset=tickets),
            "policies": _policy_table(tickets, policies, months, weeks, missed),
        }
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, f"{folder}/{name}")
                for name, df in tables.items()
            ),
        )
    return spark.read.parquet(f"{path}/policies")


def bucket_review_value(
    spark: SparkSession,
    source: Source,
    *,
    dataset: DataFrame | None = None,
    buckets: LossBuckets = LossBuckets(),
    company: Company = Company(),
) -> DataFrame:
    """Compute the error rate, error impact and review value for each loss bucket of `correction_dataset`.

    The value of reviewing one ticket is the error rate times the median impact. A mean-based value is included
    as a cross-check.
    """
    tickets = _research_tickets(spark, source, dataset, company)
    counts = tickets.groupBy(buckets.number().alias("bucket"), "gross").agg(
        count("*").alias("copies")
    )
    path = scratch_path(spark, "corrections")
    counts.write.parquet(path)
    counts = spark.read.schema(counts.schema).parquet(path)

    gross, frequency, running_count, errors = map(
        F.col, ("gross", "copies", "through", "errors")
    )
    totals = counts.groupBy("bucket").agg(
        F.sum(frequency).alias("tickets"),
        F.sum(when(gross > 0, frequency).otherwise(0)).alias("errors"),
        F.sum(gross * frequency).cast("double").alias("gross_sum"),
    )
    # Spark's built-in median holds a whole group in one task, so locate the middle values with a running count.
    sliced_counts = slice_hot_keys(counts.filter(gross > 0), ["bucket"], ["gross"])
    # The totals are safe to broadcast: one row per bucket, regardless of the number of tickets.
    medians = (
        scan(sliced_counts, ["bucket"], ["gross"], totals={"through": frequency})
        .join(broadcast(totals), "bucket")
        .filter(errors.between(2 * (running_count - frequency), 2 * running_count))
        .groupBy("bucket")
        .agg(avg(gross).cast("double").alias("median_impact"))
    )
    error_rate = errors / F.col("tickets")
    mean_impact = try_divide("gross_sum", errors)
    return totals.join(medians, "bucket", "left").select(
        "bucket",
        buckets.lower_edge().alias("lower_edge"),
        "tickets",
        "errors",
        error_rate.alias("error_rate"),
        "median_impact",
        mean_impact.alias("mean_impact"),
        zeroifnull(error_rate * F.col("median_impact")).alias("rvi_median"),
        zeroifnull(error_rate * mean_impact).alias("rvi_mean"),
    )


def approx_bucket_impact(
    spark: SparkSession,
    source: Source,
    *,
    dataset: DataFrame | None = None,
    buckets: LossBuckets = LossBuckets(),
    accuracy: int = 1000,
    company: Company = Company(),
) -> DataFrame:
    """Estimate the review value per brand and loss bucket in a single pass.

    Uses an approximate median with a relative rank error of at most 1 / `accuracy`.
    """
    error_amount = when(F.col("gross") > 0, F.col("gross"))
    return (
        _research_tickets(spark, source, dataset, company)
        .groupBy("brand", buckets.number().alias("bucket"))
        .agg(
            count("*").alias("tickets"),
            count(error_amount).alias("errors"),
            percentile_approx(error_amount, 0.5, accuracy).alias("median_impact"),
        )
        .withColumn(
            "rvi_median",
            zeroifnull(F.col("errors") / F.col("tickets") * F.col("median_impact")),
        )
    )


def threshold_policies(
    spark: SparkSession,
    source: Source,
    *,
    dataset: DataFrame | None = None,
    policies: Mapping[str, Thresholds] = POLICIES,
    baseline: str = "option_1",
    months: int = RESEARCH_MONTHS,
    weeks: int = RESEARCH_WEEKS,
    company: Company = Company(),
) -> DataFrame:
    """Compute each policy's review workload and missed corrections, and compare both with the `baseline` policy."""
    if baseline not in policies:
        raise ValueError(f"the baseline {baseline} is not among the policies")

    def subtract_baseline(name: str) -> Column:
        return F.col(name) - F.max(when(F.col("policy") == baseline, F.col(name))).over(
            Window.partitionBy()
        )

    return (
        _policy_table(
            _research_tickets(spark, source, dataset, company),
            policies,
            months,
            weeks,
            {},
        )
        .drop("missed_errors")
        .withColumn("extra_reviewed", subtract_baseline("reviewed"))
        .withColumn("extra_missed_net", subtract_baseline("missed_net").cast(TOTAL))
    )


def threshold_sweep(
    spark: SparkSession,
    source: Source,
    *,
    dataset: DataFrame | None = None,
    thresholds: Thresholds = Thresholds(),
    company: Company = Company(),
) -> DataFrame:
    """Compute the review workload and corrections caught using each distinct positive loss as the upper threshold.

    The lower threshold is held fixed.
    """
    losses = F.col("losses")
    is_reviewable = (losses > 0) | (losses <= thresholds.low)
    steps = (
        _research_tickets(spark, source, dataset, company)
        .groupBy(
            is_reviewable.alias("on_curve"), when(losses > 0, losses).alias("threshold")
        )
        .agg(
            count("*").alias("tickets"),
            count_if(F.col("gross") > 0).alias("errors"),
            zeroifnull(F.sum("gross")).alias("gross"),
        )
    )
    path = scratch_path(spark, "threshold-steps")
    steps.write.parquet(path)
    steps = spark.read.schema(steps.schema).parquet(path)
    total_tickets, total_gross = steps.agg(F.sum("tickets"), F.sum("gross")).first()

    # The lower-threshold row has a null `threshold`, so it sorts first and is included in every running total.
    keys, order_cols = ["on_curve"], ["descending"]
    steps = slice_hot_keys(
        steps.withColumn("descending", -F.col("threshold")), keys, order_cols
    )
    totals = {
        "reviewed": F.col("tickets"),
        "errors_caught": F.col("errors"),
        "gross_caught": F.col("gross"),
    }
    return (
        scan(steps, keys, order_cols, totals=totals)
        .dropna(subset="threshold")
        .select(
            "threshold",
            "reviewed",
            "errors_caught",
            F.col("gross_caught").cast(TOTAL),
            try_divide("reviewed", lit(total_tickets).cast("double")).alias(
                "reviewed_share"
            ),
            try_divide("gross_caught", lit(total_gross).cast("double")).alias(
                "gross_share"
            ),
        )
    )


def loss_pareto(
    spark: SparkSession,
    source: Source,
    *,
    dataset: DataFrame | None = None,
    buckets: LossBuckets = LossBuckets(),
    company: Company = Company(),
) -> DataFrame:
    """Compute the cumulative distribution of adjusted losses in `research_base` over the positive loss buckets.

    Shares accumulate from the smallest losses, which are the ones a threshold leaves unreviewed.
    """
    tickets = (
        ledger.research_base(spark, source, company=company)
        if dataset is None
        else dataset
    )
    grand_total = F.sum("adj_losses").over(Window.partitionBy()).cast("double")
    return (
        tickets.filter(F.col("losses") > 0)
        .groupBy(buckets.number().alias("bucket"))
        .agg(
            count("*").alias("tickets"),
            zeroifnull(F.sum("adj_losses")).cast(TOTAL).alias("adj_losses"),
        )
        .select(
            buckets.lower_edge().alias("lower_edge"),
            "tickets",
            "adj_losses",
            (F.col("adj_losses").cast("double") / F.col("tickets")).alias(
                "mean_adj_losses"
            ),
            try_divide("adj_losses", grand_total).alias("share"),
            try_divide(
                F.sum("adj_losses").over(Window.orderBy("bucket")), grand_total
            ).alias("cumulative_share"),
        )
    )


def brand_efficiency(
    spark: SparkSession,
    source: Source,
    *,
    dataset: DataFrame | None = None,
    limits: Sequence[int] = (200, 500, 700),
    months: int = RESEARCH_MONTHS,
    company: Company = Company(),
) -> DataFrame:
    """Sum each brand's gross corrections above and below each loss limit, for tickets with positive losses.

    Used to assess whether a brand needs its own threshold.
    """
    is_reviewed = F.col("losses") >= F.col("loss_limit")
    gross_above = F.col("gross_above")
    marginal_gain = gross_above - lead(gross_above).over(
        Window.partitionBy("brand").orderBy("loss_limit")
    )
    return (
        _research_tickets(spark, source, dataset, company)
        .filter(F.col("losses") > 0)
        .withColumn("loss_limit", explode(lit(list(limits))))
        .groupBy("brand", "loss_limit")
        .agg(
            count_if(is_reviewed).alias("reviewed"),
            zeroifnull(F.sum(when(is_reviewed, F.col("gross"))))
            .cast(TOTAL)
            .alias("gross_above"),
            zeroifnull(F.sum(when(~is_reviewed, F.col("gross"))))
            .cast(TOTAL)
            .alias("gross_below"),
        )
        .withColumn(
            "efficiency",
            try_divide(
                (gross_above - F.col("gross_below")).cast("double"), gross_above
            ),
        )
        .withColumn("monthly_gain", marginal_gain.cast("double") / months)
    )


def savings_coverage(
    spark: SparkSession,
    source: Source,
    *,
    dataset: DataFrame | None = None,
    buckets: LossBuckets = LossBuckets(),
    limit: int = Thresholds().high,
    company: Company = Company(),
) -> DataFrame:
    """Aggregate `savings_dataset` by kind and loss bucket, with the share lost by skipping losses below `limit`."""
    stack_cols = [
        col
        for kind in SAVING_KINDS
        for col in (lit(kind), F.col(f"{kind}_count"), F.col(f"{kind}_sum"))
    ]
    kind_window = Window.partitionBy("kind")
    total_savings = F.sum("amount").over(kind_window).cast("double")
    return (
        _research_tickets(spark, source, dataset, company, savings=True)
        .select(
            "losses",
            stack(lit(len(SAVING_KINDS)), *stack_cols).alias(
                "kind", "events", "amount"
            ),
        )
        .groupBy("kind", buckets.number().alias("bucket"))
        .agg(
            zeroifnull(F.sum("events")).alias("events"),
            zeroifnull(F.sum("amount")).cast(TOTAL).alias("amount"),
            zeroifnull(F.sum(when(F.col("losses") < limit, F.col("amount")))).alias(
                "lost"
            ),
        )
        .withColumn("amount_share", try_divide("amount", total_savings))
        .withColumn(
            "lost_share", try_divide(F.sum("lost").over(kind_window), total_savings)
        )
        .drop("lost")
    )


def _research_tickets(
    spark: SparkSession,
    source: Source,
    dataset: DataFrame | None,
    company: Company,
    savings: bool = False,
) -> DataFrame:
    """Return the tickets with a non-null loss from `dataset`, building the research dataset if none is given."""
    if dataset is None:
        cohort = attribution.load_study_tickets(
            spark, source, [attribution.RESEARCH_STUDY]
        )
        dataset = attribution.build_research_dataset(
            spark, source, cohort, DEFAULT_REVIEWER, company, savings
        )
    return dataset.dropna(subset="losses")


def _policy_table(
    tickets: DataFrame,
    policies: Mapping[str, Thresholds],
    months: int,
    weeks: int,
    extra_totals: Mapping[str, str],
) -> DataFrame:
    """Return one summary row per policy, even if `tickets` is empty.

    `extra_totals` maps additional output columns to the input columns to sum over unreviewed tickets.
    """
    sums = {"missed_gross": "gross", "missed_net": "net", **extra_totals}

    def aggregate_policy(policy: str) -> Column:
        is_missed = ~policies[policy].beyond()
        return struct(
            lit(policy).alias("policy"),
            count_if(~is_missed).alias("reviewed"),
            count_if(is_missed & (F.col("gross") > 0)).alias("missed_errors"),
            *(
                zeroifnull(F.sum(when(is_missed, F.col(col)))).cast(TOTAL).alias(name)
                for name, col in sums.items()
            ),
        )

    summary = tickets.agg(
        count("*").alias("tickets"),
        array(*map(aggregate_policy, policies)).alias("outcomes"),
    )
    return summary.select("tickets", inline("outcomes")).select(
        "policy",
        "reviewed",
        (F.col("reviewed") / months).alias("per_month"),
        (F.col("reviewed") / weeks).alias("per_week"),
        (1 - try_divide("reviewed", "tickets")).alias("reduction"),
        "missed_errors",
        "missed_gross",
        "missed_net",
        (F.col("missed_net").cast("double") / months).alias("missed_net_per_month"),
        *extra_totals,
    )
