"""Before-and-after study: cap outliers in each period's review outcomes, compute metrics and compare the periods.

Capping prevents a single booking priced in the wrong currency from skewing a comparison. In the jobs, `studies`
lists the earlier period first, then the later one.
"""

import math
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lead,
    lit,
    log,
    max_by,
    min_by,
    percentile,
    row_number,
    sequence,
    stack,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from lossbook import attribution, audit, sheets
from lossbook.attribution import PERIOD_STUDIES, PERIOD_WEEKS
from lossbook.config import (
    DEFAULT_PERIOD,
    DEFAULT_REVIEWER,
    Company,
    Period,
    Thresholds,
)
from lossbook.publishing import every, publish, publish_partitions, require_committed
from lossbook.rulebook import Rulebook
from lossbook.scans import scan, slice_hot_keys
from lossbook.session import run_concurrently
from lossbook.storage import hadoop_path, list_partitions, scratch_path
from lossbook.tables import (
    PERIOD_DATASET,
    REVIEW_COHORT,
    TEXT,
    TOTAL,
    InputRejected,
    Source,
    require_columns,
    schema_of,
)

__all__ = [
    "finalize_period",
    "compare_periods",
    "period_datasets_from_sheets",
    "before_after_study",
    "period_stats",
    "cap_top_outliers",
    "outlier_report",
    "robustness_check",
    "rvi_bootstrap",
    "alert_hit_rates",
]

STAGES = ("cohorts", "outcomes", "datasets", "comparison")
STORED_DATASET_SCHEMA = StructType(
    [*schema_of(study=TEXT, db_type=TEXT), *PERIOD_DATASET]
)
SERIES_KEY = ["study", "measure"]
# Maps each capped column to the measure that supplies its cap limit.
CAP_MEASURE_BY_COLUMN = {
    "net": "gross",
    "gross": "gross",
    "mail_sum": "mail_sum",
    "dispute_sum": "dispute_sum",
}
MEASURES = list(dict.fromkeys(CAP_MEASURE_BY_COLUMN.values()))
# Minimum ratio between an amount and the next lower one that counts as a gap.
DEFAULT_GAP = Decimal(2)
# Number of non-outlier values the outlier report shows below the outliers.
SHOWN_BELOW = 5
# Counts that scale with pool size, so they are also compared per cohort ticket.
POOL_COUNTS = ("checked", "errors", "mails", "disputes")

# CDF of Poisson(1), truncated at 12. The remaining tail probability is below 1e-10.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(13)))
_DRAW_RANGE = 2**40


def finalize_period(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    results_dir: str | None = None,
    cohort: DataFrame | None = None,
    studies: Sequence[str] = PERIOD_STUDIES,
    reviewer: int = DEFAULT_REVIEWER,
    weeks: int = PERIOD_WEEKS,
    method: str = "body",
    gap: Decimal = DEFAULT_GAP,
    company: Company = Company(),
) -> DataFrame:
    """Build each study's final dataset by validating and merging its per-perimeter results and capping outliers.

    `results_dir` is the output directory of `review_outcomes`; if omitted, the results are computed first. Writes
    `datasets`, `limits` and `repeated_tickets` under `<out_dir>/periods`. Duplicate tickets are reported but not
    dropped. Only the given studies' partitions are overwritten, and only after every file passes validation.
    """
    out_dir = out_dir or scratch_path(spark, "output")
    cohort = attribution.load_study_tickets(spark, source, studies, cohort)
    if results_dir is None:
        attribution.review_outcomes(
            spark,
            source,
            out_dir,
            cohort=cohort,
            studies=studies,
            reviewer=reviewer,
            weeks=weeks,
            company=company,
        )
    results_path = f"{results_dir or out_dir}/review_outcomes"
    require_committed(spark, results_path)

    study_dirs = {
        study: folder
        for study, folder in list_partitions(spark, results_path).items()
        if study in studies
    }
    stored_partitions = [
        f"{study}/{perimeter}"
        for study, folder in study_dirs.items()
        for perimeter in list_partitions(spark, folder)
    ]
    partition_key = concat("study", lit("/"), coalesce("db_type", lit("")))
    if (
        missing := cohort.filter(~partition_key.isin(stored_partitions))
        .select("study", "db_type")
        .first()
    ):
        raise InputRejected(
            f"the result of study {missing.study} in perimeter {missing.db_type} is missing"
        )
    for folder in study_dirs.values():
        require_columns(spark, folder, PERIOD_DATASET, exact=True)
    merged = (
        spark.read.schema(STORED_DATASET_SCHEMA)
        .parquet(results_path)
        .filter(col("study").isin(*studies))
    )

    def overwrite_studies(
        name: str, df: DataFrame, *subpartition_columns: str
    ) -> DataFrame:
        path = f"{out_dir}/periods/{name}"
        publish_partitions(
            df,
            path,
            study=studies.__contains__,
            **dict.fromkeys(subpartition_columns, every),
        )
        return (
            spark.read.schema(df.schema)
            .parquet(path)
            .filter(col("study").isin(*studies))
        )

    limits, _ = run_concurrently(
        spark,
        lambda: overwrite_studies(
            "limits", cap_limits(gap_bins(_positive_amounts(merged), gap), method)
        ),
        lambda: overwrite_studies(
            "repeated_tickets",
            sheets.repeated_tickets(merged, "db_type", within=["study"]),
        ),
    )
    datasets = overwrite_studies(
        "datasets",
        with_caps(merged, limits).select(*STORED_DATASET_SCHEMA.names),
        "db_type",
    )
    return datasets.select("study", *PERIOD_DATASET.names)


def compare_periods(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    datasets_dir: str | None = None,
    studies: Sequence[str] = PERIOD_STUDIES,
    reviewer: int = DEFAULT_REVIEWER,
    company: Company = Company(),
) -> DataFrame:
    """Publish the 22-row before-and-after comparison of review volume and value.

    `datasets_dir` is the output directory of `finalize_period`; if omitted, both datasets are computed first.
    """
    out_dir = out_dir or scratch_path(spark, "output")
    if datasets_dir is None:
        finalize_period(
            spark, source, out_dir, studies=studies, reviewer=reviewer, company=company
        )
    path = f"{datasets_dir or out_dir}/periods/datasets"
    require_committed(spark, path)
    datasets = spark.read.schema(STORED_DATASET_SCHEMA).parquet(path)
    report = comparison(
        period_measures(datasets.filter(col("study").isin(*studies)), studies), *studies
    )
    # The report is derived from a single aggregate row, so all its rows are in one partition.
    return publish(report.sortWithinPartitions("line_no"), f"{out_dir}/comparison")


def period_datasets_from_sheets(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    sheets_dir: str | None = None,
    reviewer: int = DEFAULT_REVIEWER,
    weeks: int = PERIOD_WEEKS,
    company: Company = Company(),
) -> DataFrame:
    """Build three capped datasets from the returned review sheets. Each stage reads the previous stage's files.

    'after' is the daily workflow's cohort. 'before' and 'before_main' are the weekly ones, with transferred marks.
    """
    out_dir = out_dir or scratch_path(spark, "output")
    run_concurrently(
        spark,
        lambda: sheets.build_cohort(
            spark, source, out_dir, sheets_dir=sheets_dir, company=company
        ),
        lambda: sheets.cohorts_with_marks(
            spark, source, out_dir, sheets_dir=sheets_dir, company=company
        ),
    )
    cohort_dirs = {
        "after": "daily_cohort/cohort",
        "before": "category_cohorts/all",
        "before_main": "category_cohorts/main",
    }
    cohorts = [
        sheets.read_cohort_files(spark, f"{out_dir}/{folder}", study)
        for study, folder in cohort_dirs.items()
    ]
    cohort = reduce(DataFrame.unionByName, cohorts)
    studies = list(cohort_dirs)
    finalize_period(
        spark,
        source,
        out_dir,
        cohort=cohort,
        studies=studies,
        reviewer=reviewer,
        weeks=weeks,
        company=company,
    )
    datasets = spark.read.schema(STORED_DATASET_SCHEMA).parquet(
        f"{out_dir}/periods/datasets"
    )
    return datasets.filter(col("study").isin(studies)).select(
        "study", "ticket_id", "state_date", "db_type", *PERIOD_DATASET.names[2:]
    )


def before_after_study(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    sheets_dir: str | None = None,
    reviewer: int = DEFAULT_REVIEWER,
    weeks: int = PERIOD_WEEKS,
    company: Company = Company(),
) -> DataFrame:
    """Compare the weekly and daily workflows end to end, starting from their review sheets.

    A rerun with the same arguments skips completed stages and restarts an interrupted one.
    """
    folder = f"{out_dir or scratch_path(spark, 'output')}/study/user_{reviewer}_weeks_{weeks}"
    run_stages(
        spark,
        source,
        folder,
        sheets_dir=sheets_dir,
        reviewer=reviewer,
        weeks=weeks,
        company=company,
    )
    return spark.read.parquet(f"{folder}/comparison")


def run_stages(
    spark: SparkSession,
    source: Source,
    folder: str,
    through: str = STAGES[-1],
    *,
    sheets_dir: str | None = None,
    reviewer: int = DEFAULT_REVIEWER,
    weeks: int = PERIOD_WEEKS,
    company: Company = Company(),
) -> list[str]:
    """Run the study from its first incomplete stage up to and including `through`. Return the stages that ran.

    Each stage reads only the previous stage's output in `folder`, and gets a success marker after its last write.
    """

    def build_cohorts() -> None:
        weekly, daily = run_concurrently(
            spark,
            lambda: sheets.build_category_cohorts(
                spark, source, folder, sheets_dir=sheets_dir, company=company
            ),
            lambda: sheets.build_cohort(
                spark, source, folder, sheets_dir=sheets_dir, company=company
            ),
        )
        before, after = PERIOD_STUDIES
        # Weekly sheets do not require links, so their tickets are not split by perimeter.
        weekly = weekly.filter(col("cohort") == "all").withColumns(
            {"study": lit(before), "db_type": lit("all")}
        )
        combined = weekly.unionByName(
            daily.withColumn("study", lit(after)), allowMissingColumns=True
        )
        publish(combined.select(*REVIEW_COHORT.names), f"{folder}/cohort")

    def build_outcomes() -> None:
        cohort = spark.read.schema(REVIEW_COHORT).parquet(f"{folder}/cohort")
        attribution.review_outcomes(
            spark,
            source,
            folder,
            cohort=cohort,
            reviewer=reviewer,
            weeks=weeks,
            company=company,
        )

    def build_datasets() -> None:
        cohort = spark.read.schema(REVIEW_COHORT).parquet(f"{folder}/cohort")
        finalize_period(spark, source, folder, results_dir=folder, cohort=cohort)

    def build_comparison() -> None:
        compare_periods(spark, source, folder, datasets_dir=folder)

    executed_stages: list[str] = []
    for stage, run_stage in zip(
        STAGES[: STAGES.index(through) + 1],
        (build_cohorts, build_outcomes, build_datasets, build_comparison),
    ):
        fs, success_marker = hadoop_path(spark, f"{folder}/finished/{stage}/_SUCCESS")
        if executed_stages or not fs.exists(success_marker):
            run_stage()
            fs.createNewFile(success_marker)
            executed_stages.append(stage)
    return executed_stages


def period_stats(
    spark: SparkSession,
    source: Source,
    *,
    studies: Sequence[str] = PERIOD_STUDIES,
    reviewer: int = DEFAULT_REVIEWER,
    company: Company = Company(),
) -> DataFrame:
    """Compute review volume and value metrics for each period, with outliers capped."""
    return period_measures(
        _cap_outliers(
            _compute_outcomes(spark, source, studies, reviewer, company), "body"
        ),
        studies,
    )


def cap_top_outliers(
    spark: SparkSession,
    source: Source,
    *,
    studies: Sequence[str] = PERIOD_STUDIES,
    reviewer: int = DEFAULT_REVIEWER,
    company: Company = Company(),
) -> DataFrame:
    """Apply the older, more lenient rule: cap only the consecutive top amounts that are each at least twice the next."""
    amounts = _compute_outcomes(spark, source, studies, reviewer, company).select(
        "study", "ticket_id", *CAP_MEASURE_BY_COLUMN
    )
    return _cap_outliers(amounts, "top_run")


def outlier_report(
    spark: SparkSession,
    source: Source,
    *,
    studies: Sequence[str] = PERIOD_STUDIES,
    reviewer: int = DEFAULT_REVIEWER,
    gap: Decimal = DEFAULT_GAP,
    company: Company = Company(),
) -> DataFrame:
    """List the largest amounts of each capped measure, for manual review of the cap and the affected tickets."""
    scratch_dir = scratch_path(spark, "outliers")
    amounts = _positive_amounts(
        _compute_outcomes(spark, source, studies, reviewer, company)
    )
    amounts.write.parquet(f"{scratch_dir}/amounts")
    amounts = spark.read.schema(amounts.schema).parquet(f"{scratch_dir}/amounts")

    bins = gap_bins(amounts, gap)
    count_above = col("above")
    outlier_count = col("outliers")
    max_rank = greatest(outlier_count, lit(1)) + SHOWN_BELOW
    top_bins = bins.join(cap_limits(bins, "body"), SERIES_KEY).filter(
        count_above <= max_rank
    )
    top_bins.write.parquet(f"{scratch_dir}/bins")
    top_bins = spark.read.schema(top_bins.schema).parquet(f"{scratch_dir}/bins")
    candidates = amounts.withColumns(
        {"bin": _log_bin(gap), "descending": -col("amount")}
    ).join(top_bins, [*SERIES_KEY, "bin"])

    # Non-outliers can be very numerous, so keep only the largest few. All outliers are kept, regardless of count.
    sort_columns = ["descending", "ticket_id"]
    top_inliers = (
        candidates.filter(count_above >= outlier_count)
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*SERIES_KEY).orderBy(*sort_columns)),
        )
        .filter(col("place") <= SHOWN_BELOW + 2)
    )
    candidates.filter(count_above < outlier_count).unionByName(
        top_inliers.drop("place")
    ).write.parquet(f"{scratch_dir}/top")
    top_rows = slice_hot_keys(
        spark.read.schema(candidates.schema).parquet(f"{scratch_dir}/top"),
        SERIES_KEY,
        sort_columns,
    )
    top_rows = scan(
        top_rows,
        SERIES_KEY,
        sort_columns,
        following={"next_amount": col("amount")},
        totals={"place": lit(1)},
    )
    return top_rows.filter(col("place") <= max_rank).select(
        "study",
        "measure",
        "place",
        "ticket_id",
        "amount",
        (col("amount").cast("double") / col("next_amount")).alias("ratio"),
        "group_no",
        "cap_limit",
        "events",
        "outliers",
        "sum_before",
        "sum_after",
        (col("sum_before").cast("double") / col("events")).alias("mean_before"),
        (col("sum_after").cast("double") / col("events")).alias("mean_after"),
    )


def robustness_check(
    spark: SparkSession,
    source: Source,
    *,
    studies: Sequence[str] = PERIOD_STUDIES,
    reviewer: int = DEFAULT_REVIEWER,
    top: int = 10,
    large: int = 500,
    company: Company = Company(),
) -> DataFrame:
    """Check whether the growth in review value holds after excluding each period's `top` largest corrections."""
    tickets = _cap_outliers(
        _compute_outcomes(spark, source, studies, reviewer, company), "body"
    )
    before, after = studies
    trimmed_variant = lit(f"without_top_{top}")
    # Placeholder rows with a null weight keep studies with no tickets in the output.
    study_placeholders = spark.range(1).select(
        explode(lit(list(studies))).alias("study")
    )
    weighted_tickets = (
        tickets.withColumn("weight", lit(1))
        .unionByName(study_placeholders, allowMissingColumns=True)
        .withColumn("variant", explode(array(lit("all"), trimmed_variant)))
    )
    # Subtract the largest tickets from the full totals to avoid ranking the rest.
    rank = row_number().over(
        Window.partitionBy("study").orderBy(desc("gross"), "ticket_id")
    )
    top_tickets = (
        tickets.withColumn("place", rank).filter(col("place") <= top).drop("place")
    )

    study, gross, weight, rvi = map(col, ("study", "gross", "weight", "rvi"))
    baseline_rvi = F.max(when(study == before, rvi)).over(Window.partitionBy("variant"))
    return (
        weighted_tickets.unionByName(
            top_tickets.withColumns({"weight": lit(-1), "variant": trimmed_variant})
        )
        .groupBy("study", "variant")
        .agg(
            zeroifnull(F.sum(weight)).alias("pool"),
            F.sum(when(gross > 0, weight).otherwise(0)).alias("errors"),
            F.sum(when(gross >= large, weight).otherwise(0)).alias("large_errors"),
            zeroifnull(F.sum(gross * weight)).cast(TOTAL).alias("gross_sum"),
            zeroifnull(F.sum(col("net") * weight)).cast(TOTAL).alias("net_sum"),
        )
        .withColumn("rvi", try_divide(col("gross_sum").cast("double"), "pool"))
        .withColumn(
            "rvi_growth", when(study == after, try_divide(rvi, baseline_rvi) - 1)
        )
    )


def rvi_bootstrap(
    spark: SparkSession,
    source: Source,
    *,
    studies: Sequence[str] = PERIOD_STUDIES,
    reviewer: int = DEFAULT_REVIEWER,
    resamples: int = 400,
    seed: int = 1,
    company: Company = Company(),
) -> DataFrame:
    """Compute each period's review value index with a bootstrap standard error and 95% confidence interval."""
    tickets = _cap_outliers(
        _compute_outcomes(spark, source, studies, reviewer, company), "body"
    )
    resample_mean = when(col("resample") > 0, col("mean"))
    return (
        bootstrap_means(tickets, resamples, seed)
        .groupBy("study")
        .agg(
            min_by("size", "resample").alias("pool"),
            min_by("mean", "resample").alias("rvi"),
            F.round(stddev_samp(resample_mean), 9).alias("std_error"),
            percentile(resample_mean, 0.025).alias("low"),
            percentile(resample_mean, 0.975).alias("high"),
        )
    )


def alert_hit_rates(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = DEFAULT_PERIOD,
    study: str = PERIOD_STUDIES[-1],
    reviewer: int = DEFAULT_REVIEWER,
    thresholds: Thresholds = Thresholds(),
    rulebook: Rulebook = Rulebook(),
    company: Company = Company(),
) -> DataFrame:
    """Compute how often each alert led to an actual correction, within and beyond the loss thresholds.

    The row for alert 'none' within the thresholds covers the tickets excluded from review.
    """
    cohort = attribution.load_study_tickets(spark, source, [study])
    verdicts = audit.with_verdict(
        audit.build_ticket_markers(spark, source, period, company, among=cohort),
        rulebook,
        company,
    )
    # The unpartitioned window is safe: it receives at most two rows per rule.
    total_gross = F.sum("gross").over(Window.partitionBy())
    return (
        verdicts.select(
            "ticket_id", "check_code", thresholds.beyond().alias("beyond_threshold")
        )
        .join(_compute_outcomes(spark, source, [study], reviewer, company), "ticket_id")
        .groupBy(coalesce("check_code", lit("none")).alias("alert"), "beyond_threshold")
        .agg(
            F.count("*").alias("tickets"),
            F.sum("is_checked").alias("checked"),
            F.sum("is_error").alias("errors"),
            F.sum("gross").cast(TOTAL).alias("gross"),
        )
        .withColumn("hit_rate", col("errors") / col("tickets"))
        .withColumn("gross_share", try_divide(col("gross").cast("double"), total_gross))
    )


def _compute_outcomes(
    spark: SparkSession,
    source: Source,
    studies: Sequence[str],
    reviewer: int,
    company: Company,
) -> DataFrame:
    """Compute the outcome flags and uncapped amounts for the studies' tickets."""
    windows = attribution.load_study_tickets(spark, source, studies).withColumns(
        attribution.review_window_bounds(PERIOD_WEEKS)
    )
    outcomes = attribution.compute_window_outcomes(
        spark, source, windows, attribution.STUDY_TICKET_KEYS, reviewer, company
    )
    return outcomes.select(
        "study",
        "ticket_id",
        "is_checked",
        "is_error",
        "is_mail",
        "is_dispute",
        *CAP_MEASURE_BY_COLUMN,
    )


def _cap_outliers(dataset: DataFrame, method: str) -> DataFrame:
    """Compute and apply each study's cap limits. The dataset is read twice, so it is materialized first."""
    spark = dataset.sparkSession
    scratch_dir = scratch_path(spark, "capping")
    dataset.write.parquet(f"{scratch_dir}/dataset")
    dataset = spark.read.schema(dataset.schema).parquet(f"{scratch_dir}/dataset")
    limits = cap_limits(gap_bins(_positive_amounts(dataset)), method)
    limits.write.parquet(f"{scratch_dir}/limits")
    return with_caps(
        dataset, spark.read.schema(limits.schema).parquet(f"{scratch_dir}/limits")
    )


def _positive_amounts(dataset: DataFrame) -> DataFrame:
    """Unpivot the dataset into one series of positive amounts per study and measure, for outlier detection."""
    return dataset.unpivot(
        ["study", "ticket_id"], MEASURES, "measure", "amount"
    ).filter(col("amount") > 0)


def _log_bin(gap: Decimal) -> Column:
    if gap <= 1:
        raise ValueError(f"a gap must be above 1, not {gap}")
    return floor(log("amount") * (2 / math.log(gap)))


def gap_bins(amounts: DataFrame, gap: Decimal = DEFAULT_GAP) -> DataFrame:
    """Aggregate each series of positive amounts into logarithmic bins half a gap wide, avoiding a full sort.

    A gap cannot fall within a bin, so a few hundred bins give exact results for a series of any length. Each bin
    has its `size`, its `highest` amount, the count of amounts `above` it, the sum of this and all lower bins
    (`from_here`), a `gap_below` flag, and a `group_no` that numbers the gap-separated groups from highest to lowest.
    """
    desc_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("bin"))
    preceding_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        amounts.groupBy(*SERIES_KEY, _log_bin(gap).alias("bin"))
        .agg(
            F.count("*").alias("size"),
            F.min("amount").alias("lowest"),
            F.max("amount").alias("highest"),
            F.sum("amount").alias("total"),
        )
        .withColumn(
            "gap_below",
            (col("lowest") >= lead("highest").over(desc_window) * gap).eqNullSafe(True),
        )
        .withColumn(
            "group_no", (1 + count_if("gap_below").over(preceding_window)).cast("int")
        )
        .withColumn("above", zeroifnull(F.sum("size").over(preceding_window)))
        .withColumn(
            "from_here",
            F.sum("total").over(desc_window.rowsBetween(0, Window.unboundedFollowing)),
        )
    )


def cap_limits(bins: DataFrame, method: str) -> DataFrame:
    """Compute each series' `cap_limit`, the number of `outliers` above it, and the sums before and after capping.

    The limit is the highest amount in the body of the distribution, or null if nothing lies above the body. With
    `method` 'body', the body is the group with the most amounts; ties go to the lower group. With 'top_run', it is
    everything below the consecutive top amounts that each have a gap below them.
    """
    if method == "body":
        body_rank = struct(
            F.sum("size").over(Window.partitionBy(*SERIES_KEY, "group_no")),
            "group_no",
            "bin",
        )
    elif method == "top_run":
        body_rank = when((col("size") > 1) | ~col("gap_below"), col("bin"))
    else:
        raise ValueError(f"method must be 'body' or 'top_run', not {method!r}")
    cap_bin = max_by(struct("highest", "above", "from_here"), "body_rank")
    return (
        bins.withColumn("body_rank", body_rank)
        .groupBy(*SERIES_KEY)
        .agg(
            when(cap_bin.above > 0, cap_bin.highest).alias("cap_limit"),
            F.sum("size").alias("events"),
            cap_bin.above.alias("outliers"),
            F.sum("total").cast(TOTAL).alias("sum_before"),
            (cap_bin.from_here + cap_bin.above * cap_bin.highest)
            .cast(TOTAL)
            .alias("sum_after"),
        )
    )


def with_caps(dataset: DataFrame, limits: DataFrame) -> DataFrame:
    """Clip amounts to [-limit, limit] and add a `capped` flag to each row. Signs, zeros and nulls are preserved."""
    study_limits = limits.groupBy("study").agg(
        *(
            F.max(when(col("measure") == name, col("cap_limit"))).alias(f"{name}_limit")
            for name in MEASURES
        )
    )
    capped_columns, is_capped = {}, lit(False)
    for name, measure in CAP_MEASURE_BY_COLUMN.items():
        amount = col(name)
        limit = col(f"{measure}_limit")
        capped_columns[name] = (
            when(amount > limit, limit).when(amount < -limit, -limit).otherwise(amount)
        )
        is_capped |= (F.abs(amount) > limit).eqNullSafe(True)
    joined = dataset.join(study_limits, "study", "left")
    return joined.withColumns({**capped_columns, "capped": is_capped}).select(
        *dataset.columns, "capped"
    )


def period_measures(dataset: DataFrame, studies: Sequence[str]) -> DataFrame:
    """Aggregate review metrics into one row per study, including studies with no tickets.

    `rvi`, the review value index, is the expected correction per ticket.
    """

    def sum_and_mean(name: str, amount: Column) -> list[Column]:
        return [
            zeroifnull(F.sum(amount)).cast(TOTAL).alias(f"{name}_sum"),
            try_divide(F.sum(amount).cast("double"), F.count(amount)).alias(
                f"{name}_avg"
            ),
        ]

    is_error = col("is_error") == 1
    study_placeholders = dataset.sparkSession.range(1).select(
        explode(lit(list(studies))).alias("study")
    )
    return (
        dataset.unionByName(study_placeholders, allowMissingColumns=True)
        .groupBy("study")
        .agg(
            F.count("ticket_id").alias("pool"),
            count_if(col("is_checked") == 1).alias("checked"),
            count_if(is_error).alias("errors"),
            *sum_and_mean("gross", when(is_error, col("gross"))),
            *sum_and_mean("net", when(is_error, col("net"))),
            try_divide(
                zeroifnull(F.sum("gross")).cast("double"), F.count("ticket_id")
            ).alias("rvi"),
            count_if(col("is_mail") == 1).alias("mails"),
            *sum_and_mean("mail", col("mail_sum")),
            count_if(col("is_dispute") == 1).alias("disputes"),
            *sum_and_mean("dispute", col("dispute_sum")),
        )
    )


def comparison(measures: DataFrame, before: str, after: str) -> DataFrame:
    """Compare two studies, returning one row per metric.

    Pool-adjusted rows compare the later count with the earlier count scaled to the later pool size,
    which separates a change in the review from a change in the number of tickets.
    """
    metric_names = measures.drop("study").columns
    metrics_struct = struct(
        *(col(name).cast("double").alias(name) for name in metric_names)
    )
    pivoted = measures.agg(
        F.max(when(col("study") == before, metrics_struct)).alias("old"),
        F.max(when(col("study") == after, metrics_struct)).alias("new"),
    )
    old_pool = col("old.pool")
    new_pool = col("new.pool")
    null_value = lit(None).cast("double")
    rows = {}
    for name in metric_names:
        old = col(f"old.{name}")
        new = col(f"new.{name}")
        rows[name] = (old, new, new - old, try_divide(new - old, old))
        if name in POOL_COUNTS:
            expected = try_divide(new_pool * old, old_pool)
            rows[f"{name}_pool_adjusted"] = (
                null_value,
                null_value,
                new - expected,
                try_divide(new, expected) - 1,
            )
            rows[f"{name}_share"] = (
                try_divide(old, old_pool),
                try_divide(new, new_pool),
                null_value,
                null_value,
            )
    stack_args = [
        expr
        for line_no, name in enumerate(rows, 1)
        for expr in (lit(line_no), lit(name), *rows[name])
    ]
    stacked = stack(lit(len(rows)), *stack_args)
    return pivoted.select(
        stacked.alias("line_no", "metric", "before_value", "after_value", "diff", "pct")
    )


def bootstrap_means(tickets: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Compute the `mean` gross and `size` per study and `resample`, numbered from 1. Resample 0 is the original data.

    Uses the Poisson bootstrap: each ticket gets a Poisson(1) weight in each resample. Draws are derived
    from ticket hashes, so the resamples are deterministic across task retries and repartitioning,
    and each task shuffles only one partial sum per resample.
    """
    weight = when(col("resample") == 0, 1)
    for count, cumulative_prob in enumerate(_POISSON_CDF):
        weight = weight.when(col("draw") < int(cumulative_prob * _DRAW_RANGE), count)
    return (
        tickets.select(
            "study", "gross", xxhash64(lit(seed), "study", "ticket_id").alias("ticket")
        )
        .withColumn("resample", explode(sequence(lit(0), lit(resamples))))
        .withColumn("draw", xxhash64("ticket", "resample").bitwiseAND(_DRAW_RANGE - 1))
        .withColumn("copies", weight.otherwise(len(_POISSON_CDF)))
        .groupBy("study", "resample")
        .agg(
            try_divide(
                F.sum(col("copies") * col("gross")).cast("double"), F.sum("copies")
            ).alias("mean"),
            F.sum("copies").alias("size"),
        )
    )
