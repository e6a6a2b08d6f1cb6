"""Train models on historical outcomes and compare them with the fixed loss thresholds and the flat recovery rate.

Each job saves its `model` and a `quality` report computed on held-out rows. To avoid target leakage, features use
only data that was available before the outcome.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from lossbook.attribution import (
    RESEARCH_STUDY,
    load_study_tickets,
    build_research_dataset,
)
from lossbook.config import (
    DEFAULT_REVIEWER,
    EXTERNAL_SOURCES,
    Company,
    RecoveryPolicy,
    Thresholds,
)
from lossbook.ledger import DISPUTE_KEYS, PARTY_KEYS, dispute_labels
from lossbook.publishing import publish, replacing
from lossbook.storage import scratch_path
from lossbook.tables import VERSION_ORDER, Source, read_table

__all__ = ["review_error_model", "dispute_recovery_model"]

# Each boundary is a separate binary feature (thermometer encoding), so similar amounts share most of their weights.
LOSS_BUCKET_BOUNDARIES = (-1000, -200, -50, -10, 0, 50, 150, 300, 500, 1000, 2000)
DISPUTE_AMOUNT_THRESHOLDS = (1_000, 3_000, 10_000, 30_000, 100_000)
# Feature hashing fixes the model size regardless of owner or party cardinality, and handles unseen values.
NUM_HASHED_FEATURES = 2**15
# Round scores well above the floating-point noise of distributed training so that reruns are reproducible.
SCORE_DECIMALS = 4


def review_error_model(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    study: str = RESEARCH_STUDY,
    reviewer: int = DEFAULT_REVIEWER,
    test_from: date = date(2026, 1, 1),
    thresholds: Thresholds = Thresholds(),
    company: Company = Company(),
) -> DataFrame:
    """Predict each study ticket's `risk` of needing a correction, training on tickets listed before `test_from`.

    The quality report compares the model with the fixed-threshold baseline it could replace.
    """
    payment_history = read_table(spark, source, "payment_history")
    cohort = load_study_tickets(spark, source, [study])

    payment_features = (
        payment_history.filter(~col("modified_by_id").eqNullSafe(reviewer))
        .join(cohort.select("ticket_id", "state_date"), "ticket_id")
        .filter(col("modified_dt").cast("date") <= col("state_date"))
        .groupBy("ticket_id")
        .agg(
            when(F.min("payment_id") == F.max("payment_id"), "one")
            .otherwise("several")
            .alias("payments"),
            bool_or(col("payment_party_type").eqNullSafe("Supplier")).alias(
                "pays_supplier"
            ),
            bool_or(col("payment_party_type").eqNullSafe("Client")).alias(
                "pays_client"
            ),
            bool_or(col("compensation_type").eqNullSafe("Money paid")).alias(
                "pays_out"
            ),
        )
    )
    loss_features = {
        f"loss_step_{i}": col("losses") >= boundary
        for i, boundary in enumerate(LOSS_BUCKET_BOUNDARIES)
    }
    feature_cols = [
        *loss_features,
        "owner_id",
        "source",
        "is_external",
        "segment",
        *payment_features.columns[1:],
    ]
    examples = (
        build_research_dataset(spark, source, cohort, reviewer, company)
        .join(payment_features, "ticket_id", "left")
        .withColumns(
            {**loss_features, "is_external": col("source").isin(*EXTERNAL_SOURCES)}
        )
        .withColumn(
            "split", when(col("state_date") < test_from, "train").otherwise("test")
        )
        .select(
            "ticket_id",
            "split",
            (col("gross") > 0).cast("int").alias("is_error"),
            "losses",
            *feature_cols,
        )
    )

    job_dir = f"{out_dir or scratch_path(spark, 'output')}/review_error_model"
    scored = _fit_and_score(
        examples,
        feature_cols,
        "is_error",
        "risk",
        f"{job_dir}/model",
        penalty=15.0,
        prior=0.5,
    )
    predictors = {"model": col("risk"), "thresholds": thresholds.beyond()}
    publish(
        _evaluate_on_test_split(scored, "is_error", predictors), f"{job_dir}/quality"
    )
    return scored.select("ticket_id", "split", "is_error", "risk")


def dispute_recovery_model(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    test_from: date = date(2026, 4, 1),
    policy: RecoveryPolicy = RecoveryPolicy(),
) -> DataFrame:
    """Predict each dispute's refund probability (`chance`), training on resolved disputes opened before `test_from`.

    The quality report compares the model with the baseline it could replace, the ledger's flat fallback rate.
    """
    history = read_table(spark, source, "dispute_history")

    status = col("status")
    outcome = when(
        col("is_active"),
        when(status == "Refunded", 1).when(status == "Not refunded", 0),
    )
    latest_outcomes = history.groupBy(*DISPUTE_KEYS).agg(
        max_by(outcome, struct(*VERSION_ORDER)).alias("refunded")
    )
    amount = col("dispute_sum") * col("dispute_sum_rate")
    amount_features = {
        f"sum_step_{i}": amount >= threshold
        for i, threshold in enumerate(DISPUTE_AMOUNT_THRESHOLDS)
    }
    feature_cols = [*amount_features, *PARTY_KEYS, "dispute_sum_currency"]
    split = (
        when(col("refunded").isNull(), "open")
        .when(col("modified_dt") < test_from, "train")
        .otherwise("test")
    )
    examples = (
        history.withColumn(
            "version_no",
            row_number().over(
                Window.partitionBy(*DISPUTE_KEYS).orderBy(*VERSION_ORDER)
            ),
        )
        .filter(col("version_no") == 1)
        .join(latest_outcomes, DISPUTE_KEYS)
        .withColumns({**amount_features, **dispute_labels()})
        .select(*DISPUTE_KEYS, split.alias("split"), "refunded", *feature_cols)
    )

    job_dir = f"{out_dir or scratch_path(spark, 'output')}/dispute_recovery_model"
    fallback = float(policy.fallback_rate)
    scored = _fit_and_score(
        examples,
        feature_cols,
        "refunded",
        "chance",
        f"{job_dir}/model",
        penalty=1.0,
        prior=fallback,
    )
    predictors = {"model": col("chance"), "fallback_rate": lit(fallback)}
    publish(
        _evaluate_on_test_split(scored, "refunded", predictors), f"{job_dir}/quality"
    )
    return scored.select(*DISPUTE_KEYS, "split", "refunded", "chance")


def _fit_and_score(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    score: str,
    path: str,
    penalty: float,
    prior: float,
) -> DataFrame:
    """Fit a logistic regression on the 'train' split, save it, and add the `score` column using the reloaded model.

    The L2 `penalty` applies to the total loss rather than the per-row mean, so rare feature values shrink towards
    the average until they have enough observations. If the training data lacks either class, every row gets the
    observed positive rate smoothed towards `prior`.
    """
    spark = examples.sparkSession
    examples_path = scratch_path(spark, "examples")
    examples.write.parquet(examples_path)
    string_features = {
        f"_{name}": coalesce(col(name).cast("string"), lit("null"))
        for name in feature_cols
    }
    inputs = (
        spark.read.schema(examples.schema)
        .parquet(examples_path)
        .withColumns(string_features)
    )

    train = inputs.filter(col("split") == "train")
    num_rows, num_positives = train.agg(
        count("*"), count_if(col(label_col) == 1)
    ).first()
    if 0 < num_positives < num_rows:
        hasher = FeatureHasher(
            inputCols=list(string_features),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        stages = [
            hasher,
            LogisticRegression(
                labelCol=label_col,
                regParam=penalty / num_rows,
                standardization=False,
                tol=1e-5,
            ),
        ]
    else:
        smoothed_rate = (num_positives + prior) / (num_rows + 1)
        stages = [
            SQLTransformer(
                statement=f"SELECT *, double({smoothed_rate}) AS share FROM __THIS__"
            )
        ]
    with replacing(examples.sparkSession, path) as staging_path:
        Pipeline(stages=stages).fit(train).save(staging_path)

    scored = PipelineModel.load(path).transform(inputs)
    probability = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else col("share")
    )
    return scored.select(
        *examples.columns, F.round(probability, SCORE_DECIMALS).alias(score)
    )


def _evaluate_on_test_split(
    scored: DataFrame, label_col: str, predictors: Mapping[str, Column]
) -> DataFrame:
    """Compute each predictor's ROC AUC (ties count as half) and mean squared error on the 'test' split."""
    pos, neg, prediction = map(col, ("yes", "no", "guess"))
    # Scores are rounded, so each predictor's window partition has at most 10,001 rows.
    negatives_below = (
        F.sum(neg).over(Window.partitionBy("predictor").orderBy(prediction)) - neg / 2
    )
    return (
        scored.filter(col("split") == "test")
        .withColumns(
            {name: predicted.cast("double") for name, predicted in predictors.items()}
        )
        .unpivot(label_col, list(predictors), "predictor", "guess")
        .groupBy("predictor", "guess")
        .agg(
            count_if(col(label_col) == 1).alias("yes"),
            count_if(col(label_col) == 0).alias("no"),
        )
        .withColumn("beaten", negatives_below)
        .groupBy("predictor")
        .agg(
            F.sum(pos + neg).alias("test_rows"),
            F.sum(pos).alias("positives"),
            try_divide(
                F.sum(pos * col("beaten")), F.sum(pos).cast("double") * F.sum(neg)
            ).alias("area_under_roc"),
            (
                F.sum(pos * (1 - prediction) ** 2 + neg * prediction**2)
                / F.sum(pos + neg)
            ).alias("mean_squared_error"),
        )
    )
