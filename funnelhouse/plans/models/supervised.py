"""Supervised models trained and evaluated on a time-based train/test split.

Each job writes ``model`` (an MLlib ``PipelineModel``), ``scores`` and ``quality`` to a directory named after the job.
"""

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from funnelhouse.functions.expressions import named_columns
from funnelhouse.functions.measures import safe_divide
from funnelhouse.functions.text import null_if_empty, standardised, words
from funnelhouse.plans.deals import LOST, WON, read_lead_deals
from funnelhouse.plans.models.features import (
    ANSWERS_AND_ORIGIN,
    TEST_FROM,
    fit_and_save_model,
    report_metrics,
    split_by_time,
)
from funnelhouse.sources.storage import (
    materialize,
    observe_metrics,
    output_folder,
    write_parquet,
)

_TRAIN = "split = 'train'"
_TEST = "split = 'test'"
# Feature hashing includes every answer and origin, regardless of cardinality.
_FEATURE_BUCKETS = 2**17


def _prepare_examples(
    deals: DataFrame, target_col: str, test_from: str
) -> tuple[DataFrame, bool]:
    """Return the materialized examples (``id``, ``split``, target, ``tokens``) and whether any training rows exist."""
    examples, observation = observe_metrics(
        deals.select(
            "id",
            *named_columns(split=split_by_time(target_col, test_from)),
            target_col,
            "tokens",
        ),
        n_train=f"count_if({_TRAIN})",
    )
    return materialize(examples), observation.get["n_train"] > 0


def _build_feature_hasher() -> HashingTF:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_FEATURE_BUCKETS
    )


def lead_win_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: str = TEST_FROM,
) -> DataFrame:
    """Predict each lead's win probability from its origin and form answers using logistic regression."""
    job_dir = f"{output_folder(spark, out_dir)}/lead_win_score"
    deals = read_lead_deals(
        spark, data_dir, "status", "created_on", tokens=ANSWERS_AND_ORIGIN
    ).selectExpr("*", f"CASE WHEN {WON} THEN true WHEN {LOST} THEN false END AS won")
    examples, can_train = _prepare_examples(deals, "won", test_from)
    win_probability = lit(0.5)
    if can_train:
        classifier = LogisticRegression(family="binomial", regParam=0.001, maxIter=15)
        train_df = examples.filter(_TRAIN).selectExpr("tokens", "double(won) AS label")
        model = fit_and_save_model(
            [_build_feature_hasher(), classifier], train_df, job_dir
        )
        examples = model.transform(examples)
        win_probability = vector_to_array("probability")[1]
    scores = write_parquet(
        examples.select("id", "split", "won", win_probability.alias("win_probability")),
        f"{job_dir}/scores",
    )
    report_metrics(_compute_ranking_metrics(scores.filter(_TEST)), job_dir)
    return scores


def _compute_ranking_metrics(scores: DataFrame, n_bins: int = 10_000) -> DataFrame:
    """Compute ROC AUC from a score histogram, plus the mean predicted and actual win rates as a calibration check."""
    return (
        scores.groupBy(
            "split", *named_columns(bin=f"floor(win_probability * {n_bins})")
        )
        .agg(
            *named_columns(
                n_won="count_if(won)",
                n_lost="count_if(NOT won)",
                expected="sum(win_probability)",
            )
        )
        .selectExpr(
            "*",
            "sum(n_lost) OVER (PARTITION BY split ORDER BY bin) - n_lost / 2 AS lost_below",
        )
        .agg(
            *named_columns(
                n_test="coalesce(sum(n_won + n_lost), 0)",
                area_under_roc=safe_divide(
                    "sum(n_won * lost_below)", "double(sum(n_won)) * sum(n_lost)"
                ),
                mean_win_probability=safe_divide(
                    "sum(expected)", "sum(n_won + n_lost)"
                ),
                share_won=safe_divide("sum(n_won)", "sum(n_won + n_lost)"),
            )
        )
    )


def deal_value_estimate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: str = TEST_FROM,
) -> DataFrame:
    """Estimate each deal's value from its origin and form answers using ridge regression on the log value."""
    job_dir = f"{output_folder(spark, out_dir)}/deal_value_estimate"
    deals = read_lead_deals(
        spark, data_dir, "value", "created_on", tokens=ANSWERS_AND_ORIGIN
    ).withColumn("value", expr("if(value > 0, value, NULL)"))
    examples, can_train = _prepare_examples(deals, "value", test_from)
    estimate_expr = "CAST(NULL AS DOUBLE)"
    if can_train:
        # Clip log values so that extreme amounts and their estimates cannot overflow a double.
        train_df = examples.filter(_TRAIN).selectExpr(
            "tokens", "least(ln(value), 700) AS label"
        )
        regressor = LinearRegression(solver="l-bfgs", regParam=0.001, maxIter=15)
        model = fit_and_save_model(
            [_build_feature_hasher(), regressor], train_df, job_dir
        )
        examples = model.transform(examples)
        estimate_expr = "exp(least(greatest(prediction, -700), 700))"
    scores = write_parquet(
        examples.select("id", "split", "value", *named_columns(estimate=estimate_expr)),
        f"{job_dir}/scores",
    )
    report_metrics(
        scores.filter(_TEST).agg(
            *named_columns(
                n_test="count(*)", mean_log_error="avg(abs(ln(estimate) - ln(value)))"
            )
        ),
        job_dir,
    )
    return scores


def loss_reason_from_notes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: str = TEST_FROM,
) -> DataFrame:
    """Predict a loss reason for each lost deal with notes, using naive Bayes on the full note's distinct tokens."""
    job_dir = f"{output_folder(spark, out_dir)}/loss_reason_from_notes"
    reason_expr = null_if_empty(standardised("lost_status"))
    deals = (
        read_lead_deals(
            spark,
            data_dir,
            "status",
            "created_on",
            notes=standardised("deal_notes"),
            reason=reason_expr,
        )
        .filter(f"{LOST} AND notes != ''")
        .select("*", *named_columns(tokens=f"array_distinct({words('notes')})"))
    )
    examples, can_train = _prepare_examples(deals, "reason", test_from)
    if can_train:
        train_df = examples.filter(_TRAIN)
        label_indexer = StringIndexer(
            inputCol="reason", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(train_df)
        stages = [
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=2**15),
            NaiveBayes(smoothing=0.01),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_reason",
                labels=label_indexer.labels,
            ),
        ]
        examples = fit_and_save_model(
            stages, label_indexer.transform(train_df), job_dir
        ).transform(examples)
    else:
        examples = examples.selectExpr("*", "CAST(NULL AS STRING) AS predicted_reason")
    scores = write_parquet(
        examples.select("id", "split", "reason", "predicted_reason"),
        f"{job_dir}/scores",
    )
    report_metrics(
        scores.filter(_TEST).agg(
            *named_columns(
                n_test="count(*)", accuracy="avg(int(reason = predicted_reason))"
            )
        ),
        job_dir,
    )
    return scores
