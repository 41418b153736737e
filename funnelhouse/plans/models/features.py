"""Features available at lead signup, and shared helpers for the supervised models."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from funnelhouse.functions.expressions import identifiers, literals
from funnelhouse.functions.text import standardised
from funnelhouse.layouts import CHOICE_QUESTIONS
from funnelhouse.plans.deals import COLUMN_EXPRESSIONS
from funnelhouse.sources.storage import observe_metrics, write_parquet

log = logging.getLogger(__name__)

# Train/test cutoff: models are trained on deals created before this date and evaluated on those from it onwards.
TEST_FROM = "2024-07-01"

# One "question=ANSWER" token per answered choice question. ANSWERS_AND_ORIGIN appends an origin token.
ANSWERS = f"""array_compact(zip_with(
    array({literals(CHOICE_QUESTIONS)}),
    transform(array({identifiers(CHOICE_QUESTIONS)}), _field -> {standardised("_field")}),
    (_question, _answer) -> if(_answer != '', concat(_question, '=', _answer), NULL)
))"""
ANSWERS_AND_ORIGIN = (
    f"array_append({ANSWERS}, concat('origin=', {COLUMN_EXPRESSIONS['origin']}))"
)


def split_by_time(target_col: str, test_from: str) -> str:
    """Build a SQL expression that assigns each deal to ``train`` or ``test`` by ``created_on``.

    Deals with a null target or creation date are assigned to ``score``.
    """
    has_target_and_date = f"{target_col} IS NOT NULL AND created_on IS NOT NULL"
    return f"CASE WHEN NOT ({has_target_and_date}) THEN 'score' WHEN created_on < DATE '{test_from}' THEN 'train' ELSE 'test' END"


def fit_and_save_model(
    stages: list, train_df: DataFrame, job_dir: str
) -> PipelineModel:
    """Fit and save a pipeline, then reload it so the returned model matches what later scoring would load."""
    Pipeline(stages=stages).fit(train_df).write().overwrite().save(f"{job_dir}/model")
    return PipelineModel.load(f"{job_dir}/model")


def report_metrics(metrics_df: DataFrame, job_dir: str) -> None:
    """Write a single row of evaluation metrics to Parquet and log it."""
    metrics_df, observation = observe_metrics(
        metrics_df, **{name: f"first({name})" for name in metrics_df.columns}
    )
    write_parquet(metrics_df, f"{job_dir}/quality")
    log.info("Quality of %s on held-out deals: %s", job_dir, observation.get)
