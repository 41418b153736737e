"""Test the models on held-out deals and on inputs with insufficient training data."""

import random
import string

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from funnelhouse.jobs import JOBS_BY_AREA
from funnelhouse.layouts import CHOICE_QUESTIONS
from funnelhouse.plans.expected_sql import DEALS, standardised
from funnelhouse.plans.models.forecast import lead_volume_forecast
from funnelhouse.plans.models.supervised import (
    deal_value_estimate,
    lead_win_score,
    loss_reason_from_notes,
)
from funnelhouse.plans.models.unsupervised import lead_segments, note_topics
from funnelhouse.session import run_concurrently
from tests.comparing import assert_same_table, run_sql
from tests.sample_tables import make_export_rows, write_tables


def assert_split_by_time(
    scores_df, data_dir, target_col, target_expr, predicate="true"
):
    sql = f"""WITH {DEALS}
        SELECT id, CASE WHEN target IS NULL OR created_on IS NULL THEN 'score'
            WHEN created_on < '2024-07-01' THEN 'train' ELSE 'test' END AS split, target AS {target_col}
        FROM (SELECT *, {target_expr} AS target FROM deals) WHERE {predicate}"""
    assert_same_table(
        scores_df.select("id", "split", target_col).toArrow(), run_sql(data_dir, sql)
    )


def test_win_scores_meet_auc_threshold_on_holdout(spark, sample_dir, tmp_path):
    scores_df = lead_win_score(spark, sample_dir, str(tmp_path))
    assert_split_by_time(
        scores_df,
        sample_dir,
        "won",
        "CASE state WHEN 'GANHO' THEN true WHEN 'PERDIDO' THEN false END",
    )
    test = scores_df.where("split = 'test'").toPandas()
    score_diffs = np.subtract.outer(
        test.win_probability[test.won].to_numpy(),
        test.win_probability[~test.won].to_numpy(),
    )
    area_under_roc = (1 + np.sign(score_diffs).mean()) / 2
    assert area_under_roc >= 0.70
    assert test.win_probability.mean() == pytest.approx(test.won.mean(), abs=0.07)
    saved_metrics = spark.read.parquet(f"{tmp_path}/lead_win_score/quality").first()
    assert saved_metrics.area_under_roc == pytest.approx(area_under_roc, abs=1e-3)
    assert len(PipelineModel.load(f"{tmp_path}/lead_win_score/model").stages) == 2


def test_value_estimates_outperform_median_baseline(spark, sample_dir):
    scores_df = deal_value_estimate(spark, sample_dir)
    assert_split_by_time(
        scores_df, sample_dir, "value", "CASE WHEN amount > 0 THEN amount END"
    )
    deals = scores_df.toPandas()
    test = deals[deals.split == "test"]
    median = deals.value[deals.split == "train"].median()
    assert (
        np.log(test.estimate / test.value).abs().mean()
        <= 0.75 * np.log(median / test.value).abs().mean()
    )
    assert (deals.estimate > 0).all()


def test_models_learn_from_high_cardinality_origins(spark, tmp_path):
    outcomes = [
        {"status": "Perdido", "value": "10"},
        {"status": "Ganho", "value": "1000"},
    ]
    deals = (
        {"origin": f"campanha {n % 2000}", "created_at": "1/1/2024"} | outcomes[n % 2]
        for n in range(6000)
    )
    data_dir = write_tables(tmp_path, lead_export=make_export_rows(*deals))
    # Allow for a few hash collisions between origins.
    assert (
        lead_win_score(spark, data_dir)
        .where("abs(win_probability - int(won)) > 0.3")
        .count()
        < 90
    )
    assert (
        deal_value_estimate(spark, data_dir)
        .where("abs(ln(estimate / value)) > 0.3")
        .count()
        < 90
    )


def test_loss_reason_predictions_meet_accuracy_threshold(spark, sample_dir):
    scores_df = loss_reason_from_notes(spark, sample_dir)
    lost_with_notes = f"state = 'PERDIDO' AND {standardised('deal_notes')} != ''"
    assert_split_by_time(
        scores_df,
        sample_dir,
        "reason",
        f"nullif({standardised('lost_status')}, '')",
        lost_with_notes,
    )
    deals = scores_df.toPandas()
    assert (deals.reason == deals.predicted_reason)[
        deals.split == "test"
    ].mean() >= 0.65
    assert set(deals.predicted_reason) <= set(deals.reason[deals.split == "train"])


def test_segments_have_low_inertia_and_exact_centroid_distances(spark, sample_dir):
    answer_exprs = ", ".join(
        f"nullif({standardised(question)}, '') AS {question}"
        for question in CHOICE_QUESTIONS
    )
    deals = (
        run_sql(sample_dir, f"WITH {DEALS} SELECT id, {answer_exprs} FROM deals")
        .to_pandas()
        .set_index("id")
    )
    vectors = pd.get_dummies(deals.dropna(how="all"), dtype=float).sort_index()
    segments = lead_segments(spark, sample_dir).toPandas().set_index("id").sort_index()
    assert segments.n_answers.to_dict() == vectors.sum(axis=1).to_dict()
    assert set(segments.segment) == {1, 2, 3, 4, 5}
    centroids = vectors.groupby(segments.segment).transform("mean")
    assert segments.distance.to_numpy() == pytest.approx(
        ((vectors - centroids) ** 2).sum(axis=1).to_numpy()
    )
    assert (
        segments.distance.sum() <= 0.78 * ((vectors - vectors.mean()) ** 2).sum().sum()
    )


@pytest.mark.parametrize("n_kinds", [1, 3])
def test_one_segment_per_distinct_vector_when_fewer_than_k(spark, tmp_path, n_kinds):
    leads = [
        dict.fromkeys(CHOICE_QUESTIONS, "sim") | {CHOICE_QUESTIONS[0]: str(n % n_kinds)}
        for n in range(9)
    ]
    segments = lead_segments(
        spark, write_tables(tmp_path, lead_export=make_export_rows(*leads))
    ).toPandas()
    assert segments.segment.nunique() == n_kinds
    assert segments.distance.to_list() == [0] * 9


def test_topics_separate_two_vocabularies(spark, tmp_path):
    notes = [
        "preço desconto parcela caro " * 3,
        "reunião agenda horário remarcada " * 3,
    ]
    deals = make_export_rows(*({"deal_notes": notes[n % 2]} for n in range(1, 41)), {})
    data_dir = write_tables(tmp_path, lead_export=deals)
    topic_weights = note_topics(spark, data_dir, n_topics=2).toPandas()
    assert topic_weights.groupby("id").weight.sum().to_numpy() == pytest.approx(
        [1] * 40
    )
    dominant = topic_weights[topic_weights.weight > 0.8]
    assert len(dominant) == 40
    assert all(
        terms.split()[0] in notes[deal_id % 2]
        for deal_id, terms in zip(dominant.id, dominant.theme, strict=True)
    )


def test_topics_are_recovered_from_large_vocabulary(spark, tmp_path):
    rng = random.Random(8)
    topic_terms = [
        [f"{stem}{n}" for n in range(12)] for stem in ("preco", "agenda", "produto")
    ]
    notes = [
        rng.choices(topic_terms[n % 3], k=25) + [f"raro{n}x{k}" for k in range(15)]
        for n in range(1, 1501)
    ]
    notes += [[f"unico{n}"] for n in range(50)]
    data_dir = write_tables(
        tmp_path,
        lead_export=make_export_rows(
            *({"deal_notes": " ".join(note)} for note in notes)
        ),
    )
    topic_weights = note_topics(spark, data_dir, n_topics=3).toPandas()
    assert topic_weights.groupby("id").weight.sum().to_numpy() == pytest.approx(
        [1] * len(notes)
    )
    dominant = topic_weights[(topic_weights.weight > 0.5) & (topic_weights.id <= 1500)]
    assert len(dominant) == 1500
    assert all(
        set(row.theme.split()) <= set(topic_terms[row.id % 3])
        for row in dominant.itertuples()
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    def build_deal_count_sql(day):
        return f"(SELECT count(*) FROM deals d WHERE d.origin_label = o.origin_label AND d.created_on = {day})"

    sql = f"""WITH {DEALS}
        SELECT origin_label AS origin, DATE '2024-12-01' + n::INT AS day,
            {build_deal_count_sql("DATE '2024-12-01' + n::INT")} AS actual, {build_deal_count_sql("DATE '2024-11-24' + n::INT % 7")} AS baseline
        FROM (SELECT DISTINCT origin_label FROM deals WHERE created_on < '2024-12-01') o, range(28) days(n)"""
    forecast_df = lead_volume_forecast(spark, sample_dir)
    assert_same_table(forecast_df.drop("forecast").toArrow(), run_sql(sample_dir, sql))
    daily = forecast_df.toPandas()
    assert ((daily.forecast - daily.actual) ** 2).sum() <= 0.85 * (
        (daily.baseline - daily.actual) ** 2
    ).sum()


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    def run_forecast(name, *days):
        data_dir = write_tables(
            tmp_path / name,
            lead_export=make_export_rows(*({"created_at": day} for day in days)),
        )
        return sorted(
            lead_volume_forecast(spark, data_dir).select("day", "forecast").collect()
        )

    assert run_forecast("past", "30/11/2024", "1/11/2024") == run_forecast(
        "all", "30/11/2024", "1/11/2024", "1/12/2024"
    )


@pytest.mark.parametrize("tables", ["empty_dir", "awkward_dir"])
def test_models_handle_empty_and_edge_case_tables(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    for result in run_concurrently(
        spark, lambda job: job(spark, data_dir).toPandas(), JOBS_BY_AREA["models"]
    ):
        assert result.empty == (tables == "empty_dir")
        assert result[result.columns[-1]].notna().all()


@pytest.mark.parametrize(
    "created_at", ["1/1/2024", "1/8/2024"], ids=["one to train on", "none to train on"]
)
def test_models_handle_single_deal(spark, tmp_path, created_at):
    deal = {
        "status": "Perdido",
        "value": "5",
        "lost_status": "Caro",
        "deal_notes": "?",
        CHOICE_QUESTIONS[0]: "a",
    }
    data_dir = write_tables(
        tmp_path, lead_export=make_export_rows(deal | {"created_at": created_at})
    )
    jobs = [lead_win_score, deal_value_estimate, loss_reason_from_notes, lead_segments]
    win, value, reason, segment = run_concurrently(
        spark, lambda job: job(spark, data_dir).first(), jobs
    )
    expected = (0, 5, "CARO") if win.split == "train" else (0.5, None, None)
    assert (
        win.win_probability,
        value.estimate,
        reason.predicted_reason,
    ) == pytest.approx(expected)
    assert (segment.n_answers, segment.distance) == (1, 0)
