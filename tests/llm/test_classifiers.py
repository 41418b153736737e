"""Test the toxicity and quality classifiers on held-out documents. The insults here are made-up words."""

import base64
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from funnelhouse.llm import toxicity
from funnelhouse.llm.quality import score_quality, train_quality
from funnelhouse.llm.queries import quality_grades, toxicity_model, toxicity_scores
from funnelhouse.llm.tables import read_documents, read_labels
from funnelhouse.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    train_toxicity,
)
from funnelhouse.llm.training import (
    HELD_OUT,
    Sample,
    SampleLimits,
    collect_stratified_sample,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted,
)


def random_text_with_words(rng: random.Random, extra_words: list[str]) -> str:
    words = random_text(rng, 80).split() + extra_words
    rng.shuffle(words)
    return " ".join(words)


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return (scores[labels == 1, None] > scores[labels == 0]).mean()


@pytest.fixture(scope="module")
def insult_model(spark):
    rng = random.Random(13)
    insults = ["grumblewart", "snorkface"]
    rows = [
        (n, random_text_with_words(rng, rng.choices(insults, k=3 * (n % 5 == 0))))
        for n in range(400)
    ]
    labels = spark.range(400).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    return train_toxicity(documents(spark, rows), labels)


def test_detects_unseen_spelling_variants(spark, insult_model):
    rng = random.Random(14)
    variants = [
        "grumblewarts!",
        "GRUMBLEW4RT",
        "snorkfaace",
        "supersnorkface",
        "grumbelwart",
    ]
    toxic_rows = [
        (n, random_text_with_words(rng, [word] * 6)) for n, word in enumerate(variants)
    ]
    clean_rows = [(n, random_text(rng, rng.randint(1, 300))) for n in range(100, 300)]
    docs = documents(spark, toxic_rows + clean_rows, "score", "row")
    result = drop_toxic(docs, insult_model)
    assert result.columns == docs.columns and collect_sorted(
        result.select("doc_id", "text")
    ) == sort_rows(clean_rows)


def test_toxicity_is_position_independent_and_edge_cases_are_not_flagged(
    spark, insult_model
):
    filler = random_text(random.Random(15), 20_000)
    insults = "snorkface " * 900
    rows = [(1, f"{filler} {insults}"), (2, f"{insults} {filler}"), *edge_case_rows()]
    scored = score_toxicity(documents(spark, rows, "score"), insult_model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    toxic_scores = {row.doc_id: row.score for row in scored if row.predicted}
    assert toxic_scores.keys() == {1, 2} and toxic_scores[1] == pytest.approx(
        toxic_scores[2]
    )


def test_long_texts_without_whitespace_are_not_flagged_as_toxic(spark, sample_dir):
    rng = random.Random(17)
    ideographs = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(400_000))
    docs = documents(
        spark, [(1, base64.b64encode(rng.randbytes(300_000)).decode()), (2, ideographs)]
    )
    assert drop_toxic(docs, toxicity_model(spark, sample_dir)).count() == 2


def test_scores_are_unchanged_when_words_span_chunks(spark, insult_model, monkeypatch):
    rng = random.Random(18)
    docs = documents(
        spark,
        [
            (1, "snorkface" * 100),
            (2, random_text_with_words(rng, ["grumblewart"])),
            (3, "é"),
            (4, ""),
        ],
    )
    baseline = dict(
        score_toxicity(docs, insult_model).select("doc_id", "score").collect()
    )
    monkeypatch.setattr(toxicity, "_CHARACTERS_AT_ONCE", 5)
    assert dict(
        score_toxicity(docs, insult_model).select("doc_id", "score").collect()
    ) == pytest.approx(baseline)
    assert baseline[1] > 0.5


def test_training_on_very_long_word_uses_bounded_memory():
    texts = [
        base64.b64encode(random.Random(19).randbytes(1_500_000)).decode(),
        "snorkface",
    ]
    tracemalloc.start()
    fit_toxicity(
        Sample([pa.record_batch({"text": texts})], np.array([0, 1]), np.ones(2))
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 120 * 2**20


def test_held_out_toxicity_scores_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_labels(spark, sample_dir)
    scores = toxicity_scores(spark, sample_dir)
    held_out = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert area_under_curve(held_out.score.to_numpy(), held_out.toxic.to_numpy()) > 0.85
    assert (held_out.predicted == held_out.toxic).mean() > 0.94

    read_documents(spark, sample_dir).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels = labels.selectExpr(
        "doc_id", f"if({HELD_OUT}, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    retrained_scores = dict(
        toxicity_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert retrained_scores == pytest.approx(
        dict(scores.select("doc_id", "score").collect())
    )


def test_quality_model_predicts_five_ordinal_grades(spark):
    rng = random.Random(16)
    rows = [
        (
            n,
            random_text_with_words(
                rng, ["Therefore,"] * (n % 5) * 4 + ["$$$"] * (4 - n % 5) * 4
            ),
        )
        for n in range(700)
    ]
    docs = documents(spark, rows + edge_case_rows(), "keep", "expected_grade")
    model = train_quality(
        docs, spark.range(500).selectExpr("id AS doc_id", "id % 5 AS grade"), n_grades=5
    )
    assert (np.diff(model.thresholds) > 0).all()
    scored = score_quality(docs, model, least_grade=3).collect()
    assert len(scored) == docs.count() and all(
        0 <= row.expected_grade <= 4 for row in scored
    )
    held_out = [row for row in scored if (row.doc_id or 0) >= 500]
    assert (
        np.mean([abs(row.expected_grade - row.doc_id % 5) for row in held_out]) < 0.35
    )
    assert np.mean([row.keep == (row.doc_id % 5 >= 3) for row in held_out]) > 0.95


def test_quality_filter_separates_high_and_low_quality_held_out_documents(
    spark, sample_dir
):
    held_out = (
        quality_grades(spark, sample_dir)
        .where("held_out")
        .join(read_labels(spark, sample_dir), "doc_id")
    )
    keep_rates = dict(
        held_out.selectExpr("quality", "int(keep) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.2


def test_stratified_sample_is_bounded_and_weights_restore_class_proportions(spark):
    docs = documents(
        spark,
        [(n, "x" * (5000 if n == 0 else 10)) for n in range(1000)]
        + [(100, "y"), (None, "z")],
    )
    label_rows = [(n, int(n % 100 == 0)) for n in range(1000)] + [
        (None, 1),
        (5, None),
        (6, 7),
        (100, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id BIGINT, mark INT")
    sample = collect_stratified_sample(
        docs, labels, "mark", 2, SampleLimits(documents=40, text_bytes=1000)
    )
    assert np.bincount(sample.labels).tolist() == [20, 9]
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.01)


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    docs = documents(spark, rows)
    labels = spark.createDataFrame([], "doc_id BIGINT, toxic INT, grade INT")
    assert drop_toxic(docs, train_toxicity(docs, labels)).count() == len(rows)
    grades = score_quality(docs, train_quality(docs, labels, 3)).where("keep").collect()
    assert [row.expected_grade for row in grades] == pytest.approx(
        [1] * len(rows), abs=0.02
    )
