"""Unsupervised models: lead segmentation on form answers and topic modelling on free text."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.expressions import literals, named_columns
from funnelhouse.functions.measures import total
from funnelhouse.functions.text import standardised, words
from funnelhouse.operators.topics import fit_topics, with_topic_distributions
from funnelhouse.plans.deals import read_lead_deals
from funnelhouse.plans.models.features import ANSWERS
from funnelhouse.session import run_concurrently
from funnelhouse.sources.storage import (
    materialize,
    materialize_with_count,
    output_folder,
    write_parquet,
)

# Free-text fields filled in by sellers and leads.
FREE_TEXT_COLUMNS = ("deal_notes", "o_que_voce_espera_co", "principais_desafios")
_WORDS_PER_TOPIC = 8
# Feature hashing includes every answer and word, regardless of cardinality.
_BUCKETS = 2**15
# A larger topic-word prior, summed over all buckets, would dominate the observed counts and cause topic collapse.
_TOPIC_WORD_PRIOR = 0.01
_DOC_TOPIC_PRIOR = 0.6
_WORD_BUCKET = f"pmod(hash(xxhash64(word)), {_BUCKETS})"


def lead_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 5, n_starts: int = 2
) -> DataFrame:
    """Cluster leads by form answers using k-means, keeping the lowest-cost model of ``n_starts`` random starts.

    ``distance`` is the squared Euclidean distance from a deal's one-hot encoded answers to its segment's centroid.
    """
    deals, n_deals = materialize_with_count(
        read_lead_deals(spark, data_dir, answers=ANSWERS)
        .filter("size(answers) > 0")
        .drop("row_no")
    )
    if n_deals == 0:
        return _with_distances(deals.selectExpr("*", "1L AS segment"))
    features_df = HashingTF(
        inputCol="answers", outputCol="features", numFeatures=_BUCKETS
    ).transform(deals)
    # Spark picks the block solver for dense vectors, but it fails when there are fewer distinct vectors than segments.
    estimators = [
        KMeans(k=n_segments, seed=seed, tol=0.02, solver="row")
        for seed in range(n_starts)
    ]
    models = run_concurrently(
        spark, lambda estimator: estimator.fit(features_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    segmented_df = best_model.transform(features_df).selectExpr(
        "id", "answers", "prediction + 1L AS segment"
    )
    return _with_distances(materialize(segmented_df))


def _with_distances(deals: DataFrame) -> DataFrame:
    """Compute each deal's squared distance to its segment's centroid.

    For a binary vector x and centroid m, |x - m|^2 is |m|^2 plus the sum of (1 - 2 m_i) over all i where x_i = 1.
    """
    # Append a null sentinel answer to every deal. Its count is the segment size and its term holds |m|^2.
    exploded_df = deals.selectExpr(
        "id", "segment", "explode(array_append(answers, NULL)) AS answer"
    )
    answer_counts = materialize(
        exploded_df.groupBy("segment", "answer").agg(
            *named_columns(n="double(count(*))")
        )
    )
    segment_stats = answer_counts.groupBy("segment").agg(
        *named_columns(size="max(n)", squares=total("n * n", "answer IS NOT NULL"))
    )
    distance_terms = answer_counts.join(segment_stats, "segment").select(
        "segment",
        *named_columns(
            answer="coalesce(answer, '')",
            term="if(answer IS NULL, squares / size / size, 1 - 2 * n / size)",
        ),
    )
    return (
        exploded_df.fillna({"answer": ""})
        .join(materialize(distance_terms), ["segment", "answer"], "left")
        .groupBy("id", "segment")
        .agg(
            *named_columns(n_answers="count(*) - 1", distance="greatest(sum(term), 0)")
        )
        .select("id", "n_answers", "segment", "distance")
    )


def note_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_topics: int = 8,
    n_passes: int = 15,
) -> DataFrame:
    """Extract topics from notes and free-text answers using latent Dirichlet allocation (LDA).

    Returns one row per deal and ``topic``, excluding deals with no tokens. ``weight`` sums to 1 per deal and
    ``theme`` lists the topic's top words. The topic-word weights are written to ``note_topics``. Training is
    full-batch: every pass uses all deals.
    """
    text_expr = (
        f"lower(concat_ws(' ', {', '.join(map(standardised, FREE_TEXT_COLUMNS))}))"
    )
    stop_words = literals(
        StopWordsRemover.loadDefaultStopWords("portuguese") + ["null"]
    )
    tokens_expr = f"filter({words('text')}, _word -> length(_word) > 2 AND _word NOT IN ({stop_words}))"
    # explode(array(...)) tokenizes once. A plain column would be evaluated in both the filter and the projection.
    tokenized_df = read_lead_deals(spark, data_dir, text=text_expr).selectExpr(
        "id", f"explode(array({tokens_expr})) AS tokens"
    )
    deals, n_deals = materialize_with_count(tokenized_df.filter("size(tokens) > 0"))
    if n_deals == 0:
        return deals.selectExpr("id", "1L AS topic", "1D AS weight", "'' AS theme")

    hashed_df = deals.selectExpr(
        "id", f"transform(tokens, word -> {_WORD_BUCKET}) AS words"
    )
    word_topic_counts = fit_topics(
        hashed_df, _BUCKETS, n_topics, n_passes, _DOC_TOPIC_PRIOR, _TOPIC_WORD_PRIOR
    )

    topics = _describe_topics(word_topic_counts, deals)
    write_parquet(
        spark.createDataFrame(topics), f"{output_folder(spark, out_dir)}/note_topics"
    )
    theme_expr = f"array({literals(topics['theme'].to_pylist())})[topic] AS theme"
    return (
        with_topic_distributions(hashed_df, word_topic_counts, _DOC_TOPIC_PRIOR)
        .selectExpr("id", "posexplode_outer(weights) AS (topic, weight)")
        .selectExpr("id", "topic + 1L AS topic", "weight", theme_expr)
    )


def _describe_topics(counts: np.ndarray, deals: DataFrame) -> pa.Table:
    """Label each topic with its top words by frequency and exclusivity, given a bucket-by-topic count matrix.

    Each hash bucket is represented by its most frequent word, so the driver collects at most ``_BUCKETS`` words.
    """
    word_by_bucket = dict(
        deals.selectExpr("explode(tokens) AS word")
        .groupBy("word")
        .count()
        .groupBy(*named_columns(bucket=_WORD_BUCKET))
        .agg(*named_columns(word="max_by(word, struct(count, word))"))
        .collect()
    )
    buckets = sorted(word_by_bucket)
    counts = counts[buckets]
    frequency = counts / counts.sum(axis=0)
    exclusivity = counts / counts.sum(axis=1, keepdims=True)
    top_indices = np.argsort(-frequency * exclusivity**2, axis=0, kind="stable")[
        :_WORDS_PER_TOPIC
    ].T
    return pa.table(
        {
            "topic": np.arange(len(top_indices)) + 1,
            "theme": [
                " ".join(word_by_bucket[buckets[index]] for index in indices)
                for indices in top_indices
            ],
            "word_weights": [
                frequency[indices, topic] for topic, indices in enumerate(top_indices)
            ],
        }
    )
