"""Latent Dirichlet allocation using batch variational Bayes (Blei, Ng and Jordan, 2003).

Each pass is one Spark job over all documents: tasks infer document-topic distributions in batches of thousands, and
Spark sums the expected word-topic counts. Only that fixed-size matrix is collected to the driver.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from funnelhouse.functions.expressions import named_columns
from funnelhouse.sources.storage import materialize, scratch_scope

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A document has converged once the mean absolute change in its topic counts is at most this value, as in Spark ML.
_TOLERANCE = 1e-3
# These batch limits bound memory use per task and do not affect results.
_BATCH_BYTES = 2**24
_BATCH_WORDS = 2**16


def fit_topics(
    documents: DataFrame,
    n_words: int,
    n_topics: int,
    n_passes: int,
    mix_prior: float,
    word_prior: float,
    seed: int = 0,
) -> np.ndarray:
    """Fit LDA and return counts by word (row) and topic (column). ``words`` must hold indices below ``n_words``."""
    spark = documents.sparkSession
    counts = _init_topic_counts(spark, n_words, n_topics, seed)
    with scratch_scope():
        corpus = documents.groupBy(*named_columns(words="sort_array(words)")).agg(
            *named_columns(n_copies="count(*)")
        )
        # The bag-of-words corpus is small but expensive to process, so its size must not determine the parallelism.
        corpus = materialize(corpus.repartition(spark.sparkContext.defaultParallelism))
        for _ in range(n_passes):
            counts = word_prior + _expected_counts(corpus, counts, mix_prior)
    return counts


def with_topic_distributions(
    documents: DataFrame, counts: np.ndarray, mix_prior: float
) -> DataFrame:
    """Replace ``words`` with ``weights``, each document's distribution over the topics from :func:`fit_topics`."""
    word_weights = _topic_word_weights(counts)

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            doc_topics = np.empty((len(table), len(word_weights)))
            for doc_indices, words, word_mask in _batch_by_length(table["words"]):
                doc_topics[doc_indices] = _infer_document_topics(
                    word_weights.take(words, axis=1), word_mask, mix_prior
                ).T
            offsets = np.arange(len(table) + 1, dtype=np.int32) * len(word_weights)
            weights = pa.ListArray.from_arrays(
                offsets, (doc_topics / doc_topics.sum(axis=1, keepdims=True)).ravel()
            )
            yield from table.append_column("weights", weights).drop_columns(
                "words"
            ).to_batches()

    base_schema = documents.drop("words").schema
    return documents.mapInArrow(
        infer_partition,
        StructType([*base_schema, StructField("weights", ArrayType(DoubleType()))]),
    )


def _init_topic_counts(
    spark: SparkSession, n_words: int, n_topics: int, seed: int
) -> np.ndarray:
    """Return Spark ML's random initial word-topic counts for this seed."""
    dummy_df = spark.sql(f"SELECT array_repeat(1D, {n_words}) AS ones").select(
        array_to_vector("ones").alias("features")
    )
    return LDA(k=n_topics, seed=seed, maxIter=0).fit(dummy_df).topicsMatrix().toArray()


def _expected_counts(
    corpus: DataFrame, counts: np.ndarray, mix_prior: float
) -> np.ndarray:
    word_weights = _topic_word_weights(counts)
    topic_columns = [f"topic_{topic}" for topic in range(len(word_weights))]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(word_weights)
        for table in _coalesce_batches(batches):
            n_copies = table["n_copies"].to_numpy()
            for doc_indices, words, word_mask in _batch_by_length(table["words"]):
                phi = word_weights.take(words, axis=1)
                phi *= _exp_digamma(_infer_document_topics(phi, word_mask, mix_prior))[
                    :, None
                ]
                phi *= word_mask * n_copies[doc_indices] / phi.sum(axis=0)
                for topic_sums, topic_phi in zip(sums, phi, strict=True):
                    topic_sums += np.bincount(
                        words.ravel(), topic_phi.ravel(), len(topic_sums)
                    )
        seen_words = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [seen_words, *sums.take(seen_words, axis=1)], ["word", *topic_columns]
        )

    partials = corpus.mapInArrow(
        count_partition,
        ", ".join(["word BIGINT", *(f"{name} DOUBLE" for name in topic_columns)]),
    )
    words, *totals = partials.groupBy("word").sum(*topic_columns).toArrow().columns
    expected = np.zeros_like(counts)
    expected[words.to_numpy()] = np.column_stack(totals)
    return expected


def _topic_word_weights(counts: np.ndarray) -> np.ndarray:
    """Return weights by topic (row) and word (column), normalized across topics."""
    weights = _exp_digamma(counts) / _exp_digamma(counts.sum(axis=0))
    return np.ascontiguousarray(weights.T / weights.sum(axis=1))


def _infer_document_topics(
    word_weights: np.ndarray, word_mask: np.ndarray, prior: float
) -> np.ndarray:
    """Infer gamma, the (topic, document) counts, from word weights indexed by (topic, position, document)."""
    gamma = np.ones_like(word_weights[:, 0])
    result, doc_indices, is_active = (
        np.empty_like(gamma),
        np.arange(gamma.shape[1]),
        np.ones(gamma.shape[1], bool),
    )
    while len(doc_indices):
        topic_weights = _exp_digamma(gamma)
        inverse_norm = word_mask / np.einsum("tpd,td->pd", word_weights, topic_weights)
        prev_gamma, gamma = gamma, prior + topic_weights * np.einsum(
            "tpd,pd->td", word_weights, inverse_norm
        )
        converged = is_active & ~(
            np.abs(gamma - prev_gamma).sum(axis=0) > _TOLERANCE * len(gamma)
        )
        result[:, doc_indices[converged]] = gamma[:, converged]
        is_active ^= converged
        if np.count_nonzero(is_active) < 0.7 * len(doc_indices):
            word_weights, word_mask, gamma, doc_indices, is_active = [
                values.compress(is_active, axis=-1)
                for values in (word_weights, word_mask, gamma, doc_indices, is_active)
            ]
    return result


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to five digits using the asymptotic series at x + 4 and four recurrence steps."""
    z, endpoint_product = x + 3.5, x * (x + 3)
    inverse = 1 / z
    series = z + inverse * (1 / 24 - 37 / 5760 * inverse * inverse)
    return series * np.exp(
        (-3 - 2 * x) * (1 / endpoint_product + 1 / (endpoint_product + 2))
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BATCH_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _batch_by_length(
    documents: pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of similar-length documents: indices, words (one padded column each) and a mask (0 for padding)."""
    documents = documents.combine_chunks()
    words = np.append(documents.flatten(), 0)
    lengths = documents.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    length_buckets = np.ceil(2 * np.log2(np.maximum(lengths, 4)))
    for bucket in np.unique(length_buckets):
        members = np.flatnonzero(length_buckets == bucket)
        positions = np.arange(lengths[members].max(initial=1))[:, None]
        for indices in np.array_split(
            members,
            min(len(members), len(members) * len(positions) // _BATCH_WORDS + 1),
        ):
            yield indices, words.take(starts[indices] + positions, mode="clip"), (
                positions < lengths[indices]
            ).astype(float)
