"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed text features gives each document a latent quality score. Ordered thresholds divide that
scale into grades: ``P(grade >= k) = logistic(score - threshold_k)``.

The features are words, word shapes (``Xx,`` or ``x$``) and word lengths, each weighted by the square root of its
relative frequency in the text, plus indicator features for text length and repetition.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, tanh

from funnelhouse.llm.shipping import limit_arrow_batch_size, broadcast_with_code
from funnelhouse.llm.training import (
    VALID_TEXT,
    Sample,
    SampleLimits,
    SparseMatrix,
    collect_stratified_sample,
    logistic,
    minimise_with_adam,
)
from funnelhouse.llm.words import (
    Words,
    to_bytes,
    factorize,
    from_bytes,
    ngram_hashes,
    hash_values,
    run_offsets,
    run_indices,
    positions_in_runs,
    mix_hash,
    split_words,
    iter_text_blocks,
)

BUCKETS = 2**18

_CHAR_CLASSES = np.arange(256, dtype=np.uint8)
_CHAR_CLASSES[ord("a") : ord("z") + 1] = _CHAR_CLASSES[0x80:] = ord("x")
_CHAR_CLASSES[ord("A") : ord("Z") + 1] = ord("X")
_CHAR_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_MAX_WORD_LENGTH = 30
_REPEAT_NGRAM_SIZE = 4
_RATIO_BINS = 20


class QualityModel(NamedTuple):
    """Model parameters: one weight per hash bucket and one threshold per grade above 0, in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray


def train_quality(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    label_column: str = "grade",
    limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Train on a sample, capped by ``limits``, of documents rated 0 to ``n_grades - 1``, using only text features.

    With no ratings, the model predicts a uniform distribution over the grades.
    """
    if n_grades < 2:
        raise ValueError("There must be at least two grades.")
    return fit_quality(
        collect_stratified_sample(docs, ratings, label_column, n_grades, limits),
        n_grades,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    least_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (``P(grade >= least_grade)``) and a ``keep`` flag.

    ``keep`` is true when the tail probability is at least ``min_probability``. Null texts are scored as empty strings.
    Rows are scored independently, without a shuffle, and existing output columns are overwritten.
    """
    if not 1 <= least_grade <= len(model.thresholds):
        raise ValueError(f"least_grade must be from 1 to {len(model.thresholds)}.")
    weights = broadcast_with_code(docs.sparkSession, model.weights)

    @arrow_udf("double")
    def latent_quality(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        _extract_features(block["text"]).times(weights.value)
                        for block in blocks
                    ),
                ]
            )
        )

    # The "keep" column temporarily holds the latent score and is overwritten last.
    tail_probabilities = [
        (1 + tanh((col("keep") - float(threshold)) / 2)) / 2
        for threshold in model.thresholds
    ]
    return (
        limit_arrow_batch_size(docs)
        .withColumn("keep", latent_quality(expr(VALID_TEXT)))
        .withColumns(
            {
                "expected_grade": sum(tail_probabilities),
                "tail_probability": tail_probabilities[least_grade - 1],
            }
        )
        .withColumn("keep", col("tail_probability") >= min_probability)
    )


def fit_quality(
    sample: Sample, n_grades: int, l2_penalty: float = 0.1, steps: int = 120
) -> QualityModel:
    """Fit the model by maximum likelihood with L2 regularization on the weights."""
    feature_blocks = [
        _extract_features(block["text"]) for block in iter_text_blocks(sample.batches)
    ]
    block_offsets = run_offsets([block.shape[0] for block in feature_blocks])
    grades = sample.labels

    # Parameterize thresholds as the first plus positive gaps to keep them ordered. Initialize from the grade frequencies.
    cumulative_counts = np.cumsum(np.bincount(grades, sample.weights, n_grades) + 1)
    initial_thresholds = np.log(
        cumulative_counts[:-1] / (cumulative_counts[-1] - cumulative_counts[:-1])
    )
    weights = np.zeros(BUCKETS)
    first_threshold = initial_thresholds[:1].copy()
    log_gaps = np.log(np.diff(initial_thresholds))

    def compute_thresholds() -> np.ndarray:
        return first_threshold + np.append(0, np.cumsum(np.exp(log_gaps)))

    def compute_gradients() -> list[np.ndarray]:
        latent = np.concatenate(
            [[], *(block.times(weights) for block in feature_blocks)]
        )
        edges = np.concatenate([[-np.inf], compute_thresholds(), [np.inf]])
        lower, upper = edges[grades], edges[grades + 1]
        # P(grade) = logistic(latent - lower) * logistic(upper - latent) * (1 - exp(lower - upper)).
        p_below = logistic(lower - latent)
        p_above = logistic(latent - upper)
        gap_term = 1 / np.expm1(upper - lower)
        lower_grad = np.bincount(
            grades, (p_below + gap_term) * sample.weights, n_grades
        )
        neg_upper_grad = np.bincount(
            grades, (p_above + gap_term) * sample.weights, n_grades
        )
        grad_suffix_sums = np.cumsum((lower_grad[1:] - neg_upper_grad[:-1])[::-1])[::-1]
        weight_grad = l2_penalty * weights
        for block, errors in zip(
            feature_blocks,
            np.split((p_above - p_below) * sample.weights, block_offsets[1:-1]),
            strict=False,
        ):
            np.add.at(weight_grad, block.columns, block.values * errors[block.rows])
        return [
            weight_grad,
            grad_suffix_sums[:1],
            grad_suffix_sums[1:] * np.exp(log_gaps),
        ]

    minimise_with_adam(
        compute_gradients, [weights, first_threshold, log_gaps], steps, rate=0.1
    )
    return QualityModel(weights, compute_thresholds())


def _extract_features(texts: pa.Array) -> SparseMatrix:
    words = split_words(texts)
    doc_indices = run_indices(words.counts)
    n_words = np.maximum(words.counts, 1)
    hashes = hash_values(words.vocabulary)
    shapes, lengths = _word_shapes_and_lengths(words.vocabulary)
    entries = []
    for namespace, tokens in enumerate(
        (hashes, shapes, np.minimum(lengths, _MAX_WORD_LENGTH))
    ):
        keys, counts = np.unique(
            doc_indices * BUCKETS + _hash_to_buckets(tokens, namespace)[words.codes],
            return_counts=True,
        )
        entries.append(
            (
                keys // BUCKETS,
                keys % BUCKETS,
                np.sqrt(counts / n_words[keys // BUCKETS]),
            )
        )
    # Thermometer-encode each metric (one indicator per bin reached) so the model can learn threshold effects.
    is_consecutive_repeat = (np.diff(words.codes) == 0) & (np.diff(doc_indices) == 0)
    repeat_counts = [
        np.bincount(doc_indices[1:][is_consecutive_repeat], minlength=len(texts))
    ]
    repeat_counts += [
        _count_repeated_ngrams(words, hashes, doc_indices, ngram_size)
        for ngram_size in (1, _REPEAT_NGRAM_SIZE)
    ]
    metrics = [
        np.log2(words.counts + 1),
        *(_RATIO_BINS * n / n_words for n in repeat_counts),
    ]
    for namespace, metric in enumerate(metrics, start=len(entries)):
        n_bins = metric.astype(np.int64)
        entries.append(
            (
                run_indices(n_bins),
                _hash_to_buckets(positions_in_runs(n_bins), namespace),
                np.full(n_bins.sum(), 0.25),
            )
        )
    rows, columns, values = map(np.concatenate, zip(*entries, strict=True))
    return SparseMatrix(
        np.int32(rows), np.int32(columns), np.float32(values), (len(texts), BUCKETS)
    )


def _hash_to_buckets(tokens: np.ndarray, namespace: int) -> np.ndarray:
    return mix_hash(tokens, namespace).view(np.int64) & BUCKETS - 1


def _word_shapes_and_lengths(vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's shape hash (character classes with consecutive repeats collapsed) and length in bytes."""
    data, offsets = to_bytes(pa.array(vocabulary, pa.binary()))
    char_classes = _CHAR_CLASSES[data]
    is_run_start = char_classes != np.roll(char_classes, 1)
    is_run_start[offsets[:-1]] = True
    shapes, codes = factorize(
        from_bytes(char_classes[is_run_start], run_offsets(is_run_start)[offsets])
    )
    return hash_values(shapes)[codes], np.diff(offsets)


def _count_repeated_ngrams(
    words: Words, hashes: np.ndarray, doc_indices: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier n-gram in the same text."""
    ngrams = ngram_hashes(hashes[words.codes], ngram_size)
    is_within_doc = doc_indices[: len(ngrams)] == doc_indices[ngram_size - 1 :]
    keys = np.sort(
        (doc_indices[: len(ngrams)] << 40 | (ngrams >> np.uint64(24)).view(np.int64))[
            is_within_doc
        ]
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(words.counts)
    )
