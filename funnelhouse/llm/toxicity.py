"""A fastText-style bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A word vector is the sum of the embeddings of its hashed character n-grams, so an unseen spelling still shares most of
its vector with known spellings. A text vector is the average of its word vectors, and a linear softmax layer maps it
to a toxicity probability. The embeddings and the softmax layer are trained jointly.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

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
    to_bytes,
    from_bytes,
    run_offsets,
    run_indices,
    mix_hash,
    split_words,
    iter_text_blocks,
)

GRAM_LENGTHS = range(3, 9)
BUCKETS = 2**22
DIMENSIONS = 8

_WITHOUT_PUNCTUATION = np.frombuffer(bytes.maketrans(b'.,;:!?"()', b" " * 9), np.uint8)
# Smoothing term added to a text's word count, so that a single word can't produce an extreme average.
_PRIOR_WORDS = 20
# A longer string without spaces, such as encoded data or Chinese, counts as one extra word per few additional bytes.
_LONGEST_WORD_BYTES = 32
_BYTES_PER_WORD = 6
# Embeddings are scaled so that one discriminative word in this many has an effect of order one.
_TELLING_WORDS = 50
# Cap on a word's term frequency within one text during feature selection.
_MOST_REPEATS = 3
# G-test critical value at the 1% significance level.
_LEAST_G_STATISTIC = 6.63
_PRIOR_HITS = 4
_CHARACTERS_AT_ONCE = 2**15


class ToxicityModel(NamedTuple):
    """Trained classifier parameters. The model size is bounded by ``BUCKETS`` and ``DIMENSIONS``."""

    buckets: np.ndarray
    """The hash buckets with a trained embedding; all other embeddings are zero."""
    embeddings: np.ndarray
    output: np.ndarray
    """Output layer weights that map a text vector to the clean and toxic logits."""
    bias: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    limits: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train on a sample, bounded by ``limits``, of the documents labelled 0 or 1. Text is the only feature.

    If there are no toxic examples, the model predicts every document as clean.
    """
    return fit_toxicity(
        collect_stratified_sample(docs, labels, label_col, 2, limits), seed=limits.seed
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the toxicity probability of the whole text, and ``predicted``, which is 1 if ``score >= 0.5``.

    A text that is null or has no words is scored from the bias alone. A very long string without whitespace is
    weighted as the equivalent number of words. Rows are scored independently, without a shuffle, and existing
    ``score`` and ``predicted`` columns are overwritten.
    """
    model_bc = broadcast_with_code(docs.sparkSession, model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buckets, embeddings, output, bias = model_bc.value
        # Averaging and the output layer are both linear, so the layer is applied to the embeddings first.
        bucket_weights = np.zeros(BUCKETS, np.float32)
        bucket_weights[buckets] = embeddings @ (output[:, 1] - output[:, 0])
        for texts in batches:
            margins = [np.zeros(0)]
            for block in iter_text_blocks([pa.record_batch({"text": texts})]):
                vocabulary, counts = _word_counts(block["text"])
                word_scores = np.zeros(len(vocabulary))
                for word_offset, subwords in _iter_subword_chunks(vocabulary):
                    word_scores[
                        word_offset : word_offset + subwords.shape[0]
                    ] += subwords.times(bucket_weights)
                margins.append(
                    _averaging_weights(vocabulary, counts).times(word_scores)
                    + bias[1]
                    - bias[0]
                )
            yield pa.array(logistic(np.concatenate(margins)))

    # The UDF is marked nondeterministic only to stop the optimiser from re-evaluating it for a filter on its result.
    scored = limit_arrow_batch_size(docs).withColumn(
        "score", score.asNondeterministic()(expr(VALID_TEXT))
    )
    return scored.withColumn("predicted", expr("int(score >= 0.5)"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` predicts as toxic, preserving all input columns."""
    return (
        score_toxicity(docs.selectExpr("struct(*) AS row", "text"), model)
        .filter("predicted = 0")
        .select("row.*")
    )


def fit_toxicity(
    sample: Sample, l2_penalty: float = 0.3, steps: int = 150, seed: int = 0
) -> ToxicityModel:
    """Minimise the softmax cross-entropy, with L2 regularisation on the embeddings and the output layer."""
    vocabulary, counts = _sample_word_counts(sample)
    buckets, scales = _select_discriminative_buckets(vocabulary, counts, sample.labels)
    subwords = _selected_subword_features(vocabulary, buckets, scales)
    pooling = _averaging_weights(vocabulary, counts)
    has_features = (np.bincount(subwords.rows, minlength=len(vocabulary)) > 0)[
        pooling.columns
    ]
    pooling = SparseMatrix(
        *(entries[has_features] for entries in pooling[:3]), pooling.shape
    )

    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.01, (len(buckets), DIMENSIONS))
    output = rng.normal(0, 0.1, (DIMENSIONS, 2))
    bias = np.log(np.bincount(sample.labels, sample.weights, 2) + [1, 0.1])

    def compute_gradients() -> list[np.ndarray]:
        # A two-class softmax depends only on the difference between its logits.
        contrast = np.array([-1.0, 1.0])
        direction = output @ contrast
        margins = (
            pooling.times(subwords.times(embeddings @ direction)) + bias @ contrast
        )
        errors = (logistic(margins) - sample.labels) * sample.weights
        bucket_gradients = subwords.transposed().times(
            pooling.transposed().times(errors)
        )
        return [
            np.outer(bucket_gradients, direction) + l2_penalty * embeddings,
            np.outer(bucket_gradients @ embeddings, contrast) + l2_penalty * output,
            errors.sum() * contrast,
        ]

    minimise_with_adam(compute_gradients, [embeddings, output, bias], steps, rate=0.05)
    return ToxicityModel(buckets, embeddings * scales[:, None], output, bias)


def _word_counts(texts: pa.Array) -> tuple[np.ndarray, SparseMatrix]:
    """Return the vocabulary and document-term count matrix, after lowercasing and stripping punctuation."""
    data, text_offsets = to_bytes(pc.utf8_lower(texts))
    vocabulary, codes, n_words = split_words(
        from_bytes(_WITHOUT_PUNCTUATION[data], text_offsets)
    )
    pairs, counts = np.unique(run_indices(n_words) << 32 | codes, return_counts=True)
    return vocabulary, SparseMatrix(
        pairs >> 32, pairs & 2**32 - 1, counts, (len(texts), len(vocabulary))
    )


def _sample_word_counts(sample: Sample) -> tuple[np.ndarray, SparseMatrix]:
    """Compute :func:`_word_counts` for a whole sample, one block at a time."""
    word_ids = {}
    entries = [np.zeros((3, 0), np.int32)]
    n_texts = 0
    for block in iter_text_blocks(sample.batches):
        vocabulary, counts = _word_counts(block["text"])
        global_ids = np.array(
            [word_ids.setdefault(word, len(word_ids)) for word in vocabulary], np.int32
        )
        entries.append(
            np.array(
                [counts.rows + n_texts, global_ids[counts.columns], counts.values],
                np.int32,
            )
        )
        n_texts += len(block)
    return np.array(list(word_ids), object), SparseMatrix(
        *np.concatenate(entries, axis=1), (n_texts, len(word_ids))
    )


def _averaging_weights(vocabulary: np.ndarray, counts: SparseMatrix) -> SparseMatrix:
    """Return the mean-pooling weight of each word in each text."""
    excess_bytes = np.maximum(
        np.fromiter(map(len, vocabulary), np.float32) - _LONGEST_WORD_BYTES, 0
    )
    n_words = counts.times(1 + excess_bytes / _BYTES_PER_WORD)
    return counts._replace(
        values=counts.values
        * (1 / (n_words + _PRIOR_WORDS)).astype(np.float32)[counts.rows]
    )


def _iter_subword_chunks(vocabulary: np.ndarray) -> Iterator[tuple[int, SparseMatrix]]:
    """Hash the character n-grams of each ``<word>``, yielding each chunk's first word index and word-bucket matrix.

    A chunk holds the n-grams that start in a fixed-size character range, so a very long word spans several chunks.
    """
    delimited_words = [f"<{word.decode()}>" for word in vocabulary]
    text = "".join(delimited_words)
    word_ends = run_offsets(np.fromiter(map(len, delimited_words), np.int64))[1:]
    for start in range(0, len(text), _CHARACTERS_AT_ONCE):
        stop = min(start + _CHARACTERS_AT_ONCE, len(text))
        first, last = np.searchsorted(word_ends, [start, stop - 1], side="right")
        rows = run_indices(
            np.diff(np.minimum(word_ends[first : last + 1], stop), prepend=start)
        )
        remaining_chars = word_ends[first + rows] - np.arange(start, stop)
        offsets, buckets = _hash_char_ngrams(
            text[start : stop + GRAM_LENGTHS[-1]], remaining_chars
        )
        yield first, SparseMatrix(
            rows[offsets],
            buckets,
            np.broadcast_to(1, len(offsets)),
            (last - first + 1, BUCKETS),
        )


def _hash_char_ngrams(
    text: str, remaining_chars: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash bucket of each n-gram that fits within ``remaining_chars`` at its offset."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    offsets = []
    buckets = []
    for length in range(1, GRAM_LENGTHS.stop):
        hashes = mix_hash(hashes[:-1] + code_points[length - 1 :])
        if length in GRAM_LENGTHS:
            offsets.append(np.flatnonzero(remaining_chars >= length))
            buckets.append(hashes[offsets[-1]].view(np.int64) & BUCKETS - 1)
    return np.concatenate(offsets), np.concatenate(buckets)


def _select_discriminative_buckets(
    vocabulary: np.ndarray, counts: SparseMatrix, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that are significantly more frequent in toxic texts, and their log-count ratio scale factors.

    Scaling the prior this way (Wang and Manning, 2012) keeps the model from overfitting to rare training words.
    """
    capped_counts = counts._replace(
        values=np.minimum(counts.values, _MOST_REPEATS)
    ).transposed()
    counts_by_label = [
        np.float32(capped_counts.times(labels == label)) for label in (0, 1)
    ]
    hits = np.zeros((2, BUCKETS), np.float32)
    for word_offset, subwords in _iter_subword_chunks(vocabulary):
        for label in (0, 1):
            np.add.at(
                hits[label],
                subwords.columns,
                counts_by_label[label][word_offset + subwords.rows],
            )

    toxic_fraction = (hits[1].sum() + 1) / (hits.sum() + 2)
    buckets = np.flatnonzero(
        (hits[1] > _MOST_REPEATS)
        & (hits[1] * (1 - toxic_fraction) > hits[0] * toxic_fraction)
    )
    clean, toxic = hits[:, buckets].astype(float)
    expected = (clean + toxic) * np.array([[1 - toxic_fraction], [toxic_fraction]])
    g_statistic = 2 * (
        toxic * np.log(toxic / expected[1])
        + clean * np.log(np.maximum(clean, 1) / expected[0])
    )
    log_ratio = np.log(
        (toxic / toxic_fraction + _PRIOR_HITS)
        / (clean / (1 - toxic_fraction) + _PRIOR_HITS)
    )
    is_significant = g_statistic > _LEAST_G_STATISTIC
    return buckets[is_significant], log_ratio[is_significant] / 2 * _TELLING_WORDS


def _selected_subword_features(
    vocabulary: np.ndarray, buckets: np.ndarray, scales: np.ndarray
) -> SparseMatrix:
    """Combine :func:`_iter_subword_chunks` into one matrix of only the ``buckets`` columns, scaled by ``scales``."""
    bucket_to_column = np.full(BUCKETS, -1, np.int32)
    bucket_to_column[buckets] = np.arange(len(buckets))
    entries = [np.zeros((2, 0), np.int64)]
    for word_offset, subwords in _iter_subword_chunks(vocabulary):
        columns = bucket_to_column[subwords.columns]
        entries.append(
            [subwords.rows[columns >= 0] + word_offset, columns[columns >= 0]]
        )
    rows, columns = np.concatenate(entries, axis=1)
    return SparseMatrix(rows, columns, scales[columns], (len(vocabulary), len(buckets)))
