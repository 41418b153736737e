"""Shared classifier training utilities: bounded sampling of labelled texts, a held-out fold, and an optimiser."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from funnelhouse.functions.expressions import identifier, named_columns
from funnelhouse.llm.tables import select_texts
from funnelhouse.sources.storage import materialize, scratch_scope

# Selects the 20% of documents whose labels are held out for model evaluation.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
VALID_TEXT = "make_valid_utf8(coalesce(string(text), ''))"


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the training sample, and hence on the data collected to the driver. All documents are still scored."""

    documents: int = 8_000
    text_bytes: int = 32 * 2**20
    seed: int = 0


class Sample(NamedTuple):
    """Labelled texts, in an order that doesn't depend on the partitioning."""

    batches: list[pa.RecordBatch]
    """Record batches with a ``text`` column."""
    labels: np.ndarray
    weights: np.ndarray
    """Sample weights with a mean of 1 that restore the class distribution of the full labelled set."""


def collect_stratified_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    n_labels: int,
    limits: SampleLimits,
) -> Sample:
    """Sample documents with an equal quota per label from 0 to ``n_labels - 1``, so that rare classes are represented.

    Labels that are out of range, null or have no matching document are ignored. Duplicate ids resolve to the maximum
    label and the lexicographically smallest text.
    """
    spark = docs.sparkSession
    sort_key = xxhash64(lit(limits.seed), "doc_id")
    labelled = (
        labels.filter(
            f"doc_id IS NOT NULL AND {identifier(label_col)} BETWEEN 0 AND {n_labels - 1}"
        )
        .groupBy("doc_id")
        .agg(*named_columns(label=f"int(max({identifier(label_col)}))"))
    )
    with scratch_scope():
        labelled = materialize(labelled)
        totals = dict(labelled.groupBy("label").count().collect())
        quota = max(limits.documents // max(len(totals), 1), 1)
        strata = (
            labelled.filter(col("label") == label).orderBy(sort_key).limit(quota)
            for label in range(n_labels)
        )
        texts = select_texts(docs).join(
            broadcast(reduce(DataFrame.union, strata)), "doc_id"
        )
        texts = materialize(
            texts.groupBy("doc_id", "label").agg(
                *named_columns(text=f"min({VALID_TEXT})")
            )
        )

        remaining_bytes, selected_ids = limits.text_bytes, []
        for _, doc_id, n_bytes in sorted(
            texts.select(sort_key, "doc_id", octet_length("text")).collect()
        ):
            if n_bytes <= remaining_bytes:
                remaining_bytes -= n_bytes
                selected_ids.append(doc_id)
        selected_ids = spark.createDataFrame(
            pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
        )
        table = (
            texts.join(broadcast(selected_ids), "doc_id").toArrow().sort_by("doc_id")
        )

    sample_labels = table["label"].to_numpy()
    n_sampled = np.bincount(sample_labels, minlength=n_labels)
    weights = (
        np.array([totals.get(label, 0) for label in range(n_labels)])
        / np.maximum(n_sampled, 1)
    )[sample_labels]
    return Sample(
        table.select(["text"]).to_batches(),
        sample_labels,
        weights * len(weights) / max(weights.sum(), 1),
    )


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(
            self.rows, self.values * vector[self.columns], self.shape[0]
        ).astype(float, copy=False)

    def transposed(self) -> "SparseMatrix":
        """Return the transpose of the matrix."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -logits))


def minimise_with_adam(
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    params: Sequence[np.ndarray],
    steps: int,
    rate: float,
) -> None:
    """Update ``params`` in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly towards zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        corrected_rate = (
            rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            params, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= corrected_rate * m / (np.sqrt(v) + 1e-9)
