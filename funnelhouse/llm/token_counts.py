"""Token counting with a two-tier map-side lookup that avoids a shuffle.

The first tier is a compact broadcast hash table of token counts for frequent pre-tokens. Misses fall back to the
worker-local cache, and then to the tokenizer.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from funnelhouse.llm.shipping import broadcast_with_code
from funnelhouse.llm.tables import select_texts
from funnelhouse.llm.tokenizing import CachingTokenizer
from funnelhouse.llm.words import hash_values, run_offsets, iter_text_blocks

_SLOTS_PER_ENTRY = 4
_CANDIDATES_PER_DOCUMENT = 64
_MAX_CANDIDATE_LENGTH = 64


class LengthTable(NamedTuple):
    """A hash table mapping a pre-token's 64-bit hash to its token count, using nine bytes per slot."""

    keys: np.ndarray
    lengths: np.ndarray

    def look_up(self, pre_tokens: Sequence[bytes]) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        keys = hash_values(pre_tokens)
        slots = keys % np.uint64(len(self.keys))
        return np.where(self.keys[slots] == keys, self.lengths[slots], 0).astype(
            np.int64
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    table_entries: int = 2**16,
    sample_size: int = 8192,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and the tokenizer's exact ``n_tokens`` for each untruncated text.

    No special tokens are added, and those already in a text get the tokenizer's default handling. A null or empty
    text has 0 bytes and 0 tokens. Rows are counted independently, including duplicates and rows with a null id.

    The broadcast table holds up to ``table_entries`` of the most frequent pre-tokens in a random sample of about
    ``sample_size`` documents. These parameters only affect which tier serves a lookup, never the counts.
    """
    texts = select_texts(docs)
    spark = docs.sparkSession
    tokenizer_bc = broadcast_with_code(spark, CachingTokenizer(tokenizer_path))
    top_pre_tokens = _collect_frequent_pre_tokens(texts, tokenizer_bc, sample_size)[
        :table_entries
    ]
    table_bc = broadcast_with_code(
        spark, _build_length_table(top_pre_tokens, tokenizer_bc.value)
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            pre_tokens = tokenizer_bc.value.pre_tokens(block["text"])
            lengths = table_bc.value.look_up(pre_tokens.vocabulary)
            is_miss = lengths == 0
            _, lengths[is_miss] = tokenizer_bc.value.ids_of(
                pre_tokens.vocabulary[is_miss]
            )
            n_tokens = np.diff(
                run_offsets(lengths[pre_tokens.codes])[pre_tokens.offsets]
            )
            n_bytes = pc.binary_length(block["text"]).cast(pa.int64())
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return texts.mapInArrow(
        count_partition_tokens, "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT"
    )


def _build_length_table(
    pre_tokens: Sequence[bytes], tokenizer: CachingTokenizer
) -> LengthTable:
    """Build the lookup table. On a slot collision the first pre-token is stored; the others use the second tier."""
    n_slots = _SLOTS_PER_ENTRY * len(pre_tokens) + 1
    keys = hash_values(pre_tokens)
    slots, first_indices = np.unique(keys % np.uint64(n_slots), return_index=True)
    table = LengthTable(np.zeros(n_slots, np.uint64), np.zeros(n_slots, np.uint8))
    lengths = tokenizer.ids_of(pre_tokens)[1][first_indices]
    table.keys[slots], table.lengths[slots] = keys[first_indices], np.where(
        lengths < 256, lengths, 0
    )
    return table


def _collect_frequent_pre_tokens(
    texts: DataFrame, tokenizer_bc: Broadcast, sample_size: int
) -> list[bytes]:
    """Return short pre-tokens, most frequent first. A per-document candidate budget bounds the data collected."""

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            vocabulary, codes, _ = tokenizer_bc.value.pre_tokens(block["text"])
            counts = np.bincount(codes, minlength=len(vocabulary))
            eligible = np.flatnonzero(
                np.fromiter(map(len, vocabulary), np.int64) <= _MAX_CANDIDATE_LENGTH
            )
            top_k = eligible[
                np.argsort(-counts[eligible], kind="stable")[
                    : _CANDIDATES_PER_DOCUMENT * len(block)
                ]
            ]
            yield pa.record_batch(
                {
                    "pre_token": pa.array(vocabulary[top_k], pa.binary()),
                    "seen": counts[top_k],
                }
            )

    sampled_texts = texts.sample(min(1.0, sample_size / max(texts.count(), 1)), seed=0)
    candidates = sampled_texts.mapInArrow(
        extract_candidates, "pre_token BINARY, seen BIGINT"
    ).toArrow()
    totals = candidates.group_by("pre_token").aggregate([("seen", "sum")])
    return totals.sort_by([("seen_sum", "descending")])["pre_token"].to_pylist()
