"""Vectorised tokenisation and hashing of text blocks, operating directly on Arrow byte buffers."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Words are delimited by ASCII whitespace: the space and U+0009 to U+000D.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLOCK_BYTES = 2 * 2**20
_ROW_OVERHEAD_BYTES = 256
# SplitMix64 multipliers.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str] = ("text",)
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks of about 2 MB of non-null text to bound task memory."""
    for batch in batches:
        row_sizes = (
            sum(pc.binary_length(batch[column]).to_numpy() for column in columns)
            + _ROW_OVERHEAD_BYTES
        )
        starts = np.flatnonzero(
            np.diff(run_offsets(row_sizes)[:-1] // _BLOCK_BYTES, prepend=-1)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def factorize(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode an array, returning the distinct values as Python objects and the indices into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False), encoded.indices.to_numpy()


def hash_values(values: Sequence[bytes], seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each value."""
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(value, seed) for value in values], np.uint64)


def mix_hash(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a bijective hash to 64-bit keys. Each seed selects a different hash function."""
    keys = keys.view(np.uint64) + np.uint64((seed + 1) * int(_GOLDEN) % 2**64)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        keys ^= keys >> np.uint64(shift)
        keys *= multiplier
    keys ^= keys >> np.uint64(31)
    return keys


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive hashes in O(log n) passes."""
    window_size = 1
    while window_size < n:
        step = min(window_size, n - window_size)
        hashes = mix_hash(hashes[:-step], window_size) + hashes[step:]
        window_size += step
    return hashes


class Words(NamedTuple):
    """The words in a block of texts, flattened and dictionary-encoded."""

    vocabulary: np.ndarray
    """The distinct words, as bytes."""
    codes: np.ndarray
    """The vocabulary index of each word."""
    counts: np.ndarray
    """The number of words in each text."""

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_values(self.vocabulary, seed)[self.codes]


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Tokenise non-null texts into matches of ``WORD_PATTERN``. ``fold_case`` lowercases ASCII letters only."""
    data, offsets = to_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    sep_before = np.concatenate([[True], ~in_word])
    sep_after = np.concatenate([~in_word, [True]])
    sep_before[offsets] = sep_after[offsets] = True
    starts = np.flatnonzero(in_word & sep_before[:-1])
    ends = np.flatnonzero(in_word & sep_after[1:]) + 1
    word_bytes = data[in_word]
    if fold_case:
        word_bytes[(word_bytes >= ord("A")) & (word_bytes <= ord("Z"))] += ord(
            "a"
        ) - ord("A")
    return Words(
        *factorize(from_bytes(word_bytes, run_offsets(ends - starts))),
        np.diff(np.searchsorted(starts, offsets))
    )
