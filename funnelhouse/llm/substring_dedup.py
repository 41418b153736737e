"""Exact substring deduplication over fixed-length word windows, with a count-min sketch as a prefilter.

1. Build a sketch of the windows in each partition, then merge the sketches. A window is counted by its anchor
   (minimizer), the short word n-gram inside it with the smallest hash. Identical windows have identical anchors, so the
   sketch can only overestimate a window's count; adjacent windows share an anchor, so it needs a twelfth of the cells.
2. Compute exact counts only for the candidate duplicates. Partial aggregation collapses frequent windows before the
   shuffle, and the result contains only the sketch's few false positives.
3. Remove the candidate windows from each document, except for the false positives.

A small sketch is broadcast. A larger one stays on the executors, and the anchors are shuffled to its tiles.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from funnelhouse.functions.expressions import named_columns
from funnelhouse.llm import count_min
from funnelhouse.llm.shipping import broadcast_with_code
from funnelhouse.llm.tables import select_texts
from funnelhouse.llm.words import (
    Words,
    ngram_hashes,
    run_offsets,
    run_indices,
    positions_in_runs,
    split_words,
    iter_text_blocks,
)
from funnelhouse.sources.storage import (
    materialize,
    prompt_shuffle_cleanup,
    scratch_scope,
)

WINDOW_WORDS = 35
MAX_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_WORD = 6
_SPANS = "ARRAY<STRUCT<start INT, stop INT>>"
_RESULT_SCHEMA = (
    f"doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING, spans {_SPANS}"
)

Estimator = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]
"""Takes a block of documents and its anchors, and returns a mask of the anchors the sketch flags as duplicates."""


class Windows(NamedTuple):
    """The sliding windows of a block of texts, stored as flat arrays."""

    words: Words
    hashes: np.ndarray
    """The hash of each word."""
    owners: np.ndarray
    """For each window, the row index of its text."""
    starts: np.ndarray
    """For each window, the index of its first word in the block."""
    anchors: np.ndarray
    """The n-gram hash at each anchor position."""
    anchored_by: np.ndarray
    """For each window, its index in ``anchors``."""


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once, within or across documents.

    All occurrences are removed, and duplicates are detected on the original input. Words are split on ASCII whitespace
    without normalisation, and windows are compared by 128-bit hashes. For every row, returns ``doc_id``, ``n_words``,
    ``n_removed``, the remaining words joined by single spaces as ``text``, and the removed ``spans`` of word positions.

    A null text has no words and becomes an empty string; no words are removed from a text shorter than a window.
    Duplicate rows count as separate occurrences. Ids are only passed through, so they may be null or duplicated.
    """
    texts = select_texts(docs).selectExpr("*", "xxhash64(doc_id, text) AS row_key")
    with prompt_shuffle_cleanup(docs.sparkSession), scratch_scope() as keep:
        n_tiles = _tiles_needed(texts, window_words)
        sketch = _build_sketch(texts, window_words, n_tiles)
        if n_tiles * count_min.TILE_BYTES <= max_broadcast_bytes:
            estimate = _broadcast_estimator(sketch, n_tiles)
        else:
            texts = texts.join(
                keep(_find_flagged_anchors(texts, sketch, window_words, n_tiles)),
                "row_key",
                "left",
            )
            estimate = _is_flagged
        false_positives = keep(_find_false_positives(texts, window_words, estimate))

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield _remove_repeats_from_block(block, window_words, estimate)

    return texts.join(false_positives, "row_key", "left").mapInArrow(
        deduplicate_partition, _RESULT_SCHEMA
    )


def extract_windows(texts: pa.Array, window_words: int) -> Windows:
    """Extract all windows and their anchors. An anchor's position in its window depends only on the window's words."""
    words = split_words(texts)
    hashes = words.hashes()
    n_windows = np.maximum(words.counts - window_words + 1, 0)
    text_indices = run_indices(n_windows)
    starts = run_offsets(words.counts)[text_indices] + positions_in_runs(n_windows)

    # The high bits rank the n-grams by hash. The low bits store the position, so ties go to the first n-gram.
    ngrams = ngram_hashes(hashes, _anchor_word_count(window_words))
    position_mask = np.uint64(2**32 - 1)
    rolling_min = ngrams & ~position_mask | np.arange(len(ngrams), dtype=np.uint64)
    width = 1
    ngrams_per_window = window_words - _anchor_word_count(window_words) + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    positions = (rolling_min[starts] & position_mask).astype(np.int64)
    is_new = np.diff(positions, prepend=-1) > 0
    return Windows(
        words,
        hashes,
        text_indices,
        starts,
        ngrams[positions[is_new]].view(np.int64),
        np.cumsum(is_new) - 1,
    )


def _anchor_word_count(window_words: int) -> int:
    return -(-window_words // 3)


def _tiles_needed(texts: DataFrame, window_words: int) -> int:
    n_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    anchors_per_word = 2 / (window_words - _anchor_word_count(window_words) + 2)
    return (
        int(n_bytes / _BYTES_PER_WORD * anchors_per_word / count_min.KEYS_PER_TILE) + 1
    )


def _build_sketch(texts: DataFrame, window_words: int, n_tiles: int) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = (
            extract_windows(block["text"], window_words).anchors
            for block in iter_text_blocks(batches)
        )
        return count_min.build_partial_sketches(anchors, n_tiles)

    return count_min.merge_sketches(
        texts.select("text").mapInArrow(sketch_partition, count_min.PARTIAL_SCHEMA)
    )


def _broadcast_estimator(sketch: DataFrame, n_tiles: int) -> Estimator:
    bits = np.zeros((n_tiles, count_min.TILE_BYTES), np.uint8)
    for tile, tile_bits in sketch.collect():
        bits[tile] = np.frombuffer(tile_bits, np.uint8)
    bits_bc = broadcast_with_code(sketch.sparkSession, bits)
    return lambda _, anchors: count_min.may_repeat(
        bits_bc.value, count_min.assign_tiles(anchors, n_tiles), anchors
    )


def _find_flagged_anchors(
    texts: DataFrame, sketch: DataFrame, window_words: int, n_tiles: int
) -> DataFrame:
    """Return the ``flagged`` anchors for each ``row_key`` by co-partitioning the anchors with the sketch's tiles.

    Anchors duplicated within a block skip the lookup, so even a very frequent anchor doesn't cause partition skew.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            windows = extract_windows(block["text"], window_words)
            rows = windows.owners[
                np.flatnonzero(np.diff(windows.anchored_by, prepend=-1))
            ]
            _, codes, counts = np.unique(
                windows.anchors, return_inverse=True, return_counts=True
            )
            tiles = pa.array(
                count_min.assign_tiles(windows.anchors, n_tiles), mask=counts[codes] > 1
            )
            yield pa.record_batch(
                {
                    "row_key": block["row_key"].take(rows),
                    "anchor": windows.anchors,
                    "tile": tiles,
                }
            )

    def probe_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None
        for batch in batches:
            tile_rows = np.flatnonzero(
                batch["bits"].is_valid().to_numpy(zero_copy_only=False)
            )
            for start, stop in zip(
                [0, *tile_rows + 1], [*tile_rows, len(batch)], strict=True
            ):
                if start:
                    bits = np.frombuffer(batch["bits"][start - 1].as_py(), np.uint8)[
                        None
                    ]
                if len(
                    probes := batch.slice(start, stop - start).select(
                        ["row_key", "anchor"]
                    )
                ):
                    yield probes.filter(
                        count_min.may_repeat(bits, 0, probes["anchor"].to_numpy())
                    )

    anchors = materialize(
        texts.mapInArrow(extract_anchors, "row_key BIGINT, anchor BIGINT, tile BIGINT")
    )
    return (
        anchors.filter("tile IS NOT NULL")
        .unionByName(sketch, allowMissingColumns=True)
        .repartition("tile")
        .sortWithinPartitions("tile", "row_key")
        .mapInArrow(probe_sketch, "row_key BIGINT, anchor BIGINT")
        .unionByName(anchors.filter("tile IS NULL").drop("tile"))
        .groupBy("row_key")
        .agg(*named_columns(flagged="collect_set(anchor)"))
    )


def _is_flagged(block: pa.RecordBatch, anchors: np.ndarray) -> np.ndarray:
    return np.isin(anchors, block["flagged"].flatten().to_numpy())


def _find_false_positives(
    texts: DataFrame, window_words: int, estimate: Estimator
) -> DataFrame:
    """For each ``row_key``, return the word positions of windows that the sketch flags but that occur only once."""

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            windows = extract_windows(block["text"], window_words)
            is_candidate = estimate(block, windows.anchors)[windows.anchored_by]
            rows = windows.owners[is_candidate]
            starts = windows.starts[is_candidate]
            yield pa.record_batch(
                {
                    "high": ngram_hashes(windows.hashes, window_words)[starts].view(
                        np.int64
                    ),
                    "low": ngram_hashes(windows.words.hashes(seed=1), window_words)[
                        starts
                    ].view(np.int64),
                    "row_key": block["row_key"].take(rows),
                    "position": (
                        starts - run_offsets(windows.words.counts)[rows]
                    ).astype(np.int32),
                }
            )

    return (
        texts.mapInArrow(
            extract_candidates, "high BIGINT, low BIGINT, row_key BIGINT, position INT"
        )
        .groupBy("high", "low")
        .agg(
            *named_columns(
                occurrences="count(*)", row_key="min(row_key)", position="min(position)"
            )
        )
        .filter("occurrences = 1")
        .groupBy("row_key")
        .agg(*named_columns(false_alarms="collect_list(position)"))
    )


def _remove_repeats_from_block(
    block: pa.RecordBatch, window_words: int, estimate: Estimator
) -> pa.RecordBatch:
    windows = extract_windows(block["text"], window_words)
    words = windows.words
    false_positives = block["false_alarms"]
    text_offsets = run_offsets(words.counts)
    is_duplicate = np.zeros(text_offsets[-1], bool)
    is_duplicate[
        windows.starts[estimate(block, windows.anchors)[windows.anchored_by]]
    ] = True
    false_positive_rows = run_indices(
        false_positives.value_lengths().fill_null(0).to_numpy()
    )
    # Clip the indices, since row keys can collide across billions of rows.
    np.put(
        is_duplicate,
        text_offsets[false_positive_rows] + false_positives.flatten().to_numpy(),
        False,
        mode="clip",
    )

    cumulative_duplicates = np.cumsum(is_duplicate)
    is_removed = (
        cumulative_duplicates
        > np.pad(cumulative_duplicates, (window_words, 0))[: len(cumulative_duplicates)]
    )
    output_offsets = text_offsets - run_offsets(is_removed)[text_offsets]
    output_words = pa.array(words.vocabulary, pa.binary()).take(
        words.codes[~is_removed]
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(output_offsets),
            "text": pc.binary_join(
                pa.ListArray.from_arrays(output_offsets, output_words), b" "
            ).view(pa.string()),
            "spans": _removed_spans(is_removed, text_offsets),
        }
    )


def _removed_spans(is_removed: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
    """Return the spans of removed words in each text as half-open ``[start, stop)`` intervals."""
    gap_before = np.append(True, ~is_removed)
    gap_after = np.append(~is_removed, True)
    gap_before[text_offsets] = gap_after[text_offsets] = True
    starts = np.flatnonzero(is_removed & gap_before[:-1])
    stops = np.flatnonzero(is_removed & gap_after[1:]) + 1
    span_offsets = np.searchsorted(starts, text_offsets)
    base = np.repeat(text_offsets[:-1], np.diff(span_offsets))
    endpoints = [(starts - base).astype(np.int32), (stops - base).astype(np.int32)]
    return pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(endpoints, ["start", "stop"])
    )
