"""A tiled count-min sketch for detecting possibly duplicated 64-bit keys. The number of tiles scales with the data.

Each key hashes to one tile and to one cell in each row of that tile. Counters saturate at two, which is enough to
detect duplicates. Each task builds partial sketches of its keys, which are then merged per tile on the executors.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelhouse.llm.words import to_bytes, from_bytes, mix_hash

DEPTH = 3
WIDTH = 2**20
# At this load factor, the false positive rate for unique keys is about 1 in 90.
KEYS_PER_TILE = WIDTH // 4
TILE_BYTES = DEPTH * WIDTH // 8
PARTIAL_SCHEMA = "tile BIGINT, cells BINARY"

_KEYS_PER_PARTIAL = 2**19


def assign_tiles(keys: np.ndarray, n_tiles: int) -> np.ndarray:
    """Return the tile index of each key."""
    return (mix_hash(keys, DEPTH) % np.uint64(n_tiles)).astype(np.int64)


def build_partial_sketches(
    key_blocks: Iterable[np.ndarray], n_tiles: int
) -> Iterator[pa.RecordBatch]:
    """Build a partition's sparse sketches. Each row lists a tile's nonzero cells; the low bit marks a count above 1."""
    buffered_keys = []
    for keys in key_blocks:
        buffered_keys.append(keys)
        if sum(map(len, buffered_keys)) >= _KEYS_PER_PARTIAL:
            yield _build_sparse_sketch(np.concatenate(buffered_keys), n_tiles)
            buffered_keys = []
    if buffered_keys:
        yield _build_sparse_sketch(np.concatenate(buffered_keys), n_tiles)


def merge_sketches(partial_sketches: DataFrame) -> DataFrame:
    """Merge partial sketches into one row per ``tile``, with a ``bits`` bitmap of the cells counted at least twice."""

    def merge_tile(
        group_key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(DEPTH * WIDTH, np.uint32)
        for batch in batches:
            cells = to_bytes(batch["cells"])[0].view(np.uint32)
            np.add.at(counters, cells >> 1, 1 + (cells & 1))
        yield pa.record_batch(
            {"tile": [group_key[0]], "bits": [np.packbits(counters >= 2).tobytes()]}
        )

    return partial_sketches.groupBy("tile").applyInArrow(
        merge_tile, "tile BIGINT, bits BINARY"
    )


def may_repeat(
    bitmaps: np.ndarray, tiles: np.ndarray | int, keys: np.ndarray
) -> np.ndarray:
    """Return whether each key's minimum counter is two, with no false negatives. ``bitmaps`` has one row per tile."""
    cells = _cell_indices(keys)
    return (bitmaps[tiles, cells >> 3] & (0x80 >> (cells & 7))).all(axis=0)


def _cell_indices(keys: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            (mix_hash(keys, row) % np.uint64(WIDTH)).astype(np.int64) + row * WIDTH
            for row in range(DEPTH)
        ]
    )


def _build_sparse_sketch(keys: np.ndarray, n_tiles: int) -> pa.RecordBatch:
    indices, counts = np.unique(
        assign_tiles(keys, n_tiles) * (DEPTH * WIDTH) + _cell_indices(keys),
        return_counts=True,
    )
    tiles, cells = np.divmod(indices, DEPTH * WIDTH)
    entries = (2 * cells + (counts > 1)).astype(np.uint32)
    tile_starts = np.flatnonzero(np.diff(tiles, prepend=-1))
    offsets = np.append(tile_starts, len(entries)) * entries.itemsize
    return pa.record_batch(
        {"tile": tiles[tile_starts], "cells": from_bytes(entries, offsets)}
    )
