"""Tests for substring deduplication, compared with brute-force window counting, and for its count-min sketch."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from funnelhouse.llm import count_min, substring_dedup
from funnelhouse.llm.substring_dedup import (
    MAX_BROADCAST_BYTES,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    edge_case_rows,
    random_text,
    split_words,
)


def deduplicate_brute_force(rows: list[tuple], n: int) -> list[tuple]:
    word_lists = [split_words(text) for _, text in rows]
    windows = [
        [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
        for words in word_lists
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), words, doc_windows in zip(rows, word_lists, windows, strict=True):
        removed_indices = {
            start + offset
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(n)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                cleaned_text,
                [(run[0], run[-1] + 1) for run in runs],
            )
        )
    return sort_rows(results)


def cleaned(docs_df, *args) -> list[tuple]:
    rows = remove_repeated_passages(docs_df, *args).collect()
    return sort_rows((*row[:4], [tuple(span) for span in row.spans]) for row in rows)


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_removed_windows_match_brute_force(spark, monkeypatch, max_broadcast_bytes):
    monkeypatch.setattr(substring_dedup, "_tiles_needed", lambda *_: 5)
    rng = random.Random(7)
    passages = [random_text(rng, n_words) for n_words in (20, 34, 35, 36, 90)]
    texts = [
        f"{random_text(rng, rng.randrange(40))} {rng.choice(passages)}\n{random_text(rng, n % 9)}"
        for n in range(80)
    ]
    repeated_passage = random_text(rng, 35)
    texts += [
        apply_random_edits(rng, passages[-1], 1),
        passages[-1].upper(),
        f"{repeated_passage} and {repeated_passage}",
        "ha " * 35,
        "ho " * 36,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    docs_df = documents(spark, rows, "row_key", "flagged", "n_words")
    assert cleaned(docs_df, 35, max_broadcast_bytes) == deduplicate_brute_force(
        rows, 35
    )


@pytest.mark.parametrize("window_words", [1, 2, 13])
def test_handles_ties_and_false_positives_with_small_vocabulary(spark, window_words):
    rng = random.Random(8)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(50))) + f" {n}")
        for n in range(120)
    ]
    assert cleaned(documents(spark, rows), window_words) == deduplicate_brute_force(
        rows, window_words
    )


def test_merged_sketches_flag_all_duplicate_keys_with_few_false_positives(spark):
    keys = np.arange(2 * count_min.KEYS_PER_TILE)
    partitions = [[keys[::2], keys[:1000:2]], [keys[1::2]], [keys[1:1000:2]]]
    partial_sketches = pa.Table.from_batches(
        [
            batch
            for partition in partitions
            for batch in count_min.build_partial_sketches(partition, 2)
        ]
    )
    tiles = (
        count_min.merge_sketches(spark.createDataFrame(partial_sketches))
        .orderBy("tile")
        .collect()
    )
    bits = np.stack([np.frombuffer(tile.bits, np.uint8) for tile in tiles])
    flagged = count_min.may_repeat(bits, count_min.assign_tiles(keys, 2), keys)
    assert flagged[:1000].all() and flagged[1000:].mean() < 0.02


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_corpus_with_no_windows(spark, rows, max_broadcast_bytes):
    assert cleaned(
        documents(spark, rows), 35, max_broadcast_bytes
    ) == deduplicate_brute_force(rows, 35)
