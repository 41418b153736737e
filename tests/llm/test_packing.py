"""Tests for sequence packing: planning from length histograms and the text-to-sequence round trip."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from funnelhouse.llm.draws import (
    count_rows_per_slice,
    rehash_skewed_rows,
    with_sampling_hash,
)
from funnelhouse.llm.packing import (
    GROUPINGS,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from funnelhouse.llm.packing_plan import GroupingConfig, plan_sequences
from funnelhouse.llm.queries import packed_pieces
from funnelhouse.llm.tokenizing import default_tokenizer_path
from funnelhouse.operators.groups import SLICE_ROWS_SETTING
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted,
)


def n_sequences(histogram: dict, capacity: int, grouping: GroupingConfig) -> int:
    """Return the planned sequence count, asserting that each piece is placed once and no sequence overflows."""
    runs = plan_sequences(histogram, capacity, grouping)
    placed_counts = Counter()
    for run in runs:
        assert (
            0
            < sum(length * count for length, count in run.content)
            == capacity - run.free
            <= capacity
        )
        for length, count in run.content:
            placed_counts[length] += count * run.n_sequences
    assert placed_counts == histogram
    return sum(run.n_sequences for run in runs)


def compute_expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = tokenizers.Tokenizer.from_file(default_tokenizer_path())
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    return pieces


def assemble_contiguous_sequences(pieces: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


def test_plan_places_all_pieces_for_random_histograms():
    rng = random.Random(2)
    for _ in range(150):
        capacity = rng.randint(1, 60)
        histogram = {
            rng.randint(1, capacity): rng.choice([1, 3, 50, 10**10])
            for _ in range(rng.randrange(20))
        }
        n_sequences(
            histogram,
            capacity,
            GroupingConfig(rng.randint(1, 30), rng.choice([0, 0.1, 0.25, 0.5, 1])),
        )


def test_plan_is_optimal_on_greedy_worst_case():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert n_sequences(histogram, 1000, GroupingConfig(5, 0.2)) == 9000


def test_plan_for_billions_of_pieces_is_near_lower_bound():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 50_000).astype(int) % 2048 + 1
    histogram = {length: n * 10**6 for length, n in Counter(lengths.tolist()).items()}
    assert (
        n_sequences(histogram, 2048, GROUPINGS[0])
        <= 1.002 * lengths.sum() * 10**6 / 2048
    )


def test_sequences_contain_every_token_exactly_once(strained_spark):
    rng = random.Random(3)
    rows = (
        [(n, random_text(rng, rng.randrange(60))) for n in range(200)]
        + [(200, " a" * 63), (201, " a" * 64)]
        + edge_case_rows()
    )
    packed_df = pack_documents(
        documents(strained_spark, rows, "length", "offset"), capacity=64
    )
    pieces = packed_df.collect()
    assert sort_rows(tuple(piece[:5]) for piece in pieces) == sort_rows(
        compute_expected_pieces(rows, 64)
    )
    sequences = assemble_contiguous_sequences(pieces, 64)
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(piece.ids for piece in sequence_pieces)
        for sequence_id, sequence_pieces in sequences.items()
    }


def test_placement_is_independent_of_partitioning_and_extra_column_names(spark):
    def collect_placements(session, n_partitions: int) -> list[tuple]:
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        columns = [
            "id AS rank",
            "if(id % 3 = 0, 7, id % 20 + 1) AS length",
            "0 AS row",
            "0 AS slice",
            "0 AS OFFSET",
        ]
        return collect_sorted(
            pack_pieces(session.range(0, 900, 1, n_partitions).selectExpr(*columns), 20)
        )

    assert collect_placements(spark.newSession(), 2) == collect_placements(
        spark.newSession(), 17
    )


def test_skewed_rows_are_balanced_across_slices(spark):
    hashed_df = with_sampling_hash(
        spark.range(36_000).selectExpr("if(id % 3 = 0, -1, id) AS row", "1 AS length"),
        ["row"],
        0,
    )
    slice_sizes = [
        row.n_rows
        for row in count_rows_per_slice(
            rehash_skewed_rows(hashed_df, 36_000, 0), ["length"]
        ).collect()
    ]
    assert sum(slice_sizes) == 36_000 and max(slice_sizes) < 1.2 * np.mean(slice_sizes)


def test_heavily_duplicated_rows_get_unique_slots_regardless_of_partitioning(spark):
    def collect_packed_pieces(n_partitions: int, slice_rows: int) -> list:
        session = spark.newSession()
        session.conf.set(SLICE_ROWS_SETTING, slice_rows)
        columns = [
            "if(id < 1000, id, NULL) AS doc_id",
            "if(id < 1000, id % 20 + 1, 7) AS length",
            "0 AS repeat",
        ]
        return sort_rows(
            pack_pieces(
                session.range(0, 12_000, 1, n_partitions).selectExpr(*columns), 20
            ).collect()
        )

    pieces = collect_packed_pieces(5, 500)
    assert Counter(piece.doc_id for piece in pieces) == Counter(
        [*range(1000), *[None] * 11_000]
    )
    assemble_contiguous_sequences(pieces, 20)
    assert pieces == collect_packed_pieces(2, 10**6)


@pytest.mark.parametrize("length", ["NULL", "0", "21"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 20"):
        pack_pieces(spark.range(1).selectExpr(f"bigint({length}) AS length"), 20)


def test_packed_pieces_query_packs_corpus_near_lower_bound(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    pieces = packed_pieces(spark, sample_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in compute_expected_pieces(rows, 2048)
    ]
    assert sort_rows(tuple(piece[:5]) for piece in pieces) == sort_rows(expected)
    assert (
        len(assemble_contiguous_sequences(pieces, 2048))
        <= 1.01 * sum(piece.length for piece in pieces) / 2048
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).count() == 0
