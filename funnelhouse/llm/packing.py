"""Pack tokenized documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Spark builds a histogram of chunk lengths with at most ``capacity`` rows, which is bin-packed by linear grouping in
:mod:`funnelhouse.llm.packing_plan`. Spark then ranks the chunks within each length and assigns slots by rank.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from funnelhouse.functions.expressions import identifier, named_columns
from funnelhouse.llm.draws import (
    count_rows_per_slice,
    rehash_skewed_rows,
    with_sampling_hash,
    with_ranks,
)
from funnelhouse.llm.packing_plan import GroupingConfig, Run, plan_sequences
from funnelhouse.llm.shipping import broadcast_with_code
from funnelhouse.llm.tables import select_texts
from funnelhouse.llm.tokenizing import ID_TYPE, CachingTokenizer
from funnelhouse.llm.words import (
    from_bytes,
    run_offsets,
    run_indices,
    positions_in_runs,
    iter_text_blocks,
)
from funnelhouse.sources.storage import materialize

CAPACITY = 2048
# The first config uses fine-grained rounding and pairs long chunks; the second also finds triples, which best fit tends to miss.
GROUPINGS = (
    GroupingConfig(n_groups=512, small_share=1 / 3),
    GroupingConfig(n_groups=160, small_share=1 / 4),
)

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "n_slots",
    "repeats",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Split documents with :func:`chunk_documents`, then add ``sequence_id`` and ``offset`` with :func:`pack_pieces`."""
    return pack_pieces(
        chunk_documents(docs, tokenizer_path, capacity, eos_token_id), capacity
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split into chunks of ``capacity``; the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text yields one chunk containing only ``eos_token_id``. Each row is
    treated as a separate document, so duplicate rows yield duplicate chunks. A null ``doc_id`` is passed through.
    """
    tokenizer = broadcast_with_code(docs.sparkSession, CachingTokenizer(tokenizer_path))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            token_ids, offsets = tokenizer.value.encode(block["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
            doc_lengths = np.diff(offsets) + 1
            n_chunks = -(-doc_lengths // capacity)
            doc_indices = run_indices(n_chunks)
            chunk_indices = positions_in_runs(n_chunks)
            end = (
                doc_lengths[doc_indices]
                - (n_chunks[doc_indices] - 1 - chunk_indices) * capacity
            )
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": from_bytes(
                        token_ids, run_offsets(end - start) * ID_TYPE.itemsize
                    ),
                }
            )

    return select_texts(docs).mapInArrow(
        chunk_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack_pieces(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    groupings: Sequence[GroupingConfig] = GROUPINGS,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` (zero-based) and ``offset`` (contiguous from 0) to rows with a ``length`` of 1 to ``capacity``.

    Large chunks are rounded up within groups and packed optimally, and small chunks fill the gaps by best fit. One plan
    is built per config in ``groupings``, and the plan with the fewest sequences is used. Slot assignment among chunks
    of equal length is deterministic given ``seed`` and the row values. Duplicate rows each get their own slot, and
    heavily duplicated rows are spread across tasks to avoid skew. Existing output columns are overwritten. Raises
    ``ValueError`` if any length is null or out of range.
    """
    chunks = chunks.drop("sequence_id", "offset")
    hashed = materialize(
        with_sampling_hash(
            chunks.selectExpr("struct(*) AS row", "length"), ["row"], seed
        )
    )
    valid_length = expr(f"if(length BETWEEN 1 AND {capacity}, length, NULL)")
    histogram = dict(hashed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    plans = (plan_sequences(histogram, capacity, grouping) for grouping in groupings)
    best_plan = min(plans, key=lambda runs: sum(run.n_sequences for run in runs))
    slots = chunks.sparkSession.createDataFrame(_build_slot_ranges(best_plan))

    hashed = rehash_skewed_rows(hashed, sum(histogram.values()), seed)
    ranked = with_ranks(hashed, count_rows_per_slice(hashed, ["length"]), ["length"])
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < first_rank + n_slots"
    )
    return ranked.join(broadcast(slots), join_condition).selectExpr(
        *(f"row.{identifier(column)}" for column in chunks.columns),
        "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output to one row per sequence: ``ids``, ``length``, ``doc_ids`` and ``offsets``."""
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(
            *named_columns(
                length="sum(length)",
                pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
            )
        )
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (front, ids) -> concat(front, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _build_slot_ranges(runs: list[Run]) -> pa.Table:
    """Convert a packing plan to a table of slot ranges, numbered from 0 within each chunk length.

    There are few runs per length and few lengths per run, so the capacity bounds the table size regardless of data volume.
    """
    rows, next_rank, first_sequence = [], Counter(), 0
    for run in runs:
        offset = 0
        for length, repeats in run.content:
            rows.append(
                (
                    length,
                    next_rank[length],
                    run.n_sequences * repeats,
                    repeats,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += run.n_sequences * repeats
            offset += length * repeats
        first_sequence += run.n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
