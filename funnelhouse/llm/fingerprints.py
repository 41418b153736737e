"""Document fingerprinting and diffing with invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each paragraph is inserted into one cell in each row of a small table. Subtracting the tables of two versions cancels
any number of shared paragraphs, and peeling the pure cells (those with a single paragraph) recovers the remaining
digests (Goodrich and Mitzenmacher, 2011). If the difference is too large to decode, it is retried at twice the width.

A paragraph is a non-empty line. Paragraph order is ignored, but every occurrence of a duplicate is counted.
"""

import base64
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from funnelhouse.functions.expressions import identifier
from funnelhouse.llm.shipping import limit_arrow_batch_size
from funnelhouse.llm.tables import select_texts
from funnelhouse.llm.words import run_offsets, run_indices, mix_hash, iter_text_blocks

ROWS = 3
WIDTH = 8

# Each cell stores a count, a digest sum and a checksum sum, all modulo 2**64.
_FIELDS = 3
_CHECKSUM_SEED = 0
_VERSION_SCHEMA = "fingerprint STRING, likeness DOUBLE, removed ARRAY<BIGINT>, added ARRAY<BIGINT>, width INT"


class Paragraphs(NamedTuple):
    """Paragraph digests, each paired with the index of its owning text or table."""

    owners: np.ndarray
    digests: np.ndarray

    def of(self, owner_mask: np.ndarray) -> "Paragraphs":
        """Return the paragraphs whose owners are selected by ``owner_mask``, with the owners reindexed."""
        paragraph_mask = owner_mask[self.owners]
        return Paragraphs(
            (np.cumsum(owner_mask) - 1)[self.owners[paragraph_mask]],
            self.digests[paragraph_mask],
        )


def fingerprint_documents(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, a Base64-encoded IBLT with ``width`` columns.

    Identical texts have identical fingerprints. Null text is treated as empty, and ids are only passed through.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            tables = build_tables(extract_paragraphs(block["text"]), len(block), width)
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "fingerprint": _encode_base64(tables)}
            )

    return select_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id BIGINT, fingerprint STRING"
    )


def compare_versions(
    df: DataFrame,
    base_col: str,
    version_cols: Sequence[str],
    keep_cols: Sequence[str] = ("doc_id",),
    width: int = WIDTH,
) -> DataFrame:
    """Compare the text in ``base_col`` with the text in each of ``version_cols`` using their fingerprints.

    Returns ``keep_cols``, the base text's ``fingerprint``, and a struct named after each version column, containing:

    - ``fingerprint``: the version's fingerprint;
    - ``removed`` and ``added``: the digests (see :func:`paragraph_digests`) of paragraphs present on only one side;
    - ``likeness``: the Jaccard similarity of the paragraphs, or 1 if neither text has any;
    - ``width``: the table width at which decoding succeeded.

    Null text is treated as empty. Every row, including duplicates, is compared independently, without a shuffle.
    """
    text_cols = {
        f"_text_{i}": column for i, column in enumerate([base_col, *version_cols])
    }
    inputs = limit_arrow_batch_size(df).selectExpr(
        f"struct({', '.join(map(identifier, keep_cols))}) AS _carried",
        *(
            f"coalesce(string({identifier(column)}), '') AS {alias}"
            for alias, column in text_cols.items()
        ),
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, list(text_cols)):
            old, *versions = (extract_paragraphs(block[alias]) for alias in text_cols)
            old_tables = build_tables(old, len(block), width)
            columns = {
                "_carried": block["_carried"],
                "fingerprint": _encode_base64(old_tables),
            }
            for version_col, new in zip(version_cols, versions, strict=True):
                new_tables = build_tables(new, len(block), width)
                changes = {"fingerprint": _encode_base64(new_tables)} | _changes(
                    old, new, old_tables - new_tables
                )
                columns[version_col] = pa.record_batch(changes).to_struct_array()
            yield pa.record_batch(columns)

    schema = inputs.select("_carried").schema.add("fingerprint", "string")
    for version_col in version_cols:
        schema.add(version_col, StructType.fromDDL(_VERSION_SCHEMA))
    return inputs.mapInArrow(compare_batches, schema).selectExpr(
        "_carried.*", "* EXCEPT (_carried)"
    )


def diff_fingerprints(old: str, new: str) -> tuple[list[int], list[int]] | None:
    """Return the digests removed and added between two equal-width fingerprints, or None if too narrow to decode."""
    tables = [
        np.frombuffer(base64.b64decode(encoded), "<u8").reshape(_FIELDS, 1, ROWS, -1)
        for encoded in (old, new)
    ]
    is_decoded, peeled, signs = peel_tables(tables[0] - tables[1])
    digests = peeled.digests.view(np.int64)
    return (
        (sorted(digests[signs > 0].tolist()), sorted(digests[signs < 0].tolist()))
        if is_decoded[0]
        else None
    )


def paragraph_digests(text: bytes) -> np.ndarray:
    """Return the 64-bit digest of each paragraph of a UTF-8 text, in order. Duplicates get distinct digests."""
    occurrences, digests = Counter(), []
    for paragraph in filter(None, text.splitlines()):
        digests.append(xxhash.xxh3_64_intdigest(paragraph, occurrences[paragraph]))
        occurrences[paragraph] += 1
    return np.array(digests, np.uint64).view(np.int64)


def extract_paragraphs(texts: pa.Array) -> Paragraphs:
    """Extract the paragraph digests from a block of non-null texts."""
    digests = [
        paragraph_digests(text) for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return Paragraphs(
        run_indices(list(map(len, digests))), np.concatenate(digests).view(np.uint64)
    )


def build_tables(paragraphs: Paragraphs, n_tables: int, width: int) -> np.ndarray:
    """Build one IBLT per owner, as an array indexed by (field, table, row, column)."""
    tables = np.zeros((_FIELDS, n_tables, ROWS, width), np.uint64)
    _update_tables(tables, paragraphs, np.ones(len(paragraphs.digests), np.int64))
    return tables


def peel_tables(tables: np.ndarray) -> tuple[np.ndarray, Paragraphs, np.ndarray]:
    """Peel IBLT differences in place. Return a mask of fully decoded tables, the peeled paragraphs and their signs."""
    counts = tables[0].view(np.int64)
    digest_sums = tables[1]
    checksums = tables[2]
    peeled = []
    while True:
        cells = np.nonzero(np.abs(counts) == 1)
        signs = counts[cells]
        digests = digest_sums[cells] * signs.view(np.uint64)
        is_pure = checksums[cells] * signs.view(np.uint64) == mix_hash(
            digests, _CHECKSUM_SEED
        )
        owners = cells[0][is_pure]
        digests = digests[is_pure]
        signs = signs[is_pure]
        # Deduplicate, since the same paragraph may appear in several pure cells.
        _, unique_indices = np.unique(
            mix_hash(digests) + owners.view(np.uint64), return_index=True
        )
        peeled.append(
            (owners[unique_indices], digests[unique_indices], signs[unique_indices])
        )
        if not len(unique_indices):
            owners, digests, signs = map(np.concatenate, zip(*peeled, strict=True))
            return ~tables.any(axis=(0, 2, 3)), Paragraphs(owners, digests), signs
        _update_tables(
            tables,
            Paragraphs(owners[unique_indices], digests[unique_indices]),
            -signs[unique_indices],
        )


def _update_tables(
    tables: np.ndarray, paragraphs: Paragraphs, signs: np.ndarray
) -> None:
    (owners, digests), signs, width = (
        paragraphs,
        signs.view(np.uint64),
        tables.shape[-1],
    )
    deltas = (signs, signs * digests, signs * mix_hash(digests, _CHECKSUM_SEED))
    for row in range(ROWS):
        # Include the width in the seed so that a retry separates colliding paragraphs.
        columns = (mix_hash(digests, width * ROWS + row) % np.uint64(width)).astype(
            np.int64
        )
        for field, delta in zip(tables, deltas, strict=True):
            np.add.at(field.reshape(-1), (owners * ROWS + row) * width + columns, delta)


def _changes(
    old: Paragraphs, new: Paragraphs, diff: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Decode the IBLT difference of each text pair, retrying failures with tables of twice the width."""
    _, n_texts, _, width = diff.shape
    widths = np.zeros(n_texts, np.int32)
    is_pending = np.ones(n_texts, bool)
    results = []
    while True:
        pending = np.flatnonzero(is_pending)
        is_decoded, peeled, signs = peel_tables(diff)
        is_valid = is_decoded[peeled.owners]
        results.append(
            (
                pending[peeled.owners[is_valid]],
                peeled.digests[is_valid].view(np.int64),
                signs[is_valid],
            )
        )
        widths[pending[is_decoded]], is_pending[pending[is_decoded]] = width, False
        if not (n_pending := is_pending.sum()):
            break
        width *= 2
        diff = build_tables(old.of(is_pending), n_pending, width) - build_tables(
            new.of(is_pending), n_pending, width
        )

    owners, digests, signs = map(np.concatenate, zip(*results, strict=True))
    changes, counts = {}, {}
    for change_type, mask in (("removed", signs > 0), ("added", signs < 0)):
        counts[change_type] = np.bincount(owners[mask], minlength=n_texts)
        sorted_digests = digests[mask][np.lexsort((digests[mask], owners[mask]))]
        changes[change_type] = pa.ListArray.from_arrays(
            run_offsets(counts[change_type]), sorted_digests
        )
    n_old = np.bincount(old.owners, minlength=n_texts)
    n_common = n_old - counts["removed"]
    n_union = n_old + counts["added"]
    return {
        "likeness": np.where(n_union > 0, n_common / np.maximum(n_union, 1), 1.0),
        **changes,
        "width": widths,
    }


def _encode_base64(tables: np.ndarray) -> pa.Array:
    tables_by_text = tables.astype("<u8").swapaxes(0, 1)
    return pa.array(
        [base64.b64encode(table.tobytes()) for table in tables_by_text], pa.string()
    )
