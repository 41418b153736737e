"""Text similarity self-join on character trigrams, using MinHash LSH (Broder, 1997) with exact verification."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode

from funnelhouse.functions.expressions import named_columns
from funnelhouse.operators.columns import union_all
from funnelhouse.operators.groups import SplitGroups
from funnelhouse.sources.storage import (
    materialize,
    materialize_with_count,
    observe_metrics,
    scratch_scope,
)

# Hashes per band. Dissimilar texts that share boilerplate, such as a placeholder address, collide in oversized
# buckets. They are rehashed at the next, stricter width, which uses more bands to maintain recall.
_BAND_WIDTHS = (8, 12, 16)
_SUMMARY = "struct(id, n_tokens, parity)"
_TRIGRAMS = "array_distinct(transform(regexp_extract_all({}, '(?s)(?=(...)).', 1), _trigram -> xxhash64(_trigram)))"
# Number of band keys a task can sort without spilling.
_KEYS_PER_TASK = 2_000_000


def find_similar_pairs(
    texts: DataFrame, threshold: float, recall: float = 0.99, bucket_size: int = 128
) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` whose trigram Jaccard ``similarity`` is at least ``threshold``.

    ``texts`` must have a unique 64-bit ``id`` and a ``text`` column. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. There are no false positives. Buckets are
    never dropped or truncated: those with more than ``bucket_size`` texts are rehashed with wider bands, and any still
    oversized after the last width fall back to prefix filtering, which has no false negatives.
    """
    # Trigrams are eight times the size of the text, so compute them on demand instead of storing or shuffling them.
    texts = materialize(texts.filter("length(text) >= 3").select("id", "text"))

    remaining, candidates = texts, []
    for width in _BAND_WIDTHS:
        n_bands = math.ceil(
            math.log1p(-recall) / math.log1p(-min(threshold**width, recall))
        )
        members, max_size = _find_shared_buckets(
            _build_trigram_sets(remaining), width, n_bands
        )
        candidates.append(
            _bucket_candidate_pairs(
                members.filter(f"n_members <= {bucket_size}"), threshold
            )
        )
        if max_size <= bucket_size:
            break
        remaining = materialize(
            remaining.join(
                members.filter(f"n_members > {bucket_size}"), "id", "left_semi"
            )
        )
    else:
        candidates.append(
            _prefix_candidate_pairs(_build_trigram_sets(remaining), threshold)
        )

    # Use a generator so that trigrams are computed once per pair rather than once per reference in the filter.
    tokens_expr = f"inline(array(struct({_TRIGRAMS.format('text_a')}, {_TRIGRAMS.format('text_b')})))"
    return (
        union_all(candidates)
        .distinct()
        .join(texts.toDF("id_a", "text_a"), "id_a")
        .join(texts.toDF("id_b", "text_b"), "id_b")
        .selectExpr("id_a", "id_b", f"{tokens_expr} AS (tokens_a, tokens_b)")
        .selectExpr("*", "size(array_intersect(tokens_a, tokens_b)) AS shared")
        .selectExpr(
            "id_a",
            "id_b",
            "shared / (size(tokens_a) + size(tokens_b) - shared) AS similarity",
        )
        .filter(f"similarity >= {threshold}D")
    )


def _build_trigram_sets(texts: DataFrame) -> DataFrame:
    parity_expr = "aggregate(tokens, 0L, (_bits, _token) -> _bits ^ shiftleft(1L, int(_token & 63)))"
    trigram_sets = texts.selectExpr("id", f"{_TRIGRAMS.format('text')} AS tokens")
    return trigram_sets.selectExpr(
        "*", "size(tokens) AS n_tokens", f"{parity_expr} AS parity"
    )


def _find_shared_buckets(
    trigram_sets: DataFrame, width: int, n_bands: int
) -> tuple[DataFrame, int]:
    """Return the members of all buckets with more than one text, and the size of the largest bucket."""
    with scratch_scope() as materialize_result:
        banded, n_rows = materialize_with_count(
            trigram_sets.select(
                "id",
                "n_tokens",
                "parity",
                explode(_band_keys(width, n_bands)).alias("bucket"),
            )
        )
        n_tasks = max(
            trigram_sets.sparkSession.sparkContext.defaultParallelism,
            n_rows // _KEYS_PER_TASK,
        )
        with_sizes = SplitGroups.fit(banded, ["bucket"], ["id"], n_rows).with_sizes(
            banded, "n_members", n_tasks
        )
        members, metrics = observe_metrics(
            with_sizes.filter("n_members > 1"), largest="coalesce(max(n_members), 0)"
        )
        return materialize_result(members), metrics.get["largest"]


def _band_keys(width: int, n_bands: int) -> Column:
    """Return one LSH key per band, each combining ``width`` MinHash values of the ``tokens`` column."""
    multipliers = np.random.default_rng(width).integers(
        2**64, size=(n_bands, width), dtype=np.uint64
    ) | np.uint64(1)

    @arrow_udf("array<bigint>")
    def band_keys(token_sets: pa.Array) -> pa.Array:
        tokens = token_sets.flatten().to_numpy().view(np.uint64)
        offsets = token_sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        keys = np.zeros((n_bands, len(token_sets)), dtype=np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            keys[band] = (
                keys[band] + np.minimum.reduceat(tokens * multiplier, starts)
            ) * multiplier
        key_offsets = np.arange(len(token_sets) + 1, dtype=np.int32) * n_bands
        return pa.ListArray.from_arrays(key_offsets, keys.T.ravel().view(np.int64))

    return band_keys("tokens")


def _bucket_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Self-join small buckets to generate candidate pairs that may reach the threshold."""
    left, right = (
        members.selectExpr("bucket", f"{_SUMMARY} AS {side}") for side in "ab"
    )
    return _by_parity(left.join(right, "bucket").filter("a.id < b.id"), threshold)


def _prefix_candidate_pairs(trigram_sets: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs using prefix and positional filtering (Xiao et al., 2008).

    Tokens are ordered by ascending frequency, so boilerplate from oversized buckets sorts last and generates no pairs.
    """
    postings, n_rows = materialize_with_count(
        trigram_sets.selectExpr("id", "n_tokens", "parity", "explode(tokens) AS token")
    )
    by_token = SplitGroups.fit(postings, ["token"], ["id"], n_rows)
    # Subtract an epsilon so that floating-point rounding never shortens a prefix.
    lower_bound = threshold - 1e-9
    prefixes = materialize(
        by_token.join(postings, materialize(postings.groupBy("token").count()), "inner")
        .selectExpr(
            "*",
            "n_tokens + 1 - row_number() OVER (PARTITION BY id ORDER BY count, token) AS n_left",
        )
        .filter(f"n_left >= {lower_bound}D * n_tokens")
    )
    probe_prefixes = prefixes.selectExpr("token", "id", "n_left", f"{_SUMMARY} AS b")
    index_prefixes = prefixes.filter(
        f"n_left >= {2 * lower_bound / (1 + lower_bound)}D * n_tokens"
    )
    candidates = (
        by_token.join(
            probe_prefixes,
            index_prefixes.selectExpr("token", "n_left AS a_left", f"{_SUMMARY} AS a"),
            "inner",
        )
        .filter("(a.n_tokens, a.id) < (b.n_tokens, b.id)")
        .filter(
            f"least(a_left, n_left) >= {lower_bound / (1 + lower_bound)}D * (a.n_tokens + b.n_tokens)"
        )
    )
    return _by_parity(candidates, threshold)


def _by_parity(met: DataFrame, threshold: float) -> DataFrame:
    """Return the ids of the candidate pairs (summary structs ``a`` and ``b``) that pass the parity bitmap filter.

    Each token flips one of the 64 ``parity`` bits, so the Hamming distance between two bitmaps is a lower bound on the
    number of differing tokens (Sandes, Teodoro and Melo, 2017). This prunes nearly all false positives before they
    are shuffled.
    """
    total_tokens = "a.n_tokens + b.n_tokens"
    distance = "bit_count(a.parity ^ b.parity)"
    return met.filter(
        f"({total_tokens} - {distance}) / ({total_tokens} + {distance}) >= {threshold}D"
    ).selectExpr("least(a.id, b.id) AS id_a", "greatest(a.id, b.id) AS id_b")
