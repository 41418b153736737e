"""An exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global token ordering, two similar sets must share a prefix token. Candidate pairs are generated by joining
on prefixes in ascending frequency order, and are verified only if they also share a prefix token under each
additional ordering (Rong et al., 2013).

When only connected components are needed, pairs that are already connected can be skipped. The sets in each token's
posting list are first compared with a single pivot, which connects a large cluster of near-duplicates in linear time.
All candidate pairs that still span different components are then compared, which makes the result exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce

from funnelhouse.functions.expressions import named_columns
from funnelhouse.llm.shipping import limit_arrow_batch_size
from funnelhouse.llm.words import (
    ngram_hashes,
    run_offsets,
    run_indices,
    mix_hash,
    split_words,
    iter_text_blocks,
)
from funnelhouse.operators.columns import union_all
from funnelhouse.operators.components import connected_components
from funnelhouse.operators.groups import SplitGroups
from funnelhouse.sources.storage import (
    materialize,
    materialize_with_count,
    prompt_shuffle_cleanup,
    scratch_scope,
)

# A row's graph node id. It is a hash of the row's values, so doc_id may be null or duplicated.
_NODE = "xxhash64(doc_id IS NULL, doc_id, coalesce(string(text), ''))"
_TEXT = "coalesce(string(text), '') AS text"
# The prefilter samples this multiple of the maximum fraction of unshared shingles in a matching document.
_SCREENING_MARGIN = 1.25
_MAX_BROADCAST_NODES = 1_000_000
_REPEATS_AT_ONCE = 100_000
_PARITY_WORDS = 8
_PARITY = [f"parity_{word}" for word in range(_PARITY_WORDS)]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their shingles of ``shingle_words`` words have a Jaccard similarity of ``percent`` or more."""

    shingle_words: int = 5
    percent: int = 80
    n_orders: int = 3
    """Number of global orderings under which a candidate pair must share a prefix token. Does not affect the result."""

    def __post_init__(self):
        if self.shingle_words < 1 or self.n_orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Words and orders must be at least 1, and the percentage from 1 to 100."
            )

    def spare(self, size: str) -> str:
        """Return SQL for the maximum number of a set's shingles that a match can lack (the prefix length minus one)."""
        return f"({size} * {100 - self.percent}L DIV 100)"

    def suffices(self, overlap: str, size_a: str, size_b: str) -> str:
        """Return a SQL predicate for whether two sets with this overlap meet the similarity threshold."""
        return f"({overlap}) * {100 + self.percent}L >= ({size_a} + {size_b}) * {self.percent}L"


def find_similar_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hash. A text shorter
    than one shingle counts as a single shingle. Null or blank text has no shingles and matches nothing. Duplicate rows
    are all returned. A row with a null id is matched like any other, but is ignored when choosing the component id.
    """
    with prompt_shuffle_cleanup(docs.sparkSession), scratch_scope() as keep:
        nodes, components = _cluster_documents(docs, similarity)
        members = _expand_nodes_to_rows(nodes.join(components, "node", "left"))
        return keep(
            members.select(
                "doc_id",
                *named_columns(
                    n_shingles="size", component_id="coalesce(component_id, doc_id)"
                ),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each component of :func:`find_similar_components`, with all columns."""
    with prompt_shuffle_cleanup(docs.sparkSession), scratch_scope() as keep:
        _, components = _cluster_documents(docs, similarity)
        duplicate_nodes = keep(components.filter("node != first_node").select("node"))
    return (
        docs.selectExpr("struct(*) AS row", f"{_NODE} AS node")
        .join(duplicate_nodes, "node", "left_anti")
        .selectExpr(
            "row", "row_number() OVER (PARTITION BY node ORDER BY node) AS repeat"
        )
        .filter("repeat = 1")
        .select("row.*")
    )


def find_similarity_edges(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all edges of :func:`find_similar_components`, as classes of identical shingle sets and pairs of classes.

    The first DataFrame maps each distinct row's ``doc_id`` to its ``class_id``, the smallest id in its equivalence
    class. The second contains ``class_a``, ``class_b`` and their ``jaccard`` similarity. Unlike the components, it
    grows quadratically with the size of a near-duplicate cluster.
    """
    with prompt_shuffle_cleanup(docs.sparkSession), scratch_scope() as keep:
        nodes, duplicate_edges, profiles = _build_index(docs, similarity)
        members = nodes.join(
            duplicate_edges.withColumnRenamed("a", "node"), "node", "left"
        )
        members = materialize(
            members.selectExpr("node", "doc_id", "coalesce(b, node) AS root")
        )
        classes = materialize(
            members.groupBy("root").agg(*named_columns(class_id="min(doc_id)"))
        )
        membership = (
            SplitGroups.fit(members, ["root"], ["node"])
            .join(members, classes)
            .select("doc_id", "class_id")
        )

        initial_roots = profiles.selectExpr("node", "node AS root")
        candidates = _cross_component_candidates(
            *_build_postings(profiles), initial_roots, profiles, similarity
        )
        edges = _join_pair_endpoints(
            _verified(candidates, profiles, similarity),
            classes.withColumnRenamed("root", "node"),
        )
        class_ids = "of_a.class_id, of_b.class_id"
        pairs = edges.select(
            *named_columns(
                class_a=f"least({class_ids})", class_b=f"greatest({class_ids})"
            ),
            "jaccard",
        )
        return keep(membership), keep(pairs.distinct())


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = split_words(texts, fold_case=True)
    # Zero-pad short texts to the length of one shingle.
    padded_counts = np.where(
        words.counts > 0, np.maximum(words.counts, shingle_words), 0
    )
    pad_indices = np.repeat(run_offsets(words.counts)[1:], padded_counts - words.counts)
    shingles = ngram_hashes(
        np.insert(words.hashes(), pad_indices, 0), shingle_words
    ).view(np.int64)
    n_shingles = np.maximum(padded_counts - shingle_words + 1, 0)
    sets = []
    for start, n in zip(run_offsets(padded_counts)[:-1], n_shingles, strict=True):
        sorted_hashes = np.sort(shingles[start : start + n])
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return sets


def _build_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all nodes, the edges between nodes with identical sets, and the profiles of sets that may have a match."""
    texts = limit_arrow_batch_size(docs).selectExpr(
        f"{_NODE} AS node", "bigint(doc_id) AS doc_id", _TEXT
    )
    with scratch_scope() as keep:
        nodes = keep(_prefilter_documents(texts, similarity))
    candidate_nodes = nodes.filter(
        f"size > 0 AND n_lone <= {similarity.spare('size')}"
    ).select("node")
    if candidate_nodes.count() <= _MAX_BROADCAST_NODES:
        candidate_nodes = broadcast(candidate_nodes)
    with scratch_scope() as keep:
        sets, duplicate_edges = _deduplicate_sets(
            texts.join(candidate_nodes, "node", "left_semi"), similarity
        )
        return nodes, keep(duplicate_edges), keep(_build_set_profiles(sets, similarity))


def _build_postings(profiles: DataFrame) -> tuple[DataFrame, SplitGroups]:
    """Build an inverted index of the frequency-ordered prefixes, with one row per set and token, grouped by token.

    ``n_left`` is the number of tokens in the set from that position onward.
    """
    exploded = profiles.selectExpr(
        "node", "size", "n_lone", "posexplode(prefix) AS (place, token)"
    )
    postings = exploded.selectExpr(
        "token", "node", "size", "size - n_lone - place AS n_left"
    )
    return postings, SplitGroups.fit(postings, ["token"], ["node"])


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all nodes and, for those with an edge, the ``component_id`` and ``first_node``, the node with that id."""
    nodes, duplicate_edges, profiles = _build_index(docs, similarity)
    postings, token_groups = _build_postings(profiles)
    edges = materialize(
        _verified(
            _pivot_candidates(postings, token_groups, similarity), profiles, similarity
        )
    )
    candidates = _cross_component_candidates(
        postings, token_groups, connected_components(edges), profiles, similarity
    )
    roots = connected_components(
        union_all([duplicate_edges, edges, _verified(candidates, profiles, similarity)])
    )

    members, n_members = materialize_with_count(
        roots.join(nodes.select("node", "doc_id"), "node")
    )
    representatives = members.groupBy("root").agg(
        *named_columns(
            component_id="min(doc_id)",
            first_node="min_by(node, struct(doc_id IS NULL, doc_id, node))",
        )
    )
    components = SplitGroups.fit(members, ["root"], ["node"], n_members).join(
        members, representatives
    )
    return nodes, components.select("node", "component_id", "first_node")


def _expand_nodes_to_rows(nodes: DataFrame) -> DataFrame:
    """Explode each node into ``n_rows`` rows. Large counts are split into chunks and distributed across tasks."""
    chunks = nodes.selectExpr(
        "*", f"explode(sequence(n_rows, 1L, -{_REPEATS_AT_ONCE}L)) AS n_left"
    )
    explode_expr = f"explode(sequence(1L, least(n_left, {_REPEATS_AT_ONCE})))"
    return chunks.repartition("node", "n_left").selectExpr("*", explode_expr)


def _prefilter_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node's ``doc_id``, ``size``, ``n_rows`` and ``n_lone``, a lower bound on its unshared shingles.

    Unshared shingles sort first in every ordering, so a document whose prefix contains nothing else has no match.
    Counting only the shingles in a fixed hash range is enough to prune most documents; the rest enter the join with
    their full shingle sets.
    """
    sample_fraction = min(_SCREENING_MARGIN * (100 - similarity.percent) / 100, 1)
    hash_cutoff = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def sample_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            sets = build_shingle_sets(block["text"], similarity.shingle_words)
            tokens = _to_list_array(
                [
                    shingles[: np.searchsorted(shingles, hash_cutoff)]
                    for shingles in sets
                ]
            )
            sizes = np.fromiter(map(len, sets), np.int64)
            yield pa.record_batch(
                {
                    "node": block["node"],
                    "doc_id": block["doc_id"],
                    "size": sizes,
                    "tokens": tokens,
                }
            )

    docs = materialize(
        texts.mapInArrow(
            sample_tokens,
            "node BIGINT, doc_id BIGINT, size BIGINT, tokens ARRAY<BIGINT>",
        )
    )
    unshared_counts = (
        docs.selectExpr("node", "explode(tokens) AS token")
        .groupBy("token")
        .agg(*named_columns(node="min(node)", n_holders="count(*)"))
        .filter("n_holders = 1")
        .groupBy("node")
        .agg(*named_columns(n_lone="count(*)"))
    )
    nodes = docs.groupBy("node", "doc_id", "size").agg(
        *named_columns(n_rows="count(*)")
    )
    return nodes.join(unshared_counts, "node", "left").fillna({"n_lone": 0})


def _deduplicate_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return a representative ``node`` and ``tokens`` per distinct set, and an edge to it from each duplicate node."""

    def hash_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            sets = build_shingle_sets(block["text"], similarity.shingle_words)
            digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            yield pa.record_batch(
                {
                    "node": block["node"],
                    "digest": digests,
                    "tokens": _to_list_array(sets),
                }
            )

    schema = "node BIGINT, digest BINARY, tokens ARRAY<BIGINT>"
    with scratch_scope() as keep:
        sets, n_sets = materialize_with_count(
            texts.select("node", "text").mapInArrow(hash_sets, schema)
        )
        distinct_sets = keep(
            sets.groupBy("digest").agg(
                *named_columns(node="min(node)", tokens="first(tokens)")
            )
        )
        duplicate_edges = SplitGroups.fit(sets, ["digest"], ["node"], n_sets).join(
            sets.select("digest", "node"),
            distinct_sets.selectExpr("digest", "node AS b"),
        )
        return distinct_sets.drop("digest"), keep(
            duplicate_edges.selectExpr("node AS a", "b").filter("a != b")
        )


def _build_set_profiles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the columns the join needs for each set that may have a match.

    A profile contains the set's ``size``, its number of unshared tokens (``n_lone``), its shared ``tokens`` and their
    parity bitmap, its ``prefix`` in ascending frequency order, and one extra prefix per hash-based ordering. Unshared
    tokens count toward the prefix length but are omitted from the stored prefixes.
    """

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["tokens"].value_lengths().to_numpy()
            tokens = batch["tokens"].flatten().to_numpy()
            prefixes = [[] for _ in range(similarity.n_orders)]
            for start, length, n in zip(
                run_offsets(lengths)[:-1],
                lengths,
                batch["n_prefix"].to_numpy(),
                strict=True,
            ):
                set_tokens = tokens[start : start + length]
                prefixes[0].append(set_tokens[:n])
                for order in range(1, similarity.n_orders):
                    prefixes[order].append(
                        set_tokens[np.argsort(mix_hash(set_tokens, order))[:n]]
                    )
            parity = np.zeros((_PARITY_WORDS, len(batch)), np.int64)
            np.bitwise_xor.at(
                parity,
                ((tokens >> 6) % _PARITY_WORDS, run_indices(lengths)),
                1 << (tokens & 63),
            )
            passthrough = {
                name: batch[name] for name in ("node", "size", "n_lone", "tokens")
            }
            derived = zip(
                ["prefix", *prefix_cols, *_PARITY],
                [*map(_to_list_array, prefixes), *parity],
                strict=True,
            )
            yield pa.record_batch(passthrough | dict(derived))

    prefix_cols = _extra_prefix_columns(similarity)
    array_ddl = ", ".join(
        f"{name} ARRAY<BIGINT>" for name in ("tokens", "prefix", *prefix_cols)
    )
    schema = f"node BIGINT, size BIGINT, n_lone BIGINT, {array_ddl}, {', '.join(f'{name} BIGINT' for name in _PARITY)}"

    node_tokens = sets.selectExpr("node", "explode(tokens) AS token")
    shared_tokens = (
        node_tokens.groupBy("token")
        .agg(*named_columns(n_holders="count(*)"))
        .filter("n_holders > 1")
    )
    return (
        SplitGroups.fit(node_tokens, ["token"], ["node"])
        .join(node_tokens, shared_tokens, "inner")
        .groupBy("node")
        .agg(
            *named_columns(
                tokens="sort_array(collect_list(struct(n_holders, token))).token"
            )
        )
        .join(sets.selectExpr("node", "bigint(size(tokens)) AS size"), "node")
        .selectExpr("*", "size - size(tokens) AS n_lone")
        .selectExpr("*", f"{similarity.spare('size')} + 1 - n_lone AS n_prefix")
        .filter("n_prefix > 0")
        .mapInArrow(build_profiles, schema)
    )


def _pivot_candidates(
    postings: DataFrame, token_groups: SplitGroups, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each set in a token's posting list with its pivot: the set with the smallest fraction of rarer tokens."""
    pivot_expr = "max_by(struct(node, size, n_left), struct(n_left / size, node))"
    pivots = postings.groupBy("token").agg(*named_columns(other=pivot_expr))
    return _apply_positional_filter(
        token_groups.join(postings, pivots, "inner"), similarity
    )


def _cross_component_candidates(
    postings: DataFrame,
    token_groups: SplitGroups,
    roots: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return candidate pairs that share a prefix token but belong to different components.

    One side of the join excludes the token's largest component, so that component is never joined with itself.
    Each differing parity bit implies a token present in only one of the two sets, which prunes most remaining pairs.
    """
    postings = postings.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    spanning_tokens = (
        postings.groupBy("token", "root")
        .count()
        .groupBy("token")
        .agg(
            *named_columns(
                largest="max_by(root, struct(count, root))", n_components="count(*)"
            )
        )
        .filter("n_components > 1")
        .drop("n_components")
    )
    parities = profiles.selectExpr("node", "size - n_lone AS n_shared", *_PARITY)
    spanning_postings = materialize(
        token_groups.join(postings, spanning_tokens, "inner").join(parities, "node")
    )
    probes = spanning_postings.filter("root != largest").selectExpr(
        "token", "struct(*) AS other"
    )
    pairs = token_groups.join(spanning_postings, probes, "inner").filter(
        "root = largest OR root < other.root"
    )
    hamming_distance = " + ".join(
        f"bit_count({word} ^ other.{word})" for word in _PARITY
    )
    max_overlap = f"(n_shared + other.n_shared - ({hamming_distance})) DIV 2"
    return _apply_positional_filter(
        pairs.filter(similarity.suffices(max_overlap, "size", "other.size")), similarity
    )


def _apply_positional_filter(
    pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct node pairs with enough tokens from their shared token onward to meet the threshold."""
    return (
        pairs.filter("node != other.node")
        .filter(
            similarity.suffices("least(n_left, other.n_left)", "size", "other.size")
        )
        .selectExpr("node AS a", "other.node AS b")
        .distinct()
    )


def _verified(
    candidates: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidates that meet the threshold. Full sets are joined only for pairs that pass every prefix filter."""
    if prefixes := _extra_prefix_columns(similarity):
        prefix_filter = " AND ".join(
            f"size(array_intersect(of_a.{prefix}, of_b.{prefix})) > 0"
            for prefix in prefixes
        )
        candidates = (
            _join_pair_endpoints(candidates, profiles.select("node", *prefixes))
            .filter(prefix_filter)
            .select("a", "b")
        )
    return (
        _join_pair_endpoints(candidates, profiles.select("node", "size", "tokens"))
        .selectExpr("*", "size(array_intersect(of_a.tokens, of_b.tokens)) AS overlap")
        .filter(similarity.suffices("overlap", "of_a.size", "of_b.size"))
        .selectExpr("a", "b", "overlap / (of_a.size + of_b.size - overlap) AS jaccard")
    )


def _join_pair_endpoints(pairs: DataFrame, node_attributes: DataFrame) -> DataFrame:
    """Join ``node_attributes`` to both endpoints of each pair, as the structs ``of_a`` and ``of_b``."""
    pairs, n_pairs = materialize_with_count(pairs)
    joined = pairs
    for join_key, other_key in ("ba", "ab"):
        lookup = node_attributes.selectExpr(
            f"node AS {join_key}", f"struct(* EXCEPT (node)) AS of_{join_key}"
        )
        joined = SplitGroups.fit(pairs, [join_key], [other_key], n_pairs).join(
            joined, lookup, "inner"
        )
    return joined


def _extra_prefix_columns(similarity: SimilarityConfig) -> list[str]:
    return [f"prefix_{order}" for order in range(1, similarity.n_orders)]


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.zeros(0, np.int64), *arrays])
    return pa.ListArray.from_arrays(run_offsets(list(map(len, arrays))), values)
