"""Tests for the Jaccard similarity join, compared with a brute-force all-pairs implementation in Python."""

import random
import string
from itertools import combinations

import pytest

from funnelhouse.llm import jaccard_join
from funnelhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_components,
    find_similarity_edges,
)
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted,
    split_words,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, n: int = 5) -> frozenset:
    words = split_words((text or "").translate(LOWER_CASE))
    return frozenset(
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    )


def brute_force_clusters(
    rows: list[tuple], similarity: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label = {label: [] for label in labels}
    for (doc_id, _), label in zip(rows, labels, strict=True):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    members = zip(rows, shingle_sets, labels, strict=True)
    return sort_rows(
        (doc_id, len(shingle_set), min(ids_by_label[label], default=None))
        for (doc_id, _), shingle_set, label in members
    )


def make_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate texts using edits, truncation and a shared footer, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    footer = random_text(rng, 40)
    texts = [random_text(rng, rng.randint(20, 120)) for _ in range(15)]
    texts += [f"{random_text(rng, rng.randint(1, 12))} {footer}" for _ in range(40)]
    while len(texts) < 320:
        words = apply_random_edits(rng, rng.choice(texts), rng.randint(0, 2)).split()
        start = rng.choice([0, 0, len(words) // 8])
        texts.append(
            " ".join(
                words[start:] + split_words(random_text(rng, rng.choice([0, 0, 6])))
            )
        )
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(2, 60, n_orders=1),
        SimilarityConfig(3, 100, n_orders=2),
    ],
)
def test_components_match_brute_force(spark, similarity):
    rows = make_near_duplicate_corpus(similarity.percent)
    assert collect_sorted(
        find_similar_components(documents(spark, rows), similarity)
    ) == brute_force_clusters(rows, similarity)


def test_edges_between_distinct_shingle_sets_appear_once(spark):
    rows = make_near_duplicate_corpus(0)
    representatives = {}
    expected_membership = [
        (doc_id, representatives.setdefault(shingles(text), doc_id))
        for doc_id, text in rows
    ]
    scored_pairs = [
        (representatives[a], representatives[b], len(a & b) / len(a | b))
        for a, b in combinations(representatives, 2)
    ]
    membership_df, edges_df = find_similarity_edges(documents(spark, rows))
    assert collect_sorted(membership_df) == sort_rows(expected_membership)
    assert collect_sorted(edges_df) == sort_rows(
        pair for pair in scored_pairs if pair[2] >= 0.8
    )


def test_finds_edges_missed_by_pivots_when_all_groups_are_salted(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_MAX_BROADCAST_NODES", 0)
    rng = random.Random(5)
    similarity = SimilarityConfig(shingle_words=1)
    rows = [
        (n, " ".join(rng.sample(string.ascii_lowercase[:15], rng.randint(7, 11))))
        for n in range(250)
    ]
    expected = brute_force_clusters(rows, similarity)
    assert 100 < len({component for *_, component in expected}) < 230
    assert (
        collect_sorted(
            find_similar_components(documents(strained_spark, rows), similarity)
        )
        == expected
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rows = edge_case_rows() + [
        (1, "a b c d e f g h"),
        (2, "A b c\nd e f g h i"),
        (3, "k l m n o p q"),
        (4, "k l m n o p q r"),
        (5, "two  TEXTS"),
        (6, "ÉLAN"),
        (7, "élan"),
        (None, "élan"),
        (8, None),
    ]
    docs_df = documents(spark, rows, "node", "size", "row", "component_id")
    actual = collect_sorted(find_similar_components(docs_df))
    assert actual == brute_force_clusters(rows)
    assert {
        (2, 5, 1),
        (4, 4, 4),
        (5, 1, -8),
        (7, 1, 7),
        (None, 1, 7),
        (8, 0, 8),
    } <= set(actual)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    duplicates = {(2, "A b c\nd e f g h i"), (5, "two  TEXTS"), (None, "élan")}
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == sort_rows(
        set(rows) - duplicates
    )


def test_candidate_count_stays_linear_with_large_cluster_and_shared_passage(
    spark, monkeypatch
):
    verify = jaccard_join._verified
    candidate_counts = []

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    rng = random.Random(6)
    original = random_text(rng, 200)
    passage = random_text(rng, 80)
    rows = [(n, apply_random_edits(rng, original, 1)) for n in range(1500)]
    rows += [(n, f"{random_text(rng, 30)} {passage}") for n in range(1500, 3000)]
    components = find_similar_components(documents(spark, rows)).collect()
    assert all(
        row.component_id == (0 if row.doc_id < 1500 else row.doc_id)
        for row in components
    )
    assert sum(candidate_counts) < 10 * 1500


def test_duplicate_rows_are_preserved_across_batches(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_REPEATS_AT_ONCE", 4)
    rows = [(2, "a b")] * 9 + [(1, "A B")] * 8 + [(3, None)] * 4 + [(4, "c")]
    assert collect_sorted(
        find_similar_components(documents(spark, rows))
    ) == brute_force_clusters(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_components(documents(spark, [])).count() == 0
