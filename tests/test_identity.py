import itertools
import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from funnelhouse.operators import similarity
from funnelhouse.operators.components import connected_components
from funnelhouse.operators.similarity import find_similar_pairs
from funnelhouse.plans.expected_sql import LEAD_ROWS, standardised
from funnelhouse.plans.identity.duplicates import (
    customer_name_variants,
    similar_customers,
)
from tests.comparing import as_tuples, assert_same_rows, run_sql
from tests.sample_tables import create_dataframe


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_named_addresses(data_dir):
    sql = f"""WITH {LEAD_ROWS} SELECT address, {standardised("name")} AS spelling, count(*), min(row_no) FROM lead_rows
        WHERE address IS NOT NULL AND spelling IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    return as_tuples(run_sql(data_dir, sql))


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1]


def compute_expected_pairs(texts, threshold=0.8):
    trigrams_by_id = {
        n: {text[i : i + 3] for i in range(len(text) - 2)}
        for n, text in sorted(texts.items())
    }
    inverted_index, pairs = {}, {}
    for b, trigrams in trigrams_by_id.items():
        for a, n_shared in Counter(
            itertools.chain.from_iterable(inverted_index.get(t, ()) for t in trigrams)
        ).items():
            if (
                jaccard := n_shared
                / (len(trigrams_by_id[a]) + len(trigrams) - n_shared)
            ) >= threshold:
                pairs[a, b] = jaccard
        for trigram in trigrams:
            inverted_index.setdefault(trigram, []).append(b)
    return pairs


def assert_high_recall(actual, expected):
    assert len({row[:2] for row in actual}) == len(actual) >= int(0.95 * len(expected))
    assert all(expected[a, b] == jaccard for a, b, jaccard in actual)


@pytest.mark.parametrize(
    ("session", "chunk_edges"), [("spark", 1_000_000), ("strained_spark", 40)]
)
def test_connected_components_on_path_star_and_random_graphs(
    request, session, chunk_edges
):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(2**62, n) for n in range(1000, 1200)]
        + [(-5, -5), (1, 0)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(140)
    ]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)

    a, b = zip(*edges, strict=True)
    nodes_by_root = {}
    for node, root in connected_components(
        create_dataframe(request.getfixturevalue(session), a=a, b=b), chunk_edges
    ).collect():
        nodes_by_root.setdefault(root, []).append(node)
    expected = [nodes for nodes in set(component_by_node.values()) if len(nodes) > 1]
    assert sorted(map(sorted, nodes_by_root.values())) == sorted(map(sorted, expected))


def test_similarity_join_prunes_candidate_pairs_for_boilerplate_texts(
    spark, monkeypatch
):
    by_parity = similarity._by_parity
    candidate_dfs = []
    monkeypatch.setattr(
        similarity,
        "_by_parity",
        lambda df, threshold: candidate_dfs.append(df) or by_parity(df, threshold),
    )
    rng = random.Random(7)
    codes = [f"{rng.getrandbits(32):08X}" for _ in range(800)]
    codes += [f"{code[:7]}X" for code in codes[:40]]
    texts = {
        n: f"CONTATO SEM NOME DO FORMULARIO {code} SEM.EMAIL@FORMULARIO.EXAMPLE"
        for n, code in enumerate(codes)
    }
    pairs_df = find_similar_pairs(
        create_dataframe(spark, id=list(texts), text=list(texts.values())),
        0.8,
        bucket_size=4,
    )
    assert_high_recall(pairs_df.collect(), compute_expected_pairs(texts))
    assert len(candidate_dfs) == 4 and candidate_dfs[-1].count() < len(texts) ** 2 / 50


def test_name_variants_match_brute_force(spark, data_dir):
    expected = [
        (address, a[1], b[1], distance, a[2], b[2])
        for address, names in itertools.groupby(
            query_named_addresses(data_dir), lambda row: row[0]
        )
        for a, b in itertools.combinations([name for name in names if name[1]], 2)
        if (distance := edit_distance(a[1], b[1])) <= 2
    ]
    assert_same_rows(customer_name_variants(spark, data_dir).collect(), expected)


def test_similar_customers_has_high_recall_and_no_false_positives(spark, data_dir):
    texts = {
        first_row_no: f"{name} {address}"
        for address, name, _, first_row_no in query_named_addresses(data_dir)
    }
    assert_high_recall(
        similar_customers(spark, data_dir).collect(), compute_expected_pairs(texts)
    )


def test_oversized_buckets_preserve_high_recall(strained_spark):
    rng = random.Random(4)
    names = ["".join(rng.choices("AB🙂", k=rng.randrange(3, 9))) for _ in range(150)]
    texts = {n: f"{name} SEM.EMAIL@FORMULARIO.EXAMPLE" for n, name in enumerate(names)}
    texts |= {-1: "AB", -2: "AB", -3: "ABAB", -4: "BABA"}
    pairs_df = find_similar_pairs(
        create_dataframe(strained_spark, id=list(texts), text=list(texts.values())),
        0.8,
        bucket_size=6,
    )
    assert_high_recall(pairs_df.collect(), compute_expected_pairs(texts))
