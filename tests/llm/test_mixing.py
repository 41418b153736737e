"""Tests for source mixing: hand-computed targets, knapsack optimality and seeded sampling."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from funnelhouse.llm.mixing import (
    assign_cyclic_weights,
    fit_budget,
    mix_sources,
    mix_documents,
)
from funnelhouse.llm.queries import source_mix
from tests.llm.corpora import documents, edge_case_rows, collect_sorted, split_words

SIZES_SCHEMA = "doc_id BIGINT, source STRING, size BIGINT"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def group_by_source(rows: list) -> dict[str | None, list]:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_fit_budget_finds_closest_subset_sum():
    rng = random.Random(10)
    for seed in range(300):
        sizes = np.array(rng.sample(range(80), rng.randint(1, 5)))
        counts, subset_sums = np.array([rng.randint(1, 6) for _ in sizes]), {0}
        for size in np.repeat(sizes, counts):
            subset_sums |= {total + size for total in subset_sums}
        budget = rng.randint(0, sizes @ counts)
        quotas = fit_budget(sizes, counts, budget, np.random.default_rng(seed))
        assert ((0 <= quotas) & (quotas <= counts)).all()
        assert abs(sizes @ quotas - budget) == min(
            abs(total - budget) for total in subset_sums
        )


def test_large_budget_is_met_exactly_and_preserves_size_distribution():
    sizes = np.arange(5, 20_000, 3)
    counts = 10**11 // sizes**2
    budget = int(0.37 * (sizes @ counts))
    quotas = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert sizes @ quotas == budget
    assert quotas / counts == pytest.approx(0.37, abs=0.03)


def test_weights_cycle_in_code_point_order_with_nulls_last(strained_spark):
    sources_df = strained_spark.createDataFrame(
        [(name,) for name in ["é", None, "a", "", "Z", "a"]], "source STRING"
    )
    assert dict(assign_cyclic_weights(sources_df, [5, 2, 1]).collect()) == {
        "": 5,
        "Z": 2,
        "a": 1,
        "é": 5,
        None: 2,
    }


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(strained_spark):
    sizes = {
        "small": [4, 6],
        "next": [5] * 20,
        None: [7, 3] * 50,
        "": [1] * 390,
        "empty": [0, None],
        "unlisted": [9],
    }
    rows = [
        (None if n == 3 else n // 2, source, size)
        for source in sizes
        for n, size in enumerate(sizes[source])
    ]
    weights = [
        ("small", 5.0),
        ("next", 2.0),
        (None, 3.0),
        ("", 1.0),
        ("empty", 1.0),
        ("absent", 9.0),
    ]
    sizes_df = strained_spark.createDataFrame(rows, SIZES_SCHEMA).selectExpr(
        "*", "0 AS TAKEN", "0 AS rank", "0 AS row"
    )
    mixed_df = mix_sources(
        sizes_df,
        strained_spark.createDataFrame(weights, WEIGHTS_SCHEMA),
        1.0,
        max_passes=2,
    )
    rows_by_source = group_by_source(mixed_df.collect())
    # Of the 1,009-word budget, two sources are capped at 20 and 200; the remaining 789 words are split 3:1.
    targets = {
        "small": 20,
        "next": 200,
        None: 591.75,
        "": 197.25,
        "empty": 0,
        "unlisted": 0,
    }
    assert {
        name: source_rows[0].target for name, source_rows in rows_by_source.items()
    } == pytest.approx(targets)
    for name, source_rows in rows_by_source.items():
        assert len(source_rows) == len(sizes[name])
        assert sum(row.taken for row in source_rows) == round(targets[name])
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def test_sampling_depends_on_seed_not_partitioning(spark):
    def collect_sample(n_partitions: int, seed: int) -> list[tuple]:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        sizes_df = session.range(0, 2000, 1, n_partitions).selectExpr(
            "id AS doc_id", "'a' AS source", "id % 7 AS size"
        )
        return collect_sorted(
            mix_sources(
                sizes_df,
                session.createDataFrame([("a", 1.0)], WEIGHTS_SCHEMA),
                0.4,
                seed=seed,
            )
        )

    assert (
        collect_sample(2, seed=1)
        == collect_sample(19, seed=1)
        != collect_sample(2, seed=2)
    )


def test_mix_is_unchanged_when_cutoffs_exceed_broadcast_limit(spark, strained_spark):
    def collect_mix(session, **kwargs) -> list[tuple]:
        sizes_df = session.range(300).selectExpr(
            "id AS doc_id", "string(id % 2) AS source", "greatest(id % 9, 5) AS size"
        )
        return collect_sorted(
            mix_sources(
                sizes_df, assign_cyclic_weights(sizes_df, [3, 1]), 0.5, **kwargs
            )
        )

    assert collect_mix(strained_spark, max_broadcast_bytes=0) == collect_mix(spark)


def test_quota_cutoff_splits_rows_with_same_id_deterministically(strained_spark):
    def collect_sample(n_partitions: int) -> list[tuple]:
        columns = [
            "bigint(NULL) AS doc_id",
            "'a' AS source",
            "2L AS size",
            "map('variant', id % 3) AS details",
        ]
        sizes_df = strained_spark.range(0, 200, 1, n_partitions).selectExpr(*columns)
        mixed_df = mix_sources(
            sizes_df, strained_spark.createDataFrame([("a", 1.0)], WEIGHTS_SCHEMA), 0.4
        )
        return collect_sorted(mixed_df.select("details.variant", "taken"))

    rows = collect_sample(2)
    assert Counter(n_words for _, n_words in rows) == {2: 80, 0: 120}
    assert rows == collect_sample(7)


def test_mix_documents_avoids_shuffle(spark, tmp_path, capsys):
    documents(
        spark, [(n, "word " * (n % 5)) for n in range(100)], "source"
    ).write.parquet(f"{tmp_path}/documents")
    docs_df = spark.read.parquet(f"{tmp_path}/documents")
    mix_documents(
        docs_df, assign_cyclic_weights(docs_df, [1]), total_share=0.5
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "partitioning" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_upsampling_repeats_rows_unchanged(spark):
    docs_df = documents(spark, edge_case_rows(), "source", "size", "copies", "document")
    mixed_df = mix_documents(
        docs_df, assign_cyclic_weights(docs_df, [1]), total_share=2, max_passes=2
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_sorted(mixed_df)) == Counter(collect_sorted(docs_df) * 2)


def test_source_mix_query_meets_all_targets(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    groups = group_by_source(rows).values()
    assert sum(source_rows[0].target for source_rows in groups) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    assert all(
        abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 5
        for source_rows in groups
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [], "source")
    assert mix_documents(docs_df, assign_cyclic_weights(docs_df, [1])).count() == 0
