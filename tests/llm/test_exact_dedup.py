"""Test exact deduplication against a pure-Python reference implementation."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import lit, spark_partition_id

from funnelhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    flag_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from tests.llm.corpora import documents, sort_rows, edge_case_rows, collect_sorted

CONFLICTING_COLUMNS = ("digest", "winner", "row", "kept")
ROWS = [
    *((n, "hot" if n % 3 == 0 else f"text {n % 170}") for n in range(600)),
    *edge_case_rows(),
    (597, "hot"),
    (None, "hot"),
    (700, "Hot"),
    (701, "hot "),
]


def groups() -> dict[str, list]:
    """Group ``ROWS`` by text, with the row to keep first in each group (descending id, nulls last)."""
    by_text = defaultdict(list)
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is None, -(row[0] or 0))):
        by_text[text or ""].append((doc_id, text))
    return by_text


@pytest.mark.parametrize("counters", [1, 5, 10_000])
def test_flags_duplicate_groups_regardless_of_counter_limit(spark, counters):
    expected = [
        (
            doc_id,
            members[0][0],
            len(members),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, members in groups().items()
        for rank, (doc_id, _) in enumerate(members)
    ]
    assert collect_sorted(
        flag_exact_duplicates(documents(spark, ROWS, *CONFLICTING_COLUMNS), counters)
    ) == sort_rows(expected)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(spark, ROWS, *CONFLICTING_COLUMNS)
    result = drop_exact_duplicates(docs, counters=5)
    assert result.columns == docs.columns
    assert collect_sorted(result) == sort_rows(
        (*members[0], *["extra"] * len(CONFLICTING_COLUMNS))
        for members in groups().values()
    )


def test_misra_gries_finds_all_heavy_hitters_and_never_overcounts():
    rng = random.Random(4)
    stream = [str(int(rng.paretovariate(0.5))).encode() for _ in range(20_000)]
    summary = misra_gries(
        (pa.array(stream[start : start + 700]) for start in range(0, len(stream), 700)),
        30,
    )
    counters = dict(zip(*summary.to_pydict().values(), strict=True))
    assert len(counters) <= 30
    assert all(
        0 <= n - counters.get(digest, 0) <= len(stream) / 31
        for digest, n in Counter(stream).items()
    )


def test_heavy_hitter_count_is_exact(spark):
    digests = spark.range(0, 9000, 1, 7).selectExpr(
        "id AS doc_id", "binary(string(if(id % 3 = 0, 0, id))) AS digest"
    )
    assert collect_sorted(find_heavy_hitters(digests, 4)) == [
        (b"0", Row(doc_id=8997), 3000)
    ]


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_not_shuffled_to_single_partition(spark, doc_id):
    docs = spark.range(0, 9000, 1, 6).select(
        lit(doc_id).cast("bigint").alias("doc_id"), lit("hot").alias("text")
    )
    rows = (
        flag_exact_duplicates(docs).withColumn("task", spark_partition_id()).collect()
    )
    flag_counts = Counter((row.keep_id, row.group_size, row.kept) for row in rows)
    assert flag_counts == {(doc_id, 9000, True): 1, (doc_id, 9000, False): 8999}
    assert len({row.task for row in rows}) > 1


def test_empty_input_returns_no_rows(spark):
    assert (
        flag_exact_duplicates(documents(spark, [])).count()
        == drop_exact_duplicates(documents(spark, [])).count()
        == 0
    )
