"""Test that fingerprint decoding (peeling) recovers exactly the paragraphs that differ."""

import random
from collections import Counter

import pytest

from funnelhouse.llm.fingerprints import (
    WIDTH,
    compare_versions,
    diff_fingerprints,
    fingerprint_documents,
    paragraph_digests,
)
from tests.llm.corpora import documents, edge_case_rows

DOCUMENT_SCHEMA = "doc_id BIGINT, old STRING, new STRING, fingerprint STRING"


def make_lines(numbers) -> str:
    return "\n".join(f"line {number}" for number in numbers)


def digests(text: str | None) -> set[int]:
    return set(paragraph_digests((text or "").encode()).tolist())


def likeness(old: str | None, new: str | None) -> float:
    a, b = (
        Counter(filter(None, (text or "").encode().splitlines())) for text in (old, new)
    )
    return (a & b).total() / (a | b).total() if a or b else 1.0


def test_recovers_complete_diffs_of_any_size(spark):
    rng = random.Random(9)
    pairs = [
        tuple(make_lines(rng.choices(range(n + 1), k=n)) for _ in range(2))
        for n in range(150)
    ]
    pairs += [
        (text, other) for _, text in edge_case_rows() for other in (text, None, "line")
    ]
    pairs += [
        (make_lines(range(5000)), make_lines(range(2, 5001))),
        (make_lines(range(5000)), make_lines(range(3000, 9000))),
    ]
    df = spark.createDataFrame(
        [(n, *pair, "extra") for n, pair in enumerate(pairs)], DOCUMENT_SCHEMA
    )
    results = compare_versions(df, "old", ["new"]).orderBy("doc_id").collect()
    for (old, new), row in zip(pairs, results, strict=True):
        assert row.new.removed == sorted(digests(old) - digests(new))
        assert row.new.added == sorted(digests(new) - digests(old))
        assert row.new.likeness == pytest.approx(likeness(old, new))
        assert (row.fingerprint == row.new.fingerprint) == (row.new.likeness == 1)
    assert results[-2].new.width == WIDTH < results[-1].new.width


def test_diff_fingerprints_recovers_small_diffs_and_returns_none_for_large_diffs(spark):
    texts = [
        make_lines(range(900)),
        make_lines(range(1, 900)) + "\r\n\r\nnew",
        make_lines(range(500)),
        None,
        "",
    ]
    docs = documents(spark, [*enumerate(texts), (None, "no id")], "fingerprint")
    fingerprints = dict(fingerprint_documents(docs).collect())
    assert diff_fingerprints(fingerprints[0], fingerprints[1]) == (
        list(digests("line 0")),
        list(digests("new")),
    )
    assert diff_fingerprints(fingerprints[0], fingerprints[2]) is None
    assert fingerprints[3] == fingerprints[4] != fingerprints[None]


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(documents(spark, [])).count() == 0
    assert (
        compare_versions(
            spark.createDataFrame([], DOCUMENT_SCHEMA), "old", ["new"]
        ).count()
        == 0
    )
