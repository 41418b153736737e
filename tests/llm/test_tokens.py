"""Tests for pre-token-based encoding and token counts, compared with reference tokenizers run on full texts."""

import base64
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from funnelhouse.llm import tokenizing
from funnelhouse.llm.queries import document_token_counts
from funnelhouse.llm.token_counts import count_tokens
from funnelhouse.llm.tokenizing import CachingTokenizer, default_tokenizer_path
from tests.llm.corpora import documents, sort_rows, edge_case_rows, collect_sorted

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "a",
    "Word",
    "1",
    "é",
    "'s",
    "'",
    ".",
    ",",
    "!",
    "<|endoftext|>",
    "<",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "\x00",
    "日本",
    "😀",
]


def generate_edge_case_texts(n: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(n)]


def load_reference_encoder(path: str):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_ids_match_reference_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOTS", 500)
    path = str(Path(default_tokenizer_path()).with_name(name))
    tokenizer = CachingTokenizer(path)
    encode = load_reference_encoder(path)
    texts = generate_edge_case_texts(12_000)
    for start in range(0, len(texts), 3000):
        ids, offsets = tokenizer.encode(pa.array(texts).slice(start, 3000))
        for i, text in enumerate(texts[start : start + 3000]):
            assert ids[offsets[i] : offsets[i + 1]].tolist() == encode(text), repr(text)


def test_token_ids_are_independent_of_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CHARACTERS_AT_ONCE", 0)
    rng = random.Random(2)
    encode = load_reference_encoder(default_tokenizer_path())
    texts = [
        "".join(
            rng.choices(
                [*TEXT_FRAGMENTS, "'re", "42", "+", "_", "|>", "の", "。", "，"], k=30
            )
        )
        for _ in range(3000)
    ]
    ids, _ = CachingTokenizer().encode(pa.array(texts))
    assert ids.tolist() == [token for text in texts for token in encode(text)]


@pytest.mark.parametrize(
    "text",
    [
        base64.b64encode(random.Random(3).randbytes(200_000)).decode(),
        "日本の文。" * 30_000,
    ],
    ids=["data", "kanji"],
)
def test_long_text_without_whitespace_is_tokenized_in_chunks(text):
    assert (
        max(map(len, tokenizing._split_at_safe_boundaries(text, ["<|endoftext|>"])))
        < 70_000
    )
    ids, _ = CachingTokenizer().encode(pa.array([text]))
    assert ids.tolist() == load_reference_encoder(default_tokenizer_path())(text)


@pytest.mark.parametrize("table_entries", [0, 20, 2**16])
def test_token_counts_are_independent_of_lookup_table_size(spark, table_entries):
    rows = [*enumerate(generate_edge_case_texts(500)), *edge_case_rows()]
    encode = load_reference_encoder(default_tokenizer_path())
    counts_df = count_tokens(
        documents(spark, rows, "n_tokens", "pre_token"), table_entries=table_entries
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert collect_sorted(counts_df) == sort_rows(expected)


def test_count_tokens_avoids_shuffle(spark, sample_dir):
    counts_df = count_tokens(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_token_count_query_flags_documents_over_limit(spark, tmp_path):
    documents(spark, [(1, " a" * 1024), (2, " a" * 1025)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted(document_token_counts(spark, str(tmp_path))) == [
        (1, 2048, 1024, False),
        (2, 2050, 1025, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, [])).count() == 0
