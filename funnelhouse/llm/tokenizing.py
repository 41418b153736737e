"""Tokenization with a cache of pre-tokens, the text segments that a tokenizer encodes independently of their context.

A small set of distinct pre-tokens makes up most of any corpus, so caching their ids avoids nearly all tokenizer calls.
"""

import json
import os
import re
from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
import xxhash

from funnelhouse.llm.words import (
    to_bytes,
    factorize,
    from_bytes,
    run_offsets,
    positions_in_runs,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# 51 MB when full.
_CACHE_SLOTS = 2**20
_MOST_CACHED_IDS = 10
_ENCODED_AT_ONCE = 1024
# The tokenizer library uses over 100 bytes of memory per input character.
_CHARACTERS_AT_ONCE = 2**16
_GAPS = np.isin(np.arange(256), list(b" \n"))
# Bytes that can't start a whitespace character. In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
_SOLID = (np.arange(256) > 0x20) & ~np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_STOPS = np.isin(np.arange(256), list(b".,;:!?"))
# The byte-level pre-tokenizer regex splits at the end of a word, a run of ASCII letters or digits, or a Chinese or
# Japanese clause.
_RUN_END = re.compile(
    r"\S(?=[ \n])|[A-Za-z](?=[!-@\[-`{-~])|[0-9](?=[!-/:-~])|[ぁ-ゖ一-龥](?=[、。！，？])"
)


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level tokenizer, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds the tokenizers."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class PreTokens(NamedTuple):
    """The pre-tokens of a block of texts, flattened and dictionary-encoded."""

    vocabulary: np.ndarray
    """The distinct pre-tokens, as bytes."""
    codes: np.ndarray
    """For each pre-token, its index in the vocabulary."""
    offsets: np.ndarray
    """The start offset of each text in ``codes``, followed by the end offset of the last text."""


class _PreTokenCache:
    """A fixed-size, direct-mapped cache of token ids for short pre-tokens. A collision evicts the existing entry.

    Half of a pre-token's 128-bit hash selects the slot, and the other half is a fingerprint that verifies a hit.
    """

    def __init__(self):
        self.checks = np.zeros(_CACHE_SLOTS, np.uint64)
        self.lengths = np.zeros(_CACHE_SLOTS, np.uint8)
        self.ids = np.zeros((_CACHE_SLOTS, _MOST_CACHED_IDS), ID_TYPE)

    def get(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of the cache hits, and each pre-token's token count (0 for a miss)."""
        slots = hashes[:, 0] % _CACHE_SLOTS
        lengths = np.where(
            self.checks[slots] == hashes[:, 1], self.lengths[slots], 0
        ).astype(np.int64)
        return self.ids[slots][np.arange(_MOST_CACHED_IDS) < lengths[:, None]], lengths

    def put(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Cache pre-tokens, with ``ids`` and ``lengths`` in the format returned by :meth:`get`."""
        cacheable = np.flatnonzero(lengths <= _MOST_CACHED_IDS)
        slots, first_indices = np.unique(
            hashes[cacheable, 0] % _CACHE_SLOTS, return_index=True
        )
        starts = run_offsets(lengths)[cacheable[first_indices]]
        lengths = lengths[cacheable[first_indices]]
        self.checks[slots], self.lengths[slots] = (
            hashes[cacheable[first_indices], 1],
            lengths,
        )
        positions = positions_in_runs(lengths)
        self.ids[np.repeat(slots, lengths), positions] = ids[
            np.repeat(starts, lengths) + positions
        ]


class CachingTokenizer:
    """A tokenizer loaded from a ``tokenizers`` .json or ``sentencepiece`` .model file, with a bounded pre-token cache.

    Broadcast the instance so that the model is sent to the executors and each Python worker reuses its cache across
    tasks. Token ids match the underlying library's, without added special tokens, truncation or padding. Pre-token
    boundaries are only known for plain byte-level tokenizers; for all others, each text is a single pre-token.
    """

    def __init__(self, path: str | None = None):
        model_path = Path(path or default_tokenizer_path())
        self._model = model_path.read_bytes()
        self._is_sentencepiece = model_path.suffix == ".model"
        config = {} if self._is_sentencepiece else json.loads(self._model)
        self._may_cut = _is_plain_byte_level(config)
        self._specials = [token["content"] for token in config.get("added_tokens", [])]
        # Whitespace before a special token is not split, just like trailing whitespace in a text.
        special_first_bytes = [token.encode()[0] for token in self._specials]
        self._begins_word = _SOLID & ~np.isin(np.arange(256), special_first_bytes)
        word_first_bytes = np.flatnonzero(self._begins_word & self._may_cut)
        self._sure_starts = {
            bytes([sep, byte])
            for sep in np.flatnonzero(_GAPS)
            for byte in word_first_bytes
        }
        self._library = self._token_bytes = self._cache = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_library": None, "_token_bytes": None, "_cache": None}

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Split non-null texts at boundaries that no token can span."""
        data, text_offsets = to_bytes(texts)
        is_split = (
            _byte_level_split_mask(data, self._begins_word)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        # A split before a text's last byte may have been triggered by the first byte of the next text.
        is_split[text_offsets - 1] = False
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        return PreTokens(
            *factorize(from_bytes(data, split_offsets)),
            np.searchsorted(split_offsets, text_offsets),
        )

    def ids_of(self, pre_tokens: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each pre-token's token count, encoding only the cache misses."""
        if self._library is None:
            self._load()
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, pre_tokens)), np.uint64
        ).reshape(-1, 2)
        cached_ids, lengths = self._cache.get(hashes)
        is_cached = lengths > 0
        miss_indices = np.flatnonzero(~is_cached).tolist()
        # Pre-tokens that start at a split boundary regardless of the preceding text can be encoded in one batch.
        batches = [
            [i] for i in miss_indices if pre_tokens[i][:2] not in self._sure_starts
        ]
        batches += batched(
            (i for i in miss_indices if pre_tokens[i][:2] in self._sure_starts),
            _ENCODED_AT_ONCE,
        )
        if not batches:
            return cached_ids, lengths

        encoded = [
            self._encode_joined([pre_tokens[i] for i in batch]) for batch in batches
        ]
        new_indices, new_ids, new_lengths = map(
            np.concatenate, (batches, *zip(*encoded, strict=True))
        )
        self._cache.put(hashes[new_indices], new_ids, new_lengths)
        lengths[new_indices] = new_lengths
        ids = np.empty(lengths.sum(), ID_TYPE)
        ids[np.repeat(is_cached, lengths)] = cached_ids
        ids[
            np.repeat(run_offsets(lengths)[new_indices], new_lengths)
            + positions_in_runs(new_lengths)
        ] = new_ids
        return ids, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, and the offsets of the texts in that array."""
        pre_tokens = self.pre_tokens(texts)
        ids, lengths = self.ids_of(pre_tokens.vocabulary)
        data, offsets = to_bytes(
            from_bytes(ids, run_offsets(lengths) * ID_TYPE.itemsize).take(
                pre_tokens.codes
            )
        )
        return data.view(ID_TYPE), offsets[pre_tokens.offsets] // ID_TYPE.itemsize

    def _encode_joined(self, pre_tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated pre-tokens in one call, which halves the cost, then split the ids by byte offset."""
        ids = self._encode(b"".join(pre_tokens).decode(errors="replace"))
        if len(pre_tokens) == 1:
            return ids, np.array([len(ids)])
        token_offsets = run_offsets(self._token_bytes[ids])
        pre_token_offsets = run_offsets(list(map(len, pre_tokens)))
        if token_offsets[-1] == pre_token_offsets[-1]:
            return ids, np.diff(np.searchsorted(token_offsets, pre_token_offsets))
        ids, lengths = zip(
            *(self._encode_joined([pre_token]) for pre_token in pre_tokens), strict=True
        )
        return np.concatenate(ids), np.concatenate(lengths)

    def _encode(self, text: str) -> np.ndarray:
        if self._is_sentencepiece:
            return np.array(self._library.encode(text), ID_TYPE)
        chunks = (
            _split_at_safe_boundaries(text, self._specials) if self._may_cut else [text]
        )
        encodings = (
            self._library.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks
        )
        return np.concatenate(
            [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        )

    def _load(self) -> None:
        self._cache = _PreTokenCache()
        if self._is_sentencepiece:
            self._library = sentencepiece.SentencePieceProcessor(
                model_proto=self._model
            )
            return
        self._library = tokenizers.Tokenizer.from_buffer(self._model)
        self._library.no_truncation()
        self._library.no_padding()
        # Byte-level tokens are represented with one character per byte.
        vocabulary = self._library.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))


def _byte_level_split_mask(data: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the byte-level pre-tokenizer regex is guaranteed to split.

    It splits before the last whitespace character preceding a word, and between a word and a punctuation mark.
    """
    is_split = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[:-1] <= ord("?"))
    current = data[candidates]
    before = data[candidates - 1]
    after = data[candidates + 1]
    is_split[candidates] = (
        _GAPS[current] & is_word_start[after] | _STOPS[current] & _ALPHANUMERIC[before]
    )
    return is_split


def _split_at_safe_boundaries(
    text: str, special_tokens: Sequence[str]
) -> Iterator[str]:
    """Split a long text into chunks at byte-level pre-token boundaries, never inside a special token."""
    start, search_from = 0, _CHARACTERS_AT_ONCE
    while boundary := _RUN_END.search(text, search_from):
        end = search_from = boundary.end()
        if not any(
            token in text[max(end - len(token) + 1, 0) : end + len(token) - 1]
            for token in special_tokens
        ):
            yield text[start:end]
            start = end
            search_from = end + _CHARACTERS_AT_ONCE
    yield text[start:]


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether text reaches the byte-level pre-tokenizer regex unchanged and no special token spans a split."""
    pre_tokenizer = config.get("pre_tokenizer") or {}

    def is_split_safe(token: dict) -> bool:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        return not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or (_GAPS | _STOPS)[content].any()
        )

    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and all(map(is_split_safe, config.get("added_tokens", [])))
    )
