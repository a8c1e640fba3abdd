"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from seismart.llm.arrays import sizes_to_offsets, split_words, unpack

_WORD_CACHE_SIZE = 600_000
# A plain word is a run of these Latin and Cyrillic letters, with optional trailing punctuation from the set below.
_LETTERS = "".join(
    filter(
        str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x130), *range(0x400, 0x460)])
    )
)
_PUNCTUATION = ",.;:!?#$%&*)"
# Each fast path is enabled only if it produces the same ids as the full tokenizer on these probe texts.
_SPACE_PROBES = (
    "a b",
    " a  b\tc\nd\r\ne\x0bf\x0cg ",
    "It's 1 2 , . ' s é ́ ΟΣ Σ",
    "New York , of the",
    "\n\n",
)
_PLAIN_PROBES = (
    "The",
    "iPhone.",
    _LETTERS + _PUNCTUATION,
    *_LETTERS,
    *(f"Été{mark}" for mark in _PUNCTUATION),
)


class _WordCache(dict):
    """Caches token ids for recently seen words, encoding a word on a cache miss."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self._encode(word)
        return ids

    def ids(self, words: pa.Array) -> pa.Array:
        if len(self) > _WORD_CACHE_SIZE:
            self.clear()
        encoded = words.dictionary_encode()
        return pa.array(
            [*map(self.__getitem__, encoded.dictionary.to_numpy(False))], pa.binary()
        ).take(encoded.indices)


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    Many tokenizers discard whitespace and tokenize each word independently. For these, each distinct word is
    encoded once and cached, which produces the same ids much faster. If the tokenizer also normalizes each
    character independently and splits off punctuation, plain words are passed directly to its model.
    """

    def __init__(self, tokenizer_json: str, eos_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._end_id = eos_id
        self._type = (
            "H" if max(eos_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else "I"
        )
        self._spelling = {
            ord(character): self._prepared(character)
            for character in _LETTERS + _PUNCTUATION
        }
        self._words, self._pieces = _WordCache(self._encode), _WordCache(
            self._encode_piece
        )

        self._by_word = all(
            self._encode(text) == b"".join(map(self._encode, text.split()))
            for text in _SPACE_PROBES
        )
        self._by_piece = self._plain_ids(pa.array(_PLAIN_PROBES)) == self._words.ids(
            pa.array(_PLAIN_PROBES)
        )

    def _prepared(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _encode(self, text: str) -> bytes:
        return array(
            self._type, self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        tokens = self._model.tokenize(piece.translate(self._spelling))
        return array(self._type, [token.id for token in tokens]).tobytes()

    def _plain_ids(self, words: pa.Array) -> pa.Array:
        letters = pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION))
        punctuation = pc.utf8_ltrim(words, _LETTERS)
        return pc.binary_join_element_wise(
            self._pieces.ids(letters), self._pieces.ids(punctuation), b""
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        if not self._by_piece:
            return self._words.ids(words)
        is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
        plain_words = pc.if_else(is_plain, words, None)
        other_words = pc.if_else(is_plain, None, words)
        return pc.coalesce(self._plain_ids(plain_words), self._words.ids(other_words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending the EOS id to each. Return the concatenated ids and per-text counts."""
        if self._by_word:
            words, word_indexes, row_indexes = split_words(texts)
            ids, token_counts = unpack(
                self._word_ids(words).take(word_indexes), self._type
            )
            token_counts = np.bincount(row_indexes, token_counts, len(texts)).astype(
                np.int64
            )
        else:
            ids, token_counts = unpack(
                pa.array([*map(self._encode, texts.to_pylist())], pa.binary()),
                self._type,
            )
        return (
            np.insert(ids, sizes_to_offsets(token_counts)[1:], self._end_id),
            token_counts + 1,
        )

    def close(self) -> None:
        """Clear the token id caches."""
        self._words.clear()
        self._pieces.clear()
