"""Vectorized word hashing for batches of texts.

A word is a lowercased run of letters, marks and digits. In scripts written without spaces between
words (Han and kana), each character is treated as a word.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairline.llm.arrays import (
    all_characters,
    decode_code_points,
    to_byte_buffer,
    split_in_chunks,
    splitmix64,
)

# Base of the polynomial hashes. It is odd, so it is invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
# Flags a character that forms a word on its own; no code point has this bit set.
_SINGLE_CHAR_WORD_FLAG = 1 << 21


@dataclass(frozen=True)
class WordHasher:
    """Tokenizes texts into words and hashes them.

    ``folded`` is a lookup table from code point to lowercase code point, or 0 for separators.
    """

    folded: np.ndarray

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all words in order, and the offsets delimiting each text."""
        return split_in_chunks(self._split, texts)

    def _split(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        code_points, byte_offsets = decode_code_points(data)
        chars = self.folded.take(code_points)
        is_word_char = chars > 0
        is_single_char_word = chars >= _SINGLE_CHAR_WORD_FLAG
        continues_word = np.concatenate([[False], is_word_char & ~is_single_char_word])
        continues_word[np.searchsorted(byte_offsets, offsets)] = False
        word_starts = np.flatnonzero(
            is_word_char & (is_single_char_word | ~continues_word[:-1])
        )
        sums = np.add.reduceat(chars * _powers(_HASH_BASE, len(chars)), word_starts)
        hashes = sums * _powers(pow(_HASH_BASE, -1, 1 << 64), len(chars))[word_starts]
        return splitmix64(hashes), np.searchsorted(byte_offsets[word_starts], offsets)


@cache
def word_hasher() -> WordHasher:
    """Return the cached hasher, which is built once and shipped to executors with the tasks."""
    characters = all_characters()
    is_word_char, is_single_char_word = (
        np.asarray(pc.match_substring_regex(characters, pattern))
        for pattern in (r"[\pL\pM\pN]", r"[\p{Han}\p{Hiragana}\p{Katakana}]")
    )
    lowercase, _ = decode_code_points(to_byte_buffer(pc.utf8_lower(characters))[0])
    return WordHasher(
        (
            (lowercase + is_single_char_word * _SINGLE_CHAR_WORD_FLAG) * is_word_char
        ).astype(np.uint32)
    )


def pattern_hashes(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """For each position, hash the words at the given relative ``offsets``, which must ascend."""
    padded = np.concatenate([word_hashes, np.zeros(offsets[-1], np.uint64)])
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in offsets:
        hashes += padded[offset : offset + len(word_hashes)] * np.uint64(
            pow(_HASH_BASE, offset, 1 << 64)
        )
    return splitmix64(hashes)


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
