"""Words of letters, digits and non-ASCII characters as 64-bit hashes, for whole batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tessera.llm.text import LOWER, SpanHasher, utf8, word_spans

PUNCTUATION = np.ones(256, dtype=bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word (A-Z lower-cased), and the ``n + 1`` positions of the texts in that list of words."""
    first, last, words = word_spans(data, offsets, PUNCTUATION)
    return SpanHasher(LOWER[data]).spans(first, last), words


def words_of(texts: list[str | None]) -> list[np.ndarray]:
    """The hashed words of each text, in order."""
    hashes, words = hashed_words(*utf8(pa.array(texts, pa.string())))
    return np.split(hashes, words[1:-1]) if texts else []


def places_in(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of every hash in the sorted ``vocabulary``, or -1."""
    if not len(vocabulary):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


def text_of_word(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which text holds the word at each position of the word list."""
    return np.searchsorted(words, at, side="right") - 1
