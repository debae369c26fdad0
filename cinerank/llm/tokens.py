"""Token ids of whole texts inside Spark tasks, with a bounded memory of words already seen.

The tokenizer drops white space and never merges across it, so a text's ids are those of its
words in a row. Words are looked up in a dictionary and only new ones are tokenized, all new
words of a text at once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# About 250 bytes a word, so at most some 250 MB for each Python worker.
_REMEMBERED = 1_000_000


class WordTokenizer:
    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content.lower().encode() for token in added]

    def _learn(self, words: list[bytes]) -> None:
        """Remember words. One with a closing stop or comma is its stem's ids and the mark's."""
        marked = [w for w in words if w[-1:] in (b".", b",") and w[-2:-1].isalnum()]
        parts = {w[:-1] for w in marked} | {w[-1:] for w in marked} | (set(words) - set(marked))
        self._tokenize([w for w in parts if w not in self._known])
        for word in marked:
            self._known[word] = self._known[word[:-1]] + self._known[word[-1:]]

    def _tokenize(self, words: list[bytes]) -> None:
        if not words:
            return
        texts = [w.decode("utf-8", "replace") for w in words]
        encoded = self._tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ids = np.array(encoded.ids, dtype="<u4")
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        ends = np.cumsum(lengths + 1)
        starts = np.fromiter((start for start, _ in encoded.offsets), dtype=np.int64, count=len(ids))
        cuts = [0, *np.searchsorted(starts, ends).tolist()]
        for word, low, high in zip(words, cuts, cuts[1:]):
            self._known[word] = ids[low:high].tobytes()

    def ids(self, text: bytes) -> np.ndarray:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        # The tokenizer ignores case, except in special tokens.
        lowered = text.lower()
        words = (text if any(token in lowered for token in self._special) else lowered).split()
        new = [w for w in set(words) if w not in self._known]
        if new:
            self._learn(new)
        return np.frombuffer(b"".join(map(self._known.__getitem__, words)), dtype="<u4")


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, kept between its tasks."""
    return WordTokenizer(path)
