"""Encoding of texts word by word, with a memory of words for each worker process."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from edgetally.llm.shingles import span_hashes
from edgetally.llm.texts import utf8

MEMO_WORDS = 3_000_000
_VISIBLE, _ALNUM, _MARK = 1, 2, 4


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[33:127] = _VISIBLE
    for b in range(33, 127):
        kinds[b] |= _ALNUM if chr(b).isalnum() else 0 if chr(b) == "'" else _MARK
    return kinds


_KINDS = _byte_kinds()


def cut_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where a tokenizer that keeps words and punctuation apart surely starts anew.

    That is at every text; before a single space or line end between visible characters, and after
    such a line end; and where letters or digits meet punctuation other than an apostrophe.  Visible
    are ASCII characters and the letters from U+00C0 to U+00FF; others are not cut.
    """
    kind = _KINDS[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    kind[accented] = kind[accented + 1] = _VISIBLE | _ALNUM
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (kind[:-1] & _ALNUM > 0) & (kind[1:] & _MARK > 0) | (kind[:-1] & _MARK > 0) & (kind[1:] & _ALNUM > 0)
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    between = np.flatnonzero((kind[:-2] & _VISIBLE > 0) & (kind[2:] & _VISIBLE > 0) & ((data[1:-1] == 32) | (data[1:-1] == 10))) + 1
    between = between[~edge[between] & ~edge[between + 1]]
    cut[between] = True
    cut[between[data[between] == 10] + 1] = True
    return np.flatnonzero((cut | edge)[:-1])


class WordMemo:
    """Encodes texts by asking once for each word; subclasses define ``ask``."""

    def __init__(self, special: list[str]):
        """Texts with a ``special`` token are asked for whole."""
        self.special = special
        self.forget()

    def forget(self) -> None:
        """Words are known by their hash; the ids of word ``i`` lie at ``begin[i]`` in ``pool``."""
        self.hashes, self.order = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begin, self.size, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint16)

    def ask(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text."""
        raise NotImplementedError

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text."""
        data, starts = utf8(texts)
        if len(data) < 3:
            return [np.array(found, np.uint16) for found in self.ask(texts.to_pylist())]
        first = cut_words(data, starts)
        end = np.append(first[1:], len(data))
        found, example, word = np.unique(span_hashes(data, first, end), return_index=True, return_inverse=True)
        known = self._learn(found, lambda new: [data[a:b].tobytes().decode() for a, b in zip(first[example[new]], end[example[new]])])
        size, begin = self.size[known][word], self.begin[known][word]
        ends = np.cumsum(size)
        ids = self.pool[np.repeat(begin - ends + size, size) + np.arange(ends[-1])]
        cuts = np.append(0, ends)[np.searchsorted(first, starts)]
        each = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        whole = data.tobytes()
        for token in self.special:
            if token.encode() in whole:
                each = [np.array(self.ask([t])[0], np.uint16) if token in t else e for t, e in zip(texts.to_pylist(), each)]
        return each

    def _learn(self, found: np.ndarray, spell) -> np.ndarray:
        """Numbers of these words; new ones are spelled out and encoded."""
        if len(self.hashes) > MEMO_WORDS:
            self.forget()
        at = np.searchsorted(self.hashes, found)
        new = np.flatnonzero(np.append(self.hashes, 0)[at] != found) if len(self.hashes) else np.arange(len(found))
        if len(new):
            ids = self.ask(spell(new))
            size = np.fromiter(map(len, ids), np.int64, len(ids))
            self.order = np.insert(self.order, at[new], len(self.size) + np.arange(len(new)))
            self.hashes = np.insert(self.hashes, at[new], found[new])
            self.begin = np.append(self.begin, len(self.pool) + np.cumsum(size) - size)
            self.size = np.append(self.size, size)
            self.pool = np.append(self.pool, np.fromiter((i for each in ids for i in each), np.uint16, int(size.sum())))
            at = np.searchsorted(self.hashes, found)
        return self.order[at]
