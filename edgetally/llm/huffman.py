"""Canonical length-limited Huffman codes for token ids, packed and unpacked with numpy."""

from __future__ import annotations

import numpy as np

MAX_BITS = 16
#: A bit offset is kept for every so many ids, so that decoding runs over all of them at once.
STRIDE = 128


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code length of each symbol, ``max_bits`` at most, by package-merge; 0 if unused."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols do not fit codes of {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    packages = np.zeros(0)
    leaf_flags = []
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        by_weight = np.argsort(merged, kind="stable")
        leaf_flags.append(by_weight < len(weights))
        merged = merged[by_weight]
        even = len(merged) // 2 * 2
        packages = merged[0:even:2] + merged[1:even:2]
    take = 2 * len(used) - 2
    for flags in reversed(leaf_flags):
        leaves = int(flags[:take].sum())
        lengths[order[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


def codes(lengths: np.ndarray) -> np.ndarray:
    """Canonical codes: by length, then by symbol."""
    result = np.zeros(len(lengths), np.uint64)
    code = last = 0
    for symbol in np.lexsort((np.arange(len(lengths)), lengths)):
        if size := int(lengths[symbol]):
            code <<= size - last
            result[symbol], last = code, size
            code += 1
    return result


def pack(ids: np.ndarray, lengths: np.ndarray, coded: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of the ids, and the bit offset of every ``STRIDE``-th id."""
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    total = int(ends[-1]) if len(ids) else 0
    words = np.zeros(total // 32 + 2, np.uint64)
    if len(ids):
        shifted = coded[ids] << (64 - sizes - (starts & 31)).astype(np.uint64)
        word = starts >> 5
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] += np.add.reduceat(shifted >> np.uint64(32), first)
        words[word[first] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
    return words.astype(">u4").tobytes()[: (total + 7) // 8], starts[::STRIDE]


class Decoder:
    """Looks up the next ``MAX_BITS`` bits to get an id and the length of its code."""

    def __init__(self, lengths: np.ndarray):
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        spans = 1 << (MAX_BITS - lengths[used].astype(np.int64))
        self.ids = np.zeros(1 << MAX_BITS, np.uint32)
        self.sizes = np.zeros(1 << MAX_BITS, np.int64)
        self.ids[: spans.sum()] = np.repeat(used, spans)
        self.sizes[: spans.sum()] = np.repeat(lengths[used], spans)

    def unpack(self, packed: bytes, checkpoints: np.ndarray, n_ids: int) -> np.ndarray:
        raw = np.frombuffer(packed + bytes(4 + STRIDE * MAX_BITS // 8), np.uint8).astype(np.uint32)
        windows = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
        at = np.array(checkpoints, np.int64)
        out = np.empty((STRIDE, len(at)), np.uint32)
        for row in out:
            bits = windows[at >> 3] >> (8 - (at & 7)).astype(np.uint32) & 0xFFFF
            row[:] = self.ids[bits]
            at += self.sizes[bits]
        return out.T.reshape(-1)[:n_ids]
