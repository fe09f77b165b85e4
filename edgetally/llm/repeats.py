"""Removal of long repeated passages with a logarithmic family of suffix arrays.

A byte goes if a 50-byte string over it also starts in a document with a smaller id.  So suffixes
need ordering by their first 50 bytes only, and arrays order them by a fingerprint of these.

Texts are cut where the smallest hash among the 8-byte strings of a 50-byte window changes.  Equal
windows have equal smallest hashes, so pieces can be dealt out by them and matches never get lost.
Of equal pieces in one block of documents, only those of the first document are sent; a passage that
stands in a third of all documents is sent once for each block.  In each part, batches of pieces get
suffix arrays, and an array merges with the last level as long as that is not much larger.  The
arrays are then scanned against all levels for the first document that has each string.  Parts grow in
number, not in size, with the texts; a task works through its parts one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.llm.shingles import mix, span_hashes
from edgetally.llm.texts import blocks, id_and_text, real_id, utf8

LENGTH = 50
ANCHOR = 8
BATCH = 1 << 20
#: Bytes of text for each part, and bytes in which equal pieces are sought before they are sent.
PART, SENDER = 4 << 20, 16 << 20
#: Texts of one id are told apart by so many values of their hash.
TAGS = 1 << 16


class Levels:
    """Suffix arrays of geometric sizes; each has distinct strings and the first document of each."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, strings: np.ndarray, docs: np.ndarray) -> None:
        """``strings`` are in order; equal ones may repeat."""
        level = _first_docs(strings, docs)
        while self.levels and len(self.levels[-1][0]) < 2 * len(level[0]):
            last = self.levels.pop()
            strings, docs = np.concatenate([last[0], level[0]]), np.concatenate([last[1], level[1]])
            order = np.argsort(strings, kind="stable")
            level = _first_docs(strings[order], docs[order])
        self.levels.append(level)

    def first_docs(self, strings: np.ndarray) -> np.ndarray:
        """Smallest id of a document with each string, by a scan of every level."""
        best = np.full(len(strings), np.iinfo(np.int64).max)
        for known, docs in self.levels:
            at = np.minimum(np.searchsorted(known, strings), len(known) - 1)
            best = np.where(known[at] == strings, np.minimum(best, docs[at]), best)
        return best


def _first_docs(strings: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(np.append(True, strings[1:] != strings[:-1]))
    return strings[first], np.minimum.reduceat(docs, first)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def pieces(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and smallest hash of every piece of every text."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(data) - ANCHOR + 1)
    least = span_hashes(data, at, at + ANCHOR)
    span, width = 1, LENGTH - ANCHOR + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    # Windows that reach into the next text belong to none.
    inside = np.zeros(len(data) + 1, np.int32)
    sizes = np.diff(starts)
    long = sizes >= LENGTH
    np.add.at(inside, starts[:-1][long], 1)
    np.add.at(inside, starts[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(inside[: len(least)]) > 0
    begins = inside.copy()
    begins[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    begins[starts[:-1][long]] = True
    first = np.flatnonzero(begins)
    counted = np.cumsum(inside)
    return first, np.diff(np.append(counted[first] - 1, counted[-1])), least[first]


#: Of a piece: document and tag of its text (as steps from the piece before), offset, windows.
_NUMBERS = (np.int64, np.int32, np.int32, np.uint32)


def _pack_numbers(columns: list[np.ndarray]) -> bytes:
    steps = [np.diff(c, prepend=0) if i < 2 else c for i, c in enumerate(columns)]
    return b"".join(c.astype(kind).tobytes() for c, kind in zip(steps, _NUMBERS))


def _unpack_numbers(packed: memoryview, size: int) -> tuple[np.ndarray, memoryview]:
    columns = []
    for kind in _NUMBERS:
        width = size * np.dtype(kind).itemsize
        columns.append(np.frombuffer(packed[:width], kind).astype(np.int64))
        packed = packed[width:]
    return np.stack([np.cumsum(columns[0]), np.cumsum(columns[1]), *columns[2:]]), packed


def _deal(parts: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, SENDER):
            data, starts = utf8(block.column("text"))
            at, cut = 0, []
            for part in blocks(iter([block]), 2 << 20):
                first, windows, least = pieces(*utf8(part.column("text")))
                cut.append((first + starts[at], windows, least))
                at += part.num_rows
            first, windows, least = map(np.concatenate, zip(*cut))
            if not len(first):
                continue
            text = np.searchsorted(starts, first, "right") - 1
            docs, tags = (block.column(c).to_numpy()[text] for c in ("doc_id", "tag"))
            numbers = [docs, tags, first - starts[text], windows]
            content = span_hashes(data, first, first + windows + LENGTH - 1)
            order = np.lexsort((docs, content))
            new = np.append(True, content[order][1:] != content[order][:-1])
            leader = np.empty(len(order), np.int64)
            leader[order] = docs[order][new][np.cumsum(new) - 1]
            repeated = leader < docs
            part = (mix(least + np.uint64(1)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            for number in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[number] : cuts[number + 1]]
                sent, gone = own[~repeated[own]], own[repeated[own]]
                raw = [np.array([len(sent), len(gone)], np.int64).tobytes(), *(_pack_numbers([c[chosen] for c in numbers]) for chosen in (sent, gone)), data[_ranges(first[sent], windows[sent] + LENGTH - 1)].tobytes()]
                yield pa.record_batch([pa.array([number], pa.int32()), pa.array([zstandard.compress(b"".join(raw), 6)], pa.binary())], ["part", "packed"])

    return deal


class _Batch:
    """Pieces of several blocks and the suffix array over them."""

    def __init__(self, packed: list[bytes]):
        sent, gone, texts = [], [], []
        for raw in map(memoryview, map(zstandard.decompress, packed)):
            sizes, raw = np.frombuffer(raw[:16], np.int64), raw[16:]
            for size, found in zip(sizes.tolist(), (sent, gone)):
                numbers, raw = _unpack_numbers(raw, size)
                found.append(numbers)
            texts.append(np.frombuffer(raw, np.uint8))
        self.docs, self.tags, offset, windows = np.concatenate(sent, 1)
        self.gone = np.concatenate(gone, 1)
        sizes = windows + LENGTH - 1
        at = _ranges(np.cumsum(sizes) - sizes, windows)
        strings = span_hashes(np.concatenate(texts), at, at + LENGTH) if len(at) else np.zeros(0, np.uint64)
        self.order = np.argsort(strings).astype(np.int32)
        self.strings = strings[self.order]
        self.piece = np.repeat(np.arange(len(windows), dtype=np.int32), windows)
        self.offset = _ranges(offset, windows).astype(np.int32)

    def removed(self, levels: Levels) -> list[np.ndarray]:
        """Document, tag, start and end of what earlier documents have."""
        found = np.zeros(len(self.order), bool)
        found[self.order] = levels.first_docs(self.strings) < self.docs[self.piece[self.order]]
        at = np.flatnonzero(found)
        piece, offset = self.piece[at], self.offset[at]
        new = np.append(True, (piece[1:] != piece[:-1]) | (offset[1:] != offset[:-1] + 1))[: len(at)]
        last = np.append(new[1:], True)[: len(at)]
        docs, tags, starts, windows = self.gone
        found = [self.docs[piece[new]], self.tags[piece[new]], offset[new], offset[last] + LENGTH]
        return [np.concatenate(pair) for pair in zip(found, [docs, tags, starts, starts + windows + LENGTH - 1])]


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that earlier documents have; rows of one part follow each other."""
    rows = (row for batch in batches for row in zip(batch.column("part").to_pylist(), batch.column("packed")))
    for _, part in groupby(rows, itemgetter(0)):
        levels, held = Levels(), []
        for packed in _batched(value.as_py() for _, value in part):
            batch = _Batch(packed)
            if len(batch.order):
                levels.add(batch.strings, batch.docs[batch.piece[batch.order]])
            held.append(batch)
        for batch in held:
            docs, tags, starts, ends = batch.removed(levels)
            yield pa.record_batch([pa.array(docs, pa.int64()), *(pa.array(c.astype(np.int32)) for c in (tags, starts, ends))], ["doc_id", "tag", "start", "end"])


def _batched(values: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Lists of values with about ``BATCH`` bytes."""
    held, size = [], 0
    for value in values:
        held.append(value)
        size += len(value)
        if size >= BATCH:
            yield held
            held, size = [], 0
    if held:
        yield held


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, texts = batch.column("spans"), batch.column("text")
        found = []
        for text, own in zip(texts, spans):
            text, kept, at, merged = text.as_py().encode(), [], 0, []
            values = own.values
            if values is not None and len(values):
                starts, ends = (values.field(i).to_numpy() for i in (0, 1))
                order = np.argsort(starts)
                starts, ends = starts[order], np.maximum.accumulate(ends[order])
                new = np.append(True, starts[1:] > ends[:-1])
                merged = [{"start": a, "end": b} for a, b in zip(starts[new].tolist(), ends[np.append(new[1:], True)].tolist())]
            for span in merged:
                kept.append(text[at : span["start"]])
                at = span["end"]
            kept.append(text[at:])
            found.append((len(text), merged, hashlib.sha256(b"".join(kept)).digest()))
        sizes, merged, digests = zip(*found) if found else ((), (), ())
        yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(merged, SPANS), pa.array(digests, pa.binary())], ["doc_id", "n_bytes", "removed", "kept_digest"])


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (spans of UTF-8 bytes) and ``kept_digest`` (SHA-256).

    Null texts are empty.  Texts under 50 bytes lose nothing.  Rows with one id do not count as
    repeats of each other; rows without an id come after all others.  An empty table gives no rows.
    """
    texts = id_and_text(docs).withColumn("tag", F.pmod(F.xxhash64("text"), F.lit(TAGS)).cast("int"))
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART
    dealt = texts.mapInArrow(_deal(parts), "part int, packed binary").repartition("part").sortWithinPartitions("part")
    spans = dealt.mapInArrow(_match, "doc_id long, tag int, start int, end int")
    spans = spans.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    kept = texts.join(spans, ["doc_id", "tag"], "left").select("doc_id", "text", "spans")
    return kept.mapInArrow(_keep, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept_digest binary").select(real_id(), "n_bytes", "removed", "kept_digest")
