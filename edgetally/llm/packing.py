"""Packing of tokenized documents into sequences of one length, with little padding.

A document longer than a sequence is first cut into full windows.  Spark deals out the pieces evenly
and sorts each part by length; a task then streams through its part, longest pieces first, and puts
each piece into the open window that it fills best.  A task remembers how much room its open windows
have, never what is in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.llm.texts import blocks, id_and_text, real_id
from edgetally.llm.token_files import _encoder

WINDOW = 2048
END_ID = 1
PIECE_SCHEMA = "doc_id long, start long, doc_tokens long, length int, ids binary"


class OpenWindows:
    """Windows with room left, found by the least room that suffices.

    The leaves of a segment tree stand for the amounts of room from 0 to ``window``; each node counts
    the open windows below it.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Room and number of the tightest window with room for ``needed``, which is then no longer open."""
        node = self.leaves + needed
        while not self.open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()


def best_fit(lengths: list[int], window: int, open_windows: OpenWindows, used: int) -> tuple[list[int], list[int], int]:
    """Window and offset of each piece, and how many windows are in use then; lengths must fall."""
    numbers, offsets = [], []
    for length in lengths:
        found = open_windows.take(length)
        room, number = found or (window, used)
        used += found is None
        numbers.append(number)
        offsets.append(window - room)
        if room > length:
            open_windows.add(room - length, number)
    return numbers, offsets, used


def cut_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Token ids (16 bits each) of every text with its end id, cut into full windows and a rest."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], np.uint16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for block in blocks(batches):
            rows = []
            for doc_id, found in zip(block.column("doc_id").to_pylist(), encoder(block.column("text"))):
                ids = np.append(found, end).astype("<u2")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((doc_id, start, len(ids), len(piece), piece.tobytes()))
            yield pa.record_batch(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                ["doc_id", "start", "doc_tokens", "length", "ids"],
            )

    return id_and_text(docs).mapInArrow(run, PIECE_SCHEMA)


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Every piece of every document with its place: ``doc_id``, ``start`` (ids of its document before
    it), ``doc_tokens``, ``length``, ``ids`` (little-endian 32-bit), ``sequence_id`` and ``offset``.

    Null and empty texts hold the end id alone.  Rows with a null or repeated ``doc_id`` are packed
    one by one like all others.  An empty table gives no rows; other columns are ignored.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, open_windows, used = TaskContext.get().partitionId() << 40, OpenWindows(window), 0
        for batch in batches:
            numbers, offsets, used = best_fit(batch.column("length").to_pylist(), window, open_windows, used)
            wide = [np.frombuffer(ids.as_buffer(), "<u2").astype("<u4").tobytes() for ids in batch.column("ids")]
            placed = [pa.array(np.array(numbers, np.int64) + first), pa.array(offsets, pa.int64()), pa.array(wide, pa.binary())]
            yield pa.record_batch([*batch.columns[:4], *placed], [*batch.schema.names[:4], "sequence_id", "offset", "ids"])

    # Every column takes part in the order, so that a task that runs again places pieces as before.
    dealt = cut_documents(docs, tokenizer_path, window, end_id).repartition(F.xxhash64("doc_id", "start", "ids"))
    ordered = dealt.sortWithinPartitions(F.desc("length"), "doc_id", "start", "ids")
    placed = ordered.mapInArrow(place, "doc_id long, start long, doc_tokens long, length int, sequence_id long, offset long, ids binary")
    return placed.select(real_id(), "start", F.col("length").cast("long").alias("length"), "doc_tokens", "sequence_id", "offset", "ids")


def sequences(pieces: DataFrame, window: int = WINDOW, pad_id: int = 0) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit).

    A sequence is padded to ``window`` with ``pad_id``, unless its length is a power of two, which
    models take as it is.
    """
    joined = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part.ids))
    padded = F.rpad(ids, F.lit(4 * window), F.lit(pad_id.to_bytes(4, "little")))
    return joined.select("sequence_id", "n_tokens", F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"))
