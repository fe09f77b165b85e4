"""Exact deduplication by Grace hashing.

Texts are equal when they are the same after all ASCII white space is deleted.  Each input task
first folds the copies within a block of a few megabytes into one record, so a text that fills a third
of the corpus is sent once for each block, not once per copy.  Records are then dealt out by hash.  A task that receives
more distinct text than its table may hold keeps what fits and partitions the rest to spill files
by the next bits of the hash, and so on until every part fits.  Tables compare complete texts.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.llm.texts import NO_ID, blocks, id_and_text, real_id

WHITE_SPACE = b" \t\n\x0b\x0c\r"
TABLE_BYTES = 96 << 20
FAN_OUT_BITS = 4


class Record(NamedTuple):
    """Copies of one text: the best has the most code points, then the smallest id."""

    digest: bytes
    text: bytes
    copies: int
    n_chars: int
    doc_id: int


class TextTable:
    """Open-addressing table of distinct texts that stops taking new ones when it is full."""

    def __init__(self, max_bytes: int):
        self.max_bytes, self.held = max_bytes, 0
        self.records: list[Record] = []
        self.slots = [-1] * 1024

    def _slot(self, record: Record) -> int:
        mask = len(self.slots) - 1
        at = int.from_bytes(record.digest[-8:], "little") & mask
        while (held := self.slots[at]) >= 0:
            if self.records[held].digest == record.digest:
                if self.records[held].text != record.text:
                    raise ValueError("two different texts share a SHA-256 digest")
                break
            at = (at + 1) & mask
        return at

    def add(self, record: Record) -> bool:
        """Fold the record into its equal, or take it in; False if there is no room."""
        at = self._slot(record)
        if (held := self.slots[at]) >= 0:
            old = self.records[held]
            better = (-record.n_chars, record.doc_id) < (-old.n_chars, old.doc_id)
            best = record if better else old
            self.records[held] = best._replace(copies=old.copies + record.copies, text=old.text)
            return True
        if self.records and self.held + len(record.text) > self.max_bytes:
            return False
        self.slots[at] = len(self.records)
        self.records.append(record)
        self.held += len(record.text) + 200
        if 2 * len(self.records) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for i, kept in enumerate(self.records):
                self.slots[self._slot(kept)] = i
        return True


def settle(records: Iterable[Record], max_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Record]:
    """One record for each distinct text, whatever the number of records."""
    table = TextTable(max_bytes)
    with tempfile.TemporaryDirectory(prefix="grace-") as folder:
        spills: dict[int, object] = {}
        for record in records:
            if not table.add(record):
                part = int.from_bytes(record.digest[:8], "big") >> (60 - FAN_OUT_BITS * level) & (2**FAN_OUT_BITS - 1)
                if part not in spills:
                    spills[part] = open(f"{folder}/{part}", "w+b")
                pickle.dump(tuple(record), spills[part])
        # No copy of a text in the table was spilled, so these are final.
        yield from table.records
        del table
        for spill in spills.values():
            spill.seek(0)
            yield from settle(_read(spill), max_bytes, (level + 1) % (64 // FAN_OUT_BITS))
            spill.close()


def _read(spill) -> Iterator[Record]:
    while True:
        try:
            yield Record(*pickle.load(spill))
        except EOFError:
            return


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(t.encode().translate(None, WHITE_SPACE)).digest() for t in batch.column("text").to_pylist()]
        yield pa.record_batch([batch.column("doc_id"), pa.array(digests, pa.binary())], ["doc_id", "digest"])


def _frame(records: list[Record], with_text: bool) -> pa.RecordBatch:
    digests, texts, copies, n_chars, ids = zip(*records)
    columns = {"digest": pa.array(digests, pa.binary()), "text": pa.array(texts, pa.binary()), "copies": pa.array(copies, pa.int64()), "n_chars": pa.array(n_chars, pa.int64()), "keep_id": pa.array(ids, pa.int64())}
    if not with_text:
        del columns["text"], columns["n_chars"]
    return pa.record_batch(columns)


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        table = TextTable(2**62)
        for doc_id, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
            plain = text.encode().translate(None, WHITE_SPACE)
            table.add(Record(hashlib.sha256(plain).digest(), plain, 1, len(text), doc_id))
        yield _frame(table.records, with_text=True)


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (Record(*row) for block in blocks(batches) for row in zip(*(c.to_pylist() for c in block.columns)))
    ready: list[Record] = []
    for record in settle(rows):
        ready.append(record._replace(text=b""))
        if len(ready) == 10_000:
            yield _frame(ready, with_text=False)
            ready = []
    if ready:
        yield _frame(ready, with_text=False)


def exact_groups(docs: DataFrame) -> DataFrame:
    """Every document with the group of equal texts it belongs to and whether it stays.

    Columns: ``doc_id``, ``keep_id`` (the row that stays: most code points, then smallest id),
    ``group_size``, ``kept``, ``text_sha256`` (of the text without white space).  Null texts are
    empty texts and form a group with them.  Rows that repeat an id and a text all stay if their id
    does; an empty table gives no rows; other columns are ignored.
    """
    texts = id_and_text(docs)
    members = texts.mapInArrow(_digests, "doc_id long, digest binary")
    records = texts.mapInArrow(_folded, "digest binary, text binary, copies long, n_chars long, keep_id long")
    groups = records.repartition("digest").mapInArrow(_settled, "digest binary, copies long, keep_id long")
    return members.join(groups, "digest").select(
        real_id("doc_id"),
        real_id("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of every group of equal texts, with all its own columns.

    The one that stays is ``keep_id`` of :func:`exact_groups`; of rows that repeat its id, any.
    """
    kept = exact_groups(docs).where("doc_id <=> keep_id").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.col("text_sha256").alias("_digest"))
    plain = F.translate(F.coalesce(docs["text"], F.lit("")), WHITE_SPACE.decode(), "")
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("_id"), F.sha2(plain, 256).alias("_digest"))
    return keyed.join(kept, ["_id", "_digest"], "left_semi").dropDuplicates(["_id", "_digest"]).select("row.*")
