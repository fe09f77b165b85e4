"""Token-id files: a corpus encoded with a tokenizer, Huffman-coded and readable in parallel.

A file set is a folder with two Parquet tables.  ``codes`` has the code length of each id, taken
from the counts of all ids.  ``blocks`` has independent blocks of whole documents in ascending
``doc_id``: the ids of their documents, their lengths, the packed bits and a bit offset for every
128th id.  ``part`` and ``block`` give the order; parts cover ascending ranges of ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edgetally.llm.huffman import Decoder, code_lengths, codes, pack
from edgetally.llm.texts import blocks, id_and_text, ids, real_id
from edgetally.llm.word_memo import WordMemo

END_ID = 0
BLOCK_IDS = 1 << 18
BLOCK_SCHEMA = "part int, block int, start long, doc_ids array<long>, n_tokens array<int>, checkpoints array<long>, packed binary"


class WordEncoder(WordMemo):
    """A byte-level tokenizer that is asked once for each word."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids of this tokenizer do not fit 16 bits")
        super().__init__([t.content for t in self.tokenizer.get_added_tokens_decoder().values()])

    def ask(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One for all tasks that a worker process runs."""
    return WordEncoder(tokenizer_json)


def encode(docs: DataFrame, tokenizer_path: str, ends: list[float]) -> DataFrame:
    """``part``, ``doc_id`` and ``ids`` (16-bit integers, with the end id); parts end at ``ends``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_ID], np.uint16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for block in blocks(batches):
            encoded = [np.append(e, end).astype("<u2").tobytes() for e in encoder(block.column("text"))]
            part = np.searchsorted(ends, ids(block)).astype(np.int32)
            yield pa.record_batch([pa.array(part), block.column("doc_id"), pa.array(encoded, pa.binary())], ["part", "doc_id", "ids"])

    return id_and_text(docs).mapInArrow(run, "part int, doc_id long, ids binary")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Encode every text, end it with id 0 and write the files described above.

    Null and empty texts hold the end id alone.  Null ids of documents come last; rows repeating an
    id stand side by side.  An empty table gives files without blocks.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends = docs.select(F.col("doc_id").cast("double").alias("doc_id")).approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    dealt = encode(docs, tokenizer_path, sorted(ends)).repartitionById(parts, F.col("part")).sortWithinPartitions("doc_id", "ids")
    # Both jobs below read the same shuffled ids; only the first one runs the tokenizer.
    rows = dealt.rdd

    def count(part: int, rows) -> Iterator[tuple[np.ndarray, dict[int, int]]]:
        counts = np.zeros(1 << 16, np.int64)
        for row in rows:
            counts += np.bincount(np.frombuffer(row.ids, "<u2"), minlength=1 << 16)
        yield counts, {part: int(counts.sum())}

    merge = lambda a, b: (a[0] + b[0], a[1] | b[1])
    counts, sizes = rows.mapPartitionsWithIndex(count).treeAggregate((np.zeros(1 << 16, np.int64), {}), merge, merge)
    lengths = code_lengths(counts)
    offsets = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[p] for p in sorted(sizes))]).tolist()))
    table = spark.sparkContext.broadcast((lengths, codes(lengths)))

    def pack_blocks(part: int, rows) -> Iterator[tuple]:
        start = offsets[part]
        for number, block in enumerate(_whole_documents(rows)):
            texts = [np.frombuffer(row.ids, "<u2") for row in block]
            packed, checkpoints = pack(np.concatenate(texts), *table.value)
            yield part, number, start, [row.doc_id for row in block], [len(t) for t in texts], checkpoints.tolist(), bytearray(packed)
            start += sum(map(len, texts))

    spark.createDataFrame(rows.mapPartitionsWithIndex(pack_blocks), BLOCK_SCHEMA, verifySchema=False).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codes")


def _whole_documents(rows) -> Iterator[list]:
    """Rows in lists of about ``BLOCK_IDS`` ids."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.ids) // 2
        if size >= BLOCK_IDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian 32-bit)."""
    lengths = spark.sparkContext.broadcast(bytes(spark.read.parquet(f"{path}/codes").first().lengths))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(np.frombuffer(lengths.value, np.uint8))
        for batch in batches:
            for block in batch.to_pylist():
                sizes = np.array(block["n_tokens"], np.int64)
                ends = np.cumsum(sizes)
                found = decoder.unpack(block["packed"], block["checkpoints"], int(ends[-1])).astype("<u4")
                texts = [found[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
                yield pa.record_batch([pa.array(block["doc_ids"], pa.int64()), pa.array(block["start"] + ends - sizes), pa.array(texts, pa.binary())], ["doc_id", "start", "ids"])

    stored = spark.read.parquet(f"{path}/blocks").select("start", "doc_ids", "n_tokens", "checkpoints", "packed")
    return stored.mapInArrow(decode, "doc_id long, start long, ids binary").select(real_id(), "start", "ids")
