"""Helpers for operators that read document texts in Arrow batches.

Documents have ``doc_id`` and ``text``; operators select these two and ignore every other
column.  A null text counts as empty.  A null ``doc_id`` is carried as ``NO_ID``, which sorts
after all others, and becomes null again in results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NO_ID = 2**63 - 1
BLOCK_BYTES = 4 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` (``NO_ID`` if null) and ``text`` (empty if null)."""
    return docs.select(
        F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(docs["text"], F.lit("")).alias("text"),
    )


def real_id(column: str = "doc_id") -> Column:
    return F.nullif(F.col(column), F.lit(NO_ID)).alias(column)


def blocks(batches: Iterator[pa.RecordBatch], max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one block holds about ``max_bytes`` of text, or one longer document."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column("text"))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array in one view, and where each text starts in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("doc_id").to_numpy(zero_copy_only=False)
