"""Counts over all data of hashed items, as one numpy array of fixed size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BITS = 18
_SLICE = 1 << 12
SCHEMA = "slice int, counts binary"


def slices(counts: np.ndarray) -> pa.RecordBatch:
    """What one task has counted, in rows that are summed apart from each other."""
    cut = counts.astype(np.int64).reshape(-1, _SLICE)
    return pa.record_batch([pa.array(range(len(cut)), pa.int32()), pa.array([c.tobytes() for c in cut], pa.binary())], ["slice", "counts"])


def _summed(key, table):
    total = np.sum([np.frombuffer(c.as_py(), np.int64) for c in table["counts"]], axis=0)
    return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})


def total(rows: DataFrame) -> np.ndarray:
    """The sum over all tasks, on the driver."""
    found = np.zeros(((1 << BITS) // _SLICE, _SLICE), np.int64)
    for row in rows.groupBy("slice").applyInArrow(_summed, SCHEMA).collect():
        found[row.slice] = np.frombuffer(row.counts, np.int64)
    return found.reshape(-1)
