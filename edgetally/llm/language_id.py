"""Language identification with a convolutional network over the bytes of a text.

Filters of several widths slide over windows of fixed length; the largest response of each filter
in a window goes to a softmax over the languages.  A document's probabilities are the mean of its
windows', weighted by their bytes.  Training runs in numpy on the driver, on a bounded number of
labelled documents for each language; predictions cover every byte of every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgetally.llm.texts import blocks, id_and_text, real_id, utf8

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
#: Upper-case ASCII letters count as lower-case ones.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


class ByteNet(NamedTuple):
    """``filters[i]`` has shape (width, 256, filters): the response to each byte at each place."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each window, and where it lies."""
        best, where = [], []
        for table in self.filters:
            width = len(table)
            responses = table[0][windows[:, : WINDOW - width + 1]]
            for place in range(1, width):
                responses += table[place][windows[:, place : WINDOW - width + 1 + place]]
            at = responses.argmax(1)
            best.append(np.take_along_axis(responses, at[:, None], 1)[:, 0])
            where.append(at)
        return np.maximum(np.concatenate(best, 1) + self.bias, 0), np.concatenate(where, 1)

    def largest(self, windows: np.ndarray) -> np.ndarray:
        """As ``pooled``, without the places; windows lie side by side, so that steps are long."""
        best, columns = [], np.ascontiguousarray(windows.T).astype(np.intp)
        for table in self.filters:
            last = WINDOW - len(table) + 1
            responses = np.take(table[0], columns[:last], axis=0, mode="clip")
            for place in range(1, len(table)):
                responses += np.take(table[place], columns[place : last + place], axis=0, mode="clip")
            best.append(responses.max(0))
        return np.maximum(np.concatenate(best, 1) + self.bias, 0)

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.dense + self.dense_bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)


def cut(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over all texts (the last of each filled up with spaces), their texts and bytes."""
    sizes = np.diff(starts)
    counts = -(-sizes // WINDOW)
    first = np.concatenate([[0], np.cumsum(counts)])
    windows = np.full((int(first[-1]), WINDOW), 32, np.uint8)
    flat, folded = windows.reshape(-1), _FOLD[data]
    for start, size, at in zip(starts.tolist(), sizes.tolist(), (first[:-1] * WINDOW).tolist()):
        flat[at : at + size] = folded[start : start + size]
    owner = np.repeat(np.arange(len(sizes)), counts)
    weights = np.minimum(sizes[owner] - (np.arange(len(owner)) - first[owner]) * WINDOW, WINDOW)
    return windows, owner, weights


def train(texts: list[str], labels: list[str], windows_per_text: int = 6, epochs: int = 8, seed: int = 1) -> ByteNet:
    """Fit the network by Adam on cross-entropy; windows are spread evenly over each text."""
    languages = sorted(set(labels))
    windows, owner, _ = cut(*utf8(pa.array(texts, pa.string())))
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    count = np.bincount(owner, minlength=len(texts))[owner]
    chosen = rank % -(-count // windows_per_text) == 0
    windows, target = windows[chosen], np.array([languages.index(x) for x in labels])[owner[chosen]]
    rng = np.random.default_rng(seed)
    total = FILTERS * len(WIDTHS)
    net = ByteNet(
        languages,
        [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(total, np.float32),
        rng.normal(0, 0.1, (total, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    weights = [*net.filters, net.bias, net.dense, net.dense_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 64)):
            pooled, where = net.pooled(windows[batch])
            wrong = net.softmax(pooled)
            wrong[np.arange(len(batch)), target[batch]] -= 1
            wrong /= len(batch)
            back = (wrong @ net.dense.T) * (pooled > 0)
            gradients = []
            for i, table in enumerate(net.filters):
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                gradient = np.zeros_like(table)
                for place in range(len(table)):
                    seen = np.take_along_axis(windows[batch], where[:, own] + place, 1)
                    np.add.at(gradient[place], (seen, np.arange(FILTERS)), back[:, own])
                gradients.append(gradient)
            gradients += [back.sum(0), pooled.T @ wrong, wrong.sum(0)]
            step += 1
            for weight, gradient, (mean, square) in zip(weights, gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                weight -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def fit(docs: DataFrame, texts_per_language: int = 400) -> ByteNet | None:
    """Train on ``texts_per_language`` documents of each ``lang`` (those whose hashed ids come first).

    Rows without a language, an id or a letter are not used; None if that leaves no row.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.where("lang is not null and doc_id is not null and text is not null")
    chosen = labelled.select("doc_id", "lang", F.row_number().over(order).alias("rank")).where(F.col("rank") <= texts_per_language)
    ids = [row.doc_id for row in chosen.collect()]
    rows = [r for r in labelled.where(F.col("doc_id").isin(ids)).select("text", "lang").collect() if _LETTER.search(r.text)]
    return train([r.text for r in rows], [r.lang for r in rows]) if rows else None


def _languages(net: ByteNet | None, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    known = np.array([bool(_LETTER.search(t)) for t in texts.to_pylist()], bool)
    languages, scores = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
    if net is not None and known.any():
        windows, owner, weights = cut(*utf8(texts))
        each = np.concatenate([net.softmax(net.largest(part)) for part in np.array_split(windows, len(windows) // 32 + 1)])
        means = np.zeros((len(known), len(net.languages)))
        np.add.at(means, owner, each * weights[:, None])
        means /= np.maximum(means.sum(1, keepdims=True), 1e-9)
        languages[known] = np.array(net.languages, object)[means.argmax(1)][known]
        scores[known] = np.minimum(means.max(1), 1)[known]
    return languages, scores


def predict(docs: DataFrame, net: ByteNet | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) from whole texts alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a
    network.  Repeated rows get equal results; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 1 << 20):
            languages, scores = _languages(shared.value, block.column("text"))
            yield pa.record_batch([block.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, lang_pred string, score double").select(real_id(), "lang_pred", "score")


def keep_identified(docs: DataFrame, net: ByteNet | None, min_score: float = 0.3) -> DataFrame:
    """Documents whose language is recognised, with all their columns.

    Without a network, as no document has a label to learn from, none can be rejected and all stay.
    """
    if net is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 1 << 20):
            languages, scores = _languages(shared.value, block.column("text").fill_null(""))
            yield block.filter(pa.array((languages != UNKNOWN) & (scores >= min_score)))

    return docs.mapInArrow(run, docs.schema)
