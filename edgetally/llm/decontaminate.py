"""Benchmark decontamination by latent semantic retrieval.

Benchmark items are TF-IDF vectors over hashed words, weighted by counts of the whole corpus.  A
randomised SVD, computed in Spark over the items, gives a latent space.  Every document is cut into
overlapping passages, and long items into parts; their cosine in that space selects candidates, and
so does a weight in common that a copy of the part cannot fall short of.  A candidate is a
leak if the longest common subsequence of words covers most of the item, or, as in a paraphrase, a
good part of it and the answer stands near; without a known answer the cosine decides instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.llm import hash_counts
from edgetally.llm.shingles import words
from edgetally.llm.texts import blocks, id_and_text, real_id, utf8

#: Passages are two steps long, so each run of ``STEP`` words lies within one.
STEP = 24
#: Longest part of an item.  A copy of it touches four steps at most, so one of two passages has half of it.
PART = 3 * STEP
#: Parts that share one latent space; more parts take more spaces.
SPACE_PARTS = 256
#: Most words of an item this short are together in other texts by chance.
CHANCE = 8
MAX_ITEMS = 100_000
#: The words of shorter answers must stand side by side; those of longer ones only in order.
MIN_ANSWER = 3
#: Words of windows that are looked up in one go.
_WINDOW_WORDS = 1 << 17
_SHIFT = np.uint64(64 - hash_counts.BITS)


def _lower(docs: DataFrame) -> DataFrame:
    return id_and_text(docs).select("doc_id", F.lower("text").alias("text"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << hash_counts.BITS, np.int64)
    for block in blocks(batches):
        hashes, _ = words(*utf8(block.column("text")), punctuation=False)
        counts += np.bincount((hashes >> _SHIFT).astype(np.int64), minlength=len(counts))
    yield hash_counts.slices(counts)


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse frequency of each hashed word over all texts."""
    counts = hash_counts.total(_lower(docs).mapInArrow(_count, hash_counts.SCHEMA))
    return np.log1p(counts.sum() / (counts + 1.0)).astype(np.float32)


def randomised_svd(vectors: DataFrame, n_columns: int, rank: int, rounds: int = 2, seed: int = 1) -> np.ndarray:
    """Leading right singular vectors of a matrix whose rows are (``places``, ``values``).

    Each round multiplies a random block by the matrix and back, in Spark, and makes it orthonormal.
    """
    spark = vectors.sparkSession
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(n_columns, min(rank, n_columns))))[0]
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            product = np.zeros_like(shared.value)
            for batch in batches:
                for places, values in zip(batch.column("places").to_pylist(), batch.column("values").to_pylist()):
                    product[places] += np.outer(values, values @ shared.value[places])
            yield pa.record_batch([pa.array([product.tobytes()], pa.binary())], ["product"])

        parts = vectors.mapInArrow(multiply, "product binary").toLocalIterator()
        basis = np.linalg.qr(sum(np.frombuffer(p.product).reshape(basis.shape) for p in parts))[0]
    return basis


def common_subsequence(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence, all columns of the table at once as bits."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for word in passage.tolist():
        if match := masks.get(word, 0) & row:
            row = (row + match | row - match) & full
    return len(item) - row.bit_count()


def has_run(words: np.ndarray, passage: np.ndarray) -> bool:
    """Whether the words stand side by side in the passage."""
    if len(words) > len(passage):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(passage, len(words)) == words).all(axis=1).any())


def has_answer(answer: np.ndarray, passage: np.ndarray) -> bool:
    return has_run(answer, passage) if len(answer) < MIN_ANSWER else common_subsequence(answer, passage) == len(answer)


class _Item(NamedTuple):
    item_id: int
    words: np.ndarray
    distinct: frozenset[int]
    answer: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return np.array_split(self.words, -(-len(self.words) // PART))

    def may_share(self, passage: np.ndarray, share: float) -> bool:
        """Whether the passage has enough of the item's words, in whatever order."""
        missing = len(self.distinct) - len(self.distinct.intersection(passage.tolist()))
        return len(self.words) - missing >= share * len(self.words)

    def share(self, passage: np.ndarray) -> float:
        """How much of the item the passage has in order."""
        return common_subsequence(self.words, passage) / len(self.words)

    def close_share(self, passage: np.ndarray) -> float:
        """The same within twice the item's length; very short items count only word for word."""
        size = len(self.words)
        if size <= CHANCE:
            return float(has_run(self.words, passage))
        return max(self.share(passage[i : i + 2 * size]) for i in range(0, len(passage), size))


def least_weight(part: np.ndarray, share: float, weights: np.ndarray) -> float:
    """What some passage has in common with the part at least, if a text has ``share`` of its words."""
    squares = np.sort(weights[(part >> _SHIFT).astype(np.int64)].astype(float) ** 2)
    least = squares[: int(np.ceil(share * len(part) - 1e-9))].sum()
    return least if len(part) <= STEP else least / 2


class _Space:
    """One latent space and the parts of items in it."""

    def __init__(self, parts: list[tuple[_Item, np.ndarray]], share: float, weights: np.ndarray, spark):
        self.items = [item for item, _ in parts]
        features = np.unique(np.concatenate([(w >> _SHIFT).astype(np.int64) for _, w in parts]))
        rows, least = [], []
        for item, hashes in parts:
            places, counts = np.unique(np.searchsorted(features, (hashes >> _SHIFT).astype(np.int64)), return_counts=True)
            values = counts * weights[features[places]].astype(float)
            length = np.linalg.norm(values) or 1.0
            rows.append((places.tolist(), (values / length).tolist()))
            least.append(least_weight(hashes, 1.0 if len(item.words) <= CHANCE else share, weights) / length)
        # Slightly less, for rounding.
        self.least = np.array(least, np.float32) * np.float32(0.999)
        frame = spark.createDataFrame(rows, "places array<int>, values array<double>").repartition(4)
        basis = randomised_svd(frame, len(features), len(parts))
        # The last row is for words of no item.
        self.place = np.full(1 << hash_counts.BITS, len(features), np.int32)
        self.place[features] = np.arange(len(features))
        self.words = np.vstack([basis * weights[features][:, None], np.zeros(basis.shape[1])]).astype(np.float32)
        self.latent = np.stack([np.array(v) @ basis[p] for p, v in rows]).astype(np.float32)

    def products(self, features: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Of each passage (rows) with each part, whose vectors have length one."""
        places = self.place[features]
        known = np.flatnonzero(places < len(self.words) - 1)
        sums = np.zeros((len(steps), self.words.shape[1]), np.float32)
        step = np.searchsorted(steps, known, "right") - 1
        first = np.flatnonzero(np.diff(step, prepend=-1))
        for part in np.array_split(np.arange(len(first)), len(first) // 256 + 1):
            if len(part):
                a, b = first[part[0]], first[part[-1] + 1] if part[-1] + 1 < len(first) else len(known)
                sums[step[first[part]]] = np.add.reduceat(self.words[places[known[a:b]]], first[part] - a, axis=0)
        sums[:-1] += sums[1:]
        return sums @ self.latent.T

    def may_share(self, number: int, features: np.ndarray, begin: np.ndarray, end: np.ndarray, share: float) -> np.ndarray:
        """Whether each window can have enough words of a part's item; all windows at once.

        Never false where ``_Item.may_share`` is true: words outside this space count as there, and so do
        words that share a place or a bit with one that is.
        """
        item = self.items[number]
        places = np.unique(self.place[(np.fromiter(item.distinct, np.uint64) >> _SHIFT).astype(np.int64)])
        places = places[places < len(self.words) - 1]
        bits = np.zeros(len(self.words), np.uint64)
        bits[places] = np.uint64(1) << (np.arange(len(places)) % 64).astype(np.uint64)
        longest = int((end - begin).max())
        seen = np.empty(len(begin), np.int64)
        for at in range(0, len(begin), rows := _WINDOW_WORDS // longest + 1):
            # Shorter windows repeat their last word.
            inside = np.minimum(begin[at : at + rows, None] + np.arange(longest), end[at : at + rows, None] - 1)
            seen[at : at + rows] = np.bitwise_count(np.bitwise_or.reduce(bits[self.place[features[inside]]], axis=1))
        missing = len(places) - seen * -(-len(places) // 64)
        return len(item.words) - missing >= share * len(item.words)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_cosine: float = 0.3, min_share: float = 0.75, min_share_with_answer: float = 0.6) -> DataFrame:
    """``doc_id``, ``item_id``, ``cosine`` and ``share`` (of the item found in order) of every leak.

    ``benchmark`` has ``item_id``, ``text`` and, if known, ``answer``.  Items without words and null texts match nothing; repeated items and
    documents give repeated rows; empty tables give none.  More than ``MAX_ITEMS`` items are refused.
    """
    spark = docs.sparkSession
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select("item_id", "text", answer.alias("answer")).where("text is not null").limit(MAX_ITEMS + 1).collect()
    if len(rows) > MAX_ITEMS:
        raise ValueError(f"more than {MAX_ITEMS} benchmark items")
    hashed = lambda text: words(*utf8(pa.array([text.lower()])), punctuation=False)[0]
    items = [_Item(r.item_id, w, frozenset(w.tolist()), hashed(r.answer or "")) for r in rows if len(w := hashed(r.text))]
    parts = [(item, part) for item in items for part in item.parts()]
    lowest = min(min_share, min_share_with_answer)
    weights = word_weights(docs)
    spaces = [_Space(parts[i : i + SPACE_PARTS], lowest, weights, spark) for i in range(0, len(parts), SPACE_PARTS)]
    shared = spark.sparkContext.broadcast((weights, spaces))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, spaces = shared.value
        for block in blocks(batches):
            hashes, first = words(*utf8(block.column("text")), punctuation=False)
            features = (hashes >> _SHIFT).astype(np.int64)
            if not len(hashes):
                continue
            # Steps start anew with each text; a passage may run into the next one, a leak may not.
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            steps = np.flatnonzero((np.arange(len(hashes)) - first[owner]) % STEP == 0)
            squares = np.add.reduceat(weights[features] ** 2, steps)
            squares[:-1] += squares[1:]
            lengths = np.sqrt(squares)
            found: dict[tuple[int, int], tuple] = {}
            for space in spaces:
                products = space.products(features, steps)
                numbers, passages = np.nonzero((products >= np.minimum(min_cosine * lengths[:, None], space.least)).T)
                bounds = np.searchsorted(numbers, np.arange(len(space.items) + 1))
                for number in np.unique(numbers).tolist():
                    item, passage = space.items[number], passages[bounds[number] : bounds[number + 1]]
                    cosines, doc = products[passage, number] / lengths[passage], owner[steps[passage]]
                    # A short item in a passage of other matters must stand close together.
                    closes = (cosines < min_cosine) & (len(item.words) <= STEP)
                    reach = np.where(closes, 0, len(item.words))
                    begin = np.maximum(first[doc], steps[passage] - reach)
                    end = np.minimum(first[doc + 1], steps[passage] + 2 * STEP + reach)
                    likely = space.may_share(number, features, begin, end, lowest)
                    for d, a, b, close, cosine in zip(*(x[likely].tolist() for x in (doc, begin, end, closes, cosines))):
                        near = hashes[a:b]
                        if not item.may_share(near, lowest):
                            continue
                        share = item.close_share(near) if close else item.share(near)
                        if share >= min_share or share >= min_share_with_answer and (has_answer(item.answer, near) if len(item.answer) else cosine >= min_cosine):
                            key = (d, item.item_id)
                            found[key] = max(found.get(key, (0.0, 0.0)), (share, cosine))
            docs = block.column("doc_id").take(pa.array([doc for doc, _ in found], pa.int64()))
            yield pa.record_batch([docs, pa.array([i for _, i in found], pa.int64()), pa.array([c for _, c in found.values()], pa.float64()), pa.array([s for s, _ in found.values()], pa.float64())], ["doc_id", "item_id", "cosine", "share"])

    return _lower(docs).mapInArrow(search, "doc_id long, item_id long, cosine double, share double").select(real_id(), "item_id", "cosine", "share")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without a leak, with all their columns; those without an id stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
