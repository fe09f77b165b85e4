"""SentencePiece encoding and decoding with a relational lattice.

Texts are cut into words where no piece can reach across, and Spark folds each distinct word of the
corpus once.  The lattice of a word has an edge for each substring that is a piece: substrings up to
the longest piece are exploded, joined to the piece table and grouped by word, and a higher-order
aggregate folds the edges into a path.  Pieces of a byte-pair model carry merge ranks, not
log-probabilities, so the fold follows the best merge at each step, as SentencePiece does, where a
unigram model would take the path of the largest sum.

The ids of the most frequent words are broadcast.  Those of all others are joined to the documents
that have them.  The cuts inside a word are the bits of one number; a run of more characters than
it has bits is folded by the task that meets it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.llm.shingles import span_hashes
from edgetally.llm.texts import blocks, id_and_text, real_id, utf8
from edgetally.session import scratch_dir

SPACE = "▁"
DICTIONARY_WORDS = 200_000
LONGEST_WORD = 62
_SLICE = 1 << 20
_ROWS = 256


def read_pieces(model_path: str) -> list[tuple[str, int, float]]:
    """Piece, id and score; ids of bytes have names like ``<0x0A>``, control pieces are left out."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    return [(model.id_to_piece(i), i, model.get_score(i)) for i in ids if not (model.is_control(i) or model.is_unknown(i))]


def fold_lattice(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """Adds ``ids`` to distinct words of up to ``LONGEST_WORD`` characters, in which spaces are written as ``SPACE``.

    ``pieces`` has ``piece``, ``id`` and ``score``.  Characters that are no piece become their bytes.
    Null and empty words are left out.
    """
    longest = pieces.agg(F.max(F.length("piece"))).first()[0] or 1
    starts = words.where("length(word) > 0").select("*", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("start"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(longest), F.length("word") - F.col("start")))
    substrings = starts.select("*", F.explode(sizes).alias("size")).withColumn("piece", F.expr("substring(word, start + 1, size)"))
    spelled = "transform(sequence(1, octet_length(encode(piece, 'UTF-8'))), b -> cast(conv(hex(substring(encode(piece, 'UTF-8'), b, 1)), 16, 10) as int) + 3)"
    # Bit i of a number stands for a cut before character i.
    edge = f"""struct(score, -start as place, shiftleft(1L, start + size) - shiftleft(1L, start + 1) as inside,
        shiftleft(1L, start) | shiftleft(1L, start + size) as ends, if(id is null, {spelled}, array(id)) as ids)"""
    edges = substrings.join(F.broadcast(pieces), "piece", "left").where("id is not null or size = 1")
    lattice = edges.groupBy(*words.columns).agg(F.collect_list(F.expr(edge)).alias("edges"))
    lattice = lattice.withColumn("longer", F.expr("filter(edges, e -> e.inside != 0)"))
    # An edge can merge if exactly one cut lies inside it; the best such edge loses that cut.
    best = "array_max(filter(longer, e -> bit_count(cuts & e.inside) = 1 and cuts & e.ends = e.ends))"
    steps = "slice(longer, 1, length(word))"
    cuts = f"aggregate({steps}, ~shiftleft(-1L, length(word) + 1), (cuts, step) -> cuts & ~coalesce({best}.inside, 0L))"
    path = "sort_array(transform(filter(edges, e -> cuts & e.inside = 0 and cuts & e.ends = e.ends), e -> struct(-e.place as start, e.ids)))"
    return lattice.select("*", F.expr(cuts).alias("cuts")).select(*words.columns, F.expr(f"flatten({path}.ids)").alias("ids"))


class WordCutter:
    """Cuts texts where no piece has both neighbouring characters side by side."""

    def __init__(self, pieces: list[tuple[str, int, float]]):
        spelled = lambda letter: [b" ", SPACE.encode()] if letter == SPACE else [letter.encode()]
        self.joined = np.zeros((256, 256), bool)
        for left, right in {pair for piece, _, _ in pieces for pair in zip(piece, piece[1:])}:
            for a in spelled(left):
                for b in spelled(right):
                    self.joined[a[-1], b[0]] = True
        # The bytes of one character stay together.
        self.joined[:, 0x80:0xC0] = True

    def __call__(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words start and end in the UTF-8 bytes of texts that begin at ``starts``."""
        cut = np.ones(len(data) + 1, bool)
        for at in range(0, len(data) - 1, _SLICE):
            part = data[at : at + _SLICE + 1]
            cut[at + 1 : at + len(part)] = ~self.joined[part[:-1], part[1:]]
        cut[starts] = True
        at = np.flatnonzero(cut)
        return at[:-1], at[1:]


def _spell(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> list[str]:
    return [data[a:b].tobytes().decode().replace(" ", SPACE) for a, b in zip(first.tolist(), end.tolist())]


def _fits(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which words have up to ``LONGEST_WORD`` characters."""
    fits = end - first <= LONGEST_WORD
    for i in np.flatnonzero(~fits & (end - first <= 4 * LONGEST_WORD)).tolist():
        fits[i] = np.count_nonzero(data[first[i] : end[i]] & 0xC0 != 0x80) <= LONGEST_WORD
    return fits


def fold_word(word: str, scores: dict[str, tuple[float, int]], byte_ids: list[int]) -> list[int]:
    """Ids of one word of any length."""
    parts: list[str | None] = list(word)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    queue = [(-found[0], i, pair) for i in range(len(parts) - 1) if (found := scores.get(pair := parts[i] + parts[i + 1]))]
    heapify(queue)
    while queue:
        _, at, pair = heappop(queue)
        if parts[at] is None or (right := after[at]) >= len(parts) or parts[at] + parts[right] != pair:
            continue
        parts[at], parts[right] = pair, None
        after[at] = after[right]
        if after[at] < len(parts):
            before[after[at]] = at
            if found := scores.get(longer := pair + parts[after[at]]):
                heappush(queue, (-found[0], at, longer))
        if before[at] >= 0 and (found := scores.get(longer := parts[before[at]] + pair)):
            heappush(queue, (-found[0], before[at], longer))
    ids = []
    for part in filter(None, parts):
        ids += [scores[part][1]] if part in scores else [byte_ids[b] for b in part.encode()]
    return ids


class WordIds:
    """Ids of words by their hashes; those of word ``i`` lie at ``begin[i]`` in ``pool``."""

    def __init__(self, hashes: pa.Array, ids: pa.ListArray):
        order = np.argsort(hashes.to_numpy(zero_copy_only=False))
        self.hashes = hashes.to_numpy(zero_copy_only=False)[order]
        size = np.diff(ids.offsets.to_numpy())
        self.size, self.begin = size[order].astype(np.int64), (np.cumsum(size) - size)[order]
        self.pool = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of these words, -1 for unknown ones."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def _gather(pool: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given stretches of ``pool`` one after another, and where each starts and the last one ends."""
    ends = np.append(0, np.cumsum(size))
    return pool[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])], ends


class PieceEncoder:
    """Encodes texts by the ids of known words and leaves a gap for each other one.

    Ids are packed into as few bytes as the largest needs; a gap is the number after it.
    """

    def __init__(self, pieces: list[tuple[str, int, float]], known: WordIds):
        self.known, self.gap = known, 1 + max(number for _, number, _ in pieces)
        self.packed = np.min_scalar_type(self.gap)
        self.scores = {piece: (score, number) for piece, number, score in normal(pieces)}
        numbers = {piece: number for piece, number, _ in pieces}
        self.bytes = [numbers[f"<0x{b:02X}>"] for b in range(256)]
        self.cut = WordCutter(normal(pieces))

    def _words(self, data: np.ndarray, starts: np.ndarray):
        first, end = self.cut(data, starts)
        hashes, example, word = np.unique(word_hashes(data, first, end), return_index=True, return_inverse=True)
        at = self.known.find(hashes)
        new = np.flatnonzero(at < 0)
        fits = _fits(data, first[example[new]], end[example[new]])
        return first, end, hashes, example, word, at, new[fits], new[~fits]

    def gaps(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of every distinct word that will be a gap."""
        data, starts = utf8(texts)
        first, _, hashes, _, word, _, rare, _ = self._words(data, starts)
        is_rare = np.zeros(len(hashes), bool)
        is_rare[rare] = True
        places = np.flatnonzero(is_rare[word])
        text = np.searchsorted(starts, first[places], "right") - 1
        pairs = np.unique(text * len(hashes) + word[places]) if len(places) else places
        return pairs // max(len(hashes), 1), hashes[pairs % max(len(hashes), 1)]

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Packed ids of each text, and the hashes of the words in its gaps."""
        data, starts = utf8(texts)
        first, end, hashes, example, word, at, rare, long = self._words(data, starts)
        folded = [fold_word(text, self.scores, self.bytes) for text in _spell(data, first[example[long]], end[example[long]])]
        pool = np.concatenate([self.known.pool, [self.gap], *folded]).astype(self.packed)
        size, begin = np.ones(len(hashes), np.int64), np.full(len(hashes), len(self.known.pool))
        size[at >= 0], begin[at >= 0] = self.known.size[at[at >= 0]], self.known.begin[at[at >= 0]]
        size[long] = np.fromiter(map(len, folded), np.int64, len(folded))
        begin[long] = len(self.known.pool) + 1 + np.cumsum(size[long]) - size[long]
        ids, ends = _gather(pool, begin[word], size[word])
        is_rare = np.zeros(len(hashes), bool)
        is_rare[rare] = True
        place = np.searchsorted(first, starts)
        offsets = (ends[place] * self.packed.itemsize).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
        missing = np.append(0, np.cumsum(is_rare[word]))[place].astype(np.int32)
        return packed, pa.ListArray.from_arrays(pa.array(missing), pa.array(hashes[word[is_rare[word]]]))

    def fill(self, packed: pa.Array, missing: pa.ListArray, found: WordIds) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with their gaps filled, and where each text starts and the last one ends."""
        _, offsets, data = packed.buffers()
        bounds = np.frombuffer(offsets, np.int32)[packed.offset : packed.offset + len(packed) + 1] // self.packed.itemsize
        ids = np.frombuffer(data or b"", self.packed)[bounds[0] : bounds[-1]]
        size, begin = np.ones(len(ids), np.int64), np.arange(len(ids))
        gaps, at = np.flatnonzero(ids == self.gap), found.find(missing.flatten().to_numpy(zero_copy_only=False))
        if np.any(at < 0):
            raise ValueError("the documents have changed while they were encoded")
        size[gaps], begin[gaps] = found.size[at], len(ids) + found.begin[at]
        filled, ends = _gather(np.concatenate([ids.astype(np.int32), found.pool]), begin, size)
        return filled, ends[bounds - bounds[0]]


class PieceDecoder:
    """Spells out ids; all texts of a block at once."""

    def __init__(self, pieces: list[tuple[str, int, float]]):
        spelled = [b""] * (1 + max(number for _, number, _ in pieces))
        for piece, number, _ in pieces:
            is_byte = len(piece) == 6 and piece.startswith("<0x")
            spelled[number] = bytes([int(piece[3:5], 16)]) if is_byte else piece.replace(SPACE, " ").encode()
        self.spelled = np.array(spelled, object)

    def __call__(self, ids: np.ndarray) -> str:
        return b"".join(self.spelled[ids]).decode(errors="replace").removeprefix(" ")


def normal(pieces: list[tuple[str, int, float]]) -> list[tuple[str, int, float]]:
    """Those that stand for their own text, not for a byte."""
    return [p for p in pieces if not (len(p[0]) == 6 and p[0].startswith("<0x"))]


def word_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    return span_hashes(data, first, end).view(np.int64)


def count_words(docs: DataFrame, pieces: list[tuple[str, int, float]]) -> DataFrame:
    """``word``, its ``hash`` and ``n``, how often it occurs, of all distinct words of up to ``LONGEST_WORD`` characters."""
    shared = docs.sparkSession.sparkContext.broadcast(normal(pieces))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = WordCutter(shared.value)
        for block in blocks(batches):
            data, starts = utf8(block.column("text"))
            first, end = cut(data, starts)
            hashes, example, counts = np.unique(word_hashes(data, first, end), return_index=True, return_counts=True)
            fits = _fits(data, first[example], end[example])
            words = _spell(data, first[example[fits]], end[example[fits]])
            yield pa.record_batch([pa.array(words, pa.string()), pa.array(hashes[fits]), pa.array(counts[fits], pa.int64())], ["word", "hash", "n"])

    # Folding takes longer than the few bytes of words suggest, so Spark shall not merge these partitions by size.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = docs.select("text").mapInArrow(count, "word string, hash long, n long").repartition(partitions, "word", "hash")
    return counted.groupBy("word", "hash").agg(F.sum("n").alias("n"))


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``round_trip`` (whether they decode to the text) of every document.

    Null and empty texts have no ids.  Only texts that hold ``SPACE`` itself do not survive the round
    trip.  Repeated rows get equal results; an empty table gives no rows; other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    pieces = read_pieces(model_path)
    spaced = id_and_text(docs).select("doc_id", F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise("").alias("text"))
    # Rows that share a key share the words found for them, so it need not be unique.
    keyed = spaced.select("doc_id", F.when(real_id().isNull(), F.xxhash64("text")).otherwise(F.col("doc_id")).alias("key"), "text")
    table = spark.createDataFrame(normal(pieces), "piece string, id int, score double")
    path = f"{scratch_dir(spark, 'word-pieces')}/words"
    fold_lattice(count_words(spaced, pieces), table).select("hash", "n", "ids").write.parquet(path)
    words = spark.read.parquet(path)
    frequent = words.orderBy(F.desc("n"), "hash").limit(DICTIONARY_WORDS).select("hash", "ids").toArrow().combine_chunks()
    known = WordIds(*(pa.concat_arrays(column.chunks) for column in frequent.columns)) if frequent.num_rows else WordIds(pa.array([], pa.int64()), pa.array([], pa.list_(pa.int32())))
    shared = spark.sparkContext.broadcast((pieces, known))

    # Each task has its own encoder, as worker processes outlive the job.
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(*shared.value)
        for block in blocks(batches):
            text, hashes = encoder.gaps(block.column("text"))
            yield pa.record_batch([block.column("key").take(pa.array(text)), pa.array(hashes)], ["key", "hash"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(*shared.value)
        for block in blocks(batches):
            packed, missing = encoder(block.column("text"))
            digests = [blake2b(text[1:].encode(), digest_size=16).digest() for text in block.column("text").to_pylist()]
            yield pa.record_batch([block.column("doc_id"), block.column("key"), packed, missing, pa.array(digests, pa.binary())], ["doc_id", "key", "packed", "missing", "digest"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = PieceEncoder(*shared.value), PieceDecoder(shared.value[0])
        for part in (batch.slice(at, _ROWS) for batch in batches for at in range(0, batch.num_rows, _ROWS)):
            found = part.column("found").flatten()
            ids, ends = encoder.fill(part.column("packed"), part.column("missing"), WordIds(found.field("hash"), found.field("ids")))
            texts = (decoder(ids[a:b]) for a, b in zip(ends[:-1], ends[1:]))
            same = [blake2b(text.encode(), digest_size=16).digest() == digest for text, digest in zip(texts, part.column("digest").to_pylist())]
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
            yield pa.record_batch([part.column("doc_id"), lists, pa.array(same, pa.bool_())], ["doc_id", "ids", "round_trip"])

    asked = keyed.select("key", "text").mapInArrow(ask, "key long, hash long")
    found = asked.join(words.select("hash", "ids"), "hash").groupBy("key").agg(F.collect_set(F.struct("hash", "ids")).alias("found"))
    looked_up = keyed.mapInArrow(look_up, "doc_id long, key long, packed binary, missing array<long>, digest binary")
    filled = looked_up.join(found, "key", "left").drop("key").mapInArrow(fill, "doc_id long, ids array<int>, round_trip boolean")
    return filled.select(real_id(), "ids", "round_trip")
