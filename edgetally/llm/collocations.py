"""Phrases that occur together more often than their parts suggest, mined per language.

A phrase is counted by sorting suffixes: pointers to the places where it may start.  Two passes read
the texts.  The first one counts single words.  The second one makes a suffix of a few words at every
place where frequent words follow each other, and deals the suffixes out by their leading words: by one
word if that is rare enough, else by as many as it takes, so that no task gets all suffixes of a
common word.  Each task sorts its pointers by a three-way quicksort over words.  Pointers that compare
equal to the pivot at some depth are the occurrences of one phrase, so their number is its count, and
parts too small to hold a frequent phrase are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgetally.llm.texts import utf8
from edgetally.session import checkpoint_root

LONGEST = 5
LEAST = 100
TOP = 2000
NO_LANGUAGE = "und"
#: Suffixes that one task sorts, about, and bytes of text that are cut into suffixes at once.
PART_WORDS, SLICE_BYTES = 2_000_000, 4 << 20
#: Bits of the filter of frequent words.  Its size is fixed; words that share a bit cost only time.
FILTER_BITS = 1 << 26
#: Words with a number of their own, the longest of them in bytes, and suffixes in a row.  All other
#: words of a row have numbers above these, up to the largest of 16 bits.
NUMBERED, LONGEST_SPELLED, ROW_SUFFIXES = 50_000, 256, 3_000
WORDS = [f"w{depth}" for depth in range(LONGEST)]
_SOLID, _WHITE, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _WHITE
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[tuple[str, np.ndarray]]:
    """Language and bytes of its texts; long texts are cut where no phrase can cross."""
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            data, _ = utf8(batch.column("text").filter(pc.equal(batch.column("lang"), lang)))
            start = 0
            while start < len(data):
                end = min(start + size, len(data))
                if end < len(data):
                    # Texts end with a line end, so there is always a place to cut.
                    inside = np.flatnonzero(_KIND[data[start:end]] == _BREAK)
                    end = start + int(inside[-1]) + 1 if len(inside) else end + int(np.argmax(_KIND[data[end:]] == _BREAK)) + 1
                yield lang, data[start:end]
                start = end


def _spaced(data: np.ndarray) -> pa.Array:
    """Words of bytes in which a single space follows every word, that space included."""
    ends = np.flatnonzero(data == 32).astype(np.int32) + np.int32(1)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(np.int32(0), ends)), pa.py_buffer(data)])


def _words(data: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words, each with a space after it, and the number of the piece that each lies in."""
    kind = _KIND[data]
    solid = kind == _SOLID
    after = np.append(False, solid[:-1])
    pieces = np.cumsum(kind == _BREAK, dtype=np.int32)[solid & ~after]
    kept = solid | after
    return _spaced(np.where(solid, _LOWER[data], 32).astype(np.uint8)[kept]).dictionary_encode(), pieces


def _hashes(lang: str, words: pa.Array) -> np.ndarray:
    """64-bit hashes of distinct words of a language."""
    head = lang.encode() + b"\0"
    return np.fromiter((xxhash.xxh3_64_intdigest(head + w) for w in words.to_pylist()), np.uint64, len(words))


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``bit`` and ``n``; a null word stands for all words of its language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in _slices(batches):
            words, _ = _words(data)
            found, counts = words.dictionary, np.bincount(words.indices, minlength=len(words.dictionary))
            spelled = pc.binary_slice(found, 0, -1).cast(pa.string()).to_pylist() if len(found) else []
            bits = (_hashes(lang, found) % np.uint64(FILTER_BITS)).astype(np.int64)
            columns = [pa.array([lang] * (len(found) + 1)), pa.array([*spelled, None], pa.string()), pa.array(np.append(bits, 0)), pa.array(np.append(counts, len(words)))]
            yield pa.record_batch(columns, ["lang", "word", "bit", "n"])

    found = texts.mapInArrow(run, "lang string, word string, bit long, n long")
    return found.groupBy("lang", "word", "bit").agg(F.sum("n").alias("n"))


def _filter(frequent: DataFrame) -> np.ndarray:
    """A bit for each hash, set for those of frequent words."""
    # Spark numbers the bits of a bitmap from 1.
    place = F.col("bit") + 1
    rows = frequent.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    found = np.zeros(FILTER_BITS // 8, np.uint8).reshape(-1, 4096)
    for row in rows:
        found[row.part - 1] = np.frombuffer(bytes(row.bits), np.uint8)
    return found.reshape(-1)


def _vocabulary(frequent: DataFrame, size: int) -> tuple[dict[str, tuple[pa.Array, np.ndarray]], pa.Array]:
    """The commonest words, numbered from 1 by falling count: numbers by language, and all spelled out."""
    rows = frequent.where(F.octet_length("word") <= LONGEST_SPELLED).orderBy(F.desc("n"), "lang", "word").limit(size).collect()
    words: dict[str, tuple[list, list]] = {}
    for number, row in enumerate(rows, 1):
        for held, value in zip(words.setdefault(row.lang, ([], [])), (f"{row.word} ".encode(), number)):
            held.append(value)
    spelled = pa.array([f"{row.word} ".encode() for row in rows], pa.binary())
    return {lang: (pa.array(held, pa.binary()), np.array(numbers)) for lang, (held, numbers) in words.items()}, spelled


def _lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def suffixes(texts: DataFrame, frequent: np.ndarray, numbers: dict[str, tuple[pa.Array, np.ndarray]], common: int, parts: int) -> DataFrame:
    """Suffixes of 2 to ``LONGEST`` words that only hold frequent words, with how often a slice has each.

    A row holds many suffixes of one part: lists of their first, second and later words and of counts.
    Words are numbers of the vocabulary; higher ones stand for words in ``rare``, and 0 ends a suffix.
    Suffixes are dealt out by their leading words up to the first one that is not among the ``common``
    first words of the vocabulary.
    """
    shared = texts.sparkSession.sparkContext.broadcast((frequent, numbers))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, numbers = shared.value
        for lang, data in _slices(batches):
            words, pieces = _words(data)
            hashes = _hashes(lang, words.dictionary)
            bit = (hashes % np.uint64(FILTER_BITS)).astype(np.int64)
            known = np.append(False, bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0)
            # Word 0 ends a suffix: after the last word of a piece and at words that are not frequent.
            number = words.indices.to_numpy(zero_copy_only=False).astype(np.int32) + 1
            number[~known[number]] = 0
            number, pieces = np.append(number, np.zeros(LONGEST, np.int32)), np.append(pieces, np.full(LONGEST, -1, np.int32))
            at = np.flatnonzero((number[:-LONGEST] > 0) & (number[1 : 1 - LONGEST] > 0) & (pieces[:-LONGEST] == pieces[1 : 1 - LONGEST]))
            if not len(at):
                continue
            keys = [number[at]]
            for depth in range(1, LONGEST):
                keys.append(np.where((keys[-1] > 0) & (pieces[at + depth] == pieces[at]), number[at + depth], 0))
            grouped = pa.table([*map(pa.array, keys)], WORDS).group_by(WORDS, use_threads=False).aggregate([([], "count_all")])
            keys, counts = [grouped[name].to_numpy() for name in WORDS], grouped["count_all"].to_numpy().astype(np.int32)
            known_words, known_numbers = numbers.get(lang, (pa.array([], pa.binary()), np.zeros(0, np.int64)))
            place = pc.index_in(words.dictionary, known_words).fill_null(-1).to_numpy(zero_copy_only=False)
            coded = np.concatenate([[0], np.where(place >= 0, np.append(known_numbers, 0)[place], NUMBERED + 1)])
            yield _dealt(lang, words.dictionary, keys, counts, coded, np.append(np.uint64(0), hashes), common, parts)

    lists = ", ".join(f"{name} array<short>" for name in WORDS)
    return texts.mapInArrow(run, f"part int, lang string, {lists}, n array<int>, rare array<binary>")


def _dealt(lang: str, spelled: pa.Array, keys: list[np.ndarray], counts: np.ndarray, coded: np.ndarray, hashes: np.ndarray, common: int, parts: int) -> pa.RecordBatch:
    """Rows of suffixes for each part; ``coded`` has the number of each word in the vocabulary."""
    route, leading = np.zeros(len(counts), np.uint64), np.ones(len(counts), bool)
    for key in keys:
        route = np.where(leading, route * np.uint64(0x9E3779B97F4A7C15) + hashes[key], route)
        leading &= (coded[key] > 0) & (coded[key] <= common)
    part = ((route ^ route >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
    # Like suffixes side by side take less room.
    order = np.lexsort((coded[keys[2]], coded[keys[1]], coded[keys[0]], part))
    part, keys, counts = part[order], [key[order] for key in keys], counts[order]
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    rank = np.arange(len(part)) - np.repeat(first, np.diff(np.append(first, len(part))))
    begins = np.flatnonzero(rank % ROW_SUFFIXES == 0)
    ends = np.append(begins, len(part))
    row = np.repeat(np.arange(len(begins)), np.diff(ends))
    # Words outside the vocabulary are numbered anew in each row.
    columns = np.stack([coded[key] for key in keys])
    outside = columns > NUMBERED
    used, again = np.unique((row * len(coded) + np.stack(keys))[outside], return_inverse=True)
    offsets = np.searchsorted(used, np.arange(len(begins) + 1) * len(coded))
    columns[outside] = NUMBERED + 1 + again - offsets[used // len(coded)][again]
    lists = [_lists(ends, column.astype(np.uint16).view(np.int16)) for column in columns]
    rare = _lists(offsets, spelled.take(pa.array(used % len(coded) - 1)))
    names = ["part", "lang", *WORDS, "n", "rare"]
    return pa.record_batch([pa.array(part[begins].astype(np.int32)), pa.array([lang] * len(begins)), *lists, _lists(ends, counts), rare], names)


def equal_partitions(keys: np.ndarray, counts: np.ndarray, spread: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sort pointers to the rows of ``keys`` by a three-way quicksort over columns.

    Yields, for each round, the depth, one pointer and the count of every partition equal in its first
    columns.  Zeros end a row.  Partitions of a smaller count than ``least`` are abandoned, unless a
    row's ``spread`` says that other tasks hold a share of them.  All partitions of a round are split
    at once.
    """
    order, sizes, depths = np.arange(len(keys), dtype=np.int32), np.array([len(keys)]), np.zeros(1, np.int64)
    flat, width = keys.reshape(-1), keys.shape[1]
    while len(order):
        first = np.cumsum(sizes) - sizes
        alive = (np.add.reduceat(counts[order], first) >= least) | (np.maximum.reduceat(spread[order], first) > depths)
        order, sizes, depths = order[np.repeat(alive, sizes)], sizes[alive], depths[alive]
        if not len(order):
            break
        first, part = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
        key = flat[order * np.int64(width) + depths[part]]
        a, b, c = key[first], key[first + sizes // 2], key[first + sizes - 1]
        pivot = np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c))
        side, going = key - pivot[part], []
        for chosen, deeper in ((side < 0, 0), (side == 0, 1), (side > 0, 0)):
            held = np.bincount(part[chosen], minlength=len(sizes))
            there = (held > 0) & ((pivot > 0) | (not deeper))
            going.append((order[chosen & there[part]], held[there], depths[there] + deeper))
        equal, held, reached = going[1]
        if len(equal):
            start = np.cumsum(held) - held
            yield reached, equal[start], np.add.reduceat(counts[equal], start)
            going[1] = equal[np.repeat(reached < width, held)], held[reached < width], reached[reached < width]
        order, sizes, depths = (np.concatenate(column) for column in zip(*going))


def count_phrases(dealt: DataFrame, vocabulary: pa.Array, common: int, parts: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases of 2 to ``LONGEST`` words that occur ``least`` times."""
    shared = dealt.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        rows = pa.Table.from_batches(rows).combine_chunks()
        whole = {name: rows[name].combine_chunks() for name in rows.column_names}
        langs, rare = whole["lang"].dictionary_encode(), whole["rare"].flatten().dictionary_encode()
        row = np.repeat(np.arange(len(rows)), whole["n"].value_lengths())
        offsets = np.append(0, np.cumsum(whole["rare"].value_lengths()))
        keys = np.zeros((len(row), LONGEST + 1), np.int32)
        keys[:, 0] = langs.indices.to_numpy(zero_copy_only=False)[row] + 1
        counts, spread, leading = whole["n"].flatten().to_numpy().astype(np.int64), np.zeros(len(row), np.int32), np.ones(len(row), bool)
        for depth, name in enumerate(WORDS, 1):
            key = whole[name].flatten().to_numpy().view(np.uint16).astype(np.int32)
            leading &= (key > 0) & (key <= common)
            spread += leading
            outside = np.flatnonzero(key > NUMBERED)
            key[outside] = NUMBERED + 1 + rare.indices.to_numpy(zero_copy_only=False)[offsets[row[outside]] + key[outside] - NUMBERED - 1]
            keys[:, depth] = key
        langs, rare = langs.dictionary, rare.dictionary
        del rows, whole, row
        # The language is the first column, so a share elsewhere reaches one column further than words.
        for depth, pointer, n in equal_partitions(keys, counts, np.where(spread > 0, spread + 1, 0), least):
            chosen = (depth > 2) & ((n >= least) | (spread[pointer] >= depth - 1))
            depth, pointer, n = depth[chosen] - 1, pointer[chosen], n[chosen]
            parts = [_spelled(np.where(at < depth, keys[pointer, at + 1], 0), shared.value, rare) for at in range(LONGEST)]
            phrase = pc.binary_slice(pc.binary_join_element_wise(*parts, b""), 0, -1).cast(pa.string())
            yield pa.record_batch([langs.take(pa.array(keys[pointer, 0] - 1)), phrase, pa.array(depth.astype(np.int32)), pa.array(n)], ["lang", "phrase", "words", "n"])

    counted = dealt.repartitionById(parts, F.col("part")).drop("part").mapInArrow(run, "lang string, phrase string, words int, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _spelled(numbers: np.ndarray, vocabulary: pa.Array, rare: pa.Array) -> pa.Array:
    """Words of numbers, each with a space after it; nothing for 0."""
    found = np.full(len(numbers), b"", object)
    for chosen, words, first in (((numbers > 0) & (numbers <= NUMBERED), vocabulary, 1), (numbers > NUMBERED, rare, NUMBERED + 1)):
        found[chosen] = words.take(pa.array(numbers[chosen] - first)).to_pylist()
    return pa.array(found, pa.binary())


def score(phrases: DataFrame, frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with the cut whose halves explain it best, and the counts of both: ``l`` and ``r``.

    The score of a cut is 1000 times the count over that expected if both halves were independent.
    """
    parts = phrases.select("lang", "phrase", F.col("n").alias("count")).unionByName(frequent.select("lang", F.col("word").alias("phrase"), F.col("n").alias("count")))
    side = lambda name, count: parts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring(phrase, length(head) + 2)"))
    counted = cuts.join(side("head", "l"), ["lang", "head"]).join(side("rest", "r"), ["lang", "rest"])
    # There is one total for each language.
    whole = counted.join(F.broadcast(totals.select("lang", F.col("n"))), "lang")
    exact = F.expr("1000 * cast(a as decimal(38, 0)) * n div (cast(l as decimal(38, 0)) * r)")
    best = whole.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def without_fragments(scored: DataFrame, phrases: DataFrame, percent: int = 100) -> DataFrame:
    """Leave out phrases of which ``percent`` or more of all occurrences lie in one longer phrase.

    A phrase between both is at least as frequent as the longer one, so one more word is enough to see it.
    """
    inner = F.array(F.expr("substring(phrase, instr(phrase, ' ') + 1)"), F.expr("substring_index(phrase, ' ', words - 1)"))
    longer = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a")))
    return kept.drop("longer")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, numbered: int = NUMBERED) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A-Z count as a-z.  Words end at spaces and tabs, and no phrase crosses punctuation or a line end.
    ``a`` counts the phrase, ``n`` all words of the language.  Documents without a language are mined
    together as ``und``; null and empty texts have no words.  Repeated rows count each time, and ties
    are in the order of their bytes.  An empty table gives no rows; other columns are ignored.  Up to
    ``numbered`` words, ``NUMBERED`` at most, travel as numbers; this changes no result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("text"))
    counted = count_words(texts).where((F.col("n") >= least) | F.col("word").isNull()).checkpoint()
    totals, frequent = counted.where("word is null"), counted.where("word is not null")
    words = totals.agg(F.sum("n")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), words // PART_WORDS)
    numbers, vocabulary = _vocabulary(frequent, numbered)
    # At most 4 * parts words can each hold so large a share of all; they come first in the vocabulary.
    common = min(frequent.where(F.col("n") * 4 * parts > words).count(), len(vocabulary))
    dealt = suffixes(texts, _filter(frequent), numbers, common, parts)
    phrases = count_phrases(dealt, vocabulary, common, parts, least).checkpoint()
    best = without_fragments(score(phrases, frequent, totals), phrases)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
