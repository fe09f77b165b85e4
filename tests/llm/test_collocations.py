"""Collocations against counting every phrase in Python, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from edgetally.llm import collocations


def _expected(rows, least, top):
    """Counts all phrases of all texts."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    found = []
    for (lang, phrase), a in counts.items():
        if a < least or len(phrase) < 2:
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]], k) for k in range(1, len(phrase))]
        score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for l, r, k in cuts)
        longer = [p for (other, p), n in counts.items() if other == lang and len(phrase) < len(p) and 100 * n >= 100 * a and n >= least and any(p[i : i + len(phrase)] == phrase for i in range(len(p)))]
        if not longer:
            found.append((lang, -score, -a, " ".join(phrase).encode(), l, r, totals[lang]))
    found.sort()
    ranks = Counter()
    for lang, score, a, phrase, l, r, n in found:
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -a, l, r, n, -score


def _rows():
    rng = random.Random(4)
    words = ["the", "The", "of", "é", "漢", "tide", "knot", "a\x00b", "n't", " x", *"abcdefgh"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", " \r\n"]
    text = lambda: "".join(w + rng.choice(marks) for w in rng.choices(words, weights=range(len(words), 0, -1), k=rng.choice((0, 3, 50, 300))))
    rows = [(rng.choice(["en", "en", "fr", None]), text()) for _ in range(150)]
    return [*rows, ("de", None), ("de", ""), ("en", "as it were so to speak " * 30), *rows[:20]]


@pytest.mark.parametrize(("least", "numbered"), [(12, 7), (1, 50_000)])
def test_equals_counting_every_phrase(spark, least, numbered):
    rows = _rows()
    docs = spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = sorted(tuple(r) for r in collocations.collocations(docs, least=least, top=200, numbered=numbered).collect())
    assert found == sorted(_expected(rows, least, 200)) and len(found) > 200


def test_long_texts_are_cut_between_pieces():
    texts = ["one two three. four five\n", "six" * 30 + " seven, eight\n", "\n"]
    batch = pa.record_batch([pa.array(["en", "fr", "en"]), pa.array(texts)], ["lang", "text"])
    found = [(lang, data.tobytes().decode()) for lang, data in collocations._slices([batch], 20)]
    assert found == [("en", "one two three."), ("en", " four five\n\n"), ("fr", "six" * 30 + " seven,"), ("fr", " eight\n")]


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_partitions_are_counts():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 4, (3000, 4)).astype(np.int32)
    keys[np.maximum.accumulate(keys == 0, axis=1)] = 0
    counts = rng.integers(1, 4, len(keys))
    expected = Counter()
    for row, n in zip(keys.tolist(), counts.tolist()):
        for depth in range(1, 5):
            if row[depth - 1]:
                expected[tuple(row[:depth])] += n
    found = {}
    for depths, pointers, totals in collocations.equal_partitions(keys, counts, np.zeros(len(keys), int), 60):
        for depth, at, n in zip(depths.tolist(), pointers.tolist(), totals.tolist()):
            assert found.setdefault(tuple(keys[at][:depth].tolist()), n) == n
    assert {k: n for k, n in found.items() if n >= 60} == {k: n for k, n in expected.items() if n >= 60}
