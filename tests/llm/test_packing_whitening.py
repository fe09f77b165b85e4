"""Packing against the tokenizer itself and whitening against an eigendecomposition, on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from edgetally.llm import packing, whitening
from tokenizers import Tokenizer

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR is not set")


def _texts():
    rng = random.Random(3)
    words = ["Tide", "don't", "naïve", "étude", "12,5", "!?", "<|endoftext|>", "漢字", "\t", "\n\n", "'s", "a.'b", "x" * 2048]
    texts = [" ".join(rng.choices(words[:-1], k=rng.choice((1, 9, 60, 400)))) for _ in range(60)]
    # Long made-up words whose plain polynomial hashes are equal.
    thue = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    return [*texts, texts[0], None, "", " ", words[-1], thue, thue.translate({97: 98, 98: 97}), " ".join(rng.choices(words, k=3000))]


@needs_tokenizer
def test_every_id_is_packed_once(spark):
    texts = _texts()
    rows = [(i if i % 7 else i + 1, t, 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, sequence_id int").repartition(3)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = sorted((i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, *_ in rows)
    window = 256
    pieces = packing.pack(docs, TOKENIZER, window).cache()
    found = pieces.collect()
    ids = {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.doc_tokens, r.start)):
        assert r.length == len(r.ids) // 4 <= window
        ids.setdefault((r.doc_id, r.doc_tokens), []).extend(np.frombuffer(bytes(r.ids), "<u4").tolist())
    assert sum(map(len, ids.values())) == sum(len(e) for _, e in expected)
    once = {(i, len(e)): e for i, e in expected if [(j, len(f)) for j, f in expected].count((i, len(e))) == 1}
    assert len(once) > 50 and all(ids[key] == e for key, e in once.items())
    places = {}
    for r in found:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in places.values():
        spans.sort()
        assert [o for o, _ in spans] == np.cumsum([0, *(n for _, n in spans[:-1])]).tolist()
    whole = packing.sequences(pieces, window, pad_id=7).collect()
    assert all(len(r.ids) == 4 * (r.n_tokens if r.n_tokens.bit_count() == 1 else window) for r in whole)
    assert sum(r.n_tokens for r in whole) == sum(len(e) for _, e in expected)


@needs_tokenizer
def test_empty_table_gives_no_sequences(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0


def test_tightest_window_is_chosen():
    rng = random.Random(1)
    lengths = sorted((rng.randint(1, 100) for _ in range(500)), reverse=True)
    numbers, offsets, used = packing.best_fit(lengths, 100, packing.OpenWindows(100), 0)
    rooms = []
    for length, number, offset in zip(lengths, numbers, offsets):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            assert 100 - offset == rooms[number] == min(fitting)
        else:
            assert (number, offset) == (len(rooms), 0)
            rooms.append(100)
        rooms[number] -= length
    assert used == len(rooms) and sum(lengths) / (100 * used) > 0.97


def _vectors(spark, values):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(values)], "vec_id long, v array<float>").repartition(3)


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    data = np.concatenate([rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5], np.tile(rng.normal(size=6), (150, 1))]).astype(np.float32)
    odd = [None, [], [1, None, 1, 1, 1, 1], [float("nan")] * 6, [float("inf")] * 6]
    vectors = whitening.fixed_point(_vectors(spark, [*data.tolist(), *odd]), "v", 64, 1_000_000)
    model = whitening.fit(vectors, "v", 4)
    x = np.floor(64 * data.astype(float)).astype(np.int64) + 1_000_000
    centred = x - x.mean(0)
    values, basis = np.linalg.eigh(centred.T @ centred / len(x))
    values, basis = values[::-1][:4], basis[:, ::-1][:, :4]
    assert model.n == len(x) and model.sums == x.sum(0).tolist()
    assert np.allclose(model.variances, values, rtol=1e-10)
    found = {r.vec_id: r for r in whitening.whiten(vectors, "vec_id", "v", model).collect()}
    whitened = np.array([found[i].whitened for i in range(len(x))])
    assert np.allclose(np.abs(whitened), np.abs(centred @ basis / np.sqrt(values)), atol=1e-8)
    assert [int(found[i].deviation) for i in range(len(x))] == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()
    assert whitening.identity_error(vectors, "v", model) < 1e-10


def test_whitening_passes_do_not_start_a_task_for_each_small_partition(spark):
    context = spark.sparkContext
    rows = np.random.default_rng(5).normal(size=(400, 12)).tolist()
    vectors = whitening.fixed_point(_vectors(spark, rows).repartition(90), "v", 64, 0).localCheckpoint()
    context.setJobGroup("whitening passes", "")
    try:
        assert len(whitening.fit(vectors, "v").variances) == 12
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("whitening passes")]
    stages = [stage for job in jobs for i in job.stageIds if (stage := tracker.getStageInfo(i))]
    assert len(jobs) > 12 and sum(stage.numTasks >= 90 for stage in stages) <= 2


def test_whitening_of_equal_variances_and_few_dimensions(spark):
    corners = [[a, b, 0, a] for a in (-1, 1) for b in (-1, 1)]
    square = whitening.fit(whitening.fixed_point(_vectors(spark, corners), "v", 64, 0), "v")
    assert np.allclose(square.variances, [2 * 64**2, 64**2])
    cube = [[a, b, c] for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)]
    assert np.allclose(whitening.fit(whitening.fixed_point(_vectors(spark, cube), "v", 64, 0), "v").variances, [64**2] * 3)
    assert len(whitening.fit(whitening.fixed_point(_vectors(spark, [[1, 2]] * 3), "v", 64, 0), "v").variances) == 0
    assert whitening.fit(whitening.fixed_point(_vectors(spark, [None]), "v", 64, 0), "v") is None


def test_deviation_beyond_64_bits_is_exact(spark):
    vectors = whitening.fixed_point(_vectors(spark, [[2.0**39, 0], [-(2.0**39), 1], [0, 2]]), "v", 64, 0)
    model = whitening.fit(vectors, "v")
    found = sorted(int(r.deviation) for r in whitening.whiten(vectors, "vec_id", "v", model).collect())
    assert found == sorted([(3 * 2**45) ** 2 + 192**2, (3 * 2**45) ** 2, 192**2])
