"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import gc
import hashlib
import os
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from edgetally.llm import components, decontaminate, exact_dedup, huffman, jaccard, language_id, licenses, piece_lattice, repeats, secrets, token_files, warc

COLUMNS = "doc_id long, text string, lang string, node string, key string"


def _texts():
    """Random sentences, with copies, near copies, white space, nulls, ties and a long text."""
    rng = random.Random(5)
    words = [f"{a}{b}é{c}" for a in "bdk" for b in "aeiou" for c in "lmnr"]
    base = [" ".join(rng.choices(words, k=rng.choice((3, 5, 30, 80)))) for _ in range(40)]
    near = [t.replace(" ", "  ", 1) for t in base[:10]] + [f"{t} Extra." for t in base[10:25]] + [f"new start {t}" for t in base[25:]]
    return [*base, *near, *base[:5], None, "", " \n", "x", "漢字 😀", " ".join(rng.choices(words, k=5000)), base[0]]


@pytest.fixture(scope="module")
def rows():
    return [(i, text) for i, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Columns with names that operators use inside must not get in the way."""
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in rows], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def test_exact_groups(docs, rows, none):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in exact_dedup.exact_groups(docs).collect()} == expected
    assert exact_dedup.drop_exact_copies(docs).count() == len(groups)
    assert exact_dedup.exact_groups(none).count() == 0


def test_exact_copies_with_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "p", "q"), (2, "ab", "r", "s"), (3, "c", None, "t")], "doc_id long, text string, _id string, _digest string")
    assert sorted(map(tuple, exact_dedup.drop_exact_copies(docs).collect())) == [(1, "a b", "p", "q"), (3, "c", None, "t")]


def test_copies_are_folded_in_small_blocks():
    # Made-up texts of 1 MB, each twice in a row.
    texts = [str(i // 2) * 1_000_000 for i in range(18)]
    batch = pa.record_batch([pa.array(range(18), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    folded = list(exact_dedup._folded(iter([batch])))
    assert max(block.nbytes for block in folded) < 5 << 20
    assert sum(sum(block.column("copies").to_pylist()) for block in folded) == 18
    settled = [row for block in exact_dedup._settled(iter(folded)) for row in block.to_pylist()]
    assert sorted((row["keep_id"], row["copies"]) for row in settled) == [(i, 2) for i in range(0, 18, 2)]


def test_grace_partitions_spill_until_they_fit():
    texts = [f"text {i % 300}".encode() for i in range(1000)]
    records = [exact_dedup.Record(hashlib.sha256(t).digest(), t, 1, 9, i) for i, t in enumerate(texts)]
    found = list(exact_dedup.settle(records, max_bytes=2000))
    assert sorted((r.doc_id, r.copies) for r in found) == [(i, 4 if i < 100 else 3) for i in range(300)]


def test_similar_groups(docs, rows, none):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}
    assert jaccard.similar_groups(none).count() == 0


def test_keys_meet_for_every_similar_pair():
    rng = np.random.default_rng(2)
    frequent = rng.random(1 << 18) < 0.8
    for size in (1, 4, 15, 60, 400):
        for _ in range(30):
            a = np.unique(rng.integers(0, 2**63, size, np.uint64))
            changed = size // 8
            b = np.unique(np.concatenate([a[changed:], rng.integers(0, 2**63, changed, np.uint64)]))
            if 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b)):
                assert len(np.intersect1d(jaccard.keys(a, frequent, 75), jaccard.keys(b, frequent, 75)))
                first, second = (np.frombuffer(jaccard.sketch(s), np.uint8)[None] for s in (a, b))
                assert jaccard.may_link(first, second, len(a), len(b), 75).all()


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 60)], "a long, b long")
    assert {r.node: r.root for r in components.components(links).collect()} == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50}


def test_repeated_passages(docs, rows, none, monkeypatch):
    monkeypatch.setattr(repeats, "PART", 1 << 12)
    seen, expected = set(), {}
    for i, text in rows:
        raw = (text or "").encode()
        own, gone = [raw[j : j + 50] for j in range(len(raw) - 49)], bytearray(len(raw))
        for j, string in enumerate(own):
            if string in seen:
                gone[j : j + 50] = b"\1" * 50
        seen.update(own)
        expected[i] = (len(raw), sum(gone), hashlib.sha256(bytes(b for b, g in zip(raw, gone) if not g)).digest())
    found = repeats.repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), bytes(r.kept_digest)) for r in found} == expected
    assert repeats.repeated_passages(none).count() == 0


def test_huffman_round_trip():
    ids = np.random.default_rng(1).zipf(1.3, 50_000).clip(0, 50_000).astype(np.uint16)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=1 << 16))
    packed, checkpoints = huffman.pack(ids, lengths, huffman.codes(lengths))
    assert lengths.max() <= huffman.MAX_BITS and sum(2.0 ** -int(n) for n in lengths if n) <= 1
    assert (huffman.Decoder(lengths).unpack(packed, checkpoints, len(ids)) == ids).all()


def test_token_files(spark, docs, rows, none, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    token_files.write_token_files(docs, f"{scratch}/tokens", path)
    found = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, f"{scratch}/tokens").collect()}
    for i, text in rows:
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[i] == (start, expected)
        start += len(expected)
    token_files.write_token_files(none, f"{scratch}/no-tokens", path)
    assert token_files.read_token_files(spark, f"{scratch}/no-tokens").count() == 0


def test_sentence_pieces(spark, docs, rows):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r.doc_id: r for r in piece_lattice.encode(docs, path).collect()}
    assert all(found[i].ids == model.encode(text or "") and found[i].round_trip for i, text in rows)


def test_every_word_passes_the_lattice(spark, monkeypatch):
    import sentencepiece

    # Made-up words that occur once, among repeated and missing ids, and runs longer than a word may be.
    draw = random.Random(5)
    texts = ["the " + " ".join("".join(draw.choices("aeinorst\u00e9\u65e5", k=9)) for _ in range(4)) for _ in range(600)]
    texts += ["-" * 100, "entertain" * 20, " " * 70 + "x", "", None]
    docs = spark.createDataFrame([(None if i % 7 == 0 else i // 2, text) for i, text in enumerate(texts)], "doc_id long, text string")
    passed, fold = [], piece_lattice.fold_lattice
    monkeypatch.setattr(piece_lattice, "DICTIONARY_WORDS", 50)
    monkeypatch.setattr(piece_lattice, "fold_lattice", lambda words, pieces: passed.append(words) or fold(words, pieces))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = piece_lattice.encode(docs, path).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = [(None if i % 7 == 0 else i // 2, model.encode(text or ""), True) for i, text in enumerate(texts)]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    letters = set("".join(row.word for row in passed[0].collect()))
    assert letters >= set("aeinorst\u00e9\u65e5") and passed[0].where("n = 1").count() > 1000


def test_workers_keep_no_encoder_after_encoding(spark, docs):
    piece_lattice.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()

    def count(batches):
        for batch in batches:
            gc.collect()
            held = sum(type(held).__name__ == "PieceEncoder" for held in gc.get_objects())
            yield pa.record_batch([pa.array([held] * batch.num_rows, pa.int64())], ["held"])

    assert {row.held for row in spark.range(0, 32, 1, 32).mapInArrow(count, "held long").collect()} == {0}


def test_secrets(spark):
    # Made-up credentials.
    texts = ["é token = 'abc123XY' x", "AKIA" + "Q7" * 8, "AKIA" + "Q7" * 7, "0f" * 12, "PASSWORD:short", "ghp_" + "a1B2" * 9, None, ""]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: [("assign", 2, 19)], 1: [("access", 0, 20)], 2: [], 3: [("hex", 0, 24)], 4: [], 5: [("github", 0, 40)], 6: [], 7: []}
    assert secrets.trigram_query("[0-9a-f]{24,}") == []


def test_languages_without_labels(docs, none):
    assert language_id.fit(none) is None
    assert {r.lang_pred for r in language_id.predict(docs, language_id.fit(docs)).collect()} == {"und"}


def test_held_out_accuracy(spark, data_root):
    labelled = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null and text is not null")
    found = language_id.predict(labelled.where("doc_id % 4 = 0"), language_id.fit(labelled.where("doc_id % 4 <> 0")))
    right = found.join(labelled, "doc_id").selectExpr("avg(cast(lang = lang_pred as double)) as share").first().share
    assert right > 0.97


def test_leaks(spark, docs, rows, none):
    item = rows[3][1] if len(rows[3][1].split()) > 20 else next(t for _, t in rows if t and 25 < len(t.split()) < 40)
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "...")], "item_id long, text string")
    found = {r.doc_id for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {i for i, t in rows if t and " ".join(item.split()) in " ".join(t.split())}
    assert decontaminate.find_leaks(none, benchmark).count() == 0
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_paraphrases_are_leaks(spark):
    """Two thirds of each made-up item stay in order; its answer has one word or is not known."""
    item = [f"word{i}" for i in range(36)]
    changed = " ".join(w if i % 3 else f"other{i}" for i, w in enumerate(item))
    docs = spark.createDataFrame([(1, f"{changed} Oslo"), (2, f"{changed} Bergen"), (3, "quite another text")], "doc_id long, text string")
    leaks = lambda *values: {r.doc_id for r in decontaminate.find_leaks(docs, spark.createDataFrame([(1, *values)], "item_id long, text string, answer string")).collect()}
    assert leaks(" ".join(item), "Oslo") == {1}
    assert leaks(" ".join(item), None) == {1, 2}
    assert leaks(" ".join(item[:34]) + ". Word34 word35.", None) == {1, 2}


def test_copies_of_any_length_are_leaks(spark):
    """Made-up items from 3 to 1500 words stand word for word in the middle of rarer words."""
    rng = random.Random(3)
    common, rare = [f"c{i}" for i in range(300)], [f"r{i}" for i in range(20_000)]
    items = [" ".join(rng.choices(common, k=size)) for size in (3, 4, 5, 8, 9, 24, 25, 48, 73, 200, 800, 1500) for _ in range(4)]
    around = lambda: " ".join(rng.choices(rare, k=rng.randrange(30, 90)))
    docs = spark.createDataFrame([(i, f"{around()} {item} {around()}") for i, item in enumerate(items)] + [(-1, " ".join(common * 30))], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert {(i, i) for i in range(len(items))} <= found
    assert not any(doc == -1 for doc, _ in found)


def test_licenses(spark):
    texts = ["Copyright (c) 2020 Somebody\n" + licenses.known_texts()[0][1].upper(), "intro\nLicensed under the MIT licence!\nrest", "no license", None]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "MIT"), (1, "MIT")}


def test_every_known_licence_is_found(spark):
    known = licenses.known_texts()
    docs = spark.createDataFrame([(i, f"Some words.\n\n{text}\n\nMore words.") for i, (_, text) in enumerate(known)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(known)}


def test_licence_files_are_found(spark):
    """Made-up files: a title and an owner above the text, other line breaks, and text around it."""
    full = [(name, text) for name, text in licenses.known_texts() if len(text) > 500]
    wrapped = lambda text: "\n\n".join(textwrap.fill(part, 50) for part in text.split("\n\n"))
    texts = [f"{name} License\nCopyright (c) 2020 Somebody\n{wrapped(text)}\n\nMore words." for name, text in full]
    texts.append("\n\n".join(text for _, text in full))
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(full)} | {(len(full), name) for name, _ in full}


def test_warc_records(spark):
    page = "<html><title>A &amp; B</title><script>x()</script><p>One<br>two <a href='/c'>three</a></html>"
    source = spark.createDataFrame([("<urn:a>", "http://a/", "2026-01-01T00:00:00Z", "Server: s\r\n", page, "sha1:X"), ("<urn:b>", None, None, None, None, None)], "record_id string, target_uri string, date string, http_headers string, body string, payload_digest string")
    found = {(r.refers_to, r.type): r for r in warc.derive(source).collect()}
    assert found["<urn:a>", "conversion"].block == "A & B\nOne\ntwo three"
    assert found["<urn:a>", "metadata"].block == "title: A & B\r\noutlink: /c\r\nhttp-header: Server: s\r\n"
    assert found["<urn:a>", "conversion"].source_digest == "sha1:X" and found["<urn:b>", "conversion"].block == ""
    assert found["<urn:a>", "conversion"].concurrent_to == found["<urn:a>", "metadata"].record_id


def test_documents_stay_when_no_language_can_be_learned(docs, rows):
    """None of these documents has a label."""
    assert language_id.keep_identified(docs, language_id.fit(docs)).count() == len(rows)


@pytest.mark.parametrize("percent", [50, 75])
def test_similar_groups_of_many_near_copies(spark, monkeypatch, percent):
    """Copies changed in random places: only some pairs link, and keys hold more nodes than a block."""
    monkeypatch.setattr(jaccard, "_BLOCK", 8)
    rng = np.random.default_rng(5)
    original = [f"w{i}" for i in range(220)]
    texts = []
    for _ in range(60):
        changed = {*rng.integers(0, 220, rng.integers(2, 14)).tolist()}
        texts.append([f"x{rng.integers(10**9)}" if i in changed else word for i, word in enumerate(original)])
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    assert len(set(root)) > 1 or percent == 50
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard.similar_groups(docs, percent).collect()} == dict(enumerate(root))


def test_links_of_a_group_grow_with_its_nodes():
    """All 40 sets are similar to each other; one link for each node but the first joins them."""
    texts = [" ".join(["changed" if i == at else f"w{i}" for i in range(100)]).encode() for at in range(40)]
    sets = jaccard._unpacked(packed := [jaccard.zstandard.compress(text) for text in texts])
    columns = {"group": [7] * 40, "own": [0] * 40, "inner": [True] * 40, "root": range(40), "node": range(40), "size": map(len, sets), "sketch": map(jaccard.sketch, sets), "packed": packed}
    links = jaccard._compared(pa.RecordBatch.from_pydict({name: list(values) for name, values in columns.items()}), 75)
    assert links.num_rows == 39
    assert {*links.column("a").to_pylist(), *links.column("b").to_pylist()} == {*range(40)}


def test_windows_are_ruled_out_without_a_look_at_each():
    """Random windows over few words: none that has enough of the item is lost, and nearly all others are ruled out."""
    rng = np.random.default_rng(2)
    vocabulary = decontaminate.words(*decontaminate.utf8(pa.array([" ".join(f"w{i}" for i in range(400))])))[0]
    for size in (3, 30, 150):
        item = decontaminate._Item(1, part := vocabulary[:size], frozenset(part.tolist()), part[:0])
        features = np.unique((part >> decontaminate._SHIFT).astype(np.int64))
        space = decontaminate._Space.__new__(decontaminate._Space)
        space.items, space.words = [item], np.zeros((len(features) + 1, 1))
        space.place = np.full(1 << decontaminate.hash_counts.BITS, len(features), np.int32)
        space.place[features] = np.arange(len(features))
        text = np.concatenate([rng.choice(vocabulary, 5000), part, rng.choice(vocabulary, 500)])
        begin = np.arange(0, 5200, 10)
        end = np.minimum(begin + rng.integers(1, 2 * size, len(begin)), len(text))
        likely = space.may_share(0, (text >> decontaminate._SHIFT).astype(np.int64), begin, end, 0.6)
        exact = np.array([item.may_share(text[a:b], 0.6) for a, b in zip(begin, end)])
        assert exact.any() and likely[exact].all()
        # Words of longer items share bits.
        assert size > 64 or likely.sum() < exact.sum() + len(begin) / 10
