"""Secret scanning through a trigram inverted index.

Each rule's regular expression is turned into a Boolean query over trigrams that any match must
contain.  A block of documents gets an inverted index of the trigrams that some rule asks for;
intersecting and uniting postings leaves few documents for the regular expression itself.  Rules
without a mandatory trigram read every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgetally.llm.texts import blocks, id_and_text, real_id, utf8

MAX_STRINGS = 64


class Rule(NamedTuple):
    """A match counts when its ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    min_chars: int = 0
    group: int = 0
    any_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("google_api", r"AIza[A-Za-z0-9_-]{35}"),
)

#: All clauses must hold; a clause holds if all trigrams of one of its alternatives occur.
Query = list[set[frozenset[bytes]]]


def trigram_query(pattern: str) -> Query:
    """Trigrams (lower-case) that every text matching the pattern contains; empty if none is sure."""
    return _clauses(_parser.parse(pattern))


def _trigrams(text: str) -> frozenset[bytes]:
    raw = text.lower().encode()
    return frozenset(raw[i : i + 3] for i in range(len(raw) - 2))


def _clauses(items) -> Query:
    found: Query = []
    run = {""}

    def close() -> None:
        alternatives = {_trigrams(s) for s in run}
        if all(alternatives):
            found.append(alternatives)

    for kind, value in items:
        strings = _strings(kind, value)
        if strings is not None and len(run) * len(strings) <= MAX_STRINGS:
            run = {a + b for a, b in product(run, strings)}
            continue
        close()
        run = {""}
        found += _inner(kind, value)
    close()
    return found


def _inner(kind, value) -> Query:
    if kind is op.SUBPATTERN:
        return _clauses(value[3])
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0]:
        return _clauses(value[2])
    if kind is op.BRANCH:
        each = [_clauses(branch) for branch in value[1]]
        return [set().union(*(clauses[0] for clauses in each))] if all(each) else []
    return []


def _strings(kind, value) -> set[str] | None:
    """All strings that the item matches, if they are few."""
    if kind is op.LITERAL:
        return {chr(value)} if value < 128 else None
    if kind is op.IN and len(value) <= 8 and all(k is op.LITERAL and v < 128 for k, v in value):
        return {chr(v) for _, v in value}
    if kind is op.SUBPATTERN:
        return _joined(value[3])
    if kind is op.BRANCH:
        each = [_joined(branch) for branch in value[1]]
        return None if None in each else set().union(*each)
    if kind is op.MAX_REPEAT and value[1] == 1:
        inner = _joined(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _joined(items) -> set[str] | None:
    run = {""}
    for kind, value in items:
        strings = _strings(kind, value)
        if strings is None or len(run) * len(strings) > MAX_STRINGS:
            return None
        run = {a + b for a, b in product(run, strings)}
    return run


class TrigramIndex:
    """Postings (sorted document numbers) of the asked trigrams over one block of documents."""

    def __init__(self, asked: list[bytes]):
        self.asked = {t: i for i, t in enumerate(asked)}
        self.number = np.full(1 << 24, -1, np.int16)
        for t, i in self.asked.items():
            self.number[int.from_bytes(t, "big")] = i
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32

    def build(self, data: np.ndarray, starts: np.ndarray) -> None:
        folded = self.lower[data].astype(np.uint32)
        numbers = self.number[folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]] if len(data) > 2 else np.zeros(0, np.int16)
        at = np.flatnonzero(numbers >= 0)
        docs = np.searchsorted(starts, at, "right") - 1
        keys = np.unique(numbers[at].astype(np.int64) * len(starts) + docs)
        cuts = np.searchsorted(keys, np.arange(len(self.asked) + 1) * len(starts))
        self.postings = [keys[a:b] % len(starts) for a, b in zip(cuts[:-1], cuts[1:])]
        self.all = np.arange(len(starts) - 1)

    def candidates(self, query: Query) -> np.ndarray:
        found = self.all
        for clause in query:
            either = [self._all_of(alternative) for alternative in clause]
            found = np.intersect1d(found, np.concatenate(either))
        return found

    def _all_of(self, trigrams: frozenset[bytes]) -> np.ndarray:
        found = None
        for posting in sorted((self.postings[self.asked[t]] for t in trigrams), key=len):
            found = posting if found is None else np.intersect1d(found, posting, assume_unique=True)
        return found


def _scanner(rules: tuple[Rule, ...]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = [(rank, rule, re.compile(rule.pattern, re.ASCII | (re.IGNORECASE if rule.any_case else 0)), trigram_query(rule.pattern)) for rank, rule in enumerate(rules)]
        index = TrigramIndex(sorted({t for *_, query in plans for clause in query for alternative in clause for t in alternative}))
        for block in blocks(batches):
            index.build(*utf8(block.column("text")))
            texts = block.column("text").to_pylist()
            spans: dict[int, list[tuple[int, int, int]]] = {}
            for rank, rule, pattern, query in plans:
                for doc in index.candidates(query).tolist():
                    for m in pattern.finditer(texts[doc]):
                        if m.end(rule.group) - m.start(rule.group) >= rule.min_chars:
                            spans.setdefault(doc, []).append((m.start(), rank, m.end()))
            rows = [[{"kind": rules[rank].kind, "start": a, "end": b} for a, rank, b in sorted(spans.get(doc, ()))] for doc in range(len(texts))]
            yield pa.record_batch([block.column("doc_id"), pa.array(rows, SPANS)], ["doc_id", "spans"])

    return scan


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of the secrets in every document.

    Matches of one rule do not overlap, those of different rules may.  Spans are ordered by start,
    then by the order of the rules.  Null and empty texts have no spans, a repeated row gets its own
    result, an empty table gives no rows, and other columns are ignored.
    """
    found = id_and_text(docs).mapInArrow(_scanner(rules), "doc_id long, spans array<struct<kind:string,start:int,end:int>>")
    return found.select(real_id(), "spans")
