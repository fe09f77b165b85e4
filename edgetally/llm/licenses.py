"""Licence scanning by digests of canonical texts, in DataFrame operations alone.

A text is made canonical (case, punctuation, copyright lines, equivalent spellings) and looked up
among digests of known licences.  A notice must be the whole text of a document, a paragraph or a line.
A full licence may stand anywhere, below a title or inside a longer document.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.llm.license_texts import known_texts

#: Copyright lines name owners and years, so they differ in every copy of a licence.
COPYRIGHT_LINE = r"(?m)^\W*(copyright\b(?! (notice|holder))|\(c\)|©|all rights reserved).*$"
#: The same where it cannot be a wrapped line of a licence, such as "copyright license to reproduce".
OWNER_LINE = r"(?m)^\W*(copyright\W+(\(c\)|©|\d{4})|\(c\)\W*\d{4}|©|all rights reserved).*$"
#: Texts of more words are full licences.
NOTICE_WORDS = 30
#: So many first words show where a full licence may begin.
OPENING_WORDS = 8
#: Spellings that mean the same, applied in this order to words separated by one space.
EQUIVALENT = (
    (r"\blicence(s|d)?\b", "license$1"),
    (r"\b(license) (agreement|terms)\b", "$1"),
    (r"\bnon infringement\b", "noninfringement"),
    (r"\bsub license\b", "sublicense"),
    (r"\b(gpl|lgpl|agpl|mpl|apache|license) ?(version |ver |v)(\d)", "$1 $3"),
    (r"\b(the|and|or) ", ""),
)
#: Words with one of these may be spelt otherwise in a text that means the same.
RESPELT = re.compile(r"licens|infringe|gpl|mpl|apache|\d")


def canonical(text: Column, left_out: str = COPYRIGHT_LINE) -> Column:
    words = F.regexp_replace(F.lower(text), left_out, " ")
    words = F.trim(F.regexp_replace(words, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in EQUIVALENT:
        words = F.regexp_replace(words, spelling, usual)
    return words


def common_sign(known: list[str]) -> str:
    """Pattern of a few words of which every text equal to a known one has at least one.

    It matches everything if a canonical text has no word that is always spelt the same.
    """
    left, signs = [{w for w in text.split(" ") if w and not RESPELT.search(w)} for text in known], []
    while left:
        counts = Counter(word for words in left for word in words)
        if not all(left):
            return ""
        signs.append(max(counts, key=lambda word: (counts[word], len(word), word)))
        left = [words for words in left if signs[-1] not in words]
    return "|".join(signs)


def _notices(docs: DataFrame, sign: str) -> DataFrame:
    """Digests of all texts, paragraphs and lines that may be a notice."""
    text = F.col("text")
    places = F.array_distinct(F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, r"\r?\n")))
    signed = docs.select("doc_id", "text").where(F.lower(text).rlike(sign))
    found = signed.select("doc_id", F.explode(F.filter(places, lambda place: F.lower(place).rlike(sign))).alias("place"))
    return found.select("doc_id", F.sha2(canonical(F.col("place")), 256).alias("digest"), F.xxhash64("place").alias("place"))


def _full_texts(docs: DataFrame, known: list[str]) -> DataFrame:
    """Digests of what follows each opening of a full licence, as long as each of these."""
    openings = "|".join(sorted({" ".join(text.split(" ")[:OPENING_WORDS]) for text in known}))
    start = f"(?<![^ ])(?=(?:{openings}) )"
    # A licence may have an opening inside as well, and then spans several pieces.
    n_pieces = max(len(re.findall(start, text)) for text in known)
    lengths = F.array(*(F.lit(n) for n in sorted({len(text) for text in known})))
    signed = docs.select("doc_id", "text").where(F.lower("text").rlike(common_sign(known)))
    words = signed.select("doc_id", F.concat(canonical(F.col("text"), OWNER_LINE), F.lit(" ")).alias("words"))
    pieces = words.where(F.col("words").rlike(start)).select("doc_id", F.split("words", start).alias("pieces"))
    runs = F.transform("pieces", lambda _, i: F.array_join(F.slice("pieces", i + 1, n_pieces), ""))
    found = pieces.select("doc_id", F.explode(runs).alias("run")).select("doc_id", "run", F.explode(lengths).alias("n"))
    digest = F.sha2(F.left("run", F.col("n")), 256)
    return found.where(F.length("run") >= F.col("n")).select("doc_id", digest.alias("digest")).select("doc_id", "digest", F.xxhash64("digest").alias("place"))


def find_licenses(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id``, ``license`` and ``n_places`` (different texts, paragraphs, lines or full licences that match).

    ``known`` has pairs of licence and text.  Null and empty texts match nothing, repeated rows count
    once, and an empty table gives no rows.
    """
    spark, text = docs.sparkSession, F.col("known")
    table = spark.createDataFrame(known or known_texts(), "license string, known string")
    rows = table.select("license", canonical(text).alias("notice"), F.concat(canonical(text, OWNER_LINE), F.lit(" ")).alias("full")).collect()
    notices = [(r.license, r.notice) for r in rows if len(r.notice.split(" ")) <= NOTICE_WORDS]
    full = [(r.license, r.full) for r in rows if len(r.notice.split(" ")) > NOTICE_WORDS]
    digests = spark.createDataFrame(notices + full, "license string, known string").select("license", F.sha2("known", 256).alias("digest")).distinct()
    parts = [_notices(docs, common_sign([words for _, words in notices]))] if notices else []
    parts += [_full_texts(docs, [words for _, words in full])] if full else []
    # The known licences are few; sent to every task, they spare a shuffle of all lines.
    found = reduce(DataFrame.union, parts).join(F.broadcast(digests), "digest")
    return found.groupBy("doc_id", "license").agg(F.count_distinct("place").alias("n_places"))
