"""Derived WARC records: metadata and plain text of archived web responses.

Each response gives two records that refer to it and to each other: a ``metadata`` record with its
title, links and original HTTP headers, and a ``conversion`` record with its text.  Both carry the
digest of the source's payload.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.I | re.S)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|title|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-z!?][^>]*>", re.I)
SCHEMA = "type string, record_id string, refers_to string, concurrent_to string, target_uri string, date string, content_type string, source_digest string, block_digest string, block string"


def plain_text(page: str) -> str:
    """Visible text, one line for each block element that has any."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _UNSEEN.sub("", page).replace("\n", " "))))
    return "\n".join(line for line in (" ".join(part.split()) for part in text.split("\n")) if line)


def digest(block: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block.encode()).digest()).decode()


def _metadata(headers: str, page: str) -> str:
    """``application/warc-fields`` with the title, each different link and the source's headers."""
    seen = _UNSEEN.sub("", page)
    title = _TITLE.search(seen)
    fields = [("title", html.unescape(title[1]))] if title else []
    fields += [("outlink", html.unescape(url)) for url in dict.fromkeys("".join(found) for found in _LINK.findall(seen)) if url]
    fields += [("http-header", line) for line in headers.splitlines() if line.strip()]
    return "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields)


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for source, uri, date, headers, page, known in zip(*(c.to_pylist() for c in batch.columns)):
            ids = [f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>" for kind in ("metadata", "conversion")]
            blocks = [_metadata(headers, page), plain_text(page)]
            for kind, own, other, content_type, block in zip(("metadata", "conversion"), ids, ids[::-1], ("application/warc-fields", "text/plain; charset=utf-8"), blocks):
                rows.append((kind, own, source, other, uri, date, content_type, known or digest(page), digest(block), block))
        if rows:
            yield pa.record_batch([pa.array(c, pa.string()) for c in zip(*rows)], [f.split()[0] for f in SCHEMA.split(", ")])


def derive(responses: DataFrame) -> DataFrame:
    """A ``metadata`` and a ``conversion`` record for every response.

    ``responses`` has ``record_id``, ``target_uri``, ``date``, ``http_headers``, ``body`` and
    ``payload_digest``; other columns are ignored.  A null digest is computed from the body.  Null
    bodies and headers count as empty, and give records with empty blocks.  Repeated responses give
    repeated records, which have the same identifiers.
    """
    empty = lambda name: F.coalesce(name, F.lit("")).alias(name)
    return responses.select("record_id", "target_uri", "date", empty("http_headers"), empty("body"), "payload_digest").mapInArrow(_derive, SCHEMA)


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC 1.1 files, one for each partition."""
    header = lambda name, column: F.when(F.col(column).isNotNull(), F.concat(F.lit(f"{name}: "), column, F.lit("\r\n"))).otherwise("")
    lines = [
        header("WARC-Type", "type"), header("WARC-Record-ID", "record_id"), header("WARC-Refers-To", "refers_to"),
        header("WARC-Concurrent-To", "concurrent_to"), header("WARC-Target-URI", "target_uri"), header("WARC-Date", "date"),
        header("WARC-Source-Payload-Digest", "source_digest"), header("WARC-Block-Digest", "block_digest"), header("Content-Type", "content_type"),
    ]
    record = F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit("\r\n\r\n"), "block")
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
