"""Build metadata and plain-text records from the responses of a web archive (WARC 1.1).

For every response two records come out: ``metadata`` (the response's HTTP headers, the page's
title, language and outgoing links as ``application/warc-fields``) and ``conversion`` (the page as plain text).  Both refer to the
response by its record id, keep its target, date and payload digest, and carry a digest of their
own block.  Record ids derive from the response's, so a repeated run gives the same records.

A NULL or empty payload gives empty text and no links.  Repeated responses give repeated records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WARC_COLUMNS = "record_id string, refers_to string, record_type string, target_uri string, record string"
ROWS_AT_ONCE = 256
_END = "\r\n"
_HIDDEN = re.compile(r"<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->|<(?:title)\b.*?</title\s*>", re.I | re.S)
_BREAKS = re.compile(r"<(?:/?(?:p|div|article|section|h[1-6]|li|ul|ol|tr|table|blockquote|pre|nav|header|footer)|br|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_SPACE = re.compile(r"[ \t\r\f\v ]+")
_LINES = re.compile(r" ?\n[ \n]*")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.I | re.S)
_LANGUAGE = re.compile(r"<html\b[^>]*\blang\s*=\s*[\"']?([A-Za-z-]+)", re.I)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line per block."""
    text = html.unescape(_TAG.sub("", _BREAKS.sub("\n", _HIDDEN.sub(" ", page))))
    return _LINES.sub("\n", _SPACE.sub(" ", text)).strip()


def page_fields(page: str) -> str:
    """Title, language and links of a page as ``name: value`` lines."""
    one_line = lambda s: " ".join(html.unescape(s).split())
    title, language = _TITLE.search(page), _LANGUAGE.search(page)
    rows = [("title", one_line(title[1]))] if title else []
    rows += [("language", language[1])] if language else []
    rows += [("outlink", one_line(a or b or c)) for a, b, c in _LINK.findall(page)]
    return "".join(f"{k}: {v}{_END}" for k, v in rows)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def record(kind: str, source: dict, media_type: str, block: str) -> tuple[str, str]:
    """Id and serialised form of a record made from the response ``source``."""
    raw = block.encode("utf-8", "replace")
    own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + ' ' + source['record_id'])}>"
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": own_id,
        "WARC-Refers-To": source["record_id"],
        "WARC-Target-URI": source["target_uri"],
        "WARC-Date": source["date"],
        "WARC-Refers-To-Payload-Digest": digest((source["payload"] or "").encode("utf-8", "replace")),
        "WARC-Block-Digest": digest(raw),
        "Content-Type": media_type,
        "Content-Length": str(len(raw)),
    }
    lines = "".join(f"{k}: {v}{_END}" for k, v in headers.items() if v is not None)
    return own_id, f"WARC/1.1{_END}{lines}{_END}{raw.decode('utf-8')}"


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records per response (record_id, target_uri, date, http_headers, payload); columns as in ``WARC_COLUMNS``.

    ``record`` is the whole record without the two line breaks that end it.
    """

    def build(batches):
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            out = []
            for source in batch.to_pylist():
                page = source["payload"] or ""
                for kind, media, block in (
                    ("metadata", "application/warc-fields", (source["http_headers"] or "") + page_fields(page)),
                    ("conversion", "text/plain", plain_text(page)),
                ):
                    own_id, text = record(kind, source, media, block)
                    out.append((own_id, source["record_id"], kind, source["target_uri"], text))
            columns = list(zip(*out)) or [()] * 5
            names = [c.split()[0] for c in WARC_COLUMNS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names)

    return responses.select("record_id", "target_uri", "date", "http_headers", "payload").mapInArrow(build, WARC_COLUMNS)


def write_archive(records: DataFrame, path: str) -> None:
    """Write records as compressed WARC files; every file stands alone."""
    (
        records.select(F.concat("record", F.lit(_END)).alias("value"))
        .write.option("lineSep", _END)
        .option("compression", "gzip")
        .text(path)
    )


def responses_of(pages: DataFrame, date: str) -> DataFrame:
    """Crawled pages (page_id, url, html) as archived responses, captured at ``date``.

    Ids are name-based, from the page's id and address.
    """
    name = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), F.col("url")))
    dashed = F.regexp_replace(name, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5")
    return pages.select(
        "page_id",
        F.concat(F.lit("<urn:uuid:"), dashed, F.lit(">")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.lit(date).alias("date"),
        F.lit(f"http-content-type: text/html; charset=utf-8{_END}").alias("http_headers"),
        F.col("html").alias("payload"),
    )
