"""Derive linked WARC records from web responses.

Each response gives a ``metadata`` record, which lists where it came from and
what it held, and a ``conversion`` record with its plain text.  Both refer to
the response by its record id and repeat its address, date and digests.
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

from tidemark.llm.words import map_slices

RESPONSE = ["record_id", "target_uri", "date", "http_headers", "payload"]
_SCHEMA = "record_id string, warc_type string, refers_to string, target_uri string, date string, content_type string, source_digest string, block_digest string, headers string, block string"
_HIDING = re.compile(r"<!--|<(script|style|head|noscript|template)\b", re.I)
_ENDS = {"": re.compile("-->")} | {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "head", "noscript", "template")}
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|header|footer|nav|pre|blockquote|td|th)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_BLANKS = re.compile(r"[ \t\r\f\v\xa0]+")
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile("</title", re.I)


def digest(block: bytes) -> str:
    """A labelled SHA-1 digest in base 32, as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _without_hidden(page: str) -> str:
    """The page without comments, scripts and the like; what has no end stays, and its end is looked for only once."""
    kept, done, at, endless = [], 0, 0, set()
    while begin := _HIDING.search(page, at):
        tag, at = (begin[1] or "").lower(), begin.end()
        end = None if tag in endless else _ENDS[tag].search(page, at)
        if end is None:
            endless.add(tag)
        else:
            kept += [page[done : begin.start()], " "]
            done = at = end.end()
    return "".join([*kept, page[done:]])


def _tags_replaced(tag: re.Pattern, by: str, page: str) -> str:
    """Replace tags; after the last ``>`` there is none to look for."""
    last = page.rfind(">") + 1
    return tag.sub(by, page[:last]) + page[last:]


def page_title(page: str) -> str | None:
    begin = _TITLE.search(page, 0, page.rfind(">") + 1)
    end = begin and _TITLE_END.search(page, begin.end())
    return " ".join(html.unescape(page[begin.end() : end.start()]).split()) if end else None


def plain_text(page: str) -> str:
    """The visible text, one line per block element."""
    page = html.unescape(_tags_replaced(_TAG, "", _tags_replaced(_BREAK, "\n", _without_hidden(page))))
    return "\n".join(line for x in _BLANKS.sub(" ", page).split("\n") if (line := x.strip()))


def _record(kind: str, source: dict, block: str, content_type: str, source_digest: str) -> dict:
    data = block.encode("utf-8", "replace")
    own = {
        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source['record_id']}')}>", "warc_type": kind, "refers_to": source["record_id"], "target_uri": source["target_uri"],
        "date": source["date"], "content_type": content_type, "source_digest": source_digest, "block_digest": digest(data),
    }
    lines = [("WARC-Type", kind), ("WARC-Record-ID", own["record_id"]), ("WARC-Refers-To", source["record_id"]), ("WARC-Target-URI", source["target_uri"]), ("WARC-Date", source["date"]),
             ("WARC-Block-Digest", own["block_digest"]), ("Content-Type", content_type), ("Content-Length", len(data))]
    return own | {"headers": "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines if v is not None), "block": block}


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records per response, linked by ``refers_to``.

    ``responses`` has the columns ``record_id``, ``target_uri``, ``date``,
    ``http_headers`` and ``payload`` (text); others are ignored.  A null
    payload is empty and nulls elsewhere leave their header out.  Record ids
    follow from the response's, so a repeated response repeats its records.
    """

    def run(batch):
        found = []
        for source in batch.to_pylist():
            page = source["payload"] or ""
            kept = digest(page.encode("utf-8", "replace"))
            fields = [("sourceURI", source["target_uri"]), ("sourcePayloadDigest", kept), ("sourceLength", len(page.encode("utf-8", "replace"))), ("title", page_title(page))]
            fields += [("sourceHeader", x.strip()) for x in (source["http_headers"] or "").splitlines() if x.strip()]
            found.append(_record("metadata", source, "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None), "application/warc-fields", kept))
            found.append(_record("conversion", source, plain_text(page), "text/plain", kept))
        names = [x.split()[0] for x in _SCHEMA.split(", ")]
        return pa.record_batch([pa.array([x[n] for x in found], pa.string()) for n in names], names=names)

    return map_slices(responses.select(*[F.col(c).cast("string").alias(c) for c in RESPONSE]), run, _SCHEMA, "payload")
