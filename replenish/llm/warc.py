"""WARC derivatives: metadata and plain-text conversion records from captured responses.

Each response gives a ``metadata`` record with what its HTTP message says (status,
headers, title, outgoing links) and, if it holds text, a ``conversion`` record with
that text. Both refer to the response by its record id and keep its target,
date, headers and payload digest, so any line of text can be traced to its capture.
The digest is that of the payload as sent, without the marks of a chunked transfer;
the text is read from the unpacked payload.
Reruns give the same ids.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame

#: Elements that are skipped whole, those whose text isn't shown, and those that end a line.
SKIPPED = {"script", "style"}
HIDDEN = {"noscript", "template", "svg"}
HEAD_PARTS = {"title", "meta", "link", "base", *SKIPPED, *HIDDEN}
LINE_ENDS = {"br", "p", "div", "li", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "table", "article", "section",
             "header", "footer", "nav", "blockquote", "pre"}
NAME = re.compile(r"/?[a-zA-Z][^\s/>]*")
HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CLOSE = {name: re.compile(rf"</{name}\s*>", re.I) for name in {"title", *SKIPPED, *HIDDEN}}

RECORD = ("record_id string, warc_type string, refers_to string, target_uri string, date string, content_type string, "
          "source_headers map<string,string>, source_digest string, block_digest string, block string, record binary")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode("ascii")


def parse_response(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers by lower-case name (repeated ones joined by a comma) and payload."""
    head, _, body = message.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return status, headers, body


def without_chunks(body: bytes) -> bytes:
    """The payload of a chunked body; a body that isn't chunked after all stays as it is."""
    parts, at = [], 0
    while at < len(body):
        end = body.find(b"\r\n", at, at + 1000)
        size = re.fullmatch(rb"\s*([0-9a-fA-F]{1,15})\s*(?:;.*)?", body[at:end], re.S) if end >= 0 else None
        if not size:
            return b"".join(parts) if parts else body
        n = int(size[1], 16)
        if not n:
            break
        parts.append(body[end + 2:end + 2 + n])
        at = end + 4 + n
    return b"".join(parts)


def decompressed(payload: bytes, encodings: str) -> bytes:
    """Undo gzip and deflate. Damaged data gives what could be read, other encodings and plain data stay as they are."""
    for encoding in reversed([e.strip().lower() for e in encodings.split(",")]):
        if encoding in ("gzip", "x-gzip") and payload[:2] == b"\x1f\x8b":
            payload = _inflated(payload, 31)
        elif encoding == "deflate":
            payload = _inflated(payload, 15) or _inflated(payload, -15) or payload
    return payload


def _inflated(data: bytes, window: int) -> bytes:
    parts = []
    while data:  # gzip data can have several members
        stream = zlib.decompressobj(window)
        try:
            for start in range(0, len(data), 65536):
                parts.append(stream.decompress(data[start:start + 65536]))
                if stream.eof:
                    break
        except zlib.error:
            break
        if not stream.eof or window != 31:
            break
        data = stream.unused_data + data[start + 65536:]
    return b"".join(parts)


def decode_payload(body: bytes, content_type: str) -> str:
    charset = re.search(r"charset=[\"']?([\w.:-]+)", content_type, re.I)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # an unknown name
        return body.decode("utf-8", "replace")


def read_page(page: str) -> tuple[str, str | None, list[str]]:
    """Readable text of an HTML page with one line per block, its title, and the targets of its links in order.

    One pass from tag to tag, so the time grows with the page however broken it
    is. A tag ends at its first ``>``. Elements that are never closed hide nothing.
    """
    text, links, title = [], [], None
    never_closed: set[str] = set()
    hidden = ""  # the element whose text isn't shown

    def end_of(name: str, start: int) -> re.Match | None:
        found = None if name in never_closed else CLOSE[name].search(page, start)
        if not found:
            never_closed.add(name)
        return found

    at, end = 0, -1
    while (tag := page.find("<", at)) >= 0:
        if not hidden:
            text.append(page[at:tag])
        if end < tag:
            end = page.find(">", tag)
        if end < 0:
            at = tag
            break
        if page.startswith("<!--", tag) and "--" not in never_closed:
            close = page.find("-->", tag + 4)
            if close >= 0:
                text.append(" ")
                at = close + 3
                continue
            never_closed.add("--")
        named = NAME.match(page, tag + 1, end)
        if not named:
            if page[tag + 1] in "!?/":
                at = end + 1
            else:  # a plain < in the text
                text.append("" if hidden else "<")
                at = tag + 1
            continue
        name, at = named[0].lower(), end + 1
        if hidden == "head" and name.lstrip("/") not in HEAD_PARTS or hidden and name == f"/{hidden}":
            hidden = ""
        if name in SKIPPED or name == "title":
            if close := end_of(name, at):
                if name == "title" and title is None:
                    title = " ".join(html.unescape(page[at:close.start()]).split())
                text.append(" ")
                at = close.end()
        elif name == "head" or name in HIDDEN and not hidden and end_of(name, at):
            hidden = name
            text.append(" ")
        elif name == "a" and (href := HREF.search(page, named.end(), end)):
            links.append(html.unescape(href[1] or href[2] or href[3] or "").strip())
        if name.lstrip("/") in LINE_ENDS and not hidden:
            text.append("\n")
    if not hidden:
        text.append(page[at:])
    lines = (" ".join(line.split()) for line in html.unescape("".join(text)).split("\n"))
    return "\n".join(line for line in lines if line), title, links


def derive(record_id: str, target: str, date: str, message: bytes) -> Iterator[tuple]:
    """The derived records of one response, as rows of RECORD."""
    status, headers, body = parse_response(message)
    kind = headers.get("content-type", "")
    is_html, is_text = "html" in kind.lower(), kind.lower().startswith("text/")
    payload = without_chunks(body) if "chunked" in headers.get("transfer-encoding", "").lower() else body
    page = decode_payload(decompressed(payload, headers.get("content-encoding", "")), kind) if is_html or is_text else ""
    fields = [("status", status), *((f"http-{k}", v) for k, v in headers.items())]
    if is_html:
        page, title, links = read_page(page)
        fields += [("title", title)] if title is not None else []
        fields += [("outlink", _absolute(target, link)) for link in dict.fromkeys(links) if link]
    blocks = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields))]
    if is_html or is_text:
        blocks.append(("conversion", "text/plain; charset=utf-8", page))
    source = digest(payload)
    for warc_type, content_type, block in blocks:
        raw = block.encode("utf-8", "replace")
        own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {warc_type}')}>"
        head = {"WARC-Type": warc_type, "WARC-Record-ID": own_id, "WARC-Refers-To": record_id,
                "WARC-Target-URI": target, "WARC-Date": date, "WARC-Source-Payload-Digest": source,
                "WARC-Block-Digest": digest(raw), "Content-Type": content_type, "Content-Length": str(len(raw))}
        lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
        record = b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + raw + b"\r\n\r\n"
        yield own_id, warc_type, record_id, target, date, content_type, headers, source, digest(raw), block, record


def _absolute(base: str, link: str) -> str:
    try:
        return urljoin(base, link)
    except ValueError:  # not a URL
        return link


def derivatives(responses: DataFrame) -> DataFrame:
    """Derived records of ``responses`` (``record_id``, ``target_uri``, ``date``, ``message``: the HTTP bytes).

    ``record`` is the whole WARC record; records one after another make a WARC
    file. A null or empty message gives a metadata record without headers;
    other nulls count as empty. Repeated responses give repeated records.
    """
    def rows(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        for batch in batches:
            for start in range(0, len(batch), 500):  # the output is larger than the input
                part = batch.iloc[start:start + 500]
                yield pd.DataFrame([r for x in part.itertuples(index=False) for r in derive(
                    x.record_id or "", x.target_uri or "", x.date or "", x.message or b"")], columns=names)

    return responses.selectExpr("record_id", "target_uri", "cast(date as string) date", "cast(message as binary) message"
                                ).mapInPandas(rows, RECORD)
