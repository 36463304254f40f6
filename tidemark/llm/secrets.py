"""Credentials in texts: assignments, access keys and hex strings by pattern, keys and signed tokens by structure.

A string that only looks like base64 or hex is decoded, and reported as a key or a token when what
it holds is built like one: lengths that nest and end where they should, or a token header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.raw import read_source

BASE_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("signed_token", "pem_key", "base64_key", "hex_key")
KINDS = BASE_KINDS + CONFIRMED_KINDS

_NAMES = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_RUN = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_HEX_KEY = re.compile(r"(?:[0-9a-f]{2}){32,}|(?:[0-9A-F]{2}){32,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: A line's end, as it is or written out as in JSON.
_BREAK = r"(?:[ \t]*+\r?\n[ \t]*+|(?:\\+r)?\\+n)"
_PEM = re.compile(rf"-----BEGIN ([A-Z ]*PRIVATE KEY)-----{_BREAK}*+((?:[A-Za-z][A-Za-z-]*+:[^\n\\]*+{_BREAK}++)*+)((?:[A-Za-z0-9+/=\s]|\\+[nrt/])++)-----END \1-----")
_ENCRYPTED = re.compile(r"Proc-Type:\s*4,\s*ENCRYPTED\b.*DEK-Info:\s*[A-Z0-9-]+,\s*[0-9A-F]{16}", re.IGNORECASE | re.DOTALL)
_NEXT_LINE = re.compile(rf"{_BREAK}([A-Za-z0-9+/]+)={{0,2}}")

_INTEGER, _BYTES, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30
#: Object ids of password-based encryption start so (1.2.840.113549.1.5 and 1.2.840.113549.1.12.1).
_ENCRYPTIONS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) fields that ``data`` is made of, or None if their lengths don't add up."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at : at + wide], "big"), at + wide
        if at + size > len(data):
            return None
        out.append((tag, data[at : at + size]))
        at += size
    return out


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is built like a private key in one of the usual encodings."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):
            if at + 4 > len(data):
                return False
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 <= len(data)
    outer = _fields(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE or not (inner := _fields(outer[0][1])):
        return False
    tags = [tag for tag, _ in inner]
    if tags[:3] == [_INTEGER, _SEQUENCE, _BYTES]:
        return bool((kind := _fields(inner[1][1])) and kind[0][0] == _OBJECT_ID)
    if tags[:2] == [_SEQUENCE, _BYTES] and len(tags) == 2:
        return bool((kind := _fields(inner[0][1])) and kind[0][0] == _OBJECT_ID and kind[0][1].startswith(_ENCRYPTIONS))
    return len(tags) >= 6 and set(tags[:6]) == {_INTEGER} or tags[:2] == [_INTEGER, _BYTES] and inner[0][1] == b"\x01"


def _decode(text: str, urlsafe: bool = False) -> bytes:
    text = re.sub(r"\\+[nrt]|[\s=\\]", "", text)
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), b"-_" if urlsafe else None)
    except binascii.Error:
        return b""


def is_pem_key(headers: str, body: str) -> bool:
    """Whether the lines between PEM marks hold a private key; an encrypted one is told by its headers."""
    data = _decode(body)
    return bool(data) if _ENCRYPTED.search(headers) else is_private_key(data)


def wrapped_key(text: str, start: int, end: int) -> tuple[int, int] | None:
    """Span of the private key whose first base64 line is ``text[start:end]``, if it goes on in lines no wider."""
    if text[max(0, start - 1) : start + 1] in ("\\n", "\\r", "\\t"):
        start += 1
    lines, width = [text[start:end]], end - start
    head = _decode(lines[0])
    need = float("inf")
    if not head.startswith(b"openssh-key-v1\0"):
        wide = head[1] & 0x7F if len(head) > 8 and head[1] & 0x80 else 0
        if len(head) <= 8 or head[0] != _SEQUENCE or wide > 4 or head[2 + wide] not in (_INTEGER, _SEQUENCE):
            return None
        need = -(-4 * (2 + wide + (int.from_bytes(head[2 : 2 + wide]) if wide else head[1])) // 3)
    got = width
    while got < need and len(lines[-1]) == width and (line := _NEXT_LINE.match(text, end)) and len(line[1]) <= width:
        lines.append(line[1])
        got, end = got + len(line[1]), line.end()
    return (start, end) if len(lines) > 1 and is_private_key(_decode("".join(lines))) else None


def is_token_header(text: str) -> bool:
    """Whether ``text`` is the base64url form of a JSON object that names an algorithm."""
    try:
        header = json.loads(_decode(text, True))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding, by start and then kind; positions are code points, ends exclusive."""
    if not text:
        return []
    found = []
    small = text.lower()
    if any(name in small for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    if "eyJ" in text:
        found += [("signed_token", *m.span()) for m in _TOKEN.finditer(text) if is_token_header(m[1])]
    if "PRIVATE KEY-----" in text:
        found += [("pem_key", *m.span()) for m in _PEM.finditer(text) if is_pem_key(m[2], m[3])]
    for run in _RUN.finditer(text):
        found += [("hex", *m.span()) for m in _HEX.finditer(text, *run.span())]
        found += [("hex_key", *m.span()) for m in _HEX_KEY.finditer(text, *run.span()) if is_private_key(bytes.fromhex(m[0]))]
        if is_private_key(_decode(run[0])):
            found.append(("base64_key", *run.span()))
        elif wrapped := wrapped_key(text, *run.span()):
            found.append(("base64_key", *wrapped))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan(docs: DataFrame, keep: list[str]) -> DataFrame:
    """For every row of ``docs``: its columns ``keep`` as the struct ``row``, and ``found``, an array of (kind, start, end).

    Text that is NULL or empty has no findings.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t.as_py())] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(found, pa.list_(span))], ["row", "found"])

    rows = docs.select(F.struct(*keep).alias("row"), "text")
    return rows.mapInArrow(search, f"row {rows.schema['row'].dataType.simpleString()}, found array<struct<kind: string, start: bigint, end: bigint>>")


def _joined(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = F.col("found")
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter(found, lambda s: s["kind"].isin(*BASE_KINDS))
    return scan(read_source(spark, folder, "documents"), ["doc_id"]).select(
        "row.doc_id", *map(count, BASE_KINDS), F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(found).alias("spans"),
    )
