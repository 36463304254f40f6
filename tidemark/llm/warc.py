"""Web archives (WARC) with one Zstandard frame per record and a shared dictionary.

An archive file starts with a skippable frame that holds the dictionary; every record follows as a
frame of its own. Spark's text writer stores the frames on any file system: the line separator it
puts between them is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import sample_of
from tidemark.sources.fs import scratch_path
from tidemark.sources.raw import read_source

#: Payloads from this size on are stored once; later copies refer to the first.
REVISIT_BYTES = 1000
#: Pages that the dictionary is trained on at most, and the bytes of each that count.
DICTIONARY_PAGES, PAGE_BYTES, DICTIONARY_BYTES = 500, 16_384, 65_536

_DICTIONARY, _FRAME = 0x184D2A5D, 0xFD2FB528
_BETWEEN = "P*M\x18\x00\x00\x00\x00"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "<urn:page:{}>"


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a bounded sample of pages, empty if they are too few to learn from."""
    sample = sample_of(pages.where("html is not null").select("page_id", "html"), DICTIONARY_PAGES, "page_id").select(F.substring("html", 1, PAGE_BYTES).alias("html"))
    parts = [r["html"].encode("utf-8") for r in sample.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes() if len(parts) >= 10 else b""
    except zstandard.ZstdError:
        return b""


def build_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without payload if ``refers_to`` names another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _ID.format("" if page_id is None else page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _ID.format(refers_to)}
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    head, found, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8").split("\r\n")
    if not found or any(": " not in line for line in lines):
        raise ValueError(f"malformed headers: {head[:200]!r}")
    return first, dict(line.split(": ", 1) for line in lines), rest


def parse_record(data: bytes) -> dict:
    """The fields of a record. Raises ValueError if its version, lengths or payload digest don't hold."""
    version, fields, rest = _headers(data)
    size = int(fields["Content-Length"])
    if not version.startswith("WARC/1.") or len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('WARC-Record-ID')} does not have the length it states")
    _, http, payload = _headers(rest[:size])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    if fields["WARC-Type"] == "response" and (len(payload) != int(http["Content-Length"]) or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not hold the payload it states")
    return {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload": payload if fields["WARC-Type"] == "response" else None,
        "payload_bytes": int(http["Content-Length"]), "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
    }


def _frame_end(data: memoryview, at: int) -> int:
    """Where the compressed frame at ``at`` ends, from its blocks' sizes."""
    checksum = data[at + 4] & 4
    at += zstandard.frame_header_size(data[at : at + 18])
    last = False
    while not last:
        if at + 3 > len(data):
            raise ValueError("the archive ends within a record")
        block = int.from_bytes(data[at : at + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)
    return at + (4 if checksum else 0)


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The records of an archive file, one at a time."""
    data, at, reader = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        if at + 8 > len(data):
            raise ValueError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == _DICTIONARY and size:
                held = bytes(data[at + 8 : at + 8 + size])
                held = zstandard.decompress(held) if held[:4] == struct.pack("<I", _FRAME) else held
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            at += 8 + size
        elif magic == _FRAME:
            end = _frame_end(data, at)
            yield reader.decompress(data[at:end])
            at = end
        else:
            raise ValueError(f"no frame starts at byte {at}")


def payload_columns(html: str = "html") -> tuple[Column, Column]:
    whole = F.coalesce(F.col(html), F.lit(""))
    return F.octet_length(whole).cast("long").alias("size"), F.sha1(whole.cast("binary")).alias("digest")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for every row of (page_id, url, html) to archive files under the new folder ``path``.

    Of rows with equal payloads of 1,000 bytes or more, those with the largest ``page_id`` hold the payload
    and the others refer to it. A NULL ``html`` is an empty payload. A row without ``page_id`` holds its own.
    """
    rows = pages.select("page_id", "url", "html", *payload_columns())
    first = rows.where(f"size >= {REVISIT_BYTES} and page_id is not null").groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    marked = rows.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))).drop("first")
    dictionary = train_dictionary(pages)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(level=3, write_checksum=True, dict_data=own)
        frames = lambda made: pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["frame"])
        yield frames([struct.pack("<II", _DICTIONARY, len(dictionary)) + dictionary])
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200).to_pylist()
                yield frames([writer.compress(build_record(r["page_id"], r["url"], (r["html"] or "").encode("utf-8"), r["size"], r["digest"], r["refers_to"])) for r in part])

    marked.mapInArrow(pack, "frame binary").select(F.col("frame").cast("string")).write.option("lineSep", _BETWEEN).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archive files under ``path``, with their headers, lengths and digests checked."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"page_id": pa.int64(), "url": pa.string(), "payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
        batch_of = lambda made: pa.RecordBatch.from_pylist(made, pa.schema(list(types.items())))
        for batch in batches:
            for archive in batch["content"]:
                made = []
                for record in read_frames(archive.as_py()):
                    made.append(parse_record(record))
                    if len(made) == 200:
                        yield batch_of(made)
                        made = []
                yield batch_of(made)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(unpack, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared work folder, and return what the archives say of each."""
    path = scratch_path(spark, "archives")
    write_archives(read_source(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
