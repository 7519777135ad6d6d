"""Web archives (WARC 1.1) with Zstandard compression, written and read by Spark tasks.

An archive begins with a skippable frame that holds a compression dictionary; after it, every
record is a frame of its own. The reader loads the dictionary, decodes frame by frame, and checks
each record's version line, headers, block length, closing line breaks and payload digest. A
payload is stored once: later finds of it are revisit records that refer to the response.

Defined cases: a null html is an empty payload. A null url leaves the target header out. A page
without a page_id has a record id that ends in "unknown", and no other record refers to it. Broken
archives raise ``BrokenArchive`` with file and byte, since a record that can't be trusted must not
pass unseen. Rows of the input that repeat are written as often as they occur.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrelay.llm.tables import corpus_table, keep, utf8
from feedrelay.session import new_work_path

#: Magic numbers of a dictionary's skippable frame and of a compressed frame.
DICTIONARY_FRAME, DATA_FRAME = 0x184D2A5D, 0xFD2FB528
#: Pages to train the dictionary on, at most, and bytes of each that are looked at.
DICTIONARY_PAGES, DICTIONARY_PAGE_BYTES = 400, 16_384
DICTIONARY_BYTES = 65_536
#: A payload shorter than this is stored again rather than referred to.
LEAST_SHARED_BYTES = 1000
#: An archive that reaches this size is closed and another one begun.
ARCHIVE_BYTES = 1 << 30
CHUNK = 1 << 20
RECORD_ID = "<urn:x-page:%s>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class BrokenArchive(ValueError):
    """An archive that doesn't follow the format, or whose content doesn't match its headers."""


def open_file(path: str, mode: str) -> BinaryIO:
    """A stream on a file of any store that the path's scheme names."""
    store, place = pyarrow.fs.FileSystem.from_uri(path)
    return store.open_input_stream(place) if mode == "read" else store.open_output_stream(place)


def record_bytes(page_id: str, url: str | None, payload: bytes, digest: str, size: int, refers_to: str | None, date: str) -> bytes:
    """One record. A revisit repeats the reply's header with its length, but not its payload."""
    reply = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    block = reply if refers_to is not None else reply + payload
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": RECORD_ID % page_id, "WARC-Date": date,
               "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    if url:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        headers |= {"WARC-Refers-To": RECORD_ID % refers_to, "WARC-Profile": REVISIT_PROFILE}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for payloads like the samples; empty if they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(records: DataFrame, folder: str, dictionary: bytes, date: str) -> DataFrame:
    """Write records (page_id, url, payload, digest, size, refers_to) into archives below ``folder``;
    returns (file, records). Every attempt at a task has files of its own, and only those of the
    attempt that succeeded are returned."""
    # Ids travel as text, since pandas turns whole numbers beside nulls into inexact ones.
    records = records.withColumn("page_id", F.coalesce(F.col("page_id").cast("string"), F.lit("unknown"))).withColumn(
        "refers_to", F.col("refers_to").cast("string"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        out, path, written, count = None, "", 0, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    path, written, count = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = open_file(path, "write")
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                frame = compressor.compress(record_bytes(row.page_id, row.url, row.payload, row.digest, row.size, row.refers_to, date))
                out.write(frame)
                written, count = written + len(frame), count + 1
                if written >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"file": [path], "records": [count]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [path], "records": [count]})

    store, place = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(place, recursive=True)
    return keep(records.mapInPandas(write, "file string, records bigint"), "archive-files")


def _frames(stream: BinaryIO, name: str) -> Iterator[tuple[int, bytes]]:
    """(byte in the file, content) of each record's frame."""
    head = stream.read(8)
    if len(head) < 8 or struct.unpack("<I", head[:4])[0] != DICTIONARY_FRAME:
        raise BrokenArchive(f"{name}: no dictionary frame at its start")
    size = struct.unpack("<I", head[4:])[0]
    dictionary = stream.read(size)
    if len(dictionary) < size:
        raise BrokenArchive(f"{name}: its dictionary is cut off")
    if dictionary[:4] == struct.pack("<I", DATA_FRAME):  # the dictionary may itself be compressed
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    at, rest = 8 + size, stream.read(CHUNK)
    while rest:
        frame, content, used = reader.decompressobj(), io.BytesIO(), 0
        while not frame.eof:
            if not rest and not (rest := stream.read(CHUNK)):
                raise BrokenArchive(f"{name}: the record at byte {at} is cut off")
            try:
                content.write(frame.decompress(rest))
            except zstandard.ZstdError as error:
                raise BrokenArchive(f"{name}: the record at byte {at} can't be decoded: {error}") from error
            used += len(rest) - len(frame.unused_data)
            rest = frame.unused_data
        yield at, content.getvalue()
        at += used
        rest = rest or stream.read(CHUNK)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {name.strip().decode().lower(): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def parse_record(record: bytes, where: str) -> dict:
    """The record's fields, once its form, lengths and digest have been found right."""
    head, blank, block = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    headers = _headers(lines)
    if not blank or not version.startswith(b"WARC/1."):
        raise BrokenArchive(f"{where}: not a WARC record")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise BrokenArchive(f"{where}: without {', '.join(sorted(missing))}")
    if not headers["content-length"].isdigit() or len(block) != int(headers["content-length"]) + 4 or not block.endswith(b"\r\n\r\n"):
        raise BrokenArchive(f"{where}: its block isn't as long as its header says")
    reply, blank, payload = block[:-4].partition(b"\r\n\r\n")
    size = _headers(reply.partition(b"\r\n")[2]).get("content-length", "")
    kind, digest = headers["warc-type"], headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response" and (str(len(payload)) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise BrokenArchive(f"{where}: its payload doesn't match its length or digest")
    return {"record_id": headers["warc-record-id"], "record_type": kind, "target_uri": headers.get("warc-target-uri"),
            "refers_to": headers.get("warc-refers-to"), "payload_digest": digest, "payload_bytes": int(size or 0), "payload": payload}


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the archives named in ``files`` (file), each archive read by one task."""
    columns = {"record_id": "string", "record_type": "string", "target_uri": "string", "refers_to": "string",
               "payload_digest": "string", "payload_bytes": "bigint"} | ({"payload": "binary"} if with_payload else {})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["file"]:
                rows, size = [], 0
                with open_file(name, "read") as stream:
                    for at, content in _frames(stream, name):
                        record = parse_record(content, f"{name}, byte {at}")
                        rows.append([record[c] for c in columns])
                        size += len(content) if with_payload else 500
                        if size >= 16 * CHUNK:
                            yield pd.DataFrame(rows, columns=[*columns])
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=[*columns])

    schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    return files.select("file").repartition(max(1, files.count())).mapInPandas(read, schema)


def archive_pages(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, html) as archives below ``folder``; returns (file, records). Of
    pages with equal payloads that are long enough, the one with the largest page_id holds it."""
    rows = pages.select("page_id", "url", utf8(F.col("html")).alias("payload")).withColumn(
        "size", F.octet_length("payload").cast("bigint")).withColumn("digest", F.sha1("payload"))
    shared = keep(rows.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "shared-payloads")
    refers_to = F.when((F.col("size") >= LEAST_SHARED_BYTES) & ~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder"))
    rows = rows.join(shared, "digest", "left").withColumn("refers_to", refers_to).drop("holder").withColumn(
        "payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))
    sample = pages.select(F.substring(utf8(F.col("html")), 1, DICTIONARY_PAGE_BYTES).alias("part")).limit(DICTIONARY_PAGES)
    return write_archives(rows, folder, train_dictionary([bytes(r.part) for r in sample.collect()]), date)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored page as its archive record tells it, after all were archived and read back."""
    files = archive_pages(corpus_table(spark, tables_dir, "pages"), new_work_path(spark, "archives"))
    number = lambda column: F.regexp_extract(column, r"(-?\d*)[^:]*>$", 1).try_cast("bigint")
    return read_archives(files, with_payload=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
