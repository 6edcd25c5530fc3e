"""Web archives packed in ZIP files: written from pages, read back by byte ranges.

A package holds one WARC file of separately compressed records and an index of
their positions, both stored without further compression.  The reader finds the
members through the central directory (ZIP64 included), reads the index, and
fetches records by range, so nothing is extracted and a large package is shared
between tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import checkpoint

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.jsonl"
#: Bytes of records that one read fetches.
RANGE = 4_000_000
#: Ranges that a task reads one after another when there are more than the cores need.
RANGES_PER_TASK = 64


def open_store(path: str):
    """File system and path inside it for a local path or any URI that Arrow knows."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: the response with its payload, or a revisit that names the response with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
            "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if url:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, package_bytes: int = 64_000_000, min_revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z", page_id: str = "page_id", url: str = "url",
                   page: str = "html") -> DataFrame:
    """Write a record per row of ``pages`` and return the packages: ``path, n_records``.

    Of the pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest id is stored and the others revisit it.  A null page has an
    empty payload.  Each task writes packages of its own under ``folder``; a
    repeated task writes new ones, and only those returned are complete.
    """
    payload = F.encode(F.coalesce(F.col(page), F.lit("")), "utf-8")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.select("*", F.sha1("payload").alias("sha1"))
    stored = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("sha1").agg(F.max("page_id").alias("stored"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, inside = open_store(folder)
        store.create_dir(inside, recursive=True)
        records = (r for batch in batches for r in batch.itertuples(index=False))
        record = next(records, None)
        while record is not None:
            name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(f"{inside}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(WARC_MEMBER, "w", force_zip64=True) as member:
                    while record is not None and at < package_bytes:
                        digest = base64.b32encode(bytes.fromhex(record.sha1)).decode()
                        refers_to = None if pd.isna(record.stored) or record.stored == record.page_id else int(record.stored)
                        data = gzip.compress(warc_record(record.page_id, record.url, record.payload, digest, refers_to, date), 6, mtime=0)
                        member.write(data)
                        index.append(json.dumps({"offset": at, "length": len(data)}))
                        at += len(data)
                        record = next(records, None)
                package.writestr(INDEX_MEMBER, "\n".join(index))
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "n_records": [len(index)]})

    return checkpoint(rows.join(stored, "sha1", "left").mapInPandas(write, "path string, n_records long"))


def zip_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Begin and length of the data of each stored member of a ZIP file, from its central directory."""
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, length, begin = struct.unpack("<H2L", tail[end + 10 : end + 20])
    if count == 0xFFFF or length == 0xFFFFFFFF or begin == 0xFFFFFFFF:
        wide_at = struct.unpack("<Q", file.read_at(20, tail_at + end - 20)[8:16])[0]
        length, begin = struct.unpack("<2Q", file.read_at(56, wide_at)[40:56])
    directory, members, at = file.read_at(length, begin), {}, 0
    while directory[at : at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<2L3H", directory, at + 20)
        header, = struct.unpack_from("<L", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra, at = directory[at + 46 + n_name : at + 46 + n_name + n_extra], at + 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:  # 64-bit values stand only for the fields that overflow, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method == 0:
            local = struct.unpack("<2H", file.read_at(4, header + 26))
            members[name] = (header + 30 + sum(local), packed)
    return members


def _ranges(path: str) -> Iterator[tuple[str, int, int]]:
    """Byte ranges of about RANGE that hold whole records of a package."""
    store, inside = open_store(path)
    with store.open_input_file(inside) as file:
        members = zip_members(file, file.size())
        base, _ = members[WARC_MEMBER]
        at, length = members[INDEX_MEMBER]
        begin = end = 0
        for line in file.read_at(length, at).splitlines():
            entry = json.loads(line)
            if entry["offset"] - begin >= RANGE:
                yield path, base + begin, end - begin
                begin = entry["offset"]
            end = entry["offset"] + entry["length"]
        if end > begin:
            yield path, base + begin, end - begin


def _records(data: bytes) -> Iterator[tuple]:
    """The records in consecutive gzip members."""
    while data:
        unpacker = zlib.decompressobj(31)
        record = unpacker.decompress(data) + unpacker.flush()
        data = unpacker.unused_data
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
        http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"record {fields['WARC-Record-ID']} doesn't match its digest")
        yield (fields["WARC-Type"], fields["WARC-Record-ID"].strip("<>"), fields.get("WARC-Target-URI"),
               fields.get("WARC-Refers-To", "").strip("<>") or None, digest, size, payload)


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the packages at ``path``.

    Returns ``record_type, record_id, url, refers_to, payload_digest,
    payload_bytes`` and, if wanted, ``payload`` (empty for revisits).  A response
    whose payload doesn't match its digest is an error.
    """
    schema = "record_type string, record_id string, url string, refers_to string, payload_digest string, payload_bytes long"
    names = [field.split()[0] for field in schema.split(", ")] + ["payload"] * payloads

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                yield pd.DataFrame(_ranges(path), columns=["path", "begin", "length"])

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, begin, length in batch.itertuples(index=False):
                store, inside = open_store(path)
                with store.open_input_file(inside) as file:
                    rows = [r[: len(names)] for r in _records(file.read_at(length, begin))]
                yield pd.DataFrame(rows, columns=names)

    ranges = checkpoint(packages.select("path").mapInPandas(locate, "path string, begin long, length long"))
    # The rows are tiny, but each stands for much to read: without a number they would all be merged into one task.
    n_ranges, cores = ranges.count(), packages.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(1, min(n_ranges, max(4 * cores, n_ranges // RANGES_PER_TASK)))
    return ranges.repartitionByRange(n_tasks, "path", "begin").mapInPandas(fetch, schema + ", payload binary" * payloads)
