"""Web archives in WARC 1.1, compressed with a shared Zstandard dictionary.

Archives of small pages compress badly one record at a time, because each
record has to repeat what all pages have in common. The writer therefore
builds a dictionary from a sample of the records, puts it into a skippable
frame at the start of each archive, and compresses every record in a frame of
its own: any record can be read alone, and each file can be read without
anything beside it.

Pages with equal payloads are stored once. The one with the smallest id
becomes a ``response`` record and the others ``revisit`` records that refer to
it.

Tasks write their archives to a folder that all executors share, under a name
no other attempt uses. The table of archives lists those of committed tasks
only, so a lost executor or a repeated task leaves no doubled records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.sampling import even_sample
from pulsekit.session import checkpoint_dir, stage

DICTIONARY_FRAME = 0x184D2A5D
_RECORD_ID = "<urn:page:{}>"
_READ = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def train_dictionary(pages: DataFrame, samples: int = 512, sample_chars: int = 8192, size: int = 65_536) -> bytes:
    """A Zstandard dictionary from the first ``sample_chars`` of up to ``samples`` pages, an even sample by id.

    Returns no bytes if there is too little text to build one; archives are
    then compressed without a dictionary.
    """
    # The ids are chosen first, so that only the chosen pages' html is brought together.
    chosen = even_sample(pages.select("page_id"), "page_id", samples).distinct()
    rows = (
        pages.where(F.length("html") > 0).join(F.broadcast(chosen), "page_id", "left_semi")
        .select(F.substring("html", 1, sample_chars).alias("html")).limit(samples).collect()
    )
    try:
        texts = [_http_headers(len(r["html"])) + r["html"].encode() for r in rows]
        return zstandard.train_dictionary(size, texts).as_bytes() if len(texts) >= 8 else b""
    except zstandard.ZstdError:
        return b""


def with_record_types(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``: the page whose equal payload is stored, else null.

    Only digests and ids are grouped, combined before the shuffle, so one
    payload on a third of all pages is no burden to any task; the join that
    brings the result back to the pages may split such a group.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html")).withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    stored = pages.select("page_id", html.alias("html")).where(F.octet_length("html") >= min_revisit_bytes).groupBy(
        F.sha1(F.encode("html", "UTF-8")).alias("digest")).agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first")
    revisits = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    return rows.join(stored, "digest", "left").select("page_id", "url", "html", revisits.alias("refers_to"))


def _http_headers(length: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers, whose length tells the payload's size, and no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = _http_headers(len(payload)) + (payload if refers_to is None else b"")
    target = re.sub(r"\s", "%20", url) if url else f"urn:page:{page_id}"
    headers = [
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_RECORD_ID.format(page_id)}",
        f"WARC-Target-URI: {target}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {_RECORD_ID.format(refers_to)}",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return ("WARC/1.1\r\n" + "\r\n".join(headers) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None, min_revisit_bytes: int = 0,
                   level: int = 6) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as ``.warc.zst`` files and return their table.

    One archive for each task; ``folder`` is a URI that every executor
    reaches. The result has ``path``, ``records`` and ``bytes``. Null html is
    an empty payload; a null url becomes one made from the page's id. Rows
    without an id are refused, as nothing could refer to their record. An
    empty table gives no archive. Other columns are not stored.
    """
    dictionary = train_dictionary(pages)
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _open_folder(folder)
        path, out, records, size = f"{root}/{uuid.uuid4().hex}.warc.zst", None, 0, 0
        compressor = zstandard.ZstdCompressor(
            level=level, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(path, compression=None)
                    if dictionary:
                        size += out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                size += out.write(compressor.compress(
                    _record(int(row.page_id), row.url, row.html.encode(), refers_to, stamp)))
                records += 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [records], "bytes": [size]})

    typed = with_record_types(pages.where("page_id is not null"), min_revisit_bytes)
    typed = typed.withColumn("refers_to", F.col("refers_to").cast("string"))  # pandas would turn nullable ids into floats
    return stage(typed.mapInPandas(write, "path string, records long, bytes long"), "archives")


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path that a Spark folder name stands for."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def read_records(raw: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in the chunks of one archive, one record in memory at a time."""
    chunks, data = iter(raw), b""
    decompressor = zstandard.ZstdDecompressor()

    def fill(n: int) -> bool:
        nonlocal data
        parts, have = [data], len(data)
        while have < n and (chunk := next(chunks, b"")):
            parts.append(chunk)
            have += len(chunk)
        data = b"".join(parts)
        return have >= n

    while fill(8):
        magic, length = struct.unpack("<II", data[:8])
        if magic == DICTIONARY_FRAME:
            fill(8 + length)
            decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + length]))
            data = data[8 + length:]
            continue
        frame, record = decompressor.decompressobj(), []
        while not frame.eof:
            record.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else next(chunks, b"")
            if not frame.eof and not data:
                raise ValueError("an archive ends inside a record")
        head, _, rest = b"".join(record).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, rest[:int(headers["Content-Length"])]


def _chunks(stream, size: int = 1 << 20) -> Iterator[bytes]:
    while chunk := stream.read(size):
        yield chunk


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of ``archives`` (a ``path`` column), each payload checked against its digest.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, for
    revisits too. A stored payload that doesn't fit its digest fails the job.
    """
    def page(record_id: str) -> int:
        return int(record_id.strip("<>").rpartition(":")[2])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = _open_folder(folder)
        for path in (p for batch in batches for p in batch["path"]):
            rows = []
            with files.open_input_stream(path, compression=None) as stream:
                for headers, block in read_records(_chunks(stream)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{path}: {headers['WARC-Record-ID']} doesn't fit its digest")
                    refers_to = page(headers["WARC-Refers-To"]) if kind == "revisit" else None
                    rows.append((page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], length, digest, kind,
                                 refers_to))
                    if len(rows) == 10_000:
                        yield _frame(rows)
                        rows = []
            yield _frame(rows)

    # One archive a task: they are large, and their table is small.
    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInPandas(read, _READ)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    df = pd.DataFrame(rows, columns=[c.split()[0] for c in _READ.split(", ")])
    return df.astype({"refers_to": "Int64"})


def archive_folder(df: DataFrame) -> str:
    """A new folder for archives beside the session's other staged results."""
    return f"{checkpoint_dir(df.sparkSession)}/pulsekit-archives/{uuid.uuid4().hex}"
