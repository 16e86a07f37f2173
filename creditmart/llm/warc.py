"""Web archives in WARC format, one Zstandard frame per record.

An archive begins with a skippable frame that holds the dictionary of all its other
frames. Any record can thus be decoded on its own. Pages whose payload another page
already has are written as `revisit` records, which refer to that page and leave the
payload out.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.exact_dedup import group_copies
from creditmart.llm.tables import stored
from creditmart.sources import lake

#: First bytes of the frame that holds the dictionary, and of all Zstandard frames.
DICTIONARY_MAGIC, FRAME_MAGIC = 0x184D2A5D, 0xFD2FB528
DICTIONARY_BYTES, SAMPLE_BYTES = 1 << 15, 1 << 21
#: Payload bytes after which a task starts another archive.
ARCHIVE_BYTES = 1 << 28

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


VERSIONS = ("WARC/1.0", "WARC/1.1")
#: Tasks that read archives; with more archives than that, each reads several.
MAX_TASKS = 10_000


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to=None, revisit: bool = False, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One record. The HTTP header tells the payload's length, also where a revisit leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("WARC-Profile", REVISIT if revisit else None),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _name(record_id: str | None) -> str | None:
    """What a record is called: the page_id for records written here, otherwise the whole identifier."""
    return (record_id or "").strip("<>").removeprefix("urn:page:") or None


def parse(raw: bytes) -> dict:
    """The fields of one record of any type; ValueError where its form, a length or the payload's digest is wrong.

    The payload is what follows the HTTP header, or the whole block of records that hold
    no HTTP, such as `warcinfo`. Bytes that are no UTF-8 are replaced. A payload in a
    transfer encoding is left as it is, and its length and digest aren't compared.
    """
    head, mark, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if version not in VERSIONS or not mark or len(rest) != int(fields.get("content-length", -1)) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"not a whole WARC record: {head[:200]!r}")
    payload, kind, http = rest[:-4], fields.get("warc-type"), {}
    if fields.get("content-type", "").startswith("application/http"):
        header, mark, payload = payload.partition(b"\r\n\r\n")
        http = {name.strip().lower(): value.strip() for name, _, value in (line.partition(b":") for line in header.split(b"\r\n")[1:])}
    revisit = kind == "revisit"
    size = int(http.get(b"content-length", len(payload)))
    algorithm, _, value = fields.get("warc-payload-digest", "").partition(":")
    own = hashlib.sha1(payload).hexdigest()
    digest = own if algorithm != "sha1" else value.lower() if len(value) == 40 else base64.b32decode(value).hex()
    encoded = b"transfer-encoding" in http
    if not mark or (payload if revisit else not encoded and (len(payload) != size or own != digest)):
        raise ValueError(f"payload does not match its header: {head[:200]!r}")
    return {
        "page_id": _name(fields.get("warc-record-id")),
        "url": fields.get("warc-target-uri"),
        "payload": None if revisit else payload.decode("utf-8", "replace"),
        "payload_bytes": size if revisit else len(payload),
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": _name(fields.get("warc-refers-to")),
    }


def write_archive(out: BinaryIO, records: Iterator[bytes]) -> int:
    """Writes records behind a dictionary trained on the first of them; returns their number."""
    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    try:
        content = zstandard.train_dictionary(DICTIONARY_BYTES, [r[: 1 << 16] for r in first]).as_bytes()
    except zstandard.ZstdError:  # too few records to learn from
        content = first[0][:1024] if first else b""
    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
    frames = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(content), write_content_size=True, write_checksum=True)
    written = 0
    for part in (first, records):
        for r in part:
            out.write(frames.compress(r))
            written += 1
    return written


def read_archive(source: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, one decoded frame each. The dictionary may itself be compressed, or missing."""
    ahead = source.read(8)
    dictionary = None
    if len(ahead) == 8 and struct.unpack("<I", ahead[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", ahead[4:])[0]
        content = source.read(size)
        if len(content) != size:
            raise ValueError("the archive ends within its dictionary")
        if content[:4] == struct.pack("<I", FRAME_MAGIC):
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary, ahead = zstandard.ZstdCompressionDict(content), b""
    frames = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while ahead or (ahead := source.read(1 << 20)):
        frame, parts = frames.decompressobj(), []
        while True:
            parts.append(frame.decompress(ahead))
            ahead = frame.unused_data
            if frame.eof:
                break
            if not (ahead := source.read(1 << 20)):
                raise ValueError("the archive ends within a record")
        yield b"".join(parts)


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[bytes]:
    for batch in batches:
        for page in batch.itertuples(index=False):
            payload = (page.html or "").encode()
            yield record(page.page_id, page.url, payload, page.digest.hex(), page.refers_to, page.refers_to is not None)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 1000) -> DataFrame:
    """Writes a record per row of (page_id, url, html) to archives in `folder`; returns their path and number of records.

    Of pages with equal payloads of at least `min_bytes` bytes, the one with the
    largest page_id is a response and the others revisit it. Null html is an empty
    payload, a null url is left out. Rows that repeat a page are written each.

    Each task writes files of its own name and returns it when they are whole, so a
    task that runs again leaves files that no reader is told of.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.unhex(F.sha1(html)).alias("digest"))
    large = pages.where(F.octet_length("html") >= min_bytes).select(F.col("page_id").alias("id"), "digest", F.octet_length("html").alias("n_bytes"))
    copies = group_copies(large).where("group_size > 1 AND NOT id <=> keep_id").select("id", F.col("digest").alias("of"), "keep_id").distinct()
    same = pages["page_id"].eqNullSafe(copies["id"]) & (pages["digest"] == copies["of"])
    written = pages.join(copies, same, "left").select("page_id", "url", "html", "digest", F.col("keep_id").cast("string").alias("refers_to"), F.col("page_id").cast("string").alias("name"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        records = _records(b.assign(page_id=b["name"]) for b in batches)
        ahead = next(records, None)
        while ahead is not None:
            name, size = f"pages-{uuid.uuid4().hex}.warc.zst", 0

            def part() -> Iterator[bytes]:
                nonlocal ahead, size
                while ahead is not None and size < ARCHIVE_BYTES:
                    size += len(ahead)
                    yield ahead
                    ahead = next(records, None)

            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                n = write_archive(out, part())
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [n]})

    return stored(written.mapInPandas(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of archives listed in `path`, with the payload of responses. Ids are text, as archives hold them."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, at = fs.FileSystem.from_uri(path)
                with store.open_input_stream(at, compression=None) as source:
                    rows, size = [], 0
                    for raw in read_archive(source):
                        rows.append(parse(raw))
                        size += len(raw)
                        if size > 1 << 24:
                            yield pd.DataFrame(rows)
                            rows, size = [], 0
                    if rows:
                        yield pd.DataFrame(rows)

    schema = "page_id string, url string, payload string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    # With a number of partitions of its own, Spark doesn't join them by the size of the short paths.
    n_tasks = min(max(archives.count(), 1), MAX_TASKS)
    return archives.select("path").repartition(n_tasks, "path").mapInPandas(read, schema)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives in the cluster's shared folder."""
    folder = lake.fresh_dir(pages.sparkSession, "warc")
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
