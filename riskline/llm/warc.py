"""WARC archives compressed with Zstandard, one frame for each record.

An archive begins with a skippable frame that holds the dictionary its records
are compressed with.  Records are ``response`` or, for a payload that another
record already holds, ``revisit``.  Archives are written by tasks through
``pyarrow.fs`` to any store that it reaches, and read one frame at a time.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKIPPABLE = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Pages, and bytes of each, that the dictionary is trained on at most.
DICTIONARY_PAGES, DICTIONARY_SAMPLE = 400, 16 << 10
ARCHIVE_BYTES = 256 << 20
LEAST_SHARED = 100
VERSION = b"WARC/1.1"
DATE = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


class ArchiveError(ValueError):
    """An archive that does not keep to the format."""


def record_id(page_id: int | None) -> str:
    """The record identifier of a page's record; the page id can be read from it."""
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(identifier: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", identifier or "")
    return int(found[1]) if found else None


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """The bytes of one record; a revisit keeps the response's HTTP header, not its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": DATE,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": PROFILE}
    head = b"".join(f"{k}: {v}\r\n".encode() for k, v in fields.items() if v)
    return VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes, first: bytes) -> dict[str, str]:
    line, *rest = head.split(b"\r\n")
    if not line.startswith(first):
        raise ArchiveError(f"a record begins with {line[:40]!r}")
    pairs = [x.decode("utf-8").partition(":") for x in rest]
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(raw: bytes) -> dict:
    """Check a record's header, lengths and digest, and take it apart."""
    head, gap, body = raw.partition(b"\r\n\r\n")
    fields = _fields(head, VERSION)
    length = int(fields.get("content-length", -1))
    if not gap or length < 0 or len(body) != length + 4 or body[length:] != b"\r\n\r\n":
        raise ArchiveError(f"record {fields.get('warc-record-id')} is not as long as it says")
    kind = fields.get("warc-type")
    http, gap, payload = body[:length].partition(b"\r\n\r\n")
    size = int(_fields(http, b"HTTP/").get("content-length", -1))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    refers_to = _page_of(fields.get("warc-refers-to"))
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ArchiveError(f"the payload of {fields.get('warc-record-id')} does not match its length or digest")
    if kind not in ("response", "revisit") or kind == "revisit" and (refers_to is None or payload):
        raise ArchiveError(f"record {fields.get('warc-record-id')} is no whole response or revisit")
    return {
        "page_id": _page_of(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"), "record_type": kind, "refers_to": refers_to,
        "payload_bytes": size, "payload_digest": digest, "payload": payload if kind == "response" else None,
    }


def write_dictionary(file: BinaryIO, dictionary: bytes) -> None:
    file.write(struct.pack("<II", SKIPPABLE, len(dictionary)) + dictionary)


def read_archive(file: BinaryIO, piece: int = 1 << 20) -> Iterator[dict]:
    """Records of one archive, decoded frame by frame with the dictionary at its start."""
    import zstandard

    head = file.read(8)
    magic, size = struct.unpack("<II", head) if len(head) == 8 else (0, 0)
    if magic != SKIPPABLE:
        raise ArchiveError("the archive has no dictionary frame at its start")
    dictionary = file.read(size)
    if len(dictionary) != size:
        raise ArchiveError("the dictionary is cut short")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if size else None)
    rest = file.read(piece)
    while rest:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not rest:
                raise ArchiveError("the last record is cut short")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data or file.read(piece)
        yield parse_record(b"".join(parts))


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a bounded, seeded sample of pages; empty if they are too few."""
    import zstandard

    drawn = pages.where(F.length("html") > 0).withColumn("draw", F.xxhash64("page_id", "url"))
    lowest = drawn.select("draw").orderBy("draw").limit(DICTIONARY_PAGES).agg(F.max("draw")).first()[0]  # so tasks return only chosen texts
    start = F.substring("html", 1, DICTIONARY_SAMPLE)
    sample = drawn.where(F.col("draw") <= F.lit(lowest)).orderBy("draw", "page_id").select(start).limit(DICTIONARY_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[0].encode() for r in sample]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _open_folder(folder: str):
    """The file system and path that a folder's address stands for."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def with_revisits(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """Add ``payload_digest`` and, for a repeated payload of at least ``least`` bytes, ``refers_to``, the smallest page id that has it."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", html.alias("payload"), F.sha2(html, 256).alias("payload_digest"))
    known = digested.where((F.length("payload") >= least) & F.col("page_id").isNotNull())
    shared = known.groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1")
    joined = digested.join(shared.drop("pages"), "payload_digest", "left")
    return joined.select("page_id", "url", "payload", "payload_digest", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``.

    Each task writes archives of about ``archive_bytes`` under names of its own,
    so a task that runs twice does no harm: only the archives of the run that
    Spark accepted are in the list returned (``path``, ``records``).
    """
    dictionary = train_dictionary(pages)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        store, root = _open_folder(folder)
        store.create_dir(root, recursive=True)
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        file, path, done, records = None, "", [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if file is None:
                    path, records = f"{root}/{uuid.uuid4().hex}.warc.zst", 0
                    file = store.open_output_stream(path, compression=None)
                    write_dictionary(file, dictionary)
                file.write(packer.compress(build_record(row["page_id"], row["url"], row["payload"], row["payload_digest"], row["refers_to"])))
                records += 1
                if file.tell() >= archive_bytes:
                    file.close()
                    done.append((path, records))
                    file = None
        if file is not None:
            file.close()
            done.append((path, records))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done]), pa.array([n for _, n in done])], ["path", "records"])

    return with_revisits(pages).mapInArrow(write, "path string, records long").checkpoint()


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Records of the archives listed in ``path``, all in the store of ``folder``; payloads can be left out."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _open_folder(folder)
        kinds = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        for batch in batches:
            for path in batch["path"].to_pylist():
                with store.open_input_stream(path, compression=None) as file:
                    rows, held = [], 0
                    for record in read_archive(file):
                        held += len(record["payload"] or b"")
                        rows.append(record if payloads else record | {"payload": None})
                        if len(rows) >= 1000 or payloads and held > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(read, RECORD)


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages to archives below ``folder``, read these back and list their records.

    Null pages are empty payloads; the smallest page id with a payload is its
    response.  The archives stay in ``folder``.
    """
    records = read_archives(write_archives(pages, folder), folder, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
