"""Web archives compressed record by record with Zstandard (``.warc.zst``).

An archive starts with a skippable frame that holds its dictionary; each
record after it is a frame of its own, so a reader can start at any record.
Pages whose payload occurs more than once are stored once: the page with the
largest key is a ``response`` record, the others are ``revisit`` records that
refer to it and hold only their response header.

Writing and reading are spread over archives of bounded size.  A task writes
under a name of its own and only finished archives are listed, so a task that
runs again leaves at most an unlisted file behind.
"""

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.row_keys import ROW, with_row_keys

ARCHIVE_BYTES = 256 << 20
DICTIONARY_BYTES = 32 << 10
TRAINING_BYTES = 2 << 20
DICTIONARY_FRAME = 0x184D2A5D
_BLOCK = 16 << 10
_UNSAFE = re.compile(r"[\x00-\x20\x7f<>]")


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or URI, and the path within it."""
    folder = re.sub(r"^file:/+", "/", folder)
    return fs.FileSystem.from_uri(folder)


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _record_id(key: object) -> str:
    return f"<urn:record:{'' if key is None else quote(str(key), safe='')}>"


def _record(key: object, url: str | None, payload: bytes, date: str, revisit: bool = False, refers_to: object = None) -> bytes:
    """One record: a full response, or a revisit of the record that ``refers_to`` names."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(key),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url)
    if revisit:
        fields["WARC-Refers-To"] = _record_id(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"


def _train(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from an archive's first records, or none when they are too few for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3)
    except zstandard.ZstdError:
        return None


def write_archive(records: Iterator[bytes], folder: str) -> Iterator[tuple[str, int]]:
    """Write records to archives of up to about ``ARCHIVE_BYTES`` each; yields (path, records) of each when finished."""
    store, path = _file_system(folder)
    store.create_dir(path, recursive=True)
    ended = False
    while not ended:
        first, size = [], 0
        for record in records:
            first.append(record)
            size += len(record)
            if size >= TRAINING_BYTES:
                break
        if not first:
            return
        name = f"{uuid.uuid4().hex}.warc.zst"
        known = _train(first)
        packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            if known:
                content = known.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            for record in first:
                out.write(packer.compress(record))
            count, ended = len(first), True
            for record in records:
                out.write(packer.compress(record))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    ended = False
                    break
        yield f"{folder}/{name}", count


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
    min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Archive every page below ``folder``, which all workers must share; returns (path, records) of each archive.

    Payloads are the pages' UTF-8 bytes, empty for null.  Of equal payloads of
    at least ``min_revisit_bytes`` the page with the largest key is stored and
    the others refer to it.  Keys may repeat or be null: every row gives one
    record, whose id is then shared or empty, and null counts as the smallest
    key.  An empty table writes nothing.
    """
    rows = with_row_keys(pages.select(
        F.col(key).alias("_key"), F.col(url).alias("_url"), F.coalesce(html, F.lit("")).cast("binary").alias("_payload")
    ), "_key")
    sketched = rows.select(ROW, "_key", F.sha1("_payload").alias("_digest"), F.octet_length("_payload").alias("_bytes"))
    stored = (
        sketched.where(F.col("_bytes") >= min_revisit_bytes)
        .groupBy("_digest")
        .agg(F.max(F.struct("_key", ROW)).alias("_stored"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1")
    )
    revisits = (
        sketched.where(F.col("_bytes") >= min_revisit_bytes)
        .join(stored, "_digest")
        .where(F.col(ROW) != F.col(f"_stored.{ROW}"))
        .select(ROW, F.lit(True).alias("_revisit"), F.col("_stored._key").alias("_refers_to"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _record(k.as_py(), u.as_py(), p.as_py(), date, bool(v.as_py()), r.as_py())
            for batch in batches
            for k, u, p, v, r in zip(*batch.columns, strict=True)
        )
        for path, count in write_archive(records, folder):
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count])], ["path", "records"])

    joined = rows.join(revisits, ROW, "left").select("_key", "_url", "_payload", "_revisit", "_refers_to")
    return joined.mapInArrow(write, "path string, records long").checkpoint()


def _frames(source: pa.NativeFile) -> Iterator[bytes]:
    """The decompressed content of each frame of an archive, after its dictionary frame if it has one."""
    data = source.read(8)
    known = None
    if len(data) == 8:
        magic, size = struct.unpack("<II", data)
        if magic == DICTIONARY_FRAME:
            content = source.read(size)
            if content[:4] == struct.pack("<I", zstandard.MAGIC_NUMBER):
                content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
            known, data = zstandard.ZstdCompressionDict(content), b""
    unpacker = zstandard.ZstdDecompressor(dict_data=known)
    while data := data or source.read(_BLOCK):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data and not (data := source.read(_BLOCK)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data
        yield b"".join(parts)


def _http_length(head: bytes) -> int | None:
    found = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", head)
    return int(found[1]) if found else None


def parse_record(data: bytes) -> dict:
    """The fields of one record; ``problem`` says what is wrong with it, if anything."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {n.strip().lower(): v.strip() for n, colon, v in (line.partition(":") for line in lines) if colon}
    plain = lambda name: unquote(fields.get(name, "").strip("<>").removeprefix("urn:record:")) or None  # a bare id
    block = rest[:-4]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    size = _http_length(http)
    missing = [n for n in ("warc-type", "warc-record-id", "warc-date", "content-length") if n not in fields]
    problem = None
    if not gap or not version.startswith("WARC/1."):
        problem = "not a WARC record"
    elif missing:
        problem = f"missing {', '.join(missing)}"
    elif not rest.endswith(b"\r\n\r\n") or str(len(block)) != fields["content-length"]:
        problem = "its length is not the stated one"
    elif kind == "response" and (size not in (None, len(payload)) or digest not in (None, payload_digest(payload))):
        problem = "its payload is not the stated one"
    return {
        "record_id": plain("warc-record-id"), "record_type": kind, "target_uri": fields.get("warc-target-uri"),
        "refers_to": plain("warc-refers-to"), "payload_digest": digest,
        "payload_bytes": len(payload) if kind == "response" else size,
        "payload": payload if kind == "response" else None, "problem": problem,
    }


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in column ``path``, one archive after the other in each task.

    ``payload_bytes`` and ``payload_digest`` are those of the whole payload for
    revisits too, whose ``payload`` is null.  A record that breaks the format is
    returned with its ``problem``; an archive that cannot be read further ends
    with a row that has nothing else.  Without ``payloads`` they are checked but
    not returned.
    """
    kinds = {
        "path": pa.string(), "record_id": pa.string(), "record_type": pa.string(), "target_uri": pa.string(),
        "refers_to": pa.string(), "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary(),
        "problem": pa.string(),
    }

    def records(path: str) -> Iterator[dict]:
        store, inner = _file_system(path)
        with store.open_input_stream(inner, compression=None) as source:
            try:
                for data in _frames(source):
                    yield {"path": path, **parse_record(data), **({} if payloads else {"payload": None})}
            except (ValueError, zstandard.ZstdError) as error:
                yield {"path": path, "problem": str(error)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                some: list[dict] = []
                size = 0
                for record in records(path):
                    some.append(record)
                    size += len(record.get("payload") or b"") + 256
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(some, pa.schema(kinds))
                        some, size = [], 0
                yield pa.RecordBatch.from_pylist(some, pa.schema(kinds))

    schema = ", ".join(f"{n} {'long' if k == pa.int64() else k}" for n, k in kinds.items())
    return paths.select("path").mapInArrow(read, schema)
