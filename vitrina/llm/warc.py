"""Web archives (WARC): writing records without repeated payloads, and reading damaged files.

Writing: of the records with one payload, that with the smallest id holds it and the others
refer to it (``revisit``).  Repeats are found on digests alone.  Each task writes gzip members
to files of its own in a folder all executors reach, under names no other attempt uses; the
returned list names the files that count, so a lost executor or a repeated task does no harm.

Reading: every record is checked (compression checksum, header, length, payload digest).
After a failed check the reader looks for the next valid compressed member or, in plain
files, the next version line, goes on from there, and reports the bytes between as a gap.

Defined cases: a null payload is empty; payloads under ``least`` bytes are always stored; rows
that repeat the smallest id of a payload are stored again; a null id stays null; an empty table
gives no files; an empty file has no rows.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import checkpointed

_CHUNK = 1 << 18
_MEMBER = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
READ_SCHEMA = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("gap", pa.string()), ("type", pa.string()),
    ("id", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("payload", pa.binary())])
_READ_DDL = ("path string, offset long, length long, gap string, type string, id string, uri string, refers_to string, "
             "payload_digest string, payload_bytes long, payload binary")


def _urn(value: str | None) -> str:
    return f"<urn:record:{quote(value or '', safe='')}>"


def record_bytes(id: str | None, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record: the page's response, or only its headers if it refers to another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_urn(id)}",
             f"WARC-Target-URI: {quote(uri or '', safe=':/?#[]@!$&()*+,;=%~')}", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_urn(refers_to)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id: str, uri: str, payload: str, least: int = 100,
                   file_bytes: int = 256 << 20) -> DataFrame:
    """Write a record per row of ``pages`` under ``folder``; return ``path`` of each file written.

    ``folder`` is a URI that every executor can write to.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    records = pages.select(F.col(id).alias("id"), F.col(uri).cast("string").alias("uri"), body.alias("payload"),
                           F.sha2(body, 256).alias("digest"))
    repeated = checkpointed(  # read back from a table, so that a hot digest's join can be split
        records.filter(F.octet_length("payload") >= least).groupBy("digest")
        .agg(F.min("id").alias("holder"), F.count(F.lit(1)).alias("n")).filter("n > 1 and holder is not null")
        .select("digest", "holder"), pages.sparkSession)
    linked = (records.join(repeated, "digest", "left")
              .select(F.col("id").cast("string"), "uri", "payload", "digest",
                      F.when(~F.col("id").eqNullSafe(F.col("holder")), F.col("holder")).cast("string").alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        file, written, paths = None, 0, []
        for batch in batches:
            for id_, uri_, data, digest, refers in zip(*(batch.column(k) for k in range(5))):
                if file is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    store.create_dir(base, recursive=True)
                    file, written = store.open_output_stream(f"{base}/{name}", compression=None), 0
                    paths.append(f"{folder}/{name}")
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                record = record_bytes(id_.as_py(), uri_.as_py(), data.as_py(), digest.as_py(), refers.as_py())
                member = packer.compress(record) + packer.flush()
                file.write(member)
                written += len(member)
                if written >= file_bytes:
                    file.close()
                    file = None
        if file:
            file.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    return checkpointed(linked.mapInArrow(write, "path string"), pages.sparkSession)


def _parse(record: bytes) -> dict:
    """The fields of one whole record; ValueError says what is wrong with it."""
    head, blank, rest = record.partition(b"\r\n\r\n")
    if not head.startswith(_VERSION) or not blank:
        raise ValueError("no record header")
    lines = re.findall(r"^([^:\r\n]+):[ \t]*(.*?)\r?$", head.decode("utf-8", "replace"), re.M)
    fields = {k.lower(): v for k, v in lines}
    length = fields.get("content-length", "")
    if not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("wrong length")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:[ \t]*(\d+)", http)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    kind = fields.get("warc-type", "")
    if sum(k.lower() == "warc-type" for k, _ in lines) != 1:  # two headers run together
        raise ValueError("not one record type")
    if kind == "response" and "sha256:" in fields.get("warc-payload-digest", "") and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError("wrong payload digest")

    def name(field: str) -> str | None:
        return unquote(fields.get(field, "").removeprefix("<urn:record:").removesuffix(">")) or None

    return {"type": kind, "id": name("warc-record-id"), "uri": fields.get("warc-target-uri"),
            "refers_to": name("warc-refers-to"), "payload_digest": digest or None,
            "payload_bytes": int(stated[1]) if stated else len(payload), "payload": None if kind == "revisit" else payload}


class SalvageReader:
    """Rows for the records and gaps of one archive file, read in chunks."""

    def __init__(self, file, size: int):
        self.file, self.size = file, size

    def _at(self, offset: int, length: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(min(length, self.size - offset))

    def _member(self, offset: int) -> tuple[bytes, int]:
        """The record compressed at ``offset``, and where the next begins."""
        unpacker, parts, at = zlib.decompressobj(31), [], offset
        while not unpacker.eof:
            chunk = self._at(at, _CHUNK)
            if not chunk:
                raise ValueError("cut off")
            at += len(chunk)
            try:
                parts.append(unpacker.decompress(chunk))
            except zlib.error as broken:
                raise ValueError("broken compression") from broken
            if not parts[0].startswith(_VERSION[:len(parts[0])]):
                raise ValueError("no record header")
        return b"".join(parts), at - len(unpacker.unused_data)

    def _plain(self, offset: int) -> tuple[bytes, int]:
        head, at = b"", offset
        while b"\r\n\r\n" not in head:
            chunk = self._at(at, 4096)
            if not chunk or len(head) > 1 << 20:
                raise ValueError("no record header")
            head, at = head + chunk, at + len(chunk)
        length = re.search(rb"(?im)^content-length:[ \t]*(\d+)", head.partition(b"\r\n\r\n")[0])
        if not head.startswith(_VERSION) or not length:
            raise ValueError("no record header")
        end = offset + head.index(b"\r\n\r\n") + 4 + int(length[1]) + 4
        if end > self.size:
            raise ValueError("cut off")
        return self._at(offset, end - offset), end

    def _record(self, offset: int) -> tuple[dict, int]:
        record, end = (self._member if self._at(offset, 3) == _MEMBER else self._plain)(offset)
        return _parse(record), end

    def _candidates(self, offset: int) -> Iterator[int]:
        """Places from ``offset`` on where a member or a version line may begin."""
        while offset < self.size:
            chunk = self._at(offset, _CHUNK + 16)
            for found in re.finditer(rb"\x1f\x8b\x08|WARC/1\.", chunk):
                if found.start() < _CHUNK:
                    yield offset + found.start()
            offset += _CHUNK

    def rows(self) -> Iterator[dict]:
        at = 0
        while at < self.size:
            try:
                record, end = self._record(at)
                yield {"offset": at, "length": end - at, **record}
                at = end
                continue
            except ValueError as wrong:
                reason = str(wrong)
            for place in self._candidates(at + 1):
                try:
                    self._record(place)
                    break
                except ValueError:
                    continue
            else:
                place = self.size
            yield {"offset": at, "length": place - at, "gap": reason}
            at = place


def read_archives(paths: DataFrame, batch_bytes: int = 4 << 20) -> DataFrame:
    """Records and gaps of the files in column ``path``, one task per partition of ``paths``.

    ``gap`` is null for records and says what was wrong for bytes that were passed over.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for row in SalvageReader(file, file.size()).rows():
                        rows.append({"path": path, **row})
                        held += len(row.get("payload") or b"")
                        if held >= batch_bytes or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, READ_SCHEMA)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, READ_SCHEMA)

    return paths.select("path").mapInArrow(read, _READ_DDL)
