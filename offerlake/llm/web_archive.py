"""Web archives (WARC, one gzip member per record): written in parallel, read back by byte ranges.

Writing: each task streams its pages to a file of its own in the archive folder and returns the
file's name and size.  Only returned files belong to the archive, so a task that is lost and run
again leaves at most a file that nobody reads.

Reading: a file is cut into byte ranges.  A task looks for gzip magic from the start of its range,
accepts a candidate only if it decodes to a WARC header, and from there on follows the members one
by one.  A record belongs to the range in which it starts, wherever it ends.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 64 << 20
READ_BYTES = 1 << 20
MAX_TASKS = 50_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"

RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)
RECORD_TYPE = (
    "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that serves ``path`` (a local path, or a URI of a shared or object store)."""
    if path.startswith("file:/"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def make_folder(folder: str) -> None:
    store, root = _open(folder)
    store.create_dir(root)


def record(
    page_id: int | None, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: int | None, date: str
) -> bytes:
    """One record: a response with its payload, or (``payload`` None) a revisit without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = {
        "WARC-Type": "response" if payload is not None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{ID_PREFIX}{refers_to}>" if payload is None else None,
        "WARC-Profile": PROFILE if payload is None else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"



def write_archive(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as records; (``file``, ``bytes``, ``records``) of each file.

    Evaluate the result once and store it: each evaluation writes the files anew.  Of pages with
    equal payloads of at least ``least_bytes`` bytes, the one with the largest id is the response
    and the others revisit it.  Null html is an empty payload.  Pages without an id, and pages
    that share the largest id, are all responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    sized = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    first = (
        sized.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    revisit = F.col("page_id") < F.col("first_id")
    records = sized.join(first, "digest", "left").select(
        "page_id",
        "url",
        "digest",
        F.octet_length("payload").cast("long").alias("size"),
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"),
        "first_id",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz"
        size = count = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, digest, length, data, first_id in zip(*(c.to_pylist() for c in batch.columns)):
                    digest = base64.b32encode(bytes.fromhex(digest)).decode()
                    packer = zlib.compressobj(wbits=31)
                    member = packer.compress(record(page_id, url, data, digest, length, first_id, date)) + packer.flush()
                    out.write(member)
                    size += len(member)
                    count += 1
        if count:
            yield pa.record_batch([pa.array([name]), pa.array([size]), pa.array([count])], names=["file", "bytes", "records"])

    return records.mapInArrow(run, "file string, bytes long, records long")


class _Reader:
    """Bytes of a file from some offset on, read ahead in blocks."""

    def __init__(self, source: pa.NativeFile, at: int) -> None:
        self.source, self.at, self.buffer = source, at, b""
        source.seek(at)

    def more(self) -> bool:
        block = self.source.read(READ_BYTES)
        self.buffer += block
        return bool(block)

    def skip(self, n: int) -> None:
        self.buffer = self.buffer[n:]
        self.at += n


def _starts_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(wbits=31).decompress(data, 16).startswith(b"WARC/")
    except zlib.error:
        return False


def read_range(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records that start in ``start <= offset < end``."""
    reader = _Reader(source, start)
    reader.more()
    while True:  # the first record of the range
        found = reader.buffer.find(MAGIC)
        if found >= 0 and len(reader.buffer) - found < 4096:
            reader.more()
        if found < 0:
            reader.skip(max(len(reader.buffer) - len(MAGIC) + 1, 0))
            if reader.at >= end or not reader.more():
                return
        else:
            reader.skip(found)
            if reader.at >= end:
                return
            if _starts_record(reader.buffer[:4096]):
                break
            reader.skip(1)
    while reader.at < end and (reader.buffer or reader.more()):
        unpack = zlib.decompressobj(wbits=31)
        parts = []
        while not unpack.eof:
            if not reader.buffer and not reader.more():
                raise ValueError(f"a record is cut off at byte {reader.at}")
            parts.append(unpack.decompress(reader.buffer))
            reader.skip(len(reader.buffer) - len(unpack.unused_data))
        yield b"".join(parts)


def parse_record(data: bytes) -> tuple:
    """The columns of RECORD_SCHEMA; a response whose payload does not match its digest is an error."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")

    def page(name: str) -> int | None:
        number = fields.get(name, "").strip("<>").removeprefix(ID_PREFIX)
        return int(number) if number else None

    is_response = fields["WARC-Type"] == "response"
    return (
        page("WARC-Record-ID"),
        fields.get("WARC-Target-URI"),
        fields["WARC-Type"],
        digest,
        size,
        page("WARC-Refers-To"),
        payload if is_response else None,
    )


def read_archive(files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES, with_payload: bool = True) -> DataFrame:
    """Every record of the ``files`` (``file``, ``bytes``) in ``folder``; RECORD_SCHEMA lists the columns.

    Without ``with_payload`` the payloads are checked but not returned.  An archive without files
    has no records.
    """
    ranges = files.select(
        "file",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with store.open_input_file(f"{root}/{file}") as source:
                    rows: list[tuple] = []
                    held = 0
                    for data in read_range(source, start, start + split_bytes):
                        row = parse_record(data)
                        rows.append(row if with_payload else (*row[:-1], None))
                        held += len(data) if with_payload else 256
                        if held > READ_BYTES:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    # A fixed number of partitions: rows this small would otherwise be merged into a single task.
    tasks = min(max(ranges.count(), 1), MAX_TASKS)
    return ranges.repartition(tasks, "file", "start").mapInArrow(run, RECORD_TYPE)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), RECORD_SCHEMA)], schema=RECORD_SCHEMA)
