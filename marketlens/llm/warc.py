"""Write web pages as WARC archives and read such archives with many tasks per file.

Each record is a gzip member of its own. A reading task gets a byte range: it
scans for a gzip header, accepts it once the member decodes to a WARC header,
and from there reads member after member. It owns the records that start inside
its range, wherever they end.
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
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import new_folder, open_store

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 16 << 20
CHUNK_BYTES = 1 << 18
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str | None) -> int | None:
    number = (record or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def make_record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None) -> bytes:
    """One compressed record: a response with its payload, or a revisit of another page's."""
    head = HTTP_HEAD % len(payload)
    block = head if refers_to is not None else head + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id)), ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"), ("Content-Type", "application/http; msgtype=response"),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", "".join(url.splitlines())))
    if refers_to is not None:
        fields += [("WARC-Refers-To", record_id(refers_to)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields.append(("Content-Length", str(len(block))))
    text = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) into ``folder``; return the list of archives.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest page_id keeps the payload and the others refer to it;
    smaller payloads are always kept. A NULL html is an empty payload and a NULL
    url leaves out its field. Rows that repeat a page_id with the same payload are
    all written alike. A NULL page_id is never referred to. Other columns are
    ignored; without rows there are no archives.

    Archives have names of their own for each attempt of a task, and only those of
    successful attempts are listed, so a lost executor costs no record.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        name, out, size = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                if out is None:
                    store.create_dir(root)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)  # members are compressed already
                for row in batch.slice(at, 256).to_pylist():
                    size += out.write(make_record(row["page_id"], row["url"], (row["html"] or "").encode(), date, row["refers_to"]))
        if out is not None:
            out.close()
            yield pa.record_batch([[name], [size]], names=["name", "bytes"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    digest = F.sha1(F.coalesce("html", F.lit("")))
    # Partial minima shrink hot payloads before the shuffle; only payloads seen under several ids need a reference.
    shared = (rows.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= min_revisit_bytes)
              .groupBy(digest.alias("digest")).agg(F.min("page_id").alias("kept"), F.max("page_id").alias("last"))
              .where("kept < last").select("digest", "kept"))
    linked = (rows.withColumn("digest", digest).join(shared, "digest", "left")
              .select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to")))
    linked.mapInArrow(write, "name string, bytes long").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.parquet(f"{folder}/archives")


class _Window:
    """Reads a file forward in chunks."""

    def __init__(self, file: fs.NativeFile, at: int):
        self.file, self.at, self.data = file, at, b""
        file.seek(at)

    def grow(self) -> bool:
        more = self.file.read(CHUNK_BYTES)
        self.data += more
        return bool(more)

    def skip(self, count: int) -> None:
        self.data, self.at = self.data[count:], self.at + count


def _starts_record(window: _Window, at: int) -> bool:
    """Whether the bytes at ``at`` decode to the head of a WARC record."""
    unpack, text = zlib.decompressobj(31), b""
    while True:
        try:
            text = unpack.decompress(window.data[at:at + 4096], 64)
        except zlib.error:
            return False
        if len(text) >= 5 or len(window.data) >= at + 4096 or not window.grow():
            return text.startswith(b"WARC/")


def read_members(file: fs.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The decoded records of ``file`` that start in the bytes [start, end)."""
    window = _Window(file, start)
    while True:  # find the first record
        at = window.data.find(MAGIC)
        if at < 0:
            window.skip(max(0, len(window.data) - len(MAGIC) + 1))
            if window.at >= end or not window.grow():
                return
        elif window.at + at >= end:
            return
        elif _starts_record(window, at):
            window.skip(at)
            break
        else:
            window.skip(at + 1)
    while window.at < end and (window.data or window.grow()):
        unpack, parts, used = zlib.decompressobj(31), [], 0
        while not unpack.eof:
            if not window.data and not window.grow():
                raise EOFError(f"the record at byte {window.at - used} is cut short")
            parts.append(unpack.decompress(window.data))
            taken = len(window.data) - len(unpack.unused_data)
            window.skip(taken)
            used += taken
        yield b"".join(parts)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Lower-cased header fields and the payload (the HTTP body, where there is an HTTP head)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    block = rest[:int(fields.get("content-length", len(rest)))]
    if fields.get("content-type", "").startswith("application/http"):
        http, _, body = block.partition(b"\r\n\r\n")
        for line in http.decode("latin-1").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            fields[f"http-{name.strip().lower()}"] = value.strip()
        return fields, body
    return fields, block


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())])


def read_archives(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The page records of the archives in ``folder``, a task for each ``split_bytes`` of a file.

    Returns page_id, url, payload_bytes, payload_digest, record_type (response or
    revisit), refers_to and html (NULL for revisits, whose size and digest come from
    their headers). A response whose payload does not have the digest in its header
    raises an error, as does an archive that ends inside a record.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            rows, size = [], 0
            with store.open_input_file(f"{root}/{part['name']}") as file:
                for data in read_members(file, part["start"], part["end"]):
                    fields, payload = parse_record(data)
                    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:")
                    if kind not in ("response", "revisit"):
                        continue
                    whole = kind == "response"
                    if whole and payload_digest(payload) != digest:
                        raise ValueError(f"{part['name']}: the payload of {fields['warc-record-id']} does not match its digest")
                    rows.append((page_of(fields["warc-record-id"]), fields.get("warc-target-uri"),
                                 len(payload) if whole else int(fields["http-content-length"]), digest, kind,
                                 page_of(fields.get("warc-refers-to")), payload.decode("utf-8", "replace") if whole else None))
                    size += len(payload)
                    if size >= 1 << 22 or len(rows) >= 5000:
                        yield pa.record_batch(list(map(pa.array, zip(*rows), _RECORD.types)), schema=_RECORD)
                        rows, size = [], 0
            if rows:
                yield pa.record_batch(list(map(pa.array, zip(*rows), _RECORD.types)), schema=_RECORD)

    parts = spark.read.parquet(f"{folder}/archives").select(
        "name", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    ranges = parts.select("name", "start", F.least(F.col("start") + split_bytes, "bytes").alias("end"))
    return ranges.repartition(max(1, ranges.count())).mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")


def run_page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report each record as read back from the archives."""
    folder = new_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder, "2024-03-01T00:00:00Z")
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
