"""Web archives (WARC 1.1) written in parallel and read back.

Pages are put in ranges of page id of about equal size in bytes.  One task sorts a range and
writes it into gzip files, a member per record, starting a new file when the
compressed size is reached.  Headers, record ids and digests are made anew from the
page alone, so the same pages give the same bytes.  A file is written under a
temporary name and renamed when it is complete; a manifest lists the files of the
tasks that succeeded, and readers read only those.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.session import ship_package, work_dir
from cumulus.sources.tables import read_table

FILE_BYTES = 64 << 20
SHARD_BYTES = 64 << 20
REVISIT_BYTES = 1000
READ_TASKS = 20_000
DATE = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BINS = 4096

_FILES = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])
_RECORDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
)


def _records(pages: DataFrame) -> DataFrame:
    """Pages with their payload and its digest; a null html is an empty payload."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    made = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    return made.withColumn("digest", F.sha1("payload"))


def revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of the pages that repeat the payload of another.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` the one of largest id
    is the response that the others refer to.  Only ids, digests and sizes are
    compared and moved.
    """
    slim = _records(pages).select("page_id", "digest", F.octet_length("payload").alias("size")).where(F.col("size") >= REVISIT_BYTES)
    same = slim.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return slim.join(same, ["digest", "size"]).where("refers_to > page_id").select("page_id", "digest", "refers_to").distinct()


def _with_shards(records: DataFrame, pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Deals the records into shards of neighbouring page ids.

    Ranges of ids that hold more than a shard's bytes are split again between their
    own smallest and largest id, so ids may be spread unevenly.  Pages without an id
    are dealt by their digest.
    """
    spark = pages.sparkSession
    sizes = pages.select(F.col("page_id").cast("long"), F.coalesce(F.octet_length("html"), F.lit(0)).alias("size"))
    low, high, total = sizes.agg(F.min("page_id"), F.max("page_id"), F.sum("size")).first()
    split = [] if low is None else [(0, low, high, _BINS)]
    splits: list[DataFrame] = []
    fitting, number = [], 1
    while split:
        first, rows = number, []
        for part, low, high, count in split:
            rows.append((part, low, (high - low) // count + 1, number))
            number += count
        splits.append(spark.createDataFrame(rows, "part long, low long, width long, base long"))
        sums = _in_parts(sizes, splits).where((F.col("part") >= first) & F.col("page_id").isNotNull()).groupBy("part").agg(F.min("page_id"), F.max("page_id"), F.sum("size"))
        split = []
        for part, low, high, size in sorted(map(tuple, sums.collect())):  # a few rows per shard, whatever the number of pages
            if size > shard_bytes and low < high:
                split.append((part, low, high, min(_BINS, 8 * size // shard_bytes + 1)))
            else:
                fitting.append((low, part, size))
    before, shard_of_part = 0, []
    for _, part, size in sorted(fitting):
        shard_of_part.append((part, before // shard_bytes))
        before += size
    dealt = _in_parts(records, splits).join(F.broadcast(spark.createDataFrame(shard_of_part, "part long, shard int")), "part", "left")
    anywhere = F.pmod(F.xxhash64("digest"), F.lit((total or 0) // shard_bytes + 1)).cast("int")
    return dealt.withColumn("shard", F.coalesce("shard", anywhere))


def _in_parts(rows: DataFrame, splits: list[DataFrame]) -> DataFrame:
    """Adds the number of the narrowest range that a page id is in."""
    rows = rows.withColumn("part", F.lit(0).cast("long"))
    for split in splits:
        inner = F.expr("base + (page_id - low) div width")
        rows = rows.join(F.broadcast(split), "part", "left").withColumn("part", F.coalesce(inner, "part")).drop("low", "width", "base")
    return rows


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Writes the pages (page_id, url, html) into ``folder`` and returns its manifest: file, records, bytes, sha256.

    Each row is a record, repeated rows and ids too; a page without an id is always a
    response.  Payloads are shuffled once: what a page refers to travels to its shard as a
    row without payload, which sorts right before the page.
    """
    spark = pages.sparkSession
    ship_package(spark)
    notes = revisits(pages).select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "refers_to")
    records = _records(pages).withColumn("refers_to", F.lit(None).cast("long")).unionByName(notes)
    dealt = _with_shards(records, pages, shard_bytes).select("shard", "page_id", "url", "payload", "digest", "refers_to")
    sorted_pages = dealt.repartition("shard").sortWithinPartitions("shard", "page_id", "digest", F.col("payload").isNotNull(), "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, out, current, note = [], None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["payload"] is None:
                    note = row
                    continue
                if note is not None and (note["page_id"], note["digest"]) == (row["page_id"], row["digest"]):
                    row["refers_to"] = note["refers_to"]
                if out is None or row["shard"] != current or out.bytes >= file_bytes:
                    number = out.number + 1 if out is not None and row["shard"] == current else 0
                    if out is not None:
                        done.append(out.commit())
                    current = row["shard"]
                    out = _File(folder, current, number)
                out.add(record(row))
        if out is not None:
            done.append(out.commit())
        yield pa.RecordBatch.from_pylist(done, schema=_FILES)

    manifest = f"{folder}/manifest"
    sorted_pages.mapInArrow(write, "file string, records long, bytes long, sha256 string").write.parquet(manifest)
    return spark.read.parquet(manifest)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class _File:
    """One archive file, under a name of its own until it is complete."""

    def __init__(self, folder: str, shard: int, number: int):
        self.store, base = _store(folder)
        self.number, self.records, self.bytes, self.digest = number, 0, 0, hashlib.sha256()
        self.name = f"pages-{shard:06d}-{number:04d}.warc.gz"
        self.final, self.temporary = f"{base}/{self.name}", f"{base}/_temporary/{self.name}.{uuid.uuid4().hex}"
        self.store.create_dir(os.path.dirname(self.temporary), recursive=True)
        self.stream = self.store.open_output_stream(self.temporary, compression=None)

    def add(self, content: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(content) + packer.flush()
        self.stream.write(member)
        self.digest.update(member)
        self.records += 1
        self.bytes += len(member)

    def commit(self) -> dict:
        self.stream.close()
        self.store.move(self.temporary, self.final)
        return {"file": self.name, "records": self.records, "bytes": self.bytes, "sha256": self.digest.hexdigest()}


def _labelled(hexadecimal: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def record(page: dict) -> bytes:
    """A response record with the payload, or a revisit record with only the payload's HTTP header."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = head if revisit else head + page["payload"]
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>"),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", quote(page["url"] or "", safe="!#$%&'()*+,/:;=?@[]~")),
        ("WARC-Payload-Digest", _labelled(page["digest"])),
        ("WARC-Block-Digest", _labelled(hashlib.sha1(block).hexdigest())),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if revisit:
        fields[1:1] = [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{page['refers_to']}>")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(content: bytes) -> dict:
    """The page of one record; checks the digests of what the record holds."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    if _labelled(hashlib.sha1(block).hexdigest()) != fields["WARC-Block-Digest"]:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload {fields['WARC-Record-ID']}")
    return {
        "page_id": _page(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "payload": None if revisit else payload,
        "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": _page(fields["WARC-Refers-To"]) if revisit else None,
    }


def _page(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the manifest's files, dealt over up to ``READ_TASKS`` tasks and read as streams.

    Returns page_id, url (percent-encoded), payload (null for revisits, and unless
    ``with_payload``), payload_bytes and payload_digest (SHA-1, of the full payload
    for revisits too), record_type and refers_to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for content in _members(stream):
                        row = parse(content)
                        held += len(content)
                        rows.append(row if with_payload else row | {"payload": None})
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)

    schema = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    files = manifest.count()
    return manifest.select("file").repartition(max(1, min(files, READ_TASKS)), "file").mapInArrow(read, schema)


def _members(stream) -> Iterator[bytes]:
    """The content of each gzip member."""
    reader, parts, data = zlib.decompressobj(31), [], b""
    while data or (data := stream.read(1 << 20)):
        parts.append(reader.decompress(data))
        data = b""
        if reader.eof:
            yield b"".join(parts)
            data = reader.unused_data
            reader, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the file ends within a record")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and lists what the archives hold."""
    folder = f"{work_dir(spark, 'warc')}/archives"
    manifest = write_archives(read_table(spark, data_dir, "pages"), folder, shard_bytes=8 << 20)
    return read_archives(manifest, folder, with_payload=False).drop("url", "payload")
