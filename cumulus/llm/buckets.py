"""Passes over whole texts that ask a question about every hash and get the answer back.

Texts are dealt by document id into buckets of a few megabytes.  A pass sends a
bucket's hashes, packed into one row per shard of the hash space, to the shards;
a shard sees all buckets' hashes and returns to each bucket what it needs; the
next pass reads the bucket's texts beside the answers.  A hash is sent once per
bucket, however often it occurs there, so a passage that fills a third of the
corpus costs a shard one entry per bucket.  Buckets and shards grow in number
with the bytes of text, not in size.  Every pass takes the texts from the same
shuffle.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.blocks import flat_bytes

BUCKET_BYTES = 3 << 20
_ROWS = "shard int, bucket int, payload binary"
_TYPES = pa.schema([("shard", pa.int32()), ("bucket", pa.int32()), ("payload", pa.binary())])


@contextlib.contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Inside, shuffle files go when the job that wrote them ends: for jobs whose results are written and read again."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


@dataclass
class Bucket:
    """One bucket's documents in a fixed order: by id, then text; ``unnamed`` marks those that came without an id."""

    number: int
    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    unnamed: np.ndarray


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of one length as bytes, equal significance together, so that compression finds the leading zeros."""
    kinds = "".join(a.dtype.char for a in arrays).ljust(8).encode()
    planes = [np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() for a in arrays]
    return kinds + b"".join(planes)


def unpack(payload: bytes) -> list[np.ndarray]:
    kinds = [np.dtype(c) for c in payload[:8].decode().strip()]
    n = (len(payload) - 8) // sum(k.itemsize for k in kinds)
    out, at = [], 8
    for kind in kinds:
        planes = np.frombuffer(payload, np.uint8, n * kind.itemsize, at).reshape(kind.itemsize, n)
        out.append(np.ascontiguousarray(planes.T).reshape(-1).view(kind))
        at += n * kind.itemsize
    return out


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Equal ranges of the hash space, in order."""
    return (((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int32)


def to_shards(bucket: int, shards: int, hashes: np.ndarray, *others: np.ndarray) -> pa.Table:
    """One row for each shard that the hashes, which ascend, fall into."""
    where = shard_of(hashes, shards)
    cuts = [0, *(np.flatnonzero(np.diff(where)) + 1), len(where)] if len(where) else [0]
    rows = [pack(hashes[a:b], *(x[a:b] for x in others)) for a, b in zip(cuts, cuts[1:])]
    return pa.table([pa.array(where[cuts[:-1]]), pa.array(np.full(len(rows), bucket, np.int32)), pa.array(rows, pa.binary())], schema=_TYPES)


class Passes:
    """The corpus, dealt into buckets, and the passes over it."""

    def __init__(self, docs: DataFrame, key: str, text: str, bucket_bytes: int = BUCKET_BYTES):
        total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
        self.count = max(1, -(-total // bucket_bytes))
        self.shards = max(1, -(-self.count // 4))
        # a row without an id gets a large number made from its text
        given, drawn = F.col(key).cast("long"), F.xxhash64(F.col(text).cast("string")).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
        self.texts = docs.select(F.coalesce(given, drawn).alias("id"), F.col(text).cast("string").alias("text"), given.isNull().alias("unnamed"))
        self.texts = self.texts.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(self.count)).cast("int"))

    def ask(self, send: Callable[[Bucket], pa.Table]) -> DataFrame:
        """``send`` makes a bucket's rows for the shards, without other answers to hand."""

        def run(table: pa.Table) -> pa.Table:
            return send(_bucket(table))

        return self.texts.groupBy("bucket").applyInArrow(run, _ROWS)

    def ask_again(self, answers: DataFrame, send: Callable[[Bucket, list[bytes]], pa.Table]) -> DataFrame:
        """The same with the answers that the bucket got from an earlier pass."""
        return self._beside(answers, send, _ROWS, _TYPES)

    def finish(self, answers: DataFrame, tell: Callable[[Bucket, list[bytes]], pa.Table], schema: str, types: pa.Schema) -> DataFrame:
        """Result rows of each bucket's documents from its texts and answers."""
        return self._beside(answers, tell, schema, types)

    def _beside(self, answers: DataFrame, call: Callable[[Bucket, list[bytes]], pa.Table], schema: str, types: pa.Schema) -> DataFrame:
        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            if not left.num_rows:
                return types.empty_table()
            return call(_bucket(left), right.column("payload").to_pylist())

        return self.texts.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(run, schema)


def answer(asked: DataFrame, reply: Callable[[list[int], list[list[np.ndarray]]], Iterator[tuple[int, bytes]]]) -> DataFrame:
    """Each shard's replies to the buckets: ``reply`` gets the buckets' numbers and arrays, and yields (bucket, payload)."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket")
        shard = table.column("shard")[0].as_py()
        rows = list(reply(table.column("bucket").to_pylist(), [unpack(x) for x in table.column("payload").to_pylist()]))
        return pa.table(
            [pa.array([shard] * len(rows), pa.int32()), pa.array([b for b, _ in rows], pa.int32()), pa.array([p for _, p in rows], pa.binary())],
            schema=_TYPES,
        )

    return asked.groupBy("shard").applyInArrow(run, _ROWS)


def _bucket(table: pa.Table) -> Bucket:
    table = table.combine_chunks()
    ids = table.column("id")
    keys = [("id", "ascending")]
    if len(ids.unique()) < table.num_rows:
        keys.append(("text", "ascending"))
    table = table.take(pc.sort_indices(table, keys))
    data, offsets = flat_bytes(table.column("text"))
    return Bucket(table.column("bucket")[0].as_py(), table.column("id").to_numpy(), data, offsets, table.column("unnamed").to_numpy())
