"""Exact top-k search by inner product with a KD-tree per shard of vectors.

Every shard builds a tree by median splits, with a tight bounding box per leaf.  A
box bounds the inner product that any vector in it can reach with a query, so a
query visits boxes from the highest bound down and stops when the next bound is
below its kth score.  That score is carried along: a first round searches one
shard per query and hands its kth score to the search of all shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.session import ship_package
from cumulus.sources.tables import read_table

TOP = 5
SCALE = 256
SHARD_ROWS = 4096
LEAF_ROWS = 64
QUERY_ROWS = 1024

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
_NONE = np.iinfo(np.int64).min


class Tree:
    """Vectors in leaf order, with the bounds of each leaf's box."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        leaves, todo = [], [np.arange(len(ids))]
        while todo:
            rows = todo.pop()
            spread = np.ptp(vectors[rows], axis=0) if len(rows) > LEAF_ROWS else np.zeros(1)
            if not spread.any():
                leaves += [rows[a : a + LEAF_ROWS] for a in range(0, len(rows), LEAF_ROWS)]
                continue
            middle = len(rows) // 2
            rows = rows[np.argpartition(vectors[rows, int(spread.argmax())], middle)]
            todo += [rows[:middle], rows[middle:]]
        self.leaves = [(ids[r], vectors[r]) for r in leaves]
        self.low = np.array([v.min(axis=0) for _, v in self.leaves])
        self.high = np.array([v.max(axis=0) for _, v in self.leaves])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, kth: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """(query, vector, score) of each query's k best here, without those below ``kth``."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order = np.argsort(-bounds, axis=1)
        for q, (query, bound) in enumerate(zip(query_ids.tolist(), kth.tolist(), strict=True)):
            best: list[tuple[int, int]] = []
            for leaf in order[q]:
                if bounds[q, leaf] < bound:
                    break
                ids, vectors = self.leaves[leaf]
                scores = vectors @ queries[q]
                near = np.flatnonzero((scores >= bound) & (ids != query))
                if len(near):
                    best = sorted([*best, *zip((-scores[near]).tolist(), ids[near].tolist(), strict=True)])[:k]
                    if len(best) == k:
                        bound = max(bound, -best[-1][0])
            for score, vec in best:
                yield query, vec, -int(score)


def top_inner_products(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = TOP, scale: int = SCALE) -> DataFrame:
    """Each query's k vectors of highest inner product, over components rounded down to integers of 1/``scale``.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id,
    a query is no match for itself, and fewer than k vectors give fewer rows.
    Vectors that are null, or hold null or non-finite components, take no part;
    nor do components of 2^44 or more after scaling.  Only vectors of one length
    are compared.  Repeated rows of a vector each count.
    """
    ship_package(vectors.sparkSession)
    data = _whole(vectors, key, vector, scale)
    asked = _whole(queries, key, vector, scale)
    rows, questions = data.count(), asked.count()
    shards, blocks = max(1, -(-rows // SHARD_ROWS)), max(1, -(-questions // QUERY_ROWS))
    packed = _packed(data, shards).select(F.col("part").alias("shard"), F.col("size").alias("dims"), F.col("packed").alias("held"))
    questions_in = _packed(asked, blocks).select(F.col("part").alias("block"), "size", F.col("packed").alias("asked"))
    every = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    home = every.where(F.col("shard") == F.pmod(F.col("block"), F.lit(shards)))
    first = _searched(home.join(questions_in, "block").where("dims = size").withColumn("known", F.lit(None).cast("binary")), k)
    kth = first.groupBy("query_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("s")).where(F.size("s") >= k).select("query_id", F.col("s")[k - 1].alias("kth"))
    bound = asked.select("id", "part_key").distinct().join(kth, F.col("id") == F.col("query_id"))
    known = bound.groupBy(F.pmod("part_key", F.lit(blocks)).cast("int").alias("block")).agg(F.collect_list(F.struct("query_id", "kth")).alias("k"))
    known = known.select("block", F.to_json("k").cast("binary").alias("known"))
    found = _searched(every.join(questions_in, "block").where("dims = size").join(known, "block", "left"), k)
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "hit")).select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.less")).alias("score"))


def _whole(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Vectors with whole-number components; those with a null or non-finite one are left out."""
    x = F.col(vector).cast("array<double>")
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float((1 << 44) // scale)))
    kept = vectors.where(x.isNotNull() & F.col(key).isNotNull() & F.coalesce(sound, F.lit(False)))
    return kept.select(F.col(key).cast("long").alias("id"), F.transform(x, lambda c: F.floor(c * scale)).alias("x"), F.xxhash64(key).alias("part_key"))


def _packed(vectors: DataFrame, parts: int) -> DataFrame:
    """One row for each part and vector length, with ids and components as bytes."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        x = table.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        body = table.column("id").to_numpy().tobytes() + x.tobytes()
        return pa.table([table.column("part")[:1], table.column("size")[:1], pa.array([body], pa.binary())], names=["part", "size", "packed"])

    dealt = vectors.select(F.pmod("part_key", F.lit(parts)).cast("int").alias("part"), F.size("x").alias("size"), "id", "x")
    return dealt.groupBy("part", "size").applyInArrow(pack, "part int, size int, packed binary")


def _arrays(body: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    n = len(body) // (8 * (size + 1))
    whole = np.frombuffer(body, np.int64)
    return whole[:n], whole[n:].reshape(n, size)


def _searched(pairs: DataFrame, k: int) -> DataFrame:
    """Matches of each block of queries in each shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import json

        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids, vectors = _arrays(row["held"], row["size"])
                query_ids, queries = _arrays(row["asked"], row["size"])
                known = {r["query_id"]: r["kth"] for r in json.loads(row["known"] or b"[]")}
                kth = np.array([known.get(q, _NONE) for q in query_ids.tolist()], np.int64)
                most = max(1, int(np.abs(vectors).max(initial=0))) * max(1, int(np.abs(queries).max(initial=0))) * max(1, row["size"])
                if most < 1 << 53:  # doubles are exact here, and much faster
                    vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)
                elif most >= 1 << 63:
                    vectors, queries = vectors.astype(object), queries.astype(object)
                found = list(Tree(ids, vectors).search(query_ids, queries, kth, k)) if len(ids) else []
                yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], schema=_FOUND)

    slim = pairs.select("size", "held", "asked", "known").repartition(F.xxhash64("held", "asked"))
    return slim.mapInArrow(run, "query_id long, vec_id long, score long")


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of highest inner product with every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
