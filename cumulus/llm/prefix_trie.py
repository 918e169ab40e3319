"""The trie of all conversation prefixes, with how often each is shared and what sharing saves.

Nodes are found by van Emde Boas recursion.  All sequences of turns are cut at half of the
greatest depth; equal upper halves become one and give their cut prefix a name, and each
lower half hangs from that name.  The upper trie and all lower forests are then cut again,
together in one step, until every piece is a single turn: a node below its parent's name.
This takes as many steps as the depth has binary digits, and shared prefixes are merged
early.  Totals of subtrees go the way back: each forest's totals are grafted onto the path
of its cut prefix, which the cutting step has kept.

A prefix's name joins hashes of its turns, each mixed with its position, so that it is the
same whichever way the prefix was cut.  128 bits keep different prefixes apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cumulus.session import ship_package, work_dir

WORD = r"[^\x20\x09-\x0D]+"
NAME = ["a", "b"]
IDS_PER_CHUNK_BITS = 12


def _sequences(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Each conversation's turns in order, as hashes with their position and word counts."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    hashes = [F.xxhash64(F.lit(i), *said).alias(n) for i, n in enumerate(NAME)]
    slim = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv_id"), F.col(turn).alias("turn"), *hashes, F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), *NAME)
    placed = slim.withColumn("at", F.row_number().over(order))
    step = F.struct("at", *[F.xxhash64(n, "at").alias(n) for n in NAME], "words")
    return placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(step)).alias("steps"))


def _joined(name: str, start: Column, steps: Column) -> Column:
    """The name of a prefix that goes on with ``steps``."""
    return F.aggregate(steps, start, lambda acc, s: acc.bitwiseXOR(s[name]))


def _member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids, in order and joined by commas, of the conversations that end at each node.

    A digest takes its bytes one after another.  So ids are first joined by the few
    thousand, and the joined texts of one node stream through one task in order.
    """
    ship_package(ends.sparkSession)
    chunk = F.shiftright("conv_id", IDS_PER_CHUNK_BITS).alias("chunk")
    joined = ends.groupBy(*NAME, chunk).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in (*NAME, "ids"))):
                if node == (a, b):
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            yield _digests(done)
        yield _digests([(*node, digest.hexdigest())] if node else [])

    return joined.repartition(*NAME).sortWithinPartitions(*NAME, "chunk").mapInArrow(run, "a long, b long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=[*NAME, "ends_sha256"])


def prefix_trie(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", members: DataFrame | None = None
) -> DataFrame:
    """One row per distinct sequence of first turns, from the root, which has none.

    Returns conv_id (the smallest conversation that starts so), depth, parent_conv_id (null
    for the root), n_convs (conversations that start so), n_children, n_leaves (nodes
    without children in the subtree), saved_tokens (words that the subtree's nodes need not
    repeat) and ends_sha256 (digest of the ids of conversations that end here).

    Turns are ordered by ``turn``, null first, equal ones in a fixed order by their content.
    A null role or text counts as empty, a repeated row as a turn of its own; rows without
    an id take no part.  ``members`` may list further ids, of conversations without a turn.
    No conversation at all gives no node.
    """
    spark = turns.sparkSession
    folder = work_dir(spark, "prefix-trie")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    sequences = _sequences(turns, key, turn, role, text)
    if members is not None:
        ids = members.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv_id")).distinct()
        sequences = ids.join(sequences, "conv_id", "full").withColumn("steps", F.coalesce("steps", F.array().cast(sequences.schema["steps"].dataType)))
    names = [_joined(n, F.lit(0).cast("long"), F.col("steps")).alias(n) for n in NAME]
    sequences = kept(sequences.select("*", *names), "sequences")
    everything = sequences.agg(F.min("conv_id"), F.count(F.lit(1)), F.max(F.size("steps"))).first()
    first, count, deepest = everything[0], everything[1], everything[2] or 0

    # Copies become one piece before any cut.  A piece hangs from the name (a, b).
    piece = ["a", "b", "steps"]
    whole = sequences.groupBy(*NAME).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("steps").alias("steps"))
    start = [F.lit(0).cast("long").alias(n) for n in NAME]
    pieces = whole.where(F.size("steps") > 0).select(*start, "steps", "conv_id", "n_convs")
    cuts, half = {}, 1 << max(0, deepest - 1).bit_length() >> 1
    while half:
        upper = F.slice("steps", 1, half)
        lower = F.slice("steps", half + 1, F.greatest(F.size("steps") - half, F.lit(0)))
        below = [_joined(n, F.col(n), upper).alias(n) for n in NAME]
        halves = F.array(F.struct(*NAME, upper.alias("steps")), F.struct(*below, lower.alias("steps")))
        cut = pieces.select(F.explode(halves).alias("half"), "conv_id", "n_convs").select("half.*", "conv_id", "n_convs").where(F.size("steps") > 0)
        pieces = kept(cut.groupBy(*piece).agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")), f"cut-{half}")
        # The paths of full upper halves, whose last turn may have a forest below it.
        cuts[half] = pieces.where((F.size("steps") == half) & ((F.col("steps")[0]["at"] - 1) % (2 * half) == 0)).select(*piece)
        half //= 2

    step = F.col("steps")[0]
    own = [F.col(n).bitwiseXOR(step[n]).alias(n) for n in NAME]
    nodes = pieces.select(
        *own, F.col("a").alias("up_a"), F.col("b").alias("up_b"), step["at"].alias("depth"), "conv_id", "n_convs", ((F.col("n_convs") - 1) * step["words"]).alias("saved")
    )
    children = nodes.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = kept(nodes.join(children, NAME, "left").fillna(0, ["n_children"]), "nodes")

    # Grafting: the totals of forests below a cut go to every node on the path above it.
    totals = nodes.select(*NAME, "up_a", "up_b", "depth", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"), "saved")
    for half in sorted(cuts):
        if half >= deepest:
            continue
        roots = totals.where((F.col("depth") - 1) % (2 * half) == half)
        forests = roots.groupBy(F.col("up_a").alias("cut_a"), F.col("up_b").alias("cut_b")).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
        path = F.transform(F.sequence(F.lit(1), F.size("steps")), lambda i: F.struct(*[_joined(n, F.col(n), F.slice("steps", 1, i)).alias(n) for n in NAME]))
        above = cuts[half].select(*[_joined(n, F.col(n), F.col("steps")).alias(f"cut_{n}") for n in NAME], path.alias("path"))
        grafted = above.join(forests, ["cut_a", "cut_b"]).select(F.explode("path").alias("node"), "n_leaves", "saved").select("node.*", "n_leaves", "saved")
        added = grafted.groupBy(*NAME).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        sums = [(F.col(c) + F.coalesce(m, F.lit(0))).alias(c) for c, m in (("n_leaves", "more_leaves"), ("saved", "more_saved"))]
        totals = kept(totals.join(added, NAME, "left").select(*NAME, "up_a", "up_b", "depth", *sums), f"totals-{half}")

    tops = totals.where("depth = 1").agg(F.count(F.lit(1)), F.sum("n_leaves"), F.sum("saved")).first()
    root = spark.createDataFrame(
        [(0, 0, first, 0, None, count, tops[0], tops[1] or 1, tops[2] or 0)] if count else [],
        "a long, b long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long",
    )
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent"))
    # All first turns have the root as their parent, so they need no lookup.
    deeper = nodes.where("depth > 1").join(parents, ["up_a", "up_b"]).unionByName(nodes.where("depth = 1").withColumn("parent", F.lit(first).cast("long")))
    found = deeper.join(totals.select(*NAME, "n_leaves", F.col("saved").alias("saved_tokens")), NAME)
    found = found.withColumn("parent_conv_id", F.col("parent")).withColumn("depth", F.col("depth").cast("long")).select(*root.columns).unionByName(root)
    out = found.join(_member_digests(sequences.select(*NAME, "conv_id")), NAME, "left")
    return out.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop(*NAME)
