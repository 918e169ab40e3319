"""Groups of near-duplicate documents by an exact Jaccard join on word shingles.

The join is a grouped prefix join.  Shingles are ordered from rare to frequent;
two sets that are similar enough share a shingle among the first few of each, the
prefix.  Sets with the same prefix and size form one group, pairs of groups are
filtered by shared prefix shingles and size, and only the members of pairs that
remain are compared.

Only groups of documents are wanted, so links that follow from others need no
test.  Each set is compared with one hub first, the least changed set of its size
that it shares a shingle with.  Only pairs that no hub connects are compared one by
one, and of these only pairs that have enough shingles left, from a shared one on,
to be similar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.blocks import Rolling, changes, lower_ascii, mixed, word_hashes, word_spans
from cumulus.llm.buckets import Bucket, Passes, answer, pack, shuffles_dropped, to_shards, unpack
from cumulus.llm.components import components, written
from cumulus.llm.repeated_words import NOT_SPACE
from cumulus.session import ship_package, work_dir
from cumulus.sources.tables import read_table

SHINGLE = 5
PERCENT = 80
HUB_ROUNDS = 1

_SETS = pa.schema(
    [("id", pa.int64()), ("n", pa.int64()), ("whole", pa.int64()), ("prefix", pa.list_(pa.int64())), ("shared", pa.binary()), ("unnamed", pa.bool_())]
)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Each document's number of distinct shingles and the group of documents linked to it.

    A document's set holds its shingles of ``words`` lower-cased (A-Z) words, or all
    its words as one when it has fewer.  Two documents are linked when 100 times
    their common shingles are at least ``percent`` times all their shingles.
    Returns id, n_shingles and component_id, the smallest id reachable by links.
    Null texts and those without words have no shingles and no links.  Rows that
    share an id share their links.  A row without an id counts under a large number made
    from its text, which is its component_id if it has no links.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = f"{work_dir(spark, 'shingles')}/sets"
    with shuffles_dropped(spark):
        shingle_sets(docs, key, text, words, percent).write.parquet(path)
    sets = spark.read.parquet(path)
    same = sets.where("n > 0").groupBy("n", "whole").agg(F.min("id").alias("node"))
    chosen = sets.where("prefix is not null").join(same.select(F.col("node").alias("id"), "n", "whole"), ["id", "n", "whole"])
    chosen.dropDuplicates(["id", "whole"]).select(F.col("id").alias("node"), "n", "prefix", "shared").write.parquet(f"{path}-linked")
    with shuffles_dropped(spark):
        groups = linked_groups(spark.read.parquet(f"{path}-linked"), percent)
    # rows that share an id tie the sets of all their texts together
    tied = sets.where("n > 0").join(same, ["n", "whole"]).groupBy("id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b")
    if not tied.isEmpty():
        groups = components(groups.selectExpr("node as a", "component as b").union(tied.select("a", "b")).union(tied.select("id", "a")))
    return (
        sets.join(same, ["n", "whole"], "left")
        .join(groups, "node", "left")
        .select(F.when(~F.col("unnamed"), F.col("id")).alias("id"), F.col("n").alias("n_shingles"), F.coalesce("component", "node", "id").alias("component_id"))
    )


def shingle_sets(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Per document: n, a hash of the whole set, and for sets that may have links the repeated
    shingles, all of them (``shared``) and those in the prefix."""
    passes = Passes(docs, key, text)
    shards = passes.shards
    rough = ~np.uint64((1 << 24) - 1)

    def shingles(b: Bucket) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles of each document, by document and hash, and the documents' offsets."""
        data = lower_ascii(b.data)
        starts, ends, offsets = word_spans(data, b.offsets, NOT_SPACE)
        rolling = Rolling(word_hashes(data, starts, ends))
        sizes = np.diff(offsets)
        count = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
        doc = np.repeat(np.arange(len(sizes)), count)
        first = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + offsets[doc]
        hashes = rolling.stretch(first, np.minimum(first + words, offsets[doc + 1]))
        cuts = np.r_[0, np.cumsum(count)]
        for a, z in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            hashes[a:z].sort()
        new = changes(hashes) | changes(doc)
        return hashes[new], np.r_[0, np.cumsum(new)][cuts]

    def count(b: Bucket) -> pa.Table:
        found = np.sort(shingles(b)[0] & rough)
        first = np.flatnonzero(changes(found))
        times = np.diff(np.r_[first, len(found)])
        return to_shards(b.number, shards, found[first], np.minimum(times, 65535).astype(np.uint16))

    def frequency(buckets, sent) -> Iterator[tuple[int, bytes]]:
        """How many documents hold each shingle, for those in more than one."""
        found = np.concatenate([x[0] for x in sent])
        times = np.concatenate([x[1] for x in sent]).astype(np.int64)
        ordered = np.sort(found)
        alone = changes(ordered) & changes(ordered[::-1])[::-1]
        repeated = ordered[~alone & changes(ordered)]
        many = np.flatnonzero((times > 1) | _within(found, repeated))
        order = many[np.argsort(found[many], kind="stable")]
        if not len(order):
            return
        first = np.flatnonzero(changes(found[order]))
        total = np.empty(len(found), np.int64)
        total[order] = np.repeat(np.add.reduceat(times[order], first), np.diff(np.r_[first, len(order)]))
        keep = np.zeros(len(found), bool)
        keep[many] = True
        at = 0
        for bucket, (own, _) in zip(buckets, sent, strict=True):
            mine = slice(at, at + len(own))
            at += len(own)
            if keep[mine].any():
                yield bucket, pack(own[keep[mine]], total[mine][keep[mine]])

    def sets(b: Bucket, replies: list[bytes]) -> pa.Table:
        hashes, offsets = shingles(b)
        known = [unpack(p) for p in replies]
        found, times = (np.concatenate([np.zeros(0, np.uint64), *(k[i] for k in known)]) for i in range(2))
        order = np.argsort(found)
        found, times = found[order], times[order].astype(np.int64)
        often = np.zeros(len(hashes), np.int64)
        if len(found):
            at = np.searchsorted(found, hashes & rough)
            at[at == len(found)] = 0
            often = np.where(found[at] == hashes & rough, times[at], 0)
        whole = np.r_[np.uint64(0), np.cumsum(mixed(hashes + np.uint64(7)))]
        whole = (whole[offsets[1:]] - whole[offsets[:-1]]).view(np.int64)
        prefixes, shared = [], []
        for a, z in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            own, counts = hashes[a:z], often[a:z]
            repeated = np.flatnonzero(counts)
            n = z - a
            room = n - -(-percent * n // 100) + 1 - (n - len(repeated))
            if n and room > 0 and len(repeated):
                ranked = repeated[np.lexsort((own[repeated], counts[repeated]))]
                prefixes.append(own[ranked[:room]].view(np.int64))
                shared.append(own[repeated].tobytes())
            else:
                prefixes.append(None)
                shared.append(None)
        columns = [b.ids, np.diff(offsets), whole, pa.array(prefixes, pa.list_(pa.int64())), pa.array(shared, pa.binary()), b.unnamed]
        return pa.table(columns, schema=_SETS)

    schema = "id long, n long, whole long, prefix array<long>, shared binary, unnamed boolean"
    return passes.finish(answer(passes.ask(count), frequency), sets, schema, _SETS)


def linked_groups(nodes: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the sets (node, n, prefix, shared), linked where they are similar enough."""
    folder = work_dir(nodes.sparkSession, "groups")
    label = nodes.select("node", F.col("node").alias("component"))
    for r in range(HUB_ROUNDS + 1):
        alike = ["n", "prefix", *(["component"] if r else [])]
        known = nodes.select("node", "n", "prefix").join(label, "node") if r else nodes.select("node", "n", "prefix", F.col("node").alias("component"))
        least = [F.min("node").alias("group"), *([] if r else [F.min("component").alias("component")])]
        groups = written(known.groupBy(alike).agg(*least), f"{folder}/groups-{r}")
        members = known.join(groups.select(*alike, "group"), alike).select("group", "node", "component")
        pairs = hub_pairs(groups, percent, r) if r < HUB_ROUNDS else all_pairs(groups, percent, f"{folder}/blocks")
        pairs = written(pairs, f"{folder}/pairs-{r}").join(members.withColumnRenamed("node", "a"), "group")
        if r == HUB_ROUNDS:
            pairs = pairs.join(members.selectExpr("group as other", "node as b", "component as apart"), "other")
        else:
            pairs = pairs.withColumnRenamed("other", "b").where("component <> apart")
        found = written(verified(pairs, nodes.select("node", "n", "shared"), percent).distinct(), f"{folder}/links-{r}")
        if not found.isEmpty():
            joined = components(found).select(F.col("node").alias("component"), F.col("component").alias("joined"))
            label = written(label.join(joined, "component", "left").select("node", F.coalesce("joined", "component").alias("component")), f"{folder}/labels-{r}")
    return label


def _blocks(groups: DataFrame, percent: int) -> DataFrame:
    """Groups by each shingle of their prefix, and ``rest``, how many shingles they have from that one on.

    Two sets whose first common shingle is this one have at most ``rest`` in common.
    """
    placed = groups.select("*", F.posexplode("prefix").alias("at", "token"))
    return placed.withColumn("rest", F.expr(f"({percent} * n + 99) div 100 - 1 + size(prefix) - at")).drop("prefix", "at")


def hub_pairs(groups: DataFrame, percent: int, shift: int) -> DataFrame:
    """Pairs of a group with its hub, where that has another component, and with its own first member.

    Groups of about the same size that share a prefix shingle have as their hub the
    one with the smallest share of shingles found nowhere else, mostly the text that
    the others were copied from.  Of the hubs of all its shingles a group is compared with
    the best one only.  ``shift`` moves the bounds between sizes by halves.
    """
    size = F.floor(F.log("n") / math.log(100 / percent) + F.lit(shift / 2))
    own = F.expr(f"(n - ({percent} * n + 99) div 100 + 1 - size(prefix)) / n")
    blocks = groups.select(F.explode("prefix").alias("token"), size.alias("size"), own.alias("own"), "group", "component")
    best = F.min(F.struct("own", F.xxhash64("group").alias("drawn"), F.col("group").alias("other"), F.col("component").alias("apart")))
    hubs = blocks.groupBy("token", "size").agg(best.alias("hub"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    chosen = blocks.join(hubs.select("token", "size", "hub"), ["token", "size"]).where("component <> hub.apart").groupBy("group").agg(F.min("hub").alias("hub"))
    return chosen.select("group", "hub.other", "hub.apart").union(groups.selectExpr("group", "group", "component"))


def all_pairs(groups: DataFrame, percent: int, path: str) -> DataFrame:
    """Every pair of groups of two components that share a shingle early enough in both to be similar.

    The blocks are written to ``path``, as they are joined with themselves.
    """
    blocks = _blocks(groups, percent)
    sizes = blocks.groupBy("token", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("token").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count("*").alias("components"))
    blocks = written(blocks.join(largest.where("components > 1").drop("components"), "token"), path)
    others = blocks.selectExpr("token", "group as other", "n as m", "component as apart", "rest as left")
    once = "component <> apart and (apart = largest or group < other)"
    enough = f"{percent} * (n + m) <= {100 + percent} * least(rest, left)"
    return blocks.where("component <> largest").join(others, "token").where(f"{once} and {enough}").select("group", "other").distinct()


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the components of those pairs whose sets are similar enough, by their common shingles."""
    beside = pairs.join(sets.selectExpr("node as a", "n as n_a", "shared as set_a"), "a").join(sets.selectExpr("node as b", "n as n_b", "shared as set_b"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y, n, m in zip(*(batch.column(c).to_pylist() for c in ("set_a", "set_b", "n_a", "n_b")), strict=True):
                both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (n + m - common))
            yield batch.select(["component", "apart"]).filter(pa.array(keep, pa.bool_())).rename_columns(["a", "b"])

    return beside.select("component", "apart", "n_a", "n_b", "set_a", "set_b").mapInArrow(compare, "a long, b long")


def _within(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    if not len(ascending):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ascending, values)
    at[at == len(ascending)] = 0
    return ascending[at] == values


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    out = near_duplicates(read_table(spark, data_dir, "documents"))
    return out.selectExpr("id as doc_id", "n_shingles", "component_id")
