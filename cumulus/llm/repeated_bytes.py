"""Removal of long byte strings that occur more than once in the corpus.

A sparse suffix array finds them.  Every run of ``length`` bytes holds an anchor,
the gram of smallest hash in it, and equal runs have it at the same place; so it
is enough to sort the suffixes that start at anchors, each with the bytes before
it from which a run can start.

Most anchors are settled by hashes: a gram that occurs once repeats nothing, and
surroundings that occur as a whole elsewhere repeat fully.  What is left are the
edges of repeated passages.  There the suffixes are sorted by the deep-shallow
method, and at each branch of the tries the text before the anchors tells how far
two occurrences agree to the left.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cumulus.llm.blocks import anchors, byte_hashes, changes, covered, mixed, window_starts
from cumulus.llm.buckets import Bucket, Passes, answer, pack, to_shards, unpack
from cumulus.llm.suffixes import SHALLOW, blind_trie, bottom_up, common_prefix, shallow_groups
from cumulus.session import ship_package
from cumulus.sources.tables import read_table

LENGTH = 200

_KEPT = pa.schema(
    [("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())]
)
_FULL, _EDGE = 1, 2


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, with_text: bool = True) -> DataFrame:
    """Each document without the bytes covered by a ``length``-byte string that also starts anywhere else.

    Texts are their UTF-8 bytes, null is empty.  Other places in the same document
    count, as do overlapping ones and repeated rows.  Strings are judged on the
    texts as given and never cross documents.  Returns id, n_bytes, n_removed,
    n_spans (maximal removed runs), kept (the remaining bytes; null unless
    ``with_text``) and kept_sha256.  Rows without an id are judged like all others.
    Other columns are not read.
    """
    ship_package(docs.sparkSession)
    passes = Passes(docs, key, text)
    shards = passes.shards
    gram = max(1, min(64, length // 3))
    before = length - gram

    def reach(offsets: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes from which a run through the anchor can start and to which it can end."""
        doc = np.searchsorted(offsets, at, side="right") - 1
        return np.maximum(at - before, offsets[doc]), np.minimum(at + length, offsets[doc + 1])

    def grams(b: Bucket) -> pa.Table:
        rolling = byte_hashes(b.data)
        hashes = rolling.windows(gram)
        at = anchors(hashes, length - gram + 1)[window_starts(b.offsets, length)[: max(0, len(b.data) - length + 1)]]
        at = at[changes(at)]
        start, end = reach(b.offsets, at)
        around = rolling.stretch(start, end) + (at - start).astype(np.uint64)
        spread = mixed(hashes[at])  # anchors have small hashes, which would crowd the first shards
        order = np.argsort(spread, kind="stable")
        return to_shards(b.number, shards, spread[order], around[order], at[order].astype(np.uint32))

    def settle(buckets, sent):
        hashes, around, at = (np.concatenate([x[i] for x in sent]) for i in range(3))
        order = np.lexsort((around, hashes))
        new_gram = changes(hashes[order])
        new_around = new_gram | changes(around[order])
        several = _sizes(new_around) > 1
        alike = np.add.reduceat(new_around.astype(np.int64), np.flatnonzero(new_gram))
        mixed_gram = np.repeat(alike > 1, np.diff(np.r_[np.flatnonzero(new_gram), len(order)]))
        code = np.empty(len(order), np.uint8)
        code[order] = _FULL * several + _EDGE * (mixed_gram & new_around)
        cut = 0
        for bucket, (own, _, where) in zip(buckets, sent, strict=True):
            mine = code[cut : cut + len(own)]
            cut += len(own)
            if mine.any():
                yield bucket, pack(own[mine > 0], where[mine > 0], mine[mine > 0])

    def edges(b: Bucket, replies: list[bytes]) -> pa.Table:
        """The surroundings that repeat in part at most, each with its bytes, by gram."""
        known = [unpack(p) for p in replies]
        if not known:
            return to_shards(b.number, shards, np.zeros(0, np.uint64))
        hashes, at, code = (np.concatenate([k[i] for k in known]) for i in range(3))
        edge = np.flatnonzero(code & _EDGE)
        edge = edge[np.argsort(hashes[edge], kind="stable")]
        start, end = reach(b.offsets, at[edge].astype(np.int64))
        rows = to_shards(b.number, shards, hashes[edge], start.astype(np.uint32), at[edge], end.astype(np.uint32))
        raw, payloads = b.data.tobytes(), []
        for head in rows.column("payload").to_pylist():
            _, start, _, end = unpack(head)
            payloads.append(b"".join([len(head).to_bytes(4, "little"), head, *(raw[s:e] for s, e in zip(start, end, strict=True))]))
        return pa.table([rows.column("shard"), rows.column("bucket"), pa.array(payloads, pa.binary())], schema=rows.schema)

    def extend(table: pa.Table) -> pa.Table:
        return _extended(table, length, gram)

    def cut(b: Bucket, replies: list[bytes]) -> pa.Table:
        n = len(b.data)
        spans = [np.zeros((2, 0), np.int64)]
        for reply in replies:
            arrays = unpack(reply)
            if len(arrays) == 3:
                at = arrays[1][(arrays[2] & _FULL) > 0].astype(np.int64)
                spans.append(np.stack(reach(b.offsets, at)))
            else:
                spans.append(np.stack(arrays).astype(np.int64))
        starts, ends = np.concatenate(spans, axis=1)
        gone = covered(starts, ends, n)
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        edges_in = b.offsets[(b.offsets > 0) & (b.offsets < n)]
        opens[edges_in] = gone[edges_in]
        removed, runs = (np.r_[0, np.cumsum(x)][b.offsets] for x in (gone, opens))
        data, cuts = b.data[~gone].tobytes(), (b.offsets - removed).tolist()
        parts = [data[a:z] for a, z in zip(cuts, cuts[1:])]
        return pa.table(
            [
                pa.array(b.ids, mask=b.unnamed),
                pa.array(np.diff(b.offsets)),
                pa.array(np.diff(removed)),
                pa.array(np.diff(runs)),
                pa.array(parts if with_text else [None] * len(parts), pa.binary()),
                pa.array([hashlib.sha256(p).hexdigest() for p in parts]),
            ],
            schema=_KEPT,
        )

    settled = answer(passes.ask(grams), settle)
    edge_spans = passes.ask_again(settled, edges).groupBy("shard").applyInArrow(extend, settled.schema)
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return passes.finish(settled.unionByName(edge_spans), cut, schema, _KEPT)


def _sizes(new: np.ndarray) -> np.ndarray:
    """For each element the size of its run; ``new`` marks where runs start."""
    starts = np.flatnonzero(new)
    sizes = np.diff(np.r_[starts, len(new)])
    return np.repeat(sizes, sizes)


def _extended(table: pa.Table, length: int, gram: int) -> pa.Table:
    """Of each surrounding in a shard the spans that repeat in another, found by sorting the suffixes at the anchors."""
    owners: list[tuple[int, int]] = []
    right: list[bytes] = []
    left: list[bytes] = []
    for bucket, payload in sorted(zip(table.column("bucket").to_pylist(), table.column("payload").to_pylist(), strict=True)):
        cut = 4 + int.from_bytes(payload[:4], "little")
        _, start, at, end = unpack(payload[4:cut])
        for s, a, e in zip(start.tolist(), at.tolist(), end.tolist(), strict=True):
            owners.append((bucket, a))
            left.append(payload[cut : cut + a - s][::-1])
            right.append(payload[cut + a - s : cut + e - s])
            cut += e - s
    reach: dict[int, list[tuple[int, int]]] = {}
    for group in shallow_groups(right, min(SHALLOW, gram)):
        if len(group) > 1:
            _repeats(blind_trie(right, group), left, length, gram, reach)
    spans: dict[int, list[tuple[int, int]]] = {}
    for i, found in reach.items():
        bucket, at = owners[i]
        spans.setdefault(bucket, []).extend((at - a, at + z) for a, z in found)
    rows = [(b, pack(*np.array(s, np.uint32).T)) for b, s in spans.items()]
    shard = table.column("shard")[0].as_py() if table.num_rows else 0
    return pa.table(
        [pa.array([shard] * len(rows), pa.int32()), pa.array([b for b, _ in rows], pa.int32()), pa.array([p for _, p in rows], pa.binary())],
        schema=table.schema,
    )


def _repeats(root, left: list[bytes], length: int, gram: int, reach: dict[int, list[tuple[int, int]]]) -> None:
    """Adds, at every branch, how far members reach that agree with another one on ``length`` bytes or more."""
    below: dict[int, list[int]] = {}
    for node in bottom_up(root):
        if node.depth < gram:
            continue
        members = list(node.ended)
        for child in node.children.values():
            members += below.pop(id(child), [])
        members.sort(key=left.__getitem__)
        below[id(node)] = members
        if len(members) < 2:
            continue
        least = length - node.depth
        last = 0
        for i, m in enumerate(members):
            following = common_prefix(left[m], left[members[i + 1]]) if i + 1 < len(members) else -1
            agree = max(last if i else -1, following)
            last = following
            if agree >= least:
                reach.setdefault(m, []).append((agree, node.depth))


def repeated_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document lie in strings of 200 bytes found elsewhere too, and a digest of the rest."""
    out = remove_repeated_bytes(read_table(spark, data_dir, "documents"), with_text=False)
    return out.selectExpr("id as doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
