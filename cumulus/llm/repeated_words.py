"""Removal of long word sequences that an earlier document already holds.

A count-min prefilter keeps the exact work small.  Each window of words is
counted at its anchor, the phrase of smallest hash inside it: equal windows have
equal anchors, so an anchor's count is never below the window's.  The partitions'
sketches are merged by ranges of the hash space, one bounded sketch per range.
Only windows whose estimate reaches two are then grouped exactly.  Estimates can
only be too high, so no repeated window is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cumulus.llm.blocks import Rolling, anchors, changes, covered, mixed, window_starts, word_hashes, word_spans
from cumulus.llm.buckets import Bucket, Passes, answer, pack, shard_of, to_shards, unpack
from cumulus.session import ship_package
from cumulus.sources.tables import read_table

WINDOW = 50
PHRASE = 10
SKETCH_ROWS = 2

#: Every byte but the ASCII white space (space, tab, line feed, vertical tab, form feed, carriage return).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False


def remove_repeated_words(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, with_text: bool = True) -> DataFrame:
    """Each document without the words covered by a ``window`` of words that also starts in a document of smaller id.

    Words are runs of bytes other than ASCII white space.  Windows are judged on
    the texts as given.  Returns id, n_words, n_removed, kept_text (the remaining
    words joined by one space; null unless ``with_text``) and kept_sha256, its digest.  Null and empty texts
    have no words.  Rows that share an id count as one document, and each gets its
    row.  A row without an id comes after those with ordinary ids, in an order drawn
    from its text.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    passes = Passes(docs, key, text)
    shards, phrase = passes.shards, min(PHRASE, window)

    def words_of(b: Bucket):
        starts, ends, offsets = word_spans(b.data, b.offsets, NOT_SPACE)
        hashes = word_hashes(b.data, starts, ends)
        rolling = Rolling(hashes)
        return starts, ends, offsets, rolling

    def anchored(rolling: Rolling, offsets: np.ndarray):
        """Window starts, the anchor of each, and the phrases' hashes, scrambled again as anchors have small ones."""
        grams = rolling.windows(phrase)
        at = np.flatnonzero(window_starts(offsets, window))
        where = anchors(grams, window - phrase + 1)[at]
        return at, where, mixed(grams)

    def sketch(b: Bucket) -> pa.Table:
        _, _, offsets, rolling = words_of(b)
        _, where, grams = anchored(rolling, offsets)
        counted = np.sort(grams[where[changes(where)]])
        twice = np.ones(len(counted), bool)
        twice[2:] = counted[2:] != counted[:-2]
        return to_shards(b.number, shards, counted[twice])

    def estimate(buckets, sent):
        total = sum(len(x[0]) for x in sent)
        width = np.uint64(1 << max(10, int(4 * total).bit_length()))
        cells = [[mixed(x[0] + np.uint64(r)) & (width - np.uint64(1)) for x in sent] for r in range(SKETCH_ROWS)]
        sketches = [np.bincount(np.concatenate(c).astype(np.int64), minlength=int(width)) for c in cells]
        for i, (bucket, (hashes,)) in enumerate(zip(buckets, sent, strict=True)):
            often = np.minimum.reduce([s[c[i].astype(np.int64)] for s, c in zip(sketches, cells, strict=True)]) >= 2
            if often.any():
                yield bucket, pack(hashes[often])

    def candidates(b: Bucket, replies: list[bytes]) -> pa.Table:
        _, _, offsets, rolling = words_of(b)
        at, where, grams = anchored(rolling, offsets)
        often = np.sort(np.concatenate([np.zeros(0, np.uint64), *(unpack(p)[0] for p in replies)]))
        new = changes(where)
        at = at[_among(grams[where[new]], often)[np.cumsum(new) - 1]]
        hashes = rolling.stretch(at, at + window)
        owner = b.ids[np.searchsorted(offsets, at, side="right") - 1]
        order = np.argsort(hashes, kind="stable")  # windows ascend by id, and so do equal ones
        hashes, owner = hashes[order], owner[order]
        first = np.flatnonzero(changes(hashes))
        last = np.flatnonzero(changes(hashes[::-1])[::-1])
        return to_shards(b.number, shards, hashes[first], owner[first], (owner[last] > owner[first]).astype(np.uint8))

    def owners(buckets, sent):
        hashes = np.concatenate([x[0] for x in sent])
        ids = np.concatenate([x[1] for x in sent])
        several = np.concatenate([x[2] for x in sent])
        order = np.argsort(hashes, kind="stable")
        group = np.empty(len(hashes), np.int64)
        new = changes(hashes[order])
        group[order] = np.cumsum(new) - 1
        starts = np.flatnonzero(new)
        least = np.minimum.reduceat(ids[order], starts)
        shared = (np.maximum.reduceat(ids[order], starts) > least) | (np.maximum.reduceat(several[order], starts) > 0)
        at = 0
        for bucket, (own, *_) in zip(buckets, sent, strict=True):
            mine = group[at : at + len(own)]
            at += len(own)
            hit = shared[mine]
            if hit.any():
                yield bucket, pack(own[hit], least[mine[hit]])

    def cut(b: Bucket, replies: list[bytes]) -> pa.Table:
        starts, ends, offsets, rolling = words_of(b)
        known = [unpack(p) for p in replies]
        gone = np.zeros(len(starts), bool)
        if known:
            hashes, least = np.concatenate([k[0] for k in known]), np.concatenate([k[1] for k in known])
            order = np.argsort(hashes)
            hashes, least = hashes[order], least[order]
            at = np.flatnonzero(window_starts(offsets, window))
            own = rolling.stretch(at, at + window)
            found = np.searchsorted(hashes, own)
            found[found == len(hashes)] = 0
            owner = b.ids[np.searchsorted(offsets, at, side="right") - 1]
            at = at[(hashes[found] == own) & (least[found] < owner)]
            gone = covered(at, at + window, len(starts))
        return _kept(b, starts, ends, offsets, ~gone, with_text)

    asked = passes.ask(sketch)
    asked = passes.ask_again(answer(asked, estimate), candidates)
    schema = "id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    return passes.finish(answer(asked, owners), cut, schema, _KEPT)


_KEPT = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()), ("kept_sha256", pa.string())])


def _among(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    if not len(ascending):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ascending, values)
    at[at == len(ascending)] = 0
    return ascending[at] == values


def _kept(b: Bucket, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, keep: np.ndarray, with_text: bool) -> pa.Table:
    """Result rows: of each document the kept words, one space before all but its first."""
    n = len(b.data)
    stays = covered(starts[keep], ends[keep], n)
    kept = np.flatnonzero(keep)
    doc = np.searchsorted(offsets, kept, side="right") - 1
    follows = np.r_[False, doc[1:] == doc[:-1]] if len(kept) else np.zeros(0, bool)
    gaps = starts[kept[follows]] - 1
    out = b.data.copy()
    out[gaps] = 32
    stays[gaps] = True
    sums = np.zeros(n + 1, np.int64)
    np.cumsum(stays, out=sums[1:])
    data, cuts = out[stays].tobytes(), sums[b.offsets]
    removed = np.zeros(len(keep) + 1, np.int64)
    np.cumsum(~keep, out=removed[1:])
    texts = pa.StringArray.from_buffers(len(b.ids), pa.py_buffer(cuts.astype(np.int32).tobytes()), pa.py_buffer(data))
    if not with_text:
        texts = pa.nulls(len(texts), pa.string())
    digests = [hashlib.sha256(data[a:z]).hexdigest() for a, z in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
    return pa.table([pa.array(b.ids, mask=b.unnamed), pa.array(np.diff(offsets)), pa.array(np.diff(removed[offsets])), texts, pa.array(digests)], schema=_KEPT)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 50-word passages of earlier documents, and a digest of what is left."""
    out = remove_repeated_words(read_table(spark, data_dir, "documents"), with_text=False)
    return out.selectExpr("id as doc_id", "n_words", "n_removed", "kept_sha256")
