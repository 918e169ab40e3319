"""Benchmark passages in training documents, found through a distributed positional inverted index.

Each task indexes the documents it reads: for every benchmark term the ascending
list of its word positions.  A test window of consecutive words is looked up from
its rarest term in that index: the list is shifted by the term's place in the
window and intersected with the next rarest term's list, and so on.  Windows with
a term that the documents lack cost nothing.  The index holds whole documents, so
no phrase is cut and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.blocks import covered, flat_bytes, lower_ascii, pieces, word_hashes, word_spans
from cumulus.session import ship_package
from cumulus.sources.tables import read_table

WINDOW = 10
SLOP = 15
TEST_BYTES = 32 << 20

#: Digits, letters and every byte beyond ASCII, after lower-casing.
LETTER_OR_DIGIT = np.ones(256, bool)
LETTER_OR_DIGIT[0x00:0x30] = LETTER_OR_DIGIT[0x3A:0x61] = LETTER_OR_DIGIT[0x7B:0x80] = False

_SHIFT = np.int64(32)


class TestWindows:
    """Distinct windows of the test items, as term numbers, and the items that hold each."""

    def __init__(self, items: list[str], texts: list[str | None], window: int):
        data, offsets = flat_bytes(pa.array(texts, pa.large_string()))
        hashes, cuts = _words(data, offsets)
        self.terms = np.unique(hashes)
        numbers = np.searchsorted(self.terms, hashes)
        holders: dict[tuple[int, ...], set[str]] = {}
        for item, a, z in zip(items, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            for s in range(a, max(a + 1, z - window + 1) if z > a else a):
                holders.setdefault(tuple(numbers[s : min(s + window, z)].tolist()), set()).add(item)
        self.items = [sorted(x) for x in holders.values()]
        self.lengths = np.array([len(w) for w in holders], np.int64)
        self.windows = np.full((len(holders), window), -1, np.int64)
        for i, w in enumerate(holders):
            self.windows[i, : len(w)] = w


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = lower_ascii(data)
    starts, ends, cuts = word_spans(data, offsets, LETTER_OR_DIGIT)
    return word_hashes(data, starts, ends), cuts


class Index:
    """Positions of the test terms in some documents: one ascending array of term and position."""

    def __init__(self, hashes: np.ndarray, cuts: np.ndarray, tests: TestWindows):
        self.tests, self.cuts = tests, cuts
        term = np.searchsorted(tests.terms, hashes)
        term[term == len(tests.terms)] = 0
        at = np.flatnonzero(tests.terms[term] == hashes)
        self.postings = np.sort((term[at] << _SHIFT) | at)
        self.first = np.searchsorted(self.postings, np.arange(len(tests.terms) + 1, dtype=np.int64) << _SHIFT)
        often = np.r_[np.diff(self.first), np.iinfo(np.int64).max]  # the last for places beyond a short window
        self.order = np.argsort(often[tests.windows], axis=1, kind="stable")
        self.least = often[tests.windows].min(axis=1)

    def _rarest(self) -> tuple[np.ndarray, np.ndarray]:
        """Every (window, position) at which the window's rarest term stands."""
        alive = np.flatnonzero(self.least)
        count = self.least[alive]
        rare = self.tests.windows[alive, self.order[alive, 0]]
        window = np.repeat(alive, count)
        at = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(self.first[rare], count)
        return window, self.postings[at] & ((1 << 32) - 1)

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """Every (window, first position) at which the whole window stands within a document."""
        window, at = self._rarest()
        start = at - self.order[window, 0]
        doc = np.searchsorted(self.cuts, at, side="right") - 1
        fits = (start >= self.cuts[doc]) & (start + self.tests.lengths[window] <= self.cuts[doc + 1])
        window, start = window[fits], start[fits]
        for k in range(1, self.tests.windows.shape[1]):
            place = self.order[window, k]
            term = self.tests.windows[window, place]
            wanted = (term << _SHIFT) | (start + place)
            found = np.minimum(np.searchsorted(self.postings, wanted), len(self.postings) - 1)
            keep = (term < 0) | (self.postings[found] == wanted)
            window, start = window[keep], start[keep]
        return window, start

    def near(self, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Every (window, document) with all terms of the window within ``slop`` words of its rarest."""
        window, at = self._rarest()
        doc = np.searchsorted(self.cuts, at, side="right") - 1
        for k in range(1, self.tests.windows.shape[1]):
            term = self.tests.windows[window, self.order[window, k]]
            low = (term << _SHIFT) | np.maximum(at - slop, self.cuts[doc])
            high = (term << _SHIFT) | np.minimum(at + slop, self.cuts[doc + 1] - 1)
            found = np.searchsorted(self.postings, low)
            keep = (term < 0) | (self.postings[np.minimum(found, len(self.postings) - 1)] <= high) & (found < len(self.postings))
            window, at, doc = window[keep], at[keep], doc[keep]
        return window, doc


def find_passages(docs: DataFrame, tests: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Where the test items' windows of ``window`` words occur in each document.

    Words are runs of ASCII letters and digits, lower-cased, and bytes beyond
    ASCII.  An item of fewer words is one window.  Returns id, n_words, spans (start and end word of each hit run), items (ids
    of items with a window in the document, as ascending strings) and near_items
    (those with all words of a window within ``slop`` words of its rarest).  Null
    and empty texts have no words.  Tests are held in memory in blocks of at most
    ``TEST_BYTES``; each block is one pass over the documents.
    """
    ship_package(docs.sparkSession)
    rows = tests.select(F.col(item).cast("string").alias("item"), F.col("text").cast("string").alias("text")).where("item is not null and text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // TEST_BYTES) or 1
    slim = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).withColumn("mark", F.xxhash64("text"))
    parts = []
    for i in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i).collect()
        parts.append(_search(slim, TestWindows([r[0] for r in own], [r[1] for r in own], window), slop))
    if blocks == 1:
        return parts[0].drop("mark")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    lists = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("spans", "items", "near_items")]
    gathered = found.groupBy("id", "mark", "n_words").agg(*lists, F.count("*").alias("rows"))
    copies = F.explode(F.sequence(F.lit(1), (F.col("rows") / blocks).cast("int"))).alias("copy")  # repeated rows stay repeated
    return gathered.select("id", "n_words", "spans", "items", "near_items", copies).drop("copy")


_SPANS = "array<struct<start:bigint,end:bigint>>"


def _search(docs: DataFrame, tests: TestWindows, slop: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(tests)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield _found(batch, shared.value, slop)

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, mark long, n_words long, spans {_SPANS}, items array<string>, near_items array<string>")


def _found(batch: pa.RecordBatch, tests: TestWindows, slop: int) -> pa.RecordBatch:
    hashes, cuts = _words(*flat_bytes(batch.column("text")))
    n = batch.num_rows
    spans: list[list[dict]] = [[] for _ in range(n)]
    items: list[set[str]] = [set() for _ in range(n)]
    near: list[set[str]] = [set() for _ in range(n)]
    if len(tests.items) and len(hashes):
        index = Index(hashes, cuts, tests)
        if len(index.postings):
            window, start = index.phrases()
            doc = np.searchsorted(cuts, start, side="right") - 1
            for w, d in set(zip(window.tolist(), doc.tolist(), strict=True)):
                items[d].update(tests.items[w])
            edges = np.flatnonzero(np.diff(np.r_[False, covered(start, start + tests.lengths[window], len(hashes)), False].astype(np.int8)))
            for a, z in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                while a < z:  # runs of neighbouring documents can touch
                    d = int(np.searchsorted(cuts, a, side="right")) - 1
                    end = min(z, int(cuts[d + 1]))
                    spans[d].append({"start": a - int(cuts[d]), "end": end - int(cuts[d])})
                    a = end
            for w, d in set(zip(*(x.tolist() for x in index.near(slop)), strict=True)):
                near[d].update(tests.items[w])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    strings = pa.list_(pa.string())
    columns = [batch.column("id"), batch.column("mark"), pa.array(np.diff(cuts)), pa.array(spans, kind), pa.array(map(sorted, items), strings), pa.array(map(sorted, near), strings)]
    return pa.RecordBatch.from_arrays(columns, ["id", "mark", "n_words", "spans", "items", "near_items"])


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and which items they come from."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    merged = "aggregate(spans, named_struct('n', 0L, 'to', 0L), (s, x) -> named_struct('n', s.n + greatest(0L, x.end - greatest(x.start, s.to)), 'to', greatest(s.to, x.end)), s -> s.n)"
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.expr(merged).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


