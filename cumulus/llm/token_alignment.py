"""Which tokens of two tokenizers cover the same bytes, and how often each pair is linked.

The index is a table of posting lists: for each pair of token ids and block of documents,
compressed bitmaps of the documents that hold the pair.  Bitmap k has the documents whose
number of links has bit k set, so that the bitmaps' sizes, times their powers of two, add
up to the pair's links, and their union counts its documents.  The counts of all blocks
are summed per pair; the postings then carry each pair's score back to its documents.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.blocks import flat_bytes, pieces
from cumulus.session import ship_package, work_dir
from cumulus.sources.tables import read_table

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
BLOCK_BYTES = 16 << 20
# How byte-level BPE cuts texts into stretches before it merges bytes.
STRETCHES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts of these letters alone are cut alike by every edition of Unicode.
PLAIN = re.compile("[\t\n\r -~\u00a1-\u024f]*")
TEXTS_AT_ONCE = 1000

_FIELDS = {
    "block": pa.int64(), "place": pa.int32(), "id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(),
    "n_links": pa.int64(), "groups": pa.string(), "a": pa.int32(), "b": pa.int32(), "docs": pa.int64(), "links": pa.int64(),
    "planes": pa.list_(pa.binary()),
}
_STORED = "block long, place int, id long, n_a long, n_b long, n_groups long, n_links long, groups string, a int, b int, docs long, links long, planes array<binary>"
_TEXT_COLUMNS = ["block", "place", "id", "n_a", "n_b", "n_groups", "n_links", "groups"]
_SCORED = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokens:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, first: bytes, second: bytes):
        self.first = tokenizers.Tokenizer.from_str(first.decode())
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        letters = byte_letters()
        vocabulary = json.loads(first)["model"]["vocab"]
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        size = self.second.get_piece_size()
        names = self.second.id_to_piece(list(range(size)))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        # The same merges in a faster library, for texts that both cut alike.
        special = {t["id"] for t in json.loads(first)["added_tokens"]}
        ranks = {t: i for i, t in enumerate(self.bytes_a) if i not in special}
        self.fast = tiktoken.Encoding("first", pat_str=STRETCHES, mergeable_ranks=ranks, special_tokens={})
        self.size_a, self.size_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        # Every id as it stands in a description of groups, with each sign that can follow it.
        self.signs = [f"{i}{sign}" for ids, signs in ((len(self.bytes_a), ",|"), (size, ",;")) for sign in signs for i in range(ids)]
        na = len(self.bytes_a)
        self.sign_a, self.sign_b = np.array([0, na]), np.array([2 * na, 2 * na + size])

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text by both tokenizers; none where either one doesn't keep a space and the text exactly."""
        first = [
            self.fast.encode_ordinary(" " + t) if PLAIN.fullmatch(t) else self.first.encode(" " + t, add_special_tokens=False).ids for t in texts
        ]
        second = self.second.encode(texts, num_threads=1)
        for i, (t, a, b) in enumerate(zip(texts, first, second)):
            whole = b" " + t.encode()
            if not t or b"".join(map(self.bytes_a.__getitem__, a)) != whole or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
                first[i], second[i] = [], []
        return first, second

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list[str]]:
        """Counts and groups of each text, and every link as (text, a, b).

        Where either tokenizer ends a token, a link ends: between two ends lies exactly one
        overlap.  Where both do, a group ends.
        """
        first, second = self.encode(texts)
        n_a, n_b = (np.array([len(t) for t in ids], np.int64) for ids in (first, second))
        a, b = (np.fromiter((i for t in ids for i in t), np.int64, n.sum()) for ids, n in ((first, n_a), (second, n_b)))
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        # Two sorted runs, which a stable sort merges; what stands twice is an end of both.
        ends = np.sort(np.concatenate((ends_a, ends_b)), kind="stable")
        again = np.r_[False, ends[1:] == ends[:-1]] if len(ends) else np.zeros(0, bool)
        both, ends = ends[again], ends[~again]
        of_a, of_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        # A group lists its first ids, then its second ones: each id moves up by what stands before it.
        seq = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = both[group_a] == ends_a, both[group_b] == ends_b
        seq[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + self.sign_a[last_a.astype(int)]
        seq[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = b + self.sign_b[last_b.astype(int)]
        cuts = np.r_[0, np.cumsum(n_a + n_b)]
        signs = list(map(self.signs.__getitem__, seq.tolist()))
        text_a = np.repeat(np.arange(len(texts)), n_a)
        last = np.cumsum(n_a)[n_a > 0] - 1
        groups = np.zeros(len(texts), np.int64)
        groups[n_a > 0] = np.diff(np.r_[-1, group_a[last]])
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": groups, "n_links": np.bincount(text_a[of_a], minlength=len(texts)),
            "groups": ["".join(signs[i:j])[:-1] for i, j in zip(cuts, cuts[1:])], "text": text_a[of_a], "a": a[of_a], "b": b[of_b],
        }


@functools.lru_cache(maxsize=1)
def _tokens(first: bytes, second: bytes) -> Tokens:
    """The tokenizers of this process: making them takes seconds, so tasks share them."""
    return Tokens(first, second)


def bitmap(places: np.ndarray, size: int) -> bytes:
    """A set of places below ``size``, as a list if that is shorter, else as bits."""
    if 4 * len(places) <= size // 8:
        return b"l" + places.astype("<u4").tobytes()
    bits = np.zeros(size, bool)
    bits[places] = True
    return b"b" + np.packbits(bits).tobytes()


def places_in(stored: bytes) -> np.ndarray:
    body = np.frombuffer(stored, np.uint8, offset=1)
    return body.view("<u4").astype(np.int64) if stored[:1] == b"l" else np.flatnonzero(np.unpackbits(body))


def postings(cells: np.ndarray, times: np.ndarray, size: int) -> Iterator[tuple[int, int, int, list[bytes]]]:
    """(pair, documents, links, bitmaps) of each pair; ``cells`` are sorted pair * size + place, each with its links."""
    pairs, places = np.divmod(cells, size)
    starts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]]) if len(pairs) else np.zeros(0, np.int64)
    for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(pairs)]):
        own, often = places[i:j], times[i:j]
        most = int(often.max()).bit_length()
        planes = [own] if most == 1 else [own[(often >> k) & 1 == 1] for k in range(most)]
        yield int(pairs[i]), j - i, sum(len(p) << k for k, p in enumerate(planes)), [bitmap(p, size) for p in planes]


def _rows(n: int, **columns) -> pa.RecordBatch:
    arrays = [pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in _FIELDS.items()]
    return pa.RecordBatch.from_arrays(arrays, names=list(_FIELDS))


def _indexed(batches: Iterator[pa.RecordBatch], tokens: Tokens) -> Iterator[pa.RecordBatch]:
    """Rows for the texts and rows for the postings of one block after another."""
    width, block = len(tokens.bytes_b), TaskContext.get().partitionId() << 32
    held, size, held_bytes = [], 0, 0

    def finish() -> Iterator[pa.RecordBatch]:
        pairs, places, times = (np.concatenate(c) for c in zip(*held))
        order = np.argsort(cells := pairs * size + places)
        found = list(postings(cells[order], times[order], size))
        for i in range(0, len(found), 10_000):
            pair, docs, links, planes = zip(*found[i : i + 10_000])
            a, b = np.divmod(np.array(pair), width)
            yield _rows(len(pair), block=np.full(len(pair), block), a=a.astype(np.int32), b=b.astype(np.int32), docs=docs, links=links, planes=planes)

    for piece in pieces(batches, "text"):
        for start in range(0, piece.num_rows, TEXTS_AT_ONCE):
            part = piece.slice(start, TEXTS_AT_ONCE)
            n = part.num_rows
            found = tokens.align([t or "" for t in part.column("text").to_pylist()])
            cells, times = np.unique((found["a"] * width + found["b"]) * n + found["text"], return_counts=True)
            held.append((cells // n, size + cells % n, times))
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found["groups"]]
            counts = {c: found[c] for c in ("n_a", "n_b", "n_groups", "n_links")}
            yield _rows(n, block=np.full(n, block), place=np.arange(size, size + n, dtype=np.int32), id=part.column("id"), groups=digests, **counts)
            size, held_bytes = size + n, held_bytes + len(flat_bytes(part.column("text"))[0])
        if held_bytes >= BLOCK_BYTES:
            yield from finish()
            held, size, held_bytes, block = [], 0, 0, block + 1
    if held:
        yield from finish()


def build_index(docs: DataFrame, first_path: str, second_path: str, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(texts, postings), written under the checkpoint folder; the tokenizers' files are read by Spark."""
    spark = docs.sparkSession
    ship_package(spark)
    files = [bytes(spark.read.format("binaryFile").load(p).select("content").first()[0]) for p in (first_path, second_path)]
    shared = spark.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        yield from _indexed(batches, _tokens(*shared.value))

    slim = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    folder = f"{work_dir(spark, 'token-alignment')}/index"
    slim.mapInArrow(run, _STORED).write.parquet(folder)
    texts, index = (spark.read.schema(_STORED).parquet(folder) for _ in range(2))
    return texts.where("place is not null").select(*_TEXT_COLUMNS), index.where("place is null").select("block", "a", "b", "docs", "links", "planes")


def pair_counts(index: DataFrame) -> DataFrame:
    """(a, b, docs, links, best) of every pair; best: no pair of that b has more links."""
    counts = index.groupBy("a", "b").agg(F.sum("docs").alias("docs"), F.sum("links").alias("links"))
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select("a", "b", "docs", "links", (F.col("links") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, first_path: str, second_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of each text align, and how common its links are in all texts.

    Returns id, n_a and n_b (tokens), n_groups (stretches between ends that both share),
    n_links (overlapping tokens), n_best (links whose pair has the most links of its second
    id), count_sum (each link's pair count, summed) and groups (digest of the token ids by
    group).  Null and empty texts, and those that a tokenizer changes, have no tokens: all
    zero and an empty digest.  Repeated rows count each; other columns are not read.
    """
    texts, index = build_index(docs, first_path, second_path, key, text)
    scores = pair_counts(index).select("a", "b", F.col("links").alias("count"), "best")
    answers = index.select("block", "a", "b", "planes").join(scores, ["a", "b"]).select("block", "count", "best", "planes")

    def score(key: tuple, own: pa.Table, answers: pa.Table) -> pa.Table:
        size = own.num_rows
        total, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
        columns = (answers.column(c).to_pylist() for c in ("count", "best", "planes"))
        for count, is_best, planes in zip(*columns):
            for k, plane in enumerate(planes):
                at = places_in(plane)
                at = at[at < size]
                total[at] += count << k
                if is_best:
                    best[at] += 1 << k
        place = own.column("place").to_numpy()
        columns = {"n_best": pa.array(best[place]), "count_sum": pa.array(total[place])}
        names = [f.split()[0] for f in _SCORED.split(", ")]
        return pa.table({n: columns[n] if n in columns else own.column(n) for n in names})

    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, _SCORED)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alignment of every document, with two tokenizers of the folder ``TOKENIZER_DIR``."""
    folder = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    found = align_tokens(read_table(spark, data_dir, "documents"), f"{folder}/{FIRST}", f"{folder}/{SECOND}")
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
