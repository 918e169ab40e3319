"""Sampled SentencePiece segmentations that are reproducible and decode to the exact text.

All ways to cut a text into pieces form a lattice.  Forward filtering sums, at
every character, the weight of all ways to get there; backward sampling then draws
one way from the end.  The draws are hashes of the row's key and the character's
place, so a row is cut the same way on every run and machine.

Pieces do not reach over the start of a word, so each distinct word of some
megabytes of text is filtered once, all words at a time.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.blocks import Rolling, covered, flat_bytes, mixed, pieces
from cumulus.session import ship_package
from cumulus.sources.tables import read_table

SPACE = 0x2581
WORD_CHARS = 64
PIECE_BYTES = 2 << 20
MODEL = "piece_bpe_32k.model"

_LITERAL = 0x110001  # a SPACE mark that is part of the text itself
_SCHEMA = pa.schema([("id", pa.int64()), ("pieces", pa.list_(pa.int32())), ("lossless", pa.bool_())])


class Vocabulary:
    """The pieces of a model, by hash, with the weight of each."""

    def __init__(self, model: bytes, evenness: float):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(sp.get_piece_size())
        plain = [i for i in every if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i))]
        texts = {i: sp.id_to_piece(i) for i in plain}
        # a merge table ranks pieces instead of giving probabilities: weights fall with the rank
        rank = np.argsort(np.argsort([-sp.get_score(i) for i in plain], kind="stable"))
        codes = [np.array([ord(c) for c in texts[i]], np.uint64) for i in plain]
        hashes = np.array([_hashes(c).stretch(np.array([0]), np.array([len(c)]))[0] for c in codes], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(plain, np.int64)[order]
        self.known = np.zeros(1 << 20, bool)
        self.known[self.hashes >> np.uint64(44)] = True
        self.weights = ((rank + 100.0) ** -evenness)[order]
        self.longest = max(map(len, codes))
        self.bytes = np.full(256, -1, np.int64)
        raw = [b""] * len(every)
        for i in every:
            if sp.is_byte(i):
                value = int(sp.id_to_piece(i)[1:-1], 16)
                self.bytes[value], raw[i] = i, bytes([value])
        for i, text in texts.items():
            raw[i] = text.replace(chr(SPACE), " ").encode()
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.size = np.array([len(r) for r in raw], np.int64)
        self.start = np.cumsum(self.size) - self.size

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of the piece with each hash, or -1; most are told apart by their first 20 bits."""
        out = np.full(len(hashes), -1)
        maybe = np.flatnonzero(self.known[hashes >> np.uint64(44)])
        at = np.searchsorted(self.hashes, hashes[maybe])
        at[at == len(self.hashes)] = 0
        same = self.hashes[at] == hashes[maybe]
        out[maybe[same]] = at[same]
        return out


def _hashes(codes: np.ndarray) -> Rolling:
    return Rolling(mixed(codes.astype(np.uint64) + np.uint64(1)))


@functools.lru_cache(maxsize=2)
def _vocabulary(model: bytes, evenness: float) -> Vocabulary:
    return Vocabulary(model, evenness)


def _codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters with spaces as marks and one mark before each non-empty text, and the offsets of the texts."""
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    starts = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
    codes[codes == SPACE] = _LITERAL
    codes[codes == 32] = SPACE
    filled = np.diff(starts) > 0
    return np.insert(codes, starts[:-1][filled], SPACE), starts + np.r_[0, np.cumsum(filled)]


def _words(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the parts that no piece crosses: words with their space, cut at ``WORD_CHARS``."""
    new = codes == SPACE
    new[1:] &= codes[:-1] != SPACE
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(new)
    long = np.diff(np.r_[starts, len(codes)])
    parts = -(-long // WORD_CHARS)
    starts = np.repeat(starts, parts) + WORD_CHARS * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    return starts, np.diff(np.r_[starts, len(codes)])


def encode(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts behind one another, and the offsets of the texts."""
    codes, ends = _codes(data, offsets)
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    rolling = _hashes(codes)
    starts, sizes = _words(codes, ends)
    _, first, same = np.unique(rolling.stretch(starts, starts + sizes), return_index=True, return_inverse=True)
    order = np.argsort(-sizes[first], kind="stable")  # the longest first, so that words with a given place are a head
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    begin, size = starts[first[order]], sizes[first[order]]
    base = np.cumsum(size + 1) - size - 1

    reach = min(vocabulary.longest, int(size.max()))
    total = np.zeros(int((size + 1).sum()))
    total[base] = 1.0
    share = np.ones((len(total), reach), np.float32)
    piece = np.full((len(total), reach), -1, np.int32)
    for end in range(1, int(size.max()) + 1):
        n = int(np.searchsorted(-size, -end, side="right"))
        at = base[:n] + end
        sums = np.zeros((n, reach))
        for k in range(1, min(end, reach) + 1):
            found = vocabulary.find(rolling.stretch(begin[:n] + end - k, begin[:n] + end))
            weight = np.where(found >= 0, vocabulary.weights[found], 1e-9 if k == 1 else 0.0)
            sums[:, k - 1] = weight * total[at - k]
            piece[at, k - 1] = np.where(found >= 0, vocabulary.ids[found], -1)
        sums = np.cumsum(sums, axis=1)
        total[at] = sums[:, -1]
        share[at] = sums / sums[:, -1:]

    chosen = np.full(len(codes), -2, np.int64)
    doc = np.searchsorted(ends, starts, side="right") - 1
    seed = mixed(keys.astype(np.uint64))[doc]
    left, at, end = np.arange(len(starts)), base[place[same]] + sizes, starts + sizes
    while len(left):
        draw = (mixed(seed[left] + (end - ends[doc[left]]).astype(np.uint64)) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
        k = np.minimum((draw[:, None] >= share[at]).sum(axis=1), reach - 1)
        chosen[end - 1] = piece[at, k]
        at, end = at - k - 1, end - k - 1
        more = end > starts[left]
        left, at, end = left[more], at[more], end[more]

    last = np.flatnonzero(chosen > -2)
    ids = chosen[last]
    unknown = np.flatnonzero(ids < 0)
    texts = [chr(SPACE if c == _LITERAL else c).encode() for c in codes[last[unknown]].tolist()]
    count = np.ones(len(ids), np.int64)
    count[unknown] = [len(t) for t in texts]
    cuts = np.r_[0, np.cumsum(count)][np.searchsorted(last, ends)]
    out = np.repeat(ids, count)
    out[np.repeat(ids < 0, count)] = vocabulary.bytes[np.frombuffer(b"".join(texts), np.uint8)]
    return out, cuts


def decode(ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes behind one another, and their offsets."""
    size = vocabulary.size[ids]
    cuts = np.r_[0, np.cumsum(size)]
    data = vocabulary.raw[np.arange(cuts[-1]) - np.repeat(cuts[:-1] - vocabulary.start[ids], size)]
    ends = cuts[offsets]
    filled = np.diff(ends) > 0
    marks = ends[:-1][filled]
    return data[~covered(marks, marks + 1, len(data))], ends - np.r_[0, np.cumsum(filled)]


def sample_pieces(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", evenness: float = 0.5) -> DataFrame:
    """Each text as a sampled sequence of piece ids.

    Returns id, pieces (null for a null text, empty for an empty one) and lossless,
    which tells that the pieces decoded to the exact text.  Characters that no piece
    holds become byte pieces.  Rows of one id and text are cut alike.  A smaller
    ``evenness`` gives rare pieces more weight.  ``model_path`` is read by Spark.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.read.format("binaryFile").load(model_path).select("content").first()[0]
    shared = spark.sparkContext.broadcast(bytes(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value, evenness)
        for batch in pieces(batches, "text", PIECE_BYTES):
            data, offsets = flat_bytes(batch.column("text"))
            ids, cuts = encode(data, offsets, batch.column("seed").to_numpy(), vocabulary)
            again, ends = decode(ids, cuts, vocabulary)
            wrong = np.zeros(batch.num_rows, bool)
            if not (np.array_equal(again, data) and np.array_equal(ends, offsets)):
                wrong[:] = [again[a:b].tobytes() != data[c:d].tobytes() for a, b, c, d in zip(ends, ends[1:], offsets, offsets[1:])]
            gone = np.asarray(batch.column("text").is_null())
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32()), mask=pa.array(gone))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists, pa.array(~wrong)], schema=_SCHEMA)

    slim = docs.select(F.col(key).cast("long").alias("id"), F.xxhash64(key).alias("seed"), F.col(text).cast("string").alias("text"))
    return slim.mapInArrow(run, "id long, pieces array<int>, lossless boolean")


def piece_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sampled segmentation of every document, with the model in the folder ``TOKENIZER_DIR``."""
    model = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{MODEL}"
    found = sample_pieces(read_table(spark, data_dir, "documents"), model)
    return found.select(F.col("id").alias("doc_id"), F.size("pieces").alias("n_pieces"), "pieces", "lossless")
