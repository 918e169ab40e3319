"""Language identification with interpolated Kneser-Ney models of characters.

Each language has a model of the letter before it, its counts kept in sorted hash
arrays, one pair per order.  A text gets the language whose model needs the fewest
nats per letter.  How many nats nearly all rightly named labelled texts need sets the
bound above which a text is in none of the languages.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.blocks import changes, flat_bytes, mixed, pieces
from cumulus.session import ship_package, work_dir
from cumulus.sources.tables import read_table

ORDER = 5
DISCOUNT = 0.75
SAMPLE_ROWS = 400
UNKNOWN = "und"
#: Share of the rightly named labelled texts that the bound for acceptance is taken from.
COMMON = 0.98

_BITS = np.uint64(12)
_SCHEMA = pa.schema([("id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("nats", pa.float64()), ("accepted", pa.bool_())])


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point the lower-case letter, or 0 for what is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            small = c.lower()
            table[code] = ord(small) if len(small) == 1 else code
    return table


def _grams(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last ``ORDER`` characters at each letter or gap as one number, and the offsets of the texts.

    Letters are numbered by ``alphabet``; anything between words is one gap, and
    every text starts with one.
    """
    codes = _letters()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    starts = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    first = starts[:-1][np.diff(starts) > 0]
    keep[first] = codes[first] > 0
    cuts = np.r_[0, np.cumsum(keep)][starts]
    ids = np.where(codes > 0, alphabet[codes], 1)[keep].astype(np.uint64)
    since = np.arange(len(ids)) - np.repeat(cuts[:-1], np.diff(cuts))
    grams = ids.copy()
    for k in range(1, ORDER):
        before = np.ones(len(ids), np.uint64)
        before[k:] = np.where(since[k:] >= k, ids[:-k], 1)
        grams |= before << (_BITS * np.uint64(k))
    return grams, cuts


class Model:
    """One language's counts, by order: discounted grams, and total and number of continuations of contexts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        """``keys`` are the distinct grams in ascending order."""
        self.levels = []
        for k in range(ORDER, 0, -1):
            context, first = np.unique(keys >> _BITS, return_index=True)
            total, kinds = np.add.reduceat(counts, first), np.diff(np.r_[first, len(keys)])
            self.levels.insert(0, (*_sorted(keys, np.maximum(counts - DISCOUNT, 0)), *_sorted(context, total.astype(float), kinds * DISCOUNT)))
            shorter = np.sort(keys & ((np.uint64(1) << (_BITS * np.uint64(k - 1))) - np.uint64(1)))
            first = np.flatnonzero(changes(shorter))  # lower orders count the distinct characters before a gram
            keys, counts = shorter[first], np.diff(np.r_[first, len(shorter)])

    def nats(self, grams: np.ndarray) -> np.ndarray:
        p = np.full(len(grams), 1 / 4096)
        for k, (keys, counts, contexts, totals, saved) in enumerate(self.levels, 1):
            own = grams & ((np.uint64(1) << (_BITS * np.uint64(k))) - np.uint64(1))
            at, known = _find(contexts, own >> _BITS)
            where, seen = _find(keys, own)
            p = np.where(known, (np.where(seen, counts[where], 0) + saved[at] * p) / totals[at], p)
        return -np.log(p)


def _sorted(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    hashes = mixed(keys)
    order = np.argsort(hashes)
    return hashes[order], *(v[order] for v in values)


def _find(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    wanted = mixed(keys)
    at = np.searchsorted(hashes, wanted)
    at[at == len(hashes)] = 0
    return at, hashes[at] == wanted


class Identifier:
    """The languages' models, with one table of all known grams, and what labelled texts need."""

    def __init__(self, languages: list[str], alphabet: np.ndarray, grams: np.ndarray, counts: np.ndarray, spoken: np.ndarray):
        """Each gram of a language has its count; ``spoken`` is the language's number, and grams ascend in it."""
        self.names, self.alphabet = languages, alphabet
        if not self.names:
            return
        self.models = [Model(grams[own], counts[own]) if (own := spoken == i).any() else None for i in range(len(self.names))]
        known = np.unique(grams)
        self.hashes, order = _sorted(known, np.arange(len(known)))
        self.table = self._by_model(known)[order].astype(np.float32)

    def calibrate(self, nats: np.ndarray, count: np.ndarray, own: np.ndarray) -> None:
        """Learns from labelled texts' needs under each model, their lengths and languages what is usual."""
        nats, count, own = nats[count > 0], count[count > 0], own[count > 0]
        mine = nats[np.arange(len(own)), own]
        self.usual = np.array([np.median(mine[own == i]) if (own == i).any() else np.inf for i in range(len(self.names))])
        excess = (mine - self.usual[own]) * np.sqrt(np.minimum(count, 400))
        fair = excess[nats.argmin(axis=1) == own]  # a few wrong labels must not widen the bound
        self.most = max(20.0, 1.5 * float(np.quantile(fair, COMMON, method="lower"))) if len(fair) else 20.0
        fits = [-np.mean(np.log(np.maximum(_chances(nats, s)[np.arange(len(own)), own], 1e-12))) if len(own) else 0.0 for s in range(1, 60, 2)]
        self.sharpness = 1 + 2 * int(np.argmin(fits))

    def _by_model(self, grams: np.ndarray) -> np.ndarray:
        worst = np.full(len(grams), np.log(4096))
        return np.stack([m.nats(grams) if m else worst for m in self.models], axis=1)

    def needs(self, grams: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each model, and the texts' lengths."""
        at, known = _find(self.hashes, grams)
        nats = self.table[at]
        nats[~known] = self._by_model(grams[~known])
        sums = np.zeros((len(grams) + 1, len(self.names)))
        np.cumsum(nats, axis=0, out=sums[1:])
        count = np.diff(cuts)
        return (sums[cuts[1:]] - sums[cuts[:-1]]) / np.maximum(count, 1)[:, None], count

    def identify(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Language number (-1 without letters or models), score, nats and acceptance of each text."""
        if not self.names:
            n = len(offsets) - 1
            return np.full(n, -1), np.zeros(n), np.zeros(n), np.zeros(n, bool)
        grams, cuts = _grams(data, offsets, self.alphabet)
        nats, count = self.needs(grams, cuts)
        best = nats.argmin(axis=1)
        rows = np.arange(len(best))
        least = nats[rows, best]
        near = (least - self.usual[best]) * np.sqrt(np.minimum(count, 400)) <= self.most
        return np.where(count > 0, best, -1), np.where(count > 0, _chances(nats, self.sharpness)[rows, best], 0.0), least, near & (count > 0)


def _chances(nats: np.ndarray, sharpness: float) -> np.ndarray:
    odds = np.exp(-sharpness * (nats - nats.min(axis=1, keepdims=True)))
    return odds / odds.sum(axis=1, keepdims=True)


def sample_texts(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = SAMPLE_ROWS) -> tuple[list[str], DataFrame]:
    """The languages, and ``rows`` distinct whole texts of each, or all where there are fewer.

    Returns of each text spoken (the number of its language), learnt, held and text.
    Every fourth text is held to calibrate and not learnt; in languages of fewer than
    four, all are both.  Texts are drawn by their hash, so it does not matter how
    often one is repeated.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    known = known.select(F.col(lang).alias("lang"), F.xxhash64(F.col(text)).alias("hash"), F.col(text).alias("text"))
    distinct = known.select("lang", "hash").distinct()
    counts = {r["lang"]: r["count"] for r in distinct.groupBy("lang").count().collect()}
    names = sorted(counts)
    # twice as many as needed come below the share; the smallest hashes of these are drawn
    share = F.lit(0.0)
    for name, count in counts.items():
        share = F.when(F.col("lang") == name, min(1.0, (2 * rows + 100) / count)).otherwise(share)
    place = F.pmod("hash", F.lit(1 << 40))
    near: dict[str, list[tuple[int, int]]] = {name: [] for name in names}
    for r in distinct.where(place / float(1 << 40) < share).select("lang", "hash", place.alias("place")).collect() if names else []:
        near[r["lang"]].append((r["place"], r["hash"]))
    drawn = []
    for i, name in enumerate(names):
        own = sorted(near[name])[:rows]
        drawn += [(name, hash, i, k % 4 != 3, k % 4 == 3 or len(own) < 4) for k, (_, hash) in enumerate(own)]
    drawn = labelled.sparkSession.createDataFrame(drawn, "lang string, hash long, spoken int, learnt boolean, held boolean")
    copies = known.join(F.broadcast(drawn), ["lang", "hash"]).groupBy("spoken", "hash", "learnt", "held")
    return names, copies.agg(F.first("text").alias("text")).drop("hash")


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = SAMPLE_ROWS) -> Identifier:
    """Models from ``rows`` distinct whole texts per language, or all where there are fewer.

    Rows without text or language are not used.  Letters and grams are counted where
    the texts are; only the counts are collected.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    names, sample = sample_texts(labelled, text, lang, rows)
    alphabet = np.zeros(0x110000, np.uint16)
    if not names:
        return Identifier(names, alphabet, *(np.zeros(0, np.uint64) for _ in range(3)))
    folder = f"{work_dir(spark, 'languages')}/sample"
    sample.write.parquet(folder)
    sample = spark.read.parquet(folder)

    def letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            codes = _letters()[np.frombuffer(flat_bytes(batch.column("text"))[0].tobytes().decode().encode("utf-32-le"), np.uint32)]
            found, often = np.unique(codes[codes > 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(often)], names=["code", "often"])

    often = sample.select("text").mapInArrow(letters, "code int, often long").groupBy("code").agg(F.sum("often").alias("often")).toArrow()
    codes, often = (often.column(c).to_numpy() for c in ("code", "often"))
    frequent = codes[np.lexsort((codes, -often))][:4000]
    alphabet[frequent] = np.arange(2, len(frequent) + 2)
    shared = spark.sparkContext.broadcast(alphabet)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found, cuts = _grams(*flat_bytes(batch.column("text")), shared.value)
            spoken = np.repeat(batch.column("spoken").to_numpy(), np.diff(cuts))
            for i in np.unique(spoken):
                keys, counts = np.unique(found[spoken == i], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), i, np.int32)), pa.array(keys.astype(np.int64)), pa.array(counts)], names=["spoken", "gram", "count"])

    counted = sample.where("learnt").select("spoken", "text").mapInArrow(grams, "spoken int, gram long, count long")
    table = counted.groupBy("spoken", "gram").agg(F.sum("count").alias("count")).toArrow().sort_by([("spoken", "ascending"), ("gram", "ascending")])
    model = Identifier(names, alphabet, table.column("gram").to_numpy().astype(np.uint64), table.column("count").to_numpy(), table.column("spoken").to_numpy())
    judge = spark.sparkContext.broadcast(model)

    def needs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            nats, count = judge.value.needs(*_grams(*flat_bytes(batch.column("text")), judge.value.alphabet))
            yield pa.RecordBatch.from_arrays([batch.column("spoken"), pa.array(list(nats), pa.list_(pa.float64())), pa.array(count)], names=["spoken", "nats", "count"])

    held = sample.where("held").select("spoken", "text").mapInArrow(needs, "spoken int, nats array<double>, count long").toArrow()
    nats = np.array(held.column("nats").to_pylist(), float).reshape(-1, len(names))
    model.calibrate(nats, held.column("count").to_numpy(), held.column("spoken").to_numpy())
    return model


def identify_languages(docs: DataFrame, model: Identifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns id, lang_pred, score (the calibrated chance of that language among those
    learned), nats (per character) and accepted, which is false for texts unlike any
    learned language.  Null texts and those without a letter are ``und`` with score
    0 and not accepted.  Repeated rows each get their row; other columns are not read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*shared.value.names, UNKNOWN])
        for batch in pieces(batches, "text"):
            best, score, nats, accepted = shared.value.identify(*flat_bytes(batch.column("text")))
            best = np.where(best < 0, len(names) - 1, best)
            yield pa.RecordBatch.from_arrays([batch.column("id"), names.take(pa.array(best)), pa.array(score), pa.array(nats), pa.array(accepted)], schema=_SCHEMA)

    slim = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return slim.mapInArrow(run, "id long, lang_pred string, score double, nats double, accepted boolean")


def held_out(key: str) -> Column:
    """A fixed quarter of the ids, which no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by models learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~held_out("doc_id"))))
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score", "accepted")
