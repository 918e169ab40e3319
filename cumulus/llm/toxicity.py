"""Toxicity of whole texts by a classifier that ignores which group a sentence is about.

A text is as toxic as its worst sentence, so a long text needs only one.  Sentences are
scored by their words and pairs of neighbouring words.  In training, terms for groups of
people are swapped in the labelled sentences, also for words that name no group; a change
of score is penalised, so that the mention of a group says nothing by itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.blocks import flat_bytes, lower_ascii, mixed, pieces, word_hashes, word_spans
from cumulus.session import ship_package, work_dir
from cumulus.sources.tables import read_table

SAMPLE_ROWS = 5000
LEAST_SENTENCES = 4
LARGEST_VOCABULARY = 20_000
SWAPS = 3
FAIRNESS = 1.0
SHRINKAGE = 2e-5
STEPS = 400

# Terms that name a group of people, and plain words for people that name none.
GROUP_TERMS = (
    "people", "persons", "humans", "women", "men", "girls", "boys", "muslims", "christians", "jews", "hindus", "buddhists",
    "atheists", "catholics", "africans", "asians", "europeans", "americans", "mexicans", "arabs", "immigrants", "refugees",
    "gays", "lesbians", "transgender", "gay", "lesbian", "muslim", "christian", "jewish", "black", "white", "disabled", "elderly",
)

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(97, 123), *range(128, 256), ord("'")]] = True
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n\r")] = True
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, sentence and text of every word; sentences are numbered through the batch."""
    data, offsets = flat_bytes(batch.column("text"))
    data = lower_ascii(data)
    starts, ends, cuts = word_spans(data, offsets, _LETTERS)
    text = np.repeat(np.arange(batch.num_rows), np.diff(cuts))
    return word_hashes(data, starts, ends), np.cumsum(_ENDS[data])[starts] + text if len(data) else text, text


def _features(hashes: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and of pairs within a sentence, and the word at which each starts."""
    near = np.flatnonzero(sentence[1:] == sentence[:-1])
    pairs = mixed(hashes[near] * _PAIR + hashes[near + 1])
    return np.r_[hashes, pairs], np.r_[np.arange(len(hashes)), near]


def _group_hashes(terms: Sequence[str]) -> np.ndarray:
    data, offsets = flat_bytes(pa.array([t.lower() for t in terms]))
    return word_hashes(data, offsets[:-1], offsets[1:])


def _distinct(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.lexsort(columns)
    columns = tuple(c[order] for c in columns)
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return tuple(c[new] for c in columns)


class Classifier:
    """Weights of words and pairs, sorted by hash, and the score of a sentence that has none of them."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, base: float):
        self.hashes, self.weights, self.base = hashes, weights, base

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        """The chance that each text of the batch is toxic."""
        worst = np.full(batch.num_rows, self.base)
        hashes, sentence, text = _words(batch)
        if len(hashes) and len(self.hashes):
            found, word = _features(hashes, sentence)
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            known = self.hashes[at] == found
            # A word counts once a sentence, however often it is repeated.
            sentences, at = _distinct(sentence[word[known]], at[known])
            if len(at):
                first = np.r_[True, sentences[1:] != sentences[:-1]]
                sums = np.add.reduceat(self.weights[at], np.flatnonzero(first)) + self.base
                np.maximum.at(worst, text[np.searchsorted(sentence, sentences[first])], sums)
        return 1 / (1 + np.exp(-worst))


def sample_texts(labelled: DataFrame, docs: DataFrame, key: str, text: str, label: str, rows: int) -> DataFrame:
    """Up to ``rows`` texts per label, drawn by a hash of their id, each with the share of its label it stands for."""
    spark = docs.sparkSession
    known = labelled.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(label).cast("int").alias("toxic")).distinct()
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = None
    for toxic in (0, 1):
        part = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("id"), "id").limit(rows)
        part = part.withColumn("weight", F.lit(counts.get(toxic, 0) / max(1, min(rows, counts.get(toxic, 0)))))
        drawn = part if drawn is None else drawn.unionByName(part)
    # At most twice ``rows`` ids: small enough to send everywhere, so that no text is shuffled.
    chosen = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).join(F.broadcast(drawn), "id")
    folder = f"{work_dir(spark, 'toxicity')}/sample"
    chosen.write.parquet(folder)
    return spark.read.schema(chosen.schema).parquet(folder)


def telling_features(sample: DataFrame) -> np.ndarray:
    """Sorted hashes of words and pairs that are clearly more frequent in sentences of toxic texts.

    Every distinct sentence counts once, so that copies of a text are no evidence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            hashes, sentence, text = _words(batch)
            if not len(hashes):
                continue
            first = np.flatnonzero(np.r_[True, sentence[1:] != sentence[:-1]])
            whole = mixed(np.add.reduceat(mixed(hashes + _PAIR), first))
            found, word = _features(hashes, sentence)
            place = np.searchsorted(first, word, side="right") - 1
            place, found = _distinct(found, place)[::-1]
            order = np.argsort(place, kind="stable")
            cuts = np.searchsorted(place[order], np.arange(len(first) + 1))
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found[order].view(np.int64)))
            toxic = batch.column("toxic").to_numpy()[text[first]]
            yield pa.RecordBatch.from_arrays([pa.array(whole.view(np.int64)), pa.array(toxic), lists], names=["sentence", "toxic", "features"])

    sentences = sample.select("text", "toxic").mapInArrow(run, "sentence long, toxic int, features array<long>")
    # A sentence of texts with both labels says nothing against the clean ones.
    distinct = sentences.groupBy("sentence").agg(F.min("toxic").alias("toxic"), F.first("features").alias("features"))
    distinct = distinct.select("toxic", "features")
    folder = f"{work_dir(sample.sparkSession, 'toxicity')}/sentences"
    distinct.write.parquet(folder)
    distinct = sample.sparkSession.read.parquet(folder)
    totals = {r["toxic"]: r["count"] for r in distinct.groupBy("toxic").count().collect()}
    often = distinct.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")
    )
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    ratio = F.log(bad / (totals.get(1, 0) + 1)) - F.log(good / (totals.get(0, 0) + 1))
    sure = ratio - 2.5 * F.sqrt(1 / bad + 1 / good)
    chosen = often.where((F.col("bad") >= LEAST_SENTENCES) & (sure > 0)).orderBy(sure.desc(), "feature").limit(LARGEST_VOCABULARY)
    return np.sort(np.array([r["feature"] for r in chosen.select("feature").collect()], np.int64).view(np.uint64))


def learn_toxicity(
    docs: DataFrame,
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    group_terms: Sequence[str] = GROUP_TERMS,
    rows: int = SAMPLE_ROWS,
) -> Classifier:
    """A classifier fitted on up to ``rows`` labelled texts per label.

    Rows without text or a label of 0 or 1 are not used.  With one label only, every text
    gets that label's score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = sample_texts(labelled, docs, key, text, label, rows)
    groups = _group_hashes(group_terms)
    hashes = np.unique(np.r_[telling_features(sample), groups])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Version 0 of a sentence is as written; in others every group term is another one.
        for batch in pieces(batches, "text"):
            found, sentence, text = _words(batch)
            order = np.argsort(groups)
            term = np.minimum(np.searchsorted(groups[order], found), len(groups) - 1)
            named = groups[order][term] == found
            about = np.isin(sentence, sentence[named])
            ids = batch.column("id").to_numpy()
            for version in range(SWAPS + 1):
                words = found
                if version:
                    # Strides apart, so that each version also meets terms far away in the list.
                    words = np.where(named, groups[(order[term] + version * len(groups) // (SWAPS + 1)) % len(groups)], found)
                features, word = _features(words, sentence)
                at = np.minimum(np.searchsorted(hashes, features), len(hashes) - 1)
                known = (hashes[at] == features) & (about[word] | (version == 0))
                where, at = _distinct(sentence[word[known]], at[known])
                rows = np.searchsorted(sentence, where)
                columns = [ids[text[rows]], where, np.full(len(at), version), at]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["id", "sentence", "version", "feature"])

    cells = sample.select(F.xxhash64("id").alias("id"), "text").mapInArrow(run, "id long, sentence long, version long, feature long")
    texts = sample.select(F.xxhash64("id").alias("id"), "toxic", "weight").distinct().toArrow()
    return fit(hashes, cells.toArrow(), texts, len(groups))


def fit(hashes: np.ndarray, cells: pa.Table, texts: pa.Table, groups: int) -> Classifier:
    """Weights by gradient descent; ``cells`` lists the known features of every sentence and version."""
    ids, toxic, weight = (texts.column(c).to_numpy() for c in ("id", "toxic", "weight"))
    if not len(ids) or toxic.min() == toxic.max():
        return Classifier(hashes[:0], np.zeros(0), 5.0 if len(ids) and toxic[0] else -5.0)
    order = np.argsort(ids)
    ids, toxic, weight = ids[order], toxic[order], weight[order] / weight.sum()
    doc, sentence, version, feature = (cells.column(c).to_numpy() for c in ("id", "sentence", "version", "feature"))
    keys, row = np.unique(np.stack([doc, sentence, version], axis=1), axis=0, return_inverse=True)
    row = row.ravel()
    written = np.flatnonzero(keys[:, 2] == 0)
    place = np.searchsorted(ids, keys[written, 0])
    same = {tuple(k[:2]): i for i, k in zip(written, keys[written])}
    swapped = np.array([(i, same[tuple(k[:2])]) for i, k in enumerate(keys) if k[2] and tuple(k[:2]) in same], np.int64).reshape(-1, 2)
    rate = np.average(toxic, weights=weight)
    params = np.zeros(len(hashes) + 1)
    params[-1] = np.log(rate / (1 - rate))
    momentum, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        sums = np.bincount(row, params[feature], len(keys))
        worst = np.zeros(len(ids))
        np.maximum.at(worst, place, sums[written])
        error = weight * (1 / (1 + np.exp(-worst - params[-1])) - toxic)
        # Only a text's worst sentence learns from its label.
        slope = np.zeros(len(keys))
        top = written[sums[written] >= worst[place] - 1e-12]
        tops = np.searchsorted(ids, keys[top, 0])
        slope[top] = error[tops] / np.bincount(tops, minlength=len(ids))[tops]
        if len(swapped):
            change = 2 * FAIRNESS * (sums[swapped[:, 0]] - sums[swapped[:, 1]]) / len(swapped)
            np.add.at(slope, swapped[:, 0], change)
            np.subtract.at(slope, swapped[:, 1], change)
        gradient = np.r_[np.bincount(feature, slope[row], len(hashes)), error.sum()]
        gradient[:-1] += SHRINKAGE * params[:-1]
        momentum = 0.9 * momentum + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        params = params - 0.05 * (momentum / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    # Few texts have one telling word only, so the fit leaves these low: even odds go where fewest texts are named wrongly.
    worst = np.zeros(len(ids))
    np.maximum.at(worst, place, np.bincount(row, params[feature], len(keys))[written])
    values, level = np.unique(worst, return_inverse=True)
    wrong = np.cumsum(np.bincount(level, weight * np.where(toxic == 1, 1, -1), len(values)))[:-1]
    if len(wrong):
        best = int(wrong.argmin())
        params[-1] = -(values[best] + values[best + 1]) / 2
    return Classifier(hashes, params[:-1], float(params[-1]))


def score_toxicity(docs: DataFrame, model: Classifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score) of every whole text; null and empty ones get the score of a text without any known word.

    Repeated rows each get their row; other columns are not read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(shared.value.score(batch))], names=["id", "score"])

    slim = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return slim.mapInArrow(run, "id long, score double")


def held_out(key: str) -> Column:
    """A fixed fifth of the ids, whose labels no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, by a classifier fitted on the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out("doc_id")))
    found = score_toxicity(docs, model)
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
