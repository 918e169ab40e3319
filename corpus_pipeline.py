"""From raw documents to training pieces, in five stages.

Each stage is a function of (spark, docs, data_dir) that returns the documents it
keeps, with their columns; the last returns the documents' pieces.  ``run`` writes
every stage's result under the checkpoint folder and hands it to the next, so a
lost executor costs no more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.decontamination import find_passages
from cumulus.llm.language import identify_languages, learn_languages
from cumulus.llm.near_duplicates import near_duplicates
from cumulus.llm.repeated_bytes import remove_repeated_bytes
from cumulus.llm.sampled_pieces import MODEL, sample_pieces
from cumulus.session import work_dir
from cumulus.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents in none of the languages learned from the labelled ones; fills a missing language."""
    found = identify_languages(docs, learn_languages(docs)).where("accepted").select(F.col("id").alias("doc_id"), "lang_pred").dropDuplicates(["doc_id"])
    kept = docs.join(found, "doc_id")
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document of smallest id of each group of near-duplicates."""
    kept = near_duplicates(docs).where("component_id = id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts long strings that occur elsewhere out of the texts; documents with nothing left go.

    A cut can fall within a character; its remaining bytes are dropped.
    """
    cut = remove_repeated_bytes(docs).where("n_removed > 0").select(F.col("id").alias("doc_id"), F.try_validate_utf8(F.col("kept").cast("string")).alias("whole"), "kept")
    text = F.coalesce("whole", F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    left = docs.join(cut, "doc_id", "left").withColumn("text", F.when(F.col("kept").isNull(), F.col("text")).otherwise(text))
    return left.where("length(text) > 0").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that hold a passage of a benchmark item."""
    hit = find_passages(docs, read_table(spark, data_dir, "benchmark")).where("size(items) > 0").select(F.col("id").alias("doc_id"))
    return docs.join(hit, "doc_id", "left_anti")


def into_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as a sampled sequence of piece ids, with the model in the folder ``TOKENIZER_DIR``."""
    found = sample_pieces(docs, f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{MODEL}")
    return found.select(F.col("id").alias("doc_id"), F.size("pieces").alias("n_pieces"), "pieces", "lossless")


STAGES = [
    ("language ID", known_languages),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmarks),
    ("SentencePiece encoding and decoding", into_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of what all stages keep of ``documents``."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
