"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.session import work_dir


def written(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` as a table at ``path``.

    This cuts their lineage, and Spark knows a written table's size: small ones are
    read in few tasks and joined without a shuffle.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of ``links`` (columns a, b); the component is its smallest node.

    Each step sends every node's neighbours to the smallest of them, which keeps
    the components and ends in stars after a number of rounds that grows with the
    logarithm of their size.  Steps are joins and sums that combine before the
    shuffle; each round is written to the checkpoint folder.
    """
    folder, step = work_dir(links.sparkSession, "links"), 0
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    while not _stars(edges):
        step += 1
        edges = written(_small_star(_large_star(edges)), f"{folder}/{step}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour or is a centre, not both."""
    ends = edges.selectExpr("a as node", "1 as up", "0 as centre").union(edges.selectExpr("b", "0", "1"))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("centre").alias("centre")).where("up + centre > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node among the node and its neighbours; links may repeat."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", "m")).where("a <> b").distinct()
