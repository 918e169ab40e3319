"""Seeded, partition-independent sampling: exact splits, subsamples and ranks.

Randomness comes from hashing the row's content (or key) with the seed, so the
same seed gives the same choice however the data is partitioned.  Exact global
positions never use an unpartitioned window: rows are cut into sorted ranges, and
the ranges' sizes turn places within a range into global ranks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.session import work_dir

UNIT_BITS = 52
DEFAULT_BUCKETS = 1 << 14
COPY_CHUNK = 100_000
ROWS_PER_BUCKET = 1_000_000
RANKED_TIMES = 64
TASK_ROW_BITS = 33


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform number in (0, 1) from the seed and the given columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    bits = h.bitwiseAND(F.lit((1 << UNIT_BITS) - 1))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << UNIT_BITS))


def keyed_uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform number in (0, 1) from the seed and integer or text key columns.

    The first 52 bits of md5("seed:key1:key2:...") scaled to (0, 1): portable,
    so the same draw can be restated outside Spark from the same keys.  Used for
    draws keyed by ids and names; :func:`seeded_uniform` is the faster choice
    for hashing whole rows.
    """
    text = F.concat_ws(":", F.lit(str(int(seed))), *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])
    bits = F.conv(F.substring(F.md5(text), 1, UNIT_BITS // 4), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(1 << UNIT_BITS))


def _count(df: DataFrame) -> int:
    """The row count, a single number brought to the driver."""
    return int(df.count())


def _expand_copies(df: DataFrame, count: str, first_k: str, flag: str) -> DataFrame:
    """One row per copy: ``count`` copies, the first ``first_k`` flagged true.

    Large copy groups are cut into chunks that are spread over tasks before they
    are expanded, so a heavily repeated row does not land in one task.
    """
    chunks = df.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / F.lit(COPY_CHUNK)).cast("long"))).alias("_chunk"),
    )
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    start = F.col("_chunk") * F.lit(COPY_CHUNK)
    end = F.least(F.col(count), start + F.lit(COPY_CHUNK))
    copies = spread.select("*", F.explode(F.sequence(start + 1, end)).alias("_copy"))
    return copies.withColumn(flag, F.col("_copy") <= F.col(first_k)).drop("_chunk", "_copy", count, first_k)


def exact_split(df: DataFrame, fraction: float = 0.8, seed: int = 42, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``subset``: exactly floor(n * fraction) rows are 'train', the rest 'test'.

    Rows are ordered by a seeded hash of their content.  Counts per hash bucket
    tell which bucket holds the split point; rows of all other buckets are decided
    where they are, without a shuffle.  In that bucket identical rows, which are
    interchangeable, are collapsed with a count and ranked.  The choice depends
    only on the data and the seed.
    """
    cols = df.columns
    n = _count(df)
    take = int(n * fraction)
    # Enough buckets that none holds more than about a million different rows.
    buckets = max(buckets, -(-n // ROWS_PER_BUCKET))
    bucket = F.floor(seeded_uniform(seed, *cols) * F.lit(buckets)).cast("int")
    counts = df.groupBy(bucket.alias("_bkt")).agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.orderBy("_bkt"))
    edge = counts.select("_bkt", "_n", upto.alias("_upto")).where(F.col("_upto") > take).orderBy("_bkt").first()
    if edge is None:
        return df.withColumn("subset", F.lit("train"))
    decided = df.withColumn("_bkt", bucket).where(F.col("_bkt") != edge["_bkt"])
    decided = decided.select(*cols, F.when(F.col("_bkt") < edge["_bkt"], "train").otherwise("test").alias("subset"))
    groups = df.where(bucket == edge["_bkt"]).groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    order = Window.partitionBy(F.lit(0)).orderBy(seeded_uniform(seed, *cols), F.xxhash64(F.lit(int(seed) + 1), *cols))
    before = F.coalesce(F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.lit(take - (edge["_upto"] - edge["_n"])) - before
    counted = groups.withColumn("_k", F.greatest(F.lit(0), F.least(F.col("_c"), left)))
    expanded = _expand_copies(counted, "_c", "_k", "_train")
    return decided.unionByName(expanded.select(*cols, F.when(F.col("_train"), "train").otherwise("test").alias("subset")))


def repeated_subsample(
    pool: DataFrame, key: Sequence[str], k: int = 200, repeats: int = 100, seed: int = 42, ranked_times: int = RANKED_TIMES
) -> DataFrame:
    """``repeats`` independent samples of exactly min(k, pool size) distinct keys each.

    From a pool of at most ``ranked_times`` * k keys a sample takes the k smallest of its
    own seeded uniforms.  From a larger one it draws k distinct positions, which are then
    looked up among the ranked keys, so that the work grows with the pool plus the samples
    and not with their product.
    """
    key = list(key)
    spark = pool.sparkSession
    keys = pool.select(*key).distinct()
    n = _count(keys)
    if n > ranked_times * k:

        def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in batch["id"]:
                    places = np.random.default_rng([seed, i]).choice(n, k, replace=False)
                    yield pd.DataFrame({"sample_id": i, "rank": places})

        drawn = spark.range(1, repeats + 1).mapInPandas(draw, "sample_id int, rank long")
        return exact_rank(keys, *key).join(drawn, "rank").select("sample_id", *key)
    pairs = keys.select("*", F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("sample_id"))
    w = Window.partitionBy("sample_id").orderBy(keyed_uniform(seed, F.col("sample_id"), *key), *key)
    ranked = pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.lit(k))
    return ranked.select(F.col("sample_id").cast("int").alias("sample_id"), *key)


def exact_rank(df: DataFrame, *order: str) -> DataFrame:
    """Adds ``rank`` (0-based) of each row by ``order`` and ``n``, the row count.

    Rows are cut into sorted ranges once and written with their place in their range.
    The ranges' sizes, one number each, turn places into ranks.
    """
    spark = df.sparkSession
    folder = f"{work_dir(spark, 'ranks')}/ranges"
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    # The upper bits of such an id are the task's number, the lower ones count its rows.
    stored = spark.read.parquet(folder).withColumn("_range", F.shiftright("_place", TASK_ROW_BITS))
    sizes = {r["_range"]: r["count"] for r in stored.groupBy("_range").count().collect()}
    starts, n = [], 0
    for part in sorted(sizes):
        starts.append((part, n))
        n += sizes[part]
    offsets = F.broadcast(spark.createDataFrame(starts, "_range long, _start long"))
    place = F.col("_place").bitwiseAND(F.lit((1 << TASK_ROW_BITS) - 1))
    return stored.join(offsets, "_range").select(*df.columns, (F.col("_start") + place).alias("rank"), F.lit(n).cast("long").alias("n"))
