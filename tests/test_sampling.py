"""Seeded sampling: exact sizes, completeness and independence from partitioning."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from cumulus.operators.sampling import exact_rank, exact_split, repeated_subsample
from cumulus.operators.design import shard_of_rank


def _rows(spark, n=1003):
    # Small invented rows with repeated copies, a null and a NaN.
    base = [(f"s{i % 7}", i, float(i) / 3.0) for i in range(n)]
    odd = [("s1", 5, 5.0 / 3.0)] * 4 + [("s2", None, None), ("s3", 99999, float("nan"))]
    return spark.createDataFrame(base + odd, "shard string, simulation_id long, x double")


def _multiset(df):
    return Counter(tuple(None if (isinstance(v, float) and v != v) else v for v in r) for r in df.collect())


def test_exact_split_sizes_and_cover(spark):
    df = _rows(spark)
    n = df.count()
    out = exact_split(df, 0.8, seed=7)
    counts = {r["subset"]: r["count"] for r in out.groupBy("subset").count().collect()}
    assert counts["train"] == int(n * 0.8)
    assert counts["train"] + counts["test"] == n
    assert _multiset(out.drop("subset")) == _multiset(df)


def test_exact_split_ignores_partitioning(spark):
    df = _rows(spark)
    a = exact_split(df.repartition(3), 0.7, seed=11)
    b = exact_split(df.repartition(17, "x"), 0.7, seed=11)
    assert _multiset(a) == _multiset(b)
    c = exact_split(df, 0.7, seed=12)
    assert _multiset(a) != _multiset(c)


def test_repeated_subsample_exact(spark):
    df = _rows(spark).select("shard", "simulation_id").where(F.col("simulation_id").isNotNull()).distinct()
    n = df.count()
    out = repeated_subsample(df, ["shard", "simulation_id"], k=25, repeats=9, seed=3)
    sizes = out.groupBy("sample_id").agg(F.count("*").alias("c"), F.count_distinct("shard", "simulation_id").alias("d"))
    got = {r["sample_id"]: (r["c"], r["d"]) for r in sizes.collect()}
    assert sorted(got) == list(range(1, 10))
    assert all(c == d == 25 for c, d in got.values())
    again = repeated_subsample(df.repartition(5), ["shard", "simulation_id"], k=25, repeats=9, seed=3)
    assert _multiset(out) == _multiset(again)
    small = repeated_subsample(df.limit(10), ["shard", "simulation_id"], k=25, repeats=2, seed=3)
    assert small.count() == 2 * min(10, n)


def test_subsamples_of_a_large_pool(spark):
    pool = spark.range(3000).selectExpr("concat('s', id % 7) AS shard", "id AS simulation_id")
    out = repeated_subsample(pool.unionAll(pool), ["shard", "simulation_id"], k=40, repeats=60, seed=3, ranked_times=2)
    again = repeated_subsample(pool.repartition(5), ["shard", "simulation_id"], k=40, repeats=60, seed=3, ranked_times=2)
    assert _multiset(out) == _multiset(again)
    rows = out.toPandas()
    assert len(rows) == len(rows.drop_duplicates()) == 60 * 40 and (rows.groupby("sample_id").size() == 40).all()
    # Draws are spread evenly: the mean of 2400 ids lies near the pool's.
    assert abs(rows["simulation_id"].mean() - 1499.5) < 90


def test_exact_rank_and_batches(spark):
    ids = spark.createDataFrame([(i * 3 + (i % 5),) for i in range(500)], "run_id long")
    ranked = exact_rank(ids.repartition(5), "run_id")
    rows = sorted((r["run_id"], r["rank"], r["n"]) for r in ranked.collect())
    assert [r[1] for r in rows] == list(range(500))
    assert all(r[2] == 500 for r in rows)
    shards = ranked.select(shard_of_rank(F.col("rank"), F.col("n"), 7).alias("s")).groupBy("s").count().collect()
    sizes = sorted((r["s"], r["count"]) for r in shards)
    assert [s for s, _ in sizes] == list(range(1, 8))
    assert [c for _, c in sizes] == [72] * 3 + [71] * 4


def test_latin_hypercube_one_point_per_stratum(spark):
    from cumulus.operators.design import AMBIENT_BOUNDS, MODE_BOUNDS, latin_hypercube

    plans = spark.createDataFrame([("a", 1, 37), ("b", 2, 500), ("c", 4, 1)], "campaign string, num_modes int, n long")
    rows = latin_hypercube(plans, seed=9, buckets=8).collect()
    by = {}
    for r in rows:
        by.setdefault(r["campaign"], []).append(r)
    for name, m, n in (("a", 1, 37), ("b", 2, 500), ("c", 4, 1)):
        pts = by[name]
        assert len(pts) == n and all(len(p["params"]) == 4 * m + 3 for p in pts)
        bounds = list(MODE_BOUNDS) * m + list(AMBIENT_BOUNDS)
        for d, (lo, hi) in enumerate(bounds):
            strata = sorted(int((p["params"][d] - lo) / (hi - lo) * n) for p in pts)
            assert strata == list(range(n))
