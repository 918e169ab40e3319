"""Calibration: prior draws, the Kalman step against the dense formula, and a short run."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cumulus.operators import calibration as ops
from cumulus.plans import calibration as plan


def test_prior_means(spark, data_root_dir):
    priors = spark.read.parquet(f"{data_root_dir}/sf0.001/priors.parquet")
    draws = ops.prior_ensemble(priors, samples=100, members=100, seed=5)
    stats = {r["name"]: r for r in draws.groupBy("name").agg(F.avg("value").alias("m"), F.min("value").alias("lo")).collect()}
    for p in priors.collect():
        assert abs(stats[p["name"]]["m"] - p["mean"]) < 0.1 * p["mean"]
        assert stats[p["name"]]["lo"] > 0


def test_kalman_step_matches_dense_formula(spark, data_root_dir, tmp_path):
    folder = f"{data_root_dir}/sf0.001"
    rows = plan.sample_rows(spark, folder, k=20, samples=3, seed=1)
    ens = ops.prior_ensemble(spark.read.parquet(f"{folder}/priors.parquet"), samples=3, members=8, seed=1)
    pred = ops.ensemble_predict(rows, ens).collect()
    new = {(r.sample_id, r.member, r.name): r.u for r in ops.kalman_update(ens, ops.ensemble_predict(rows, ens)).collect()}
    fused = {(r.sample_id, r.member, r.name): r.u for r in ops.kalman_round(rows, ens).collect()}
    old = {(r.sample_id, r.member, r.name): r.u for r in ens.collect()}
    names = list(ops.COEFFICIENT_NAMES)
    for s in (1, 2, 3):
        members = sorted({m for (ss, m, _) in old if ss == s})
        keys = sorted({(r.shard, r.simulation_id) for r in pred if r.sample_id == s})
        g = np.array([[next(r.prediction for r in pred if r.sample_id == s and r.member == m and (r.shard, r.simulation_id) == k) for m in members] for k in keys])
        y = np.array([next(r.label for r in pred if r.sample_id == s and (r.shard, r.simulation_id) == k) for k in keys])
        u = np.array([[old[(s, m, n)] for m in members] for n in names])
        j = len(members)
        # The usual form, with a rows x rows inverse and covariances divided by J.
        uc, gc = u - u.mean(1, keepdims=True), g - g.mean(1, keepdims=True)
        c_ug, c_gg = uc @ gc.T / j, gc @ gc.T / j
        expected = u + c_ug @ np.linalg.solve(c_gg + np.eye(len(y)), y[:, None] - g)
        got = np.array([[new[(s, m, n)] for m in members] for n in names])
        got_fused = np.array([[fused[(s, m, n)] for m in members] for n in names])
        assert np.allclose(got, expected, atol=1e-9)
        assert np.allclose(got_fused, expected, atol=1e-9)


def test_short_calibration_lowers_error(spark, data_root_dir, tmp_path):
    final, trace = plan.run_calibration(
        spark, f"{data_root_dir}/sf0.001", samples=4, members=20, iterations=4, k=30, seed=3, out_dir=str(tmp_path)
    )
    points = trace.groupBy("sample_id").count().collect()
    assert len(points) == 4 and all(r["count"] == 5 for r in points)
    by_iter = {r["iteration"]: r["m"] for r in trace.groupBy("iteration").agg(F.avg("mae").alias("m")).collect()}
    assert by_iter[4] < by_iter[0]
    pooled = ops.pooled_parameters(final).collect()
    assert len(pooled) == 6 and all(r["value"] > 0 for r in pooled)


def test_rounds_have_no_more_tasks_than_samples(spark, data_root_dir, tmp_path, monkeypatch):
    tasks = []

    def counted(rows, ensemble, step=ops.kalman_round):
        tasks.append((rows.rdd.getNumPartitions(), int(ensemble.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
        return step(rows, ensemble)

    monkeypatch.setattr(ops, "kalman_round", counted)
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        plan.run_calibration(spark, f"{data_root_dir}/sf0.001", samples=3, members=5, iterations=1, k=10, out_dir=str(tmp_path))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)
    assert len(tasks) == 1 and max(tasks[0]) <= 3


def test_whole_calibration_in_one_task_matches_rounds(spark, data_root_dir, tmp_path):
    folder = f"{data_root_dir}/sf0.001"
    rows = plan.sample_rows(spark, folder, k=20, samples=2, seed=1)
    ens = ops.prior_ensemble(spark.read.parquet(f"{folder}/priors.parquet"), samples=2, members=8, seed=1)
    found = ops.calibrate_samples(rows, ens, 2).toPandas()
    expected = ops.kalman_round(rows, ops.kalman_round(rows, ens)).toPandas().set_index(["sample_id", "member", "name"])["u"].sort_index()
    final = found[found["name"].notna()].set_index(["sample_id", "member", "name"])["u"].sort_index()
    assert np.allclose(final, expected)
    assert sorted(zip(*found[found["name"].isna()][["sample_id", "iteration"]].to_numpy().T)) == [(s, i) for s in (1, 2) for i in range(3)]
    assert ops.calibrate_samples(rows.limit(0), ens, 2).count() == 0
