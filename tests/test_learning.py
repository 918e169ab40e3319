"""Emulators beat the mean predictor on held-out rows and survive saving; label maps invert."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cumulus.plans import learning


def _rmse(rows, col):
    return math.sqrt(sum((r[col] - r["label"]) ** 2 for r in rows) / len(rows))


def test_boosted_trees_beat_mean(spark, data_root_dir, tmp_path):
    folder = f"{data_root_dir}/sf0.01"
    out = learning.fit_boosted_trees(spark, folder, out_dir=str(tmp_path)).collect()
    train, _ = learning.split_training_rows(spark, folder)
    mean = train.agg(F.avg("label")).first()[0]
    rows = [dict(r.asDict(), mean=mean) for r in out]
    assert rows and _rmse(rows, "prediction") < _rmse(rows, "mean")
    assert all(0.0 <= r["prediction"] <= 1.0 for r in rows)


def test_saved_model_scores_identically(spark, data_root_dir, tmp_path):
    out = learning.save_model(spark, f"{data_root_dir}/sf0.001", out_dir=str(tmp_path)).collect()
    assert out and all(r["prediction_saved"] == r["prediction_loaded"] for r in out)


def test_target_transform_inverts(spark, data_root_dir):
    rows = learning.transform_target(spark, f"{data_root_dir}/odd").collect()
    assert rows and all(abs(r["back"] - r["label"]) < 1e-9 for r in rows if 0 <= r["label"] <= 1)


def test_gaussian_process_beats_mean(spark, data_root_dir, tmp_path):
    folder = f"{data_root_dir}/sf0.01"
    out = learning.fit_gaussian_process(spark, folder, out_dir=str(tmp_path)).collect()
    train, _ = learning.split_training_rows(spark, folder)
    mean = train.agg(F.avg("label")).first()[0]
    rows = [dict(r.asDict(), mean=mean) for r in out]
    assert rows and _rmse(rows, "prediction") < _rmse(rows, "mean")


def test_network_beats_mean(spark, data_root_dir, tmp_path):
    folder = f"{data_root_dir}/sf0.01"
    out = learning.fit_network(spark, folder, epochs=200, out_dir=str(tmp_path)).collect()
    train, _ = learning.split_training_rows(spark, folder)
    mean = train.agg(F.avg("label")).first()[0]
    rows = [dict(r.asDict(), mean=mean) for r in out]
    assert rows and _rmse(rows, "prediction") < _rmse(rows, "mean")
    assert all(0.0 <= r["prediction"] <= 1.0 for r in rows)
