"""The run dataset agrees with its parts: peak rows, peak-step metrics and outcomes."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cumulus.operators import particles, series
from cumulus.plans import dataset


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b or (isinstance(a, float) and abs(a - b) <= 1e-9 * max(1.0, abs(a)))


def test_dataset_matches_parts(spark, data_root_dir, tmp_path):
    folder = f"{data_root_dir}/odd"
    built = {r["simulation_id"]: r for r in dataset.build_run_dataset(spark, folder, out_dir=str(tmp_path)).collect()}
    steps = spark.read.parquet(f"{folder}/parcel_steps.parquet")
    designs = spark.read.parquet(f"{folder}/designs.parquet")
    outcomes = spark.read.parquet(f"{folder}/run_outcomes.parquet")
    ok = {r["run_id"] for r in outcomes.where(F.col("error").isNull()).select("run_id").distinct().collect()}
    peaks = {r["run_id"]: r for r in series.run_peak_summary(steps, designs).collect()}
    assert set(built) == ok & set(peaks)
    metrics = particles.activation_metrics(
        spark.read.parquet(f"{folder}/particles.parquet"), series.running_peak(steps)
    ).collect()
    at_peak = {(m["run_id"], m["mode"]): m for m in metrics if m["run_id"] in peaks and m["step"] == peaks[m["run_id"]]["step"]}
    for run_id, row in built.items():
        peak = peaks[run_id]
        for c in ("time", "RH", "T", "p", "S_max", "saturation_temperature", "saturation_pressure"):
            assert _same(row[c], peak[c]), (run_id, c)
        for (rid, mode), m in at_peak.items():
            if rid == run_id:
                assert _same(row[f"mode_{mode}_act_frac_S_interp"], m["act_frac_S_interp"])
                assert _same(row[f"mode_{mode}_wet_radius_mean"], m["wet_radius_mean"])
    failures = spark.read.parquet(f"{tmp_path}/failures")
    assert failures.where(F.col("outcome") != "failed").count() == 0
