"""Run tables of any mode count, text copies, and scoring with fitted models."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from cumulus.functions.columns import MODE_INPUTS
from cumulus.ml import trees
from cumulus.ml.features import from_unbounded
from cumulus.operators import runs as run_ops
from cumulus.operators import sampling
from cumulus.plans import learning
from cumulus.sources import runs as sources


def run_table(spark, modes, present, s_max=(0.01,), **text):
    """Rows with ``present`` filled modes in a table that has columns for ``modes``."""
    schema = sources.run_schema(modes)
    rows = []
    for i, s in enumerate(s_max):
        row = {f.name: None for f in schema.fields}
        row |= {"shard": "a.csv", "simulation_id": i, "velocity": 0.5 + i / 10, "initial_temperature": 280.0, "initial_pressure": 9e4}
        row |= {"S_max": s, "written_at": datetime.datetime(2026, 2, 1), "mode_1_act_frac_S_interp": 0.1 * (i % 10)} | text
        for m in range(1, present + 1):
            row |= dict(zip([f"mode_{m}_{k}" for k in MODE_INPUTS], (1e8 + i * 1e6, 5e-8, 1.8, 0.5)))
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def peak_model(spark):
    """A model whose every prediction is a peak of 0.25."""
    rows = run_ops.training_table(run_table(spark, 1, 1, [0.01] * 20)).withColumn("label", F.lit(0.25))
    return trees.fit_boosted_trees(rows, kind="peak")


def test_text_copy_is_exact(spark, tmp_path):
    for i, solver in enumerate([" a ", "", None, 'x,"y"']):
        runs = run_table(spark, 1, 1, solver=solver)
        sources.write_runs(runs, str(tmp_path / str(i)))
        back = sources.read_written_runs(spark, str(tmp_path / str(i)), runs.schema)
        assert back.collect() == runs.collect()


def test_missing_prediction_stays_missing(spark):
    rows = spark.createDataFrame([(None,), (float("nan"),), (0.0,)], "z double").select(from_unbounded(F.col("z"))).collect()
    assert [r[0] for r in rows] == [None, None, pytest.approx(0.5)]


def test_reports_with_a_model(spark, peak_model, tmp_path):
    runs = run_table(spark, 2, 1, [0.01] * 40).union(run_table(spark, 2, 2, [0.01] * 10)).union(run_table(spark, 2, 1, [0.01] * 10))
    runs.write.parquet(str(tmp_path / "run_shards.parquet"))
    sweeps = [("a", 1, [1.0], "velocity", 0.1, 1.0, 3, "linear")]
    schema = "profile string, num_modes int, base_params array<double>, axis string, lo double, hi double, points int, spacing string"
    spark.createDataFrame(sweeps, schema).write.parquet(str(tmp_path / "sweeps.parquet"))
    for via_peak in (False, True):
        report = learning.accuracy_report(spark, str(tmp_path), peak_model, via_peak)
        assert report.count() == 12
        series = learning.compare_profiles(spark, str(tmp_path), [("trees", peak_model, via_peak)]).groupBy("series").count()
        assert {r[0]: r[1] for r in series.collect()} == {"truth": 60, "baseline": 60, "trees": 60}


def test_baseline_features_of_repeated_rows(spark, tmp_path):
    one = run_table(spark, 2, 1)
    one.union(one).union(run_table(spark, 2, 2)).write.parquet(str(tmp_path / "run_shards.parquet"))
    rows = learning.preprocess_features(spark, str(tmp_path), with_baseline=True).collect()
    assert sorted(len(r["features"]) for r in rows) == [8, 8, 13]


@pytest.mark.parametrize("rows", [[], [1], [1] * 50, list(range(100)) + [7] * 31])
def test_split_sizes_are_exact(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "x int")
    out = sampling.exact_split(df, 0.8, buckets=8).collect()
    assert sorted(r["x"] for r in out) == sorted(rows)
    assert sum(r["subset"] == "train" for r in out) == int(len(rows) * 0.8)
