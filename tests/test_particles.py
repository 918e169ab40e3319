"""Particle reductions keep each task's share of records bounded."""

from __future__ import annotations

from pyspark.sql import functions as F

from cumulus.operators import particles as ops
from cumulus.operators import series


def test_many_records_get_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(ops, "ROWS_PER_TASK", 100)
    records = spark.range(4000).select(
        (F.col("id") % 40).alias("run_id"), (F.col("id") % 400).cast("int").alias("step"), "id", F.col("id").alias("drop_id")
    )
    laid_out = ops.distinct_particles(records.unionByName(records), rows=8000)
    found = laid_out.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in found) == 4000
    assert laid_out.rdd.getNumPartitions() == 80 and max(r["count"] for r in found) <= 200


def test_partitions_are_not_merged_again(spark, monkeypatch):
    monkeypatch.setattr(ops, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(series, "ROWS_PER_TASK", 100)
    rows = spark.range(4000).withColumns({"run_id": F.col("id") % 400, "step": F.col("id").cast("int"), "drop_id": F.col("id")})
    steps = rows.select("run_id", "step", *[F.lit(1.0).alias(c) for c in series.STEP_VALUES])
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    try:
        for laid_out in (ops.distinct_particles(rows, rows=4000), series.distinct_steps(steps)):
            # Counted in a job of its own, so that small partitions can be merged.
            found = laid_out.groupBy(F.spark_partition_id().alias("task")).count().collect()
            assert sum(r["count"] for r in found) == 4000 and max(r["count"] for r in found) <= 250
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)


def test_thresholds_are_merged_not_copied_to_every_task(spark):
    steps = spark.range(9).select(F.col("id").alias("run_id"), F.lit(1).alias("step"), F.lit(1.0).alias("R"))
    names = ("drop_id", "mode", "n", "volume", "dry_volume", "critical_volume", "critical_saturation")
    plan = ops.activation_metrics(steps.select("run_id", "step", *[F.lit(1).alias(c) for c in names]), steps)
    assert "Broadcast" not in plan._jdf.queryExecution().executedPlan().toString()


PARTICLES = (
    "run_id long, step int, drop_id int, mode int, n double, dry_volume double, volume double, "
    "critical_volume double, critical_saturation double"
)


def odd_particles(spark):
    """Two modes over 40 steps of two runs, with repeated records and missing keys and values."""
    rows = [
        (run, step, drop, 1 + drop % 2, 1.0 + drop, 1e-21 * (1 + drop), 1e-19 * (1 + step + drop), 2e-18, 1.0 + 0.01 * drop)
        for run in (1, 2)
        for step in range(40)
        for drop in range(6)
    ]
    odd = [
        (None, 3, 0, 1, 1.0, 1e-21, 1e-19, 2e-18, 1.01),
        (1, None, 0, 1, 1.0, 1e-21, 1e-19, 2e-18, 1.01),
        (3, 0, None, 1, 1.0, 1e-21, 1e-19, 2e-18, 1.01),
        (3, 0, 1, None, 2.0, 1e-21, 1e-19, 2e-18, 1.01),
        (3, 0, 2, 1, None, None, float("nan"), None, None),
        (3, 1, 0, 2, 0.0, 1e-21, None, 2e-18, float("nan")),
        (4, 0, 0, 1, 1.0, 1e-21, 1e-19, 2e-18, 1.01),
    ]
    return spark.createDataFrame(rows + rows[:50] + odd + odd, PARTICLES)


def odd_thresholds(spark):
    """A threshold for most steps: none at step 7 of run 1 and in run 4, a missing one in run 3."""
    rows = [(run, step, 1.0 + 0.001 * step) for run in (1, 2) for step in range(40) if (run, step) != (1, 7)]
    return spark.createDataFrame([*rows, (3, 0, None), (3, 1, 1.02), (None, 3, 1.1), (1, None, 1.1), (5, 0, 1.1)], "run_id long, step int, R double")


def test_metrics_are_the_same_in_blocks_of_steps(spark):
    particles, thresholds = odd_particles(spark), odd_thresholds(spark)
    by_step, by_block = (ops.activation_metrics(particles, thresholds, rows=rows) for rows in (0, particles.count()))
    for job in (lambda metrics: metrics.drop("_blk"), ops.widen_modes):
        expected, found = (sorted(job(m).collect(), key=str) for m in (by_step, by_block))
        assert found == expected and job(by_block).columns == job(by_step).columns
    keys = {(r["run_id"], r["step"]) for r in by_block.collect()}
    assert keys == {(run, step) for run in (1, 2) for step in range(40) if (run, step) != (1, 7)} | {(3, 0), (3, 1)}


def test_neighbouring_steps_are_shuffled_together_and_once(spark):
    particles, thresholds = odd_particles(spark), odd_thresholds(spark)
    laid_out = ops.distinct_particles(particles.where("run_id = 1 and step < 16"), rows=1000)
    assert laid_out.select(F.spark_partition_id()).distinct().count() == 1
    metrics = ops.widen_modes(ops.activation_metrics(particles, thresholds, rows=1000))
    plan = metrics._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2, "one for the particles, one for the thresholds"


def test_values_that_change_with_the_step_are_shuffled_side_by_side(spark):
    particles = odd_particles(spark)
    laid_out = ops.distinct_particles(particles, rows=1000)
    assert laid_out.columns[:3] == ["run_id", "step", "volume"]
    assert {*laid_out.columns} == {*particles.columns, "_blk"}


def test_interpolated_share_reads_no_sizes(spark, tmp_path):
    odd_particles(spark).write.parquet(f"{tmp_path}/particles")
    particles = spark.read.parquet(f"{tmp_path}/particles")
    metrics = ops.activation_metrics(particles, odd_thresholds(spark), rows=1000)
    share = metrics.select("run_id", "step", "mode", "act_frac_S_interp")
    plan = share._jdf.queryExecution().executedPlan().toString()
    assert "critical_saturation" in plan and "volume" not in plan
    expected = {(r["run_id"], r["step"], r["mode"], r["act_frac_S_interp"]) for r in metrics.collect()}
    assert {tuple(r) for r in share.collect()} == expected


def test_interpolation_between_the_nearest_particles(spark):
    rows = [(1, 0, drop, 1, 1.0 + drop, 1e-21, 1e-19, 2e-18, c) for drop, c in enumerate((1.01, 1.03, 1.02, 1.05, None, float("nan")))]
    thresholds = spark.createDataFrame([(1, 0, 1.035)], "run_id long, step int, R double")
    particles = spark.createDataFrame(rows, PARTICLES)
    for count in (0, 6):
        found = ops.activation_metrics(particles, thresholds, rows=count).collect()
        # Active: 1 + 2 + 3 of 21; a quarter of the particle of weight 4 lies below the threshold.
        assert [round(r["act_frac_S_interp"], 12) for r in found] == [round((6 + 4 * 0.25) / 21, 12)]
        skipped = ops.activation_metrics(particles.withColumn("drop_id", F.col("drop_id") - 1), thresholds, skip_zero_id=True, rows=count)
        assert [round(r["act_frac_S_interp"], 12) for r in skipped.collect()] == [round(6 / 21, 12)]
