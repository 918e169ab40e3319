"""Build a run dataset from raw simulator records.

Steps are cleaned, truncated by the stop rule and reduced to each run's peak
row; particles are cut to the peak step of their run before the per-mode
activation metrics are aggregated, so the largest table is filtered before it
is shuffled for the metrics.  Successful runs join their decoded design, and
failed runs keep all their step rows in a separate failures table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.columns import MAX_MODES
from cumulus.operators import design as design_ops
from cumulus.operators import outcomes as outcome_ops
from cumulus.operators import particles as particle_ops
from cumulus.operators import series
from cumulus.session import work_dir
from cumulus.sources.runs import run_schema
from cumulus.sources.tables import read_table


def reduce_runs(
    designs: DataFrame, steps: DataFrame, particles: DataFrame, outcomes: DataFrame, patience: int | None = 5
) -> tuple[DataFrame, DataFrame]:
    """(run table of successful runs, failure rows) from raw records.

    The run table follows the run layout with ``shard`` set to the design's
    campaign and ``simulation_id`` to the run id.
    """
    peaks = series.run_peak_summary(steps, designs, patience)
    thresholds = series.running_peak(steps).join(peaks.select("run_id", "step"), ["run_id", "step"], "left_semi")
    at_peak = particles.join(peaks.select("run_id", "step"), ["run_id", "step"], "left_semi")
    metrics = particle_ops.widen_modes(particle_ops.activation_metrics(at_peak, thresholds))
    meta = outcomes.dropDuplicates(["run_id"])
    ok = meta.where(F.col("error").isNull()).select(
        "run_id", "solver", F.col("reached_z_max").alias("_flag"), "wall_time", F.col("finished_at").alias("written_at")
    )
    inputs = design_ops.wide_inputs(design_ops.decode_units(designs))
    vapor = design_ops.with_vapor_ratio(designs).select("run_id", "initial_vapor_mix_ratio")
    campaign = design_ops.well_formed(designs).select("run_id", F.col("campaign").alias("shard"))
    joined = (
        peaks.join(ok, "run_id")
        .join(inputs, "run_id")
        .join(vapor, "run_id")
        .join(campaign, "run_id")
        .join(metrics, ["run_id", "step"], "left")
        .withColumn("reached_z_max", F.coalesce(F.col("_flag"), F.col("reached_z_max")))
        .withColumn("simulation_id", F.col("run_id"))
    )
    runs = joined.select(*[F.col(f.name).cast(f.dataType) for f in run_schema(MAX_MODES).fields])
    failed = meta.where(F.col("error").isNotNull()).select("run_id")
    failures = outcome_ops.route_outcomes(outcome_ops.attach_metadata(outcomes.join(failed, "run_id", "left_semi"), steps))
    return runs, failures


def build_run_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One peak row per successful run with per-mode activation metrics; runs and failures are written."""
    runs, failures = reduce_runs(
        read_table(spark, data_dir, "designs"),
        read_table(spark, data_dir, "parcel_steps"),
        read_table(spark, data_dir, "particles"),
        read_table(spark, data_dir, "run_outcomes"),
    )
    target = out_dir or work_dir(spark, "run-dataset")
    runs.write.mode("overwrite").parquet(f"{target}/runs")
    failures.write.mode("overwrite").parquet(f"{target}/failures")
    return spark.read.parquet(f"{target}/runs")
