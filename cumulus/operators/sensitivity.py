"""Convergence studies: repeat a base case over settings and compare final values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.columns import supersaturation
from cumulus.operators.series import design_limits

CONVERGENCE_PREFIX = "conv-"
# Settings of the sensitivity design: particle counts at 1 m steps, then step sizes.
N_SD_VALUES = (50, 100, 250, 500, 1000)
DZ_VALUES = (0.01, 0.1, 1.0, 10.0)


def convergence_designs(designs: DataFrame, prefix: str = CONVERGENCE_PREFIX) -> DataFrame:
    return designs.where(F.col("campaign").startswith(prefix)).dropDuplicates(["run_id"])


def value_sweep(
    designs: DataFrame,
    n_sd_values: Sequence[int] = N_SD_VALUES,
    dz_values: Sequence[float] = DZ_VALUES,
    base_dz: float = 1.0,
    prefix: str = CONVERGENCE_PREFIX,
) -> DataFrame:
    """Each convergence campaign's base case (smallest run_id) at every listed setting."""
    conv = designs.where(F.col("campaign").startswith(prefix))
    base = conv.groupBy("campaign").agg(F.min(F.struct("run_id", "n_sd", "params", "log_units")).alias("_b"))
    settings = F.array(
        *[F.struct(F.lit("n_sd").alias("setting"), F.lit(float(v)).alias("value")) for v in n_sd_values],
        *[F.struct(F.lit("dz").alias("setting"), F.lit(float(v)).alias("value")) for v in dz_values],
    )
    out = base.select("campaign", "_b", F.explode(settings).alias("_s"))
    is_n = F.col("_s.setting") == "n_sd"
    return out.select(
        "campaign",
        F.col("_s.setting").alias("setting"),
        F.col("_s.value").alias("setting_value"),
        F.when(is_n, F.col("_s.value").cast("int")).otherwise(F.col("_b.n_sd")).alias("n_sd"),
        F.when(is_n, F.lit(float(base_dz))).otherwise(F.col("_s.value")).alias("dz"),
        F.col("_b.log_units").alias("log_units"),
        F.col("_b.params").alias("params"),
    )


def convergence_study(
    designs: DataFrame,
    steps: DataFrame,
    baseline_n_sd: int = 100,
    baseline_dz: float = 1.0,
    prefix: str = CONVERGENCE_PREFIX,
) -> DataFrame:
    """Final S and height of every convergence run, and its difference from the campaign baseline."""
    conv = convergence_designs(designs, prefix)
    limits = design_limits(conv).select("run_id", "velocity")
    meta = conv.select("campaign", "run_id", "n_sd", "dz").join(limits, "run_id")
    last = steps.join(meta.select("run_id"), "run_id", "left_semi").groupBy("run_id").agg(
        F.max(F.struct(F.col("step"), supersaturation().alias("s"), F.col("time"))).alias("_l")
    )
    runs = meta.join(last, "run_id").select(
        "campaign",
        "run_id",
        "n_sd",
        "dz",
        F.col("_l.s").alias("final_S"),
        (F.col("velocity") * F.col("_l.time")).alias("final_height"),
    )
    base = (
        runs.where((F.col("n_sd") == baseline_n_sd) & (F.col("dz") == baseline_dz))
        .groupBy("campaign")
        .agg(F.min(F.struct("run_id", "final_S")).alias("_base"))
        .select("campaign", F.col("_base.final_S").alias("_base_S"))
    )
    return runs.join(base, "campaign", "left").select(
        "campaign", "run_id", "n_sd", "dz", "final_S", "final_height", (F.col("final_S") - F.col("_base_S")).alias("delta_S")
    )


def convergence_delta(designs: DataFrame, steps: DataFrame, baseline_n_sd: int = 100, baseline_dz: float = 1.0) -> DataFrame:
    """Final value at each setting minus that at the baseline setting, per convergence case."""
    study = convergence_study(designs, steps, baseline_n_sd, baseline_dz)
    return study.select("campaign", "run_id", "n_sd", "dz", F.col("delta_S").alias("delta"))
