"""Jobs over particle records: radii and per-mode activation metrics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from cumulus.functions.columns import MODE_METRICS
from cumulus.operators import particles as ops
from cumulus.operators import series
from cumulus.plans import sqltext as q
from cumulus.plans.steps import _DISTINCT_STEPS
from cumulus.sources.tables import read_table

_FOUR_THIRDS_PI = repr(4.0 * math.pi / 3.0)


def _radius(v: str) -> str:
    return f"cbrt({v} / {_FOUR_THIRDS_PI})"


_PARTICLES = (
    "pt AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY run_id, step, drop_id) AS rn "
    "FROM particles) WHERE rn = 1)"
)
_THRESHOLDS = (
    f"{_DISTINCT_STEPS}, rp AS (SELECT run_id, step, 1 + max({q.supersaturation()}) OVER (PARTITION BY run_id ORDER BY step "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS R FROM st)"
)
_VOLUME_AGGS = (
    f"sum(CASE WHEN NOT {q.isnan('volume')} AND critical_volume < volume THEN n ELSE 0 END) AS nvol, "
    f"avg(CASE WHEN NOT {q.isnan('volume')} AND volume > 0 THEN ln({_radius('volume')}) END) AS lmean, "
    f"stddev_samp(CASE WHEN NOT {q.isnan('volume')} AND volume > 0 THEN ln({_radius('volume')}) END) AS lsd"
)
_METRICS_CTES = (
    f"{_THRESHOLDS}, {_PARTICLES}, j AS (SELECT pt.*, rp.R FROM pt JOIN rp USING (run_id, step)), "
    "g AS (SELECT run_id, step, mode, any_value(R) AS R, sum(n) AS tot, "
    "sum(CASE WHEN critical_saturation < R THEN n ELSE 0 END) AS act, "
    "max(critical_saturation) FILTER (WHERE critical_saturation < R) AS lo, "
    "arg_max(dry_volume, struct_pack(c := critical_saturation, i := -drop_id)) FILTER (WHERE critical_saturation < R) AS lo_dv, "
    "min(critical_saturation) FILTER (WHERE critical_saturation >= R) AS hi, "
    "arg_min(n, struct_pack(c := critical_saturation, i := drop_id)) FILTER (WHERE critical_saturation >= R) AS n_hi, "
    f"{_VOLUME_AGGS} FROM j GROUP BY run_id, step, mode), "
    "m AS (SELECT run_id, step, CAST(mode AS INTEGER) AS mode, "
    "CASE WHEN R IS NOT NULL AND tot <> 0 THEN act / tot END AS act_frac_S, "
    "CASE WHEN R IS NULL OR tot = 0 THEN NULL WHEN lo IS NULL OR hi IS NULL THEN act / tot "
    "ELSE (act + n_hi * (R - lo) / (hi - lo)) / tot END AS act_frac_S_interp, "
    "CASE WHEN tot <> 0 THEN nvol / tot END AS act_frac_V, "
    f"{_radius('lo_dv')} AS smallest_dry_radius_activated, exp(lmean) AS wet_radius_mean, exp(lsd) AS wet_radius_stdev FROM g)"
)
PARTICLE_ACTIVATION_METRICS_SQL = f"WITH {_METRICS_CTES} SELECT * FROM m"
FRACTION_BY_THRESHOLD_SQL = f"WITH {_METRICS_CTES} SELECT run_id, step, mode, act_frac_S FROM m"
FRACTION_INTERPOLATED_SQL = f"WITH {_METRICS_CTES} SELECT run_id, step, mode, act_frac_S_interp FROM m"
MARGINAL_RADIUS_SQL = f"WITH {_METRICS_CTES} SELECT run_id, step, mode, smallest_dry_radius_activated FROM m"
_VOLUME_ONLY = (
    f"WITH {_PARTICLES}, g AS (SELECT run_id, step, CAST(mode AS INTEGER) AS mode, sum(n) AS tot, {_VOLUME_AGGS} "
    "FROM pt GROUP BY run_id, step, mode) "
)
FRACTION_BY_VOLUME_SQL = _VOLUME_ONLY + "SELECT run_id, step, mode, CASE WHEN tot <> 0 THEN nvol / tot END AS act_frac_V FROM g"
GEOMETRIC_STATS_SQL = _VOLUME_ONLY + "SELECT run_id, step, mode, exp(lmean) AS wet_radius_mean, exp(lsd) AS wet_radius_stdev FROM g"
WITH_RADII_SQL = (
    f"WITH {_PARTICLES} SELECT run_id, step, drop_id, mode, "
    f"CASE WHEN {q.isnan('volume')} THEN NULL ELSE {_radius('volume')} END AS wet_radius, "
    f"CASE WHEN {q.isnan('dry_volume')} THEN NULL ELSE {_radius('dry_volume')} END AS dry_radius FROM pt"
)
WIDEN_MODES_SQL = (
    f"WITH {_METRICS_CTES} SELECT run_id, step, "
    + ", ".join(
        f"max(CASE WHEN mode = {i} THEN {f} END) AS mode_{i}_{f}" for i in range(1, 5) for f in MODE_METRICS
    )
    + " FROM m GROUP BY run_id, step"
)


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    steps, particles = (read_table(spark, data_dir, t) for t in ("parcel_steps", "particles"))
    return ops.activation_metrics(particles, series.running_peak(steps), rows=particles.count())


def _volume_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    particles = read_table(spark, data_dir, "particles")
    return ops.volume_metrics(particles, particles.count())


def particle_activation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six per-mode activation and size metrics of every step, in one aggregation pass."""
    return _metrics(spark, data_dir).drop("_blk")


def fraction_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted share of particles whose critical saturation is below the running threshold."""
    return _metrics(spark, data_dir).select("run_id", "step", "mode", "act_frac_S")


def fraction_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activated share interpolated across the threshold between the bracketing particles."""
    return _metrics(spark, data_dir).select("run_id", "step", "mode", "act_frac_S_interp")


def marginal_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry radius of the activated particle with the highest critical saturation."""
    return _metrics(spark, data_dir).select("run_id", "step", "mode", "smallest_dry_radius_activated")


def fraction_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted share of particles grown past their critical volume."""
    return _volume_metrics(spark, data_dir).select("run_id", "step", "mode", "act_frac_V")


def geometric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometric mean and deviation of wet radii per run, step and mode."""
    return _volume_metrics(spark, data_dir).select(
        "run_id", "step", "mode", "wet_radius_mean", "wet_radius_stdev"
    )


def with_radii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wet and dry radius of every distinct particle record."""
    particles = read_table(spark, data_dir, "particles")
    return ops.with_radii(particles, particles.count())


def widen_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-mode metrics turned into one row per (run_id, step) with mode_i columns."""
    return ops.widen_modes(_metrics(spark, data_dir))
