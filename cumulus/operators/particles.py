"""Particle reductions: activation and size metrics per run, step and mode.

Particles are laid out once by (run_id, step).  That single exchange serves the
de-duplication on (run_id, step, drop_id), the match with the per-step threshold
and the aggregation by (run_id, step, mode): all three are clustered on a
superset of (run_id, step).  A step holds at most a few thousand particles, so no
group is large even when one run holds a big share of all rows.

Where the number of records is given, the exchange has enough partitions to bound
each one's memory, and it keeps blocks of a few neighbouring steps together, in the
column ``_blk``.  A particle has the same weight, dry size and critical values at
every step, so neighbouring steps compress to far fewer shuffled bytes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.columns import MAX_MODES, MODE_METRICS
from cumulus.operators.series import laid_out, with_block

PARTICLE_KEY = ("run_id", "step", "drop_id")
METRIC_KEY = ("run_id", "step", "mode")
# Fewer than for steps: blocks fill partitions less evenly, and rows carry their block.
ROWS_PER_TASK = 160_000
STEPS_PER_BLOCK = 16


def radius_from_volume(volume: Column) -> Column:
    """(3 V / 4 pi)^(1/3); NaN or null volume gives null."""
    v = F.nanvl(volume, F.lit(None).cast("double"))
    return F.cbrt(F.lit(3.0 / (4.0 * math.pi)) * v)


def _by_block(table: DataFrame, rows: int) -> DataFrame:
    return laid_out(with_block(table, STEPS_PER_BLOCK), rows, ROWS_PER_TASK, "run_id", "_blk")


def _keys(table: DataFrame, *names: str) -> list[str]:
    """``names``, the first of which is run_id, with the step block of a table laid out by it."""
    return [names[0], *(["_blk"] if "_blk" in table.columns else []), *names[1:]]


def _changing_first(particles: DataFrame) -> DataFrame:
    """The columns whose values change at every step side by side, ahead of those that repeat.

    A row then differs from the same particle's row of the step before in one place
    only, which the compression of a shuffle makes good use of.
    """
    changing = [c for c in ("run_id", "step", "volume") if c in particles.columns]
    return particles.select(*changing, *[c for c in particles.columns if c not in changing])


def distinct_particles(particles: DataFrame, rows: int = 0) -> DataFrame:
    """One row per (run_id, step, drop_id), laid out by (run_id, step).

    ``rows`` is the number of records, if known: partitions then stay of bounded size,
    and the layout is by (run_id, ``_blk``).
    """
    spread = _by_block(_changing_first(particles), rows) if rows else particles.repartition("run_id", "step")
    return spread.dropDuplicates(_keys(spread, *PARTICLE_KEY))


def with_radii(particles: DataFrame, rows: int = 0) -> DataFrame:
    """Wet and dry radius of every distinct particle record."""
    return distinct_particles(particles, rows).select(
        "run_id",
        "step",
        "drop_id",
        "mode",
        radius_from_volume(F.col("volume")).alias("wet_radius"),
        radius_from_volume(F.col("dry_volume")).alias("dry_radius"),
    )


def _volume_aggs() -> list[Column]:
    vol = F.col("volume")
    valid_vol = vol.isNotNull() & ~F.isnan(vol)
    log_r = F.when(valid_vol & (vol > 0), F.log(radius_from_volume(vol)))
    return [
        F.sum(F.when(valid_vol & (F.col("critical_volume") < vol), F.col("n")).otherwise(F.lit(0.0))).alias("_n_vol"),
        F.avg(log_r).alias("_log_mean"),
        F.stddev_samp(log_r).alias("_log_sd"),
    ]


def _threshold_aggs() -> list[Column]:
    c, r = F.col("critical_saturation"), F.col("R")
    active = F.coalesce(c < r, F.lit(False))
    inactive = F.coalesce(c >= r, F.lit(False))
    return [
        F.first("R", ignorenulls=True).alias("_R"),
        F.sum(F.when(active, F.col("n")).otherwise(F.lit(0.0))).alias("_n_active"),
        # On its own too, so that a share without the dry radius leaves dry volumes unread.
        F.max(F.when(active, c)).alias("_lo_c"),
        # Highest active critical saturation; ties go to the lowest drop_id.
        F.max(F.when(active, F.struct(c.alias("c"), (-F.col("drop_id")).alias("neg_id"), F.col("dry_volume").alias("dv")))).alias("_lo"),
        # Lowest inactive critical saturation; ties go to the lowest drop_id.
        F.min(F.when(inactive, F.struct(c.alias("c"), F.col("drop_id").alias("id"), F.col("n").alias("n")))).alias("_hi"),
    ]


def _finish(grouped: DataFrame, skip_zero_id: bool) -> DataFrame:
    total = F.col("_n_total")
    r = F.col("_R")
    frac_s = F.when(r.isNotNull(), F.try_divide(F.col("_n_active"), total))
    lo_c, hi_c = F.col("_lo_c"), F.col("_hi.c")
    bracketed = lo_c.isNotNull() & F.col("_hi").isNotNull()
    if skip_zero_id:
        bracketed = bracketed & (F.col("_lo.neg_id") != 0) & (F.col("_hi.id") != 0)
    interp = F.try_divide(F.col("_n_active") + F.col("_hi.n") * F.try_divide(r - lo_c, hi_c - lo_c), total)
    return grouped.select(
        *_keys(grouped, *METRIC_KEY),
        frac_s.alias("act_frac_S"),
        F.when(bracketed & r.isNotNull(), interp).otherwise(frac_s).alias("act_frac_S_interp"),
        F.try_divide(F.col("_n_vol"), total).alias("act_frac_V"),
        radius_from_volume(F.col("_lo.dv")).alias("smallest_dry_radius_activated"),
        F.exp(F.col("_log_mean")).alias("wet_radius_mean"),
        F.exp(F.col("_log_sd")).alias("wet_radius_stdev"),
    )


def _with_thresholds(distinct: DataFrame, limits: DataFrame, rows: int) -> DataFrame:
    """Particles laid out by step block with the ``R`` of their step; those of steps without one are left out.

    Thresholds are laid out alike and meet the particles in a window over each step.
    A join on (run_id, step) would shuffle all particles again.
    """
    marked = _by_block(limits.withColumn("_limit", F.lit(True)), rows)
    # Ordered by mode, so that the aggregation by mode needs no other sort.
    whole_step = (
        Window.partitionBy("run_id", "_blk", "step")
        .orderBy("mode")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        distinct.unionByName(marked, allowMissingColumns=True)
        .where(F.col("run_id").isNotNull() & F.col("step").isNotNull())
        .withColumns({"R": F.max("R").over(whole_step), "_known": F.max("_limit").over(whole_step)})
        .where(F.col("_limit").isNull() & F.col("_known"))
    )


def activation_metrics(particles: DataFrame, thresholds: DataFrame, skip_zero_id: bool = False, rows: int = 0) -> DataFrame:
    """The six per-mode metrics of each (run_id, step) that has a threshold R.

    ``thresholds`` has one row per (run_id, step) with ``R``; particles of steps
    without one are left out.  All metrics come from one aggregation pass.  With
    ``rows``, the number of particle records, the result keeps its layout column ``_blk``.
    """
    distinct = distinct_particles(particles, rows)
    limits = thresholds.select("run_id", "step", "R")
    if rows:
        matched = _with_thresholds(distinct, limits, rows)
    else:
        # Merged: there is a threshold for every step, too many to hold in each task.
        matched = distinct.join(limits.hint("merge"), ["run_id", "step"])
    grouped = matched.groupBy(*_keys(matched, *METRIC_KEY)).agg(
        F.sum("n").alias("_n_total"), *_threshold_aggs(), *_volume_aggs()
    )
    return _finish(grouped, skip_zero_id)


def volume_metrics(particles: DataFrame, rows: int = 0) -> DataFrame:
    """act_frac_V and the geometric wet-radius statistics; these need no threshold."""
    distinct = distinct_particles(particles, rows)
    grouped = distinct.groupBy(*_keys(distinct, *METRIC_KEY)).agg(F.sum("n").alias("_n_total"), *_volume_aggs())
    return grouped.select(
        *METRIC_KEY,
        F.try_divide(F.col("_n_vol"), F.col("_n_total")).alias("act_frac_V"),
        F.exp(F.col("_log_mean")).alias("wet_radius_mean"),
        F.exp(F.col("_log_sd")).alias("wet_radius_stdev"),
    )


def widen_modes(metrics: DataFrame, max_modes: int = MAX_MODES, fields=MODE_METRICS) -> DataFrame:
    """One row per (run_id, step) with ``mode_{i}_{metric}`` columns; absent modes are null."""
    aggs = [
        F.max(F.when(F.col("mode") == i, F.col(f))).alias(f"mode_{i}_{f}")
        for i in range(1, max_modes + 1)
        for f in fields
    ]
    return metrics.groupBy(*_keys(metrics, "run_id", "step")).agg(*aggs).drop("_blk")
