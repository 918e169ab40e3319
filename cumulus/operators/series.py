"""Per-run time series: cleaning, running peaks, truncation and per-run picks.

A run's steps are keyed by ``(run_id, step)``.  Running aggregates are computed
as a blocked prefix scan: steps are cut into blocks of ``block`` consecutive
steps, each block is scanned on its own, and a small per-block summary carries
the maximum of all earlier blocks.  A run with a very long series is therefore
spread over many tasks instead of one.  Per-run picks (peak row, first saturated
step, last step) are plain ``max``/``min`` aggregates over structs, which Spark
combines map-side before shuffling, so hot runs cost no more than cold ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.columns import supersaturation

STEP_COLUMNS = ("run_id", "step", "time", "RH", "T", "p", "vapor_mix_ratio", "water_mix_ratio", "S_max")
STEP_VALUES = STEP_COLUMNS[2:]
DEFAULT_BLOCK = 1024
ROWS_PER_TASK = 200_000


def laid_out(table: DataFrame, rows: int, rows_per_task: int, *keys: str) -> DataFrame:
    """``table``, of ``rows`` rows, shuffled by ``keys`` into partitions that don't grow with it.

    A shuffle without a number of partitions would be merged to about one partition a core.
    """
    tasks = max(-(-rows // rows_per_task), table.sparkSession.sparkContext.defaultParallelism)
    return table.repartition(tasks, *keys)


def with_block(steps: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    return steps.withColumn("_blk", F.floor(F.col("step") / F.lit(block)).cast("long"))


def distinct_steps(steps: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per (run_id, step), laid out by (run_id, step block).

    Repeated rows are copies, so any one of them stands for all.  The single
    exchange on (run_id, block) also serves the block scans that follow.
    """
    blocked = with_block(steps.select(*STEP_COLUMNS), block)
    return laid_out(blocked, steps.count(), ROWS_PER_TASK, "run_id", "_blk").dropDuplicates(["run_id", "_blk", "step"])


def fill_supersaturation(steps: DataFrame) -> DataFrame:
    """S_max replaced by RH - 1 where it is null or NaN."""
    return steps.withColumn("S_max", supersaturation())


def prefix_max(df: DataFrame, value: Column, out: str, key: str = "run_id", order: str = "step") -> DataFrame:
    """Adds ``out`` = max of ``value`` over the key's rows up to and including this one.

    ``df`` must carry the ``_blk`` column of :func:`with_block`.  Nulls are ignored;
    the result is null until a non-null value occurs.  Values may be structs.
    """
    staged = df.withColumn("_pv", value)
    w_local = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.withColumn("_plocal", F.max("_pv").over(w_local))
    per_block = staged.groupBy(key, "_blk").agg(F.max("_pv").alias("_pblock"))
    w_blocks = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(key, "_blk", F.max("_pblock").over(w_blocks).alias("_pcarry"))
    joined = local.join(carry.hint("merge"), [key, "_blk"], "left")
    return joined.withColumn(out, F.greatest(F.col("_plocal"), F.col("_pcarry"))).drop("_pv", "_plocal", "_pcarry")


def running_peak(steps: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """(run_id, step, R) with R = 1 + the largest supersaturation so far, this step included."""
    clean = distinct_steps(steps, block).withColumn("_S", supersaturation())
    scanned = prefix_max(clean, F.col("_S"), "_P")
    return scanned.select("run_id", "step", (F.lit(1.0) + F.col("_P")).alias("R"))


def design_limits(designs: DataFrame) -> DataFrame:
    """Per run: updraft in m/s and the time limit z_max / velocity (one row per run_id)."""
    v = F.element_at("params", -3)
    velocity = F.when(F.col("log_units"), F.pow(F.lit(10.0), v)).otherwise(v)
    return (
        designs.dropDuplicates(["run_id"])
        .select("run_id", velocity.alias("velocity"), "z_max")
        .withColumn("t_max", F.try_divide(F.col("z_max"), F.col("velocity")))
    )


def per_block(clean: DataFrame, per_run: DataFrame, key: str = "run_id") -> DataFrame:
    """Joins per-run values onto rows laid out by (run_id, block) without moving those rows.

    The per-run table meets the small block index first; the result then joins
    the rows on (run_id, block), the layout they already have, so a run with a
    very long series is never gathered into one task.
    """
    blocks = clean.select(key, "_blk").distinct()
    return clean.join(blocks.join(per_run, key), [key, "_blk"])


def stop_steps(
    steps: DataFrame, designs: DataFrame, patience: int | None = 5, block: int = DEFAULT_BLOCK
) -> tuple[DataFrame, DataFrame]:
    """The cleaned steps of designed runs, and per run its stop step and whether time stopped it.

    A step stops the run if its time exceeds t_max (checked first), or if the
    running peak is positive and was first reached at least ``patience`` steps
    earlier.  ``patience=None`` turns the peak rule off.
    """
    limits = design_limits(designs).select("run_id", "t_max")
    clean = distinct_steps(steps, block).withColumn("_S", supersaturation())
    # Running max of (S, -step): the peak so far and, on ties, the first step reaching it.
    best = F.when(F.col("_S").isNotNull(), F.struct(F.col("_S").alias("s"), (-F.col("step")).alias("neg_step")))
    scanned = per_block(prefix_max(clean, best, "_best"), limits)
    by_time = F.col("time") > F.col("t_max")
    stop = by_time
    if patience is not None:
        by_peak = (F.col("_best.s") > 0) & ((F.col("step") + F.col("_best.neg_step")) >= F.lit(patience))
        stop = by_time | F.coalesce(by_peak, F.lit(False))
    flagged = scanned.withColumn("_stop", F.coalesce(stop, F.lit(False))).withColumn("_by_time", F.coalesce(by_time, F.lit(False)))
    first_stop = F.min(F.when(F.col("_stop"), F.struct(F.col("step").alias("step"), F.col("_by_time").alias("by_time"))))
    # Per block first, on the rows' own layout; then per run over the few block rows.
    per_run = (
        flagged.groupBy("run_id", "_blk").agg(first_stop.alias("_first"))
        .groupBy("run_id").agg(F.min("_first").alias("_first"))
        .select(
            "run_id",
            F.col("_first.step").alias("stop_step"),
            F.coalesce(F.col("_first.by_time"), F.lit(False)).alias("reached_z_max"),
        )
    )
    return flagged.drop("_stop", "_by_time", "_best", "t_max"), per_run


def truncate_after_peak(
    steps: DataFrame, designs: DataFrame, patience: int | None = 5, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Steps up to and including each run's stop step (all if none), with reached_z_max."""
    clean, per_run = stop_steps(steps, designs, patience, block)
    kept = per_block(clean, per_run).where(F.col("stop_step").isNull() | (F.col("step") <= F.col("stop_step")))
    return kept.select(*STEP_COLUMNS, "reached_z_max", "_S")


def _peak_struct(s: Column) -> Column:
    # Largest S first, then the earliest step; a run with no S keeps its earliest step.
    return F.struct(
        s.isNotNull().alias("has_s"),
        s.alias("s"),
        (-F.col("step")).alias("neg_step"),
        *[F.col(c) for c in STEP_VALUES if c != "S_max"],
    )


def _unpack_peak(col: str) -> list[Column]:
    return [
        (-F.col(f"{col}.neg_step")).alias("step"),
        *[F.col(f"{col}.{c}").alias(c) for c in STEP_VALUES if c != "S_max"],
        F.col(f"{col}.s").alias("S_max"),
    ]


def peak_rows(steps: DataFrame) -> DataFrame:
    """Each run's whole step row at its largest supersaturation; S_max holds that value.

    Repeated rows cannot change a max, so no de-duplication pass is needed.
    """
    s = supersaturation()
    picked = steps.groupBy("run_id").agg(F.max(_peak_struct(s)).alias("_pk"))
    return picked.select("run_id", *_unpack_peak("_pk"))


def first_saturation(steps: DataFrame, s: Column | None = None) -> DataFrame:
    """T and p at each run's lowest step with S >= 0 (null when none)."""
    s = supersaturation() if s is None else s
    first = steps.groupBy("run_id").agg(
        F.min(F.when(s >= 0, F.struct("step", "T", "p"))).alias("_fs")
    )
    return first.select(
        "run_id", F.col("_fs.T").alias("saturation_temperature"), F.col("_fs.p").alias("saturation_pressure")
    )


def run_peak_summary(steps: DataFrame, designs: DataFrame, patience: int | None = 5) -> DataFrame:
    """Per run: the peak row of its truncated steps, first saturation and the height-limit flag."""
    kept = truncate_after_peak(steps, designs, patience)
    s = F.col("_S")
    summary = kept.groupBy("run_id").agg(
        F.max(_peak_struct(s)).alias("_pk"),
        F.min(F.when(s >= 0, F.struct("step", "T", "p"))).alias("_fs"),
        F.first("reached_z_max").alias("reached_z_max"),
    )
    return summary.select(
        "run_id",
        *_unpack_peak("_pk"),
        F.col("_fs.T").alias("saturation_temperature"),
        F.col("_fs.p").alias("saturation_pressure"),
        "reached_z_max",
    )


def final_values(steps: DataFrame, value: Column | None = None) -> DataFrame:
    """Each run's highest step and the value there (S by default)."""
    value = supersaturation() if value is None else value
    last = steps.groupBy("run_id").agg(F.max(F.struct(F.col("step"), value.alias("v"))).alias("_l"))
    return last.select("run_id", F.col("_l.step").alias("last_step"), F.col("_l.v").alias("value"))


def height_profile(steps: DataFrame, designs: DataFrame) -> DataFrame:
    """Per step of a designed run: height = updraft speed x time, and S."""
    limits = design_limits(designs).select("run_id", "velocity")
    clean = distinct_steps(steps)
    return per_block(clean, limits).select(
        "run_id", "step", (F.col("velocity") * F.col("time")).alias("height"), supersaturation().alias("value")
    )
