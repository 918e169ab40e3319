"""Run outcomes: metadata on every step, success or failure, cleaned error text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.operators.series import STEP_COLUMNS, distinct_steps, per_block

OUTCOME_COLUMNS = ("run_id", "solver", "reached_z_max", "wall_time", "error")
# Leading and trailing runs of straight quote characters; \A and \z anchor at the
# very ends so a final line break is never treated as the end of the text.
QUOTE_RUNS = r"""\A["']+|["']+\z"""


def attach_metadata(outcomes: DataFrame, steps: DataFrame) -> DataFrame:
    """One row per (run_id, step) of runs with an outcome; a run without steps keeps one row.

    Steps keep their (run_id, block) layout and meet the per-run outcome rows
    through the block index, so a very long run is not gathered in one task;
    stepless runs are found from the per-run list of step owners, so the large
    table is never the preserved side of an outer join.
    """
    meta = outcomes.select(*OUTCOME_COLUMNS).dropDuplicates(["run_id"])
    clean = distinct_steps(steps)
    with_steps = per_block(clean, meta).drop("_blk")
    owners = steps.select("run_id").distinct()
    stepless = meta.join(owners, "run_id", "left_anti")
    for c in STEP_COLUMNS[1:]:
        stepless = stepless.withColumn(c, F.lit(None).cast(clean.schema[c].dataType))
    return with_steps.unionByName(stepless).select(*OUTCOME_COLUMNS, *STEP_COLUMNS[1:])


def clean_error(error: str = "error"):
    """Strips leading and trailing quote runs, nothing else."""
    return F.regexp_replace(F.col(error), QUOTE_RUNS, "")


def route_outcomes(attached: DataFrame) -> DataFrame:
    """Marks each row 'ok' or 'failed' and cleans the error text of failed runs."""
    outcome = F.when(F.col("error").isNull(), F.lit("ok")).otherwise(F.lit("failed"))
    return attached.select(
        "run_id",
        outcome.alias("outcome"),
        "solver",
        "reached_z_max",
        "wall_time",
        clean_error().alias("error"),
        *STEP_COLUMNS[1:],
    )
