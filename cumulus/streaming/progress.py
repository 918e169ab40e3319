"""Live counts of planned, succeeded, failed and pending runs per campaign.

Outcomes arrive as a stream, in any order and more than once.  A run's first outcome is
kept as its state, so later copies change nothing.  Every micro-batch turns its new
outcomes into changes of the campaigns' counts and writes them under the batch's own
number: a batch that is repeated after a failure replaces what it wrote.  The counts at
any time are the sums of all changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cumulus.operators.design import decode_units, well_formed

CHANGES = "campaign string, succeeded long, failed long, batch_id long"


def first_outcomes(outcomes: DataFrame) -> DataFrame:
    """Each run's outcome as it arrives first: (run_id, failed); one state entry per run."""
    return outcomes.select("run_id", F.col("error").isNotNull().alias("failed"), "error").dropDuplicates(["run_id"])


def record_batch(found: DataFrame, batch_id: int, designs: DataFrame, target: str) -> None:
    """Writes one micro-batch's changes of the counts, and the inputs of its failed runs."""
    spark = found.sparkSession
    runs = designs.select("run_id", "campaign").dropDuplicates(["run_id"])
    found.join(runs, "run_id").write.mode("overwrite").parquet(f"{target}/outcomes/batch_id={batch_id}")
    known = spark.read.schema("run_id long, failed boolean, error string, campaign string").parquet(f"{target}/outcomes/batch_id={batch_id}")
    counts = known.groupBy("campaign").agg(F.count_if(~F.col("failed")).alias("succeeded"), F.count_if("failed").alias("failed"))
    counts.write.mode("overwrite").parquet(f"{target}/changes/batch_id={batch_id}")
    failed = decode_units(well_formed(designs)).join(known.where("failed").select("run_id", "campaign", "error"), "run_id")
    failed.write.mode("overwrite").parquet(f"{target}/failed_runs/batch_id={batch_id}")


def follow_campaigns(outcomes: DataFrame, designs: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Starts following ``outcomes``; a restart with the same checkpoint goes on after the last batch."""
    return (
        first_outcomes(outcomes)
        .writeStream.foreachBatch(lambda batch, number: record_batch(batch, number, designs, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def campaign_counts(designs: DataFrame, target: str) -> DataFrame:
    """Planned, succeeded, failed and pending runs of every campaign, from all changes written so far."""
    planned = designs.groupBy("campaign").agg(F.count_distinct("run_id").alias("planned"))
    changes = designs.sparkSession.read.schema(CHANGES).parquet(f"{target}/changes")
    done = changes.groupBy("campaign").agg(F.sum("succeeded").alias("succeeded"), F.sum("failed").alias("failed"))
    out = planned.join(done, "campaign", "left").fillna(0, ["succeeded", "failed"])
    return out.select("campaign", "planned", "succeeded", "failed", (F.col("planned") - F.col("succeeded") - F.col("failed")).alias("pending"))
