"""Streaming jobs: shard ingestion, the online peak monitor and campaign progress.

All read their input folder as a stream, run until all available input is
consumed (``availableNow``), and return the sink read back.  Their checkpoints
sit beside the sinks under the job's folder, so running the job again with the
same ``out_dir`` resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.functions.columns import modes_in
from cumulus.operators.series import design_limits
from cumulus.plans.assembly import APPEND_RUNS_SQL
from cumulus.plans.steps import _TRUNCATE_CTES
from cumulus.session import ship_package, work_dir
from cumulus.sources.runs import run_schema
from cumulus.sources.tables import read_table, read_table_stream
from cumulus.streaming import ingest, monitor, progress

# The stream's final table equals the shards appended in (written_at, shard) order.
INGEST_STREAM_SQL = APPEND_RUNS_SQL


def ingest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run shards ingested as a stream with simulation ids continuing across micro-batches."""
    root = out_dir or work_dir(spark, "ingest")
    schema = run_schema(modes_in(read_table(spark, data_dir, "run_shards").columns))
    stream = read_table_stream(spark, data_dir, "run_shards", schema)
    query = ingest.ingest_stream(spark, stream, f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return ingest.read_ingested(spark, f"{root}/table", schema)


PEAK_MONITOR_SQL = (
    f"WITH {_TRUNCATE_CTES}, "
    "pk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY (S IS NULL), S DESC, step) AS rn "
    "FROM kept) WHERE rn = 1) "
    "SELECT pk.run_id, pk.step, pk.time, pk.RH, pk.T, pk.p, pk.vapor_mix_ratio, pk.water_mix_ratio, pk.S AS S_max, "
    "pk.reached_z_max FROM pk JOIN stops USING (run_id) WHERE stops.stop_step IS NOT NULL"
)


def peak_monitor(spark: SparkSession, data_dir: str, patience: int | None = 5, out_dir: str | None = None) -> DataFrame:
    """Each run's peak row, emitted once by the streaming monitor when the run's stop rule fires."""
    ship_package(spark)
    monitor.keep_state_by_key(spark)
    root = out_dir or work_dir(spark, "peak-monitor")
    steps_schema = read_table(spark, data_dir, "parcel_steps").schema
    steps = read_table_stream(spark, data_dir, "parcel_steps", steps_schema)
    limits = design_limits(read_table(spark, data_dir, "designs"))
    peaks = monitor.peak_monitor(steps, limits, patience)
    query = (
        peaks.writeStream.format("parquet")
        .option("path", f"{root}/peaks")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(monitor.OUTPUT_SCHEMA).parquet(f"{root}/peaks")


CAMPAIGN_PROGRESS_SQL = (
    "WITH d AS (SELECT DISTINCT campaign, run_id FROM designs), "
    "o AS (SELECT run_id, bool_or(error IS NOT NULL) AS failed FROM run_outcomes GROUP BY run_id) "
    "SELECT campaign, count(*) AS planned, count(*) FILTER (failed = false) AS succeeded, "
    "count(*) FILTER (failed) AS failed, count(*) FILTER (failed IS NULL) AS pending "
    "FROM d LEFT JOIN o USING (run_id) GROUP BY campaign"
)


def campaign_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """How many planned runs of each campaign succeeded, failed or are still to come, as outcomes arrive.

    The inputs of failed runs are written apart, under ``failed_runs``.
    """
    root = out_dir or work_dir(spark, "campaign-progress")
    designs = read_table(spark, data_dir, "designs")
    schema = read_table(spark, data_dir, "run_outcomes").schema
    outcomes = read_table_stream(spark, data_dir, "run_outcomes", schema, max_files_per_trigger)
    progress.follow_campaigns(outcomes, designs, f"{root}/progress", f"{root}/checkpoint").awaitTermination()
    return progress.campaign_counts(designs, f"{root}/progress")
