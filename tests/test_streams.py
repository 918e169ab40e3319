"""Streams match their batch forms across micro-batches, restarts and replays."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cumulus.operators import runs as run_ops
from cumulus.operators import series
from cumulus.plans import streams
from cumulus.sources.runs import run_schema
from cumulus.streaming import ingest, monitor


def _multiset(df):
    def norm(v):
        return None if isinstance(v, float) and v != v else v

    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def _split_files(spark, frame, folder, groups):
    """Writes each group of rows as its own file, in order, with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, g in enumerate(groups):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(frame.where(g).toArrow(), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def test_ingest_survives_restart_and_replay(spark, data_root_dir, tmp_path):
    schema = run_schema()
    runs = spark.read.schema(schema).parquet(f"{data_root_dir}/odd/run_shards.parquet")
    order = [r["shard"] for r in runs.groupBy("shard").agg(F.min("written_at").alias("w")).orderBy("w", "shard").collect()]
    src = str(tmp_path / "src")
    _split_files(spark, runs, src, [F.col("shard") == s for s in order[:3]])
    target, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")

    def run_once():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        ingest.ingest_stream(spark, stream, target, ckpt).awaitTermination()

    run_once()
    # Replaying the last micro-batch must not add its rows twice.
    last = runs.where(F.col("shard") == order[2])
    ingest.ingest_batch(spark, last, 2, target)
    _split_files(spark, runs, src + "_more", [F.col("shard") == s for s in order[3:]])
    for name in sorted(os.listdir(src + "_more")):
        os.rename(os.path.join(src + "_more", name), os.path.join(src, f"z{name}"))
    run_once()
    got = ingest.read_ingested(spark, target, schema)
    batch = run_ops.merge_shards(runs.withColumn("_w", F.col("written_at")), order=("_w",)).drop("_w")
    assert _multiset(got) == _multiset(batch.select(*schema.fieldNames()))


def test_shard_split_over_batches_keeps_its_offset(spark, tmp_path):
    schema = "shard string, simulation_id long, written_at timestamp"
    when = datetime.datetime(2026, 2, 1)
    target = str(tmp_path)

    def batch(number, *rows):
        ingest.ingest_batch(spark, spark.createDataFrame([(s, i, when) for s, i in rows], schema), number, target)

    batch(0, ("a", 0), ("a", 7))
    batch(1, ("a", 3), ("a", 9), ("b", 0))
    batch(2, ("a", 5), ("c", 1))
    got = spark.read.parquet(f"{target}/data").select("shard", "simulation_id").collect()
    assert sorted(map(tuple, got)) == [("a", 0), ("a", 3), ("a", 5), ("a", 7), ("a", 9), ("b", 10), ("c", 12)]
    with pytest.raises(ValueError, match="later shards"):
        batch(3, ("a", 10))


@pytest.mark.parametrize("latest_first", [False, True])
def test_peak_monitor_matches_batch(spark, data_root_dir, tmp_path, latest_first):
    folder = f"{data_root_dir}/odd"
    steps = spark.read.parquet(f"{folder}/parcel_steps.parquet")
    designs = spark.read.parquet(f"{folder}/designs.parquet")
    src = str(tmp_path / "steps")
    # Files cut by arrival time, read in that order or the reverse.
    cuts = steps.selectExpr("percentile_approx(received_at, array(0.33, 0.66))").first()[0]
    at = F.col("received_at")
    parts = [at < F.lit(cuts[0]), (at >= F.lit(cuts[0])) & (at < F.lit(cuts[1])), at >= F.lit(cuts[1])]
    _split_files(spark, steps, src, parts[::-1] if latest_first else parts)
    stream = spark.readStream.schema(steps.schema).option("maxFilesPerTrigger", 1).parquet(src)
    monitor.keep_state_by_key(spark)
    peaks = monitor.peak_monitor(stream, series.design_limits(designs))
    q = (
        peaks.writeStream.format("parquet").option("path", str(tmp_path / "out"))
        .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    got = spark.read.schema(monitor.OUTPUT_SCHEMA).parquet(str(tmp_path / "out"))
    _, stops = series.stop_steps(steps, designs)
    fired = stops.where(F.col("stop_step").isNotNull()).select("run_id")
    expected = series.run_peak_summary(steps, designs).join(fired, "run_id", "left_semi")
    assert _multiset(got) == _multiset(expected.select(*monitor.OUTPUT_SCHEMA.fieldNames()))


def test_peak_monitor_resumes_after_restart(spark, data_root_dir, tmp_path):
    folder = f"{data_root_dir}/odd"
    steps = spark.read.parquet(f"{folder}/parcel_steps.parquet")
    designs = spark.read.parquet(f"{folder}/designs.parquet")
    src, more = str(tmp_path / "steps"), str(tmp_path / "later")
    # The first run sees the earlier half of the arrivals, the restarted run the rest.
    cut = steps.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    _split_files(spark, steps, src, [F.col("received_at") < F.lit(cut)])
    _split_files(spark, steps, more, [F.col("received_at") >= F.lit(cut)])

    def run_once():
        stream = spark.readStream.schema(steps.schema).parquet(src)
        monitor.keep_state_by_key(spark)
        peaks = monitor.peak_monitor(stream, series.design_limits(designs))
        q = (
            peaks.writeStream.format("parquet").option("path", str(tmp_path / "out"))
            .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start()
        )
        q.awaitTermination()

    run_once()
    for name in os.listdir(more):
        os.rename(os.path.join(more, name), os.path.join(src, f"z{name}"))
    run_once()
    got = spark.read.schema(monitor.OUTPUT_SCHEMA).parquet(str(tmp_path / "out"))
    _, stops = series.stop_steps(steps, designs)
    fired = stops.where(F.col("stop_step").isNotNull()).select("run_id")
    expected = series.run_peak_summary(steps, designs).join(fired, "run_id", "left_semi")
    assert got.count() == got.select("run_id").distinct().count()
    assert _multiset(got) == _multiset(expected.select(*monitor.OUTPUT_SCHEMA.fieldNames()))


def test_campaign_counts_ignore_arrival_order_and_restarts(spark, tmp_path):
    # Invented designs and outcomes, with repeats, an unknown run and an empty error text.
    data = tmp_path / "tables"
    runs = [(1, "a"), (2, "a"), (2, "a"), (3, "a "), (4, "b"), (5, "b")]
    params = [1e8, 1e-7, 1.5, 0.5, 1.0, 280.0, 9e4]
    spark.createDataFrame([(r, c, 1, params, False) for r, c in runs], "run_id long, campaign string, num_modes int, params array<double>, log_units boolean").write.parquet(f"{data}/designs.parquet")
    batches = [[(1, None), (4, "")], [(1, None), (9, None)], [(2, "stopped"), (4, "")]]
    schema = "run_id long, error string"
    expected = {("a", 2, 1, 1, 0), ("a ", 1, 0, 0, 1), ("b", 2, 0, 1, 1)}
    for n, order in enumerate([[0, 1, 2], [2, 1, 0]]):
        folder = tmp_path / f"in{n}"
        spark.read.parquet(f"{data}/designs.parquet").write.parquet(f"{folder}/designs.parquet")
        for i in order:
            spark.createDataFrame(batches[i], schema).coalesce(1).write.mode("append").parquet(f"{folder}/run_outcomes.parquet")
            out = streams.campaign_progress(spark, str(folder), out_dir=str(tmp_path / f"out{n}"), max_files_per_trigger=1)
        assert {tuple(r) for r in out.collect()} == expected
        failed = spark.read.parquet(f"{tmp_path}/out{n}/progress/failed_runs").collect()
        assert {(r["run_id"], r["error"]) for r in failed} == {(2, "stopped"), (4, "")} and len(failed) == 2
