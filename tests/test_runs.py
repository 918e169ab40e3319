"""Run-table scans check the layout and reject tables that do not match it."""

from __future__ import annotations

from threading import Barrier

import pytest
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cumulus.sources.runs import append_runs, read_appended, read_runs, run_schema


def test_layout_mismatch_is_rejected(spark, data_root_dir, tmp_path):
    runs = spark.read.parquet(f"{data_root_dir}/sf0.001/run_shards.parquet")
    # Made-up damage for the test: one column missing, then two columns swapped.
    runs.drop("S_max").write.parquet(str(tmp_path / "missing"))
    cols = runs.columns
    i, j = cols.index("velocity"), cols.index("initial_temperature")
    cols[i], cols[j] = cols[j], cols[i]
    runs.select(*cols).write.parquet(str(tmp_path / "swapped"))
    for name in ("missing", "swapped"):
        with pytest.raises(ValueError):
            read_runs(spark, str(tmp_path / name))


def test_text_round_trip_keeps_rows(spark, data_root_dir, tmp_path):
    from cumulus.sources.runs import read_written_runs, write_runs

    runs = spark.read.schema(run_schema()).parquet(f"{data_root_dir}/odd/run_shards.parquet")
    write_runs(runs, str(tmp_path / "csv"), fmt="csv")
    write_runs(runs, str(tmp_path / "csv"), fmt="csv")
    back = read_written_runs(spark, str(tmp_path / "csv"), runs.schema)
    # Writing twice replaces the target, and the rows come back exactly (NaN included).
    assert back.exceptAll(runs).count() == 0 and runs.exceptAll(back).count() == 0
    loaded = read_runs(spark, str(tmp_path / "csv"), fmt="csv")
    assert loaded.count() == runs.count() and "num_modes" in loaded.columns


def test_batches_are_appended_at_once_with_ids_in_order(spark, tmp_path):
    schema = StructType([StructField("simulation_id", LongType()), StructField("velocity", DoubleType())])
    both = Barrier(2, timeout=60)

    def batch(rows, wait=False):
        def made():
            if wait:
                both.wait()
            return spark.createDataFrame(rows, schema)

        return made

    target = str(tmp_path / "runs")
    assert append_runs(spark, [batch([(0, 1.0), (4, 1.0)], True), batch([]), batch([(2, 2.0)], True)], target, schema, [(2, 4), (0, None), (1, 2)]) == 2
    assert append_runs(spark, [batch([(1, 3.0), (1, 3.0)])], target, schema, [(2, 1)]) == 1
    assert sorted(map(tuple, read_appended(spark, target, schema).collect())) == [(0, 1.0), (4, 1.0), (7, 2.0), (9, 3.0), (9, 3.0)]
