"""Jobs that assemble run datasets: merge shards, split, write, append and subsample.

Writing jobs place their output under a fresh folder below the session's
checkpoint folder unless ``out_dir`` is given, and return the written table
read back, so the result is what a later job would see.  Input tables are
never modified or deleted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.columns import MAX_MODES, modes_in
from cumulus.operators import runs as ops
from cumulus.operators.sampling import exact_split as split_rows
from cumulus.operators.sampling import repeated_subsample as subsample
from cumulus.plans import sqltext as q
from cumulus.session import work_dir
from cumulus.sources.runs import append_runs as append_batches
from cumulus.sources.runs import read_appended, read_written_runs, run_columns, run_schema, write_runs as write_table
from cumulus.sources.tables import read_table

RUN_COLUMNS = run_schema(MAX_MODES).fieldNames()
_COLS = ", ".join(RUN_COLUMNS)


def stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored run rows with the run layout's columns, for as many modes as the table has."""
    runs = read_table(spark, data_dir, "run_shards")
    return runs.select(*run_columns(modes_in(runs.columns)))


def _offsets_sql(order: str) -> str:
    return (
        "offs AS (SELECT shard, coalesce(sum(mx + 1) OVER (ORDER BY "
        + order
        + " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off "
        "FROM (SELECT shard, max(simulation_id) AS mx, min(written_at) AS wa FROM run_shards GROUP BY shard))"
    )


def _rebased_select(alias: str = "r") -> str:
    return ", ".join(
        f"CAST({alias}.simulation_id + o.off AS BIGINT) AS simulation_id" if c == "simulation_id" else f"{alias}.{c}"
        for c in RUN_COLUMNS
    )


# --- merge_run_shards -------------------------------------------------------

MERGE_RUN_SHARDS_SQL = (
    f"WITH {_offsets_sql('shard')} SELECT {_rebased_select()} FROM run_shards r JOIN offs o USING (shard)"
)


def merge_run_shards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All shards in one table, ids rebased to continue across shards in name order, written once.

    The per-shard offsets come from a one-row-per-shard summary; every input row
    is kept and only its id is shifted.
    """
    runs = stored_runs(spark, data_dir)
    target = f"{out_dir or work_dir(spark, 'merged-runs')}/runs"
    ops.merge_shards(runs).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# --- exact_split / split_runs_train_test ------------------------------------


def exact_split(spark: SparkSession, data_dir: str, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Every stored row with its subset: exactly floor(n * fraction) rows are 'train'."""
    runs = stored_runs(spark, data_dir)
    return split_rows(runs, fraction, seed).select("shard", "simulation_id", "subset")


def split_runs_train_test(
    spark: SparkSession, data_dir: str, fraction: float = 0.8, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """The merged run table cut into train and test parts of exact sizes, both written.

    The split comes before any validity filter, so invalid rows are split too.
    """
    runs = stored_runs(spark, data_dir)
    split = split_rows(ops.merge_shards(runs), fraction, seed)
    target = out_dir or work_dir(spark, "train-test")
    split.write.mode("overwrite").partitionBy("subset").parquet(f"{target}/split")
    stored = spark.read.parquet(f"{target}/split")
    return stored.select(*runs.columns, "subset")


def split_parts(spark: SparkSession, data_dir: str, fraction: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows of the merged table, split and written once for all that reads them."""
    runs = stored_runs(spark, data_dir)
    split = split_rows(ops.merge_shards(runs), fraction, seed)
    target = f"{work_dir(spark, 'split')}/runs"
    split.write.partitionBy("subset").parquet(target)
    stored = spark.read.parquet(target)
    return tuple(stored.where(F.col("subset") == s).select(*runs.columns) for s in ("train", "test"))


# --- write_runs -------------------------------------------------------------

WRITE_RUNS_SQL = f"SELECT {_COLS} FROM run_shards"


def write_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The run table written as headered text and as Parquet, replacing the targets; the text copy read back."""
    runs = stored_runs(spark, data_dir)
    target = out_dir or work_dir(spark, "written-runs")
    write_table(runs, f"{target}/csv", fmt="csv")
    write_table(runs, f"{target}/parquet", fmt="parquet")
    return read_written_runs(spark, f"{target}/csv", runs.schema, fmt="csv")


# --- append_runs ------------------------------------------------------------

APPEND_RUNS_SQL = (
    f"WITH {_offsets_sql('wa, shard')} SELECT {_rebased_select()} FROM run_shards r JOIN offs o USING (shard)"
)


def append_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shards appended one batch at a time, in order of write time then name, with ids shifted past the target's.

    One pass gives every shard's size and largest id, and one lays the rows out by shard,
    so that each append reads only its own rows.  One row per shard reaches the driver.
    """
    runs = stored_runs(spark, data_dir)
    facts = [F.min("written_at").alias("wa"), F.count(F.lit(1)).alias("n"), F.max("simulation_id").alias("largest")]
    order = runs.groupBy("shard").agg(*facts).orderBy("wa", "shard").collect()
    root = out_dir or work_dir(spark, "appended-runs")
    target, staged = f"{root}/runs", f"{root}/by_shard"
    numbers = spark.createDataFrame([(r["shard"], i) for i, r in enumerate(order)], "shard string, batch int")
    # In ranges, so that a shard has few files and a large one is still written by several tasks.
    laid_out = runs.join(F.broadcast(numbers), "shard").repartitionByRange("batch", "simulation_id")
    laid_out.select(*runs.columns, "batch").write.mode("overwrite").partitionBy("batch").parquet(staged)
    batches = [partial(spark.read.schema(runs.schema).parquet, f"{staged}/batch={i}") for i in range(len(order))]
    append_batches(spark, batches, target, runs.schema, [(r["n"], r["largest"]) for r in order])
    return read_appended(spark, target, runs.schema)


# --- repeated_subsample -----------------------------------------------------


def calibration_pool(runs: DataFrame, label: str = ops.DEFAULT_LABEL) -> DataFrame:
    """Distinct (shard, simulation_id) of valid one-mode rows with a label."""
    rows = ops.with_mode_count(ops.valid_runs(runs))
    lab = F.nanvl(F.col(label), F.lit(None).cast("double"))
    return rows.where((F.col("num_modes") == 1) & lab.isNotNull()).select("shard", "simulation_id").distinct()


def repeated_subsample(
    spark: SparkSession, data_dir: str, k: int = 200, repeats: int = 100, seed: int = 42
) -> DataFrame:
    """``repeats`` independent samples of exactly min(k, pool size) calibration runs each."""
    pool = calibration_pool(read_table(spark, data_dir, "run_shards"))
    return subsample(pool, ["shard", "simulation_id"], k=k, repeats=repeats, seed=seed)


POOL_SQL = (
    f"SELECT DISTINCT shard, simulation_id FROM run_shards WHERE {q.valid()} AND {q.mode_count()} = 1 "
    f"AND {q.nn('mode_1_act_frac_S_interp')} IS NOT NULL"
)

REPEATED_SUBSAMPLE_SQL = (
    f"WITH pool AS ({POOL_SQL}), pairs AS (SELECT s.range AS sample_id, pool.* FROM pool, range(1, 101) s), "
    f"ranked AS (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY "
    f"{q.keyed_uniform(42, 'sample_id', 'shard', 'simulation_id')}, shard, simulation_id) AS r FROM pairs) "
    "SELECT CAST(sample_id AS INTEGER) AS sample_id, shard, simulation_id FROM ranked WHERE r <= 200"
)
