"""Jobs that calibrate the closed-form baseline against one-mode runs.

The calibration draws many subsamples of valid one-mode runs, gives each its
own prior ensemble of the six coefficients, and moves all ensembles together
through rounds of scoring and Kalman updates.  Each round's ensemble is written
under the job's folder and read back, which cuts the lineage and lets a lost
executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.columns import MAX_MODES, nulls_for_nans
from cumulus.functions.physics import with_baseline_activation
from cumulus.operators import calibration as ops
from cumulus.operators import runs as run_ops
from cumulus.operators.sampling import repeated_subsample
from cumulus.plans import sqltext as q
from cumulus.plans.assembly import REPEATED_SUBSAMPLE_SQL, calibration_pool, split_parts
from cumulus.session import work_dir
from cumulus.sources.runs import AMBIENT_INPUTS, mode_input_columns
from cumulus.sources.tables import read_table, table_path

SAMPLES = 100
MEMBERS = 100
ITERATIONS = 100
SAMPLE_SIZE = 200
SEED = 42

# Written calibrations of this process, by (application, data folder, settings):
# the pooled parameters and the error trace come from the same run.
_DONE: dict[tuple, str] = {}


def sample_rows(
    spark: SparkSession, data_dir: str, k: int = SAMPLE_SIZE, samples: int = SAMPLES, seed: int = SEED
) -> DataFrame:
    """Each subsample's runs with their inputs, mode count and label, one row per (sample, run)."""
    return rows_of_samples(read_table(spark, data_dir, "run_shards"), k, samples, seed)


def rows_of_samples(runs: DataFrame, k: int = SAMPLE_SIZE, samples: int = SAMPLES, seed: int = SEED) -> DataFrame:
    """Subsamples of valid one-mode runs with their inputs, mode count and label."""
    picks = repeated_subsample(calibration_pool(runs), ["shard", "simulation_id"], k=k, repeats=samples, seed=seed)
    cols = ["shard", "simulation_id", *mode_input_columns(MAX_MODES), *AMBIENT_INPUTS, run_ops.DEFAULT_LABEL]
    one_each = nulls_for_nans(runs.select(*cols).dropDuplicates(["shard", "simulation_id"]))
    inputs = run_ops.with_mode_count(one_each).withColumnRenamed(run_ops.DEFAULT_LABEL, "label")
    return picks.join(inputs, ["shard", "simulation_id"])


def prior_ensemble(
    spark: SparkSession, data_dir: str, samples: int = SAMPLES, members: int = MEMBERS, seed: int = SEED
) -> DataFrame:
    """A fresh prior ensemble of the six coefficients for every calibration sample."""
    return ops.prior_ensemble(read_table(spark, data_dir, "priors"), samples, members, seed)


def ensemble_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subsampled row scored under every prior member of its sample."""
    return ops.ensemble_predict(sample_rows(spark, data_dir), prior_ensemble(spark, data_dir))


def member_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of each prior member over its sample's rows."""
    return ops.member_errors(ensemble_predict(spark, data_dir))


def kalman_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prior ensembles after one Kalman inversion step against their samples."""
    ensemble = prior_ensemble(spark, data_dir)
    predictions = ops.ensemble_predict(sample_rows(spark, data_dir), ensemble)
    return ops.kalman_update(ensemble, predictions)


def _version(spark: SparkSession, data_dir: str) -> int:
    """A number that changes when a file of the tables read here does: names, sizes and times, not contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    paths = [table_path(data_dir, name) for name in ("run_shards", "priors")]
    return files.load(paths).agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


def run_calibration(
    spark: SparkSession,
    data_dir: str,
    samples: int = SAMPLES,
    members: int = MEMBERS,
    iterations: int = ITERATIONS,
    k: int = SAMPLE_SIZE,
    seed: int = SEED,
    out_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(final ensemble, error trace); the trace has iterations + 1 points per sample.

    The loop runs on the driver over rounds only; every round is one Spark job
    over all samples at once, in which each sample's task scores and updates
    its own ensemble.
    """
    key = (spark.sparkContext.applicationId, data_dir, _version(spark, data_dir), samples, members, iterations, k, seed)
    cols = ops.ENSEMBLE_SCHEMA.fieldNames()
    if out_dir is None and key in _DONE:
        root = _DONE[key]
        return spark.read.parquet(f"{root}/final").select(*cols), spark.read.parquet(f"{root}/trace")
    root = out_dir or work_dir(spark, "calibration")
    sample_rows(spark, data_dir, k, samples, seed).write.mode("overwrite").parquet(f"{root}/rows")
    # From here on the work depends on the samples, not on the table: rounds of as many tasks
    # as run at once, whatever the session shuffles its tables into.
    parts = min(samples, spark.sparkContext.defaultParallelism)
    rounds = spark.newSession()
    rounds.conf.set("spark.sql.shuffle.partitions", parts)
    # Every round reads the same rows: keep them laid out by sample so a round moves only the ensemble.
    rows = rounds.read.parquet(f"{root}/rows").select(*ops.ROW_COLUMNS, "shard", "simulation_id")
    rows = rows.repartition(parts, "sample_id").persist()
    current = f"{root}/prior"
    prior_ensemble(spark, data_dir, samples, members, seed).write.mode("overwrite").parquet(current)
    for i in range(iterations):
        ensemble = rounds.read.parquet(current).select(*cols)
        step = ops.kalman_round(rows, ensemble)
        current = f"{root}/rounds/iteration={i}"
        step.write.mode("overwrite").parquet(current)
    final = rounds.read.parquet(current).select(*cols)
    trace = ops.error_trace_point(ops.ensemble_predict(rows, final), iterations)
    if iterations > 0:
        # Round i stored each member's error under ensemble i, before its update.
        earlier = (
            rounds.read.parquet(f"{root}/rounds")
            .groupBy("sample_id", "iteration")
            .agg(F.avg("mae").alias("mae"))
            .select("sample_id", F.col("iteration").cast("int").alias("iteration"), "mae")
        )
        trace = earlier.unionByName(trace)
    trace.write.mode("overwrite").parquet(f"{root}/trace")
    final.write.mode("overwrite").parquet(f"{root}/final")
    rows.unpersist()
    _DONE[key] = root
    return spark.read.parquet(f"{root}/final").select(*cols), spark.read.parquet(f"{root}/trace")


def calibrate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The six calibrated coefficients pooled over all samples; the error trace is written beside them."""
    final, _ = run_calibration(spark, data_dir, out_dir=out_dir)
    return ops.pooled_parameters(final)


def error_trace(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean member error of every sample before each update and after the last."""
    _, trace = run_calibration(spark, data_dir, out_dir=out_dir)
    return trace


def pooled_parameters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each sample's final ensemble mean in natural units, averaged over samples."""
    final, _ = run_calibration(spark, data_dir, out_dir=out_dir)
    return ops.pooled_parameters(final)


# --- calibration on training runs, and its test on held-out ones -----------------


def calibrate_fast(
    spark: SparkSession,
    data_dir: str,
    samples: int = SAMPLES,
    members: int = MEMBERS,
    iterations: int = ITERATIONS,
    k: int = SAMPLE_SIZE,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """The six coefficients calibrated on training runs; every sample goes through all its rounds in one task.

    The error trace and the final ensembles are written.  Without any one-mode training
    run there are no coefficients.
    """
    train, _ = split_parts(spark, data_dir, 0.8, seed)
    return calibrate_runs(train, prior_ensemble(spark, data_dir, samples, members, seed), samples, iterations, k, seed, out_dir)


def calibrate_runs(
    runs: DataFrame, prior: DataFrame, samples: int, iterations: int, k: int, seed: int, out_dir: str | None = None
) -> DataFrame:
    """Pooled coefficients of ``runs``, with trace and ensembles written under ``out_dir``."""
    spark = runs.sparkSession
    root = out_dir or work_dir(spark, "calibration")
    found = ops.calibrate_samples(rows_of_samples(runs, k, samples, seed), prior, iterations)
    found.write.mode("overwrite").parquet(f"{root}/samples")
    found = spark.read.schema(ops.CALIBRATED_SCHEMA).parquet(f"{root}/samples")
    found.where("name is null").select("sample_id", "iteration", "mae").write.mode("overwrite").parquet(f"{root}/trace")
    return ops.pooled_parameters(found.where("name is not null"))


def evaluate_calibration(spark: SparkSession, data_dir: str, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Held-out runs of every mode count under the default and the calibrated coefficients.

    Both errors per mode count are written.  Without a calibration the calibrated
    fraction is null.
    """
    root = out_dir or work_dir(spark, "calibration-test")
    train, test = split_parts(spark, data_dir, 0.8, seed)
    prior = prior_ensemble(spark, data_dir, seed=seed)
    pooled = calibrate_runs(train, prior, SAMPLES, ITERATIONS, SAMPLE_SIZE, seed, f"{root}/calibration")
    coefficients = {r["name"]: r["value"] for r in pooled.collect()}
    rows = run_ops.with_mode_count(nulls_for_nans(run_ops.valid_runs(test))).withColumnRenamed(run_ops.DEFAULT_LABEL, "truth")
    out = rows.where("truth is not null")
    for name, chosen in (("baseline", None), ("calibrated", coefficients)):
        scored = with_baseline_activation(out, coefficients=chosen)
        value = F.col("_arg_frac_1") if chosen is None or chosen else F.lit(None).cast("double")
        out = scored.select(*out.columns, value.alias(name))
    out.select("shard", "simulation_id", "num_modes", "truth", "baseline", "calibrated").write.mode("overwrite").parquet(f"{root}/rows")
    out = spark.read.parquet(f"{root}/rows")
    errors = [F.sqrt(F.avg(F.pow(F.col(c) - F.col("truth"), 2))).alias(f"{c}_rmse") for c in ("baseline", "calibrated")]
    out.groupBy("num_modes").agg(F.count(F.lit(1)).alias("rows"), *errors).write.mode("overwrite").parquet(f"{root}/report")
    return out


# --- reference SQL of the prior draws, scoring and member errors -----------------

PRIOR_ENSEMBLE_SQL = (
    "WITH g AS (SELECT p.name, p.mean, p.sd, s.range AS sample_id, m.range AS member "
    "FROM priors p, range(1, 101) s, range(1, 101) m), "
    f"h AS (SELECT *, {q.keyed_uniform(SEED, 'sample_id', 'member', 'name', '1')} AS u1, "
    f"{q.keyed_uniform(SEED, 'sample_id', 'member', 'name', '2')} AS u2, ln(1 + sd * sd / (mean * mean)) AS v FROM g), "
    "d AS (SELECT *, ln(mean) - v / 2 + sqrt(v) * sqrt(-2 * ln(u1)) * cos(2 * pi() * u2) AS u FROM h) "
    "SELECT CAST(sample_id AS INTEGER) AS sample_id, CAST(member AS INTEGER) AS member, name, u, exp(u) AS value FROM d"
)
_ROWS_SQL = (
    f"picks AS ({REPEATED_SUBSAMPLE_SQL}), "
    "one AS (SELECT DISTINCT ON (shard, simulation_id) * FROM run_shards), "
    f"rows AS (SELECT picks.sample_id, one.shard, one.simulation_id, {q.clean_mode_inputs().replace('mode_', 'one.mode_').replace('AS one.mode_', 'AS mode_')}, "
    f"{q.nn('one.velocity')} AS velocity, {q.nn('one.initial_temperature')} AS initial_temperature, "
    f"{q.nn('one.initial_pressure')} AS initial_pressure, {q.nn('one.mode_1_act_frac_S_interp')} AS label, "
    f"{q.mode_count().replace('mode_', 'one.mode_')} AS num_modes "
    "FROM picks JOIN one USING (shard, simulation_id)), "
    f"prior AS ({PRIOR_ENSEMBLE_SQL}), "
    "wide AS (SELECT sample_id, member, "
    + ", ".join(f"max(CASE WHEN name = '{n}' THEN value END) AS {n}" for n in ("f1", "f2", "g1", "g2", "p1", "p2"))
    + " FROM prior GROUP BY sample_id, member), "
    "base AS (SELECT rows.*, wide.member, wide.f1, wide.f2, wide.g1, wide.g2, wide.p1, wide.p2 FROM rows JOIN wide USING (sample_id))"
)
_PREDICTIONS_SQL = (
    f"WITH {_ROWS_SQL}, {q.baseline_ctes('base', coef={n: n for n in ('f1', 'f2', 'g1', 'g2', 'p1', 'p2')})} "
)
ENSEMBLE_PREDICT_SQL = (
    _PREDICTIONS_SQL + "SELECT CAST(sample_id AS INTEGER) AS sample_id, CAST(member AS INTEGER) AS member, shard, "
    "simulation_id, frac_1 AS prediction, label FROM arg5"
)
MEMBER_ERRORS_SQL = (
    _PREDICTIONS_SQL + "SELECT CAST(sample_id AS INTEGER) AS sample_id, CAST(member AS INTEGER) AS member, "
    "avg(abs(frac_1 - label)) AS mae FROM arg5 GROUP BY sample_id, member"
)
