"""Jobs that prepare training data, fit and tune emulators, and evaluate them.

Training and test rows come from the merged run table split exactly 80/20 by
a seeded hash, then reduced to valid rows of one mode count with a label.
Models are saved under the job's folder with all their preprocessing.  The
emulators train on rows of one mode count, M; the jobs default to M = 1, the
count every table scale holds.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.columns import MAX_MODES, MODE_INPUTS, modes_in, nan_to_null, nulls_for_nans
from cumulus.functions.physics import with_baseline_activation
from cumulus.ml import emulator, trees
from cumulus.ml.features import apply_scaling, fit_scaling, from_unbounded, log_features, to_unbounded
from cumulus.operators import runs as run_ops
from cumulus.operators import scoring
from cumulus.plans import sqltext as q
from cumulus.plans.assembly import split_parts
from cumulus.plans.runs import LOAD_TRAINING_TABLE_SQL
from cumulus.session import work_dir
from cumulus.sources.runs import AMBIENT_INPUTS, mode_input_columns
from cumulus.sources.tables import read_table

DEFAULT_MODES = 1
SEED = 42


def split_training_rows(
    spark: SparkSession, data_dir: str, num_modes: int = DEFAULT_MODES, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """(train, test) training-table rows of one mode count with a label, from the seeded 80/20 split."""
    parts = []
    for part in split_parts(spark, data_dir, 0.8, seed):
        table = run_ops.training_table(part)
        parts.append(table.where((F.col("num_modes") == num_modes) & F.col("label").isNotNull()))
    return parts[0], parts[1]


def split_run_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """(train, test) wide run rows of the seeded 80/20 split."""
    return split_parts(spark, data_dir, 0.8, seed)


# --- preprocess_features ----------------------------------------------------


def preprocess_features(spark: SparkSession, data_dir: str, with_baseline: bool = False) -> DataFrame:
    """Model features of every training-table row: logs of number, radius and updraft.

    With ``with_baseline`` the baseline's fraction of each mode follows, in mode order.
    """
    runs = read_table(spark, data_dir, "run_shards")
    features = log_features(F.col("features"))
    if not with_baseline:
        return run_ops.training_table(runs).select("shard", "simulation_id", features.alias("features"))
    rows = run_ops.with_mode_count(run_ops.valid_runs(runs))
    rows = rows.withColumn("features", run_ops.feature_vector(rows.columns))
    scored = with_baseline_activation(nulls_for_nans(rows))
    return scored.select("shard", "simulation_id", F.concat(features, scoring.mode_fractions(scored.columns)).alias("features"))


_LOG_POS = "((i < len(features) - 3 AND (i % 4 = 0 OR i % 4 = 1)) OR i = len(features) - 3)"
PREPROCESS_FEATURES_SQL = (
    f"WITH t AS ({LOAD_TRAINING_TABLE_SQL}) SELECT shard, simulation_id, "
    f"list_transform(range(len(features)), lambda i: CASE WHEN {_LOG_POS} THEN "
    "(CASE WHEN features[i + 1] > 0 THEN log10(features[i + 1]) END) ELSE features[i + 1] END) AS features FROM t"
)


# --- transform_target -------------------------------------------------------


def transform_target(spark: SparkSession, data_dir: str, kind: str = "fraction") -> DataFrame:
    """Labels on the fitting scale and mapped back, for training-table rows with a label."""
    table = run_ops.training_table(read_table(spark, data_dir, "run_shards")).where(F.col("label").isNotNull())
    z = to_unbounded(F.col("label"), kind)
    return table.select("shard", "simulation_id", "label", z.alias("z"), from_unbounded(z, kind).alias("back"))


TRANSFORM_TARGET_SQL = (
    f"WITH t AS ({LOAD_TRAINING_TABLE_SQL}), z AS (SELECT shard, simulation_id, label, "
    "ln((0.005 + 0.99 * label) / (1 - (0.005 + 0.99 * label))) AS z FROM t WHERE label IS NOT NULL) "
    "SELECT *, least(greatest((1 / (1 + exp(-z)) - 0.005) / 0.99, 0.0), 1.0) AS back FROM z"
)


# --- standardize ------------------------------------------------------------


def standardize(spark: SparkSession, data_dir: str, num_modes: int = DEFAULT_MODES, seed: int = SEED) -> DataFrame:
    """Train and test rows scaled by the training rows' mean and sample deviation per feature."""
    train, test = split_training_rows(spark, data_dir, num_modes, seed)
    train = train.withColumn("features", log_features(F.col("features")))
    test = test.withColumn("features", log_features(F.col("features")))
    means, sds = fit_scaling(train)
    both = train.withColumn("subset", F.lit("train")).unionByName(test.withColumn("subset", F.lit("test")))
    return both.select("shard", "simulation_id", "subset", apply_scaling(F.col("features"), means, sds).alias("scaled"))


# --- boosted trees ----------------------------------------------------------


def fit_boosted_trees(
    spark: SparkSession, data_dir: str, num_modes: int = DEFAULT_MODES, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Held-out rows with their label and the saved tree pipeline's prediction."""
    train, test = split_training_rows(spark, data_dir, num_modes, seed)
    model = trees.fit_boosted_trees(train, seed)
    target = out_dir or work_dir(spark, "boosted-trees")
    model.write().overwrite().save(f"{target}/model")
    return held_out_pairs(test, trees.score(model, test))


def held_out_pairs(test: DataFrame, predicted: DataFrame) -> DataFrame:
    """Each test row (repeats kept) with its label and prediction; copies share one prediction."""
    keep = ["shard", "simulation_id"]
    return test.select(*keep, "label").join(predicted.dropDuplicates(keep), keep)


# Tuning grid: learning rates evenly spaced in log scale over [0.05, 1], and tree depths.
LEARNING_RATES = tuple(0.05 * 20.0 ** (i / 5) for i in range(6))
MAX_DEPTHS = (3, 6, 9, 12, 15)
FOLDS = 5


def tune_grid(
    spark: SparkSession, data_dir: str, num_modes: int = DEFAULT_MODES, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Cross-validated RMSE of every (learning rate, depth) candidate; the winner, fitted on all rows, is saved."""
    train, _ = split_training_rows(spark, data_dir, num_modes, seed)
    table, winner = emulator.tune_trees(emulator.fitting_rows(train), LEARNING_RATES, MAX_DEPTHS, FOLDS, seed)
    winner.save(f"{out_dir or work_dir(spark, 'tuned-trees')}/model")
    return table


# --- save_model -------------------------------------------------------------


def save_model(spark: SparkSession, data_dir: str, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Predictions of a tree pipeline before saving and after loading it in a new session."""
    table = run_ops.training_table(read_table(spark, data_dir, "run_shards")).where(F.col("num_modes") == 1)
    model = trees.fit_boosted_trees(table, seed)
    path = f"{out_dir or work_dir(spark, 'saved-model')}/model"
    model.write().overwrite().save(path)
    loaded = PipelineModel.read().session(spark.newSession()).load(path)
    rows = table.select("shard", "simulation_id", "features")
    before = model.transform(rows).withColumnRenamed("prediction", "prediction_saved")
    both = loaded.transform(before.select("shard", "simulation_id", "features", "prediction_saved"))
    return both.select("shard", "simulation_id", "prediction_saved", F.col("prediction").alias("prediction_loaded"))


# --- predict / accuracy_report / compare_profiles ------------------------------


def modes_of(model: PipelineModel) -> int:
    """The mode count of the rows that a fitted tree pipeline was trained on."""
    scaler = next(stage for stage in model.stages if isinstance(stage, StandardScalerModel))
    return (len(scaler.mean) - len(AMBIENT_INPUTS)) // len(MODE_INPUTS)


def scorable(runs: DataFrame) -> DataFrame:
    """Valid wide run rows with what emulators read: mode count, features, and the baseline's fractions as extra."""
    rows = run_ops.with_mode_count(run_ops.valid_runs(runs))
    rows = rows.withColumn("features", run_ops.feature_vector(rows.columns))
    scored = with_baseline_activation(nulls_for_nans(rows))
    return scored.select(*rows.columns, F.col("_arg_frac_1").alias("baseline"), scoring.mode_fractions(scored.columns).alias("extra"))


def predict_rows(
    runs: DataFrame,
    model: PipelineModel | emulator.Emulator | None = None,
    via_peak: bool = False,
    keep: Sequence[str] = ("shard", "simulation_id"),
) -> DataFrame:
    """A prediction for every valid row of ``runs`` (wide run rows), beside the columns ``keep``.

    Without a model the prediction is the baseline's mode-1 fraction.  With
    ``via_peak`` the model predicts the peak supersaturation, which the baseline
    turns into a mode-1 fraction.  Rows of a mode count that the model was not fitted
    for get null.  The label is never read.
    """
    if model is None:
        return scoring.mode_one_prediction(runs, label=None, keep=keep).select(*keep, "prediction")
    if isinstance(model, emulator.Emulator):
        rows = scorable(runs)
        predicted = model.transform(rows).withColumnRenamed("prediction", "_value")
    else:
        modes = modes_of(model)
        rows = run_ops.with_mode_count(run_ops.valid_runs(runs))
        own = F.col("num_modes") == modes
        # The pipeline needs vectors of one length, also in rows that it can't score.
        blank = F.array_repeat(F.lit(float("nan")), modes * len(MODE_INPUTS) + len(AMBIENT_INPUTS))
        features = F.when(own, run_ops.feature_vector(rows.columns)).otherwise(blank)
        predicted = model.transform(rows.withColumn("features", features)).withColumn("_value", F.when(own, F.col("prediction")))
    if not via_peak:
        return predicted.select(*keep, F.col("_value").alias("prediction"))
    scored = with_baseline_activation(nulls_for_nans(predicted.select(*rows.columns, "_value")), peak="_value")
    return scored.select(*keep, F.col("_arg_frac_1").alias("prediction"))


PREDICT_SQL = (
    f"WITH {q.baseline_ctes('base')} SELECT shard, simulation_id, frac_1 AS prediction FROM arg5".replace(
        "FROM base)",
        f"FROM (SELECT shard, simulation_id, {q.clean_mode_inputs()}, velocity, initial_temperature, initial_pressure, "
        f"{q.mode_count()} AS num_modes FROM run_shards WHERE {q.valid()}))",
        1,
    )
)


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline's mode-1 fraction for every training-table row (scoring without a fitted model)."""
    return predict_rows(read_table(spark, data_dir, "run_shards"))


def accuracy_report(
    spark: SparkSession,
    data_dir: str,
    model: PipelineModel | None = None,
    via_peak: bool = False,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Truth and prediction for every held-out training-table row; the summary is written beside.

    The summary holds rows, RMSE and scoring seconds per row, timed over a
    forced scoring pass.  With ``via_peak`` the truth is the baseline fraction
    at the stored peak, not the stored fraction.
    """
    _, test = split_run_rows(spark, data_dir, seed)
    target = out_dir or work_dir(spark, "accuracy")
    if via_peak:
        rows = scoring.mode_one_prediction(test, via_peak="S_max", label=None, keep=test.columns)
        rows = rows.withColumnRenamed("prediction", "truth").drop("num_modes")
    else:
        rows = test.withColumn("truth", nan_to_null(run_ops.DEFAULT_LABEL))
    # Written first, so that the timing covers scoring alone.
    rows.where(F.col("truth").isNotNull()).write.mode("overwrite").parquet(f"{target}/rows")
    pairs = predict_rows(spark.read.parquet(f"{target}/rows"), model, via_peak, ["shard", "simulation_id", "truth"])
    start = time.perf_counter()
    pairs.write.format("noop").mode("overwrite").save()
    seconds = time.perf_counter() - start
    summary = scoring.rmse(pairs, truth="truth").withColumn("seconds_per_row", F.lit(seconds) / F.col("rows"))
    summary.write.mode("overwrite").parquet(f"{target}/summary")
    return pairs


def compare_profiles(
    spark: SparkSession, data_dir: str, models: list[tuple[str, PipelineModel | emulator.Emulator, bool]] | None = None
) -> DataFrame:
    """Stored fraction, baseline and each model along every one-variable sweep, against the swept input."""
    runs = read_table(spark, data_dir, "run_shards")
    sweeps = read_table(spark, data_dir, "sweeps").select(
        "profile", "axis", F.concat("profile", F.lit(".csv")).alias("shard")
    )
    rows = run_ops.valid_runs(runs).join(sweeps, "shard")
    inputs = [*mode_input_columns(modes_in(runs.columns)), *AMBIENT_INPUTS]
    x = F.lit(None).cast("double")
    for c in inputs:
        x = F.when(F.col("axis") == c, F.col(c)).otherwise(x)
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("x", x)
    keep = ["_row", "profile", "simulation_id", "x"]
    base = scoring.mode_one_prediction(rows, label=run_ops.DEFAULT_LABEL, keep=keep)
    series = [
        base.select(*keep, F.lit("truth").alias("series"), F.nanvl("label", F.lit(None).cast("double")).alias("value")),
        base.select(*keep, F.lit("baseline").alias("series"), F.col("prediction").alias("value")),
    ]
    for label, model, via_peak in models or []:
        predicted = predict_rows(rows, model, via_peak, keep)
        series.append(predicted.select(*keep, F.lit(label).alias("series"), F.col("prediction").alias("value")))
    out = series[0]
    for s in series[1:]:
        out = out.unionByName(s)
    return out.select("profile", "simulation_id", "x", "series", "value")


_AXIS_VALUE = (
    "CASE axis "
    + " ".join(
        f"WHEN '{c}' THEN {c}"
        for c in [f"mode_{i}_{k}" for i in range(1, MAX_MODES + 1) for k in MODE_INPUTS]
        + ["velocity", "initial_temperature", "initial_pressure"]
    )
    + " END"
)
COMPARE_PROFILES_SQL = (
    f"WITH {q.baseline_ctes('base')} SELECT profile, simulation_id, x, 'truth' AS series, label AS value FROM arg5 "
    "UNION ALL SELECT profile, simulation_id, x, 'baseline' AS series, frac_1 AS value FROM arg5"
).replace(
    "FROM base)",
    f"FROM (SELECT r.shard, r.simulation_id, s.profile, {_AXIS_VALUE.replace('THEN ', 'THEN r.')} AS x, "
    f"{q.clean_mode_inputs().replace('CASE WHEN (NOT', 'CASE WHEN (NOT')}, r.velocity, r.initial_temperature, r.initial_pressure, "
    f"{q.nn('r.mode_1_act_frac_S_interp')} AS label, {q.mode_count()} AS num_modes FROM run_shards r JOIN sweeps s "
    f"ON r.shard = s.profile || '.csv' WHERE {q.valid('r.S_max')}))",
    1,
)


# --- network and Gaussian process ------------------------------------------------


def fit_network(
    spark: SparkSession,
    data_dir: str,
    num_modes: int = DEFAULT_MODES,
    epochs: int = 2000,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Held-out rows with their label and the network's prediction; the network is saved with its scaling."""
    train, test = split_training_rows(spark, data_dir, num_modes, seed)
    fitted = emulator.fit_networks(emulator.fitting_rows(train), epochs=epochs, seed=seed)["network"]
    return save_and_score(fitted, test, f"{out_dir or work_dir(spark, 'network')}/model")


def fit_gaussian_process(
    spark: SparkSession, data_dir: str, num_modes: int = DEFAULT_MODES, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Held-out rows with their label and the expert committee's prediction; the experts are saved."""
    train, test = split_training_rows(spark, data_dir, num_modes, seed)
    fitted = emulator.fit_gaussian_process(emulator.fitting_rows(train), seed)
    return save_and_score(fitted, test, f"{out_dir or work_dir(spark, 'gaussian-process')}/model")


def save_and_score(fitted: emulator.Emulator, test: DataFrame, path: str) -> DataFrame:
    """The saved and reloaded emulator's prediction beside each row's label."""
    fitted.save(path)
    # Few files hold the rows, but scoring by a committee takes long: every core gets a share.
    test = test.repartition(test.sparkSession.sparkContext.defaultParallelism)
    return emulator.Emulator.load(path).transform(test).select("shard", "simulation_id", "label", "prediction")


def train_activation_emulators(
    spark: SparkSession, data_dir: str, num_modes: int = DEFAULT_MODES, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Fits, tunes and saves every emulator; one row per model with its held-out RMSE and the mean predictor's."""
    root = out_dir or work_dir(spark, "emulators")
    train, test = split_training_rows(spark, data_dir, num_modes, seed)
    rows = emulator.fitting_rows(train)
    tuning, tuned = emulator.tune_trees(rows, LEARNING_RATES, MAX_DEPTHS, FOLDS, seed)
    tuning.write.mode("overwrite").parquet(f"{root}/tuning")
    fitted = {
        "boosted_trees": emulator.fit_trees(rows, seed=seed),
        "tuned_trees": tuned,
        "network": emulator.fit_networks(rows, seed=seed)["network"],
        "gaussian_process": emulator.fit_gaussian_process(rows, seed),
    }
    mean_label = F.lit(train.agg(F.avg("label")).first()[0]).cast("double")
    out = None
    for name, model in fitted.items():
        part = save_and_score(model, test, f"{root}/{name}").agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
            F.sqrt(F.avg(F.pow(mean_label - F.col("label"), 2))).alias("mean_rmse"),
        ).select(F.lit(name).alias("model"), "test_rows", "rmse", "mean_rmse")
        out = part if out is None else out.unionByName(part)
    out.write.mode("overwrite").parquet(f"{root}/summary")
    return spark.read.parquet(f"{root}/summary")
