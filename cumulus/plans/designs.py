"""Jobs over experiment designs and sweep definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import design as ops
from cumulus.operators import sensitivity
from cumulus.operators.sampling import exact_rank
from cumulus.plans import sqltext as q
from cumulus.session import work_dir
from cumulus.sources.tables import read_table

_WELL_FORMED = (
    "dd AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS rn FROM designs) "
    "WHERE rn = 1 AND len(params) = 4 * num_modes + 3)"
)

UNPACK_DESIGN_SQL = (
    f"WITH {_WELL_FORMED}, u AS (SELECT run_id, params, log_units, unnest(range(1, num_modes + 1)) AS m FROM dd) "
    "SELECT run_id, CAST(m AS INTEGER) AS mode, params[4 * (m - 1) + 1] AS a, params[4 * (m - 1) + 2] AS b, "
    "params[4 * (m - 1) + 3] AS c, params[4 * (m - 1) + 4] AS k, params[-3] AS v, params[-2] AS temperature, "
    "params[-1] AS pressure, log_units FROM u"
)


def _mode_list(k: int, body: str = "x") -> str:
    return f"list_transform(range(num_modes), lambda i: {body.replace('x', f'params[i * 4 + {k}]')})"


DECODE_UNITS_SQL = (
    f"WITH {_WELL_FORMED} SELECT run_id, "
    f"CASE WHEN log_units THEN list_transform(range(num_modes), lambda i: pow(10, params[i * 4 + 1]) / pow(10, params[i * 4 + 2])) "
    f"ELSE {_mode_list(1)} END AS N, "
    f"CASE WHEN log_units THEN {_mode_list(2, 'pow(10, x)')} ELSE {_mode_list(2)} END AS mean, "
    f"{_mode_list(3)} AS stdev, {_mode_list(4)} AS kappa, "
    "CASE WHEN log_units THEN pow(10, params[-3]) ELSE params[-3] END AS velocity, "
    "params[-2] AS initial_temperature, params[-1] AS initial_pressure FROM dd"
)

WITH_VAPOR_RATIO_SQL = (
    f"WITH {_WELL_FORMED} SELECT run_id, params[-2] AS initial_temperature, params[-1] AS initial_pressure, "
    f"{q.vapor_mix_ratio('params[-2]', 'params[-1]')} AS initial_vapor_mix_ratio FROM dd"
)


def unpack_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and mode: the mode's four design entries and the ambient entries."""
    return ops.unpack_design(read_table(spark, data_dir, "designs"))


def decode_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design vectors in physical units, per-mode values as arrays."""
    return ops.decode_units(read_table(spark, data_dir, "designs"))


def with_vapor_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial vapour mixing ratio of a saturated parcel for every design."""
    return ops.with_vapor_ratio(read_table(spark, data_dir, "designs"))


# --- assign_shards ----------------------------------------------------------

ASSIGN_SHARDS_K = 300
ASSIGN_SHARDS_SQL = (
    "WITH ids AS (SELECT DISTINCT run_id FROM designs), r AS (SELECT run_id, row_number() OVER (ORDER BY run_id) - 1 AS rk, "
    "count(*) OVER () AS n FROM ids), p AS (SELECT *, n // 300 AS qq, n % 300 AS rem FROM r) "
    "SELECT run_id, CAST(CASE WHEN rk < rem * (qq + 1) THEN rk // (qq + 1) + 1 "
    "ELSE rem + (rk - rem * (qq + 1)) // qq + 1 END AS INTEGER) AS shard FROM p"
)


def assign_shards(spark: SparkSession, data_dir: str, k: int = ASSIGN_SHARDS_K, out_dir: str | None = None) -> DataFrame:
    """Contiguous worker batches of the design by run id; the design is written partitioned by batch."""
    # Repeated design rows are copies: each run is planned, and written, once.
    designs = read_table(spark, data_dir, "designs").dropDuplicates(["run_id"])
    ranked = exact_rank(designs, "run_id")
    placed = ranked.withColumn("shard", ops.shard_of_rank(F.col("rank"), F.col("n"), k)).drop("rank", "n")
    target = out_dir or work_dir(spark, "design-shards")
    # Rows come in ranges of run ids, so a batch fills one file, or two where a range ends.
    placed.write.mode("overwrite").partitionBy("shard").parquet(f"{target}/designs")
    return spark.read.parquet(f"{target}/designs").select("run_id", "shard")


# --- sweeps -----------------------------------------------------------------

_AXIS_INDEX = (
    "CASE WHEN axis = 'velocity' THEN 4 * num_modes WHEN axis = 'initial_temperature' THEN 4 * num_modes + 1 "
    "WHEN axis = 'initial_pressure' THEN 4 * num_modes + 2 ELSE (CAST(split_part(axis, '_', 2) AS INTEGER) - 1) * 4 + "
    "(CASE split_part(axis, '_', 3) WHEN 'N' THEN 0 WHEN 'mean' THEN 1 WHEN 'stdev' THEN 2 WHEN 'kappa' THEN 3 END) END"
)
_SWEEP_POINTS = (
    "pts AS (SELECT *, unnest(range(points)) AS point FROM sweeps), "
    "vals AS (SELECT *, CASE WHEN point = 0 THEN lo WHEN point = points - 1 THEN hi "
    "WHEN spacing = 'geometric' THEN lo * pow(hi / lo, point / (points - 1)) ELSE lo + point / (points - 1) * (hi - lo) END AS value, "
    f"{_AXIS_INDEX} AS ax FROM pts)"
)
_SWEEP_SELECT = (
    "SELECT profile, CAST(point AS INTEGER) AS point, axis, value, "
    "list_transform(range(len(base_params)), lambda i: CASE WHEN i = ax THEN value ELSE base_params[i + 1] END) AS params FROM vals"
)
AXIS_SWEEP_SQL = f"WITH {_SWEEP_POINTS} {_SWEEP_SELECT}"
PENDING_PROFILES_SQL = "SELECT profile FROM sweeps WHERE profile || '.csv' NOT IN (SELECT shard FROM run_shards)"
PLAN_PENDING_SWEEPS_SQL = f"WITH {_SWEEP_POINTS} {_SWEEP_SELECT} WHERE profile || '.csv' NOT IN (SELECT shard FROM run_shards)"


def axis_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """All points of every one-variable sweep."""
    return ops.axis_sweep(read_table(spark, data_dir, "sweeps"))


def pending_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep profiles whose output shard does not exist yet."""
    return ops.pending_profiles(read_table(spark, data_dir, "sweeps"), read_table(spark, data_dir, "run_shards")).select("profile")


def plan_pending_sweeps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Design points of every sweep not yet run, written per profile."""
    pending = ops.pending_profiles(read_table(spark, data_dir, "sweeps"), read_table(spark, data_dir, "run_shards"))
    points = ops.axis_sweep(pending)
    target = out_dir or work_dir(spark, "pending-sweeps")
    points.write.mode("overwrite").partitionBy("profile").parquet(f"{target}/points")
    return points


# --- value_sweep ------------------------------------------------------------

VALUE_SWEEP_SQL = (
    "WITH base AS (SELECT campaign, arg_min(struct_pack(n_sd := n_sd, params := params, log_units := log_units), run_id) AS b "
    "FROM designs WHERE campaign LIKE 'conv-%' GROUP BY campaign), "
    "settings(setting, setting_value) AS (VALUES ('n_sd', 50.0), ('n_sd', 100.0), ('n_sd', 250.0), ('n_sd', 500.0), "
    "('n_sd', 1000.0), ('dz', 0.01), ('dz', 0.1), ('dz', 1.0), ('dz', 10.0)) "
    "SELECT campaign, setting, CAST(setting_value AS DOUBLE) AS setting_value, "
    "CASE WHEN setting = 'n_sd' THEN CAST(setting_value AS INTEGER) ELSE b.n_sd END AS n_sd, "
    "CASE WHEN setting = 'n_sd' THEN 1.0 ELSE CAST(setting_value AS DOUBLE) END AS dz, b.log_units AS log_units, b.params AS params "
    "FROM base, settings"
)


def value_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each convergence base case repeated at the listed particle counts and step sizes."""
    return sensitivity.value_sweep(read_table(spark, data_dir, "designs"))


# --- latin_hypercube --------------------------------------------------------


def latin_hypercube(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A fresh Latin-hypercube design for each Latin-hypercube campaign, of its size and mode count."""
    designs = read_table(spark, data_dir, "designs").where(F.col("campaign").startswith("lhs-"))
    plans = designs.groupBy("campaign").agg(
        F.max("num_modes").alias("num_modes"), F.count_distinct("run_id").alias("n")
    )
    return ops.latin_hypercube(plans, seed)
