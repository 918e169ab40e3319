"""Jobs over step records: cleaning, running peaks, truncation, peaks, outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import outcomes as out_ops
from cumulus.operators import sensitivity
from cumulus.operators import series
from cumulus.plans import sqltext as q
from cumulus.session import work_dir
from cumulus.sources.tables import read_table

S = q.supersaturation()
_STEP_COLS = "run_id, step, time, RH, T, p, vapor_mix_ratio, water_mix_ratio, S_max"
_DISTINCT_STEPS = (
    f"st AS (SELECT {_STEP_COLS} FROM (SELECT {_STEP_COLS}, row_number() OVER (PARTITION BY run_id, step) AS rn "
    f"FROM parcel_steps) WHERE rn = 1)"
)
_DISTINCT_DESIGNS = (
    "dd AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS rn FROM designs) WHERE rn = 1)"
)
_LIMITS = (
    "lim AS (SELECT run_id, CASE WHEN log_units THEN pow(10, params[-3]) ELSE params[-3] END AS velocity, "
    "z_max / (CASE WHEN log_units THEN pow(10, params[-3]) ELSE params[-3] END) AS t_max FROM dd)"
)


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parcel_steps")


def _designs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "designs")


# --- fill_supersaturation ---------------------------------------------------

FILL_SUPERSATURATION_SQL = (
    f"WITH {_DISTINCT_STEPS} SELECT run_id, step, time, RH, T, p, vapor_mix_ratio, water_mix_ratio, {S} AS S_max FROM st"
)


def fill_supersaturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct steps with a missing S_max replaced by RH - 1."""
    clean = series.distinct_steps(_steps(spark, data_dir))
    return series.fill_supersaturation(clean).select(*series.STEP_COLUMNS)


# --- running_peak -----------------------------------------------------------

RUNNING_PEAK_SQL = (
    f"WITH {_DISTINCT_STEPS} SELECT run_id, step, 1 + max({S}) OVER (PARTITION BY run_id ORDER BY step "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS R FROM st"
)


def running_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step, one plus the largest supersaturation reached so far in its run."""
    return series.running_peak(_steps(spark, data_dir))


# --- peak_rows / first_saturation / final_values ------------------------------

PEAK_ROWS_SQL = (
    f"WITH {_DISTINCT_STEPS}, s AS (SELECT *, {S} AS S FROM st), "
    f"r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY (S IS NULL), S DESC, step) AS rn FROM s) "
    f"SELECT run_id, step, time, RH, T, p, vapor_mix_ratio, water_mix_ratio, S AS S_max FROM r WHERE rn = 1"
)


def peak_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's step row at its largest supersaturation, earliest on ties."""
    return series.peak_rows(_steps(spark, data_dir))


FIRST_SATURATION_SQL = (
    f"WITH {_DISTINCT_STEPS}, s AS (SELECT *, {S} AS S FROM st), "
    f"f AS (SELECT run_id, min(step) FILTER (WHERE S >= 0) AS fs FROM s GROUP BY run_id) "
    f"SELECT f.run_id, s.T AS saturation_temperature, s.p AS saturation_pressure "
    f"FROM f LEFT JOIN s ON s.run_id = f.run_id AND s.step = f.fs"
)


def first_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """T and p at each run's first step with S >= 0."""
    return series.first_saturation(_steps(spark, data_dir))


FINAL_VALUES_SQL = (
    f"WITH {_DISTINCT_STEPS}, l AS (SELECT run_id, max(step) AS last_step FROM st GROUP BY run_id) "
    f"SELECT l.run_id, l.last_step, {S.replace('S_max', 'st.S_max').replace('RH', 'st.RH')} AS value "
    f"FROM l JOIN st ON st.run_id = l.run_id AND st.step = l.last_step"
)


def final_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's last step and its supersaturation there."""
    return series.final_values(_steps(spark, data_dir))


# --- truncate_after_peak / run_peak_summary ----------------------------------

_TRUNCATE_CTES = (
    f"{_DISTINCT_STEPS}, {_DISTINCT_DESIGNS}, {_LIMITS}, "
    f"s AS (SELECT st.*, {S} AS S, lim.t_max FROM st JOIN lim USING (run_id)), "
    "r AS (SELECT *, max(S) OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prevmax FROM s), "
    "r2 AS (SELECT *, max(S) OVER (PARTITION BY run_id ORDER BY step ROWS UNBOUNDED PRECEDING) AS run_max, "
    "max(CASE WHEN S IS NOT NULL AND (prevmax IS NULL OR S > prevmax) THEN step END) "
    "OVER (PARTITION BY run_id ORDER BY step ROWS UNBOUNDED PRECEDING) AS f FROM r), "
    "r3 AS (SELECT *, coalesce(time > t_max, false) AS by_time, "
    "coalesce(time > t_max, false) OR coalesce(run_max > 0 AND step - f >= 5, false) AS stop FROM r2), "
    "stops AS (SELECT run_id, min(step) FILTER (WHERE stop) AS stop_step FROM r3 GROUP BY run_id), "
    "stops2 AS (SELECT stops.run_id, stops.stop_step, coalesce(r3.by_time, false) AS reached_z_max "
    "FROM stops LEFT JOIN r3 ON r3.run_id = stops.run_id AND r3.step = stops.stop_step), "
    "kept AS (SELECT r3.*, stops2.reached_z_max FROM r3 JOIN stops2 USING (run_id) "
    "WHERE stops2.stop_step IS NULL OR r3.step <= stops2.stop_step)"
)
TRUNCATE_AFTER_PEAK_SQL = f"WITH {_TRUNCATE_CTES} SELECT {_STEP_COLS}, reached_z_max FROM kept"
RUN_PEAK_SUMMARY_SQL = (
    f"WITH {_TRUNCATE_CTES}, "
    "pk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY (S IS NULL), S DESC, step) AS rn FROM kept) WHERE rn = 1), "
    "fs AS (SELECT run_id, min(step) FILTER (WHERE S >= 0) AS fstep FROM kept GROUP BY run_id) "
    "SELECT pk.run_id, pk.step, pk.time, pk.RH, pk.T, pk.p, pk.vapor_mix_ratio, pk.water_mix_ratio, pk.S AS S_max, "
    "k2.T AS saturation_temperature, k2.p AS saturation_pressure, pk.reached_z_max "
    "FROM pk JOIN fs USING (run_id) LEFT JOIN kept k2 ON k2.run_id = fs.run_id AND k2.step = fs.fstep"
)


def truncate_after_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each designed run's steps up to its stop step, with the height-limit flag."""
    kept = series.truncate_after_peak(_steps(spark, data_dir), _designs(spark, data_dir))
    return kept.select(*series.STEP_COLUMNS, "reached_z_max")


def run_peak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per designed run: peak step after truncation, first saturation and the height-limit flag."""
    return series.run_peak_summary(_steps(spark, data_dir), _designs(spark, data_dir))


# --- height_profile ---------------------------------------------------------

HEIGHT_PROFILE_SQL = (
    f"WITH {_DISTINCT_STEPS}, {_DISTINCT_DESIGNS}, {_LIMITS} "
    f"SELECT st.run_id, st.step, lim.velocity * st.time AS height, {S} AS value FROM st JOIN lim USING (run_id)"
)


def height_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supersaturation against parcel height for every step of a designed run."""
    return series.height_profile(_steps(spark, data_dir), _designs(spark, data_dir))


# --- attach_metadata / route_outcomes ---------------------------------------

_OUTCOMES = (
    "o AS (SELECT run_id, solver, reached_z_max, wall_time, error FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS rn "
    "FROM run_outcomes) WHERE rn = 1)"
)
ATTACH_METADATA_SQL = (
    f"WITH {_DISTINCT_STEPS}, {_OUTCOMES} SELECT o.run_id, o.solver, o.reached_z_max, o.wall_time, o.error, "
    f"st.step, st.time, st.RH, st.T, st.p, st.vapor_mix_ratio, st.water_mix_ratio, st.S_max FROM o LEFT JOIN st USING (run_id)"
)
ROUTE_OUTCOMES_SQL = (
    f"WITH {_DISTINCT_STEPS}, {_OUTCOMES} SELECT o.run_id, CASE WHEN o.error IS NULL THEN 'ok' ELSE 'failed' END AS outcome, "
    f"o.solver, o.reached_z_max, o.wall_time, regexp_replace(o.error, '\\A[\"'']+|[\"'']+\\z', '', 'g') AS error, "
    f"st.step, st.time, st.RH, st.T, st.p, st.vapor_mix_ratio, st.water_mix_ratio, st.S_max FROM o LEFT JOIN st USING (run_id)"
)


def attach_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's outcome metadata on every one of its steps."""
    return out_ops.attach_metadata(read_table(spark, data_dir, "run_outcomes"), _steps(spark, data_dir))


def route_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome-marked step rows; the failed runs' rows are also written as a failures table."""
    routed = out_ops.route_outcomes(
        out_ops.attach_metadata(read_table(spark, data_dir, "run_outcomes"), _steps(spark, data_dir))
    )
    target = out_dir or work_dir(spark, "failures")
    routed.where(F.col("outcome") == "failed").write.mode("overwrite").parquet(f"{target}/failures")
    return routed


# --- convergence_study / convergence_delta ----------------------------------

_CONVERGENCE = (
    f"{_DISTINCT_STEPS}, {_DISTINCT_DESIGNS}, {_LIMITS}, "
    "cd AS (SELECT dd.campaign, dd.run_id, dd.n_sd, dd.dz, lim.velocity FROM dd JOIN lim USING (run_id) WHERE dd.campaign LIKE 'conv-%'), "
    f"l AS (SELECT * FROM (SELECT st.*, {S} AS S, row_number() OVER (PARTITION BY run_id ORDER BY step DESC) AS rn FROM st) WHERE rn = 1), "
    "cr AS (SELECT cd.campaign, cd.run_id, cd.n_sd, cd.dz, l.S AS final_S, cd.velocity * l.time AS final_height FROM cd JOIN l USING (run_id)), "
    "b AS (SELECT campaign, arg_min(final_S, run_id) AS base_S FROM cr WHERE n_sd = 100 AND dz = 1 GROUP BY campaign)"
)
CONVERGENCE_STUDY_SQL = (
    f"WITH {_CONVERGENCE} SELECT cr.campaign, cr.run_id, cr.n_sd, cr.dz, cr.final_S, cr.final_height, "
    "cr.final_S - b.base_S AS delta_S FROM cr LEFT JOIN b USING (campaign)"
)
CONVERGENCE_DELTA_SQL = (
    f"WITH {_CONVERGENCE} SELECT cr.campaign, cr.run_id, cr.n_sd, cr.dz, cr.final_S - b.base_S AS delta "
    "FROM cr LEFT JOIN b USING (campaign)"
)


def convergence_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final supersaturation of each convergence run and its gap to the campaign baseline."""
    return sensitivity.convergence_study(_designs(spark, data_dir), _steps(spark, data_dir))


def convergence_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final value at each setting minus that at the baseline setting."""
    return sensitivity.convergence_delta(_designs(spark, data_dir), _steps(spark, data_dir))
