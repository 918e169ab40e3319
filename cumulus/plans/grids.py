"""Jobs over column-model grids: units, regridding, differences, profiles, storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.operators import grids as ops
from cumulus.session import work_dir
from cumulus.sources.tables import read_table

_CELLS = "c AS (SELECT DISTINCT ON (case_id, source, t, zc) * FROM grid_cells)"
_COMMON = (
    "SELECT case_id, source, t, zc, na AS N_aer, nc AS N_liq, qv / (1 + qv) AS q_v, "
    "(qc / 1000.0) / (1 + qc / 1000.0) AS q_liq FROM {src}"
)
_COMMON_VARS = ("N_aer", "N_liq", "q_v", "q_liq")
_RAW_VARS = ("na", "nc", "qv", "qc")


def _regrid_sql(src: str, pts: str, by: tuple[str, ...], variables: tuple[str, ...]) -> str:
    """CTEs that interpolate ``src`` cells onto ``pts`` points, ending in ``rg``.

    Brackets come from correlated min/max lookups and corners from four outer
    joins: a formulation independent of the ordered-scan one the job uses.
    """
    on = " AND ".join(f"x.{k} = p.{k}" for k in by)

    def corner(alias: str, t: str, z: str) -> str:
        keys = " AND ".join(f"{alias}.{k} = w.{k}" for k in by)
        return f"LEFT JOIN {src} {alias} ON {keys} AND {alias}.t = {t} AND {alias}.zc = {z}"

    weights = {"c00": "(1 - a) * (1 - b)", "c10": "a * (1 - b)", "c01": "(1 - a) * b", "c11": "a * b"}
    cols = []
    for v in variables:
        ok = " AND ".join(f"({w} = 0 OR {c}.{v} IS NOT NULL)" for c, w in weights.items())
        total = " + ".join(f"(CASE WHEN {w} = 0 THEN 0 ELSE {w} * {c}.{v} END)" for c, w in weights.items())
        cols.append(f"CASE WHEN inside AND {ok} THEN {total} END AS {v}")
    key_cols = ", ".join(f"w.{k}" for k in by)
    return (
        f"sx_t AS (SELECT DISTINCT {', '.join(by)}, t FROM {src}), sx_z AS (SELECT DISTINCT {', '.join(by)}, zc FROM {src}), "
        f"br AS (SELECT p.*, "
        f"(SELECT max(x.t) FROM sx_t x WHERE {on} AND x.t <= p.t) AS t0, "
        f"(SELECT min(x.t) FROM sx_t x WHERE {on} AND x.t > p.t) AS t1, "
        f"(SELECT max(x.zc) FROM sx_z x WHERE {on} AND x.zc <= p.zc) AS z0, "
        f"(SELECT min(x.zc) FROM sx_z x WHERE {on} AND x.zc > p.zc) AS z1 FROM {pts} p), "
        "w AS (SELECT *, t0 IS NOT NULL AND (t1 IS NOT NULL OR t = t0) AND z0 IS NOT NULL AND (z1 IS NOT NULL OR zc = z0) AS inside, "
        "CASE WHEN t1 IS NULL THEN 0.0 ELSE (t - t0) / (t1 - t0) END AS a, "
        "CASE WHEN z1 IS NULL THEN 0.0 ELSE (zc - z0) / (z1 - z0) END AS b FROM br), "
        f"rg AS (SELECT {key_cols}, w.t, w.zc, {', '.join(cols)} FROM w "
        f"{corner('c00', 'w.t0', 'w.z0')} {corner('c10', 'coalesce(w.t1, w.t0)', 'w.z0')} "
        f"{corner('c01', 'w.t0', 'coalesce(w.z1, w.z0)')} {corner('c11', 'coalesce(w.t1, w.t0)', 'coalesce(w.z1, w.z0)')})"
    )


# --- with_specific_content / final_slice -------------------------------------

WITH_SPECIFIC_CONTENT_SQL = _COMMON.format(src="grid_cells")
FINAL_SLICE_SQL = (
    f"WITH {_CELLS}, l AS (SELECT case_id, source, max(t) AS t FROM c GROUP BY case_id, source), "
    "f AS (SELECT c.* FROM c JOIN l USING (case_id, source, t)) " + _COMMON.format(src="f")
)


def with_specific_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored cell in common units (specific contents, liquid in kg/kg)."""
    return ops.with_specific_content(read_table(spark, data_dir, "grid_cells"))


def final_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's height profile at its own last output time, in common units."""
    return ops.final_slice(read_table(spark, data_dir, "grid_cells"))


# --- regrid -----------------------------------------------------------------

REGRID_SQL = (
    f"WITH {_CELLS}, s AS (SELECT case_id, t, zc, na, nc, qv, qc FROM c WHERE source = 'bulk_one_moment'), "
    "pt AS (SELECT DISTINCT case_id, t, zc FROM c WHERE source = 'particle_ref'), "
    f"{_regrid_sql('s', 'pt', ('case_id',), _RAW_VARS)} SELECT * FROM rg"
)


def regrid(
    spark: SparkSession, data_dir: str, src: str = "bulk_one_moment", target: str = "particle_ref"
) -> DataFrame:
    """One source's cells interpolated bilinearly onto another source's points, case by case."""
    return ops.regrid_sources(read_table(spark, data_dir, "grid_cells"), src, target)


# --- grid_difference / deviation_contrast / compare_column_models -------------

_DIFF_CTES = (
    f"{_CELLS}, cm AS ({_COMMON.format(src='c')}), "
    "ref AS (SELECT * EXCLUDE (source) FROM cm WHERE source = 'particle_ref'), "
    "models AS (SELECT * FROM cm WHERE source <> 'particle_ref'), "
    "pt AS (SELECT r.case_id, s.source, r.t, r.zc FROM ref r JOIN (SELECT DISTINCT case_id, source FROM models) s USING (case_id)), "
    f"{_regrid_sql('models', 'pt', ('case_id', 'source'), _COMMON_VARS)}, "
    "diff AS (SELECT rg.case_id, rg.source, rg.t, rg.zc, "
    + ", ".join(f"rg.{v} - ref.{v} AS {v}" for v in _COMMON_VARS)
    + " FROM rg JOIN ref USING (case_id, t, zc))"
)
GRID_DIFFERENCE_SQL = f"WITH {_DIFF_CTES} SELECT * FROM diff"
DEVIATION_CONTRAST_SQL = (
    f"WITH {_DIFF_CTES} SELECT a.case_id, a.t, a.zc, "
    + ", ".join(f"abs(a.{v}) - abs(b.{v}) AS {v}" for v in _COMMON_VARS)
    + " FROM diff a JOIN diff b ON a.case_id = b.case_id AND a.t = b.t AND a.zc = b.zc "
    "WHERE a.source = 'bulk_one_moment' AND b.source = 'bulk_two_moment'"
)
COMPARE_COLUMN_MODELS_SQL = (
    f"WITH {_DIFF_CTES}, st AS (UNPIVOT diff ON {', '.join(_COMMON_VARS)} INTO NAME variable VALUE d) "
    "SELECT d0.case_id, d0.source, d0.variable, count(st.d) AS points, avg(abs(st.d)) AS mean_abs_diff, "
    "max(abs(st.d)) AS max_abs_diff FROM (SELECT DISTINCT case_id, source, variable FROM "
    "(SELECT DISTINCT case_id, source FROM diff), "
    f"(SELECT unnest([{', '.join(repr(v) for v in _COMMON_VARS)}]) AS variable)) d0 "
    "LEFT JOIN st USING (case_id, source, variable) GROUP BY ALL"
)


def grid_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column model, regridded onto the particle reference points, minus the reference."""
    return ops.grid_difference(read_table(spark, data_dir, "grid_cells"))


def deviation_contrast(
    spark: SparkSession, data_dir: str, a: str = "bulk_one_moment", b: str = "bulk_two_moment"
) -> DataFrame:
    """|deviation of model a| - |deviation of model b| per shared reference cell."""
    return ops.deviation_contrast(ops.grid_difference(read_table(spark, data_dir, "grid_cells")), a, b)


def compare_column_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per case, model and variable: how far the regridded model is from the particle reference.

    The grids are first stored partitioned by source, and the comparison reads
    them back from there; each source's final-time height profile is written
    beside them.
    """
    target = out_dir or work_dir(spark, "column-models")
    ops.write_grid(read_table(spark, data_dir, "grid_cells"), f"{target}/grids")
    stored = spark.read.parquet(f"{target}/grids").select("case_id", "source", "t", "zc", *ops.RAW_VARIABLES)
    ops.final_slice(stored).write.mode("overwrite").parquet(f"{target}/final_slice")
    return ops.difference_summary(ops.grid_difference(stored))


# --- write_grid -------------------------------------------------------------

WRITE_GRID_SOURCE = "bulk_two_moment"
WRITE_GRID_SQL = f"SELECT case_id, source, t, zc, na, nc, qv, qc FROM grid_cells WHERE source = '{WRITE_GRID_SOURCE}'"


def write_grid(
    spark: SparkSession, data_dir: str, source: str = WRITE_GRID_SOURCE, out_dir: str | None = None
) -> DataFrame:
    """Store all cells partitioned by source and read back one source's cells."""
    target = out_dir or work_dir(spark, "grids")
    ops.write_grid(read_table(spark, data_dir, "grid_cells"), f"{target}/grids")
    return ops.read_grid(spark, f"{target}/grids", source)

