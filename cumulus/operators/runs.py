"""Run-table operators: validity, mode discovery, feature selection, unions, ids."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.columns import MAX_MODES, MODE_INPUTS, mode_count, modes_in, nan_to_null
from cumulus.sources.runs import AMBIENT_INPUTS, layout_of, run_columns

DEFAULT_LABEL = "mode_1_act_frac_S_interp"


def valid_runs(df: DataFrame, lo: float = 0.0, hi: float = 0.2, s_col: str = "S_max") -> DataFrame:
    """Rows with lo < S_max < hi, both strict; null and NaN fail."""
    s = F.col(s_col)
    return df.where(s.isNotNull() & ~F.isnan(s) & (s > F.lit(lo)) & (s < F.lit(hi)))


def with_mode_count(df: DataFrame, out: str = "num_modes") -> DataFrame:
    return df.withColumn(out, mode_count(columns=df.columns))


def nest_modes(df: DataFrame, keep: Iterable[str] = ("shard", "simulation_id")) -> DataFrame:
    """Gathers each row's leading present modes into ``modes array<struct<N,mean,stdev,kappa>>``."""
    m = modes_in(df.columns)
    records = F.array(
        *[
            F.struct(*[nan_to_null(f"mode_{i}_{k}").alias(k) for k in MODE_INPUTS])
            for i in range(1, m + 1)
        ]
    )
    return df.select(*keep, F.slice(records, 1, mode_count(columns=df.columns)).alias("modes"))


def features_and_label(
    df: DataFrame,
    num_modes: int = 1,
    label: str = DEFAULT_LABEL,
    keep: Iterable[str] = ("shard", "simulation_id"),
) -> DataFrame:
    """Named feature columns of the rows with exactly ``num_modes`` modes, and a label."""
    feats = [f"mode_{i}_{k}" for i in range(1, num_modes + 1) for k in MODE_INPUTS] + list(AMBIENT_INPUTS)
    return df.where(mode_count(columns=df.columns) == num_modes).select(
        *keep, *[nan_to_null(c).alias(c) for c in feats], nan_to_null(label).alias("label")
    )


def feature_vector(df_columns: Iterable[str], num_modes_col: str = "num_modes"):
    """array<double>: N, mean, stdev, kappa of each present mode, then the ambient inputs."""
    m = modes_in(df_columns)
    per_mode = F.array(*[F.col(f"mode_{i}_{k}") for i in range(1, m + 1) for k in MODE_INPUTS])
    ambient = F.array(*[F.col(c) for c in AMBIENT_INPUTS])
    return F.concat(F.slice(per_mode, 1, F.col(num_modes_col) * 4), ambient)


def training_table(
    runs: DataFrame,
    label: str = DEFAULT_LABEL,
    keep: Iterable[str] = ("shard", "simulation_id"),
) -> DataFrame:
    """Valid runs with their mode count, feature vector and label (NaN label becomes null)."""
    layout_of([c for c in runs.columns if c != "num_modes"])
    rows = with_mode_count(valid_runs(runs))
    return rows.select(
        *keep,
        "num_modes",
        feature_vector(rows.columns).alias("features"),
        nan_to_null(label).alias("label"),
    )


def union_runs(*tables: DataFrame, num_modes: int = MAX_MODES) -> DataFrame:
    """Concatenates run tables by column name, padding absent mode columns with nulls.

    The result has columns for ``num_modes`` modes, or more where a table has more.
    """
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    wanted = run_columns(max(num_modes, modes_in(out.columns)), shard="shard" in out.columns, written_at="written_at" in out.columns)
    return out.select(*[F.col(c) if c in out.columns else F.lit(None).cast("double").alias(c) for c in wanted])


def shard_offsets(runs: DataFrame, order: Iterable[str] = ("shard",), id_col: str = "simulation_id") -> DataFrame:
    """Per shard, the sum of (max id + 1) over all shards earlier in ``order``.

    The shard summary has one row per shard, so the running sum over it is cheap
    even though it runs in one task.
    """
    order = list(order)
    per_shard = runs.groupBy("shard").agg(F.max(id_col).alias("_max_id"), *[F.min(c).alias(c) for c in order if c != "shard"])
    w = Window.orderBy(*[F.col(c) for c in order], F.col("shard")).rowsBetween(Window.unboundedPreceding, -1)
    return per_shard.select(
        "shard",
        F.coalesce(F.sum(F.col("_max_id") + F.lit(1)).over(w), F.lit(0)).cast("long").alias("offset"),
    )


def rebase_ids(runs: DataFrame, order: Iterable[str] = ("shard",), id_col: str = "simulation_id", out: str = "run_id") -> DataFrame:
    """Distinct (shard, local id) with a table-wide id continuing across shards in ``order``."""
    offsets = shard_offsets(runs, order, id_col)
    pairs = runs.select("shard", id_col).distinct()
    return pairs.join(offsets, "shard").select("shard", id_col, (F.col(id_col) + F.col("offset")).alias(out))


def merge_shards(runs: DataFrame, order: Iterable[str] = ("shard",), id_col: str = "simulation_id") -> DataFrame:
    """Every row with its id rebased past all earlier shards; nothing is dropped or renumbered."""
    offsets = shard_offsets(runs, order, id_col)
    cols = [F.col(c) if c != id_col else (F.col(id_col) + F.col("offset")).alias(id_col) for c in runs.columns]
    return runs.join(offsets, "shard").select(*cols)
