"""Ensemble Kalman inversion of the closed-form baseline's six coefficients.

Every calibration sample carries its own ensemble of coefficient vectors.  A
round scores each sample's rows under each member (a broadcast join: the
ensemble's size is samples x members x 6, set by parameters, not by data),
then updates each sample's ensemble from the centred predictions.  The update
needs per-sample J x J sums over rows; a sample's rows and predictions form a
group of k x J values, bounded by the sample size and the member count, so it
is solved by pandas inside one task per sample, while all samples advance in
parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from cumulus.functions import physics as ph
from cumulus.functions.columns import MAX_MODES
from cumulus.functions.physics import COEFFICIENT_NAMES, with_baseline_activation
from cumulus.operators.sampling import keyed_uniform
from cumulus.session import ship_package
from cumulus.sources.runs import AMBIENT_INPUTS, mode_input_columns

ENSEMBLE_SCHEMA = StructType(
    [
        StructField("sample_id", IntegerType()),
        StructField("member", IntegerType()),
        StructField("name", StringType()),
        StructField("u", DoubleType()),
        StructField("value", DoubleType()),
    ]
)


def prior_ensemble(priors: DataFrame, samples: int = 100, members: int = 100, seed: int = 42) -> DataFrame:
    """Members drawn afresh for every sample from positive (log-normal) priors.

    For a prior with mean m and deviation s, v = ln(1 + s^2 / m^2) and
    u ~ Normal(ln m - v / 2, v), so e^u has mean m and deviation s.  Normal
    draws use Box-Muller on two seeded uniforms of (sample, member, name).
    """
    per_sample = priors.select("name", "mean", "sd", F.explode(F.sequence(F.lit(1), F.lit(samples))).alias("sample_id"))
    spread = per_sample.repartition("sample_id")
    draws = spread.select("*", F.explode(F.sequence(F.lit(1), F.lit(members))).alias("member"))
    u1 = keyed_uniform(seed, F.col("sample_id"), F.col("member"), F.col("name"), F.lit(1))
    u2 = keyed_uniform(seed, F.col("sample_id"), F.col("member"), F.col("name"), F.lit(2))
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    v = F.log(F.lit(1.0) + (F.col("sd") * F.col("sd")) / (F.col("mean") * F.col("mean")))
    u = F.log("mean") - v / F.lit(2.0) + F.sqrt(v) * z
    return draws.select(
        F.col("sample_id").cast("int"), F.col("member").cast("int"), "name", u.alias("u"), F.exp(u).alias("value")
    )


def wide_members(ensemble: DataFrame) -> DataFrame:
    """One row per (sample_id, member) with one column per coefficient (natural units)."""
    return ensemble.groupBy("sample_id", "member").agg(
        *[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in COEFFICIENT_NAMES]
    )


def ensemble_predict(rows: DataFrame, ensemble: DataFrame, label: str = "label") -> DataFrame:
    """Every sample's rows scored under every member of that sample's ensemble.

    ``rows`` holds (sample_id, shard, simulation_id, the run's inputs, label);
    the mode-1 baseline fraction under the member's coefficients is the
    prediction.  The ensemble side is broadcast (its size is fixed by the
    sample and member counts).
    """
    members = F.broadcast(wide_members(ensemble))
    joined = rows.join(members, "sample_id")
    coefficients = {n: F.col(n) for n in COEFFICIENT_NAMES}
    scored = with_baseline_activation(joined, coefficients=coefficients)
    return scored.select(
        "sample_id", "member", "shard", "simulation_id", F.col("_arg_frac_1").alias("prediction"), F.col(label).alias("label")
    )


def member_errors(predictions: DataFrame) -> DataFrame:
    """Mean absolute error of each (sample_id, member); rows missing either side are left out."""
    err = F.abs(F.col("prediction") - F.col("label"))
    return predictions.groupBy("sample_id", "member").agg(F.avg(err).alias("mae"))


ROUND_SCHEMA = StructType([*ENSEMBLE_SCHEMA.fields, StructField("mae", DoubleType())])


def _eki_step(u: np.ndarray, g: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(updated 6 x J ensemble, each member's mean absolute error before the update).

    g is the k x J prediction matrix and y the k labels.  Errors skip pairs with
    a missing side; the update uses rows where the label and every member's
    prediction exist.
    """
    j = u.shape[1]
    pair_ok = np.isfinite(g) & np.isfinite(y)[:, None]
    abs_err = np.where(pair_ok, np.abs(g - np.nan_to_num(y)[:, None]), 0.0)
    counts = pair_ok.sum(axis=0)
    mae = np.where(counts > 0, abs_err.sum(axis=0) / np.maximum(counts, 1), np.nan)
    ok = pair_ok.all(axis=1)
    gm, ym = g[ok], y[ok]
    if gm.shape[0] > 0:
        uc = u - u.mean(axis=1, keepdims=True)
        gc = gm - gm.mean(axis=1, keepdims=True)
        e = ym[:, None] - gm
        u = u + uc @ np.linalg.solve(gc.T @ gc + j * np.eye(j), gc.T @ e)
    return u, mae


def _kalman_group(names: Sequence[str]):
    index = {n: i for i, n in enumerate(names)}

    def update(ens: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if ens.empty:
            return pd.DataFrame(columns=ROUND_SCHEMA.fieldNames())
        sample = int(ens["sample_id"].iloc[0])
        member_ids = np.sort(ens["member"].unique())
        j = len(member_ids)
        col_of = {m: i for i, m in enumerate(member_ids)}
        u = np.full((len(names), j), np.nan)
        for m, n, val in zip(ens["member"], ens["name"], ens["u"]):
            u[index[n], col_of[m]] = val
        if rows.empty:
            g, y = np.empty((0, j)), np.empty(0)
        else:
            g = np.vstack([np.asarray(a, dtype=float) for a in rows["predictions"]])
            y = rows["label"].to_numpy(dtype=float)
        u, mae = _eki_step(u, g, y)
        out = [
            (sample, int(m), n, float(u[index[n], c]), float(math.exp(u[index[n], c])), float(mae[c]))
            for m, c in col_of.items()
            for n in names
        ]
        return pd.DataFrame(out, columns=ROUND_SCHEMA.fieldNames())

    return update


def kalman_update_with_errors(
    ensemble: DataFrame, predictions: DataFrame, names: Sequence[str] = COEFFICIENT_NAMES
) -> DataFrame:
    """The updated ensemble, each member also carrying its error under the incoming ensemble.

    Predictions are first gathered per scored row into one array ordered by
    member (a group of J values), so each sample's task receives k rows of J
    numbers rather than k x J rows.
    """
    per_row = predictions.groupBy("sample_id", "shard", "simulation_id").agg(
        F.sort_array(F.collect_list(F.struct("member", "prediction"))).alias("_p"), F.first("label").alias("label")
    )
    rows = per_row.select("sample_id", F.col("_p.prediction").alias("predictions"), "label")
    ship_package(ensemble.sparkSession)
    ens = ensemble.select("sample_id", "member", "name", "u")
    return ens.groupBy("sample_id").cogroup(rows.groupBy("sample_id")).applyInPandas(_kalman_group(list(names)), ROUND_SCHEMA)


def kalman_update(ensemble: DataFrame, predictions: DataFrame, names: Sequence[str] = COEFFICIENT_NAMES) -> DataFrame:
    """One ensemble Kalman inversion step per sample, identity noise covariance.

    U' = U + Uc (Gc' Gc + J I)^-1 (Gc' E), with Uc, Gc centred across members
    and E = label - prediction.  Rows where any member's prediction or the
    label is missing do not take part.  No noise is added to the labels.
    """
    return kalman_update_with_errors(ensemble, predictions, names).select(*ENSEMBLE_SCHEMA.fieldNames())


def _erfc_np(x: np.ndarray) -> np.ndarray:
    ax = np.abs(x)
    t = 1.0 / (1.0 + ph.ERFC_P * ax)
    poly = np.full_like(ax, ph.ERFC_A[-1])
    for a in reversed(ph.ERFC_A[:-1]):
        poly = poly * t + a
    tail = poly * t * np.exp(-ax * ax)
    return np.where(x >= 0, tail, 2.0 - tail)


def baseline_mode_one(rows: pd.DataFrame, coef: dict[str, np.ndarray]) -> np.ndarray:
    """Mode-1 baseline fraction of k rows under J coefficient vectors, as a k x J array.

    The same closed form as :func:`cumulus.functions.physics.with_baseline_activation`,
    for one sample's rows inside a task; undefined values come out as NaN.
    """
    with np.errstate(all="ignore"):
        t = rows["initial_temperature"].to_numpy(float)[:, None]
        p = rows["initial_pressure"].to_numpy(float)[:, None]
        w = rows["velocity"].to_numpy(float)[:, None]
        m = rows["num_modes"].to_numpy(float)[:, None]
        x = t - 273.15
        es = np.full_like(x, ph.SATURATION_VAPOR_COEFFS[-1])
        for a in reversed(ph.SATURATION_VAPOR_COEFFS[:-1]):
            es = es * x + a
        es = es * 100.0
        a_term = 2.0 * ph.SURFACE_TENSION / (ph.RHO_WATER * ph.R_VAPOR * t)
        alpha = ph.GRAVITY * ph.LATENT_HEAT / (ph.CP_AIR * ph.R_VAPOR) / (t * t) - ph.GRAVITY / ph.R_DRY / t
        gamma = ph.R_VAPOR * t / es + ph.R_DRY * ph.LATENT_HEAT**2 / (ph.R_VAPOR * ph.CP_AIR) / (p * t)
        g_term = 1.0 / (
            ph.RHO_WATER * ph.R_VAPOR * t / (es * ph.VAPOR_DIFFUSIVITY)
            + (ph.LATENT_HEAT * ph.RHO_WATER / ph.THERMAL_CONDUCTIVITY / t) * (ph.LATENT_HEAT / ph.R_VAPOR / t - 1.0)
        )
        aw = alpha * w / g_term
        zeta = (2.0 / 3.0) * a_term * np.sqrt(aw)
        aw15 = np.power(aw, 1.5)
        f1, f2, g1, g2, p1, p2 = (coef[n][None, :] for n in COEFFICIENT_NAMES)
        total = np.zeros((len(rows), f1.shape[1]))
        first = None
        for i in range(1, int(rows["num_modes"].max()) + 1 if len(rows) else 2):
            n_i = rows[f"mode_{i}_N"].to_numpy(float)[:, None]
            mean_i = rows[f"mode_{i}_mean"].to_numpy(float)[:, None]
            sd_i = rows[f"mode_{i}_stdev"].to_numpy(float)[:, None]
            kappa_i = rows[f"mode_{i}_kappa"].to_numpy(float)[:, None]
            eta = aw15 / (2.0 * np.pi * ph.RHO_WATER * gamma * n_i)
            sm = (2.0 / np.sqrt(kappa_i)) * np.power(a_term / (3.0 * mean_i), 1.5)
            ln_sd = np.log(sd_i)
            term = (
                f1 * np.exp(f2 * ln_sd * ln_sd) * np.power(zeta / eta, p1)
                + (g1 + g2 * ln_sd) * np.power(sm * sm / (eta + 3.0 * zeta), p2)
            ) / (sm * sm)
            total = total + np.where((m >= i) & (kappa_i != 0), term, 0.0)
            if i == 1:
                first = (sm, sd_i, kappa_i)
        s_peak = np.where(total > 0, np.power(total, -0.5), np.where(np.isnan(total), np.nan, 0.0))
        sm, sd_1, kappa_1 = first
        arg = 2.0 * np.log(sm / s_peak) / (3.0 * np.sqrt(2.0) * np.log(sd_1))
        frac = np.where(kappa_1 == 0, 0.0, np.where(s_peak <= 0, 0.0, _erfc_np(arg) / 2.0))
        return np.where(np.isnan(s_peak) & (kappa_1 != 0), np.nan, frac)


ROW_COLUMNS = ["sample_id", "num_modes", *mode_input_columns(MAX_MODES), *AMBIENT_INPUTS, "label"]


def _round_group(names: Sequence[str]):
    index = {n: i for i, n in enumerate(names)}

    def step(ens: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if ens.empty:
            return pd.DataFrame(columns=ROUND_SCHEMA.fieldNames())
        sample = int(ens["sample_id"].iloc[0])
        member_ids = np.sort(ens["member"].unique())
        j = len(member_ids)
        col_of = {m: i for i, m in enumerate(member_ids)}
        u = np.full((len(names), j), np.nan)
        for m, n, val in zip(ens["member"], ens["name"], ens["u"]):
            u[index[n], col_of[m]] = val
        g = baseline_mode_one(rows, {n: np.exp(u[index[n]]) for n in names})
        y = rows["label"].to_numpy(float)
        u, mae = _eki_step(u, g, y)
        out = [
            (sample, int(m), n, float(u[index[n], c]), float(math.exp(u[index[n], c])), float(mae[c]))
            for m, c in col_of.items()
            for n in names
        ]
        return pd.DataFrame(out, columns=ROUND_SCHEMA.fieldNames())

    return step


def kalman_round(rows: DataFrame, ensemble: DataFrame, names: Sequence[str] = COEFFICIENT_NAMES) -> DataFrame:
    """Score and update every sample's ensemble in one pass, one task per sample.

    Each sample's task receives its k rows and its J members only, scores the
    k x J predictions in place and applies the same update as
    :func:`kalman_update`; each member also carries its error before the update.
    """
    ship_package(ensemble.sparkSession)
    ens = ensemble.select("sample_id", "member", "name", "u")
    return ens.groupBy("sample_id").cogroup(rows.select(*ROW_COLUMNS).groupBy("sample_id")).applyInPandas(
        _round_group(list(names)), ROUND_SCHEMA
    )


CALIBRATED_SCHEMA = "sample_id int, iteration int, mae double, member int, name string, u double, value double"


def calibrate_samples(rows: DataFrame, ensemble: DataFrame, iterations: int = 100, names: Sequence[str] = COEFFICIENT_NAMES) -> DataFrame:
    """Every sample through all its rounds of scoring and updating, each sample in one task.

    A sample has a set number of rows and members, so its task is bounded.  The result
    holds two kinds of rows: the mean member error of each iteration, 0 (the prior) to
    ``iterations``, and the final ensemble (member, name, u, value).  Samples without
    rows give none.
    """
    ship_package(ensemble.sparkSession)

    def run(key: tuple, ens: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        columns = ["sample_id", "iteration", "mae", "member", "name", "u", "value"]
        if ens.empty or data.empty:
            return pd.DataFrame(columns=columns)
        wide = ens.pivot(index="name", columns="member", values="u").loc[list(names)]
        u, y = wide.to_numpy(float), data["label"].to_numpy(float)
        out = []
        for i in range(iterations + 1):
            g = baseline_mode_one(data, dict(zip(names, np.exp(u))))
            updated, mae = _eki_step(u, g, y)
            out.append((key[0], i, float(np.nanmean(mae)) if np.isfinite(mae).any() else None, None, None, None, None))
            u = updated if i < iterations else u
        out += [
            (key[0], None, None, m, n, u[i, j], math.exp(u[i, j])) for i, n in enumerate(names) for j, m in enumerate(wide.columns)
        ]
        return pd.DataFrame(out, columns=columns).astype({"iteration": "Int32", "member": "Int32"})

    ens = ensemble.select("sample_id", "member", "name", "u")
    return ens.groupBy("sample_id").cogroup(rows.select(*ROW_COLUMNS).groupBy("sample_id")).applyInPandas(run, CALIBRATED_SCHEMA)


def pooled_parameters(ensemble: DataFrame) -> DataFrame:
    """Per name: the average over samples of exp(mean of u over the sample's members)."""
    per_sample = ensemble.groupBy("sample_id", "name").agg(F.exp(F.avg("u")).alias("m"))
    return per_sample.groupBy("name").agg(F.avg("m").alias("value"))


def error_trace_point(predictions: DataFrame, iteration: int) -> DataFrame:
    """Mean member error of each sample under one iteration's ensemble."""
    return (
        member_errors(predictions)
        .groupBy("sample_id")
        .agg(F.avg("mae").alias("mae"))
        .select("sample_id", F.lit(iteration).cast("int").alias("iteration"), "mae")
    )
