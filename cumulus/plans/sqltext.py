"""Builders of the DuckDB SQL that restates some jobs independently of Spark.

The reference SQL of a job lives beside it as a module constant; these helpers
only spell the shared pieces (NaN handling, mode counting, the baseline formula)
once, so the constants stay readable.
"""

from __future__ import annotations

import math

from cumulus.functions.columns import MAX_MODES, MODE_INPUTS
from cumulus.functions.physics import (
    CP_AIR,
    DEFAULT_COEFFICIENTS,
    EPSILON,
    ERFC_A,
    ERFC_P,
    GRAVITY,
    LATENT_HEAT,
    R_DRY,
    R_VAPOR,
    RHO_WATER,
    SATURATION_VAPOR_COEFFS,
    SURFACE_TENSION,
    THERMAL_CONDUCTIVITY,
    VAPOR_DIFFUSIVITY,
)


def isnan(c: str) -> str:
    """NaN test spelled so that Parquet statistics cannot fold it away."""
    return f"(NOT isfinite({c}) AND NOT isinf({c}))"


def nn(c: str) -> str:
    """NaN as NULL."""
    return f"(CASE WHEN {isnan(c)} THEN NULL ELSE {c} END)"


def supersaturation(s: str = "S_max", rh: str = "RH") -> str:
    return f"(CASE WHEN {s} IS NULL OR {isnan(s)} THEN {rh} - 1 ELSE {s} END)"


def mode_count(max_modes: int = MAX_MODES) -> str:
    expr = str(max_modes)
    for i in range(max_modes, 0, -1):
        expr = f"CASE WHEN {nn(f'mode_{i}_N')} IS NULL THEN {i - 1} ELSE {expr} END"
    return f"CAST(({expr}) AS INTEGER)"


def valid(s: str = "S_max", lo: float = 0.0, hi: float = 0.2) -> str:
    return f"({s} IS NOT NULL AND NOT {isnan(s)} AND {s} > {lo!r} AND {s} < {hi!r})"


def saturation_vapor_pressure(t: str) -> str:
    x = f"({t} - 273.15)"
    acc = repr(SATURATION_VAPOR_COEFFS[-1])
    for a in reversed(SATURATION_VAPOR_COEFFS[:-1]):
        acc = f"({acc} * {x} + {a!r})"
    return f"({acc} * 100.0)"


def vapor_mix_ratio(t: str, p: str, rh: float = 1.0) -> str:
    e = f"({rh!r} * {saturation_vapor_pressure(t)})"
    return f"({EPSILON!r} * {e} / ({p} - {e}))"


def erfc(x: str) -> str:
    ax = f"abs({x})"
    t = f"(1.0 / (1.0 + {ERFC_P!r} * {ax}))"
    poly = repr(ERFC_A[-1])
    for a in reversed(ERFC_A[:-1]):
        poly = f"({poly} * {t} + {a!r})"
    tail = f"({poly} * {t} * exp(-{ax} * {ax}))"
    return f"(CASE WHEN {x} >= 0 THEN {tail} ELSE 2.0 - {tail} END)"


def baseline_ctes(source: str, peak: str | None = None, coef: dict[str, str] | None = None) -> str:
    """CTEs arg1 ... arg4 over ``source``; arg4 adds S_pred and frac_1 ... frac_4.

    ``source`` must have num_modes, the wide mode inputs, velocity,
    initial_temperature and initial_pressure (and ``peak`` if given).
    """
    c = {k: repr(v) for k, v in DEFAULT_COEFFICIENTS.items()}
    c.update(coef or {})
    T, p, w = "initial_temperature", "initial_pressure", "velocity"
    es = saturation_vapor_pressure(T)
    l1 = (
        f"arg1 AS (SELECT *, {2 * SURFACE_TENSION!r} / ({RHO_WATER * R_VAPOR!r} * {T}) AS a_A, "
        f"{GRAVITY * LATENT_HEAT / (CP_AIR * R_VAPOR)!r} / ({T} * {T}) - {GRAVITY / R_DRY!r} / {T} AS a_alpha, "
        f"{R_VAPOR!r} * {T} / {es} + {R_DRY * LATENT_HEAT**2 / (R_VAPOR * CP_AIR)!r} / ({p} * {T}) AS a_gamma, "
        f"1.0 / ({RHO_WATER * R_VAPOR!r} * {T} / ({es} * {VAPOR_DIFFUSIVITY!r}) + "
        f"({LATENT_HEAT * RHO_WATER / THERMAL_CONDUCTIVITY!r} / {T}) * ({LATENT_HEAT / R_VAPOR!r} / {T} - 1.0)) AS a_G "
        f"FROM {source})"
    )
    l2 = (
        "arg2 AS (SELECT *, (2.0 / 3.0) * a_A * sqrt(a_alpha * " + w + " / a_G) AS a_zeta, "
        "pow(a_alpha * " + w + " / a_G, 1.5) AS a_aw15 FROM arg1)"
    )
    per_mode = []
    for i in range(1, MAX_MODES + 1):
        per_mode.append(
            f"CASE WHEN num_modes >= {i} THEN a_aw15 / ({2 * math.pi * RHO_WATER!r} * a_gamma * mode_{i}_N) END AS a_eta_{i}"
        )
        per_mode.append(
            f"CASE WHEN num_modes >= {i} THEN (2.0 / sqrt(mode_{i}_kappa)) * pow(a_A / (3.0 * mode_{i}_mean), 1.5) END AS a_sm_{i}"
        )
    l3 = "arg3 AS (SELECT *, " + ", ".join(per_mode) + " FROM arg2)"
    if peak is None:
        terms = []
        for i in range(1, MAX_MODES + 1):
            ln_sd = f"ln(mode_{i}_stdev)"
            term = (
                f"({c['f1']} * exp({c['f2']} * {ln_sd} * {ln_sd}) * pow(a_zeta / a_eta_{i}, {c['p1']}) + "
                f"({c['g1']} + {c['g2']} * {ln_sd}) * pow(a_sm_{i} * a_sm_{i} / (a_eta_{i} + 3.0 * a_zeta), {c['p2']})) "
                f"/ (a_sm_{i} * a_sm_{i})"
            )
            terms.append(f"(CASE WHEN num_modes >= {i} AND mode_{i}_kappa <> 0 THEN {term} ELSE 0.0 END)")
        total = " + ".join(terms)
        l4a = f"arg4a AS (SELECT *, {total} AS a_sum FROM arg3)"
        l4b = "arg4b AS (SELECT *, CASE WHEN a_sum > 0 THEN pow(a_sum, -0.5) END AS S_pred, " \
              "coalesce(CASE WHEN a_sum > 0 THEN pow(a_sum, -0.5) END, CASE WHEN a_sum IS NOT NULL THEN 0.0 END) AS a_S FROM arg4a)"
        src = "arg4b"
        pre = [l4a, l4b]
    else:
        pre = [f"arg4b AS (SELECT *, {peak} AS S_pred, {peak} AS a_S FROM arg3)"]
        src = "arg4b"
    fr = []
    for i in range(1, MAX_MODES + 1):
        arg = f"2.0 * ln(a_sm_{i} / a_S) / ({3.0 * math.sqrt(2.0)!r} * ln(mode_{i}_stdev))"
        fr.append(
            f"CASE WHEN num_modes >= {i} THEN (CASE WHEN mode_{i}_kappa = 0 THEN 0.0 WHEN a_S <= 0 THEN 0.0 "
            f"ELSE {erfc(arg)} / 2.0 END) END AS frac_{i}"
        )
    l5 = f"arg5 AS (SELECT *, {', '.join(fr)} FROM {src})"
    return ",\n".join([l1, l2, l3, *pre, l5])


def clean_mode_inputs(max_modes: int = MAX_MODES) -> str:
    return ", ".join(f"{nn(f'mode_{i}_{k}')} AS mode_{i}_{k}" for i in range(1, max_modes + 1) for k in MODE_INPUTS)


def keyed_uniform(seed: int, *exprs: str) -> str:
    """The same draw as :func:`cumulus.operators.sampling.keyed_uniform`, in DuckDB."""
    text = f"concat_ws(':', {int(seed)}, {', '.join(exprs)})"
    return f"(((('0x' || substr(md5({text}), 1, 13))::BIGINT) + 0.5) / 4503599627370496.0)"
