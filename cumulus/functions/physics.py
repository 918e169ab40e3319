"""Physical formulas as Spark column expressions.

Everything here stays inside whole-stage code generation: polynomials are in
Horner form and the per-mode sums are unrolled over the (at most four) modes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions.columns import modes_in

# Flatau, Walko and Cotton (1992) saturation vapour pressure over water:
# e_s = 100 * sum(a_i * (T - 273.15)^i) Pa, coefficients a_0 ... a_8.
SATURATION_VAPOR_COEFFS = (
    6.115836990,
    0.444606896,
    0.143177157e-1,
    0.264224321e-3,
    0.299291081e-5,
    0.203154182e-7,
    0.702620698e-10,
    0.379534310e-13,
    -0.321582393e-15,
)
# Ratio of the molar masses of water and dry air used by the run tables.
EPSILON = 0.6218501898515705

# Abramowitz and Stegun 7.1.26: erfc(x) = t*(a1 + t*(a2 + ...)) * exp(-x^2) for x >= 0,
# t = 1 / (1 + P x); absolute error below 1.5e-7.
ERFC_P = 0.3275911
ERFC_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)

# Abdul-Razzak and Ghan (2000) coefficients: the paper's values and the prior means.
DEFAULT_COEFFICIENTS = {"f1": 0.5, "f2": 2.5, "g1": 1.0, "g2": 0.25, "p1": 1.5, "p2": 0.75}
COEFFICIENT_NAMES = ("f1", "f2", "g1", "g2", "p1", "p2")

# Physical constants of the baseline (SI units).
GRAVITY = 9.81
R_VAPOR = 461.5
R_DRY = 287.0
CP_AIR = 1005.0
LATENT_HEAT = 2.5e6
RHO_WATER = 1000.0
SURFACE_TENSION = 0.072
VAPOR_DIFFUSIVITY = 2.26e-5
THERMAL_CONDUCTIVITY = 2.4e-2


def saturation_vapor_pressure(temperature: Column) -> Column:
    """e_s(T) in Pa by the ninth-order polynomial above."""
    x = temperature - F.lit(273.15)
    acc = F.lit(SATURATION_VAPOR_COEFFS[-1])
    for a in reversed(SATURATION_VAPOR_COEFFS[:-1]):
        acc = acc * x + F.lit(a)
    return acc * F.lit(100.0)


def vapor_mix_ratio(temperature: Column, pressure: Column, rh: float | Column = 1.0) -> Column:
    """Water-vapour mixing ratio eps * e / (p - e) with e = rh * e_s(T)."""
    e = (rh if isinstance(rh, Column) else F.lit(float(rh))) * saturation_vapor_pressure(temperature)
    return F.try_divide(F.lit(EPSILON) * e, pressure - e)


def erfc(x: Column) -> Column:
    """Complementary error function (absolute error below 1.5e-7)."""
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(ERFC_P) * ax)
    poly = F.lit(ERFC_A[-1])
    for a in reversed(ERFC_A[:-1]):
        poly = poly * t + F.lit(a)
    tail = poly * t * F.exp(-ax * ax)
    return F.when(x >= 0, tail).otherwise(F.lit(2.0) - tail)


def _coef(coefficients: Mapping[str, float | Column] | None, name: str) -> Column:
    value = (coefficients or {}).get(name, DEFAULT_COEFFICIENTS[name])
    return value if isinstance(value, Column) else F.lit(float(value))


def kelvin_term(temperature: Column) -> Column:
    """A = 2 sigma / (rho_w R_v T)."""
    return F.lit(2.0 * SURFACE_TENSION) / (F.lit(RHO_WATER * R_VAPOR) * temperature)


def critical_supersaturation(a_term: Column, mean: Column, kappa: Column) -> Column:
    """Sm = (2 / sqrt(kappa)) (A / (3 mean))^1.5 for a lognormal mode."""
    return F.try_divide(F.lit(2.0), F.sqrt(kappa)) * F.pow(F.try_divide(a_term, F.lit(3.0) * mean), 1.5)


def activated_fraction(s_peak: Column, s_crit: Column, stdev: Column, kappa: Column) -> Column:
    """Fraction of a lognormal mode activated at peak supersaturation S.

    erfc(2 ln(Sm / S) / (3 sqrt(2) ln stdev)) / 2; zero for kappa 0 or S <= 0.
    """
    arg = F.try_divide(
        F.lit(2.0) * F.log(F.try_divide(s_crit, s_peak)),
        F.lit(3.0 * math.sqrt(2.0)) * F.log(stdev),
    )
    return (
        F.when(kappa == 0, F.lit(0.0))
        .when(s_peak <= 0, F.lit(0.0))
        .otherwise(erfc(arg) / F.lit(2.0))
    )


def with_baseline_activation(
    df: DataFrame,
    num_modes: str = "num_modes",
    coefficients: Mapping[str, float | Column] | None = None,
    temperature: str = "initial_temperature",
    pressure: str = "initial_pressure",
    velocity: str = "velocity",
    peak: str | None = None,
    s_out: str = "_arg_S",
    frac_prefix: str = "_arg_frac_",
    max_modes: int | None = None,
) -> DataFrame:
    """Adds the closed-form peak supersaturation and each mode's activated fraction.

    Modes come from the wide ``mode_{i}_N/mean/stdev/kappa`` columns; mode i takes
    part when i <= ``num_modes``.  With ``peak`` set, the supersaturation is read
    from that column instead of the Abdul-Razzak and Ghan estimate.  Fractions of
    absent modes are null.  Intermediates are computed in successive projections
    so the expression tree stays small.  Without ``max_modes`` all modes that the
    table has columns for are scored.
    """
    max_modes = modes_in(df.columns) if max_modes is None else max_modes
    T, p, w = F.col(temperature), F.col(pressure), F.col(velocity)
    base_cols = df.columns
    es = saturation_vapor_pressure(T)
    staged = df.select(
        "*",
        kelvin_term(T).alias("_arg_A"),
        (
            F.lit(GRAVITY * LATENT_HEAT / (CP_AIR * R_VAPOR)) / (T * T) - F.lit(GRAVITY / R_DRY) / T
        ).alias("_arg_alpha"),
        (F.lit(R_VAPOR) * T / es + F.lit(R_DRY * LATENT_HEAT**2 / (R_VAPOR * CP_AIR)) / (p * T)).alias("_arg_gamma"),
        (
            F.lit(1.0)
            / (
                F.lit(RHO_WATER * R_VAPOR) * T / (es * F.lit(VAPOR_DIFFUSIVITY))
                + (F.lit(LATENT_HEAT * RHO_WATER / THERMAL_CONDUCTIVITY) / T)
                * (F.lit(LATENT_HEAT / R_VAPOR) / T - F.lit(1.0))
            )
        ).alias("_arg_G"),
    )
    aw = F.col("_arg_alpha") * w / F.col("_arg_G")
    staged = staged.select(
        "*",
        (F.lit(2.0 / 3.0) * F.col("_arg_A") * F.sqrt(aw)).alias("_arg_zeta"),
        F.pow(aw, 1.5).alias("_arg_aw15"),
    )
    per_mode = []
    for i in range(1, max_modes + 1):
        present = F.col(num_modes) >= i
        n_i, mean_i = F.col(f"mode_{i}_N"), F.col(f"mode_{i}_mean")
        sd_i, kappa_i = F.col(f"mode_{i}_stdev"), F.col(f"mode_{i}_kappa")
        eta = F.try_divide(
            F.col("_arg_aw15"), F.lit(2.0 * math.pi * RHO_WATER) * F.col("_arg_gamma") * n_i
        )
        per_mode += [
            F.when(present, eta).alias(f"_arg_eta_{i}"),
            F.when(present, critical_supersaturation(F.col("_arg_A"), mean_i, kappa_i)).alias(f"_arg_sm_{i}"),
        ]
    staged = staged.select("*", *per_mode)
    f1, f2, g1, g2 = (_coef(coefficients, k) for k in ("f1", "f2", "g1", "g2"))
    p1, p2 = _coef(coefficients, "p1"), _coef(coefficients, "p2")
    if peak is None:
        total = F.lit(0.0)
        for i in range(1, max_modes + 1):
            ln_sd = F.log(F.col(f"mode_{i}_stdev"))
            sm, eta = F.col(f"_arg_sm_{i}"), F.col(f"_arg_eta_{i}")
            zeta = F.col("_arg_zeta")
            term = (
                f1 * F.exp(f2 * ln_sd * ln_sd) * F.pow(F.try_divide(zeta, eta), p1)
                + (g1 + g2 * ln_sd) * F.pow(F.try_divide(sm * sm, eta + F.lit(3.0) * zeta), p2)
            ) / (sm * sm)
            contributes = (F.col(num_modes) >= i) & (F.col(f"mode_{i}_kappa") != 0)
            total = total + F.when(contributes, term).otherwise(F.lit(0.0))
        staged = staged.select("*", total.alias("_arg_sum"))
        s_col = F.when(F.col("_arg_sum") > 0, F.pow(F.col("_arg_sum"), -0.5))
        staged = staged.select("*", s_col.alias(s_out))
        s_peak = F.coalesce(F.col(s_out), F.when(F.col("_arg_sum").isNotNull(), F.lit(0.0)))
    else:
        staged = staged.select("*", F.col(peak).cast("double").alias(s_out))
        s_peak = F.col(s_out)
    fracs = [
        F.when(
            F.col(num_modes) >= i,
            activated_fraction(s_peak, F.col(f"_arg_sm_{i}"), F.col(f"mode_{i}_stdev"), F.col(f"mode_{i}_kappa")),
        ).alias(f"{frac_prefix}{i}")
        for i in range(1, max_modes + 1)
    ]
    return staged.select(*base_cols, s_out, *fracs)
