"""Small column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

MAX_MODES = 4
MODE_INPUTS = ("N", "mean", "stdev", "kappa")
MODE_METRICS = (
    "act_frac_S",
    "act_frac_S_interp",
    "act_frac_V",
    "smallest_dry_radius_activated",
    "wet_radius_mean",
    "wet_radius_stdev",
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so sorts, max and min see only real numbers."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def nulls_for_nans(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in every double (or the named) column, keeping order."""
    wanted = set(columns) if columns is not None else None
    out = []
    for field in df.schema.fields:
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        if is_float and (wanted is None or field.name in wanted):
            out.append(nan_to_null(field.name).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def supersaturation(s_max: str = "S_max", rh: str = "RH") -> Column:
    """A step's supersaturation: S_max, or RH - 1 where S_max is null or NaN."""
    s = F.col(s_max)
    return F.when(s.isNull() | F.isnan(s), F.col(rh) - F.lit(1.0)).otherwise(s)


def mode_count(prefix: str = "mode_", max_modes: int = MAX_MODES, columns: Iterable[str] | None = None) -> Column:
    """Number of leading modes i = 1, 2, ... whose mode_i_N is present (not null, not NaN), of all in ``columns``."""
    count = max_modes if columns is None else modes_in(columns, prefix)
    present = [f"{prefix}{i}_N" for i in range(1, count + 1)]
    expr = F.lit(len(present))
    for i in range(len(present), 0, -1):
        expr = F.when(nan_to_null(present[i - 1]).isNull(), F.lit(i - 1)).otherwise(expr)
    return expr.cast("int")


def modes_in(columns: Iterable[str], prefix: str = "mode_") -> int:
    """Probe column names: how many mode_i_N columns exist, up to the first gap."""
    cols = set(columns)
    m = 0
    while f"{prefix}{m + 1}_N" in cols:
        m += 1
    return m


def safe_log10(c: Column) -> Column:
    """log10 of positive values; null otherwise."""
    return F.when(c > 0, F.log10(c))
