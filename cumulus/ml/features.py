"""Model inputs: log features, the label transform, feature scaling and pipeline stages.

Feature vectors come from the training table: for each mode N, mean, stdev,
kappa, then velocity, initial temperature and initial pressure.  Models see
log10 of number, radius and updraft.  The label (an activated fraction) is
fitted on an unbounded logit scale and predictions are mapped back; the pair of
maps is stored in the fitted pipeline so scoring never needs the label.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Logit offset: q = FRACTION_FLOOR + FRACTION_SPAN * label keeps labels of exactly 0 and 1 finite.
FRACTION_FLOOR = 0.005
FRACTION_SPAN = 0.99


def log_features(features: Column) -> Column:
    """log10 of every mode's N and mean and of the updraft; other entries unchanged.

    The mode count follows from the vector length (4 per mode plus 3).  A
    non-positive value under a logarithm gives null.
    """
    n_modes = (F.size(features) - F.lit(3)) / F.lit(4)

    def one(x: Column, i: Column) -> Column:
        logged = ((i < n_modes * 4) & ((i % 4 == 0) | (i % 4 == 1))) | (i == n_modes * 4)
        return F.when(logged, F.when(x > 0, F.log10(x))).otherwise(x)

    return F.transform(features, one)


def to_unbounded(label: Column, kind: str = "fraction") -> Column:
    """The fitting scale: logit of the squeezed fraction, or log of a peak supersaturation."""
    if kind == "peak":
        return F.log(label)
    q = F.lit(FRACTION_FLOOR) + F.lit(FRACTION_SPAN) * label
    return F.log(q / (F.lit(1.0) - q))


def from_unbounded(z: Column, kind: str = "fraction") -> Column:
    """Inverse of :func:`to_unbounded`; fractions are clamped to [0, 1], null and NaN give null."""
    known = z.isNotNull() & ~F.isnan(z)
    if kind == "peak":
        return F.when(known, F.exp(z))
    back = (F.lit(1.0) / (F.lit(1.0) + F.exp(-z)) - F.lit(FRACTION_FLOOR)) / F.lit(FRACTION_SPAN)
    return F.when(known, F.least(F.greatest(back, F.lit(0.0)), F.lit(1.0)))


def fit_scaling(train: DataFrame, col: str = "features") -> tuple[list[float], list[float]]:
    """Per position: mean and sample standard deviation over training rows (a list per statistic).

    Positions are few (4 per mode plus 3), so only 2 x positions numbers reach
    the driver.
    """
    stats = (
        train.select(F.posexplode(col).alias("pos", "x"))
        .groupBy("pos")
        .agg(F.avg("x").alias("m"), F.stddev_samp("x").alias("s"))
        .orderBy("pos")
        .collect()
    )
    return [r["m"] for r in stats], [r["s"] for r in stats]


def apply_scaling(col: Column, means: list[float], sds: list[float]) -> Column:
    """(x - mean) / sd per position; 0 where sd is 0 or undefined, null where x is null."""
    m = F.array(*[F.lit(v).cast("double") for v in means])
    s = F.array(*[F.lit(v).cast("double") for v in sds])
    return F.transform(
        col,
        lambda x, i: F.when(x.isNull(), F.lit(None).cast("double"))
        .when(F.coalesce(s[i], F.lit(0.0)) == 0, F.lit(0.0))
        .otherwise((x - m[i]) / s[i]),
    )


class LogFeatures(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: array features to a log-feature vector (missing entries become NaN)."""

    @keyword_only
    def __init__(self, inputCol: str = "features", outputCol: str = "log_features"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        logged = F.transform(log_features(F.col(self.getInputCol())), lambda x: F.coalesce(x, F.lit(float("nan"))))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(logged))


class FromUnbounded(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: maps a prediction on the fitting scale back to the label's scale."""

    kind = Param(Params._dummy(), "kind", "fraction or peak", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol: str = "z_hat", outputCol: str = "prediction", kind: str = "fraction"):
        super().__init__()
        self._setDefault(kind="fraction")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), from_unbounded(F.col(self.getInputCol()), self.getOrDefault(self.kind)))
