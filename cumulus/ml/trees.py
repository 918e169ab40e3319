"""Boosted-tree emulators of one mode count as a Spark ML pipeline.

The fitted pipeline holds everything scoring needs: log features, the training
rows' scaling, the trees, and the map from the fitting scale back to a
fraction.  The label is turned into the fitting scale before fitting only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.ml.features import FromUnbounded, LogFeatures, log_features, to_unbounded


def fit_ready(rows: DataFrame, kind: str = "fraction") -> DataFrame:
    """Rows with a label and finite log features, plus the label on the fitting scale as ``z``."""
    finite = F.forall(log_features(F.col("features")), lambda x: x.isNotNull() & ~F.isnan(x))
    labelled = rows.where(F.col("label").isNotNull() & ~F.isnan("label") & finite)
    return labelled.withColumn("z", to_unbounded(F.col("label"), kind))


def preprocessing_stages() -> list:
    return [
        LogFeatures(inputCol="features", outputCol="log_features"),
        StandardScaler(inputCol="log_features", outputCol="scaled", withMean=True, withStd=True),
    ]


def boosted_trees(seed: int = 42, step_size: float = 0.1, max_depth: int = 5) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="scaled", labelCol="z", predictionCol="z_hat", seed=seed, stepSize=step_size, maxDepth=max_depth
    )


def fit_boosted_trees(train: DataFrame, seed: int = 42, kind: str = "fraction", **tree_params) -> PipelineModel:
    """Fits log features, scaling, trees on the fitting scale, and the inverse map, as one pipeline."""
    pipeline = Pipeline(
        stages=[*preprocessing_stages(), boosted_trees(seed, **tree_params), FromUnbounded(inputCol="z_hat", outputCol="prediction", kind=kind)]
    )
    return pipeline.fit(fit_ready(train, kind))


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("shard", "simulation_id")) -> DataFrame:
    """The model's prediction for every row; only the key and the features are read."""
    scored = model.transform(rows.select(*keep, "features"))
    return scored.select(*keep, "prediction")
