"""Random-forest regression pipelines and their reports.

The forest settings mirror a library default that considers every feature at each
split (``featureSubsetStrategy='all'``; MLlib's ``auto`` would use a third), 100 trees
of depth at most 10, seed 42. MLlib bins continuous features into ``maxBins`` candidate
thresholds; 128 keep the thresholds of heavy-tailed inputs apart. Trees differ from other
libraries' for the same seed, so only the quality of the fit, not its exact trees, carries over.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 100
    max_depth: int = 10
    min_instances_per_node: int = 1
    feature_subset_strategy: str = "all"
    max_bins: int = 128
    seed: int = 42
    # Histogram memory per pass: larger groups of nodes per pass mean fewer passes.
    max_memory_mb: int = 2048

    def regressor(self, label: str) -> RandomForestRegressor:
        return RandomForestRegressor(
            featuresCol="features",
            labelCol=label,
            predictionCol="prediction",
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_instances_per_node,
            featureSubsetStrategy=self.feature_subset_strategy,
            maxBins=self.max_bins,
            seed=self.seed,
            maxMemoryInMB=self.max_memory_mb,
        )


FEWEST_TASKS, TASK_ROWS = 4, 500_000


def in_few_tasks(train: DataFrame) -> DataFrame:
    """``train`` in no more partitions than its rows need.

    Every task of a pass shuffles a histogram for each tree node, however few rows it has, so
    narrow rows cut into many partitions shuffle far more than they hold. Reads ``train`` once to count it.
    """
    return train.coalesce(max(FEWEST_TASKS, math.ceil(train.count() / TASK_ROWS)))


def assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def fit_pipeline(stages, train: DataFrame) -> PipelineModel:
    return Pipeline(stages=list(stages)).fit(train)


def forest_of(model: PipelineModel) -> RandomForestRegressionModel:
    return next(s for s in model.stages if isinstance(s, RandomForestRegressionModel))


def feature_order(model: PipelineModel) -> list[str]:
    return list(next(s for s in model.stages if isinstance(s, VectorAssembler)).getInputCols())


def importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``feature, importance`` for every model input (impurity-based, summing to 1)."""
    values = forest_of(model).featureImportances.toArray().tolist()
    rows = list(zip(feature_order(model), [float(v) for v in values]))
    return spark.createDataFrame(rows, "feature string, importance double")


def ranked(importance: DataFrame, k: int | None = None, min_importance: float | None = None) -> DataFrame:
    """Importances ranked 1.. by importance descending, ties by name; one row per input."""
    from pyspark.sql import Window

    df = importance
    if min_importance is not None:
        df = df.where(F.col("importance") >= F.lit(min_importance))
    # A handful of rows: one per model input.
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    out = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return out.where(F.col("rank") <= k) if k is not None else out


def save(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
