"""Ranges instead of single predictions, from the training labels in a forest's leaves.

A prediction averages over the leaves that a row reaches, one per tree. The same leaves hold a
distribution: each tree gives the labels in its leaf equal shares, and the trees count equally. The
range lies between two quantiles of it. Labels are kept per leaf in steps of half a percent, so a leaf's
size is bounded however many rows it holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureworks.models.forest import ForestSettings, forest_of
from featureworks.session import reliable_checkpoint

# Leaves of at least 20 rows: a distribution needs more labels than a mean does.
RANGE_FOREST = ForestSettings(num_trees=50, min_instances_per_node=20, feature_subset_strategy="onethird")
LOW, HIGH = 0.1, 0.9
STEPS = 200.0  # steps of the logarithm


@dataclass
class LeafRanges:
    """A fitted forest with the distribution of a positive label in each of its leaves."""

    model: PipelineModel
    leaves: DataFrame  # tree, leaf, step, share
    least: float
    most: float

    def ranges(self, rows: DataFrame, low: float = LOW, high: float = HIGH) -> DataFrame:
        """``rows`` with ``low`` and ``high``: the range that holds the label with probability high - low.

        Rows must have all of the model's inputs.
        """
        reached = reliable_checkpoint(rows.select(F.struct(*rows.columns).alias("_row"), *rows.columns).transform(
            lambda df: _with_leaves(self.model, df)).select("_row", "_leaves"), "leaves")
        # Rows that reach the same leaves share one range, however many there are.
        places = reached.select("_leaves").distinct().select("_leaves", F.posexplode("_leaves").alias("tree", "leaf"))
        # Both tables below take little space on disk but much in memory, so neither is broadcast.
        steps = places.join(self.leaves.hint("merge"), ["tree", "leaf"]).groupBy("_leaves", "step").agg(F.sum("share").alias("share"))
        until = Window.partitionBy("_leaves").orderBy("step")  # at most a few thousand steps
        every = Window.partitionBy("_leaves")
        at = steps.select("_leaves", "step", (F.sum("share").over(until) / F.sum("share").over(every)).alias("_below"))
        value = lambda q: F.greatest(F.least(F.exp(F.min(F.when(F.col("_below") >= q, F.col("step"))) / F.lit(STEPS)), F.lit(self.most)), F.lit(self.least))
        bounds = at.groupBy("_leaves").agg(value(low).alias("low"), value(high).alias("high"))
        return reached.hint("merge").join(bounds, "_leaves").select("_row.*", "low", "high")


def _with_leaves(model: PipelineModel, df: DataFrame) -> DataFrame:
    forest_of(model).setLeafCol("_leaf_vector")
    return model.transform(df).withColumn("_leaves", vector_to_array("_leaf_vector").cast("array<int>"))


def leaf_ranges(model: PipelineModel, train_rows: DataFrame, label: str) -> LeafRanges:
    """Collect the distribution of ``label`` in the leaves of ``model`` over the rows it was fitted on."""
    step = F.round(F.log(F.col(label)) * STEPS).cast("int").alias("step")
    rows = _with_leaves(model, train_rows).select(step, F.posexplode("_leaves").alias("tree", "leaf"))
    counts = rows.groupBy("tree", "leaf", "step").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("tree", "leaf"))
    leaves = reliable_checkpoint(counts.select("tree", "leaf", "step", share.alias("share")), "leaf-labels")
    least, most = train_rows.agg(F.min(label), F.max(label)).first()
    return LeafRanges(model, leaves, float(least), float(most))
