"""Incremental customer features: read only new loads and a running state.

Batches of ``transactions`` (distinct ``batch_id``) are applied in ascending order. A
step takes the next few pending batches, folds their rows into each customer's running
state, and computes the features of the customers with rows in them from that state
(:mod:`featureworks.operators.customer_state`). Features and state are committed with the
names of the batches. A restarted job reads the commits and continues after the last
applied batch. The end result equals the batch feature job over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators.customer_state import features_from_state, folded, state_parts
from featureworks.operators.versions import newest_per_key
from featureworks.plans.stores import RunningTable
from featureworks.session import job_folder, reliable_checkpoint
from featureworks.sources.tables import read_table


class CurrentFeatures:
    """Current unscaled customer features below ``path``, with the running state behind them."""

    def __init__(self, spark: SparkSession, path: str):
        self.state = RunningTable(spark, f"{path}/state", folded)
        self.features = RunningTable(spark, f"{path}/features", lambda df: newest_per_key(df, "customer_id", ["version"]))

    def current(self) -> DataFrame | None:
        found = self.features.read()
        return None if found is None else found.drop("version")

    def fold(self, new_rows: DataFrame, note: dict) -> None:
        """Add ``new_rows`` to the running state."""
        self.state.add(state_parts(new_rows), note)

    def publish(self, new_rows: DataFrame, history: DataFrame, note: dict) -> None:
        """Renew the features of the customers in ``new_rows`` from the state.

        ``history`` is read only for customers whose state leaves a feature open.
        """
        touched = reliable_checkpoint(new_rows.where(F.col("customer_id").isNotNull()).select("customer_id").distinct(), "touched-customers")
        state = self.state.read().join(touched, "customer_id", "left_semi")
        version = F.lit(len(self.features.notes())).alias("version")
        self.features.add(features_from_state(state, history).select("*", version), note)


def _batches(table: RunningTable) -> set[int]:
    return {b for note in table.notes() for b in note.get("batches", [])}


class FeatureRefresher:
    def __init__(self, spark: SparkSession, source: DataFrame, path: str, batches_per_step: int | None = None):
        self.spark = spark
        self.source = source
        self.table = CurrentFeatures(spark, path)
        self.batches_per_step = batches_per_step

    def applied(self) -> set[int]:
        return _batches(self.table.features)

    def run(self, max_steps: int | None = None) -> int:
        done, in_state = self.applied(), _batches(self.table.state)
        ids = sorted(r[0] for r in self.source.select("batch_id").distinct().collect())
        pending = [b for b in ids if b not in done]
        size = self.batches_per_step or max(len(pending), 1)
        steps = 0
        for i in range(0, len(pending), size):
            if max_steps is not None and steps >= max_steps:
                break
            step = pending[i : i + size]
            of = lambda batches: self.source.where(F.col("batch_id").isin(batches))
            new = [b for b in step if b not in in_state]  # a stopped job may have got as far as the state
            if new:
                self.table.fold(of(new), {"batches": new})
            self.table.publish(of(step), self.source.where(F.col("batch_id") <= F.lit(step[-1])), {"batches": step})
            steps += 1
        return steps


STEPS = 4


def incremental_feature_refresh(
    spark: SparkSession, tables: str, workdir: str | None = None, steps: int = STEPS
) -> DataFrame:
    """Apply all load batches in ``steps`` merges, stopping after the first and resuming."""
    source = read_table(spark, tables, "transactions")
    path = f"{workdir or job_folder(spark, 'feature_refresh')}/current"
    n = source.select("batch_id").distinct().count()
    per_step = max(1, -(-n // steps))
    FeatureRefresher(spark, source, path, per_step).run(max_steps=1)
    FeatureRefresher(spark, source, path, per_step).run()
    return CurrentFeatures(spark, path).current()
