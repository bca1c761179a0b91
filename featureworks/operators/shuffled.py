"""Rows with one input taken from another row, to see what a model owes to that input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.operators.ordering import sequence_within


def with_shuffled_inputs(rows: DataFrame, key: str, inputs: Sequence[str], shuffles: int, seed: int = 42) -> DataFrame:
    """Every row once per input and shuffle, with that input (named in ``feature``) shuffled among the rows.

    Each shuffle puts the rows in a new hash-random order and gives every row the value of the
    next one, the last row that of the first. ``key`` must be unique.
    """
    total = rows.count()
    spread = rows.withColumn("_shuffle", F.explode(F.sequence(F.lit(1), F.lit(shuffles))))
    hashed = spread.withColumn("_h", F.xxhash64(F.lit(seed), "_shuffle", key))
    placed = sequence_within(hashed, ["_shuffle"], [F.col("_h"), F.col(key)], F.shiftright("_h", 48), seq_col="_place").drop("_h")
    givers = placed.select("_shuffle", F.when(F.col("_place") == 1, F.lit(total)).otherwise(F.col("_place") - 1).alias("_place"),
                           F.struct(*inputs).alias("_given"))
    mixed = placed.join(givers, ["_shuffle", "_place"]).withColumn("feature", F.explode(F.array(*[F.lit(i) for i in inputs])))
    return mixed.withColumns({i: F.when(F.col("feature") == i, F.col("_given")[i]).otherwise(F.col(i)) for i in inputs}).drop(
        "_shuffle", "_place", "_given")
