"""Reproducible train/test splits with an exact test size.

Each unit gets a 64-bit hash of (seed, key). Units are ranked by (hash, key) with the
bucketed numbering of :mod:`featureworks.operators.ordering` (buckets are the top 16
bits of the hash), and the first ``ceil(fraction * n)`` are the test part. The result
depends only on the keys and the seed, never on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.operators.ordering import sequence_within

DEFAULT_TEST_FRACTION = 0.2
DEFAULT_SEED = 42


def hash_split(
    df: DataFrame,
    key: str,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    flag: str = "is_test",
) -> DataFrame:
    """Add ``flag``: true for exactly ``ceil(test_fraction * n)`` of the ``n`` rows.

    ``key`` should be unique per row (one row per unit).
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    hashed = df.withColumn("_h", h)
    ranked = sequence_within(
        hashed,
        [],
        [F.col("_h"), F.col(key)],
        F.shiftright(F.col("_h"), 48),
        seq_col="_rank",
    )
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    cut = F.ceil(F.col("_n") * F.lit(test_fraction))
    return (
        ranked.crossJoin(F.broadcast(total))
        .withColumn(flag, F.col("_rank") <= cut)
        .drop("_h", "_rank", "_n")
    )
