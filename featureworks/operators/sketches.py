"""Approximate and threshold aggregates: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group: str, counted: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ``counted`` values per ``group`` (HyperLogLog++ sketches, merged map-side)."""
    return df.groupBy(group).agg(F.approx_count_distinct(counted, rsd).alias("estimate"))


def approx_quantiles_by(
    df: DataFrame,
    group: str,
    value: str,
    probabilities: Sequence[float],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Row count and approximate quantiles of ``value`` per ``group`` (values from the data)."""
    q = F.percentile_approx(value, list(probabilities), accuracy)
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counts are combined map-side, and the total is one aggregate row broadcast to the
    filter; the counts are exact, so they also meet any approximate-count tolerance.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("rows") >= F.col("_total") * F.lit(share))
        .select(key, "rows")
    )
