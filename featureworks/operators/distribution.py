"""Distributions of columns as mergeable quantile sketches, and how far two of them are apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# With 4,000 values kept per level, ranks are off by less than 0.1% of the rows.
SKETCH_SIZE = 4000
LEVELS = 1000


def column_sketches(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """One row per ``by`` and column (named in ``feature``) with a sketch of its non-null values."""
    made = df.groupBy(*by).agg(*[F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(SKETCH_SIZE)).alias(c) for c in columns])
    return made.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("sketch")) for c in columns])).alias("_s")).select(*by, "_s.*")


def share_distances(pairs: DataFrame, by: Sequence[str], a: str, b: str) -> DataFrame:
    """Per ``by`` the greatest difference, over all x, between the shares of values up to x in sketches ``a`` and ``b``.

    0 for equal distributions, 1 for separate ones. Each sketch stands for a thousand of its quantiles,
    each a thousandth of its values. Pairs in which a sketch is missing or empty are left out.
    """
    levels = F.array(*[F.lit((i + 0.5) / LEVELS) for i in range(LEVELS)])

    def points(sketch: str, into_a: float, into_b: float) -> DataFrame:
        x = F.explode(F.kll_sketch_get_quantile_double(sketch, levels))
        return pairs.where(filled(a) & filled(b)).select(*by, x.alias("_x"), F.lit(into_a).alias("_a"), F.lit(into_b).alias("_b"))

    filled = lambda sketch: F.col(sketch).isNotNull() & (F.kll_sketch_get_n_double(sketch) > 0)
    steps = points(a, 1 / LEVELS, 0.0).union(points(b, 0.0, 1 / LEVELS)).groupBy(*by, "_x").agg((F.sum("_a") - F.sum("_b")).alias("_step"))
    # A window holds the two thousand points of one pair.
    apart = F.abs(F.sum("_step").over(Window.partitionBy(*by).orderBy("_x")))
    return steps.select(*by, apart.alias("_apart")).groupBy(*by).agg(F.least(F.max("_apart"), F.lit(1.0)).alias("distance"))
