"""Z-scoring with population statistics.

A column becomes ``(x - mean) / std_pop``; a column whose minimum equals its maximum
becomes 0 everywhere (testing ``stddev_pop == 0`` is unreliable: a constant 0.1 column
gives about 6e-18). The statistics are four numbers per column, small and bounded, so
they are brought to the driver and applied as literals; they are also returned so a
caller can store or reuse them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column, mean, std, min, max`` (population std).

    The columns are unpivoted to ``(column, value)`` and aggregated per column, so the
    plan has four aggregate functions however many columns are scaled.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value"
    )
    return long.groupBy("column").agg(
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def zscore_expression(x: Column, mean: Column, std: Column, lo: Column, hi: Column) -> Column:
    return F.when(lo == hi, F.lit(0.0)).otherwise((x - mean) / std)


def zscore_columns(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Scale ``columns`` of ``df`` in place; returns ``(scaled, statistics)``.

    The statistics (four numbers per column) are computed by one job and applied as
    literals, so the scaled rows are a plain projection of ``df``; materialise ``df``
    first when it is expensive, since it is read twice.
    """
    columns = list(columns)
    stats = {r["column"]: r for r in column_statistics(df, columns).collect()}

    def lit(v):
        return F.lit(v).cast("double")

    out = []
    for c in df.columns:
        if c in stats:
            s = stats[c]
            out.append(
                zscore_expression(F.col(c).cast("double"), lit(s["mean"]), lit(s["std"]), lit(s["min"]), lit(s["max"])).alias(c)
            )
        else:
            out.append(F.col(c))
    rows = [(c, *(stats[c][k] if c in stats else None for k in ("mean", "std", "min", "max"))) for c in columns]
    table = df.sparkSession.createDataFrame(rows, "column string, mean double, std double, min double, max double")
    return df.select(*out), table
