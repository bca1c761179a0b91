"""Versioned rows: newest version per key, as of a time, and version histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key`` (one or more columns): the row with the greatest ``order`` tuple, all columns unchanged.

    A ``max_by`` over the whole row, combined map-side, so a key with many versions never
    needs its rows in one task.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    keys = [F.col(k).alias(f"_k{i}") for i, k in enumerate([key] if isinstance(key, str) else key)]
    return df.groupBy(*keys).agg(F.max_by(row, rank).alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in cols]
    )


def as_of(df: DataFrame, key: str, stamp_col: str, stamp: Column, order: Sequence[str]) -> DataFrame:
    """The newest version of each key among rows stamped at or before ``stamp``."""
    return newest_per_key(df.where(F.col(stamp_col) <= stamp), key, order)
