"""Repeated rows: exact repeats of one id, and the same content under several ids.

Both use an aggregate followed by a join instead of a window over the group, so a group
of copies holding a large share of the rows is combined map-side and, in the join, split
by adaptive execution rather than sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Collapse rows that share ``key``; meant for copies that are equal in every column."""
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def copies_of_first(
    df: DataFrame,
    id_col: str,
    content: Sequence[str],
    first_by: Sequence[Column] | None = None,
    first_name: str = "first_id",
) -> DataFrame:
    """Rows whose ``content`` equals another row's, each with the id of its group's first.

    Content columns are compared with NULL equal to NULL (and NaN equal to NaN). The first
    of a group is the least ``first_by`` struct (default: the id itself); ``first_by`` must
    end with the id so that the choice is unique. Groups of one row give nothing.
    Returns ``id_col`` and ``first_name`` for every row that is not its group's first.
    """
    content = list(content)
    order = list(first_by) if first_by else [F.col(id_col)]
    firsts = (
        df.groupBy(*content)
        .agg(
            F.min(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)], F.col(id_col).alias("_id"))).alias("_first"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") > 1)
        .select(*[F.col(c).alias(f"_g_{c}") for c in content], F.col("_first._id").alias(first_name))
    )
    cond = [df[c].eqNullSafe(firsts[f"_g_{c}"]) for c in content]
    matched = df.join(firsts, on=cond, how="inner")
    return matched.where(F.col(id_col) != F.col(first_name)).select(id_col, first_name)
