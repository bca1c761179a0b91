"""Ordered numbering and row-count frames that do not put a whole group in one task.

A window partitioned by customer sends every row of that customer to one task; with one
customer holding a large share of all rows that task dominates the job. The operators
here bound every window partition instead:

* :func:`sequence_within` numbers rows 1..n inside each group in a total order. Rows are
  first counted per (group, bucket), where the bucket is a coarse, order-preserving key
  such as the hour of the timestamp. A running sum over those small counts gives each
  bucket its offset, and rows are numbered inside their bucket only.
* :func:`with_row_frames` evaluates "this row and the n-1 before it" frames on top of that
  numbering. Rows are cut into fixed blocks of ``block_rows`` consecutive numbers; each
  block also receives a copy of the last ``n - 1`` rows of the block before it, so every
  frame is complete inside its block and no partition exceeds ``block_rows + n - 1`` rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.functions.time import MICROS_PER_DAY

DEFAULT_BLOCK_ROWS = 50_000
_MICROS_PER_HOUR = MICROS_PER_DAY // 24
_NULL_TIME_BUCKET = 1 << 62


def hour_bucket(ts: str, tiebreak: str) -> Column:
    """Order-preserving bucket for ``ORDER BY ts ASC NULLS LAST, tiebreak``.

    Dated rows fall into their hour; undated rows, which sort last by ``tiebreak``, fall
    into ranges of 2**20 tiebreak values placed after every hour.
    """
    hours = F.floor(
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))
        / F.lit(_MICROS_PER_HOUR)
    ).cast("long")
    undated = F.lit(_NULL_TIME_BUCKET) + F.floor(F.col(tiebreak) / F.lit(1 << 20)).cast("long")
    return F.coalesce(hours, undated)


def range_bucket(c: str, width: int = 1 << 16) -> Column:
    """Order-preserving bucket of a numeric ordering column: ranges of ``width`` values."""
    return F.floor(F.col(c) / F.lit(width)).cast("long")


def sequence_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    bucket: Column,
    seq_col: str = "seq",
) -> DataFrame:
    """Add ``seq``: 1..n within each group of ``group_by`` in ``order_by`` order.

    ``bucket`` must be non-decreasing along ``order_by`` inside a group and never NULL.
    Group keys must be non-NULL. With no group keys the numbering is global. Rows that tie
    on every ordering key get adjacent numbers in either order.
    """
    group_by = list(group_by)
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*group_by, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_by, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    numbered = keyed.join(offsets, on=group_by + ["_bucket"], how="inner")
    inside = Window.partitionBy(*group_by, "_bucket").orderBy(*order_by)
    return numbered.withColumn(seq_col, F.col("_offset") + F.row_number().over(inside)).drop(
        "_bucket", "_offset"
    )


def with_row_frames(
    df: DataFrame,
    group_by: Sequence[str],
    seq_col: str,
    max_rows: int,
    phases: Sequence[Callable[[Callable[[int | None], Window]], dict[str, Column]]],
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add window columns whose frames reach at most ``max_rows - 1`` rows back.

    Each phase receives ``frame(n)``: the window of the current row and up to ``n - 1``
    rows before it; ``frame(0)`` is the bare ordered window (for ``lag``), and
    ``frame(None)`` runs from the start of the block, which is exact only for quantities
    that later phases difference with ``lag(x, k)`` for ``k <= max_rows``. A phase returns
    new columns by name and may use the columns of earlier phases. Rows must carry a
    dense ``seq_col`` from :func:`sequence_within`.
    """
    if block_rows < max_rows:
        raise ValueError("block_rows must be at least the largest frame")
    group_by = list(group_by)
    carry = max_rows - 1
    seq = F.col(seq_col)
    block = F.floor((seq - 1) / F.lit(block_rows)).cast("long")
    slot = (seq - 1) % F.lit(block_rows)
    # Every row lives in its own block; the last `carry` rows of a block are also sent to
    # the next one, marked as copies, so frames starting before the block are complete.
    targets = F.when(slot >= block_rows - carry, F.array(block, block + 1)).otherwise(F.array(block))
    spread = df.withColumn("_block", F.explode(targets)).withColumn(
        "_copy", F.col("_block") != block
    )
    ordered = Window.partitionBy(*group_by, "_block").orderBy(seq)

    def frame(n: int | None) -> Window:
        if n is None:
            return ordered.rowsBetween(Window.unboundedPreceding, 0)
        return ordered if n <= 0 else ordered.rowsBetween(1 - n, 0)

    out = spread
    for phase in phases:
        added = phase(frame)
        out = out.select("*", *[c.alias(name) for name, c in added.items()])
    return out.where(~F.col("_copy")).drop("_block", "_copy")
