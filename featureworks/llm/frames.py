"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Name under which operators carry the untouched input row, so that no input column can
# clash with a working column.
ROW = "__row"


def quoted(name: str) -> str:
    """``name`` as one column name, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def packed(df: DataFrame, **working: Column) -> DataFrame:
    """The input row as one struct column beside the given working columns."""
    return df.select(F.struct(*[F.col(quoted(c)) for c in df.columns]).alias(ROW),
                     *[c.alias(n) for n, c in working.items()])


def unpacked(df: DataFrame, columns: list[str], **outputs: Column) -> DataFrame:
    """The input columns again, followed by ``outputs``; an output replaces an input column of its name."""
    new = {n.lower() for n in outputs}
    return df.select(*[F.col(ROW)[c].alias(c) for c in columns if c.lower() not in new],
                     *[c.alias(n) for n, c in outputs.items()])


def word_count(text: Column) -> Column:
    """Number of words of a text; null counts as no words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


BROADCAST_ROWS = 1_000_000


def if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, a stored table of narrow rows, marked for broadcast if it has ``rows`` rows at most.

    Joining wide texts with it then moves no text; a larger table is joined by a shuffle.
    """
    return F.broadcast(df) if df.count() <= rows else df
