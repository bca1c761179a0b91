"""As-of join: beside every row, the version of its key that was current at the row's time.

A key may hold a large share of all rows, so no task gets all rows of a key. Only the distinct
times of a key are matched with the times of its versions, and they are cut into buckets (hours by
default). A running value over the buckets hands the newest version's time on from one bucket to the
next. The columns of a version, which may be many, only join the rows at the end, by key and that time;
Spark splits that join where many rows share a version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureworks.functions.time import MICROS_PER_DAY
from featureworks.operators.versions import newest_per_key

HOUR = MICROS_PER_DAY // 24


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, newest: Sequence[str],
    columns: dict[str, str], bucket_micros: int = HOUR,
) -> DataFrame:
    """``rows`` with ``columns`` (version column to output name) of the version current at ``at``.

    That is the version of the same ``key`` with the greatest ``since`` at or before ``at``; among equal
    ``since``, the one with the greatest ``newest`` columns. Rows without such a version, a key or a
    time stay and get nulls. Versions without a key or a ``since`` are never current.
    """
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    bucket = F.floor(F.timestamp_diff("MICROSECOND", start, F.col("_t")) / F.lit(bucket_micros)).alias("_b")
    usable = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull())
    marks = usable.select(F.col(key).alias("_k"), F.col(since).alias("_t"), F.col(since).alias("_since")).distinct()
    times = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(F.col(key).alias("_k"), F.col(at).alias("_t")).distinct()
    line = marks.union(times.select("_k", "_t", F.lit(None).cast(marks.schema["_since"].dataType))).select("*", bucket)

    # The newest version of each bucket, then of all buckets before it: one small row per key and bucket.
    ends = line.groupBy("_k", "_b").agg(F.max("_since").alias("_end"))
    before = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_k", "_b", F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    inside = Window.partitionBy("_k", "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    found = line.select("_k", "_t", "_b", F.col("_since").isNotNull().alias("_mark"), F.last("_since", ignorenulls=True).over(inside).alias("_inside"))
    matched = found.where("not _mark").join(carried, ["_k", "_b"]).select(
        "_k", "_t", F.coalesce("_inside", "_carried").alias("_since")).where(F.col("_since").isNotNull())
    timed = rows.join(matched, (rows[key] == F.col("_k")) & (rows[at] == F.col("_t")), "left").select(*[rows[c] for c in rows.columns], "_k", "_since")

    version = F.struct(*[F.col(c).alias(name) for c, name in columns.items()]).alias("_v")
    current = newest_per_key(usable, [key, since], newest).select(F.col(key).alias("_key"), F.col(since).alias("_at"), version)
    joined = timed.join(current, (F.col("_k") == F.col("_key")) & (F.col("_since") == F.col("_at")), "left")
    return joined.select(*rows.columns, *[F.col("_v")[name].alias(name) for name in columns.values()])
