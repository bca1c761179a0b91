"""Survival curves by the product-limit estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(subjects: DataFrame, time: str, lost: str) -> DataFrame:
    """Per ``time`` at which a subject was lost: how many were at risk, how many were lost, and the share that survives it.

    ``lost`` is true where the subject was lost at ``time``; otherwise it was still there and only known
    to have lasted that long. Subjects are counted per time first, so the windows see one row for each
    distinct time (whole days), never the subjects.
    """
    counts = subjects.groupBy(F.col(time).alias("day")).agg(
        F.count(F.lit(1)).alias("_all"), F.count(F.when(F.col(lost), 1)).alias("lost"))
    later = Window.orderBy(F.col("day").desc())
    losses = counts.withColumn("at_risk", F.sum("_all").over(later)).where(F.col("lost") > 0)
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return losses.select("day", "at_risk", "lost", F.product(1 - F.col("lost") / F.col("at_risk")).over(until).alias("survival"))
