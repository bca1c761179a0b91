"""Numbers for text values of which there may be very many."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.numeric import to_money_decimal


def out_of_fold_means(
    df: DataFrame, values: dict[str, str], target: str, fold: Column, weight: float = 20.0,
) -> DataFrame:
    """Replace texts by the smoothed mean of ``target`` among the rows of all other folds.

    ``values`` maps each text column to the name of its number: (s + weight * m) / (n + weight), where n
    and s are the count and sum of the rows with the same text and m is the mean of all rows, other
    folds only. Null texts and texts that occur in no other fold get m; everything is null where the other folds
    are empty. ``target`` holds money amounts without nulls.

    Sums are combined before the shuffle, and a frequent text's rows may be split when joined with
    them, so neither the number of texts nor their frequency is limited.
    """
    exact = to_money_decimal(target)
    size, total = F.count(F.lit(1)), F.sum(exact)
    rows = df.withColumn("_fold", fold)
    folds = rows.groupBy("_fold").agg(size.alias("_n"), total.alias("_s"))
    all_rows = folds.agg(F.sum("_n").alias("_an"), F.sum("_s").alias("_as"))
    # One row per fold.
    others = folds.crossJoin(F.broadcast(all_rows)).select("_fold", ((F.col("_as") - F.col("_s")).cast("double") / F.nullif(F.col("_an") - F.col("_n"), F.lit(0))).alias("_mean"))
    out = rows.join(F.broadcast(others), "_fold")
    for text, name in values.items():
        out = _with_value(out, rows, text, name, size, total, weight)
    return out.drop("_fold", "_mean")


def _with_value(out: DataFrame, rows: DataFrame, text: str, name: str, size: Column, total: Column, weight: float) -> DataFrame:
    own = rows.where(F.col(text).isNotNull()).groupBy(F.col(text).alias("_text"), F.col("_fold").alias("_f")).agg(size.alias("_n"), total.alias("_s"))
    # A text has at most one row per fold here.
    parts = own.groupBy("_text").agg(F.sum("_n").alias("_tn"), F.sum("_s").alias("_ts"), F.collect_list(F.struct("_f", "_n", "_s")).alias("_parts"))
    other = parts.select("_text", F.explode("_parts").alias("_p"), "_tn", "_ts").select(
        "_text", F.col("_p._f").alias("_f"), (F.col("_tn") - F.col("_p._n")).alias("_n"), (F.col("_ts") - F.col("_p._s")).cast("double").alias("_s"))
    joined = out.join(other, (out[text] == F.col("_text")) & (out["_fold"] == F.col("_f")), "left")
    value = (F.coalesce("_s", F.lit(0.0)) + F.lit(weight) * F.col("_mean")) / (F.coalesce("_n", F.lit(0)) + F.lit(weight))
    return joined.withColumn(name, value).drop("_text", "_f", "_n", "_s")
