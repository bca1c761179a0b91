"""Customer spend features from the ``transactions`` table.

Every job keeps rows with a customer key (compared exactly, case and blanks count),
repeats included, and treats NaN amounts as missing.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.numeric import exact_mean, exact_sum
from featureworks.functions.time import (
    business_hour_flag,
    day_of_week,
    weekend_flag,
    whole_days_between,
)
from featureworks.operators import customers as C
from featureworks.operators.scaling import column_statistics, zscore_columns
from featureworks.session import job_folder, reliable_checkpoint
from featureworks.sources.tables import read_table


def transactions(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "transactions")


def _keyed(spark, tables):
    return C.keyed_transactions(transactions(spark, tables))


def amount_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer mean, sample std, min, max, count and sum of the amounts."""
    out = _keyed(spark, tables).groupBy("customer_id").agg(*C.amount_aggregates())
    return out


def category_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer the most frequent category (ties to the lowest) and distinct categories."""
    return _keyed(spark, tables).groupBy("customer_id").agg(*C.category_aggregates())


def time_flag_ratios(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer the share of weekend rows and of business-hour rows (09:00-17:59)."""
    return _keyed(spark, tables).groupBy("customer_id").agg(*C.flag_ratio_aggregates())


def category_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer count, mean and sum of amounts in each spend category; empty cells 0."""
    return _keyed(spark, tables).groupBy("customer_id").agg(*C.pivot_aggregates())


def transaction_calendar_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Day of week (Monday 0), month, hour and weekend/business-hour flags per transaction."""
    ts = F.col("transaction_date")
    return transactions(spark, tables).select(
        "transaction_id",
        day_of_week(ts).cast("int").alias("day_of_week"),
        F.month(ts).cast("int").alias("month"),
        F.hour(ts).cast("int").alias("hour"),
        weekend_flag(ts).cast("int").alias("is_weekend"),
        business_hour_flag(ts).cast("int").alias("is_business_hour"),
    )


def transaction_sequence(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's rows numbered 1..n by time (NULL last), then transaction id."""
    rows = transactions(spark, tables).where(F.col("customer_id").isNotNull())
    return C.with_sequence(rows).select("transaction_id", "customer_id", "transaction_date", "seq")


def _rolling_rows(spark, tables, gaps=True):
    rows = C.with_sequence(_keyed(spark, tables))
    return C.with_rolling_stats(rows, gaps=gaps)


def rolling_amount_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per transaction mean, sample std and max over its last 7 and last 30 rows."""
    out = _rolling_rows(spark, tables, gaps=False).select(
        "transaction_id", "customer_id", *C.rolling_names()
    )
    return out


def transaction_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Per transaction whole days since the customer's previous transaction."""
    rows = C.with_sequence(_keyed(spark, tables))
    out = C.with_rolling_stats(rows, sizes=(), gaps=True)
    return out.select("transaction_id", "customer_id", "days_since_previous")


def latest_rolling_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer the latest non-null value of each rolling statistic."""
    out = (
        _rolling_rows(spark, tables, gaps=False)
        .groupBy("customer_id")
        .agg(*C.latest_non_null_aggregates(C.rolling_names()))
    )
    return out


def customer_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer lifetime in whole days, dated rows, and mean whole-day gap."""
    rows = C.with_sequence(_keyed(spark, tables))
    rows = C.with_rolling_stats(rows, sizes=(), gaps=True)
    return rows.groupBy("customer_id").agg(*C.lifetime_aggregates(), *C.gap_aggregates())


def unscaled_features(spark: SparkSession, tables: str) -> DataFrame:
    return C.customer_feature_table(transactions(spark, tables))


def customer_features_unscaled(spark: SparkSession, tables: str) -> DataFrame:
    """The customer feature table before scaling, NULL numbers as 0."""
    return unscaled_features(spark, tables)


def scaled_features(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Z-score every numeric feature over all customers; returns (features, statistics)."""
    numeric = [c for c in features.columns if c not in C.TEXT_FEATURES]
    return zscore_columns(features, numeric)


def customer_features(spark: SparkSession, tables: str) -> DataFrame:
    """The customer feature table with its 30 numeric columns z-scored.

    The unscaled table (one row per customer) is checkpointed to the shared folder first,
    so the statistics and the scaled rows read it instead of recomputing the features.
    """
    scaled, _ = scaled_features(reliable_checkpoint(unscaled_features(spark, tables)))
    return scaled


def customer_feature_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Mean, population std, min and max of each feature, as used for scaling."""
    _, stats = scaled_features(reliable_checkpoint(unscaled_features(spark, tables)))
    return stats


def customer_recency(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer, whole days from the last transaction to the table's latest load stamp.

    Negative when the transaction is dated after the stamp; null without any date.
    """
    rows = transactions(spark, tables)
    latest = rows.agg(F.max("created_at").alias("_latest"))
    last = rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("transaction_date").alias("last_transaction"))
    return last.crossJoin(F.broadcast(latest)).select(
        "customer_id", "last_transaction", whole_days_between("last_transaction", "_latest").cast("long").alias("recency_days"))


def feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """How the mean and spread of each unscaled feature moved between the last two feature runs.

    A run sees the transactions loaded up to its stamp. Stored features are z-scored within
    their run, which hides shifts, so both runs' unscaled features are computed again.
    """
    runs = [r[0] for r in read_table(spark, tables, "feature_snapshots").select("created_at").where("created_at is not null")
            .distinct().orderBy(F.col("created_at").desc()).limit(2).collect()]
    rows = transactions(spark, tables)
    names = [c for c in C.customer_feature_table(rows).columns if c not in C.TEXT_FEATURES]
    out = spark.createDataFrame([(n,) for n in names] if runs else [], "feature string")
    for i, run in enumerate(("newest", "previous")):
        seen = rows.where(F.col("created_at") <= F.lit(runs[i].isoformat(sep=" ")).cast("timestamp_ntz")) if i < len(runs) else rows.limit(0)
        stats = column_statistics(reliable_checkpoint(C.customer_feature_table(seen)), names)
        out = out.join(stats.select(F.col("column").alias("feature"), F.col("mean").alias(f"mean_{run}"), F.col("std").alias(f"std_{run}")), "feature", "left")
    return out.select("feature", *[c for k in ("mean", "std") for c in (
        f"{k}_newest", f"{k}_previous", (F.col(f"{k}_newest") - F.col(f"{k}_previous")).alias(f"{k}_change"))])


def category_column(category: str) -> str:
    """A column prefix for ``category`` that no other category shares.

    Plain lower-case names stay as they are. Others are cleaned and get a digest of their
    exact spelling, since column names ignore case.
    """
    plain = re.sub("[^a-z0-9]+", "_", category.lower()).strip("_")
    return plain if plain == category else f"{plain[:40]}_{hashlib.sha256(category.encode()).hexdigest()[:12]}"


def category_features_from_data(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Per customer and category found in the data: count, mean and sum of the amounts.

    The same figures are written to ``{workdir}/wide`` with one row per customer: a column
    per category and statistic (empty cells 0) and a 0/1 column per category for the most
    frequent one (ties to the lowest). ``{workdir}/columns`` names each category's prefix.
    """
    workdir = workdir or job_folder(spark, "category_features")
    cells = reliable_checkpoint(_keyed(spark, tables).where(F.col("category").isNotNull()).groupBy("customer_id", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("transaction_amount").alias("count_amount"),
        exact_mean("transaction_amount").alias("mean_amount"),
        exact_sum("transaction_amount").alias("sum_amount"),
    ), "category-cells")
    names = {r[0]: category_column(r[0]) for r in cells.select("category").distinct().orderBy("category").collect()}
    spark.createDataFrame(list(names.items()), "category string, prefix string").write.parquet(f"{workdir}/columns")
    statistics = ("count_amount", "mean_amount", "sum_amount")
    # A customer has at most one cell per category, so its map stays small.
    profile = cells.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("category", F.struct(*statistics)))).alias("cells"),
        F.min_by("category", F.struct(-F.col("rows"), "category")).alias("favourite"))
    profile.select(
        "customer_id",
        *[F.coalesce(F.col("cells")[c][s].cast("double"), F.lit(0.0)).alias(f"{p}_{s}") for s in statistics for c, p in names.items()],
        *[(F.col("favourite") == F.lit(c)).cast("int").alias(f"mode_{p}") for c, p in names.items()],
    ).write.parquet(f"{workdir}/wide")
    return cells.where(F.col("count_amount") > 0).drop("rows")
