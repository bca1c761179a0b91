"""Jobs over the clean purchases: known features, sessions, survival and encoded texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.time import whole_days_between
from featureworks.operators.as_of import as_of_join
from featureworks.operators.encoding import out_of_fold_means
from featureworks.operators.sessions import merged_sessions, session_parts, with_total
from featureworks.operators.survival import survival_curve
from featureworks.plans.feature_store import snapshots
from featureworks.plans.transactions import clean_transactions

ENCODING_FOLDS = 5
LOST_AFTER_DAYS = 90


def features_at_purchase(spark: SparkSession, tables: str) -> DataFrame:
    """Every purchase with the stored features of its customer that were current at that time.

    feature_id and features_created_at name the version. Purchases before a customer's first
    version, or without a customer or a time, keep nulls there.
    """
    stored = snapshots(spark, tables)
    columns = {"feature_id": "feature_id", "created_at": "features_created_at"}
    columns |= {c: c for c in stored.columns if c not in ("feature_id", "created_at", "customer_id")}
    purchases = clean_transactions(spark, tables).select("transaction_id", "customer_id", "transaction_date", "transaction_amount", "category")
    return as_of_join(purchases, stored, "customer_id", "transaction_date", "created_at", ["feature_id"], columns)


def purchase_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's purchases in sessions; a week without buying ends a session."""
    return with_total(merged_sessions(session_parts(clean_transactions(spark, tables))))


def customer_survival_curve(spark: SparkSession, tables: str) -> DataFrame:
    """The share of customers still buying a number of days after their first purchase.

    A customer is lost if the last purchase lies more than 90 days before the latest of all; the others
    are still active and count as at risk for as long as they have lasted.
    """
    dated = clean_transactions(spark, tables).where("customer_id is not null and transaction_date is not null")
    spans = dated.groupBy("customer_id").agg(F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"))
    end = spans.agg(F.max("last").alias("end"))
    lost = F.col("last") < F.col("end") - F.make_dt_interval(F.lit(LOST_AFTER_DAYS))
    customers = spans.crossJoin(F.broadcast(end)).select(whole_days_between("first", "last").alias("lasted"), lost.alias("lost"))
    return survival_curve(customers, "lasted", "lost")


def encode_large_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Customers and categories as smoothed mean amounts, taken from the purchases of other folds."""
    purchases = clean_transactions(spark, tables).where("transaction_amount is not null").select(
        "transaction_id", "transaction_amount", "customer_id", "category")
    return out_of_fold_means(
        purchases, {"customer_id": "customer_value", "category": "category_value"}, "transaction_amount",
        F.pmod("transaction_id", F.lit(ENCODING_FOLDS)),
    ).drop("customer_id", "category")
