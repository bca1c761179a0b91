"""Transaction quality, copy detection and spend reports over the ``transactions`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.functions.numeric import exact_sum, nan_to_null
from featureworks.functions.text import customer_key
from featureworks.functions.time import whole_days_between
from featureworks.operators import copies, quality, sketches
from featureworks.session import job_folder
from featureworks.sources.tables import read_table

CONTENT_COLUMNS = ["customer_id", "transaction_date", "transaction_amount", "category"]


def _transactions(spark, tables):
    return read_table(spark, tables, "transactions")


def _keyed(spark, tables):
    df = _transactions(spark, tables)
    return df.where(F.col("customer_id").isNotNull()).withColumn(
        "transaction_amount", nan_to_null("transaction_amount")
    )


def dedupe_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """One row per transaction id; exact repeated deliveries collapse, rerun copies stay."""
    return copies.one_row_per_key(_transactions(spark, tables), "transaction_id")


def rerun_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Ids that repeat another id's content; the original has the earliest load, then lowest id."""
    distinct = copies.one_row_per_key(_transactions(spark, tables), "transaction_id")
    return copies.copies_of_first(
        distinct,
        "transaction_id",
        CONTENT_COLUMNS,
        first_by=[F.col("created_at"), F.col("transaction_id")],
        first_name="original_id",
    )


def checked_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Every transaction with the array of validation rules it fails."""
    return quality.with_failed_rules(_transactions(spark, tables), quality.transaction_rules())


def validate_transactions(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Failures per rule; failing rows and their rules are written to a quarantine table.

    The quarantine table is ``{workdir}/quarantine``; rows that pass every rule are
    available unchanged from :func:`passing_transactions`.
    """
    workdir = workdir or job_folder(spark, "validate_transactions")
    checked = checked_transactions(spark, tables)
    quarantine = f"{workdir}/quarantine"
    checked.where(F.size("failed_rules") > 0).write.mode("overwrite").parquet(quarantine)
    return quality.failure_counts(spark.read.parquet(quarantine), quality.transaction_rules())


def passing_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions that fail no rule, with their columns unchanged."""
    return checked_transactions(spark, tables).where(F.size("failed_rules") == 0).drop("failed_rules")


def batch_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """Per load batch: rows, first and last purchase time, largest load lag in days, undated rows."""
    ts, loaded = F.col("transaction_date"), F.col("created_at")
    return (
        _transactions(spark, tables)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(ts).alias("first_event"),
            F.max(ts).alias("last_event"),
            F.max(whole_days_between(ts, loaded)).alias("max_lag_days"),
            F.count(F.when(ts.isNull(), 1)).alias("null_dates"),
        )
    )


def daily_category_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Per calendar day and category: rows, distinct customers and amount spent."""
    rows = _keyed(spark, tables).where(F.col("transaction_date").isNotNull())
    return rows.groupBy(
        F.to_date("transaction_date").alias("day"), F.col("category")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(exact_sum("transaction_amount"), F.lit(0.0)).alias("total"),
    )


TOP_SPENDERS = 10


def top_spenders(spark: SparkSession, tables: str, k: int = TOP_SPENDERS) -> DataFrame:
    """The ``k`` customers with the greatest total amount, ties by customer id, ranked 1..k."""
    totals = _keyed(spark, tables).groupBy("customer_id").agg(
        F.coalesce(exact_sum("transaction_amount"), F.lit(0.0)).alias("total_amount")
    )
    order = [F.col("total_amount").desc(), F.col("customer_id").asc()]
    top = totals.orderBy(*order).limit(k)
    # The window below sees at most k rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def customer_keys_from_events(spark: SparkSession, tables: str) -> DataFrame:
    """Integer user ids of ``events`` in customer key form, with each user's event count."""
    events = read_table(spark, tables, "events").where(F.col("user_id").isNotNull())
    return events.groupBy("user_id").agg(F.count(F.lit(1)).alias("events")).select(
        "user_id", customer_key("user_id").alias("customer_id"), "events"
    )


def approx_customers_per_category(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct customers per category, within a few percent of the exact count."""
    rows = _keyed(spark, tables).where(F.col("category").isNotNull())
    return sketches.approx_distinct_by(rows, "category", "customer_id").select(
        "category", F.col("estimate").cast("long").alias("customers_estimate")
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_amount_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median, 90th and 99th percentile amount per category, within a small rank error."""
    rows = _transactions(spark, tables).where(
        F.col("category").isNotNull()
        & F.col("transaction_amount").isNotNull()
        & ~F.isnan("transaction_amount")
    )
    out = sketches.approx_quantiles_by(rows, "category", "transaction_amount", QUANTILES)
    return out.select(
        "category",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


HEAVY_HITTER_SHARE = 0.01


def heavy_hitter_customers(spark: SparkSession, tables: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Customers holding at least ``share`` of all keyed transactions, with their row counts."""
    rows = _transactions(spark, tables).where(F.col("customer_id").isNotNull())
    return sketches.heavy_hitters(rows, "customer_id", share).select(
        "customer_id", F.col("rows").alias("rows_estimate")
    )


def repaired(transactions: DataFrame) -> DataFrame:
    """Keys in upper case and categories in lower case, both without outer blanks; NaN amounts null."""
    return transactions.withColumns({
        "customer_id": F.upper(F.trim("customer_id")),
        "category": F.lower(F.trim("category")),
        "transaction_amount": nan_to_null("transaction_amount"),
    })


def clean_transactions(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """One row per purchase with consistent keys and categories, written to ``{workdir}/clean``.

    Outer blanks go, customer keys become upper case and categories lower case, NaN amounts
    null. Rows that then agree in customer, time, amount and category are one purchase; the
    one loaded first stays. Exact repeats of a transaction id fall together in the same way.
    """
    path = f"{workdir or job_folder(spark, 'clean_transactions')}/clean"
    first = F.min(F.struct("created_at", "transaction_id", "batch_id")).alias("first")
    repaired(_transactions(spark, tables)).groupBy(*CONTENT_COLUMNS).agg(first).select(
        "first.transaction_id", *CONTENT_COLUMNS, "first.batch_id", "first.created_at").write.parquet(path)
    return spark.read.parquet(path)
