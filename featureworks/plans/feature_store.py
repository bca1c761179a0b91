"""The append-only customer feature store and jobs over its snapshots.

A snapshot is one run of the feature job: every customer's features plus a
``feature_id`` unique across the store and one ``created_at`` stamp for the run.
Readers over the shared ``feature_snapshots`` table treat it as such a store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.operators.customer_state import features_from_state, folded, state_parts
from featureworks.operators.customers import TEXT_FEATURES, feature_columns
from featureworks.operators.distribution import column_sketches, share_distances
from featureworks.operators.versions import as_of as versions_as_of
from featureworks.operators.versions import newest_per_key
from featureworks.plans import customers
from featureworks.plans.stores import AppendOnlyTable, AppendResult, RunningTable
from featureworks.plans.transaction_store import TransactionStore
from featureworks.session import job_folder, reliable_checkpoint
from featureworks.sources.tables import read_table

NEWEST = ["created_at", "feature_id"]


class FeatureStore:
    """Append-only feature snapshots at ``path``; see :mod:`featureworks.plans.stores`."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendOnlyTable(spark, path, id_col="feature_id")

    def write(self, features: DataFrame, created_at) -> AppendResult:
        """Append one snapshot stamped ``created_at``; returns what was written."""
        if "feature_id" in features.columns or "created_at" in features.columns:
            raise ValueError("features must not carry feature_id or created_at; the store adds them")
        snapshot = features.withColumn("created_at", _stamp(created_at))
        return self.table.append(snapshot, note="snapshot")

    def read(self, customer_ids=None, latest_only: bool = False) -> DataFrame:
        return read_versions(self.table.read(), customer_ids, latest_only)


def _stamp(value) -> Column:
    return value.cast("timestamp_ntz") if isinstance(value, Column) else F.lit(value).cast("timestamp_ntz")


def filter_customers(df: DataFrame, customer_ids) -> DataFrame:
    """Rows whose customer id is in ``customer_ids`` (exact match); None or [] keep all.

    Ids are compared as values, never spliced into SQL, so quotes cannot break the job.
    Long lists become a broadcast semi-join on a table of the given ids.
    """
    if not customer_ids:
        return df
    ids = list(dict.fromkeys(customer_ids))
    if len(ids) <= 1000:
        return df.where(F.col("customer_id").isin(ids))
    keys = df.sparkSession.createDataFrame([(i,) for i in ids], "customer_id string")
    return df.join(F.broadcast(keys), "customer_id", "left_semi")


def read_versions(df: DataFrame, customer_ids=None, latest_only: bool = False) -> DataFrame:
    """Stored versions newest first; ``latest_only`` keeps each customer's newest."""
    df = filter_customers(df, customer_ids)
    if latest_only:
        df = newest_per_key(df, "customer_id", NEWEST)
    return df.orderBy(F.col("created_at").desc(), F.col("feature_id").desc())


def snapshots(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "feature_snapshots")


def run_stamps(stored: DataFrame) -> list[str]:
    """The stamps of all feature runs, oldest first: one value per run of the feature job."""
    stamps = stored.where(F.col("created_at").isNotNull()).select(F.col("created_at").cast("string").alias("stamp")).distinct()
    return sorted(r["stamp"] for r in stamps.collect())


def feature_store_read(spark: SparkSession, tables: str, customer_ids=None) -> DataFrame:
    """All stored versions, newest first, for the given customers or for all."""
    return read_versions(snapshots(spark, tables), customer_ids)


def latest_features(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's newest version (greatest created_at, then feature_id)."""
    return newest_per_key(snapshots(spark, tables), "customer_id", NEWEST)


def default_as_of(df: DataFrame) -> Column:
    """The stamp of the second newest run (or the only run), as a scalar subquery."""
    runs = df.select("created_at").distinct()
    second = runs.orderBy(F.col("created_at").desc()).limit(2).agg(F.min("created_at").alias("as_of"))
    return second


def features_as_of(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Each customer's version current at ``as_of`` (default: the second newest run)."""
    df = snapshots(spark, tables)
    if as_of is not None:
        return versions_as_of(df, "customer_id", "created_at", _stamp(as_of), NEWEST)
    stamp = default_as_of(df)
    eligible = df.crossJoin(F.broadcast(stamp)).where(F.col("created_at") <= F.col("as_of")).drop("as_of")
    return newest_per_key(eligible, "customer_id", NEWEST)


def feature_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer: versions, distinct runs, first and last stamp."""
    return snapshots(spark, tables).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("created_at").alias("runs"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )


def feature_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per run: rows, customers, customers written twice or more, rows without 30-row stats."""
    per_customer = snapshots(spark, tables).groupBy("created_at", "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("rolling_30d_mean_amount").isNull(), 1)).alias("nulls"),
    )
    return per_customer.groupBy("created_at").agg(
        F.sum("n").alias("rows"),
        F.count("customer_id").alias("customers"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeated_customers"),
        F.sum("nulls").alias("null_rolling_30d"),
    )


def run_stamp(transactions: DataFrame) -> Column:
    """Default snapshot stamp: the latest load time of the transactions featurised."""
    return F.lit(transactions.agg(F.max("created_at")).first()[0]).cast("timestamp_ntz")


def feature_store_write(
    spark: SparkSession, tables: str, workdir: str | None = None, created_at=None
) -> DataFrame:
    """Compute customer features and append them as one stamped snapshot; returns its rows."""
    store = FeatureStore(spark, f"{workdir or job_folder(spark, 'feature_store')}/features")
    tx = customers.transactions(spark, tables)
    stamp = created_at if created_at is not None else run_stamp(tx)
    result = store.write(customers.customer_features(spark, tables), stamp)
    return result.written


READ_BACK = 5


def customer_feature_run(
    spark: SparkSession, tables: str, workdir: str | None = None, created_at=None
) -> DataFrame:
    """Append the transactions to the store, snapshot their features, read five back.

    Returns the stored rows of this snapshot for the five lowest customer ids.
    """
    workdir = workdir or job_folder(spark, "customer_feature_run")
    tx = customers.transactions(spark, tables)
    stamp = created_at if created_at is not None else run_stamp(tx)
    TransactionStore(spark, f"{workdir}/transactions").load(tx, stamp)
    store = FeatureStore(spark, f"{workdir}/features")
    result = store.write(customers.customer_features(spark, tables), stamp)
    back = store.table.read_append(result.append)
    return back.orderBy("customer_id").limit(READ_BACK)


class CurrentTable:
    """A table holding each key's newest row, kept current by merging feature runs.

    A merge writes the run's rows and then a commit record naming the run, so it is all or nothing,
    and a restarted job skips runs already recorded.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "customer_id", order=NEWEST):
        self.table = RunningTable(spark, path, lambda df: newest_per_key(df, key, order))

    def merged_runs(self) -> list[str]:
        return [note["run"] for note in self.table.notes()]

    def current(self) -> DataFrame | None:
        return self.table.read()

    def merge(self, rows: DataFrame, run: str) -> None:
        self.table.add(rows, {"run": run})


def upsert_current_features(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Merge every feature run, oldest first, into a current-features table; returns it."""
    table = CurrentTable(spark, f"{workdir or job_folder(spark, 'current_features')}/current")
    snaps = snapshots(spark, tables)
    runs = [r[0] for r in snaps.select("created_at").distinct().orderBy("created_at").collect()]
    done = set(table.merged_runs())
    for run in runs:
        label = run.isoformat()
        if label in done:
            continue
        table.merge(snaps.where(F.col("created_at") == F.lit(run)), label)
    return table.current()


HISTORY_ROWS_PER_TASK = 4_000_000


def feature_history(spark: SparkSession, transactions: DataFrame, stamps: list[str], workdir: str) -> DataFrame:
    """Every customer's unscaled features as known at each of ``stamps``, which ascend.

    The transactions are reduced once, to the state that those loaded between two stamps add. These parts are
    brought together by customer and count for their own stamp and all later ones, so no stamp shuffles the
    state of the earlier ones again. The result is written to ``{workdir}/history``.
    """
    at = [F.lit(stamp).cast("timestamp_ntz") for stamp in stamps]
    if not stamps:
        return spark.createDataFrame([], "created_at timestamp_ntz, " + ", ".join(
            f"{c} {'string' if c in TEXT_FEATURES else 'double'}" for c in feature_columns()))
    known = transactions.where(F.col("created_at") <= at[-1]).withColumn(
        "_run", F.size(F.filter(F.array(*at), lambda stamp: stamp < F.col("created_at"))))
    later = F.explode(F.sequence("_run", F.lit(len(stamps) - 1)))
    parts = reliable_checkpoint(state_parts(known, by=["_run"]), "history-parts")
    tasks = -(-parts.count() * len(stamps) // HISTORY_ROWS_PER_TASK) or 1
    state = folded(parts.repartition(tasks, "customer_id").withColumn("_run", later), ["_run"])
    found = features_from_state(state, known.withColumn("_run", later), by=["_run"])
    found.select(F.get(F.array(*at), "_run").alias("created_at"), *feature_columns()).write.parquet(f"{workdir}/history")
    return spark.read.parquet(f"{workdir}/history")


def backfill_feature_history(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Every customer's unscaled features as they stood at each past feature run.

    A run sees only the transactions loaded up to its stamp, so rows of one run never
    change when later data arrives.
    """
    stamps = run_stamps(snapshots(spark, tables))
    return feature_history(spark, read_table(spark, tables, "transactions"), stamps, workdir or job_folder(spark, "feature_history"))


def feature_distribution_drift(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Per feature run but the first, how far each feature's distribution moved since the run before.

    The distance is the greatest difference between the two runs' shares of customers up to any one value,
    within 0.01. Runs are compared on unscaled features as known at their stamps. Their
    sketches are kept in ``{workdir}/sketches``, so that later runs can be compared without the rows.
    """
    workdir = workdir or job_folder(spark, "distribution_drift")
    stamps = run_stamps(snapshots(spark, tables))
    history = feature_history(spark, read_table(spark, tables, "transactions"), stamps, workdir)
    features = [c for c in feature_columns() if c not in TEXT_FEATURES]
    column_sketches(history, features, ["created_at"]).write.parquet(f"{workdir}/sketches")
    sketches = spark.read.parquet(f"{workdir}/sketches")
    runs = spark.createDataFrame(list(zip(stamps[1:], stamps)), "created_at string, compared_with string").select(
        *[F.col(c).cast("timestamp_ntz").alias(c) for c in ("created_at", "compared_with")])
    pairs = runs.crossJoin(spark.createDataFrame([(f,) for f in features], "feature string"))
    for column, sketch in (("created_at", "newer"), ("compared_with", "older")):
        pairs = pairs.join(sketches.select(F.col("created_at").alias(column), "feature", F.col("sketch").alias(sketch)), [column, "feature"], "left")
    distances = share_distances(pairs, ["created_at", "feature"], "newer", "older")
    return pairs.join(distances, ["created_at", "feature"], "left").select("created_at", "feature", "compared_with", "distance")
