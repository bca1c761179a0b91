"""Append-only stores, the feature store, and restartable batch loading."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from featureworks.plans.feature_store import CurrentTable, FeatureStore, read_versions
from featureworks.plans.stores import AppendOnlyTable, dense_ids
from featureworks.plans.transaction_store import BatchLoader, TransactionStore

FEATURES = "customer_id string, avg_transaction_amount double, most_frequent_category string"


def folder():
    return tempfile.mkdtemp(prefix="store-test-")


def snapshot(spark, names, value):
    return spark.createDataFrame([(n, value, "grocery") for n in names], FEATURES)


def test_two_snapshots_keep_every_version_with_unique_ids(spark):
    store = FeatureStore(spark, folder())
    # O'BRIEN_1 is a made-up key with a quote, as some loads contain.
    names = ["CUST_001", "CUST_002", "O'BRIEN_1"]
    first = store.write(snapshot(spark, names, 1.0), dt.datetime(2025, 1, 1))
    second = store.write(snapshot(spark, names, 2.0), dt.datetime(2025, 2, 1))
    assert (first.rows, second.rows) == (3, 3)
    rows = store.read().collect()
    assert len(rows) == 6 and len({r["feature_id"] for r in rows}) == 6
    assert rows[0]["created_at"] == dt.datetime(2025, 2, 1)
    assert store.read([]).count() == 6
    assert [r["avg_transaction_amount"] for r in store.read(["O'BRIEN_1"]).collect()] == [2.0, 1.0]
    latest = store.read(latest_only=True).collect()
    assert len(latest) == 3 and {r["avg_transaction_amount"] for r in latest} == {2.0}


def test_snapshot_with_other_columns_is_refused(spark):
    store = FeatureStore(spark, folder())
    store.write(snapshot(spark, ["CUST_001"], 1.0), dt.datetime(2025, 1, 1))
    other = spark.createDataFrame([("CUST_001", 1.0)], "customer_id string, avg_transaction_amount double")
    with pytest.raises(ValueError):
        store.write(other, dt.datetime(2025, 2, 1))


def test_uncommitted_append_is_invisible(spark):
    path = folder()
    table = AppendOnlyTable(spark, path, id_col="id")
    table.append(spark.createDataFrame([("a",), ("b",)], "v string"))
    # Rows written without a commit record, as when a job dies before committing.
    spark.createDataFrame([(99, "x")], "id long, v string").write.parquet(f"{path}/data/append=1")
    again = AppendOnlyTable(spark, path, id_col="id")
    assert sorted(r["v"] for r in again.read().collect()) == ["a", "b"]
    result = again.append(spark.createDataFrame([("c",)], "v string"))
    assert result.append == 1 and sorted(r["v"] for r in again.read().collect()) == ["a", "b", "c"]


def test_dense_ids_continue_after_previous_maximum(spark):
    df = spark.createDataFrame([("f2", 5), ("f1", 9), ("f1", 3), ("f2", 1)], "source_file string, record_id long")
    got = dense_ids(df, ["source_file", "record_id"], "listing_id", start_after=10).orderBy("listing_id").collect()
    assert [(r[0], r[1], r[2]) for r in got] == [("f1", 3, 11), ("f1", 9, 12), ("f2", 1, 13), ("f2", 5, 14)]


def test_batch_loader_resumes_without_loading_twice(spark):
    rows = [(b, f"CUST_{b:03d}", dt.datetime(2024, 1, 1), 1.0, "grocery", dt.datetime(2024, 1, 2)) for b in range(10) for _ in range(3)]
    source = spark.createDataFrame(
        rows, "batch_id long, customer_id string, transaction_date timestamp_ntz, transaction_amount double, category string, created_at timestamp_ntz"
    )
    path = folder()
    assert BatchLoader(spark, source, path, batches_per_step=3).run(max_steps=2) == 2
    assert BatchLoader(spark, source, path, batches_per_step=3).run() == 2
    assert BatchLoader(spark, source, path, batches_per_step=3).run() == 0
    stored = TransactionStore(spark, path).table.read()
    counts = {r[0]: r[1] for r in stored.groupBy("batch_id").count().collect()}
    assert counts == {b: 3 for b in range(10)}
    assert stored.select("store_id").distinct().count() == 30


def test_current_table_keeps_newest_per_key(spark):
    table = CurrentTable(spark, folder())
    schema = "feature_id long, customer_id string, created_at timestamp_ntz"
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    table.merge(spark.createDataFrame([(1, "a", t1), (2, "b", t1)], schema), "r1")
    table.merge(spark.createDataFrame([(3, "a", t2), (4, "a", t2)], schema), "r2")
    got = sorted((r["customer_id"], r["feature_id"]) for r in table.current().collect())
    assert got == [("a", 4), ("b", 2)]
    assert CurrentTable(spark, table.table.versions.path).merged_runs() == ["r1", "r2"]


def test_read_versions_orders_newest_first(spark):
    schema = "feature_id long, customer_id string, created_at timestamp_ntz"
    df = spark.createDataFrame([(1, "a", dt.datetime(2025, 1, 1)), (2, "a", dt.datetime(2025, 3, 1)), (3, "b", dt.datetime(2025, 2, 1))], schema)
    assert [r["feature_id"] for r in read_versions(df).collect()] == [2, 3, 1]
