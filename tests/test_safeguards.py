"""Loads that fail leave old data alone, and results keep their full precision."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from featureworks.operators import quality
from featureworks.operators.scaling import zscore_columns
from featureworks.plans import customers, listing_ingest, listings
from featureworks.plans.stores import AppendOnlyTable
from featureworks.sources import listing_files as LF
from featureworks.streaming.jobs import each_batch

ROW = "transaction_id long, customer_id string, transaction_date timestamp_ntz, transaction_amount double, category string, batch_id long, created_at timestamp_ntz"


def delivery(spark, body: bytes):
    return spark.createDataFrame([(1, "a.csv", "text/csv", dt.datetime(2025, 1, 1), body)],
                                 "file_id long, file_name string, content_type string, received_at timestamp, body binary")


def test_field_of_any_length_is_read(spark):
    text = "x" * 200_000
    rows = LF.listing_records(delivery(spark, f"Luxe name,Date,Price(in dollar),Distance\r\n{text},2025-01-01,$10,near\r\n".encode())).collect()
    assert [len(r["luxe_name"]) for r in rows] == [200_000]


def test_load_that_fails_its_check_keeps_the_old_listings(spark, tmp_path, monkeypatch):
    table = listing_ingest.ListingsTable(spark, str(tmp_path))
    records = LF.listing_records(delivery(spark, b"Luxe name,Date,Price(in dollar),Distance\r\na,2025-01-01,$10,near\r\nb,2025-01-01,free,far\r\n"))
    records = records.withColumn("_bad", listing_ingest.L.bad_price())
    assert table.replace(records).count() == 2 and table.quarantine.read().count() == 1
    real = listing_ingest.L.standardized
    monkeypatch.setattr(listing_ingest.L, "standardized", lambda df, keep: real(df, keep=keep).where("luxe_name = 'a'"))
    with pytest.raises(RuntimeError):
        table.replace(records)
    assert listing_ingest.ListingsTable(spark, str(tmp_path)).current().count() == 2


def test_lost_log_destroys_no_rows(spark, tmp_path):
    path = str(tmp_path / "store")
    AppendOnlyTable(spark, path).append(spark.range(5))
    (tmp_path / "store" / "log").rename(tmp_path / "moved")
    AppendOnlyTable(spark, path).append(spark.range(2))
    assert spark.read.parquet(f"{path}/data").count() == 7


def test_batches_of_a_new_query_have_new_names(spark):
    names = []
    for query in ("one", "two"):
        checkpoint = tempfile.mkdtemp(prefix="featureworks-tests-")
        with open(f"{checkpoint}/metadata", "w") as f:
            json.dump({"id": query}, f)
        each_batch(spark, checkpoint, lambda batch, name: names.append(name))(spark.range(1), 0)
    assert names == ["one:0", "two:0"]


def test_every_rule_is_reported(spark):
    when = dt.datetime(2025, 1, 1)
    clean = spark.createDataFrame([(1, "CUST_001", when, 1.0, "grocery", 1, when)], ROW)
    rules = quality.transaction_rules()
    found = quality.failure_counts(quality.with_failed_rules(clean, rules), rules).collect()
    assert {r["rule"]: r["failures"] for r in found} == dict.fromkeys(rules, 0) and len(rules) == 8


def test_close_values_keep_different_scores(spark):
    df = spark.createDataFrame([(i, 1e9 if i == 0 else i / 100) for i in range(200)], "id long, total double")
    scaled, _ = zscore_columns(df, ["total"])
    assert scaled.select("total").distinct().count() == 200
    none, stats = zscore_columns(df.limit(0), ["total"])
    assert none.count() == 0 and stats.first()["mean"] is None


def test_prices_are_averaged_as_given(spark, tmp_path):
    schema = "record_id long, feed string, " + ", ".join(f"{c} string" for c in listings.L.LISTING_FIELDS)
    row = {"record_id": 1, "feed": "luxe", "price_regular": "$10.125"}
    spark.createDataFrame([row], schema).write.parquet(str(tmp_path / "listing_rows.parquet"))
    assert listings.listing_price_summary(spark, str(tmp_path)).first()["mean_price"] == 10.125
    found = listings.log_price_target(spark, str(tmp_path)).select(F.expm1("log_price")).first()[0]
    assert abs(found - 10.125) < 1e-12


def test_drift_is_zero_when_nothing_was_loaded_between_runs(spark, tmp_path):
    day = [dt.datetime(2025, 1, d) for d in range(1, 9)]
    spark.createDataFrame([(i, f"CUST_{i % 3:03d}", day[0], float(i), "grocery", 1, day[1]) for i in range(9)], ROW).write.parquet(str(tmp_path / "transactions.parquet"))
    spark.createDataFrame([(day[5],), (day[6],)], "created_at timestamp_ntz").write.parquet(str(tmp_path / "feature_snapshots.parquet"))
    rows = customers.feature_drift(spark, str(tmp_path)).collect()
    assert len(rows) == 30 and all(r["mean_change"] == 0 and r["std_change"] == 0 for r in rows)
    total = next(r for r in rows if r["feature"] == "total_amount")
    assert total["mean_newest"] == 12.0
