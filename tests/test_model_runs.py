"""Laws of the jobs that train, tune and measure models or rebuild history."""

import math

import pytest
from pyspark.sql import functions as F

from featureworks.plans import customers, feature_store, listings, price_model, price_runs
from tests.helpers import compare_rows, tables

SCALE = "sf0.001"


def test_residuals_add_up_to_the_test_part(spark):
    folder = tables(SCALE)
    rows = price_runs.price_model_residuals(spark, folder).collect()
    n = listings.price_training_set(spark, folder).count()
    assert sum(r["listings"] for r in rows) == math.ceil(0.2 * n)
    assert all(abs(r["mean_error"]) <= r["mean_abs_error"] + 1e-9 for r in rows)
    assert all((r["std_error"] is None) == (r["listings"] == 1) for r in rows)
    mae = sum(r["mean_abs_error"] * r["listings"] for r in rows) / sum(r["listings"] for r in rows)
    assert mae == pytest.approx(dict(price_model.trained_model(spark, folder).metrics)["mae_test"])


def test_prices_from_files_stay_within_the_trained_range(spark, tmp_path):
    folder, work = tables(SCALE), str(tmp_path / "run")
    priced = price_runs.price_requests_from_files(spark, folder, work).collect()
    requests = price_model.distinct_requests(spark, folder)
    assert len(priced) == requests.count()
    missing = {r["request_id"] for r in requests.where("beds is null or rating is null or is_desert is null").collect()}
    assert {r["request_id"] for r in priced if r["predicted_price"] is None} == missing
    assert all(0 < r["predicted_price"] < 10_000 for r in priced if r["predicted_price"] is not None)
    assert spark.read.parquet(f"{work}/rejected").count() == len(missing)
    assert {r["metric"] for r in spark.read.parquet(f"{work}/report").collect()} == {"r2_train", "r2_test", "mae_train", "mae_test"}


def test_tuning_chooses_the_depth_of_the_best_mean(spark, tmp_path):
    rows = price_runs.tune_price_model(spark, tables(SCALE), str(tmp_path / "run")).collect()
    assert [r["max_depth"] for r in rows] == [5, 10, 15]
    (chosen,) = [r for r in rows if r["chosen"]]
    assert chosen["mean_r2"] == max(r["mean_r2"] for r in rows) and 0 < chosen["test_r2"] <= 1
    assert all(r["test_r2"] is None for r in rows if not r["chosen"])


def test_history_holds_what_was_known_at_each_run(spark):
    folder = tables(SCALE)
    history = feature_store.backfill_feature_history(spark, folder)
    stamps = feature_store.run_stamps(feature_store.snapshots(spark, folder))
    assert sorted(str(r[0]) for r in history.select("created_at").distinct().collect()) == stamps
    rows = customers.transactions(spark, folder)
    for stamp in (stamps[0], stamps[-1]):
        known = rows.where(F.col("created_at") <= F.lit(stamp).cast("timestamp_ntz")).where("customer_id is not null")
        expected = known.groupBy("customer_id").agg(F.count(F.nullif(F.col("transaction_amount"), F.lit(float("nan")))).cast("double"))
        found = history.where(F.col("created_at") == F.lit(stamp).cast("timestamp_ntz")).select("customer_id", "transaction_count")
        assert compare_rows([tuple(r) for r in found.collect()], [tuple(r) for r in expected.collect()]) is None


def test_wide_categories_keep_similar_spellings_apart(spark, tmp_path):
    # Purchases made up for the test.
    rows = [("A", "grocery", 1.0), ("A", "Grocery", 2.0), ("A", "grocery ", 4.0), ("A", "grocery", float("nan")), ("B", "épicerie", None), ("B", None, 3.0)]
    spark.createDataFrame(rows, "customer_id string, category string, transaction_amount double").write.parquet(str(tmp_path / "transactions.parquet"))
    long = customers.category_features_from_data(spark, str(tmp_path), str(tmp_path / "run"))
    assert sorted(tuple(r) for r in long.collect()) == [("A", "Grocery", 1, 2.0, 2.0), ("A", "grocery", 1, 1.0, 1.0), ("A", "grocery ", 1, 4.0, 4.0)]
    prefix = {r["category"]: r["prefix"] for r in spark.read.parquet(str(tmp_path / "run/columns")).collect()}
    wide = {r["customer_id"]: r for r in spark.read.parquet(str(tmp_path / "run/wide")).collect()}
    assert len({p.lower() for p in prefix.values()}) == 4
    assert [wide["A"][f"{prefix[c]}_sum_amount"] for c in ("grocery", "Grocery", "grocery ", "épicerie")] == [1.0, 2.0, 4.0, 0.0]
    assert wide["A"][f"mode_{prefix['grocery']}"] == 1 and wide["B"][f"mode_{prefix['épicerie']}"] == 1
