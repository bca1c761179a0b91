"""Price ranges, mispriced listings, held-out importance, and models used by a later program."""

import json
import os
import subprocess
import sys

import numpy as np
from pyspark.sql import functions as F

from featureworks.operators.shuffled import with_shuffled_inputs
from featureworks.plans import listings, price_model, price_runs
from tests.helpers import tables

SCALE = "sf0.01"


def test_ranges_hold_four_of_five_held_out_prices(spark, tmp_path):
    folder, work = tables(SCALE), str(tmp_path / "run")
    rows = price_runs.score_price_ranges(spark, folder, work).collect()
    report = spark.read.parquet(f"{work}/report").first()
    assert report["listings"] >= 500 and 0.75 <= report["inside"] <= 0.85
    requests = {r["request_id"]: r for r in price_model.distinct_requests(spark, folder).collect()}
    lo, hi = listings.price_training_set(spark, folder).agg(F.min("final_price"), F.max("final_price")).first()
    assert len(rows) == len(requests)
    ranges = {}
    for r in rows:
        q = requests[r["request_id"]]
        if None in (q["beds"], q["rating"], q["is_desert"]):
            assert r["low_price"] is None and r["high_price"] is None
            continue
        assert lo <= r["low_price"] <= r["high_price"] <= hi
        features = (q["beds"], q["rating"], q["is_desert"], q["is_luxe"], q["property_type"])
        assert ranges.setdefault(features, r[1:]) == r[1:]


def test_mispriced_listings_are_the_fifth_outside_their_range(spark):
    folder = tables(SCALE)
    rows = price_runs.find_mispriced_listings(spark, folder).collect()
    assert len(rows) == listings.price_training_set(spark, folder).count()
    assert 0.75 <= np.mean([r["verdict"] == "within" for r in rows]) <= 0.85
    for r in rows:
        assert r["low_price"] <= r["high_price"]
        assert r["verdict"] == ("below" if r["final_price"] < r["low_price"] else "above" if r["final_price"] > r["high_price"] else "within")


def test_no_table_of_a_range_search_is_broadcast(spark, capsys):
    """They grow with the listings and take far more memory than their files suggest."""
    rows = spark.range(200).select(
        F.col("id").alias("record_id"), (F.col("id") % 5).cast("double").alias("number_of_beds"), F.lit(4.0).alias("rating"), F.lit(0.0).alias("is_desert"),
        F.lit(0.0).alias("is_luxe"), F.lit("house").alias("property_type"), (F.col("id") + 50.0).alias("final_price"), F.log1p(F.col("id") + 50.0).alias("label"))
    found = price_runs.fitted_ranges(rows).ranges(rows)
    found.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert found.where("low <= high").count() == 200


def test_shuffling_moves_one_input_and_keeps_its_values(spark):
    rows = spark.createDataFrame([(i, i * 10, f"t{i}") for i in range(40)], "id long, a long, b string")
    found = with_shuffled_inputs(rows, "id", ["a", "b"], 3).collect()
    assert len(found) == 40 * 2 * 3
    of_a = [r for r in found if r["feature"] == "a"]
    assert all(r["b"] == f"t{r['id']}" for r in of_a) and sum(r["a"] != r["id"] * 10 for r in of_a) == 120
    assert sorted(r["a"] for r in of_a) == sorted(i * 10 for i in range(40) for _ in range(3))


def test_importance_on_held_out_listings(spark):
    rows = {r["feature"]: r for r in price_runs.held_out_price_importance(spark, tables(SCALE)).collect()}
    assert set(rows) == {"number_of_beds", "rating", "is_desert", "is_luxe", "property_type"}
    (top,) = [r for r in rows.values() if r["rank"] == 1]
    assert top["feature"] in ("number_of_beds", "is_luxe") and top["importance"] > 0


def test_an_unused_input_has_no_importance(spark, tmp_path):
    source = spark.read.parquet(f"{tables(SCALE)}/listing_rows.parquet")
    # The rating is made equal everywhere for the test.
    source.withColumn("rating", F.lit("4.5")).write.parquet(str(tmp_path / "listing_rows.parquet"))
    found = {r["feature"]: r["importance"] for r in price_runs.held_out_price_importance(spark, str(tmp_path)).collect()}
    assert found["rating"] == 0


LATER = """
import json, sys
from pyspark.sql import SparkSession
from featureworks.plans import price_model, spend_model
folder, work, price, spend = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", work).getOrCreate())
rows = [[list(r) for r in df.collect()] for df in (
    price_model.score_listings(spark, folder, work + "/scores", price), spend_model.score_spend(spark, folder, spend))]
print("ROWS" + json.dumps(rows))
"""


def test_a_changed_table_gets_a_new_model(spark, tmp_path):
    source = spark.read.parquet(f"{tables('sf0.001')}/listing_rows.parquet")
    source.write.parquet(str(tmp_path / "listing_rows.parquet"))
    first = price_model.trained_model(spark, str(tmp_path))
    assert price_model.trained_model(spark, str(tmp_path)).path == first.path
    source.limit(5).write.mode("append").parquet(str(tmp_path / "listing_rows.parquet"))
    spark.catalog.refreshByPath(str(tmp_path))
    assert price_model.trained_model(spark, str(tmp_path)).path != first.path
