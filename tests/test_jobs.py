"""Job-level laws for the jobs whose results are approximate or model-dependent."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from featureworks.plans import listings, price_model, transactions
from tests.helpers import duckdb_on, tables

SCALE = "sf0.01"


def test_approx_distinct_customers_within_five_percent(spark):
    got = {r[0]: r[1] for r in transactions.approx_customers_per_category(spark, tables(SCALE)).collect()}
    exact = dict(duckdb_on(tables(SCALE)).execute(
        "SELECT category, COUNT(DISTINCT customer_id) FROM transactions WHERE customer_id IS NOT NULL AND category IS NOT NULL GROUP BY 1"
    ).fetchall())
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_quantiles_within_rank_error(spark):
    con = duckdb_on(tables(SCALE))
    for r in transactions.approx_amount_quantiles(spark, tables(SCALE)).collect():
        values = [v for (v,) in con.execute(
            "SELECT transaction_amount FROM transactions WHERE category = ? AND transaction_amount IS NOT NULL AND NOT isnan(transaction_amount)",
            [r["category"]],
        ).fetchall()]
        n = len(values)
        assert r["n"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(1 for x in values if x < v)
            assert v in values and abs(below - q * n) <= 0.01 * n + 1


def test_price_model_laws(spark):
    folder = tables(SCALE)
    metrics = {r["metric"]: r["value"] for r in price_model.train_price_model(spark, folder).collect()}
    assert 0 < metrics["r2_test"] <= 1 and metrics["r2_train"] <= 1
    assert metrics["r2_train"] >= metrics["r2_test"] - 0.1
    assert metrics["mae_train"] >= 0 and metrics["mae_test"] >= 0
    imp = price_model.price_feature_importance(spark, folder).collect()
    assert imp[0]["feature"] in ("number_of_beds", "is_luxe")
    assert all(r["importance"] >= 0.01 for r in imp)
    scored = price_model.score_listings(spark, folder)
    requests = price_model.distinct_requests(spark, folder)
    assert scored.count() == requests.count()
    lo, hi = listings.price_training_set(spark, folder).agg(F.min("final_price"), F.max("final_price")).first()
    priced = [r["predicted_price"] for r in scored.collect() if r["predicted_price"] is not None]
    assert priced and all(lo <= p <= hi for p in priced)
    nulls = scored.join(requests, "request_id").where(
        F.col("beds").isNull() | F.col("rating").isNull() | F.col("is_desert").isNull()
    )
    assert nulls.where(F.col("predicted_price").isNotNull()).count() == 0
    trip = price_model.price_model_round_trip(spark, folder)
    assert trip.count() > 0 and trip.where(~F.col("same")).count() == 0


def test_holdout_splits_are_exact(spark):
    folder = tables(SCALE)
    split = listings.price_holdout_split(spark, folder)
    n = split.count()
    assert split.where("is_test").count() == math.ceil(0.2 * n)
    assert sorted(split.collect()) == sorted(listings.price_holdout_split(spark, folder).collect())
