"""Customer features on small hand-made histories, and the bounded-window machinery."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from featureworks.operators import customers as C
from featureworks.operators.ordering import hour_bucket, sequence_within
from featureworks.operators.scaling import zscore_columns

SCHEMA = "transaction_id long, customer_id string, transaction_date timestamp_ntz, transaction_amount double, category string"


def history(spark):
    d = dt.datetime
    rows = [
        (1, "A", d(2024, 1, 5, 8, 59, 59), 10.0, "grocery"),
        (2, "A", d(2024, 1, 6, 9, 0, 0), 20.0, "clothing"),
        (3, "A", d(2024, 1, 7, 17, 59, 59), 30.0, "grocery"),
        (4, "A", d(2024, 1, 9, 7, 0, 0), 60.0, "clothing"),
        (5, "B", d(2024, 1, 8, 18, 0, 0), 50.0, "electronics"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_unscaled_features_of_two_customers(spark):
    got = {r["customer_id"]: r for r in C.customer_feature_table(history(spark)).collect()}
    a, b = got["A"], got["B"]
    assert a["avg_transaction_amount"] == 30 and a["std_transaction_amount"] == pytest.approx(21.602469, abs=1e-6)
    assert b["std_transaction_amount"] == 0
    assert a["most_frequent_category"] == "clothing" and a["category_diversity"] == 2
    assert a["customer_lifetime_days"] == 3 and b["customer_lifetime_days"] == 0
    assert a["avg_days_between_transactions"] == 1.0 and b["avg_days_between_transactions"] == 0
    assert (a["weekend_transaction_ratio"], a["business_hour_ratio"]) == (0.5, 0.5)
    assert (b["weekend_transaction_ratio"], b["business_hour_ratio"]) == (0, 0)
    assert (a["grocery_count_amount"], a["grocery_mean_amount"], a["grocery_sum_amount"]) == (2, 20, 40)
    assert (b["grocery_count_amount"], b["grocery_mean_amount"], b["grocery_sum_amount"]) == (0, 0, 0)


def test_scaling_uses_population_std(spark):
    scaled, stats = zscore_columns(C.customer_feature_table(history(spark)), ["avg_transaction_amount"])
    got = {r["customer_id"]: r["avg_transaction_amount"] for r in scaled.collect()}
    assert got["A"] == pytest.approx(-1) and got["B"] == pytest.approx(1)
    assert stats.first()["std"] == pytest.approx(10)


def test_rolling_frames_are_rows(spark):
    d0 = dt.datetime(2024, 1, 1)
    rows = [(i, "C", d0 + dt.timedelta(days=10 * i), float(i), "grocery") for i in range(1, 11)]
    out = C.customer_feature_table(spark.createDataFrame(rows, SCHEMA)).first()
    assert out["rolling_7d_mean_amount"] == 7 and out["rolling_7d_max_amount"] == 10
    assert out["rolling_7d_std_amount"] == pytest.approx(2.160247, abs=1e-6)
    assert out["rolling_30d_mean_amount"] == 5.5
    assert out["rolling_30d_std_amount"] == pytest.approx(3.027650, abs=1e-6)


def test_latest_non_null_skips_missing(spark):
    d0 = dt.datetime(2024, 1, 1)
    # Amounts 1, 2 then a missing amount: the latest non-null rolling max is 2.
    rows = [(1, "D", d0, 1.0, "x"), (2, "D", d0 + dt.timedelta(days=1), 2.0, "x"), (3, "D", d0 + dt.timedelta(days=2), None, "x")]
    rolled = C.with_rolling_stats(C.with_sequence(spark.createDataFrame(rows, SCHEMA)), sizes=(7,))
    out = rolled.groupBy("customer_id").agg(*C.latest_non_null_aggregates(["rolling_7d_max_amount"])).first()
    assert out["rolling_7d_max_amount"] == 2.0


def _random_history(spark, n=600, seed=7):
    rng = random.Random(seed)
    d0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        cust = "HOT" if rng.random() < 0.5 else f"C{rng.randrange(8)}"
        ts = None if rng.random() < 0.05 else d0 + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 20, 30))
        amt = None if rng.random() < 0.05 else round(rng.uniform(-5, 500), 2)
        rows.append((rng.randrange(10**6) if rng.random() < 0.9 else i, cust, ts, amt, rng.choice(["a", "b"])))
        if rng.random() < 0.05:
            rows.append(rows[-1])  # an exact repeat
    return spark.createDataFrame(rows, SCHEMA)


def test_sequence_matches_a_plain_row_number(spark):
    df = _random_history(spark)
    order = [F.col("transaction_date").asc_nulls_last(), F.col("transaction_id")]
    ours = sequence_within(df, ["customer_id"], order, hour_bucket("transaction_date", "transaction_id"))
    plain = df.withColumn("seq", F.row_number().over(Window.partitionBy("customer_id").orderBy(*order)))
    key = ["customer_id", "seq", "transaction_id", "transaction_date"]
    assert sorted(ours.select(*key).collect()) == sorted(plain.select(*key).collect())


@pytest.mark.parametrize("block_rows", [30, 31, 47])
def test_small_blocks_give_the_same_frames(spark, block_rows):
    seq = C.with_sequence(_random_history(spark))
    cols = ["customer_id", "seq", "days_since_previous", *C.rolling_names()]
    big = C.with_rolling_stats(seq).select(*cols)
    small = C.with_rolling_stats(seq, block_rows=block_rows).select(*cols)
    a = {(r[0], r[1]): r for r in big.collect()}
    b = {(r[0], r[1]): r for r in small.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert x == y or (x is not None and y is not None and abs(x - y) < 1e-9)


def test_frames_match_plain_windows(spark):
    df = C.keyed_transactions(_random_history(spark))
    seq = C.with_sequence(df)
    ours = C.with_rolling_stats(seq, block_rows=40)
    w = Window.partitionBy("customer_id").orderBy("seq")
    plain = seq.select(
        "customer_id", "seq",
        F.avg("transaction_amount").over(w.rowsBetween(-6, 0)).alias("m7"),
        F.stddev_samp("transaction_amount").over(w.rowsBetween(-29, 0)).alias("s30"),
        F.max("transaction_amount").over(w.rowsBetween(-29, 0)).alias("x30"),
    )
    joined = ours.join(plain, ["customer_id", "seq"]).collect()
    assert len(joined) == df.count()
    for r in joined:
        for mine, ref in (("rolling_7d_mean_amount", "m7"), ("rolling_30d_std_amount", "s30"), ("rolling_30d_max_amount", "x30")):
            if r[ref] is None:
                assert r[mine] is None
            else:
                assert r[mine] == pytest.approx(r[ref], rel=1e-9, abs=1e-9)
