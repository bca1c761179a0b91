"""Sessions, survival, features at purchase, encoded texts and drift of distributions."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureworks.operators.as_of import as_of_join
from featureworks.operators.distribution import column_sketches, share_distances
from featureworks.operators.encoding import out_of_fold_means
from featureworks.operators.survival import survival_curve
from featureworks.plans import feature_store, purchases
from featureworks.sources.tables import read_table
from featureworks.streaming import jobs
from tests.helpers import compare_rows, tables

SCALE = "sf0.001"


def at(hours):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)


@pytest.mark.parametrize("bucket_hours", [1, 24 * 365 * 10])
def test_as_of_join_equals_brute_force(spark, bucket_hours):
    rng = np.random.default_rng(5)
    rows = [(i, rng.choice(["a", "b", "c", None]), None if i % 17 == 0 else at(int(rng.integers(0, 60)))) for i in range(300)]
    versions = [(i, rng.choice(["a", "b", None]), None if i % 11 == 0 else at(int(rng.integers(5, 50))), None if i % 3 else f"v{i}") for i in range(60)]
    found = as_of_join(
        spark.createDataFrame(rows, "id long, key string, at timestamp_ntz"),
        spark.createDataFrame(versions, "version long, key string, since timestamp_ntz, value string"),
        "key", "at", "since", ["version"], {"version": "version", "since": "since", "value": "value"}, bucket_hours * 3_600_000_000)

    def current(key, when):
        known = [(v[2], v[0], v[3]) for v in versions if key and when and v[1] == key and v[2] and v[2] <= when]
        since, version, value = max(known, key=lambda k: k[:2]) if known else (None, None, None)
        return version, since, value

    assert compare_rows([tuple(r) for r in found.collect()], [(*r, *current(*r[1:])) for r in rows]) is None


def test_as_of_join_orders_times_without_the_columns_of_versions(spark):
    names = [f"v{i}" for i in range(40)]
    rows = spark.createDataFrame([(1, "a", at(3))], "id long, key string, at timestamp_ntz")
    versions = spark.createDataFrame([(1, "a", at(1), *names)], "version long, key string, since timestamp_ntz, " + ", ".join(f"{n} string" for n in names))
    found = as_of_join(rows, versions, "key", "at", "since", ["version"], {n: n for n in names})

    def windows(plan):
        children = plan.children()
        below = [w for i in range(children.size()) for w in windows(children.apply(i))]
        return below + ([plan.schema().defaultSize()] if plan.nodeName() == "Window" else [])

    sizes = windows(found._jdf.queryExecution().optimizedPlan())
    assert sizes and max(sizes) < 100
    assert [tuple(r) for r in found.collect()] == [(1, "a", at(3), *names)]


def test_features_at_purchase_agree_with_the_features_as_of_that_time(spark):
    folder = tables(SCALE)
    stamp = feature_store.run_stamps(feature_store.snapshots(spark, folder))[-2]
    known = {r["customer_id"]: r["feature_id"] for r in feature_store.features_as_of(spark, folder, stamp).collect()}
    between = purchases.features_at_purchase(spark, folder).where(F.col("features_created_at") == F.lit(stamp).cast("timestamp_ntz"))
    rows = between.select("customer_id", "feature_id").distinct().collect()
    assert rows and all(known[r["customer_id"]] == r["feature_id"] for r in rows)


def test_streamed_sessions_equal_those_of_the_table(spark, tmp_path):
    folder = tables(SCALE)
    rows = read_table(spark, folder, "transactions")
    landing = str(tmp_path / "landing")
    batches = sorted(r[0] for r in rows.select("batch_id").distinct().collect())
    for part in range(4):  # each half of the batches in two files, with a restart in between
        rows.where(F.col("batch_id").isin(batches[part::4])).coalesce(1).write.mode("append").parquet(landing)
        if part % 2:
            jobs.maintain_sessions(spark, landing, rows.schema, str(tmp_path / "sessions"), str(tmp_path / "checkpoint"))
    streamed = jobs.stored_sessions(spark, str(tmp_path / "sessions"))
    table = purchases.purchase_sessions(spark, folder)
    assert streamed.columns == table.columns
    assert compare_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in table.collect()]) is None


def test_survival_of_a_hand_worked_example(spark):
    # Lost after 2, 2, 5 and 9 days; still active after 2, 5, 7 and 9.
    rows = [(2, True), (2, True), (5, True), (9, True), (2, False), (5, False), (7, False), (9, False)]
    curve = survival_curve(spark.createDataFrame(rows, "days long, lost boolean"), "days", "lost").orderBy("day").collect()
    assert [tuple(r)[:3] for r in curve] == [(2, 8, 2), (5, 5, 1), (9, 2, 1)]
    assert [r["survival"] for r in curve] == pytest.approx([6 / 8, 6 / 8 * 4 / 5, 6 / 8 * 4 / 5 / 2])
    assert survival_curve(spark.createDataFrame([(3, False)], "days long, lost boolean"), "days", "lost").count() == 0


def test_a_purchase_does_not_see_its_own_amount(spark):
    def encoded(own):
        rows = [(i, f"c{i % 3}", float(i)) for i in range(20)] + [(20, "c1", own), (21, "once", 1.0), (22, None, 1.0)]
        df = spark.createDataFrame(rows, "id long, text string, amount double")
        return {r["id"]: r["value"] for r in out_of_fold_means(df, {"text": "value"}, "amount", F.pmod("id", F.lit(5))).collect()}

    low, high = encoded(1.0), encoded(1e6)
    assert low[20] == high[20] and low[1] != high[1]
    others = lambda fold: np.mean([i for i in range(20) if i % 5 != fold] + [1.0] * sum(i % 5 != fold for i in (20, 21, 22)))
    assert low[21] == pytest.approx(others(1)) and low[22] == pytest.approx(others(2))


def test_very_many_categories_are_encoded(spark):
    df = spark.range(200_000).select("id", F.concat(F.lit("c"), F.col("id") % 100_000).alias("text"), (F.col("id") % 100_000).cast("double").alias("amount"))
    found = out_of_fold_means(df, {"text": "value"}, "amount", F.pmod(F.xxhash64("id"), F.lit(5)))
    assert found.count() == 200_000 and found.select("value").distinct().count() > 90_000


def test_encoding_with_one_fold_gives_nulls(spark):
    df = spark.createDataFrame([(5, "a", 1.0), (10, "a", 2.0)], "id long, text string, amount double")
    assert [r["value"] for r in out_of_fold_means(df, {"text": "value"}, "amount", F.pmod("id", F.lit(5))).collect()] == [None, None]


def test_a_change_of_shape_is_found_when_mean_and_spread_stay(spark):
    rng = np.random.default_rng(3)
    normal = rng.normal(size=20_000)
    two = np.where(rng.random(20_000) < 0.5, -1.0, 1.0) + rng.normal(scale=0.1, size=20_000)
    two = (two - two.mean()) / two.std() * normal.std() + normal.mean()
    rows = [(0, float(a), float(a), None) for a in normal] + [(1, float(b), float(a), 1.0) for a, b in zip(normal, two)]
    sketches = column_sketches(spark.createDataFrame(rows, "run int, shape double, same double, empty double"), ["shape", "same", "empty"], ["run"])
    pairs = sketches.where("run = 0").select("feature", F.col("sketch").alias("a")).join(sketches.where("run = 1").select("feature", F.col("sketch").alias("b")), "feature")
    found = {r["feature"]: r["distance"] for r in share_distances(pairs, ["feature"], "a", "b").collect()}
    points = np.concatenate([normal, two])
    share = lambda values: np.searchsorted(np.sort(values), points, side="right") / len(values)
    assert found["shape"] == pytest.approx(np.abs(share(normal) - share(two)).max(), abs=0.01) and found["shape"] > 0.2
    assert found["same"] < 0.01 and "empty" not in found


def test_drift_has_one_row_per_run_pair_and_feature(spark, tmp_path):
    folder = tables(SCALE)
    stamps = feature_store.run_stamps(feature_store.snapshots(spark, folder))
    rows = feature_store.feature_distribution_drift(spark, folder, str(tmp_path / "run")).collect()
    assert len(rows) == 30 * (len(stamps) - 1) and all(0 <= r["distance"] <= 1 for r in rows)
    assert {(str(r["created_at"]), str(r["compared_with"])) for r in rows} == set(zip(stamps[1:], stamps))
    history = feature_store.backfill_feature_history(spark, folder).where(F.col("created_at").isin([F.lit(s).cast("timestamp_ntz") for s in stamps[-2:]]))
    values = {}
    for r in history.select(F.col("created_at").cast("string").alias("run"), "total_amount").collect():
        values.setdefault(r["run"], []).append(r["total_amount"])
    a, b = (np.sort(values[s]) for s in stamps[-2:])
    exact = max(abs(np.searchsorted(a, x, side="right") / len(a) - np.searchsorted(b, x, side="right") / len(b)) for x in np.concatenate([a, b]))
    (found,) = [r["distance"] for r in rows if str(r["created_at"]) == stamps[-1] and r["feature"] == "total_amount"]
    assert found == pytest.approx(exact, abs=0.01)
