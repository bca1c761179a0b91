"""Customer features from running state equal those from the whole history."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from featureworks.operators import customer_state as S
from featureworks.operators import customers as C
from featureworks.operators.versions import newest_per_key
from featureworks.plans import feature_store
from featureworks.plans.feature_refresh import FeatureRefresher
from featureworks.plans.stores import RunningTable
from featureworks.session import reliable_checkpoint
from tests.helpers import compare_rows

SCHEMA = "transaction_id long, customer_id string, transaction_date timestamp_ntz, transaction_amount double, category string, batch_id long"


def purchase(i, hours, amount, customer="A", category="grocery", batch=0):
    date = None if hours is None else dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)
    return (i, customer, date, amount, category, batch)


# Purchases made up for the test: late ones, ties, midnights, undated ones, repeats and missing amounts.
ROWS = (
    [purchase(i, 24 * i, float(i % 7) + 0.25, batch=i % 3) for i in range(50)]
    + [purchase(100 + i, 24 * i + 5, None if i % 2 else 10.0, category=None, batch=2) for i in range(10)]
    + [purchase(200, None, 3.0, batch=1), purchase(201, None, None, batch=2), purchase(7, 168, 0.25, batch=2)]
    + [purchase(300, 3, float("nan"), "B"), purchase(301, 3, 5.0, "B", "Épicerie"), purchase(302, 1, 5.0, None)]
    + [purchase(400, 0, None, "C", None), purchase(401, None, None, "D")]
)


def features(df):
    return [tuple(r) for r in df.collect()]


def test_parts_fold_in_any_order(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    parts = [S.state_parts(rows.where(F.col("batch_id") == b)) for b in (2, 0, 1)]
    state = reliable_checkpoint(S.folded(S.folded(parts[0].union(parts[1])).union(parts[2])))
    assert compare_rows(features(S.features_from_state(state, rows.limit(0))), features(C.customer_feature_table(rows))) is None


def test_history_is_read_for_customers_whose_last_amounts_are_missing(spark):
    rows = spark.createDataFrame(
        [purchase(i, i, 2.0 + i) for i in range(5)] + [purchase(10 + i, 10 + i, None) for i in range(40)] + [purchase(90, 0, 1.0, "B")], SCHEMA)
    state = reliable_checkpoint(S.state_parts(rows))
    expected = features(C.customer_feature_table(rows))
    assert compare_rows(features(S.features_from_state(state, rows)), expected) is None
    assert compare_rows(features(S.features_from_state(state, rows.limit(0))), expected) is not None


def test_state_keeps_only_times_of_days(spark):
    days = S.state_parts(spark.createDataFrame(ROWS, SCHEMA)).where("kind = 'day'")
    held = days.agg(*[F.count(c).alias(c) for c in days.columns]).first().asDict()
    assert {c for c, n in held.items() if n} == {"customer_id", "kind", "day", "first", "last"}


def test_history_reduces_the_transactions_once_for_all_runs(spark, tmp_path, monkeypatch):
    missing = [purchase(500 + i, i, None if i > 5 else 2.0, "E", batch=i % 3) for i in range(60)]
    rows = reliable_checkpoint(spark.createDataFrame(ROWS + missing, SCHEMA).withColumn(
        "created_at", F.expr("timestamp_ntz'2024-06-01 00:00:00' + make_dt_interval(batch_id)")))
    calls = []
    monkeypatch.setattr(feature_store, "state_parts", lambda *a, **k: calls.append(1) or S.state_parts(*a, **k))
    stamps = [f"2024-06-0{day} 00:00:00" for day in (1, 2, 3, 4)]
    history = feature_store.feature_history(spark, rows, stamps, str(tmp_path))
    for stamp in stamps:
        at = F.lit(stamp).cast("timestamp_ntz")
        expected = features(C.customer_feature_table(rows.where(F.col("created_at") <= at)))
        assert compare_rows(features(history.where(F.col("created_at") == at).drop("created_at")), expected) is None
    assert len(calls) == 1


def test_refresh_reads_only_new_rows(spark, tmp_path):
    rows = reliable_checkpoint(spark.createDataFrame(ROWS, SCHEMA))
    path = str(tmp_path / "current")
    assert FeatureRefresher(spark, rows.where("batch_id < 2"), path, 1).run() == 2
    # With the earlier batches gone, a refresh still gives the features of all rows.
    last = FeatureRefresher(spark, rows.where("batch_id = 2"), path)
    assert last.run() == 1 and last.run() == 0
    assert compare_rows(features(last.table.current()), features(C.customer_feature_table(rows))) is None


def test_a_job_stopped_between_state_and_features_folds_rows_once(spark, tmp_path):
    rows = reliable_checkpoint(spark.createDataFrame(ROWS, SCHEMA))
    path = str(tmp_path / "current")
    FeatureRefresher(spark, rows, path).table.fold(rows.where("batch_id = 0"), {"batches": [0]})
    again = FeatureRefresher(spark, rows, path)
    assert again.run() == 1
    assert compare_rows(features(again.table.current()), features(C.customer_feature_table(rows))) is None


@pytest.mark.parametrize("changes_per_base", [1, 3])
def test_running_table_folds_changes(spark, tmp_path, changes_per_base):
    def table():
        return RunningTable(spark, str(tmp_path / "t"), lambda df: newest_per_key(df, "k", ["v"]), changes_per_base)

    assert table().read() is None
    for v in range(6):
        table().add(spark.createDataFrame([(v % 2, v), (9, v)], "k long, v long"), {"step": v})
    assert sorted(tuple(r) for r in table().read().collect()) == [(0, 4), (1, 5), (9, 5)]
    assert [n["step"] for n in table().notes()] == list(range(6))
