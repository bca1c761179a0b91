"""Hash splits, scaling stages, metrics, indicators and forest persistence."""

import tempfile

import pytest
from pyspark.sql import functions as F

from featureworks.models import forest
from featureworks.models.stages import IndicatorEstimator, Indicators, Standardizer, StandardizerModel
from featureworks.operators.split import hash_split


@pytest.mark.parametrize("n", [1, 4, 5, 101, 1000])
def test_split_size_is_exact_and_stable(spark, n):
    df = spark.range(n).withColumnRenamed("id", "key")
    a = {r["key"]: r["is_test"] for r in hash_split(df, "key").collect()}
    b = {r["key"]: r["is_test"] for r in hash_split(df.repartition(7).orderBy(F.rand(3)), "key").collect()}
    assert a == b and len(a) == n
    assert sum(a.values()) == -(-n * 2 // 10)


def test_standardizer_population_std_and_constants(spark):
    df = spark.createDataFrame([(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "x double, c double")
    model = Standardizer(inputCols=["x", "c"]).fit(df)
    out = model.transform(df).collect()
    assert [round(r["x"], 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r["c"] for r in out] == [0.0, 0.0, 0.0]
    path = tempfile.mkdtemp() + "/scaler"
    model.save(path)
    assert StandardizerModel.load(path).statistics() == model.statistics()


def test_indicators_unseen_and_null_are_all_zero(spark):
    train = spark.createDataFrame([("house",), ("villa",), ("house",)], "t string")
    ind = IndicatorEstimator(inputCol="t", prefix="property").fit(train)
    assert ind.getVocabulary() == ["house", "villa"]
    got = ind.transform(spark.createDataFrame([("yurt",), (None,), ("villa",)], "t string")).collect()
    assert [tuple(r) for r in got] == [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0)]


def test_ranked_importance_ties_by_name(spark):
    imp = spark.createDataFrame([("b", 0.4), ("a", 0.4), ("c", 0.2), ("d", 0.0)], "feature string, importance double")
    got = [(r["feature"], r["rank"]) for r in forest.ranked(imp, min_importance=0.01).collect()]
    assert got == [("a", 1), ("b", 2), ("c", 3)]


def test_training_rows_in_many_partitions_are_packed(spark):
    rows = spark.range(1000).repartition(40)
    packed = forest.in_few_tasks(rows)
    assert packed.rdd.getNumPartitions() == forest.FEWEST_TASKS and packed.count() == 1000
    assert forest.in_few_tasks(spark.range(0, 10, 1, 2)).rdd.getNumPartitions() == 2
