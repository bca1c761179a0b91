"""Longer runs around the listing price model: from files to prices, tuning, and its errors."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.models import forest
from featureworks.models.ranges import RANGE_FOREST, LeafRanges, leaf_ranges
from featureworks.operators import listings as L
from featureworks.operators.metrics import regression_metrics
from featureworks.operators.shuffled import with_shuffled_inputs
from featureworks.operators.split import DEFAULT_SEED, hash_split
from featureworks.plans import price_model
from featureworks.plans.listing_ingest import clean_listings
from featureworks.session import job_folder, reliable_checkpoint
from featureworks.sources.tables import read_table

DEPTHS = (5, 10, 15)
FOLDS = 3


def price_model_residuals(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed and property type, how far the price model misses on the test part, in dollars.

    Errors are prediction minus final price, so a positive mean says priced too high.
    """
    listed = L.training_columns(read_table(spark, tables, "listing_rows"), "record_id", "feed")
    kind = F.col("property_type").alias("kind")  # the model's encoder takes property_type away
    split = hash_split(price_model.as_inputs(listed, "record_id", "feed").select("*", kind), "record_id")
    scored = price_model.trained_model(spark, tables).model.transform(split.where("is_test"))
    error = F.expm1("prediction") - F.col("final_price")
    return scored.groupBy("feed", F.col("kind").alias("property_type")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(error).alias("mean_error"),
        F.stddev_samp(error).alias("std_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
    )


def typed_listings(cleaned: DataFrame) -> DataFrame:
    """The price model's training rows from the cleaned listings table."""
    price = F.coalesce("desert_price", "regular_price")
    return price_model.as_inputs(cleaned.select(
        "listing_id", "number_of_beds", "rating",
        F.col("desert_price").isNotNull().alias("is_desert"),
        F.col("luxe_name").isNotNull().alias("is_luxe"),
        L.property_type().alias("property_type"),
        price.alias("final_price"),
    ).where((F.col("final_price") > L.PRICE_LOWER) & (F.col("final_price") < L.PRICE_UPPER)), "listing_id")


def price_requests_from_files(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Clean the raw listing files, train the price model on them and price every request.

    Below ``workdir``: the cleaned listings table, the saved ``model``, its ``report`` (R
    squared and dollar error on both parts) and the ``rejected`` requests, which get no price.
    """
    workdir = workdir or job_folder(spark, "files_to_prices")
    cleaned = clean_listings(spark, tables, workdir)
    trained = price_model.train_on(typed_listings(cleaned), "listing_id", f"{workdir}/model")
    spark.createDataFrame(trained.metrics, "metric string, value double").write.parquet(f"{workdir}/report")
    return price_model.priced_requests(trained.model, price_model.distinct_requests(spark, tables), workdir)


def tune_price_model(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Choose the forest's depth by cross-validation on the train part; keep the best model.

    Every candidate sees the same three hash-random folds. The one with the greatest mean R
    squared (ties: the shallowest) is trained on the whole train part, measured on the test
    part and saved at ``{workdir}/model``.
    """
    rows = price_model.model_rows(read_table(spark, tables, "listing_rows"))
    fold = F.pmod(F.xxhash64(F.lit("fold"), F.lit(DEFAULT_SEED), "record_id"), F.lit(FOLDS)).alias("fold")
    split = reliable_checkpoint(hash_split(rows, "record_id").select("*", fold))
    train, test = split.where("not is_test"), split.where("is_test")

    def r2(settings: forest.ForestSettings, fitted_on: DataFrame, measured_on: DataFrame):
        model = price_model.fit(fitted_on, settings)
        return model, regression_metrics(model.transform(measured_on), "label", "prediction").first()["r2"]

    candidates = [replace(price_model.PRICE_FOREST, max_depth=d) for d in DEPTHS]
    means = [sum(r2(c, train.where(F.col("fold") != k), train.where(F.col("fold") == k))[1] for k in range(FOLDS)) / FOLDS
             for c in candidates]
    best = means.index(max(means))
    model, test_r2 = r2(candidates[best], train, test)
    forest.save(model, f"{workdir or job_folder(spark, 'price_tuning')}/model")
    return spark.createDataFrame(
        [(c.max_depth, m, i == best, test_r2 if i == best else None) for i, (c, m) in enumerate(zip(candidates, means))],
        "max_depth int, mean_r2 double, chosen boolean, test_r2 double")


SHUFFLES = 5


def held_out_price_importance(spark: SparkSession, tables: str) -> DataFrame:
    """How much the price model's squared error on the test part grows when one input is shuffled.

    Errors are on the log scale and averaged over five shuffles. The indicators of the property
    type move together, as one input.
    """
    split = reliable_checkpoint(hash_split(price_model.model_rows(read_table(spark, tables, "listing_rows")), "record_id"))
    model = price_model.fit(split.where("not is_test"))
    inputs = [*price_model.PRICE_NUMERIC, "property_type"]
    error = F.pow(F.col("prediction") - F.col("label"), 2)
    test = split.where("is_test").select("record_id", "label", *inputs)
    before = model.transform(test).select("record_id", error.alias("before"))
    # Compared row by row, so that an input without influence gives exactly 0.
    after = model.transform(with_shuffled_inputs(test.join(before, "record_id"), "record_id", inputs, SHUFFLES))
    return forest.ranked(after.groupBy("feature").agg(F.avg(error - F.col("before")).alias("importance")))


def fitted_ranges(train_rows: DataFrame) -> LeafRanges:
    """Price ranges learned from ``train_rows`` (rows of :func:`price_model.model_rows`)."""
    return leaf_ranges(price_model.fit(train_rows, RANGE_FOREST), train_rows, "final_price")


def score_price_ranges(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """The price range that holds four of five listings like each request, in dollars.

    Incomplete requests get nulls and are written to ``{workdir}/rejected``. ``{workdir}/report``
    tells the share of test listings whose price lies inside their range.
    """
    workdir = workdir or job_folder(spark, "price_ranges")
    split = reliable_checkpoint(hash_split(price_model.model_rows(read_table(spark, tables, "listing_rows")), "record_id"))
    found = fitted_ranges(split.where("not is_test"))
    held = F.col("final_price").between(cents("low"), cents("high")).cast("int")
    found.ranges(split.where("is_test")).agg(F.count(F.lit(1)).alias("listings"), F.avg(held).alias("inside")).write.parquet(f"{workdir}/report")
    inputs = price_model.request_inputs(price_model.distinct_requests(spark, tables))
    inputs.where(~price_model.is_complete()).write.parquet(f"{workdir}/rejected")
    priced = found.ranges(price_model.complete(inputs)).select("request_id", cents("low").alias("low_price"), cents("high").alias("high_price"))
    return inputs.select("request_id").join(priced, "request_id", "left")


def cents(c: str):
    return F.bround(F.col(c), 2)


RANGE_FOLDS = 5


def find_mispriced_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Every listing's price beside the range of listings like it, and whether it lies below, within or above.

    The listings fall into five folds by their content other than prices, and a range is learned from the
    other four folds. So neither a listing's own price nor that of a rescraped copy bears on it.
    """
    listed = read_table(spark, tables, "listing_rows")
    content = [c for c in ("feed", *L.LISTING_FIELDS) if c not in L.PRICE_FIELDS]
    fold = F.pmod(F.xxhash64(*[F.coalesce(F.col(c), F.lit("\0")) for c in content]), F.lit(RANGE_FOLDS))
    rows = price_model.model_rows(listed).join(listed.select("record_id", fold.alias("fold")), "record_id")
    rows = reliable_checkpoint(rows, "listings")
    parts = [fitted_ranges(rows.where(F.col("fold") != k)).ranges(rows.where(F.col("fold") == k)) for k in range(RANGE_FOLDS)]
    price = F.col("final_price")
    verdict = F.when(price < F.col("low"), "below").when(price > F.col("high"), "above").otherwise("within")
    return reduce(DataFrame.unionByName, parts).select(
        "record_id", "final_price", F.col("low").alias("low_price"), F.col("high").alias("high_price"), verdict.alias("verdict"))
