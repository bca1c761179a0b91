"""The listing price model: train, report, align requests, score, and check persistence.

Training rows are priced listings (final price in (0, 10000)). Inputs are beds, rating,
the desert and luxe flags and one indicator per property type; the label is
ln(1 + final price). Rows are split 80/20 by record id (seed 42); the type vocabulary
and the z-scoring statistics are fitted on the train part only. The bundle saved per
run (vocabulary, scaler statistics, feature order, forest) is one ``PipelineModel``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.models import forest
from featureworks.models.stages import IndicatorEstimator, Standardizer
from featureworks.operators import listings as L
from featureworks.operators.listings import one_hot
from featureworks.operators.split import hash_split
from featureworks.session import job_folder, reliable_checkpoint
from featureworks.sources.tables import content_key, read_table

PRICE_NUMERIC = ["number_of_beds", "rating", "is_desert", "is_luxe"]
PRICE_FOREST = forest.ForestSettings(min_instances_per_node=2)
MIN_REPORTED_IMPORTANCE = 0.01


def model_rows(listings: DataFrame) -> DataFrame:
    """Training rows: raw inputs as doubles, property type, final price and log label."""
    return as_inputs(L.training_columns(listings), "record_id")


def as_inputs(rows: DataFrame, *keep: str) -> DataFrame:
    """Typed listings in the model's layout, after the columns named in ``keep``."""
    return rows.select(
        *keep,
        *[F.col(c).cast("double").alias(c) for c in PRICE_NUMERIC],
        "property_type",
        "final_price",
        F.log1p("final_price").alias("label"),
    )


@dataclass
class TrainedPrice:
    model: PipelineModel
    path: str
    metrics: list[tuple[str, float]]
    train_range: tuple[float, float]


def fit(train_rows: DataFrame, settings: forest.ForestSettings = PRICE_FOREST) -> PipelineModel:
    """Vocabulary, scaler and forest, all fitted on ``train_rows``."""
    indicators = IndicatorEstimator(inputCol="property_type", prefix="property").fit(train_rows)
    features = PRICE_NUMERIC + indicators.output_names()
    scaler = Standardizer(inputCols=features).fit(indicators.transform(train_rows))
    assemble = forest.assembler(features)
    prepared = assemble.transform(scaler.transform(indicators.transform(train_rows)))
    fitted = settings.regressor("label").fit(prepared)
    return PipelineModel(stages=[indicators, scaler, assemble, fitted])


def train(listings: DataFrame, path: str, settings: forest.ForestSettings = PRICE_FOREST) -> TrainedPrice:
    """Fit the model on the train part of raw ``listings``; save the bundle at ``path``."""
    return train_on(model_rows(listings), "record_id", path, settings)


def train_on(rows: DataFrame, key: str, path: str, settings: forest.ForestSettings = PRICE_FOREST) -> TrainedPrice:
    """Split ``rows`` 80/20 by ``key``, fit on the train part, save the bundle and measure both parts."""
    split = reliable_checkpoint(hash_split(rows, key))
    train_rows = split.where(~F.col("is_test"))
    test_rows = split.where(F.col("is_test"))
    model = fit(train_rows, settings)
    forest.save(model, path)
    metrics: list[tuple[str, float]] = []
    for part, rows in (("train", train_rows), ("test", test_rows)):
        scored = model.transform(rows)
        err = F.col("label") - F.col("prediction")
        m = scored.agg(
            (1 - F.avg(err * err) / F.var_pop("label")).alias("r2"),
            F.avg(F.abs(F.expm1("prediction") - F.col("final_price"))).alias("mae"),
        ).first()
        metrics += [(f"r2_{part}", float(m["r2"])), (f"mae_{part}", float(m["mae"]))]
    lo_hi = train_rows.agg(F.min("final_price"), F.max("final_price")).first()
    order = {"r2_train": 0, "r2_test": 1, "mae_train": 2, "mae_test": 3}
    metrics.sort(key=lambda kv: order[kv[0]])
    return TrainedPrice(model, path, metrics, (float(lo_hi[0]), float(lo_hi[1])))


_TRAINED: dict[tuple[str, str], TrainedPrice] = {}


def trained_model(spark: SparkSession, tables: str, workdir: str | None = None, fresh: bool = False) -> TrainedPrice:
    """The price model that this application last trained on the rows now in ``tables``.

    Trains and saves one if there is none, or if ``fresh``.
    """
    key = (spark.sparkContext.applicationId, content_key(read_table(spark, tables, "listing_rows")))
    if not fresh and workdir is None and key in _TRAINED:
        return _TRAINED[key]
    path = f"{workdir or job_folder(spark, 'price_model')}/model"
    result = train(read_table(spark, tables, "listing_rows"), path)
    _TRAINED[key] = result
    return result


def model_for(spark: SparkSession, tables: str, model_path: str | None) -> PipelineModel:
    """The model saved at ``model_path``, or the one trained on ``tables``."""
    return forest.load(model_path or trained_model(spark, tables).path)


def train_price_model(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """R squared (log scale) and dollar MAE of the price model on its train and test parts."""
    trained = trained_model(spark, tables, workdir, fresh=True)
    return spark.createDataFrame(trained.metrics, "metric string, value double")


def price_feature_importance(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Price model inputs with importance at least 0.01, ranked by importance."""
    return forest.ranked(forest.importances(spark, model_for(spark, tables, model_path)), min_importance=MIN_REPORTED_IMPORTANCE)


def distinct_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Scoring requests, one row per request id (retries are identical copies)."""
    return read_table(spark, tables, "scoring_requests").dropDuplicates(["request_id"])


def request_inputs(requests: DataFrame) -> DataFrame:
    """Requests in the model's raw input layout: doubles for beds, rating and flags."""
    return requests.select(
        "request_id",
        F.col("beds").cast("double").alias("number_of_beds"),
        F.col("rating").cast("double").alias("rating"),
        F.col("is_desert").cast("double").alias("is_desert"),
        F.col("is_luxe").cast("double").alias("is_luxe"),
        "property_type",
    )


def align_scoring_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requests laid out as the model's features: flags as 0/1, types matched exactly."""
    requests = distinct_requests(spark, tables)
    return requests.select(
        "request_id",
        F.col("beds").cast("double").alias("number_of_beds"),
        F.col("rating").cast("double").alias("rating"),
        F.col("is_desert").cast("int").alias("is_desert"),
        F.col("is_luxe").cast("int").alias("is_luxe"),
        *one_hot("property_type", L.PROPERTY_TYPES, "property"),
    )


def is_complete() -> Column:
    return F.col("number_of_beds").isNotNull() & F.col("rating").isNotNull() & F.col("is_desert").isNotNull()


def complete(df: DataFrame) -> DataFrame:
    return df.where(is_complete())


def score(model: PipelineModel, inputs: DataFrame, name: str = "predicted_price") -> DataFrame:
    """Dollar prices for complete requests: e^p - 1 of the forest output, to the cent."""
    scored = model.transform(complete(inputs))
    return scored.select("request_id", F.bround(F.expm1("prediction"), 2).alias(name))


def score_listings(
    spark: SparkSession, tables: str, workdir: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Price every distinct request; incomplete requests get NULL and are set aside.

    Requests without beds, rating or desert flag are written to ``{workdir}/rejected``.
    """
    model = model_for(spark, tables, model_path)
    return priced_requests(model, distinct_requests(spark, tables), workdir or job_folder(spark, "score_listings"))


def priced_requests(model: PipelineModel, requests: DataFrame, workdir: str) -> DataFrame:
    """One price per request; incomplete ones get NULL and are written to ``{workdir}/rejected``."""
    inputs = request_inputs(requests)
    inputs.where(~is_complete()).write.mode("overwrite").parquet(f"{workdir}/rejected")
    priced = score(model, inputs)
    return inputs.select("request_id").join(priced, "request_id", "left")


def price_model_round_trip(spark: SparkSession, tables: str, workdir: str | None = None) -> DataFrame:
    """Score, save the bundle, reload it and score again; both prices per request."""
    trained = trained_model(spark, tables)
    inputs = reliable_checkpoint(complete(request_inputs(distinct_requests(spark, tables))))
    before = score(trained.model, inputs, "price_before")
    path = forest.save(trained.model, f"{workdir or job_folder(spark, 'price_round_trip')}/bundle")
    after = score(forest.load(path), inputs, "price_after")
    return before.join(after, "request_id").withColumn(
        "same", F.col("price_before").eqNullSafe(F.col("price_after"))
    )
