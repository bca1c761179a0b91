"""Listing rows that arrive already split into text fields (``listing_rows``)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.text import parse_listing_date, parse_money
from featureworks.operators import listings as L
from featureworks.operators.copies import copies_of_first
from featureworks.operators.ordering import range_bucket, sequence_within
from featureworks.operators.scaling import zscore_columns
from featureworks.operators.split import hash_split
from featureworks.plans.stores import AppendOnlyTable
from featureworks.session import job_folder
from featureworks.sources.tables import read_table


def listing_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "listing_rows")


def parse_listing_prices(spark: SparkSession, tables: str) -> DataFrame:
    """The three price texts as dollars, and whether any present text is unreadable."""
    return listing_rows(spark, tables).select(
        "record_id",
        L.regular_price().alias("regular_price"),
        L.desert_price().alias("desert_price"),
        parse_money("offer_price").alias("offer_price"),
        L.bad_price().alias("bad_price"),
    )


def parse_listing_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Listing date text as midnight of the date, or the 1900-01-01 default."""
    return listing_rows(spark, tables).select("record_id", parse_listing_date("date").alias("listing_date"))


def extract_bed_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The first number in the bed text, or 0."""
    return listing_rows(spark, tables).select("record_id", L.beds().alias("number_of_beds"))


def parse_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """The rating text as a number, or 0."""
    return listing_rows(spark, tables).select("record_id", L.rating_value().alias("rating_value"))


def classify_property_type(spark: SparkSession, tables: str) -> DataFrame:
    """Property type from the first keyword found in the title, else 'other'."""
    return listing_rows(spark, tables).select("record_id", L.property_type().alias("property_type"))


def listing_price_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Desert and luxe flags and the final price of each row."""
    return listing_rows(spark, tables).select(
        "record_id",
        L.is_desert().alias("is_desert"),
        L.is_luxe().alias("is_luxe"),
        L.final_price().alias("final_price"),
    )


def property_type_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Property types among priced listings, with row counts and sorted positions from 0."""
    counts = (
        L.priced(listing_rows(spark, tables))
        .groupBy(L.property_type().alias("property_type"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # The classifier yields at most len(PROPERTY_TYPES) values, so this window is tiny.
    from pyspark.sql import Window

    return counts.withColumn(
        "position", (F.row_number().over(Window.orderBy("property_type")) - 1).cast("int")
    )


ID_APPENDS = 2


def assign_listing_ids(spark: SparkSession, tables: str, workdir: str | None = None, appends: int = ID_APPENDS) -> DataFrame:
    """Dense ids from 1: batches (source files) in code-point order, rows by record id.

    Batches are appended to the id table ``{workdir}/listing_ids``, which keeps the greatest id given so far. A later
    call with the same ``workdir`` gives ids to new batches only and continues from there.
    """
    path = f"{workdir or job_folder(spark, 'listing_ids')}/listing_ids"
    rows = listing_rows(spark, tables).select("source_file", "record_id")
    ids = AppendOnlyTable(spark, path, id_col="listing_id")
    done = {f for c in ids.commits() for f in json.loads(c["note"])}
    new = [f for f in sorted((r[0] for r in rows.select("source_file").distinct().collect()), key=str.encode) if f not in done]
    size = max(1, -(-len(new) // appends))
    for i in range(0, len(new), size):
        batches = new[i : i + size]
        ids.append(rows.where(F.col("source_file").isin(batches)), order=["source_file", "record_id"], note=json.dumps(batches))
    if not ids.exists():
        return rows.select("record_id", F.lit(None).cast("long").alias("listing_id")).limit(0)
    return ids.read().select("record_id", "listing_id")


def listing_price_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed and property type: priced listings and their mean, lowest and highest price."""
    rows = L.priced(listing_rows(spark, tables)).select(
        "feed", L.property_type().alias("property_type"), L.final_price().alias("price")
    )
    return rows.groupBy("feed", "property_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def standardize_listing_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Typed and default-filled listing rows, keeping record ids."""
    return L.standardized(listing_rows(spark, tables))


def rescraped_listing_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rows repeating another row's feed and fields; the kept row has the lowest record id."""
    return copies_of_first(
        listing_rows(spark, tables),
        "record_id",
        ["feed", *L.LISTING_FIELDS],
        first_name="kept_record_id",
    )


def listing_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per feed and how many carry the feed's price text (empty text counts)."""
    price_text = F.when(F.col("feed") == "desert", F.col("price_desert")).otherwise(F.col("price_regular"))
    return listing_rows(spark, tables).groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"), F.count(price_text).alias("priced")
    )


PREVIEW_ROWS = 5


def listing_preview(spark: SparkSession, tables: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` rows with the lowest record ids, as stored."""
    return (
        listing_rows(spark, tables)
        .select("record_id", "title", "price_regular", "number_of_bed", "rating")
        .orderBy("record_id")
        .limit(n)
    )


def price_training_set(spark: SparkSession, tables: str) -> DataFrame:
    """Priced listings with the price model's columns."""
    return L.training_columns(listing_rows(spark, tables))


def log_price_target(spark: SparkSession, tables: str) -> DataFrame:
    """The price model's label, ln(1 + final price), per training row."""
    rows = L.priced(listing_rows(spark, tables))
    p = L.final_price()
    out = rows.select("record_id", p.alias("final_price"), F.log1p(p).alias("log_price"))
    return out


def one_hot_property_type(spark: SparkSession, tables: str) -> DataFrame:
    """One 0/1 column per property type, in sorted order, for each training row."""
    rows = L.training_columns(listing_rows(spark, tables))
    return rows.select("record_id", *L.one_hot("property_type", L.PROPERTY_TYPES, "property"))


def price_holdout_split(spark: SparkSession, tables: str) -> DataFrame:
    """80/20 train/test split of the training rows, by record id and seed 42."""
    rows = L.priced(listing_rows(spark, tables)).select("record_id")
    return hash_split(rows, "record_id").select("record_id", "is_test")


PRICE_FEATURES = ["number_of_beds", "rating", "is_desert", "is_luxe"] + [
    f"property_{t}" for t in L.PROPERTY_TYPES
]


def price_feature_rows(listings: DataFrame) -> DataFrame:
    """Training rows with the ten model inputs as doubles, the label and the final price."""
    rows = L.training_columns(listings)
    return rows.select(
        "record_id",
        *[F.col(c).cast("double").alias(c) for c in ("number_of_beds", "rating", "is_desert", "is_luxe")],
        *L.one_hot("property_type", L.PROPERTY_TYPES, "property", dtype="double"),
        "final_price",
        F.log1p("final_price").alias("label"),
    )


def standardize_price_features(spark: SparkSession, tables: str) -> DataFrame:
    """The ten price inputs z-scored over all training rows (population std; constants 0)."""
    rows = price_feature_rows(listing_rows(spark, tables)).select("record_id", *PRICE_FEATURES)
    scaled, _ = zscore_columns(rows, PRICE_FEATURES)
    return scaled
