"""Typing listing rows: prices, dates, beds, ratings, flags and property types.

Input rows carry the feeds' fields as text under fixed names (``title``, ``detail``,
``details``, ``date``, ``price_regular``, ``price_desert``, ``offer_price``,
``review_and_rating``, ``number_of_bed``, ``luxe_name``, ``distance``, ``desert_name``,
``rating``); fields a feed lacks are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.text import (
    OTHER_PROPERTY,
    PROPERTY_KEYWORDS,
    first_integer,
    keyword_classify,
    parse_decimal,
    parse_listing_date,
    parse_money,
)

# Text fields of a listing row, in feed order.
LISTING_FIELDS = (
    "title",
    "detail",
    "details",
    "date",
    "price_regular",
    "price_desert",
    "offer_price",
    "review_and_rating",
    "number_of_bed",
    "luxe_name",
    "distance",
    "desert_name",
    "rating",
)

PRICE_FIELDS = ("price_regular", "price_desert", "offer_price")

# Defaults for missing text in the cleaned table.
NO_REVIEWS = "No reviews"
UNKNOWN_DISTANCE = "Unknown"

# Final prices the price model trains on lie strictly between these bounds.
PRICE_LOWER = 0.0
PRICE_UPPER = 10_000.0

# Every property type the classifier can give, in sorted order.
PROPERTY_TYPES = tuple(sorted(PROPERTY_KEYWORDS + (OTHER_PROPERTY,)))


def regular_price() -> Column:
    return parse_money("price_regular")


def desert_price() -> Column:
    return parse_money("price_desert")


def final_price() -> Column:
    """The desert price when present, else the regular price. The offer price is unused."""
    return F.coalesce(desert_price(), regular_price())


def is_desert() -> Column:
    return desert_price().isNotNull().cast("int")


def is_luxe() -> Column:
    return F.col("luxe_name").isNotNull().cast("int")


def property_type() -> Column:
    return keyword_classify("title")


def beds() -> Column:
    return first_integer("number_of_bed")


def rating_value() -> Column:
    return F.coalesce(parse_decimal("rating"), F.lit(0.0))


def bad_price() -> Column:
    """True when any of the three price texts is present but is not a number."""
    bad = [F.col(c).isNotNull() & parse_money(c).isNull() for c in ("price_regular", "price_desert", "offer_price")]
    return bad[0] | bad[1] | bad[2]


def priced(df: DataFrame) -> DataFrame:
    """Rows whose final price lies strictly between the bounds; NULL prices are dropped."""
    p = final_price()
    return df.where((p > F.lit(PRICE_LOWER)) & (p < F.lit(PRICE_UPPER)))


def standardized(df: DataFrame, keep=("record_id",)) -> DataFrame:
    """Typed, default-filled listing columns; text is taken as is (no token nulling)."""
    return df.select(
        *keep,
        F.col("title"),
        F.col("detail"),
        F.col("details").alias("additional_details"),
        parse_listing_date("date").alias("listing_date"),
        regular_price().alias("regular_price"),
        desert_price().alias("desert_price"),
        parse_money("offer_price").alias("offer_price"),
        F.coalesce(F.col("review_and_rating"), F.lit(NO_REVIEWS)).alias("review_rating"),
        beds().alias("number_of_beds"),
        F.col("luxe_name"),
        F.coalesce(F.col("distance"), F.lit(UNKNOWN_DISTANCE)).alias("distance"),
        F.col("desert_name"),
        rating_value().alias("rating"),
    )


def training_columns(df: DataFrame, *keep: str) -> DataFrame:
    """The price model's rows and inputs: prices, beds, rating, flags and property type.

    Input columns named in ``keep`` (``record_id`` unless given) come first, unchanged.
    """
    return priced(df).select(
        *(keep or ("record_id",)),
        regular_price().alias("regular_price"),
        beds().alias("number_of_beds"),
        rating_value().alias("rating"),
        is_desert().alias("is_desert"),
        is_luxe().alias("is_luxe"),
        final_price().alias("final_price"),
        property_type().alias("property_type"),
    )


def one_hot(c: str, values, prefix: str, dtype: str = "int") -> list[Column]:
    """One 0/1 column per value, named ``{prefix}_{value}``; other values and NULL give 0s."""
    return [
        F.when(F.col(c) == F.lit(v), 1).otherwise(0).cast(dtype).alias(f"{prefix}_{v}") for v in values
    ]
