"""Scalar expressions on small hand-made inputs, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from featureworks.functions import (
    business_hour_flag,
    customer_key,
    first_integer,
    keyword_classify,
    parse_listing_date,
    parse_money,
    weekend_flag,
    whole_days_between,
)


def values(spark, data, schema, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(data)], f"i int, v {schema}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_money(spark):
    got = values(spark, ["$1,234.50", "306", None, "free", "", "$0.00", "12d", "NaN", " 5"], "string", parse_money)
    assert got == [1234.5, 306.0, None, None, None, 0.0, None, None, None]


def test_parse_listing_date(spark):
    got = values(spark, ["2023-06-11", "Jun 11 - 16", "2023-02-30", "06/11/2023", None, " 2023-06-11", "2023-6-1"], "string", parse_listing_date)
    default = dt.datetime(1900, 1, 1)
    assert got == [dt.datetime(2023, 6, 11), default, default, dt.datetime(2023, 6, 11), default, default, default]


def test_first_integer(spark):
    got = values(spark, ["2 beds", "1 king, 2 singles", "1.5 beds", "Studio", None], "string", first_integer)
    assert got == [2.0, 1.0, 1.0, 0.0, 0.0]


def test_keyword_classify(spark):
    got = values(spark, ["Treehouse", "Cabin in X", "villa with cabin", None, "Loft"], "string", keyword_classify)
    assert got == ["house", "other", "cabin", "other", "other"]


def test_calendar_flags_and_missing_time(spark):
    times = [dt.datetime(2024, 1, 6, 9, 0, 0), dt.datetime(2024, 1, 5, 17, 59, 59), dt.datetime(2024, 1, 8, 18, 0), None]
    assert values(spark, times, "timestamp_ntz", weekend_flag) == [1, 0, 0, 0]
    assert values(spark, times, "timestamp_ntz", business_hour_flag) == [1, 1, 0, 0]


def test_whole_days_counts_elapsed_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 3, 1)), (dt.datetime(2024, 1, 2, 12), dt.datetime(2024, 1, 2, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(whole_days_between("a", "b")).collect()] == [1, -1]


@pytest.mark.parametrize("uid,key", [(7, "CUST_007"), (1234, "CUST_1234"), (-1, "CUST_-01")])
def test_customer_key(spark, uid, key):
    assert values(spark, [uid], "long", customer_key) == [key]


def test_bround_to_cents(spark):
    assert values(spark, [0.125], "double", lambda c: F.bround(c, 2)) == [0.12]
