"""Sessions: a customer's purchases with no long pause between them.

Sessions are built from parts, and parts merge into sessions in any order, so that purchases that
arrive late may join two sessions into one. Purchases of one day are always in one session when the
pause is a day or longer; they are combined per day first, so a customer with very many purchases
sends few rows to the task that merges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.numeric import to_money_decimal
from featureworks.functions.time import MICROS_PER_DAY

PAUSE_HOURS = 168
_AMOUNT = "decimal(38,2)"


def session_parts(purchases: DataFrame) -> DataFrame:
    """Per customer and day: first and last purchase, their number and total amount.

    Purchases without a customer or a time belong to no session.
    """
    ts = F.col("transaction_date")
    return purchases.where(F.col("customer_id").isNotNull() & ts.isNotNull()).groupBy("customer_id", F.to_date(ts).alias("_day")).agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_end"),
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum(to_money_decimal("transaction_amount")), F.lit(0)).cast(_AMOUNT).alias("total"),
    ).drop("_day")


def merged_sessions(parts: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """Join parts of one customer that lie less than ``pause_hours`` apart.

    Each part is a session window that stays open for its own length plus the pause. Windows that
    merely touch would be merged, so the pause ends a microsecond early.
    """
    if pause_hours * 3_600_000_000 < MICROS_PER_DAY:
        raise ValueError("parts hold whole days, so the pause must be 24 hours or longer")
    open_for = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")) + F.lit(pause_hours * 3_600_000_000 - 1)
    window = F.session_window("session_start", F.concat(open_for.cast("string"), F.lit(" microseconds")))
    return parts.groupBy("customer_id", window.alias("_window")).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("purchases").alias("purchases"),
        F.sum("total").cast(_AMOUNT).alias("total"),
    ).drop("_window")


def with_total(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("total_amount", F.col("total").cast("double")).drop("total")
