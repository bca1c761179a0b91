"""Row-level validation rules for loaded transactions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.time import MICROS_PER_DAY
from featureworks.operators.customers import SPEND_CATEGORIES

# A well-formed customer key: CUST_ followed by three or more ASCII digits.
CUSTOMER_KEY_PATTERN = r"^CUST_[0-9]{3,}\z"
# Rows loaded more than this many days after the purchase count as late.
LATE_AFTER_DAYS = 2


def transaction_rules(
    categories=SPEND_CATEGORIES, late_after_days: int = LATE_AFTER_DAYS
) -> dict[str, Column]:
    """Rule name to a condition that is true when a row fails it.

    Comparisons with NULL (and NaN for the sign test) do not fail a rule.
    """
    cust, ts, amount = F.col("customer_id"), F.col("transaction_date"), F.col("transaction_amount")
    cat, loaded = F.col("category"), F.col("created_at")
    lag = F.timestamp_diff("MICROSECOND", ts, loaded)
    return {
        "null_customer": cust.isNull(),
        "bad_customer": cust.isNotNull() & ~cust.rlike(CUSTOMER_KEY_PATTERN),
        "null_date": ts.isNull(),
        "missing_amount": amount.isNull() | F.isnan(amount),
        "negative_amount": amount < 0,
        "unknown_category": cat.isNull() | ~cat.isin(*categories),
        "late": lag > F.lit(late_after_days * MICROS_PER_DAY),
        "future": loaded < ts,
    }


def with_failed_rules(df: DataFrame, rules: dict[str, Column], name: str = "failed_rules") -> DataFrame:
    """Add an array of the names of the rules each row fails (empty when it passes)."""
    for r in rules:
        if not re.fullmatch(r"[a-z_]+", r):
            raise ValueError(f"rule names are lower-case words: {r!r}")
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(r)) for r, cond in rules.items()]
    return df.withColumn(name, F.filter(F.array(*flags), lambda x: x.isNotNull()))


def failure_counts(checked: DataFrame, rules: Iterable[str], name: str = "failed_rules") -> DataFrame:
    """One row per rule with the number of rows failing it, 0 where none does."""
    rules = list(rules)
    counts = checked.agg(*[F.count_if(F.array_contains(name, r)).alias(r) for r in rules])
    return counts.unpivot([], rules, "rule", "failures")
