"""Per-customer spend features from a transaction history.

The feature set follows one transaction table through these steps:

1. keep rows with a customer key and turn NaN amounts into NULL;
2. number each customer's rows by time (NULL times last, then by transaction id);
3. add rolling mean, sample std and max over the last 7 and 30 *rows*, and whole days
   since the previous row;
4. aggregate everything per customer in one ``groupBy``: amount statistics, most frequent
   and distinct categories, lifetime, dated-row count, weekend and business-hour shares,
   per-category count/mean/sum, latest non-null rolling values and the mean gap.

Steps 2 and 3 use :mod:`featureworks.operators.ordering`, so a customer with a large share
of all rows is spread over many tasks. Step 4 only uses aggregates that Spark combines
map-side, so the shuffle before it carries one partial row per customer and task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.numeric import exact_mean, exact_sum, nan_to_null, to_money_decimal
from featureworks.functions.time import business_hour_flag, weekend_flag, whole_days_between
from featureworks.operators.ordering import (
    DEFAULT_BLOCK_ROWS,
    hour_bucket,
    sequence_within,
    with_row_frames,
)

# Spend categories that get their own count, mean and sum columns.
SPEND_CATEGORIES = ("clothing", "electronics", "entertainment", "grocery")
# Rolling frame sizes, in rows (the names say "d" but the frames count transactions).
ROLLING_ROWS = (7, 30)
ROLLING_STATS = ("mean", "std", "max")


@dataclass(frozen=True)
class TransactionColumns:
    """Names of the transaction columns the features read."""

    customer: str = "customer_id"
    ts: str = "transaction_date"
    amount: str = "transaction_amount"
    category: str = "category"
    tiebreak: str = "transaction_id"


DEFAULT_COLUMNS = TransactionColumns()


def rolling_names(sizes: Sequence[int] = ROLLING_ROWS) -> list[str]:
    return [f"rolling_{n}d_{stat}_amount" for n in sizes for stat in ROLLING_STATS]


def pivot_names(categories: Sequence[str] = SPEND_CATEGORIES) -> list[str]:
    return [f"{_safe(c)}_{agg}_amount" for agg in ("count", "mean", "sum") for c in sorted(categories)]


def _safe(name: str) -> str:
    out = "".join(ch if ch.isalnum() else "_" for ch in name.lower())
    return out or "_"


def keyed_transactions(df: DataFrame, cols: TransactionColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Rows with a customer key, with NaN amounts as NULL. Keys are compared exactly."""
    return df.where(F.col(cols.customer).isNotNull()).withColumn(
        cols.amount, nan_to_null(cols.amount)
    )


def with_sequence(
    df: DataFrame, cols: TransactionColumns = DEFAULT_COLUMNS, seq_col: str = "seq"
) -> DataFrame:
    """Number each customer's rows 1..n by time ascending, NULL times last, then id."""
    order = [F.col(cols.ts).asc_nulls_last(), F.col(cols.tiebreak).asc_nulls_last()]
    return sequence_within(
        df, [cols.customer], order, hour_bucket(cols.ts, cols.tiebreak), seq_col=seq_col
    )


def with_rolling_stats(
    df: DataFrame,
    cols: TransactionColumns = DEFAULT_COLUMNS,
    sizes: Sequence[int] = ROLLING_ROWS,
    seq_col: str = "seq",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    gaps: bool = True,
) -> DataFrame:
    """Add rolling mean/std/max over the last n rows and ``days_since_previous``.

    Frames are rows, not days: the current row and up to n - 1 rows before it, over the
    non-null amounts. The std is the sample std (NULL below two amounts).

    Means and stds come from running sums of the amount, its square and its count in
    exact decimal arithmetic, differenced with ``lag(., n)``: O(1) work per row instead
    of re-aggregating every frame, and the same result as summing the frame itself.
    """
    amount = F.col(cols.amount)
    dec = to_money_decimal(amount)

    def running(frame):
        run = frame(None)
        out: dict[str, Column] = {
            "_s1": F.coalesce(F.sum(dec).over(run), F.lit(0).cast("decimal(28,2)")),
            "_s2": F.coalesce(F.sum(dec * dec).over(run), F.lit(0).cast("decimal(38,4)")),
            "_c": F.count(amount).over(run),
        }
        for n in sizes:
            out[f"rolling_{n}d_max_amount"] = F.max(amount).over(frame(n))
        if gaps:
            out["days_since_previous"] = whole_days_between(
                F.lag(cols.ts).over(frame(0)), F.col(cols.ts)
            )
        return out

    def differenced(frame):
        plain = frame(0)
        out: dict[str, Column] = {}
        for n in sizes:
            s1 = F.col("_s1") - F.coalesce(F.lag("_s1", n).over(plain), F.lit(0))
            s2 = F.col("_s2") - F.coalesce(F.lag("_s2", n).over(plain), F.lit(0))
            c = F.col("_c") - F.coalesce(F.lag("_c", n).over(plain), F.lit(0))
            out[f"_s1_{n}"], out[f"_s2_{n}"], out[f"_c_{n}"] = s1, s2, c
        return out

    def finished(frame):
        out: dict[str, Column] = {}
        for n in sizes:
            s1, s2, c = F.col(f"_s1_{n}"), F.col(f"_s2_{n}"), F.col(f"_c_{n}")
            out[f"rolling_{n}d_mean_amount"] = F.when(c > 0, s1.cast("double") / c)
            spread = (c * s2 - s1 * s1).cast("double")
            out[f"rolling_{n}d_std_amount"] = F.when(
                c >= 2, F.sqrt(F.greatest(spread, F.lit(0.0)) / (c * (c - 1)))
            )
        return out

    phases = [running, differenced, finished] if sizes else [running]
    out = with_row_frames(
        df, [cols.customer], seq_col, max(sizes) if sizes else 2, phases, block_rows=block_rows
    )
    helpers = ["_s1", "_s2", "_c"] + [f"_{p}_{n}" for n in sizes for p in ("s1", "s2", "c")]
    ordered = [c for c in out.columns if c not in helpers and not c.startswith("rolling_")]
    return out.select(*ordered, *rolling_names(sizes))


# --- per-customer aggregates -------------------------------------------------------


def amount_aggregates(cols: TransactionColumns = DEFAULT_COLUMNS) -> list[Column]:
    a = F.col(cols.amount)
    return [
        exact_mean(a).alias("avg_transaction_amount"),
        F.stddev_samp(a).alias("std_transaction_amount"),
        F.min(a).alias("min_transaction_amount"),
        F.max(a).alias("max_transaction_amount"),
        F.count(a).alias("transaction_count"),
        F.coalesce(exact_sum(a), F.lit(0.0)).alias("total_amount"),
    ]


def category_aggregates(cols: TransactionColumns = DEFAULT_COLUMNS) -> list[Column]:
    c = F.col(cols.category)
    return [
        # Ties go to the lowest value in code-point (UTF-8 byte) order.
        F.mode(c, deterministic=True).alias("most_frequent_category"),
        F.count_distinct(c).alias("category_diversity"),
    ]


def lifetime_aggregates(cols: TransactionColumns = DEFAULT_COLUMNS) -> list[Column]:
    ts = F.col(cols.ts)
    return [
        whole_days_between(F.min(ts), F.max(ts)).alias("customer_lifetime_days"),
        F.count(ts).alias("total_transactions"),
    ]


def flag_ratio_aggregates(cols: TransactionColumns = DEFAULT_COLUMNS) -> list[Column]:
    n = F.count(F.lit(1))
    return [
        (F.sum(weekend_flag(cols.ts)) / n).alias("weekend_transaction_ratio"),
        (F.sum(business_hour_flag(cols.ts)) / n).alias("business_hour_ratio"),
    ]


def pivot_aggregates(
    categories: Sequence[str] = SPEND_CATEGORIES, cols: TransactionColumns = DEFAULT_COLUMNS
) -> list[Column]:
    """Count, mean and sum of amounts per listed category, as conditional aggregates.

    Written inside the customer ``groupBy`` rather than as ``pivot`` so the whole feature
    set needs one aggregation; empty cells are 0. Other and NULL categories count nowhere.
    """
    names = [_safe(c) for c in categories]
    if len(set(names)) != len(names):
        raise ValueError(f"categories collide after name cleaning: {categories}")
    ordered = sorted(categories)
    amount_in = {c: F.when(F.col(cols.category) == F.lit(c), F.col(cols.amount)) for c in ordered}
    out = [F.count(amount_in[c]).cast("double").alias(f"{_safe(c)}_count_amount") for c in ordered]
    out += [
        F.coalesce(exact_mean(amount_in[c]), F.lit(0.0)).alias(f"{_safe(c)}_mean_amount")
        for c in ordered
    ]
    out += [
        F.coalesce(exact_sum(amount_in[c]), F.lit(0.0)).alias(f"{_safe(c)}_sum_amount")
        for c in ordered
    ]
    return out


def latest_non_null_aggregates(columns: Sequence[str], seq_col: str = "seq") -> list[Column]:
    """Each column's value on the last row (by ``seq``) where it is not NULL."""
    return [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(seq_col))).alias(c) for c in columns
    ]


def gap_aggregates() -> list[Column]:
    g = F.col("days_since_previous")
    return [F.when(F.count(g) > 0, F.sum(g) / F.count(g)).alias("avg_days_between_transactions")]


def feature_columns(
    categories: Sequence[str] = SPEND_CATEGORIES, sizes: Sequence[int] = ROLLING_ROWS
) -> list[str]:
    """Output columns of :func:`customer_feature_table`, in order."""
    return (
        [
            "customer_id",
            "avg_transaction_amount",
            "std_transaction_amount",
            "min_transaction_amount",
            "max_transaction_amount",
            "transaction_count",
            "total_amount",
            "most_frequent_category",
            "category_diversity",
            "customer_lifetime_days",
            "total_transactions",
            "weekend_transaction_ratio",
            "business_hour_ratio",
        ]
        + pivot_names(categories)
        + rolling_names(sizes)
        + ["avg_days_between_transactions"]
    )


TEXT_FEATURES = ("customer_id", "most_frequent_category")


def customer_feature_table(
    transactions: DataFrame,
    cols: TransactionColumns = DEFAULT_COLUMNS,
    categories: Sequence[str] = SPEND_CATEGORIES,
    sizes: Sequence[int] = ROLLING_ROWS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """One row per customer with every feature, numbers as double and NULL numbers as 0.

    ``most_frequent_category`` stays NULL for a customer without categories. The result
    is not scaled; see :func:`featureworks.operators.scaling.zscore_columns`.
    """
    rows = keyed_transactions(transactions, cols)
    rows = with_sequence(rows, cols)
    rows = with_rolling_stats(rows, cols, sizes, block_rows=block_rows)
    aggregated = rows.groupBy(F.col(cols.customer).alias("customer_id")).agg(
        *amount_aggregates(cols),
        *category_aggregates(cols),
        *lifetime_aggregates(cols),
        *flag_ratio_aggregates(cols),
        *pivot_aggregates(categories, cols),
        *latest_non_null_aggregates(rolling_names(sizes)),
        *gap_aggregates(),
    )
    out = []
    for name in feature_columns(categories, sizes):
        if name in TEXT_FEATURES:
            out.append(F.col(name))
        else:
            out.append(F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name))
    return aggregated.select(*out)
