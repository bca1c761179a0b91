"""Customer features from running partial results instead of the whole history.

The state of a customer is three kinds of rows in one table:

* ``category``: one row per category with purchases (and one for purchases without a category),
  holding counts, exact sums and extremes; together they also give the customer's own;
* ``day``: the first and last time of each calendar day with purchases;
* ``row``: the customer's last purchases, for the rolling statistics.

Every kind holds no more than its features need, since these rows are nearly as many as the purchases.
Every part of new purchases is computed from those alone, and :func:`folded` merges parts by
adding, taking extremes and keeping the last rows. Late purchases therefore need no history: they
add to their day. Two purchases of one day are less than 24 hours apart, so whole-day gaps only
depend on each day's first and last purchase.

The rolling statistics of a customer are those of the last purchase that has them. If none of the
kept purchases decides that (nearly all of their amounts are missing), the customer's history
is read; :func:`features_from_state` does so for these customers only.

Several states can lie in one table. ``by`` then names the columns that tell them apart.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.functions.numeric import to_money_decimal
from featureworks.functions.time import business_hour_flag, weekend_flag, whole_days_between
from featureworks.operators import customers as C
from featureworks.session import reliable_checkpoint

KEPT_ROWS = max(C.ROLLING_ROWS) + 1  # one more than a frame tells that the history is longer

_KEYS = {"customer_id": "string", "kind": "string", "day": "date", "category": "string"}
_SUMS = {
    "rows": "long", "dated": "long", "amounts": "long", "weekend": "long", "business": "long",
    "total": "decimal(38,2)", "squares": "decimal(38,4)",
}
_EXTREMES = {"least": "double", "most": "double"}
_SPAN = {"first": "timestamp_ntz", "last": "timestamp_ntz"}
_ROW = {"ts": "timestamp_ntz", "id": "long", "amount": "double"}
STATE_COLUMNS = _KEYS | _SUMS | _EXTREMES | _SPAN | _ROW


def _laid_out(by: Sequence[str], **kinds: DataFrame) -> DataFrame:
    """The rows of all ``kinds`` with all state columns, missing ones null."""
    def wide(kind: str, df: DataFrame) -> DataFrame:
        have = set(df.columns)
        return df.select(*by, *[(F.lit(kind) if n == "kind" else F.col(n) if n in have else F.lit(None)).cast(t).alias(n)
                                for n, t in STATE_COLUMNS.items()])

    return reduce(DataFrame.union, [wide(kind, df) for kind, df in kinds.items()])


def _of_kind(state: DataFrame, kind: str, by: Sequence[str]) -> DataFrame:
    """The rows of one kind with their own columns only."""
    own = {"category": ["category", *_SUMS, *_EXTREMES], "day": ["day", *_SPAN], "row": [*_ROW]}[kind]
    return state.where(F.col("kind") == kind).select(*by, "customer_id", *own)


def state_parts(transactions: DataFrame, cols: C.TransactionColumns = C.DEFAULT_COLUMNS, by: Sequence[str] = ()) -> DataFrame:
    """The state of ``transactions`` taken alone. Rows without a customer key are left out."""
    rows = C.keyed_transactions(transactions, cols)
    ts, amount = F.col(cols.ts), F.col(cols.amount)
    exact = to_money_decimal(amount)
    keys = [*by, F.col(cols.customer).alias("customer_id")]
    categories = rows.groupBy(*keys, F.col(cols.category).alias("category")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(ts).alias("dated"),
        F.count(amount).alias("amounts"),
        F.sum(weekend_flag(ts)).alias("weekend"),
        F.sum(business_hour_flag(ts)).alias("business"),
        F.sum(exact).alias("total"),
        F.sum(exact * exact).alias("squares"),
        F.min(amount).alias("least"), F.max(amount).alias("most"),
    )
    days = rows.where(ts.isNotNull()).groupBy(*keys, F.to_date(ts).alias("day")).agg(F.min(ts).alias("first"), F.max(ts).alias("last"))
    single = rows.select(*keys, ts.alias("ts"), F.col(cols.tiebreak).alias("id"), amount.alias("amount"))
    return _laid_out(by, category=categories, day=days, row=_last_rows(single, by))


def _last_rows(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Each customer's last ``KEPT_ROWS`` rows; undated rows are the latest, as in the rolling frames.

    Spark applies such a rank limit before the shuffle too, so no task gets all rows of a customer.
    """
    newest = Window.partitionBy(*by, "customer_id").orderBy(F.col("ts").desc_nulls_first(), F.col("id").desc_nulls_first())
    return rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= KEPT_ROWS).drop("_rank")


def folded(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Any number of states merged into one."""
    categories = _of_kind(parts, "category", by).groupBy(*by, "customer_id", "category").agg(
        *[F.sum(c).alias(c) for c in _SUMS], F.min("least").alias("least"), F.max("most").alias("most"))
    days = _of_kind(parts, "day", by).groupBy(*by, "customer_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return _laid_out(by, category=categories, day=days, row=_last_rows(_of_kind(parts, "row", by), by))


def _day_features(days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Lifetime and the sum of whole-day gaps; a window holds a customer's days, not purchases."""
    before = F.lag("last").over(Window.partitionBy(*by, "customer_id").orderBy("day"))
    return days.withColumn("_gap", whole_days_between(before, F.col("first"))).groupBy(*by, "customer_id").agg(
        whole_days_between(F.min("first"), F.max("last")).alias("customer_lifetime_days"), F.sum("_gap").alias("_gaps"))


def _category_features(cells: DataFrame, categories: Sequence[str], by: Sequence[str]) -> DataFrame:
    """What counts and sums give, for the customer and for each of ``categories``."""
    named = dict(zip(C.pivot_names(categories), [(s, c) for s in ("count", "mean", "sum") for c in sorted(categories)]))

    def cell(stat: str, category: str) -> Column:
        of = lambda c: F.max(F.when(F.col("category") == F.lit(category), F.col(c)))
        total = of("total").cast("double")
        return {"count": of("amounts"), "sum": total, "mean": total / F.nullif(of("amounts"), F.lit(0))}[stat]

    s = lambda c: F.sum(c)
    n, total = s("amounts"), s("total")
    spread = F.greatest((n * s("squares") - total * total).cast("double"), F.lit(0.0))  # exact until the division
    return cells.groupBy(*by, "customer_id").agg(
        F.when(n > 0, total.cast("double") / n).alias("avg_transaction_amount"),
        F.when(n > 1, F.sqrt(spread / (n * (n - 1)))).alias("std_transaction_amount"),
        F.min("least").alias("min_transaction_amount"),
        F.max("most").alias("max_transaction_amount"),
        n.alias("transaction_count"),
        total.cast("double").alias("total_amount"),
        s("dated").alias("total_transactions"),
        (s("weekend") / s("rows")).alias("weekend_transaction_ratio"),
        (s("business") / s("rows")).alias("business_hour_ratio"),
        F.min_by("category", F.when(F.col("category").isNotNull(), F.struct(-F.col("rows"), F.col("category")))).alias("most_frequent_category"),
        F.count("category").alias("category_diversity"),
        *[cell(*what).alias(name) for name, what in named.items()],
    )


def _rolling_features(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Each customer's newest rolling statistics from the kept rows (few, so windows stay small).

    A frame that begins before the kept rows of a longer history gives nothing. ``_open`` tells
    customers with a longer history, whose missing statistics their kept rows can't decide.
    """
    of_customer = Window.partitionBy(*by, "customer_id")
    in_order = of_customer.orderBy(F.col("ts").asc_nulls_last(), F.col("id").asc_nulls_last())
    exact = to_money_decimal("amount")
    frames, out = {"seq": F.row_number().over(in_order), "longer": F.count(F.lit(1)).over(of_customer) >= KEPT_ROWS}, {}
    for n in C.ROLLING_ROWS:
        frame = in_order.rowsBetween(1 - n, 0)
        frames |= {f"_n{n}": F.count("amount").over(frame), f"_s{n}": F.sum(exact).over(frame),
                   f"_q{n}": F.sum(exact * exact).over(frame), f"_m{n}": F.max("amount").over(frame)}
        count, total = F.col(f"_n{n}"), F.col(f"_s{n}")
        spread = F.greatest((count * F.col(f"_q{n}") - total * total).cast("double"), F.lit(0.0)) / (count * (count - 1))
        whole = (F.col("seq") >= n) | ~F.col("longer")
        out |= {f"rolling_{n}d_mean_amount": F.when(whole & (count > 0), total.cast("double") / count),
                f"rolling_{n}d_std_amount": F.when(whole & (count > 1), F.sqrt(spread)),
                f"rolling_{n}d_max_amount": F.when(whole, F.col(f"_m{n}"))}
    return rows.withColumns(frames).select(*by, "customer_id", "seq", "longer", *[c.alias(k) for k, c in out.items()]).groupBy(*by, "customer_id").agg(
        *C.latest_non_null_aggregates(C.rolling_names()), F.first("longer").alias("_open"))


def features_from_state(
    state: DataFrame, history: DataFrame, categories: Sequence[str] = C.SPEND_CATEGORIES,
    cols: C.TransactionColumns = C.DEFAULT_COLUMNS, by: Sequence[str] = (),
) -> DataFrame:
    """The rows of :func:`featureworks.operators.customers.customer_feature_table` for all customers of ``state``.

    ``state`` is a folded state; each kind of its rows is read once. ``history``, the transactions behind
    it, is read only for customers whose last rows leave a rolling statistic open (see the module docstring).
    With ``by``, both have these columns, and they come first in the result.
    """
    keys = [*by, "customer_id"]
    rolled = reliable_checkpoint(_rolling_features(_of_kind(state, "row", by), by), "rolling")
    table = _category_features(_of_kind(state, "category", by), categories, by).join(rolled.drop("_open"), keys).join(
        _day_features(_of_kind(state, "day", by), by), keys, "left").withColumn(
        "avg_days_between_transactions", F.when(F.col("total_transactions") > 1, F.col("_gaps") / (F.col("total_transactions") - 1)))

    names = C.rolling_names()
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in names])
    unsure = rolled.where(missing & F.col("_open")).select(*keys)
    if not unsure.isEmpty():
        key = F.struct(*by, F.col(cols.customer).alias("customer_id"))
        rows = C.keyed_transactions(history, cols).withColumn(cols.customer, key).join(
            unsure.select(F.struct(*keys).alias(cols.customer)), cols.customer, "left_semi")
        again = C.with_rolling_stats(C.with_sequence(rows, cols), cols, gaps=False).groupBy(F.col(cols.customer).alias("_of")).agg(
            *C.latest_non_null_aggregates(names))
        found = again.select(*[F.col("_of")[k].alias(k) for k in keys], *[F.col(c).alias(f"_{c}") for c in names])
        table = table.join(found, keys, "left").withColumns({c: F.coalesce(f"_{c}", c) for c in names})
    return table.select(*by, *[F.col(c) if c in C.TEXT_FEATURES else F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                               for c in C.feature_columns(categories)])
