"""Time-series building blocks: daily balances, monthly expansion and billing steps.

Per-key windows here never run over raw rows of a key. Ledger rows are first reduced to one row
per (key, day), so a customer with millions of transactions still contributes at most one row per
calendar day to the window's task. Interval expansion uses ``sequence`` arrays evaluated inside a
projection, which needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_balances(
    ledger: DataFrame,
    key: str = "customer_id",
    day: str = "txn_date",
    amount: str = "amount",
) -> DataFrame:
    """One row per (key, day) with the day's net, its row count and the end-of-day balance.

    The aggregation runs map-side first, so even a very hot key is reduced to its distinct days
    before anything is shuffled. The running sum then needs one ordered window per key over
    those days only.
    """
    daily = ledger.groupBy(key, day).agg(
        F.sum(amount).alias("day_net"),
        F.count(F.lit(1)).alias("txns"),
    )
    w = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("balance", F.sum("day_net").over(w))


def running_total(df: DataFrame, key: str, order: str, value: str, name: str) -> DataFrame:
    """Add the cumulative sum of ``value`` per ``key`` in ``order`` (one row per order value)."""
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(value).over(w))


def month_starts(first: Column, last: Column) -> Column:
    """Array of month starts from the month of ``first`` to the month of ``last``, inclusive.

    Empty when ``last`` falls before ``first``.
    """
    lo = F.trunc(first, "month")
    hi = F.trunc(last, "month")
    return F.when(
        hi >= lo, F.sequence(lo, hi, F.expr("interval 1 month"))
    ).otherwise(F.array().cast("array<date>"))


def _drifting_candidates(start: Column, end: Column) -> Column:
    n = F.greatest(
        (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start)), F.lit(1)
    )
    return F.when(end.isNull(), F.array(start)).otherwise(
        F.aggregate(
            F.sequence(F.lit(1), n),
            F.array(start),
            lambda acc, _: F.concat(acc, F.array(F.add_months(F.element_at(acc, -1), 1))),
        )
    )


def _keep_drifting_prefix(candidates: Column, end: Column) -> Column:
    limit = F.add_months(end, -1)
    before = F.size(F.filter(candidates, lambda d: d < limit))
    return F.when(end.isNull(), candidates).otherwise(F.slice(candidates, 1, before + 1))


def explode_drifting_dates(df: DataFrame, start: str, end: Column, name: str) -> DataFrame:
    """One row per monthly date stepped from the previous date, kept while the previous date
    is before ``end`` minus one month.

    Each step adds one calendar month to the previous date (clamped to month end), so a plan
    started on Jan 31 continues Feb 29, Mar 29, ... A NULL ``end`` keeps only the start.

    The candidates are built by folding over ``1..n``, where ``n`` is the calendar-month gap
    between ``start`` and ``end``: no later step can qualify, because step ``n`` already falls
    in ``end``'s month. The dates increase, so the kept dates are a prefix: the start plus one
    date per candidate before the limit. The candidate array is computed in its own projection,
    so the optimiser evaluates the fold once per row, and only kept dates become rows.
    """
    staged = df.withColumn("_end", end).withColumn(
        "_candidates", _drifting_candidates(F.col(start), F.col("_end"))
    )
    kept = _keep_drifting_prefix(F.col("_candidates"), F.col("_end"))
    return staged.withColumn(name, F.explode(kept)).drop("_candidates", "_end")


def anchored_dates(effective: Column, months_per_period: Column, first_index: Column,
                   last_index: Column) -> Column:
    """Dates ``add_months(effective, k x months_per_period)`` for k in first..last (inclusive).

    Each date is computed from the anchor itself, so the day of month never drifts
    (Jan 31, Feb 29, Mar 31, ...). Empty when ``last_index < first_index``.
    """
    return F.when(
        last_index >= first_index,
        F.transform(
            F.sequence(first_index, last_index),
            lambda k: F.add_months(effective, k * months_per_period),
        ),
    ).otherwise(F.array().cast("array<date>"))
