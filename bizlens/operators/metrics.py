"""Shares, period-over-period growth and percentiles.

Global windows in this module only ever run over already aggregated, bounded results (one row per
month or per category), never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.numeric import round_ratio, share_pct

_TOTAL_FLAG = "_is_total"


def distinct_share(
    df: DataFrame,
    group: str,
    id_col: str,
    count_name: str,
    pct_name: str = "pct",
) -> DataFrame:
    """Distinct ``id_col`` values per ``group`` value and their share of all distinct ids.

    One aggregation computes both the per-group counts and the grand total (grouping sets
    ``(group)`` and ``()``), so the input is shuffled once and no join is needed. Rows whose
    ``group`` is NULL count toward the total but get no row of their own.
    """
    agg = df.rollup(group).agg(
        F.count_distinct(id_col).alias(count_name),
        F.grouping(group).alias(_TOTAL_FLAG),
    )
    # The rolled-up result has one row per group plus one total row.
    total = F.max(F.when(F.col(_TOTAL_FLAG) == 1, F.col(count_name))).over(Window.partitionBy())
    return (
        agg.withColumn("_all", total)
        .filter((F.col(_TOTAL_FLAG) == 0) & F.col(group).isNotNull())
        .select(group, count_name, share_pct(F.col(count_name), F.col("_all")).alias(pct_name))
    )


def period_growth(
    counts: DataFrame,
    period: str,
    count_col: str = "current_count",
    places: int = 2,
) -> DataFrame:
    """Add the previous period's count and the rounded percentage change.

    ``counts`` holds one row per period (a bounded table), so the ordered window runs on a
    handful of rows. The change is ``100 x (current - previous) / previous`` rounded half away
    from zero; both are NULL on the first period.
    """
    w = Window.orderBy(period)
    prev = F.lag(count_col).over(w)
    return counts.select(
        period,
        F.col(count_col).cast("bigint").alias("current_count"),
        prev.cast("bigint").alias("previous_count"),
        round_ratio(F.lit(100) * (F.col(count_col) - prev), prev, places).alias("growth_pct"),
    )


def exact_percentiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Continuous (interpolated) percentiles of ``value`` per ``by`` group.

    Spark's exact ``percentile`` keeps one counter per distinct value and merges partial
    counters after a map-side pass, so memory grows with the number of distinct values of a
    group, not with its rows. Use :func:`approx_percentiles` for values with unbounded
    cardinality.
    """
    pct = F.percentile(F.col(value), list(probabilities))
    agg = df.groupBy(*by).agg(pct.alias("_p")) if by else df.agg(pct.alias("_p"))
    return agg.select(
        *by, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)]
    )


def approx_percentiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
    cast: str | None = None,
) -> DataFrame:
    """Percentiles from a mergeable quantile sketch with rank error at most ``1/accuracy``.

    Each returned value is one of the input values. Memory per group is bounded by the sketch
    size, whatever the number of rows or distinct values.
    """
    pct = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    agg = df.groupBy(*by).agg(pct.alias("_p")) if by else df.agg(pct.alias("_p"))
    cols: list[Column] = []
    for i, n in enumerate(names):
        c = F.col("_p")[i]
        cols.append((c.cast(cast) if cast else c).alias(n))
    return agg.select(*by, *cols)
