"""Column helpers: placeholder text, id lists, unit stripping, exact rounding, truncation."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from bizlens.functions import (
    is_missing,
    number_from_text,
    parse_id_list,
    round_ratio,
    timestamp_from_text,
    trunc_div,
)
from bizlens.operators import explode_drifting_dates


def test_placeholders_are_missing(spark):
    rows = [("",), ("null",), ("NULL",), ("  null ",), (None,), (" ",), ("4",), ("nul",)]
    got = spark.createDataFrame(rows, "v STRING").select(is_missing(F.col("v"))).collect()
    assert [r[0] for r in got] == [True, True, True, True, True, True, False, False]


def test_id_lists_in_every_export_style(spark):
    rows = [("4",), ("2, 6",), ("2,6",), ("2 , 6",), ("2,  6",), ("",), ("null",), (None,),
            ("10, 4, 10",), ("1, x, 3",), ("12",)]
    got = spark.createDataFrame(rows, "v STRING").select(parse_id_list(F.col("v"))).collect()
    assert [r[0] for r in got] == [
        [4], [2, 6], [2, 6], [2, 6], [2, 6], [], [], [], [10, 4, 10], [1, 3], [12],
    ]


def test_units_are_stripped(spark):
    rows = [("14.8km",), ("14.8 km",), ("14.8",), ("6",), ("null",), ("",), (None,), ("km",)]
    df = spark.createDataFrame(rows, "v STRING")
    got = df.select(number_from_text(F.col("v"), "double")).collect()
    assert [r[0] for r in got] == [14.8, 14.8, 14.8, 6.0, None, None, None, None]
    mins = spark.createDataFrame(
        [("20 minutes",), ("20mins",), ("20 minute",), ("20 min",), ("20",), ("0",)], "v STRING"
    ).select(number_from_text(F.col("v"), "int")).collect()
    assert [r[0] for r in mins] == [20, 20, 20, 20, 20, 0]


def test_pickup_text_to_timestamp(spark):
    rows = [("2020-01-01 18:15:34",), (" 2020-01-02 00:05:01 ",), ("null",), ("",),
            ("2020-02-30 10:00:00",), ("2020-01-01",)]
    got = spark.createDataFrame(rows, "v STRING").select(timestamp_from_text(F.col("v"))).collect()
    assert [r[0] for r in got] == [
        dt.datetime(2020, 1, 1, 18, 15, 34), dt.datetime(2020, 1, 2, 0, 5, 1), None, None, None,
        None,
    ]


def _half_up(n: int, d: int, places: int) -> float:
    q = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return float(q)


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rnd = random.Random(7)
    pairs = [(1005, 1000), (-1005, 1000), (5, 2), (-5, 2), (1, 3), (2, 3), (0, 7)]
    pairs += [(rnd.randint(-10**9, 10**9), rnd.randint(1, 10**6)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "n BIGINT, d BIGINT")
    got = df.select("n", "d", round_ratio(F.col("n"), F.col("d"), 2).alias("r")).collect()
    for r in got:
        assert r.r == _half_up(r.n, r.d, 2), (r.n, r.d, r.r)
    zero = spark.createDataFrame([(1, 0)], "n BIGINT, d BIGINT")
    assert zero.select(round_ratio(F.col("n"), F.col("d"), 2)).first()[0] is None


def test_truncating_division(spark):
    df = spark.createDataFrame([(-7, 2), (7, 2), (-6, 4), (5, 0)], "n BIGINT, d BIGINT")
    got = [r[0] for r in df.select(trunc_div(F.col("n"), F.col("d"))).collect()]
    assert got == [-3, 3, -1, None]


def _drift(start: dt.date, end: dt.date | None) -> list[dt.date]:
    """Plain loop: one calendar month from the previous date while it is before end - 1 month."""

    def add_month(d: dt.date, n: int = 1) -> dt.date:
        y, m = divmod(d.month - 1 + n, 12)
        y += d.year
        m += 1
        last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
        return dt.date(y, m, min(d.day, last))

    out = [start]
    if end is None:
        return out
    limit = add_month(end, -1)
    while out[-1] < limit:
        out.append(add_month(out[-1]))
    return out


def test_drifting_monthly_steps_match_a_plain_loop(spark):
    rnd = random.Random(11)
    pairs = [(dt.date(2020, 1, 31), dt.date(2020, 7, 5)), (dt.date(2020, 10, 31), dt.date(2020, 12, 31)),
             (dt.date(2020, 3, 1), None), (dt.date(2020, 5, 5), dt.date(2020, 4, 1)),
             (dt.date(2099, 12, 31), dt.date(2101, 5, 1)), (dt.date(2023, 8, 31), dt.date(2024, 8, 1))]
    for _ in range(3000):
        s = dt.date(2018, 1, 1) + dt.timedelta(days=rnd.randint(0, 365 * 8))
        if rnd.random() < 0.5:  # month ends are where the day drifts
            s = s.replace(day=1) + dt.timedelta(days=rnd.choice([-1, -2, -3]))
        pairs.append((s, s + dt.timedelta(days=rnd.randint(-40, 900))))
    df = spark.createDataFrame([(i, s, e) for i, (s, e) in enumerate(pairs)], "i INT, s DATE, e DATE")
    got = {}
    for r in explode_drifting_dates(df, "s", F.col("e"), "d").collect():
        got.setdefault(r.i, []).append(r.d)
    for i, (s, e) in enumerate(pairs):
        assert sorted(got[i]) == _drift(s, e), (s, e)
