"""Live alerts and waits do not depend on the order of arrival or on stops. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from bizlens.sources import SCHEMAS
from bizlens.streaming import live


def arrive(spark, rows, data, table):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{data}/{table}.parquet")


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_rise_with_late_rows(spark, seed):
    rnd = random.Random(seed)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = lambda n: dt.date(1969, 12, 20) + dt.timedelta(days=n)  # also dates before 1970
    kinds = ["withdrawal", " Withdrawal", "deposit", None]
    rows = [(rnd.choice([1, 1, 1, 2, 3]), day(rnd.randint(0, 40)), rnd.choice(kinds), rnd.randint(0, 90)) for _ in range(240)]
    rows += [(9, day(0), "withdrawal", 100), (9, day(6), "withdrawal", 100), (9, day(7), "withdrawal", 101), (9, day(3), "withdrawal", None)]
    args = dict(limit=200, days=7, max_files_per_trigger=1, compact_every=2)
    seen = []
    for start in range(0, len(rows), 61):
        arrive(spark, rows[start:start + 61], work, "customer_transactions")
        if start % 122:  # stops after every second file
            found = live.withdrawal_alert_stream(spark, work, f"{work}/alerts", f"{work}/ck", **args)
            seen.append({(r.customer_id, r.txn_date): (r.withdrawn, r.withdrawals) for r in found.collect()})
            taken = [r for r in rows[:start + 61] if r[2] and "ith" in r[2] and r[3] is not None]
            wanted = {}
            for c, date in {r[:2] for r in taken}:
                amounts = [r[3] for r in taken if r[0] == c and 0 <= (date - r[1]).days < 7]
                if sum(amounts) > 200:
                    wanted[c, date] = (sum(amounts), len(amounts))
            assert seen[-1] == wanted
    assert seen[0] and seen[0].keys() <= seen[-1].keys() and seen[0] != seen[-1]
    assert (9, day(6)) not in seen[-1] and seen[-1][9, day(7)] == (201, 2)


def test_waits_in_any_order_of_arrival(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime.fromisoformat
    order = lambda i, at: (i, 1, 1, None, None, t(at))
    run = lambda i, at, cancelled="": (i, 7, at, "5km", "9", cancelled)
    orders = [[order(1, "2020-01-01 10:00:00"), order(1, "2020-01-01 10:00:00"), order(2, "2020-01-01 11:00:00")],
              [order(3, "2020-01-01 12:00:00"), order(4, "2020-01-01 13:00:00")]]
    runs = [[run(1, "2020-01-01 10:10:20"), run(3, "2020-01-01 11:59:30"), run(3, "2020-01-01 11:59:30"), run(8, "2020-01-01 09:00:00")],
            [run(4, "null", "Customer cancelled")]]
    states = []
    for part in (0, 1):
        arrive(spark, orders[part], work, "pizza_orders")
        arrive(spark, runs[part], work, "runner_orders")
        for _ in range(2):  # a restart without new files changes nothing
            found = live.order_wait_stream(spark, work, f"{work}/waits", f"{work}/ck", max_files_per_trigger=1).collect()
        states.append({r.order_id: tuple(r)[2:] for r in found})
        assert len(found) == len(states[-1])
    early = {1: (7, t("2020-01-01 10:10:20"), None, 10.33), 2: (None, None, None, None)}
    assert states == [early, early | {3: (7, t("2020-01-01 11:59:30"), None, -0.5), 4: (7, None, "Customer cancelled", None)}]


def test_groups_are_counted_before_they_are_shuffled(spark):
    rows = spark.createDataFrame([(1, dt.date(2020, 1, 1), "withdrawal", 5)], SCHEMAS["customer_transactions"])
    plan = live.withdrawal_alerts(rows)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "Python" not in plan


def test_only_groups_above_the_limit_are_spread_over_their_dates(spark):
    day = dt.date(2020, 1, 1)
    rows = [(1, day, "withdrawal", 5), (None, day, "withdrawal", 2001), (2, None, "withdrawal", 9999), (3, day, "deposit", 9999),
            (4, day, "withdrawal", 2000), (5, day, " Withdrawal", 1001), (5, day, "withdrawal", 1001), (6, day, None, 9999)]
    found = live.withdrawal_alerts(spark.createDataFrame(rows, SCHEMAS["customer_transactions"]))
    assert {tuple(r) for r in found.collect()} == {(None, day, 2001, 1), (5, day, 2002, 2)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    spread = plan[plan.index("Generate"):plan.index("Aggregate")]
    assert "Filter" in spread and "> 2000" in spread
