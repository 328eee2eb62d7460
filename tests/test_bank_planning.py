"""Bank planning against plain loops. All customers and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bizlens.plans import bank_planning
from bizlens.sources import read_table
from tests.conftest import data_root

LEDGER = "customer_id BIGINT, txn_date DATE, txn_type STRING, txn_amount INT"
START = dt.date(2020, 1, 1)


def day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


def test_deposits_leave_in_the_order_they_came(spark):
    rnd = random.Random(1)
    kinds = ["deposit", " Deposit", "purchase", "withdrawal "]
    rows = [(c, day(rnd.randint(0, 25)), rnd.choice(kinds), rnd.randint(0, 6)) for c in range(60) for _ in range(rnd.randint(1, 25))]
    rows += [(1, day(3), None, 5), (1, day(3), "deposit", None), (1, day(3), "deposit", -4), (99, day(1), "deposit", 0)]
    wanted = Counter()
    for c in range(60):
        units = {True: [], False: []}
        for i, date, kind, amount in sorted(rows, key=lambda r: r[1]):
            if i == c and kind and (amount or 0) > 0:
                units["deposit" in kind.lower()] += [date] * amount
        put, taken = units[True], units[False]
        for k in range(max(len(put), len(taken))):
            wanted[c, put[k] if k < len(put) else None, taken[k] if k < len(taken) else None] += 1
    found = bank_planning.deposit_age(spark.createDataFrame(rows, LEDGER)).collect()
    assert len(found) == len(wanted)
    assert {(r.customer_id, r.deposit_date, r.out_date): r.amount for r in found} == wanted
    assert all(r.days == ((r.out_date - r.deposit_date).days if r.out_date and r.deposit_date else None) for r in found)


def test_a_larger_ledger_is_dealt_to_more_tasks(spark, monkeypatch):
    ledger = read_table(spark, str(data_root() / "sf0.001"), "customer_transactions")
    wanted = sorted(map(str, bank_planning.deposit_age(ledger.repartition(3)).collect()))
    tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(bank_planning, "tasks_for", lambda table: tasks)
    found = bank_planning.deposit_age(ledger)
    assert found.rdd.getNumPartitions() == tasks
    assert sorted(map(str, found.collect())) == wanted


def exact_activity(rows, periods):
    days = sorted({r[1] for r in rows})
    dates = [days[0] + dt.timedelta(days=i) for i in range((days[-1] - days[0]).days + 1)]
    return {(end, n): len({r[0] for r in rows if 0 <= (end - r[1]).days < n}) for end in dates for n in periods}


def test_any_period_is_answered_from_daily_summaries(spark):
    rnd = random.Random(2)
    rows = [(rnd.randint(1, 400), day(rnd.choice([0, 1, 2, 5, 9, 10, 30, 31])), None, None) for _ in range(1500)]
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/activity"
    periods = (1, 2, 3, 7, 30, 365)
    for part in (rows[:1000], rows[1000:], rows[:50]):  # late rows, then some again
        bank_planning.record_activity(spark.createDataFrame(part, LEDGER), path)
    found = bank_planning.active_customers(bank_planning.recorded_activity(spark, path), periods).collect()
    wanted = exact_activity(rows, periods)
    assert len(found) == len(wanted)
    for r in found:
        exact = wanted[r.period_end, r.days]
        assert abs(r.customers - exact) <= max(1, 0.05 * exact) and (exact or not r.customers)


def test_late_rows_only_touch_the_summaries_of_their_dates(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/activity"
    assert bank_planning.active_customers(bank_planning.recorded_activity(spark, path)).count() == 0
    bank_planning.record_activity(spark.createDataFrame([(c, day(c % 3), None, 1) for c in range(30)], LEDGER), path)
    before = {r.txn_date: bytes(r.customers) for r in bank_planning.recorded_activity(spark, path).collect()}
    bank_planning.record_activity(spark.createDataFrame([(77, day(1), None, 1)], LEDGER), path)
    after = {r.txn_date: bytes(r.customers) for r in bank_planning.recorded_activity(spark, path).collect()}
    assert [d for d in before if before[d] != after[d]] == [day(1)]


def test_sketches_stay_within_the_stated_error(spark):
    txns = read_table(spark, str(data_root() / "sf0.1"), "customer_transactions")
    found = {(r.period_end, r.days): r.customers for r in bank_planning.bank_active_any_period(spark, str(data_root() / "sf0.1")).collect()}
    last = max(end for end, _ in found)
    for n in bank_planning.PERIODS:
        exact = txns.where(F.datediff(F.lit(last), "txn_date") < n).select("customer_id").distinct().count()
        assert abs(found[last, n] - exact) <= 0.05 * exact


def plain_forecast(y, months):
    def smooth(y, a, b):
        level, trend, errors = y[1], y[1] - y[0], 0.0
        for value in y[2:]:
            ahead = level + trend
            errors += (value - max(ahead, 0)) ** 2
            new = a * value + (1 - a) * ahead
            level, trend = new, b * (new - level) + (1 - b) * trend
        return errors, level, trend

    def forecast(y):
        _, a, b = min((smooth(y, a / 10, b / 10)[0], a, b) for a in range(1, 10) for b in range(1, 10))
        _, level, trend = smooth(y, a / 10, b / 10)
        return [max(level + h * trend, 0) for h in range(1, months + 1)]

    missed = [abs(a - b) for a, b in zip(forecast(y[:-months]), y[-months:])]
    return forecast(y), sum(missed) / months


def test_forecasts_match_a_plain_loop(spark):
    month = lambda n: dt.date(2020 + n // 12, n % 12 + 1, 1)
    series = {1: [100, 130, 170, 160, 220, 260, 240, 300], 2: [900, 700, 400, 300, 90, 40, 10], 3: [5, 0, 0, 8, 0, 9, 0, 4, 30],
              4: [7, 7, 7, 7, 7], 5: [50] * 6, None: [1] * 9}
    rows = [(region, month(9 - len(y) + i), value) for region, y in series.items() for i, value in enumerate(y) if value]
    rows += [(1, month(8), 5), (1, month(8), 6)]  # several nodes add up
    series[1][-1] += 11
    found = bank_planning.storage_forecast(spark.createDataFrame(rows, "region_id INT, month DATE, storage BIGINT")).collect()
    wanted = {}
    for region in (1, 2, 3, 5):
        values, error = plain_forecast([float(v) for v in series[region]], 3)
        for label, value in zip(("2020-10", "2020-11", "2020-12"), values):
            wanted[region, label] = (pytest.approx(value, rel=1e-9, abs=1e-9), pytest.approx(error, rel=1e-9, abs=1e-9))
    assert {(r.region_id, r.year_month): (r.storage, r.error) for r in found} == wanted


@pytest.mark.parametrize("seed", range(4))
def test_moves_are_few_and_leave_no_node_overfull(spark, seed, monkeypatch):
    monkeypatch.setattr(bank_planning, "BLOCK", 10)
    rnd = random.Random(seed)
    sizes = [0, 1, 7, 7, 7, 50, 400][: 3 + seed]
    rows = [(c, r, rnd.choice([1, 1, 1, 2, 3]), rnd.choice(sizes)) for r in (1, 2, 3) for c in range(r * 1000, r * 1000 + rnd.choice([3, 60, 300]))]
    nodes = [(r, n) for r in (1, 2, 3, 4) for n in (1, 2, 3, 4, 4)]  # node 4 is empty
    found = bank_planning.node_rebalance(
        spark.createDataFrame(rows, "customer_id BIGINT, region_id INT, node_id INT, storage BIGINT"),
        spark.createDataFrame(nodes, "region_id INT, node_id INT"),
    ).collect()
    load, wanted = defaultdict(int), set()
    for _, r, n, s in rows:
        load[r, n] += s
    limit = {r: sum(s for _, q, _, s in rows if q == r) / 4 + max(s for _, q, _, s in rows if q == r) for r in (1, 2, 3)}
    for (r, n), total in load.items():
        for s, c in sorted((-s, c) for c, q, m, s in rows if (q, m) == (r, n)):
            if total <= limit[r]:
                break
            total += s
            wanted.add((c, r, n, -s))
    assert {(m.customer_id, m.region_id, m.from_node, m.storage) for m in found} == wanted and len(found) == len(wanted)
    for m in found:
        assert m.from_node != m.to_node
        load[m.region_id, m.from_node] -= m.storage
        load[m.region_id, m.to_node] += m.storage
    assert all(total <= limit[r] for (r, _), total in load.items())
