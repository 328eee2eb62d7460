"""Retention analyses against plain loops. All subscribers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from bizlens.plans import retention

SUBS = "customer_id BIGINT, plan_id INT, start_date DATE"
END = dt.date(2021, 4, 30)
D = dt.date.fromisoformat


def subscribers(seed: int, customers: int) -> list[tuple]:
    """Change logs with repeated rows, several events on a date, returns and events after the data end."""
    rnd = random.Random(seed)
    rows = []
    for c in range(customers):
        day = dt.date(2020, 6, 1) + dt.timedelta(days=rnd.randint(0, 200))
        for plan in [0] + rnd.choices([1, 1, 2, 3, 4, 4], k=rnd.randint(0, 5)):
            rows.append((c, plan, day))
            day += dt.timedelta(days=rnd.choice([0, 7, 7, 31, 60, 120]))
    return rows + rows[::7]


def plain_survival(rows):
    lives = []
    for c in {r[0] for r in rows}:
        own = sorted({(d, p) for i, p, d in rows if i == c and d <= END})
        paid = [(d, p) for d, p in own if p in (1, 2, 3)]
        if paid:
            start, plan = paid[0]
            exits = [d for d, p in own if p == 4 and d >= start]
            lives.append((plan, ((min(exits) if exits else END) - start).days, bool(exits)))
    out = []
    for plan in sorted({p for p, _, _ in lives}):
        share = 1.0
        for day in sorted({d for p, d, gone in lives if p == plan and gone}):
            risk = sum(p == plan and d >= day for p, d, _ in lives)
            churned = sum(p == plan and d == day and gone for p, d, gone in lives)
            share *= 1 - churned / risk
            out.append((plan, day, risk, churned, pytest.approx(share, rel=1e-9, abs=1e-12)))
    return out


def test_survival_counts_those_still_subscribed(spark):
    rows = [
        (1, 0, D("2021-01-01")), (1, 1, D("2021-01-08")), (1, 4, D("2021-01-18")),
        (2, 1, D("2021-04-25")),  # observed for 5 days only: not at risk on day 10
        (3, 2, D("2021-01-01")), (3, 1, D("2021-01-01")), (3, 4, D("2021-02-10")), (3, 1, D("2021-03-01")),
        (4, 4, D("2021-01-01")), (4, 1, D("2021-01-05")), (4, 4, D("2021-05-01")),  # churns after the data end
        (5, 0, D("2021-01-01")), (5, 4, D("2021-01-08")),  # never paid
        (6, 3, D("2021-01-01")), (6, 4, D("2021-01-01")),  # day 0
    ]
    found = retention.survival(spark.createDataFrame(rows + rows, SUBS)).orderBy("plan_id", "day").collect()
    assert [tuple(r) for r in found] == [(1, 10, 3, 1, pytest.approx(2 / 3)), (1, 40, 2, 1, pytest.approx(1 / 3)), (3, 0, 1, 1, 0.0)]
    assert retention.survival(spark.createDataFrame([], SUBS)).count() == 0


def test_survival_matches_a_plain_loop(spark):
    rows = subscribers(1, 300)
    found = retention.survival(spark.createDataFrame(rows, SUBS)).orderBy("plan_id", "day").collect()
    assert [tuple(r) for r in found] == plain_survival(rows)


@pytest.mark.parametrize("share", [0.01, 0.05, 0.5])
def test_patterns_match_all_subsequences(spark, share):
    rows = subscribers(2, 200)
    patterns, churned = Counter(), Counter()
    for c in range(200):
        journey = [p for _, p in sorted({(d, p) for i, p, d in rows if i == c})]
        for pattern in {t for n in range(1, len(journey) + 1) for t in combinations(journey, n)}:
            patterns[pattern] += 1
            churned[pattern] += journey[-1] == 4
    wanted = {(">".join(map(str, p)), len(p), n, n / 200, churned[p]) for p, n in patterns.items() if n >= share * 200}
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    found = retention.journey_patterns(spark.createDataFrame(rows, SUBS), path, share).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_patterns_of_no_customers(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert retention.journey_patterns(spark.createDataFrame([], SUBS), path).count() == 0


def plain_steps(rows):
    ends = [d for i in range(400) if (d := dt.date(2020, 6, 1) + dt.timedelta(days=i)) <= END and (d + dt.timedelta(days=1)).day == 1]
    steps = Counter()
    for c in {r[0] for r in rows}:
        plans = [max(((d, p) for i, p, d in rows if i == c and d <= end), default=(None, None))[1] for end in ends]
        steps.update((a, b) for a, b in zip(plans, plans[1:]) if a is not None)
    return steps


def test_steps_between_month_ends(spark):
    rows = subscribers(3, 250)
    found = retention.monthly_steps(spark.createDataFrame(rows, SUBS)).collect()
    assert {(a, b): n for a, b, n in found} == plain_steps(rows)


def test_expected_value_is_the_fixed_point(spark):
    rows = subscribers(4, 400)
    steps = plain_steps(rows)
    fees = {0: 0.0, 1: 9.9, 2: 19.9, 3: 199 / 12, 4: 0.0}
    totals = Counter()
    for (a, _), n in steps.items():
        totals[a] += n
    value = dict.fromkeys(range(5), 0.0)
    for _ in range(5000):
        value = {i: i != 4 and sum(n / totals[i] * (fees[b] + value[b]) for (a, b), n in steps.items() if a == i) for i in value}
    found = retention.expected_value(spark.createDataFrame(rows, SUBS)).collect()
    assert [tuple(r) for r in found] == [(i, totals[i], pytest.approx(value[i], rel=1e-9)) for i in range(4)]


def test_plans_that_nobody_leaves_have_no_value():
    fees = {1: Fraction(10)}
    steps = {0: {1: 1, 3: 1}, 1: {1: 1, 4: 1}, 2: {2: 5, 1: 5}, 3: {3: 4}, 4: {1: 9}}
    assert retention.absorbed_value(steps, fees) == {0: None, 1: 10, 2: 20, 3: None}
    assert retention.absorbed_value({1: {2: 1, 4: 1}}, fees) == {1: None}  # plan 2 was never observed again
    assert retention.absorbed_value({}, fees) == {}
