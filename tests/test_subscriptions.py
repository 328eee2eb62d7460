"""Subscription analyses on hand-built change logs, checked against worked cases and loops."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from bizlens.plans import subscriptions as subs

SCHEMA = "customer_id BIGINT, plan_id INT, start_date DATE"
D = dt.date


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _payments(df):
    return [
        (r.customer_id, r.plan_id, r.payment_date, r.amount, r.payment_order)
        for r in df.orderBy("customer_id", "payment_date", "plan_id").collect()
    ]


def test_billing_day_drifts_as_computed_and_stays_anchored_as_stated(spark):
    # A monthly plan started on the 31st, replaced in July.
    rows = [(7, 0, D(2020, 1, 24)), (7, 1, D(2020, 1, 31)), (7, 3, D(2020, 7, 5))]
    computed = [(r[1], r[2]) for r in _payments(subs.payments(_df(spark, rows)))]
    assert computed[:6] == [
        (1, D(2020, 1, 31)), (1, D(2020, 2, 29)), (1, D(2020, 3, 29)), (1, D(2020, 4, 29)),
        (1, D(2020, 5, 29)), (1, D(2020, 6, 29)),
    ]
    anchored = [(r[1], r[2]) for r in _payments(subs.payments_anchored(_df(spark, rows)))]
    assert anchored[:6] == [
        (1, D(2020, 1, 31)), (1, D(2020, 2, 29)), (1, D(2020, 3, 31)), (1, D(2020, 4, 30)),
        (1, D(2020, 5, 31)), (1, D(2020, 6, 30)),
    ]


def test_annual_after_basic_is_credited_and_then_billed_monthly_as_computed(spark):
    # Basic twice, annual in March, churn later in the year.
    rows = [(21, 0, D(2020, 1, 8)), (21, 1, D(2020, 1, 15)), (21, 3, D(2020, 3, 9)),
            (21, 4, D(2020, 12, 20))]
    computed = _payments(subs.payments(_df(spark, rows)))
    amounts = [a for _, _, _, a, _ in computed]
    assert amounts[:3] == [Decimal("9.90"), Decimal("9.90"), Decimal("189.10")]
    assert amounts[3:] == [Decimal("199.00")] * 9
    assert [o for *_, o in computed] == list(range(1, 13))
    anchored = _payments(subs.payments_anchored(_df(spark, rows)))
    assert [a for _, _, _, a, _ in anchored] == [Decimal("9.90"), Decimal("9.90"), Decimal("189.10")]


def test_pro_to_annual_waits_for_the_next_due_date(spark):
    rows = [(3, 0, D(2020, 2, 1)), (3, 2, D(2020, 2, 8)), (3, 3, D(2020, 5, 20))]
    anchored = _payments(subs.payments_anchored(_df(spark, rows)))
    assert [(p, d, a) for _, p, d, a, _ in anchored] == [
        (2, D(2020, 2, 8), Decimal("19.90")), (2, D(2020, 3, 8), Decimal("19.90")),
        (2, D(2020, 4, 8), Decimal("19.90")), (2, D(2020, 5, 8), Decimal("19.90")),
        (3, D(2020, 6, 8), Decimal("199.00")),
    ]


def test_basic_to_pro_off_a_due_date_gets_the_basic_price_back(spark):
    rows = [(4, 0, D(2020, 1, 1)), (4, 1, D(2020, 1, 8)), (4, 2, D(2020, 2, 20)),
            (5, 0, D(2020, 1, 1)), (5, 1, D(2020, 1, 8)), (5, 2, D(2020, 3, 8))]
    anchored = _payments(subs.payments_anchored(_df(spark, rows)))
    first_pro = {c: a for c, p, _, a, _ in anchored if p == 2 and a != Decimal("19.90")}
    assert first_pro == {4: Decimal("10.00")}  # customer 5 moved on a basic due date


def test_the_last_month_can_be_lost_as_computed(spark):
    # The end is the year's last day; Nov 30 is not before Dec 31 less a month.
    rows = [(9, 1, D(2020, 8, 30))]
    dates = [d for _, _, d, _, _ in _payments(subs.payments(_df(spark, rows)))]
    assert dates == [D(2020, 8, 30), D(2020, 9, 30), D(2020, 10, 30), D(2020, 11, 30)]


def _pairs(rows):
    trials = [(c, d) for c, p, d in set(rows) if p == 0]
    annual = [(c, d) for c, p, d in set(rows) if p == 3]
    return [(c, (a - t).days) for c, t in trials for cc, a in annual if c == cc]


def _random_log(seed=1, customers=60):
    rnd = random.Random(seed)
    rows = []
    for c in range(customers):
        day = D(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 200))
        for _ in range(rnd.randint(1, 7)):
            rows.append((c, rnd.choice([0, 1, 2, 3, 4, 1, 2]), day))
            day += dt.timedelta(days=rnd.choice([0, 7, 30, 31, 90, 91, 120, 121]))
    return rows + rows[:4]


def test_pair_counts_without_forming_pairs(spark):
    rows = _random_log()
    df = _df(spark, rows)
    pairs = _pairs(rows)
    total = sum(d for _, d in pairs)
    expected = int(total / len(pairs)) if pairs else None
    assert subs.days_to_annual(df).first().avg_days == expected
    events = sorted(set(rows))
    brute = {}
    for c in {r[0] for r in events}:
        mine = [(d, p) for cc, p, d in events if cc == c]
        n = sum(1 for d2, p2 in mine if p2 == 2 for d1, p1 in mine if p1 == 1 and d1 > d2)
        if n:
            brute[c] = n
    assert {r.customer_id: r.pairs for r in subs.downgrades(df).collect()} == brute


def test_upgrade_bands(spark):
    gaps = [0, 30, 31, 60, 61, 90, 91, 120, 121]
    rows = []
    for i, g in enumerate(gaps):
        rows += [(i, 0, D(2020, 1, 1)), (i, 3, D(2020, 1, 1) + dt.timedelta(days=g))]
    df = _df(spark, rows)
    source = {r.bucket: r.customers for r in subs.upgrade_buckets(df).collect()}
    assert source == {"0-30 days": 2, "31-60 days": 2, "61-90 days": 2, "more than 120 days": 3}
    uniform = {r.bucket: r.customers for r in subs.upgrade_buckets_uniform(df).collect()}
    assert uniform == {"0-30 days": 2, "31-60 days": 2, "61-90 days": 2, "91-120 days": 2,
                       "121-150 days": 1}


def test_direct_downgrades_within_the_year(spark):
    rows = [(1, 2, D(2020, 3, 1)), (1, 1, D(2020, 5, 1)),     # direct, in 2020
            (2, 2, D(2020, 3, 1)), (2, 3, D(2020, 4, 1)), (2, 1, D(2020, 6, 1)),  # not direct
            (3, 2, D(2020, 11, 1)), (3, 1, D(2021, 1, 5))]    # next year
    assert subs.downgrade_count(_df(spark, rows)).first().customers == 1
    assert subs.downgrade_count(_df(spark, rows[2:5])).first().customers == 0


@pytest.fixture(scope="module")
def log(spark):
    return _df(spark, [
        (1, 0, D(2020, 1, 5)), (1, 1, D(2020, 1, 12)), (1, 3, D(2021, 2, 1)),
        (2, 0, D(2020, 1, 20)), (2, 4, D(2020, 1, 27)), (2, 1, D(2021, 2, 20)),  # leaves and comes back
        (3, 0, D(2021, 1, 3)), (3, 2, D(2021, 1, 10)), (3, 2, D(2021, 1, 10)),   # exact repeat
        (4, 0, D(2020, 6, 1)), (4, 3, D(2020, 6, 8)),
    ])


def _by_key(df) -> dict:
    """Rows as {first column: second column}."""
    return {r[0]: r[1] for r in df.collect()}


def test_trials_and_churn(log):
    assert subs.customer_count(log).first().customers == 4
    assert _by_key(subs.trials_by_month(log)) == {1: 3, 6: 1}
    assert _by_key(subs.trials_by_month_start(log)) == {D(2020, 1, 1): 2, D(2021, 1, 1): 1, D(2020, 6, 1): 1}
    assert tuple(subs.churn_rate(log).first()) == (1, 4, 25.0)
    assert tuple(subs.churn_after_trial(log).first()) == (1, 4, 25.0)
    after = {r.plan_name: (r.customers, r.pct) for r in subs.plan_after_trial(log).collect()}
    assert after == {p: (1, 25.0) for p in ("basic monthly", "churn", "pro monthly", "pro annual")}
    assert subs.annual_upgrades(log).first().customers == 1


def test_events_and_intervals(log):
    later = {r.plan_id: r.events for r in subs.events_after_year(log).collect()}
    assert later == {0: 1, 1: 1, 2: 1, 3: 1}
    starts = [tuple(r) for r in subs.start_growth(log).orderBy("year_month").collect()]
    assert starts == [("2020-01", 1, None, None), ("2020-06", 1, 1, 0.0), ("2021-01", 1, 1, 0.0), ("2021-02", 2, 1, 100.0)]
    intervals = {(r.customer_id, r.plan_id): (r.price, r.next_date) for r in subs.plan_intervals(log).collect()}
    assert intervals == {
        (1, 1): (Decimal("9.90"), D(2021, 2, 1)), (1, 3): (Decimal("199.00"), None),
        (2, 4): (None, D(2021, 2, 20)), (2, 1): (Decimal("9.90"), None),
        (3, 2): (Decimal("19.90"), None), (4, 3): (Decimal("199.00"), None),
    }
    ranks = {(r.plan_id, r.plan_rank) for r in subs.plan_sequence(log).where("customer_id = 2").collect()}
    assert ranks == {(0, 1), (4, 2), (1, 3)} and subs.journeys(log, [2, 9]).count() == 3


def test_subscriber_months_run_to_the_horizon(spark):
    # The basic plan is replaced in 2021, after the report year, so it keeps stepping beside the annual one.
    df = _df(spark, [(1, 0, D(2020, 10, 8)), (1, 1, D(2020, 10, 15)), (1, 3, D(2021, 2, 1))])
    basic = [(1, D(2020, m, 15), Decimal("9.90")) for m in (10, 11, 12)]
    basic += [(1, D(2021, m, 15), Decimal("9.90")) for m in (1, 2, 3, 4)]
    annual = [(3, D(2021, m, 1), Decimal("189.10")) for m in (2, 3, 4)]
    wanted = sorted(basic + annual, key=lambda r: r[1])
    assert _payments(subs.subscriber_months(df)) == [(1, *r, i) for i, r in enumerate(wanted, 1)]
    growth = [tuple(r)[1:] for r in subs.base_growth(df).orderBy("year_month").collect()]
    assert growth == [(1, None, None), *[(1, 1, 0.0)] * 3, (2, 1, 100.0), (2, 2, 0.0), (2, 2, 0.0)]


def test_customer_lifecycle_and_revenue(spark):
    df = _df(spark, [(1, 0, D(2020, 3, 1)), (1, 4, D(2020, 3, 8)), (2, 0, D(2019, 12, 25)), (2, 1, D(2020, 10, 10)),
                     (3, 2, D(2021, 1, 2))])
    assert sorted(map(tuple, subs.customer_lifecycle(df).collect())) == [
        (1, D(2020, 3, 1), None, 4, True, Decimal("0.00")),
        (2, D(2019, 12, 25), 1, 1, False, Decimal("29.70")),
        (3, None, 2, 2, False, Decimal("0.00")),
    ]
    revenue = sorted(map(tuple, subs.monthly_revenue(df).collect()))
    assert revenue == [(f"2020-{m}", 1, 1, Decimal("9.90")) for m in (10, 11, 12)]


def test_snapshot_shares_add_up_to_at_least_100(spark):
    df = _df(spark, _random_log(seed=4))
    shares = [r.pct for r in subs.plan_snapshot(df).collect()]
    assert sum(shares) == pytest.approx(100.0) or sum(shares) > 100.0  # same-day ties count twice


def test_distinct_base_counts_each_customer_once_per_month(spark):
    rows = [(1, 0, D(2020, 1, 1)), (1, 1, D(2020, 1, 8)), (1, 2, D(2020, 1, 20)),
            (2, 1, D(2021, 4, 30)), (3, 1, D(2020, 2, 1)), (3, 4, D(2020, 2, 1))]
    got = {r.year_month: r.current_count for r in subs.base_growth_distinct(_df(spark, rows)).collect()}
    assert got["2020-01"] == 1 and got["2021-04"] == 2 and "2020-02" in got
    # customer 3's basic plan is replaced on its own start day, so it never counts
    assert got["2020-02"] == 1
