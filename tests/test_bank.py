"""Bank analyses on hand-built ledgers and node registers, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bizlens.plans import bank

LEDGER = "customer_id BIGINT, txn_date DATE, txn_type STRING, txn_amount INT"
NODES = "customer_id BIGINT, region_id INT, node_id INT, start_date DATE, end_date DATE"
D = dt.date
OPEN = D(9999, 12, 31)


def _ledger_rows(seed: int = 3, customers: int = 30, hot_rows: int = 400):
    """Random ledger with a hot customer, case and space variants, NULLs and late rows."""
    # Every row here is made up for the test, including names, comments and ids.
    rnd = random.Random(seed)
    types = ["deposit", "purchase", "withdrawal", " Deposit", "withdrawal ", "PURCHASE", None, "fee"]
    rows = []
    for c in range(1, customers + 1):
        for _ in range(rnd.randint(1, 25)):
            day = D(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 200))
            amount = None if rnd.random() < 0.03 else rnd.randint(0, 1000)
            rows.append((c, day, rnd.choice(types), amount))
    for _ in range(hot_rows):  # one customer holding a large share of all rows
        day = D(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 200))
        rows.append((4242, day, rnd.choice(types[:3]), rnd.randint(0, 1000)))
    rows += rows[:5]  # identical rows are separate transactions
    late = [(c, D(2020, 1, 2), "deposit", 7) for c in (1, 2, 4242)]
    return rows + late


def _counted(rows):
    for c, day, t, a in rows:
        kind = t.strip().lower() if t is not None else None
        if kind in bank.COUNTED_TYPES and a is not None:
            yield c, day, kind, (a if kind == "deposit" else -a)


def _ym(day):
    return day.strftime("%Y-%m")


@pytest.fixture(scope="module")
def ledger(spark):
    rows = _ledger_rows()
    return rows, spark.createDataFrame(rows, LEDGER)


def test_monthly_net_and_closing_balance(ledger):
    rows, df = ledger
    nets = defaultdict(int)
    for c, day, _, s in _counted(rows):
        nets[(c, _ym(day))] += s
    got = {(r.customer_id, r.year_month): r.amount for r in bank.monthly_net(df).collect()}
    assert got == dict(nets)
    running = {}
    for c in {k[0] for k in nets}:
        total = 0
        for ym in sorted(m for cc, m in nets if cc == c):
            total += nets[(c, ym)]
            running[(c, ym)] = total
    closing = {(r.customer_id, r.year_month): r.balance for r in bank.closing_balance(df).collect()}
    assert closing == running


def test_running_balance_shares_the_end_of_day_balance(ledger):
    rows, df = ledger
    counted = list(_counted(rows))
    got = bank.running_balance(df).collect()
    assert len(got) == len(counted)
    for r in got:
        expected = sum(s for c, day, _, s in counted if c == r.customer_id and day <= r.txn_date)
        assert r.running_balance == expected


def test_balance_stats_truncate_toward_zero(spark):
    rows = [(1, D(2020, 3, 1), "purchase", 3), (1, D(2020, 3, 2), "purchase", 1)]
    got = bank.balance_stats(spark.createDataFrame(rows, LEDGER)).first()
    assert (got.min_balance, got.avg_balance, got.max_balance) == (-4, -3, -3)


def test_results_survive_repartition(ledger):
    _, df = ledger
    a = sorted(bank.balance_stats(df).collect())
    b = sorted(bank.balance_stats(df.repartition(7, "txn_date")).collect())
    assert a == b


def test_filled_balances_carry_through_quiet_months(spark):
    rows = [(1, D(2020, 1, 5), "deposit", 70), (1, D(2020, 3, 9), "purchase", 45),
            (2, D(2020, 4, 1), "deposit", 5)]
    got = bank.customer_statement(spark.createDataFrame(rows, LEDGER)).orderBy(
        "customer_id", "year_month"
    ).collect()
    assert [(r.customer_id, r.year_month, r.txns, r.net, r.balance) for r in got] == [
        (1, "2020-01", 1, 70, 70),
        (1, "2020-02", 0, 0, 70),
        (1, "2020-03", 1, -45, 25),
        (1, "2020-04", 0, 0, 25),
        (2, "2020-04", 1, 5, 5),
    ]


def test_trailing_allocation_matches_day_by_day_means(ledger):
    rows, df = ledger
    counted = list(_counted(rows))
    months = sorted({D(d.year, d.month, 1) for _, d, _, _ in counted})
    customers = {c for c, _, _, _ in counted}
    expected = {}
    for s in months:
        total = 0
        for c in customers:
            days = [s - dt.timedelta(days=k) for k in range(1, 31)]
            bal = sum(sum(x for cc, d, _, x in counted if cc == c and d <= day) for day in days)
            total += max(0, bal)
        expected[_ym(s)] = total / 30.0
    got = {r.year_month: r.allocation for r in bank.allocation_trailing_30d(df).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-12)


def test_growth_share_needs_two_months_and_a_positive_start(spark):
    rows = [
        (1, D(2020, 1, 1), "deposit", 100), (1, D(2020, 2, 1), "deposit", 6),    # +6 %: counts
        (2, D(2020, 1, 1), "deposit", 100), (2, D(2020, 2, 1), "deposit", 5),    # +5 %: not above
        (3, D(2020, 1, 1), "purchase", 10), (3, D(2020, 2, 1), "deposit", 100),  # negative start
        (4, D(2020, 1, 1), "deposit", 100),                                      # one month only
        (5, D(2020, 1, 1), None, 100),                                           # no counted rows
    ]
    got = bank.balance_growth_share(spark.createDataFrame(rows, LEDGER)).first().pct
    assert got == 20.0


def test_stints_skip_open_rows_and_keep_zero_days(spark):
    rows = [
        (1, 1, 3, D(2020, 1, 1), D(2020, 1, 11)),
        (1, 1, 3, D(2020, 1, 12), D(2020, 1, 12)),   # zero-day stint on the same node
        (1, 1, 4, D(2020, 1, 13), D(2020, 1, 20)),
        (1, 1, 4, D(2020, 1, 21), OPEN),
        (1, 1, 4, D(2020, 1, 21), OPEN),             # exact repeat
        (2, 2, 3, D(2020, 1, 1), D(2020, 1, 4)),
        (2, 2, 5, D(2020, 1, 5), OPEN),
    ]
    df = spark.createDataFrame(rows, NODES)
    per_customer = {r.customer_id: r.avg_days for r in bank.stint_by_customer(df).collect()}
    assert per_customer == {1: 5, 2: 3}  # (10 + 0 + 7) / 3 truncates to 5
    assert bank.avg_stint(df).first().avg_days == pytest.approx((10 + 0 + 7 + 3) / 4)
    # merged: customer 1 stays on node 3 from Jan 1 to Jan 12 (11 days); node 4 stays open
    assert bank.avg_stint_merged(df).first().avg_days == pytest.approx((11 + 3) / 2)
    assert {r.region_id: r.assignments for r in bank.assignments_by_region(df).collect()} == {
        1: 4, 2: 2,
    }
    assert bank.node_count(df).first().nodes == 3


def _by_key(df) -> dict:
    """Rows as {first column: second column}."""
    return {r[0]: r[1] for r in df.collect()}


def test_active_customers(spark):
    january, february = D(2020, 1, 9), D(2020, 2, 9)
    kinds = {
        1: ["deposit"] * 2 + ["purchase"] + ["withdrawal"] * 3,      # one purchase: active
        2: ["deposit", "purchase"],                                  # one deposit only
        3: ["deposit", "purchase", "withdrawal"] * 2,                # two of each
        4: [" Deposit", "deposit", "WITHDRAWAL"],                    # active, whatever the spelling
    }
    rows = [(c, january, kind, None) for c, own in kinds.items() for kind in own] + [(1, february, "deposit", 5)]
    df = spark.createDataFrame(rows, LEDGER)
    assert _by_key(bank.active_customers(df)) == {"2020-01": 2, "2020-02": 0}
    assert _by_key(bank.active_customers_filtered(df)) == {"2020-01": 2}


def test_deposit_averages_and_type_totals(spark):
    day = D(2020, 1, 1)
    deposits = {1: [10, 15], 2: [7, None], 3: [1, 1, 2]}  # truncated means 12, 7 and 1
    rows = [(c, day, "deposit", a) for c, own in deposits.items() for a in own]
    rows += [(4, day, " Purchase", 90), (4, day, "purchase", 5), (4, day, None, 3), (4, day, "fee", None)]
    df = spark.createDataFrame(rows, LEDGER)
    assert tuple(bank.deposit_averages(df).first()) == (2, 6)
    totals = {r.txn_type: (r.txns, r.total_amount) for r in bank.type_totals(df).collect()}
    assert totals == {"deposit": (7, 36), "purchase": (2, 95), None: (1, 3), "fee": (1, None)}


def test_allocations_follow_the_previous_month(spark):
    rows = [(1, D(2020, 1, 10), "deposit", 100), (1, D(2020, 1, 20), "purchase", 40),
            (1, D(2020, 2, 5), "purchase", 90), (2, D(2020, 1, 15), "deposit", 30), (2, D(2020, 3, 1), "deposit", 11)]
    df = spark.createDataFrame(rows, LEDGER)
    # closing balances: 60 and 30 in January, -30 in February, 41 in March
    assert _by_key(bank.allocation_month_end(df)) == {"2020-01": 90, "2020-02": 90, "2020-03": 0}
    # mean running balances: (100 + 60) / 2 and 30 in January
    assert _by_key(bank.allocation_average(df)) == {"2020-01": 110, "2020-02": 110, "2020-03": 0}
    assert _by_key(bank.allocation_realtime(df)) == {"2020-01": 190, "2020-02": 0, "2020-03": 41}
    filled = {(r.customer_id, r.year_month): r.balance for r in bank.closing_balance_filled(df).collect()}
    assert filled == {
        (1, "2020-01"): 60, (1, "2020-02"): -30, (1, "2020-03"): -30,
        (2, "2020-01"): 30, (2, "2020-02"): 30, (2, "2020-03"): 41,
    }


def test_stints_per_region_and_node(spark):
    start = D(2020, 1, 1)
    rows = [(1, 1, 1, start, start), (2, 1, 1, start, D(2020, 1, 11)), (3, 1, 2, start, D(2020, 1, 21)),
            (4, 1, 2, start, D(2020, 1, 31)), (4, 1, 2, start, D(2020, 1, 31)), (5, 1, 3, start, OPEN),
            (6, 2, 1, start, D(2020, 1, 5))]
    df = spark.createDataFrame(rows, NODES)
    percentiles = {r.region_id: (r.p50, r.p80, r.p95) for r in bank.stint_percentiles(df).collect()}
    assert percentiles == {1: pytest.approx((15, 24, 28.5)), 2: (4, 4, 4)}
    assert _by_key(bank.nodes_by_region(df)) == {1: 3, 2: 1}
    means = {(r.region_id, r.node_id): (r.stints, r.avg_days) for r in bank.stint_by_region_node(df).collect()}
    assert means == {(1, 1): (2, 5.0), (1, 2): (2, 25.0), (2, 1): (1, 4.0)}


def test_approx_percentiles_stay_within_rank_error(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(4000):
        start = D(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 300))
        rows.append((i, 1 + i % 3, 1, start, start + dt.timedelta(days=rnd.choice([0, 1, 2, 30, 7]))))
    df = spark.createDataFrame(rows, NODES)
    stints = defaultdict(list)
    for _, region, _, s, e in rows:
        stints[region].append((e - s).days)
    for r in bank.stint_percentiles_approx(df).collect():
        values = stints[r.region_id]
        n = len(values)
        for p, v in ((0.5, r.p50), (0.8, r.p80), (0.95, r.p95)):
            assert v in values
            assert sum(x < v for x in values) <= p * n + 0.01 * n
            assert sum(x <= v for x in values) >= p * n - 0.01 * n


def test_ledger_clean_splits_every_row_once(spark, scratch_dir):
    rows = _ledger_rows(seed=9, customers=10, hot_rows=20) + [(9, D(2020, 1, 1), "deposit", -5)]
    df = spark.createDataFrame(rows, LEDGER)
    clean = bank.ledger_clean(df, f"{scratch_dir}/ledger")
    quarantine = spark.read.parquet(f"{scratch_dir}/ledger/snapshot=*/status=quarantine")
    assert clean.count() + quarantine.count() == len(rows)
    assert clean.filter(~F.col("txn_type").isin(*bank.COUNTED_TYPES)).count() == 0
    raw_types = {r.txn_type for r in quarantine.collect()}
    assert "fee" in raw_types and None in raw_types  # set aside unchanged
