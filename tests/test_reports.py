"""Reports on hand-built tables with the expected rows written out. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from bizlens.operators import read_current
from bizlens.plans import bank, delivery, loyalty, retail, subscriptions, tables
from bizlens.sources import SCHEMAS

D, T = dt.date.fromisoformat, dt.datetime.fromisoformat


def frame(spark, table: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS[table])


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=lambda r: [(x is not None, x) for x in r])


def test_node_storage(spark):
    txns = frame(spark, "customer_transactions", [
        (1, D("2020-01-10"), "deposit", 100), (2, D("2020-01-05"), " Deposit", 50), (2, D("2020-02-03"), "withdrawal", 80),
        (3, D("2020-02-02"), "deposit", 10), (3, D("2020-02-02"), None, 999), (3, D("2020-02-02"), "deposit", None),
    ])
    nodes = frame(spark, "customer_nodes", [
        (1, 1, 1, D("2020-01-01"), D("2020-02-10")), (1, 1, 2, D("2020-02-11"), D("9999-12-31")),
        (2, 1, 1, D("2020-01-01"), D("9999-12-31")), (2, 1, 1, D("2020-01-01"), D("9999-12-31")),
    ])
    regions = frame(spark, "bank_regions", [(1, "Nord"), (2, "Süd")])
    assert rows_of(bank.node_storage(txns, nodes, regions)) == [
        ("2020-01", 1, "Nord", 1, 2, 150),
        ("2020-02", None, None, None, 1, 10),  # a customer without a node
        ("2020-02", 1, "Nord", 1, 1, 0),  # an overdrawn account takes no storage
        ("2020-02", 1, "Nord", 2, 1, 100),
    ]


def test_customers_by_region(spark):
    stay = (D("2020-01-01"), D("2020-01-09"))
    nodes = frame(spark, "customer_nodes", [(1, 1, 1, *stay), (1, 1, 2, *stay), (1, 1, 1, *stay), (2, 1, 1, *stay), (3, 2, 1, *stay)])
    assert rows_of(bank.customers_by_region(nodes)) == [(1, 2), (2, 1)]


def test_first_items(spark):
    menu = frame(spark, "diner_menu", [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", None)])
    sales = frame(spark, "diner_sales", [
        ("A", D("2021-01-01"), 1), ("A", D("2021-01-01"), 1), ("A", D("2021-01-01"), 3), ("A", D("2021-01-02"), 2),
        ("B", D("2021-01-01"), 99), ("B", D("2021-01-01"), None), ("B", D("2021-01-04"), 2),  # 99 is not on the menu
        (None, D("2020-12-01"), 1), ("C", D("2021-01-01"), 99),
    ])
    assert rows_of(loyalty.first_items(sales, menu)) == [("A", "ramen"), ("A", "sushi"), ("B", "curry")]


def test_program_effect(spark):
    menu = frame(spark, "diner_menu", [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", None)])
    members = frame(spark, "diner_members", [("A", D("2021-01-31")), ("A", D("2021-03-01")), ("B", D("2021-02-01")), ("B", D("2021-02-01"))])
    sales = frame(spark, "diner_sales", [
        (None, D("2021-01-01"), 1), (None, D("2021-03-02"), 1),  # the data: 2021-01-01 to 2021-03-02
        ("A", D("2021-01-30"), 1), ("A", D("2021-01-30"), 2), ("A", D("2021-01-01"), 99),
        ("A", D("2021-01-31"), 3), ("A", D("2021-03-01"), 1), ("A", D("2021-03-02"), 1), ("X", D("2021-02-01"), 1),
    ])
    # B's 30 days before joining begin on 2021-01-02; both members' next 30 days end by 2021-03-02
    assert rows_of(loyalty.program_effect(sales, menu, members)) == [(-1, 2, 2, 25, 1.0, 12.5), (0, 2, 2, 10, 1.0, 5.0)]


def test_fleet_demand(spark):
    run = lambda o, r, at, minutes, cancelled=None: (o, r, at, "5km", minutes, cancelled)
    runs = frame(spark, "runner_orders", [
        run(1, 1, "2020-01-01 10:50:00", "20 minutes"), run(1, 1, "2020-01-01 10:50:00", "20 minutes"),
        run(2, 2, "2020-01-01 11:00:00", "60"),  # ends at 12:00 sharp, so 12:00 has no run
        run(3, 1, "2020-01-01 11:10:00", "5mins"),  # starts as the first one ends
        run(4, 3, "2020-01-01 11:10:00", "30", "Customer cancelled"), run(5, 3, "2020-01-01 11:10:00", "0"), run(6, 3, "null", "null"),
    ])
    assert rows_of(delivery.fleet_demand(runs)) == [(T("2020-01-01 10:00"), 1, 1, 1, 1), (T("2020-01-01 11:00"), 2, 3, 2, 2)]


def test_management_metrics(spark):
    subs = frame(spark, "subscriptions", [
        (1, 0, D("2020-01-10")), (1, 1, D("2020-01-17")), (1, 1, D("2020-01-17")), (1, 4, D("2020-03-05")),
        (2, 0, D("2020-02-25")), (2, 2, D("2020-03-03")), (2, 4, D("2020-03-20")),
    ])
    found = {r.year_month: r for r in subscriptions.management_metrics(subs).collect()}
    assert len(found) == 12
    pick = lambda m: tuple(found[m])[1:11] + (found[m].revenue, found[m].revenue_per_active)
    # customers, active, paying, trial, basic, pro monthly, pro annual, new, churned, new per churned, revenue, per active
    assert pick("2020-01") == (1, 1, 1, 0, 1, 0, 0, 1, 0, None, Decimal("9.90"), 9.9)
    assert pick("2020-02") == (2, 2, 1, 1, 1, 0, 0, 1, 0, None, Decimal("9.90"), 4.95)
    assert pick("2020-03") == (2, 0, 0, 0, 0, 0, 0, 0, 2, 0.0, Decimal("19.90"), None)
    assert pick("2020-12") == (2, 0, 0, 0, 0, 0, 0, 0, 0, None, Decimal("0.00"), None)


def test_retention_cohorts(spark):
    subs = frame(spark, "subscriptions", [
        (1, 0, D("2020-01-01")), (1, 4, D("2020-01-08")), (1, 4, D("2020-01-08")),  # leaves on day 7
        (2, 0, D("2020-01-20")), (2, 1, D("2020-01-27")),
        (3, 0, D("2020-01-05")), (3, 4, D("2020-01-06")), (3, 1, D("2020-01-30")),  # returns before day 30
        (4, 0, D("2020-03-01")),
    ])
    found = subscriptions.retention_cohorts(subs, days=(7, 30), data_end=D("2020-03-31"))
    assert rows_of(found) == [("2020-01", 7, 3, 1, pytest.approx(100 / 3)), ("2020-01", 30, 3, 2, pytest.approx(200 / 3))]


def sale(txn, product, qty=1, price=10, discount=0, member=False, at="2021-01-05 10:00"):
    return (product, qty, price, discount, member, txn, T(at))


def test_product_affinity(spark):
    baskets = {"t1": "ab", "t2": "abc", "t3": "a", "t4": "aab", "t5": "c"}
    sales = frame(spark, "retail_sales", [sale(t, p) for t, products in baskets.items() for p in products])
    found = {(r.product_1, r.product_2, r.consequent): r for r in retail.product_affinity(sales).collect()}
    sets = [set(p) for p in baskets.values()]
    count = lambda *products: sum(set(products) <= s for s in sets)
    wanted = {(a, None, b) for a in "abc" for b in "abc" if a != b} | {("a", "b", "c"), ("a", "c", "b"), ("b", "c", "a")}
    assert set(found) == wanted
    for (a, b, then), row in found.items():
        given = [p for p in (a, b) if p]
        confidence = count(*given, then) / count(*given)
        assert (row.baskets, row.confidence) == (count(*given, then), pytest.approx(confidence))
        assert row.lift == pytest.approx(confidence / (count(then) / 5))


def test_monthly_report(spark):
    products = frame(spark, "product_details", [("a", "Jacke"), ("b", None), ("z", "never sold")])
    sales = frame(spark, "retail_sales", [
        sale("t1", "a", 2, 10, 15), sale("t1", "a", 2, 10, 15), sale("t1", "b", 1, 7, 15), sale("t2", "a", member=True),
        sale("t3", "a", 1, 10, at="2021-02-28 23:59:59"), sale("t4", "c", 3, 5, 1, True, "2021-04-01 00:00"),
    ])
    none = None
    assert rows_of(retail.monthly_report(sales, products)) == [
        ("2021-01", none, none, 2, 1, 6, 57, 7.05, 49.95, none),
        ("2021-01", "a", "Jacke", 2, 1, 5, 50, 6.0, 44.0, none),
        ("2021-01", "b", none, 1, 0, 1, 7, 1.05, 5.95, none),
        ("2021-02", none, none, 1, 0, 1, 10, 0.0, 10.0, pytest.approx(-4700 / 57)),
        ("2021-02", "a", "Jacke", 1, 0, 1, 10, 0.0, 10.0, -80.0),
        ("2021-04", none, none, 1, 1, 3, 15, 0.15, 14.85, none),  # March has no row
        ("2021-04", "c", none, 1, 1, 3, 15, 0.15, 14.85, none),
    ]


def test_materialised_copy_follows_its_source(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = [(1, 1, "null", None, "", " x "), (1, 1, "null", None, "", " x "), (2, None, None, None, None, None)]
    for part, rows in enumerate((first, [(3, 3, "a", "b", "c", "d")])):
        frame(spark, "runner_orders", rows).write.parquet(f"{work}/{part}/runner_orders.parquet")
        stored = tables.table_materialize(spark, f"{work}/{part}", out_dir=f"{work}/out")
        assert rows_of(stored) == rows_of(frame(spark, "runner_orders", rows))
        assert rows_of(read_current(spark, f"{work}/out/runner_orders_copy").select(stored.columns)) == rows_of(stored)


def test_type_audit_ignores_white_space_around_values(spark):
    rows = spark.createDataFrame([("\t12\n",), (" 12 ",), ("1 2",)], "v string")
    assert [r[0] for r in rows.select(delivery._valid_literal(rows.v, "int")).collect()] == [True, True, False]
