"""Loyalty and retail analyses on hand-built sales."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from bizlens.plans import loyalty, retail

SALES = "customer_id STRING, order_date DATE, product_id INT"
MENU = "product_id INT, product_name STRING, price INT"
MEMBERS = "customer_id STRING, join_date DATE"
RETAIL = ("prod_id STRING, qty INT, price INT, discount INT, member BOOLEAN, txn_id STRING, "
          "start_txn_time TIMESTAMP_NTZ")
D = dt.date


@pytest.fixture(scope="module")
def diner(spark):
    # Every row here is made up for the test, including names, comments and ids.
    menu = spark.createDataFrame(
        [(1, "sushi", 9), (2, "gyoza", 6), (3, "udon", 14), (4, "mochi", None)], MENU
    )
    sales = spark.createDataFrame([
        ("K1", D(2020, 10, 3), 3),
        ("K1", D(2020, 10, 7), 2), ("K1", D(2020, 10, 7), 1),        # two products on the last day
        ("K1", D(2020, 10, 10), 3),                                   # on the join date
        ("K1", D(2020, 10, 13), 2), ("K1", D(2020, 10, 13), 2),      # an identical repeat
        ("K1", D(2020, 10, 20), 1),
        ("K2", D(2020, 11, 30), 3), ("K2", D(2020, 12, 1), 1),
        ("K2", D(2020, 12, 8), 1),                                    # day 7: outside the promotion
        ("K2", D(2020, 12, 20), 2), ("K2", D(2021, 2, 10), 2),       # the last is after the cutoff
        ("K3", D(2020, 10, 5), 3), ("K3", D(2020, 10, 5), 3), ("K3", D(2020, 10, 6), 3),
        ("K4", D(2020, 10, 5), 4),                                    # only an unpriced product
        (None, D(2020, 10, 5), 1),                                    # anonymous walk-in
        ("K5", D(2020, 10, 5), 99), ("K5", D(2020, 10, 5), None),    # not on the menu
    ], SALES)
    members = spark.createDataFrame(
        [("K1", D(2020, 10, 10)), ("K2", D(2020, 12, 1)), ("K2", D(2020, 12, 1)),
         ("K2", D(2021, 3, 1)), ("Y777", D(2020, 10, 1))],
        MEMBERS,
    )
    return sales, menu, members


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_spend_visits_and_points(diner):
    sales, menu, _ = diner
    assert _rows(loyalty.spend(sales, menu), "customer_id", "total_spend") == [
        ("K1", 64), ("K2", 44), ("K3", 42), ("K4", None),
    ]
    assert dict(_rows(loyalty.visit_days(sales), "customer_id", "visits")) == {
        "K1": 5, "K2": 5, "K3": 2, "K4": 1, "K5": 1,
    }
    assert dict(_rows(loyalty.points(sales, menu), "customer_id", "points")) == {
        "K1": 820, "K2": 620, "K3": 420, "K4": 0,
    }


def test_membership_timing(diner):
    sales, menu, members = diner
    promo = dict(_rows(loyalty.promo_points(sales, menu, members), "customer_id", "points"))
    # K1: udon on the join day and gyoza twice in the first week, all doubled; sushi is always
    # doubled. K2: sushi on days 0 and 7, gyoza on day 19; February is after the cutoff.
    assert promo == {"K1": 280 + 240 + 180, "K2": 180 + 180 + 60}
    first = _rows(loyalty.first_after_join(sales, menu, members), "customer_id", "product_name")
    assert first == [("K1", "udon"), ("K2", "sushi")]
    last = _rows(loyalty.last_before_join(sales, menu, members), "customer_id", "product_name")
    assert last == [("K1", "gyoza"), ("K1", "sushi"), ("K2", "udon")]
    single = dict(_rows(loyalty.last_before_join_single(sales, menu, members), "customer_id", "product_name"))
    assert single == {"K1": "gyoza", "K2": "udon"}
    pre = _rows(loyalty.pre_join_totals(sales, menu, members), "customer_id", "items", "amount_spent")
    assert pre == [("K1", 3, "29 $"), ("K2", 1, "14 $")]


def test_favourites_keep_ties(diner):
    sales, menu, _ = diner
    fav = _rows(loyalty.favorites(sales, menu), "customer_id", "product_name", "purchases")
    assert fav == [("K1", "gyoza", 3), ("K2", "gyoza", 2), ("K2", "sushi", 2), ("K3", "udon", 3), ("K4", "mochi", 1)]
    single = _rows(loyalty.favorite_single(sales, menu), "customer_id", "product_name")
    assert single == [("K1", "gyoza"), ("K2", "gyoza"), ("K3", "udon"), ("K4", "mochi")]
    assert _rows(loyalty.top_items(sales, menu), "product_name", "purchases") == [("udon", 6)]


def test_member_rank_has_gaps_and_skips_non_members(diner):
    sales, menu, members = diner
    ranked = loyalty.member_rank(loyalty.member_flag(sales, menu, members))
    own = sorted(
        ((r.order_date, r.ranking) for r in ranked.filter("customer_id = 'K1'").collect()),
        key=lambda x: (x[0], x[1] or 0),
    )
    assert [x[1] for x in own] == [None, None, None, 1, 2, 2, 4]
    assert ranked.filter("customer_id = 'K3'").filter("member = 'Y'").count() == 0


def test_customer_profile(diner):
    sales, menu, members = diner
    got = {r.customer_id: r for r in loyalty.customer_profile(sales, menu, members).collect()}
    assert set(got) == {"K1", "K2", "K3", "K4", "K5"}
    assert (got["K1"].total_spend, got["K1"].points, got["K1"].favourite) == (64, 820, "gyoza")
    assert (got["K2"].join_date, got["K2"].favourite) == (D(2020, 12, 1), "gyoza")
    assert (got["K4"].total_spend, got["K4"].points, got["K4"].favourite) == (None, 0, "mochi")
    assert (got["K5"].total_spend, got["K5"].points, got["K5"].favourite) == (None, 0, None)


@pytest.fixture(scope="module")
def till(spark):
    # Every row here is made up for the test, including names, comments and ids.
    t = dt.datetime(2021, 1, 1, 10, 0, 0)
    rows = [
        ("aaa", 2, 10, 10, True, "t1", t), ("bbb", 1, 30, 10, True, "t1", t),
        ("aaa", 3, 10, 10, True, "t1", t),                      # product repeated on a second line
        ("ccc", 1, 7, 0, False, "t2", t),                       # zero discount
        ("bbb", 5, 30, 24, False, "t3", t), ("ddd", 1, 99, 24, True, "t3", t),  # flags disagree
    ]
    return rows, spark.createDataFrame(rows, RETAIL)


def test_retail_totals_and_baskets(till, spark):
    rows, df = till
    assert retail.quantity(df).first().quantity == 13
    assert retail.revenue(df).first().revenue == 20 + 30 + 30 + 7 + 150 + 99
    cents = sum(q * p * d for _, q, p, d, *_ in rows)
    assert retail.discount(df).first().discount == cents / 100
    widths = dict(_rows(retail.basket_width(df), "txn_id", "products"))
    assert widths == {"t1": 2, "t2": 1, "t3": 2}
    split = {r.member: (r.txns, r.pct) for r in retail.member_split(df).collect()}
    assert split == {True: (2, 200 / 3), False: (2, 200 / 3)}
    # an even number of transactions: the median interpolates between the two middle revenues
    assert retail.median_revenue(df.filter("txn_id != 't2'")).first().p50 == (80 + 249) / 2
    products = spark.createDataFrame([("aaa", "Navy Trousers"), ("bbb", "Black Jeans")],
                                     "product_id STRING, product_name STRING")
    named = _rows(retail.quantity_named(df, products), "prod_id", "product_name", "quantity")
    assert named == [("aaa", "Navy Trousers", 5), ("bbb", "Black Jeans", 6), ("ccc", None, 1),
                     ("ddd", None, 1)]
    summary = retail.product_summary(df).collect()
    assert sum(r.revenue_pct for r in summary) == pytest.approx(100.0)


def test_retail_summaries(till):
    _, df = till
    assert retail.txn_count(df).first().txns == 3
    assert retail.avg_basket_width(df).first().avg_products == pytest.approx(5 / 3)
    assert retail.avg_discount(df).first().avg_discount == pytest.approx((8 + 59.76) / 3)
    assert tuple(retail.revenue_quartiles(df).first()) == (43.5, 80.0, 164.5)  # of 7, 80 and 249
    assert _rows(retail.basket_products(df), "txn_id", "prod_id") == [
        ("t1", "aaa"), ("t1", "bbb"), ("t2", "ccc"), ("t3", "bbb"), ("t3", "ddd"),
    ]
    columns = ("txns", "quantity", "revenue", "discount")
    assert _rows(retail.member_summary(df), "member", *columns, "avg_txn_revenue") == [
        (False, 2, 6, 157, 36.0, 78.5), (True, 2, 7, 179, 31.76, 89.5),
    ]
    assert _rows(retail.discount_bands(df), "band", *columns) == [
        ("0-4 %", 1, 1, 7, 0.0), ("10-14 %", 1, 6, 80, 8.0), ("20-24 %", 1, 6, 249, 59.76),
    ]


def test_approx_quartiles_stay_within_rank_error(spark):
    rnd = random.Random(2)
    t = dt.datetime(2021, 1, 1)
    rows = [(f"p{rnd.randint(1, 40)}", rnd.randint(1, 5), rnd.randint(10, 59), 0, True, f"t{i // 3}", t)
            for i in range(9000)]
    df = spark.createDataFrame(rows, RETAIL)
    revenue = {}
    for _, q, p, _, _, txn, _ in rows:
        revenue[txn] = revenue.get(txn, 0) + q * p
    values = list(revenue.values())
    n = len(values)
    got = retail.revenue_quartiles_approx(df).first()
    for p, v in ((0.25, got.p25), (0.5, got.p50), (0.75, got.p75)):
        assert v in values
        assert sum(x < v for x in values) <= p * n + 0.01 * n
        assert sum(x <= v for x in values) >= p * n - 0.01 * n


def test_busy_customer_brings_few_rows_to_the_join_dates(spark):
    # Made up for the test: one customer with nearly all sales.
    sales = spark.range(3000).selectExpr(
        "IF(id = 0, 'b', 'a') AS customer_id", "date_add(DATE'2021-01-01', CAST(id % 3 AS INT)) AS order_date",
        "CAST(id % 2 AS INT) AS product_id",
    )
    menu = spark.createDataFrame([(0, "soup", 5), (1, "sushi", 7)], "product_id int, product_name string, price int")
    members = spark.createDataFrame([("a", "2021-01-02"), ("b", "2021-01-01")], "customer_id string, join_date string")
    members = members.selectExpr("customer_id", "CAST(join_date AS DATE) AS join_date")
    counted = loyalty._member_sales(sales, menu, members).collect()
    assert len(counted) == 7 and sum(r.sold for r in counted) == 3000
    assert loyalty.first_after_join(sales, menu, members).count() == 1001
    flags = loyalty.member_flag(sales, menu, members).groupBy("member").count().collect()
    assert {r.member: r["count"] for r in flags} == {"Y": 2001, "N": 999}
