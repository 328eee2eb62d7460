"""Laws the reports must keep on real-shaped data: parts add up, splits are complete."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bizlens.functions import list_length
from bizlens.plans import bank, delivery, loyalty, retail
from bizlens.sources import read_table
from tests.compare import normalized_rows
from tests.conftest import data_root

DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=DATASETS)
def data(request):
    return str(data_root() / request.param)


def _one(df):
    return df.first()[0]


def test_retail_parts_add_up(spark, data):
    sales = read_table(spark, data, "retail_sales")
    assert _one(retail.quantity_by_product(sales).agg(F.sum("quantity"))) == _one(retail.quantity(sales))
    assert _one(retail.revenue_by_product(sales).agg(F.sum("revenue"))) == _one(retail.revenue(sales))
    per_product = _one(retail.discount_by_product(sales).agg(F.sum("discount")))
    assert per_product == pytest.approx(_one(retail.discount(sales)))
    share = _one(retail.product_summary(sales).agg(F.sum("revenue_pct")))
    assert share == pytest.approx(100.0)


def test_loyalty_totals(spark, data):
    sales = read_table(spark, data, "diner_sales")
    menu = read_table(spark, data, "diner_menu")
    priced = sales.filter(F.col("customer_id").isNotNull()).join(menu, "product_id")
    assert _one(loyalty.spend(sales, menu).agg(F.sum("total_spend"))) == _one(priced.agg(F.sum("price")))
    doubled = sales.unionByName(sales)
    once = dict(loyalty.points(sales, menu).collect())
    twice = dict(loyalty.points(doubled, menu).collect())
    assert twice == {k: 2 * v for k, v in once.items()}


def test_ledger_laws(spark, data):
    txns = read_table(spark, data, "customer_transactions")
    signed = dict(
        bank.counted_ledger(txns).groupBy("customer_id").agg(F.sum("amount")).collect()
    )
    nets = dict(bank.monthly_net(txns).groupBy("customer_id").agg(F.sum("amount")).collect())
    assert nets == signed
    last = dict(
        bank.closing_balance(txns).groupBy("customer_id").agg(F.max_by("balance", "year_month")).collect()
    )
    assert last == signed


def test_ledger_split_is_complete(spark, data, scratch_dir):
    txns = read_table(spark, data, "customer_transactions")
    clean = bank.ledger_clean(txns, f"{scratch_dir}/ledger-{data.rsplit('/', 1)[1]}")
    quarantine = spark.read.parquet(f"{scratch_dir}/ledger-{data.rsplit('/', 1)[1]}/snapshot=*/status=quarantine")
    assert clean.count() + quarantine.count() == txns.count()


def test_delivery_laws(spark, data):
    orders = read_table(spark, data, "pizza_orders")
    runs = read_table(spark, data, "runner_orders")
    ratings = read_table(spark, data, "order_ratings")
    extras = (
        orders.join(delivery.delivered_orders(runs), "order_id", "left_semi")
        .agg(F.sum(list_length(F.col("extras"))))
        .first()[0] or 0
    )
    assert (
        _one(delivery.revenue_with_extras(orders, runs)) - _one(delivery.revenue(orders, runs))
        == extras
    )
    counts = delivery.change_counts(orders, runs)
    per_customer = dict(
        orders.join(delivery.delivered_orders(runs), "order_id", "left_semi")
        .groupBy("customer_id").count().collect()
    )
    assert {r.customer_id: r.unchanged + r.changed for r in counts.collect()} == per_customer
    checked = delivery.validate_ratings(ratings)
    assert checked.count() == ratings.count()
    assert checked.filter(F.col("is_valid").isNull()).count() == 0
    cleaned = delivery.clean_runs(runs)
    assert sorted(r[0] for r in cleaned.select("order_id").collect()) == sorted(
        r[0] for r in runs.select("order_id").distinct().collect()
    )
    once = delivery.clean_orders(orders)
    assert normalized_rows(delivery.clean_orders(once).collect()) == normalized_rows(once.collect())
