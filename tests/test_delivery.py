"""Delivery analyses on hand-built orders, runs, ratings and catalogues."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizlens.plans import delivery

ORDERS = ("order_id BIGINT, customer_id BIGINT, pizza_id INT, exclusions STRING, extras STRING, "
          "order_time TIMESTAMP_NTZ")
RUNS = ("order_id BIGINT, runner_id BIGINT, pickup_time STRING, distance STRING, "
        "duration STRING, cancellation STRING")
RATINGS = "rating_id BIGINT, order_id BIGINT, rating INT, comment STRING"
RECIPES = "pizza_id INT, pizza_name STRING, toppings STRING"
TOPPINGS = "topping_id INT, topping_name STRING"
T = dt.datetime


@pytest.fixture(scope="module")
def tables(spark):
    # Every row here is made up for the test, including names, comments and ids.
    noon = T(2020, 3, 5, 12, 30, 0)
    orders = spark.createDataFrame([
        (11, 501, 2, None, "", T(2020, 3, 3, 12, 10, 0)),
        (12, 501, 1, "", "null", T(2020, 3, 3, 23, 40, 0)),
        (13, 502, 2, "", "9", noon),
        (13, 502, 1, "6", "2", noon), (13, 502, 1, "6", "2", noon),    # two identical pizzas
        (14, 503, 1, "1,  7", "3 , 6", noon),
        (15, 504, 2, "2, 4, 8", "8", noon),
        (16, 505, 7, "", "", noon),                                    # product not in the recipes
        (17, 506, 2, "4", "1,5", noon),
        (18, 507, 2, "2,4", "1,9, 9", noon),
    ], ORDERS)
    runs = spark.createDataFrame([
        (11, 8, "2020-03-03 12:22:00", "6.5km", "13 minutes", ""),
        (12, 8, "2020-03-04 00:05:30", "9 km", "24mins", None),        # pickup after midnight
        (13, 9, "2020-03-05 13:00:00", "7.25", "18", "null"),
        (13, 9, "2020-03-05 13:00:00", "7.25", "18", "null"),          # exact repeat
        (14, 9, "null", "", "null", "Kitchen closed"),
        (15, 7, "2020-03-05 13:15:00", "3km", "0", None),              # zero duration
        (16, 7, "", "null", "", "Nobody home"),
        (17, 7, "2020-03-05 14:00:00", "14.8125km", "45 mins", ""),    # finer than a metre
        (18, 9, "2020-03-05 15:00:00", "12", "40 minute", None),
    ], RUNS)
    recipes = spark.createDataFrame([(1, "Harvest", "1,3,6,7"), (2, "Ember", "2, 4, 8")], RECIPES)
    names = ["Leek", "Gouda", "Fig", "Chili", "Corn", "Kale", "Olive", "Pesto", "Ham"]
    toppings = spark.createDataFrame(list(enumerate(names, start=1)), TOPPINGS)
    ratings = spark.createDataFrame([
        (1, 11, 4, None), (2, 12, None, "ok"), (3, 15, 7, None), (4, 13, 5, "x" * 51),
        (5, 13, 3, "fine 😀"), (6, 17, 0, None), (7, 17, 5, None),
    ], RATINGS)
    return orders, runs, recipes, toppings, ratings


def test_clean_runs(tables):
    _, runs, *_ = tables
    got = {r.order_id: r for r in delivery.clean_runs(runs).collect()}
    assert len(got) == 8
    assert got[12].pickup_time == T(2020, 3, 4, 0, 5, 30)
    assert (got[13].distance, got[13].duration) == (7.25, 18)
    assert got[14].pickup_time is None and got[14].distance is None
    assert got[14].cancellation == "Kitchen closed"
    assert got[11].cancellation is None and got[15].duration == 0


def test_cleaning_is_idempotent(tables):
    orders, *_ = tables
    once = delivery.clean_orders(orders)
    twice = delivery.clean_orders(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.filter(F.col("exclusions").isin("", "null")).count() == 0


def test_item_numbers_are_unique_per_order(tables):
    orders, *_ = tables
    items = delivery.item_lists(orders)
    assert items.count() == orders.count()
    assert items.select("order_id", "item_seq").distinct().count() == orders.count()
    shared = [r.item_seq for r in items.filter("order_id = 13").collect()]
    assert sorted(shared) == [1, 2, 3]


def test_delivered_counts(tables):
    orders, runs, recipes, *_ = tables
    by_product = {r.pizza_id: r.items for r in delivery.items_by_product(orders, runs, recipes).collect()}
    assert by_product == {1: 3, 2: 5}
    changes = {r.customer_id: (r.unchanged, r.changed) for r in delivery.change_counts(orders, runs).collect()}
    assert changes == {501: (2, 0), 502: (0, 3), 504: (0, 1), 506: (0, 1), 507: (0, 1)}
    assert delivery.both_changes(orders, runs).first().items == 5
    assert delivery.largest_orders(orders, runs).first().asDict() == {"order_id": 13, "items": 3}


def test_speed_and_rounding(tables):
    _, runs, *_ = tables
    got = {r.order_id: r.speed_kmh for r in delivery.speed(runs).collect()}
    assert (got[11], got[12], got[13], got[17], got[15]) == (30.0, 22.5, 24.17, 19.75, None)


def test_income_with_and_without_fees(tables):
    orders, runs, *_ = tables
    # delivered: Harvest in orders 12 and 13 (two), Ember in 11, 13, 15, 17 and 18
    assert delivery.revenue(orders, runs).first().income == 12 * 3 + 10 * 5
    extras = 3 + 1 + 2 + 3
    assert delivery.revenue_with_extras(orders, runs).first().income == 86 + extras
    trips = Decimal("6.5") + 9 + Decimal("7.25") + 3 + Decimal("14.8125") + 12
    for income, km in (
        (delivery.net_income, trips + 2 * Decimal("7.25")), (delivery.net_income_per_trip, trips)
    ):
        net = Decimal(86) - Decimal("0.30") * km
        assert income(orders, runs).first().income == net.quantize(Decimal("0.01"))


def test_labels(tables):
    orders, _, recipes, toppings, _ = tables
    got = [r.label for r in delivery.item_labels(orders, recipes, toppings).collect()]
    assert sorted(got) == sorted([
        "Ember", "Harvest", "Ember - Extra Ham",
        "Harvest - Exclude Kale, - Extra Gouda", "Harvest - Exclude Kale, - Extra Gouda",
        "Harvest - Exclude Leek, Olive, - Extra Fig, Kale",
        "Ember",  # three exclusions and one extra match none of the forms: bare name
        "Ember",  # one exclusion and two extras: bare name
        "Ember - Exclude Gouda, Chili, - Extra Leek, Ham",
    ])
    full = {(r.order_id, r.item_seq): r.label
            for r in delivery.item_labels_full(delivery.item_lists(orders), recipes, toppings).collect()}
    assert full[(15, 1)] == "Ember - Exclude Gouda, Chili, Pesto - Extra Pesto"
    assert full[(18, 1)] == "Ember - Exclude Gouda, Chili - Extra Leek, Ham, Ham"
    assert full[(11, 1)] == "Ember"
    assert (16, 1) not in full


def test_ingredient_lists(tables):
    orders, runs, recipes, toppings, _ = tables
    items = delivery.item_lists(orders)
    ing = delivery.item_ingredients(items, recipes, toppings)
    lists = {(r.order_id, r.item_seq): r.ingredients for r in delivery.ingredient_lists(ing).collect()}
    assert lists[(14, 1)] == "Harvest: 2xFig, 2xKale"
    full = {(r.order_id, r.item_seq): r.ingredients
            for r in delivery.ingredient_lists_full(items, recipes, toppings).collect()}
    assert full[(18, 1)] == "Ember: 2xHam, Leek, Pesto"
    totals = {r.token: r.quantity for r in delivery.ingredient_totals(orders, recipes, toppings).collect()}
    per_item = ing.filter("token != ''").groupBy("token").count().collect()
    assert totals == {r.token: r["count"] * (2 if r.token.startswith("2x") else 1) for r in per_item}
    delivered = {r.topping_name: r.quantity
                 for r in delivery.ingredient_totals_delivered(orders, runs, recipes, toppings).collect()}
    assert delivered["Ham"] == 1 + 2       # extras of orders 13 and 18
    assert delivered["Gouda"] == 1 + 3 + 1  # orders 11, 13 (one recipe, two extras) and 17


def test_ratings_are_validated(tables, spark):
    *_, ratings = tables
    got = {r.rating_id: r.is_valid for r in delivery.validate_ratings(ratings).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: True, 6: False, 7: True}


def test_runner_scorecard(tables):
    _, runs, _, _, ratings = tables
    got = {r.runner_id: r for r in delivery.runner_scorecard(runs, ratings).collect()}
    assert (got[8].runs, got[8].delivered, got[8].success_pct) == (2, 2, 100.0)
    assert got[7].runs == 3 and got[7].avg_speed_kmh == pytest.approx(19.75)
    assert got[7].avg_rating == pytest.approx(5.0)   # order 15's only row is invalid; 17 picks 5
    assert got[8].avg_rating == pytest.approx(4.0)   # order 12's chosen rating is NULL


def test_type_audit_counts_unreadable_values(tables):
    _, runs, *_ = tables
    got = {r.column_name: (r.data_type, r.null_count, r.uncastable_count)
           for r in delivery.type_audit(runs).collect()}
    assert got["pickup_time"] == ("string", 0, 2)
    assert got["distance"] == ("string", 0, 6)
    assert got["duration"] == ("string", 0, 6)
    assert got["cancellation"] == ("string", 3, 0)
    assert got["order_id"] == ("bigint", 0, 0)


def test_add_product_replaces_and_is_repeatable(tables):
    _, _, recipes, toppings, _ = tables
    once = delivery.add_product(recipes, toppings)
    twice = delivery.add_product(recipes, toppings)
    assert sorted(once.collect()) == sorted(twice.collect())
    new = once.filter("pizza_id = 3").first()
    assert new.pizza_name == "Supreme" and new.toppings == ", ".join(str(i) for i in range(1, 10))
    replaced = delivery.add_product(recipes, toppings, new_id=2, new_name="Garden", new_toppings="4")
    assert sorted((r.pizza_id, r.pizza_name) for r in replaced.collect()) == [
        (1, "Harvest"), (2, "Garden")
    ]


def _by_key(df) -> dict:
    """Rows as {first column: second column}."""
    return {r[0]: r[1] for r in df.collect()}


def test_order_volume(tables):
    orders, runs, recipes, *_ = tables
    assert delivery.item_count(orders).first().items == 10
    assert delivery.order_count(orders).first().orders == 8
    assert _by_key(delivery.hourly_volume(orders)) == {12: 9, 23: 1}
    assert _by_key(delivery.weekday_volume(orders)) == {"tuesday  ": 2, "thursday ": 8}
    mix = {(r.customer_id, r.pizza_name): r["items"] for r in delivery.customer_mix(orders, recipes).collect()}
    assert mix == {
        (501, "Ember"): 1, (501, "Harvest"): 1, (502, "Ember"): 1, (502, "Harvest"): 2, (503, "Harvest"): 1,
        (504, "Ember"): 1, (506, "Ember"): 1, (507, "Ember"): 1,
    }
    assert _by_key(delivery.runs_by_runner(runs)) == {7: 2, 8: 2, 9: 2}


def test_pickup_times(tables):
    orders, runs, *_ = tables
    # minutes to pickup: 12 and 25.5 (runner 8), 30 for three pizzas and 150 (9), 45 and 90 (7)
    assert _by_key(delivery.pickup_minutes(orders, runs)) == {8: 18.75, 9: 60.0, 7: 67.5}
    assert _by_key(delivery.pickup_minutes_per_order(orders, runs)) == {8: 18.75, 9: 90.0, 7: 67.5}
    assert _by_key(delivery.prep_by_size(orders, runs)) == {3: 30.0, 1: 64.5}


def test_distances_and_durations(tables):
    orders, runs, *_ = tables
    wanted = {501: 7.75, 502: 7.25, 504: 3.0, 506: 14.81, 507: 12.0}
    assert _by_key(delivery.customer_distance(orders, runs)) == wanted
    together = orders.withColumn("customer_id", F.lit(1).cast("bigint"))
    assert _by_key(delivery.customer_distance(together, runs)) == {1: 8.38}            # 67.0625 km / 8 pizzas
    assert _by_key(delivery.customer_distance_per_order(together, runs)) == {1: 8.76}  # 52.5625 km / 6 orders
    assert delivery.duration_range(runs).first().range_minutes == 45
    assert _by_key(delivery.success_rate(runs)) == pytest.approx({8: 100.0, 9: 200 / 3, 7: 200 / 3})


def test_order_summary(tables):
    orders, runs, _, _, ratings = tables
    got = {
        r.order_id: (r.customer_id, r.runner_id, r.rating, r.wait_minutes, r.duration, r.speed_kmh, r["items"])
        for r in delivery.order_summary(orders, runs, ratings).collect()
    }
    assert got == {  # order 15 is delivered, but has no valid rating
        11: (501, 8, 4, 12.0, 13, 30.0, 1), 12: (501, 8, None, 25.5, 24, 22.5, 1),
        13: (502, 9, 3, 30.0, 18, 24.17, 3), 17: (506, 7, 5, 90.0, 45, 19.75, 1),
    }


def test_recipes_and_popular_changes(tables):
    orders, _, recipes, toppings, _ = tables
    rows = sorted(map(tuple, delivery.recipe_ids(recipes).collect()))
    assert rows == [(1, 1), (1, 3), (1, 6), (1, 7), (2, 2), (2, 4), (2, 8)]
    assert _by_key(delivery.recipe_text(recipes, toppings)) == {
        "Harvest": "Leek, Fig, Kale, Olive", "Ember": "Gouda, Chili, Pesto",
    }
    assert _by_key(delivery.top_extras(orders, toppings, k=2)) == {"Ham": 3, "Gouda": 2}  # Leek ties with Gouda
    assert _by_key(delivery.top_exclusions(orders, toppings)) == {"Chili": 3}
    slots = {r.order_id: (r.exclusions, r.exclusions_2, r.extras, r.extras_2)
             for r in delivery.split_modifiers(orders).collect()}
    assert slots[11] == (None,) * 4 and slots[15] == (2, 4, 8, None) and slots[18] == (2, 4, 1, 9)


def test_signup_weeks(spark):
    days = [dt.date(2020, 12, 31), dt.date(2021, 1, 1), dt.date(2021, 1, 4), dt.date(2021, 1, 8)]
    runners = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "runner_id INT, registration_date DATE")
    assert _by_key(delivery.weekly_signups(runners)) == {53: 2, 1: 2}
    assert _by_key(delivery.weekly_signups_anchored(runners)) == {0: 1, 1: 2, 2: 1}


def test_item_numbers_for_a_hot_block_of_identical_pizzas(spark):
    # Made-up order: one pizza description repeated far beyond an expansion chunk.
    t = T(2020, 5, 1, 12, 0, 0)
    hot = [(9, 1, 2, "4", "1", t)] * (2 * delivery.ITEM_CHUNK + 1808)
    rows = hot + [(9, 1, 1, "", "", t), (9, 1, 2, "4", "", t), (9, 1, 2, "4", "1, 5", t)]
    items = delivery.item_lists(spark.createDataFrame(rows, ORDERS)).collect()
    seqs = sorted(r.item_seq for r in items)
    assert seqs == list(range(1, len(rows) + 1))
    by_seq = {r.item_seq: (r.pizza_id, tuple(r.exclusions), tuple(r.extras)) for r in items}
    assert by_seq[1] == (1, (), ())
    assert by_seq[2] == (2, (4,), ())
    assert {by_seq[i] for i in range(3, 3 + len(hot))} == {(2, (4,), (1,))}
    assert by_seq[len(rows)] == (2, (4,), (1, 5))


def test_full_ingredient_lists_gather_no_rows(spark):
    items = spark.createDataFrame(
        [(1, 1, 1, [2, 9], [3, 3, 8]), (1, 2, 1, [], []), (2, 1, 2, [1], []), (2, 2, 7, [], [1])],
        "order_id BIGINT, item_seq INT, pizza_id INT, exclusions ARRAY<INT>, extras ARRAY<INT>",
    )
    recipes = spark.createDataFrame([(1, "Big", "3, 1, 2, 1"), (2, "Plain", "1")], "pizza_id INT, pizza_name STRING, toppings STRING")
    names = [(1, "Olives"), (2, "Ham"), (3, "Feta"), (4, None)]
    toppings = spark.createDataFrame(names, "topping_id INT, topping_name STRING")
    found = delivery.ingredient_lists_full(items, recipes, toppings)
    assert {(r.order_id, r.item_seq): r.ingredients for r in found.collect()} == {
        (1, 1): "Big: 3xFeta, 2xOlives", (1, 2): "Big: Feta, Ham, 2xOlives", (2, 1): "Plain: ",
    }
    plan = found._jdf.queryExecution().optimizedPlan()
    assert "Generate" not in plan.toString() and plan.nodeName() == "Project"
    # Rows that come twice count twice.
    twice = delivery.ingredient_lists_full(items, recipes.union(recipes), toppings.union(toppings)).collect()
    assert {r.ingredients for r in twice} == {"Big: 12xFeta, 8xOlives", "Big: 4xFeta, 4xHam, 8xOlives", "Plain: "}
