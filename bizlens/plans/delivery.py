"""Pizza delivery analyses: cleaning, order volume, runner performance, recipes and income.

Inputs, as the order systems export them:

* ``pizza_orders``: one row per pizza; identical rows are separate pizzas; the modifier lists
  ``exclusions`` and ``extras`` are comma-separated topping ids written in several styles, with
  ``''``, the text ``null`` and real NULL all meaning "no list".
* ``runner_orders``: one row per order handed to a runner (rows equal in order id are copies);
  measures are text with units (``14.8km``, ``20 mins``) or placeholders.
* ``order_ratings``, ``pizza_recipes`` and ``pizza_toppings``.

An order is delivered when its runner row has no cancellation (NULL, ``''`` or ``null``).
Recipes and toppings are bounded catalogues, broadcast after a size check. Item-level work is
shuffled by ``order_id`` once; the per-item aggregations that follow keep that partitioning.
Reports that only need counts per modifier combination aggregate to those combinations first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import (
    date_lit,
    is_missing,
    list_length,
    null_if_missing,
    number_from_text,
    padded_weekday,
    parse_id_list,
    round_ratio,
    seconds_between,
    share_pct,
    timestamp_from_text,
)
from bizlens.functions.text import DECIMAL_NUMBER_RE, TIMESTAMP_RE, WHOLE_NUMBER_RE
from bizlens.operators import broadcast_if_small, output_root, write_split, write_table
from bizlens.sources import read_table

# List price per pizza id; every other pizza costs DEFAULT_PRICE.
PRICES: Mapping[int, int] = {1: 12}
DEFAULT_PRICE = 10
EXTRA_FEE = 1
PER_KM = Decimal("0.30")
MAX_COMMENT_CHARS = 50
SIGNUP_ANCHOR = "2021-01-01"
NEW_PRODUCT_NAME = "Supreme"
# Target types of runner_orders' columns, for the audit before retyping.
RUN_TARGET_TYPES: Mapping[str, str] = {
    "order_id": "bigint",
    "runner_id": "bigint",
    "pickup_time": "timestamp",
    "distance": "decimal",
    "duration": "int",
    "cancellation": "string",
}

# Largest run of item numbers generated from one array when identical pizzas are expanded.
ITEM_CHUNK = 4096

#: Distances keep nine decimals of a km, far finer than any device reports.
_DISTANCE, _PARTS = "decimal(20,9)", 10**9
_MONEY = "decimal(18,2)"


# ---------------------------------------------------------------------------------------------
# Shared steps


def _price(pizza_id: Column, prices: Mapping[int, int] = PRICES, default: int = DEFAULT_PRICE):
    expr = F.lit(default)
    for pid, p in prices.items():
        expr = F.when(pizza_id == pid, F.lit(p)).otherwise(expr)
    return expr


def item_lists(orders: DataFrame) -> DataFrame:
    """One row per pizza with both modifier lists parsed to ``array<int>`` and an item number.

    ``item_seq`` numbers an order's rows by pizza id, then exclusions, then extras (arrays
    compare element by element, a prefix first); customer and time only break ties between rows
    that differ outside those keys. Identical rows get consecutive numbers.

    Identical pizzas of an order are first collapsed into one row with a count (map-side, before
    any shuffle), the collapsed rows are numbered with one window per order, and each count is
    expanded back into its item numbers in chunks of at most ``ITEM_CHUNK``. A block of
    identical rows, however large, is therefore never sorted or held as one array.
    """
    keys = ["pizza_id", "exclusions", "extras", "customer_id", "order_time"]
    parsed = orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        parse_id_list(F.col("exclusions")).alias("exclusions"),
        parse_id_list(F.col("extras")).alias("extras"),
        "order_time",
    )
    kinds = parsed.groupBy("order_id", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("order_id").orderBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    kinds = kinds.withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1)
    chunk = F.lit(ITEM_CHUNK)
    chunks = kinds.withColumn(
        "_c", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / chunk)))
    )
    lo = F.col("_first") + F.col("_c") * chunk
    hi = F.least(F.col("_first") + F.col("_n") - 1, lo + chunk - 1)
    return chunks.select(
        "order_id",
        F.explode(F.sequence(lo.cast("int"), hi.cast("int"))).alias("item_seq"),
        "customer_id",
        "pizza_id",
        "exclusions",
        "extras",
        "order_time",
    )


def delivered_orders(runner_orders: DataFrame) -> DataFrame:
    """Order ids whose runner row has no cancellation."""
    return runner_orders.filter(is_missing(F.col("cancellation"))).select("order_id").distinct()


def typed_runs(runner_orders: DataFrame) -> DataFrame:
    """Runner rows with placeholders as NULL, units stripped and typed measures.

    ``distance`` is in km and ``duration`` in whole minutes; each column's cleaning looks only
    at that column.
    """
    return runner_orders.select(
        "order_id",
        "runner_id",
        timestamp_from_text(F.col("pickup_time")).alias("pickup_time"),
        number_from_text(F.col("distance"), "double").alias("distance"),
        number_from_text(F.col("duration"), "int").alias("duration"),
        F.when(~is_missing(F.col("cancellation")), F.trim(F.col("cancellation"))).alias(
            "cancellation"
        ),
    )


def clean_runs(runner_orders: DataFrame) -> DataFrame:
    """Runner rows once each, cleaned and typed."""
    return typed_runs(runner_orders.distinct())


def _runs_exact(runner_orders: DataFrame) -> DataFrame:
    """Cleaned runs with distance kept as an exact decimal and a delivered flag.

    Rows equal in order id are copies, so one per id is kept. Columns that a report does not use
    are then never read, and the shuffle that removes copies also serves a join on the id.
    """
    return runner_orders.select(
        "order_id",
        "runner_id",
        timestamp_from_text(F.col("pickup_time")).alias("pickup_time"),
        number_from_text(F.col("distance"), _DISTANCE).alias("km"),
        number_from_text(F.col("duration"), "int").alias("duration"),
        is_missing(F.col("cancellation")).alias("delivered"),
    ).dropDuplicates(["order_id"])


def _per_order(orders: DataFrame) -> DataFrame:
    """Pizza rows reduced to one row per order: time, customer and item count."""
    return orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("items"),
    )


def _speed_kmh(km: Column, minutes: Column) -> Column:
    """km x 60 / minutes rounded to 2 places from exact values; NULL for 0 or NULL minutes."""
    return round_ratio(
        (km * F.lit(_PARTS)).cast("decimal(38,0)") * F.lit(60),
        F.when(minutes > 0, minutes.cast("bigint") * F.lit(_PARTS)),
        2,
    )


def recipe_rows(recipes: DataFrame) -> DataFrame:
    """One row per product and recipe topping id, with its position in the written list."""
    return recipes.select(
        "pizza_id",
        "pizza_name",
        F.posexplode(parse_id_list(F.col("toppings"))).alias("pos", "topping_id"),
    )


def _toppings(toppings: DataFrame) -> DataFrame:
    return broadcast_if_small(toppings.select("topping_id", "topping_name"))


def _combos(orders: DataFrame) -> DataFrame:
    """Distinct (pizza, raw exclusions, raw extras) combinations with their row counts."""
    return orders.groupBy("pizza_id", "exclusions", "extras").agg(F.count(F.lit(1)).alias("n"))


def _bag(recipe_ids: Column, exclusions: Column, extras: Column) -> Column:
    """Recipe ids minus every excluded id, plus each extra listing (a bag)."""
    kept = F.filter(recipe_ids, lambda x: ~F.array_contains(exclusions, x))
    return F.concat(kept, extras)


def _recipe_arrays(recipes: DataFrame) -> DataFrame:
    return broadcast_if_small(
        recipes.select("pizza_id", "pizza_name", parse_id_list(F.col("toppings")).alias("rids"))
    )


# ---------------------------------------------------------------------------------------------
# Cleaning and table preparation


def clean_orders(orders: DataFrame) -> DataFrame:
    """Placeholder modifier lists ('' and 'null', any case, spaces ignored) become NULL."""
    return orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        null_if_missing(F.col("exclusions")).alias("exclusions"),
        null_if_missing(F.col("extras")).alias("extras"),
        "order_time",
    )


def split_modifiers(orders: DataFrame) -> DataFrame:
    """The first two exclusion ids and first two extra ids as integer columns."""
    ex = parse_id_list(F.col("exclusions"))
    xt = parse_id_list(F.col("extras"))
    return orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        "order_time",
        F.get(ex, 0).alias("exclusions"),
        F.get(ex, 1).alias("exclusions_2"),
        F.get(xt, 0).alias("extras"),
        F.get(xt, 1).alias("extras_2"),
    )


def _valid_literal(c: Column, target: str) -> Column:
    t = F.trim(c, F.lit(" \t\n\r\f\v"))
    if target in ("bigint", "int"):
        return t.rlike(WHOLE_NUMBER_RE) & t.try_cast(target).isNotNull()
    if target == "decimal":
        return t.rlike(DECIMAL_NUMBER_RE)
    if target == "timestamp":
        return t.rlike(TIMESTAMP_RE) & t.try_cast("timestamp_ntz").isNotNull()
    return F.lit(True)


def type_audit(df: DataFrame, targets: Mapping[str, str] = RUN_TARGET_TYPES) -> DataFrame:
    """Per column: stored type, NULL count and values that cannot be read as the target type.

    All counts come from one pass over the table; values are judged as stored.
    """
    stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = []
    for name in df.columns:
        c = F.col(name)
        target = targets.get(name, stored[name])
        if stored[name] == "string":
            bad = c.isNotNull() & ~_valid_literal(c, target)
        elif stored[name] == target:
            bad = F.lit(False)
        else:
            bad = c.isNotNull() & c.try_cast(target).isNull()
        aggs += [F.count_if(c.isNull()).alias(f"{name}__n"), F.count_if(bad).alias(f"{name}__u")]
    per_column = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(stored[name]).alias("data_type"),
                F.col(f"{name}__n").alias("null_count"),
                F.col(f"{name}__u").alias("uncastable_count"),
            )
            for name in df.columns
        ]
    )
    return df.agg(*aggs).select(F.inline(per_column))


def rating_validity(ratings: DataFrame) -> Column:
    """Rating 1 to 5 or NULL, and comment NULL or at most 50 characters; never NULL."""
    rating_ok = F.col("rating").isNull() | F.col("rating").between(1, 5)
    comment_ok = F.col("comment").isNull() | (F.length("comment") <= MAX_COMMENT_CHARS)
    return F.coalesce(rating_ok & comment_ok, F.lit(False))


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """Every rating row with ``is_valid``."""
    return ratings.select("rating_id", "order_id", "rating", "comment",
                          rating_validity(ratings).alias("is_valid"))


# ---------------------------------------------------------------------------------------------
# Volume and changes


def item_count(orders: DataFrame) -> DataFrame:
    """Pizzas ordered, cancelled orders included."""
    return orders.agg(F.count(F.lit(1)).alias("items"))


def order_count(orders: DataFrame) -> DataFrame:
    """Distinct orders placed."""
    return orders.agg(F.count_distinct("order_id").alias("orders"))


def runs_by_runner(runner_orders: DataFrame) -> DataFrame:
    """Orders with a pickup time per runner."""
    return (
        runner_orders.filter(~is_missing(F.col("pickup_time")))
        .groupBy("runner_id")
        .agg(F.count_distinct("order_id").alias("runs"))
    )


def _delivered_items(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    return orders.join(delivered_orders(runner_orders), "order_id", "left_semi")


def items_by_product(orders: DataFrame, runner_orders: DataFrame, recipes: DataFrame) -> DataFrame:
    """Delivered pizzas per product listed in the recipes."""
    per_product = (
        _delivered_items(orders, runner_orders)
        .groupBy("pizza_id")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    names = broadcast_if_small(recipes.select("pizza_id", "pizza_name"))
    return per_product.join(names, "pizza_id").select("pizza_id", "pizza_name", "items")


def customer_mix(orders: DataFrame, recipes: DataFrame) -> DataFrame:
    """Pizzas ordered per customer and product, cancelled orders included."""
    per_pizza = orders.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("items"))
    names = broadcast_if_small(recipes.select("pizza_id", "pizza_name"))
    return (
        per_pizza.join(names, "pizza_id")
        .groupBy("customer_id", "pizza_name")
        .agg(F.sum("items").cast("bigint").alias("items"))
    )


def largest_orders(orders: DataFrame, runner_orders: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` delivered orders with the most pizzas, ties to the smaller order id."""
    per_order = (
        _delivered_items(orders, runner_orders)
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    return per_order.orderBy(F.col("items").desc(), F.col("order_id")).limit(k)


def change_counts(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered pizzas per customer without and with any modifier."""
    plain = is_missing(F.col("exclusions")) & is_missing(F.col("extras"))
    return (
        _delivered_items(orders, runner_orders)
        .groupBy("customer_id")
        .agg(F.count_if(plain).alias("unchanged"), F.count_if(~plain).alias("changed"))
    )


def both_changes(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered pizzas with both an exclusion and an extra."""
    both = ~is_missing(F.col("exclusions")) & ~is_missing(F.col("extras"))
    return _delivered_items(orders, runner_orders).agg(F.count_if(both).alias("items"))


def hourly_volume(orders: DataFrame) -> DataFrame:
    """Pizzas per hour of day of the (zoneless) order time."""
    return orders.groupBy(F.hour("order_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("items")
    )


def weekday_volume(orders: DataFrame) -> DataFrame:
    """Pizzas per weekday, named in lower case and padded to 9 characters."""
    return orders.groupBy(padded_weekday(F.col("order_time")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("items")
    )


def weekly_signups(registrations: DataFrame) -> DataFrame:
    """Registrations per ISO week number."""
    return registrations.groupBy(
        F.weekofyear("registration_date").alias("week")
    ).agg(F.count(F.lit(1)).alias("signups"))


def weekly_signups_anchored(registrations: DataFrame, anchor: str = SIGNUP_ANCHOR) -> DataFrame:
    """Registrations per seven-day period counted from ``anchor``, numbered from 1.

    Days before the anchor fall in periods 0, -1, ...
    """
    period = (F.floor(F.datediff("registration_date", date_lit(anchor)) / 7) + 1).cast("int")
    return registrations.groupBy(period.alias("week")).agg(F.count(F.lit(1)).alias("signups"))


# ---------------------------------------------------------------------------------------------
# Runner performance


def _gaps(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per order with a readable pickup: runner, delivered flag, item count and gap seconds."""
    runs = _runs_exact(runner_orders).filter(F.col("pickup_time").isNotNull())
    per_order = orders.groupBy("order_id", "order_time").agg(F.count(F.lit(1)).alias("items"))
    return per_order.join(runs, "order_id").withColumn(
        "secs", seconds_between(F.col("order_time"), F.col("pickup_time"))
    )


def pickup_minutes(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes per runner, each pizza weighting its order."""
    return (
        _gaps(orders, runner_orders)
        .groupBy("runner_id")
        .agg(
            round_ratio(F.sum(F.col("secs") * F.col("items")), F.sum("items") * 60, 2).alias(
                "avg_minutes"
            )
        )
    )


def pickup_minutes_per_order(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes per runner, each order once."""
    per_order = _per_order(orders).select("order_id", "order_time")
    runs = _runs_exact(runner_orders).filter(F.col("pickup_time").isNotNull())
    gaps = per_order.join(runs, "order_id").withColumn(
        "secs", seconds_between(F.col("order_time"), F.col("pickup_time"))
    )
    return gaps.groupBy("runner_id").agg(
        round_ratio(F.sum("secs"), F.count(F.lit(1)) * 60, 2).alias("avg_minutes")
    )


def prep_by_size(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes of delivered orders, by number of pizzas in the order."""
    per_order = _per_order(orders)
    runs = _runs_exact(runner_orders).filter(F.col("delivered") & F.col("pickup_time").isNotNull())
    gaps = per_order.join(runs, "order_id").withColumn(
        "secs", seconds_between(F.col("order_time"), F.col("pickup_time"))
    )
    return gaps.groupBy("items").agg(
        round_ratio(F.sum("secs"), F.count(F.lit(1)) * 60, 2).alias("avg_minutes")
    )


def _delivered_distance(runner_orders: DataFrame) -> DataFrame:
    return _runs_exact(runner_orders).filter(
        F.col("delivered") & F.col("km").isNotNull()
    ).select("order_id", "km")


def customer_distance(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean delivered distance per customer, each pizza weighting its order; 2 places."""
    per_customer_order = orders.groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("items")
    )
    d = per_customer_order.join(_delivered_distance(runner_orders), "order_id")
    parts = (F.col("km") * F.lit(_PARTS)).cast("decimal(38,0)")
    return d.groupBy("customer_id").agg(
        round_ratio(F.sum(parts * F.col("items")), F.sum("items") * _PARTS, 2).alias("avg_km")
    )


def customer_distance_per_order(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean delivered distance per customer, each order once; 2 places."""
    order_customers = orders.select("order_id", "customer_id").distinct()
    d = order_customers.join(_delivered_distance(runner_orders), "order_id")
    parts = (F.col("km") * F.lit(_PARTS)).cast("decimal(38,0)")
    return d.groupBy("customer_id").agg(
        round_ratio(F.sum(parts), F.count(F.lit(1)) * _PARTS, 2).alias("avg_km")
    )


def duration_range(runner_orders: DataFrame) -> DataFrame:
    """Longest minus shortest present duration, in minutes."""
    minutes = number_from_text(F.col("duration"), "int")
    return runner_orders.agg((F.max(minutes) - F.min(minutes)).cast("int").alias("range_minutes"))


def speed(runner_orders: DataFrame) -> DataFrame:
    """Speed in km/h of each delivered run with both measures; NULL for a zero duration."""
    runs = _runs_exact(runner_orders).filter(
        F.col("delivered") & F.col("km").isNotNull() & F.col("duration").isNotNull()
    )
    return runs.select(
        "runner_id",
        "order_id",
        "duration",
        F.col("km").cast("double").alias("distance"),
        _speed_kmh(F.col("km"), F.col("duration")).alias("speed_kmh"),
    )


def success_rate(runner_orders: DataFrame) -> DataFrame:
    """Delivered runs as a percentage of each runner's runs, unrounded."""
    runs = _runs_exact(runner_orders)
    return runs.groupBy("runner_id").agg(
        share_pct(F.count_if("delivered"), F.count(F.lit(1))).alias("success_pct")
    )


def _chosen_ratings(ratings: DataFrame) -> DataFrame:
    """Per order, the rating of its valid rating row with the largest rating id."""
    return (
        ratings.filter(rating_validity(ratings))
        .groupBy("order_id")
        .agg(F.max_by("rating", "rating_id").alias("rating"))
    )


def runner_scorecard(runner_orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per runner: runs, delivered runs, success rate, mean speed and mean customer rating."""
    runs = _runs_exact(runner_orders).join(_chosen_ratings(ratings), "order_id", "left")
    timed = F.col("delivered") & F.col("km").isNotNull() & (F.col("duration") > 0)
    kmh = F.col("km").cast("double") * 60 / F.col("duration")
    return runs.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("delivered").alias("delivered"),
        share_pct(F.count_if("delivered"), F.count(F.lit(1))).alias("success_pct"),
        F.avg(F.when(timed, kmh)).alias("avg_speed_kmh"),
        F.avg(F.when(F.col("delivered"), F.col("rating")).cast("double")).alias("avg_rating"),
    )


def order_summary(orders: DataFrame, runner_orders: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per delivered order with a valid rating and at least one pizza."""
    runs = _runs_exact(runner_orders).filter("delivered")
    per_order = _per_order(orders)
    joined = per_order.join(runs, "order_id").join(_chosen_ratings(ratings), "order_id")
    return joined.select(
        "customer_id",
        "order_id",
        "runner_id",
        "rating",
        "order_time",
        "pickup_time",
        round_ratio(seconds_between(F.col("order_time"), F.col("pickup_time")), 60, 2).alias(
            "wait_minutes"
        ),
        "duration",
        _speed_kmh(F.col("km"), F.col("duration")).alias("speed_kmh"),
        "items",
    )


# ---------------------------------------------------------------------------------------------
# Recipes, labels and ingredients


def recipe_ids(recipes: DataFrame) -> DataFrame:
    """One row per product and topping id of its recipe."""
    return recipe_rows(recipes).select("pizza_id", "topping_id")


def recipe_text(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each product's topping names in recipe order, joined by ', '; unknown ids skipped."""
    rows = recipe_rows(recipes).join(_toppings(toppings), "topping_id", "left")
    named = F.when(F.col("topping_name").isNotNull(), F.struct("pos", "topping_name"))
    return (
        recipes.select("pizza_id", "pizza_name")
        .join(rows.select("pizza_id", named.alias("_t")), "pizza_id", "left")
        .groupBy("pizza_id", "pizza_name")
        .agg(F.array_sort(F.collect_list("_t")).alias("_ts"))
        .select(
            "pizza_name",
            F.array_join(F.transform("_ts", lambda t: t["topping_name"]), ", ").alias(
                "ingredients"
            ),
        )
    )


def _top_modifiers(orders: DataFrame, toppings: DataFrame, column: str, k: int) -> DataFrame:
    per_list = orders.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    ids = per_list.select(F.explode(parse_id_list(F.col(column))).alias("topping_id"), "n")
    counts = (
        ids.join(_toppings(toppings), "topping_id")
        .groupBy("topping_name")
        .agg(F.sum("n").cast("bigint").alias("times"))
    )
    return counts.orderBy(F.col("times").desc(), F.col("topping_name")).limit(k)


def top_extras(orders: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most added toppings, ties to the smaller name."""
    return _top_modifiers(orders, toppings, "extras", k)


def top_exclusions(orders: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most removed toppings, ties to the smaller name."""
    return _top_modifiers(orders, toppings, "exclusions", k)


def item_labels(orders: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """A label per pizza from its first two exclusions and extras.

    The four slot names come from four lookups in the broadcast topping table.
    """
    slots = split_modifiers(orders).join(
        broadcast_if_small(recipes.select("pizza_id", "pizza_name")), "pizza_id"
    )
    names = _toppings(toppings)
    for slot, out in (("exclusions", "e1"), ("exclusions_2", "e2"), ("extras", "x1"),
                      ("extras_2", "x2")):
        lookup = names.select(F.col("topping_id").alias(slot), F.col("topping_name").alias(out))
        slots = slots.join(lookup, slot, "left")
    e1, e2, x1, x2 = (F.col(c) for c in ("e1", "e2", "x1", "x2"))
    n = F.col("pizza_name")
    has = {c: F.col(c).isNotNull() for c in ("e1", "e2", "x1", "x2")}
    label = (
        F.when(has["e1"] & ~has["x1"] & ~has["e2"], F.concat(n, F.lit(" - Exclude "), e1))
        .when(has["e1"] & has["e2"] & ~has["x1"], F.concat(n, F.lit(" - Exclude "), e1, F.lit(", "), e2))
        .when(
            has["e1"] & has["x1"] & ~has["e2"] & ~has["x2"],
            F.concat(n, F.lit(" - Exclude "), e1, F.lit(", - Extra "), x1),
        )
        .when(~has["e1"] & has["x1"] & ~has["x2"], F.concat(n, F.lit(" - Extra "), x1))
        .when(~has["e1"] & has["x1"] & has["x2"], F.concat(n, F.lit(" - Extra "), x1, F.lit(", "), x2))
        .when(
            has["e1"] & has["e2"] & has["x1"] & has["x2"],
            F.concat(n, F.lit(" - Exclude "), e1, F.lit(", "), e2, F.lit(", - Extra "), x1,
                     F.lit(", "), x2),
        )
        .otherwise(n)
    )
    return slots.select(
        "pizza_name",
        e1.alias("exclusion_1"),
        e2.alias("exclusion_2"),
        x1.alias("extra_1"),
        x2.alias("extra_2"),
        label.alias("label"),
    )


def _named_items(items: DataFrame, recipes: DataFrame) -> DataFrame:
    return items.join(broadcast_if_small(recipes.select("pizza_id", "pizza_name")), "pizza_id")


def item_labels_full(items: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """``Name - Exclude a, b - Extra c`` naming every known modifier in written order.

    The modifiers of each item are exploded (keeping items without any), named through the
    broadcast topping table and gathered back per item; the regrouping keeps the item table's
    partitioning by order id.
    """
    mods = F.concat(
        F.transform("exclusions", lambda x, i: F.struct(F.lit(0).alias("kind"), i.alias("pos"),
                                                         x.alias("topping_id"))),
        F.transform("extras", lambda x, i: F.struct(F.lit(1).alias("kind"), i.alias("pos"),
                                                     x.alias("topping_id"))),
    )
    exploded = _named_items(items, recipes).select(
        "order_id", "item_seq", "pizza_name", F.explode_outer(mods).alias("m")
    )
    named = exploded.join(
        _toppings(toppings).withColumnRenamed("topping_id", "_tid"),
        F.col("m.topping_id") == F.col("_tid"),
        "left",
    )
    entry = F.when(
        F.col("topping_name").isNotNull(),
        F.struct(F.col("m.kind").alias("kind"), F.col("m.pos").alias("pos"), "topping_name"),
    )
    gathered = named.groupBy("order_id", "item_seq", "pizza_name").agg(
        F.array_sort(F.collect_list(entry)).alias("_ms")
    )

    def part(kind: int, title: str) -> Column:
        names = F.transform(F.filter("_ms", lambda m: m["kind"] == kind), lambda m: m["topping_name"])
        return F.when(F.size(names) > 0, F.concat(F.lit(title), F.array_join(names, ", ")))

    return gathered.select(
        "order_id",
        "item_seq",
        F.concat_ws("", F.col("pizza_name"), part(0, " - Exclude "), part(1, " - Extra ")).alias(
            "label"
        ),
    )


def item_ingredients(items: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per pizza and known recipe topping: '2x' + name if added, '' if removed, else
    the name. Extras outside the recipe give no row."""
    rows = broadcast_if_small(recipe_rows(recipes).join(_toppings(toppings), "topping_id"))
    joined = items.join(rows, "pizza_id")
    token = (
        F.when(F.array_contains("extras", F.col("topping_id")), F.concat(F.lit("2x"), "topping_name"))
        .when(F.array_contains("exclusions", F.col("topping_id")), F.lit(""))
        .otherwise(F.col("topping_name"))
    )
    return joined.select(
        "order_id", "item_seq", "pizza_name", "topping_id", "topping_name", token.alias("token")
    )


def ingredient_lists(ingredients: DataFrame) -> DataFrame:
    """``Name: `` and the non-empty tokens in byte order joined by ', ' (so '2x' ones lead)."""
    tokens = F.array_sort(F.collect_list(F.when(F.col("token") != "", F.col("token"))))
    return ingredients.groupBy("order_id", "item_seq", "pizza_name").agg(
        tokens.alias("_t")
    ).select(
        "order_id",
        "item_seq",
        F.concat(F.col("pizza_name"), F.lit(": "), F.array_join("_t", ", ")).alias("ingredients"),
    )


def ingredient_totals(orders: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Rows per non-empty ingredient token over all pizzas; '2x' tokens count twice.

    Tokens depend only on (pizza, exclusions, extras), so the pizzas are first reduced to those
    combinations with a count and the tokens are weighted by it.
    """
    combos = _combos(orders).select(
        "pizza_id",
        parse_id_list(F.col("exclusions")).alias("exclusions"),
        parse_id_list(F.col("extras")).alias("extras"),
        "n",
    )
    rows = broadcast_if_small(recipe_rows(recipes).join(_toppings(toppings), "topping_id"))
    joined = combos.join(rows, "pizza_id")
    token = (
        F.when(F.array_contains("extras", F.col("topping_id")), F.concat(F.lit("2x"), "topping_name"))
        .when(F.array_contains("exclusions", F.col("topping_id")), F.lit(""))
        .otherwise(F.col("topping_name"))
    )
    weight = F.when(token.startswith("2x"), F.col("n") * 2).otherwise(F.col("n"))
    return (
        joined.select(token.alias("token"), weight.alias("w"))
        .filter(F.col("token") != "")
        .groupBy("token")
        .agg(F.sum("w").cast("bigint").alias("quantity"))
    )


def _names_by_id(toppings: DataFrame) -> Column:
    """The topping table as one map from an id to its names, each with its number of rows."""
    names = (
        toppings.filter(F.col("topping_id").isNotNull() & F.col("topping_name").isNotNull())
        .groupBy("topping_id", "topping_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("topping_id")
        .agg(F.collect_list(F.struct("topping_name", "rows")).alias("names"))
    )
    return names.agg(F.map_from_entries(F.collect_list(F.struct("topping_id", "names")))).scalar()


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it for every element."""
    return F.get(F.transform(F.array(value), body), 0)


def _counted(ids: Column, names: Column) -> Column:
    """Name and text ('Ham', '2xHam') of each distinct known id in a sorted array, by name."""

    def entries(ids: Column, ends: Column) -> Column:
        def named(end: Column, i: Column) -> Column:
            listed = end - F.coalesce(F.get(ends, i - 1), F.lit(0))

            def entry(t: Column) -> Column:
                n, name = listed * t["rows"], t["topping_name"]
                text = F.when(n > 1, F.concat(n.cast("string"), F.lit("x"), name)).otherwise(name)
                return F.struct(name.alias("topping_name"), text.alias("text"))

            return F.transform(names[F.get(ids, end - 1)], entry)

        return F.array_sort(F.flatten(F.array_compact(F.transform(ends, named))))

    ends = lambda ids: F.array_compact(
        F.transform(ids, lambda x, i: F.when(~x.eqNullSafe(F.get(ids, i + 1)), i + 1))
    )
    return _with(ids, lambda ids: _with(ends(ids), lambda ends: entries(ids, ends)))


def ingredient_lists_full(items: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """``Name: `` then the true ingredients (recipe minus exclusions plus extras) sorted by
    name, with counts such as '2xHam' for toppings used more than once.

    Each list is written from its item's own row, with names from a map of the topping catalogue,
    so ingredients never become rows that must be gathered again.
    """
    # Rows that repeat a product add to its counts.
    products = broadcast_if_small(
        recipes.select("pizza_id", "pizza_name", parse_id_list(F.col("toppings")).alias("rids"))
        .groupBy("pizza_id", "pizza_name")
        .agg(F.flatten(F.collect_list("rids")).alias("rids"), F.count(F.lit(1)).cast("int").alias("rows"))
        .withColumn("names", _names_by_id(toppings))
    )
    extras = F.flatten(F.array_repeat(F.col("extras"), F.col("rows")))
    bag = F.sort_array(_bag(F.col("rids"), F.col("exclusions"), extras))
    texts = F.transform(_counted(bag, F.col("names")), lambda e: e["text"])
    return items.join(products, "pizza_id").select(
        "order_id",
        "item_seq",
        F.concat(F.col("pizza_name"), F.lit(": "), F.array_join(texts, ", ")).alias("ingredients"),
    )


def ingredient_totals_delivered(
    orders: DataFrame, runner_orders: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Total quantity of each topping used in delivered pizzas (recipe minus exclusions plus
    extras), computed per modifier combination and weighted by its count."""
    combos = _combos(_delivered_items(orders, runner_orders)).join(
        _recipe_arrays(recipes), "pizza_id"
    )
    bag = _bag(F.col("rids"), parse_id_list(F.col("exclusions")), parse_id_list(F.col("extras")))
    return (
        combos.select(F.explode(bag).alias("topping_id"), "n")
        .join(_toppings(toppings), "topping_id")
        .groupBy("topping_name")
        .agg(F.sum("n").cast("bigint").alias("quantity"))
    )


def add_product(
    recipes: DataFrame,
    toppings: DataFrame,
    new_id: int | None = None,
    new_name: str = NEW_PRODUCT_NAME,
    new_toppings: str | None = None,
) -> DataFrame:
    """The catalogue with a product added, replacing any product with the same id.

    Defaults: the next free id, and every known topping id in ascending order.
    """
    pid = F.lit(new_id) if new_id is not None else recipes.agg(F.max("pizza_id") + 1).scalar()
    if new_toppings is not None:
        tops = F.lit(new_toppings)
    else:
        ids = F.array_sort(F.collect_list("topping_id"))
        tops = toppings.agg(
            F.array_join(F.transform(ids, lambda i: i.cast("string")), ", ")
        ).scalar()
    new_row = recipes.sparkSession.range(1).select(
        pid.cast("int").alias("pizza_id"), F.lit(new_name).alias("pizza_name"), tops.alias("toppings")
    )
    kept = recipes.filter(~F.col("pizza_id").eqNullSafe(pid.cast("int")))
    return kept.select("pizza_id", "pizza_name", "toppings").unionByName(new_row)


# ---------------------------------------------------------------------------------------------
# Income


def _order_totals(orders: DataFrame) -> DataFrame:
    """Per order: list price total, extras listed and pizza count."""
    return orders.groupBy("order_id").agg(
        F.sum(_price(F.col("pizza_id"))).alias("price"),
        F.sum(list_length(F.col("extras"))).alias("extras"),
        F.count(F.lit(1)).alias("items"),
    )


def revenue(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """List-price income from delivered pizzas."""
    totals = _order_totals(orders).join(delivered_orders(runner_orders), "order_id", "left_semi")
    return totals.agg(F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("income"))


def revenue_with_extras(
    orders: DataFrame, runner_orders: DataFrame, extra_fee: int = EXTRA_FEE
) -> DataFrame:
    """Income from delivered pizzas with a flat fee per extra listed."""
    totals = _order_totals(orders).join(delivered_orders(runner_orders), "order_id", "left_semi")
    return totals.agg(
        F.coalesce(F.sum(F.col("price") + F.col("extras") * extra_fee), F.lit(0))
        .cast("bigint")
        .alias("income")
    )


def _net(income: Column, km_cost: Column) -> Column:
    return F.round(
        income.cast("decimal(20,2)") - km_cost.cast("decimal(24,9)") * F.lit(PER_KM), 2
    ).cast(_MONEY)


def net_income(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered income minus the per-km fee, paid once per pizza (as the books compute it)."""
    runs = _runs_exact(runner_orders).filter("delivered").select("order_id", "km")
    totals = _order_totals(orders).join(runs, "order_id")
    km = F.coalesce(F.col("km"), F.lit(0).cast(_DISTANCE))
    return totals.agg(
        _net(F.coalesce(F.sum("price"), F.lit(0)),
             F.coalesce(F.sum(km * F.col("items").cast("int")), F.lit(0))).alias("income")
    )


def net_income_per_trip(orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered income minus the per-km fee, each trip paid once."""
    runs = _runs_exact(runner_orders).filter("delivered").select("order_id", "km")
    totals = _order_totals(orders).join(runs, "order_id")
    km = F.coalesce(F.col("km"), F.lit(0).cast(_DISTANCE))
    return totals.agg(
        _net(F.coalesce(F.sum("price"), F.lit(0)), F.coalesce(F.sum(km), F.lit(0))).alias("income")
    )


def _hour_of(moment: Column) -> Column:
    return moment - F.make_dt_interval(mins=F.minute(moment), secs=F.second(moment))


def fleet_demand(runner_orders: DataFrame) -> DataFrame:
    """Runs under way in every hour, and the most at any one moment of it.

    Runs that start or end in the same second are added up first, so the running count of an hour
    passes over 3,600 rows at most.
    """
    end = F.col("pickup_time") + F.make_dt_interval(mins=F.col("duration"))
    runs = (
        clean_runs(runner_orders)
        .filter("cancellation IS NULL AND pickup_time IS NOT NULL AND duration > 0")
        .select("runner_id", "pickup_time", end.alias("_end"))
    )
    last = _hour_of(F.col("_end") - F.make_dt_interval(secs=F.lit(1)))
    hours = F.sequence(_hour_of(F.col("pickup_time")), last, F.expr("interval 1 hour"))
    hourly = runs.withColumn("hour_start", F.explode(hours))
    counts = hourly.groupBy("hour_start").agg(
        F.count_if(F.col("pickup_time") >= F.col("hour_start")).alias("pickups"),
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("runner_id").alias("runners"),
    )
    change = lambda moment, by: F.struct(moment.alias("moment"), F.lit(by).alias("by"))
    changes = (
        hourly.select(
            "hour_start",
            F.inline(F.array(
                change(F.greatest("pickup_time", "hour_start"), 1), change(F.col("_end"), -1)
            )),
        )
        .groupBy("hour_start", "moment")
        .agg(F.sum("by").alias("by"))
    )
    # An end after the hour comes last in it and cannot raise the peak.
    w = Window.partitionBy("hour_start").orderBy("moment")
    peaks = (
        changes.withColumn("_running", F.sum("by").over(w))
        .groupBy("hour_start")
        .agg(F.max("_running").alias("peak"))
    )
    return counts.join(peaks, "hour_start").select(
        "hour_start", "pickups", "runs", "runners", "peak"
    )


# ---------------------------------------------------------------------------------------------
# Jobs


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pizza_orders")


def _runners(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runner_orders")


def _recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pizza_recipes")


def _toppings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pizza_toppings")


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_ratings")


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_lists(_orders(spark, data_dir))


def table_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_audit(_runners(spark, data_dir))


def delivery_clean_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned order items over any earlier copy and return them."""
    path = f"{output_root(spark, out_dir)}/pizza_orders_clean"
    return write_table(clean_orders(_orders(spark, data_dir)), path)


def delivery_item_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the item table that later delivery jobs read, and return it."""
    path = f"{output_root(spark, out_dir)}/pizza_items"
    return write_table(_items(spark, data_dir), path)


def delivery_split_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_modifiers(_orders(spark, data_dir))


def delivery_clean_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the typed runs table over any earlier copy and return it."""
    path = f"{output_root(spark, out_dir)}/runner_runs"
    return write_table(clean_runs(_runners(spark, data_dir)), path)


def delivery_validate_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid ratings and a quarantine of rejected ones; return every row with its flag."""
    ratings = _ratings(spark, data_dir)
    path = f"{output_root(spark, out_dir)}/order_ratings_checked"
    valid, rejected = write_split(ratings, path, rating_validity(ratings), "valid", "quarantine")
    return valid.withColumn("is_valid", F.lit(True)).unionByName(
        rejected.withColumn("is_valid", F.lit(False))
    )


def delivery_order_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the order summary table and return it."""
    path = f"{output_root(spark, out_dir)}/order_summary"
    summary = order_summary(
        _orders(spark, data_dir), _runners(spark, data_dir), _ratings(spark, data_dir)
    )
    return write_table(summary, path)


def delivery_add_product(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_id: int | None = None,
    new_name: str = NEW_PRODUCT_NAME,
    new_toppings: str | None = None,
) -> DataFrame:
    """Write the catalogue with the new product as the current version and return it."""
    path = f"{output_root(spark, out_dir)}/pizza_catalogue"
    catalogue = add_product(
        _recipes(spark, data_dir), _toppings_table(spark, data_dir), new_id, new_name, new_toppings
    )
    return write_table(catalogue, path)


def delivery_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_count(_orders(spark, data_dir))


def delivery_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_count(_orders(spark, data_dir))


def delivery_runs_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs_by_runner(_runners(spark, data_dir))


def delivery_items_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_by_product(
        _orders(spark, data_dir), _runners(spark, data_dir), _recipes(spark, data_dir)
    )


def delivery_customer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_mix(_orders(spark, data_dir), _recipes(spark, data_dir))


def delivery_largest_order(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return largest_orders(_orders(spark, data_dir), _runners(spark, data_dir), k)


def delivery_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_counts(_orders(spark, data_dir), _runners(spark, data_dir))


def delivery_both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return both_changes(_orders(spark, data_dir), _runners(spark, data_dir))


def delivery_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_volume(_orders(spark, data_dir))


def delivery_weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_volume(_orders(spark, data_dir))


def delivery_weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_signups(read_table(spark, data_dir, "runners"))


def delivery_weekly_signups_anchored(
    spark: SparkSession, data_dir: str, anchor: str = SIGNUP_ANCHOR
) -> DataFrame:
    return weekly_signups_anchored(read_table(spark, data_dir, "runners"), anchor)


def delivery_pickup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_minutes(_orders(spark, data_dir), _runners(spark, data_dir))


def delivery_pickup_minutes_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_minutes_per_order(_orders(spark, data_dir), _runners(spark, data_dir))


def delivery_prep_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep_by_size(_orders(spark, data_dir), _runners(spark, data_dir))


def delivery_customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_distance(_orders(spark, data_dir), _runners(spark, data_dir))


def delivery_customer_distance_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_distance_per_order(_orders(spark, data_dir), _runners(spark, data_dir))


def delivery_duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_range(_runners(spark, data_dir))


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed(_runners(spark, data_dir))


def delivery_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return success_rate(_runners(spark, data_dir))


def delivery_runner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return runner_scorecard(_runners(spark, data_dir), _ratings(spark, data_dir))


def delivery_recipe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipe_ids(_recipes(spark, data_dir))


def delivery_recipe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipe_text(_recipes(spark, data_dir), _toppings_table(spark, data_dir))


def delivery_top_extra(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return top_extras(_orders(spark, data_dir), _toppings_table(spark, data_dir), k)


def delivery_top_exclusion(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return top_exclusions(_orders(spark, data_dir), _toppings_table(spark, data_dir), k)


def delivery_item_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_labels(
        _orders(spark, data_dir), _recipes(spark, data_dir), _toppings_table(spark, data_dir)
    )


def delivery_item_labels_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_labels_full(
        _items(spark, data_dir), _recipes(spark, data_dir), _toppings_table(spark, data_dir)
    )


def delivery_item_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_ingredients(
        _items(spark, data_dir), _recipes(spark, data_dir), _toppings_table(spark, data_dir)
    )


def delivery_ingredient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    ingredients = item_ingredients(
        _items(spark, data_dir), _recipes(spark, data_dir), _toppings_table(spark, data_dir)
    )
    return ingredient_lists(ingredients)


def delivery_ingredient_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredient_totals(
        _orders(spark, data_dir), _recipes(spark, data_dir), _toppings_table(spark, data_dir)
    )


def delivery_ingredient_lists_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredient_lists_full(
        _items(spark, data_dir), _recipes(spark, data_dir), _toppings_table(spark, data_dir)
    )


def delivery_ingredient_totals_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingredient_totals_delivered(
        _orders(spark, data_dir),
        _runners(spark, data_dir),
        _recipes(spark, data_dir),
        _toppings_table(spark, data_dir),
    )


def delivery_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue(_orders(spark, data_dir), _runners(spark, data_dir))


def delivery_revenue_with_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_with_extras(_orders(spark, data_dir), _runners(spark, data_dir))


def delivery_net_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_income(_orders(spark, data_dir), _runners(spark, data_dir))


def delivery_net_income_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_income_per_trip(_orders(spark, data_dir), _runners(spark, data_dir))


def delivery_fleet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_demand(_runners(spark, data_dir))
