"""Diner loyalty analyses: spend, visits, favourites, membership timing and points.

Inputs: ``diner_sales`` (one row per item bought; identical rows are real repeat purchases; a
NULL customer is an anonymous walk-in), ``diner_menu`` (a small catalogue) and ``diner_members``
(join dates, with repeated rows and second, later joins).

The menu is a bounded catalogue and is broadcast after a size check. Per-customer ordering never
runs over a customer's raw sales: sales are first reduced to (customer, day) or (customer,
product) rows, so a customer with a large share of all sales stays cheap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import date_lit
from bizlens.operators import broadcast_if_small, drop_unmatched_if_small, is_small, output_root, write_table
from bizlens.sources import read_table

POINTS_RATE = 10
BONUS_MULTIPLIER = 2
BONUS_PRODUCTS = ("sushi",)
PROMO_DAYS = 7
PERIOD_DAYS = 30
PROMO_CUTOFF = dt.date(2021, 1, 31)


# ---------------------------------------------------------------------------------------------
# Shared steps


def menu_sales(sales: DataFrame, menu: DataFrame, with_customer: bool = True) -> DataFrame:
    """Sales of products on the menu, with name and price; repeated rows kept.

    Sales with a NULL or unknown product are dropped, and so are anonymous sales unless
    ``with_customer`` is false.
    """
    s = sales.filter(F.col("customer_id").isNotNull()) if with_customer else sales
    return s.join(broadcast_if_small(menu), "product_id")


def first_join_dates(members: DataFrame) -> DataFrame:
    """Each member's earliest join date."""
    return members.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))


def _member_sales(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Members' sales with their join date and the number ``sold`` that a row stands for.

    A small register is broadcast, and each sale stays a row of its own. Against a larger one, sales
    are first counted per customer, day and product, so a busy customer brings few rows to the join.
    """
    joined = first_join_dates(members)
    if is_small(members):
        each = menu_sales(sales, menu).join(F.broadcast(joined), "customer_id")
        return each.withColumn("sold", F.lit(1).cast("bigint"))
    daily = menu_sales(sales, menu).groupBy("customer_id", "order_date", "product_name", "price").agg(
        F.count(F.lit(1)).alias("sold")
    )
    return daily.join(joined, "customer_id")


def _points(price, bonus_products: Sequence[str], rate: int, multiplier: int, doubled=None):
    base = F.coalesce(price, F.lit(0)) * F.lit(rate)
    boosted = F.col("product_name").isin(*bonus_products)
    if doubled is not None:
        boosted = boosted | doubled
    return F.when(boosted, base * F.lit(multiplier)).otherwise(base)


def _on_day(sales: DataFrame, day: Column) -> DataFrame:
    """Counted sales on each customer's day ``day``, an aggregate over the customer's rows."""
    counted = sales.groupBy("customer_id", "order_date", "product_name", "price", "join_date").agg(
        F.sum("sold").alias("sold")
    )
    chosen = day.over(Window.partitionBy("customer_id"))
    return counted.withColumn("_day", chosen).filter(F.col("order_date") == F.col("_day"))


def _each_sale(counted: DataFrame) -> DataFrame:
    """One row per sale again."""
    return counted.withColumn("_sale", F.explode(F.sequence(F.lit(1).cast("bigint"), "sold")))


# ---------------------------------------------------------------------------------------------
# Analyses


def spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sum of menu prices per customer; NULL only when every price is NULL."""
    return (
        menu_sales(sales, menu)
        .groupBy("customer_id")
        .agg(F.sum("price").cast("bigint").alias("total_spend"))
    )


def visit_days(sales: DataFrame) -> DataFrame:
    """Distinct order dates per customer, whatever was bought."""
    return (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("order_date").alias("visits"))
    )


def first_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct products bought on each customer's first day with a menu sale.

    Sales are reduced to distinct (customer, day, product) rows first, so the per-customer
    window runs over at most one row per day and product, and the table is scanned once.
    """
    s = menu_sales(sales, menu).select("customer_id", "order_date", "product_name").distinct()
    first_day = F.min("order_date").over(Window.partitionBy("customer_id"))
    return (
        s.withColumn("_first", first_day)
        .filter(F.col("order_date") == F.col("_first"))
        .select("customer_id", "product_name")
    )


def _purchases(sales: DataFrame, menu: DataFrame, with_customer: bool = True) -> DataFrame:
    return (
        menu_sales(sales, menu, with_customer)
        .groupBy("customer_id", "product_name")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )


def top_items(sales: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most purchased products overall, ties to the smaller name; walk-ins count."""
    counts = (
        menu_sales(sales, menu, with_customer=False)
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    return counts.orderBy(F.col("purchases").desc(), F.col("product_name")).limit(k)


def favorites(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most purchased products, ties all kept (rank 1 with gaps)."""
    w = Window.partitionBy("customer_id").orderBy(F.col("purchases").desc())
    return (
        _purchases(sales, menu)
        .withColumn("product_rank", F.rank().over(w).cast("int"))
        .filter(F.col("product_rank") == 1)
        .select("customer_id", "product_name", "product_rank", "purchases")
    )


def favorite_single(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's single favourite; among equal counts the smallest name wins."""
    w = Window.partitionBy("customer_id").orderBy(
        F.col("purchases").desc(), F.col("product_name")
    )
    return (
        _purchases(sales, menu)
        .withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") == 1)
        .select("customer_id", "product_name", F.lit(1).alias("product_rank"), "purchases")
    )


def first_after_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every sale row on each member's first visit on or after joining (repeats kept)."""
    after = _member_sales(sales, menu, members).filter(
        F.col("order_date") >= F.col("join_date")
    )
    first = _on_day(after, F.min("order_date"))
    return _each_sale(first).select("customer_id", "product_name")


def _last_before_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    before = _member_sales(sales, menu, members).filter(
        F.col("order_date") < F.col("join_date")
    )
    return _on_day(before, F.max("order_date"))


def last_before_join(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every sale row on each member's last visit strictly before joining."""
    return _each_sale(_last_before_join(sales, menu, members)).select(
        "customer_id", "product_name", "order_date", "join_date"
    )


def last_before_join_single(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """One product per member from the last visit before joining: the smallest name."""
    return (
        _last_before_join(sales, menu, members)
        .groupBy("customer_id")
        .agg(F.min("product_name").alias("product_name"))
    )


def pre_join_totals(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items and spend before joining; spend written as text such as '25 $'."""
    before = _member_sales(sales, menu, members).filter(
        F.col("order_date") < F.col("join_date")
    )
    return before.groupBy("customer_id").agg(
        F.sum("sold").alias("items"),
        F.concat_ws(" ", F.sum(F.col("price") * F.col("sold")).cast("string"), F.lit("$")).alias("_spent"),
    ).select(
        "customer_id",
        "items",
        # concat_ws skips a NULL sum, so an all-NULL spend must keep its leading space.
        F.when(F.col("_spent") == "$", F.lit(" $")).otherwise(F.col("_spent")).alias(
            "amount_spent"
        ),
    )


def points(
    sales: DataFrame,
    menu: DataFrame,
    rate: int = POINTS_RATE,
    multiplier: int = BONUS_MULTIPLIER,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
) -> DataFrame:
    """Points per customer: price x rate, times ``multiplier`` for bonus products."""
    return (
        menu_sales(sales, menu)
        .groupBy("customer_id")
        .agg(
            F.sum(_points(F.col("price"), bonus_products, rate, multiplier))
            .cast("bigint")
            .alias("points")
        )
    )


def promo_points(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    rate: int = POINTS_RATE,
    multiplier: int = BONUS_MULTIPLIER,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
    promo_days: int = PROMO_DAYS,
    cutoff: dt.date = PROMO_CUTOFF,
) -> DataFrame:
    """Members' points from joining to ``cutoff``; the first ``promo_days`` days double all."""
    s = _member_sales(sales, menu, members).filter(
        F.col("order_date").between(F.col("join_date"), date_lit(cutoff))
    )
    in_promo = F.col("order_date") < F.date_add("join_date", promo_days)
    return s.groupBy("customer_id").agg(
        F.sum(
            _points(F.col("price"), bonus_products, rate, multiplier, doubled=in_promo)
            * F.col("sold")
        )
        .cast("bigint")
        .alias("points")
    )


def member_flag(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every menu sale with 'Y' from the customer's earliest join date on, else 'N'.

    The days as a member are worked out from distinct days and joined on customer and day, which
    spreads a busy customer's sales.
    """
    days = sales.select("customer_id", "order_date").distinct()
    member_days = (
        days.join(first_join_dates(members), "customer_id")
        .filter(F.col("order_date") >= F.col("join_date"))
        .select("customer_id", "order_date", F.lit("Y").alias("_member"))
    )
    s = menu_sales(sales, menu).join(member_days, ["customer_id", "order_date"], "left")
    member = F.coalesce("_member", F.lit("N")).alias("member")
    return s.select("customer_id", "order_date", "product_name", "price", member)


def member_rank(flagged: DataFrame) -> DataFrame:
    """Rank each customer's member ('Y') rows by date with gaps; 'N' rows get NULL.

    The rank of a row is 1 plus the customer's member rows on earlier dates. It is computed from
    per-day counts and joined back on (customer, day), so no task holds a customer's raw rows.
    """
    per_day = (
        flagged.filter(F.col("member") == "Y")
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = per_day.select(
        "customer_id",
        "order_date",
        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("_rank"),
        F.lit("Y").alias("member"),
    )
    return flagged.join(ranks, ["customer_id", "order_date", "member"], "left").select(
        "customer_id", "order_date", "product_name", "price", "member",
        F.col("_rank").alias("ranking"),
    )


def customer_profile(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """One row per known customer: spend, visits, points, first join date and favourite."""
    customers = visit_days(sales)
    per_product = (
        menu_sales(sales, menu)
        .groupBy("customer_id", "product_name", "price")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    per_customer = per_product.groupBy("customer_id").agg(
        F.sum(F.col("price") * F.col("purchases")).cast("bigint").alias("total_spend"),
        F.sum(
            _points(F.col("price"), BONUS_PRODUCTS, POINTS_RATE, BONUS_MULTIPLIER)
            * F.col("purchases")
        )
        .cast("bigint")
        .alias("points"),
        F.min_by(
            "product_name", F.struct(-F.col("purchases"), F.col("product_name"))
        ).alias("favourite"),
    )
    return (
        customers.join(per_customer, "customer_id", "left")
        .join(first_join_dates(members), "customer_id", "left")
        .select(
            "customer_id",
            "total_spend",
            "visits",
            F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points"),
            "join_date",
            "favourite",
        )
    )


def program_effect(
    sales: DataFrame, menu: DataFrame, members: DataFrame, days: int = PERIOD_DAYS
) -> DataFrame:
    """Members' visits and spending in each 30 days before and after they joined.

    Period 0 begins on the join date, period -1 ends the day before. A member counts in a period that
    the sales data covers whole, also without any sale, so early and late joiners are compared over
    equal spans. ``visits`` are distinct days with a sale, ``spend`` is at menu prices.

    Members are counted per join date and sales per customer and day, before periods are formed.
    """
    data = sales.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    first, last = data.select("first").scalar(), data.select("last").scalar()
    joined = first_join_dates(members)
    lowest = F.ceil(F.datediff(first, "join_date") / days).cast("int")
    highest = F.floor((F.datediff(last, "join_date") + 1) / days).cast("int") - 1
    observed = (
        joined.groupBy("join_date").agg(F.count(F.lit(1)).alias("members"))
        .select("members", lowest.alias("lowest"), highest.alias("highest"))
        .where(F.col("lowest") <= F.col("highest"))
        .select("members", F.explode(F.sequence("lowest", "highest")).alias("period"))
        .groupBy("period").agg(F.sum("members").alias("members"))
    )
    visits = (
        drop_unmatched_if_small(sales, members, "customer_id")
        .join(broadcast_if_small(menu.select("product_id", "price")), "product_id", "left")
        .groupBy("customer_id", "order_date").agg(F.sum("price").alias("spend"))
        .join(joined, "customer_id")
        .withColumn("period", F.floor(F.datediff("order_date", "join_date") / days).cast("int"))
        .where(F.col("period").between(lowest, highest))
        .groupBy("period").agg(F.count(F.lit(1)).alias("visits"), F.sum("spend").alias("spend"))
    )
    total = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return observed.join(visits, "period", "left").select(
        "period",
        "members",
        total("visits").alias("visits"),
        total("spend").alias("spend"),
        (total("visits") / F.col("members")).alias("visits_per_member"),
        (total("spend") / F.col("members")).alias("spend_per_member"),
    )


# ---------------------------------------------------------------------------------------------
# Jobs


def _tables(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "diner_sales"),
        read_table(spark, data_dir, "diner_menu"),
    )


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "diner_members")


def loyalty_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend(*_tables(spark, data_dir))


def loyalty_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return visit_days(read_table(spark, data_dir, "diner_sales"))


def loyalty_first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_items(*_tables(spark, data_dir))


def loyalty_top_item(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    return top_items(*_tables(spark, data_dir), k=k)


def loyalty_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    return favorites(*_tables(spark, data_dir))


def loyalty_favorite_single(spark: SparkSession, data_dir: str) -> DataFrame:
    return favorite_single(*_tables(spark, data_dir))


def loyalty_first_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_after_join(*_tables(spark, data_dir), _members(spark, data_dir))


def loyalty_last_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_before_join(*_tables(spark, data_dir), _members(spark, data_dir))


def loyalty_last_before_join_single(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_before_join_single(*_tables(spark, data_dir), _members(spark, data_dir))


def loyalty_pre_join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pre_join_totals(*_tables(spark, data_dir), _members(spark, data_dir))


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points(*_tables(spark, data_dir))


def loyalty_promo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return promo_points(*_tables(spark, data_dir), _members(spark, data_dir))


def loyalty_member_flag(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the joined reporting table and return it."""
    path = f"{output_root(spark, out_dir)}/loyalty_member_flag"
    return write_table(member_flag(*_tables(spark, data_dir), _members(spark, data_dir)), path)


def loyalty_member_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_rank(member_flag(*_tables(spark, data_dir), _members(spark, data_dir)))


def loyalty_customer_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the profile table over the earlier copy and return it."""
    path = f"{output_root(spark, out_dir)}/loyalty_customer_profile"
    return write_table(
        customer_profile(*_tables(spark, data_dir), _members(spark, data_dir)), path
    )


def loyalty_program_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return program_effect(*_tables(spark, data_dir), _members(spark, data_dir))
