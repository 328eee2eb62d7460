"""Retail analyses: units, revenue, discounts and basket shape.

Input: ``retail_sales``, one row per product line of a transaction (a product may appear on two
lines; discount and member flag are per transaction). Revenue is ``qty x price`` before
discount; ``discount`` is a percentage, so a line's discount value is
``qty x price x discount / 100``. Discount sums are taken over the integer products
``qty x price x discount`` and divided once, so totals are exact and independent of row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import month_start, round_ratio, share_pct, year_month
from bizlens.operators import approx_percentiles, broadcast_if_small, exact_percentiles, output_root, write_table
from bizlens.sources import read_table
from bizlens.sources.tables import SCHEMAS

QUARTILES = (0.25, 0.5, 0.75)



def _revenue():
    """Line revenue before discount."""
    return (F.col("qty").cast("bigint") * F.col("price")).alias("revenue")


def _discount_cents():
    """100 x a line's discount value, as an exact integer."""
    return F.col("qty").cast("bigint") * F.col("price") * F.col("discount")


def _discount_columns(cents_sum) -> list:
    return [
        (cents_sum.cast("double") / F.lit(100.0)).alias("discount"),
        round_ratio(cents_sum, F.lit(100), 2).alias("discount_rounded"),
    ]


def quantity(sales: DataFrame) -> DataFrame:
    """Units sold over all lines."""
    return sales.agg(F.sum("qty").cast("bigint").alias("quantity"))


def quantity_by_product(sales: DataFrame) -> DataFrame:
    """Units sold per product."""
    return sales.groupBy("prod_id").agg(F.sum("qty").cast("bigint").alias("quantity"))


def quantity_named(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units per product with its name; products missing from the list keep a NULL name.

    ``products`` has ``product_id`` and ``product_name`` and may be empty. Of several names for one
    product the first in order counts.
    """
    names = products.groupBy(F.col("product_id").alias("prod_id")).agg(
        F.min("product_name").alias("product_name")
    )
    return quantity_by_product(sales).join(names, "prod_id", "left").select(
        "prod_id", "product_name", "quantity"
    )


def revenue(sales: DataFrame) -> DataFrame:
    """Revenue before discount over all lines."""
    return sales.agg(F.sum(_revenue()).cast("bigint").alias("revenue"))


def revenue_by_product(sales: DataFrame) -> DataFrame:
    """Revenue before discount per product."""
    return sales.groupBy("prod_id").agg(F.sum(_revenue()).cast("bigint").alias("revenue"))


def discount(sales: DataFrame) -> DataFrame:
    """Total discount value, exact and rounded to cents."""
    return sales.agg(F.sum(_discount_cents()).alias("_c")).select(*_discount_columns(F.col("_c")))


def discount_by_product(sales: DataFrame) -> DataFrame:
    """Discount value per product, exact and rounded to cents."""
    return (
        sales.groupBy("prod_id")
        .agg(F.sum(_discount_cents()).alias("_c"))
        .select("prod_id", *_discount_columns(F.col("_c")))
    )


def txn_count(sales: DataFrame) -> DataFrame:
    """Distinct transactions."""
    return sales.agg(F.count_distinct("txn_id").alias("txns"))


def basket_width(sales: DataFrame) -> DataFrame:
    """Distinct products per transaction."""
    return sales.groupBy("txn_id").agg(F.count_distinct("prod_id").alias("products"))


def avg_basket_width(sales: DataFrame) -> DataFrame:
    """Mean distinct products per transaction, unrounded."""
    return basket_width(sales).agg(
        (F.sum("products").cast("double") / F.count(F.lit(1))).alias("avg_products")
    )


def _txn_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy("txn_id").agg(F.sum(_revenue()).alias("revenue"))


def median_revenue(sales: DataFrame) -> DataFrame:
    """Interpolated median of revenue per transaction."""
    return exact_percentiles(_txn_revenue(sales), "revenue", [0.5], ["p50"])


def revenue_quartiles(sales: DataFrame) -> DataFrame:
    """Interpolated 25th, 50th and 75th percentiles of revenue per transaction."""
    return exact_percentiles(_txn_revenue(sales), "revenue", QUARTILES, ["p25", "p50", "p75"])


def revenue_quartiles_approx(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of revenue per transaction from a quantile sketch (rank error <= 1/accuracy)."""
    return approx_percentiles(
        _txn_revenue(sales), "revenue", QUARTILES, ["p25", "p50", "p75"],
        accuracy=accuracy, cast="bigint",
    )


def avg_discount(sales: DataFrame) -> DataFrame:
    """Mean discount value per transaction: total discount over distinct transactions."""
    return sales.agg(
        (
            F.sum(_discount_cents()).cast("double")
            / (F.lit(100.0) * F.count_distinct("txn_id"))
        ).alias("avg_discount")
    )


def member_split(sales: DataFrame) -> DataFrame:
    """Distinct transactions per member flag and their share of all transactions.

    Lines are first reduced to one row per transaction with a flag for each member value seen
    on it (a transaction whose lines disagree counts under both), then counted once.
    """
    per_txn = sales.groupBy("txn_id").agg(
        F.bool_or(F.col("member")).alias("t"), F.bool_or(~F.col("member")).alias("f")
    )
    counts = per_txn.agg(
        F.count_if("t").alias("t"), F.count_if("f").alias("f"), F.count(F.lit(1)).alias("all")
    )
    rows = F.explode(
        F.array(
            F.struct(F.lit(True).alias("member"), F.col("t").alias("txns")),
            F.struct(F.lit(False).alias("member"), F.col("f").alias("txns")),
        )
    )
    return (
        counts.select(rows.alias("r"), "all")
        .filter(F.col("r.txns") > 0)
        .select("r.member", "r.txns", share_pct(F.col("r.txns"), F.col("all")).alias("pct"))
    )


def basket_products(sales: DataFrame) -> DataFrame:
    """Distinct (transaction, product) pairs."""
    return sales.select("txn_id", "prod_id").distinct()


def product_summary(sales: DataFrame) -> DataFrame:
    """Per product: units, revenue, exact discount, transactions and share of all revenue.

    Lines are reduced to (product, transaction) first, so the distinct transaction count is a
    plain count at the second level. The revenue total comes from the per-product rows, whose
    number is bounded by the catalogue.
    """
    per_pair = sales.groupBy("prod_id", "txn_id").agg(
        F.sum("qty").alias("qty"),
        F.sum(_revenue()).alias("revenue"),
        F.sum(_discount_cents()).alias("cents"),
    )
    per_product = per_pair.groupBy("prod_id").agg(
        F.sum("qty").cast("bigint").alias("quantity"),
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.sum("cents").alias("_c"),
        F.count(F.lit(1)).alias("txns"),
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return per_product.select(
        "prod_id",
        "quantity",
        "revenue",
        (F.col("_c").cast("double") / F.lit(100.0)).alias("discount"),
        "txns",
        share_pct(F.col("revenue"), total).alias("revenue_pct"),
    )


def member_summary(sales: DataFrame) -> DataFrame:
    """Per member flag of the line: transactions, units, revenue, exact discount and mean
    revenue per transaction (a transaction whose lines disagree counts under both flags)."""
    per_txn = sales.groupBy("member", "txn_id").agg(
        F.sum("qty").alias("qty"),
        F.sum(_revenue()).alias("revenue"),
        F.sum(_discount_cents()).alias("cents"),
    )
    return per_txn.groupBy("member").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("qty").cast("bigint").alias("quantity"),
        F.sum("revenue").cast("bigint").alias("revenue"),
        (F.sum("cents").cast("double") / F.lit(100.0)).alias("discount"),
        (F.sum("revenue").cast("double") / F.count(F.lit(1))).alias("avg_txn_revenue"),
    )


def discount_bands(sales: DataFrame, width: int = 5) -> DataFrame:
    """Lines grouped into discount bands of ``width`` percentage points ('0-4 %', '5-9 %', ...):
    transactions, units, revenue and exact discount per band."""
    band = F.floor(F.col("discount") / width)
    label = F.concat(
        (band * width).cast("string"), F.lit("-"), (band * width + width - 1).cast("string"),
        F.lit(" %"),
    )
    per_band = sales.groupBy(band.alias("_band"), label.alias("band"), "txn_id").agg(
        F.sum("qty").alias("qty"),
        F.sum(_revenue()).alias("revenue"),
        F.sum(_discount_cents()).alias("cents"),
    )
    return per_band.groupBy("_band", "band").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("qty").cast("bigint").alias("quantity"),
        F.sum("revenue").cast("bigint").alias("revenue"),
        (F.sum("cents").cast("double") / F.lit(100.0)).alias("discount"),
    ).select("band", "txns", "quantity", "revenue", "discount")


def product_affinity(sales: DataFrame) -> DataFrame:
    """How likely one or two products in a basket bring a further one.

    Equal baskets are counted once before they are taken apart into sets of one to three products.
    """
    baskets = (
        sales.groupBy("txn_id").agg(F.sort_array(F.collect_set("prod_id")).alias("products"))
        .groupBy("products").agg(F.count(F.lit(1)).alias("n"))
    )
    none = F.array(F.lit(None).cast("string"))
    after = lambda place: F.slice("products", place + 2, F.size("products"))
    sets = (
        baskets.select("products", "n", F.posexplode("products").alias("_i", "a"))
        .select("products", "n", "a", "_i", F.posexplode(F.concat(none, after(F.col("_i")))).alias("_j", "b"))
        .select(
            "n", "a", "b",
            F.explode(
                F.when(F.col("_j") == 0, none)
                .otherwise(F.concat(none, after(F.col("_i") + F.col("_j"))))
            ).alias("c"),
        )
        .groupBy("a", "b", "c").agg(F.sum("n").alias("baskets"))
    )
    rule = lambda first, second, then: F.struct(
        F.col(first).alias("product_1"),
        (F.col(second) if second else F.lit(None).cast("string")).alias("product_2"),
        F.col(then).alias("consequent"),
    )
    rules = sets.filter(F.col("b").isNotNull()).select(
        "baskets",
        F.inline(
            F.when(F.col("c").isNull(), F.array(rule("a", None, "b"), rule("b", None, "a")))
            .otherwise(F.array(rule("a", "b", "c"), rule("a", "c", "b"), rule("b", "c", "a")))
        ),
    )
    given = sets.filter(F.col("c").isNull()).select(
        F.col("a").alias("product_1"), F.col("b").alias("_second"), F.col("baskets").alias("_given")
    )
    single = sets.filter(F.col("b").isNull()).select(
        F.col("a").alias("consequent"), F.col("baskets").alias("_then")
    )
    total = baskets.agg(F.sum("n")).scalar().cast("double")
    confidence = F.col("baskets") / F.col("_given")
    return (
        rules.join(given.withColumnRenamed("product_1", "_first"),
                   (F.col("product_1") == F.col("_first")) & F.col("product_2").eqNullSafe(F.col("_second")))
        .join(single, "consequent")
        .select(
            "product_1", "product_2", "consequent", "baskets",
            (F.col("baskets") / total).alias("support"),
            confidence.alias("confidence"),
            (confidence * total / F.col("_then")).alias("lift"),
        )
    )


def monthly_report(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, discounts and growth per month and product, and per month for all products together.

    Rows for all products have no ``prod_id``. Lines are first reduced to one row per month, product
    and transaction, from which both kinds of rows count transactions without a distinct count.
    ``growth_pct`` compares revenue with the calendar month before, if that has a row.
    """
    sums = lambda: [F.sum(c).alias(c) for c in ("quantity", "revenue", "cents")]
    pairs = sales.groupBy(month_start(F.col("start_txn_time")).alias("month"), "prod_id", "txn_id").agg(
        F.bool_or("member").alias("member"),
        F.sum("qty").alias("quantity"),
        F.sum(_revenue()).alias("revenue"),
        F.sum(_discount_cents()).alias("cents"),
    )
    txns = [F.count(F.lit(1)).alias("txns"), F.count_if("member").alias("member_txns")]
    per_product = pairs.groupBy("month", "prod_id").agg(*txns, *sums())
    whole = pairs.groupBy("month", "txn_id").agg(F.bool_or("member").alias("member"), *sums())
    overall = whole.groupBy("month").agg(*txns, *sums()).withColumn("prod_id", F.lit(None).cast("string"))
    by_month = Window.partitionBy("prod_id").orderBy("month")
    before = F.when(
        F.add_months(F.lag("month").over(by_month), 1) == F.col("month"), F.nullif(F.lag("revenue").over(by_month), F.lit(0))
    )
    names = products.select(F.col("product_id").alias("prod_id"), "product_name")
    return (
        per_product.unionByName(overall).withColumn("before", before)
        .join(broadcast_if_small(names), "prod_id", "left")
        .select(
            year_month(F.col("month")).alias("year_month"),
            "prod_id", "product_name", "txns", "member_txns", "quantity", "revenue",
            (F.col("cents") / F.lit(100.0)).alias("discount"),
            ((F.col("revenue") * 100 - F.col("cents")) / F.lit(100.0)).alias("net_revenue"),
            (F.lit(100.0) * (F.col("revenue") - F.col("before")) / F.col("before")).alias("growth_pct"),
        )
    )


# ---------------------------------------------------------------------------------------------
# Jobs


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_sales")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_details")


def retail_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantity(_sales(spark, data_dir))


def retail_quantity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantity_by_product(_sales(spark, data_dir))


def retail_quantity_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantity_named(_sales(spark, data_dir), _products(spark, data_dir))


def retail_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue(_sales(spark, data_dir))


def retail_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_product(_sales(spark, data_dir))


def retail_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount(_sales(spark, data_dir))


def retail_discount_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_by_product(_sales(spark, data_dir))


def retail_txn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return txn_count(_sales(spark, data_dir))


def retail_basket_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_width(_sales(spark, data_dir))


def retail_avg_basket_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_basket_width(_sales(spark, data_dir))


def retail_median_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_revenue(_sales(spark, data_dir))


def retail_revenue_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_quartiles(_sales(spark, data_dir))


def retail_revenue_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_quartiles_approx(_sales(spark, data_dir))


def retail_avg_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_discount(_sales(spark, data_dir))


def retail_member_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_split(_sales(spark, data_dir))


def retail_basket_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_products(_sales(spark, data_dir))


def retail_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_summary(_sales(spark, data_dir))


def retail_member_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_summary(_sales(spark, data_dir))


def retail_discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_bands(_sales(spark, data_dir))


def retail_product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_affinity(_sales(spark, data_dir))


def retail_monthly_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the monthly report over the earlier copy and return it."""
    products = read_table(spark, data_dir, "product_details")
    return write_table(
        monthly_report(_sales(spark, data_dir), products), f"{output_root(spark, out_dir)}/retail_monthly_report"
    )
