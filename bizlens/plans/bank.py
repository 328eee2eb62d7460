"""Bank analyses: node reallocation, ledger balances and storage provisioning.

Inputs are the node register (``customer_nodes``: one row per assignment, the open one ending on
9999-12-31) and the transaction ledger (``customer_transactions``: no row id, identical rows are
separate transactions, types exported with stray case and spaces).

Ledger reports share one shape: rows are signed, reduced map-side to one row per customer and day
or month, and only then ordered per customer. A single customer holding a large share of the
ledger therefore costs one row per active day in the window's task, not one row per transaction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import (
    OPEN_END,
    date_lit,
    month_start,
    normalized_type,
    round_ratio,
    trunc_div,
    year_month,
)
from bizlens.operators import (
    broadcast_if_small,
    approx_percentiles,
    daily_balances,
    exact_percentiles,
    output_root,
    running_total,
    write_split,
    write_table,
)
from bizlens.sources import read_table

# Transaction types that move money; deposits add, the others subtract.
COUNTED_TYPES = ("deposit", "purchase", "withdrawal")
STINT_PERCENTILES = (0.5, 0.8, 0.95)


# ---------------------------------------------------------------------------------------------
# Shared steps


def counted_ledger(txns: DataFrame) -> DataFrame:
    """Ledger rows that move money, with normalised type and signed amount.

    A row counts when its type, trimmed and lower-cased, is a known type and its amount is
    present. Identical rows stay: they are separate transactions.
    """
    t = normalized_type(F.col("txn_type"))
    return txns.filter(t.isin(*COUNTED_TYPES) & F.col("txn_amount").isNotNull()).select(
        "customer_id",
        "txn_date",
        t.alias("txn_type"),
        F.when(t == "deposit", F.col("txn_amount"))
        .otherwise(-F.col("txn_amount"))
        .cast("bigint")
        .alias("amount"),
    )


def _monthly(ledger: DataFrame) -> DataFrame:
    """(customer_id, month, amount, txns) from counted rows, months as first-day dates."""
    return ledger.groupBy("customer_id", month_start(F.col("txn_date")).alias("month")).agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("txns")
    )


def _month_balances(ledger: DataFrame) -> DataFrame:
    """Monthly nets with the closing balance of each active month."""
    return running_total(_monthly(ledger), "customer_id", "month", "amount", "balance")


def distinct_nodes(nodes: DataFrame) -> DataFrame:
    """The node register with exact repeated rows removed."""
    return nodes.distinct()


def closed_stints(nodes: DataFrame) -> DataFrame:
    """Closed assignments with their length in days (open ones, ending on 9999-12-31, dropped)."""
    return (
        distinct_nodes(nodes)
        .filter(F.col("end_date") != date_lit(OPEN_END))
        .withColumn("days", F.datediff("end_date", "start_date"))
    )


# ---------------------------------------------------------------------------------------------
# Node register


def node_count(nodes: DataFrame) -> DataFrame:
    """Distinct node ids, across all regions."""
    return nodes.agg(F.count_distinct("node_id").alias("nodes"))


def assignments_by_region(nodes: DataFrame) -> DataFrame:
    """Distinct assignment rows per region (rows, not nodes)."""
    return (
        distinct_nodes(nodes)
        .groupBy("region_id")
        .agg(F.count(F.lit(1)).alias("assignments"))
    )


def nodes_by_region(nodes: DataFrame) -> DataFrame:
    """Distinct node ids used in each region."""
    return nodes.groupBy("region_id").agg(F.count_distinct("node_id").alias("nodes"))


def customers_by_region(nodes: DataFrame) -> DataFrame:
    """Distinct customers with an assignment in each region."""
    return nodes.groupBy("region_id").agg(F.count_distinct("customer_id").alias("customers"))


def stint_by_customer(nodes: DataFrame) -> DataFrame:
    """Each customer's mean closed stint in days, truncated toward zero."""
    return (
        closed_stints(nodes)
        .groupBy("customer_id")
        .agg(trunc_div(F.sum("days"), F.count(F.lit(1))).alias("avg_days"))
    )


def avg_stint(nodes: DataFrame) -> DataFrame:
    """Mean closed stint in days over all assignments, unrounded."""
    return closed_stints(nodes).agg(
        (F.sum("days").cast("double") / F.count(F.lit(1))).alias("avg_days")
    )


def avg_stint_merged(nodes: DataFrame) -> DataFrame:
    """Mean stay in days when consecutive assignments to the same node are one stay.

    Stays are islands of equal ``node_id`` in start-date order: a running count of node changes
    numbers them. Stays still open at the end are dropped. A customer has at most one assignment
    per start date, so the ordered window per customer is bounded by calendar days.
    """
    w = Window.partitionBy("customer_id").orderBy("start_date")
    changes = distinct_nodes(nodes).withColumn(
        "_new",
        F.when(F.lag("node_id").over(w).eqNullSafe(F.col("node_id")), 0).otherwise(1),
    )
    stays = (
        changes.withColumn(
            "_stay", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
        )
        .groupBy("customer_id", "_stay")
        .agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
        .filter(F.col("end_date") != date_lit(OPEN_END))
    )
    return stays.agg(
        (F.sum(F.datediff("end_date", "start_date")).cast("double") / F.count(F.lit(1))).alias(
            "avg_days"
        )
    )


def stint_percentiles(nodes: DataFrame, probabilities: Sequence[float] = STINT_PERCENTILES) -> DataFrame:
    """Interpolated percentiles of closed stint days per region (p50, p80, p95)."""
    names = [f"p{round(p * 100)}" for p in probabilities]
    return exact_percentiles(closed_stints(nodes), "days", probabilities, names, by=["region_id"])


def stint_percentiles_approx(
    nodes: DataFrame,
    probabilities: Sequence[float] = STINT_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Stint percentiles per region from a quantile sketch (rank error at most 1/accuracy)."""
    names = [f"p{round(p * 100)}" for p in probabilities]
    return approx_percentiles(
        closed_stints(nodes), "days", probabilities, names, by=["region_id"],
        accuracy=accuracy, cast="int",
    )


def stint_by_region_node(nodes: DataFrame) -> DataFrame:
    """Closed stints and their unrounded mean length per region and node."""
    return closed_stints(nodes).groupBy("region_id", "node_id").agg(
        F.count(F.lit(1)).alias("stints"),
        (F.sum("days").cast("double") / F.count(F.lit(1))).alias("avg_days"),
    )


# ---------------------------------------------------------------------------------------------
# Ledger


def type_totals(txns: DataFrame) -> DataFrame:
    """Rows and unsigned amount per normalised type; NULL types form their own row."""
    return txns.groupBy(normalized_type(F.col("txn_type")).alias("txn_type")).agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("txn_amount").cast("bigint").alias("total_amount"),
    )


def deposit_averages(txns: DataFrame) -> DataFrame:
    """Mean deposits per depositor and mean of per-depositor mean deposits, both truncated."""
    deposits = txns.filter(
        (normalized_type(F.col("txn_type")) == "deposit") & F.col("txn_amount").isNotNull()
    )
    per_customer = deposits.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        trunc_div(F.sum("txn_amount"), F.count(F.lit(1))).alias("mean_amount"),
    )
    return per_customer.agg(
        trunc_div(F.sum("n"), F.count(F.lit(1))).alias("avg_deposits"),
        trunc_div(F.sum("mean_amount"), F.count(F.lit(1))).alias("avg_amount"),
    )


def _active_flags(txns: DataFrame) -> DataFrame:
    t = normalized_type(F.col("txn_type"))
    per_customer = txns.groupBy(
        "customer_id", month_start(F.col("txn_date")).alias("month")
    ).agg(
        F.count_if(t == "deposit").alias("deposits"),
        F.count_if(t == "purchase").alias("purchases"),
        F.count_if(t == "withdrawal").alias("withdrawals"),
    )
    return per_customer.withColumn(
        "active",
        (F.col("deposits") > 1) & ((F.col("purchases") == 1) | (F.col("withdrawals") == 1)),
    )


def active_customers(txns: DataFrame) -> DataFrame:
    """Per month, customers with over one deposit and exactly one purchase or one withdrawal.

    Every month with any transaction has a row; months with no such customer show 0.
    """
    return (
        _active_flags(txns)
        .groupBy("month")
        .agg(F.count_if("active").alias("customers"))
        .select(year_month(F.col("month")).alias("year_month"), "customers")
    )


def active_customers_filtered(txns: DataFrame) -> DataFrame:
    """As :func:`active_customers`, leaving out months with no qualifying customer."""
    return (
        _active_flags(txns)
        .filter("active")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(year_month(F.col("month")).alias("year_month"), "customers")
    )


def monthly_net(txns: DataFrame) -> DataFrame:
    """Signed total per customer and month with counted rows."""
    return _monthly(counted_ledger(txns)).select(
        "customer_id", year_month(F.col("month")).alias("year_month"), "amount"
    )


def closing_balance(txns: DataFrame) -> DataFrame:
    """Closing balance at the end of each month in which the customer was active."""
    return _month_balances(counted_ledger(txns)).select(
        "customer_id", year_month(F.col("month")).alias("year_month"), "balance"
    )


def _filled_months(txns: DataFrame) -> DataFrame:
    """Every month from each customer's first active month to the data's last month.

    Each active month is expanded up to the month before the customer's next active month (or
    to the last month of the data), carrying its closing balance. The expansion is a projection
    over the monthly rows, so it adds no shuffle. Position 0 of each expansion is the active
    month itself.
    """
    ledger = counted_ledger(txns)
    last_month = ledger.agg(F.max(month_start(F.col("txn_date")))).scalar()
    w = Window.partitionBy("customer_id").orderBy("month")
    months = _month_balances(ledger).withColumn("_next", F.lead("month").over(w))
    until = F.coalesce(F.add_months(F.col("_next"), -1), last_month)
    span = F.sequence(F.col("month"), until, F.expr("interval 1 month"))
    return months.select(
        "customer_id", "amount", "txns", "balance", F.posexplode(span).alias("_pos", "_month")
    )


def closing_balance_filled(txns: DataFrame) -> DataFrame:
    """Closing balance for every month from first activity to the data's end, carried forward."""
    return _filled_months(txns).select(
        "customer_id", year_month(F.col("_month")).alias("year_month"), "balance"
    )


def customer_statement(txns: DataFrame) -> DataFrame:
    """Statement row per customer and month: counted rows, net and closing balance, no gaps."""
    rows = _filled_months(txns)
    active = F.col("_pos") == 0
    return rows.select(
        "customer_id",
        year_month(F.col("_month")).alias("year_month"),
        F.when(active, F.col("txns")).otherwise(F.lit(0)).cast("bigint").alias("txns"),
        F.when(active, F.col("amount")).otherwise(F.lit(0)).cast("bigint").alias("net"),
        F.col("balance").cast("bigint").alias("balance"),
    )


def balance_growth_share(txns: DataFrame, threshold: float = 5) -> DataFrame:
    """Share of customers whose closing balance grew by more than ``threshold`` percent.

    Growth compares the first and last active months; a customer needs two or more active
    months, a last balance of at least 0 and a positive first balance. The denominator is every
    distinct customer in the ledger.
    """
    per_customer = _month_balances(counted_ledger(txns)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.min_by("balance", "month").alias("first"),
        F.max_by("balance", "month").alias("last"),
    )
    growth = round_ratio(F.lit(100) * (F.col("last") - F.col("first")), F.col("first"), 2)
    qualifies = (
        (F.col("months") >= 2)
        & (F.col("last") >= 0)
        & (F.col("first") > 0)
        & (growth > F.lit(threshold))
    )
    customers = txns.agg(F.count_distinct("customer_id")).scalar()
    return per_customer.agg(
        round_ratio(F.lit(100) * F.count_if(qualifies), customers, 2).alias("pct")
    )


def running_balance(txns: DataFrame) -> DataFrame:
    """Every counted transaction with the customer's end-of-day balance on its date.

    End-of-day balances come from the per-day reduction and are joined back on
    (customer, day), so the join spreads a busy customer over their days.
    """
    ledger = counted_ledger(txns)
    days = daily_balances(ledger).select("customer_id", "txn_date", "balance")
    return ledger.join(days, ["customer_id", "txn_date"]).select(
        "customer_id",
        "txn_date",
        "txn_type",
        "amount",
        F.col("balance").alias("running_balance"),
    )


def _daily(txns: DataFrame) -> DataFrame:
    return daily_balances(counted_ledger(txns)).withColumn(
        "month", month_start(F.col("txn_date"))
    )


def _month_stats(txns: DataFrame) -> DataFrame:
    """Minimum, truncated mean and maximum of the running balance per customer and month.

    Every transaction row weighs once; rows of one day share that day's balance, so the month's
    mean is ``sum(balance x rows of the day) / rows``, computed from the per-day reduction.
    """
    return _daily(txns).groupBy("customer_id", "month").agg(
        F.min("balance").alias("min_balance"),
        trunc_div(F.sum(F.col("balance") * F.col("txns")), F.sum("txns")).alias("avg_balance"),
        F.max("balance").alias("max_balance"),
    )


def balance_stats(txns: DataFrame) -> DataFrame:
    """Minimum, truncated mean and maximum running balance, with months as text."""
    return _month_stats(txns).select(
        "customer_id",
        year_month(F.col("month")).alias("year_month"),
        "min_balance",
        "avg_balance",
        "max_balance",
    )


def _previous_or_own(balances: DataFrame, value: str) -> DataFrame:
    """Allocation: the previous month's sum of positive ``value``; the first month uses its own."""
    per_month = balances.groupBy("month").agg(F.sum(F.greatest(value, F.lit(0))).alias("s"))
    previous = F.lag("s").over(Window.orderBy("month"))
    return per_month.select(
        year_month(F.col("month")).alias("year_month"),
        F.coalesce(previous, F.col("s")).cast("bigint").alias("allocation"),
    )


def allocation_month_end(txns: DataFrame) -> DataFrame:
    """Storage per month from the previous month's positive closing balances."""
    return _previous_or_own(_month_balances(counted_ledger(txns)), "balance")


def allocation_average(txns: DataFrame) -> DataFrame:
    """Storage per month from the previous month's positive mean balances."""
    return _previous_or_own(_month_stats(txns), "avg_balance")


def allocation_realtime(txns: DataFrame) -> DataFrame:
    """Per month, the sum over transaction rows of the positive running balance."""
    return (
        _daily(txns)
        .groupBy("month")
        .agg(F.sum(F.col("txns") * F.greatest("balance", F.lit(0))).alias("allocation"))
        .select(year_month(F.col("month")).alias("year_month"), F.col("allocation").cast("bigint"))
    )


def allocation_trailing_30d(txns: DataFrame, days: int = 30) -> DataFrame:
    """At each month start, the sum over customers of max(0, mean end-of-day balance of the
    previous ``days`` days); balances before a customer's first transaction are 0.

    End-of-day balances are constant between transaction days, so each customer is a list of
    intervals [day, next day - 1] with one balance. An interval only touches the month starts
    ``s`` with ``day + 1 <= s <= last day + days``; those are generated with ``sequence`` and
    weighted by the days of overlap with [s - days, s - 1]. Only months that have counted rows
    report, and the last interval of each customer stops at the data's last month.
    """
    ledger = counted_ledger(txns)
    last_month = ledger.agg(F.max(month_start(F.col("txn_date")))).scalar()
    w = Window.partitionBy("customer_id").orderBy("txn_date")
    intervals = daily_balances(ledger).select(
        "customer_id",
        F.col("txn_date").alias("a"),
        F.date_sub(F.lead("txn_date").over(w), 1).alias("b"),
        "balance",
    )
    after_a = F.date_add("a", 1)
    first_s = F.when(F.dayofmonth(after_a) == 1, after_a).otherwise(
        F.add_months(F.trunc(after_a, "month"), 1)
    )
    last_s = F.trunc(
        F.least(F.coalesce(F.date_add("b", days), last_month), last_month), "month"
    )
    reached = F.when(
        last_s >= first_s, F.sequence(first_s, last_s, F.expr("interval 1 month"))
    ).otherwise(F.array().cast("array<date>"))
    # The month of the day itself comes along without weight, to show that it has counted rows.
    touched = intervals.withColumn(
        "s", F.explode(F.array_union(reached, F.array(F.trunc("a", "month"))))
    )
    lo = F.greatest("a", F.date_sub("s", days))
    hi = F.least(F.coalesce("b", F.date_sub("s", 1)), F.date_sub("s", 1))
    overlap = F.greatest(F.datediff(hi, lo) + 1, F.lit(0))
    per_customer = touched.groupBy("customer_id", "s").agg(
        F.sum(F.col("balance") * overlap).alias("weighted"),
        F.bool_or(F.trunc("a", "month") == F.col("s")).alias("active"),
    )
    return (
        per_customer.groupBy("s")
        .agg(
            F.sum(F.greatest("weighted", F.lit(0))).alias("positive"),
            F.bool_or("active").alias("active"),
        )
        .filter("active")
        .select(
            year_month(F.col("s")).alias("year_month"),
            (F.col("positive").cast("double") / F.lit(float(days))).alias("allocation"),
        )
    )


def ledger_clean(txns: DataFrame, path: str) -> DataFrame:
    """Split the raw ledger into a clean ledger and a quarantine, written in one pass.

    A row is valid when its normalised type is a known type and its amount is present and not
    negative. Valid rows get the normalised type; quarantined rows are stored unchanged.
    """
    t = normalized_type(F.col("txn_type"))
    valid = t.isin(*COUNTED_TYPES) & F.col("txn_amount").isNotNull() & (F.col("txn_amount") >= 0)
    clean, _ = write_split(
        txns.select("customer_id", "txn_date", "txn_type", "txn_amount"),
        path,
        valid,
        "clean",
        "quarantine",
        kept_columns=[F.col("customer_id"), F.col("txn_date"), t, F.col("txn_amount")],
    )
    return clean


def customer_storage(txns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Storage that each customer's positive balance takes at every month end, and on which node.

    An assignment counts from its start until it ends or the customer's next one starts, so each
    month end of a customer meets at most one. Without one, region and node are NULL.
    """
    w = Window.partitionBy("customer_id").orderBy("start_date")
    stays = nodes.distinct().select(
        F.col("customer_id").alias("_customer"),
        "region_id",
        "node_id",
        "start_date",
        F.least("end_date", F.date_sub(F.lead("start_date").over(w), 1)).alias("_last_day"),
    )
    month_end = F.last_day("_month")
    return (
        _filled_months(txns)
        .select("customer_id", "_month", "balance")
        .join(
            stays,
            (F.col("customer_id") == F.col("_customer"))
            & month_end.between(F.col("start_date"), F.col("_last_day")),
            "left",
        )
        .select(
            "customer_id",
            F.col("_month").alias("month"),
            "region_id",
            "node_id",
            F.greatest("balance", F.lit(0)).alias("storage"),
        )
    )


def node_storage(txns: DataFrame, nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Storage that each node must provide at every month end, by the balances of its customers.

    Customers without a node form a row of their own.
    """
    return (
        customer_storage(txns, nodes)
        .groupBy("month", "region_id", "node_id")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("storage").cast("bigint").alias("storage"),
        )
        .join(broadcast_if_small(regions), "region_id", "left")
        .select(
            year_month(F.col("month")).alias("year_month"),
            "region_id", "region_name", "node_id", "customers", "storage",
        )
    )


# ---------------------------------------------------------------------------------------------
# Jobs: read the raw tables from a data directory and run one analysis.


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_nodes")


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_transactions")


def bank_node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return node_count(_nodes(spark, data_dir))


def bank_assignments_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignments_by_region(_nodes(spark, data_dir))


def bank_nodes_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return nodes_by_region(_nodes(spark, data_dir))


def bank_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_by_region(_nodes(spark, data_dir))


def bank_stint_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return stint_by_customer(_nodes(spark, data_dir))


def bank_avg_stint(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_stint(_nodes(spark, data_dir))


def bank_avg_stint_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_stint_merged(_nodes(spark, data_dir))


def bank_stint_by_region_node(spark: SparkSession, data_dir: str) -> DataFrame:
    return stint_by_region_node(_nodes(spark, data_dir))


def bank_stint_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stint_percentiles(_nodes(spark, data_dir))


def bank_stint_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return stint_percentiles_approx(_nodes(spark, data_dir))


def bank_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_totals(_txns(spark, data_dir))


def bank_deposit_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return deposit_averages(_txns(spark, data_dir))


def bank_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_customers(_txns(spark, data_dir))


def bank_active_customers_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_customers_filtered(_txns(spark, data_dir))


def bank_monthly_net(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_net(_txns(spark, data_dir))


def bank_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return closing_balance(_txns(spark, data_dir))


def bank_closing_balance_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return closing_balance_filled(_txns(spark, data_dir))


def bank_balance_growth_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_growth_share(_txns(spark, data_dir))


def bank_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_balance(_txns(spark, data_dir))


def bank_balance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_stats(_txns(spark, data_dir))


def bank_allocation_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation_month_end(_txns(spark, data_dir))


def bank_allocation_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation_average(_txns(spark, data_dir))


def bank_allocation_realtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation_realtime(_txns(spark, data_dir))


def bank_allocation_trailing_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation_trailing_30d(_txns(spark, data_dir))


def bank_customer_statement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the monthly statement table and return it."""
    path = f"{output_root(spark, out_dir)}/bank_customer_statement"
    return write_table(customer_statement(_txns(spark, data_dir)), path)


def bank_ledger_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean ledger and its quarantine; return the clean ledger."""
    path = f"{output_root(spark, out_dir)}/bank_ledger"
    return ledger_clean(_txns(spark, data_dir), path)


def bank_node_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = read_table(spark, data_dir, "bank_regions")
    return node_storage(_txns(spark, data_dir), _nodes(spark, data_dir), regions)
