"""Live reports that combine rows of different dates or tables as they arrive.

Both reports are stateful aggregations whose groups hold all that a result row depends on, so a row
that arrives late only updates the groups it belongs to, however late it is. Rows are added up
before they are shuffled, and each micro-batch publishes the rows it changed to a change log (see
:mod:`bizlens.streaming.ledger`, which also explains restarts).

State is kept for good, since the source systems set no limit on lateness. It is one small row per
group in the state store on local disk: per customer and week, or per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import normalized_type, round_ratio, seconds_between
from bizlens.plans.bank import counted_ledger
from bizlens.plans.delivery import typed_runs
from bizlens.streaming.ledger import (
    COMPACT_EVERY,
    STATE_STORE,
    current_rows,
    read_table_stream,
    run_change_stream,
    table_locations,
)

ALERT_SCHEMA = "customer_id BIGINT, txn_date DATE, withdrawn BIGINT, withdrawals BIGINT"
ALERT_KEYS, ALERT_VALUES = ["customer_id", "txn_date"], ["withdrawn", "withdrawals"]
WAIT_SCHEMA = (
    "order_id BIGINT, order_time TIMESTAMP_NTZ, runner_id BIGINT, pickup_time TIMESTAMP_NTZ, "
    "cancellation STRING, wait_minutes DOUBLE"
)
WAIT_KEYS = ["order_id"]
WAIT_VALUES = ["order_time", "runner_id", "pickup_time", "cancellation", "wait_minutes"]


def withdrawal_alerts(ledger: DataFrame, limit: int = 2000, days: int = 7) -> DataFrame:
    """Dates on which a customer's withdrawals of the last ``days`` days exceed ``limit``.

    Time is cut into spans of ``days`` days. The dates of one span depend on that span and the one
    before, so each withdrawal counts in its own span and in the next. A group is a customer and a
    span, with a sum and a count for each of its dates: a busy customer is spread over time, and a
    group never grows. Amounts only add up, so an alert can rise but is never taken back.
    """
    withdrawn = (F.col("txn_amount") >= 0) & (normalized_type(F.col("txn_type")) == "withdrawal")
    rows = counted_ledger(ledger.where(withdrawn))
    day = F.unix_date("txn_date")
    span = F.floor(day / days).cast("int")
    dealt = rows.select(
        "customer_id",
        (-F.col("amount")).alias("amount"),
        F.pmod(day, F.lit(days)).alias("day"),
        F.inline(F.array(
            F.struct(span.alias("span"), F.lit(days).alias("shift")),
            F.struct((span + 1).alias("span"), F.lit(0).alias("shift")),
        )),
    ).withColumn("at", F.col("day") + F.col("shift"))
    dealt = dealt.where(F.col("at") > 0)  # 0, the first date of the span before, counts for no date of this one
    totals = dealt.groupBy("customer_id", "span").agg(*(
        part
        for i in range(2 * days)
        for part in (
            F.sum(F.when(F.col("at") == i, F.col("amount")).otherwise(0)).alias(f"sum_{i}"),
            F.count_if(F.col("at") == i).alias(f"n_{i}"),
        )
    ))

    def window(i: int, kind: str):
        return sum((F.col(f"{kind}_{j}") for j in range(i - days + 2, i + 1)), F.col(f"{kind}_{i - days + 1}"))

    dates = F.array(*(
        F.struct(
            F.date_from_unix_date(F.col("span") * days + F.lit(i - days)).alias("txn_date"),
            window(i, "sum").cast("bigint").alias("withdrawn"),
            window(i, "n").alias("withdrawals"),
            F.col(f"n_{i}").alias("own"),
        )
        for i in range(days, 2 * days)
    ))
    # No date exceeds the limit unless its whole group does, which rules out most groups before they are spread.
    high = totals.where(window(days - 1, "sum") + window(2 * days - 1, "sum") > limit)
    return high.select("customer_id", F.inline(dates)).where(
        (F.col("own") > 0) & (F.col("withdrawn") > limit)
    ).drop("own")


def order_waits(orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Every order with its run, if there is one, and the minutes from order to pickup.

    Orders and runs meet as rows of one group per order instead of a join, so it does not matter
    which comes first, and an order without a run is a row from the start. Runs of unknown orders
    give no row until the order arrives. Repeated rows change nothing.
    """
    none = "struct<runner_id:bigint,pickup_time:timestamp_ntz,cancellation:string>"
    run = typed_runs(runs).select(
        "order_id",
        F.lit(None).cast("timestamp_ntz").alias("order_time"),
        F.struct("runner_id", "pickup_time", "cancellation").alias("run"),
    )
    both = orders.select("order_id", "order_time", F.lit(None).cast(none).alias("run")).unionByName(run)
    waited = seconds_between(F.col("order_time"), F.col("pickup_time"))
    return (
        both.groupBy("order_id").agg(F.min("order_time").alias("order_time"), F.max("run").alias("run"))
        .where(F.col("order_time").isNotNull())
        .select("order_id", "order_time", "run.*")
        .withColumn("wait_minutes", round_ratio(waited, 60, 2))
    )


def withdrawal_alert_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    checkpoint: str,
    limit: int = 2000,
    days: int = 7,
    max_files_per_trigger: int | None = None,
    state_store: str | None = STATE_STORE,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Bring the alert table up to date with the ledger stream and return it.

    One alert table and checkpoint serve one ``limit`` and number of ``days``.
    """
    ledger = read_table_stream(spark, data_dir, "customer_transactions", max_files_per_trigger)
    run_change_stream(
        withdrawal_alerts(ledger, limit, days), table, checkpoint, ALERT_KEYS, ALERT_VALUES, ALERT_SCHEMA,
        state_store, compact_every,
    )
    return current_rows(spark, table, ALERT_KEYS, ALERT_VALUES, ALERT_SCHEMA)


def order_wait_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    state_store: str | None = STATE_STORE,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Bring the table of waits up to date with the streams of orders and runs and return it."""
    orders, runs = (
        read_table_stream(spark, data_dir, name, max_files_per_trigger) for name in ("pizza_orders", "runner_orders")
    )
    run_change_stream(
        order_waits(orders, runs), table, checkpoint, WAIT_KEYS, WAIT_VALUES, WAIT_SCHEMA, state_store, compact_every
    )
    return current_rows(spark, table, WAIT_KEYS, WAIT_VALUES, WAIT_SCHEMA)


def bank_withdrawal_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alert on customers who withdraw more than 2000 within 7 days, from the ledger stream."""
    return withdrawal_alert_stream(spark, data_dir, *table_locations(spark, "bank_withdrawal_alerts", data_dir, out_dir))


def delivery_live_waits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep every order's wait for its pickup up to date, from the streams of orders and runs."""
    return order_wait_stream(spark, data_dir, *table_locations(spark, "delivery_live_waits", data_dir, out_dir))
